"""Schema definitions for the booking files and input tables."""

from dataclasses import dataclass
from enum import Enum, auto


class FieldKind(Enum):
    """Determines how a field's raw text is parsed."""

    TEXT = auto()
    NUMBER = auto()
    DATE = auto()
    TIME = auto()
    LINEAGE = auto()


@dataclass(frozen=True)
class FieldType:
    """A field's SQL type and declared size: maximum length for text, precision and scale for numbers."""

    kind: FieldKind
    sql: str
    size: int = 0
    scale: int = 0


def text(max_length: int) -> FieldType:
    """Return a text field type of at most `max_length` characters."""
    return FieldType(FieldKind.TEXT, "string", max_length)


def number(precision: int, scale: int = 0) -> FieldType:
    """Return a numeric field type with the given precision and scale."""
    integer_type = "int" if precision < 10 else "bigint"
    return FieldType(
        FieldKind.NUMBER,
        f"decimal({precision},{scale})" if scale else integer_type,
        precision,
        scale,
    )


AMOUNT = number(10, 2)
DATE = FieldType(FieldKind.DATE, "date")
TIME = FieldType(FieldKind.TIME, "string")

# Booking record fields in file order. The two lineage fields are populated at ingestion, not by the source system.
BOOKING_FIELDS = {
    "booking_id": text(100),
    "user_id": text(50),
    "customer_name": text(100),
    "customer_city": text(50),
    "venue_id": text(50),
    "booking_date": DATE,
    "booking_time": TIME,
    "booking_category": text(50),
    "ticket_type": text(50),
    "quantity": number(5),
    "ticket_base_amount": AMOUNT,
    "snack_amount": AMOUNT,
    "promo_code": text(50),
    "promo_discount": AMOUNT,
    "pass_subscription_id": text(50),
    "pass_ticket_discount": AMOUNT,
    "pass_snack_discount": AMOUNT,
    "pass_dining_voucher": AMOUNT,
    "restaurant_instant_discount": AMOUNT,
    "booking_charge_base": AMOUNT,
    "booking_charge_gst": AMOUNT,
    "service_charge": AMOUNT,
    "cover_charge_settlement": AMOUNT,
    "tax_amount": AMOUNT,
    "discount_applied": AMOUNT,
    "convenience_fee": AMOUNT,
    "total_amount": AMOUNT,
    "total_savings": AMOUNT,
    "payment_method": text(50),
    "payment_status": text(20),
    "rating": number(3, 1),
    "loaded_at": FieldType(FieldKind.LINEAGE, "timestamp_ntz"),
    "source_file": FieldType(FieldKind.LINEAGE, "string"),
    "user_email": text(200),
    "user_phone": text(20),
    "user_state": text(50),
    "user_country": text(50),
    "user_signup_date": DATE,
    "user_segment": text(20),
    "user_lifetime_value": AMOUNT,
    "preferred_category": text(50),
    "booking_status": text(50),
    "cancellation_date": DATE,
    "cancellation_reason": text(255),
    "event_name": text(200),
    "genre": text(50),
    "event_language": text(50),
    "duration_minutes": number(5),
    "event_type": text(50),
    "certification": text(10),
    "event_date": DATE,
    "event_time": TIME,
    "venue_name": text(200),
    "venue_type": text(50),
    "venue_city": text(50),
    "venue_state": text(50),
    "venue_capacity": number(10),
    "screen_number": text(50),
    "seating_section": text(50),
    "latitude": number(10, 6),
    "longitude": number(10, 6),
    "base_price": AMOUNT,
    "dynamic_pricing_flag": text(10),
    "processing_fee": AMOUNT,
    "payment_id": text(100),
    "payment_provider": text(50),
    "transaction_id": text(100),
    "review_id": text(100),
    "review_text": text(1000),
    "review_date": DATE,
    "review_status": text(50),
    "venue_pricing_tier": text(50),
    "age": text(50),
    "customer_gender": text(10),
}
REQUIRED_FIELDS = ("booking_id", "user_id", "venue_id", "booking_date")
RAW_COLUMNS = ("row_id", *BOOKING_FIELDS)

BOOKINGS = "row_id bigint, " + ", ".join(
    f"{name} {field.sql}" for name, field in BOOKING_FIELDS.items()
)

BOOKING_CHANGES = f"""
    change_id bigint, batch_no int, changed_at timestamp_ntz, change_action string, is_update boolean, {BOOKINGS}
"""

LANDING_LINES = (
    "source_file string, line_no bigint, arrived_at timestamp_ntz, raw_line string"
)

QUARANTINED_ROWS = """
    quarantine_id bigint, source_file string, line_no bigint, raw_line string,
    error_list array<struct<column_name: string, error_code: string>>,
    review_state string, quarantined_at timestamp_ntz, resolved_at timestamp_ntz
"""

QUARANTINE_FIXES = """
    fix_id bigint, quarantine_id bigint, column_name string, new_value string, submitted_at timestamp_ntz
"""

PASS_PLANS = """
    pass_plan_key bigint, pass_plan_id string, plan_name string, plan_description string,
    plan_price decimal(10,2), validity_days int, movie_benefit_limit int, movie_min_tickets int,
    dining_benefit_limit int, dining_voucher_value decimal(10,2), dining_min_bill_amount decimal(10,2),
    dining_instant_discount_pct decimal(5,2), dining_max_instant_discount decimal(10,2),
    snack_discount_pct decimal(5,2), snack_max_discount decimal(10,2), snack_min_order decimal(10,2),
    snack_is_unlimited boolean, effective_from_date date, effective_to_date date, is_current boolean,
    version_number int, is_active boolean
"""

PLAN_PRICE_UPDATES = "update_id bigint, pass_plan_id string, plan_price decimal(10,2)"

BENEFIT_TYPES = """
    benefit_type_key bigint, benefit_type_id string, benefit_category string, benefit_name string,
    benefit_description string, discount_type string, discount_value decimal(10,2), usage_limit bigint,
    min_transaction_value decimal(10,2), max_discount_value decimal(10,2), is_active boolean
"""

HOLIDAYS = "holiday_date date, holiday_name string"

INPUT_SCHEMAS = {
    "bookings": BOOKINGS,
    "booking_changes": BOOKING_CHANGES,
    "landing_lines": LANDING_LINES,
    "quarantined_rows": QUARANTINED_ROWS,
    "quarantine_fixes": QUARANTINE_FIXES,
    "pass_plans": PASS_PLANS,
    "plan_price_updates": PLAN_PRICE_UPDATES,
    "benefit_types": BENEFIT_TYPES,
    "holidays": HOLIDAYS,
}
