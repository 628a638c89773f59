"""The customer mart."""

from datetime import date

from pyspark.sql import DataFrame

from foyer.functions.conditions import case_when_label
from foyer.functions.dates import day
from foyer.functions.numbers import PERCENT_TYPE, float_mean, percent, ratio
from foyer.operators.dimensions.customers import current_customers
from foyer.operators.frames import project, summarize
from foyer.operators.marts import measures

# Maximum number of days since the last booking for each status.
ACTIVITY_THRESHOLD_DAYS = {"Active": 30, "At Risk": 90, "Dormant": 180}
CHURNED_STATUS = "Churned"

ATTRIBUTES = """
    customer_key customer_name customer_gender age_group customer_city user_state user_country loyalty_tier
    user_signup_date
""".split()

COUNTS = {
    "total_bookings": measures.BOOKINGS,
    **measures.CATEGORY_BOOKINGS,
    "cancelled_bookings": measures.CANCELLED_BOOKINGS,
    "bookings_with_reviews": measures.RATED_BOOKINGS,
    "unique_booking_days": measures.BOOKING_DAYS,
}


def customer_metrics(customers: DataFrame, facts: DataFrame, as_of: date) -> DataFrame:
    """Compute volume, value, discounts, recency and status per current customer, including those without bookings."""
    activity = summarize(
        facts.filter("customer_id IS NOT NULL"),
        ["customer_id"],
        **COUNTS,
        **measures.BOOKING_PERIOD,
        lifetime_revenue="sum(total_amount)",
        avg_booking_value=float_mean("total_amount"),
        max_booking_value="max(total_amount)",
        min_booking_value="min(total_amount)",
        total_discounts_received="sum(discount_applied)",
        avg_discount_per_booking=float_mean("discount_applied"),
        discount_rate_pct=percent(
            "sum(discount_applied)", "sum(total_amount + discount_applied)"
        ),
        avg_rating_given=float_mean("rating"),
    )
    customers_with_activity = current_customers(customers, *ATTRIBUTES).join(
        activity, "customer_id", "left"
    )
    return project(
        customers_with_activity.fillna(0, list(COUNTS)),
        "*",
        customer_tenure_days=measures.BOOKING_SPAN_DAYS,
        bookings_per_day=ratio("total_bookings", measures.BOOKING_SPAN_DAYS),
        cancellation_rate_pct=percent(
            "cancelled_bookings", "total_bookings", PERCENT_TYPE
        ),
        **recency_columns(as_of),
    )


def recency_columns(as_of: date) -> dict[str, str]:
    """Return recency and status expressions as of the reporting date. Customers with no bookings count as churned."""
    recency_days = f"datediff({day(as_of)}, last_booking_date)"
    status_conditions = {
        status: f"{recency_days} <= {max_days}"
        for status, max_days in ACTIVITY_THRESHOLD_DAYS.items()
    }
    return {
        "days_since_last_booking": recency_days,
        "customer_status": case_when_label(status_conditions, otherwise=CHURNED_STATUS),
    }
