"""The booking fact table."""

from pyspark.sql import DataFrame

from foyer.functions.categories import CINEMA_CATEGORIES
from foyer.functions.dates import month_start
from foyer.functions.keys import surrogate_key
from foyer.functions.numbers import add_amounts
from foyer.functions.text import clean_id, is_not_blank, is_in, quoted
from foyer.operators.dimensions.calendar import with_date_key
from foyer.operators.dimensions.customers import current_customers
from foyer.operators.frames import project
from foyer.operators.joins import lookup_join
from foyer.sources.scratch import materialize

COPIED_COLUMNS = """
    row_id booking_date booking_time booking_status ticket_type quantity ticket_base_amount snack_amount promo_code
    promo_discount pass_ticket_discount pass_snack_discount pass_dining_voucher restaurant_instant_discount
    booking_charge_base booking_charge_gst service_charge cover_charge_settlement tax_amount discount_applied
    convenience_fee total_amount total_savings payment_method payment_status rating venue_capacity source_file
""".split()


def clean_bookings(bookings: DataFrame) -> DataFrame:
    """Build fact rows without dimension keys, one per raw row with a booking id. Duplicates are retained.

    This requires no join or shuffle, and the result can replace the stored table in any operator that takes `facts`.
    """
    is_cinema = is_in("trim(booking_category)", CINEMA_CATEGORIES)
    return project(
        bookings.filter(is_not_blank("booking_id")),
        *COPIED_COLUMNS,
        booking_id="trim(booking_id)",
        customer_id=clean_id("user_id"),
        booked_venue_id=clean_id("venue_id"),
        movie_id=f"if({is_cinema}, trim(coalesce(event_name, venue_id)), NULL)",
        movie_title=f"if({is_cinema}, {clean_id('event_name')}, NULL)",
        booking_category="trim(booking_category)",
        raw_booking_category="booking_category",
        pass_subscription_id=clean_id("pass_subscription_id"),
        has_pass_benefit=f"pass_subscription_id IS NOT NULL AND {is_not_blank('pass_subscription_id')}",
        gross_amount=add_amounts("ticket_base_amount", "snack_amount"),
        total_pass_savings=add_amounts(
            "pass_ticket_discount", "pass_snack_discount", "pass_dining_voucher"
        ),
        booking_fee_total=add_amounts("booking_charge_base", "booking_charge_gst"),
        is_cancelled="cancellation_date IS NOT NULL",
        created_at="loaded_at",
        booking_month=month_start("booking_date"),
    )


def fact_bookings(
    bookings: DataFrame, customers: DataFrame, venues: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Build the full fact table, producing the same rows as `with_dimension_keys` without shuffling them.

    The customer and venue dimensions grow with the data, so joining them would shuffle every wide fact row twice.
    Since a surrogate key is a hash of the id, only distinct ids are looked up in the dimensions, and only key
    overrides, such as ids missing from a dimension, are joined to the facts. The overrides are materialized first
    so that Spark has size statistics and can broadcast them if they are small enough.
    """
    facts = with_date_key(clean_bookings(bookings), calendar, "booking_date")
    distinct_ids = facts.selectExpr(
        "stack(2, 'customer', customer_id, 'venue', booked_venue_id) AS (dimension, id)"
    ).distinct()
    dimension_keys = current_customers(customers, "customer_key").selectExpr(
        "'customer'", "*"
    )
    dimension_keys = dimension_keys.union(
        venues.selectExpr("'venue'", "venue_id", "venue_key")
    ).toDF("dimension", "id", "key")
    resolved_keys = distinct_ids.join(
        dimension_keys.hint("merge"), ["dimension", "id"], "left"
    )
    key_overrides = materialize(
        resolved_keys.filter(f"key IS DISTINCT FROM {surrogate_key('id')}")
    )

    for dimension, column in {
        "venue": "booked_venue_id",
        "customer": "customer_id",
    }.items():
        dimension_overrides = project(
            key_overrides.filter(f"dimension = {quoted(dimension)}"),
            f"id AS {column}",
            listed="struct(key)",
        )
        key_expr = f"if(listed IS NULL, {surrogate_key(column)}, listed.key) AS {dimension}_key"
        facts = lookup_join(facts, dimension_overrides, [column]).selectExpr(
            "* EXCEPT (listed)", key_expr
        )
    return project(facts, "*", venue_id="if(venue_key IS NULL, NULL, booked_venue_id)")


def with_dimension_keys(
    facts: DataFrame, customers: DataFrame, venues: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Join customer, venue and date keys to a small or narrow DataFrame. Unmatched rows get null keys.

    `venue_id` is the id matched in the dimension; `booked_venue_id` is the id from the booking.
    """
    facts = with_venue_key(with_date_key(facts, calendar, "booking_date"), venues)
    return lookup_join(
        facts, current_customers(customers, "customer_key"), ["customer_id"]
    )


def with_venue_key(facts: DataFrame, venues: DataFrame) -> DataFrame:
    """Add `venue_id` and `venue_key` from the venue whose stored id exactly matches the booking's trimmed venue id."""
    return lookup_join(
        facts,
        project(venues, "venue_id", "venue_key", booked_venue_id="venue_id"),
        ["booked_venue_id"],
    )


def filter_pass_bookings(facts: DataFrame) -> DataFrame:
    """Return bookings made with a pass, adding the pass id as `subscription_id`."""
    return project(
        facts.filter("has_pass_benefit"), "*", subscription_id="pass_subscription_id"
    )
