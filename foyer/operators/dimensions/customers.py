"""The customer dimension: initial load and staging of change batches."""

from pyspark.sql import DataFrame

from foyer.functions.customers import (
    age_group,
    age_in_years,
    loyalty_tier,
    register_customer_rules,
)
from foyer.functions.dates import OPEN_END_DATE
from foyer.functions.keys import surrogate_key
from foyer.functions.text import is_not_blank, quoted
from foyer.operators.changes import IS_INSERT
from foyer.operators.frames import DistinctCount, aggregate, project, summarize
from foyer.operators.joins import lookup_join, anti_join
from foyer.operators.ordering import first_row_per_key, running_total

INITIAL_LOAD = "INITIAL_LOAD"
NEW_CUSTOMER = "NEW_CUSTOMER"

# SQL expressions that extract the customer profile from a raw row.
PROFILE_EXPRESSIONS = {
    "customer_name": "trim(customer_name)",
    "customer_email": "trim(user_email)",
    "customer_phone": "trim(user_phone)",
    "customer_gender": "trim(customer_gender)",
    "age_text": "trim(age)",
    "customer_city": "trim(customer_city)",
    "user_state": "trim(user_state)",
    "user_country": "trim(user_country)",
    "user_signup_date": "user_signup_date",
    "user_segment": "trim(user_segment)",
    "user_lifetime_value": "user_lifetime_value",
    "preferred_category": "trim(preferred_category)",
    "source_file": "trim(source_file)",
}
SOURCE_COLUMNS = """
    row_id booking_id booking_date loaded_at pass_subscription_id user_id customer_name user_email user_phone
    customer_gender age customer_city user_state user_country user_signup_date user_segment user_lifetime_value
    preferred_category source_file
""".split()
COPIED_ATTRIBUTES = tuple(name for name in PROFILE_EXPRESSIONS if name != "age_text")
ATTRIBUTES = (
    *COPIED_ATTRIBUTES,
    "age",
    "age_group",
    "loyalty_tier",
    "has_pass_subscription",
)


def extract_customer_profiles(bookings: DataFrame, *extra_columns: str) -> DataFrame:
    """Extract the customer's profile as of the booking date from each raw row that has a user id."""
    return project(
        bookings.filter(is_not_blank("user_id")),
        "trim(user_id) AS customer_id",
        "row_id",
        "booking_id",
        "booking_date",
        "loaded_at",
        *extra_columns,
        **PROFILE_EXPRESSIONS,
        shows_pass="pass_subscription_id IS NOT NULL",
    )


def dim_customer(bookings: DataFrame) -> DataFrame:
    """Build one current version per customer from their latest profile, effective from their first booking."""
    profiles = extract_customer_profiles(bookings)
    latest = first_row_per_key(
        profiles, ["customer_id"], "booking_date DESC, loaded_at DESC, row_id DESC"
    )
    booking_stats = summarize(
        profiles,
        ["customer_id"],
        first_booking_date="min(booking_date)",
        has_pass_subscription="bool_or(shows_pass)",
        bookings=DistinctCount("booking_id"),
    )
    customers = with_age_and_tier(
        latest.join(booking_stats.hint("merge"), "customer_id", "left"), "bookings"
    )
    return build_initial_versions(customers, "first_booking_date", INITIAL_LOAD)


def customer_keys(bookings: DataFrame) -> DataFrame:
    """Return the customer ids and surrogate keys of `dim_customer` without building the full dimension."""
    customer_ids = extract_customer_profiles(bookings).select("customer_id").distinct()
    return project(
        customer_ids,
        "customer_id",
        customer_key=surrogate_key("customer_id"),
        is_current="true",
    )


def stage_customers(changes: DataFrame) -> DataFrame:
    """Stage one row per batch and customer, with the profile from their latest inserted booking in that batch.

    The tier counts only the batch's bookings, and the pass flag considers only rows with an identical profile.
    """
    keys = ["batch_no", "customer_id"]
    inserts = extract_customer_profiles(
        changes.filter(IS_INSERT), "batch_no", "change_id"
    )
    profiles = aggregate(
        inserts,
        [*keys, "booking_date", *PROFILE_EXPRESSIONS],
        change_id="max(change_id)",
        has_pass_subscription="bool_or(shows_pass)",
    )
    latest = first_row_per_key(profiles, keys, "booking_date DESC, change_id DESC")
    booking_counts = aggregate(
        inserts, keys, batch_bookings="count(DISTINCT booking_id)"
    )
    staged = with_age_and_tier(
        latest.join(booking_counts.hint("merge"), keys), "batch_bookings"
    )
    return staged.selectExpr(*keys, *ATTRIBUTES, "batch_bookings", "booking_date")


def new_customers(dimension: DataFrame, staged: DataFrame) -> DataFrame:
    """Build initial versions for staged customers missing from the dimension, using each customer's earliest batch."""
    unmatched = anti_join(
        first_row_per_key(staged, ["customer_id"], "batch_no"),
        dimension,
        ["customer_id"],
    )
    return build_initial_versions(unmatched, "booking_date", NEW_CUSTOMER)


def build_initial_versions(
    customers: DataFrame, effective_date: str, reason: str, /, **overrides: str
) -> DataFrame:
    """Project profiles to the dimension schema as open-ended version 1 rows, unless changed by `overrides`.

    `customer_key` is the durable key that facts reference; `customer_version_key` identifies the row.
    `last_booking_date` is the watermark used to detect late-arriving changes.
    """
    version_exprs = {
        "last_booking_date": "booking_date",
        "customer_version_key": surrogate_key("customer_id", "1"),
        "version_number": "1",
        "effective_date": effective_date,
        "expiry_date": OPEN_END_DATE,
        "is_current": "true",
        "change_reason": quoted(reason),
    }
    key_expr = f"{surrogate_key('customer_id')} AS customer_key"
    return project(
        customers, key_expr, "customer_id", *ATTRIBUTES, **version_exprs | overrides
    )


def current_customers(dimension: DataFrame, *columns: str) -> DataFrame:
    """Select `customer_id` and the given columns from the current versions, which can be joined without fan-out."""
    return dimension.filter("is_current").selectExpr("customer_id", *columns)


def compute_running_totals(profiles: DataFrame, order_col: str) -> DataFrame:
    """Compute `bookings_so_far` and the cumulative pass flag per customer and value of `order_col`.

    The running totals use one pre-aggregated row per customer and value, never a customer's raw rows.
    """
    keys = ["customer_id", order_col]
    # Nulls sort first, so a null counts as the earliest value.
    earliest_expr = f"if(bool_or({order_col} IS NULL), NULL, min({order_col}))"
    first_seen = aggregate(
        profiles, ["customer_id", "booking_id"], **{order_col: earliest_expr}
    )
    events = project(profiles, *keys, "shows_pass", is_new="false").union(
        first_seen.selectExpr(*keys, "false", "true")
    )
    return project(
        aggregate(
            events, keys, new_bookings="count_if(is_new)", passes="count_if(shows_pass)"
        ),
        *keys,
        bookings_so_far=running_total("new_bookings", ["customer_id"], order_col),
        has_pass_subscription=f"{running_total('passes', ['customer_id'], order_col)} > 0",
    )


def label_bookings(bookings: DataFrame) -> DataFrame:
    """Label each raw row with its customer's loyalty tier and age group as of the booking date."""
    register_customer_rules(bookings.sparkSession)
    profiles = extract_customer_profiles(bookings)
    join_keys = ["customer_id", "booking_date"]
    return project(
        lookup_join(
            profiles, compute_running_totals(profiles, "booking_date"), join_keys
        ),
        "row_id",
        *join_keys,
        "bookings_so_far",
        loyalty_tier="loyalty_tier(user_lifetime_value, bookings_so_far)",
        age_group="age_group(age_text)",
    )


def with_age_and_tier(profiles: DataFrame, booking_count_col: str) -> DataFrame:
    """Add age, age group and the loyalty tier derived from lifetime value and `booking_count_col`."""
    return project(
        project(profiles, "*", years=age_in_years("age_text")),
        "*",
        age="try_cast(years AS int)",
        age_group=age_group("years"),
        loyalty_tier=loyalty_tier("user_lifetime_value", booking_count_col),
    )
