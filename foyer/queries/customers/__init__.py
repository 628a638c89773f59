"""Jobs that build the customer dimension, and build and query its SCD Type 2 history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from foyer.operators.dimensions import history
from foyer.operators.dimensions.customers import label_bookings, stage_customers
from foyer.plans.customers import backfill_history, load_customers
from foyer.plans.names import CUSTOMER_VERSIONS
from foyer.queries.base import StarSchema, open_warehouse, select_columns
from foyer.sources.inputs import read_input

PROFILE_COLUMNS = """
    customer_id customer_name customer_email customer_phone customer_gender age age_group customer_city user_state
    user_country user_signup_date user_segment loyalty_tier user_lifetime_value preferred_category
    has_pass_subscription
"""
CUSTOMER_COLUMNS = f"""
    customer_key {PROFILE_COLUMNS} version_number effective_date expiry_date is_current change_reason source_file
"""
VERSION_COLUMNS = "customer_id version_number customer_city effective_date expiry_date is_current change_reason"

PASS_LAUNCH_DATE = date(2025, 6, 1)


def booking_tier_and_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the tier and age group rules as SQL functions, and apply them to each booking as of its date."""
    return label_bookings(read_input(spark, data_dir, "bookings"))


def dim_customer_initial_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill the customer dimension with an initial version of every customer."""
    warehouse = open_warehouse(spark, warehouse_dir)
    load_customers(warehouse, read_input(spark, data_dir, "bookings"))
    return select_columns(warehouse.read(CUSTOMER_VERSIONS), CUSTOMER_COLUMNS)


def customer_change_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each batch of the change feed to one row per customer."""
    staged_df = stage_customers(read_input(spark, data_dir, "booking_changes"))
    return select_columns(
        staged_df, f"batch_no {PROFILE_COLUMNS} batch_bookings booking_date source_file"
    )


def customer_history_backfill(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild every customer's home city history from all raw rows."""
    history_df = backfill_history(
        open_warehouse(spark, warehouse_dir), read_input(spark, data_dir, "bookings")
    )
    return select_columns(history_df, VERSION_COLUMNS)


def customer_segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a customer history in which segment changes also create versions, to show when customers were upgraded."""
    return history.build_segment_history(read_input(spark, data_dir, "bookings"))


def customer_point_in_time(
    spark: SparkSession, data_dir: str, target: date = PASS_LAUNCH_DATE
) -> DataFrame:
    """Return each customer's version as of the `target` date, alongside their current state."""
    return history.get_versions_as_of(
        history.customer_history(read_input(spark, data_dir, "bookings")), target
    )


def bookings_with_customer_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each booking to the customer version in effect on its booking date."""
    star = StarSchema(spark, data_dir)
    return select_columns(
        history.with_customer_version(
            star.facts, history.build_daily_snapshots(star.bookings)
        ),
        "row_id booking_id customer_id booking_date total_amount version_number version_city current_city",
    )


def customer_city_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer moves by origin and destination city."""
    return history.summarize_city_moves(
        history.customer_history(read_input(spark, data_dir, "bookings"))
    )
