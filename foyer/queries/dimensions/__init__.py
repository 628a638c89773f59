"""Build the date, movie, venue, plan and benefit dimensions."""

from pyspark.sql import DataFrame, SparkSession

from foyer.operators.dimensions.passes import NOMINAL_SNACK_LIMIT, SNACK_BENEFIT_ID
from foyer.plans.lookups import (
    write_benefit_types,
    write_plans,
    update_plan_prices,
    update_usage_limit,
)
from foyer.plans.names import CALENDAR, MOVIES, VENUES
from foyer.queries.base import StarSchema, open_warehouse, select_columns
from foyer.sources.inputs import read_input
from foyer.sources.warehouse import REFRESHED_AT

MOVIE_COLUMNS = """
    movie_key movie_id movie_title genre event_language duration_minutes certification primary_venue_id
    primary_venue_name primary_venue_city ticket_type_sample total_bookings first_booking_date last_booking_date
    total_revenue avg_revenue_per_booking
"""
VENUE_COLUMNS = """
    venue_key venue_id venue_name venue_type venue_city venue_state venue_country venue_capacity total_screens
    seating_sections latitude longitude venue_categories pricing_tier venue_rating total_reviews supports_pass_dining
    supports_pass_movies supports_pass_snacks total_bookings unique_customers first_booking_date last_booking_date
    total_revenue avg_booking_value
"""


def dim_date(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the date dimension with fiscal periods and holidays."""
    return (
        open_warehouse(spark, warehouse_dir)
        .publish(CALENDAR, StarSchema(spark, data_dir).calendar)
        .drop(REFRESHED_AT)
    )


def dim_movie(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the movie dimension: one row per title."""
    return select_columns(
        open_warehouse(spark, warehouse_dir).publish(
            MOVIES, StarSchema(spark, data_dir).movies
        ),
        MOVIE_COLUMNS,
    )


def dim_venue(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the venue dimension: one row per venue ID."""
    return select_columns(
        open_warehouse(spark, warehouse_dir).publish(
            VENUES, StarSchema(spark, data_dir).venues
        ),
        VENUE_COLUMNS,
    )


def dim_pass_plan(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the pass plans, then apply pending price updates to the stored table."""
    with open_warehouse(spark, warehouse_dir).transaction() as transaction:
        write_plans(transaction, read_input(spark, data_dir, "pass_plans"))
        return update_plan_prices(
            transaction, read_input(spark, data_dir, "plan_price_updates")
        )


def dim_benefit_type(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate and load the benefit types, then set the snack discount's nominal usage limit in the stored table."""
    with open_warehouse(spark, warehouse_dir).transaction() as transaction:
        write_benefit_types(transaction, read_input(spark, data_dir, "benefit_types"))
        return update_usage_limit(transaction, SNACK_BENEFIT_ID, NOMINAL_SNACK_LIMIT)
