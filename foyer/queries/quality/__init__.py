"""Data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from foyer.operators import quality
from foyer.queries.base import StarSchema


def booking_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report blank and duplicate booking IDs in the raw table and the excess revenue from duplicates."""
    return quality.find_booking_key_violations(StarSchema(spark, data_dir).bookings)


def shared_pass_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passes used by multiple customers, which cause join fan-out in the redemption fact table."""
    return quality.find_shared_passes(StarSchema(spark, data_dir).facts)


def fact_orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize row counts and revenue for facts with no matching customer, venue, date or movie."""
    star = StarSchema(spark, data_dir)
    return quality.summarize_orphaned_facts(star.keyed_facts, star.movies)


def venue_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count venues with a missing name, city, type or coordinates."""
    return quality.profile_venue_nulls(StarSchema(spark, data_dir).venues)


def pass_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pass discounts that violate the plan's limits, minimums or validity period."""
    star = StarSchema(spark, data_dir)
    return quality.find_pass_rule_violations(star.facts, star.plans)
