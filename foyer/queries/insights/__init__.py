"""Approximate aggregations, account linking and machine learning models."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from foyer.operators.accounts import link_accounts
from foyer.operators.dimensions.calendar import CALENDAR_START
from foyer.operators.models import churn, forecast, segments
from foyer.operators.reports import estimates
from foyer.queries.base import REPORTING_DATE, StarSchema

FORECAST_DAYS = 28


def approx_unique_customers_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer counts by venue and month, including all subtotals."""
    return estimates.estimate_customers_by_venue_and_month(
        StarSchema(spark, data_dir).facts
    )


def approx_active_customers_daily(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Estimate distinct customer counts over trailing 7-day and 30-day windows for each day."""
    return estimates.estimate_active_customers(
        StarSchema(spark, data_dir).facts, CALENDAR_START, as_of
    )


def approx_booking_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of booking value by month and category."""
    return estimates.estimate_booking_value_percentiles(
        StarSchema(spark, data_dir).facts
    )


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by a shared pass, email address or phone number."""
    return link_accounts(StarSchema(spark, data_dir).bookings)


def customer_churn_model(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Score churn risk at a cutoff 90 days before `as_of` and return the predictions with actual outcomes."""
    return churn.predict_churn(
        StarSchema(spark, data_dir).facts, as_of - timedelta(days=churn.HORIZON_DAYS)
    )


def customer_rfm_clusters(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Cluster customers into four segments by recency, frequency and monetary value (RFM)."""
    return segments.cluster_customers(StarSchema(spark, data_dir).facts, as_of)


def revenue_forecast(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return forecast and actual revenue for the four weeks up to `as_of`, training only on earlier data."""
    return forecast.revenue_forecast(
        StarSchema(spark, data_dir).facts,
        as_of - timedelta(days=FORECAST_DAYS),
        FORECAST_DAYS,
    )
