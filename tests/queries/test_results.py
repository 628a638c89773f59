"""Validate the built-in jobs against their reference SQL queries."""

import pytest
from pyspark.sql import DataFrameWriter

from foyer.queries.catalog import JOBS
from tests.support.checks import RESULT_SCHEMAS, get_physical_plan, format_schema

# These jobs have no exact SQL equivalent. test_estimates and test_models check their accuracy instead.
INEXACT_JOBS = {
    "approx_unique_customers_rollup",
    "approx_active_customers_daily",
    "approx_booking_value_percentiles",
    "customer_churn_model",
    "customer_rfm_clusters",
    "revenue_forecast",
}
SURROGATE_KEYS = {"customer_key", "venue_key", "movie_key"}


@pytest.mark.parametrize("job", sorted(INEXACT_JOBS))
def test_inexact_job_returns_expected_schema(spark, messy_dir, job):
    assert format_schema(JOBS[job](spark, messy_dir)) == RESULT_SCHEMAS[job]


@pytest.mark.parametrize(
    ("job", "most_scans"), [("fact_benefit_redemption", 3), ("venue_performance", 5)]
)
def test_raw_table_scan_count_is_within_limit(
    spark, messy_dir, monkeypatch, job, most_scans
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan(writer, *args, **options):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    JOBS[job](spark, messy_dir)
    assert 0 < "".join(plans).count("/bookings.parquet]") <= most_scans
