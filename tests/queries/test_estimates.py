"""Compare approximate aggregates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from foyer.queries import insights
from foyer.queries.statements import expected_sql
from tests.support.checks import assert_same_rows, run_sql


@pytest.fixture(params=["messy", "large sample"])
def data_dir(request, messy_dir, samples) -> str:
    return messy_dir if request.param == "messy" else str(samples / "sf0.1")


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (insights.approx_unique_customers_rollup, "exact_customers_by_venue_and_month"),
        (insights.approx_active_customers_daily, "exact_active_customers"),
    ],
)
def test_approx_customer_counts_are_within_tolerance_and_row_counts_are_exact(
    spark, data_dir, job, statement
):
    exact_table = run_sql(expected_sql(statement), data_dir)
    approx_df = job(spark, data_dir)
    groups = exact_table.drop_columns("customers")
    assert_same_rows(approx_df, groups)

    exact_counts = {
        tuple(row[name] for name in groups.column_names): row["customers"]
        for row in exact_table.to_pylist()
    }
    for row in approx_df.collect():
        exact_count = exact_counts[tuple(row[name] for name in groups.column_names)]
        assert abs(row.approx_customers - exact_count) <= (
            max(0.05 * exact_count, 2) if exact_count else 0
        )


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    groups = run_sql(expected_sql("sorted_booking_values"), data_dir).to_pylist()
    amounts_by_group = {
        (group["booking_month"], group["booking_category"]): group["amounts"]
        for group in groups
    }
    approx_rows = insights.approx_booking_value_percentiles(spark, data_dir).collect()

    assert len(approx_rows) == len(groups)
    for row in approx_rows:
        amounts = amounts_by_group[row.booking_month, row.booking_category]
        rank_tolerance = 0.005 * len(amounts) + 1
        assert row.booking_rows == len(amounts)
        for value, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(amounts)
                <= max_rank + rank_tolerance
            )
