"""Audits that read back the written tables to verify that a build is complete."""

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from foyer.functions.conditions import null_as_false
from foyer.functions.dates import day
from foyer.functions.numbers import cast_to_total_type, sum_or_zero
from foyer.functions.text import quoted
from foyer.operators.frames import aggregate, assign, project
from foyer.operators.marts.movies import IS_SCREENING
from foyer.plans import names
from foyer.sources.warehouse import Snapshot

# A table's control total is the sum of the first of these columns that it contains.
CONTROL_COLUMNS = (
    "total_amount",
    "total_revenue",
    "lifetime_revenue",
    "total_discounts_given",
    "discount_amount",
)

# Unique keys per table, which Parquet cannot enforce. Resent bookings and shared passes cause duplicate fact keys;
# a dimension's surrogate key can only be duplicated by a hash collision.
DECLARED_KEYS = {
    names.RAW: ["row_id", "booking_id"],
    names.CALENDAR: ["date_key", "full_date"],
    names.PLANS: ["pass_plan_key"],
    names.BENEFIT_TYPES: ["benefit_type_key", "benefit_type_id"],
    names.CUSTOMERS: ["customer_key", "customer_id", "customer_id, version_number"],
    names.MOVIES: ["movie_key", "movie_id"],
    names.VENUES: ["venue_key", "venue_id"],
    names.FACTS: ["booking_id"],
    names.SUBSCRIPTIONS: ["subscription_key"],
    names.REDEMPTIONS: ["redemption_key"],
}


def compute_control_totals(snapshot: Snapshot, tables: Iterable[str]) -> DataFrame:
    """Return each table's row count and the sum of its main amount column."""
    return _union_all(_compute_table_totals(snapshot, name) for name in tables)


def reconcile_revenue(snapshot: Snapshot, as_of: date) -> DataFrame:
    """Report whether each mart's revenue plus the revenue it intentionally excludes equals total fact revenue."""
    date_filter = f"booking_date_key IS NOT NULL AND booking_date <= {day(as_of)}"
    mart_filters = {
        names.CUSTOMER_METRICS: "customer_id IS NOT NULL",
        names.REVENUE_DAILY: date_filter,
        names.VENUE_PERFORMANCE: "venue_id IS NOT NULL",
        names.VENUE_DAYS: "booked_venue_id IS NOT NULL",
        names.MOVIE_ANALYTICS: null_as_false(IS_SCREENING),
        names.BOOKING_TRENDS: "customer_id IS NOT NULL AND booking_date_key IS NOT NULL",
        names.COHORTS: "customer_id IS NOT NULL",
        names.PASS_DAILY: date_filter,
    }
    exclusion_structs = ", ".join(
        f"struct({quoted(name)} AS mart_name, count_if(NOT ({condition})) AS excluded_rows, "
        f"{sum_or_zero(f'if({condition}, NULL, total_amount)')} AS excluded_revenue)"
        for name, condition in mart_filters.items()
    )
    fact_totals = project(
        snapshot.read(names.FACTS),
        fact_revenue=sum_or_zero("total_amount"),
        marts=f"array({exclusion_structs})",
    )
    mart_totals = compute_control_totals(snapshot, mart_filters)
    mart_totals = project(
        mart_totals,
        "row_count",
        mart_name="table_name",
        mart_revenue="coalesce(control_total, 0)",
    )
    return project(
        mart_totals.join(
            fact_totals.selectExpr("fact_revenue", "inline(marts)"), "mart_name"
        ),
        *"mart_name row_count mart_revenue fact_revenue excluded_rows excluded_revenue".split(),
        balanced="mart_revenue + excluded_revenue = fact_revenue",
    )


def build_duplicate_key_report(snapshot: Snapshot) -> DataFrame:
    """Count duplicate key values and surplus rows for each declared key of the stored tables."""
    return _union_all(
        project(
            aggregate(snapshot.read(name), key.split(", "), size="count(*)"),
            table_name=quoted(name),
            key_column=quoted(key),
            row_count=sum_or_zero("size"),
            repeated_keys="count_if(size > 1)",
            surplus_rows=sum_or_zero("size - 1"),
        )
        for name, keys in DECLARED_KEYS.items()
        if name in snapshot.tables
        for key in keys
    )


def build_customer_report(snapshot: Snapshot) -> DataFrame:
    """Return the customer dimension with `fact_rows` and the mart's `lifetime_revenue` set on current versions."""
    fact_counts = aggregate(
        snapshot.read(names.FACTS), ["customer_id"], fact_rows="count(*)"
    )
    revenues = snapshot.read(names.CUSTOMER_METRICS).select(
        "customer_id", "lifetime_revenue"
    )
    customers = (
        snapshot.read(names.CUSTOMERS)
        .join(fact_counts, "customer_id", "left")
        .join(revenues, "customer_id", "left")
    )
    metric_exprs = {
        "fact_rows": "coalesce(fact_rows, 0)",
        "lifetime_revenue": "lifetime_revenue",
    }
    return assign(
        customers,
        **{name: f"if(is_current, {sql}, NULL)" for name, sql in metric_exprs.items()},
    )


def _compute_table_totals(snapshot: Snapshot, name: str) -> DataFrame:
    df = snapshot.read(name)
    total_expr = next(
        (f"sum({column})" for column in CONTROL_COLUMNS if column in df.columns), "NULL"
    )
    return project(
        df,
        table_name=quoted(name),
        row_count="count(*)",
        control_total=cast_to_total_type(total_expr),
    )


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)
