"""The retention mart: monthly activity of customer cohorts, defined by first booking month."""

from pyspark.sql import DataFrame

from foyer.functions.dates import month_diff
from foyer.functions.numbers import PERCENT_TYPE, cast_to_total_type, percent, ratio
from foyer.operators.frames import aggregate, project
from foyer.operators.joins import lookup_join
from foyer.operators.marts.corrections import AdditiveMeasures
from foyer.operators.ordering import over

CELL_KEY = ("cohort_month", "activity_month")
TOTALS = AdditiveMeasures(
    CELL_KEY,
    counts=("active_customers", "total_bookings"),
    sums={"total_revenue": "priced_rows"},
)


def customer_cohorts(facts: DataFrame) -> DataFrame:
    """Build one row per cohort and activity month, with retention and per-customer metrics."""
    return with_cohort_rates(aggregate_cohort_totals(facts))


def aggregate_cohort_totals(facts: DataFrame) -> DataFrame:
    """Aggregate active customers, bookings and revenue per cohort and activity month."""
    customer_facts = project(
        facts.filter("customer_id IS NOT NULL"), "*", activity_month="booking_month"
    )
    monthly_totals = aggregate(
        customer_facts,
        ["customer_id", "activity_month"],
        revenue="sum(total_amount)",
        priced="count(total_amount)",
    )
    activity = aggregate(
        project(
            monthly_totals,
            "*",
            cohort_month="min(activity_month) OVER (PARTITION BY customer_id)",
        ),
        CELL_KEY,
        active_customers="count(*)",
        total_revenue=cast_to_total_type("sum(revenue)"),
        priced_rows="sum(priced)",
    )
    # A restated booking can belong to two customers, so booking counts are not additive across customers.
    cohorts = aggregate(
        customer_facts, ["customer_id"], cohort_month="min(activity_month)"
    )
    booking_counts = aggregate(
        lookup_join(customer_facts, cohorts, ["customer_id"]),
        CELL_KEY,
        total_bookings="count(DISTINCT booking_id)",
    )
    return activity.join(booking_counts.hint("merge"), list(CELL_KEY), "left").select(
        *CELL_KEY, *TOTALS.measures
    )


def with_cohort_rates(cohort_totals: DataFrame) -> DataFrame:
    """Add cohort attributes, the retention rate and per-customer metrics to the cohort totals."""
    # Every customer is active in their first month, so that month's active customer count is the cohort size.
    totals_with_size = project(
        cohort_totals,
        "*",
        cohort_size=f"first(active_customers) {over(['cohort_month'], 'activity_month')}",
    )
    return project(
        totals_with_size,
        "*",
        cohort_year="year(cohort_month)",
        cohort_month_name="monthname(cohort_month)",
        months_since_first=month_diff("cohort_month", "activity_month"),
        retention_rate_pct=percent("active_customers", "cohort_size", PERCENT_TYPE),
        bookings_per_customer=ratio("total_bookings", "active_customers"),
        revenue_per_customer=ratio("total_revenue", "active_customers"),
    )
