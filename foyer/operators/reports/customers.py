"""Reports on customer value and retention."""

from datetime import date

from pyspark.sql import DataFrame

from foyer.functions.dates import day, month_diff
from foyer.functions.numbers import (
    PERCENT_TYPE,
    cast_to_total_type,
    float_ratio,
    percent,
    sum_or_zero,
)
from foyer.operators.frames import aggregate, project, summarize
from foyer.operators.marts import measures
from foyer.operators.ordering import Ranking, running_total, with_ranks
from foyer.sources.scratch import materialize

SCORE_LEVELS = 5
DEMOGRAPHICS = ("customer_gender", "age_group", "loyalty_tier", "user_state")


def compute_rfm(facts: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's `recency_days`, `frequency` and `monetary` value from bookings through `as_of`."""
    return summarize(
        facts.filter(f"customer_id IS NOT NULL AND booking_date <= {day(as_of)}"),
        ["customer_id"],
        recency_days=f"datediff({day(as_of)}, max(booking_date))",
        frequency=measures.BOOKINGS,
        monetary=sum_or_zero("total_amount"),
    )


def build_rfm_matrix(facts: DataFrame, as_of: date) -> DataFrame:
    """Aggregate customers by recency, frequency and monetary quintile (5 is best). Ties get the same score."""
    rfm = materialize(compute_rfm(facts, as_of))
    rankings = {
        "recency": Ranking("recency_days", greatest_first=True),
        "frequency": Ranking("frequency", greatest_first=False),
        "monetary": Ranking("monetary", greatest_first=False),
    }
    ranked = with_ranks(
        rfm, **{f"{name}_rank": ranking for name, ranking in rankings.items()}
    )
    scored = project(
        ranked.withColumn("everyone", rfm.selectExpr("count(*)").scalar()),
        "*",
        **{
            f"{name}_score": f"int(1 + {SCORE_LEVELS} * ({name}_rank - 1) div everyone)"
            for name in rankings
        },
    )
    return aggregate(
        scored,
        [f"{name}_score" for name in rankings],
        customers="count(*)",
        total_bookings="sum(frequency)",
        total_revenue=cast_to_total_type("sum(monetary)"),
    )


def build_lifetime_value_histogram(
    metrics: DataFrame, bucket_width: int = 5000
) -> DataFrame:
    """Aggregate customers by status and lifetime revenue bucket."""
    buckets = aggregate(
        metrics,
        [
            "customer_status",
            f"bigint(floor(lifetime_revenue / {bucket_width})) * {bucket_width} AS bucket_start",
        ],
        customers="count(*)",
        total_revenue=cast_to_total_type("sum(lifetime_revenue)"),
    )
    share = float_ratio(
        "customers", "sum(customers) OVER (PARTITION BY customer_status)"
    )
    return project(buckets, "*", share_of_status=share)


def summarize_demographics(metrics: DataFrame) -> DataFrame:
    """Return the customer status distribution for each gender, age group, loyalty tier and state."""
    unpivoted = metrics.unpivot(
        ["customer_status", "total_bookings", "lifetime_revenue"],
        list(DEMOGRAPHICS),
        "attribute",
        "attribute_value",
    )
    status_totals = aggregate(
        unpivoted,
        ["attribute", "attribute_value", "customer_status"],
        customers="count(*)",
        total_bookings="sum(total_bookings)",
        total_revenue=cast_to_total_type("sum(lifetime_revenue)"),
    )
    segment_size = "sum(customers) OVER (PARTITION BY attribute, attribute_value)"
    return project(
        status_totals,
        "*",
        status_share_pct=percent("customers", segment_size, PERCENT_TYPE),
    )


def build_retention_curve(cohorts: DataFrame) -> DataFrame:
    """Aggregate retention by cohort age in months. A cohort counts at every age it has reached, even if inactive."""
    max_age = month_diff("cohort_month", "max(activity_month) OVER ()")
    # Explode each cohort's month-0 row to supply its size at every age. Each row adds activity only at its own age.
    cohort_ages = project(
        project(cohorts, "*", age_reached=max_age, is_first="months_since_first = 0"),
        "*",
        age="explode(if(is_first, sequence(0, age_reached), array(months_since_first)))",
    )
    totals_by_age = aggregate(
        cohort_ages,
        ["age"],
        cohorts="count_if(is_first)",
        eligible_customers="sum(cohort_size) FILTER (WHERE is_first)",
        active_customers=sum_or_zero(
            "if(age = months_since_first, active_customers, NULL)"
        ),
        total_revenue=cast_to_total_type(
            sum_or_zero("if(age = months_since_first, total_revenue, NULL)")
        ),
    ).withColumnRenamed("age", "months_since_first")
    revenue_per_customer = float_ratio("total_revenue", "eligible_customers")
    return project(
        totals_by_age,
        "*",
        retention_pct=float_ratio("100 * active_customers", "eligible_customers"),
        revenue_per_customer=revenue_per_customer,
        cumulative_revenue_per_customer=running_total(
            revenue_per_customer, [], "months_since_first"
        ),
    )
