"""The pass mart: one row per subscriber and pass.

Several columns share a name with the subscription fact but are defined differently. Here, discounts and bookings are
aggregated per pass rather than per holder, only catalogue benefits are counted, utilization is capped at 100%, and
bookings per week are based on elapsed days.
"""

from datetime import date

from pyspark.sql import DataFrame

from foyer.functions.categories import IS_MOVIE, IS_RESTAURANT, IS_SNACK_ORDER
from foyer.functions.conditions import (
    case_when_label,
    null_as_false,
    at_least_two_positive,
)
from foyer.functions.dates import day
from foyer.functions.numbers import (
    cast_to_total_type,
    capped_percent,
    float_mean,
    ratio,
    sum_or_zero,
)
from foyer.functions.text import quoted
from foyer.operators.dimensions.customers import current_customers
from foyer.operators.facts.bookings import filter_pass_bookings
from foyer.operators.facts.redemptions import redemptions, with_benefit_type
from foyer.operators.facts.subscriptions import (
    ALLOWANCES,
    PASS_BENEFITS,
    REACHED_BOTH_LIMITS,
    profit_columns,
    status_columns,
)
from foyer.operators.frames import DistinctCount, aggregate, project, summarize
from foyer.operators.joins import lookup_join
from foyer.operators.marts import measures

# Inclusive usage bounds, as fractions of the combined allowance, for flagging a subscriber as casual.
CASUAL_FROM, CASUAL_TO = 0.5, 0.8

SUBSCRIPTION_COLUMNS = """
    subscription_key subscription_id customer_key customer_id pass_plan_name pass_plan_price pass_plan_validity_days
    pass_revenue purchase_date purchase_year purchase_month_name start_date end_date cohort_month cohort_quarter
    movie_benefits_used dining_benefits_used snack_benefits_used total_benefits_redeemed movie_benefit_limit
    dining_benefit_limit
""".split()

HAS_BENEFIT_TYPE = "benefit_type_key IS NOT NULL"
CATEGORY_DISCOUNTS = {
    f"{name.lower()}_discounts_given": f"catalogue_category = {quoted(name)}"
    for name in PASS_BENEFITS
}
DISCOUNTS = {**CATEGORY_DISCOUNTS, "total_discounts_given": HAS_BENEFIT_TYPE}


def segment_subscribers(subscriptions: DataFrame) -> DataFrame:
    """Filter to subscriptions with a customer, and add capped utilization and a usage segment."""
    total_used, total_limit = ALLOWANCES["overall"]
    meets_casual_threshold = f"{total_used} >= {CASUAL_FROM} * {total_limit}"
    return project(
        subscriptions.filter("customer_id IS NOT NULL"),
        *SUBSCRIPTION_COLUMNS,
        snack_benefit_limit="int(NULL)",
        **{
            f"{name}_utilization_pct": capped_percent(used, limit)
            for name, (used, limit) in ALLOWANCES.items()
        },
        customer_type=case_when_label(
            {"Power User": REACHED_BOTH_LIMITS, "Casual User": meets_casual_threshold},
            "Underutilizer",
        ),
        is_power_user=REACHED_BOTH_LIMITS,
        is_casual_user=null_as_false(
            f"{meets_casual_threshold} AND {total_used} <= {CASUAL_TO} * {total_limit}"
        ),
        is_underutilizer=null_as_false(f"NOT {meets_casual_threshold}"),
    )


def aggregate_redemptions_by_pass(
    facts: DataFrame, benefit_types: DataFrame
) -> DataFrame:
    """Return the redeemed discounts, first and last redemption dates, and first benefit type for each pass."""
    first_catalogue_redemption = f"min(struct(booking_date, row_id, catalogue_category)) FILTER (WHERE {HAS_BENEFIT_TYPE})"
    passes = aggregate(
        with_benefit_type(redemptions(facts), benefit_types),
        ["subscription_id"],
        **{
            name: f"sum(discount_amount) FILTER (WHERE {condition})"
            for name, condition in DISCOUNTS.items()
        },
        first_redemption_date="min(booking_date)",
        last_redemption_date=f"max(booking_date) FILTER (WHERE {HAS_BENEFIT_TYPE})",
        first_listed=first_catalogue_redemption,
    )
    first_benefit_type = "if(first_listed.booking_date = first_redemption_date, first_listed.catalogue_category, NULL)"
    return project(passes, "*", first_benefit_type=first_benefit_type).drop(
        "first_listed"
    )


def aggregate_bookings_by_pass(facts: DataFrame) -> DataFrame:
    """Return the booking counts, spend and number of `holders` for each pass."""
    return summarize(
        project(filter_pass_bookings(facts), "*", holder="coalesce(customer_id, '')"),
        ["subscription_id"],
        total_bookings=measures.BOOKINGS,
        movie_bookings=DistinctCount("booking_id", IS_MOVIE),
        dining_bookings=DistinctCount("booking_id", IS_RESTAURANT),
        snack_bookings=DistinctCount("booking_id", IS_SNACK_ORDER),
        total_spend_during_pass=sum_or_zero("total_amount"),
        avg_booking_value=f"coalesce({float_mean('total_amount')}, 0)",
        holders=DistinctCount("holder"),
    )


def pass_performance(
    subscriptions: DataFrame,
    facts: DataFrame,
    customers: DataFrame,
    benefit_types: DataFrame,
    as_of: date,
) -> DataFrame:
    """Compare each subscriber's pass revenue with redeemed discounts, and add segment, timing and booking metrics.

    Discounts reconcile with the redemption fact, which repeats each redemption of a shared pass once per holder.
    Here they are multiplied by the holder count instead of being summed over those duplicate rows.
    """
    redemption_totals = aggregate_redemptions_by_pass(facts, benefit_types)
    passes = aggregate_bookings_by_pass(facts).join(
        redemption_totals.hint("merge"), "subscription_id", "left"
    )
    scaled_discounts = {
        name: cast_to_total_type(f"coalesce({name} * int(holders), 0)")
        for name in DISCOUNTS
    }
    passes = project(
        passes,
        **{
            name: scaled_discounts.get(name, name)
            for name in passes.columns
            if name != "holders"
        },
    )
    profiles = current_customers(customers, "customer_name", "customer_city")
    subscribers = lookup_join(
        segment_subscribers(subscriptions), profiles, ["customer_id"]
    )
    return project(
        lookup_join(subscribers, passes, ["subscription_id"]),
        "*",
        **profit_columns("total_discounts_given"),
        is_multi_category=at_least_two_positive(CATEGORY_DISCOUNTS),
        **_timing_columns(),
        **reporting_date_columns(as_of),
    )


def compute_redemption_timing(
    subscriptions: DataFrame, facts: DataFrame, benefit_types: DataFrame
) -> DataFrame:
    """Compute first and last redemption timing without the cost of the full mart's other joins."""
    redemption_totals = aggregate_redemptions_by_pass(facts, benefit_types)
    return project(
        lookup_join(
            segment_subscribers(subscriptions), redemption_totals, ["subscription_id"]
        ),
        "*",
        **_timing_columns(),
    )


def summarize_subscriber_bookings(
    subscriptions: DataFrame, facts: DataFrame, as_of: date
) -> DataFrame:
    """Compute booking counts, spend and bookings per week without the cost of the full mart's other joins."""
    subscriber_bookings = lookup_join(
        segment_subscribers(subscriptions),
        aggregate_bookings_by_pass(facts),
        ["subscription_id"],
    )
    return project(subscriber_bookings, "*", **reporting_date_columns(as_of))


def reporting_date_columns(as_of: date) -> dict[str, str]:
    """Return the column expressions that depend on the reporting date."""
    elapsed_days = f"datediff(least(end_date, {day(as_of)}), start_date)"
    return {
        **status_columns(as_of, not_started="Future"),
        "bookings_per_week": ratio("7 * total_bookings", elapsed_days),
    }


def _timing_columns() -> dict[str, str]:
    return {
        "days_to_first_redemption": "datediff(first_redemption_date, start_date)",
        "days_to_last_redemption": "datediff(last_redemption_date, start_date)",
        "redemption_span_days": "datediff(last_redemption_date, first_redemption_date)",
    }
