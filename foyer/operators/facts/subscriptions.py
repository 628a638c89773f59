"""The subscription fact table.

Pass sales are not recorded separately, so the purchase date is inferred from a customer's first booking with the
pass. A pass shared by multiple customers produces one row per holder.
"""

from datetime import date

from pyspark.sql import DataFrame

from foyer.functions.categories import IS_CINEMA, IS_RESTAURANT, IS_SNACK_ORDER
from foyer.functions.conditions import (
    case_when_label,
    null_as_false,
    at_least_two_positive,
)
from foyer.functions.dates import day, month_start
from foyer.functions.keys import digest_id, surrogate_key
from foyer.functions.numbers import (
    add_amounts,
    cast_to_total_type,
    mean,
    percent,
    ratio,
    sum_or_zero,
)
from foyer.operators.dimensions.calendar import with_date_key
from foyer.operators.dimensions.passes import NOMINAL_SNACK_LIMIT, with_current_plan
from foyer.operators.facts.bookings import filter_pass_bookings
from foyer.operators.frames import aggregate, project
from foyer.operators.joins import lookup_join
from foyer.operators.ordering import first_row_per_key, over

PASS_HOLDER_KEY = ("subscription_id", "customer_id")

# Maps each pass-only benefit to its discount column, in order of precedence.
PASS_BENEFITS = {
    "Movie": "pass_ticket_discount",
    "Dining": "pass_dining_voucher",
    "Snack": "pass_snack_discount",
}
USAGE_MEASURES = {
    f"{benefit.lower()}_benefits_used": f"count_if({column} > 0)"
    for benefit, column in PASS_BENEFITS.items()
}
DISCOUNT_MEASURES = {
    f"{benefit.lower()}_discounts_given": sum_or_zero(column)
    for benefit, column in PASS_BENEFITS.items()
}

# Maps each allowance to its (usage, limit) expressions. Snacks are unlimited, so they have no utilization rate.
ALLOWANCES = {
    "movie": ("movie_benefits_used", "movie_benefit_limit"),
    "dining": ("dining_benefits_used", "dining_benefit_limit"),
    "overall": (
        "(movie_benefits_used + dining_benefits_used)",
        "(bigint(movie_benefit_limit) + dining_benefit_limit)",
    ),
}
REACHED_BOTH_LIMITS = null_as_false(
    "movie_benefits_used >= movie_benefit_limit AND dining_benefits_used >= dining_benefit_limit"
)


def subscription_activity(facts: DataFrame) -> DataFrame:
    """Aggregate benefit usage, discounts, bookings and spend per pass and holder."""
    return aggregate(
        filter_pass_bookings(facts),
        PASS_HOLDER_KEY,
        start_date="min(booking_date)",
        last_redemption_date="max(booking_date)",
        **USAGE_MEASURES,
        **DISCOUNT_MEASURES,
        restaurant_discounts_given=sum_or_zero("restaurant_instant_discount"),
        total_bookings="count(DISTINCT booking_id)",
        movie_bookings=f"count_if({IS_CINEMA})",
        dining_bookings=f"count_if({IS_RESTAURANT})",
        snack_bookings=f"count_if({IS_SNACK_ORDER} AND snack_amount > 0)",
        total_spend_during_pass=sum_or_zero("total_amount"),
        avg_booking_value=mean("coalesce(total_amount, 0.00)"),
        payment_method="max(payment_method)",
        source_file="max(source_file)",
    )


def subscriptions(facts: DataFrame, plans: DataFrame, as_of: date) -> DataFrame:
    """Derive each holder's validity period, status, profit and utilization from their activity and the current plan."""
    activity_with_plan = project(
        with_current_plan(subscription_activity(facts), plans),
        "*",
        pass_plan_key="plan.pass_plan_key",
        pass_plan_name="plan.plan_name",
        pass_plan_price="plan.plan_price",
        pass_plan_validity_days="plan.validity_days",
        movie_benefit_limit="plan.movie_benefit_limit",
        dining_benefit_limit="plan.dining_benefit_limit",
        snack_benefit_limit=f"if(plan.snack_is_unlimited, NULL, {NOMINAL_SNACK_LIMIT})",
        pass_revenue="plan.plan_price",
        end_date="date_add(start_date, plan.validity_days)",
        total_dining_discounts=add_amounts(
            "dining_discounts_given", "restaurant_discounts_given"
        ),
        total_discounts_given=add_amounts(
            *DISCOUNT_MEASURES, "restaurant_discounts_given"
        ),
        total_benefits_redeemed=" + ".join(USAGE_MEASURES),
    )
    is_casual = "total_benefits_redeemed IN (1, 2)"
    is_underutilizer = "total_benefits_redeemed = 0"
    customer_types = {
        "Power User": REACHED_BOTH_LIMITS,
        "Casual User": is_casual,
        "Underutilizer": is_underutilizer,
    }
    return project(
        activity_with_plan.drop("plan"),
        "*",
        subscription_key=surrogate_key("subscription_id"),
        customer_key=surrogate_key("customer_id"),
        purchase_date="start_date",
        purchase_year="year(start_date)",
        purchase_month_name="monthname(start_date)",
        cohort_month=month_start("start_date"),
        cohort_quarter="trunc(start_date, 'QUARTER')",
        **status_columns(as_of),
        **profit_columns("total_discounts_given"),
        **{
            f"{name}_utilization_pct": percent(usage, limit)
            for name, (usage, limit) in ALLOWANCES.items()
        },
        customer_type=case_when_label(customer_types, otherwise="Regular User"),
        is_power_user=REACHED_BOTH_LIMITS,
        is_casual_user=is_casual,
        is_underutilizer=is_underutilizer,
        is_multi_category=at_least_two_positive(USAGE_MEASURES),
        bookings_per_week=ratio("7 * total_bookings", "pass_plan_validity_days"),
        # Any booking with the pass counts as a redemption here, so the first redemption falls on the purchase date.
        first_redemption_date="start_date",
        days_to_first_redemption="0",
        days_to_last_redemption="datediff(last_redemption_date, start_date)",
        redemption_span_days="datediff(last_redemption_date, start_date)",
        payment_status="'Paid'",
        transaction_id=digest_id("TXN_", "subscription_id", 10),
    )


def status_columns(as_of: date, not_started: str = "Pending") -> dict[str, str]:
    """Return status column expressions as of the reporting date, based on `start_date` and `end_date`."""
    reporting_date = day(as_of)
    is_active = f"start_date <= {reporting_date} AND {reporting_date} <= end_date"
    return {
        "subscription_status": case_when_label(
            {not_started: f"{reporting_date} < start_date", "Active": is_active},
            "Expired",
        ),
        "is_active": is_active,
        "is_expired": f"end_date < {reporting_date}",
        "days_since_purchase": f"datediff({reporting_date}, start_date)",
        "days_until_expiry": f"greatest(datediff(end_date, {reporting_date}), 0)",
    }


def profit_columns(discounts: str) -> dict[str, str]:
    """Return expressions for `pass_revenue` net of the given discounts and for the discount-to-revenue ratio."""
    return {
        "net_revenue_impact": cast_to_total_type(f"pass_revenue - {discounts}"),
        "discount_to_revenue_ratio": percent(discounts, "pass_revenue"),
    }


def with_first_benefit(subscriptions_df: DataFrame, facts: DataFrame) -> DataFrame:
    """Add `first_benefit_type`, the benefit used on the pass's earliest booking across all holders."""
    first_bookings = first_row_per_key(
        filter_pass_bookings(facts), ["subscription_id"], "booking_date, row_id"
    )
    benefit_expr = case_when_label(
        {benefit: f"{column} > 0" for benefit, column in PASS_BENEFITS.items()}
    )
    return lookup_join(
        subscriptions_df,
        project(first_bookings, "subscription_id", first_benefit_type=benefit_expr),
        ["subscription_id"],
    )


def fact_pass_subscription(
    facts: DataFrame, plans: DataFrame, calendar: DataFrame, as_of: date
) -> DataFrame:
    """Build one fact row per pass and holder, including the first benefit type and date keys."""
    df = with_first_benefit(subscriptions(facts, plans, as_of), facts)
    df = with_date_key(with_date_key(df, calendar, "start_date"), calendar, "end_date")
    return project(df, "*", purchase_date_key="start_date_key")


def summarize_repurchases(subscriptions_df: DataFrame) -> DataFrame:
    """Summarize pass purchases per customer, including the longest gap between consecutive purchases."""
    daily_purchases = aggregate(
        subscriptions_df.filter("customer_id IS NOT NULL"),
        ["customer_id", "start_date"],
        passes="count(*)",
    )
    previous_start_date = f"lag(start_date) {over(['customer_id'], 'start_date')}"
    return aggregate(
        project(
            daily_purchases, "*", gap=f"datediff(start_date, {previous_start_date})"
        ),
        ["customer_id"],
        total_pass_purchases="sum(passes)",
        is_repeat_pass_buyer="sum(passes) > 1",
        first_purchase_date="min(start_date)",
        last_purchase_date="max(start_date)",
        longest_gap_days="if(sum(passes) > 1, coalesce(max(gap), 0), NULL)",
    )
