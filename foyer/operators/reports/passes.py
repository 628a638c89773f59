"""Reports on pass revenue, costs and impact on booking behavior."""

from datetime import date

from pyspark.sql import DataFrame

from foyer.functions.dates import day, month_start
from foyer.functions.numbers import (
    PRECISE_RATING_TYPE,
    PERCENT_TYPE,
    TOTAL_TYPE,
    cast_to_total_type,
    mean,
    percent,
    ratio,
    sum_or_zero,
)
from foyer.functions.text import quoted
from foyer.operators.dimensions.customers import current_customers
from foyer.operators.dimensions.passes import with_current_plan
from foyer.operators.facts.bookings import filter_pass_bookings
from foyer.operators.facts.redemptions import BENEFITS, redemptions, with_benefit_type
from foyer.operators.facts.subscriptions import PASS_HOLDER_KEY
from foyer.operators.frames import aggregate, project, summarize
from foyer.operators.joins import lookup_join
from foyer.operators.marts import measures
from foyer.operators.ordering import Ranking, running_total, with_ranks
from foyer.sources.scratch import materialize


def summarize_revenue_and_subscribers(
    subscriptions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return a single row with passes sold, pass revenue and subscriber share. Shared passes are counted once."""
    passes = aggregate(
        subscriptions,
        ["subscription_id"],
        price="max(pass_revenue)",
        active="bool_or(is_active)",
    )
    totals = project(
        passes,
        subscriptions="count(*)",
        active_subscriptions="count_if(active)",
        pass_revenue=cast_to_total_type(sum_or_zero("price")),
    ).withColumns(
        {
            "subscribers": subscriptions.selectExpr(
                "count(DISTINCT customer_id)"
            ).scalar(),
            "customers": current_customers(customers).selectExpr("count(*)").scalar(),
        }
    )
    return project(
        totals, "*", subscriber_pct=percent("subscribers", "customers", PERCENT_TYPE)
    )


def rank_cities_by_adoption(customers: DataFrame, facts: DataFrame) -> DataFrame:
    """Rank cities by the share of their customers who have held a pass."""
    customer_cities = current_customers(customers, "customer_city")
    pass_holders = lookup_join(
        filter_pass_bookings(facts).select(*PASS_HOLDER_KEY).distinct(),
        customer_cities,
        ["customer_id"],
        how="inner",
    )
    subscriber_counts = aggregate(
        pass_holders,
        ["customer_city"],
        subscribers="count(DISTINCT customer_id)",
        subscriptions="count(DISTINCT subscription_id)",
    )
    cities = lookup_join(
        aggregate(customer_cities, ["customer_city"], customers="count(*)"),
        subscriber_counts,
        ["customer_city"],
    ).fillna(0)
    cities = project(
        cities, "*", adoption_pct=percent("subscribers", "customers", PERCENT_TYPE)
    )
    return with_ranks(materialize(cities), adoption_rank=Ranking("adoption_pct"))


def summarize_benefit_usage(facts: DataFrame, benefit_types: DataFrame) -> DataFrame:
    """Summarize usage and discount cost for the four benefits, ranked by redemption count."""
    usage = aggregate(
        redemptions(facts),
        ["benefit_category", "benefit_type_id"],
        redemptions="count(*)",
        subscriptions="count(DISTINCT subscription_id)",
        customers="count(DISTINCT customer_id)",
        total_discount="sum(discount_amount)",
        avg_discount=mean("discount_amount"),
    )
    return project(
        with_benefit_type(usage, benefit_types),
        *"benefit_category benefit_name redemptions subscriptions customers total_discount avg_discount".split(),
        usage_rank="rank() OVER (ORDER BY redemptions DESC)",
    )


def compute_pass_roi(facts: DataFrame, plans: DataFrame) -> DataFrame:
    """Compute ROI from pass revenue and pass-only discounts, by purchase month."""
    passes = aggregate(
        filter_pass_bookings(facts),
        ["subscription_id"],
        cohort_month=month_start("min(booking_date)"),
        discounts="sum(total_pass_savings)",
        spend=sum_or_zero("total_amount"),
    )
    monthly_totals = aggregate(
        project(with_current_plan(passes, plans), "*", price="plan.plan_price"),
        ["cohort_month"],
        passes="count(*)",
        pass_revenue=cast_to_total_type("sum(price)"),
        total_discounts=cast_to_total_type("sum(discounts)"),
        booking_revenue=cast_to_total_type("sum(spend)"),
        loss_making="count_if(discounts > price)",
    )
    net_revenue = cast_to_total_type("pass_revenue - total_discounts")
    return project(
        monthly_totals,
        "*",
        net_revenue_impact=net_revenue,
        roi_pct=percent(net_revenue, "total_discounts"),
        loss_making_passes="loss_making",
    ).drop("loss_making")


def summarize_daily_subscriptions(
    facts: DataFrame, plans: DataFrame, calendar: DataFrame, as_of: date
) -> DataFrame:
    """Summarize new, lapsed and active passes and benefit redemptions for each calendar day through `as_of`.

    Each pass, shared or not, emits one event on its start date and one on the day after it ends. Active passes are
    a running total of the daily net change, which avoids a range join between passes and the calendar.
    """
    passes = with_current_plan(
        aggregate(
            filter_pass_bookings(facts), ["subscription_id"], starts="min(booking_date)"
        ),
        plans,
    )
    lapse_date = "date_add(starts, greatest(plan.validity_days + 1, 0))"
    pass_events = passes.selectExpr(
        f"stack(2, starts, 'sold', plan.plan_price, {lapse_date}, 'lapsed', NULL) AS (report_date, entry, price)"
    )
    redemption_events = project(
        redemptions(facts),
        "discount_amount",
        report_date="booking_date",
        entry="benefit_category",
    )
    date_spine = project(calendar, report_date="full_date", entry="'calendar'")
    daily_totals = aggregate(
        pass_events.unionByName(
            redemption_events, allowMissingColumns=True
        ).unionByName(date_spine, allowMissingColumns=True),
        ["report_date"],
        on_calendar="bool_or(entry = 'calendar')",
        new_passes="count_if(entry = 'sold')",
        lapsed_passes="count_if(entry = 'lapsed')",
        pass_sales=sum_or_zero("price"),
        redemptions="count(discount_amount)",
        **{
            f"{benefit.category.lower().replace(' ', '_')}_redemptions": f"count_if(entry = {quoted(benefit.category)})"
            for benefit in BENEFITS
        },
        discounts_redeemed=sum_or_zero("discount_amount"),
    )
    daily_summary = project(
        daily_totals,
        "*",
        active_passes=running_total("new_passes - lapsed_passes", [], "report_date"),
    )
    return daily_summary.filter(f"on_calendar AND report_date <= {day(as_of)}").drop(
        "on_calendar"
    )


def compare_pass_vs_non_pass(facts: DataFrame, start: date, end: date) -> DataFrame:
    """Compare metrics for pass and non-pass bookings from `start` through `end`."""
    segment_metrics = summarize(
        project(
            facts.filter(f"booking_date BETWEEN {day(start)} AND {day(end)}"),
            "*",
            is_pass="has_pass_benefit",
        ),
        ["is_pass"],
        total_bookings=measures.BOOKINGS,
        unique_customers=measures.CUSTOMERS,
        total_revenue="sum(total_amount)",
        avg_booking_value=mean("total_amount"),
        avg_tickets=mean("quantity", TOTAL_TYPE),
        avg_rating=mean("rating", PRECISE_RATING_TYPE),
        cancelled=measures.CANCELLED_BOOKINGS,
    )
    return project(
        segment_metrics,
        "*",
        bookings_per_customer=ratio("total_bookings", "unique_customers"),
        cancellation_rate_pct=percent("cancelled", "total_bookings", PERCENT_TYPE),
    ).drop("cancelled")
