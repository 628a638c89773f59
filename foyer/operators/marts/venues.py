"""The venue mart and the venue time series."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from foyer.functions.conditions import case_when_label
from foyer.functions.dates import day
from foyer.functions.numbers import (
    PRECISE_RATING_TYPE,
    MONEY_TYPE,
    PERCENT_TYPE,
    cast_to_total_type,
    capped_percent,
    mean,
    percent,
    ratio,
)
from foyer.operators.frames import DistinctCount, aggregate, assign, project, summarize
from foyer.operators.joins import anti_join
from foyer.operators.marts import measures
from foyer.operators.ordering import over
from foyer.operators.summaries import IncrementalSummary, union_sets

# Maximum days since the last booking for each venue status.
ACTIVITY_THRESHOLD_DAYS = {"Active": 30, "Low Activity": 90}

ATTRIBUTES = """
    venue_key venue_id venue_name venue_type venue_city venue_state venue_country venue_capacity total_screens
    seating_sections venue_categories latitude longitude venue_rating
""".split()

COUNTS = {
    "total_bookings": measures.BOOKINGS,
    "unique_customers": measures.CUSTOMERS,
    **measures.CATEGORY_BOOKINGS,
    "bookings_with_ratings": measures.RATED_BOOKINGS,
    "highly_rated_bookings": measures.HIGHLY_RATED_BOOKINGS,
    "cancelled_bookings": measures.CANCELLED_BOOKINGS,
    "pass_bookings": DistinctCount("booking_id", "has_pass_benefit"),
}
REVENUES = {
    **measures.CATEGORY_REVENUES,
    "pass_revenue": measures.revenue_where("has_pass_benefit"),
}

# Measures that default to 0 instead of null for venues without bookings.
TOTAL_COLUMNS = ("days_with_bookings", *COUNTS, *REVENUES)

VENUE_DAY_KEY = ("venue_id", "booking_date")
VENUE_DAY_INPUTS = """
    booking_date booked_venue_id booking_id customer_id is_cancelled quantity total_amount rating venue_capacity
""".split()


def venue_performance(venues: DataFrame, facts: DataFrame, as_of: date) -> DataFrame:
    """Return volume, revenue, capacity utilization, ratings and status per venue, including those without bookings."""
    return with_activity(venues, ACTIVITY_SUMMARY.of(facts), as_of)


def with_activity(venues: DataFrame, activity: DataFrame, as_of: date) -> DataFrame:
    """Build the venue mart from `ACTIVITY_SUMMARY` output, which has one row per trimmed venue ID with bookings."""
    venue_activity = project(
        venues, *ATTRIBUTES, venue_total_reviews="total_reviews"
    ).join(activity, "venue_id", "left")
    return project(
        assign(
            venue_activity,
            **{
                name: f"if(last_booking_date IS NULL, 0, {name})"
                for name in TOTAL_COLUMNS
            },
        ),
        "*",
        bookings_per_customer=ratio("total_bookings", "unique_customers"),
        revenue_per_booking=ratio("total_revenue", "total_bookings"),
        avg_tickets_per_booking=ratio("total_tickets_sold", "total_bookings"),
        avg_capacity_utilization_pct=_capacity_utilization(
            "total_tickets_sold", "venue_capacity * days_with_bookings"
        ),
        high_rating_pct=percent(
            "highly_rated_bookings", "bookings_with_ratings", PERCENT_TYPE
        ),
        cancellation_rate_pct=percent(
            "cancelled_bookings", "total_bookings", PERCENT_TYPE
        ),
        pass_penetration_pct=percent("pass_bookings", "total_bookings", PERCENT_TYPE),
        days_active=measures.BOOKING_SPAN_DAYS,
        **recency_columns(as_of),
    )


def recency_columns(as_of: date) -> dict[str, str]:
    """Return the column expressions that depend on the reporting date."""
    recency_days = f"datediff({day(as_of)}, last_booking_date)"
    status_conditions = {
        status: f"{recency_days} <= {limit}"
        for status, limit in ACTIVITY_THRESHOLD_DAYS.items()
    }
    status = case_when_label(
        {**status_conditions, "No Bookings": "last_booking_date IS NULL"},
        otherwise="Inactive",
    )
    return {"days_since_last_booking": recency_days, "venue_status": status}


def venue_daily_metrics(facts: DataFrame) -> DataFrame:
    """Return metrics per venue and booking date. Each window partition has at most one row per calendar day."""
    return project(_aggregate_venue_days(facts), "*", **_window_metrics())


def recompute_venue_days(
    existing: DataFrame, facts: DataFrame, changed_keys: DataFrame
) -> DataFrame:
    """Incrementally update the `existing` venue time series for the (venue, date) pairs in `changed_keys`.

    `facts` must contain all rows for those keys and no others. Unchanged days keep their totals, and only their 7-day
    revenue and capacity utilization are recomputed.
    """
    recomputed = _aggregate_venue_days(facts)
    return project(
        anti_join(existing, changed_keys, VENUE_DAY_KEY)
        .select(*recomputed.columns)
        .union(recomputed),
        "*",
        **_window_metrics(),
    )


def _filter_venue_facts(facts: DataFrame) -> DataFrame:
    return assign(
        facts.filter("booked_venue_id IS NOT NULL"), venue_id="booked_venue_id"
    )


def _aggregate_subtotals(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return aggregate(
        facts,
        keys,
        **REVENUES,
        total_revenue="sum(total_amount)",
        amounts="count(total_amount)",
        tickets="sum(quantity)",
        rating_points="sum(rating)",
        ratings="count(rating)",
        days="collect_set(booking_date)",
    )


def _merge_subtotals(subtotals: DataFrame) -> DataFrame:
    return aggregate(
        subtotals,
        ["venue_id"],
        **{
            name: cast_to_total_type(f"sum({name})")
            for name in (*REVENUES, "total_revenue")
        },
        first_booking_date="min(array_min(days))",
        last_booking_date="max(array_max(days))",
        days_with_bookings=f"bigint(size({union_sets('days')}))",
        avg_booking_value=ratio(
            cast_to_total_type("sum(total_revenue)"), "sum(amounts)", MONEY_TYPE
        ),
        total_tickets_sold="sum(tickets)",
        avg_customer_rating=ratio(
            cast_to_total_type("sum(rating_points)"),
            "sum(ratings)",
            PRECISE_RATING_TYPE,
        ),
    )


def _aggregate_venue_days(facts: DataFrame) -> DataFrame:
    return summarize(
        _filter_venue_facts(facts),
        VENUE_DAY_KEY,
        total_bookings=measures.BOOKINGS,
        unique_customers=measures.CUSTOMERS,
        cancelled_bookings=measures.CANCELLED_BOOKINGS,
        tickets_sold="sum(quantity)",
        total_revenue="sum(total_amount)",
        avg_booking_value=mean("total_amount"),
        avg_rating=mean("rating", PRECISE_RATING_TYPE),
        stated_capacity="max(venue_capacity)",
    )


def _window_metrics() -> dict[str, str]:
    seven_day_window = over(["venue_id"], "booking_date", "RANGE 6 PRECEDING")
    return {
        "capacity_utilization_pct": _capacity_utilization(
            "tickets_sold", "max(stated_capacity) OVER (PARTITION BY venue_id)"
        ),
        "revenue_7day": cast_to_total_type(f"sum(total_revenue) {seven_day_window}"),
    }


def _capacity_utilization(tickets: str, capacity: str) -> str:
    return capped_percent(tickets, f"greatest({capacity}, 0)")


ACTIVITY_SUMMARY = IncrementalSummary(
    "venue_id", _filter_venue_facts, _aggregate_subtotals, _merge_subtotals, COUNTS
)
