"""Sketch-based estimates of non-additive metrics that cannot be rolled up from the marts' exact counts.

The facts are scanned once and aggregated into sketches map-side. All subtotals and windows merge those sketches.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from foyer.functions.categories import BUSINESS_LINE
from foyer.functions.dates import day
from foyer.operators.dimensions.calendar import calendar_days
from foyer.operators.frames import aggregate, assign, alias_expressions, project

# 2**14 registers give a standard error of 0.8% in at most 16 KB; low-cardinality sketches are much smaller.
SKETCH_AGGREGATES = {
    "booking_rows": "count(*)",
    "sketch": "hll_sketch_agg(customer_id, 14)",
}
SKETCH_MERGE_AGGREGATES = {
    "booking_rows": "sum(booking_rows)",
    "approx_customers": "hll_sketch_estimate(hll_union_agg(sketch))",
}

# The percentile rank error is at most 1/2000 of the row count.
PERCENTILE_ACCURACY = 2000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_customers_by_venue_and_month(facts: DataFrame) -> DataFrame:
    """Estimate distinct customers per venue and month, per venue, per month and overall."""
    venue_bookings = facts.filter("booked_venue_id IS NOT NULL")
    sketches = aggregate(
        venue_bookings,
        ["booked_venue_id AS venue_id", "booking_month"],
        **SKETCH_AGGREGATES,
    )
    grain = "array('venue_month', 'venue', 'month', 'all')[int(grouping_id())]"
    totals = sketches.cube("venue_id", "booking_month").agg(
        *map(expr, alias_expressions({"grain": grain, **SKETCH_MERGE_AGGREGATES}))
    )
    return totals.select("grain", "venue_id", "booking_month", *SKETCH_MERGE_AGGREGATES)


def estimate_active_customers(
    facts: DataFrame, start: date, end: date, windows: tuple[int, ...] = (7, 30)
) -> DataFrame:
    """Estimate distinct customers over trailing `windows` (in days) for each date from `start` through `end`."""
    date_filter = f"booking_date BETWEEN {day(start - timedelta(days=max(windows) - 1))} AND {day(end)}"
    window_days_expr = f"explode(array({', '.join(map(str, windows))}))"
    daily_sketches = project(
        aggregate(facts.filter(date_filter), ["booking_date"], **SKETCH_AGGREGATES),
        "*",
        window_days=window_days_expr,
    )
    # Replicate each daily sketch to every window that contains its date.
    window_end_dates = "sequence(booking_date, date_add(booking_date, window_days - 1))"
    window_sketches = project(
        daily_sketches,
        *SKETCH_AGGREGATES,
        "window_days",
        last_day=f"explode({window_end_dates})",
    )
    totals = aggregate(
        window_sketches,
        ["last_day AS booking_date", "window_days"],
        **SKETCH_MERGE_AGGREGATES,
    )
    date_spine = project(
        calendar_days(facts.sparkSession, start, end),
        booking_date="full_date",
        window_days=window_days_expr,
    )
    return date_spine.join(totals, ["booking_date", "window_days"], "left").fillna(
        0, list(SKETCH_MERGE_AGGREGATES)
    )


def estimate_booking_value_percentiles(facts: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 booking value per month and business line."""
    quantiles = ", ".join(map(str, PERCENTILES.values()))
    monthly_percentiles = aggregate(
        assign(
            facts.filter("total_amount IS NOT NULL"), booking_category=BUSINESS_LINE
        ),
        ["booking_month", "booking_category"],
        booking_rows="count(*)",
        found=f"approx_percentile(total_amount, array({quantiles}), {PERCENTILE_ACCURACY})",
    )
    return project(
        monthly_percentiles,
        "*",
        **{name: f"found[{index}]" for index, name in enumerate(PERCENTILES)},
    ).drop("found")
