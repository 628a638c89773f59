"""Forecast daily revenue per line of business."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from foyer.functions.categories import BUSINESS_LINE, BUSINESS_LINES
from foyer.functions.dates import day
from foyer.functions.numbers import float_ratio
from foyer.functions.text import string_array_literal
from foyer.operators.dimensions.calendar import calendar_days
from foyer.operators.frames import aggregate, assign, project

# Half-life of the exponentially decaying weekly weights used to estimate the current level.
HALF_LIFE_WEEKS = 4
# Below about this many bookings, the pooled weekly seasonality gets more weight than a business line's own.
POOLING_ROWS = 20000
BASELINE_DAYS = 30


def revenue_forecast(
    facts: DataFrame, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Return forecast revenue, actual revenue and a 30-day average baseline for the days after `cutoff`.

    The forecast is a smoothed weekly level times the weekday's share of weekly revenue, both estimated from all rows
    through `cutoff`. Facts are first aggregated to one row per business line and day, so the windows process only
    about a thousand rows per year.
    """
    (first_booking_date,) = facts.selectExpr("min(booking_date)").first()
    start = min(first_booking_date or cutoff, cutoff - timedelta(days=6))
    end = cutoff + timedelta(days=horizon_days)
    keys = ["booking_category", "booking_date"]
    bookings = assign(
        facts.filter(f"booking_date <= {day(end)}"), booking_category=BUSINESS_LINE
    )
    totals = aggregate(bookings, keys, revenue="sum(total_amount)", size="count(*)")
    date_spine = project(
        calendar_days(facts.sparkSession, start, end),
        "day_of_week",
        booking_date="full_date",
        age=f"datediff({day(cutoff)}, full_date)",
        booking_category=f"explode({string_array_literal(BUSINESS_LINES)})",
    )
    daily = date_spine.join(totals, keys, "left").fillna(0, ["revenue", "size"])

    category_column = "booking_category"
    decay_weight = f"pow(0.5, (age div 7) / {HALF_LIFE_WEEKS})"
    estimates = project(
        daily,
        "*",
        daily_level=float_ratio(
            _sum_through_cutoff(f"{decay_weight} * revenue", category_column),
            _sum_through_cutoff(decay_weight, category_column),
        ),
        own_share=_weekday_share(category_column),
        pooled_share=f"coalesce({_weekday_share()}, 1 / 7)",
        history_rows=_sum_through_cutoff("size", category_column),
        recent_revenue=_sum_through_cutoff(
            f"if(age < {BASELINE_DAYS}, revenue, 0)", category_column
        ),
    )
    category_weight = f"history_rows / (history_rows + {POOLING_ROWS})"
    blended_share = (
        f"pooled_share + {category_weight} * coalesce(own_share - pooled_share, 0)"
    )
    return project(
        estimates.filter("age < 0"),
        *keys,
        actual_revenue="revenue",
        baseline_revenue=float_ratio("recent_revenue", str(BASELINE_DAYS)),
        forecast_revenue=f"7 * daily_level * ({blended_share})",
    )


def _weekday_share(*partition_by: str) -> str:
    """Return a window expression for the weekday's mean revenue as a fraction of mean weekly revenue."""
    weekday_mean = float_ratio(
        _sum_through_cutoff("revenue", *partition_by, "day_of_week"),
        _sum_through_cutoff("1", *partition_by, "day_of_week"),
    )
    return float_ratio(
        weekday_mean,
        f"7 * {float_ratio(_sum_through_cutoff('revenue', *partition_by), _sum_through_cutoff('1', *partition_by))}",
    )


def _sum_through_cutoff(value: str, *partition_by: str) -> str:
    """Return a window expression that sums `value` over the days up to and including the cutoff."""
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    return f"sum(if(age >= 0, {value}, NULL)) OVER ({partition_clause})"
