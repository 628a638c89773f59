"""Reports for the finance team."""

from pyspark.sql import DataFrame

from foyer.functions.conditions import case_when_label
from foyer.functions.numbers import cast_to_total_type, float_ratio, ratio
from foyer.operators.frames import aggregate, project

DAY_TYPE = case_when_label(
    {"Holiday": "is_holiday", "Weekend": "is_weekend"}, otherwise="Weekday"
)


def summarize_revenue_by_day_type(revenue_daily: DataFrame) -> DataFrame:
    """Summarize holiday, weekend and weekday revenue per fiscal quarter, with lift over the weekday average."""
    day_type_totals = aggregate(
        revenue_daily,
        ["fiscal_year", "fiscal_quarter", f"{DAY_TYPE} AS day_type"],
        day_count="count(*)",
        total_bookings="sum(total_bookings)",
        total_revenue=cast_to_total_type("sum(total_revenue)"),
    )
    daily_avg = float_ratio("total_revenue", "day_count")
    weekday_avg = f"max(if(day_type = 'Weekday', {daily_avg}, NULL)) OVER (PARTITION BY fiscal_year, fiscal_quarter)"
    return project(
        day_type_totals,
        "*",
        avg_daily_revenue=ratio("total_revenue", "day_count"),
        lift_over_weekday=float_ratio(daily_avg, weekday_avg),
    )
