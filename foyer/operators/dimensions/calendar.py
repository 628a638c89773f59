"""The date dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from foyer.functions.dates import day
from foyer.operators.frames import aggregate, project

CALENDAR_START = date(2025, 1, 1)
CALENDAR_END = date(2030, 12, 31)

# The fiscal year starts on 1 April and is labelled with the calendar year it starts in.
FISCAL_START_MONTH = 4


def calendar_days(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Generate one row per day with its calendar and fiscal periods. Weeks are ISO weeks, and Sunday is day 0."""
    days = spark.range(0, (end - start).days + 1, numPartitions=1)
    fiscal_date = f"add_months(full_date, {1 - FISCAL_START_MONTH})"
    return project(
        project(days, full_date=f"date_add({day(start)}, int(id))"),
        date_key="int(date_format(full_date, 'yyyyMMdd'))",
        full_date="full_date",
        day_of_month="day(full_date)",
        day_of_week="dayofweek(full_date) - 1",
        day_name="dayname(full_date)",
        is_weekend="weekday(full_date) >= 5",
        week_of_year="weekofyear(full_date)",
        month="month(full_date)",
        month_name="monthname(full_date)",
        month_short="monthname(full_date)",
        month_year="date_format(full_date, 'MMM-yyyy')",
        quarter="quarter(full_date)",
        quarter_name="date_format(full_date, 'QQQ')",
        quarter_year="date_format(full_date, 'QQQ-yyyy')",
        year="year(full_date)",
        fiscal_year=f"year({fiscal_date})",
        fiscal_quarter=f"quarter({fiscal_date})",
        fiscal_quarter_year=f"format_string('FQ%d-FY%d', quarter({fiscal_date}), year({fiscal_date}))",
    )


def dim_date(
    holidays: DataFrame, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build the date dimension with holidays. A date with several holiday names uses the first alphabetically."""
    holiday_names = aggregate(holidays, ["holiday_date"], name="min(holiday_name)")
    days = calendar_days(holidays.sparkSession, start, end).join(
        holiday_names, expr("full_date = holiday_date"), "left"
    )
    return project(
        days, "*", is_holiday="holiday_date IS NOT NULL", holiday_name="name"
    ).drop(*holiday_names.columns)


def with_date_key(df: DataFrame, calendar: DataFrame, column: str) -> DataFrame:
    """Add `<column>_key`, null for dates outside the calendar. One row per day is always small enough to broadcast."""
    date_keys = calendar.selectExpr("full_date AS _day", f"date_key AS {column}_key")
    return df.join(broadcast(date_keys), expr(f"{column} = _day"), "left").drop("_day")
