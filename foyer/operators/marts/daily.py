"""Daily marts: revenue, and pass versus non-pass KPIs.

Each mart is built in two steps. First, facts are aggregated into daily totals, which can be recomputed per day. Then
the totals are joined to the calendar and moving averages are added. The window runs in a single partition, which is
safe because it has only one row per day.
"""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame

from foyer.functions.categories import IS_DINING, IS_MOVIE, IS_SNACK_ORDER
from foyer.functions.dates import day
from foyer.functions.numbers import (
    PRECISE_RATING_TYPE,
    PERCENT_TYPE,
    add_amounts,
    cast_to_total_type,
    float_ratio,
    mean,
    percent,
    decimal_divide,
    ratio,
    sum_or_zero,
    sum_where,
)
from foyer.operators.frames import DistinctCount, project, summarize
from foyer.operators.marts import measures
from foyer.operators.ordering import over

CALENDAR_COLUMNS = """
    date_key year quarter month month_name week_of_year day_of_month day_name is_weekend is_holiday
    fiscal_year fiscal_quarter
""".split()

REVENUE_MEASURES = {
    "total_revenue": sum_or_zero("total_amount"),
    "avg_booking_value": f"coalesce({mean('total_amount')}, 0.00)",
    "total_discounts": sum_or_zero("discount_applied"),
    "total_convenience_fees": sum_or_zero("convenience_fee"),
    "total_bookings": measures.BOOKINGS,
    "unique_customers": measures.CUSTOMERS,
    **measures.CATEGORY_BOOKINGS,
    **measures.CATEGORY_REVENUES,
    "confirmed_bookings": DistinctCount("booking_id", "booking_status = 'CONFIRMED'"),
    "cancelled_bookings": measures.CANCELLED_BOOKINGS,
    "successful_payments": DistinctCount("booking_id", "payment_status = 'SUCCESS'"),
    "failed_payments": DistinctCount("booking_id", "payment_status = 'FAILED'"),
}
REVENUE_INPUTS = """
    booking_date booking_id customer_id booking_category booking_status payment_status is_cancelled
    total_amount discount_applied convenience_fee
""".split()

PASS_GROUP_FILTERS = {"pass": "has_pass_benefit", "non_pass": "NOT has_pass_benefit"}
CATEGORY_FILTERS = {"movie": IS_MOVIE, "dining": IS_DINING, "snack": IS_SNACK_ORDER}
PASS_DISCOUNTS = {
    "pass_movie_discounts": "pass_ticket_discount",
    "pass_dining_vouchers": "pass_dining_voucher",
    "pass_snack_discounts": "pass_snack_discount",
    "pass_restaurant_instant_discounts": "restaurant_instant_discount",
}


def revenue_day_totals(facts: DataFrame) -> DataFrame:
    """Aggregate revenue, bookings and payments for each day with bookings."""
    return summarize(facts, ["booking_date"], **REVENUE_MEASURES)


def revenue_daily(day_totals: DataFrame, calendar: DataFrame, as_of: date) -> DataFrame:
    """Return one row per calendar day from the first booking through `as_of`, with 7- and 30-day moving averages."""
    return project(
        _fill_missing_dates(
            day_totals,
            calendar,
            as_of,
            zero_if_empty=REVENUE_MEASURES,
            from_first_booking=True,
        ),
        "*",
        cancellation_rate_pct=f"coalesce({percent('cancelled_bookings', 'total_bookings', PERCENT_TYPE)}, 0.00)",
        revenue_7day_ma=float_ratio(
            _rolling_window("sum(total_revenue)", 7), _rolling_window("count(*)", 7)
        ),
        revenue_30day_ma=float_ratio(
            _rolling_window("sum(total_revenue)", 30), _rolling_window("count(*)", 30)
        ),
    )


def pass_day_totals(facts: DataFrame) -> DataFrame:
    """Aggregate volume, revenue, discounts and averages per booking date, overall and by pass/non-pass group."""
    return summarize(facts, ["booking_date"], **_pass_sums(), **_pass_averages())


def pass_daily_kpis(
    day_totals: DataFrame, calendar: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per calendar day through `as_of`, with pass share metrics and moving averages."""
    return project(
        _fill_missing_dates(
            day_totals,
            calendar,
            as_of,
            zero_if_empty=_pass_sums(),
            from_first_booking=False,
        ),
        "*",
        pass_penetration_pct=percent("pass_bookings", "total_bookings", PERCENT_TYPE),
        pass_revenue_contribution_pct=percent("pass_revenue", "total_revenue"),
        pass_discount_rate_pct=percent("total_pass_discounts_given", "pass_revenue"),
        **{
            f"{group}_cancellation_rate_pct": percent(
                f"{group}_cancelled_bookings", f"{group}_bookings", PERCENT_TYPE
            )
            for group in PASS_GROUP_FILTERS
        },
        # A day with null pass revenue counts as 0 in the 7-day average and is excluded from the 30-day average.
        pass_revenue_7day_ma=ratio(
            f"coalesce({_rolling_window('sum(pass_revenue)', 7)}, 0)",
            _rolling_window("count(*)", 7),
        ),
        pass_revenue_30day_ma=ratio(
            _rolling_window("sum(pass_revenue)", 30),
            _rolling_window("count(pass_revenue)", 30),
        ),
        pass_bookings_30day_ma=ratio(
            _rolling_window("sum(pass_bookings)", 30), _rolling_window("count(*)", 30)
        ),
        pass_penetration_7day_ma=percent(
            _rolling_window("sum(pass_bookings)", 7),
            _rolling_window("sum(total_bookings)", 7),
            PERCENT_TYPE,
        ),
    )


def _pass_sums() -> Mapping[str, str | DistinctCount]:
    sums = {
        "total_bookings": measures.BOOKINGS,
        "total_unique_customers": measures.CUSTOMERS,
        "total_revenue": sum_or_zero("total_amount"),
        "total_tickets_sold": sum_or_zero("quantity"),
        # Restaurant instant discounts also apply to non-pass bookings, but the full amount is attributed to the pass.
        "total_pass_discounts_given": add_amounts(
            *[f"sum({column})" for column in PASS_DISCOUNTS.values()]
        ),
        **{
            name: cast_to_total_type(sum_where(column, PASS_GROUP_FILTERS["pass"]))
            for name, column in PASS_DISCOUNTS.items()
        },
    }
    for group, group_filter in PASS_GROUP_FILTERS.items():
        sums[f"{group}_bookings"] = DistinctCount("booking_id", group_filter)
        sums[f"{group}_unique_customers"] = DistinctCount("customer_id", group_filter)
        sums[f"{group}_revenue"] = measures.revenue_where(group_filter)
        sums[f"{group}_tickets_sold"] = sum_where("quantity", group_filter)
        for booking_type, condition in {
            **CATEGORY_FILTERS,
            "cancelled": "is_cancelled",
        }.items():
            sums[f"{group}_{booking_type}_bookings"] = DistinctCount(
                "booking_id", f"{group_filter} AND {condition}"
            )
    return sums


def _pass_averages() -> Mapping[str, str]:
    def subtract_group_means(column: str) -> str:
        group_values = [
            f"if({group_filter}, {column}, NULL)"
            for group_filter in PASS_GROUP_FILTERS.values()
        ]
        return cast_to_total_type(
            " - ".join(
                decimal_divide(f"sum({value})", f"count({value})")
                for value in group_values
            )
        )

    means = {
        "avg_booking_value": mean("total_amount"),
        "pass_avg_value_difference": subtract_group_means("total_amount"),
        "pass_tickets_per_booking_difference": subtract_group_means("quantity"),
    }
    for group, group_filter in PASS_GROUP_FILTERS.items():
        means[f"{group}_avg_booking_value"] = mean(
            f"if({group_filter}, total_amount, NULL)"
        )
        means[f"{group}_avg_rating"] = mean(
            f"if({group_filter}, rating, NULL)", PRECISE_RATING_TYPE
        )
    return means


def _fill_missing_dates(
    day_totals: DataFrame,
    calendar: DataFrame,
    as_of: date,
    zero_if_empty: Iterable[str],
    from_first_booking: bool,
) -> DataFrame:
    """Join the totals to the calendar and zero-fill days without bookings. Days with bookings keep their nulls."""
    calendar_columns = [
        column for column in CALENDAR_COLUMNS if column in calendar.columns
    ]
    # The full outer join temporarily keeps dates before the calendar starts, as they may include the first booking.
    daily = project(calendar, *calendar_columns, booking_date="full_date").join(
        day_totals, "booking_date", "full"
    )
    if from_first_booking:
        daily = project(
            daily, "*", begun=f"count(total_bookings) {over([], 'booking_date')} > 0"
        ).filter("begun")
    zero_fill_columns = set(zero_if_empty)
    total_exprs = {
        column: (
            f"if(total_bookings IS NULL, 0Y, {column})"
            if column in zero_fill_columns
            else column
        )
        for column in day_totals.columns
    }
    return project(
        daily.filter(f"date_key IS NOT NULL AND booking_date <= {day(as_of)}"),
        *calendar_columns,
        **total_exprs,
    )


def _rolling_window(agg_expr: str, days: int) -> str:
    return f"{agg_expr} {over([], 'booking_date', f'ROWS {days - 1} PRECEDING')}"
