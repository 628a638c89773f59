"""Tests for data mart edge cases: missing data, duplicates and boundary values."""

from datetime import date, timedelta

from foyer.operators.dimensions.calendar import calendar_days
from foyer.operators.dimensions.customers import dim_customer
from foyer.operators.dimensions.venues import dim_venue
from foyer.operators.facts.bookings import clean_bookings
from foyer.operators.facts.subscriptions import subscriptions
from foyer.operators.frames import assign
from foyer.operators.marts import cohorts, customers, daily, passes, trends, venues
from foyer.operators.marts.corrections import apply_totals_delta, compute_totals_delta
from foyer.operators.reports.customers import build_retention_curve
from tests.support.checks import assert_same_rows, values
from tests.support.rows import bookings, make_benefit_catalogue, facts, plans

TODAY = date(2025, 3, 4)


def make_sale(day: str, amount, **overrides):
    return {"booking_date": day, "total_amount": amount, **overrides}


def test_daily_revenue_fills_date_gaps_and_distinguishes_empty_days_from_null_amounts(
    spark,
):
    sales_df = facts(
        make_sale("2025-03-01", 100, booking_category="Movies", booking_id="B1"),
        make_sale("2025-03-01", 100, booking_category="Movies", booking_id="B1"),
        make_sale("2025-03-03", None, booking_category="Movies"),
        make_sale("2025-03-05", 999),
    )
    mart_df = daily.revenue_daily(
        daily.revenue_day_totals(sales_df), calendar_days(spark), TODAY
    )
    assert values(
        mart_df,
        "booking_date",
        "total_bookings",
        "total_revenue",
        "movie_revenue",
        "revenue_7day_ma",
    ) == [
        ("2025-03-01", 1, "200.00", "200.00", 200),
        ("2025-03-02", 0, "0.00", "0.00", 100),
        ("2025-03-03", 1, "0.00", None, 200 / 3),
        ("2025-03-04", 0, "0.00", "0.00", 50),
    ]


def test_null_pass_revenue_is_zero_in_7day_average_but_excluded_from_30day_average(
    spark,
):
    sales_df = facts(
        make_sale("2025-01-01", 90, pass_subscription_id="P"),
        make_sale("2025-01-02", None, pass_subscription_id="P"),
    )
    mart_df = daily.pass_daily_kpis(
        daily.pass_day_totals(sales_df), calendar_days(spark), date(2025, 1, 3)
    )
    assert values(
        mart_df,
        "booking_date",
        "pass_penetration_pct",
        "pass_revenue_7day_ma",
        "pass_revenue_30day_ma",
    ) == [
        ("2025-01-01", "100.00", "90.00", "90.00"),
        ("2025-01-02", "100.00", "45.00", "90.00"),
        ("2025-01-03", None, "30.00", "45.00"),
    ]


def test_customer_status_changes_when_inactivity_exceeds_threshold():
    visits = [
        {"user_id": f"U{days}", "booking_date": TODAY - timedelta(days=days)}
        for days in (30, 31, 90, 180, 181)
    ]
    raw_df = bookings(*visits, {"user_id": "U0", "booking_id": " "})
    mart_df = customers.customer_metrics(
        dim_customer(raw_df), clean_bookings(raw_df), TODAY
    )
    assert values(
        mart_df, "days_since_last_booking", "customer_status", "total_bookings"
    ) == [
        (None, "Churned", 0),
        (30, "Active", 1),
        (31, "At Risk", 1),
        (90, "At Risk", 1),
        (180, "Dormant", 1),
        (181, "Churned", 1),
    ]


def test_capacity_utilization_is_capped_and_null_without_capacity():
    capacities = {"V1": 8, "V2": 1, "V3": 0, "V4": None, "V4 ": 0}
    raw_df = bookings(
        *[
            {"venue_id": venue_id, "venue_capacity": capacity, "quantity": 2}
            for venue_id, capacity in capacities.items()
        ]
    )
    mart_df = venues.venue_performance(dim_venue(raw_df), clean_bookings(raw_df), TODAY)
    assert values(
        mart_df,
        "venue_id",
        "avg_capacity_utilization_pct",
        "total_bookings",
        "venue_status",
    ) == [
        ("V1", "25.00", 1, "Active"),
        ("V2", "100.00", 1, "Active"),
        ("V3", None, 1, "Active"),
        ("V4", None, 2, "Active"),
        ("V4 ", None, 0, "No Bookings"),
    ]


def test_venue_rolling_revenue_spans_seven_calendar_days():
    mart_df = venues.venue_daily_metrics(
        facts(
            make_sale("2025-03-01", 1),
            make_sale("2025-03-07", 10),
            make_sale("2025-03-08", 100),
        )
    )
    assert values(mart_df, "revenue_7day") == ["1.00", "11.00", "110.00"]


def test_expired_customer_versions_do_not_duplicate_trend_rows(spark):
    raw_df = bookings(make_sale("2025-03-01", 100, customer_city="Brill"))
    current_df = dim_customer(raw_df)
    versions_df = current_df.union(
        assign(current_df, is_current="false", customer_city="'Arden'")
    )
    mart_df = trends.booking_trends(
        clean_bookings(raw_df), versions_df, calendar_days(spark)
    )
    assert values(mart_df, "customer_city", "booking_category", "total_revenue") == [
        ("Brill", "Events", "100.00")
    ]


def test_retention_curve_includes_months_without_activity():
    mart_df = cohorts.customer_cohorts(
        facts(
            make_sale("2025-01-31", 10),
            make_sale("2025-01-05", 30, user_id="U2"),
            make_sale("2025-03-01", 20),
        )
    )
    assert values(mart_df, "months_since_first", "retention_rate_pct") == [
        (0, "100.00"),
        (2, "50.00"),
    ]
    assert values(
        build_retention_curve(mart_df),
        "months_since_first",
        "retention_pct",
        "cumulative_revenue_per_customer",
    ) == [
        (0, 100, 20),
        (1, 0, 20),
        (2, 50, 30),
    ]


def test_totals_delta_can_reset_sum_to_null_and_remove_group():
    unchanged = make_sale("2025-02-01", None, user_id="U2", booking_id="B9")
    before = [make_sale("2025-02-01", 10), make_sale("2025-03-01", 5)]
    after = [make_sale("2025-01-01", 0)]
    delta_df = compute_totals_delta(
        cohorts.aggregate_cohort_totals(facts(*before)),
        cohorts.aggregate_cohort_totals(facts(*after)),
        cohorts.TOTALS,
    )
    totals_df = apply_totals_delta(
        cohorts.aggregate_cohort_totals(facts(*before, unchanged)),
        delta_df,
        cohorts.TOTALS,
    )
    assert_same_rows(
        totals_df, cohorts.aggregate_cohort_totals(facts(*after, unchanged))
    )


def test_pass_performance_counts_catalogued_discounts_once_per_holder():
    raw_df = bookings(
        *[
            {
                "pass_subscription_id": "P1",
                "pass_ticket_discount": 10,
                "booking_date": "2025-03-02",
            }
        ]
        * 4,
        {
            "pass_subscription_id": "P1",
            "restaurant_instant_discount": 500,
            "user_id": " ",
        },
    )
    facts_df = clean_bookings(raw_df)
    mart_df = passes.pass_performance(
        subscriptions(facts_df, plans(), TODAY),
        facts_df,
        dim_customer(raw_df),
        make_benefit_catalogue(),
        TODAY,
    )
    columns = (
        "total_discounts_given",
        "movie_utilization_pct",
        "days_to_first_redemption",
        "first_benefit_type",
    )
    assert values(mart_df, "customer_id", *columns, "bookings_per_week") == [
        ("U1", "80.00", "100.00", -1, None, "17.50")
    ]
