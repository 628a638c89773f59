"""Tests for the date, venue, movie, plan and customer dimensions."""

from datetime import date, timedelta

from foyer.operators.dimensions.calendar import calendar_days, dim_date
from foyer.operators.dimensions.customers import dim_customer, label_bookings
from foyer.operators.dimensions.movies import dim_movie
from foyer.operators.dimensions.passes import apply_price_updates
from foyer.operators.dimensions.venues import dim_venue
from foyer.sources.schemas import HOLIDAYS, PLAN_PRICE_UPDATES
from tests.support.checks import assert_same_rows, values
from tests.support.rows import bookings, make_df, plans


def test_calendar_matches_python_datetime(spark):
    days = [date(2025, 1, 1) + timedelta(days=offset) for offset in range(2191)]
    assert values(
        calendar_days(spark),
        "full_date",
        "week_of_year",
        "day_of_week",
        "is_weekend",
        "fiscal_year",
    ) == [
        (
            str(day),
            day.isocalendar().week,
            day.isoweekday() % 7,
            day.weekday() > 4,
            day.year - (day.month < 4),
        )
        for day in days
    ]


def test_holidays_do_not_duplicate_dates_and_fiscal_year_starts_in_april():
    names = ["Spring Day", None, "Lantern Day", "Lantern Day"]
    holidays_df = make_df(
        HOLIDAYS,
        [{"holiday_date": "2020-04-01", "holiday_name": name} for name in names],
    )
    calendar_df = dim_date(holidays_df, date(2020, 3, 31), date(2020, 4, 1))
    assert values(
        calendar_df,
        "date_key",
        "month_year",
        "quarter_year",
        "fiscal_quarter_year",
        "holiday_name",
    ) == [
        (20200331, "Mar-2020", "Q1-2020", "FQ4-FY2019", None),
        (20200401, "Apr-2020", "Q2-2020", "FQ1-FY2020", "Lantern Day"),
    ]


def test_dim_venue_treats_whitespace_padded_id_as_distinct():
    venues_df = dim_venue(
        bookings(
            {
                "seating_section": " Stalls",
                "booking_id": "B1",
                "pass_snack_discount": 5,
            },
            {"seating_section": "Box", "booking_id": "B1"},
            {"seating_section": "Stalls"},
            {"venue_id": "V1 "},
            {"venue_id": " "},
        )
    )
    assert values(
        venues_df,
        "venue_id",
        "seating_sections",
        "total_bookings",
        "supports_pass_snacks",
    ) == [
        ("V1", "Box, Stalls", 2, True),
        ("V1 ", "", 1, False),
    ]


def test_dim_movie_deduplicates_booking_count_but_not_revenue():
    ticket = {
        "booking_category": "Movies",
        "event_name": "Tide",
        "booking_id": "B1",
        "total_amount": 100,
    }
    movies_df = dim_movie(
        bookings(
            ticket | {"genre": "Action"},
            ticket | {"genre": " Drama"},
            ticket
            | {
                "booking_id": "B2",
                "booking_category": " Movies - Snacks",
                "event_name": "Tide ",
            },
            ticket | {"booking_category": "Events", "event_name": "Fair"},
        )
    )
    assert values(
        movies_df, "movie_id", "genre", "total_bookings", "avg_revenue_per_booking"
    ) == [("Tide", "Drama", 2, "150.00")]


def test_price_updates_apply_latest_non_null_price_and_are_idempotent():
    price_updates = [
        ("QUARTERLY", 210),
        ("QUARTERLY", 190),
        ("QUARTERLY", None),
        ("quarterly", 1),
    ]
    updates_df = make_df(
        PLAN_PRICE_UPDATES,
        [
            {"update_id": n, "pass_plan_id": plan, "plan_price": price}
            for n, (plan, price) in enumerate(price_updates)
        ],
    )
    result_df = apply_price_updates(plans(), updates_df)
    assert values(result_df, "plan_price", "price_updated") == [("190.00", True)]
    assert_same_rows(apply_price_updates(result_df, updates_df), result_df)
    assert_same_rows(
        apply_price_updates(plans(), updates_df.filter("update_id > 1")), plans()
    )


def test_dim_customer_uses_latest_attributes_and_earliest_booking_date():
    customers_df = dim_customer(
        bookings(
            {
                "booking_date": "2025-05-01",
                "customer_city": "Brill",
                "loaded_at": "2026-05-02 00:00:00",
            },
            {"booking_date": "2025-05-01", "customer_city": "Éze", "age": "30"},
            {
                "booking_date": "2025-01-01",
                "customer_city": "Arden",
                "user_id": " U1",
                "pass_subscription_id": " ",
            },
            {"user_id": " "},
        )
    )
    assert values(
        customers_df,
        "customer_city",
        "age_group",
        "effective_date",
        "has_pass_subscription",
    ) == [("Brill", "Unknown", "2025-01-01", True)]


def test_label_bookings_assigns_loyalty_tier_as_of_booking_date():
    initial_rows = [{"booking_date": "2025-01-01"}] * 4
    duplicate = {"booking_date": "2025-01-02", "booking_id": "B1"}
    fifth_booking = {"booking_date": "2025-01-03"}
    labelled_df = label_bookings(bookings(*initial_rows, duplicate, fifth_booking))
    assert values(labelled_df, "bookings_so_far", "loyalty_tier") == [
        (4, "Bronze")
    ] * 5 + [(5, "Silver")]
