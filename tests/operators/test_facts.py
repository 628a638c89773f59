"""Tests for the booking, subscription and redemption fact tables and their data quality checks."""

from datetime import date

import pytest

from foyer.operators import quality
from foyer.operators.dimensions.calendar import calendar_days
from foyer.operators.facts.bookings import (
    clean_bookings,
    fact_bookings,
    with_dimension_keys,
)
from foyer.operators.facts.redemptions import (
    fact_benefit_redemption,
    redemptions,
    with_benefit_details,
)
from foyer.operators.facts.subscriptions import subscriptions, with_first_benefit
from foyer.operators.frames import project
from tests.support.checks import assert_same_rows, get_physical_plan, values
from tests.support.rows import bookings, make_benefit_catalogue, facts, make_df, plans

TODAY = date(2025, 6, 1)


def with_pass(**overrides):
    return {"pass_subscription_id": "P1", **overrides}


def build_redemption_facts(facts_df):
    keyed_df = project(
        facts_df, "*", customer_key="0L", venue_key="0L", booking_date_key="0"
    )
    return fact_benefit_redemption(
        keyed_df, subscriptions(facts_df, plans(), TODAY), make_benefit_catalogue()
    )


def test_surrogate_keys_resolve_to_current_dimension_rows_without_shuffle(spark):
    customers_df = spark.sql("""
        VALUES ('U1', xxhash64('U1'), true), ('U2', 6L, false), ('U2', 7L, true)
        AS (customer_id, customer_key, is_current)""")
    venues_df = make_df(
        "venue_id string, venue_key bigint",
        [{"venue_id": "V1", "venue_key": 8}, {"venue_id": "V2 "}],
    )
    raw_df = bookings(
        {"venue_id": " V1"},
        {"user_id": "U2 ", "venue_id": "V2 ", "booking_date": "2024-12-31"},
        {"user_id": "U3", "venue_id": ""},
        {"user_id": " "},
        {"booking_id": " "},
    )
    facts_df = fact_bookings(raw_df, customers_df, venues_df, calendar_days(spark))

    assert "hashpartitioning" not in get_physical_plan(facts_df)
    assert values(
        facts_df.filter("row_id > 1"),
        "row_id",
        "customer_key",
        "venue_id",
        "venue_key",
        "booking_date_key",
    ) == [
        (2, 7, None, None, None),
        (3, None, None, None, 20250301),
        (4, None, "V1", 8, 20250301),
    ]
    assert_same_rows(
        facts_df,
        with_dimension_keys(
            clean_bookings(raw_df), customers_df, venues_df, calendar_days(spark)
        ),
    )


@pytest.mark.parametrize(
    ("start", "status", "days_left"),
    [
        ("2025-06-02", "Pending", 91),
        ("2025-03-03", "Active", 0),
        ("2025-03-02", "Expired", 0),
    ],
)
def test_subscription_is_active_through_end_date(start, status, days_left):
    subscriptions_df = subscriptions(
        facts(with_pass(booking_date=start)), plans(), TODAY
    )
    assert values(subscriptions_df, "subscription_status", "days_until_expiry") == [
        (status, days_left)
    ]


def test_subscriptions_are_empty_without_current_plan():
    assert subscriptions(facts(with_pass()), plans(is_current=None), TODAY).isEmpty()


@pytest.mark.parametrize(
    ("limit", "utilization", "holder_type"),
    [
        (1, "200.00", "Power User"),
        (0, None, "Power User"),
        (None, None, "Regular User"),
    ],
)
def test_utilization_is_uncapped_and_null_without_limit(
    limit, utilization, holder_type
):
    facts_df = facts(*[with_pass(pass_ticket_discount=10, pass_dining_voucher=10)] * 2)
    subscriptions_df = subscriptions(facts_df, plans(movie_benefit_limit=limit), TODAY)
    assert values(subscriptions_df, "movie_utilization_pct", "customer_type") == [
        (utilization, holder_type)
    ]


def test_first_benefit_is_shared_by_all_pass_holders():
    facts_df = facts(
        with_pass(user_id="U2", pass_snack_discount=5),
        with_pass(pass_ticket_discount=5),
    )
    subscriptions_df = with_first_benefit(
        subscriptions(facts_df, plans(), TODAY), facts_df
    )
    assert values(subscriptions_df, "customer_id", "first_benefit_type") == [
        ("U1", "Snack"),
        ("U2", "Snack"),
    ]


def test_redemption_requires_pass_and_uses_first_matching_benefit():
    facts_df = facts(
        with_pass(pass_ticket_discount=90, pass_snack_discount=20),
        with_pass(
            pass_dining_voucher=250,
            restaurant_instant_discount=30,
            ticket_base_amount=1400,
        ),
        with_pass(restaurant_instant_discount=30, pass_snack_discount=20),
        with_pass(pass_ticket_discount=-1),
        {"restaurant_instant_discount": 30},
    )
    details_df = with_benefit_details(
        redemptions(facts_df), make_benefit_catalogue().union(make_benefit_catalogue())
    )
    assert values(
        details_df, "row_id", "benefit_category", "benefit_type_key", "forfeited_amount"
    ) == [
        (1, "Movie", 1, "0.00"),
        (2, "Dining Voucher", 2, "100.00"),
        (3, "Restaurant Instant", None, "0.00"),
    ]


def test_shared_pass_yields_one_row_per_redemption_and_holder():
    facts_df = facts(
        with_pass(pass_ticket_discount=90, booking_date="2025-03-11", user_id="U2"),
        with_pass(pass_ticket_discount=90),
        {"pass_subscription_id": "P2"},
    )
    columns = (
        "usage_sequence",
        "holder_id",
        "days_into_pass",
        "redemption_within_validity",
        "is_repeat_pass_buyer",
    )
    assert values(build_redemption_facts(facts_df), *columns) == [
        (1, "U1", 0, True, True),
        (1, "U2", -10, False, True),
        (2, "U1", 10, True, False),
        (2, "U2", 0, True, False),
    ]


def test_salting_skewed_passes_does_not_drop_or_duplicate_rows(monkeypatch):
    monkeypatch.setattr("foyer.operators.facts.redemptions.USES_PER_SALT", 2)
    monkeypatch.setattr("foyer.operators.facts.redemptions.SALTS", 3)
    redemption_keys = [
        (f"P{count}", sequence)
        for count in (2, 4, 9)
        for sequence in range(1, count + 1)
    ]
    rows = [
        {
            "pass_subscription_id": pass_id,
            "user_id": f"U{n % 2}",
            "pass_snack_discount": 5,
        }
        for pass_id, n in redemption_keys
    ]
    assert values(
        build_redemption_facts(facts(*rows)),
        "subscription_id",
        "usage_sequence",
        "holder_id",
    ) == [
        (pass_id, sequence, holder)
        for pass_id, sequence in redemption_keys
        for holder in ("U0", "U1")
    ]


def test_key_violations_distinguish_duplicates_from_conflicts():
    raw_df = bookings(
        {"booking_id": "B1", "total_amount": 10},
        {"booking_id": "B1 ", "total_amount": 10, "source_file": "new.csv"},
        {"booking_id": "B2", "total_amount": 10},
        {"booking_id": "B2"},
        {"booking_id": " "},
        {"booking_id": "B3"},
    )
    assert values(
        quality.find_booking_key_violations(raw_df),
        "booking_id",
        "problem",
        "files",
        "excess_amount",
    ) == [
        ("", "BLANK_KEY", 1, "0.00"),
        ("B1", "REPEATED", 2, "10.00"),
        ("B2", "CONFLICTING", 1, "10.00"),
    ]


def test_pass_rules_allow_boundary_values_and_report_every_violation():
    boundary_row = with_pass(pass_dining_voucher=250, ticket_base_amount=1500)
    facts_df = facts(
        boundary_row,
        boundary_row | {"booking_date": "2025-05-30", "ticket_base_amount": None},
        with_pass(
            pass_dining_voucher="250.01",
            ticket_base_amount="1499.99",
            booking_date="2025-05-31",
        ),
    )
    assert values(
        quality.find_pass_rule_violations(facts_df, plans()), "row_id", "violation"
    ) == [
        (3, violation)
        for violation in ("BELOW_MINIMUM", "EXPIRED", "OVER_CAP", "OVER_LIMIT")
    ]
