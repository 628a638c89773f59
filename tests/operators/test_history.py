"""Tests for SCD Type 2 customer history."""

from datetime import date
from random import Random

from foyer.operators.dimensions import history
from foyer.operators.dimensions.customers import (
    extract_customer_profiles,
    dim_customer,
    stage_customers,
)
from foyer.sources.schemas import BOOKING_CHANGES
from tests.support.checks import values
from tests.support.rows import bookings, make_change_record, make_df, make_raw_row

VERSION_COLUMNS = (
    "version_number",
    "customer_city",
    "effective_date",
    "expiry_date",
    "is_current",
    "change_reason",
)


def make_city_booking(day: str, city: str | None, **overrides):
    return {"booking_date": day, "customer_city": city, **overrides}


def make_city_change_bookings():
    return bookings(
        make_city_booking("2025-01-01", "Arden"),
        make_city_booking("2025-02-01", " Arden", user_segment="VIP"),
        make_city_booking("2025-06-01", "Éze", user_segment="VIP"),
        make_city_booking("2025-06-01", "Brill", user_segment="VIP"),
        make_city_booking("2025-06-11", "Arden"),
    )


def test_changing_and_reverting_city_creates_three_versions():
    assert values(
        history.customer_history(make_city_change_bookings()), *VERSION_COLUMNS
    ) == [
        (1, "Arden", "2025-01-01", "2025-06-01", False, "INITIAL_LOAD"),
        (2, "Brill", "2025-06-01", "2025-06-11", False, "CITY_CHANGED"),
        (3, "Arden", "2025-06-11", "9999-12-31", True, "CITY_CHANGED"),
    ]


def test_segment_history_distinguishes_upgrades_from_downgrades_even_when_city_changes():
    profiles = [
        ("Arden", "New"),
        ("Brill", "VIP"),
        ("Brill", "Regular"),
        ("Arden", "Regular"),
        ("Arden", None),
    ]
    rows = [
        make_city_booking(f"2025-01-0{day}", city, user_segment=segment)
        for day, (city, segment) in enumerate(profiles, start=1)
    ]
    columns = ("version_number", "previous_segment", "city_changed", "change_reason")
    assert values(history.build_segment_history(bookings(*rows)), *columns) == [
        (1, None, False, "INITIAL_LOAD"),
        (2, "New", True, "SEGMENT_UPGRADED"),
        (3, "VIP", False, "SEGMENT_DOWNGRADED"),
        (4, "Regular", True, "CITY_CHANGED"),
        (5, "Regular", False, "SEGMENT_CHANGED"),
    ]


def test_version_attributes_use_all_bookings_before_expiry():
    initial_rows = [make_city_booking("2025-01-01", "Arden", age="30")] * 3 + [
        make_city_booking("2025-02-01", "Arden", pass_subscription_id=" ")
    ]
    same_day_rows = [
        make_city_booking("2025-03-01", "Brill", age="31", source_file="b.csv"),
        make_city_booking("2025-03-01", "Éze", source_file="a.csv"),
    ]
    versions_df = history.versioned_customers(bookings(*initial_rows, *same_day_rows))

    assert versions_df.dtypes == dim_customer(bookings()).dtypes
    assert values(
        versions_df, *VERSION_COLUMNS, "age", "loyalty_tier", "has_pass_subscription"
    ) == [
        (
            1,
            "Arden",
            "2025-01-01",
            "2025-03-01",
            False,
            "INITIAL_LOAD",
            None,
            "Bronze",
            True,
        ),
        (
            2,
            "Brill",
            "2025-03-01",
            "9999-12-31",
            True,
            "CITY_CHANGED",
            31,
            "Silver",
            True,
        ),
    ]


def test_as_of_lookup_returns_new_version_on_its_effective_date():
    versions_df = history.customer_history(make_city_change_bookings())
    columns = ("customer_city", "current_version", "city_differs")
    assert values(
        history.get_versions_as_of(versions_df, date(2025, 6, 1)), *columns
    ) == [("Brill", 3, True)]
    assert (
        values(history.get_versions_as_of(versions_df, date(2024, 12, 31)), *columns)
        == []
    )


def test_move_to_previous_city_counts_as_return_move():
    moves_df = history.summarize_city_moves(
        history.customer_history(make_city_change_bookings())
    )
    assert values(
        moves_df, "from_city", "to_city", "return_moves", "avg_days_before_move"
    ) == [
        ("Arden", "Brill", 0, 151),
        ("Brill", "Arden", 1, 10),
    ]


def test_multi_batch_merge_matches_sequential_processing():
    rng = Random(11)

    def make_random_booking(customer: int):
        return make_city_booking(
            f"2025-01-0{rng.randint(1, 6)}",
            rng.choice([None, "Arden", "Brill"]),
            user_id=f"U{customer}",
        )

    existing_rows = [make_random_booking(customer) for customer in range(20)]
    staged_rows = [
        (batch, make_random_booking(customer))
        for batch in range(6)
        for customer in rng.sample(range(40), 25)
    ]

    versions = {
        row["user_id"]: [(row["customer_city"], row["booking_date"], "INITIAL_LOAD")]
        for row in existing_rows
    }
    latest_dates = {row["user_id"]: row["booking_date"] for row in existing_rows}
    for _, row in staged_rows:
        customer, city, day = row["user_id"], row["customer_city"], row["booking_date"]
        if customer not in versions:
            versions[customer] = [(city, day, "NEW_CUSTOMER")]
        elif day >= latest_dates[customer] and city != versions[customer][-1][0]:
            versions[customer].append((city, day, "CITY_CHANGED"))
        latest_dates[customer] = max(day, latest_dates.get(customer, day))
    expected = [
        (
            customer,
            version,
            city,
            day,
            entries[version][1] if version < len(entries) else "9999-12-31",
            version == len(entries),
            reason,
        )
        for customer, entries in sorted(versions.items())
        for version, (city, day, reason) in enumerate(entries, start=1)
    ]

    change_records = [
        make_change_record(batch, index, "INSERT", make_raw_row(index, **row))
        for index, (batch, row) in enumerate(staged_rows)
    ]
    changes_df = make_df(BOOKING_CHANGES, change_records)
    profiles_df = extract_customer_profiles(changes_df, "batch_no")
    merged_df = history.merge_versions(
        dim_customer(bookings(*existing_rows)), stage_customers(changes_df), profiles_df
    )
    assert values(merged_df, "customer_id", *VERSION_COLUMNS) == expected
