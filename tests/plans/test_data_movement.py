"""Tests for the shuffles, broadcasts and writes performed by builds and incremental refreshes."""

import re

import pytest

from foyer.operators.changes import latest_versions
from foyer.operators.dimensions.customers import dim_customer
from foyer.operators.dimensions.movies import MOVIE_SUMMARY
from foyer.operators.dimensions.venues import VENUE_SUMMARY
from foyer.operators.frames import project
from foyer.operators.joins import BitSet
from foyer.operators.marts.customers import customer_metrics
from foyer.operators.marts.venues import ACTIVITY_SUMMARY
from foyer.plans import names
from foyer.plans.extracts import BY_CUSTOMER
from foyer.plans.raw import append_bookings, apply_changes
from foyer.plans.refresh import create_extracts, create_subtotals, maintain_tables
from foyer.plans.tables import TABLES
from foyer.queries.base import REPORTING_DATE
from foyer.sources.schemas import BOOKING_CHANGES, BOOKINGS
from foyer.sources.warehouse import SIEVE_SLOTS, Warehouse
from foyer.streaming import bookings as streams
from tests.plans.test_refresh import PASS_BOOKING_VALUES, start
from tests.support.checks import (
    assert_same_rows,
    noted_writes,
    get_physical_plan,
    get_shuffled_columns,
    get_operator_subtrees,
    values,
)
from tests.support.rows import (
    bookings,
    make_change_record,
    facts,
    make_df,
    make_raw_row,
    write_parquet,
)


def apply_changes_and_capture_plans(
    warehouse: Warehouse, *changes: tuple[str, dict]
) -> dict[str, str]:
    """Apply (action, row) changes and return the physical plan of each write, keyed by output path."""
    changes_df = make_df(
        BOOKING_CHANGES,
        [make_change_record(1, index, *change) for index, change in enumerate(changes)],
    )
    with noted_writes() as plans, warehouse.transaction() as transaction:
        apply_changes(transaction, changes_df)
    return plans


def assert_equals_rebuild(warehouse: Warehouse, table: str) -> None:
    assert_same_rows(
        warehouse.read(table),
        TABLES[table].build(warehouse.snapshot(), REPORTING_DATE, {}),
    )


def test_bitset_membership_is_exact_for_null_and_boundary_values():
    numbers = [None, -(2**63), -65, -64, -1, 0, 1, 63, 64, 2**60, 2**63 - 1]
    df = make_df(
        "n bigint, place int",
        [{"n": number, "place": index} for index, number in enumerate(numbers)],
    )
    bitset = BitSet.of(df.filter("place % 2 = 0"), "n")
    assert (values(bitset.members(df), "n"), values(bitset.others(df), "n")) == (
        numbers[::2],
        numbers[1::2],
    )


def test_upsert_copies_existing_rows_in_small_scans_without_shuffle(
    spark, warehouse, monkeypatch
):
    df = project(spark.range(300_000), row_id="id * 100", amount="xxhash64(id)")
    monkeypatch.setattr(
        "foyer.sources.warehouse.TASK_BYTES",
        500_000 // spark.sparkContext.defaultParallelism,
    )
    with warehouse.transaction() as transaction:
        transaction.replace("amounts", df, ["row_id"], scanned=True)
        updates_df = project(df.filter("row_id % 1000000 = 0"), "row_id", amount="0L")
        with noted_writes() as plans:
            transaction.upsert("amounts", updates_df, updates_df.select("row_id"))

    (plan,) = plans.values()
    assert "/amounts/" in plan and "/amounts/" not in get_operator_subtrees(
        plan, "Exchange"
    )
    assert get_physical_plan(warehouse.read("amounts")).count("/amounts/") == 2
    assert values(warehouse.read("amounts"), "count(*)", "count_if(amount = 0)") == [
        (300_000, 30)
    ]


def test_trends_match_rebuild_with_shared_bookings_and_city_changes(
    warehouse, monkeypatch
):
    shared = {"booking_id": "B1", "customer_city": "Arden", "total_amount": 10}
    rows = [
        shared,
        shared | {"user_id": "U2"},
        shared | {"user_id": "U3"},
        shared | {"booking_date": "2025-04-01"},
    ]
    start(warehouse, rows, [names.BOOKING_TRENDS])
    apply_changes_and_capture_plans(
        warehouse,
        ("INSERT", make_raw_row(5, booking_date="2025-05-01", customer_city="Brill")),
    )
    assert_equals_rebuild(warehouse, names.BOOKING_TRENDS)

    monkeypatch.setattr("foyer.sources.warehouse.SIEVE_SLOTS", 2)
    apply_changes_and_capture_plans(
        warehouse, ("DELETE", make_raw_row(2)), ("DELETE", make_raw_row(5))
    )
    assert_equals_rebuild(warehouse, names.BOOKING_TRENDS)


def test_unbounded_tables_are_not_broadcast_regardless_of_file_size(warehouse):
    with noted_writes() as plans:
        start(
            warehouse, [{}], [names.FACTS, names.BOOKING_TRENDS, names.CUSTOMER_METRICS]
        )
        with warehouse.transaction() as transaction:
            append_bookings(transaction, make_df(BOOKINGS, [make_raw_row(2)]))

    broadcast_subtrees = "".join(
        get_operator_subtrees(plan, "BroadcastExchange") for plan in plans.values()
    )
    assert {
        name
        for name in warehouse.snapshot().tables
        if f"/{name}/" in broadcast_subtrees
    } == {names.CALENDAR}


def test_lookup_keys_are_broadcast_only_up_to_threshold(spark, warehouse, monkeypatch):
    monkeypatch.setattr("foyer.sources.warehouse.MAX_BROADCAST_VALUES", 5)
    with warehouse.transaction() as transaction:
        transaction.replace("ids", spark.range(10))
        for key_count in (5, 6):
            matched_df = transaction.rows_of(
                "ids", transaction.hold_keys(spark.range(key_count))
            )
            assert (
                "Broadcast" in get_physical_plan(matched_df),
                matched_df.count(),
            ) == (key_count == 5, key_count)


def test_string_keys_join_on_hash_with_null_safe_equality_check(warehouse):
    teams_df = make_df(
        "team string", [{"team": team} for team in ("a", " a", "b", None)]
    )
    warehouse.publish("teams", teams_df, ["team"])
    matched_df = warehouse.snapshot().rows_of(
        "teams", teams_df.filter("team = 'a' OR team IS NULL")
    )
    assert re.search(
        r"Left keys \[1\]: \[xxhash64.*\n.*\n.*\nJoin condition: .*<=>",
        get_physical_plan(matched_df),
    )
    assert values(matched_df, "team") == [None, "a"]


def test_redemptions_are_recomputed_only_when_customer_passes_change(warehouse):
    start(warehouse, [PASS_BOOKING_VALUES], [names.REDEMPTIONS])
    initial_metadata = warehouse.snapshot().tables[names.REDEMPTIONS]
    apply_changes_and_capture_plans(warehouse, ("INSERT", make_raw_row(2)))
    assert warehouse.snapshot().tables[names.REDEMPTIONS] == initial_metadata

    apply_changes_and_capture_plans(
        warehouse, ("INSERT", make_raw_row(2, pass_subscription_id="P2"))
    )
    assert values(
        warehouse.read(names.REDEMPTIONS),
        "subscription_id",
        "customer_pass_purchase_count",
    ) == [("P1", 2)]


def test_facts_are_built_without_shuffle_and_written_once_per_change(warehouse):
    with noted_writes() as plans:
        start(warehouse, [{"venue_id": " V1 "}], [names.FACTS])
    assert [
        get_shuffled_columns(plan)
        for path, plan in plans.items()
        if f"/{names.FACTS}/" in path
    ] == [[]]

    assert (
        sum(
            f"/{names.FACTS}/" in path
            for path in apply_changes_and_capture_plans(
                warehouse, ("INSERT", make_raw_row(2))
            )
        )
        == 1
    )
    assert values(warehouse.read(names.FACTS), "row_id", "venue_id") == [
        (1, "V1"),
        (2, "V1"),
    ]


@pytest.mark.parametrize("slots", [2, SIEVE_SLOTS])
def test_distinct_counts_are_updated_without_broadcasting_key_value_pairs(
    warehouse, monkeypatch, slots
):
    monkeypatch.setattr("foyer.sources.warehouse.SIEVE_SLOTS", slots)
    rows = [
        {"user_id": f"U{index % 5}", "venue_id": f"V{index % 2}"} for index in range(12)
    ]
    start(warehouse, rows, [names.VENUES])
    plans = apply_changes_and_capture_plans(
        warehouse,
        ("DELETE", make_raw_row(1)),
        ("DELETE", make_raw_row(4)),
        ("INSERT", make_raw_row(20, booking_id="B2")),
    )

    assert not any(
        "measure#" in get_operator_subtrees(plan, "BroadcastExchange")
        for plan in plans.values()
    )
    assert_equals_rebuild(warehouse, names.VENUES)


def test_mart_refresh_does_not_broadcast_high_cardinality_keys(warehouse):
    tables = [names.VENUE_DAYS, names.COHORTS]
    start(warehouse, [{}, {"user_id": "U2", "booking_id": "B1"}], tables)
    plans = apply_changes_and_capture_plans(
        warehouse, ("INSERT", make_raw_row(3, booking_date="2025-02-27"))
    )

    for columns in re.findall(
        r"BroadcastExchange\n(Input .*)", "".join(plans.values())
    ):
        assert "booking_id" not in columns and "cohort_month" not in columns
        assert not ("venue_id" in columns and "booking_date" in columns)
    for table in tables:
        assert_equals_rebuild(warehouse, table)


def test_full_rows_are_compared_only_for_bookings_with_multiple_versions(
    warehouse, tmp_path, monkeypatch
):
    compared_row_ids = []

    def spy_get_latest_versions(versions_df):
        compared_row_ids.append(values(versions_df, "row_id"))
        return latest_versions(versions_df)

    monkeypatch.setattr(
        streams, "latest_versions", spy_get_latest_versions
    )  # Target must match the name imported by streams
    for index, rows in enumerate(
        [
            [make_raw_row(1), make_raw_row(2), make_raw_row(2)],
            [make_raw_row(3, booking_id="B1"), make_raw_row(4)],
        ]
    ):
        write_parquet(tmp_path / "watched" / f"{index}.parquet", BOOKINGS, rows)
        streams.keep_latest_bookings(
            warehouse, str(tmp_path / "watched")
        ).awaitTermination()

    assert compared_row_ids == [[2, 2], [1, 3]]
    latest_df = warehouse.read(names.LATEST_BOOKINGS)
    assert values(latest_df, "booking_id", "row_id", "versions") == [
        ("B1", 3, 2),
        ("B2", 2, 2),
        ("B4", 4, 1),
    ]


@pytest.mark.parametrize(
    ("summary", "make"),
    [(VENUE_SUMMARY, bookings), (MOVIE_SUMMARY, bookings), (ACTIVITY_SUMMARY, facts)],
)
def test_rows_with_same_key_aggregate_to_one_subtotal(summary, make):
    overrides = [
        {"screen_number": n, "ticket_type": f"T{n}", "booking_date": f"2025-03-0{n}"}
        for n in (1, 2, 3)
    ]
    df = summary.relevant(make(*(PASS_BOOKING_VALUES | row for row in overrides)))
    assert summary.subtotal(df, [summary.key]).count() == 1
    by_key_df, by_row_df = (
        summary.roll_up(summary.subtotal(df, [summary.key, *extra_keys]))
        for extra_keys in ([], ["row_id"])
    )
    assert_same_rows(by_key_df, by_row_df)


def test_extract_prunes_unused_columns_and_extends_schema_for_new_table(warehouse):
    start(
        warehouse,
        [{"user_email": "first", "booking_date": "2025-06-01"}],
        [names.COHORTS],
    )
    apply_changes_and_capture_plans(warehouse, ("INSERT", make_raw_row(2)))
    assert "user_email" not in warehouse.read(BY_CUSTOMER.name).columns

    with warehouse.transaction() as transaction:
        maintain_tables(transaction, REPORTING_DATE, [names.CUSTOMERS])
    apply_changes_and_capture_plans(warehouse, ("DELETE", make_raw_row(2)))
    assert values(warehouse.read(names.CUSTOMERS), "customer_email") == ["first"]
    assert_equals_rebuild(warehouse, names.COHORTS)


def test_distinct_count_pairs_are_written_once_without_shuffle_and_duplicates_count_once(
    warehouse,
):
    start(warehouse, [{"booking_id": "B1"}] * 3, [names.VENUES])
    with noted_writes() as plans, warehouse.transaction() as transaction:
        create_extracts(transaction, [names.VENUES])
        create_subtotals(transaction, [names.VENUES])
    assert [
        get_shuffled_columns(plan)
        for path, plan in plans.items()
        if f"/{names.VENUES}_pairs/" in path
    ] == [[]]

    initial_pair_folders = {
        folder for folder in warehouse.snapshot().folders() if "_pairs/" in folder
    }
    apply_changes_and_capture_plans(
        warehouse,
        ("DELETE", make_raw_row(1)),
        ("INSERT", make_raw_row(2, user_id="U2")),
    )
    assert (
        initial_pair_folders and initial_pair_folders < warehouse.snapshot().folders()
    )
    assert values(
        warehouse.read(names.VENUES), "total_bookings", "unique_customers"
    ) == [(2, 2)]


def test_customer_totals_are_not_shuffled_at_daily_grain(warehouse):
    rows = [{}, {}, {"booking_date": "2025-03-02"}]
    customers_df = warehouse.publish(names.CUSTOMERS, dim_customer(bookings(*rows)))
    metrics_df = customer_metrics(customers_df, facts(*rows), REPORTING_DATE)
    shuffles = get_shuffled_columns(get_physical_plan(metrics_df))
    assert shuffles and not any("booking_date" in columns for columns in shuffles)
    assert values(metrics_df, "total_bookings", "unique_booking_days") == [(3, 2)]
