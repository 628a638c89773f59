"""Incremental refreshes must match a full rebuild and skip unaffected partitions."""

import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from foyer.plans import names
from foyer.plans.extracts import BY_BOOKING, BY_CUSTOMER, BY_TITLE, BY_VENUE
from foyer.plans.lookups import write_benefit_types, write_calendar, write_plans
from foyer.plans.raw import append_bookings, apply_changes
from foyer.plans.refresh import (
    build_tables,
    create_extracts,
    create_subtotals,
    maintain_tables,
    resolve_dependencies,
)
from foyer.plans.subtotals import subtotal_table_names
from foyer.plans.tables import TABLES
from foyer.queries.base import REPORTING_DATE
from foyer.sources.schemas import BOOKING_CHANGES, HOLIDAYS
from foyer.sources.warehouse import Warehouse
from tests.support.checks import settings, unreadable, values
from tests.support.rows import (
    bookings,
    make_benefit_catalogue,
    make_change_record,
    make_df,
    plans,
    make_raw_row,
)

LATER_REPORTING_DATE = date(2026, 5, 31)
PASS_BOOKING_VALUES = {
    "pass_subscription_id": "P1",
    "pass_ticket_discount": 50,
    "booking_category": "Movies",
    "event_name": "Up",
}


def start(warehouse: Warehouse, rows: list[dict], tables: list[str]) -> None:
    with warehouse.transaction() as transaction:
        append_bookings(transaction, bookings(*rows).coalesce(1))
        write_calendar(transaction, make_df(HOLIDAYS, []))
        write_plans(transaction, plans())
        write_benefit_types(transaction, make_benefit_catalogue())
        maintain_tables(transaction, REPORTING_DATE, tables)


def apply(warehouse: Warehouse, action: str, row: dict) -> None:
    with warehouse.transaction() as transaction:
        apply_changes(
            transaction,
            make_df(BOOKING_CHANGES, [make_change_record(1, 1, action, row)]),
        )


def test_venue_insert_and_delete_propagate_to_existing_facts_and_redemptions(warehouse):
    start(warehouse, [{"venue_id": " V1 ", **PASS_BOOKING_VALUES}], [names.REDEMPTIONS])
    for action, expected_venue_ids in (("INSERT", ["V1", "V1"]), ("DELETE", [None])):
        apply(warehouse, action, make_raw_row(2, user_id="U2"))
        assert values(warehouse.read(names.FACTS), "venue_id") == expected_venue_ids
        assert values(warehouse.read(names.REDEMPTIONS), "venue_key IS NOT NULL") == [
            action == "INSERT"
        ]


def test_incremental_refresh_does_not_read_or_rewrite_unaffected_partitions(warehouse):
    with settings(
        {"spark.foyer.idsPerPartition": "100", "spark.foyer.keyBuckets": "1000"}
    ):
        start(warehouse, [PASS_BOOKING_VALUES], list(TABLES))
        with warehouse.transaction() as transaction:
            create_extracts(transaction, TABLES)
            create_subtotals(transaction, TABLES)
    unaffected_partitions = {
        folder for folder in warehouse.snapshot().folders() if "part0=" in folder
    }
    unrelated_keys = {
        "user_id": "U2",
        "venue_id": "V2",
        "booking_date": "2026-01-01",
        "event_name": "Heat",
    }

    with unreadable(unaffected_partitions):
        apply(
            warehouse,
            "INSERT",
            make_raw_row(
                500,
                **PASS_BOOKING_VALUES | unrelated_keys | {"pass_subscription_id": "P2"},
            ),
        )
    assert (
        len(unaffected_partitions) == 28
        and unaffected_partitions < warehouse.snapshot().folders()
    )
    assert {
        warehouse.read(name).count()
        for name, table in TABLES.items()
        if table.partition_by
    } == {2}


def test_hot_venue_and_title_keys_refresh_without_scanning_historical_rows(warehouse):
    tables = resolve_dependencies([names.MOVIES, names.VENUE_PERFORMANCE])
    movie_booking = PASS_BOOKING_VALUES | {"venue_capacity": 100}
    with settings({"spark.foyer.idsPerPartition": "100"}):
        start(
            warehouse,
            [
                movie_booking | {"booking_id": "B1"},
                movie_booking | {"booking_id": "B2"},
            ],
            tables,
        )
        with warehouse.transaction() as transaction:
            create_extracts(transaction, tables)
            create_subtotals(transaction, tables)
    detail_table_prefixes = tuple(
        f"{warehouse.root}/{name}/"
        for name in (names.RAW, BY_VENUE.name, BY_TITLE.name)
    )
    resent_booking = make_raw_row(
        500,
        **movie_booking | {"booking_id": "B1", "user_id": "U2", "venue_capacity": 900},
    )

    with unreadable(
        folder
        for folder in warehouse.snapshot().folders()
        if folder.startswith(detail_table_prefixes)
    ):
        for action, expected in (("INSERT", (2, 2, 900)), ("DELETE", (2, 1, 100))):
            apply(warehouse, action, resent_booking)
            for venues_df in map(
                warehouse.read, (names.VENUES, names.VENUE_PERFORMANCE)
            ):
                assert values(
                    venues_df, "total_bookings", "unique_customers", "venue_capacity"
                ) == [expected]
            assert values(warehouse.read(names.MOVIES), "total_bookings") == [2]

    with warehouse.transaction() as transaction:
        build_tables(transaction, REPORTING_DATE, [names.MOVIES])
    assert (
        warehouse.snapshot()
        .tables.keys()
        .isdisjoint(subtotal_table_names(names.MOVIES))
    )


def test_refresh_succeeds_after_unreferenced_folders_are_deleted(warehouse):
    start(warehouse, [{"user_id": f"U{i}"} for i in range(20)], [names.CUSTOMERS])
    apply(warehouse, "DELETE", make_raw_row(1))
    unreferenced_folders = (
        set(str(file.parent) for file in Path(warehouse.root).rglob("*.parquet"))
        - warehouse.snapshot().folders()
    )
    assert unreferenced_folders
    for folder in unreferenced_folders:
        shutil.rmtree(folder)

    apply(warehouse, "DELETE", make_raw_row(2))
    assert warehouse.read(names.CUSTOMERS).count() == 18


def test_missing_extract_column_raises_instead_of_returning_null(warehouse):
    with warehouse.transaction() as transaction:
        BY_BOOKING.create(transaction, bookings({}))
    extract_df = BY_BOOKING.rows_of(
        warehouse.snapshot(), bookings({}).select("booking_id")
    )
    assert values(extract_df, BY_CUSTOMER.key_sql) == ["U1"]
    with pytest.raises(SparkRuntimeException, match="lacks genre"):
        values(extract_df, "genre")


def test_unknown_table_error_includes_table_name(warehouse):
    with pytest.raises(
        ValueError, match="dim_unicorn"
    ), warehouse.transaction() as transaction:
        maintain_tables(transaction, REPORTING_DATE, ["dim_unicorn"])
