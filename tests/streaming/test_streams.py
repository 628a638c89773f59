"""Streaming tests that stop the query after each delivery and restart it from its checkpoint for the next."""

import os
import time
from datetime import date
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from foyer.operators.dimensions.history import customer_history
from foyer.operators.facts.bookings import clean_bookings
from foyer.operators.marts import daily, venues
from foyer.plans import names
from foyer.plans.audits import build_customer_report
from foyer.plans.customers import load_customers
from foyer.plans.lookups import write_calendar
from foyer.plans.raw import append_bookings
from foyer.plans.refresh import maintain_tables
from foyer.queries.base import REPORTING_DATE
from foyer.sources.schemas import BOOKING_CHANGES, BOOKINGS, HOLIDAYS
from foyer.sources.warehouse import Warehouse
from foyer.streaming.bookings import (
    keep_latest_bookings,
    keep_revenue_daily,
    keep_venue_daily_metrics,
)
from foyer.streaming.customers import (
    insert_new_customers,
    keep_customer_history,
    merge_customer_versions,
)
from foyer.streaming.files import files_to_marts, ingest_files
from tests.support.checks import assert_same_rows, values
from tests.support.messy import generate_messy_row
from tests.support.rows import (
    bookings,
    make_change_record,
    make_df,
    make_raw_csv_line,
    make_raw_row,
    write_landing_csv,
    write_parquet,
)


@pytest.fixture
def watched(tmp_path) -> Path:
    source_dir = tmp_path / "watched"
    source_dir.mkdir()
    return source_dir


@pytest.fixture
def deliver(warehouse, watched):
    """Write rows to a Parquet file in the watched directory and run a stream until the file is processed."""

    def run(stream_fn, schema: str, rows: list[dict], **options) -> None:
        write_parquet(watched / f"{len(list(watched.iterdir()))}.parquet", schema, rows)
        stream_fn(warehouse, str(watched), **options).awaitTermination()

    return run


def store_calendar_without_holidays(warehouse: Warehouse):
    with warehouse.transaction() as transaction:
        return write_calendar(transaction, make_df(HOLIDAYS, []))


def simulate_crash_before_checkpoint_commit(warehouse: Warehouse) -> None:
    """Simulate a crash just after the warehouse commit: delete the latest checkpoint commit so Spark replays the batch."""
    latest_commit = max(Path(warehouse.root).glob("_checkpoints/*/commits/[0-9]*"))
    latest_commit.unlink()
    latest_commit.with_name(f".{latest_commit.name}.crc").unlink()


def make_city_change(
    batch_no: int, customer_id: str, booking_date: str, city: str
) -> dict:
    return make_change_record(
        batch_no,
        batch_no,
        "INSERT",
        make_raw_row(
            9, user_id=customer_id, booking_date=booking_date, customer_city=city
        ),
    )


def test_raw_table_and_marts_are_committed_atomically(warehouse, watched):
    def start(**options):
        return files_to_marts(
            warehouse, str(watched), date(2025, 3, 1), [names.REVENUE_DAILY], **options
        )

    write_landing_csv(watched / "a.csv", [make_raw_csv_line(total_amount="10")] * 5)
    with pytest.raises(StreamingQueryException, match=names.CALENDAR):
        start().awaitTermination()
    assert warehouse.latest_version() == 0

    store_calendar_without_holidays(warehouse)
    query = start(every="1 second")
    try:
        query.processAllAvailable()
        write_landing_csv(
            watched / "late.csv",
            [make_raw_csv_line(total_amount="7", booking_date="2025-02-28")],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(
        warehouse.read(names.REVENUE_DAILY),
        "booking_date",
        "total_revenue",
        "revenue_7day_ma",
    ) == [
        ("2025-02-28", "7.00", 7),
        ("2025-03-01", "50.00", 28.5),
    ]


def test_backlog_loads_in_bounded_batches_and_multipart_upload_stays_intact(
    warehouse, watched
):
    write_landing_csv(watched / "[odd] {name}*.csv", [make_raw_csv_line()])
    write_landing_csv(watched / "large.csv/part-0", [make_raw_csv_line()])
    (watched / "large.csv/part-1").write_text(
        f"{make_raw_csv_line()}\n{make_raw_csv_line()}\n"
    )
    query = files_to_marts(warehouse, str(watched), tables=(), max_batch_bytes=1)
    query.awaitTermination()

    assert len(query.recentProgress) == 3
    assert values(warehouse.read(names.RAW), "source_file") == [
        "[odd] {name}*.csv",
        *["large.csv"] * 3,
    ]


def test_two_uploads_create_two_customer_versions_and_rewrite_only_affected_partitions(
    warehouse, watched
):
    store_calendar_without_holidays(warehouse)
    tables = [names.CUSTOMER_METRICS, names.BOOKING_TRENDS, names.FACTS]
    other_customer_lines = [
        make_raw_csv_line(booking_id=f"B{number}", user_id=f"U{number}")
        for number in range(10, 30)
    ]
    city_change_line = make_raw_csv_line(
        booking_id="B2",
        booking_date="2025-06-01",
        customer_city="Brill",
        total_amount="5",
    )
    partition_dirs = []
    for file_name, lines in {
        "a.csv": [
            make_raw_csv_line(customer_city="Arden", total_amount="10"),
            *other_customer_lines,
        ],
        "b.csv": [city_change_line],
    }.items():
        write_landing_csv(watched / file_name, lines)
        files_to_marts(
            warehouse, str(watched), REPORTING_DATE, tables, versioned=True
        ).awaitTermination()
        partition_dirs.append(
            set(warehouse.snapshot().tables[names.CUSTOMERS].folders.values())
        )

    report_df = build_customer_report(warehouse.snapshot()).filter("customer_id = 'U1'")
    assert values(
        report_df,
        "version_number",
        "customer_city",
        "expiry_date",
        "fact_rows",
        "lifetime_revenue",
    ) == [
        (1, "Arden", "2025-06-01", None, None),
        (2, "Brill", "9999-12-31", 2, "15.00"),
    ]
    assert values(warehouse.read(names.BOOKING_TRENDS), "sum(total_bookings)") == [22]
    assert (len(partition_dirs[0]), len(partition_dirs[1] - partition_dirs[0])) == (
        4,
        1,
    )


def initialize_venues(warehouse: Warehouse) -> None:
    with warehouse.transaction() as transaction:
        append_bookings(transaction, bookings({"venue_capacity": 10}))
        maintain_tables(transaction, REPORTING_DATE, [names.VENUES, names.VENUE_DAYS])


def test_city_change_preserves_loyalty_tier_and_pass_flag(warehouse, deliver):
    load_customers(warehouse, bookings({"pass_subscription_id": "P1"}, *[{}] * 17))
    # The first city change redelivers the 9th booking, and the third adds the 20th.
    for batch_no, (city, booking_id) in enumerate(
        [("Arden", "B9"), ("Brill", "B19"), ("Éze", "B20")]
    ):
        city_change = make_city_change(batch_no, "U1", "2025-05-01", city) | {
            "booking_id": booking_id
        }
        deliver(merge_customer_versions, BOOKING_CHANGES, [city_change])
    versions_df = warehouse.read(names.CUSTOMER_VERSIONS)
    versions = values(
        versions_df, "version_number", "loyalty_tier", "has_pass_subscription"
    )
    assert versions == [
        (1, "Gold", True),
        (2, "Gold", True),
        (3, "Gold", True),
        (4, "Platinum", True),
    ]


def test_new_customer_is_inserted_from_first_batch_only(warehouse, deliver):
    assert load_customers(warehouse, bookings({"customer_city": "Arden"})) == 1
    initial_changes = [
        make_city_change(2, "U2", "2025-05-02", "Éze"),
        make_city_change(1, "U2", "2025-05-01", "Brill"),
    ]
    deliver(
        insert_new_customers,
        BOOKING_CHANGES,
        [*initial_changes, make_city_change(1, " U1", "2025-05-01", "Brill")],
    )
    deliver(
        insert_new_customers,
        BOOKING_CHANGES,
        [make_city_change(3, "U2", "2025-06-01", "Arden")],
    )

    assert values(
        warehouse.read(names.CUSTOMER_VERSIONS),
        "customer_id",
        "customer_city",
        "change_reason",
    ) == [
        ("U1", "Arden", "INITIAL_LOAD"),
        ("U2", "Brill", "NEW_CUSTOMER"),
    ]
    assert values(
        warehouse.read(names.CUSTOMER_LOADS), "commit_no", "rows_inserted"
    ) == [(2, 1), (3, 0)]


def test_city_change_creates_version_unless_late_arriving(warehouse, deliver):
    load_customers(warehouse, bookings({"customer_city": "Arden"}))
    city_updates = [
        ("2025-05-01", "Arden"),
        ("2025-04-01", "Éze"),
        ("2025-06-01", "Brill"),
    ]
    for batch_no, (booking_date, city) in enumerate(city_updates):
        deliver(
            merge_customer_versions,
            BOOKING_CHANGES,
            [make_city_change(batch_no, "U1", booking_date, city)],
        )

    versions_df = warehouse.read(names.CUSTOMER_VERSIONS)
    assert values(
        versions_df, "version_number", "customer_city", "expiry_date", "is_current"
    ) == [
        (1, "Arden", "2025-06-01", False),
        (2, "Brill", "9999-12-31", True),
    ]
    assert values(
        versions_df,
        "count(DISTINCT customer_key)",
        "count(DISTINCT customer_version_key)",
    ) == [(1, 2)]
    assert values(versions_df, "version_number", "created_at < updated_at") == [
        (1, True),
        (2, False),
    ]


def test_keeps_latest_row_regardless_of_arrival_order_and_replay_is_idempotent(
    warehouse, deliver
):
    deliver(
        keep_latest_bookings,
        BOOKINGS,
        [
            make_raw_row(2, booking_id="B1"),
            make_raw_row(3),
            make_raw_row(9, booking_id=" "),
        ],
    )
    deliver(
        keep_latest_bookings,
        BOOKINGS,
        [make_raw_row(1, quantity=5), make_raw_row(4, booking_id=" B3", quantity=6)],
    )
    simulate_crash_before_checkpoint_commit(warehouse)
    deliver(keep_latest_bookings, BOOKINGS, [])

    assert values(
        warehouse.read(names.LATEST_BOOKINGS),
        "booking_id",
        "row_id",
        "quantity",
        "versions",
    ) == [
        ("B1", 2, None, 2),
        ("B3", 4, 6, 2),
    ]


def test_stream_rejects_tables_populated_from_another_checkpoint(warehouse, deliver):
    with warehouse.transaction() as transaction:
        transaction.marks["streams"] = {
            names.LATEST_BOOKINGS: {"id": "an earlier stream", "batch_id": 5}
        }
    with pytest.raises(StreamingQueryException, match="not the one that filled"):
        deliver(keep_latest_bookings, BOOKINGS, [make_raw_row(1)])


@pytest.fixture
def deliver_messy_rows(deliver):
    """Stream messy rows in random order, ending with a small batch, and return all rows as a DataFrame."""

    def run(stream_fn, **options):
        rng = Random(4)
        rows = [
            generate_messy_row(rng, row_id) for row_id in rng.sample(range(1000), 300)
        ]
        for batch_rows in (rows[:150], rows[150:290], rows[290:]):
            deliver(stream_fn, BOOKINGS, batch_rows, **options)
        return make_df(BOOKINGS, rows)

    return run


def test_streamed_customer_history_matches_backfill(warehouse, deliver_messy_rows):
    raw_df = deliver_messy_rows(keep_customer_history)
    assert_same_rows(warehouse.read(names.CUSTOMER_HISTORY), customer_history(raw_df))


def test_streamed_revenue_matches_batch_mart(warehouse, deliver_messy_rows):
    calendar_df = store_calendar_without_holidays(warehouse)
    daily_totals_df = daily.revenue_day_totals(
        clean_bookings(deliver_messy_rows(keep_revenue_daily, as_of=REPORTING_DATE))
    )
    assert_same_rows(
        warehouse.read(names.LIVE_REVENUE_DAILY),
        daily.revenue_daily(daily_totals_df, calendar_df, REPORTING_DATE),
    )


def test_streamed_venue_daily_metrics_match_batch_mart(warehouse, deliver_messy_rows):
    facts_df = clean_bookings(deliver_messy_rows(keep_venue_daily_metrics))
    assert_same_rows(
        warehouse.read(names.LIVE_VENUE_DAYS), venues.venue_daily_metrics(facts_df)
    )
