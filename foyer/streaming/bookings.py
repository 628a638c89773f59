"""Incrementally update individual tables from raw booking rows that arrive in a folder as Parquet files."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from foyer.functions.dates import utc_now
from foyer.operators.changes import (
    Delta,
    booking_versions,
    latest_versions,
    find_duplicate_row_ids,
)
from foyer.operators.facts.bookings import clean_bookings
from foyer.operators.frames import project
from foyer.operators.marts import daily, venues
from foyer.plans.names import (
    CALENDAR,
    LATEST_BOOKINGS,
    LIVE_REVENUE_DAILY,
    LIVE_VENUE_DAYS,
)
from foyer.plans.parallel import run_in_parallel
from foyer.plans.updates import update_venue_days
from foyer.sources.inputs import stream_input
from foyer.sources.warehouse import Transaction, Warehouse, with_write_timestamp
from foyer.streaming.runner import start_stream

# Partition columns for the rows that daily marts retain for exact distinct counts: appended by id, looked up by date.
_ROW_ID_AND_DATE_COLUMNS = ("row_id", "booking_date")


def keep_latest_bookings(
    warehouse: Warehouse, bookings_dir: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate on the booking key, keeping the most recently loaded row regardless of arrival order.

    A narrow index table maps each booking to its row ids, so only the relevant partitions of the wide table are read,
    and full rows are compared only for bookings with duplicates.
    """
    index_table = f"{LATEST_BOOKINGS}_ids"

    def upsert_batch(transaction: Transaction, versions: DataFrame) -> None:
        ids = transaction.hold(versions.select("row_id", "booking_id"))
        transaction.append(index_table, ids, ["row_id", "booking_id"])
        indexed_ids = transaction.read(
            index_table,
            transaction.partitions_of(index_table, ids.select("booking_id")),
        )
        duplicate_ids = transaction.hold(find_duplicate_row_ids(indexed_ids, ids))
        duplicate_bits = transaction.hold_bits(duplicate_ids, "row_id")
        unique = duplicate_bits.others(versions)
        duplicates = duplicate_bits.members(versions)
        if LATEST_BOOKINGS in transaction.tables:
            existing = transaction.read(
                LATEST_BOOKINGS,
                transaction.partitions_of(LATEST_BOOKINGS, duplicate_ids),
            )
            latest = latest_versions(
                duplicates.unionByName(duplicate_bits.members(existing))
            ).unionByName(unique)
            transaction.apply(
                LATEST_BOOKINGS,
                Delta(
                    ids.select("row_id").union(duplicate_ids), latest, duplicate_bits
                ),
            )
        else:
            transaction.replace(
                LATEST_BOOKINGS,
                latest_versions(duplicates).unionByName(unique),
                ["row_id"],
            )

    versions = booking_versions(stream_input(warehouse.spark, bookings_dir, "bookings"))
    return start_stream(versions, warehouse, LATEST_BOOKINGS, upsert_batch, every)


def keep_revenue_daily(
    warehouse: Warehouse,
    bookings_dir: str,
    as_of: date | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the daily revenue mart through `as_of`, which defaults to each micro-batch's processing date.

    Each date in a micro-batch is re-aggregated from all of its rows so far, which keeps distinct counts exact. The
    calendar table must already exist in the warehouse.
    """
    rows_table = f"{LIVE_REVENUE_DAILY}_rows"
    totals_table = f"{LIVE_REVENUE_DAILY}_totals"

    def process_batch(transaction: Transaction, facts: DataFrame) -> None:
        days = facts.select("booking_date").distinct()
        is_first = totals_table not in transaction.tables
        totals = daily.revenue_day_totals(
            facts if is_first else facts.union(transaction.rows_of(rows_table, days))
        )

        def update_mart() -> None:
            if is_first:
                transaction.replace(totals_table, totals)
            else:
                transaction.upsert(totals_table, totals, days)
            all_totals = transaction.read(totals_table)
            calendar = transaction.read(CALENDAR)
            mart = daily.revenue_daily(all_totals, calendar, as_of or utc_now().date())
            transaction.replace(LIVE_REVENUE_DAILY, with_write_timestamp(mart))

        run_in_parallel(
            warehouse.spark,
            update_mart,
            lambda: transaction.append(rows_table, facts, _ROW_ID_AND_DATE_COLUMNS),
        )

    facts = clean_bookings(stream_input(warehouse.spark, bookings_dir, "bookings"))
    return start_stream(
        facts.select("row_id", *daily.REVENUE_INPUTS),
        warehouse,
        LIVE_REVENUE_DAILY,
        process_batch,
        every,
    )


def keep_venue_daily_metrics(
    warehouse: Warehouse, bookings_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain daily venue metrics, upserting each micro-batch's venue days and any that depend on them."""
    rows_table = f"{LIVE_VENUE_DAYS}_rows"

    def upsert_batch(transaction: Transaction, facts: DataFrame) -> None:
        transaction.append(rows_table, facts, _ROW_ID_AND_DATE_COLUMNS)
        if LIVE_VENUE_DAYS in transaction.tables:
            affected_keys = transaction.hold(
                project(facts, "booking_date", venue_id="booked_venue_id").distinct()
            )
            partition_rows = transaction.read(
                rows_table, transaction.partitions_of(rows_table, affected_keys)
            )
            update_venue_days(
                transaction, LIVE_VENUE_DAYS, partition_rows, affected_keys
            )
        else:
            transaction.replace(
                LIVE_VENUE_DAYS,
                with_write_timestamp(venues.venue_daily_metrics(facts)),
                ["venue_id"],
            )

    facts = clean_bookings(stream_input(warehouse.spark, bookings_dir, "bookings"))
    return start_stream(
        facts.select("row_id", *venues.VENUE_DAY_INPUTS),
        warehouse,
        LIVE_VENUE_DAYS,
        upsert_batch,
        every,
    )
