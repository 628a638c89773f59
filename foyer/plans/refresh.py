"""Build derived tables and keep them in sync with every change to the raw table.

A change and its downstream updates commit atomically, so tables stay consistent and need no staleness tracking.
"""

from collections.abc import Callable, Collection, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import replace
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark import inheritable_thread_target

from foyer.functions.dates import utc_now
from foyer.operators.changes import Delta
from foyer.operators.frames import assign
from foyer.plans.extracts import EXTRACTS, Extract
from foyer.plans.names import RAW
from foyer.plans.parallel import run_in_parallel
from foyer.plans.subtotals import SummaryUpdater, subtotal_table_names
from foyer.plans.tables import AS_OF, TABLES
from foyer.plans.updates import ChangeContext
from foyer.sources.schemas import RAW_COLUMNS
from foyer.sources.warehouse import (
    MAINTAINED,
    REFRESHED_AT,
    Snapshot,
    Transaction,
    with_write_timestamp,
)


class RefreshTiming(NamedTuple):
    """Start and end times of a table refresh, in UTC."""

    table: str
    started_at: datetime
    finished_at: datetime


def get_maintained_tables(snapshot: Snapshot) -> dict[str, date]:
    """Return the reporting date of each incrementally maintained table, keyed by table name."""
    return {
        name: date.fromisoformat(as_of)
        for name, as_of in snapshot.marks.get(MAINTAINED, {}).items()
    }


def resolve_dependencies(table_names: Iterable[str]) -> list[str]:
    """Return the given tables and all their upstream derived tables, in dependency order."""
    required = set(table_names)
    if unknown := required - TABLES.keys():
        raise ValueError(f"Unknown tables: {sorted(unknown)}")
    for name in reversed(TABLES):
        if name in required:
            required.update(TABLES[name].arguments)
    return [name for name in TABLES if name in required]


def build_tables(
    transaction: Transaction, as_of: date, table_names: Collection[str]
) -> None:
    """Fully rebuild the given tables. Their dependencies must be included or already maintained."""

    def build_table(name: str) -> None:
        table = TABLES[name]
        transaction.replace(
            name,
            with_write_timestamp(table.build(transaction, as_of, {})),
            table.partition_by,
            table.scanned,
        )
        # The business rules may have changed, so force the next update to recreate the subtotals.
        for stale_table in subtotal_table_names(name):
            transaction.tables.pop(stale_table, None)

    _write_in_dependency_order(transaction, table_names, build_table)
    _record_reporting_date(transaction, as_of, table_names)


def maintain_tables(
    transaction: Transaction, as_of: date, table_names: Iterable[str] = ()
) -> None:
    """Restate all maintained tables for the reporting date, and build any of `table_names` not yet maintained."""

    def restate_table(name: str) -> None:
        table = TABLES[name]
        if table.dated_columns:
            restated_df = assign(
                transaction.read(name).drop(REFRESHED_AT), **table.dated_columns(as_of)
            )
            transaction.rewrite(
                name,
                list(transaction.tables[name].folders),
                with_write_timestamp(restated_df),
            )
        elif AS_OF in table.arguments:
            transaction.replace(
                name, with_write_timestamp(table.build(transaction, as_of, {}))
            )

    as_of_dates = get_maintained_tables(transaction)
    _write_in_dependency_order(
        transaction,
        [name for name in as_of_dates if as_of_dates[name] != as_of],
        restate_table,
    )
    _record_reporting_date(transaction, as_of, as_of_dates)
    build_tables(
        transaction,
        as_of,
        [name for name in resolve_dependencies(table_names) if name not in as_of_dates],
    )


def create_extracts(transaction: Transaction, table_names: Iterable[str]) -> None:
    """Build from the raw table any extract that is missing a column needed to update the given tables."""
    required_extracts = [
        extract for name in table_names for extract in TABLES[name].extracts
    ]
    to_create = []
    for extract in EXTRACTS:
        required_columns = {
            column
            for required in required_extracts
            if required.name == extract.name
            for column in required.kept
        }
        stored_columns = set(
            transaction.tables[extract.name].columns
            if extract.name in transaction.tables
            else ()
        )
        if required_columns - stored_columns:
            to_create.append(extract.only(required_columns | stored_columns))
    run_in_parallel(
        transaction.spark,
        *(
            partial(extract.create, transaction, transaction.read(RAW))
            for extract in to_create
        ),
    )


def create_subtotals(transaction: Transaction, table_names: Iterable[str]) -> None:
    """Build from the extracts any missing subtotals needed to update the given tables."""
    summaries = [
        name for name in table_names if isinstance(TABLES[name].update, SummaryUpdater)
    ]
    run_in_parallel(
        transaction.spark,
        *(partial(TABLES[name].update.create, transaction, name) for name in summaries),
    )


def get_stored_extracts(snapshot: Snapshot) -> list[Extract]:
    """Return the extracts that exist in the warehouse."""
    return [extract for extract in EXTRACTS if extract.name in snapshot.tables]


def apply_delta(transaction: Transaction, delta: Delta) -> list[RefreshTiming]:
    """Apply a delta to the raw table, if there is one, and incrementally update every maintained table."""
    as_of_dates = get_maintained_tables(transaction)
    create_extracts(transaction, as_of_dates)
    create_subtotals(transaction, as_of_dates)
    before = replace(transaction, tables=dict(transaction.tables))
    extracts = get_stored_extracts(transaction)
    jobs = [partial(extract.update, transaction, delta) for extract in extracts]
    if RAW in transaction.tables:
        jobs.append(
            partial(
                transaction.apply,
                RAW,
                delta._replace(rows=delta.rows.selectExpr(*RAW_COLUMNS)),
            )
        )
    changes = ChangeContext(
        delta,
        before,
        transaction,
        dict(zip(extracts, run_in_parallel(transaction.spark, *jobs))),
    )

    def update_table(name: str) -> None:
        TABLES[name].update(
            changes, name, partial(TABLES[name].build, transaction, as_of_dates[name])
        )

    return _write_in_dependency_order(transaction, as_of_dates, update_table)


def _write_in_dependency_order(
    snapshot: Snapshot, table_names: Collection[str], write_table: Callable[[str], None]
) -> list[RefreshTiming]:
    """Write each table as soon as its dependencies finish, so independent tables run concurrently."""
    futures: dict[str, Future[RefreshTiming]] = {}

    def write_when_ready(name: str) -> RefreshTiming:
        for dependency in TABLES[name].arguments:
            if dependency in table_names:
                futures[dependency].result()
        started_at = utc_now()
        write_table(name)
        return RefreshTiming(name, started_at, utc_now())

    with ThreadPoolExecutor(len(TABLES)) as pool:
        for name in sorted(table_names, key=list(TABLES).index):
            futures[name] = pool.submit(
                inheritable_thread_target(snapshot.spark)(write_when_ready), name
            )
    return [future.result() for future in futures.values()]


def _record_reporting_date(
    transaction: Transaction, as_of: date, table_names: Iterable[str]
) -> None:
    for name in table_names:
        transaction.marks.setdefault(MAINTAINED, {})[name] = as_of.isoformat()
