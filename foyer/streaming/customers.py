"""Three customer dimension load strategies: insert-only, incremental SCD Type 2 merge, and exact history rebuild."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from foyer.operators.changes import IS_INSERT
from foyer.operators.dimensions import history
from foyer.operators.dimensions.customers import (
    SOURCE_COLUMNS,
    extract_customer_profiles,
    new_customers,
    stage_customers,
)
from foyer.operators.frames import project
from foyer.operators.joins import semi_join, anti_join
from foyer.plans.customers import BOOKING_COLUMNS, with_audit_timestamps
from foyer.plans.names import (
    CUSTOMER_BOOKINGS,
    CUSTOMER_DAYS,
    CUSTOMER_HISTORY,
    CUSTOMER_LOADS,
    CUSTOMER_VERSIONS,
)
from foyer.plans.parallel import run_in_parallel
from foyer.sources.inputs import stream_input
from foyer.sources.warehouse import Transaction, Warehouse, with_write_timestamp
from foyer.streaming.runner import start_feed_stream, start_stream


def insert_new_customers(
    warehouse: Warehouse, feed_dir: str, every: str | None = None
) -> StreamingQuery:
    """Insert customers from the change feed that are not yet in the versioned dimension.

    Requires the dimension's initial load. Existing rows are never updated, and each run logs its inserted row count
    to the `customer_loads` table.
    """

    def insert_batch(transaction: Transaction, changes: DataFrame) -> None:
        existing = transaction.rows_of(CUSTOMER_VERSIONS, _select_customer_ids(changes))
        inserted = transaction.hold(
            with_audit_timestamps(new_customers(existing, stage_customers(changes)))
        )
        transaction.append(CUSTOMER_VERSIONS, inserted)
        audit_record = project(
            inserted, commit_no=str(transaction.version), rows_inserted="count(*)"
        )
        transaction.append(
            CUSTOMER_LOADS, with_write_timestamp(audit_record, "loaded_at")
        )

    return start_feed_stream(
        _read_customer_changes(warehouse, feed_dir),
        warehouse,
        "new_customers",
        insert_batch,
        every,
    )


def merge_customer_versions(
    warehouse: Warehouse,
    feed_dir: str,
    tracked: Mapping[str, str] = history.TRACKED_CITY_ATTRIBUTES,
    every: str | None = None,
) -> StreamingQuery:
    """Merge the change feed into the SCD Type 2 dimension, adding a version when a customer's city changes.

    Requires the dimension's initial load. The previous version is expired in the same commit, so readers never see
    two current versions. Use `tracked` to track attributes other than the city.
    """

    def merge_batch(transaction: Transaction, changes: DataFrame) -> None:
        ids = _select_customer_ids(changes)
        new_bookings = extract_customer_profiles(changes.filter(IS_INSERT), "batch_no")
        affected_partitions = transaction.partitions_of(CUSTOMER_VERSIONS, ids)
        existing = transaction.read(CUSTOMER_VERSIONS, affected_partitions)
        prior_bookings = project(
            transaction.rows_of(CUSTOMER_BOOKINGS, ids), "*", batch_no="int(NULL)"
        )
        current_keys = project(ids, "*", is_current="true")
        join_columns = ["customer_id", "is_current"]
        bookings = prior_bookings.union(new_bookings.select(*prior_bookings.columns))
        merged = history.merge_versions(
            semi_join(existing, current_keys, join_columns),
            stage_customers(changes),
            bookings,
            tracked,
        )
        versions = anti_join(existing, current_keys, join_columns).unionByName(
            with_audit_timestamps(merged)
        )
        run_in_parallel(
            warehouse.spark,
            lambda: transaction.rewrite(
                CUSTOMER_VERSIONS, affected_partitions, versions
            ),
            lambda: transaction.append(
                CUSTOMER_BOOKINGS, new_bookings.select(*BOOKING_COLUMNS)
            ),
        )

    return start_feed_stream(
        _read_customer_changes(warehouse, feed_dir),
        warehouse,
        "customer_versions",
        merge_batch,
        every,
    )


def keep_customer_history(
    warehouse: Warehouse,
    bookings_dir: str,
    tracked: Mapping[str, str] = history.TRACKED_CITY_ATTRIBUTES,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a customer history that matches a full backfill of all raw rows, including late-arriving ones.

    A late row can split, merge and renumber versions, so the history of each customer in a micro-batch is rebuilt
    from their booking days, which are stored in a narrow table.
    """

    def rebuild_history(transaction: Transaction, attributes: DataFrame) -> None:
        transaction.append(
            CUSTOMER_DAYS,
            history.deduplicate_customer_days(attributes),
            ["row_id", "customer_id"],
        )
        ids = transaction.hold(attributes.select("customer_id").distinct())
        customer_days = history.deduplicate_customer_days(
            transaction.rows_of(CUSTOMER_DAYS, ids)
        )
        versions = with_write_timestamp(
            history.build_version_history(customer_days, tracked)
        )
        if CUSTOMER_HISTORY in transaction.tables:
            transaction.upsert(CUSTOMER_HISTORY, versions, ids)
        else:
            transaction.replace(CUSTOMER_HISTORY, versions, ["customer_id"])

    attributes = history.extract_tracked_attributes(
        stream_input(warehouse.spark, bookings_dir, "bookings"), tracked
    )
    return start_stream(attributes, warehouse, CUSTOMER_HISTORY, rebuild_history, every)


def _read_customer_changes(warehouse: Warehouse, feed_dir: str) -> DataFrame:
    # Select columns on the stream, since column pruning inside a micro-batch is not pushed down to the file scan.
    changes = stream_input(warehouse.spark, feed_dir, "booking_changes")
    return changes.select("batch_no", "change_id", "change_action", *SOURCE_COLUMNS)


def _select_customer_ids(changes: DataFrame) -> DataFrame:
    return project(changes.filter(IS_INSERT), customer_id="trim(user_id)")
