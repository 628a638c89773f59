"""Apply every micro-batch of a stream to a warehouse exactly once."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from foyer.operators.changes import get_unapplied_changes
from foyer.plans.parallel import run_in_parallel
from foyer.sources.warehouse import Transaction, Warehouse

ApplyBatch = Callable[[Transaction, DataFrame], None]


def start_stream(
    source: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: ApplyBatch,
    every: str | None,
) -> StreamingQuery:
    """Run `apply_batch` on each micro-batch in a transaction that also records the batch id.

    Spark replays the last batch after a crash. If its transaction committed, the batch is skipped; otherwise none of
    its writes were visible. The checkpoint is stored in the warehouse because the two must stay consistent.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with warehouse.transaction() as transaction:
            progress = transaction.marks.setdefault("streams", {}).setdefault(
                name, {"id": query_id, "batch_id": -1}
            )
            if progress["id"] != query_id:
                raise RuntimeError(
                    f"The checkpoint of {name} is not the one that filled the warehouse's tables"
                )
            if batch_id > progress["batch_id"]:
                apply_batch(transaction, batch)
                progress["batch_id"] = batch_id

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = source.writeStream.foreachBatch(commit_batch).trigger(**trigger)
    return writer.option(
        "checkpointLocation", f"{warehouse.root}/_checkpoints/{name}"
    ).start()


def start_feed_stream(
    changes: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: ApplyBatch,
    every: str | None,
) -> StreamingQuery:
    """Run `start_stream` on the change feed, applying each change exactly once regardless of its source file.

    Changes are deduplicated by `change_id`, so a feed batch may span micro-batches or be redelivered. `apply_batch`
    receives the unapplied changes, if any. The `superseded` column flags those whose row has a later change applied.
    """
    ledger = f"{name}_applied"

    def apply_new_changes(transaction: Transaction, batch: DataFrame) -> None:
        ids = batch.select("row_id", "batch_no", "change_id")
        is_first = ledger not in transaction.tables
        applied = (
            ids.limit(0)
            if is_first
            else transaction.read(ledger, transaction.partitions_of(ledger, ids))
        )
        new_changes = transaction.hold(get_unapplied_changes(batch, applied))
        if not new_changes.isEmpty():
            record_applied = partial(
                transaction.append, ledger, new_changes.select(*ids.columns), ["row_id"]
            )
            run_in_parallel(
                warehouse.spark,
                partial(apply_batch, transaction, new_changes),
                record_applied,
            )

    return start_stream(changes, warehouse, name, apply_new_changes, every)
