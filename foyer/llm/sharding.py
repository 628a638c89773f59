"""Pack documents into shards with best-fit decreasing bin packing, keeping groups of documents together.

Best fit is sequential, and a corpus has too many groups for one task. The groups are therefore hash-partitioned into
bounded batches (`lot`), and each batch is packed into intermediate bins (`parcel`) that hold a small fraction of a
shard. These bins, whose number depends on the shard count rather than the document count, are then packed into shards
with the same algorithm.
"""

from collections.abc import Callable, Sequence
from math import ceil

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sha2,
    shiftleft,
    struct,
    unhex,
    xxhash64,
)

from foyer.llm.bin_packing import best_fit_decreasing, find_min_capacity
from foyer.llm.frames import unique_column_name, hint_shuffle_hash, settle

ITEMS_PER_BATCH = 200_000
BINS_PER_SHARD = 1024
# A group's rows are numbered in this many splits (`piece`), so that no single task processes all of a large group.
SPLITS_PER_GROUP = 4096


def pack_shards(
    docs: DataFrame,
    capacity: int | None = None,
    shards: int | None = None,
    group: Column | None = None,
    lot_items: int = ITEMS_PER_BATCH,
) -> DataFrame:
    """Add `size`, `shard` and `slot` (the row's position in its shard). Shards and slots are contiguous from 0.

    Pass either `capacity`, to use as few shards of that many bytes as best fit allows, or `shards`, to use at most
    that many at the minimum capacity, which makes their sizes nearly equal. A row's size is the UTF-8 byte length of
    its text plus one for a separator, so a null or empty text has size 1.

    Rows with the same `group` (by default, the same text) share a shard and have consecutive slots; nulls form their
    own group. A group that exceeds the capacity gets a dedicated shard. Duplicate rows and rows with a null `doc_id`
    each get a slot. Ties are broken by group and `doc_id`, so results are deterministic, except that rows equal in
    both may swap slots. Empty input produces empty output.
    """
    if (
        (capacity is None) == (shards is None)
        or (capacity or shards or 0) < 1
        or lot_items < 4
    ):
        raise ValueError(
            "Give either a positive capacity or a positive number of shards, and lots of 4 items or more"
        )
    key, piece, assignment = (
        unique_column_name(docs, name) for name in ("_group", "_piece", "_place")
    )
    group_expr = col("text") if group is None else group.cast("string")
    rows = docs.withColumns(
        {
            key: coalesce(unhex(sha2(group_expr, 256)), lit(b"")),
            piece: pmod(xxhash64("doc_id"), lit(SPLITS_PER_GROUP)),
            "size": coalesce(octet_length("text"), lit(0)).cast("long") + 1,
        }
    )
    split_totals = _piece_totals(rows, key, piece)
    if not split_totals.where(col("rows") > lot_items).isEmpty():
        rows = _salt_duplicate_ids(rows, key, piece, lot_items)
        split_totals = _piece_totals(rows, key, piece)
    group_assignments = _assign_groups_to_shards(
        settle(_totals(split_totals, "item")), capacity, shards, lot_items
    )

    split_offset = F.sum("rows").over(
        Window.partitionBy("item").orderBy("piece")
    ) - col("rows")
    split_assignments = split_totals.join(
        hint_shuffle_hash(group_assignments), "item"
    ).select(
        col("item").alias(key),
        col("piece").alias(piece),
        struct("shard", (col("offset") + split_offset).alias("offset")).alias(
            assignment
        ),
    )
    index_in_split = (
        row_number().over(Window.partitionBy(key, piece).orderBy("doc_id", "size")) - 1
    )
    assigned_rows = rows.join(hint_shuffle_hash(split_assignments), [key, piece])
    slot = col(assignment)["offset"] + index_in_split
    return assigned_rows.withColumns(
        {"shard": col(assignment)["shard"], "slot": slot}
    ).drop(key, piece, assignment)


def write_shards(packed: DataFrame, path: str) -> None:
    """Write the output of `pack_shards` to a new directory as Parquet, partitioned by shard and sorted by slot."""
    sorted_rows = packed.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(path)


def _piece_totals(rows: DataFrame, key: str, piece: str) -> DataFrame:
    by_split = rows.select(
        col(key).alias("item"), col(piece).alias("piece"), "size"
    ).groupBy("item", "piece")
    return settle(by_split.agg(F.sum("size").alias("bytes"), count("*").alias("rows")))


def _salt_duplicate_ids(
    rows: DataFrame, key: str, piece: str, max_rows: int
) -> DataFrame:
    """Salt (group, doc_id) keys with more than `max_rows` rows, including null ids, into splits of about that size.

    These rows have no distinguishing key, so the salt is derived from row position and materialized to keep it stable.
    """
    skew_col = unique_column_name(rows, "_tie")
    skewed_counts = settle(
        rows.groupBy(key, "doc_id").count().where(col("count") > max_rows)
    )
    skewed_keys = skewed_counts.select(struct("*").alias(skew_col))
    join_condition = (col(key) == col(skew_col)[key]) & col("doc_id").eqNullSafe(
        col(skew_col)["doc_id"]
    )
    salt = pmod(
        xxhash64(monotonically_increasing_id()),
        F.ceil(col(skew_col)["count"] / max_rows),
    )
    salted_rows = (
        rows.join(skewed_keys, join_condition)
        .withColumn(piece, shiftleft(col(piece) + 1, 32) + salt)
        .drop(skew_col)
    )
    return rows.join(skewed_keys, join_condition, "anti").union(settle(salted_rows))


def _assign_groups_to_shards(
    items: DataFrame, capacity: int | None, shards: int | None, lot_items: int
) -> DataFrame:
    """Assign each (item, bytes, rows) a shard and a starting row offset, returning (item, shard, offset)."""
    n_items, total_bytes = items.selectExpr("count(*)", "nvl(sum(bytes), 1)").first()
    expected_shards = shards or ceil(total_bytes / capacity)
    bins_per_shard = max(1, min(BINS_PER_SHARD, lot_items // (4 * expected_shards)))
    bin_capacity = (capacity or ceil(total_bytes / shards)) // bins_per_shard

    # All but one of a batch's bins are over half full, so repacking them brings the bin count below this bound.
    max_bins = max(lot_items, 4 * ceil(total_bytes / max(bin_capacity, 1)))
    levels = []
    while not levels or n_items > max_bins:
        n_batches = max(ceil(n_items / lot_items), expected_shards if not levels else 1)
        levels.append(
            settle(_pack_batches(items, n_batches, lambda sizes: bin_capacity))
        )
        items = _totals(levels[-1], "parcel")
        n_items = items.count()

    shard_packing = _pack_batches(
        items, 1, lambda sizes: capacity or find_min_capacity(sizes, shards)
    )
    assignments = settle(shard_packing.selectExpr("item", "bin AS shard", "offset"))
    for level in reversed(levels):
        bin_assignments = assignments.selectExpr(
            "item AS parcel", "shard", "offset AS parcel_offset"
        )
        assignments = level.join(bin_assignments, "parcel").selectExpr(
            "item", "shard", "parcel_offset + offset AS offset"
        )
    return assignments


def _totals(items: DataFrame, key: str) -> DataFrame:
    return items.groupBy(col(key).alias("item")).agg(
        F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")
    )


def _pack_batches(
    items: DataFrame, n_batches: int, get_capacity: Callable[[Sequence[int]], int]
) -> DataFrame:
    """Hash-partition the items into batches and bin-pack each batch.

    Adds `bin` (the bin index within the batch), `parcel` (a globally unique bin id) and `offset` (the number of
    preceding rows in the bin).
    """

    def pack_batch(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.drop(columns="lot").sort_values("item")
        sizes = batch["bytes"].tolist()
        batch["bin"] = best_fit_decreasing(sizes, get_capacity(sizes))
        by_bin = batch.groupby("bin")
        return batch.assign(
            parcel=by_bin["item"].transform("first"),
            offset=by_bin["rows"].cumsum() - batch["rows"],
        )

    by_batch = items.withColumn(
        "lot", pmod(xxhash64("item", lit(n_batches)), lit(n_batches))
    ).groupBy("lot")
    return by_batch.applyInPandas(
        pack_batch,
        "item binary, bytes long, rows long, bin int, parcel binary, offset long",
    )
