"""Repartition the word windows selected in each bucket by owner id and merge them into maximal spans."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foyer.llm.arrays import to_list_array, to_struct_array, mix64, find_run_boundaries
from foyer.llm.exchange import BLOCK_SCHEMA, Exchange, make_records

_WINDOW_DTYPE = np.dtype([("bucket", "u4"), ("start", "i4"), ("owner", "i8")])


def merge_selected_windows(
    source: Exchange,
    blocks: DataFrame,
    select_windows: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    width: int,
) -> DataFrame:
    """Merge selected windows of `width` words with consecutive start offsets into (start, end) spans.

    Returns (owner, spans). `select_windows` takes the records of one bucket of `source` and returns the owner ids and
    start offsets of the selected windows.
    """
    owner_exchange = Exchange(_WINDOW_DTYPE, source.buckets)

    def partition_by_owner(records: np.ndarray) -> pa.RecordBatch:
        owner_ids, starts = select_windows(records)
        buckets = mix64(owner_ids) % np.uint64(owner_exchange.buckets)
        return owner_exchange.pack(
            make_records(_WINDOW_DTYPE, bucket=buckets, start=starts, owner=owner_ids)
        )

    def merge_windows(windows: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((windows["start"], windows["owner"]))
        owner_ids = windows["owner"][order]
        starts = windows["start"][order]
        span_bounds = find_run_boundaries(
            owner_ids, np.cumsum(np.diff(starts, prepend=0) > 1)
        )
        owner_bounds = find_run_boundaries(owner_ids[span_bounds[:-1]])
        spans = to_struct_array(
            start=starts[span_bounds[:-1]], end=starts[span_bounds[1:] - 1] + width
        )
        return pa.record_batch(
            {
                "owner": owner_ids[span_bounds[owner_bounds[:-1]]],
                "spans": to_list_array(owner_bounds, spans),
            }
        )

    window_blocks = source.deliver(blocks, partition_by_owner, BLOCK_SCHEMA)
    return owner_exchange.deliver(
        window_blocks,
        merge_windows,
        "owner long, spans array<struct<start: int, end: int>>",
    )
