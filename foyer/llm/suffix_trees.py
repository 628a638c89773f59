"""A generalised suffix tree over tokenized passages, built as independent subtrees that each fit in a task's memory.

Suffixes are partitioned by variable-length prefixes (Mansour, Allam, Skiadopoulos and Kalnis, 2011): a prefix shared by
too many suffixes is extended word by word, and the resulting subtrees are assigned to groups. A subtree is stored as
its sorted leaves and the longest common prefix (LCP) length of each adjacent pair. It is truncated at the minimum
duplicate length, since a longer duplicate appears as full-depth nodes for consecutive suffixes. A path encodes each
word as a 16-bit code and ends in a 64-bit hash of all its words, which distinguishes the rare paths whose codes collide.

`passages` always has the schema (passage_id, doc_id, symbols): `doc_id` is the first document containing the passage,
and `symbols` is a binary column of its 64-bit word hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from foyer.llm.arrays import (
    counts_to_offsets,
    isin_sorted,
    mix64,
    concat_ranges,
    find_run_boundaries,
)
from foyer.llm.exchange import Exchange, make_records
from foyer.llm.spans import merge_selected_windows
from foyer.llm.words import iter_batch_slices, window_hashes

SUFFIXES_PER_GROUP = 200_000
# Maximum number of prefixes (16 bytes each) in the broadcast plan. Beyond this limit, the groups grow instead.
MAX_SPLIT_PREFIXES = 1 << 24

_LEAF_FIELDS = [
    ("bucket", "u4"),
    ("start", "i4"),
    ("passage_id", "i8"),
    ("doc_id", "i8"),
    ("first_doc_id", "i8"),
]


@dataclass(frozen=True)
class Suffixes:
    """A batch of passage suffixes with at least `depth` words; suffix i starts at `symbols[firsts[i]]`."""

    symbols: np.ndarray
    firsts: np.ndarray
    starts: np.ndarray
    passage_ids: np.ndarray
    doc_ids: np.ndarray
    depth: int

    def paths(self) -> np.ndarray:
        """Return one row per suffix: its 16-bit word codes followed by the path hash."""
        word_codes = np.lib.stride_tricks.sliding_window_view(
            self.symbols.astype(np.uint16), self.depth
        )[self.firsts]
        path_hashes = window_hashes(self.symbols, range(self.depth))[self.firsts]
        return np.hstack([word_codes, path_hashes.view(np.uint16).reshape(-1, 4)])

    def descend(
        self, split_prefixes: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's final prefix hash and the indices of those matching a split prefix at every length."""
        prefixes = np.zeros(len(self.firsts), np.uint64)
        active_indices = np.arange(len(self.firsts))
        for length, frequent_prefixes in enumerate(split_prefixes):
            prefixes[active_indices] = self.extend(prefixes, active_indices, length)
            active_indices = active_indices[
                isin_sorted(prefixes[active_indices], frequent_prefixes)
            ]
        return prefixes, active_indices

    def extend(
        self, prefixes: np.ndarray, indices: np.ndarray, length: int
    ) -> np.ndarray:
        """Return the prefix hashes of the suffixes at `indices`, extended from `length` words by one more word."""
        return mix64(prefixes[indices] + self.symbols[self.firsts[indices] + length])


def find_duplicate_spans(
    passages: DataFrame, depth: int, suffixes_per_group: int = SUFFIXES_PER_GROUP
) -> DataFrame:
    """Return (passage_id, spans): the maximal word spans whose `depth`-grams all occur in an earlier document."""
    num_suffixes = passages.selectExpr(
        f"nvl(sum(length(symbols) DIV 8 - {depth - 1}), 0)"
    ).first()[0]
    num_groups = max(1, ceil(num_suffixes / suffixes_per_group))
    most_per_prefix = max(
        suffixes_per_group // 2, ceil(num_suffixes * depth / MAX_SPLIT_PREFIXES)
    )
    plan = passages.sparkSession.sparkContext.broadcast(
        plan_prefixes(passages, depth, most_per_prefix)
    )
    leaf_dtype = np.dtype([("path", "u2", (depth + 4,)), *_LEAF_FIELDS])

    def iter_leaf_records(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            _build_leaf_records(suffixes, *plan.value, leaf_dtype, num_groups)
            for suffixes in _iter_suffixes(batches, depth)
        )

    exchange = Exchange(leaf_dtype, num_groups)
    return merge_selected_windows(
        exchange,
        exchange.send(passages, iter_leaf_records),
        _select_duplicate_leaves,
        depth,
    ).toDF("passage_id", "spans")


def plan_prefixes(
    passages: DataFrame, depth: int, most_per_prefix: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return, for each length, the sorted hashes of the prefixes shared by more than `most_per_prefix` suffixes.

    Each pass counts only extensions of the previous pass's prefixes. Prefixes that are still too frequent at `depth`
    are full-depth nodes themselves; the second return value holds the first document id of each.
    """
    split_prefixes: list[np.ndarray] = []
    while True:
        grouped_counts = _count_extensions(passages, depth, split_prefixes).groupBy(
            "prefix"
        )
        totals = grouped_counts.agg(
            F.sum("suffixes").alias("suffixes"), F.min("doc_id").alias("doc_id")
        )
        frequent_prefixes = totals.filter(col("suffixes") > most_per_prefix).toArrow()
        prefixes = frequent_prefixes["prefix"].to_numpy().view(np.uint64)
        split_prefixes = [*split_prefixes, np.sort(prefixes)]
        if not len(prefixes) or len(split_prefixes) == depth:
            return (
                split_prefixes,
                frequent_prefixes["doc_id"].to_numpy()[np.argsort(prefixes)],
            )


def build_subtrees(paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaves in tree order, as row indices into `paths`, and the LCP length of each adjacent pair."""
    leaves = np.argsort(
        np.ascontiguousarray(paths).view(f"S{paths.itemsize * paths.shape[1]}").ravel()
    )
    matching_pairs = np.arange(len(leaves) - 1)
    lcp_lengths = np.zeros(len(leaves) - 1, np.int32)
    for level in paths.T:
        matching_pairs = matching_pairs[
            level[leaves[matching_pairs]] == level[leaves[matching_pairs + 1]]
        ]
        lcp_lengths[matching_pairs] += 1
    return leaves, lcp_lengths


def find_deep_node_bounds(lcp_lengths: np.ndarray, min_depth: int) -> np.ndarray:
    """Return the boundaries of the leaf ranges under the topmost nodes with a depth of at least `min_depth`."""
    return np.flatnonzero(np.concatenate([[True], lcp_lengths < min_depth, [True]]))


def _iter_suffixes(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[Suffixes]:
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["symbols"]):
            rows = batch[batch_slice]
            lengths = pc.binary_length(rows["symbols"]).to_numpy() // 8
            suffix_counts = lengths - depth + 1
            yield Suffixes(
                symbols=np.frombuffer(b"".join(rows["symbols"].to_pylist()), np.uint64),
                firsts=concat_ranges(counts_to_offsets(lengths)[:-1], suffix_counts),
                starts=concat_ranges(np.zeros_like(suffix_counts), suffix_counts),
                passage_ids=np.repeat(rows["passage_id"].to_numpy(), suffix_counts),
                doc_ids=np.repeat(rows["doc_id"].to_numpy(), suffix_counts),
                depth=depth,
            )


def _count_extensions(
    passages: DataFrame, depth: int, split_prefixes: list[np.ndarray]
) -> DataFrame:
    broadcast_prefixes = passages.sparkSession.sparkContext.broadcast(split_prefixes)

    def count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in _iter_suffixes(batches, depth):
            prefixes, active_indices = suffixes.descend(broadcast_prefixes.value)
            extensions = suffixes.extend(
                prefixes, active_indices, len(broadcast_prefixes.value)
            ).view(np.int64)
            order = np.argsort(extensions)
            bounds = find_run_boundaries(extensions[order])
            first_doc_ids = np.minimum.reduceat(
                suffixes.doc_ids[active_indices[order]], bounds[:-1]
            )
            yield pa.record_batch(
                {
                    "prefix": extensions[order[bounds[:-1]]],
                    "suffixes": np.diff(bounds),
                    "doc_id": first_doc_ids,
                }
            )

    return passages.mapInArrow(
        count_prefixes, "prefix long, suffixes long, doc_id long"
    )


def _build_leaf_records(
    suffixes: Suffixes,
    split_prefixes: list[np.ndarray],
    first_doc_ids: np.ndarray,
    leaf_dtype: np.dtype,
    num_groups: int,
) -> np.ndarray:
    """Build one leaf record per suffix, bucketed by prefix hash.

    The leaves of a full-depth node too large for one group are salted across all groups and carry its first document id.
    """
    prefixes, skewed_indices = suffixes.descend(split_prefixes)
    leaf_first_doc_ids = suffixes.doc_ids.copy()
    leaf_first_doc_ids[skewed_indices] = first_doc_ids[
        np.searchsorted(split_prefixes[-1], prefixes[skewed_indices])
    ]
    prefixes[skewed_indices] = mix64(
        mix64(suffixes.passage_ids[skewed_indices])
        + suffixes.starts[skewed_indices].astype(np.uint64)
    )
    return make_records(
        leaf_dtype,
        path=suffixes.paths(),
        bucket=prefixes % np.uint64(num_groups),
        start=suffixes.starts,
        passage_id=suffixes.passage_ids,
        doc_id=suffixes.doc_ids,
        first_doc_id=leaf_first_doc_ids,
    )


def _select_duplicate_leaves(group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the passage ids and start offsets of leaves that share a full-depth node with an earlier document's leaf."""
    leaves, lcp_lengths = build_subtrees(group["path"])
    node_bounds = find_deep_node_bounds(lcp_lengths, group["path"].shape[1])
    first_doc_ids = np.minimum.reduceat(group["first_doc_id"][leaves], node_bounds[:-1])
    duplicates = leaves[
        group["doc_id"][leaves] > np.repeat(first_doc_ids, np.diff(node_bounds))
    ]
    return group["passage_id"][duplicates], group["start"][duplicates]
