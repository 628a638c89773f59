"""Find benchmark passages in training documents, allowing for word substitutions.

A spaced seed hashes the words at the positions that its mask marks with 1 and ignores the others. Document seeds are
hash-joined with benchmark seeds inside each task, and every hit is verified by comparing the surrounding words.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, islice
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    concat,
    explode,
    make_valid_utf8,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
)

from foyer.llm.arrays import (
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    concat_ranges,
    find_run_boundaries,
)
from foyer.llm.frames import unique_column_name, settle
from foyer.llm.words import WHITESPACE, TokenizedTexts, make_text_udf

BLOCK_BYTES = 8 << 20

_OVERLAPS = "array<struct<start: int, n_words: int, n_substituted: int, item_id: long>>"
_SEPARATORS = WHITESPACE + string.punctuation.encode()
_UNICODE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_HIT_BATCH_SIZE = 1 << 15

SeedIndex = dict[str, np.ndarray]


@dataclass(frozen=True)
class SpacedSeeds:
    """Spaced seed configuration. An overlap is `window` aligned words with at most `substitutions` mismatches.

    The masks must be lossless: for any placement of the substitutions, some mask at some offset avoids them all. An
    item shorter than a window must match in full, with no more substitutions than the masks tolerate at its length.
    """

    masks: tuple[str, ...] = ("11110111", "1110110011", "11010010111")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        if self.tolerance(self.window) < self.substitutions:
            raise ValueError(
                f"The masks miss overlaps of {self.window} words with {self.substitutions} substitutions"
            )

    def tolerance(self, width: int) -> int:
        """Return how many mismatches in `width` words are always tolerated, up to `substitutions`; -1 if no mask fits."""
        placements = [
            {shift + pos for pos in mask}
            for mask in self.offsets()
            for shift in range(width - mask[-1])
        ]
        for count in range(self.substitutions + 1):
            if not all(
                any(map(set(replaced).isdisjoint, placements))
                for replaced in combinations(range(width), count)
            ):
                return count - 1
        return self.substitutions

    def offsets(self) -> list[list[int]]:
        """Return the positions hashed by each mask."""
        return [
            [pos for pos, bit in enumerate(mask) if bit == "1"] for mask in self.masks
        ]


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add `overlaps`: every maximal run of windows in a document that match a benchmark (item_id, text) row.

    An overlap is (start, n_words, n_substituted, item_id), measured in words. Text is lowercased and tokenized on
    punctuation and whitespace, and is never truncated. Texts and items that are null or shorter than every mask
    (8 words by default) never match. Duplicate items count once, duplicate documents get identical results, and empty
    input returns an empty result.

    The benchmark is broadcast in blocks of about `block_bytes` of text, and each block requires one document scan.
    For blocks after the first, only the overlaps are materialized, then joined back to the documents once. This avoids
    shuffling the documents when there is a single block, and copying them per block when there are several.
    """
    overlap_cols = (
        _find_block_overlaps(docs.sparkSession, block, seeds)
        for block in _iter_benchmark_blocks(benchmark, block_bytes)
    )
    empty_array = array().cast(_OVERLAPS)
    temp_col = unique_column_name(docs, "_overlaps")
    overlap_arrays = [empty_array, *islice(overlap_cols, 1)]
    digest = unhex(sha2("text", 256))
    if overlap_dfs := [
        settle(docs.select(digest.alias("digest"), explode(col).alias("overlap")))
        for col in overlap_cols
    ]:
        by_digest_df = (
            reduce(DataFrame.union, overlap_dfs)
            .groupBy("digest")
            .agg(collect_set("overlap").alias("overlaps"))
        )
        docs = docs.join(
            settle(by_digest_df).select(struct("*").alias(temp_col)),
            digest == F.col(temp_col)["digest"],
            "left",
        )
        overlap_arrays.append(coalesce(F.col(temp_col)["overlaps"], empty_array))
    return docs.withColumn("overlaps", sort_array(concat(*overlap_arrays))).drop(
        temp_col
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop rows in which `find_overlaps` finds a benchmark overlap, preserving the input columns."""
    overlaps_df = find_overlaps(
        docs.select("text", struct("*").alias("row")), benchmark, seeds, block_bytes
    )
    return overlaps_df.filter(size("overlaps") == 0).select("row.*")


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    items_df = benchmark.selectExpr(
        "bigint(item_id) AS item_id", "make_valid_utf8(text) AS text"
    ).distinct()
    num_blocks = ceil(
        items_df.selectExpr("nvl(sum(octet_length(text)), 0)").first()[0] / block_bytes
    )
    for block_id in range(num_blocks):
        yield items_df.filter(
            f"text IS NOT NULL AND pmod(xxhash64(item_id, text), {num_blocks}) = {block_id}"
        ).toArrow()


def _find_block_overlaps(
    spark: SparkSession, block: pa.Table, seeds: SpacedSeeds
) -> Column:
    block_index = _index_seeds(
        _normalize_and_tokenize(block["text"].combine_chunks()), seeds
    )
    broadcast_index = spark.sparkContext.broadcast(
        (block_index, block["item_id"].combine_chunks())
    )

    def search(texts: pa.Array) -> pa.Array:
        index, item_ids = broadcast_index.value
        tokens = _normalize_and_tokenize(texts)
        verified = [
            _verify_seed_hits(tokens, index, seeds, *hits)
            for hits in _iter_seed_hits(tokens, index, seeds)
        ]
        windows = np.unique(np.concatenate([np.zeros(0, np.int64), *verified]))
        return _merge_windows(
            tokens, index, item_ids, *_unpack_windows(windows, index), seeds.window
        )

    return make_text_udf(search, _OVERLAPS)(make_valid_utf8("text"))


def _normalize_and_tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(
        pc.replace_substring_regex(pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "),
        _SEPARATORS,
    )


def _index_seeds(items: TokenizedTexts, seeds: SpacedSeeds) -> SeedIndex:
    """Build an index of the items' tokens, their sorted seed hashes with start positions, and a bitmap prefilter.

    `widths` and `tolerances` hold each item's window size and maximum number of substitutions.
    """
    positions, hashes = map(np.concatenate, zip(*map(items.windows, seeds.offsets())))
    order = np.argsort(hashes)
    prefilter = np.zeros(1 << (8 * len(hashes) | 1 << 19).bit_length(), bool)
    prefilter[hashes.view(np.int64) & len(prefilter) - 1] = True
    tokens = {
        "hashes": items.hashes,
        "owners": items.owners.astype(np.int32),
        "room": items.room.astype(np.int32),
    }
    widths = np.minimum(items.counts, seeds.window)
    limits = {
        "widths": widths,
        "tolerances": np.array([*map(seeds.tolerance, range(seeds.window + 1))])[
            widths
        ],
    }
    return (
        tokens
        | limits
        | {
            "seeds": hashes[order],
            "places": positions[order].astype(np.int32),
            "taken": prefilter,
        }
    )


def _iter_seed_hits(
    tokens: TokenizedTexts, index: SeedIndex, seeds: SpacedSeeds
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield bounded batches of seed matches as (text start positions, item start positions, mask length)."""
    for offsets in seeds.offsets():
        positions, hashes = tokens.windows(offsets)
        candidates = np.flatnonzero(
            index["taken"][hashes.view(np.int64) & len(index["taken"]) - 1]
        )
        starts = np.searchsorted(index["seeds"], hashes[candidates])
        counts = np.searchsorted(index["seeds"], hashes[candidates], "right") - starts
        batch_bounds = find_run_boundaries(
            counts_to_offsets(counts)[:-1] // _HIT_BATCH_SIZE
        )
        for batch in map(slice, batch_bounds, batch_bounds[1:]):
            item_pos = index["places"][concat_ranges(starts[batch], counts[batch])]
            yield np.repeat(
                positions[candidates[batch]], counts[batch]
            ), item_pos, offsets[-1] + 1


def _verify_seed_hits(
    tokens: TokenizedTexts,
    index: SeedIndex,
    seeds: SpacedSeeds,
    text_pos: np.ndarray,
    item_pos: np.ndarray,
    mask_length: int,
) -> np.ndarray:
    """Return the aligned windows around the hits that are within the substitution limit, each packed as an integer."""
    shifts = np.arange(seeds.window - mask_length + 1)[:, None]
    text_pos = (text_pos - shifts).ravel()
    item_pos = (item_pos - shifts).ravel()
    remaining = np.minimum(
        tokens.room.take(text_pos, mode="clip"),
        index["room"].take(item_pos, mode="clip"),
    )
    in_bounds = (np.minimum(text_pos, item_pos) >= 0) & (
        remaining >= index["widths"][index["owners"].take(item_pos, mode="clip")]
    )
    windows = np.unique(
        (text_pos - item_pos)[in_bounds] * len(index["hashes"]) + item_pos[in_bounds]
    )

    text_pos, item_pos = (
        starts[:, None] + np.arange(seeds.window)
        for starts in _unpack_windows(windows, index)
    )
    item_indices = index["owners"][item_pos[:, 0]]
    in_window = np.arange(seeds.window) < index["widths"][item_indices, None]
    mismatches = tokens.hashes.take(text_pos, mode="clip") != index["hashes"].take(
        item_pos, mode="clip"
    )
    return windows[
        (mismatches & in_window).sum(axis=1) <= index["tolerances"][item_indices]
    ]


def _unpack_windows(
    windows: np.ndarray, index: SeedIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack windows into (text positions, item positions). Packed windows sort by alignment, then by position."""
    alignment, item_pos = np.divmod(windows, max(len(index["hashes"]), 1))
    return alignment + item_pos, item_pos


def _merge_windows(
    tokens: TokenizedTexts,
    index: SeedIndex,
    item_ids: pa.Array,
    text_pos: np.ndarray,
    item_pos: np.ndarray,
    window_size: int,
) -> pa.Array:
    """Merge overlapping or adjacent windows with the same alignment, and return a list of overlaps per text."""
    segment_ids = np.cumsum(np.diff(text_pos, prepend=0) > window_size)
    run_bounds = find_run_boundaries(
        text_pos - item_pos,
        tokens.owners[text_pos],
        index["owners"][item_pos],
        segment_ids,
    )
    order = np.argsort(text_pos[run_bounds[:-1]])
    first_windows = run_bounds[:-1][order]
    last_windows = run_bounds[1:][order] - 1
    starts = text_pos[first_windows]
    item_starts = item_pos[first_windows]
    lengths = (
        text_pos[last_windows] - starts + index["widths"][index["owners"][item_starts]]
    )

    mismatches = (
        tokens.hashes[concat_ranges(starts, lengths)]
        != index["hashes"][concat_ranges(item_starts, lengths)]
    )
    overlaps = to_struct_array(
        start=(starts - tokens.bounds[tokens.owners[starts]]).astype(np.int32),
        n_words=lengths.astype(np.int32),
        n_substituted=np.diff(
            counts_to_offsets(mismatches)[counts_to_offsets(lengths)]
        ).astype(np.int32),
        item_id=item_ids.take(index["owners"][item_starts]),
    )
    return to_list_array(np.searchsorted(starts, tokens.bounds), overlaps)
