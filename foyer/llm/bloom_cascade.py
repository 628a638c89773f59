"""A cascade of Bloom filters: exact set membership for a known universe of keys (Larisch et al., IEEE S&P 2017).

The first level stores the member keys, the second the first level's false positives in the universe, the third the
members that are false positives of the second, and so on until no false positives remain. A key is a member if the
first level to reject it is even-numbered, counting from 1. The first level is sized to give about as many false
positives as there are members, so the cascade grows with the member set, and only logarithmically with the universe.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, explode, expr, lit, struct, xxhash64

from foyer.llm.arrays import to_list_array, counts_to_offsets, mix64
from foyer.llm.frames import settle

MAX_BYTES = 256 << 20

Level = tuple[np.ndarray, int]


def fingerprint(*cols: Column) -> Column:
    """Hash the columns into the 128-bit fingerprint used as a cascade key."""
    return struct(
        xxhash64(lit(1), *cols).alias("high"), xxhash64(lit(2), *cols).alias("low")
    )


@dataclass(frozen=True)
class BloomCascade:
    """A Bloom filter cascade. Each level is a bit array, packed into 64-bit words, and its number of hash functions."""

    levels: list[Level]

    def lists(self, spark: SparkSession, keys: Column) -> Column:
        """Test each fingerprint in an array column for membership. Exact for members and for keys in the universe."""
        broadcast_levels = spark.sparkContext.broadcast(self.levels)

        def check_membership(arrays: pa.Array) -> pa.Array:
            high, low = _split_fingerprints(arrays.flatten())
            levels_passed = np.zeros(len(high), int)
            candidates = np.arange(len(high))
            for depth, level in enumerate(broadcast_levels.value):
                candidates = candidates[
                    _might_contain(high[candidates], low[candidates], depth, level)
                ]
                levels_passed[candidates] += 1
            return to_list_array(
                counts_to_offsets(arrays.value_lengths().fill_null(0).to_numpy()),
                pa.array(levels_passed % 2 == 1),
            )

        return arrow_udf(check_membership, "array<boolean>")(keys)


def build_cascade(
    members_df: DataFrame,
    universe_df: DataFrame,
    universe_size: int,
    max_bytes: int = MAX_BYTES,
) -> BloomCascade:
    """Build a cascade from two DataFrames with fingerprints in a `key` column. Duplicate keys are allowed.

    `universe_df` is scanned once, and only keys that pass the first level are shuffled. `universe_size`, an upper bound
    on its distinct keys, is only used to size that level. Raises ValueError if the cascade would exceed `max_bytes`.
    """
    included_df = settle(members_df.distinct())
    excluded_df = universe_df
    levels: list[Level] = []
    while num_keys := included_df.count():
        depth = len(levels)
        num_hashes = (
            max(4, math.ceil(math.log2(max(universe_size, 1) / num_keys)))
            if depth == 0
            else 4
        )
        num_words = math.ceil(num_keys * num_hashes / math.log(2) / 64)
        if 8 * (num_words + sum(len(bits) for bits, _ in levels)) > max_bytes:
            raise ValueError(
                f"The cascade would exceed {max_bytes} bytes; raise max_bytes or shorten the list"
            )
        levels.append(
            (_build_bit_array(included_df, depth, num_words, num_hashes), num_hashes)
        )

        false_positives_df = _filter_by_level(excluded_df, depth, levels[-1])
        if depth == 0:
            false_positives_df = false_positives_df.distinct().join(
                included_df, "key", "anti"
            )
        included_df, excluded_df = settle(false_positives_df), included_df
    return BloomCascade(levels)


def _build_bit_array(
    keys_df: DataFrame, depth: int, num_words: int, num_hashes: int
) -> np.ndarray:
    def compute_bit_indices(batch: pa.Array) -> pa.Array:
        high, low = _split_fingerprints(batch)
        indices = np.column_stack(
            [
                _bit_index(high, low, depth, hash_id, num_words)
                for hash_id in range(num_hashes)
            ]
        )
        return to_list_array(
            np.arange(len(batch) + 1) * num_hashes, indices.ravel().view(np.int64)
        )

    indices_df = keys_df.select(
        explode(arrow_udf(compute_bit_indices, "array<long>")("key")).alias("place")
    )
    by_word = indices_df.groupBy(expr("place DIV 64 AS word"))
    word_masks = by_word.agg(
        expr("bit_or(shiftleft(1L, int(place % 64))) AS bits")
    ).toArrow()
    bits = np.zeros(num_words, np.int64)
    bits[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return bits.view(np.uint64)


def _filter_by_level(keys_df: DataFrame, depth: int, level: Level) -> DataFrame:
    broadcast_level = keys_df.sparkSession.sparkContext.broadcast(level)

    def passes_filter(batch: pa.Array) -> pa.Array:
        return pa.array(
            _might_contain(*_split_fingerprints(batch), depth, broadcast_level.value)
        )

    return keys_df.filter(arrow_udf(passes_filter, "boolean")("key"))


def _might_contain(
    high: np.ndarray, low: np.ndarray, depth: int, level: Level
) -> np.ndarray:
    bits, num_hashes = level
    candidates = np.arange(len(high))
    for hash_id in range(num_hashes):
        indices = _bit_index(
            high[candidates], low[candidates], depth, hash_id, len(bits)
        )
        candidates = candidates[
            bits[indices >> np.uint64(6)] >> (indices & np.uint64(63)) & np.uint64(1)
            == 1
        ]
    return np.bincount(candidates, minlength=len(high)) > 0


def _bit_index(
    high: np.ndarray, low: np.ndarray, depth: int, hash_id: int, num_words: int
) -> np.ndarray:
    return mix64(mix64(high + np.uint64(depth << 32 | hash_id)) ^ low) % np.uint64(
        64 * num_words
    )


def _split_fingerprints(keys: pa.Array) -> list[np.ndarray]:
    return [half.to_numpy().view(np.uint64) for half in keys.flatten()]
