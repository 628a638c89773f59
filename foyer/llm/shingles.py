"""Word shingle sets and their MinHash sketches for tensored LSH banding."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from foyer.llm.arrays import (
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    mix64,
    odd_multipliers,
    concat_ranges,
)
from foyer.llm.words import TokenizedTexts, make_text_udf, window_hashes

PARITY_WORDS = 16


@dataclass(frozen=True)
class TensoredBanding:
    """LSH parameters: every pair of `half_keys`, each built from `hashes_per_half` minhashes, keys one hash table.

    The defaults give 276 tables of six minhashes each from only 72 minhashes, whereas independent bands would require
    1,656 (Andoni and Indyk, 2006).
    """

    half_keys: int = 24
    hashes_per_half: int = 3

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity share no table key (< 1e-6 at 0.8 by default)."""
        match_probability = similarity**self.hashes_per_half
        return (1 - match_probability) ** (self.half_keys - 1) * (
            1 + (self.half_keys - 1) * match_probability
        )


def shingle_set(text_col: str, width: int) -> Column:
    """Return a struct of `shingles`, the 64-bit hashes of the text's distinct shingles, and their `parity` bitmap.

    ASCII letters are lowercased, and a text with fewer than `width` words forms a single shingle.

    Each shingle flips one bit of `parity`, so the Hamming distance between two bitmaps is a lower bound on the size of
    the sets' symmetric difference (Sandes, Teodoro and Melo, 2020).
    """

    def shingle_texts(texts: pa.Array) -> pa.Array:
        shingles, offsets = _shingle_sets(texts, width)
        n_bits = 64 * PARITY_WORDS
        bit_indices = (
            np.repeat(np.arange(len(texts)) * n_bits, np.diff(offsets))
            + shingles.view(np.int64) % n_bits
        )
        bitmaps = np.packbits(
            np.bincount(bit_indices, minlength=len(texts) * n_bits) % 2
        ).view(np.int64)
        parity = to_list_array(np.arange(len(texts) + 1) * PARITY_WORDS, bitmaps)
        return to_struct_array(
            shingles=to_list_array(offsets, shingles.view(np.int64)), parity=parity
        )

    return make_text_udf(shingle_texts, "shingles array<long>, parity array<long>")(
        text_col
    )


def sketch(text_col: str, width: int, banding: TensoredBanding) -> Column:
    """Return the shingle set's size (`n_shingles`), 128-bit digest (`set_high`, `set_low`) and LSH `half_keys`."""

    def sketch_texts(texts: pa.Array) -> pa.Array:
        shingles, offsets = _shingle_sets(texts, width)
        sizes = np.diff(offsets)
        high, low = (
            np.diff(counts_to_offsets(terms.view(np.int64))[offsets])
            for terms in (shingles, mix64(shingles))
        )
        keys = _half_keys(shingles, offsets[:-1][sizes > 0], banding)
        half_keys = to_list_array(
            counts_to_offsets((sizes > 0) * banding.half_keys),
            keys.ravel().view(np.int64),
        )
        return to_struct_array(
            n_shingles=sizes, set_high=high, set_low=low, half_keys=half_keys
        )

    return make_text_udf(
        sketch_texts,
        "n_shingles long, set_high long, set_low long, half_keys array<long>",
    )(text_col)


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, along with the per-text offsets."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    padded_lengths = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    starts = counts_to_offsets(padded_lengths)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = words.hashes

    counts = np.maximum(padded_lengths - width + 1, 0)
    shingles = window_hashes(padded, range(width))[concat_ranges(starts[:-1], counts)]
    offsets = counts_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.diff(shingles, prepend=np.uint64(0)) != 0
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return (
        shingles[is_first_occurrence],
        counts_to_offsets(is_first_occurrence)[offsets],
    )


def _half_keys(
    shingles: np.ndarray, starts: np.ndarray, banding: TensoredBanding
) -> np.ndarray:
    """Return an array of shape (sets, half keys), where each key hashes its own index and its minhashes.

    Each MinHash permutation multiplies the already random shingle hashes by an odd constant.
    """
    hashes32 = shingles.astype(np.uint32)
    multipliers = odd_multipliers(banding.half_keys * banding.hashes_per_half).astype(
        np.uint32
    )
    minhashes = np.stack(
        [
            np.minimum.reduceat(hashes32 * multiplier, starts)
            for multiplier in multipliers
        ],
        axis=1,
    )
    keys = mix64(np.arange(banding.half_keys))
    for chunk in np.split(minhashes, banding.hashes_per_half, axis=1):
        keys = mix64(keys + chunk)
    return keys
