"""Tokenize texts and hash their words, one Arrow batch slice at a time, without creating a Python object per word."""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from foyer.llm.arrays import (
    GOLDEN_RATIO,
    counts_to_offsets,
    mix64,
    odd_multipliers,
    concat_ranges,
)

WHITESPACE = b" \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Limits on how much a task processes at once. A longer text is still processed whole.
SLICE_BYTES = 1 << 19
SLICE_ROWS = 512

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive batch slices of bounded size, without splitting any text."""
    offsets = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        end = min(
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES)),
            start + SLICE_ROWS,
            len(texts),
        )
        yield slice(start, end)
        start = end


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to each slice of a text column and any additional columns."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[batch_slice] for column in columns))
                for batch_slice in iter_batch_slices(columns[0])
            ]
        )

    # Marked nondeterministic only to stop Catalyst from inlining the UDF into a filter on its result and running it twice.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()


class TokenizedTexts:
    """The words of a batch of texts, indexed consecutively across the batch. A null text has no words.

    `data` holds the texts' UTF-8 bytes, each text followed by a line feed, and `text_bounds` holds their byte offsets.
    Word i is `data[starts[i]:ends[i]]`, and text t has the words from `bounds[t]` up to `bounds[t + 1]`.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE) -> None:
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.text_bounds = counts_to_offsets(
            pc.binary_length(terminated_texts).to_numpy()
        )
        size = int(self.text_bounds[-1])
        self._padded = (
            terminated_texts.buffers()[2].to_pybytes()[:size] + bytes(8)
            if size
            else bytes(8)
        )
        self.data = np.frombuffer(self._padded, np.uint8, size)

        in_word = np.frombuffer(
            self._padded.translate(bytes(b not in separators for b in range(256))),
            bool,
            size,
        )
        self.starts, self.ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.hash_spans(self.starts, self.ends)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def room(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.starts))

    def windows(self, offsets: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each word window with these ascending offsets that fits within one text."""
        window_starts = np.flatnonzero(self.room > offsets[-1])
        return window_starts, window_hashes(self.hashes, offsets)[window_starts]

    def count_per_text(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by `mask` in each text."""
        return np.diff(counts_to_offsets(mask)[self.bounds])

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of all the bytes in each span of `data`."""
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", self._padded, strides=(1,))
        lengths = ends - starts

        def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                (uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.view(np.uint64) * GOLDEN_RATIO
            )

        hashes = hash_chunks(starts, lengths)
        long_spans = np.flatnonzero(lengths > 8)
        if len(long_spans):
            extra_chunks = (lengths[long_spans] - 1) // 8
            span_indices = np.repeat(long_spans, extra_chunks)
            chunk_offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
            chunk_hashes = hash_chunks(
                starts[span_indices] + chunk_offsets,
                lengths[span_indices] - chunk_offsets,
            )
            hashes[long_spans] = mix64(
                hashes[long_spans]
                + np.add.reduceat(chunk_hashes, counts_to_offsets(extra_chunks)[:-1])
            )
        return hashes


def window_hashes(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Return one hash per sliding window, combining the word hashes at the ascending `offsets`."""
    num_windows = max(len(hashes) - offsets[-1], 0)
    multipliers = odd_multipliers(offsets[-1] + 1)
    total = np.zeros(num_windows, np.uint64)
    for offset in offsets:
        total += hashes[offset : offset + num_windows] * multipliers[offset]
    return mix64(total)
