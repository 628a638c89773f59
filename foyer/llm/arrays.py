"""NumPy building blocks for the work inside tasks."""

import numpy as np
import pyarrow as pa

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the output function of SplitMix64."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def odd_multipliers(count: int) -> np.ndarray:
    """The first `count` of a fixed series of random odd 64-bit numbers."""
    return mix64(np.arange(count)) | np.uint64(1)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive segments of these lengths begin, followed by their total."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ranges [start, start + count), one after the other."""
    bounds = counts_to_offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def find_run_boundaries(*keys: np.ndarray) -> np.ndarray:
    """Where each run of rows that are equal in all `keys` begins, followed by the number of rows."""
    changes = np.zeros(len(keys[0]) + 1, bool)
    changes[[0, -1]] = True
    for key in keys:
        changes[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(changes)


def isin_sorted(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Whether each value occurs in a sorted array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered.take(np.searchsorted(ordered, values), mode="clip") == values


def range_coverage_mask(
    starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Whether each of `length` places lies in any of the ranges [start, end)."""
    opened = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(opened[:length]) > 0


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """One Arrow list per segment of `values`."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Equally long columns as one Arrow struct column."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
