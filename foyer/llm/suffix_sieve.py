"""Filter out suffixes that cannot fall under a deep suffix tree node before their words are shuffled.

Most suffixes in a corpus start with an n-gram that occurs in no other document. A short hash of that n-gram is enough
to prove this, using a tenth of the bytes. The prefilter can produce false positives but no false negatives; the suffix
trees verify the remaining candidates.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foyer.llm.arrays import isin_sorted, mix64, find_run_boundaries
from foyer.llm.exchange import Exchange, make_records
from foyer.llm.spans import merge_selected_windows
from foyer.llm.words import TokenizedTexts, iter_batch_slices

# Target bytes of input text per bucket of suffixes.
BUCKET_TEXT_BYTES = 6 << 20
# Hashes above this count in a batch slice are kept unconditionally, so that a frequent passage cannot skew its bucket.
_FREQUENT_HASH_THRESHOLD = 16

_PROBE_DTYPE = np.dtype(
    [
        ("bucket", "u4"),
        ("check", "u4"),
        ("doc_id", "i8"),
        ("start", "i4"),
        ("common", "u4"),
    ]
)


def find_candidate_repeats(
    texts: DataFrame, depth: int, bucket_text_bytes: int = BUCKET_TEXT_BYTES
) -> DataFrame:
    """Return (doc_id, spans): word spans (start, end) covering every run of `depth` words found in another document."""
    n_buckets = max(
        1,
        ceil(
            texts.selectExpr("nvl(sum(octet_length(text)), 0)").first()[0]
            / bucket_text_bytes
        ),
    )

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                yield _build_probes(
                    batch["doc_id"][batch_slice].to_numpy(),
                    TokenizedTexts(batch["text"][batch_slice]),
                    depth,
                    n_buckets,
                )

    probes = Exchange(_PROBE_DTYPE, n_buckets)
    probe_blocks = probes.send(texts.select("doc_id", "text"), generate_probes)
    return merge_selected_windows(
        probes, probe_blocks, _select_shared_probes, depth
    ).toDF("doc_id", "spans")


def _build_probes(
    doc_ids: np.ndarray, words: TokenizedTexts, depth: int, n_buckets: int
) -> np.ndarray:
    window_starts, hashes = words.windows(range(depth))
    sorted_hashes = np.sort(hashes)
    is_frequent = isin_sorted(
        hashes,
        np.unique(
            sorted_hashes[_FREQUENT_HASH_THRESHOLD:][
                sorted_hashes[_FREQUENT_HASH_THRESHOLD:]
                == sorted_hashes[:-_FREQUENT_HASH_THRESHOLD]
            ]
        ),
    )
    # Send one probe per frequent hash to its bucket so other probes can match it; rehash the rest to avoid skew.
    frequent_indices = np.flatnonzero(is_frequent)
    rehash_indices = np.delete(
        frequent_indices, np.unique(hashes[frequent_indices], return_index=True)[1]
    )
    text_indices = words.owners[window_starts]
    hashes[rehash_indices] = mix64(
        mix64(doc_ids[text_indices[rehash_indices]]) + rehash_indices.view(np.uint64)
    )
    return make_records(
        _PROBE_DTYPE,
        bucket=(hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32),
        check=hashes,
        doc_id=doc_ids[text_indices],
        start=window_starts - words.bounds[text_indices],
        common=is_frequent,
    )


def _select_shared_probes(probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the document ids and start offsets of probes whose hash is frequent or occurs in multiple documents."""
    sort_keys = np.sort(
        probes["check"].astype(np.uint64) << np.uint64(32)
        | np.arange(len(probes), dtype=np.uint64)
    )
    order = sort_keys.astype(np.uint32)
    run_bounds = find_run_boundaries(sort_keys >> np.uint64(32))
    doc_ids = probes["doc_id"][order]
    run_starts = run_bounds[:-1]
    is_shared = np.minimum.reduceat(doc_ids, run_starts) < np.maximum.reduceat(
        doc_ids, run_starts
    )
    keep_mask = np.zeros(len(probes), bool)
    keep_mask[order] = np.repeat(is_shared, np.diff(run_bounds))
    keep_mask |= probes["common"] > 0
    return probes["doc_id"][keep_mask], probes["start"][keep_mask]
