"""Remove passages that already occur in an earlier document, using prefix-partitioned suffix trees.

1. A hash prefilter reduces each document to candidate passages that may contain a repeat.
2. Passages are deduplicated: only the first document's copy enters the suffix tree, and later copies are full repeats.
3. Deep nodes of the subtrees identify repeats across distinct passages, which are then removed from the texts.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    inline,
    monotonically_increasing_id,
    row_number,
    struct,
    xxhash64,
)

from foyer.llm.arrays import (
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    range_coverage_mask,
)
from foyer.llm.frames import (
    unique_column_name,
    hint_shuffle_hash,
    settle,
    with_struct_fields,
)
from foyer.llm.suffix_sieve import find_candidate_repeats
from foyer.llm.suffix_trees import SUFFIXES_PER_GROUP, find_duplicate_spans
from foyer.llm.words import TokenizedTexts, make_text_udf


def find_repeated_spans(
    docs: DataFrame, min_words: int = 13, suffixes_per_group: int = SUFFIXES_PER_GROUP
) -> DataFrame:
    """Find the maximal spans in which every window of `min_words` words also occurs under a smaller `doc_id`.

    Returns (doc_id, text_hash, start, end). Offsets are zero-based, end-exclusive indices of whitespace-separated
    words. Spans may overlap by fewer than `min_words` words, and words are compared without normalization.

    Repeats within a document, or between rows with the same id, are ignored. `text_hash` distinguishes rows with the
    same id. Rows with a null id or text are skipped.
    """
    if min_words < 1:
        raise ValueError("A repeat needs at least one word")
    texts = docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "text"
    )
    candidates = texts.join(
        hint_shuffle_hash(settle(find_candidate_repeats(texts, min_words))), "doc_id"
    )
    extract_passages_udf = make_text_udf(
        lambda text, spans: _extract_passages(text, spans, min_words),
        "array<struct<start: int, symbols: binary>>",
    )
    doc_passages = candidates.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        extract_passages_udf("text", "spans").alias("passages"),
    )
    occurrences = doc_passages.select(
        "doc_id", "text_hash", inline("passages")
    ).selectExpr(
        "*",
        "unhex(sha2(symbols, 256)) AS digest",
        "int(length(symbols) DIV 8) AS n_words",
    )
    occurrences = settle(occurrences)

    rank = row_number().over(Window.partitionBy("digest").orderBy("doc_id"))
    first_occurrences = (
        occurrences.select("digest", "doc_id", "symbols", rank.alias("rank"))
        .filter("rank = 1")
        .drop("rank")
    )
    passages = settle(
        first_occurrences.withColumn("passage_id", monotonically_increasing_id())
    )
    duplicate_spans = find_duplicate_spans(
        passages.drop("digest"), min_words, suffixes_per_group
    )
    spans_by_digest = passages.selectExpr(
        "passage_id", "digest", "doc_id AS first_doc_id"
    ).join(duplicate_spans, "passage_id", "left")

    spans = "if(doc_id > first_doc_id, array(named_struct('start', 0, 'end', n_words)), spans)"
    repeats = occurrences.join(hint_shuffle_hash(spans_by_digest), "digest").selectExpr(
        "*", f"explode({spans}) AS span"
    )
    return settle(
        repeats.selectExpr(
            "doc_id",
            "text_hash",
            "start + span.start AS start",
            "start + span.end AS end",
        )
    )


def remove_repeated_spans(
    docs: DataFrame, min_words: int = 13, suffixes_per_group: int = SUFFIXES_PER_GROUP
) -> DataFrame:
    """Remove the words found by `find_repeated_spans` from `text`, along with their trailing whitespace.

    Adds `n_words` (the original word count) and `n_removed`. Every row is returned, even if its text becomes empty.
    Null texts stay null, long texts are never truncated, and duplicate rows get identical results. Empty input
    produces empty output.
    """
    repeats_col = unique_column_name(docs, "_repeats")
    by_text = find_repeated_spans(docs, min_words, suffixes_per_group).groupBy(
        "doc_id", "text_hash"
    )
    spans = by_text.agg(collect_set(struct("start", "end")).alias("spans")).select(
        struct("*").alias(repeats_col)
    )
    join_condition = (col("doc_id") == col(repeats_col)["doc_id"]) & (
        xxhash64("text") == col(repeats_col)["text_hash"]
    )
    remove_spans_udf = make_text_udf(
        _remove_spans, "text string, n_words long, n_removed long"
    )
    return with_struct_fields(
        docs.join(hint_shuffle_hash(spans), join_condition, "left"),
        remove_spans_udf("text", col(repeats_col)["spans"]),
    ).drop(repeats_col)


def _word_ranges(
    words: TokenizedTexts, spans: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's text index and its start and end indices in `words`, clipped to the text's bounds."""
    text_indices = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        np.minimum(field.to_numpy(), words.counts[text_indices])
        for field in spans.flatten().flatten()
    )
    return (
        text_indices,
        words.bounds[text_indices] + starts,
        words.bounds[text_indices] + ends,
    )


def _extract_passages(texts: pa.Array, spans: pa.Array, min_words: int) -> pa.Array:
    words = TokenizedTexts(texts)
    text_indices, starts, ends = _word_ranges(words, spans)
    text_indices, starts, ends = (
        column[ends - starts >= min_words] for column in (text_indices, starts, ends)
    )
    symbols = pa.array(
        [words.hashes[start:end].tobytes() for start, end in zip(starts, ends)],
        pa.binary(),
    )
    passages = to_struct_array(
        start=(starts - words.bounds[text_indices]).astype(np.int32), symbols=symbols
    )
    return to_list_array(
        counts_to_offsets(np.bincount(text_indices, minlength=len(texts))), passages
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts)
    text_indices, starts, ends = _word_ranges(words, spans)
    separator_offsets = words.text_bounds[1:] - 1
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], separator_offsets[text_indices]
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[separator_offsets] = False
    for start, end in zip(words.starts[starts].tolist(), byte_ends.tolist()):
        keep_mask[start:end] = False

    offsets = counts_to_offsets(
        np.add.reduceat(keep_mask, words.text_bounds[:-1], dtype=np.int32)
    ).astype(np.int32)
    is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
    buffers = map(
        pa.py_buffer,
        (offsets, words.data[keep_mask], np.packbits(is_valid, bitorder="little")),
    )
    n_removed = words.count_per_text(
        range_coverage_mask(starts, ends, len(words.starts))
    )
    return to_struct_array(
        text=pa.StringArray.from_buffers(len(texts), *buffers),
        n_words=words.counts,
        n_removed=n_removed,
    )
