"""Test substring deduplication against a brute-force lookup of all windows."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from foyer.llm.arrays import mix64
from foyer.llm.repeats import remove_repeated_spans, find_repeated_spans
from foyer.llm.suffix_sieve import find_candidate_repeats
from foyer.llm.suffix_trees import (
    Suffixes,
    build_subtrees,
    find_deep_node_bounds,
    plan_prefixes,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    make_documents,
    replace_random_words,
    generate_words,
    split_words,
    with_conflicting_columns,
)
from tests.support.checks import values


def sliding_windows(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def brute_force_remove_repeats(texts, width):
    """Return the words remaining in each text after removing windows that appear in an earlier text."""
    seen, remaining_words = set(), []
    for words in map(split_words, texts):
        windows = sliding_windows(words, width)
        removed_positions = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(width)
        }
        remaining_words.append(
            [word for pos, word in enumerate(words) if pos not in removed_positions]
        )
        seen.update(windows)
    return remaining_words


@pytest.fixture(scope="module")
def texts():
    """Generate near-duplicates, a shared passage in varying contexts, and repetitive texts with a two-word vocabulary."""
    rng = Random(1)
    original = generate_words(rng, 200)
    passage = generate_words(rng, 20)
    shared_passage_docs = [
        generate_words(rng, 3) + passage + generate_words(rng, 3) for _ in range(40)
    ]
    word_lists = [
        *(replace_random_words(rng, original, rng.randint(0, 9)) for _ in range(20)),
        *shared_passage_docs,
        *shared_passage_docs,
    ]
    word_lists += [
        *(rng.choices("ab", k=rng.randint(10, 90)) for _ in range(40)),
        ["la"] * 13,
        ["la"] * 99,
    ]
    corpus = [
        rng.choice([" ", "\n", " \t"]).join(words) for words in word_lists
    ] + EDGE_CASE_TEXTS * 2
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    ("width", "group_suffixes"), [(13, 200_000), (13, 40), (1, 500)]
)
def test_remaining_words_match_brute_force(texts, width, group_suffixes):
    rows = sorted(
        remove_repeated_spans(make_documents(texts), width, group_suffixes).collect()
    )
    expected = brute_force_remove_repeats(texts, width)

    assert [split_words(row.text) for row in rows] == expected
    assert [row.n_words for row in rows] == [len(split_words(text)) for text in texts]
    assert [row.n_words - row.n_removed for row in rows] == list(map(len, expected))


def test_candidates_include_all_shared_windows_across_many_buckets(texts):
    windows = [sliding_windows(split_words(text), 13) for text in texts]
    doc_frequencies = Counter(
        window for doc_windows in windows for window in set(doc_windows)
    )
    rows = find_candidate_repeats(
        make_documents(texts), 13, bucket_text_bytes=1000
    ).collect()
    candidates = {
        (row.doc_id, start)
        for row in rows
        for span in row.spans
        for start in range(span.start, span.end - 12)
    }
    shared = {
        (doc_id, start)
        for doc_id, doc_windows in enumerate(windows)
        for start, window in enumerate(doc_windows)
        if doc_frequencies[window] > 1
    }
    assert shared <= candidates and len(candidates) < 1.01 * len(shared)


def test_subtree_internal_nodes_match_common_prefixes():
    paths = np.array([[1, 2, 3], [4, 0, 0], [1, 2, 4], [1, 2, 3], [1, 5, 3]], np.uint16)
    leaves, depths = build_subtrees(paths)
    assert paths[leaves].tolist() == sorted(paths.tolist())
    assert depths.tolist() == [3, 2, 1, 0]
    assert find_deep_node_bounds(depths, 2).tolist() == [0, 3, 4, 5]


def test_prefixes_are_extended_until_subtrees_fit_size_limit(spark):
    symbols = mix64(np.array(Random(3).choices(range(5), [20, 4, 2, 1, 1], k=3000)))
    passages = spark.createDataFrame(
        [(0, 0, symbols.tobytes())], "passage_id long, doc_id long, symbols binary"
    )
    split_prefixes, _ = plan_prefixes(passages, depth=13, most_per_prefix=600)
    prefixes, skewed_suffixes = Suffixes(
        symbols, *[np.arange(3000 - 12)] * 4, depth=13
    ).descend(split_prefixes)

    assert 3 < len(split_prefixes) < 13 and not len(skewed_suffixes)
    assert max(Counter(prefixes.tolist()).values()) <= 600


def test_spans_are_maximal_in_long_text():
    words = [f"w{i}" for i in range(120_000)]
    docs = make_documents(
        [" ".join(words), " ".join(["new", *words[5:], "new"]), " ".join(words[:12])]
    )
    assert values(find_repeated_spans(docs), "doc_id", "start", "end") == [
        (1, 1, 119_996)
    ]


def test_handles_duplicate_and_null_ids_and_preserves_other_whitespace_and_columns():
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "x\n\na b  c\ty"),
        (2, "b c"),
        (None, "a b c"),
        (None, "x a"),
        (3, None),
    ]
    docs = with_conflicting_columns(
        make_documents(rows=[{"doc_id": doc_id, "text": text} for doc_id, text in rows])
    )
    cleaned = remove_repeated_spans(docs, min_words=2)

    assert cleaned.columns == [*docs.columns, "n_words", "n_removed"]
    assert values(cleaned, "doc_id", "text") == [
        *rows[4:6],
        *rows[:2],
        (2, ""),
        (2, "x\n\ny"),
        (3, None),
    ]
    assert_columns_unchanged(cleaned.collect())


def test_no_documents():
    assert remove_repeated_spans(make_documents()).isEmpty()
