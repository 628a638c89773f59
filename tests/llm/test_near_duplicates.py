"""Test near-duplicate grouping against a brute-force comparison of all pairs."""

from itertools import combinations
from random import Random

import pytest

from foyer.llm import set_links
from foyer.llm.frames import settle, with_struct_fields
from foyer.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups
from foyer.llm.set_links import link_remaining
from foyer.llm.shingles import TensoredBanding, shingle_set, sketch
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


def brute_force_components(texts, width):
    """Return (doc_id, n_shingles, component_id) for each text, linking pairs with Jaccard similarity >= 0.8."""
    tokenized = [split_words((text or "").encode().lower().decode()) for text in texts]
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
            if words
        }
        for words in tokenized
    ]
    labels = list(range(len(shingle_sets)))
    for (a, first), (b, second) in combinations(enumerate(shingle_sets), 2):
        if first and 100 * len(first & second) >= 80 * len(first | second):
            merged = {labels[a], labels[b]}
            labels = [min(merged) if label in merged else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label)
        for doc_id, label in enumerate(labels)
    ]


@pytest.fixture(scope="module")
def texts():
    """Generate borderline near-duplicates, an edit chain with dissimilar ends, and texts dominated by one passage."""
    rng = Random(1)
    original = generate_words(rng, 150)
    passage = generate_words(rng, 80)
    chain = [generate_words(rng, 200)]
    for _ in range(12):
        chain.append(replace_random_words(rng, chain[-1], 4))
    near_duplicates = [
        replace_random_words(rng, original, rng.randint(1, 5)) for _ in range(60)
    ]
    shared_passage_docs = [
        passage + generate_words(rng, rng.randint(5, 40)) for _ in range(60)
    ]
    distinct_words = [f"w{i}" for i in range(13)]
    at_threshold = [distinct_words, distinct_words[:11], distinct_words[:9]]
    corpus = [
        " ".join(words)
        for words in [
            *near_duplicates,
            *shared_passage_docs,
            *chain,
            *at_threshold,
            *[chain[5]] * 5,
        ]
    ]
    corpus += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b",
        "A\n B",
        "a b c",
        "é",
        "É",
    ]
    rng.shuffle(corpus)
    return corpus


def test_groups_match_brute_force(texts):
    groups = find_near_duplicate_groups(make_documents(texts), shingle_words=4)
    expected = [(*row, row[0] == row[2]) for row in brute_force_components(texts, 4)]
    assert values(groups, "doc_id", "n_shingles", "component_id", "kept") == expected


def test_exact_similarity_join_alone_finds_all_components(texts):
    docs = make_documents(texts)
    shingle_sets = settle(with_struct_fields(docs, shingle_set("text", 5)))
    groups = link_remaining(
        docs.selectExpr("doc_id", "doc_id AS group"),
        shingle_sets,
        docs.select("doc_id"),
        80,
    )
    expected = [
        (doc_id, label) for doc_id, _, label in brute_force_components(texts, 5)
    ]
    assert values(groups, "doc_id", "min(doc_id) OVER (PARTITION BY group)") == expected


@pytest.mark.parametrize("with_original", [True, False])
def test_avoids_all_pairs_comparison_of_mutually_dissimilar_variants(
    monkeypatch, with_original
):
    rng = Random(4)
    pair_counts = []
    original_verify_pairs = set_links.verify_pairs
    original = [f"w{i}" for i in range(300)]
    texts = [" ".join(replace_random_words(rng, original, 30)) for _ in range(400)] + [
        " ".join(original)
    ] * with_original

    def spy_verify_pairs(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify_pairs(pairs, *args)

    monkeypatch.setattr(set_links, "verify_pairs", spy_verify_pairs)
    groups = find_near_duplicate_groups(make_documents(texts), shingle_words=1)
    assert values(
        groups, "doc_id", "n_shingles", "component_id"
    ) == brute_force_components(texts, 1)
    assert sum(pair_counts) < 2 * len(texts)


def test_half_key_collision_rate_matches_banding_assumption():
    word_lists = [[f"{pair}-{pos}" for pos in range(100)] for pair in range(300)]
    docs = make_documents(
        " ".join(variant) for words in word_lists for variant in (words, words[:80])
    )
    keys = [
        set(row[0].half_keys)
        for row in docs.select(sketch("text", 1, TensoredBanding())).collect()
    ]
    collision_counts = [
        len(first & second) for first, second in zip(keys[::2], keys[1::2])
    ]

    assert sum(collision_counts) / (300 * 24) == pytest.approx(0.8**3, abs=0.03)
    assert min(collision_counts) >= 2
    assert TensoredBanding().miss_probability(0.8) < 1e-6


def test_keeps_one_row_per_group_with_edge_case_ids_and_conflicting_columns():
    long_doc_words = generate_words(Random(2), 150_000)
    rows = [
        (5, " ".join(long_doc_words)),
        (7, " ".join(long_doc_words[9:])),
        (1, "a b"),
        (1, "a b"),
        (2, "A b"),
        (None, "a b"),
        (3, None),
    ]
    docs = with_conflicting_columns(
        make_documents(rows=[{"doc_id": doc_id, "text": text} for doc_id, text in rows])
    )
    deduplicated = drop_near_duplicates(docs)

    assert deduplicated.columns == docs.columns
    assert values(deduplicated, "doc_id") == [None, 1, 3, 5]
    assert_columns_unchanged(deduplicated.collect())


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_input_and_empty_texts_have_no_duplicates(texts):
    assert values(
        find_near_duplicate_groups(make_documents(texts)), "component_id"
    ) == list(range(len(texts)))
