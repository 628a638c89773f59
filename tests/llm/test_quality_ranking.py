"""Test the pairwise ranker on held-out accuracy and recovery of known weights. Low-quality texts are synthetic."""

from random import Random

import numpy as np
import pytest

from foyer.llm.inputs import SCHEMAS
from foyer.llm.logistic import sigmoid
from foyer.llm.quality_ranking import (
    drop_low_quality,
    fit_ranker,
    fit_bradley_terry,
    flag_above_quantile,
    score_quality,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    make_documents,
    generate_corrupted_text,
    generate_words,
    with_conflicting_columns,
)
from tests.support.checks import values
from tests.support.rows import make_df


def make_labels(pairs):
    return make_df(
        SCHEMAS["labels"],
        [{"doc_id": doc_id, "quality": quality} for doc_id, quality in pairs],
    )


@pytest.fixture(scope="module")
def texts():
    """Generate a corpus in which every fifth text is corrupted."""
    rng = Random(1)
    lengths = [rng.randint(40, 300) for _ in range(400)]
    return [
        (
            " ".join(generate_words(rng, n))
            if doc_id % 5
            else generate_corrupted_text(rng, n)
        )
        for doc_id, n in enumerate(lengths)
    ]


@pytest.fixture(scope="module")
def ranker(texts):
    labels = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(200)]
    edge_case_labels = [(None, 1), (1, None), (2, 7), (9999, 0), *labels[:9]]
    docs = with_conflicting_columns(
        make_documents(texts, [{"doc_id": 1, "text": texts[1]}, {"doc_id": None}])
    )
    return fit_ranker(docs, make_labels(labels + edge_case_labels), max_labelled=150)


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    features, (first, second) = rng.normal(size=(300, 3)), rng.integers(
        300, size=(2, 20_000)
    )
    first_wins = rng.random(20_000) < sigmoid(
        (features[first] - features[second]) @ true_weights
    )
    fitted_weights = fit_bradley_terry(
        features,
        np.where(first_wins, first, second),
        np.where(first_wins, second, first),
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.1)


def test_drops_held_out_low_quality_rows_and_preserves_clean_rows(texts, ranker):
    docs = with_conflicting_columns(make_documents(texts).filter("doc_id >= 200"))
    filtered = drop_low_quality(docs, ranker)

    assert values(filtered, "doc_id") == [
        doc_id for doc_id in range(200, 400) if doc_id % 5
    ]
    assert filtered.columns == docs.columns
    assert_columns_unchanged(filtered.collect())


def test_score_depends_only_on_full_text(texts, ranker):
    docs = make_documents(
        [*EDGE_CASE_TEXTS, texts[1], texts[1] + " $$$ ###" * 100_000, texts[1]]
    )
    scores = [
        score for _, score in values(score_quality(docs, ranker), "doc_id", "score")
    ]

    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1]
    assert scores[-1] == scores[-3] > 0.9 > 0.1 > scores[-2]


@pytest.mark.parametrize(
    ("share", "dropped"), [(0, 0), (0.2, 2), (0.4, 2), (0.5, 5), (1, 10)]
)
def test_quantile_cutoff_does_not_split_tied_scores(share, dropped):
    scored = make_df(
        "score double",
        [{"score": score} for score in (0, 0.1, 0.3, 0.3, 0.3, 0.6, 0.7, 0.8, 0.9, 1)],
    )
    assert values(flag_above_quantile(scored, share), "kept") == [False] * dropped + [
        True
    ] * (10 - dropped)


@pytest.mark.parametrize(("pairs", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_keeps_all_rows_when_no_preference_pairs_exist(pairs, score):
    docs = make_documents(EDGE_CASE_TEXTS)
    flagged = flag_above_quantile(
        score_quality(docs, fit_ranker(docs, make_labels(pairs)))
    )
    assert set(values(flagged, "round(score, 9)", "kept")) == {(score, True)}


def test_no_documents():
    assert drop_low_quality(
        make_documents(), fit_ranker(make_documents(), make_labels([(1, 1), (2, 0)]))
    ).isEmpty()
