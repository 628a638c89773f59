"""Test quality signals against plain Python and the label model against known accuracies.

Low-quality texts are synthetic.
"""

from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foyer.llm.quality_rules import Rule, fit_label_model, predict_quality
from foyer.llm.signals import count_signals, with_signals
from foyer.llm.words import TokenizedTexts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    make_documents,
    generate_corrupted_text,
    generate_words,
    split_words,
    with_conflicting_columns,
)
from tests.support.checks import values
from tests.support.rows import make_df


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
    }


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(["a ", "é ", "\n", "\r", "#", "a a "])).map("".join),
        min_size=1,
    )
)
def test_signals_match_brute_force(texts):
    counts = count_signals(TokenizedTexts(pa.array(texts, pa.string())))
    for i, expected in enumerate(map(brute_force, texts)):
        assert {name: counts[name][i] for name in expected} == expected
        assert counts["n_distinct_words"][i] == len(set(split_words(texts[i])))


def test_label_model_learns_accuracies_without_labels_and_overrides_majority_vote():
    rng = Random(1)
    accuracies = {"a": 0.97, "b": 0.95, "c": 0.6, "d": 0.6, "e": 0.55}

    def simulate_vote(is_good, accuracy):
        return None if rng.random() < 0.2 else is_good == (rng.random() < accuracy)

    true_labels = (rng.random() < 0.7 for _ in range(8000))
    rows = [
        {
            name: simulate_vote(is_good, accuracy)
            for name, accuracy in accuracies.items()
        }
        for is_good in true_labels
    ]
    votes = make_df(", ".join(f"{name} boolean" for name in accuracies), rows)
    model = fit_label_model(
        votes, [Rule(name, f"NOT {name}", name) for name in accuracies]
    )

    assert model.accuracies() == pytest.approx(accuracies, abs=0.04)
    assert model.good_share == pytest.approx(0.7, abs=0.04)
    predictions = predict_quality(votes.filter("a AND b AND NOT (c OR d OR e)"), model)
    assert set(values(predictions, "kept", "array_join(objections, '')")) == {
        (True, "cde")
    }


@pytest.mark.parametrize("junk_count", [60, 0])
def test_keeps_exactly_the_clean_texts_with_or_without_corrupted_input(junk_count):
    rng = Random(2)
    clean_texts = [
        " ".join(generate_words(rng, rng.randint(50, 400))) for _ in range(300)
    ]
    signals = with_signals(
        make_documents(
            [
                *clean_texts,
                *(
                    generate_corrupted_text(rng, rng.randint(80, 400))
                    for _ in range(junk_count)
                ),
            ]
        )
    )
    assert values(
        predict_quality(signals, fit_label_model(signals)).filter("kept"), "doc_id"
    ) == list(range(300))


def test_handles_edge_case_and_duplicate_rows():
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "a b\n" * 200_000]
    signals = with_signals(
        with_conflicting_columns(make_documents(texts, [{"doc_id": None}]))
    )
    rows = predict_quality(signals, fit_label_model(signals)).collect()

    assert len(rows) == len(texts) + 1
    assert all(row.asDict().items() >= brute_force(row.text).items() for row in rows)
    assert len({(row.text or "", row.quality_probability) for row in rows}) == len(
        EDGE_CASE_TEXTS
    )
    assert_columns_unchanged(rows, but=["kept"])


def test_no_documents():
    signals = with_signals(make_documents())
    assert predict_quality(signals, fit_label_model(signals)).isEmpty()
