"""Test language identification using held-out accuracy on synthetic languages."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from foyer.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_language,
    make_codewords,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    assert_columns_unchanged,
    make_documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support.checks import values


def make_language_rows(languages, seed):
    rng = Random(seed)
    texts = [
        " ".join(generate_words(rng, rng.randint(8, 80), lang)) for lang in languages
    ]
    return [
        {"doc_id": n, "text": text, "lang": lang}
        for n, (text, lang) in enumerate(zip(texts, languages))
    ]


@pytest.fixture(scope="module")
def model():
    """Fit a model on heavily imbalanced data that includes invalid and duplicate training rows."""
    rows = make_language_rows(["en"] * 900 + ["de"] * 30 + ["ru"] * 30, seed=1)
    edge_case_rows = [
        {"text": "no label"},
        {"text": None, "lang": "xx"},
        {"text": "123", "lang": "xx"},
        *rows[:5],
    ]
    return fit_language_model(
        with_conflicting_columns(make_documents(rows=rows + edge_case_rows)),
        max_examples=90,
    )


@pytest.mark.parametrize("languages", [4, 6, 7, 40])
def test_decoding_corrects_max_correctable_bit_errors(languages):
    codewords = make_codewords(languages)
    correctable_bits = (
        min((a != b).sum() for a, b in combinations(codewords, 2)) - 1
    ) // 2
    margins = (
        3.0
        * codewords
        * np.where(np.arange(codewords.shape[1]) < correctable_bits, -1, 1)
    )
    decoder = LanguageModel(
        [], codewords, np.zeros(0), np.zeros(0), np.ones(codewords.shape)
    )

    assert correctable_bits >= 1
    assert decoder.decode(margins).argmax(axis=1).tolist() == list(range(languages))


def test_identifies_language_of_held_out_texts(model):
    rows = identify_language(
        make_documents(rows=make_language_rows(list(SYLLABLES) * 100, seed=2)), model
    ).collect()
    assert model.languages == sorted(SYLLABLES)
    assert all(row.lang_pred == row.lang and 0 <= row.score <= 1 for row in rows)
    assert sum(row.ambiguous for row in rows) < 15


def test_uses_full_text_and_flags_evenly_mixed_languages_as_ambiguous(model):
    rng = Random(3)
    english = generate_words(rng, 200)
    german = generate_words(rng, 120_000, "de")
    mixed_texts = [
        " ".join(english[:count] + german[: 200 - count]) for count in range(0, 201, 5)
    ]
    *rows, long_row = identify_language(
        make_documents([*mixed_texts, " ".join(english + german)]), model
    ).collect()

    assert [
        (row.lang_pred, row.ambiguous) for row in (rows[0], rows[-1], long_row)
    ] == [("de", 0), ("en", 0), ("de", 0)]
    assert all(
        a.ambiguous for a, b in zip(rows, rows[1:]) if a.lang_pred != b.lang_pred
    )


def test_texts_without_letters_are_undetermined_and_duplicates_get_same_prediction(
    model,
):
    rows = identify_language(
        with_conflicting_columns(
            make_documents(EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[::-1])
        ),
        model,
    ).collect()
    for row in rows:
        assert (
            (row.lang_pred == "und")
            == (row.score == 0)
            == (not any(map(str.isalpha, row.text or "")))
        )
    assert len({(row.text, row.lang_pred, row.score) for row in rows}) == len(
        EDGE_CASE_TEXTS
    )
    assert_columns_unchanged(rows, but=["score"])


@pytest.mark.parametrize(
    ("languages", "expected"), [([], ("und", 0)), (["de"], ("de", 1))]
)
def test_fewer_than_two_languages(languages, expected):
    model = fit_language_model(
        make_documents(rows=make_language_rows(languages, seed=4))
    )
    assert values(
        identify_language(make_documents(["some text"]), model), "lang_pred", "score"
    ) == [expected]
    assert identify_language(make_documents(), model).isEmpty()
