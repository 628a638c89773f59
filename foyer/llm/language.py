"""Identify languages with error-correcting output codes.

Each language has a codeword, and one binary classifier over hashed byte n-grams predicts each bit. Loss-weighted
decoding (Escalera, Pujol and Radeva, 2010) picks the nearest codeword, weighting each bit by its accuracy for that
language, so predictions tolerate a few incorrect bits.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, make_valid_utf8

from foyer.llm.arrays import to_list_array, to_struct_array
from foyer.llm.frames import deterministic_uniform, with_struct_fields
from foyer.llm.logistic import collect_examples, fit_logistic
from foyer.llm.words import TokenizedTexts, make_text_udf

UNDETERMINED = "und"
MAX_EXAMPLES = 4000
NGRAM_BYTES = (2, 3)
FEATURE_BITS = 12
_NUM_FEATURES = 1 << FEATURE_BITS
# Up to this many languages, use an exhaustive code with one bit per binary split of the languages.
_MAX_EXHAUSTIVE_LANGUAGES = 6


@dataclass(frozen=True)
class LanguageModel:
    """Per-bit linear classifiers, `codewords[language, bit]` (1 or -1), and decoding weights `trust[language, bit]`."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray
    trust: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return each text's language probabilities as a softmax over the negative weighted codeword losses."""
        losses = np.logaddexp(0, -margins[:, None, :].astype(float) * self.codewords)
        distances = (losses * self.trust).sum(axis=2)
        exp_scores = np.exp(distances.min(axis=1, keepdims=True) - distances)
        return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def make_codewords(num_languages: int) -> np.ndarray:
    """Build an exhaustive code for few languages, or pick the random code with the largest minimum Hamming distance."""
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 1 << max(num_languages - 1, 0))
        return 1 - 2 * (splits >> np.arange(num_languages)[:, None] & 1)
    rng = np.random.default_rng(0)
    num_bits = int(np.ceil(10 * np.log2(num_languages)))
    codes = (rng.choice([-1, 1], (num_languages, num_bits)) for _ in range(200))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max()
    )


def fit_language_model(
    docs: DataFrame, max_examples: int = MAX_EXAMPLES
) -> LanguageModel:
    """Train on the full `text` and the `lang` label of at most `max_examples` documents.

    The sample is drawn by hashing `doc_id` and `text` and is stratified by language, with roughly equal counts and at
    least one example each. Rows with a null language or no letters are ignored, and duplicate rows count once.
    """
    valid_docs = docs.filter(col("lang").isNotNull() & _has_letter())
    candidates = valid_docs.select(
        col("lang").alias("label"),
        "text",
        deterministic_uniform("doc_id", "text").alias("draw"),
    )
    stats = (
        candidates.groupBy("label")
        .agg(F.count("*"), F.min("draw"))
        .limit(max_examples + 1)
        .collect()
    )
    if len(stats) > max_examples:
        raise ValueError(
            f"There are more languages than the {max_examples} examples allowed"
        )
    fractions = [
        (label, max(max_examples / len(stats) / count, min_draw), min_draw)
        for label, count, min_draw in stats
    ]
    thresholds = docs.sparkSession.createDataFrame(
        fractions, "label string, share double, least double"
    )
    sample = (
        candidates.join(broadcast(thresholds), "label")
        .filter("draw <= share")
        .distinct()
    )
    featurized = sample.withColumn(
        "features",
        make_text_udf(_extract_feature_lists, "array<float>")(make_valid_utf8("text")),
    )
    examples = (
        featurized.drop("text")
        .orderBy(expr("(draw - least) / share"), "draw", "label")
        .limit(max_examples)
    )
    features, labels = collect_examples(examples, _NUM_FEATURES)

    languages, classes = np.unique(labels, return_inverse=True)
    codewords = make_codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(
            list(languages),
            codewords,
            np.zeros((0, _NUM_FEATURES)),
            np.zeros(0),
            codewords,
        )
    feature_means = features.mean(axis=0)
    design_matrix = np.column_stack(
        [features - feature_means, np.full(len(features), 0.25, np.float32)]
    )
    coefficients = fit_logistic(
        design_matrix, codewords[classes] > 0, penalty=1e-5, steps=100
    )

    is_correct = np.sign(design_matrix @ coefficients) == codewords[classes]
    accuracy = np.stack(
        [
            (is_correct[classes == class_id].sum(axis=0) + 1.0)
            for class_id in range(len(languages))
        ]
    )
    weights = np.ascontiguousarray(coefficients[:-1].T)
    intercepts = 0.25 * coefficients[-1] - weights @ feature_means
    return LanguageModel(
        list(languages),
        codewords,
        weights,
        intercepts,
        accuracy / accuracy.mean(1, keepdims=True),
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, min_gap: float = 0.8
) -> DataFrame:
    """Add `lang_pred`, its probability `score`, and `ambiguous` (top two probabilities differ by less than `min_gap`).

    Predictions depend only on the full text, so duplicate rows get the same result. Ties resolve to the first language
    in code point order. Null texts and texts without letters are labelled `und` and ambiguous, with score 0, as are
    all texts if the model has no languages. Empty input produces empty output.
    """

    def predict(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        probabilities = np.zeros((len(texts), len(model.languages) + 2))
        if model.languages:
            margins = (
                np.einsum("tf,bf->tb", _extract_features(texts), model.weights)
                + model.intercepts
            )
            probabilities[:, 2:] = (
                model.decode(margins)
                * has_letter.to_numpy(zero_copy_only=False)[:, None]
            )
        second_best, best = np.sort(probabilities, axis=1)[:, -2:].T
        labels = pa.array([UNDETERMINED, UNDETERMINED, *model.languages]).take(
            probabilities.argmax(axis=1)
        )
        return to_struct_array(
            lang_pred=labels, score=best, ambiguous=best - second_best < min_gap
        )

    predict_udf = make_text_udf(
        predict, "lang_pred string, score double, ambiguous boolean"
    )
    return with_struct_fields(docs, predict_udf(make_valid_utf8("text"), _has_letter()))


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    return to_list_array(
        np.arange(len(texts) + 1) * _NUM_FEATURES, _extract_features(texts).ravel()
    )


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's relative hashed n-gram frequencies. Each vector has unit L2 norm."""
    padded = TokenizedTexts(
        pc.binary_join_element_wise(
            "", pc.utf8_lower(texts.cast(pa.string())).fill_null(""), "", " "
        )
    )
    data = np.concatenate([padded.data, np.zeros(max(NGRAM_BYTES), np.uint8)]).astype(
        np.uint32
    )
    num_bytes = len(padded.data)
    num_cells = len(texts) * _NUM_FEATURES
    row_offsets = np.repeat(
        np.arange(0, num_cells, _NUM_FEATURES), np.diff(padded.text_bounds)
    )

    counts = np.zeros(num_cells, np.float32)
    ngrams = data[:num_bytes]
    for length in range(2, max(NGRAM_BYTES) + 1):
        ngrams = ngrams << 8 | data[length - 1 : length - 1 + num_bytes]
        # Count n-grams that cross a text boundary in an extra row, which is discarded.
        row_offsets[padded.text_bounds[1:] - length + 1] = num_cells
        if length in NGRAM_BYTES:
            buckets = ngrams * np.uint32(0x9E3779B1) >> 32 - FEATURE_BITS
            counts += np.bincount(row_offsets + buckets, minlength=num_cells)[
                :num_cells
            ]
    counts = counts.reshape(len(texts), _NUM_FEATURES)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))
