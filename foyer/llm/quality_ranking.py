"""Rank documents by quality with a Bradley-Terry model, and drop the lowest quantile.

A document's strength is linear in its features, and one document is preferred to another with probability
sigmoid(difference of their strengths). Training is therefore logistic regression on pairwise feature differences.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from foyer.llm.arrays import to_list_array
from foyer.llm.logistic import collect_examples, fit_logistic, sigmoid
from foyer.llm.signals import count_signals
from foyer.llm.words import TokenizedTexts, make_text_udf

MAX_LABELLED = 10_000
TRAINING_PAIRS = 20_000
WORD_BUCKETS = 256
# Number of bins in the score histogram used to compute quantiles.
SCORE_BINS = 1 << 16

_RATIO_FEATURES = (
    ("n_plain_words", "n_words"),
    ("n_short_words", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_echo_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_symbols", "word_chars"),
    ("n_letters", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_exclamations", "word_chars"),
    ("n_dup_lines", "n_lines"),
)
_SHORT_LENGTH_THRESHOLDS = (10, 30, 100)
_NUM_STRUCTURAL_FEATURES = 2 * len(_RATIO_FEATURES) + len(_SHORT_LENGTH_THRESHOLDS) + 2
_NUM_FEATURES = _NUM_STRUCTURAL_FEATURES + WORD_BUCKETS


@dataclass(frozen=True)
class Ranker:
    """A model that scores text as sigmoid(features . weights + intercept), increasing with Bradley-Terry strength."""

    weights: np.ndarray
    intercept: float


def fit_ranker(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    num_pairs: int = TRAINING_PAIRS,
) -> Ranker:
    """Train a ranker on `num_pairs` randomly sampled (good, bad) document pairs.

    `labels` has columns (doc_id, quality), with 1 for good and 0 for bad; other values and ids missing from `docs` are
    ignored. At most `max_labelled` labels are sampled by hash. Duplicate ids resolve to the minimum label and minimum
    text. Pairwise preferences only determine strengths up to an additive constant, so a slope and intercept are then
    fitted to calibrate the score as the probability of being good. If either class is missing, no pairs can be formed
    and every text scores the smoothed fraction of good labels (0.5 if there are no labels).
    """
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
    )
    candidates = valid_labels.join(docs.select("doc_id"), "doc_id", "semi").withColumn(
        "draw", xxhash64("doc_id")
    )
    labelled = docs.select("doc_id", "text").join(
        broadcast(candidates.orderBy("draw").limit(max_labelled)), "doc_id"
    )
    sample = labelled.groupBy("draw", "label").agg(F.min("text").alias("text"))
    features_udf = make_text_udf(_extract_feature_lists, "array<float>")
    features, targets = collect_examples(
        sample.withColumn("features", features_udf("text")), _NUM_FEATURES
    )

    positives = np.flatnonzero(targets == 1)
    negatives = np.flatnonzero(targets == 0)
    if not len(positives) or not len(negatives):
        return Ranker(
            np.zeros(_NUM_FEATURES),
            float(np.log((len(positives) + 1) / (len(negatives) + 1))),
        )
    rng = np.random.default_rng(0)
    weights = fit_bradley_terry(
        features, rng.choice(positives, num_pairs), rng.choice(negatives, num_pairs)
    )

    strengths = features @ weights
    midpoint = (strengths[positives].mean() + strengths[negatives].mean()) / 2
    scale = strengths.std() or 1.0
    design_matrix = np.column_stack(
        [(strengths - midpoint) / scale, np.ones(len(targets))]
    )
    slope, intercept = fit_logistic(
        design_matrix, targets, penalty=0.01 / len(targets), steps=2000
    )
    return Ranker(weights * slope / scale, float(intercept - slope * midpoint / scale))


def fit_bradley_terry(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray, penalty: float = 1e-4
) -> np.ndarray:
    """Fit Bradley-Terry weights, where row `winners[i]` of `features` is preferred over row `losers[i]`."""
    return fit_logistic(
        features[winners] - features[losers], np.ones(len(winners)), penalty
    ).astype(float)


def score_quality(docs: DataFrame, ranker: Ranker) -> DataFrame:
    """Add a `score` in [0, 1] that depends only on the full text. Null text is scored as an empty string."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(
                (_extract_features(texts) * ranker.weights).sum(axis=1)
                + ranker.intercept
            )
        )

    return docs.withColumn("score", make_text_udf(score_batch, "double")("text"))


def flag_above_quantile(
    scored: DataFrame, drop_fraction: float | None = None
) -> DataFrame:
    """Add `kept`, which is false for rows below the `drop_fraction` quantile of all scores.

    `drop_fraction` defaults to the expected fraction of bad documents, mean(1 - score). All rows in the cutoff's
    histogram bin are kept, so at most that fraction is dropped and a corpus of identical texts is kept in full.
    Duplicate rows are counted individually, and empty input produces empty output. `scored` is read twice.
    """
    histogram = sorted(
        scored.select(_score_bin().alias("cell"))
        .dropna()
        .groupBy("cell")
        .count()
        .collect()
    )
    bins, counts = np.array(histogram, np.int64).reshape(-1, 2).T
    num_to_drop = (
        counts @ (1 - bins / SCORE_BINS)
        if drop_fraction is None
        else drop_fraction * counts.sum()
    )
    kept_bins = bins[np.cumsum(counts) > round(num_to_drop)]
    return scored.withColumn(
        "kept", _score_bin() >= int(kept_bins[0] if len(kept_bins) else SCORE_BINS + 1)
    )


def drop_low_quality(
    docs: DataFrame, ranker: Ranker, drop_fraction: float | None = None
) -> DataFrame:
    """Return the rows that `flag_above_quantile` marks as kept, preserving their columns.

    Texts are scored twice, once for the quantile and once for the filter, to avoid materializing or shuffling them.
    """
    scored = score_quality(docs.select("text", struct("*").alias("row")), ranker)
    return flag_above_quantile(scored, drop_fraction).filter("kept").select("row.*")


def _score_bin() -> Column:
    return F.round(col("score") * SCORE_BINS).cast("long")


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    return to_list_array(
        np.arange(len(texts) + 1) * _NUM_FEATURES,
        _extract_features(texts).astype(np.float32).ravel(),
    )


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return structural features (ratios and lengths scaled to roughly [0, 1]) and hashed word frequencies per text."""
    words = TokenizedTexts(texts)
    counts = count_signals(words)
    n_words = np.maximum(counts["n_words"], 1)
    ratios = [
        counts[numerator] / np.maximum(counts[denominator], 1)
        for numerator, denominator in _RATIO_FEATURES
    ]
    shortness = [
        np.maximum(1 - counts["n_words"] / threshold, 0)
        for threshold in _SHORT_LENGTH_THRESHOLDS
    ]
    lengths = [
        np.log(n_words) / 10,
        np.minimum(counts["word_chars"] / n_words, 20) / 20,
    ]

    flat_indices = words.owners * WORD_BUCKETS + (
        words.hashes % np.uint64(WORD_BUCKETS)
    ).view(np.int64)
    bucket_counts = np.bincount(
        flat_indices, minlength=len(texts) * WORD_BUCKETS
    ).reshape(len(texts), WORD_BUCKETS)
    return np.column_stack(
        [
            *ratios,
            *np.square(ratios),
            *shortness,
            *lengths,
            bucket_counts / n_words[:, None],
        ]
    )
