"""Classify quality with weak supervision, weighting rule votes by accuracies learned without labels.

The label model follows Dawid and Skene (1979). Given a document's latent class, good or bad, each rule independently
votes good, votes bad or abstains, with probabilities estimated from the votes by expectation-maximisation (EM).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, exp, expr, lit, when

from foyer.llm.logistic import sigmoid

BAD, ABSTAIN, GOOD = range(3)


class Rule(NamedTuple):
    """A labelling function with two SQL predicates. `bad` takes precedence over `good`; no match means abstain."""

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        """Return a column of BAD, ABSTAIN or GOOD. A null predicate is treated as false."""
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


# Predicates over the columns added by `with_signals`.
RULES = (
    Rule("length", "n_words < 50", "n_words >= 100"),
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    Rule("letters", "n_letters < 0.8 * word_chars", "n_letters > 0.9 * word_chars"),
    Rule(
        "plain_words", "n_plain_words < 0.7 * n_words", "n_plain_words > 0.9 * n_words"
    ),
    Rule(
        "function_words",
        "n_short_words < 0.1 * n_words",
        "n_short_words > 0.2 * n_words",
    ),
    Rule(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars < 7 * n_words",
    ),
    Rule(
        "shouting",
        "n_capitals > 0.4 * n_letters OR n_exclamations > 0.2 * n_words",
        "n_capitals < 0.1 * n_letters",
    ),
    Rule(
        "vocabulary",
        "n_distinct_words < pow(n_words, 0.7)",
        "n_distinct_words > pow(n_words, 0.8)",
    ),
    Rule("echoes", "n_echo_words > 0.2 * n_words", "n_echo_words < 0.05 * n_words"),
    Rule(
        "repeated_phrases",
        "n_repeat_words > 0.5 * n_words",
        "n_repeat_words < 0.2 * n_words",
    ),
    Rule(
        "repeated_lines", "n_dup_lines > 0.5 * n_lines", "n_dup_lines < 0.1 * n_lines"
    ),
)

# Fitting collects one count per vote pattern, and there are at most 3 ** MAX_RULES patterns.
MAX_RULES = 13


@dataclass(frozen=True)
class LabelModel:
    """The class prior `good_share` and the class-conditional vote probabilities `likelihoods[is_good, rule, vote]`."""

    rules: Sequence[Rule]
    good_share: float
    likelihoods: np.ndarray

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        joint_bad, joint_good = (
            self.likelihoods
            * np.array([1 - self.good_share, self.good_share])[:, None, None]
        )
        correct = joint_bad[:, BAD] + joint_good[:, GOOD]
        incorrect = joint_bad[:, GOOD] + joint_good[:, BAD]
        return {
            rule.name: float(accuracy)
            for rule, accuracy in zip(self.rules, correct / (correct + incorrect))
        }

    def log_odds(self) -> tuple[float, np.ndarray]:
        """Return the prior log-odds of the good class and the log-likelihood ratio of each [rule, vote]."""
        return float(np.log(self.good_share / (1 - self.good_share))), np.log(
            self.likelihoods[1] / self.likelihoods[0]
        )


def fit_label_model(
    signals: DataFrame, rules: Sequence[Rule] = RULES, max_steps: int = 200
) -> LabelModel:
    """Estimate rule accuracies from the votes on all rows, in a single pass over the data.

    EM initializes P(good) to 1, 0.5 or 0 for documents with zero, one or multiple bad votes, which also determines
    which latent class is the good one. Counts are smoothed with a pseudocount of 1, or 2 for correct votes, so all
    rules get the same accuracy on empty input.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give between 1 and {MAX_RULES} rules")
    patterns = (
        signals.select(array(*(rule.vote() for rule in rules)).alias("votes"))
        .groupBy("votes")
        .count()
    )
    pattern_counts = sorted(patterns.collect())
    votes = np.array([pattern for pattern, _ in pattern_counts], int).reshape(
        -1, len(rules)
    )
    counts = np.array([count for _, count in pattern_counts], float)
    one_hot_votes = votes[:, :, None] == np.arange(3)
    smoothing = np.array([[2.0, 1.0, 1.0], [1.0, 1.0, 2.0]])[:, None, :]

    p_good = np.clip(1 - (votes == BAD).sum(axis=1) / 2, 0, 1)
    for _ in range(max_steps):
        class_counts = counts * np.stack([1 - p_good, p_good])
        vote_counts = np.einsum("cp,prv->crv", class_counts, one_hot_votes) + smoothing
        model = LabelModel(
            rules,
            (class_counts[1].sum() + 1) / (counts.sum() + 2),
            vote_counts / vote_counts.sum(2, keepdims=True),
        )
        prior, log_ratios = model.log_odds()
        prev_p_good = p_good
        p_good = sigmoid(prior + np.einsum("prv,rv->p", one_hot_votes, log_ratios))
        if np.allclose(p_good, prev_p_good, rtol=0, atol=1e-9):
            break
    return model


def predict_quality(
    signals: DataFrame, model: LabelModel, min_probability: float = 0.5
) -> DataFrame:
    """Add `quality_probability` (posterior of the good class), `objections` (rules that voted bad), and `kept`.

    `kept` is based on the posterior, so a single bad vote from an unreliable rule does not drop a document. Rules
    abstain on null signals. An empty text gets a bad vote from the length rule and no good votes. Rows are scored
    independently, so duplicates get the same result. Empty input produces empty output.
    """
    prior, log_ratios = model.log_odds()
    log_odds = sum(
        (
            lit(weights.tolist())[rule.vote()]
            for rule, weights in zip(model.rules, log_ratios)
        ),
        lit(prior),
    )
    failed_rules = array_compact(
        array(*(when(rule.vote() == BAD, rule.name) for rule in model.rules))
    )
    scored = signals.withColumns(
        {"quality_probability": 1 / (1 + exp(-log_odds)), "objections": failed_rules}
    )
    return scored.withColumn("kept", col("quality_probability") >= min_probability)
