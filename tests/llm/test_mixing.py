"""Test source mixing against a reference implementation that iteratively redistributes excess budget."""

import re
from collections import Counter
from random import Random

import pytest

from foyer.llm.mixing import (
    mix_sources,
    compute_sampling_rates,
    compute_source_sizes,
    with_copy_counts,
    with_round_robin_weights,
    with_token_counts,
)
from foyer.llm.queries import compute_round_robin_rates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    make_documents,
    split_words,
    with_conflicting_columns,
)
from tests.support.checks import get_physical_plan, settings, values
from tests.support.rows import make_df


def brute_force_allocation(sizes, weights, budget_share=1.0):
    capped_sources = set()
    while True:
        remaining_budget = budget_share * sum(sizes) - sum(
            3 * sizes[source] for source in capped_sources
        )
        uncapped_weight = (
            sum(
                weight
                for source, weight in enumerate(weights)
                if source not in capped_sources
            )
            or 1
        )
        targets = [
            (
                3 * size
                if n in capped_sources
                else remaining_budget * weights[n] / uncapped_weight
            )
            for n, size in enumerate(sizes)
        ]
        over_cap = {
            source
            for source, target in enumerate(targets)
            if target > 3 * sizes[source]
        }
        if not over_cap:
            return targets
        capped_sources |= over_cap


def sources(sizes, weights):
    rows = [
        {"source": n, "source_size": size, "weight": weights[n]}
        for n, size in enumerate(sizes)
    ]
    return make_df("source string, source_size long, weight double", rows)


@pytest.mark.parametrize("budget_share", [0.5, 1.0, 2.5, 4.0])
def test_targets_match_brute_force(budget_share):
    rng = Random(1)
    sizes = [0, 100, 100, *(int(10 ** rng.uniform(1, 5)) for _ in range(20))]
    weights = [1, 2, 2, 0, *rng.choices([1, 2, 3], k=19)]
    actual = values(
        compute_sampling_rates(sources(sizes, weights), budget_share),
        "int(source)",
        "target",
        "rate",
    )

    assert [target for _, target, _ in actual] == pytest.approx(
        brute_force_allocation(sizes, weights, budget_share)
    )
    assert all(0 <= rate <= 3 for *_, rate in actual)


def test_weights_cycle_in_code_point_order_with_null_last():
    docs = make_documents(
        rows=[{"source": source} for source in ["a", None, "é", "B", "", "a"]]
    )
    weighted = with_round_robin_weights(compute_source_sizes(with_token_counts(docs)))
    assert values(weighted, "source", "weight") == [
        (None, 2),
        ("", 1),
        ("B", 2),
        ("a", 3),
        ("é", 1),
    ]


def test_many_sources_are_weighted_and_capped_in_parallel(spark):
    n_sources = 30_000
    source_sizes = spark.range(n_sources).selectExpr(
        "format_string('host%05d', id) AS source", "id * id % 1009 AS source_size"
    )
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        weighted = with_round_robin_weights(with_conflicting_columns(source_sizes))
        rates = compute_sampling_rates(weighted, budget_share=2.0)
    sizes = [n * n % 1009 for n in range(n_sources)]
    weights = [n % 3 + 1 for n in range(n_sources)]

    assert len(weighted.inputFiles()) > 1
    assert [weight for _, weight in values(weighted, "source", "weight")] == weights
    assert [target for _, target in values(rates, "source", "target")] == pytest.approx(
        brute_force_allocation(sizes, weights, 2)
    )


def test_copy_counts_are_floor_or_ceiling_of_rate_and_meet_targets():
    rows = [
        {"doc_id": n, "text": "a b c", "source": None if n % 4 == 0 else "hot"}
        for n in range(8000)
    ]
    docs = with_conflicting_columns(make_documents(rows=rows))
    rates = compute_round_robin_rates(with_token_counts(docs))
    mixed = mix_sources(docs, rates)
    copy_counts = Counter(values(mixed, "doc_id"))

    assert {copy_counts[n] for n in range(0, 8000, 4)} == {2, 3} and {
        copy_counts[n] for n in range(1, 8000, 4)
    } == {0, 1}
    assert Counter(values(mixed, "source")) == pytest.approx(
        {"hot": 8000 / 3, None: 16_000 / 3}, rel=0.05
    )
    assert (
        Counter(values(mix_sources(docs.repartition(7), rates), "doc_id"))
        == copy_counts
    )
    assert Counter(values(mix_sources(docs, rates, seed=1), "doc_id")) != copy_counts
    assert mixed.columns == docs.columns
    assert_columns_unchanged(mixed.head(5))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(mixed))


def test_edge_case_and_duplicate_rows_from_single_source_are_sampled_once():
    texts = [*EDGE_CASE_TEXTS, "long " * 300_000]
    docs = with_token_counts(
        make_documents(texts, [{"doc_id": None, "text": "one"}] * 2)
    )
    rows = with_copy_counts(docs, compute_round_robin_rates(docs)).collect()
    expected = Counter((len(split_words(text)), 1) for text in [*texts, "one", "one"])
    assert Counter((row.size, row.copies) for row in rows) == expected


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_mix_is_empty_when_input_has_no_tokens(texts):
    assert mix_sources(
        make_documents(texts),
        compute_round_robin_rates(with_token_counts(make_documents(texts))),
    ).isEmpty()
