"""Tests for skew-resistant joins, counts, ranks and connected components against reference implementations."""

from random import Random

import pytest

from foyer.operators import ordering
from foyer.operators.components import connected_components
from foyer.operators.frames import (
    DistinctCount,
    aggregate,
    project,
    summarize,
    update_where,
)
from foyer.operators.joins import lookup_join, semi_join, anti_join
from foyer.operators.ordering import (
    Ranking,
    first_row_per_key,
    with_row_number_by_date,
    top_n,
    with_ranks,
)
from tests.support.checks import assert_same_rows, get_physical_plan, settings, values
from tests.support.rows import make_df


@pytest.fixture(scope="module")
def rows():
    rng = Random(3)
    records = [
        {
            "row_id": row_id,
            "team": rng.choice(["hot", "hot", "a", "b", None]),
            "score": rng.choice(
                [None, 0, "-0.01", "1000.01", "1000.02", rng.randrange(-5000, 5000)]
            ),
            "booking_date": f"2025-01-0{rng.randint(1, 4)}",
        }
        for row_id in rng.sample(range(-200, 200), 300)
    ]
    return make_df(
        "row_id bigint, team string, score decimal(20,2), booking_date date", records
    ).repartition(3)


def test_summarize_matches_single_aggregation(rows):
    expected_df = aggregate(
        rows,
        ["booking_date"],
        teams="count(DISTINCT team)",
        total="sum(score)",
        high_scores="count(DISTINCT if(score > 0, score, NULL))",
        nothing="0L",
    )
    summary_df = summarize(
        project(rows, "*", unknown="string(NULL)"),
        ["booking_date"],
        teams=DistinctCount("team"),
        total="sum(score)",
        high_scores=DistinctCount("score", "score > 0"),
        nothing=DistinctCount("unknown"),
    )
    assert summary_df.columns == expected_df.columns
    assert_same_rows(summary_df, expected_df)


def test_with_ranks_matches_window_rank(rows):
    ranked_df = with_ranks(
        rows,
        overall=Ranking("score"),
        in_team=Ranking("score", within="team"),
        from_below=Ranking("score", greatest_first=False),
    )
    expected_df = project(
        rows,
        "*",
        overall="rank() OVER (ORDER BY score DESC)",
        in_team="rank() OVER (PARTITION BY team ORDER BY score DESC)",
        from_below="rank() OVER (ORDER BY score)",
    )
    assert_same_rows(ranked_df, expected_df)
    assert "SinglePartition" not in get_physical_plan(ranked_df)


def test_blockwise_numbering_matches_window_row_number(rows, monkeypatch):
    monkeypatch.setattr(ordering, "ROW_BLOCK_BITS", 4)
    expected_df = project(
        rows,
        "*",
        number="row_number() OVER (PARTITION BY team ORDER BY booking_date, row_id)",
    )
    assert_same_rows(with_row_number_by_date(rows, ["team"], "number"), expected_df)


def test_first_row_per_key_limits_rows_before_shuffle(rows):
    first_rows_df = first_row_per_key(rows, ["team"], "row_id DESC")
    assert_same_rows(first_rows_df, aggregate(rows, ["team"], row_id="max(row_id)"))
    assert "row_number(), 1, Partial" in get_physical_plan(first_rows_df)


def test_top_n_breaks_ties_and_assigns_ranks():
    sizes_df = make_df(
        "name string, size int",
        [{"name": name, "size": size} for name, size in zip("dcba", [1, 2, 2, 1])],
    )
    assert values(top_n(sizes_df, "size", "name", 3), "place", "name") == [
        (1, "b"),
        (2, "c"),
        (3, "a"),
    ]


def test_joins_are_null_safe(rows):
    labels_df = make_df(
        "team string, label string", [{"team": None, "label": "nobody"}]
    )
    assert values(
        lookup_join(rows, labels_df, ["team"], "inner").dropDuplicates(["team"]),
        "label",
    ) == ["nobody"]
    assert_same_rows(
        anti_join(rows, labels_df, ["team"]), rows.filter("team IS NOT NULL")
    )


def test_skewed_join_key_is_split_across_tasks(spark):
    visits_df = project(
        spark.range(0, 60000, numPartitions=8),
        customer="if(id % 3 = 0, 0, id)",
        spend="xxhash64(id)",
    )
    joined_df = lookup_join(
        visits_df, aggregate(visits_df, ["customer"], visits="count(*)"), ["customer"]
    )
    totals_df = aggregate(joined_df, ["customer"], most="max(spend div visits)")
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(skew_join_conf):
        totals_df.collect()
    assert "skew=true" in get_physical_plan(totals_df)


def test_semi_and_anti_joins_support_derived_join_keys(rows):
    matching_df = rows.filter("row_id % 4 = 0")
    keys_df = project(matching_df, "team", doubled="2 * row_id")
    assert_same_rows(
        semi_join(rows, keys_df, keys_df.columns, doubled="2 * row_id"), matching_df
    )
    assert_same_rows(
        anti_join(rows, keys_df, keys_df.columns, doubled="2 * row_id"),
        rows.exceptAll(matching_df),
    )


def test_update_where_preserves_types_and_unmatched_rows(rows):
    updated_df = update_where(rows, "team = 'a'", score="1")
    assert updated_df.dtypes == rows.dtypes
    assert set(values(updated_df.filter("team = 'a'"), "score")) == {"1.00"}
    assert_same_rows(
        updated_df.filter("NOT team <=> 'a'"), rows.filter("NOT team <=> 'a'")
    )


def test_connected_components_matches_set_merging_reference():
    rng = Random(5)
    chain = [(n, n + 1) for n in range(200)]
    star = [(1000, 1001 + n) for n in range(50)]
    random_edges = [
        (rng.randrange(2000, 2100), rng.randrange(2100, 2200)) for _ in range(90)
    ]
    edges = chain + star + star + random_edges
    groups: list[set[int]] = []
    for edge in edges:
        overlapping = [group for group in groups if group.intersection(edge)]
        groups = [group for group in groups if group not in overlapping] + [
            set(edge).union(*overlapping)
        ]

    components_df = connected_components(
        make_df("a int, b int", [{"a": a, "b": b} for a, b in [*edges, (7, 7)]])
    )
    members = values(
        aggregate(components_df, ["component"], nodes="sort_array(collect_list(node))"),
        "nodes",
    )
    assert members == sorted(map(sorted, groups))
