"""Group similar shingle sets with an exact similarity join that avoids comparing every overlapping pair.

`sets` always has the schema (doc_id, shingles, parity). `groups` has the schema (doc_id, group), where the group id
can be the id of any member.
"""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, explode, expr, lit, row_number

from foyer.llm.frames import (
    skew_join_totals,
    hint_shuffle_hash,
    settle,
    deterministic_uniform,
)
from foyer.llm.shingles import PARITY_WORDS
from foyer.operators.components import connected_components

# Factor by which the number of pivots sampled per shingle grows at each step.
_PIVOT_GROWTH = 16


def verify_pairs(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Return the group edges (a, b) for candidate pairs whose full sets meet the Jaccard similarity threshold.

    `pairs` has the schema (doc_id, group, pivot, pivot_group).
    """
    with_doc_sets = sets.join(hint_shuffle_hash(pairs), "doc_id")
    with_both_sets = with_doc_sets.join(
        sets.selectExpr("doc_id AS pivot", "shingles AS pivot_shingles").hint("merge"),
        "pivot",
    )
    total_size = "bigint(size(shingles)) + size(pivot_shingles)"
    is_similar = f"{100 + min_percent}L * size(array_intersect(shingles, pivot_shingles)) >= {min_percent} * ({total_size})"
    return settle(
        with_both_sets.filter(is_similar).selectExpr("group AS a", "pivot_group AS b")
    )


def merge_groups(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the groups in each connected component of `edges`."""
    if edges.isEmpty():
        return groups
    merged = groups.join(
        connected_components(edges).withColumnRenamed("node", "group"), "group", "left"
    )
    return settle(merged.selectExpr("doc_id", "nvl(component, group) AS group"))


def link_remaining(
    groups: DataFrame, sets: DataFrame, doc_ids: DataFrame, min_percent: int
) -> DataFrame:
    """Merge all groups connected by a pair of similar documents in `doc_ids`.

    Uses prefix filtering (Xiao, Wang, Lin and Yu, 2008): similar sets must share one of their rarest shingles, so
    documents that only share a frequent passage are never paired. Each step selects pivots among the documents
    containing a prefix shingle, starting with the most representative one and a small random sample, and compares them
    only with documents from other groups. A large cluster of near-duplicates is therefore merged by the first pivots,
    leaving no candidates for later ones.
    """
    entries = settle(
        _build_prefix_index(
            sets.join(hint_shuffle_hash(doc_ids), "doc_id"), min_percent
        )
    )
    for step in count():
        if entries.isEmpty():
            return groups
        entries = settle(
            _filter_cross_group_entries(
                entries.join(hint_shuffle_hash(groups), "doc_id")
            )
        )
        is_sampled = deterministic_uniform("doc_id", lit(step)) * col(
            "n_waiting"
        ) < _pivot_budget(step)
        is_pivot = col("waiting") & (is_sampled | expr("doc_id = typical"))
        with_parity = entries.join(
            hint_shuffle_hash(sets.select("doc_id", "parity")), "doc_id"
        )
        pairs = _generate_candidate_pairs(
            with_parity.filter(is_pivot), with_parity, min_percent
        )
        groups = merge_groups(groups, verify_pairs(pairs, sets, min_percent))
        remaining = entries.filter(~is_pivot & (col("n_waiting") > _pivot_budget(step)))
        entries = remaining.select("shingle", "doc_id", "size", "rest", "waiting")


def _pivot_budget(step: int) -> float:
    return float(_PIVOT_GROWTH ** (step + 1))


def _build_prefix_index(sets: DataFrame, min_percent: int) -> DataFrame:
    """Build an inverted index of the shingles that could be the rarest one shared with a similar set.

    Returns (shingle, doc_id, size, rest, waiting). `rest` counts the set's shingles from this one onward, ordered
    rarest first, and is an upper bound on the intersection size. The smaller set of a similar pair must meet a higher
    `rest` threshold, and only entries that do are flagged as pending pivots in `waiting`.
    """
    doc_shingles = sets.selectExpr(
        "doc_id", "bigint(size(shingles)) AS size", "shingles"
    )
    doc_shingles = doc_shingles.select(
        "doc_id", "size", explode("shingles").alias("shingle")
    )
    shared_counts = doc_shingles.groupBy("shingle").count().filter("count > 1")
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("count"), "shingle")
    ranked = skew_join_totals(doc_shingles, shared_counts, "shingle").withColumn(
        "rest", row_number().over(frequency_window).cast("long")
    )
    is_pivot_candidate = (
        f"{100 + min_percent} * rest >= {2 * min_percent} * size AS waiting"
    )
    return ranked.filter(f"100 * rest >= {min_percent} * size").selectExpr(
        "shingle", "doc_id", "size", "rest", is_pivot_candidate
    )


def _filter_cross_group_entries(entries: DataFrame) -> DataFrame:
    """Keep the entries whose shingle occurs in multiple groups and still has a pending pivot.

    `in_main` flags the group of a random document containing the shingle, which is most likely the largest group.
    `typical` is the most representative pivot: the one with the lowest fraction of rarer shingles, such as the
    original of many edited copies.
    """
    shingle_stats = entries.groupBy("shingle").agg(
        expr("min(group) < max(group) AS mixed"),
        expr("count_if(waiting) AS n_waiting"),
        expr("min_by(group, xxhash64(doc_id)) AS main"),
        expr(
            "max(struct(rest / size, doc_id)) FILTER (WHERE waiting).doc_id AS typical"
        ),
    )
    cross_group_entries = skew_join_totals(
        entries, shingle_stats.filter("mixed AND n_waiting > 0"), "shingle"
    )
    return cross_group_entries.withColumn("in_main", expr("group = main")).drop(
        "mixed", "main"
    )


def _generate_candidate_pairs(
    pivots: DataFrame, entries: DataFrame, min_percent: int
) -> DataFrame:
    """Pair pivots with entries from other groups, pruning pairs by the `size`, `rest` and `parity` bounds.

    `in_main` is part of the join key, so pairs within the main group are never generated and need no filtering.
    """
    keyed_pivots = pivots.selectExpr(
        "shingle",
        "explode(if(in_main, array(false), array(false, true))) AS in_main",
        "doc_id AS pivot",
        "group AS pivot_group",
        "size AS pivot_size",
        "rest AS pivot_rest",
        "parity AS pivot_parity",
    )
    total_size = "(size + pivot_size)"
    hamming_distance = " + ".join(
        f"bit_count(parity[{i}] ^ pivot_parity[{i}])" for i in range(PARITY_WORDS)
    )
    candidates = (
        entries.join(hint_shuffle_hash(keyed_pivots), ["shingle", "in_main"])
        .filter("group != pivot_group")
        .filter(
            f"{100 + min_percent} * least(rest, pivot_rest) >= {min_percent} * {total_size}"
        )
        .filter(
            f"{100 + min_percent} * ({hamming_distance}) <= {100 - min_percent} * {total_size}"
        )
    )
    return candidates.select("doc_id", "group", "pivot", "pivot_group").distinct()
