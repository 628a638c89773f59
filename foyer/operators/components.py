"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame

from foyer.operators.frames import aggregate, project
from foyer.operators.joins import lookup_join
from foyer.sources.scratch import materialize, working_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for the nodes of the undirected edges (a, b); `component` is an arbitrary member's id.

    In each step, every node picks the minimum-hash node among itself and its neighbours as its leader, and the leaders
    form the next, smaller graph. Rehashing at each step removes a constant fraction of the nodes regardless of
    topology, so even a long chain needs only O(log n) steps. The first step compares ids instead of hashes, which
    immediately resolves the common case of a star centred on its minimum id. High-degree nodes are aggregated
    map-side. Every step is materialized to shared storage, and only the final result is retained.
    """
    with working_tables(edges.sparkSession) as results:
        merge_steps = _compute_merge_steps(
            materialize(edges.filter("a != b").selectExpr("a", "b"))
        )
        # Resolve from the smallest graph back to the original so that each step's nodes are processed only once.
        components = merge_steps.pop()
        for leaders in reversed(merge_steps):
            final_leaders = project(components, leader="node", final="leader")
            components = project(
                lookup_join(leaders, final_leaders, ["leader"]),
                "node",
                leader="coalesce(final, leader)",
            )
        return materialize(project(components, "node", component="leader"), results)


def _compute_merge_steps(edges: DataFrame) -> list[DataFrame]:
    """Contract the graph until no edges remain and return each step's (node, leader) mapping."""
    merge_steps = []
    for step in count():
        leaders = materialize(_choose_leaders(edges, seed=step))
        merge_steps.append(leaders)
        edges = materialize(_contract_edges(edges, leaders))
        if edges.isEmpty():
            return merge_steps


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, candidate)"
    )
    leader_expr = (
        f"min(struct(xxhash64(candidate, {seed}), candidate)).candidate"
        if seed
        else "min(candidate)"
    )
    return aggregate(candidates, ["node"], leader=leader_expr)


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges,
            project(leaders, **{endpoint: "node", f"{endpoint}_leader": "leader"}),
            [endpoint],
        )
    inter_cluster_edges = edges.filter("a_leader != b_leader")
    return project(
        inter_cluster_edges,
        a="least(a_leader, b_leader)",
        b="greatest(a_leader, b_leader)",
    ).distinct()
