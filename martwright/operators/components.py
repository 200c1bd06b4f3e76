"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to a leader: the node with the lowest hash among itself and its neighbours. This
shrinks the graph by a constant factor on average, so even a long path takes a logarithmic number of iterations,
each on less data than the last. A high-degree node costs only an aggregation and a join.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from martwright.operators.joins import skew_join
from martwright.runtime.scratch import materialize_and_measure


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in a two-column edge list with its `component`, identified by one of its member nodes.

    Self-loops and edges with a null endpoint are ignored.
    """
    edges = edges.toDF("node", "neighbour")
    leader_mappings = []
    for seed in itertools.count():
        labelled_edges, metrics = materialize_and_measure(
            _choose_leaders(edges, seed),
            open_edges=expr("count_if(leader <> neighbours_leader)"),
        )
        leader_mappings.append(labelled_edges.select("node", "leader").distinct())
        if not metrics["open_edges"]:
            break
        edges = labelled_edges.selectExpr(
            "leader AS node", "neighbours_leader AS neighbour"
        )

    components = leader_mappings.pop().toDF("node", "component")
    for mapping in reversed(leader_mappings):
        joined = skew_join(mapping, components.toDF("leader", "component"), "leader")
        components = joined.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return components


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return the distinct edges in both directions, with the leader of each endpoint."""
    symmetric_edges = (
        edges.filter("node <> neighbour")
        .selectExpr("stack(2, node, neighbour, neighbour, node) AS (node, neighbour)")
        .distinct()
    )
    node_priority, neighbour_priority = (
        f"struct(xxhash64({seed}, {endpoint}) AS lot, {endpoint} AS name)"
        for endpoint in ("node", "neighbour")
    )
    leaders = symmetric_edges.groupBy("node").agg(
        expr(f"min(least({node_priority}, {neighbour_priority})).name AS leader")
    )
    return skew_join(
        skew_join(symmetric_edges, leaders, "node"),
        leaders.toDF("neighbour", "neighbours_leader"),
        "neighbour",
    )
