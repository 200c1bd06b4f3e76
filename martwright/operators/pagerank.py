"""Weighted PageRank on a co-occurrence graph, without materializing its edges.

The edge weight between two nodes is the number of cliques they share. A node's inflow from a clique is the clique's
total minus its own contribution, so each iteration is linear in the number of memberships, regardless of clique size.

The graph is undirected, so the iteration matrix has real eigenvalues bounded in magnitude by the damping factor. This
allows Chebyshev acceleration (Golub and Varga, 1961), which needs under a third of the steps of power iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
)

from martwright.operators.joins import skew_join
from martwright.runtime.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_and_measure,
)

MAX_ITERATIONS = 200


def compute_co_occurrence_pagerank(
    memberships: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute the PageRank `score` of each `node`, within the relative `tolerance` of the exact solution.

    `memberships` has one row per `node` and `clique`, with the clique's `size`, which must be at least 2.
    """
    # Every iteration shuffles the memberships, so replace names with numeric ids. Materializing keeps the ids stable.
    surrogate_id = monotonically_increasing_id()
    nodes = memberships.groupBy("node").agg(
        expr("double(sum(size - 1)) AS weight"), count("*").alias("cliques")
    )
    nodes = nodes.withColumn("node_no", surrogate_id)
    nodes, graph_metrics = materialize_and_measure(
        nodes, nodes=count("*"), weight=F.sum("weight")
    )
    if not graph_metrics["nodes"]:
        return nodes.selectExpr("node", "weight AS score")
    node_ids = nodes.select("node", "node_no")
    clique_ids = materialize(
        memberships.select("clique").distinct().withColumn("clique_no", surrogate_id)
    )
    indexed_memberships = materialize(
        skew_join(
            skew_join(memberships, node_ids, "node"), clique_ids, "clique"
        ).select("node_no", "clique_no")
    )

    teleport = (1 - damping) / graph_metrics["nodes"]
    initial_state = nodes.drop("node").withColumn(
        "score", teleport + damping * col("weight") / graph_metrics["weight"]
    )
    return (
        _iterate_until_converged(
            indexed_memberships, initial_state, teleport, damping, tolerance
        )
        .join(node_ids, "node_no")
        .select("node", "score")
    )


def _iterate_until_converged(
    memberships: DataFrame,
    state: DataFrame,
    teleport: float,
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Iterate until the residuals guarantee that every score is within the tolerance.

    If every residual is at most e * teleport + f * weight, then every error is at most
    e * (exact score) + f * weight / (1 - damping). Half of the tolerance is allocated to each term.
    """
    excess_residual = (
        F.abs(col("stepped") - col("score")) - tolerance / 2 * teleport
    ) / col("weight")
    weight_score_ratio = col("weight") / greatest("stepped", lit(teleport))

    state = state.withColumn("before", col("score"))
    momentum = 1.0
    checkpointer = IterationCheckpointer()
    for iteration in range(MAX_ITERATIONS):
        next_state = (
            _with_inflows(memberships, state)
            .withColumn("stepped", teleport + damping * col("inflow"))
            .drop("inflow")
        )
        next_state, metrics = checkpointer.advance(
            next_state,
            excess=F.max(excess_residual),
            leverage=F.max(weight_score_ratio),
        )
        if metrics["excess"] * metrics["leverage"] / (1 - damping) <= tolerance / 2:
            return next_state.selectExpr("node_no", "stepped AS score")
        accelerated_score = momentum * col("stepped") + (1 - momentum) * col("before")
        state = next_state.withColumns(
            {"score": accelerated_score, "before": col("score")}
        ).drop("stepped")
        momentum = 1 / (1 - damping**2 * momentum / (4 if iteration else 2))
    raise RuntimeError(f"PageRank did not converge in {MAX_ITERATIONS} steps.")


def _with_inflows(memberships: DataFrame, state: DataFrame) -> DataFrame:
    """Add each node's `inflow`: the weighted sum of its neighbours' contributions."""
    contributions = skew_join(
        memberships, state.selectExpr("node_no", "score / weight AS share"), "node_no"
    )
    clique_totals = contributions.groupBy("clique_no").agg(F.sum("share").alias("pool"))
    node_totals = (
        skew_join(memberships, clique_totals, "clique_no")
        .groupBy("node_no")
        .agg(F.sum("pool").alias("pools"))
    )
    self_contribution = col("cliques") * col("score") / col("weight")
    return (
        node_totals.join(state, "node_no")
        .withColumn("inflow", col("pools") - self_contribution)
        .drop("pools")
    )
