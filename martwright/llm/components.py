"""Connected components of a duplicate graph, each labeled with its smallest node ID.

Duplicate pairs form shallow, star-like graphs. Each iteration points every node to its grandparent
(pointer jumping), then merges trees that share a node within each task. Star graphs need no contraction,
and chains need O(log n) iterations. A high-degree node costs only an aggregation and a join that Spark can split.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from martwright.operators.joins import skew_join
from martwright.runtime.scratch import materialize, materialize_and_measure


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with the smallest ID in its `component`. `edges` must have two non-null bigint columns."""
    forest = edges.toDF("node", "parent")
    while True:
        # Add a self-loop to every parent. The forest has converged to stars once each node has a single target.
        targets = forest.selectExpr(
            "greatest(node, parent) AS high", "least(node, parent) AS low"
        ).selectExpr("explode(array(high, low)) AS node", "low")
        components, metrics = materialize_and_measure(
            targets.groupBy("node").agg(
                F.min("low").alias("component"), F.max("low").alias("rival")
            ),
            unsettled=expr("count_if(component <> rival)"),
        )
        components = components.drop("rival")
        if not metrics["unsettled"]:
            return components
        shortcut_edges = skew_join(
            targets.filter("node <> low"), components.toDF("low", "parent"), "low"
        ).drop("low")
        sorted_edges = shortcut_edges.repartition("node").sortWithinPartitions("node")
        forest = materialize(
            sorted_edges.mapInArrow(_contract_to_stars, "node bigint, parent bigint")
        )


def union_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the updated union-find `roots` after merging each (`src`, `dst`) pair under the smaller root."""
    roots = roots.copy()
    while True:
        src, dst = roots[src], roots[dst]
        needs_merge = src != dst
        if not needs_merge.any():
            return roots
        src, dst = src[needs_merge], dst[needs_merge]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges, which must be sorted by node, into star graphs with the same connected components."""
    overlap = []
    for batch in batches:
        edges = pa.concat_batches([*overlap, batch])
        nodes, endpoint_indices = np.unique(
            np.concatenate([edges["node"], edges["parent"]]), return_inverse=True
        )
        parents = nodes[
            union_roots(np.arange(len(nodes)), *np.split(endpoint_indices, 2))
        ]
        yield pa.record_batch(
            {"node": nodes[nodes != parents], "parent": parents[nodes != parents]}
        )
        # Carry over the last edge, since its node may have more edges in the next batch.
        overlap = [batch[-1:]]
