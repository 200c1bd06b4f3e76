"""Near-duplicate embedding detection using an inverted multi-index and exact cosine similarity verification.

Identical vectors are first deduplicated by digest and counted. The distinct vectors are then compared within index
cells, in tiles of bounded size. Each tile emits link counts and a spanning forest instead of all matching pairs.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    struct,
)

from martwright.llm.arrays import to_list_array, to_matrix
from martwright.llm.components import union_roots, find_connected_components
from martwright.llm.multi_index import ROWS_PER_BATCH, MultiIndex, normalize_rows
from martwright.llm.tiles import map_groups, assign_tiles
from martwright.operators.joins import skew_join
from martwright.runtime.scratch import materialize

# Target number of vectors per cell for the largest label. With a finer grid, replicating each vector to more
# cells would cost more than the comparisons saved.
VECTORS_PER_CELL = 256
MAX_CODEWORDS = 4096
SAMPLES_PER_CODEWORD = 512
BLOCK_VECTORS = 1024
VALID_EMBEDDING_FILTER = """vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x <> 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
DIGEST_EXPR = "struct(xxhash64(1, label, embedding), xxhash64(2, label, embedding))"


def find_duplicate_groups(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    recall: float = 0.999,
    max_sample_values: int = 4_000_000,
) -> DataFrame:
    """Return `vec_id`, `n_links` (neighbor count), `component_id` (smallest reachable ID) and `kept` for each row.

    Vectors are linked if they share a `label` and dimension and have a cosine similarity of at least `min_cosine`.
    A pair at the threshold is found with probability `recall`, and closer pairs with higher probability. The index
    is trained on a sample of at most `max_sample_values` scalar values, but covers every vector.

    A row is kept with no links if its ID, label or `embedding` is null, or if the vector is empty, all zeros, or
    contains a null or non-finite value. Rows with the same ID count as one vector, chosen deterministically from
    their valid vectors, and all get its result. Empty input returns no rows, and other columns are ignored.
    """
    df = embeddings.select(
        col("vec_id").cast("bigint"), col("label").cast("string"), "embedding"
    )
    valid_df = df.filter(VALID_EMBEDDING_FILTER).selectExpr(
        "*", "size(embedding) AS width", f"{DIGEST_EXPR} AS digest"
    )
    id_digests = valid_df.groupBy("vec_id").agg(
        F.min(struct("label", "width", "digest")).alias("vector")
    )
    id_digests = materialize(id_digests.select("vec_id", "vector.*"))
    canonical_df = materialize(
        id_digests.groupBy("label", "width", "digest").agg(
            F.min("vec_id").alias("original"), count("*").alias("copies")
        )
    )

    vectors = valid_df.select("digest", "embedding")
    index = _fit_index(canonical_df, vectors, min_cosine, recall, max_sample_values)
    probes = _assign_probe_cells(
        vectors.dropDuplicates(["digest"]).join(canonical_df, "digest").drop("digest"),
        index,
    )
    tiles = assign_tiles(probes, ["label", "width", "cell"], "original", BLOCK_VECTORS)
    verify = partial(_verify_candidates, min_cosine)
    schema = "original bigint, n_links bigint, parent bigint"
    matches = materialize(
        map_groups(tiles, ["label", "width", "cell", "tile"], verify, schema)
    )
    components = find_connected_components(matches.select("original", "parent")).toDF(
        "original", "component"
    )
    link_counts = (
        matches.groupBy("original")
        .agg(F.sum("n_links").alias("n_links"))
        .join(components, "original")
    )

    duplicates = skew_join(
        id_digests.select("vec_id", "digest"),
        canonical_df.filter("copies > 1"),
        "digest",
        "inner",
    )
    members = skew_join(
        df.select("vec_id"), duplicates.select("vec_id", "original", "copies"), "vec_id"
    )
    return skew_join(
        members.withColumn("original", coalesce("original", "vec_id")),
        link_counts,
        "original",
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) + coalesce(copies - 1, 0) AS n_links",
        "coalesce(component, original) AS component_id",
        "vec_id <=> component_id AS kept",
    )


def _fit_index(
    canonical_df: DataFrame,
    vectors: DataFrame,
    min_cosine: float,
    recall: float,
    max_sample_values: int,
) -> MultiIndex:
    """Train an index on the lowest-digest vectors with the dimension of the largest (`label`, `width`) group."""
    group_sizes = canonical_df.groupBy("label", "width").count()
    largest_group = (
        group_sizes.orderBy(desc("count"), "width").select("width", "count").first()
    )
    if largest_group is None:
        return MultiIndex.fit(np.eye(2), 1, min_cosine, recall)
    dim, num_vectors = largest_group
    num_codewords = min(
        math.ceil(math.sqrt(num_vectors / VECTORS_PER_CELL)), MAX_CODEWORDS
    )
    sample_size = max(
        min(max_sample_values // dim, SAMPLES_PER_CODEWORD * num_codewords), 1
    )
    digests = (
        canonical_df.filter(col("width") == dim).select("digest").orderBy("digest")
    )
    sample_df = vectors.join(
        broadcast(digests.limit(sample_size)), "digest", "semi"
    ).dropDuplicates(["digest"])
    sample = sample_df.toArrow().sort_by("digest")["embedding"].combine_chunks()
    return MultiIndex.fit(
        normalize_rows(to_matrix(sample)), num_codewords, min_cosine, recall
    )


def _assign_probe_cells(vectors: DataFrame, index: MultiIndex) -> DataFrame:
    """Assign each vector to its own cell as a member and probe, and to higher-numbered candidate cells as a probe.

    Skipping lower-numbered cells compares each pair at most once, so links can be counted locally.
    """

    @arrow_udf("array<bigint>")
    def get_probe_cells(embeddings: pa.Array) -> pa.Array:
        dims = pc.list_value_length(embeddings).to_numpy()
        order = np.argsort(dims, kind="stable")
        splits = np.union1d(
            np.flatnonzero(np.diff(dims[order])) + 1,
            np.arange(ROWS_PER_BATCH, len(dims), ROWS_PER_BATCH),
        )
        batches = (
            normalize_rows(to_matrix(embeddings.take(indices)))
            for indices in np.split(order, splits)
        )
        return pa.concat_arrays(
            [to_list_array(*index.visits(batch)) for batch in batches]
        ).take(np.argsort(order))

    indexed = materialize(vectors.withColumn("cells", get_probe_cells("embedding")))
    probes = indexed.selectExpr(
        "* EXCEPT (cells)", "cells[0] AS home", "explode_outer(cells) AS cell"
    )
    role_exprs = ("true AS is_probe", "cell = home AS is_member", "1 AS load")
    return probes.filter("cell >= home").selectExpr("*", *role_exprs)


def _verify_candidates(
    min_cosine: float, batch: pa.RecordBatch, tiles: list[slice]
) -> Iterator[tuple]:
    """Yield each tile's matched vector IDs, link counts (including exact duplicates) and smallest connected IDs."""
    vec_ids, copy_counts, home_cells, is_probe, is_member = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("original", "copies", "home", "is_probe", "is_member")
    )
    for tile in tiles:
        order = np.argsort(vec_ids[tile])
        vectors = normalize_rows(to_matrix(batch["embedding"][tile]))[order]
        indices = tile.start + order
        probes = np.flatnonzero(is_probe[indices])
        members = np.flatnonzero(is_member[indices])
        adjacency = vectors[probes] @ vectors[members].T >= min_cosine
        # Pairs from the same home cell appear in both directions. Keep one to avoid double counting.
        adjacency &= (
            home_cells[indices[probes], None] != home_cells[indices[members]]
        ) | (probes[:, None] < members)
        if not adjacency.any():
            continue

        link_counts = np.zeros(len(indices), np.int64)
        link_counts[probes] += adjacency @ copy_counts[indices[members]]
        link_counts[members] += copy_counts[indices[probes]] @ adjacency
        roots = np.arange(len(indices))
        while adjacency.any():
            active_probes = adjacency.any(axis=1)
            active_members = adjacency.any(axis=0)
            roots = union_roots(
                roots,
                probes[active_probes],
                members[adjacency.argmax(axis=1)[active_probes]],
            )
            roots = union_roots(
                roots,
                members[active_members],
                probes[adjacency.argmax(axis=0)[active_members]],
            )
            adjacency &= roots[probes, None] != roots[members]
        yield vec_ids[indices][link_counts > 0], link_counts[link_counts > 0], vec_ids[
            indices[roots]
        ][link_counts > 0]
