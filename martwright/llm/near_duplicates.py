"""Near-duplicate document detection with b-bit MinHash.

Documents that share an LSH bucket are candidate pairs. Packed signatures filter out unlikely pairs, and the
rest are verified against their full shingle sets. Only the connected components are needed, not every edge,
which keeps the cost linear for large clusters of duplicates:

1. Documents with identical shingle sets are linked to one representative, and only it is processed further.
2. Each document is compared with a single candidate, the leader (smallest id) of one of its buckets.
3. In buckets that still contain several components, documents outside the largest one are compared with all
   others, in tiles. This covers every candidate pair that could merge two components.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, min_by, struct, to_json

from martwright.llm.arrays import (
    to_list_array,
    to_matrix,
    lengths_to_offsets,
    split_by_bytes,
    concat_ranges,
)
from martwright.llm.components import union_roots, find_connected_components
from martwright.llm.frames import (
    ROW_COLUMN,
    pack_row_struct,
    unpack_row_struct,
    configure_arrow_batch_size,
)
from martwright.llm.minhash import BBitMinHash, build_shingle_sets
from martwright.llm.tiles import map_groups, assign_tiles
from martwright.operators.joins import skew_join
from martwright.runtime.scratch import materialize

# Small enough for a sub-batch's shingle hashes to fit in the CPU cache.
SUB_BATCH_BYTES = 1 << 19
# Approximate size of a tile block, in shingles and, when documents are short, in documents.
SHINGLES_PER_BLOCK = 1 << 20
BLOCK_DOCUMENTS = 512
# Discard a candidate when its estimated similarity is this many standard errors below the threshold.
MARGIN = 4.5
SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, digest binary, signature array<bigint>, buckets array<bigint>"
TILE_ASSIGNMENT_SCHEMA = (
    "tile bigint, doc_id bigint, component bigint, is_probe boolean, is_member boolean"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match when their `shingle_words`-word shingles have a Jaccard similarity of at least `percent`%."""

    shingle_words: int = 5
    percent: int = 75
    minhash: BBitMinHash = BBitMinHash()

    @property
    def lowest_estimate(self) -> float:
        threshold = self.percent / 100
        return threshold - MARGIN * self.minhash.standard_error(threshold)


def find_groups(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (smallest id in the connected component) and `kept` per row.

    Full texts are compared. Texts that are null or have no words never match, nor do rows with a null id,
    which get a null component; both are kept. Rows that share an id count as one document, which can match
    through any of its texts. The similarity threshold is inclusive. Empty input gives empty output,
    and other columns are not read, regardless of their names.
    """
    configure_arrow_batch_size(documents.sparkSession)
    texts = documents.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    sketches = materialize(
        texts.mapInArrow(partial(_compute_sketches, likeness), SKETCH_SCHEMA)
    )
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")

    bucket_entries = materialize(_find_shared_buckets(valid_sketches))
    candidates = skew_join(
        texts, materialize(bucket_entries.select("doc_id").distinct()), "doc_id", "semi"
    ).distinct()
    candidates = materialize(
        candidates.mapInArrow(
            partial(_compute_sketches, likeness, keep="text"),
            f"{SKETCH_SCHEMA}, text string",
        )
    )

    leader_edges = _find_verified_edges(
        _assign_leader_tiles(bucket_entries, likeness), candidates, likeness
    )
    initial_components = find_connected_components(leader_edges)
    cross_edges = _find_verified_edges(
        _assign_cross_group_tiles(
            bucket_entries, initial_components, candidates, likeness
        ),
        candidates,
        likeness,
    )
    components = find_connected_components(
        materialize(
            initial_components.union(cross_edges).union(
                _find_identical_shingle_sets(valid_sketches)
            )
        )
    )

    labelled = skew_join(
        sketches.select("doc_id", "n_shingles"),
        components.toDF("doc_id", "component"),
        "doc_id",
    )
    return labelled.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "doc_id <=> component_id AS kept",
    )


def deduplicate(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_groups` keeps, unchanged. For duplicate ids, keep one row whose text sorts first."""
    id_counts = (
        find_groups(documents, likeness)
        .dropna(subset="doc_id")
        .groupBy("doc_id", "kept")
        .count()
    )
    rows = pack_row_struct(documents, doc_id=col("doc_id").cast("bigint"))
    duplicates = materialize(id_counts.filter("NOT kept OR count > 1"))
    deduplicated = skew_join(rows, duplicates.select("doc_id"), "doc_id", "anti")
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if not repeated_ids.isEmpty():
        first_row = min_by(
            ROW_COLUMN, struct(f"{ROW_COLUMN}.text", to_json(ROW_COLUMN))
        ).alias(ROW_COLUMN)
        deduplicated = deduplicated.unionByName(
            skew_join(rows, repeated_ids, "doc_id", "semi")
            .groupBy("doc_id")
            .agg(first_row)
        )
    return unpack_row_struct(deduplicated)


def _add_group_leader(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is shared by multiple documents, adding the key's smallest `doc_id` as `leader`."""
    leaders = df.groupBy(key).agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    return skew_join(df, leaders.filter("leader < last").drop("last"), key, "inner")


def _find_identical_shingle_sets(sketches: DataFrame) -> DataFrame:
    return _add_group_leader(sketches.select("doc_id", "digest"), "digest").select(
        "doc_id", "leader"
    )


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    representatives = sketches.groupBy("digest", "buckets").agg(
        F.min("doc_id").alias("doc_id")
    )
    return _add_group_leader(
        representatives.select("doc_id", explode("buckets").alias("bucket")), "bucket"
    )


def _assign_leader_tiles(
    bucket_entries: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Build one tile per document, pairing it with the leader it shares the most buckets with.

    Among high-confidence leaders, the one with the smallest id is chosen.
    """
    minhash = likeness.minhash
    high_confidence_count = (
        1.5 * minhash.bands * (likeness.percent / 100) ** minhash.band_rows
    )
    shared_counts = (
        bucket_entries.filter("doc_id <> leader")
        .groupBy("doc_id", "leader")
        .count()
        .filter("count > 1")
    )
    pairs = shared_counts.groupBy("doc_id").agg(
        expr(
            f"min(struct(-least(count, {high_confidence_count}), leader)).leader AS leader"
        )
    )
    return pairs.selectExpr(
        "doc_id AS tile", "explode(array(doc_id, leader)) AS doc_id"
    ).selectExpr(
        "tile",
        "doc_id",
        "doc_id AS component",
        "doc_id = tile AS is_probe",
        "doc_id <> tile AS is_member",
    )


def _assign_cross_group_tiles(
    bucket_entries: DataFrame,
    components: DataFrame,
    candidates: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Tile buckets that span multiple components, keeping only documents whose signatures suggest a merge."""
    labelled = skew_join(
        bucket_entries.drop("leader"), components.toDF("doc_id", "component"), "doc_id"
    )
    labelled = labelled.withColumn("component", coalesce("component", "doc_id"))
    component_sizes = labelled.groupBy("bucket", "component").count().groupBy("bucket")
    largest = component_sizes.agg(
        expr(
            "IF(count(*) > 1, max(struct(count, component)).component, NULL) AS largest"
        )
    )
    mixed_buckets = skew_join(labelled, largest.dropna(), "bucket", "inner")
    tile_inputs = skew_join(
        mixed_buckets,
        candidates.select("doc_id", "n_shingles", "signature"),
        "doc_id",
        "inner",
    ).selectExpr(
        "* EXCEPT (largest)",
        "component <> largest AS is_probe",
        "true AS is_member",
        f"greatest(n_shingles, {SHINGLES_PER_BLOCK // BLOCK_DOCUMENTS}) AS load",
    )
    tiles = assign_tiles(
        materialize(tile_inputs), ["bucket"], "doc_id", SHINGLES_PER_BLOCK
    )
    return map_groups(
        tiles,
        ["bucket", "tile"],
        partial(_screen_candidates, likeness),
        TILE_ASSIGNMENT_SCHEMA,
    ).distinct()


def _find_verified_edges(
    tile_assignments: DataFrame, candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return enough edges to connect all matching documents within each tile."""
    with_text = skew_join(
        tile_assignments,
        candidates.select("doc_id", "n_shingles", "signature", "text"),
        "doc_id",
        "inner",
    )
    return materialize(
        map_groups(
            with_text,
            ["tile"],
            partial(_verify_candidates, likeness),
            "node bigint, parent bigint",
        )
    )


def _compute_sketches(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch], keep: str = ""
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offset = 0
        for texts in split_by_bytes(batch["text"], SUB_BATCH_BYTES):
            shingle_sets = build_shingle_sets(texts, likeness.shingle_words)
            signatures, buckets = likeness.minhash.sketch(shingle_sets)
            rows = batch[offset : offset + len(texts)]
            offset = offset + len(texts)
            columns = {
                "doc_id": rows["doc_id"],
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "digest": pa.array(
                    map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                ),
                "signature": to_list_array(
                    signatures.ravel(), np.full(len(shingle_sets), signatures.shape[1])
                ),
                "buckets": to_list_array(
                    buckets.ravel(), np.full(len(shingle_sets), buckets.shape[1])
                ),
            }
            yield pa.record_batch(columns | ({keep: rows[keep]} if keep else {}))


class _TileBatch:
    """A batch of complete tiles, stored as NumPy arrays."""

    def __init__(self, batch: pa.RecordBatch, likeness: SimilarityConfig):
        self.likeness = likeness
        self.signature = to_matrix(batch["signature"])
        self.doc_id, self.size, self.component, self.is_probe, self.is_member = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("doc_id", "n_shingles", "component", "is_probe", "is_member")
        )

    def likely_partners(self, tile: slice) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each probe with the members of other components that pass the size and signature filters.

        Indices are relative to the tile.
        """
        signatures = self.signature[tile]
        sizes = self.size[tile]
        components = self.component[tile]
        for probe in np.flatnonzero(self.is_probe[tile]):
            size_mask = 100 * np.minimum(
                sizes, sizes[probe]
            ) >= self.likeness.percent * np.maximum(sizes, sizes[probe])
            signature_mask = (
                self.likeness.minhash.similarity(signatures, signatures[probe])
                >= self.likeness.lowest_estimate
            )
            candidates = np.flatnonzero(
                self.is_member[tile]
                & (components != components[probe])
                & size_mask
                & signature_mask
            )
            if len(candidates):
                yield probe, candidates


def _screen_candidates(
    likeness: SimilarityConfig, batch: pa.RecordBatch, tiles: list[slice]
) -> Iterator[tuple]:
    tile_batch = _TileBatch(batch, likeness)
    for tile in tiles:
        is_candidate = np.zeros(tile.stop - tile.start, bool)
        for probe, candidates in tile_batch.likely_partners(tile):
            is_candidate[probe] = is_candidate[candidates] = True
        if is_candidate.any():
            indices = tile.start + np.flatnonzero(is_candidate)
            indices = indices[np.argsort(tile_batch.doc_id[indices])]
            columns = [
                values[indices]
                for values in (
                    tile_batch.doc_id,
                    tile_batch.component,
                    tile_batch.is_probe,
                    tile_batch.is_member,
                )
            ]
            # Use a content hash as the tile id, so that identical tiles from different bands are verified only once.
            yield np.full(
                len(indices), xxhash.xxh3_64_intdigest(np.concatenate(columns)) >> 1
            ), *columns


def _verify_candidates(
    likeness: SimilarityConfig, batch: pa.RecordBatch, tiles: list[slice]
) -> Iterator[tuple]:
    tile_batch = _TileBatch(batch, likeness)
    shingle_sets = build_shingle_sets(batch["text"], likeness.shingle_words)
    for tile in tiles:
        sizes = tile_batch.size[tile]
        offsets = lengths_to_offsets(tile_batch.size[tile])
        shingles, shingle_ids = np.unique(
            np.concatenate(shingle_sets[tile]), return_inverse=True
        )
        in_probe = np.zeros(len(shingles), bool)
        component_ids, component_index = np.unique(
            tile_batch.component[tile], return_inverse=True
        )
        roots = np.arange(len(component_ids))
        for probe, candidates in tile_batch.likely_partners(tile):
            candidates = candidates[
                roots[component_index[candidates]] != roots[component_index[probe]]
            ]
            probe_shingles = shingle_ids[offsets[probe] : offsets[probe + 1]]
            in_probe[probe_shingles] = True
            hits = in_probe[
                shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            in_probe[probe_shingles] = False
            overlap = np.add.reduceat(
                hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            matches = candidates[
                100 * overlap
                >= likeness.percent * (sizes[probe] + sizes[candidates] - overlap)
            ]
            roots = union_roots(
                roots,
                component_index[matches],
                np.full(len(matches), component_index[probe]),
            )
        is_merged = component_ids[roots] != component_ids
        yield component_ids[is_merged], component_ids[roots][is_merged]
