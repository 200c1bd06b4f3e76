import numpy as np

from martwright.llm import embedding_duplicates
from martwright.llm.multi_index import MultiIndex, normalize_rows
from martwright.runtime.literals import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpus import with_conflicting_columns

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def get_probed_cells(index: MultiIndex, vectors: np.ndarray) -> list[np.ndarray]:
    cells, counts = index.visits(vectors)
    return np.split(cells, np.cumsum(counts)[:-1])


def test_cells_are_probed_in_order_of_distance():
    vectors = normalize_rows(np.random.default_rng(0).normal(size=(300, 9)))
    index = MultiIndex(MultiIndex.fit(vectors, 6, 0.98, 0.99).codebooks, slack=0.8)
    centroids = np.array(
        [
            np.append(first, second)
            for first in index.codebooks[0]
            for second in index.codebooks[1]
        ]
    )
    for vector, cells in zip(vectors, get_probed_cells(index, vectors)):
        distances = ((centroids - vector) ** 2).sum(axis=1)
        assert cells.tolist() == [
            cell
            for cell in distances.argsort()
            if distances[cell] <= distances.min() + 0.8
        ]


def test_reaches_target_recall_at_similarity_threshold_with_few_probes():
    rng = np.random.default_rng(1)
    vectors = normalize_rows(rng.normal(size=(8000, 64)))
    index = MultiIndex.fit(vectors[:4000], 32, 0.98, 0.99)
    neighbours = normalize_rows(
        vectors[4000:] + 0.203 * normalize_rows(rng.normal(size=(4000, 64)))
    )
    probed_cells = get_probed_cells(index, vectors[4000:])
    assert (
        np.mean(
            [
                neighbour_cells[0] in cells
                for cells, neighbour_cells in zip(
                    probed_cells, get_probed_cells(index, neighbours)
                )
            ]
        )
        > 0.98
    )
    assert np.mean(list(map(len, probed_cells))) < 0.02 * 32**2


def test_link_counts_and_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "BLOCK_VECTORS", 64)
    rng = np.random.default_rng(2)
    cluster_ids = np.append(rng.integers(0, 300, 900), np.zeros(450, int))
    vectors = (
        rng.normal(size=(300, 32))[cluster_ids] + rng.normal(0, 0.13, (1350, 32))
    ).astype(np.float32)
    vectors[1300:], vectors[:20] = vectors[1299], vectors[20:40]
    labels = (rng.random(1350) < 0.2).astype(int)
    embeddings_df = create_local_dataframe(
        spark, zip(range(1350), vectors.tolist(), labels.tolist()), EMBEDDING_SCHEMA
    )
    result_pdf = (
        embedding_duplicates.find_duplicate_groups(embeddings_df)
        .orderBy("vec_id")
        .toPandas()
    )

    adjacency = brute_force.build_adjacency_matrix(vectors, labels)
    expected_components = brute_force.components(
        range(1350), zip(*np.nonzero(adjacency))
    )
    assert (
        result_pdf.n_links <= adjacency.sum(axis=1)
    ).all() and result_pdf.n_links.sum() >= 0.995 * adjacency.sum()
    assert (
        result_pdf.component_id == result_pdf.vec_id.map(expected_components)
    ).mean() >= 0.995
    assert (result_pdf.kept == (result_pdf.vec_id == result_pdf.component_id)).all()


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (None, [1.0, 2.0], 1),
        (22, [1.0, 2.0], 2),
    ]
    rows += [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e30, 2e30], 1),
        (32, [1.0, 2.0], 1),
    ]
    rows += [
        (40, [1.0, 2.0, 0.0], 1),
        (41, [1.0, 2.0, 0.01], 1),
        (50, [3.0], 1),
        (51, [4.0], 1),
    ]
    result_rows = embedding_duplicates.find_duplicate_groups(
        with_conflicting_columns(create_local_dataframe(spark, rows, EMBEDDING_SCHEMA))
    ).collect()
    linked = {
        row.vec_id: (row.n_links, row.component_id)
        for row in result_rows
        if row.n_links
    }
    assert linked == {
        30: (2, 30),
        31: (2, 30),
        32: (2, 30),
        40: (1, 40),
        41: (1, 40),
        50: (1, 50),
        51: (1, 50),
    }
    assert len(result_rows) == len(rows) and all(
        row.kept for row in result_rows if not row.n_links
    )


def test_empty_table(spark):
    assert (
        embedding_duplicates.find_duplicate_groups(
            create_local_dataframe(spark, [], EMBEDDING_SCHEMA)
        ).count()
        == 0
    )
