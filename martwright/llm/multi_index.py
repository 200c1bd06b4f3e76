"""Inverted multi-index (Babenko and Lempitsky, CVPR 2012) over unit vectors.

Each half of a vector has its own codebook, and a cell is a pair of codewords, so K codewords per half
give K * K cells. A vector is assigned to its nearest cell and probes the others in order of distance.
"""

from dataclasses import dataclass

import numpy as np

KMEANS_ITERATIONS = 12
CALIBRATION_PAIRS = 20_000
# Number of rows whose codebook distances are held in memory at once.
ROWS_PER_BATCH = 2048


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows in double precision, regardless of their magnitude."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class MultiIndex:
    """A two-codebook index. Each vector probes the cells whose squared distance is within `slack` of the minimum."""

    codebooks: tuple[np.ndarray, np.ndarray]
    slack: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_codewords: int, min_cosine: float, recall: float
    ) -> "MultiIndex":
        """Train the codebooks and calibrate the slack to achieve `recall` for neighbours exactly at `min_cosine`."""
        rng = np.random.default_rng(0)
        codebooks = tuple(
            _fit_kmeans(half, num_codewords, rng)
            for half in np.array_split(sample, 2, axis=1)
        )
        index, required_slack = cls(codebooks, 0), []
        for _ in range(0, CALIBRATION_PAIRS, ROWS_PER_BATCH):
            vectors = rng.choice(sample, ROWS_PER_BATCH)
            # Perturb along directions in which the data varies; the noise only matters if there are none.
            directions = rng.choice(sample, ROWS_PER_BATCH) - rng.choice(
                sample, ROWS_PER_BATCH
            )
            directions += rng.normal(0, 1e-4, directions.shape)
            directions -= vectors * (directions * vectors).sum(axis=1, keepdims=True)
            directions /= np.maximum(
                np.linalg.norm(directions, axis=1, keepdims=True), 1e-12
            )
            neighbours = min_cosine * vectors + np.sqrt(1 - min_cosine**2) * directions
            excess_pairs = zip(index._excess(vectors), index._excess(neighbours))
            required_slack.append(
                sum(
                    query[np.arange(ROWS_PER_BATCH), neighbour.argmin(axis=1)]
                    for query, neighbour in excess_pairs
                )
            )
        return cls(
            codebooks, float(np.quantile(np.concatenate(required_slack), recall))
        )

    def visits(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of the cells each vector probes, nearest first, and the cell count per vector.

        Runs the multi-sequence algorithm for all vectors at once. With the codewords of both halves sorted
        by distance, the probed cells form a staircase, and the next cell is the nearest one on its frontier.
        """
        left_excess, right_excess = self._excess(vectors)
        left_order = left_excess.argsort(axis=1)
        right_order = right_excess.argsort(axis=1)
        left_excess.sort(axis=1)
        right_excess = np.pad(
            np.sort(right_excess, axis=1), [(0, 0), (0, 1)], constant_values=np.inf
        )

        frontier = np.zeros(left_excess.shape, np.int64)
        active = np.arange(len(vectors))
        vector_indices, cells = [], []
        while len(active):
            frontier_width = len(cells) + 1
            frontier_excess = (
                left_excess[active, :frontier_width]
                + right_excess[active[:, None], frontier[active, :frontier_width]]
            )
            within_slack = frontier_excess.min(axis=1) <= self.slack
            active = active[within_slack]
            left_rank = frontier_excess.argmin(axis=1)[within_slack]
            vector_indices.append(active)
            cells.append(
                left_order[active, left_rank] * right_order.shape[1]
                + right_order[active, frontier[active, left_rank]]
            )
            frontier[active, left_rank] += 1
        return np.concatenate(cells)[
            np.argsort(np.concatenate(vector_indices), kind="stable")
        ], frontier.sum(axis=1)

    def _excess(self, vectors: np.ndarray) -> list[np.ndarray]:
        """For each half, return the squared distance to every codeword minus that to the nearest codeword.

        Vectors of a different dimension are truncated or zero-padded, which never increases pairwise distances.
        """
        dim = sum(codebook.shape[1] for codebook in self.codebooks)
        resized = np.pad(
            vectors[:, :dim], [(0, 0), (0, max(dim - vectors.shape[1], 0))]
        )
        distances = map(
            _compute_distances, np.array_split(resized, 2, axis=1), self.codebooks
        )
        return [
            distance - distance.min(axis=1, keepdims=True) for distance in distances
        ]


def _compute_distances(vectors: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to the codewords, minus each vector's squared norm."""
    return (codebook**2).sum(axis=1) - 2 * vectors @ codebook.T


def _fit_kmeans(
    vectors: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    codebook = rng.choice(vectors, min(num_clusters, len(vectors)), replace=False)
    batches = np.split(vectors, range(ROWS_PER_BATCH, len(vectors), ROWS_PER_BATCH))
    for _ in range(KMEANS_ITERATIONS):
        assignments = np.concatenate(
            [_compute_distances(batch, codebook).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(codebook)
        counts = np.bincount(assignments, minlength=len(codebook))
        np.add.at(sums, assignments, vectors)
        codebook = sums[counts > 0] / counts[counts > 0, None]
    return codebook
