"""Vector space partitioning learned from a sample (Dong et al., "Learning Space Partitions for
Nearest Neighbor Search", 2020).

The sample's k-NN graph is split into balanced partitions with a small edge cut. A softmax
classifier trained on those partitions can then assign any vector to one.
"""

from typing import NamedTuple

import numpy as np

from closebell.llm.arrays import softmax

GRAPH_NEIGHBOURS = 10
BLOCK_ROWS = 256
SMOOTHING_STEPS = 40
SWAP_PASSES = 8
TRAINING_STEPS = 120


class Router(NamedTuple):
    """A linear classifier that maps unit vectors to partitions."""

    weights: np.ndarray
    biases: np.ndarray

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's partitions in descending order of probability."""
        return np.argsort(
            -(vectors @ self.weights + self.biases), axis=1, kind="stable"
        )

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's most probable partition."""
        return (vectors @ self.weights + self.biases).argmax(axis=1)


def fit_router(sample: np.ndarray, halvings: int) -> Router:
    """Split unit vectors into ``2 ** halvings`` partitions and fit a classifier to predict them.

    The soft labels are the partition distribution over a vector and its neighbours, so the
    classifier's lower-ranked predictions are the partitions that hold further neighbours.
    """
    if not halvings:
        return Router(np.zeros((sample.shape[1], 1)), np.zeros(1))
    neighbours = build_knn_graph(sample)
    partitions = partition_graph(neighbours, halvings)
    targets = np.zeros((len(sample), 2**halvings), np.float32)
    np.add.at(
        targets,
        (np.arange(len(sample))[:, None], np.c_[partitions, partitions[neighbours]]),
        1,
    )
    return _fit_softmax(sample, targets / (1 + neighbours.shape[1]))


def build_knn_graph(vectors: np.ndarray) -> np.ndarray:
    """Return the row indices of each unit vector's nearest neighbours, excluding itself."""
    k = min(GRAPH_NEIGHBOURS, len(vectors) - 1)
    neighbour_blocks = []
    for start in range(0, len(vectors), BLOCK_ROWS):
        similarities = vectors[start : start + BLOCK_ROWS] @ vectors.T
        np.fill_diagonal(similarities[:, start:], -np.inf)
        neighbour_blocks.append(
            np.argpartition(similarities, -k, axis=1)[:, -k:].copy()
        )
    return np.concatenate(neighbour_blocks)


def partition_graph(neighbours: np.ndarray, halvings: int) -> np.ndarray:
    """Partition the graph by recursive spectral bisection, keeping the edge cut small.

    Averaging random values along edges approximates each partition's Fiedler vector, which is
    split at its median. Pairs of nodes with more external than internal edges are then swapped.
    """
    num_nodes = len(neighbours)
    src = np.repeat(np.arange(num_nodes), neighbours.shape[1])
    dst = neighbours.ravel()
    src, dst = np.r_[src, dst], np.r_[dst, src]
    partitions = np.zeros(num_nodes, np.int64)
    rng = np.random.default_rng(0)
    for _ in range(halvings):
        is_internal = partitions[src] == partitions[dst]
        src, dst = src[is_internal], dst[is_internal]
        degrees = 1 + np.bincount(src, minlength=num_nodes)
        fiedler = rng.standard_normal(num_nodes)
        for _ in range(SMOOTHING_STEPS):
            fiedler = (fiedler + np.bincount(src, fiedler[dst], num_nodes)) / degrees
            fiedler -= (
                np.bincount(partitions, fiedler * degrees)
                / np.bincount(partitions, degrees)
            )[partitions]
        partitions = 2 * partitions + (
            _rank_within_partitions(partitions, fiedler)
            >= np.bincount(partitions)[partitions] // 2
        )
        for _ in range(SWAP_PASSES):
            gains = np.bincount(
                src, np.where(partitions[src] == partitions[dst], -1, 1), num_nodes
            )
            num_candidates = np.bincount(partitions, gains > 0, partitions.max() + 2)
            num_swaps = np.ceil(
                np.minimum(num_candidates[partitions], num_candidates[partitions ^ 1])
                / 2
            )
            partitions ^= _rank_within_partitions(partitions, -gains) < num_swaps
    return partitions


def _rank_within_partitions(partitions: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each node's zero-based rank within its partition, by ascending value."""
    order = np.lexsort([values, partitions])
    ranks = np.empty(len(partitions), np.int64)
    ranks[order] = np.arange(len(partitions)) - np.searchsorted(
        partitions[order], partitions[order]
    )
    return ranks


def _fit_softmax(vectors: np.ndarray, targets: np.ndarray) -> Router:
    """Minimise cross-entropy on whitened inputs using gradient descent with momentum."""
    mean = vectors.mean(axis=0)
    variances, eigenvectors = np.linalg.eigh(np.atleast_2d(np.cov(vectors.T)))
    whitening = eigenvectors / np.sqrt(
        np.abs(variances) + 0.01 * variances.max() + 1e-12
    )
    inputs = np.c_[(vectors - mean) @ whitening, np.ones(len(vectors))].astype(
        np.float32
    )
    weights = np.zeros((inputs.shape[1], targets.shape[1]), np.float32)
    velocity = np.zeros_like(weights)
    for _ in range(TRAINING_STEPS):
        velocity = 0.9 * velocity - 2 * inputs.T @ (
            softmax(inputs @ weights) - targets
        ) / len(inputs)
        weights += velocity
    coefficients = whitening @ weights[:-1]
    return Router(coefficients, weights[-1] - mean @ coefficients)
