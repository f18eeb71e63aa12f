"""Learn partitions of a vector space from a sample.

Follows Dong et al., "Learning Space Partitions for Nearest Neighbor Search" (2020). The sample's
k-NN graph is split into balanced partitions with a small edge cut. A small classifier then learns
which partitions contain a vector's neighbours, extending the partitioning to the whole space.
"""

from dataclasses import dataclass

import numpy as np

NUM_GRAPH_NEIGHBOURS = 10
MAX_IMBALANCE = 1.1
HIDDEN_UNITS = 64


@dataclass(frozen=True)
class Router:
    """A partition classifier over L2-normalised vectors: a linear map plus one hidden layer."""

    direct: np.ndarray
    to_hidden: np.ndarray
    from_hidden: np.ndarray

    @property
    def partitions(self) -> int:
        """The number of partitions."""
        return self.direct.shape[1]

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """Return the logits of a neighbour being in each partition, one row per vector."""
        return self._layers(_prepare_inputs(vectors))[1]

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Return the partition ids for each vector, in descending order of probability."""
        return np.argsort(-self.scores(vectors), axis=1, kind="stable")

    def _layers(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(inputs @ self.to_hidden, 0)
        return hidden, inputs @ self.direct + hidden @ self.from_hidden

    def gradients(self, vectors: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy for each of the three weight matrices."""
        inputs = _prepare_inputs(vectors)
        hidden, logits = self._layers(inputs)
        exp_logits = np.exp(logits - logits.max(1, keepdims=True))
        logit_grad = (exp_logits / exp_logits.sum(1, keepdims=True) - targets) / len(
            inputs
        )
        hidden_grad = (logit_grad @ self.from_hidden.T) * (hidden > 0)
        return [inputs.T @ logit_grad, inputs.T @ hidden_grad, hidden.T @ logit_grad]


def fit_router(sample: np.ndarray, num_partitions: int, seed: int = 0) -> Router:
    """Fit a router on a ``sample`` of non-zero vectors. ``num_partitions`` must be a power of 2."""
    rng = np.random.default_rng(seed)
    neighbours = build_knn_graph(sample)
    labels = partition_graph(neighbours, num_partitions, rng)
    targets = _count_votes(
        labels[np.column_stack([np.arange(len(sample)), neighbours])], num_partitions
    )
    return _train(sample, targets / targets.sum(1, keepdims=True), rng)


def build_knn_graph(vectors: np.ndarray) -> np.ndarray:
    """Return the indices of each vector's nearest cosine neighbours, excluding itself."""
    unit_vectors = _l2_normalize(vectors).astype(np.float32)
    k = min(NUM_GRAPH_NEIGHBOURS, len(vectors) - 1)
    neighbours = np.empty((len(vectors), k), np.int64)
    for start in range(0, len(vectors), 256):
        distances = -unit_vectors[start : start + 256] @ unit_vectors.T
        np.fill_diagonal(distances[:, start:], np.inf)
        neighbours[start : start + 256] = np.argpartition(distances, k, axis=1)[:, :k]
    return neighbours


def partition_graph(
    neighbours: np.ndarray, num_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign nodes to partitions by spectral bisection, then move nodes to reduce the edge cut."""
    num_nodes = len(neighbours)
    node_ids = np.repeat(np.arange(num_nodes), neighbours.shape[1])
    src = np.append(node_ids, neighbours)
    dst = np.append(neighbours, node_ids)
    labels = np.zeros(num_nodes, np.int64)
    for _ in range(num_partitions.bit_length() - 1):
        is_internal = labels[src] == labels[dst]
        fiedler = _estimate_fiedler_vectors(
            src[is_internal], dst[is_internal], labels, rng
        )
        labels = 2 * labels + (
            2 * _rank_within_groups(labels, fiedler) >= np.bincount(labels)[labels]
        )

    capacity = int(np.ceil(MAX_IMBALANCE * num_nodes / num_partitions))
    for _ in range(20):
        edge_counts = np.bincount(
            src * num_partitions + labels[dst], minlength=num_nodes * num_partitions
        )
        edge_counts = edge_counts.reshape(num_nodes, num_partitions)
        free_slots = capacity - np.bincount(labels, minlength=num_partitions)
        target = np.where(free_slots > 0, edge_counts, -1).argmax(1)
        # Only a random half may move per iteration, or neighbours could swap partitions forever.
        gain = (
            edge_counts[np.arange(num_nodes), target]
            - edge_counts[np.arange(num_nodes), labels]
        )
        gain *= rng.integers(2, size=num_nodes)
        labels = np.where(
            (gain > 0) & (_rank_within_groups(target, -gain) < free_slots[target]),
            target,
            labels,
        )
    return labels


def _estimate_fiedler_vectors(
    src: np.ndarray, dst: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Estimate each partition's Fiedler vector by mean-centred power iteration from noise."""
    degrees = np.bincount(src, minlength=len(labels))
    sizes = np.bincount(labels)[labels]
    fiedler = rng.normal(size=len(labels))
    for _ in range(60):
        fiedler = (np.bincount(src, fiedler[dst], len(labels)) + 2 * fiedler) / (
            degrees + 2
        )
        fiedler -= np.bincount(labels, fiedler)[labels] / sizes
        fiedler /= np.sqrt(np.bincount(labels, fiedler**2))[labels] + 1e-30
    return fiedler


def _rank_within_groups(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    order = np.lexsort([values, groups])
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.arange(len(order)) - np.searchsorted(groups[order], groups[order])
    return ranks


def _count_votes(labels: np.ndarray, num_partitions: int) -> np.ndarray:
    flat_indices = labels + num_partitions * np.arange(len(labels))[:, None]
    return np.bincount(
        flat_indices.ravel(), minlength=num_partitions * len(labels)
    ).reshape(-1, num_partitions)


def _train(
    vectors: np.ndarray, targets: np.ndarray, rng: np.random.Generator, steps: int = 600
) -> Router:
    """Minimise the cross-entropy with Adam, decaying the learning rate linearly to zero."""
    input_dim = vectors.shape[1] + 1
    num_partitions = targets.shape[1]
    weights = [
        np.zeros((input_dim, num_partitions)),
        rng.normal(size=(input_dim, HIDDEN_UNITS)) / np.sqrt(input_dim),
        np.zeros((HIDDEN_UNITS, num_partitions)),
    ]
    router = Router(*weights)
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(len(vectors), size=256)
        learning_rate = (
            0.02 * (1 - step / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        grads = router.gradients(vectors[batch], targets[batch])
        for weight, m, v, grad in zip(
            weights, first_moments, second_moments, grads, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weight -= learning_rate * (m / (np.sqrt(v) + 1e-8) + 0.1 * weight)
    return router


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1e-300)


def _prepare_inputs(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise vectors, scale components to about unit magnitude and append a bias column."""
    num_vectors, dimension = vectors.shape
    return np.column_stack(
        [_l2_normalize(vectors) * np.sqrt(dimension), np.ones(num_vectors)]
    )
