"""Learned partitions of a vector space (Dong, Indyk, Razenshteyn and Wagner, 2020).

The k-NN graph of a sample is split into balanced partitions with a small edge cut. A small neural network is then
trained to predict which partitions contain a vector's neighbours, which generalises to unseen vectors and ranks
the partitions for a query. Routing uses direction only; magnitude matters when candidates are scored.
"""

from dataclasses import dataclass

import numpy as np

from docklake.llm.learning import Adam, softmax

GRAPH_NEIGHBOURS = 10
MAX_SCORES_PER_BATCH = 1 << 21
SMOOTHING_ROUNDS = 30
SWAP_ROUNDS = 20
HIDDEN_UNITS = 256
EPOCHS = 20
MIN_STEPS = 200
BATCH_ROWS = 256
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-3


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length, avoiding overflow when large components are squared."""
    scaled = vectors / np.abs(vectors).max(
        axis=1, keepdims=True, initial=np.finfo(float).tiny
    )
    return (
        scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-300)
    ).astype(np.float32)


def neighbour_graph(points: np.ndarray) -> np.ndarray:
    """Return the indices of each point's nearest neighbours, including the point itself."""
    degree = min(GRAPH_NEIGHBOURS + 1, len(points))
    batch_size = max(MAX_SCORES_PER_BATCH // len(points), 1)
    similarities = (
        points[start : start + batch_size] @ points.T
        for start in range(0, len(points), batch_size)
    )
    return np.concatenate(
        [np.argpartition(batch, -degree)[:, -degree:].copy() for batch in similarities]
    )


def _bisect(
    points: np.ndarray, source: np.ndarray, target: np.ndarray, left_size: int
) -> np.ndarray:
    """Return a mask of ``left_size`` nodes, chosen by spectral bisection and refined by swaps to reduce the cut."""
    centred = points - points.mean(axis=0)
    embedding = centred @ centred[0]
    degree = np.bincount(source, minlength=len(points))
    for _ in range(SMOOTHING_ROUNDS):
        embedding = (
            embedding + np.bincount(source, embedding[target], len(points))
        ) / (1 + degree)
        embedding = (embedding - embedding.mean()) / (embedding.std() + 1e-30)
    is_left = np.zeros(len(points), bool)
    is_left[np.argsort(embedding, kind="stable")[:left_size]] = True
    for _ in range(SWAP_ROUNDS):
        gain = (
            2 * np.bincount(source, is_left[source] != is_left[target], len(points))
            - degree
        )
        gain_order = np.argsort(-gain, kind="stable")
        left, right = (
            gain_order[is_left[gain_order] == side][: len(points) // 8]
            for side in (True, False)
        )
        has_gain = gain[left] + gain[right] > 0
        # Apply only the best half of the swaps to stop neighbours from oscillating between sides.
        num_swaps = has_gain.sum() // 2
        is_left[left[:num_swaps]], is_left[right[:num_swaps]] = False, True
    return is_left


def balanced_partition(
    points: np.ndarray, source: np.ndarray, target: np.ndarray, num_parts: int
) -> np.ndarray:
    """Assign each node of a symmetric graph to a partition by recursive bisection."""
    labels = np.zeros(len(points), np.int64)
    if num_parts > 1:
        is_left = _bisect(
            points, source, target, len(points) * (num_parts // 2) // num_parts
        )
        for mask, offset, count in (
            (is_left, 0, num_parts // 2),
            (~is_left, num_parts // 2, num_parts - num_parts // 2),
        ):
            local_idx = np.cumsum(mask) - 1
            is_internal = mask[source] & mask[target]
            edges = local_idx[source[is_internal]], local_idx[target[is_internal]]
            labels[mask] = offset + balanced_partition(points[mask], *edges, count)
    return labels


@dataclass(frozen=True)
class Router:
    """A neural network with one hidden layer that scores each partition for a vector."""

    centre: np.ndarray
    spread: float
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray

    @property
    def partitions(self) -> int:
        """The number of partitions."""
        return self.output_weights.shape[1]

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability."""
        inputs = (l2_normalize(vectors) - self.centre) / self.spread
        logits = (
            np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
            @ self.output_weights
        )
        return np.argsort(-logits, axis=1, kind="stable").astype(np.int32)


def _train(points: np.ndarray, soft_labels: np.ndarray) -> Router:
    rng = np.random.default_rng(0)
    mean = points.mean(axis=0)
    std = float((points - mean).std()) or 1.0
    inputs = (points - mean) / std
    w_hidden = rng.normal(
        0, points.shape[1] ** -0.5, (points.shape[1], HIDDEN_UNITS)
    ).astype(np.float32)
    bias = np.zeros(HIDDEN_UNITS, np.float32)
    w_output = np.zeros((HIDDEN_UNITS, soft_labels.shape[1]), np.float32)
    optimizer = Adam([w_hidden, bias, w_output])
    steps = max(MIN_STEPS, EPOCHS * len(points) // BATCH_ROWS)
    for step in range(steps):
        batch = rng.integers(len(points), size=BATCH_ROWS)
        hidden = np.maximum(inputs[batch] @ w_hidden + bias, 0)
        error = (softmax(hidden @ w_output) - soft_labels[batch]) / BATCH_ROWS
        hidden_error = error @ w_output.T * (hidden > 0)
        grad_w_hidden = inputs[batch].T @ hidden_error + WEIGHT_DECAY * w_hidden
        grad_w_output = hidden.T @ error + WEIGHT_DECAY * w_output
        optimizer.step(
            [grad_w_hidden, hidden_error.sum(axis=0), grad_w_output],
            LEARNING_RATE * (1 - step / steps),
        )
    return Router(mean, std, w_hidden, bias, w_output)


def fit_router(sample: np.ndarray, partitions: int) -> Router:
    """Fit a router with up to ``partitions`` partitions, fewer if they would be too small for a point's neighbours."""
    points = (
        np.unique(l2_normalize(sample), axis=0)
        if len(sample)
        else np.zeros((1, sample.shape[1]), np.float32)
    )
    partitions = int(np.clip(len(points) // (2 * GRAPH_NEIGHBOURS), 1, partitions))
    neighbours = neighbour_graph(points)
    node = np.repeat(np.arange(len(points)), neighbours.shape[1])
    neighbour = neighbours.ravel()
    node, neighbour = node[node != neighbour], neighbour[node != neighbour]
    labels = balanced_partition(
        points, np.append(node, neighbour), np.append(neighbour, node), partitions
    )
    # Train on the distribution of each point's neighbours across partitions, since those are what a query must probe.
    soft_labels = np.zeros((len(points), partitions), np.float32)
    np.add.at(
        soft_labels,
        (np.arange(len(points))[:, None], labels[neighbours]),
        1 / neighbours.shape[1],
    )
    return _train(points, soft_labels)
