"""In-memory components of a vector index: balanced centroids and their nearest-neighbour graph.

All vectors are L2-normalised, and distances are squared Euclidean: 2 - 2 * cosine similarity.
"""

import numpy as np

_SPLIT_STEPS, _SETTLING_STEPS = 6, 5
_GRAPH_DEGREE = 24
# Number of additional nearest candidates a search expands beyond its radius.
_BEAM_WIDTH = 16
_CELLS_PER_PRODUCT = 1 << 21
# Keeps distance ratios finite when a vector coincides with a centroid.
_MIN_DISTANCE = 1e-6


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _pairwise_distances(vectors: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.maximum(2 - 2 * vectors @ targets.T, _MIN_DISTANCE)


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and distances of each point's `count` nearest centroids, nearest first."""
    count = min(count, len(centroids))
    batch_size = _CELLS_PER_PRODUCT // len(centroids) + 1
    indices = np.empty((len(points), count), np.int64)
    distances = np.empty((len(points), count))
    for start in range(0, len(points), batch_size):
        rows = slice(start, start + batch_size)
        distance_matrix = _pairwise_distances(points[rows], centroids)
        indices[rows] = np.argpartition(distance_matrix, count - 1, axis=1)[:, :count]
        distances[rows] = np.take_along_axis(distance_matrix, indices[rows], axis=1)
    order = np.argsort(distances, axis=1)
    return np.take_along_axis(indices, order, axis=1), np.take_along_axis(
        distances, order, axis=1
    )


def _bisect(points: np.ndarray, num_clusters: int) -> list[np.ndarray]:
    """Return centroids of equal-sized clusters using bisecting k-means with fixed split ratios."""
    if num_clusters == 1:
        return [points.mean(axis=0)]
    num_left_clusters = num_clusters // 2
    split_index = len(points) * num_left_clusters // num_clusters
    direction = points[0] - points.mean(axis=0)
    for _ in range(_SPLIT_STEPS):
        order = np.argsort(points @ direction, kind="stable")
        left = points[order[:split_index]]
        right = points[order[split_index:]]
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _bisect(left, num_left_clusters) + _bisect(
        right, num_clusters - num_left_clusters
    )


def fit_balanced_centroids(sample: np.ndarray, count: int) -> np.ndarray:
    """Fit up to `count` centroids that divide the sample into clusters of roughly equal size.

    A few k-means iterations refine the boundaries after bisection and drop empty clusters.
    """
    centroids = l2_normalize(np.array(_bisect(sample, min(count, len(sample)))))
    for _ in range(_SETTLING_STEPS):
        assignments = find_nearest_centroids(sample, centroids, 1)[0].ravel()
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, sample)
        centroids = l2_normalize(sums[np.unique(assignments)])
    return centroids


class CentroidGraph:
    """Nearest-neighbour graph of centroids, with ring edges to guarantee connectivity."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        ring = np.roll(np.arange(len(centroids)), -1)
        self._links = np.column_stack(
            [find_nearest_centroids(centroids, centroids, _GRAPH_DEGREE + 1)[0], ring]
        )
        self._entries = np.arange(0, len(centroids), int(np.sqrt(len(centroids))))

    def search(self, query: np.ndarray, ratio: float, min_results: int) -> np.ndarray:
        """Find centroids within `ratio` times the nearest distance, or at least `min_results`."""
        candidates = self._entries
        distances = _pairwise_distances(query, self.centroids[self._entries])
        is_unexpanded = np.ones(len(candidates), bool)
        while True:
            order = np.argsort(distances, kind="stable")
            candidates = candidates[order]
            distances = distances[order]
            is_unexpanded = is_unexpanded[order]
            num_results = max(
                np.searchsorted(distances, ratio * distances[0], "right"), min_results
            )
            frontier = np.flatnonzero(is_unexpanded[: num_results + _BEAM_WIDTH])
            if not len(frontier):
                return candidates[:num_results]
            is_unexpanded[frontier] = False
            unseen = np.setdiff1d(self._links[candidates[frontier]], candidates)
            candidates = np.append(candidates, unseen)
            is_unexpanded = np.append(is_unexpanded, np.ones(len(unseen), bool))
            distances = np.append(
                distances, _pairwise_distances(query, self.centroids[unseen])
            )
