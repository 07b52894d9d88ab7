"""Isolation forest for anomaly detection: anomalous rows are isolated by fewer random splits.

See Liu, Ting and Zhou, "Isolation Forest" (2008). A standard forest cannot distinguish a row at
the edge of the training sample from one far outside it. Here each node stores the bounding box of
its samples. For a row outside that box, the path terminates at the node with the probability that
one random split per feature would separate the row from the box. Scores use the resulting
expected path length.
"""

from dataclasses import dataclass

import numpy as np

_CELLS_PER_STEP = 1 << 16


def average_path_length(n_rows: int) -> float:
    """Return the mean depth at which random splits isolate one of ``n_rows`` rows."""
    return 2 * sum(1 / i for i in range(2, n_rows + 1))


@dataclass(frozen=True)
class IsolationForest:
    """An isolation forest stored as flat arrays over the nodes of all trees.

    A node's children are ``child`` and ``child + 1``; a leaf points to itself. ``remaining`` is
    the expected additional depth needed to isolate one of the node's samples.
    """

    roots: np.ndarray
    child: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray
    remaining: np.ndarray
    max_depth: int
    tolerance: float

    @classmethod
    def fit(
        cls, rows: np.ndarray, n_trees: int, tree_rows: int, tolerance: float, seed: int
    ) -> "IsolationForest":
        """Fit each tree on an independent subsample of ``rows``, which must not be empty.

        Bounding box widths are padded by ``tolerance``, so that a tiny value of a feature absent
        from the subsample does not immediately isolate a row.
        """
        rng = np.random.default_rng(seed)
        tree_rows = min(tree_rows, len(rows))
        max_depth = (tree_rows - 1).bit_length()
        queue = [
            (rng.choice(rows, tree_rows, replace=False), 0) for _ in range(n_trees)
        ]
        nodes = []
        for node_id, (samples, depth) in enumerate(queue):
            lower = samples.min(axis=0)
            upper = samples.max(axis=0)
            splittable_features = np.flatnonzero(upper > lower)
            split = node_id, 0, np.inf
            if depth < max_depth and len(splittable_features):
                feature = splittable_features[rng.integers(len(splittable_features))]
                threshold = rng.uniform(lower[feature], upper[feature])
                threshold = min(threshold, np.nextafter(upper[feature], -np.inf))
                split = (len(queue), feature, threshold)
                is_right = samples[:, feature] > threshold
                queue += [
                    (samples[~is_right], depth + 1),
                    (samples[is_right], depth + 1),
                ]
            nodes.append((*split, lower, upper, average_path_length(len(samples))))
        return cls(
            np.arange(n_trees), *map(np.array, zip(*nodes)), max_depth, tolerance
        )

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Return anomaly scores in [0, 1]: about 0.5 or less for inliers, near 1 for outliers."""
        chunk_size = max(1, _CELLS_PER_STEP // (len(self.roots) * rows.shape[1]))
        chunks = np.split(rows, range(chunk_size, len(rows), chunk_size))
        lengths = np.concatenate(
            [self._path_lengths(chunk).mean(axis=1) for chunk in chunks]
        )
        return 2 ** (-lengths / max(self.remaining[0], 1))

    def _path_lengths(self, rows: np.ndarray) -> np.ndarray:
        node = np.tile(self.roots, (len(rows), 1))
        length = np.zeros(node.shape)
        survival_prob = np.ones(node.shape)
        for _ in range(self.max_depth):
            lower = self.lowest.take(node, axis=0)
            upper = self.highest.take(node, axis=0)
            distance = np.maximum(
                np.maximum(lower - rows[:, None], rows[:, None] - upper), 0
            )
            width = upper - lower + self.tolerance
            isolation_prob = 1 - (width / (width + distance)).prod(axis=2)
            is_internal = self.child[node] != node
            length += survival_prob * is_internal
            survival_prob *= 1 - isolation_prob * is_internal
            is_right = (
                np.take_along_axis(rows, self.feature[node], axis=1) > self.cut[node]
            )
            node = self.child[node] + is_right
        return length + survival_prob * self.remaining[node]
