"""Gradient-boosted trees that are small enough to be applied inside any task."""

from dataclasses import dataclass, replace

import numpy as np

from tillwatch.llm.arrays import sigmoid

# Features are bytes, so every value is its own histogram bin.
_BINS = 256
_SHRINKAGE, _RIDGE = 0.3, 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Oblivious trees: all nodes of a level ask whether the same feature exceeds the same cut."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls, rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 5
    ) -> "BoostedTrees":
        """Newton boosting of the logistic loss."""
        width = rows.shape[1]
        cells, columns = np.unique(rows + np.arange(width) * _BINS, return_inverse=True)
        columns = columns.reshape(rows.shape)
        rows_before = cells // _BINS
        margins = np.zeros(len(rows))
        splits = []
        leaves = []
        for _ in range(trees):
            chances = sigmoid(margins)
            residuals, curvatures, leaf = (
                labels - chances,
                chances * (1 - chances),
                np.zeros(len(rows), np.int64),
            )
            weights = [np.repeat(values, width) for values in (residuals, curvatures)]
            for level in range(depth):
                slots = (leaf[:, None] * len(cells) + columns).reshape(-1)
                sums = np.stack(
                    [np.bincount(slots, each, len(cells) << level) for each in weights]
                )
                # A running sum over all cells has passed through a leaf's total once for every earlier feature.
                running = sums.reshape(2, -1, len(cells)).cumsum(axis=2)
                total = running[:, :, -1:] / width
                left = running - total * rows_before
                gains = sum(
                    side[0] ** 2 / (side[1] + _RIDGE) for side in (left, total - left)
                ).sum(axis=0)
                feature, cut = divmod(cells[gains.argmax()], _BINS)
                leaf |= (rows[:, feature] > cut).astype(np.int64) << level
                splits.append((feature, cut))
            pull, mass = (
                np.bincount(leaf, values, 1 << depth)
                for values in (residuals, curvatures)
            )
            leaves.append(_SHRINKAGE * pull / (mass + _RIDGE))
            margins += leaves[-1][leaf]
        return cls(*np.array(splits).T.reshape(2, trees, depth), np.array(leaves))

    def calibrated(self, rows: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Platt scaling on rows that the trees have not seen, with smoothed targets."""
        positives = labels.sum()
        targets = np.where(
            labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
        )
        inputs = np.column_stack([self._margins(rows), np.ones(len(rows))])
        line = np.zeros(2)
        for _ in range(25):
            chances = sigmoid(inputs @ line)
            curvature = (inputs.T * chances * (1 - chances)) @ inputs + np.eye(2) * 1e-6
            line += np.linalg.solve(curvature, inputs.T @ (targets - chances))
        return replace(self, slope=line[0], intercept=line[1])

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * self._margins(rows) + self.intercept)

    def _margins(self, rows: np.ndarray) -> np.ndarray:
        margins = np.zeros(len(rows))
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            margins += leaves[(rows[:, features] > cuts) @ (1 << np.arange(len(cuts)))]
        return margins
