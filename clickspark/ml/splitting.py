"""Find tree splits from histograms aggregated by Spark over all rows.

A histogram has shape (statistics, leaves, bins). The statistics are the gradient sum, the Hessian
(weight) sum and, if a minimum leaf size is set, the row count.
"""

import heapq
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from clickspark.ml.binning import InputBins
from clickspark.ml.trees import Tree

GRADIENT, WEIGHT, ROWS = range(3)
_EPSILON = 1e-100


@dataclass(frozen=True)
class LeafParams:
    """Leaf constraints and regularization for a boosted tree (Chen and Guestrin, 2016)."""

    l1: float = 0.0
    l2: float = 1.0
    max_step: float | None = None
    min_weight: float = 1.0
    min_rows: int = 0
    max_leaves: int | None = None

    def step(self, sums: np.ndarray) -> np.ndarray:
        """Return the leaf value that minimizes the regularized loss."""
        abs_grad, hess = self._penalised(sums)
        return -np.sign(sums[GRADIENT]) * np.minimum(
            abs_grad / hess, self.max_step or np.inf
        )

    def benefit(self, sums: np.ndarray) -> np.ndarray:
        """Return twice the loss reduction achieved by ``step``."""
        abs_grad, hess = self._penalised(sums)
        if self.max_step is None:
            return abs_grad * abs_grad / hess
        step_size = np.minimum(abs_grad / hess, self.max_step)
        return step_size * (2 * abs_grad - step_size * hess)

    def allows(self, sums: np.ndarray) -> np.ndarray:
        """Return whether each leaf satisfies ``min_weight`` and ``min_rows``."""
        has_min_weight = sums[WEIGHT] >= max(self.min_weight, _EPSILON)
        return (
            has_min_weight & (sums[ROWS] >= self.min_rows)
            if self.min_rows
            else has_min_weight
        )

    def _penalised(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.maximum(np.abs(sums[GRADIENT]) - self.l1, 0), sums[WEIGHT] + (
            self.l2 + _EPSILON
        )


class Split(NamedTuple):
    """The best split of a leaf. ``sides`` holds the statistics of the left and right children."""

    gain: float
    input: int
    bin: int
    right_levels: np.ndarray | None
    sides: np.ndarray


def find_best_splits(
    histogram: np.ndarray, bins: dict[int, InputBins], params: LeafParams
) -> list[Split]:
    """Find each leaf's best split, given a histogram that concatenates the features in ``bins``."""
    features = list(bins)
    offsets = np.cumsum([0, *(b.count for b in bins.values())])
    level_order = {}
    child_sums = np.empty((len(histogram), 2, *histogram.shape[1:]))
    for feature, start, stop in zip(features, offsets, offsets[1:]):
        feature_hist = histogram[..., start:stop]
        if bins[feature].categorical:
            level_order[feature] = _sort_levels_by_gradient(feature_hist, params)
            feature_hist = np.take_along_axis(
                feature_hist, level_order[feature][None], axis=2
            )
        left = np.cumsum(feature_hist, axis=2, out=child_sums[:, 0, :, start:stop])
        np.subtract(left[..., -1:], left, out=child_sums[:, 1, :, start:stop])

    scores = np.where(
        params.allows(child_sums).all(axis=0),
        params.benefit(child_sums).sum(axis=0),
        -np.inf,
    )
    leaves = np.arange(len(scores))
    best_bins = scores.argmax(axis=1)
    best_sums = child_sums[:, :, leaves, best_bins]
    gains = scores[leaves, best_bins] - params.benefit(best_sums.sum(axis=1))
    feature_positions = offsets.searchsorted(best_bins, side="right") - 1

    splits = []
    for leaf, (position, threshold) in enumerate(
        zip(feature_positions, (best_bins - offsets[feature_positions]).tolist())
    ):
        feature = features[position]
        right_levels = (
            level_order[feature][leaf].argsort() > threshold
            if feature in level_order
            else None
        )
        splits.append(
            Split(
                float(gains[leaf]),
                feature,
                threshold,
                right_levels,
                best_sums[..., leaf].T,
            )
        )
    return splits


def _sort_levels_by_gradient(histogram: np.ndarray, params: LeafParams) -> np.ndarray:
    """Sort category levels by mean gradient, so the best split is a threshold on that order.

    See Fisher (1958). The L2 penalty shrinks the means of rare levels toward the leaf mean.
    """
    totals = histogram.sum(axis=2, keepdims=True)
    prior = params.l2 * totals[GRADIENT] / (totals[WEIGHT] + _EPSILON)
    means = (histogram[GRADIENT] + prior) / (histogram[WEIGHT] + params.l2 + _EPSILON)
    return means.argsort(axis=1, kind="stable")


class GrowingTree:
    """Tree builder that adds at most one level at a time and keeps the highest-gain splits.

    Node IDs use binary heap numbering: the root is 1, and the children of n are 2n and 2n + 1.
    ``wanted`` lists the leaves whose histograms the next pass must compute, namely the smaller
    child of each new split. The tree is complete when that list is empty.
    """

    def __init__(self, max_depth: int, max_leaves: int | None) -> None:
        self._max_depth = max_depth
        self._max_leaves = max_leaves
        self._splits: dict[int, Split] = {}
        self._sums: dict[int, np.ndarray] = {}
        self._level: dict[int, np.ndarray] = {}
        self._nodes = {1: 0}
        self.leaves, self.wanted = [1], [1]

    def complete(self, computed_hists: Sequence[np.ndarray]) -> dict[int, np.ndarray]:
        """Return the histograms of all new leaves, deriving siblings by histogram subtraction."""
        parent_hists, self._level = self._level, dict(zip(self.wanted, computed_hists))
        for node_id in self.wanted:
            if node_id > 1:
                self._level[node_id ^ 1] = (
                    parent_hists[node_id // 2] - self._level[node_id]
                )
        return self._level

    def deepen(self, candidates: dict[int, Split]) -> None:
        """Apply each new leaf's candidate split if its gain is positive, up to ``max_leaves``."""
        for node_id, split in candidates.items():
            left, right = split.sides
            self._sums |= {
                node_id: left + right,
                2 * node_id: left,
                2 * node_id + 1: right,
            }
        self._regrow(
            self._splits
            | {node_id: s for node_id, s in candidates.items() if s.gain > 0}
        )
        expandable = (
            n
            for n in candidates
            if n in self._splits and n.bit_length() < self._max_depth
        )
        self.wanted = [
            2 * node_id + int(candidates[node_id].sides[:, -1].argmin())
            for node_id in expandable
        ]

    def leaf_sums(self) -> np.ndarray:
        """Return the aggregated statistics of each leaf in ``leaves``."""
        return np.array([self._sums[node_id] for node_id in self.leaves]).T

    def with_values(self, leaf_values: np.ndarray, inner: int = 0) -> Tree:
        """Build a ``Tree`` with ``leaf_values`` at the leaves and ``inner`` at internal nodes."""
        values = np.full(len(self._nodes), inner, leaf_values.dtype)
        values[[self._nodes[node_id] for node_id in self.leaves]] = leaf_values
        split_rows = [
            (self._nodes[node_id], split.input, split.bin)
            for node_id, split in self._splits.items()
        ]
        level_masks = enumerate(split.right_levels for split in self._splits.values())
        right_levels = {
            split_idx: mask for split_idx, mask in level_masks if mask is not None
        }
        return Tree(np.array(split_rows, np.int32).reshape(-1, 3), values, right_levels)

    def _regrow(self, candidates: dict[int, Split]) -> None:
        """Rebuild the tree best-first from the root, taking the highest-gain reachable split."""
        self._splits, self._nodes = {}, {1: 0}
        frontier = [(0.0, 1)] if candidates else []
        while frontier and len(self._splits) + 1 != self._max_leaves:
            _, node_id = heapq.heappop(frontier)
            self._splits[node_id] = candidates[node_id]
            for child in (2 * node_id, 2 * node_id + 1):
                self._nodes[child] = len(self._nodes)
                if child in candidates:
                    heapq.heappush(frontier, (-candidates[child].gain, child))
        self.leaves = [
            node_id for node_id in self._nodes if node_id not in self._splits
        ]
