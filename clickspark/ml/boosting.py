"""Histogram-based boosted trees, with histograms aggregated by Spark over all rows.

MLlib's booster lacks leaf regularization, a leaf limit and AdaBoost, and it runs one Spark job per
level, tree and fold. Here the models for all cross-validation folds share each pass over the data.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np

from clickspark.ml.binning import InputBins
from clickspark.ml.model import sigmoid
from clickspark.ml.splitting import (
    GRADIENT,
    WEIGHT,
    GrowingTree,
    LeafParams,
    find_best_splits,
)
from clickspark.ml.training import Block, Learner, TrainingSet
from clickspark.ml.trees import Tree, take_unchecked

MIN_CLASS_SHARE = 1e-6

# New trees are re-evaluated on every pass until this many rounds accumulate, and are then added to
# the cached scores.
_MAX_PENDING_ROUNDS = 4
_BIN_RANGE = 256
# If the root covers more than this fraction of a block, aggregate in place and give the excluded
# rows zero weight instead of filtering them out.
_DENSE_ROW_FRACTION = 0.7
# Adding and then subtracting this rounds to a multiple of 2 ** -32, which makes histogram addition
# and subtraction exact.
_ROUNDING_OFFSET = 1.5 * 2**20


@dataclass(frozen=True, kw_only=True)
class GradientBoosting(Learner):
    """Second-order gradient boosting with log loss.

    Each tree samples a ``row_share`` fraction of the rows and an ``input_share`` fraction of the
    features. Positive rows (downloads) are weighted by ``positive_weight``. Trees are trained
    sequentially, with one pass over the data per level.
    """

    averaged = False
    takes_categories = True

    max_depth: int = 3
    rate: float = 0.1
    row_share: float = 1.0
    input_share: float = 1.0
    positive_weight: float = 1.0
    leaves: LeafParams = LeafParams()

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.max_depth < 1 or not (
            0 < self.row_share <= 1 and 0 < self.input_share <= 1
        ):
            raise ValueError(
                "The depth must be positive, and shares must lie in (0, 1]"
            )

    def derivatives(self, log_odds: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return each row's gradient and Hessian (weight) at its current score."""
        prob = sigmoid(log_odds)
        positive_idx = np.flatnonzero(labels)
        grad_hess = [prob, prob * (1 - prob)]
        grad_hess[GRADIENT][positive_idx] -= 1
        for derivative in grad_hess:
            derivative[positive_idx] *= self.positive_weight
            derivative += _ROUNDING_OFFSET
            derivative -= _ROUNDING_OFFSET
        return grad_hess

    def leaf_values(self, sums: np.ndarray) -> np.ndarray:
        """Return each leaf's log-odds contribution before applying the learning rate."""
        return self.leaves.step(sums)

    def draw(self, round_idx: int, n_features: int) -> "Draw":
        """Sample the rows and features for a boosting round. All folds share the same sample."""
        rng = np.random.default_rng([self.seed, round_idx])
        features = rng.permutation(n_features)[
            : max(1, round(self.input_share * n_features))
        ]
        multiplier = rng.integers(2**32, dtype=np.uint32) | 1
        return Draw(
            sorted(features.tolist()), multiplier, int(self.row_share * (2**32 - 1))
        )

    def grow(self, data: TrainingSet, held_out: Sequence[int]) -> list[Sequence[Tree]]:
        return list(zip(*self.rounds(data, held_out)))

    def rounds(
        self, data: TrainingSet, held_out: Sequence[int]
    ) -> Iterator[list[Tree]]:
        """Yield the new trees from each boosting round, one per held-out fold."""
        pending_rounds: list[list[Tree]] = []
        with data.blocks() as blocks:
            blocks.update(partial(_init_scores, len(held_out)))
            for round_idx in range(self.trees):
                sample = self.draw(round_idx, len(data.bins))
                bins = {feature: data.bins[feature] for feature in sample.inputs}
                builders = [
                    GrowingTree(self.max_depth, self.leaves.max_leaves)
                    for _ in held_out
                ]
                while any(tree.wanted for tree in builders):
                    request = _Request.of(builders, sample, bins)
                    histogram_fn = partial(
                        _compute_histogram, self, held_out, pending_rounds, request
                    )
                    _grow_one_level(
                        builders, blocks.total(histogram_fn, np.add), bins, self.leaves
                    )
                leaf_values = (
                    self.rate * self.leaf_values(tree.leaf_sums()) for tree in builders
                )
                trees = [
                    tree.with_values(values)
                    for tree, values in zip(builders, leaf_values)
                ]
                pending_rounds.append(trees)
                yield trees
                if len(pending_rounds) == _MAX_PENDING_ROUNDS:
                    blocks.update(partial(_apply_trees, pending_rounds))
                    pending_rounds = []


@dataclass(frozen=True, kw_only=True)
class AdaBoost(GradientBoosting):
    """Real AdaBoost (Friedman, Hastie and Tibshirani, 2000), using decision stumps by default.

    With these derivatives and no regularization, split gain equals the weighted decrease in Gini
    impurity.
    """

    max_depth: int = 1
    rate: float = 1.0
    leaves: LeafParams = LeafParams(l2=0.0, min_weight=0.0)

    def derivatives(self, log_odds: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        weight = np.exp(log_odds * (0.5 - labels)) * (
            1 + (self.positive_weight - 1) * labels
        )
        return [-weight * labels, weight]

    def leaf_values(self, sums: np.ndarray) -> np.ndarray:
        return class_log_odds(sums[WEIGHT] + sums[GRADIENT], -sums[GRADIENT])


def class_log_odds(negative: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """Return the log-odds of two class weights, each floored at ``MIN_CLASS_SHARE`` of the sum."""
    floor = MIN_CLASS_SHARE * (negative + positive) + np.finfo(float).tiny
    return np.log(np.maximum(positive, floor) / np.maximum(negative, floor))


class Draw(NamedTuple):
    """The sampled feature indices (``inputs``) and row sampling parameters for a boosting round."""

    inputs: list[int]
    factor: np.uint32
    last_ticket: int

    def takes(self, sampling_keys: np.ndarray) -> np.ndarray:
        """Return a mask of sampled rows. Multiplying by a random odd number permutes the keys."""
        return sampling_keys * self.factor <= self.last_ticket


class _Request(NamedTuple):
    """Parameters sent to the tasks for one histogram pass.

    ``slots`` holds the partially built trees. The value of each requested leaf is its offset in
    the histogram, and all other nodes have the value -1.
    """

    draw: Draw
    bin_counts: list[int]
    slots: list[Tree]

    @classmethod
    def of(
        cls, trees: Sequence[GrowingTree], sample: Draw, bins: dict[int, InputBins]
    ) -> "_Request":
        offset_trees = []
        for tree in trees:
            leaf_offsets = {leaf: i * _BIN_RANGE for i, leaf in enumerate(tree.wanted)}
            values = np.array([leaf_offsets.get(leaf, -1) for leaf in tree.leaves])
            offset_dtype = np.min_scalar_type(-_BIN_RANGE * len(tree.leaves))
            offset_trees.append(tree.with_values(values.astype(offset_dtype), inner=-1))
        return cls(
            sample, [feature_bins.count for feature_bins in bins.values()], offset_trees
        )


def _grow_one_level(
    trees: Sequence[GrowingTree],
    computed_hists: np.ndarray,
    bins: dict[int, InputBins],
    params: LeafParams,
) -> None:
    """Pass each tree its requested histograms, then apply the best splits of its new leaves."""
    leaf_hists = iter(computed_hists.swapaxes(0, 1))
    new_levels = [
        tree.complete(list(islice(leaf_hists, len(tree.wanted)))) for tree in trees
    ]
    histogram = np.stack(
        [leaf_hist for level in new_levels for leaf_hist in level.values()], axis=1
    )
    best_splits = iter(find_best_splits(histogram, bins, params))
    for tree, level in zip(trees, new_levels):
        tree.deepen(dict(zip(level, best_splits)))


class _ScoredBlock(NamedTuple):
    """A block with its row counts per feature and bin, and each model's log-odds for its rows."""

    block: Block
    bin_rows: np.ndarray
    log_odds: list[np.ndarray]


def _init_scores(models: int, block: Block) -> _ScoredBlock:
    return _ScoredBlock(
        block,
        _count_rows_per_bin(block.codes),
        list(np.zeros((models, len(block.labels)))),
    )


def _count_rows_per_bin(codes: np.ndarray) -> np.ndarray:
    return np.array(
        [np.bincount(feature_codes, minlength=_BIN_RANGE) for feature_codes in codes],
        np.int32,
    )


def _apply_trees(
    rounds: Sequence[Sequence[Tree]], scored: _ScoredBlock
) -> _ScoredBlock:
    models = zip(scored.log_odds, zip(*rounds))
    return scored._replace(
        log_odds=[_update_log_odds(*model, scored.block.codes) for model in models]
    )


def _update_log_odds(
    log_odds: np.ndarray, trees: Sequence[Tree], codes: np.ndarray
) -> np.ndarray:
    return sum((tree.predict(codes) for tree in trees), log_odds)


def _compute_histogram(
    learner: GradientBoosting,
    held_out: Sequence[int],
    unsettled: Sequence[Sequence[Tree]],
    request: _Request,
    scored: _ScoredBlock,
) -> np.ndarray:
    """Compute one block's histogram for the requested leaves of all models."""
    block = scored.block
    features = request.draw.inputs
    fold_hists = []
    is_sampled = request.draw.takes(block.tickets)
    for fold, offset_tree, log_odds, *pending_trees in zip(
        held_out, request.slots, scored.log_odds, *unsettled
    ):
        requested_leaves = np.flatnonzero(offset_tree.values >= 0).tolist()
        if not requested_leaves:
            continue
        codes, labels, train_mask = (
            block.codes,
            block.labels,
            is_sampled & (block.folds != fold),
        )
        if not len(offset_tree.splits) and np.count_nonzero(
            train_mask
        ) > _DENSE_ROW_FRACTION * len(train_mask):
            excluded_idx = np.flatnonzero(~train_mask)
            offsets = None
        else:
            node_slots = np.where(
                offset_tree.values < 0,
                len(requested_leaves),
                offset_tree.values // _BIN_RANGE,
            )
            row_slots = offset_tree.marks(codes, node_slots.tolist())
            row_idx = np.flatnonzero(train_mask & (row_slots < len(requested_leaves)))
            codes, labels, log_odds = (
                take_unchecked(a, row_idx, axis=-1) for a in (codes, labels, log_odds)
            )
            excluded_idx = []
            offsets = (
                take_unchecked(row_slots, row_idx).astype(offset_tree.values.dtype)
                * _BIN_RANGE
            )

        # Pack the gradient and Hessian into a complex number to accumulate both in one pass.
        grad_hess = np.empty(len(labels), complex)
        grad_hess.real, grad_hess.imag = learner.derivatives(
            _update_log_odds(log_odds, pending_trees, codes), labels
        )
        grad_hess[excluded_idx] = 0
        sums = np.zeros((len(features), len(requested_leaves) * _BIN_RANGE), complex)
        bin_idx = np.empty(len(labels), np.intp)
        row_counts = []
        for feature_sums, feature in zip(sums, features):
            bin_idx[:] = codes[feature] if offsets is None else offsets + codes[feature]
            np.add.at(feature_sums, bin_idx, grad_hess)
            if learner.leaves.min_rows and offsets is not None:
                row_counts.append(np.bincount(bin_idx, minlength=len(feature_sums)))
        if learner.leaves.min_rows and offsets is None:
            row_counts = scored.bin_rows[features] - _count_rows_per_bin(
                take_unchecked(codes, excluded_idx, axis=1)[features]
            )
        hist = np.array(
            [sums.real, sums.imag, row_counts]
            if len(row_counts)
            else [sums.real, sums.imag]
        )
        fold_hists.append(
            hist.reshape(len(hist), len(features), len(requested_leaves), _BIN_RANGE)
        )
    feature_hists = np.concatenate(fold_hists, axis=2).swapaxes(0, 1)
    return np.concatenate(
        [h[..., :n_bins] for h, n_bins in zip(feature_hists, request.bin_counts)],
        axis=2,
    )
