"""Real AdaBoost with exact decision stumps, chosen from all observed values, not only bin edges.

A feature can have billions of distinct values, so the split search uses branch and bound instead
of enumerating them. Each pass sums the class weights per value range. Gini impurity is concave, so
the cumulative sums at a range's endpoints bound the impurity of every threshold inside it, and
only ranges that could contain the best threshold are subdivided.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickspark.functions.clicks import is_labelled
from clickspark.ml.blocks import RowBlocks, repartition_by_hash
from clickspark.ml.boosting import class_log_odds
from clickspark.schema import LABEL
from clickspark.sources.tables import create_small_df

_SCHEMA = "round_no int, feature string, threshold bigint, left_value double, right_value double"
_NULL_SENTINEL = -1
_TIE_TOLERANCE = 1e-12
_NEW_THRESHOLDS_PER_PASS = 8192
_MAX_THRESHOLDS = 32_768
_INT64_LIMITS = np.iinfo(np.int64)


class _Stump(NamedTuple):
    input: int
    threshold: int
    left_value: float
    right_value: float


class _RangeStats(NamedTuple):
    """Class weights and the observed minimum and maximum for each value range of one feature."""

    weights: np.ndarray
    least: np.ndarray
    greatest: np.ndarray


def exact_adaboost(
    clicks: DataFrame, inputs: Sequence[str], rounds: int, key: str = "row_no"
) -> DataFrame:
    """Fit AdaBoost and return each round's split (``feature <= threshold``) and leaf values.

    Features must be integers; nulls are treated as -1. Ties go to the earlier feature, then to the
    smaller threshold. The result is empty if no feature has at least two distinct values.
    """
    rows = (
        clicks.filter(is_labelled())
        .select(key, *inputs, LABEL)
        .fillna(_NULL_SENTINEL, list(inputs))
    )
    n_rows = rows.count()
    stumps = (
        _fit_stumps(repartition_by_hash(rows, n_rows, key), inputs, rounds)
        if n_rows
        else []
    )
    records = [
        (round_no, inputs[stump.input], *stump[1:])
        for round_no, stump in enumerate(stumps, start=1)
    ]
    return create_small_df(clicks.sparkSession, records, _SCHEMA)


def _fit_stumps(rows: DataFrame, inputs: Sequence[str], rounds: int) -> list[_Stump]:
    stumps: list[_Stump] = []
    empty_cuts = [np.empty(0, np.int64)] * len(inputs)
    cuts = empty_cuts
    with RowBlocks(rows, partial(_encode_block, inputs)) as blocks:
        while len(stumps) < rounds:
            search = _SplitSearch(
                blocks.total(partial(_compute_range_stats, stumps, cuts), _merge)
            )
            if search.undecided.any():
                cuts = search.refine(cuts)
            elif search.stump is None:
                break
            else:
                stumps.append(search.stump)
                # Reuse this round's cut points, as they usually speed up the next round's search.
                cuts = cuts if sum(map(len, cuts)) <= _MAX_THRESHOLDS else empty_cuts
    return stumps


class _SplitSearch:
    """Finds the best ``stump`` at a range boundary and the ranges that may contain a better one."""

    def __init__(self, range_stats: Sequence[_RangeStats]) -> None:
        non_empty = [
            _RangeStats(*(a[..., r.least <= r.greatest] for a in r))
            for r in range_stats
        ]
        weights, self._least, self._greatest = (
            np.concatenate(a, axis=-1) for a in zip(*non_empty)
        )
        self._input = np.repeat(
            np.arange(len(non_empty)), [len(r.least) for r in non_empty]
        )
        prefix_sum = np.hstack([r.weights.cumsum(axis=1) for r in non_empty])
        suffix_sum = np.hstack(
            [r.weights[:, ::-1].cumsum(axis=1)[:, ::-1] for r in non_empty]
        )
        sum_before = prefix_sum - weights
        sum_after = suffix_sum - weights

        is_last = np.append(self._input[1:] != self._input[:-1], True)
        boundary_gini = np.where(
            is_last, np.inf, _weighted_gini(*prefix_sum) + _weighted_gini(*sum_after)
        )
        tolerance = _TIE_TOLERANCE * suffix_sum[:, 0].sum()
        min_gini = boundary_gini.min()
        best_idx = np.argmax(boundary_gini <= min_gini + tolerance)
        self.stump = None
        if np.isfinite(min_gini):
            leaf_values = (
                float(class_log_odds(*side[:, best_idx]) / 2)
                for side in (prefix_sum, sum_after)
            )
            self.stump = _Stump(
                int(self._input[best_idx]), int(self._greatest[best_idx]), *leaf_values
            )

        # Lower-bound a range's impurity using the four corner cases, where each class's weight in
        # the range falls entirely on one side of the split.
        assignments = [(sum_before, suffix_sum), (prefix_sum, sum_after)]
        corner_gini = [
            _weighted_gini(left_0[0], left_1[1])
            + _weighted_gini(right_0[0], right_1[1])
            for left_0, right_0 in assignments
            for left_1, right_1 in assignments
        ]
        wins_ties = np.arange(len(boundary_gini)) <= best_idx
        may_improve = np.min(corner_gini, axis=0) <= min_gini + np.where(
            wins_ties, tolerance, -tolerance
        )
        self.undecided = may_improve & (self._least < self._greatest)

    def refine(self, cuts: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Add evenly spaced cut points to undecided ranges, deferring any over the pass limit."""
        range_indices = np.flatnonzero(self.undecided)[: _NEW_THRESHOLDS_PER_PASS // 2]
        cuts_per_range = _NEW_THRESHOLDS_PER_PASS // len(range_indices)
        cuts_by_feature = [[existing] for existing in cuts]
        for idx in range_indices:
            low = int(self._least[idx])
            high = int(self._greatest[idx])
            new_cuts = range(
                low, high, (high - low + cuts_per_range - 1) // cuts_per_range
            )
            cuts_by_feature[self._input[idx]].append(np.fromiter(new_cuts, np.int64))
        return [np.unique(np.concatenate(parts)) for parts in cuts_by_feature]


def _weighted_gini(negative: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """Return the Gini impurity of one side of a split, multiplied by its total weight."""
    return (
        2 * negative * positive / np.maximum(negative + positive, np.finfo(float).tiny)
    )


class _EncodedColumn(NamedTuple):
    """A block's dictionary-encoded feature: distinct ``values`` and each row's index into them."""

    values: np.ndarray
    places: np.ndarray


def _encode_block(
    inputs: Sequence[str], rows: pa.Table
) -> tuple[list[_EncodedColumn], np.ndarray]:
    columns = []
    for name in inputs:
        values, indices = np.unique(
            rows[name].to_numpy().astype(np.int64), return_inverse=True
        )
        columns.append(
            _EncodedColumn(values, indices.astype(np.min_scalar_type(len(values))))
        )
    return columns, rows[LABEL].to_numpy().astype(bool)


def _compute_range_stats(
    stumps: Sequence[_Stump],
    cuts: Sequence[np.ndarray],
    block: tuple[list[_EncodedColumn], np.ndarray],
) -> list[_RangeStats]:
    columns, labels = block
    contributions = [np.zeros(len(column.values)) for column in columns]
    for feature_idx, threshold, left, right in stumps:
        contributions[feature_idx] += np.where(
            columns[feature_idx].values <= threshold, left, right
        )
    score = sum(
        contribution[column.places]
        for contribution, column in zip(contributions, columns)
    )
    sample_weight = np.exp(np.where(labels, -score, score))
    class_weights = (sample_weight * ~labels, sample_weight * labels)

    range_stats = []
    for (values, indices), edges in zip(columns, cuts):
        range_ids, n_ranges = np.searchsorted(edges, values), len(edges) + 1
        weights = [
            np.bincount(range_ids, np.bincount(indices, w), n_ranges)
            for w in class_weights
        ]
        mins = np.full(n_ranges, _INT64_LIMITS.max)
        maxes = np.full(n_ranges, _INT64_LIMITS.min)
        np.minimum.at(mins, range_ids, values)
        np.maximum.at(maxes, range_ids, values)
        range_stats.append(_RangeStats(np.array(weights), mins, maxes))
    return range_stats


def _merge(
    first: Sequence[_RangeStats], second: Sequence[_RangeStats]
) -> list[_RangeStats]:
    return [
        _RangeStats(
            a.weights + b.weights,
            np.minimum(a.least, b.least),
            np.maximum(a.greatest, b.greatest),
        )
        for a, b in zip(first, second)
    ]
