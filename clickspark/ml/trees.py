"""Decision trees over binned features. ``codes`` holds bin indices, shaped (features, rows)."""

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

# Up to this many splits, evaluating each on all rows is faster than traversing the tree per row.
_MAX_FULL_SCAN_SPLITS = 63


@dataclass(frozen=True)
class Tree:
    """A binary tree in which split ``i`` creates nodes ``2i + 1`` and ``2i + 2``; 0 is the root.

    ``splits`` has one (node, feature, threshold bin) row per split; samples above the threshold go
    right. A categorical split instead has an entry in ``right_levels``, with one flag per level.
    ``values`` has one value per node.
    """

    splits: np.ndarray = field(default_factory=lambda: np.empty((0, 3), np.int32))
    values: np.ndarray = field(default_factory=lambda: np.zeros(1))
    right_levels: dict[int, np.ndarray] = field(default_factory=dict)

    def predict(self, codes: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        if len(self.splits) <= _MAX_FULL_SCAN_SPLITS or self.right_levels:
            return take_unchecked(self.values, self.leaves(codes))
        nodes, features, bins = self.splits.T
        n_nodes, n_rows = len(self.values), codes.shape[1]
        node_ids = np.arange(n_nodes)
        top_splits = self.splits[:_MAX_FULL_SCAN_SPLITS]
        row_nodes = Tree(top_splits, node_ids[: 2 * len(top_splits) + 1]).predict(codes)
        # Below the top splits, advance all rows one level at a time; a leaf points to itself.
        left_child = node_ids.copy()
        offsets = np.zeros(n_nodes, int)
        thresholds = np.full(n_nodes, 255, np.uint8)
        left_child[nodes], offsets[nodes], thresholds[nodes] = (
            node_ids[1::2],
            features * n_rows,
            bins,
        )
        flat_codes = codes.ravel()
        row_ids = np.arange(n_rows)
        frontier = node_ids[: 2 * len(top_splits) + 1]
        frontier = np.delete(frontier, top_splits[:, 0])
        while len(next_left := left_child[frontier][left_child[frontier] != frontier]):
            row_nodes = take_unchecked(left_child, row_nodes) + (
                take_unchecked(flat_codes, take_unchecked(offsets, row_nodes) + row_ids)
                > take_unchecked(thresholds, row_nodes)
            )
            frontier = np.append(next_left, next_left + 1)
        return take_unchecked(self.values, row_nodes)

    def leaves(self, codes: np.ndarray) -> np.ndarray:
        """Return the leaf node index for each row."""
        return self.marks(codes, range(2 * len(self.splits) + 1))

    def marks(self, codes: np.ndarray, node_tags: Sequence[int]) -> np.ndarray:
        """Return the tag of each row's leaf, given a small non-negative integer tag per node.

        Splits are evaluated bottom-up, each as a vectorized selection between its children's tags
        for all rows. A split whose children have the same tag is skipped.
        """
        tags = list(node_tags)
        dtype = np.min_scalar_type(max(node_tags))
        for split_idx, (node, feature_idx, threshold) in reversed(
            list(enumerate(self.splits.tolist()))
        ):
            right, left = tags.pop(), tags.pop()
            delta = right - left
            is_scalar = isinstance(delta, int)
            if is_scalar and not delta:
                tags[node] = left
                continue
            if split_idx in self.right_levels:
                lookup_table = self.right_levels[split_idx].tobytes().ljust(256, b"\0")
                selected = np.frombuffer(
                    bytearray(codes[feature_idx].data).translate(lookup_table), np.uint8
                )
            else:
                selected = (codes[feature_idx] > threshold).view(np.uint8)
            tags[node] = selected = selected.astype(dtype, copy=False)
            if not is_scalar or delta != 1:
                selected *= delta % 256**dtype.itemsize if is_scalar else delta
            selected += left
        (row_tags,) = tags
        return (
            np.full(codes.shape[1], row_tags, dtype)
            if isinstance(row_tags, int)
            else row_tags
        )


def take_unchecked(
    values: np.ndarray, indices: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """Like ``take``, for indices known to be valid. Bounds checks cost more than the lookup."""
    return values.take(indices, axis, mode="wrap")
