"""Segment texts by minimizer so that identical windows can be grouped together.

A window's anchor is its minimizer: the short n-gram with the smallest hash (Schleimer, Wilkerson
and Aiken, 2003). It depends only on the window's bytes, so identical windows share an anchor.
"""

from typing import NamedTuple

import numpy as np

from clickspark.llm.arrays import run_start_mask, run_offsets

MAX_WINDOWS_PER_SEGMENT = 2048

_WORD_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_MASK = np.uint64(2**32 - 1)
_WINDOWS_PER_BATCH = 1 << 15


class Segments(NamedTuple):
    """Runs of windows that share an ``anchor`` and begin at offsets ``[start, stop)`` of a text.

    A segment can contain duplicate windows only if its anchor ``recurs`` within it.
    """

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def split_segments(data: np.ndarray, offsets: np.ndarray, window_size: int) -> Segments:
    """Group the sliding windows of concatenated texts into segments. No window spans two texts."""
    data = np.concatenate([data, np.zeros(window_size, np.uint8)])
    batch_results = [
        _find_anchor_changes(
            data[batch_start : batch_start + _WINDOWS_PER_BATCH + window_size - 1],
            batch_start,
            window_size,
        )
        for batch_start in range(0, int(offsets[-1]) + 1, _WINDOWS_PER_BATCH)
    ]
    change_points, anchor_positions, anchors = map(np.concatenate, zip(*batch_results))
    run_bounds = run_offsets(anchors)
    recurs = anchor_positions[run_bounds[:-1]] != anchor_positions[run_bounds[1:] - 1]
    change_points, anchors = change_points[run_bounds[:-1]], anchors[
        run_bounds[:-1]
    ].view(np.int64)

    window_limits = np.maximum(offsets[:-1], offsets[1:] - window_size + 1)
    long_runs = np.flatnonzero(
        np.diff(change_points, append=len(data)) > MAX_WINDOWS_PER_SEGMENT
    )
    run_ends = np.append(change_points[1:], len(data))
    long_run_splits = [
        np.arange(change_points[i], run_ends[i], MAX_WINDOWS_PER_SEGMENT)
        for i in long_runs
    ]
    boundaries = np.sort(
        np.concatenate([change_points, offsets, window_limits, *long_run_splits])
    )
    boundaries = boundaries[run_start_mask(boundaries) & (boundaries <= offsets[-1])]
    text_idx = offsets.searchsorted(boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < window_limits[text_idx]
    text_idx = text_idx[in_bounds]
    start = boundaries[:-1][in_bounds]
    stop = boundaries[1:][in_bounds]
    run_idx = change_points.searchsorted(start, "right") - 1
    return Segments(
        text_idx,
        start - offsets[text_idx],
        stop - offsets[text_idx],
        anchors[run_idx],
        recurs[run_idx],
    )


def gram_hashes(data: np.ndarray, gram_size: int) -> np.ndarray:
    """Return a 64-bit hash of the byte n-gram at each offset. ``gram_size`` must be at least 8."""
    span = _WORD_BYTES
    hashes = (
        np.ndarray(len(data) - span + 1, "<u8", data, strides=(1,)) * _HASH_MULTIPLIER
    )
    while step := min(span, gram_size - span):
        hashes ^= hashes >> 32
        hashes = hashes[:-step] * _HASH_MULTIPLIER + hashes[step:]
        span = span + step
    return hashes


def _find_anchor_changes(
    data: np.ndarray, base_offset: int, window_size: int
) -> tuple[np.ndarray, ...]:
    """Return the window offsets where the anchor changes, and each anchor's position and hash."""
    gram_size = _WORD_BYTES
    while 6 * gram_size <= window_size:
        gram_size *= 2
    hashes = gram_hashes(data, gram_size)
    minimizers = hashes & ~_LOW_32_MASK | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span <= window_size - gram_size:
        step = min(span, window_size - gram_size + 1 - span)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span = span + step
    change_points = np.flatnonzero(run_start_mask(minimizers))
    anchor_positions = (minimizers[change_points] & _LOW_32_MASK).astype(np.int64)
    return (
        base_offset + change_points,
        base_offset + anchor_positions,
        hashes[anchor_positions],
    )
