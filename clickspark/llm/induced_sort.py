"""Build a shard's suffix and longest common prefix (LCP) arrays by external-memory induced sorting.

Implements the algorithm of Bingmann, Fischer and Osipov (2013) over batches of suffixes. A suffix
is *S-type* if it is smaller than the next suffix and *L-type* otherwise. An *LMS* (leftmost S-type)
suffix, called a "valley" in method and attribute names, is an S-type suffix preceded by an L-type
one. Given the sorted LMS suffixes, an ascending pass induces the order of all L-type suffixes and
a descending pass that of all S-type suffixes. Each pass pops (key, position, LCP) tuples from a
disk-backed priority queue and pushes the tuples of the suffixes one position earlier.

The LMS suffixes are ordered by recursively sorting a reduced text, at most half as long, with one
symbol per LMS substring (the span from one LMS position to the next).
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np

from clickspark.llm.arrays import run_start_mask
from clickspark.llm.spill import BucketQueue, SpillStore, PagedArray

# Row indices in a tuple batch. KEY is twice the suffix's first symbol, plus 1 if it is S-type.
# COMMON is the LCP with the previous suffix.
KEY, POSITION, COMMON = range(3)
TupleBatches = Iterator[np.ndarray]

_UNKNOWN = -1
_WORKING_BYTES_PER_TUPLE = 1024
_BUCKETS_PER_BATCH = 4


class SuffixSorter:
    """Suffix sorter that uses about ``memory_bytes`` of memory and spills to ``folder``."""

    def __init__(self, folder: str, memory_bytes: int) -> None:
        self.texts = SpillStore(folder, memory_bytes // 2)
        self.tuples = SpillStore(folder, memory_bytes // 2)
        self.batch = max(16, memory_bytes // _WORKING_BYTES_PER_TUPLE)

    def sort(self, symbols: PagedArray, cap: int) -> TupleBatches:
        """Yield all suffixes in descending order, each with its LCP with the previous suffix.

        Symbols must be non-negative integers. LCP values are capped at ``cap``.
        """
        if len(symbols):
            level = _RecursionLevel(self, symbols, cap)
            yield from level.induce(level.sorted_valleys(), with_common=True)


class _RecursionLevel:
    """Induced sorting state for the text at one recursion level."""

    def __init__(self, sorter: SuffixSorter, symbols: PagedArray, cap: int) -> None:
        self.sorter = sorter
        self.cap = cap
        self.length = len(symbols)
        self.top = (
            2 * max(int(chunk.max()) for _, chunk in symbols.pieces(sorter.batch)) + 1
        )
        self.number = np.int32 if max(self.top, self.length + cap) < 2**30 else np.int64
        self.keys = PagedArray(sorter.texts, self._classify(symbols))
        self.valleys = PagedArray(sorter.texts, self._find_valleys())
        # Give each sampled key its own bucket so that the multi-key buckets in between stay small.
        n_samples = _BUCKETS_PER_BATCH * self.length // sorter.batch
        sampled_keys = self.keys.take(
            np.random.default_rng(0).integers(self.length, size=n_samples)
        )
        self.sampled = np.unique(sampled_keys).astype(np.int64)

    def sorted_valleys(self) -> TupleBatches:
        """Yield the LMS suffixes in ascending order, with their LCP values."""
        ranks, all_distinct = self._name_stretches()
        if all_distinct:
            chunks = ranks.pieces(self.sorter.batch)
            ranked = (
                np.stack([r, np.arange(start, start + len(r)), 0 * r])
                for start, r in chunks
            )
            reduced_suffixes = self._by_unique_key(ranked, len(ranks))
        else:
            reduced_suffixes = self._reverse(self.sorter.sort(ranks, self.cap // 2 + 1))
        del ranks
        prev_position = self.length
        for _, lms_idx, reduced_lcp in reduced_suffixes:
            positions = self.valleys.take(lms_idx)
            min_lcp = self.valleys.take(lms_idx + reduced_lcp) - positions
            lcp = self._compare(
                positions, np.append(prev_position, positions[:-1]), min_lcp
            )
            prev_position = positions[-1]
            yield self._tuples(self.keys.take(positions), positions, lcp)

    def induce(self, lms_batches: TupleBatches, with_common: bool) -> TupleBatches:
        """Return all suffixes in the descending order induced by ``lms_batches``.

        The result is fully sorted only if the LMS suffixes are.
        """
        last_position = np.array([self.length - 1])
        final_suffix = self._tuples(self.keys.take(last_position), last_position, [0])
        ascending = self._sweep([[final_suffix], lms_batches], False, with_common)
        l_type = self._reverse(t.compress(t[KEY] & 1 == 0, axis=1) for t in ascending)
        return map(
            self._mirror, self._sweep([map(self._mirror, l_type)], True, with_common)
        )

    def _sweep(
        self, seeds: list[Iterable], mirrored: bool, with_common: bool
    ) -> TupleBatches:
        """Run one induction pass, yielding the seeds and induced even-key suffixes in key order.

        The descending pass runs the same logic on ``mirrored`` keys.
        """
        sampled_keys = self.top - self.sampled if mirrored else self.sampled
        boundaries = np.unique(
            np.concatenate([[0, self.top + 1], sampled_keys, sampled_keys + 1])
        )
        queue = BucketQueue(self.sorter.tuples, boundaries.astype(self.number))
        for tuples in (tuples for source in seeds for tuples in source):
            queue.push(tuples)

        def find_induced(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            keys = self.keys.take(positions - 1)
            keys = self.top - keys if mirrored else keys
            inducers = np.flatnonzero((keys & 1 == 0) & (positions > 0))
            return inducers, keys[inducers]

        prev_tuple = np.array([-2, 0, 0])
        while bucket := queue.lowest():
            if len(bucket) == 1:
                tuples, min_pending_key = queue.pop(self.sorter.batch), bucket.start
            else:
                tuples, min_pending_key = (
                    self._complete(queue.pop(), bucket, find_induced),
                    bucket.stop,
                )
            inducers, keys = find_induced(tuples[POSITION])
            order = _stable_argsort(keys)[np.count_nonzero(keys < min_pending_key) :]
            inducers, keys = inducers[order], keys[order]
            lcp = np.full(len(keys), _UNKNOWN, self.number)
            if with_common:
                self._settle_common(tuples, prev_tuple)
                prev_tuple = tuples[:, -1].copy()
                repeat_idx = np.flatnonzero(keys[1:] == keys[:-1]) + 1
                ranges = inducers[repeat_idx - 1] + 1, inducers[repeat_idx] + 1
                lcp[repeat_idx] = np.minimum(
                    _range_minima(tuples[COMMON], *ranges) + 1, self.cap
                )
            queue.push(self._tuples(keys, tuples[POSITION][inducers] - 1, lcp))
            yield tuples

    def _complete(
        self, tuples: np.ndarray, bucket: range, find_induced: Callable
    ) -> np.ndarray:
        """Sort a multi-key bucket, including the suffixes it induces into its own key range.

        Induced suffixes sort after queued suffixes with the same key. Ties between them are broken
        by the rank of their inducers, using pointer doubling to resolve whole chains at once.
        """
        chain, parent_batches, offset = [tuples], [], 0
        while chain[-1].size:
            inducers, keys = find_induced(chain[-1][POSITION])
            inducers = inducers[keys < bucket.stop]
            keys = keys[keys < bucket.stop]
            parent_batches.append(offset + inducers)
            offset += chain[-1].shape[1]
            unknown_lcp = np.full(len(keys), _UNKNOWN)
            chain.append(
                self._tuples(keys, chain[-1][POSITION][inducers] - 1, unknown_lcp)
            )
        n_queued = tuples.shape[1]
        tuples = np.concatenate(chain, axis=1)
        order = _stable_argsort(tuples[KEY] - bucket.start)

        induced_slots = np.flatnonzero(order >= n_queued)
        parent = np.concatenate([np.arange(n_queued), *parent_batches])
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        sort_keys = tuples[KEY][order[induced_slots]]
        while not (is_run_start := run_start_mask(sort_keys)).all():
            induced_idx = order[induced_slots]
            rank[induced_idx] = np.maximum.accumulate(induced_slots * is_run_start)
            sort_keys = rank[induced_idx] * len(order) + rank[parent[induced_idx]]
            refined_order = sort_keys.argsort()
            order[induced_slots], sort_keys = (
                induced_idx[refined_order],
                sort_keys[refined_order],
            )
            parent[induced_idx] = parent[parent[induced_idx]]
        return tuples.take(order, axis=1)

    def _settle_common(self, tuples: np.ndarray, prev_tuple: np.ndarray) -> None:
        """Fill in the LCP values that could not be induced by comparing the suffixes directly."""
        keys, positions, lcp = tuples
        prev_keys = np.append(prev_tuple[KEY], keys[:-1])
        key_starts = np.flatnonzero(keys != prev_keys)
        lcp[key_starts] = np.where(
            keys[key_starts] >> 1 == prev_keys[key_starts] >> 1, _UNKNOWN, 0
        )
        unknown_idx = np.flatnonzero(lcp == _UNKNOWN)
        prev_positions = np.where(
            unknown_idx > 0, positions[unknown_idx - 1], prev_tuple[POSITION]
        )
        lcp[unknown_idx] = self._compare(
            positions[unknown_idx], prev_positions, np.ones_like(unknown_idx)
        )

    def _compare(
        self, left: np.ndarray, right: np.ndarray, min_lcp: np.ndarray
    ) -> np.ndarray:
        """Return the capped LCP of suffix pairs known to share at least ``min_lcp`` symbols."""
        max_lcp = np.minimum(self.cap, self.length - np.maximum(left, right))
        lcp, width = np.minimum(min_lcp, max_lcp), 1
        active = np.flatnonzero(lcp < max_lcp)
        while len(active):
            offsets = np.arange(width)[:, None] + lcp[active]
            left_keys, right_keys = (
                self.keys.take(side[active] + offsets) for side in (left, right)
            )
            n_matched = np.logical_and.accumulate((left_keys ^ right_keys) <= 1).sum(
                axis=0
            )
            lcp[active] += n_matched
            active = active[(n_matched == width) & (lcp[active] < max_lcp[active])]
            width = min(2 * width, 1 + self.sorter.batch // (1 + len(active)))
        return np.minimum(lcp, max_lcp)

    def _name_stretches(self) -> tuple[PagedArray, bool]:
        """Return the rank of each LMS substring and whether all ranks are distinct."""
        n_distinct = 0

        def iter_unsorted_lms() -> TupleBatches:
            for _, positions in self.valleys.pieces(self.sorter.batch):
                order = _stable_argsort(keys := self.keys.take(positions))
                yield self._tuples(keys[order], positions[order], 0 * positions)

        def iter_ranked_lms() -> TupleBatches:
            nonlocal n_distinct
            prev_position = self.length
            for keys, positions, _ in self.induce(
                iter_unsorted_lms(), with_common=False
            ):
                s_positions = positions[keys & 1 == 1]
                lms_positions = s_positions[self.keys.take(s_positions - 1) & 1 == 0]
                if len(lms_positions):
                    is_duplicate = self._same_stretch(
                        lms_positions, np.append(prev_position, lms_positions[:-1])
                    )
                    ranks = n_distinct + np.cumsum(~is_duplicate)
                    n_distinct, prev_position = int(ranks[-1]), lms_positions[-1]
                    yield self._tuples(lms_positions, ranks)

        in_text_order = self._by_unique_key(iter_ranked_lms(), self.length)
        ranks = PagedArray(
            self.sorter.texts, (n_distinct - ranks for _, ranks in in_text_order)
        )
        return ranks, n_distinct == len(ranks)

    def _same_stretch(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether the LMS substrings starting at each pair of positions are equal."""
        is_same = np.zeros(len(left), bool)
        active = np.arange(len(left))
        prev_is_l_type = np.zeros(len(left), bool)
        while len(active):
            keys = self.keys.take(left)
            keys_match = (keys == self.keys.take(right)) & (
                np.maximum(left, right) < self.length
            )
            at_next_lms = prev_is_l_type & (keys & 1 == 1)
            is_same[active[keys_match & at_next_lms]] = True
            pending = np.flatnonzero(keys_match & ~at_next_lms)
            active = active[pending]
            left = left[pending] + 1
            right = right[pending] + 1
            prev_is_l_type = keys[pending] & 1 == 0
        return is_same

    def _classify(self, symbols: PagedArray) -> Iterator[np.ndarray]:
        """Yield each position's key. A run of equal symbols is S-type if a greater one follows."""
        stack, next_key = [], -2
        for _, chunk in symbols.pieces(self.sorter.batch, backwards=True):
            diffs = np.diff(chunk.astype(self.number), append=next_key >> 1)
            diffs[-1] = diffs[-1] or (1 if next_key & 1 else -1)
            run_ends = np.flatnonzero(diffs)
            is_s_type = np.repeat(diffs[run_ends] > 0, np.diff(run_ends, prepend=-1))
            keys = 2 * chunk.astype(np.min_scalar_type(self.top + 1)) + is_s_type
            stack.append(self.sorter.tuples.put(keys))
            next_key = int(keys[0])
        while stack:
            yield stack.pop().read()

    def _find_valleys(self) -> Iterator[np.ndarray]:
        prev_is_s_type = True
        for start, keys in self.keys.pieces(self.sorter.batch):
            is_s_type = keys & 1 == 1
            lms_offsets = np.flatnonzero(
                is_s_type & ~np.append(prev_is_s_type, is_s_type[:-1])
            )
            prev_is_s_type = is_s_type[-1]
            yield (start + lms_offsets).astype(self.number)

    def _by_unique_key(self, batches: TupleBatches, n_keys: int) -> TupleBatches:
        """Bucket-sort tuples whose keys are distinct and less than ``n_keys``."""
        step = self.sorter.batch
        queue = BucketQueue(self.sorter.tuples, np.arange(0, n_keys + step, step))
        for tuples in batches:
            queue.push(tuples.take(_stable_argsort(tuples[KEY]), axis=1))
        while queue.lowest():
            tuples = queue.pop()
            yield tuples.take(_stable_argsort(tuples[KEY]), axis=1)

    def _reverse(self, batches: TupleBatches) -> TupleBatches:
        """Reverse the tuples, shifting LCP values so each still refers to the previous suffix."""
        stack = [self.sorter.tuples.put(tuples) for tuples in batches if tuples.size]
        carry_lcp = 0
        while stack:
            keys, positions, lcp = stack.pop().read()[:, ::-1]
            yield self._tuples(keys, positions, np.append(carry_lcp, lcp[:-1]))
            carry_lcp = lcp[-1]

    def _mirror(self, tuples: np.ndarray) -> np.ndarray:
        np.subtract(self.top, tuples[KEY], out=tuples[KEY])
        return tuples

    def _tuples(self, *rows: np.ndarray) -> np.ndarray:
        return np.array(rows, self.number)


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort, using radix sort for small keys and packed (key, index) otherwise."""
    if keys.max(initial=0) < 2**16:
        return keys.astype(np.uint16).argsort(kind="stable")
    bits = len(keys).bit_length()
    return np.sort(keys.astype(np.int64) << bits | np.arange(len(keys))) & (
        (1 << bits) - 1
    )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries over non-negative ``values`` using a sparse table."""
    levels = np.frexp(stops - starts)[1].astype(np.int64) - 1
    table = np.empty(
        (levels.max(initial=0) + 1, len(values)), np.min_scalar_type(values.max())
    )
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        n_windows = len(values) - (1 << level) + 1
        prev_row = table[level - 1]
        np.minimum(
            prev_row[:n_windows],
            prev_row[half : half + n_windows],
            out=table[level, :n_windows],
        )
    row_offsets = levels * len(values)
    minima = np.minimum(
        table.take(row_offsets + starts),
        table.take(row_offsets + stops - (1 << levels)),
    )
    return minima.astype(values.dtype)
