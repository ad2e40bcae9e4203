"""Arrays and a priority queue that spill to shared storage when a task exceeds its memory budget."""

import uuid
import weakref
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np

from clickspark.llm.arrays import lengths_to_offsets, run_offsets
from clickspark.llm.files import resolve_filesystem


class _RunFile:
    """A spill file of concatenated arrays, deleted when this object is garbage collected."""

    def __init__(self, folder: str, arrays: list[np.ndarray]) -> None:
        self._system, dir_path = resolve_filesystem(folder)
        self._path = f"{dir_path}/{uuid.uuid4().hex}.run"
        self._system.create_dir(dir_path)
        with self._system.open_output_stream(self._path) as stream:
            weakref.finalize(self, self._system.delete_file, self._path)
            for array in arrays:
                stream.write(np.ascontiguousarray(array).ravel().view(np.uint8))

    def read(self, offset: int, size: int) -> bytes:
        with self._system.open_input_file(self._path) as file:
            return file.read_at(size, offset)


class SpillableArray:
    """An array stored either in memory or in a spill file."""

    def __init__(self, array: np.ndarray) -> None:
        self.shape = array.shape
        self.dtype = array.dtype
        self.nbytes = array.nbytes
        self.place: np.ndarray | tuple[_RunFile, int] = array

    def read(self) -> np.ndarray:
        """Return the array. Callers must not modify it."""
        if isinstance(self.place, np.ndarray):
            return self.place
        run_file, offset = self.place
        return np.frombuffer(run_file.read(offset, self.nbytes), self.dtype).reshape(
            self.shape
        )


class SpillStore:
    """Holds up to ``budget`` bytes of arrays in memory and spills to files under ``folder``."""

    def __init__(self, folder: str, budget: int) -> None:
        self.folder = folder
        self.budget = budget
        self.bytes_spilled = 0
        self._resident: weakref.WeakSet[SpillableArray] = weakref.WeakSet()
        self._bytes = 0

    def put(self, array: np.ndarray) -> SpillableArray:
        """Take ownership of an array. Its storage is freed once the result is unreferenced."""
        self._resident.add(stored := SpillableArray(array))
        self._bytes += stored.nbytes
        if self._bytes > self.budget:
            resident = list(self._resident)
            offsets = lengths_to_offsets([item.nbytes for item in resident]).tolist()
            self._bytes = offsets[-1]
            if 4 * self._bytes > 3 * self.budget:
                run_file = _RunFile(self.folder, [item.read() for item in resident])
                for item, offset in zip(resident, offsets):
                    item.place = (run_file, offset)
                self._resident.clear()
                self.bytes_spilled, self._bytes = self.bytes_spilled + self._bytes, 0
        return stored


class PagedArray:
    """A large, write-once 1-D array, built from ``chunks`` and stored in spillable pages."""

    def __init__(self, store: SpillStore, chunks: Iterable[np.ndarray]) -> None:
        self._pages: list[SpillableArray] = []
        buffer, buffer_bytes = [], 0
        for chunk in chunks:
            buffer.append(chunk)
            buffer_bytes += chunk.nbytes
            if 4 * buffer_bytes >= store.budget:
                self._pages.append(store.put(np.concatenate(buffer)))
                buffer, buffer_bytes = [], 0
        if buffer:
            self._pages.append(store.put(np.concatenate(buffer)))
        self._starts = lengths_to_offsets([page.shape[0] for page in self._pages])

    def __len__(self) -> int:
        return int(self._starts[-1])

    def pieces(
        self, size: int, backwards: bool = False
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(offset, chunk)`` pairs with at most ``size`` elements per chunk."""
        step = -1 if backwards else 1
        for page_start, page in list(zip(self._starts.tolist(), self._pages))[::step]:
            values = page.read()
            for offset in range(0, len(values), size)[::step]:
                yield page_start + offset, values[offset : offset + size]

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Return the elements at ``positions``, clipped to bounds. Reads each page at most once."""
        if len(self._pages) == 1:
            return self._pages[0].read().take(positions, mode="clip")
        flat_positions = positions.ravel()
        page_ids = self._starts[1:-1].searchsorted(flat_positions, "right")
        order = page_ids.argsort()
        result = np.empty(len(flat_positions), self._pages[0].dtype)
        for start, stop in pairwise(run_offsets(page_ids[order])):
            indices = order[start:stop]
            page_id = page_ids[order[start]]
            values = self._pages[page_id].read()
            result[indices] = values.take(
                flat_positions[indices] - self._starts[page_id], mode="clip"
            )
        return result.reshape(positions.shape)


class BucketQueue:
    """A priority queue of tuples, stored as the columns of arrays whose first row is the key.

    The ascending ``boundaries`` range-partition the keys into buckets. Buckets are drained lowest
    first, each in FIFO order, so a key may be pushed until the consumer moves past its bucket.
    """

    def __init__(self, store: SpillStore, boundaries: np.ndarray) -> None:
        self._store, self._borders = store, boundaries
        self._buckets: defaultdict[int, deque[SpillableArray]] = defaultdict(deque)

    def push(self, tuples: np.ndarray) -> None:
        """Add tuples, which must already be sorted by key."""
        offsets = tuples[0].searchsorted(self._borders)
        for bucket in np.flatnonzero(np.diff(offsets)).tolist():
            chunk = tuples[:, offsets[bucket] : offsets[bucket + 1]]
            self._buckets[bucket].append(self._store.put(chunk.copy()))

    def lowest(self) -> range | None:
        """Return the key range of the lowest non-empty bucket, or ``None`` if there is none."""
        bucket = min(self._buckets, default=None)
        return None if bucket is None else range(*self._borders[bucket : bucket + 2])

    def pop(self, limit: float = float("inf")) -> np.ndarray:
        """Pop the oldest tuples of the lowest bucket: all by default, or roughly ``limit``."""
        bucket, chunks, count = min(self._buckets), [], 0
        while self._buckets[bucket] and count < limit:
            chunks.append(self._buckets[bucket].popleft().read())
            count += chunks[-1].shape[1]
        if not self._buckets[bucket]:
            del self._buckets[bucket]
        return np.concatenate(chunks, axis=1)
