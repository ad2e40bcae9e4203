"""Exact substring deduplication with sharded suffix arrays, keeping only first occurrences.

1. Split texts into segments whose windows share an anchor. A window whose anchor occurs only once
   cannot be a duplicate; all others are candidates.
2. Shuffle candidate passages to a shard determined by their anchor, so identical windows are always
   co-located. Within each shard, prune passages to the windows whose own hash is not unique.
3. Use each shard's suffix and LCP arrays to find the first occurrence of every window in it.
4. Remove the candidates that are not first occurrences from their documents.

Hashes only determine where bytes are compared, so the result is exact.
"""

import math
from collections.abc import Generator, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    length,
    sort_array,
    struct,
    when,
    xxhash64,
)

from clickspark.llm.anchors import MAX_WINDOWS_PER_SEGMENT, split_segments, gram_hashes
from clickspark.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    run_offsets,
)
from clickspark.llm.documents import document_key, to_utf8
from clickspark.llm.induced_sort import COMMON, POSITION, SuffixSorter
from clickspark.llm.spill import BucketQueue, SpillableArray, PagedArray
from clickspark.llm.tasks import RecordBatches, ColumnBatches, chunks, map_batches
from clickspark.operators.joins import busy_keys
from clickspark.session import get_shuffle_partitions
from clickspark.sources.folders import full_address
from clickspark.workspace import resolve_output_dir, materialize

_DOC_KEY = ["doc", "variant"]
_HOT_ANCHOR_THRESHOLD = 16
_COMBINER_BYTES = 1 << 23
_MEMORY_PER_SORTED_BYTE = 16
_MIN_SHARD_BYTES = 1 << 18
_CHUNKS_PER_BUCKET = 8
_NO_POSITION = np.iinfo(np.int64).max
_DEDUP_RESULT_TYPE = (
    "struct<spans: array<struct<start: long, stop: long>>, kept: binary>"
)

# Passage chunks as (concatenated bytes, metadata with rows doc, variant, start and length).
_Chunks = list[tuple[SpillableArray, SpillableArray]]


def find_duplicate_spans(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_bytes: int = 100,
    task_memory: int = 160 << 20,
) -> DataFrame:
    """Return each row's id, ``n_bytes``, removed byte ``spans`` and ``kept`` bytes.

    A byte is removed if it lies in a substring of ``min_bytes`` that also starts earlier, either in
    a document with a smaller id or in the same document. Substrings never cross documents. Sorting
    a shard of any size uses about ``task_memory`` bytes; the rest spills to shared storage.

    Null texts are treated as empty, and null ids sort last. Duplicate rows count as one document,
    and each receives its result. Different texts with the same id are ordered by hash. Other
    columns are ignored, and an empty input produces an empty result.
    """
    id_cols = [col(id_col).alias("id")]
    deduped_df = _deduplicate_spans(
        docs, id_cols, id_col, text_col, min_bytes, task_memory, whole_characters=False
    )
    n_bytes = length("text").cast("long").alias("n_bytes")
    return deduped_df.select(col("id").alias(id_col), n_bytes, "cut.spans", "cut.kept")


def remove_duplicate_spans(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_bytes: int = 100,
    task_memory: int = 160 << 20,
) -> DataFrame:
    """Remove the spans found by ``find_duplicate_spans``, preserving all rows and columns.

    Partially covered characters are removed entirely, so texts stay valid UTF-8. Nulls stay null.
    """
    aliases = [f"column_{index}" for index in range(len(docs.columns))]
    id_col, text_col = (
        aliases[docs.columns.index(name)] for name in (id_col, text_col)
    )
    passthrough_cols = [
        col(a).isNotNull().alias(a) if a == text_col else col(a) for a in aliases
    ]
    renamed_df = docs.toDF(*aliases)
    deduped_df = _deduplicate_spans(
        renamed_df,
        passthrough_cols,
        id_col,
        text_col,
        min_bytes,
        task_memory,
        whole_characters=True,
    )
    text = when(col(text_col), col("cut.kept").cast("string"))
    return deduped_df.withColumn(text_col, text).select(*aliases).toDF(*docs.columns)


def _deduplicate_spans(
    docs: DataFrame,
    passthrough_cols: list[Column],
    id_col: str,
    text_col: str,
    window: int,
    task_memory: int,
    whole_characters: bool,
) -> DataFrame:
    """Return each row's ``passthrough_cols``, ``text`` and ``cut``. Texts are shuffled once."""
    if window < 8:
        raise ValueError("A repeat must have at least 8 bytes")
    spark = docs.sparkSession
    texts_df = docs.select(
        *document_key(id_col, text_col),
        to_utf8(text_col).alias("text"),
        *passthrough_cols,
    )
    segments_df = materialize(
        _find_candidate_segments(texts_df.select(*_DOC_KEY, "text"), window)
    )
    crowded = set(busy_keys(segments_df, "home"))
    candidates_agg = sort_array(collect_set(struct("start", "stop", "home"))).alias(
        "candidates"
    )
    candidates_df = texts_df.join(
        segments_df.groupBy(*_DOC_KEY).agg(candidates_agg).hint("shuffle_hash"),
        _DOC_KEY,
        "left",
    )

    passages_df = map_batches(
        candidates_df,
        partial(_extract_passages, window, crowded),
        "home long, bytes binary, doc long, variant int, start long",
    )
    sharded_df = passages_df.withColumn("shard", coalesce("home", xxhash64("bytes")))
    sharded_df = sharded_df.repartition(
        _estimate_shard_count(segments_df, window, task_memory), "shard"
    )
    distinct_df = sharded_df.groupBy(
        "shard", "bytes", col("home").isNull().alias("alone")
    )
    distinct_df = distinct_df.agg(F.min(struct(*_DOC_KEY, "start")).alias("first"))
    first_occurrences_df = map_batches(
        distinct_df.select("first.*", "bytes", "alone").sortWithinPartitions(
            *_DOC_KEY, "start"
        ),
        partial(
            _find_first_occurrences,
            window,
            full_address(spark, resolve_output_dir(spark)),
            task_memory,
        ),
        "doc long, variant int, start long, stop long",
    )
    first_occurrences_df = first_occurrences_df.groupBy(*_DOC_KEY).agg(
        collect_list(struct("start", "stop")).alias("firsts")
    )

    def deduplicate_batch(
        text: pa.Array, candidates: pa.Array, first_occurrences: pa.Array
    ) -> pa.Array:
        batches = pa.table(
            {"text": text, "candidates": candidates, "firsts": first_occurrences}
        ).to_batches()
        results = [
            _remove_spans(chunk, window, whole_characters)
            for chunk in chunks(batches, "text")
        ]
        return pa.concat_arrays(results)

    joined_df = candidates_df.join(
        first_occurrences_df.hint("shuffle_hash"), _DOC_KEY, "left"
    )
    return joined_df.withColumn(
        "cut",
        arrow_udf(deduplicate_batch, _DEDUP_RESULT_TYPE)(
            "text", "candidates", "firsts"
        ),
    )


def _find_candidate_segments(texts_df: DataFrame, window: int) -> DataFrame:
    """Return the segments whose anchor repeats, each with that anchor's shard key, ``home``.

    A rare anchor is keyed by the first document containing it, so the segments of a near duplicate
    stay together as long passages. A hot anchor is its own key, which spreads heavily duplicated
    text across shards.
    """
    schema = "anchor long, salt int, weight int, doc long, variant int, start long, stop long"
    segments_df = map_batches(texts_df, partial(_emit_anchor_segments, window), schema)
    by_anchor = Window.partitionBy("anchor", "salt")
    total_weight = F.sum("weight").over(by_anchor)
    shard_key = when(total_weight >= _HOT_ANCHOR_THRESHOLD, col("anchor")).otherwise(
        F.min("doc").over(by_anchor)
    )
    counted_df = segments_df.select(
        *_DOC_KEY, "start", "stop", shard_key.alias("home"), total_weight.alias("total")
    )
    return counted_df.filter(col("total") > 1).drop("total")


def _estimate_shard_count(segments_df: DataFrame, window: int, task_memory: int) -> int:
    """Estimate the shards needed to sort in memory, even if no segments merge or deduplicate.

    Sort time per byte grows with shard size, and rises sharply once a shard spills.
    """
    n_bytes = (
        segments_df.agg(F.sum(col("stop") - col("start") + window - 1)).first()[0] or 0
    )
    shard_bytes = max(_MIN_SHARD_BYTES, task_memory // _MEMORY_PER_SORTED_BYTE)
    return max(
        get_shuffle_partitions(segments_df.sparkSession),
        math.ceil(n_bytes / shard_bytes),
    )


def _emit_anchor_segments(window: int, batches: RecordBatches) -> ColumnBatches:
    """Yield segments with their anchors, salting anchors that are hot within a chunk.

    One segment per hot anchor stays unsalted, so that other chunks' segments see it as hot too.
    """
    for chunk in chunks(batches, "text"):
        row, start, stop, anchor, is_repeated = split_segments(
            *flatten_bytes(chunk["text"]), window
        )
        _, first_index, inverse, counts = np.unique(
            anchor, return_index=True, return_inverse=True, return_counts=True
        )
        is_hot = counts[inverse] >= _HOT_ANCHOR_THRESHOLD
        salt = np.where(is_hot, np.arange(1, len(anchor) + 1), 0)
        salt[first_index] = 0
        weight = np.where(is_hot, _HOT_ANCHOR_THRESHOLD, 1 + is_repeated)
        yield anchor, salt, weight, *(
            chunk[name].take(row) for name in _DOC_KEY
        ), start, stop


def _extract_passages(
    window: int, crowded: set[int], batches: RecordBatches
) -> ColumnBatches:
    """Merge adjacent segments with the same shard key into passages, deduplicated map-side."""
    first_seen, buffer_bytes = {}, 0
    for chunk in chunks(batches, "text"):
        texts, docs, variants = (
            chunk[name].to_pylist() for name in ("text", *_DOC_KEY)
        )
        for row, start, stop, shard_key in _merge_adjacent_segments(
            chunk["candidates"]
        ):
            content = texts[row][start : stop + window - 1]
            if _record_first_occurrence(
                first_seen, (shard_key, content), (docs[row], variants[row], start)
            ):
                buffer_bytes += (
                    (stop - start) * window if shard_key in crowded else len(content)
                )
            if buffer_bytes > _COMBINER_BYTES:
                yield _split_skewed_passages(first_seen, window, crowded)
                first_seen, buffer_bytes = {}, 0
    if first_seen:
        yield _split_skewed_passages(first_seen, window, crowded)


def _record_first_occurrence(
    first_seen: dict[tuple, tuple], passage: tuple, location: tuple
) -> bool:
    """Record a passage's earliest location and return whether the passage is new."""
    existing = first_seen.setdefault(passage, location)
    if location < existing:
        first_seen[passage] = location
    return existing is location


def _split_skewed_passages(
    first_seen: dict[tuple, tuple], window: int, crowded: set[int]
) -> list[tuple]:
    """Return passages as columns, splitting those with a skewed key into null-keyed windows.

    ``crowded`` holds the skewed keys, which have too much data for one shard.
    """
    for shard_key, content in [
        passage for passage in first_seen if passage[0] in crowded
    ]:
        *doc_key, start = first_seen.pop((shard_key, content))
        for offset in range(len(content) - window + 1):
            _record_first_occurrence(
                first_seen,
                (None, content[offset : offset + window]),
                (*doc_key, start + offset),
            )
    return [*zip(*first_seen), *zip(*first_seen.values())]


def _merge_adjacent_segments(
    candidates: pa.ListArray,
) -> Iterator[tuple[int, int, int, int]]:
    row, start, stop, shard_key = _explode_struct_lists(candidates)
    island_id = np.cumsum(start != np.roll(stop, 1))
    offsets = run_offsets(row, shard_key, island_id, start // MAX_WINDOWS_PER_SEGMENT)
    first, last = offsets[:-1], offsets[1:] - 1
    return zip(
        *(a.tolist() for a in (row[first], start[first], stop[last], shard_key[first]))
    )


def _explode_struct_lists(lists: pa.ListArray) -> list[np.ndarray]:
    """Explode lists of structs into an array of row indices followed by one array per field."""
    rows = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).fill_null(0))
    return [rows, *(field.to_numpy() for field in lists.flatten().flatten())]


def _find_first_occurrences(
    window: int, folder: str, memory: int, batches: RecordBatches
) -> ColumnBatches:
    """Yield the ranges of first-occurrence windows in a shard that is sorted in corpus order."""
    sorter = SuffixSorter(folder, memory)
    passages = []
    for chunk in chunks(batches, "bytes", sorter.batch):
        # Single windows from skewed keys were already deduplicated by the aggregation.
        single_windows = chunk.filter(chunk["alone"])
        yield single_windows["doc"], single_windows["variant"], single_windows[
            "start"
        ], pc.add(single_windows["start"], 1)
        chunk = chunk.filter(pc.invert(chunk["alone"]))
        if chunk.num_rows:
            data, offsets = flatten_bytes(chunk["bytes"])
            locations = [chunk[name].to_numpy() for name in (*_DOC_KEY, "start")]
            metadata = np.array([*locations, np.diff(offsets)])
            passages.append(
                (sorter.tuples.put(data.copy()), sorter.texts.put(metadata))
            )

    # Prune twice: once its duplicates are dropped, a passage may have no repeated windows left.
    for _ in range(2):
        passages = yield from _prune_unique_windows(sorter, passages, window)
    yield from _first_occurrences_by_suffix_sort(sorter, passages, window)


def _prune_unique_windows(
    sorter: SuffixSorter, passages: _Chunks, window: int
) -> Generator[list[np.ndarray], None, _Chunks]:
    """Yield the ranges of windows known to be unique, and return the remaining passages.

    As the corpus grows, more anchors repeat by chance even though their windows do not. A remaining
    passage identical to an earlier one contains no first occurrence and is dropped.
    """
    remaining, seen, seen_bytes = [], set(), 0
    for candidate_mask in _find_candidate_duplicates(sorter, passages, window):
        data, metadata = (stored.read() for stored in passages.pop(0))
        yield _to_document_ranges(
            metadata,
            *_find_run_bounds(
                _window_start_mask(metadata[-1], window) & ~candidate_mask
            ),
        )
        if seen_bytes > _COMBINER_BYTES:
            seen, seen_bytes = set(), 0
        text, new_passages = data.tobytes(), {}
        for begin, end in _find_run_bounds(candidate_mask).T.tolist():
            if (content := text[begin : end + window - 1]) not in seen:
                seen.add(content)
                new_passages[content] = begin, end
        if new_passages:
            data, (begin, end) = (
                np.frombuffer(b"".join(new_passages), np.uint8),
                np.array([*new_passages.values()]).T,
            )
            metadata = np.array(
                [
                    *_to_document_ranges(metadata, begin, end)[:-1],
                    end - begin + window - 1,
                ]
            )
            remaining.append((sorter.tuples.put(data), sorter.texts.put(metadata)))
            seen_bytes += len(data)
    return remaining


def _find_candidate_duplicates(
    sorter: SuffixSorter, passages: _Chunks, window: int
) -> Iterator[np.ndarray]:
    """Yield a mask per chunk of the window starts whose hash repeats anywhere in the shard.

    Short gaps between them are included, because splitting a passage there would add bytes.
    """
    chunk_offsets = lengths_to_offsets([content.nbytes for content, _ in passages])
    # Pack the upper hash bits above the window position, so one sort orders by both.
    position_bits = int(chunk_offsets[-1]).bit_length()
    n_buckets = 1 + len(passages) // _CHUNKS_PER_BUCKET
    bucket_width = -(-(1 << 62 - position_bits) // n_buckets) << position_bits
    by_hash = BucketQueue(sorter.tuples, bucket_width * np.arange(n_buckets + 1))
    for chunk_start, (content, metadata) in zip(chunk_offsets, passages):
        starts = np.flatnonzero(_window_start_mask(metadata.read()[-1], window))
        hashes = (
            gram_hashes(content.read(), window)[starts] >> position_bits + 2
        ).view(np.int64)
        by_hash.push(np.sort(hashes << position_bits | chunk_start + starts)[None])

    by_chunk = BucketQueue(sorter.tuples, chunk_offsets)
    while by_hash.lowest():
        keys = np.sort(by_hash.pop()[0])
        is_run_start = run_start_mask(keys >> position_bits)
        by_chunk.push(
            np.sort(
                keys[~(is_run_start & np.roll(is_run_start, -1))]
                & (1 << position_bits) - 1
            )[None]
        )
    for chunk_start, chunk_stop in pairwise(chunk_offsets):
        mask = np.zeros(chunk_stop - chunk_start, bool)
        if by_chunk.lowest() == range(chunk_start, chunk_stop):
            mask[by_chunk.pop()[0] - chunk_start] = True
        begin, end = _find_run_bounds(mask)
        gaps = begin[1:] - end[:-1]
        mask[concat_ranges(end[:-1], gaps * (gaps < window - 1))] = True
        yield mask


def _first_occurrences_by_suffix_sort(
    sorter: SuffixSorter, passages: _Chunks, window: int
) -> ColumnBatches:
    """Sort the suffixes of the passages and yield the ranges of first-occurrence windows."""
    chunk_offsets = lengths_to_offsets([content.nbytes for content, _ in passages])
    chunk_metadata = [metadata for _, metadata in passages]
    text = PagedArray(sorter.texts, (passages.pop(0)[0].read() for _ in chunk_metadata))
    is_window_start = PagedArray(
        sorter.texts,
        (
            _window_start_mask(metadata.read()[-1], window)
            for metadata in chunk_metadata
        ),
    )
    by_chunk = BucketQueue(sorter.tuples, chunk_offsets)
    for positions in _min_position_per_run(
        sorter.sort(text, window), is_window_start, window
    ):
        by_chunk.push(np.sort(positions)[None])
    while chunk_range := by_chunk.lowest():
        mask = np.zeros(len(chunk_range), bool)
        mask[by_chunk.pop()[0] - chunk_range.start] = True
        yield _to_document_ranges(
            chunk_metadata[chunk_offsets.searchsorted(chunk_range.start)].read(),
            *_find_run_bounds(mask),
        )


def _find_run_bounds(mask: np.ndarray) -> np.ndarray:
    """Return the start and exclusive end indices of the runs of ``True`` in a window-start mask."""
    return np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T


def _to_document_ranges(
    metadata: np.ndarray, begin: np.ndarray, end: np.ndarray
) -> list[np.ndarray]:
    """Convert ranges within a passage chunk to doc, variant, start and stop columns."""
    doc, variant, start, lengths = metadata
    offsets = lengths_to_offsets(lengths)
    passage_index = offsets.searchsorted(begin, "right") - 1
    shift = start[passage_index] - offsets[passage_index]
    return [doc[passage_index], variant[passage_index], begin + shift, end + shift]


def _window_start_mask(lengths: np.ndarray, window: int) -> np.ndarray:
    """Return a mask of the passage bytes at which a full window starts."""
    run_lengths = np.column_stack(
        [lengths - window + 1, np.full_like(lengths, window - 1)]
    )
    return np.repeat(np.tile([True, False], len(lengths)), run_lengths.ravel())


def _min_position_per_run(
    suffixes: Iterator, is_window_start: PagedArray, window: int
) -> Iterator[np.ndarray]:
    """Yield the minimum window position in each run of sorted suffixes sharing ``window`` bytes."""
    pending_min = _NO_POSITION
    for tuples in suffixes:
        positions = tuples[POSITION].astype(np.int64)
        positions[~is_window_start.take(positions)] = _NO_POSITION
        run_starts = np.flatnonzero(np.append(True, tuples[COMMON] < window))
        min_positions = np.minimum.reduceat(
            np.append(pending_min, positions), run_starts
        )
        min_positions, pending_min = min_positions[:-1], min_positions[-1]
        yield min_positions[min_positions != _NO_POSITION].astype(tuples.dtype)
    if pending_min != _NO_POSITION:
        yield np.array([pending_min])


def _remove_spans(
    chunk: pa.RecordBatch, window: int, whole_characters: bool
) -> pa.StructArray:
    """Remove the bytes covered by candidate windows that are not first occurrences."""
    data, offsets = flatten_bytes(chunk["text"])
    # First occurrences are a subset of the candidates, so unpaired boundaries delimit duplicates.
    ranges = (
        _explode_struct_lists(chunk[name])[:3] for name in ("candidates", "firsts")
    )
    endpoints = [offsets[row] + bound for row, *bounds in ranges for bound in bounds]
    boundaries, counts = np.unique(np.concatenate(endpoints), return_counts=True)
    start, stop = (boundaries[counts % 2 == 1].reshape(-1, 2) + [0, window - 1]).T
    row = offsets.searchsorted(start, "right") - 1
    for _ in range(3 if whole_characters else 0):
        start = start - ((data[start] >> 6 == 2) & (start > offsets[row]))
        stop = stop + (
            (data.take(stop, mode="clip") >> 6 == 2) & (stop < offsets[row + 1])
        )

    merge_offsets = run_offsets(row, np.cumsum(start > np.roll(stop, 1)))
    row, start, stop = (
        row[merge_offsets[:-1]],
        start[merge_offsets[:-1]],
        stop[merge_offsets[1:] - 1],
    )
    span_offsets = row.searchsorted(np.arange(len(offsets)))
    spans = _struct_array(start=start - offsets[row], stop=stop - offsets[row])
    run_lengths = np.diff(
        np.column_stack([start, stop]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    kept_bytes = binary_array(
        data[keep_mask], offsets - lengths_to_offsets(stop - start)[span_offsets]
    )
    return _struct_array(
        spans=list_array(spans, span_offsets), kept=kept_bytes.cast("binary")
    )


def _struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
