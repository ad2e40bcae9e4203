"""Test induced suffix sorting and substring deduplication against brute-force references."""

import gc
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickspark.llm.anchors import gram_hashes
from clickspark.llm.induced_sort import SuffixSorter
from clickspark.llm.spill import PagedArray
from clickspark.llm.suffix_dedup import (
    _find_first_occurrences,
    find_duplicate_spans,
    remove_duplicate_spans,
)
from clickspark.session import get_shuffle_partitions
from tests.llm.brute_force import reference_substring_dedup
from tests.llm.corpus import (
    to_sorted_tuples,
    create_documents_df,
    edge_case_rows,
    generate_text,
)
from tests.support import get_final_plan


def assert_suffixes_sorted(text: bytes, sorter: SuffixSorter, cap: int) -> None:
    symbols = np.frombuffer(text, np.uint8)
    paged_symbols = PagedArray(
        sorter.texts, np.array_split(symbols, 1 + len(text) // sorter.batch)
    )
    _, positions, lcp = np.concatenate(
        list(sorter.sort(paged_symbols, cap)), axis=1
    ).tolist()
    expected = sorted(range(len(text)), key=lambda start: text[start:], reverse=True)
    prefixes = [text[start : start + cap] for start in expected]
    assert positions == expected
    assert lcp[1:] == [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abaab", b"aaaa"]), min_size=1
    )
)
def test_suffix_array_and_lcp_match_naive_sort(tmp_path_factory, parts):
    sorter = SuffixSorter(str(tmp_path_factory.getbasetemp()), 1 << 15)
    assert_suffixes_sorted(b"".join(parts * 2), sorter, cap=12)


def test_text_larger_than_memory_spills_to_disk_and_cleans_up(tmp_path):
    text = (
        generate_text(1, 500) + generate_text(2, 200) + generate_text(1, 300)
    ).encode()
    sorter = SuffixSorter(str(tmp_path), len(text) // 2)
    sorter.batch = 256
    assert_suffixes_sorted(text, sorter, cap=100)
    assert min(sorter.texts.bytes_spilled, sorter.tuples.bytes_spilled) > len(text)
    gc.collect()
    assert not list(tmp_path.iterdir())


def run_suffix_dedup(spark, rows: list[tuple], **options) -> list[tuple]:
    results = find_duplicate_spans(
        create_documents_df(spark, rows), **options
    ).collect()
    return to_sorted_tuples(
        [
            (i, n, [list(span) for span in spans], retained)
            for i, n, spans, retained in results
        ]
    )


def make_rows_with_shared_passages(count: int) -> list[tuple]:
    rng = random.Random(0)
    passage = generate_text(7, 80)
    lengths = rng.choices([90, 99, 100, 101, 400], k=count)
    excerpts = [passage[rng.randrange(60) :][:length] for length in lengths]
    return [
        (5000 - n, generate_text(n + 100, 20) + excerpt + generate_text(n + 900, 20))
        for n, excerpt in enumerate(excerpts)
    ]


def test_duplicate_spans_match_brute_force_reference(spark):
    split_passage_rows = [
        (900, "x" + generate_text(50, 40)[:70]),
        (901, generate_text(50, 40)[70:140]),
        (902, generate_text(50, 40)),
    ]
    rows = (
        edge_case_rows()
        + make_rows_with_shared_passages(80)
        + split_passage_rows
        + [(903, "0123456789" * 11)]
    )
    assert run_suffix_dedup(spark, rows) == reference_substring_dedup(rows, 100)


def test_spans_match_reference_with_skewed_anchors_and_spilling(spark, tiny_limits):
    rows = make_rows_with_shared_passages(40) + [
        (n, f"{n}:" + "z" * (100 + n % 7)) for n in range(200)
    ]
    assert run_suffix_dedup(
        spark, rows, task_memory=1 << 16
    ) == reference_substring_dedup(rows, 100)


@pytest.mark.parametrize("window", [8, 50])
def test_custom_window_sizes_match_reference_on_small_alphabet(spark, window):
    rng = random.Random(window)
    words = ["a", "b", "ab" * 9, "aab" * 5]
    rows = [(n, "".join(rng.choices(words, k=rng.randrange(40)))) for n in range(60)]
    assert run_suffix_dedup(spark, rows, min_bytes=window) == reference_substring_dedup(
        rows, window
    )


def test_span_removal_preserves_valid_utf8_and_other_columns(spark):
    shared = generate_text(3, 40)
    # In UTF-8, "é" shares its last byte with "©" and its first byte with "è".
    docs_df = create_documents_df(
        spark, [(1, f"aé{shared}éa"), (2, f"b©{shared}èb"), (3, None), (4, shared)]
    )
    deduplicated_df = remove_duplicate_spans(docs_df)
    assert to_sorted_tuples(deduplicated_df.drop("text")) == to_sorted_tuples(
        docs_df.drop("text")
    )
    texts = dict(deduplicated_df.select("doc_id", "text").collect())
    assert texts == {1: f"aé{shared}éa", 2: "bb", 3: None, 4: ""}


def test_both_passes_reuse_one_shuffle(spark, small_dir):
    deduplicated_df = remove_duplicate_spans(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    )
    assert get_final_plan(deduplicated_df).count("FileScan parquet") == 1


def test_empty_input_returns_no_duplicate_spans(spark):
    assert find_duplicate_spans(create_documents_df(spark, [])).collect() == []


def test_shard_count_scales_with_duplicate_bytes(spark):
    rows = [(n, generate_text(n // 2, 1000)) for n in range(100)]
    spans_df = find_duplicate_spans(
        create_documents_df(spark, rows), task_memory=1 << 22
    )
    (n_shards,) = re.findall(
        r"hashpartitioning\(shard#\w+, (\d+)\)", get_final_plan(spans_df)
    )
    assert int(n_shards) > get_shuffle_partitions(spark)
    actual = [
        (i, n, [list(span) for span in spans], retained)
        for i, n, spans, retained in spans_df.collect()
    ]
    assert to_sorted_tuples(actual) == reference_substring_dedup(rows, 100)


def assert_first_occurrences(
    texts: list[bytes], window: int, spill_dir: str, memory_bytes: int
) -> None:
    rows = [
        dict(doc=n, variant=0, start=0, bytes=t, alone=False)
        for n, t in enumerate(texts)
    ]
    batches = _find_first_occurrences(
        window, spill_dir, memory_bytes, [pa.RecordBatch.from_pylist(rows)]
    )
    actual = [
        (n, offset)
        for batch in batches
        for n, _, *bounds in zip(*batch)
        for offset in range(*bounds)
    ]
    expected = {}
    for n, text in enumerate(texts):
        for offset in range(len(text) - window + 1):
            expected.setdefault(text[offset : offset + window], (n, offset))
    assert sorted(actual) == sorted(expected.values())


def test_passages_sharing_only_an_anchor_skip_suffix_sort(tmp_path, monkeypatch):
    rng = random.Random(0)
    input_lengths = []
    original_sort = SuffixSorter.sort
    phrase = rng.randbytes(60)
    duplicate = rng.randbytes(200)
    texts = [rng.randbytes(40) + phrase + rng.randbytes(40) for _ in range(300)]
    texts += [duplicate[:150], duplicate, duplicate[30:], duplicate[30:] + b"!"]

    def spy_sort(sorter, symbols, cap):
        input_lengths.append(len(symbols))
        return original_sort(sorter, symbols, cap)

    monkeypatch.setattr(SuffixSorter, "sort", spy_sort)
    assert_first_occurrences(texts, 100, str(tmp_path), 1 << 20)
    assert input_lengths[0] == 150 + 200 + 170


@pytest.mark.parametrize("hash_bits", [0, 9, 64])
def test_window_hash_collisions_do_not_affect_results(tmp_path, monkeypatch, hash_bits):
    rng = random.Random(1)
    hash_mask = np.uint64(2**64 - 2 ** (64 - hash_bits))
    texts = [bytes(rng.choices(b"ab", k=rng.randrange(11, 40))) for _ in range(60)]
    monkeypatch.setattr(
        "clickspark.llm.suffix_dedup.gram_hashes",
        lambda *args: gram_hashes(*args) & hash_mask,
    )
    assert_first_occurrences(texts, 11, str(tmp_path), 1 << 16)
