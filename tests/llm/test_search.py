"""Test sharded search with WAND pruning against exhaustive BM25 scoring."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from clickspark.llm.postings import Shard
from clickspark.llm.search import build_index, top_k
from clickspark.llm.wand import ShardSearcher
from tests.llm.brute_force import reference_top_k_search
from tests.llm.corpus import (
    to_sorted_tuples,
    create_documents_df,
    edge_case_rows,
    generate_text,
    add_conflicting_columns,
)


def create_queries_df(spark, queries):
    return add_conflicting_columns(
        spark.createDataFrame(queries, "query_id long, text string")
    )


@pytest.mark.parametrize("shard_bytes, partitions", [(1 << 23, 1), (6000, 3)])
def test_top_k_matches_exhaustive_scoring(spark, tmp_path, shard_bytes, partitions):
    rows = edge_case_rows() + [
        (n, generate_text(n, 3 + n % 90)) for n in range(1000, 1600)
    ]
    rows += [(n, generate_text(5, 20)) for n in range(2000, 2300)]
    queries = [
        *edge_case_rows(),
        (500, generate_text(5, 20)),
        (501, "KA"),
        (502, "unheard of"),
        (503, "?!"),
    ]
    index = build_index(
        create_documents_df(spark, rows, partitions),
        str(tmp_path),
        shard_bytes=shard_bytes,
    )
    actual = to_sorted_tuples(top_k(index, create_queries_df(spark, queries), k=5))
    expected = reference_top_k_search(rows, queries, 5)
    assert [hit[:3] for hit in actual] == [hit[:3] for hit in expected]
    assert [hit[3] for hit in actual] == pytest.approx(
        [hit[3] for hit in expected], rel=1e-8
    )


def test_pruning_skips_most_documents():
    texts = [generate_text(n, 40) + " needle" * (n % 500 == 0) for n in range(3000)]
    shard = Shard.build(np.arange(3000), pa.array(texts))
    queries = Shard.build(np.array([0]), pa.array(["needle ka lo"]))
    idf = np.log(3000 / shard.list_sizes[shard.terms.searchsorted(queries.terms)])
    searcher = ShardSearcher(shard, 40, 1.2, 0.75)
    hits = searcher.search(queries, idf, np.zeros(1), k=3)
    assert len(hits.doc) == 3 and (hits.doc % 500 == 0).all()
    assert searcher.pairs_scored < 1500


@pytest.mark.parametrize(
    "rows, queries", [([], [(1, "a")]), ([(1, "a")], []), ([(1, "")], [(1, "a")])]
)
def test_empty_index_or_queries_return_no_hits(spark, tmp_path, rows, queries):
    index = build_index(create_documents_df(spark, rows), str(tmp_path))
    assert top_k(index, create_queries_df(spark, queries)).collect() == []


def test_peak_memory_does_not_scale_with_matches_per_stride():
    # Synthetic texts: each group of four documents shares 50 rare terms, and every query contains
    # the terms of all groups.
    texts = [" ".join(f"g{n // 4}t{term}" for term in range(50)) for n in range(128)]
    searcher = ShardSearcher(
        Shard.build(np.arange(128), pa.array(texts)), 50, 1.2, 0.75
    )
    queries = Shard.build(np.arange(300), pa.array([" ".join(texts[::4])] * 300))
    tracemalloc.start()
    try:
        hits = searcher.search(queries, np.ones(len(queries.terms)), np.zeros(300), k=2)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert hits.doc.tolist() == [0, 1] * 300 and hits.score == pytest.approx(50)
    assert peak_bytes < 6 * 128 * 50 * 300
