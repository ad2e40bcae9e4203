"""Test the built-in corpus jobs on the test datasets against independent reference results."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from clickspark.llm import bpe, queries, queries_sql
from tests.llm.brute_force import (
    reference_simhash_groups,
    reference_substring_dedup,
    reference_top_k_search,
    reference_mixing_targets,
)
from tests.llm.corpus import to_sorted_tuples
from tests.support import assert_same_rows


def read_columns(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def sha256(content) -> str:
    return hashlib.sha256(content).hexdigest()


@pytest.fixture(scope="module")
def texts(small_dir):
    return read_columns(small_dir, "documents", "doc_id", "text")


def test_simhash_groups(spark, small_dir, texts):
    assert to_sorted_tuples(
        queries.simhash_groups(spark, small_dir)
    ) == reference_simhash_groups(texts)


def test_archive_pages(spark, small_dir):
    with duckdb.connect() as db:
        db.read_parquet(f"{small_dir}/pages.parquet").create_view("pages")
        expected = db.sql(queries_sql.ARCHIVED_PAGES).to_arrow_table()
    assert_same_rows(queries.archive_pages(spark, small_dir), expected)


def test_embedding_groups(spark, small_dir):
    ids, vectors = zip(*read_columns(small_dir, "embeddings", "vec_id", "embedding"))
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    result_df = queries.embedding_groups(spark, small_dir).select("vec_id", "n_links")
    assert dict(result_df.collect()) == dict(
        zip(ids, (normalized @ normalized.T >= 0.9).sum(axis=1) - 1)
    )


def test_similar_documents(spark, small_dir, texts):
    expected = reference_top_k_search(
        texts, [row for row in texts if row[0] % 20 == 0], 10
    )
    actual = to_sorted_tuples(queries.similar_documents(spark, small_dir))
    np.testing.assert_allclose(actual, expected, rtol=1e-9)


def test_source_mix(spark, small_dir):
    sizes = Counter()
    for source, text in read_columns(small_dir, "documents", "source", "text"):
        sizes[source] += len(text.encode().split())
    targets = dict(
        queries.source_mix(spark, small_dir).select("source", "target").collect()
    )
    assert targets == pytest.approx(reference_mixing_targets(sizes))


def test_repeated_passages(spark, small_dir, texts):
    reference_rows = reference_substring_dedup(texts, 100)
    expected = [
        (i, n, n - len(deduped), len(spans), sha256(deduped))
        for i, n, spans, deduped in reference_rows
    ]
    assert to_sorted_tuples(
        queries.repeated_passages(spark, small_dir)
    ) == to_sorted_tuples(expected)


def test_token_digests(spark, small_dir, texts):
    tokenizer = Tokenizer.from_file(
        bpe.resolve_tokenizer_path(queries.DEFAULT_TOKENIZER)
    )
    expected = []
    for doc_id, text in texts:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(np.array(ids, "<u4")), sha256(decoded.encode()))
        )
    assert to_sorted_tuples(
        queries.token_digests(spark, small_dir)
    ) == to_sorted_tuples(expected)


def test_quality_scores_on_held_out_split(spark, medium_dir):
    labels = dict(read_columns(medium_dir, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.95


def test_balanced_shards(spark, medium_dir):
    shards = queries.balanced_shards(spark, medium_dir).toPandas().groupby("shard")
    sizes = shards["size"].sum()
    assert list(sizes.index) == list(range(40)) and sizes.max() <= 1.01 * sizes.min()
    assert all(sorted(rows.slot) == list(range(len(rows))) for _, rows in shards)
