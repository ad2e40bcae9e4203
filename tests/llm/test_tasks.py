"""Test Arrow batch size limits and batch coalescing in Python workers."""

import pyarrow as pa
from pyspark.sql.functions import lit, repeat

from clickspark.llm.tasks import coalesce_chunks, map_batches
from tests.support import settings


def get_batch_sizes(spark) -> list[int]:
    """Return the row count of each Arrow batch for a partition of 200 texts of 100 kB each."""
    texts_df = spark.range(200, numPartitions=1).select(repeat(lit("x"), 100_000))
    sizes_df = map_batches(
        texts_df, lambda batches: ([[len(b)]] for b in batches), "length int"
    )
    return [row.length for row in sizes_df.collect()]


def test_long_texts_are_split_into_size_limited_batches(spark):
    batch_sizes = get_batch_sizes(spark)
    assert sum(batch_sizes) == 200 and max(batch_sizes) < 50


def test_respects_session_max_bytes_per_batch(spark):
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": 1 << 25}):
        assert get_batch_sizes(spark) == [200]


def test_coalesces_chunks_across_batches():
    batch_texts = [
        ["aaa"],
        ["bb", "cccc"],
        ["far too long"],
        ["", None, "", "d"],
        ["e"],
    ]
    batches = [pa.record_batch({"text": texts}) for texts in batch_texts]
    actual = [
        chunk["text"].to_pylist()
        for chunk in coalesce_chunks(batches, "text", 6, most_rows=3)
    ]
    assert actual == [
        ["aaa", "bb"],
        ["cccc"],
        ["far too long"],
        ["", None, ""],
        ["d", "e"],
    ]
    assert list(coalesce_chunks([], "text", 6, most_rows=3)) == []
