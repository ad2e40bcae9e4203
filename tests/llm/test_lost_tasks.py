"""Test that results and output files are complete and free of duplicates after task retries."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, col, lit, udf

from clickspark.llm import search, simhash, suffix_dedup, token_files, warc
from tests.llm.brute_force import (
    reference_simhash_groups,
    reference_substring_dedup,
    reference_top_k_search,
)
from tests.llm.corpus import to_sorted_tuples, generate_text
from tests.support import settings

ROWS = [(doc_id, generate_text(doc_id % 25, 40 + doc_id % 2)) for doc_id in range(60)]


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each reading task's first attempt after two batches."""

    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and TaskContext.get().attemptNumber() == 0:
                raise OSError("A failure that is made up for the test")
            yield batch

    return df.mapInArrow(fail_first_attempt, df.schema)


@pytest.fixture
def docs(spark):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 8}):
        yield inject_task_failure(
            spark.createDataFrame(ROWS, "doc_id long, text string").repartition(2)
        )


def test_all_rows_come_from_retried_tasks(docs):
    attempt_udf = udf(lambda _: TaskContext.get().attemptNumber(), "int")
    assert to_sorted_tuples(docs.select(attempt_udf("doc_id"))) == [(1,)] * len(ROWS)


def test_simhash_groups_after_task_retry(docs):
    assert to_sorted_tuples(simhash.near_duplicates(docs)) == reference_simhash_groups(
        ROWS
    )


def test_substring_dedup_after_task_retry(docs):
    actual = dict(
        suffix_dedup.find_duplicate_spans(docs).select("doc_id", "kept").collect()
    )
    assert actual == {
        doc_id: text for doc_id, _, _, text in reference_substring_dedup(ROWS, 100)
    }


def test_search_index_after_task_retry(spark, docs, tmp_path):
    queries_df = spark.createDataFrame(ROWS[:3], "query_id long, text string")
    hits = to_sorted_tuples(
        search.top_k(search.build_index(docs, str(tmp_path)), queries_df, k=4)
    )
    assert [hit[:3] for hit in hits] == [
        hit[:3] for hit in reference_top_k_search(ROWS, ROWS[:3], 4)
    ]


def test_warc_archives_after_task_retry(spark, docs, tmp_path):
    output_dir = str(tmp_path / "crawl")
    warc.write_archives(
        docs.toDF("page_id", "html").withColumn("url", lit("")), output_dir
    )
    pages_df = warc.resolve_revisits(warc.read_archives(spark, output_dir))
    expected_sizes = [(doc_id, len(text.encode())) for doc_id, text in ROWS]
    assert to_sorted_tuples(
        pages_df.select("page_id", "payload_bytes")
    ) == to_sorted_tuples(expected_sizes)


def test_token_files_after_task_retry(spark, docs, tmp_path):
    output_dir = str(tmp_path / "tokens")
    token_ids = array_repeat(lit(7), col("doc_id").cast("int"))
    token_files.write_token_files(
        docs.withColumn("token_ids", token_ids), output_dir, separator=0
    )
    counts_df = token_files.count_tokens(spark, output_dir, separator=0)
    assert sorted(row.n_tokens for row in counts_df.collect()) == [
        doc_id for doc_id, _ in ROWS
    ]
