"""Test that each corpus pipeline stage correctly processes the previous stage's output."""

import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.brute_force import reference_simhash_groups, reference_substring_dedup
from tests.llm.corpus import create_documents_df, edge_case_rows, generate_text
from tests.support import get_final_plan, settings

STAGES = dict(corpus_pipeline.STAGES)
COPY, QUOTER, JUNK = 10**6, 10**6 + 1, 10**6 + 2


@pytest.fixture(scope="module")
def stored(spark, small_dir, tmp_path_factory):
    """Run the pipeline and return each stage's output rows and the ids labelled as good.

    The input is the test dataset plus three synthetic documents derived from a clean one.
    """
    data_dir = tmp_path_factory.mktemp("pipeline")
    docs, labels = (
        pq.read_table(f"{small_dir}/{n}.parquet") for n in ("documents", "labels")
    )
    good_ids = {row["doc_id"] for row in labels.to_pylist() if row["quality"]}
    base_doc, *_ = (
        row
        for row in docs.to_pylist()
        if row["doc_id"] in good_ids and row["n_chars"] > 2000
    )
    words = base_doc["text"].split()
    synthetic_docs = [
        base_doc | {"doc_id": COPY},
        base_doc
        | {
            "doc_id": QUOTER,
            "text": " ".join(words[::-1]) + base_doc["text"][500:1000],
        },
        base_doc | {"doc_id": JUNK, "text": "!! ".join(words).upper()},
    ]
    docs = pa.concat_tables([docs, pa.Table.from_pylist(synthetic_docs, docs.schema)])
    pq.write_table(docs, data_dir / "documents.parquet")
    pq.write_table(labels, data_dir / "labels.parquet")
    corpus_pipeline.run(spark, str(data_dir), out=str(data_dir / "out"))
    return [
        pq.read_table(data_dir / "out" / name).to_pylist() for name in STAGES
    ], good_ids


def texts(rows: list[dict]) -> dict:
    return {row["doc_id"]: row["text"] for row in rows}


def test_quality_filter_drops_junk_and_keeps_clean_documents(stored):
    (filtered, *_), good_ids = stored
    assert good_ids | {COPY, QUOTER} <= texts(filtered).keys() and JUNK not in texts(
        filtered
    )


def test_near_dedup_keeps_one_document_per_group(stored):
    filtered, deduped = map(texts, stored[0][:2])
    assert deduped.keys() == {
        min_id for _, _, min_id in reference_simhash_groups(list(filtered.items()))
    }
    assert COPY not in deduped


def test_substring_dedup_removes_duplicate_spans(stored):
    near_deduped, span_deduped = map(texts, stored[0][1:3])
    for doc_id, _, spans, expected_bytes in reference_substring_dedup(
        list(near_deduped.items()), 100
    ):
        assert (
            0
            <= len(expected_bytes) - len(span_deduped[doc_id].encode())
            <= 2 * len(spans)
        )
    assert len(near_deduped[QUOTER]) - len(span_deduped[QUOTER]) >= 500
    assert all(row["n_chars"] == len(row["text"]) for row in stored[0][2])


def test_mix_upsamples_documents_and_all_rows_are_encoded(stored):
    deduped, mixed, encoded = stored[0][2:]
    word_counts = [
        sum(len(row["text"].split()) for row in rows) for rows in (deduped, mixed)
    ]
    copies = Counter(row["doc_id"] for row in mixed)
    assert (
        word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.03)
        and max(copies.values()) == 2
    )
    assert Counter(row["doc_id"] for row in encoded) == copies
    assert all(len(row["packed_ids"]) == 4 * row["n_tokens"] for row in encoded)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, small_dir, name):
    docs = create_documents_df(spark, edge_case_rows())
    result_df = STAGES[name](spark, docs, small_dir)
    ids = {row.doc_id for row in result_df.collect()}
    assert ids and ids <= {doc_id for doc_id, _ in edge_case_rows()}
    assert result_df.dtypes == docs.dtypes or name == "bpe_encoding"
    assert (
        STAGES[name](spark, create_documents_df(spark, []), small_dir).collect() == []
    )


def test_substring_dedup_scales_beyond_configured_shuffle_partitions(spark):
    # Duplicate one long synthetic text until its chunks exceed the size limit of a single shard.
    text = generate_text(1, 4000)
    docs = create_documents_df(
        spark, [(n, text) for n in range(5_000_000 // len(text))]
    )
    docs = docs.select("doc_id", "text", length("text").alias("n_chars"))
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        deduped_df = STAGES["suffix_array_dedup"](spark, docs, "")
        assert re.search(
            r"hashpartitioning\(shard#\w+, [2-9]\)", get_final_plan(deduped_df)
        )
        assert [row.doc_id for row in deduped_df.collect() if row.text] == [0]
