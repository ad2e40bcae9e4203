"""Test the EOS separator scan against a sequential reference on synthetic token files."""

import numpy as np
import pytest
from pyspark.sql.functions import substring_index

from clickspark.llm.token_files import count_tokens, write_token_files
from tests.llm.corpus import to_sorted_tuples, add_conflicting_columns

EOS_TOKEN_ID = 0x0101
TOKEN_FILES = {
    "empty.bin": [],
    "open.bin": [5] * 40,
    "blank.bin": [EOS_TOKEN_ID] * 9,
    # Adjacent tokens whose bytes match the EOS token across the token boundary.
    "lookalike.bin": [0x0100, 0x0001, EOS_TOKEN_ID, 7],
    "mixed.bin": [
        *np.random.default_rng(0).choice([EOS_TOKEN_ID, 1, 2, 3], 300),
        *[4] * 90,
        EOS_TOKEN_ID,
    ],
}


def reference_document_spans(file_name: str, tokens: list[int]) -> list[tuple]:
    rows, start = [], 0
    for position, token in enumerate(tokens):
        if token == EOS_TOKEN_ID:
            rows.append((file_name, len(rows), start, position - start, True))
            start = position + 1
    return rows + [(file_name, len(rows), start, len(tokens) - start, False)] * (
        start < len(tokens)
    )


def run_token_count(spark, token_dir, **options):
    counts_df = count_tokens(spark, str(token_dir), EOS_TOKEN_ID, **options)
    return counts_df.withColumn("path", substring_index("path", "/", -1))


@pytest.mark.parametrize(
    "dtype, block_tokens", [("<u2", 1), ("<u4", 7), ("<u2", 10_000)]
)
def test_counts_documents_spanning_block_boundaries(
    spark, tmp_path, tiny_limits, dtype, block_tokens
):
    for file_name, tokens in TOKEN_FILES.items():
        np.array(tokens, dtype).tofile(tmp_path / file_name)
    counts_df = run_token_count(spark, tmp_path, dtype=dtype, block_tokens=block_tokens)
    assert to_sorted_tuples(counts_df) == to_sorted_tuples(
        [r for item in TOKEN_FILES.items() for r in reference_document_spans(*item)]
    )


def create_tokens_df(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    )


def test_token_counts_round_trip(spark, tmp_path):
    rows = [
        (1, [3, 4]),
        (1, [3, 4]),
        (2, None),
        (None, []),
        (3, [9] * 100_000),
        (4, [65_535]),
    ]
    index_df = write_token_files(
        create_tokens_df(spark, rows), str(tmp_path / "tokens"), EOS_TOKEN_ID
    )
    counts_df = run_token_count(spark, tmp_path / "tokens", block_tokens=4096)
    counts_df = counts_df.withColumnRenamed("path", "file")
    actual_df = index_df.join(counts_df, ["file", "ordinal"], "full").select(
        "doc_id", "n_tokens"
    )
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(
        [(i, len(tokens or [])) for i, tokens in rows]
    )


@pytest.mark.parametrize("token", [EOS_TOKEN_ID, 65_536, None])
def test_rejects_eos_out_of_range_and_null_tokens(spark, tmp_path, token):
    with pytest.raises(Exception, match="is the separator"):
        write_token_files(
            create_tokens_df(spark, [(1, [2, token])]),
            str(tmp_path / "tokens"),
            EOS_TOKEN_ID,
        )
    assert run_token_count(spark, tmp_path / "tokens").collect() == []


def test_accepts_empty_input_and_rejects_truncated_file(spark, tmp_path):
    assert (
        write_token_files(
            create_tokens_df(spark, []), str(tmp_path / "none"), EOS_TOKEN_ID
        ).collect()
        == []
    )
    (tmp_path / "cut.bin").write_bytes(b"abc")
    with pytest.raises(Exception, match="ends inside a token"):
        run_token_count(spark, tmp_path)
