"""Test the corpus CLI on synthetic files, including deliberately corrupted ones."""

import numpy as np

from clickspark.llm.cli import JOBS, main
from clickspark.llm.warc_records import encode_record
from tests.llm.corpus import to_sorted_tuples


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(JOBS)


def test_count_tokens_saves_counts(spark, tmp_path):
    np.array([5, 70_000, 9, 9, 4], "<u4").tofile(tmp_path / "train.ids")
    format_args = ["--separator=9", "--dtype=<u4", "--pattern=*.ids"]
    output_path = str(tmp_path / "counts")
    main(["count-tokens", str(tmp_path), *format_args, "--save", output_path])
    counts_df = spark.read.parquet(output_path).select(
        "ordinal", "n_tokens", "terminated"
    )
    assert to_sorted_tuples(counts_df) == [(0, 2, True), (1, 0, True), (2, 1, False)]


def test_check_archives_reports_only_corrupt_records(spark, tmp_path, capsys):
    record = encode_record({"WARC-Type": "resource"}, b"some text", 4)
    (tmp_path / "whole.warc.gz").write_bytes(record)
    (tmp_path / "cut.warc.gz").write_bytes(record + record[:-20])
    main(["check-archives", str(tmp_path)])
    stdout = capsys.readouterr().out
    assert stdout.count("cut.warc.gz") == 1 and "whole.warc.gz" not in stdout
