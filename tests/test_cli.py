"""Test the CLI and working directory resolution."""

from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from clickspark.cli import main
from clickspark.plans import reports_sql
from clickspark.plans.catalog import JOBS
from clickspark.workspace import resolve_output_dir, get_shared_dir
from tests.support import assert_same_rows, run_sql


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(JOBS)


def test_run_prints_and_saves_result(spark, small_dir, tmp_path, capsys):
    result_path = str(tmp_path / "result")
    main(["run", "class_balance", "--data", small_dir, "--save", result_path])
    assert "App Downloaded (1)" in capsys.readouterr().out
    assert_same_rows(
        spark.read.parquet(result_path), run_sql(reports_sql.CLASS_BALANCE, small_dir)
    )


def test_rejects_output_dir_for_job_that_writes_no_files(small_dir):
    with pytest.raises(SystemExit, match="stores nothing"):
        main(["run", "top_ips", "--data", small_dir, "--out", "anywhere"])


def mock_cluster_session(conf):
    """Return a mock cluster SparkSession. The URIs used with it are placeholders."""
    spark_context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert resolve_output_dir(session).startswith("hdfs:///shared/")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_cluster_session({}))
