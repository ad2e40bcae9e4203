"""Tests for how training rows are partitioned into blocks for each training pass."""

import pickle
from contextlib import nullcontext
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id, xxhash64

from clickspark.ml import presets, training
from clickspark.ml.binning import encode
from clickspark.ml.training import TrainingSet
from clickspark.operators.features import add_time_parts
from clickspark.plans import models
from clickspark.schema import CATEGORICAL_COLUMNS, LABEL
from clickspark.session import Limit
from tests.support import settings


@pytest.fixture(scope="module")
def data(odd_clicks):
    return TrainingSet.of(
        add_time_parts(odd_clicks), categories=CATEGORICAL_COLUMNS, folds=3
    )


def test_blocks_serialize_as_references_to_temporary_files(data):
    with data.blocks() as blocks:
        n_bytes, n_rows = blocks.total(
            lambda block: [len(pickle.dumps(block)), len(block.labels)]
        )
        assert n_bytes < n_rows == data.n_rows
        (files,) = blocks.total(lambda block: [[Path(block.address[0])]])
        assert all(file.exists() for file in files)
    assert not any(file.parent.exists() for file in files)


@pytest.mark.parametrize(
    "mounted", [True, False], ids=["mounted folder", "remote store"]
)
def test_blocks_contain_each_row_exactly_once(spark, data, monkeypatch, mounted):
    if not mounted:
        monkeypatch.setattr(
            training, "full_address", lambda spark, folder: "hdfs://made-up/work"
        )
    table = data.rows.withColumn(
        "ticket", xxhash64(data.key).bitwiseAND(2**32 - 1)
    ).toArrow()
    expected = np.vstack(
        [encode(data.bins, table), table[LABEL], table["fold"], table["ticket"]]
    )
    size_conf = {
        Limit.BLOCK_ROWS: 101,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 13,
    }
    with settings(spark, size_conf), data.blocks() as blocks:
        actual, file_backed_flags = blocks.total(
            lambda block: [np.vstack(block).T.tolist(), [hasattr(block, "address")]]
        )
    assert sorted(actual) == sorted(expected.T.tolist()) and set(file_backed_flags) == {
        mounted
    }


def test_rows_are_binned_and_batched_before_shuffle(data, monkeypatch):
    monkeypatch.setattr(training, "RowBlocks", lambda df, *args: nullcontext(df))
    with data.blocks() as shuffled_df:
        batches = shuffled_df.withColumn("arrived", spark_partition_id()).collect()
    assert len(batches) < data.n_rows / 100
    assert {(batch.task, batch.arrived) for batch in batches} == {(0, 0), (1, 1)}
    assert (
        sum(len(batch.records) for batch in batches)
        == (len(data.bins) + 7) * data.n_rows
    )


def test_feature_subset_matches_independently_fitted_bins(odd_clicks, data):
    expected = TrainingSet.of(
        add_time_parts(odd_clicks), ["minute", "app"], CATEGORICAL_COLUMNS, folds=3
    )
    subset = data.with_inputs(["minute", "app"])
    assert subset.bins == expected.bins
    assert sorted(subset.rows.collect()) == sorted(expected.rows.collect())


def test_feature_set_comparison_fits_bins_once(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(
        training, "learn_bins", learn_bins_spy := Mock(wraps=training.learn_bins)
    )
    monkeypatch.setattr(presets, "PATIENCE", 1)
    results = models.feature_set_comparison(spark, odd_dir).collect()
    assert [row.n_features for row in results] == [
        8,
        24,
    ] and learn_bins_spy.call_count == 1
