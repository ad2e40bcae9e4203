"""Helpers for comparing Spark results with DuckDB reference results on the same tables."""

import io
import os
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickspark.session import Limit
from clickspark.sources.tables import TABLE_COLUMNS

# Low thresholds force small test tables through the code paths for large, skewed data.
TINY_LIMITS = {
    Limit.BROADCAST_ROWS: 3,
    Limit.SLICE_ROWS: 25,
    Limit.FILE_LINES: 300,
    Limit.BLOCK_ROWS: 400,
}


def get_data_dir(scale: str) -> str:
    """Return the test data directory for the given scale."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB with the click tables registered as views."""
    with duckdb.connect() as conn:
        for name in TABLE_COLUMNS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name, dtype in zip(actual.column_names, actual.schema.types):
        if pa.types.is_floating(dtype):
            tolerance = 1e-9 if pa.types.is_float64(dtype) else 1e-6
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=tolerance, atol=1e-11, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs: {actual_row} instead of {expected_row}"
            )


def exact_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Compute the exact ROC AUC by comparing every positive (download) with every negative."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1, None]
    negatives = scores[None, labels == 0]
    return float(np.mean(positives > negatives) + np.mean(positives == negatives) / 2)


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


@contextmanager
def settings(spark: SparkSession, values: dict[Limit | str, object]) -> Iterator[None]:
    """Override Spark session config within a ``with`` block and restore it on exit."""
    overrides = {
        key.value[0] if isinstance(key, Limit) else key: v for key, v in values.items()
    }
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])
