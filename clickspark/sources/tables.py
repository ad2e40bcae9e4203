"""Read and write Parquet tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickspark.schema import (
    LINE_COLUMNS,
    LOG_COLUMNS,
    TEST_COLUMNS,
    UPDATE_COLUMNS,
    build_ddl_schema,
)

TABLE_COLUMNS = {
    "train_clicks": LOG_COLUMNS,
    "valid_clicks": LOG_COLUMNS,
    "sample_clicks": LOG_COLUMNS,
    "test_clicks": TEST_COLUMNS,
    "click_updates": UPDATE_COLUMNS,
    "click_csv_lines": LINE_COLUMNS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(build_ddl_schema(TABLE_COLUMNS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads the written data."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few config or metric rows and a DDL schema."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)
