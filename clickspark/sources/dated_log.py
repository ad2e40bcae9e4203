"""A date-partitioned table for incremental click log loads."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clickspark.schema import LOG_COLUMNS, build_ddl_schema


@dataclass(frozen=True)
class PartitionedClickLog:
    """A click table partitioned by ``click_date`` and then by ``delivery``.

    Loads are idempotent because each overwrites only its own delivery's partitions. Retries never
    create duplicates, and late-arriving clicks never overwrite other deliveries for the same date.
    """

    spark: SparkSession
    path: str

    def load(self, clicks: DataFrame, delivery: str) -> None:
        """Write clicks to the partitions of the given delivery."""
        partitioned_df = clicks.withColumns(
            {"click_date": col("click_time").cast("date"), "delivery": lit(delivery)}
        )
        # Rebalance to avoid small files from late-arriving clicks and to split skewed dates.
        writer = partitioned_df.hint("rebalance", "click_date").write.partitionBy(
            "click_date", "delivery"
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )

    def read(self) -> DataFrame:
        """Read all clicks. Filtering on ``click_date`` enables partition pruning."""
        schema = f"{build_ddl_schema(LOG_COLUMNS)}, click_date date, delivery string"
        return self.spark.read.schema(schema).parquet(self.path)
