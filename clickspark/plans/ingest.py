"""Jobs that ingest and validate click logs."""

from fractions import Fraction
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit

from clickspark.functions.clicks import is_download
from clickspark.operators import csv_records, profiles, quality, splits
from clickspark.schema import ID_COLUMNS, LABEL, LOG_COLUMNS
from clickspark.sources import csv_files
from clickspark.sources.dated_log import PartitionedClickLog
from clickspark.sources.delivered_files import export_lines
from clickspark.sources.staging import StagingArea
from clickspark.sources.tables import read_table, write_table
from clickspark.workspace import resolve_output_dir


def stage_click_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the raw train, sample and test files into staging with the declared schema.

    The source files are rebuilt from the archived lines and then loaded. Invalid lines are
    quarantined. Returns the accepted records, read back from the three staged CSV directories.
    """
    out = resolve_output_dir(spark, out)
    export_lines(read_table(spark, data_dir, "click_csv_lines"), f"{out}/delivered")
    staging = StagingArea(spark, f"{out}/staged")
    staging.load_files(f"{out}/delivered")
    staging.export_csv()
    datasets = (
        staging.exported(name).withColumn("dataset", lit(name))
        for name in csv_records.DATASET_COLUMNS
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), datasets
    )
    return combined_df.select("dataset", "click_id", *ID_COLUMNS, "click_time", LABEL)


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Quarantine and return the raw lines that fail validation, with their rejection reasons."""
    validated_df = csv_records.check_records(
        read_table(spark, data_dir, "click_csv_lines")
    )
    return write_table(
        csv_records.rejected(validated_df),
        f"{resolve_output_dir(spark, out)}/quarantine",
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each source file's column types from all its values to detect schema drift."""
    return csv_records.infer_types(read_table(spark, data_dir, "click_csv_lines"))


def number_csv_records(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Number each dataset's records consecutively across its files and write the result."""
    numbered_df = csv_records.number_records(
        read_table(spark, data_dir, "click_csv_lines")
    )
    return write_table(
        numbered_df, f"{resolve_output_dir(spark, out)}/numbered_records"
    )


def profile_csv_export(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the sample as CSV, read it back with schema inference and profile the result."""
    path = f"{resolve_output_dir(spark, out)}/sample_export"
    csv_files.write_csv(read_table(spark, data_dir, "sample_clicks"), path)
    return profiles.table_profile(csv_files.read_csv_inferred(spark, path))


def store_clicks_by_date(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the training and validation logs into a date-partitioned table and summarise it.

    The validation log is loaded twice to simulate a retry; the load is idempotent.
    """
    click_log = PartitionedClickLog(
        spark, f"{resolve_output_dir(spark, out)}/clicks_by_date"
    )
    for delivery in ("train", "valid", "valid"):
        click_log.load(read_table(spark, data_dir, f"{delivery}_clicks"), delivery)
    grouped = click_log.read().groupBy("delivery", "click_date")
    return grouped.agg(
        count("*").alias("n_clicks"),
        count_if(is_download()).alias("downloads"),
        F.min("row_no").alias("first_row_no"),
        F.max("row_no").alias("last_row_no"),
    )


def validate_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality violations: invalid values, label mismatches, duplicates, late clicks."""
    return quality.count_rule_violations(read_table(spark, data_dir, "train_clicks"))


def draw_click_sample(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Draw a 10% sample stratified by label and write it as CSV."""
    path = f"{resolve_output_dir(spark, out)}/drawn_sample"
    clicks = read_table(spark, data_dir, "train_clicks")
    csv_files.write_csv(splits.stratified_sample(clicks, Fraction(1, 10)), path)
    return csv_files.read_csv(spark, path, LOG_COLUMNS)


def time_holdout_split(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Hold out the latest 20% of the log, writing each split to ``holdout/side=<side>``."""
    split_df = splits.add_time_holdout(read_table(spark, data_dir, "train_clicks"))
    written_df = write_table(
        split_df, f"{resolve_output_dir(spark, out)}/holdout", partition_by=["side"]
    )
    return written_df.select("row_no", "click_time", "side")
