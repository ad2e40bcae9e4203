"""End-to-end exploratory analysis of a click log."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, substring_index

from clickspark.functions.clicks import is_download
from clickspark.operators import conversion, profiles
from clickspark.schema import ID_COLUMNS, LABEL, LOG_COLUMNS, TIMESTAMP_COLUMNS
from clickspark.sources.delivered_files import export_lines
from clickspark.sources.staging import StagingArea
from clickspark.sources.tables import read_table, write_table
from clickspark.workspace import run_concurrently, resolve_output_dir

_LABELLED_DATASETS = ("train", "sample")


def explore_click_log(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write all profiles and conversion reports for the sample and return a union of the main ones.

    Each returned row is one ``item`` of a ``report``, with a count ``n`` and a ``measure``: a
    proportion, a download rate or the mean delay.
    """
    clicks = read_table(spark, data_dir, "sample_clicks")
    return _build_overview(
        write_reports(clicks, f"{resolve_output_dir(spark, out)}/reports")
    )


def explore_csv_log(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Profile the raw training and sample CSV files, including download delays."""
    out = resolve_output_dir(spark, out)
    lines = read_table(spark, data_dir, "click_csv_lines")
    in_labelled_dataset = substring_index("file_path", "/", 1).isin(*_LABELLED_DATASETS)
    export_lines(lines.filter(in_labelled_dataset), f"{out}/delivered")
    return explore_files(spark, f"{out}/delivered", out)


def explore_files(spark: SparkSession, delivered: str, out: str) -> DataFrame:
    """Write all reports for the CSV files under ``train`` and ``sample`` in ``delivered``.

    Returns the ``explore_click_log`` overview for each ``dataset``, plus a ``records`` report with
    the number of accepted and quarantined records.
    """
    staging = StagingArea(spark, f"{out}/staged", optional=("attributed_time",))
    staging.load_files(delivered)

    def explore_dataset(dataset: str) -> DataFrame:
        clicks = staging.click_log(dataset).select(*LOG_COLUMNS)
        clicks = write_table(clicks, f"{out}/{dataset}/log")
        overview = _build_overview(write_reports(clicks, f"{out}/{dataset}/reports"))
        status_counts = (
            df.agg(lit("records"), lit(status), count("*")).toDF("report", "item", "n")
            for status, df in {
                "accepted": clicks,
                "rejected": staging.quarantine(dataset),
            }.items()
        )
        record_counts = write_table(
            reduce(DataFrame.union, status_counts), f"{out}/{dataset}/reports/records"
        )
        combined_df = overview.unionByName(record_counts, allowMissingColumns=True)
        return combined_df.select(lit(dataset).alias("dataset"), "*")

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, explore_dataset, _LABELLED_DATASETS),
    )


def write_reports(clicks: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write each report to ``folder``, overwriting existing tables, and return them by name."""
    downloads = clicks.filter(is_download())
    report_builders: dict[str, Callable[[], DataFrame]] = {
        "timestamps": partial(profiles.describe_timestamps, clicks, TIMESTAMP_COLUMNS),
        "download_timestamps": partial(
            profiles.describe_timestamps, downloads, TIMESTAMP_COLUMNS
        ),
        "delay": partial(profiles.describe_delays, clicks),
        "columns": partial(profiles.table_profile, clicks),
        "download_columns": partial(profiles.table_profile, downloads),
        "cardinality": partial(profiles.cardinality, clicks, ID_COLUMNS),
        "categories": partial(
            profiles.describe_categories, clicks, [*ID_COLUMNS, LABEL]
        ),
        "download_categories": partial(
            profiles.describe_categories, downloads, [*ID_COLUMNS, LABEL]
        ),
        "label": partial(conversion.label_shares, clicks),
        "class_balance": partial(conversion.class_balance, clicks),
        "hour": partial(conversion.hourly_conversion, clicks),
        **{
            id_col: partial(conversion.conversion_report, clicks, id_col)
            for id_col in ID_COLUMNS
        },
        "clicks_per_app": partial(profiles.value_counts, clicks, "app"),
        "clicks_per_ip": partial(profiles.value_counts, clicks, "ip"),
        "attribution_timeline": partial(
            profiles.value_counts, clicks, "attributed_time", "n"
        ),
        "first_downloads": partial(profiles.preview, downloads, 15),
    }

    def write_report(name: str) -> DataFrame:
        return write_table(report_builders[name](), f"{folder}/{name}")

    return dict(
        zip(
            report_builders,
            run_concurrently(clicks.sparkSession, write_report, report_builders),
        )
    )


def _build_overview(reports: dict[str, DataFrame]) -> DataFrame:
    def build_section(
        name: str, item_col: Column | str, count_col: str, measure_col: Column | str
    ) -> DataFrame:
        df = reports[name].select(lit(name), item_col, count_col, measure_col)
        df = df.toDF("report", "item", "n", "measure")
        return df.withColumn("item", col("item").cast("string"))

    sections = (
        build_section(
            "cardinality", "column_name", "n_unique", lit(None).cast("double")
        ),
        build_section("label", LABEL, "n_clicks", "proportion"),
        *(
            build_section(id_col, id_col, "click_count", "prop_downloaded")
            for id_col in ID_COLUMNS
        ),
        build_section("hour", "click_rnd", "click_count", "prop_downloaded"),
        build_section("delay", lit("seconds"), "n", "mean_seconds"),
    )
    return reduce(DataFrame.unionByName, sections)
