"""Data profiling and conversion reports for the training click log."""

from pyspark.sql import DataFrame, SparkSession

from clickspark.functions.clicks import is_download
from clickspark.operators import conversion, fraud, profiles
from clickspark.schema import ID_COLUMNS, LABEL, TIMESTAMP_COLUMNS
from clickspark.sources.tables import read_table


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total row count and each column's data type and non-null count."""
    return profiles.table_profile(_read_train_clicks(spark, data_dir))


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of each ID column, counting null as a value."""
    return profiles.cardinality(_read_train_clicks(spark, data_dir), ID_COLUMNS)


def describe_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, distinct count and mode of each ID column and the label."""
    return profiles.describe_categories(
        _read_train_clicks(spark, data_dir), [*ID_COLUMNS, LABEL]
    )


def describe_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts, mode, range, mean and quartiles of the click and download timestamps."""
    return profiles.describe_timestamps(
        _read_train_clicks(spark, data_dir), TIMESTAMP_COLUMNS
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the proportion of clicks with and without a download."""
    return conversion.class_balance(_read_train_clicks(spark, data_dir))


def top_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 IPs by click count."""
    return conversion.top_values_by_clicks(
        _read_train_clicks(spark, data_dir), "ip", 10
    )


def value_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full frequency tables for app, IP and the label, each ordered by value."""
    return profiles.compute_value_distributions(
        _read_train_clicks(spark, data_dir), ["app", "ip", LABEL]
    )


def attribution_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count for each distinct download timestamp."""
    return profiles.value_counts(
        _read_train_clicks(spark, data_dir), "attributed_time", "n"
    )


def attributed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of converted clicks and summary statistics of their download times."""
    return profiles.describe_downloads(_read_train_clicks(spark, data_dir))


def click_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 7 clicks in file order, with derived time columns."""
    return profiles.preview(_read_train_clicks(spark, data_dir), 7)


def attributed_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 15 converted clicks in file order, with derived time columns."""
    return profiles.preview(
        _read_train_clicks(spark, data_dir).filter(is_download()), 15
    )


def conversion_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the click count and conversion rate of the top 300 IPs by clicks."""
    return conversion.conversion_report(_read_train_clicks(spark, data_dir), "ip")


def conversion_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the click count and conversion rate of the top 100 apps by clicks."""
    return conversion.conversion_report(_read_train_clicks(spark, data_dir), "app")


def conversion_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the click count and conversion rate of the top 100 operating systems by clicks."""
    return conversion.conversion_report(_read_train_clicks(spark, data_dir), "os")


def conversion_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the click count and conversion rate of every device."""
    return conversion.conversion_report(_read_train_clicks(spark, data_dir), "device")


def conversion_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the click count and conversion rate of the top 100 channels by clicks."""
    return conversion.conversion_report(_read_train_clicks(spark, data_dir), "channel")


def top_channels_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion rates for each app's top 10 channels by clicks and for the app overall."""
    return conversion.top_channels_per_app(_read_train_clicks(spark, data_dir), 10)


def hourly_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the click count and conversion rate by click time rounded to the nearest hour."""
    return conversion.hourly_conversion(_read_train_clicks(spark, data_dir))


def attribution_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, stddev, range and exact quartiles of click-to-download delay in seconds."""
    return profiles.describe_delays(_read_train_clicks(spark, data_dir))


def attribution_delay_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delay statistics per channel to help detect implausibly fast or slow publishers."""
    return profiles.describe_delays(_read_train_clicks(spark, data_dir), ["channel"])


def ip_behaviour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-IP click, distinct, peak-hour and download counts for fraud review."""
    return fraud.build_ip_profiles(_read_train_clicks(spark, data_dir))


def channel_suspect_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's share of clicks from high-volume IPs with near-zero conversion."""
    clicks = _read_train_clicks(spark, data_dir)
    return fraud.suspect_share_by_channel(clicks, fraud.find_suspect_ips(clicks))


def _read_train_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_clicks")
