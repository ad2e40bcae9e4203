"""Low-cost approximations of the exact reports."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from clickspark.operators import sketches
from clickspark.operators.feature_checks import FEATURE_KEYS
from clickspark.sources.tables import read_table, write_table
from clickspark.workspace import resolve_output_dir


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each ID column and feature key, typically to within 1%."""
    return sketches.estimate_cardinality(
        read_table(spark, data_dir, "train_clicks"), FEATURE_KEYS
    )


def approx_app_reach(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write daily sketches per app and merge them to estimate its distinct IPs and channels."""
    daily_sketches = sketches.build_daily_reach_sketches(
        read_table(spark, data_dir, "train_clicks")
    )
    return sketches.merge_reach_sketches(
        write_table(daily_sketches, f"{resolve_output_dir(spark, out)}/daily_reach")
    )


def approx_delay_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the click-to-download delay quartiles for each app in bounded memory."""
    return sketches.estimate_delay_quartiles(
        read_table(spark, data_dir, "train_clicks"), "app"
    )


def approx_heavy_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the IPs with at least 0.2% of all clicks, without keeping a count for every IP."""
    clicks = read_table(spark, data_dir, "train_clicks")
    return sketches.find_heavy_hitters(clicks, "ip", Fraction(2, 1000))
