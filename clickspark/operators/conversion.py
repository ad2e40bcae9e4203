"""Click volumes and download rates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    desc,
    inline,
    lit,
    struct,
    try_divide,
)

from clickspark.functions.clicks import all_not_null, conversion_aggs, is_download
from clickspark.functions.numbers import format_percent
from clickspark.functions.times import round_to_hour
from clickspark.operators.ordering import add_row_number, top, top_n_per_group
from clickspark.operators.profiles import value_counts
from clickspark.schema import LABEL
from clickspark.workspace import materialize

# Number of top values by click count in each dimension's report; None means no limit.
REPORT_LIMITS = {"ip": 300, "app": 100, "os": 100, "device": None, "channel": 100}


def conversion_by(
    clicks: DataFrame, dimension: str, limit: int | None = None
) -> DataFrame:
    """Return labelled clicks and download rate per non-null value, ranked by clicks, then value."""
    stats = (
        clicks.filter(all_not_null([dimension]))
        .groupBy(dimension)
        .agg(*conversion_aggs())
    )
    if limit is not None:
        return top(stats, [desc("click_count"), dimension], limit)
    stats = materialize(stats.withColumn("_fewer", -col("click_count")))
    ranked = add_row_number(stats, [], ["_fewer", dimension], "ranking").drop("_fewer")
    return ranked.withColumn("ranking", col("ranking").cast("int"))


def conversion_report(clicks: DataFrame, dimension: str) -> DataFrame:
    """Run ``conversion_by`` with the dimension's limit from ``REPORT_LIMITS``."""
    return conversion_by(clicks, dimension, REPORT_LIMITS[dimension])


def hourly_conversion(clicks: DataFrame) -> DataFrame:
    """Return labelled clicks and download rate per nearest hour. Supports streaming input."""
    hour = round_to_hour(col("click_time")).alias("click_rnd")
    return (
        clicks.filter(all_not_null(["click_time"]))
        .groupBy(hour)
        .agg(*conversion_aggs())
    )


def top_channels_per_app(clicks: DataFrame, limit: int) -> DataFrame:
    """Return each app's top channels by click count, with channel and app download rates."""
    grouped = clicks.filter(all_not_null(["app", "channel"])).groupBy("app", "channel")
    order_by = [desc("click_count"), "channel"]
    top_channels = top_n_per_group(
        grouped.agg(*conversion_aggs()), ["app"], order_by, limit
    )
    app_rates = clicks.groupBy("app").agg(avg(LABEL).alias("app_prop_downloaded"))
    return top_channels.join(app_rates, "app").select(
        "app",
        "channel",
        "click_count",
        "prop_downloaded",
        "app_prop_downloaded",
        "ranking",
    )


def top_values_by_clicks(clicks: DataFrame, dimension: str, limit: int) -> DataFrame:
    """Return the non-null values with the most clicks, including unlabelled clicks."""
    return top(value_counts(clicks, dimension), [desc("n_clicks"), dimension], limit)


def label_shares(clicks: DataFrame) -> DataFrame:
    """Return the click count per non-null label and its ``proportion`` of all clicks."""
    total = clicks.agg(F.count("*")).scalar()
    return value_counts(clicks, LABEL).withColumn("proportion", col("n_clicks") / total)


def class_balance(clicks: DataFrame) -> DataFrame:
    """Return two summary rows: one for clicks that led to a download, one for all others."""
    total = col("total")
    downloads = col("downloads")

    def build_outcome(name: str, count: Column) -> Column:
        return struct(
            lit(name).alias("outcome"),
            count.alias("n_clicks"),
            try_divide(count, total).alias("proportion"),
            format_percent(count, total).alias("percent_text"),
        )

    outcomes = array(
        build_outcome("App Downloaded (1)", downloads),
        build_outcome("Not Downloaded (0)", total - downloads),
    )
    counts = clicks.agg(
        F.count("*").alias("total"), count_if(is_download()).alias("downloads")
    )
    return counts.select(inline(outcomes))
