"""Click log aggregations for fraud review."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from clickspark.functions.clicks import (
    all_not_null,
    class_count_aggs,
    is_download,
    is_labelled,
)
from clickspark.functions.times import hour_index
from clickspark.operators.joins import null_safe_isin, lookup_join
from clickspark.operators.ordering import SliceSample, deal, get_rows_per_slice
from clickspark.schema import LABEL

_PROFILE_DIMENSIONS = ("app", "channel", "device", "hour")


def build_ip_profiles(clicks: DataFrame) -> DataFrame:
    """Profile each IP: clicks, downloads, distinct counts, peak hourly clicks and first/last click.

    Most IPs have too few clicks to benefit from map-side aggregation, so they are repartitioned
    into bounded-size tasks first. Hot IPs are pre-aggregated per dimension value before shuffling.
    """
    clicks = clicks.filter(all_not_null(["ip"]))
    n_rows = clicks.count()
    if n_rows <= get_rows_per_slice(clicks.sparkSession, n_rows):
        return _aggregate_ip_profiles(clicks)
    is_hot_key = null_safe_isin(
        "ip", SliceSample.of(clicks.select("ip"), n_rows).busy_keys("ip")
    )
    non_hot_df = deal(clicks.filter(~is_hot_key), n_rows, "ip")
    return _aggregate_ip_profiles(non_hot_df).unionByName(
        _aggregate_ip_profiles(clicks.filter(is_hot_key))
    )


def _aggregate_ip_profiles(clicks: DataFrame) -> DataFrame:
    dimension_structs = (
        struct(
            lit(dimension).alias("trait"), col(dimension).cast("bigint").alias("value")
        )
        for dimension in _PROFILE_DIMENSIONS
    )
    # Unlike ``unpivot``, ``inline`` lets Spark see that rows are still partitioned by ip.
    dimension_stats = (
        clicks.withColumn("hour", hour_index(col("click_time")))
        .select("ip", "click_time", LABEL, inline(array(*dimension_structs)))
        .groupBy("ip", "trait", "value")
        .agg(
            count("*").alias("rows"),
            count_if(is_download()).alias("downloads"),
            F.min("click_time").alias("first_click"),
            F.max("click_time").alias("last_click"),
        )
    )

    def when_dimension(dimension: str, column: str) -> Column:
        return when(col("trait") == dimension, col(column))

    hourly_clicks = when(
        when_dimension("hour", "value").isNotNull(), col("rows")
    ).otherwise(0)
    return dimension_stats.groupBy("ip").agg(
        F.sum(when_dimension("hour", "rows")).alias("n_clicks"),
        F.sum(when_dimension("hour", "downloads")).alias("downloads"),
        count(when_dimension("app", "value")).alias("x_app"),
        count(when_dimension("channel", "value")).alias("x_channel"),
        count(when_dimension("device", "value")).alias("x_device"),
        count(when_dimension("hour", "value")).alias("active_hours"),
        F.max(hourly_clicks).alias("peak_hour_clicks"),
        F.min("first_click").alias("first_click"),
        F.max("last_click").alias("last_click"),
    )


def find_suspect_ips(
    clicks: DataFrame, min_clicks: int = 100, odds_threshold: int = 354
) -> DataFrame:
    """Return IPs with high click volume and a low download rate.

    An IP is suspect if it has at least ``min_clicks`` labelled clicks and more than
    ``odds_threshold`` non-converting clicks per download.
    """
    positives = col("positives")
    negatives = col("negatives")
    ip_counts = (
        clicks.filter(all_not_null(["ip"])).groupBy("ip").agg(*class_count_aggs())
    )
    is_suspect = (positives + negatives >= min_clicks) & (
        negatives > odds_threshold * positives
    )
    return ip_counts.filter(is_suspect).select("ip")


def suspect_share_by_channel(clicks: DataFrame, suspect_ips: DataFrame) -> DataFrame:
    """Compute each channel's share of labelled clicks from suspect IPs and others' download rate."""
    labelled_df = clicks.filter(is_labelled() & all_not_null(["channel"])).select(
        "channel", "ip", LABEL
    )
    flagged_df = lookup_join(
        labelled_df, suspect_ips.withColumn("suspect", col("ip")), "ip"
    )
    source_stats = flagged_df.groupBy("channel", "suspect").agg(
        count("*").alias("rows"), avg(LABEL).alias("rate")
    )
    is_suspect = col("suspect").isNotNull()
    suspect_clicks = F.sum(when(is_suspect, col("rows")).otherwise(0))
    return source_stats.groupBy("channel").agg(
        F.sum("rows").alias("n_clicks"),
        suspect_clicks.alias("suspect_clicks"),
        count("suspect").alias("suspect_ips"),
        (suspect_clicks / F.sum("rows")).alias("suspect_share"),
        F.max(when(~is_suspect, col("rate"))).alias("other_prop_downloaded"),
    )
