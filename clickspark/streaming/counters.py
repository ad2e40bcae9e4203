"""Click counts over an unbounded stream. No watermark is set, so late data is never dropped."""

from collections.abc import Iterator
from dataclasses import replace
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    posexplode,
    split,
)

from clickspark.functions.clicks import all_not_null, is_download, sum_aggs
from clickspark.operators.features import add_time_parts, get_features_by_measure
from clickspark.operators.group_stats import GroupStat, Measure, add_group_stats
from clickspark.operators.joins import semi_join
from clickspark.session import add_package_to_worker_path
from clickspark.sources.keyed_table import KeyedTable
from clickspark.sources.tables import write_table
from clickspark.workspace import materialize

_DISTINCT_COUNT_COLUMNS = ("channel", "app", "device")


def ip_hour_clicks(clicks: DataFrame) -> DataFrame:
    """Count clicks and downloads per IP, day of month and hour."""
    time_parts_df = add_time_parts(clicks.filter(all_not_null(["ip", "click_time"])))
    return time_parts_df.groupBy("ip", "day", "hour").agg(
        count("*").alias("ip_totcount"), count_if(is_download()).alias("downloads")
    )


def ip_distinct_counts(clicks: DataFrame) -> DataFrame:
    """Return the click count and exact distinct channel, app and device counts per IP.

    Each (IP, value) pair is a separate state store entry, so entries stay small for hot IPs.
    """
    add_package_to_worker_path(clicks.sparkSession)
    clicks = clicks.filter(all_not_null(["ip"]))
    exploded_df = clicks.select(
        "ip", posexplode(array(*_DISTINCT_COUNT_COLUMNS)).alias("trait", "value")
    ).dropna()
    distinct_df = exploded_df.mapInArrow(
        _deduplicate_batches, exploded_df.schema
    ).dropDuplicates()
    events_df = clicks.select("ip").unionByName(distinct_df, allowMissingColumns=True)
    return events_df.groupBy("ip").agg(
        count_if(col("trait").isNull()).alias("n_clicks"),
        *(
            count_if(col("trait") == i).alias(f"x_{name}")
            for i, name in enumerate(_DISTINCT_COUNT_COLUMNS)
        ),
    )


def number_batch(
    counters: KeyedTable, path: str, clicks: DataFrame, batch: int
) -> None:
    """Write the running counts for a micro-batch. Batches must arrive in ``row_no`` order.

    Stored counters are unioned into the batch as rows that sort first and are weighted by their
    click count, so clicks are shuffled only once. Keyed state would send all clicks of a hot IP to
    one task; this approach splits skewed groups across tasks, as batch jobs do.
    """
    features = get_features_by_measure(Measure.OTHER_ROWS)
    batch_counts = materialize(
        reduce(DataFrame.union, (_to_counters(clicks, f) for f in features))
    )
    stored_counts = (
        counters.read(before=batch, near=batch_counts)
        if batch
        else batch_counts.limit(0)
    )
    prior_counts = materialize(semi_join(stored_counts, batch_counts, ["group"]))

    stats = [
        replace(f, measure=Measure.TOTAL, column=f"_weight_{f.name}") for f in features
    ]
    weighted_df = clicks.withColumns(
        {"_is_click": lit(True)} | {s.column: lit(1) for s in stats}
    )
    if batch:
        union = partial(DataFrame.unionByName, allowMissingColumns=True)
        weighted_df = union(
            weighted_df,
            materialize(
                reduce(
                    union,
                    (
                        _counters_to_weighted_rows(prior_counts, s, clicks)
                        for s in stats
                    ),
                )
            ),
        )
    running_counts = add_group_stats(weighted_df, stats, "row_no").filter(
        col("_is_click")
    )
    count_cols = ((col(stat.name) - 1).alias(stat.name) for stat in stats)
    write_table(running_counts.select("row_no", *count_cols), f"{path}/batch={batch}")
    counters.upsert(
        batch_counts.unionByName(prior_counts)
        .groupBy("group")
        .agg(*sum_aggs("clicks")),
        batch,
    )


def _to_counters(clicks: DataFrame, stat: GroupStat) -> DataFrame:
    """Count ``clicks`` per ``group``, a composite key of the statistic's name and key values."""
    counts = clicks.filter(all_not_null(stat.keys)).groupBy(*stat.keys).count()
    group_key = concat_ws(",", lit(stat.name), *stat.keys)
    return counts.select(group_key.alias("group"), col("count").alias("clicks"))


def _counters_to_weighted_rows(
    counters: DataFrame, stat: GroupStat, template_df: DataFrame
) -> DataFrame:
    """Parse one statistic's counters back into key columns, with click counts as weights."""
    parts = split("group", ",")
    key_cols = (
        parts[i].cast(template_df.schema[k].dataType).alias(k)
        for i, k in enumerate(stat.keys, 1)
    )
    return counters.filter(parts[0] == stat.name).select(
        *key_cols, col("clicks").alias(stat.column)
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle; streaming ``dropDuplicates`` does not."""
    for batch in batches:
        distinct = (
            pa.table(batch)
            .group_by(batch.column_names, use_threads=False)
            .aggregate([])
        )
        yield from distinct.to_batches()
