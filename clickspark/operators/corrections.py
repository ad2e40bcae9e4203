"""Upserts of late-arriving and corrected clicks. Each update is a full row keyed by ``row_no``."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, struct

from clickspark.functions.clicks import all_not_null
from clickspark.operators.features import (
    APP_CHANNEL_COUNT_FEATURE,
    IP_FEATURES,
    count_channels_per_app,
)
from clickspark.operators.group_stats import add_group_stats
from clickspark.operators.joins import (
    lookup_join,
    flag_possible_matches,
    semi_join,
    anti_join,
)
from clickspark.operators.ordering import top_n_per_group
from clickspark.schema import LABEL
from clickspark.workspace import materialize


@dataclass(frozen=True)
class ChangeSet:
    """The ``new`` row versions upserted by a batch of updates and the ``old`` ones they replace."""

    new: DataFrame
    old: DataFrame


@dataclass(frozen=True)
class RevisionResult:
    """The ``changed`` rows, how many of them were recomputed, and the ``whole`` updated table."""

    changed: DataFrame
    whole: DataFrame
    n_recomputed: int


def with_null_update_no(df: DataFrame) -> DataFrame:
    """Add a null ``update_no`` column to rows that have never been updated."""
    return df.withColumn("update_no", lit(None).cast("bigint"))


def find_changes(target: DataFrame, updates: DataFrame) -> ChangeSet:
    """Keep each click's latest update if it is newer than the version in ``target``.

    Updates may therefore be duplicated, out of order or split across any number of batches. Both
    DataFrames in the result have the columns of ``target``, which is scanned once.
    """
    latest_updates = materialize(
        top_n_per_group(updates, ["row_no"], [desc("update_no")], 1)
    )
    matched = semi_join(target, latest_updates, ["row_no"])
    row_struct = struct(*target.columns)
    versions = latest_updates.select("row_no", row_struct.alias("new")).join(
        matched.select("row_no", row_struct.alias("old")), "row_no", "left"
    )
    old_update_no = col("old.update_no")
    versions = materialize(
        versions.filter(old_update_no.isNull() | (col("new.update_no") > old_update_no))
    )
    return ChangeSet(
        versions.select("new.*"), versions.filter(all_not_null(["old"])).select("old.*")
    )


def dimension_totals(
    clicks: DataFrame, dimensions: Sequence[str], sign: int = 1
) -> DataFrame:
    """Return additive totals per ``dimension`` and non-null ``code``; ``sign=-1`` retracts them."""
    unpivoted = clicks.unpivot(LABEL, list(dimensions), "dimension", "code")
    return (
        unpivoted.filter(all_not_null(["code"]))
        .groupBy("dimension", col("code").cast("bigint").alias("code"))
        .agg(
            (sign * count("*")).alias("n_rows"),
            (sign * count(LABEL)).alias("click_count"),
            (sign * F.sum(coalesce(LABEL, lit(0)))).alias("label_sum"),
        )
    )


def recompute_affected_features(
    features: DataFrame, changes: ChangeSet
) -> RevisionResult:
    """Incrementally update the feature table rows that ``changes`` can affect.

    Features are recomputed for every IP with an added or replaced row, and for IPs whose hash
    collides with one of those. The remaining rows only have their app's channel count updated,
    if it changed.
    """
    base_cols = changes.new.columns
    retained = anti_join(features, changes.new, ["row_no"])
    affected_ips = (
        changes.new.select("ip")
        .union(changes.old.select("ip"))
        .filter(all_not_null(["ip"]))
    )
    channel_counts = count_channels_per_app(
        retained.select(*base_cols).unionByName(changes.new)
    )
    channel_counts = materialize(
        channel_counts.withColumnRenamed(APP_CHANNEL_COUNT_FEATURE.name, "_channels")
    )

    retained = flag_possible_matches(
        lookup_join(retained, channel_counts, "app"), affected_ips, ["ip"], "_stale"
    )
    stale = retained.filter(col("_stale")).select(*base_cols, "_channels")
    stale = stale.unionByName(lookup_join(changes.new, channel_counts, "app"))
    n_stale = stale.count()
    recomputed = add_group_stats(stale, IP_FEATURES, "row_no", n_rows=n_stale)

    def union_with_recomputed(df: DataFrame) -> DataFrame:
        combined = recomputed.unionByName(
            df.drop("_stale", APP_CHANNEL_COUNT_FEATURE.name)
        )
        return combined.withColumnRenamed(
            "_channels", APP_CHANNEL_COUNT_FEATURE.name
        ).select(*features.columns)

    non_stale = retained.filter(~col("_stale"))
    channel_count_changed = ~col("_channels").eqNullSafe(
        col(APP_CHANNEL_COUNT_FEATURE.name)
    )
    return RevisionResult(
        union_with_recomputed(non_stale.filter(channel_count_changed)),
        union_with_recomputed(non_stale),
        n_stale,
    )
