"""Apply late-arriving and corrected clicks to stored tables.

Every step is idempotent and safe to interrupt: it commits one new version, and updates that were
already applied are no-ops.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide

from clickspark.functions.clicks import sum_aggs
from clickspark.operators.corrections import (
    dimension_totals,
    find_changes,
    recompute_affected_features,
    with_null_update_no,
)
from clickspark.operators.features import add_time_parts
from clickspark.operators.joins import semi_join
from clickspark.schema import BASE_FEATURE_COLUMNS, ID_COLUMNS, LABEL
from clickspark.session import Limit
from clickspark.sources.keyed_table import KeyedTable
from clickspark.workspace import materialize

_AGGREGATE_KEYS = ("dimension", "code")


def merge_updates(log_table: KeyedTable, updates: DataFrame) -> None:
    """Upsert updates into the click log, writing only the changed rows."""
    log_table.upsert(find_changes(log_table.read(near=updates), updates).new)


def refresh_features(table: KeyedTable, updates: DataFrame) -> None:
    """Incrementally update a feature table to match a full rebuild from the corrected log.

    If the recomputed rows exceed the broadcast limit, overwrite the table instead of upserting.
    """
    features_df = table.read()
    clicks = features_df.select("row_no", "update_no", *BASE_FEATURE_COLUMNS, LABEL)
    recomputed = recompute_affected_features(
        features_df, find_changes(clicks, add_time_parts(updates))
    )
    if recomputed.n_recomputed > Limit.BROADCAST_ROWS.of(table.spark):
        table.overwrite(recomputed.whole)
    else:
        table.upsert(recomputed.changed)


@dataclass(frozen=True)
class CorrectedConversion:
    """Click counts and conversion rates per ID column value, kept in sync with log corrections."""

    log: KeyedTable
    totals: KeyedTable

    @classmethod
    def at(cls, spark: SparkSession, base_dir: str) -> "CorrectedConversion":
        """Return an instance backed by the log and totals tables under ``base_dir``."""
        return cls(
            KeyedTable(spark, f"{base_dir}/log", ["row_no"]),
            KeyedTable(spark, f"{base_dir}/totals", _AGGREGATE_KEYS),
        )

    def create(self, clicks: DataFrame) -> None:
        """Initialize the log and totals tables if they do not exist."""
        self.log.create(with_null_update_no(clicks), clicks.count())
        self.totals.create(dimension_totals(clicks, ID_COLUMNS))

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        """Apply a batch of updates, adding new rows to the totals and retracting replaced rows.

        Both tables are read as of the version before this batch, so a replay computes the same
        changes even if one table was already written.
        """
        version = batch_id + 1
        changes = find_changes(self.log.read(before=version, near=updates), updates)
        added_df = dimension_totals(changes.new, ID_COLUMNS)
        retracted_df = dimension_totals(changes.old, ID_COLUMNS, sign=-1)
        delta_df = materialize(added_df.unionByName(retracted_df))
        affected_df = semi_join(
            self.totals.read(before=version, near=delta_df), delta_df, _AGGREGATE_KEYS
        )
        metric_cols = [name for name in delta_df.columns if name not in _AGGREGATE_KEYS]
        totals_df = (
            affected_df.unionByName(delta_df)
            .groupBy(*_AGGREGATE_KEYS)
            .agg(*sum_aggs(*metric_cols))
        )
        self.totals.upsert(totals_df, version)
        self.log.upsert(changes.new, version)

    def report(self) -> DataFrame:
        """Return the current metrics, omitting values with no clicks left after corrections."""
        conversion_rate = try_divide("label_sum", "click_count").alias(
            "prop_downloaded"
        )
        nonzero_df = self.totals.read().filter(col("n_rows") > 0)
        return nonzero_df.select(*_AGGREGATE_KEYS, "click_count", conversion_rate)
