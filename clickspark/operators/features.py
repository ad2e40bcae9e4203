"""Feature engineering for the download models: 8 base features and 16 group aggregates."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, hour, lit, struct

from clickspark.functions.numbers import wrap_unsigned
from clickspark.functions.times import delay_seconds, round_to_hour, time_parts
from clickspark.operators.group_stats import GroupStat, Measure, add_group_stats
from clickspark.operators.joins import lookup_join
from clickspark.schema import BASE_FEATURE_COLUMNS, ID_COLUMNS, LABEL, TIME_PARTS
from clickspark.workspace import materialize

APP_CHANNEL_COUNT_FEATURE = GroupStat(
    "x_channelu", Measure.DISTINCT, ("app",), "channel"
)

# Group features in model input order. The column names are established, and some are
# misleading: ip_totchan_count is a variance, and x_osc is unrelated to the os column.
GROUP_FEATURES = (
    GroupStat("ip_totcount", Measure.ROWS, ("ip", "day", "hour")),
    GroupStat("ip_totchan_count", Measure.VARIANCE, ("ip", "channel", "day"), "hour"),
    GroupStat("ipapp_count", Measure.ROWS, ("ip", "app")),
    GroupStat("ipappos_count", Measure.ROWS, ("ip", "app", "os")),
    GroupStat("ipappos_var", Measure.VARIANCE, ("ip", "app", "os"), "hour"),
    GroupStat("ipappchannelvar_day", Measure.VARIANCE, ("ip", "app", "channel"), "day"),
    GroupStat("ipappchannelmean_hour", Measure.MEAN, ("ip", "app", "channel"), "hour"),
    GroupStat("x_channel", Measure.DISTINCT, ("ip",), "channel"),
    GroupStat("x_appc", Measure.OTHER_ROWS, ("ip", "device", "os"), running=True),
    GroupStat("x_hour", Measure.DISTINCT, ("ip", "day"), "hour"),
    GroupStat("x_app", Measure.DISTINCT, ("ip",), "app"),
    GroupStat("x_os", Measure.DISTINCT, ("ip", "app"), "os"),
    GroupStat("x_device", Measure.DISTINCT, ("ip",), "device"),
    APP_CHANNEL_COUNT_FEATURE,
    GroupStat("x_osc", Measure.OTHER_ROWS, ("ip",), running=True),
    GroupStat("x_appu", Measure.DISTINCT, ("ip", "device", "os"), "app"),
)
IP_FEATURES = tuple(
    feature for feature in GROUP_FEATURES if feature != APP_CHANNEL_COUNT_FEATURE
)
POINT_IN_TIME_FEATURES = tuple(
    replace(feature, running=True) for feature in GROUP_FEATURES
)

DERIVED_FEATURE_COLUMNS = (*TIME_PARTS, *(feature.name for feature in GROUP_FEATURES))
ALL_FEATURE_COLUMNS = (*ID_COLUMNS, *DERIVED_FEATURE_COLUMNS)

# Bit widths of the count features that are downcast to fewer than 32 bits.
DOWNCAST_BIT_WIDTHS = {
    "x_channel": 8,
    "x_hour": 8,
    "x_app": 8,
    "x_os": 8,
    "x_device": 16,
    "ip_totcount": 16,
    "ipapp_count": 16,
    "ipappos_count": 16,
}


def get_features_by_measure(*measures: Measure) -> list[GroupStat]:
    """Return the group features that use any of the given measures."""
    return [feature for feature in GROUP_FEATURES if feature.measure in measures]


COUNT_FEATURES = get_features_by_measure(
    Measure.ROWS, Measure.OTHER_ROWS, Measure.DISTINCT
)


def add_time_parts(clicks: DataFrame) -> DataFrame:
    """Add the ``hour``, ``day`` of month and ``minute`` of each click."""
    return clicks.withColumns(time_parts())


def add_time_columns(clicks: DataFrame) -> DataFrame:
    """Add the nearest full hour, the hour of day and the seconds from click to download."""
    return clicks.withColumns(
        {
            "click_rnd": round_to_hour(col("click_time")),
            "click_hour": hour("click_time"),
            "delay_seconds": delay_seconds(),
        }
    )


def count_channels_per_app(clicks: DataFrame) -> DataFrame:
    """Return one row per app with its distinct channel count as ``x_channelu``."""
    by_app = clicks.filter(col("app").isNotNull()).groupBy("app")
    return by_app.agg(count_distinct("channel").alias(APP_CHANNEL_COUNT_FEATURE.name))


def add_features(
    clicks: DataFrame,
    features: Sequence[GroupStat] = GROUP_FEATURES,
    order: str = "row_no",
) -> DataFrame:
    """Add the time parts and the given group features. ``order`` is a unique file-order column.

    Clicks are shuffled once, by ip. App cardinality is low, so its feature uses a lookup join.
    """
    with_time_df = add_time_parts(clicks)
    if APP_CHANNEL_COUNT_FEATURE not in features:
        return add_group_stats(with_time_df, features, order)
    # A single scan gives both the channels per app and the total row count.
    app_channel_counts = materialize(clicks.groupBy("app", "channel").count())
    n_rows = app_channel_counts.agg(F.sum("count")).first()[0] or 0
    joined_df = lookup_join(
        with_time_df, count_channels_per_app(app_channel_counts), "app"
    )
    return add_group_stats(
        joined_df,
        [f for f in features if f != APP_CHANNEL_COUNT_FEATURE],
        order,
        with_time_df,
        n_rows,
    )


def build_feature_table(clicks: DataFrame, order: str = "row_no") -> DataFrame:
    """Return the ``order`` column, all 24 features and the label, if present."""
    label_cols = [LABEL] if LABEL in clicks.columns else []
    return add_features(clicks, order=order).select(
        order, *ALL_FEATURE_COLUMNS, *label_cols
    )


def build_features_with_history(
    history: Sequence[DataFrame], clicks: DataFrame, key: str
) -> DataFrame:
    """Compute derived features for ``clicks`` as if appended to ``history`` in ``key`` order."""
    logs = [*((log, "row_no") for log in history), (clicks, key)]
    combined_df = reduce(
        DataFrame.unionByName,
        (
            log.select(
                struct(lit(log_index).alias("log"), col(order).alias("key")).alias(
                    "place"
                ),
                *ID_COLUMNS,
                "click_time",
            )
            for log_index, (log, order) in enumerate(logs)
        ),
    )
    current_df = add_features(combined_df, order="place").filter(
        col("place.log") == len(history)
    )
    return current_df.select(col("place.key").alias(key), *DERIVED_FEATURE_COLUMNS)


def union_base_features(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the train and test clicks into one table of the eight base features."""

    def select_base_features(
        clicks: DataFrame, dataset: str, key: str, *extra_cols: str
    ) -> DataFrame:
        return add_time_parts(clicks).select(
            lit(dataset).alias("dataset"),
            col(key).alias("click_key"),
            *BASE_FEATURE_COLUMNS,
            *extra_cols,
        )

    return select_base_features(train, "train", "row_no", LABEL).unionByName(
        select_base_features(test, "test", "click_id"), allowMissingColumns=True
    )


def downcast_features(features: DataFrame) -> DataFrame:
    """Wrap counts to their unsigned bit widths and cast means and variances to 32-bit floats.

    Use this only for models trained on downcast values; all other jobs keep the exact counts.
    """
    count_cols = {
        feature.name: wrap_unsigned(
            col(feature.name), DOWNCAST_BIT_WIDTHS.get(feature.name, 32)
        )
        for feature in COUNT_FEATURES
    }
    float_cols = {
        feature.name: col(feature.name).cast("float")
        for feature in get_features_by_measure(Measure.MEAN, Measure.VARIANCE)
    }
    return features.withColumns(count_cols | float_cols)
