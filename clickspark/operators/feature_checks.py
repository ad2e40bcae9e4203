"""Feature quality reports: overflow, predictive power, key coverage and drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count_if,
    get,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from clickspark.functions.clicks import all_not_null, conversion_aggs, sum_aggs
from clickspark.functions.numbers import (
    floor_power_of_two,
    to_wide_decimal,
    wrap_unsigned,
)
from clickspark.operators.joins import fill_missing_keys
from clickspark.operators.metrics import summarise_scores, to_label_counts
from clickspark.operators.ordering import add_running_sums, top
from clickspark.schema import ID_COLUMNS, LABEL
from clickspark.workspace import materialize

# The individual ID columns, plus the composite keys used by group features.
FEATURE_KEYS = (
    *((id_col,) for id_col in ID_COLUMNS),
    ("ip", "app"),
    ("ip", "app", "os"),
    ("ip", "app", "channel"),
    ("ip", "device", "os"),
)


def build_overflow_report(features: DataFrame, bit_widths: dict[str, int]) -> DataFrame:
    """Report how often each count overflows its bit width and how wraparound affects its mean."""
    report_structs = (
        struct(
            lit(name).alias("feature"),
            lit(bits).alias("bits"),
            F.max(name).alias("max_value"),
            count_if(col(name) >= 2**bits).alias("overflow_rows"),
            avg(name).alias("mean_value"),
            avg(wrap_unsigned(col(name), bits)).alias("mean_wrapped"),
        )
        for name, bits in bit_widths.items()
    )
    return features.agg(array(*report_structs).alias("reports")).select(
        inline("reports")
    )


def conversion_by_count_bucket(
    features: DataFrame, count_cols: Sequence[str]
) -> DataFrame:
    """Compute clicks and download rate per count feature and bucket (0, 1, 2-3, 4-7, ...)."""
    long_df = features.unpivot(LABEL, list(count_cols), "feature", "value").filter(
        all_not_null(["value"])
    )
    bucket = floor_power_of_two(col("value")).alias("band_start")
    return long_df.groupBy("feature", bucket).agg(*conversion_aggs())


def rank_features_by_auc(features: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Rank features by how far their univariate AUC is from 0.5."""
    double_cols = [col(name).cast("double").alias(name) for name in feature_cols]
    long_df = features.select(LABEL, *double_cols).unpivot(
        LABEL, list(feature_cols), "feature", "value"
    )
    summary = summarise_scores(
        to_label_counts(long_df, "value", ["feature"]), ["feature"]
    ).select(
        "feature",
        (col("positives") + col("negatives")).alias("n"),
        col("positive_mean").alias("mean_downloaded"),
        col("negative_mean").alias("mean_other"),
        "auc",
        "gini",
    )
    filled_df = fill_missing_keys(summary, "feature", feature_cols, zeros=["n"])
    return top(
        filled_df, [F.abs("gini").desc_nulls_last(), "feature"], len(feature_cols)
    ).drop("gini")


def drift(
    train: DataFrame,
    test: DataFrame,
    feature_cols: Sequence[str],
    categories: Sequence[str],
) -> DataFrame:
    """Compute the exact train/test drift of each feature's non-null values, from 0 to 1.

    ``distance`` is the total variation distance for ``categories`` and the Kolmogorov-Smirnov
    statistic for numeric features. It is null if either dataset has no non-null values.
    """
    double_cols = [col(name).cast("double") for name in feature_cols]
    combined_df = train.select(
        lit(1).alias("train"), lit(0).alias("test"), *double_cols
    )
    combined_df = combined_df.union(test.select(lit(0), lit(1), *double_cols))
    long_df = combined_df.unpivot(
        ["train", "test"], list(feature_cols), "feature", "value"
    )
    counts = materialize(
        long_df.groupBy("feature", "value").agg(*sum_aggs("train", "test"))
    )

    not_null = col("value").isNotNull().cast("int")
    train_count = not_null * col("train")
    test_count = not_null * col("test")
    cumulative_df = add_running_sums(
        counts, ["feature"], ["value"], train_seen=train_count, test_seen=test_count
    )

    def scaled_abs_diff(train_rows: Column, test_rows: Column) -> Column:
        """Return the absolute difference in proportions, scaled by both totals to be an integer."""
        train_n = col("train_seen_total")
        test_n = col("test_seen_total")
        return F.abs(
            to_wide_decimal(train_rows) * test_n - to_wide_decimal(test_rows) * train_n
        )

    total_variation = F.sum(scaled_abs_diff(train_count, test_count)).cast("double") / 2
    ks_statistic = F.max(scaled_abs_diff(col("train_seen"), col("test_seen"))).cast(
        "double"
    )
    scaled_distance = when(
        col("feature").isin(list(categories)), total_variation
    ).otherwise(ks_statistic)
    scale = (to_wide_decimal(F.sum(train_count)) * F.sum(test_count)).cast("double")
    report = cumulative_df.groupBy("feature").agg(
        F.sum(train_count).alias("train_n"),
        F.sum(test_count).alias("test_n"),
        F.sum(col("train") - train_count).alias("train_nulls"),
        F.sum(col("test") - test_count).alias("test_nulls"),
        try_divide(scaled_distance, scale).alias("distance"),
    )
    return fill_missing_keys(
        report, "feature", feature_cols, zeros=report.columns[1:-1]
    )


def key_coverage(
    train: DataFrame, test: DataFrame, keys: Sequence[Sequence[str]] = FEATURE_KEYS
) -> DataFrame:
    """Report each key's train and test cardinality and the test values unseen in training."""
    key_names = [",".join(key) for key in keys]
    part_cols = [f"part_{i}" for i in range(max(map(len, keys)))]

    def build_key_struct(key_index: int, key: Sequence[str]) -> Column:
        padded = [*map(col, key), *[lit(0)] * (len(part_cols) - len(key))]
        return struct(
            when(all_not_null(key), key_index).alias("key_no"),
            *(
                value.cast("bigint").alias(name)
                for value, name in zip(padded, part_cols)
            ),
        )

    key_structs = array(
        *(build_key_struct(key_index, key) for key_index, key in enumerate(keys))
    )
    train_keys = train.select(inline(key_structs), lit(True).alias("trained"))
    test_keys = test.select(inline(key_structs), lit(False).alias("trained"))
    distinct_keys = (
        train_keys.unionByName(test_keys)
        .filter(all_not_null(["key_no"]))
        .groupBy("key_no", *part_cols)
        .agg(
            bool_or("trained").alias("seen"),
            count_if(~col("trained")).alias("test_rows"),
        )
    )
    is_unseen = ~col("seen")
    summary = distinct_keys.groupBy(
        get(lit(key_names), "key_no").alias("key_name")
    ).agg(
        count_if("seen").alias("train_keys"),
        count_if(col("test_rows") > 0).alias("test_keys"),
        count_if(is_unseen).alias("unseen_keys"),
        F.sum(when(is_unseen, col("test_rows"))).alias("unseen_clicks"),
    )
    return fill_missing_keys(summary, "key_name", key_names, zeros=summary.columns[1:])
