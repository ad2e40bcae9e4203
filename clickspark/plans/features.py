"""Feature engineering jobs and feature quality reports."""

from pyspark.sql import DataFrame, SparkSession

from clickspark.operators import categories, feature_checks, features
from clickspark.operators.group_stats import Measure
from clickspark.schema import CATEGORICAL_COLUMNS
from clickspark.sources.tables import read_table, write_table
from clickspark.workspace import resolve_output_dir


def base_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the training and test clicks into one table of the eight base features."""
    return features.union_base_features(
        _read_train_clicks(spark, data_dir), _read_test_clicks(spark, data_dir)
    )


def click_time_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each click's time rounded to the hour, hour of day and download delay in seconds."""
    clicks = features.add_time_columns(_read_train_clicks(spark, data_dir))
    return clicks.select("row_no", "click_rnd", "click_hour", "delay_seconds")


def encode_categories(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fit and save up to 250 levels per categorical column, then encode the test clicks."""
    levels = categories.fit_category_levels(
        features.add_time_parts(_read_train_clicks(spark, data_dir)),
        CATEGORICAL_COLUMNS,
    )
    levels = write_table(levels, f"{resolve_output_dir(spark, out)}/category_levels")
    test_df = features.add_time_parts(_read_test_clicks(spark, data_dir))
    encoded_df = categories.add_levels(test_df, levels, CATEGORICAL_COLUMNS)
    return encoded_df.select(
        "click_id", *(f"{name}_level" for name in CATEGORICAL_COLUMNS)
    )


def click_feature_table(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the training feature table, with 24 features and the label for each click."""
    features_df = features.build_feature_table(_read_train_clicks(spark, data_dir))
    return write_table(features_df, f"{resolve_output_dir(spark, out)}/features")


def narrow_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downcast the feature table: counts wrap on overflow and moments become 32-bit floats."""
    return features.downcast_features(
        features.build_feature_table(_read_train_clicks(spark, data_dir))
    )


def distinct_count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven distinct-count features for each click, such as channels per IP."""
    return _build_features_by_measure(
        _read_train_clicks(spark, data_dir), Measure.DISTINCT
    )


def running_count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each click's running count of prior clicks by ip and by (ip, device, os)."""
    counts = _build_features_by_measure(
        _read_train_clicks(spark, data_dir), Measure.OTHER_ROWS
    )
    return counts.select("row_no", "x_osc", "x_appc")


def group_size_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each click's group size by (ip, day, hour), (ip, app) and (ip, app, os)."""
    return _build_features_by_measure(_read_train_clicks(spark, data_dir), Measure.ROWS)


def time_spread_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three variances and the mean that describe when each click's IP is active."""
    return _build_features_by_measure(
        _read_train_clicks(spark, data_dir), Measure.VARIANCE, Measure.MEAN
    )


def test_features_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute group features for the test clicks, aggregating over the full click history."""
    history = [
        _read_train_clicks(spark, data_dir),
        read_table(spark, data_dir, "valid_clicks"),
    ]
    return features.build_features_with_history(
        history, _read_test_clicks(spark, data_dir), "click_id"
    )


def past_only_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time group features to prevent leakage from later clicks."""
    clicks = features.add_features(
        _read_train_clicks(spark, data_dir), features.POINT_IN_TIME_FEATURES
    )
    return clicks.select("row_no", *features.DERIVED_FEATURE_COLUMNS)


def narrow_count_overflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which counts overflow their 8-bit or 16-bit types and the effect of wraparound."""
    downcast_specs = [
        f for f in features.GROUP_FEATURES if f.name in features.DOWNCAST_BIT_WIDTHS
    ]
    clicks = features.add_features(_read_train_clicks(spark, data_dir), downcast_specs)
    return feature_checks.build_overflow_report(clicks, features.DOWNCAST_BIT_WIDTHS)


def conversion_by_feature_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the conversion rate by power-of-two bucket for each of the twelve count features."""
    clicks = features.add_features(
        _read_train_clicks(spark, data_dir), features.COUNT_FEATURES
    )
    return feature_checks.conversion_by_count_bucket(
        clicks, [f.name for f in features.COUNT_FEATURES]
    )


def feature_auc_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 24 features by how well each predicts downloads, using univariate AUC."""
    features_df = features.build_feature_table(_read_train_clicks(spark, data_dir))
    return feature_checks.rank_features_by_auc(
        features_df, features.ALL_FEATURE_COLUMNS
    )


def test_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test clicks whose IDs or grouping keys do not appear in the training data."""
    return feature_checks.key_coverage(
        _read_train_clicks(spark, data_dir), _read_test_clicks(spark, data_dir)
    )


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each of the 24 features between the training and test clicks."""
    train_df = features.build_feature_table(_read_train_clicks(spark, data_dir))
    test_df = features.build_feature_table(
        _read_test_clicks(spark, data_dir), "click_id"
    )
    return feature_checks.drift(
        train_df, test_df, features.ALL_FEATURE_COLUMNS, CATEGORICAL_COLUMNS
    )


def _build_features_by_measure(clicks: DataFrame, *measures: Measure) -> DataFrame:
    feature_specs = features.get_features_by_measure(*measures)
    return features.add_features(clicks, feature_specs).select(
        "row_no", *(f.name for f in feature_specs)
    )


def _read_train_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_clicks")


def _read_test_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "test_clicks")
