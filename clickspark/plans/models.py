"""Jobs that train, compare and apply the download prediction models."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from clickspark.ml import presets, steps
from clickspark.ml.early_stopping import auc_by_round
from clickspark.ml.model import split_importance
from clickspark.ml.stumps import exact_adaboost
from clickspark.ml.training import Learner, TrainingSet
from clickspark.ml.workflow import ModellingRun, boost_from_files
from clickspark.operators.csv_records import DATASET_COLUMNS
from clickspark.operators.features import ALL_FEATURE_COLUMNS, add_time_parts
from clickspark.schema import BASE_FEATURE_COLUMNS, CATEGORICAL_COLUMNS, LABEL
from clickspark.sources.delivered_files import export_lines
from clickspark.sources.resumable import resumable_folder
from clickspark.sources.tables import read_table, create_small_df
from clickspark.workspace import run_concurrently, resolve_output_dir

_FEATURE_SET_SCHEMA = """feature_set string, n_features int, train_rows bigint, valid_rows bigint,
    best_round int, train_auc double, valid_auc double"""


def extra_trees_scores(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Score the validation set with 32 extremely randomised trees."""
    return _train_and_score_holdout(spark, data_dir, out, presets.EXTRA_TREES)


def random_forest_scores(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Score the validation set with a random forest of 32 trees."""
    return _train_and_score_holdout(spark, data_dir, out, presets.RANDOM_FOREST)


def adaboost_scores(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Score the validation set with Real AdaBoost using 32 decision stumps."""
    return _train_and_score_holdout(spark, data_dir, out, presets.ADABOOST)


def gradient_boosting_scores(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Score the validation set with 32 gradient-boosted trees of depth 3."""
    return _train_and_score_holdout(spark, data_dir, out, presets.GRADIENT_BOOSTING)


def subsampled_boosting_scores(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    trees: int = presets.SUBSAMPLED_NUM_TREES,
) -> DataFrame:
    """Score the validation set with 1,200 boosted trees using row and feature subsampling."""
    return _train_and_score_holdout(
        spark, data_dir, out, replace(presets.SUBSAMPLED_BOOSTING, trees=trees)
    )


def adaboost_stump_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 32 rounds of AdaBoost with exact splits and return the decision stumps as a table."""
    clicks = add_time_parts(read_table(spark, data_dir, "train_clicks"))
    return exact_adaboost(clicks, BASE_FEATURE_COLUMNS, rounds=presets.ADABOOST.trees)


def compare_model_families(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    table: str = "sample_clicks",
    trees: int = presets.SUBSAMPLED_NUM_TREES,
) -> DataFrame:
    """Cross-validate eleven candidates from five model families and rank by worst-fold accuracy."""
    clicks = read_table(spark, data_dir, table)
    return steps.compare_families(
        clicks, presets.family_grids(trees), resolve_output_dir(spark, out)
    )


def select_model_by_auc(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    trees: int = presets.SUBSAMPLED_NUM_TREES,
) -> DataFrame:
    """Tune the subsampled booster by 10-fold AUC, then refit and score it on the sample."""
    clicks = read_table(spark, data_dir, "sample_clicks")
    return steps.tune_and_score(
        clicks, presets.subsampled_grid(trees), resolve_output_dir(spark, out)
    )


def grid_search_fold_scores(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Grid-search gradient boosting, keeping per-fold AUC as class imbalance inflates accuracy."""
    clicks = read_table(spark, data_dir, "sample_clicks")
    scores = steps.run_grid_search(
        clicks, presets.GRADIENT_BOOSTING_GRID, resolve_output_dir(spark, out)
    )
    return scores.drop("model")


def train_weighted_booster(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train and save the class-weighted booster on all 24 features; return its AUC per round."""
    out = resolve_output_dir(spark, out)
    booster = steps.fit_weighted_booster(*_build_feature_tables(spark, data_dir, out))
    return steps.write_booster_artifacts(booster, out)


def weighted_boosting_scores(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Score the validation set with the weighted booster; class weights inflate probabilities."""
    out = resolve_output_dir(spark, out)
    train_df, valid_df = _build_feature_tables(spark, data_dir, out)
    model = steps.save_weighted_booster(train_df, valid_df, out)
    best_round = lit(len(model.trees)).alias("best_round")
    return model.transform(valid_df).select("row_no", LABEL, "probability", best_round)


def score_test_clicks(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write each test click's download probability, as predicted by the saved weighted booster."""
    out = resolve_output_dir(spark, out)
    model = steps.save_weighted_booster(
        *_build_feature_tables(spark, data_dir, out), out
    )
    return steps.predict(read_table(spark, data_dir, "test_clicks"), model, out)


def feature_split_importance(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Rank the weighted booster's features by their split count in the saved trees."""
    out = resolve_output_dir(spark, out)
    steps.save_weighted_booster(*_build_feature_tables(spark, data_dir, out), out)
    return split_importance(spark, f"{out}/model")


def feature_set_comparison(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compare the weighted booster's AUC with and without the group features."""
    train_df, valid_df = _build_feature_tables(
        spark, data_dir, resolve_output_dir(spark, out)
    )
    feature_sets = {"base": BASE_FEATURE_COLUMNS, "all": ALL_FEATURE_COLUMNS}
    training_set = TrainingSet.of(train_df, ALL_FEATURE_COLUMNS, CATEGORICAL_COLUMNS)

    def evaluate(name: str) -> tuple:
        booster = steps.fit_weighted_booster_prepared(
            training_set.with_inputs(feature_sets[name]), valid_df
        )
        best_round = booster.best_round
        (train_auc,) = auc_by_round(
            booster.model, booster.train.rows, range(best_round, best_round + 1)
        )
        sizes = len(feature_sets[name]), booster.train.n_rows, booster.valid.count()
        return name, *sizes, best_round, train_auc, booster.valid_auc[best_round - 1]

    return create_small_df(
        spark, run_concurrently(spark, evaluate, feature_sets), _FEATURE_SET_SCHEMA
    )


def model_delivered_files(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    use_sample: bool = False,
    trees: int = presets.WEIGHTED_NUM_TREES,
) -> DataFrame:
    """Train the weighted booster using only the raw CSV files and score all their records."""
    out = resolve_output_dir(spark, out)
    export_lines(read_table(spark, data_dir, "click_csv_lines"), f"{out}/delivered")
    learner = presets.weighted_boosting(trees)
    return boost_from_files(spark, f"{out}/delivered", out, use_sample, learner)


def run_click_modelling(
    spark: SparkSession, data_dir: str, out: str | None = None, long_trees: int = 60
) -> DataFrame:
    """Run the modelling pipeline on the raw CSV files, stopping and resuming after the leaderboard.

    Returns each output's row count and which of the two attempts wrote it. ``long_trees`` is the
    number of trees in the subsampled ensemble for this run.
    """
    out = resumable_folder(spark, out, data_dir, "click_csv_lines", "valid_clicks")
    export_lines(read_table(spark, data_dir, "click_csv_lines"), f"{out}/delivered")
    run = ModellingRun(
        spark,
        out,
        staged=f"{out}/staged",
        valid=f"{data_dir}/valid_clicks.parquet",
        delivered=f"{out}/delivered",
        families=presets.family_grids(long_trees),
        auc_grid=presets.subsampled_grid(long_trees),
    )
    run.start(stop_after="compare")
    attempt_by_stage = dict(run.start().select("stage", "attempt").collect())
    outputs = (
        *((name, "stage", run.staging.exported(name)) for name in DATASET_COLUMNS),
        ("leaderboard", "compare", run.table("comparison/leaderboard")),
        ("scores", "select", run.table("selection/scores")),
        ("features", "features", run.table("features")),
        ("predictions", "score", run.table("predictions")),
    )
    row_counts = (
        df.agg(
            lit(name).alias("output_name"),
            count("*").alias("row_count"),
            lit(attempt_by_stage[stage]).alias("attempt"),
        )
        for name, stage, df in outputs
    )
    return reduce(DataFrame.unionByName, row_counts)


def _train_and_score_holdout(
    spark: SparkSession, data_dir: str, out: str | None, learner: Learner
) -> DataFrame:
    """Train on the eight base features, save and reload the model, and score the validation set."""
    train_df = read_table(spark, data_dir, "train_clicks")
    model = steps.fit_base_model(train_df, learner, resolve_output_dir(spark, out))
    valid_df = add_time_parts(read_table(spark, data_dir, "valid_clicks"))
    return model.transform(valid_df).select("row_no", LABEL, "probability")


def _build_feature_tables(
    spark: SparkSession, data_dir: str, out: str
) -> list[DataFrame]:
    """Build and write the training and validation feature tables."""
    clicks_by_split = {
        split: read_table(spark, data_dir, f"{split}_clicks")
        for split in ("train", "valid")
    }
    return steps.write_feature_tables(out, **clicks_by_split)
