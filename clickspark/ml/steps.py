"""Modelling pipeline steps for a click log. Each writes its tables and models to a folder."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from clickspark.functions.clicks import class_count_aggs
from clickspark.ml import presets
from clickspark.ml.boosting import GradientBoosting
from clickspark.ml.early_stopping import StoppedBooster, fit_until_stale
from clickspark.ml.model import TreeEnsemble, split_importance
from clickspark.ml.selection import Candidate, CrossValidation
from clickspark.ml.training import Learner, TrainingSet
from clickspark.operators import metrics
from clickspark.operators.features import (
    ALL_FEATURE_COLUMNS,
    add_features,
    add_time_parts,
    build_feature_table,
)
from clickspark.operators.splits import add_time_holdout
from clickspark.schema import CATEGORICAL_COLUMNS, LABEL
from clickspark.sources.tables import write_table
from clickspark.workspace import run_concurrently, materialize


class SearchResult(NamedTuple):
    """The result of a hyperparameter search: the best ``candidate`` and its refitted ``model``."""

    search: CrossValidation
    fold_scores: DataFrame
    candidate: Candidate
    model: TreeEnsemble


def has_both_classes(clicks: DataFrame) -> bool:
    """Return whether the clicks include both positive and negative labels."""
    return all(clicks.agg(*class_count_aggs()).first())


def split_by_time(clicks: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the clicks partitioned by ``side`` and return the training and validation splits.

    Clicks without a timestamp go to training. Raises ``ValueError`` if either split lacks a class.
    """
    with_split = add_time_holdout(materialize(clicks)).replace(
        "undated", "train", "side"
    )
    stored = write_table(with_split, f"{folder}/holdout", partition_by=["side"])
    splits = {
        split: stored.filter(col("side") == split) for split in ("train", "valid")
    }
    for split, split_df in splits.items():
        if not has_both_classes(split_df):
            raise ValueError(
                f"The {split} side needs clicks both with and without a download"
            )
    return splits["train"], splits["valid"]


def write_feature_tables(folder: str, **logs: DataFrame) -> list[DataFrame]:
    """Build the feature table for each click log and write it as ``<name>_features``."""

    def write_features(name: str) -> DataFrame:
        return write_table(build_feature_table(logs[name]), f"{folder}/{name}_features")

    return run_concurrently(
        next(iter(logs.values())).sparkSession, write_features, logs
    )


def fit_base_model(clicks: DataFrame, learner: Learner, folder: str) -> TreeEnsemble:
    """Train on the eight base features, save the ``model``, and return the reloaded copy."""
    model = learner.fit(TrainingSet.of(add_time_parts(clicks)))
    return model.save(clicks.sparkSession, f"{folder}/model")


def compare_families(
    clicks: DataFrame,
    candidates: Sequence[Candidate],
    folder: str,
    metric: str = "accuracy",
    folds: int = 5,
) -> DataFrame:
    """Cross-validate candidates by ``accuracy`` or ``auc`` and rank them by their worst fold.

    Writes ``fold_scores`` and the ``leaderboard``. Each model family's candidate with the best
    mean score is refitted on all rows and saved under ``models``.
    """
    spark = clicks.sparkSession
    group_cols = ["model", "params"]
    search, scores = _cross_validate(clicks, candidates, folds, folder)
    run_concurrently(
        spark,
        lambda best: search.refit(best).save(spark, f"{folder}/models/{best.model}"),
        search.best(scores, metric, ["model"]),
    )
    summary = metrics.summarise_folds(scores, group_cols, metric).drop("n_folds")
    leaderboard = metrics.rank_by_worst_fold(summary, group_cols, len(candidates))
    return write_table(leaderboard, f"{folder}/leaderboard")


def tune_by_auc(
    clicks: DataFrame, candidates: Sequence[Candidate], folder: str, folds: int = 10
) -> SearchResult:
    """Select the candidate with the best mean AUC. Writes ``fold_scores`` and the ``model``."""
    search, scores = _cross_validate(clicks, candidates, folds, folder)
    (best,) = search.best(scores, "auc")
    model = search.refit(best).save(clicks.sparkSession, f"{folder}/model")
    return SearchResult(search, scores, best, model)


def run_grid_search(
    clicks: DataFrame, candidates: Sequence[Candidate], folder: str, folds: int = 5
) -> DataFrame:
    """Return per-fold scores, flagging the best mean AUC as ``is_best`` and saving its model."""
    result = tune_by_auc(clicks, candidates, folder, folds)
    return result.fold_scores.withColumn("is_best", result.candidate.matches())


def tune_and_score(
    clicks: DataFrame, candidates: Sequence[Candidate], folder: str, folds: int = 10
) -> DataFrame:
    """Select the candidate with the best mean AUC and score the training clicks with it.

    Writes ``fold_scores``, the refitted ``model``, its ``roc_curve`` and the ``scores``: each
    click's out-of-fold and refitted-model probabilities, with the AUC of both. The refitted
    model's AUC is optimistic because it was trained on these clicks.
    """
    search, scores, best, model = tune_by_auc(clicks, candidates, folder, folds)
    predictions = model.transform(search.data.spread())
    held_out = search.held_out_probability(best).alias("held_out_probability")
    scored = materialize(
        predictions.select("row_no", LABEL, "fold", held_out, "probability")
    )
    write_table(
        metrics.compute_roc_curve(metrics.to_label_counts(scored)),
        f"{folder}/roc_curve",
    )
    auc_cols = {
        "cv_auc": scores.filter(best.matches()).agg(avg("auc")).scalar(),
        "train_auc": metrics.summarise_scores(metrics.to_label_counts(scored))
        .select("auc")
        .scalar(),
    }
    return write_table(scored.withColumns(auc_cols), f"{folder}/scores")


def fit_weighted_booster(
    train: DataFrame,
    valid: DataFrame,
    feature_cols: Sequence[str] = ALL_FEATURE_COLUMNS,
    learner: GradientBoosting = presets.WEIGHTED_BOOSTING,
) -> StoppedBooster:
    """Train the class-weighted booster on ``train``, with early stopping on ``valid``."""
    return fit_weighted_booster_prepared(
        TrainingSet.of(train, feature_cols, CATEGORICAL_COLUMNS), valid, learner
    )


def fit_weighted_booster_prepared(
    data: TrainingSet,
    valid: DataFrame,
    learner: GradientBoosting = presets.WEIGHTED_BOOSTING,
) -> StoppedBooster:
    """Like ``fit_weighted_booster``, for a training set that is already prepared."""
    return fit_until_stale(learner, data, valid, presets.PATIENCE)


def save_weighted_booster(
    train: DataFrame,
    valid: DataFrame,
    folder: str,
    n_trees: int = presets.WEIGHTED_NUM_TREES,
) -> TreeEnsemble:
    """Fit the weighted booster, save it truncated to its best round, and return it reloaded."""
    booster = fit_weighted_booster(
        train, valid, learner=presets.weighted_boosting(n_trees)
    )
    return booster.model.save(train.sparkSession, f"{folder}/model")


def write_booster_artifacts(booster: StoppedBooster, folder: str) -> DataFrame:
    """Write the truncated ``model``, its ``split_counts`` and ``history``; return the history."""
    spark = booster.valid.sparkSession
    booster.model.save(spark, f"{folder}/model")
    write_table(split_importance(spark, f"{folder}/model"), f"{folder}/split_counts")
    return write_table(booster.history(), f"{folder}/history")


def predict(
    clicks: DataFrame, model: TreeEnsemble, folder: str, order_col: str = "click_id"
) -> DataFrame:
    """Build features for unlabelled clicks and write their ``predictions``."""
    scored = model.transform(add_features(clicks, order=order_col))
    predicted = (
        (col("probability") > metrics.DECISION_THRESHOLD).cast("int").alias("predicted")
    )
    predictions = scored.select("click_id", "app", "probability", predicted)
    return write_table(predictions, f"{folder}/predictions")


def _cross_validate(
    clicks: DataFrame, candidates: Sequence[Candidate], folds: int, folder: str
) -> tuple[CrossValidation, DataFrame]:
    search = CrossValidation(
        TrainingSet.of(add_time_parts(clicks), folds=folds), candidates
    )
    return search, write_table(search.fold_scores(), f"{folder}/fold_scores")
