"""Exact ranking and classification metrics for scored clicks.

The ranking metrics take *label counts*: rows with a ``score`` and the number of ``positives`` and
``negatives`` with that score. The same score may appear in any number of rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    desc_nulls_last,
    floor,
    inline,
    least,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from clickspark.functions.clicks import all_not_null, is_labelled, sum_aggs
from clickspark.functions.numbers import to_wide_decimal
from clickspark.operators.ordering import add_running_sums, top
from clickspark.schema import LABEL
from clickspark.workspace import materialize

DECISION_THRESHOLD = 0.5


def to_label_counts(
    scored_df: DataFrame, score_col: str = "probability", by: Sequence[str] = ()
) -> DataFrame:
    """Convert scored clicks to label counts, dropping those without a score or a 0/1 label."""
    return scored_df.filter(is_labelled() & all_not_null([score_col])).select(
        *by,
        col(score_col).alias("score"),
        col(LABEL).alias("positives"),
        (1 - col(LABEL)).alias("negatives"),
    )


def summarise_scores(label_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute one row of metrics per group.

    ``auc`` is the fraction of positive-negative pairs that the score ranks correctly, with ties
    counting half, and ``gini`` is ``2 * auc - 1``; both are null if a class is absent.
    ``accuracy`` treats scores above ``DECISION_THRESHOLD`` as predicted downloads.
    ``positive_mean`` and ``negative_mean`` are the mean scores per class.
    """
    score = col("score")
    positives = col("positives")
    negatives = col("negatives")
    cumulative_df = add_running_sums(
        _aggregate_by_score(label_counts, by), by, ["score"], not_above=negatives
    )
    twice_u_statistic = F.sum(
        to_wide_decimal(positives) * (2 * col("not_above") - negatives)
    )
    n_pairs = to_wide_decimal(F.sum(positives)) * F.sum(negatives)
    n_correct = when(score > DECISION_THRESHOLD, positives).otherwise(negatives)
    summary = cumulative_df.groupBy(*by).agg(
        count("*").alias("n_scores"),
        try_divide(twice_u_statistic.cast("double"), 2 * n_pairs.cast("double")).alias(
            "auc"
        ),
        try_divide(
            (twice_u_statistic - n_pairs).cast("double"), n_pairs.cast("double")
        ).alias("gini"),
        try_divide(F.sum(n_correct), F.sum(positives + negatives)).alias("accuracy"),
        try_divide(F.sum(score * positives), F.sum(positives)).alias("positive_mean"),
        try_divide(F.sum(score * negatives), F.sum(negatives)).alias("negative_mean"),
        *sum_aggs("positives", "negatives"),
    )
    return summary.fillna(0, ["positives", "negatives"])


def compute_roc_curve(label_counts: DataFrame) -> DataFrame:
    """Compute the ROC curve: the origin, then one point per distinct score in descending order."""
    spark = label_counts.sparkSession
    origin = spark.range(1, numPartitions=1).select(
        lit(None).cast("double").alias("score"),
        lit(0).alias("positives"),
        lit(0).alias("negatives"),
    )
    points = origin.unionByName(_aggregate_by_score(label_counts)).withColumn(
        "falling", -col("score")
    )
    cumulative_df = add_running_sums(
        points, [], ["falling"], points=lit(1), tp=col("positives"), fp=col("negatives")
    )
    return cumulative_df.select(
        (col("points") - 1).alias("point_no"),
        col("score").alias("threshold"),
        "tp",
        "fp",
        try_divide("tp", "tp_total").alias("tpr"),
        try_divide("fp", "fp_total").alias("fpr"),
    )


def downsample_roc_curve(curve: DataFrame, max_points: int = 1000) -> DataFrame:
    """Keep at most ``max_points`` exact points, preserving the AUC to within ``1 / max_points``.

    Points are grouped into equal-width buckets of ``tpr + fpr``, and each bucket keeps its first
    and last point. The result is empty if either class is absent.
    """
    n_buckets = max_points // 2
    bucket = least(floor((col("tpr") + col("fpr")) / 2 * n_buckets), lit(n_buckets - 1))
    point = struct("point_no", "threshold", "tpr", "fpr")
    endpoints_df = (
        curve.filter(all_not_null(["tpr", "fpr"]))
        .groupBy(bucket)
        .agg(array_distinct(array(F.min(point), F.max(point))).alias("ends"))
        .select(inline("ends"))
    )
    ranked_df = top(endpoints_df, ["point_no"], max_points)
    return ranked_df.select(
        (col("ranking") - 1).alias("point_no"), "threshold", "tpr", "fpr"
    )


def confusion_matrix_by_threshold(
    label_counts: DataFrame, threshold_percents: Sequence[int]
) -> DataFrame:
    """Compute the confusion matrix per threshold; scores strictly above it predict a download."""
    matrix_structs = []
    for percent in threshold_percents:
        is_predicted_positive = col("score") > percent / 100
        cells = {
            "tp": when(is_predicted_positive, col("positives")),
            "fp": when(is_predicted_positive, col("negatives")),
            "fn": when(~is_predicted_positive, col("positives")),
            "tn": when(~is_predicted_positive, col("negatives")),
        }
        sums = (
            coalesce(F.sum(cell), lit(0)).alias(name) for name, cell in cells.items()
        )
        matrix_structs.append(struct(lit(percent).alias("threshold_percent"), *sums))
    n_correct = col("tp") + col("tn")
    n_incorrect = col("fp") + col("fn")
    counts = label_counts.agg(array(*matrix_structs).alias("rows")).select(
        inline("rows")
    )
    return counts.withColumn("accuracy", try_divide(n_correct, n_correct + n_incorrect))


def summarise_folds(
    fold_scores: DataFrame, by: Sequence[str], score_col: str
) -> DataFrame:
    """Compute count, min, mean, max and population stddev of each candidate's non-null scores."""
    return fold_scores.groupBy(*by).agg(
        count(score_col).cast("int").alias("n_folds"),
        F.min(score_col).alias("minimum_score"),
        avg(score_col).alias("mean_score"),
        F.max(score_col).alias("maximum_score"),
        stddev_pop(score_col).alias("std_score"),
    )


def rank_by_worst_fold(
    summary: DataFrame, by: Sequence[str], n_candidates: int
) -> DataFrame:
    """Rank summarised candidates by their lowest fold score, which favours stable ones."""
    return top(summary, [desc_nulls_last("minimum_score"), *by], n_candidates)


def find_early_stopping_rounds(
    scores: Sequence[float | None], patience: int
) -> tuple[int, int]:
    """Return the best round and the stopping round, both 1-based, given the scores so far.

    The best round is the first with the highest score. Training stops after ``patience`` rounds
    without improvement, so the stopping round may lie beyond the given scores.
    """
    best_round, best_score = 1, None
    for round_no, score in enumerate(scores, start=1):
        if round_no > best_round + patience:
            break
        if score is not None and (best_score is None or score > best_score):
            best_round, best_score = round_no, score
    return best_round, best_round + patience


def apply_early_stopping(history: DataFrame, patience: int) -> DataFrame:
    """Truncate a per-round ``valid_auc`` history at the stopping round and add ``is_best``."""
    history = materialize(history)
    rounds = sorted(history.select("round_no", "valid_auc").collect())
    best_round, stop_round = find_early_stopping_rounds(
        [auc for _, auc in rounds], patience
    )
    return history.filter(col("round_no") <= stop_round).withColumn(
        "is_best", col("round_no") == best_round
    )


def _aggregate_by_score(label_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return materialize(
        label_counts.groupBy(*by, "score").agg(*sum_aggs("positives", "negatives"))
    )
