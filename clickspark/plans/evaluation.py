"""Cross-validation and exact evaluation metrics for download-rate lookup baselines.

The ROC jobs score each click as its app's download rate divided by its IP's click count.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from clickspark.functions.clicks import all_not_null
from clickspark.functions.numbers import format_fixed
from clickspark.operators import baselines, metrics
from clickspark.operators.features import add_time_parts
from clickspark.operators.joins import fill_missing_keys
from clickspark.operators.splits import add_folds
from clickspark.schema import ID_COLUMNS, LABEL
from clickspark.sources.tables import read_table

THRESHOLD_PERCENTS = (0, 1, 2, 5, 10, 20, 50)
REFINEMENT_ORDER = ("device", "app", "channel", "os", "hour", "ip", "day", "minute")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled click to unshuffled, stratified 5-fold and 10-fold splits."""
    clicks_with_folds = add_folds(
        _read_train_clicks(spark, data_dir), fold_5=5, fold_10=10
    )
    return clicks_with_folds.select("row_no", LABEL, "fold_5", "fold_10")


def fold_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate one rate baseline per ID column and rank the five by worst-fold AUC."""
    score_counts = baselines.out_of_fold_rates(
        add_folds(_read_train_clicks(spark, data_dir), fold=5), ID_COLUMNS
    )
    fold_metrics = metrics.summarise_scores(score_counts, ["model", "fold"])
    summary = metrics.summarise_folds(fold_metrics, ["model"], "auc")
    all_models = fill_missing_keys(summary, "model", ID_COLUMNS, zeros=["n_folds"])
    return metrics.rank_by_worst_fold(all_models, ["model"], len(ID_COLUMNS))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve of the baseline score, with one point per distinct score."""
    return metrics.compute_roc_curve(
        baselines.app_rate_per_ip_click(_read_train_clicks(spark, data_dir))
    )


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the ROC curve to 1,000 points for plotting, preserving the AUC to within 0.001."""
    return metrics.downsample_roc_curve(roc_curve(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve of the baseline score."""
    summary = metrics.summarise_scores(
        baselines.app_rate_per_ip_click(_read_train_clicks(spark, data_dir))
    )
    auc_text = format_fixed(col("auc"), 5).alias("auc_text")
    return summary.select("positives", "negatives", "n_scores", "auc", auc_text)


def roc_auc_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline AUC per channel to show where the score ranks clicks poorly."""
    score_counts = baselines.app_rate_per_ip_click(
        _read_train_clicks(spark, data_dir), ["channel"]
    )
    summary = metrics.summarise_scores(
        score_counts.filter(all_not_null(["channel"])), ["channel"]
    )
    return summary.select("channel", "positives", "negatives", "auc")


def accuracy_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation confusion matrix of the app-channel baseline at seven thresholds."""
    valid_df = read_table(spark, data_dir, "valid_clicks")
    score_counts = baselines.score_by_training_rate(
        _read_train_clicks(spark, data_dir), valid_df, ["app", "channel"]
    )
    return metrics.confusion_matrix_by_threshold(score_counts, THRESHOLD_PERCENTS)


def early_stopping_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and validation AUC for a baseline that adds one grouping column per round.

    Groups with fewer than 20 training clicks fall back to a coarser group's rate. The history stops
    after two rounds without a new best validation AUC, and is empty if either set lacks a class.
    """
    train_df = add_time_parts(_read_train_clicks(spark, data_dir))
    valid_df = add_time_parts(read_table(spark, data_dir, "valid_clicks"))
    score_counts = baselines.hierarchical_rates(
        train_df, valid_df, REFINEMENT_ORDER, min_rows=20
    )
    metrics_by_round = metrics.summarise_scores(
        score_counts, ["side", "round_no"]
    ).groupBy("round_no")
    history = metrics_by_round.agg(
        *(
            F.max(when(col("side") == split, col("auc"))).alias(f"{split}_auc")
            for split in ("train", "valid")
        )
    )
    return metrics.apply_early_stopping(history.dropna(), patience=2)


def _read_train_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_clicks")
