"""Rate lookup models: cheap, deterministic baselines for the tree ensembles.

Their scores depend on only a few columns, so they score pre-aggregated groups and return the label
counts that ``operators.metrics`` expects. Scores are never joined back to individual clicks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    try_divide,
    when,
)

from clickspark.functions.clicks import (
    all_not_null,
    class_count_aggs,
    is_labelled,
    sum_aggs,
)
from clickspark.operators.joins import lookup_join, flag_possible_matches
from clickspark.schema import LABEL
from clickspark.workspace import materialize

_CLASSES = {"positives": 1, "negatives": 0}
_SPLITS = ("train", "valid")


def app_rate_per_ip_click(
    clicks: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Score each click as its app's download rate divided by its IP's click count."""
    labelled = clicks.filter(is_labelled())
    label_counts = materialize(
        labelled.groupBy("ip", "app", *group_cols).agg(*class_count_aggs())
    )
    n_clicks = col("positives") + col("negatives")
    app_totals = label_counts.groupBy("app").agg(
        F.sum("positives").alias("app_downloads"), F.sum(n_clicks).alias("app_clicks")
    )
    ip_totals = label_counts.groupBy("ip").agg(F.sum(n_clicks).alias("ip_clicks"))
    # Divide only once so that equal fractions give identical floating-point scores.
    score = col("app_downloads") / (col("app_clicks").cast("double") * col("ip_clicks"))
    joined = lookup_join(lookup_join(label_counts, app_totals, "app"), ip_totals, "ip")
    return joined.select(*group_cols, score.alias("score"), *_CLASSES)


def score_by_training_rate(
    train: DataFrame, valid: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Score validation clicks with the training download rate of their ``keys``, or 0 if unseen."""
    rates = train.filter(is_labelled()).groupBy(*keys).agg(avg(LABEL).alias("score"))
    label_counts = valid.filter(is_labelled()).groupBy(*keys).agg(*class_count_aggs())
    return (
        label_counts.join(rates, list(keys), "left")
        .fillna(0, ["score"])
        .select("score", *_CLASSES)
    )


def out_of_fold_rates(
    clicks_with_folds: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return scored label counts per ``model`` and ``fold``, with one model per column.

    A click's score is the out-of-fold download rate for its value. It falls back to the overall
    out-of-fold rate if the value is null or absent from the other folds.
    """

    def out_of_fold_rate(window: WindowSpec) -> Column:
        positives, negatives = (
            F.sum(name).over(window) - col(name) for name in _CLASSES
        )
        return try_divide(positives, positives + negatives)

    unpivoted = clicks_with_folds.unpivot(
        ["fold", LABEL], list(columns), "model", "value"
    )
    label_counts = materialize(
        unpivoted.groupBy("model", "value", "fold").agg(*class_count_aggs())
    )
    overall_rates = (
        label_counts.groupBy("model", "fold")
        .agg(*sum_aggs(*_CLASSES))
        .select(
            "model",
            "fold",
            out_of_fold_rate(Window.partitionBy("model")).alias("overall"),
        )
    )
    value_rate = when(
        col("value").isNotNull(), out_of_fold_rate(Window.partitionBy("model", "value"))
    )
    return label_counts.join(broadcast(overall_rates), ["model", "fold"]).select(
        "model",
        "fold",
        coalesce(value_rate, "overall", lit(0.0)).alias("score"),
        *_CLASSES,
    )


def hierarchical_rates(
    train: DataFrame, valid: DataFrame, columns: Sequence[str], min_rows: int
) -> DataFrame:
    """Return scored label counts per ``side`` and ``round_no``, adding one group key per round.

    In round r a click is scored with the training rate of its group by the first r columns,
    provided they are non-null and the group has at least ``min_rows`` training rows. Otherwise it
    keeps its previous score.

    The groups form a tree. A group scores all of its clicks in the round matching its depth, and
    in later rounds only those not covered by a child group, so every round can be derived from
    the group counts.
    """
    groups = _count_large_groups(train, valid, columns, min_rows)
    count_cols = [name for name in groups.columns if name != "path"]
    path, depth = col("path"), size("path")

    # Emit each group under both its own path and its parent's path.
    paths = when(depth > 0, array(path, F.slice(path, 1, depth - 1))).otherwise(
        array(path)
    )
    exploded = groups.select(*count_cols, posexplode(paths).alias("as_child", "path"))
    is_own_path = col("as_child") == 0
    node_counts = exploded.groupBy("path").agg(
        *(F.sum(when(is_own_path, col(c))).alias(f"all_{c}") for c in count_cols),
        *(
            F.sum(when(is_own_path, col(c)).otherwise(-col(c))).alias(f"kept_{c}")
            for c in count_cols
        ),
    )

    def count_for_round(split: str, name: str) -> Column:
        total = col(f"all_{split}_{name}")
        residual = col(f"kept_{split}_{name}")
        return when(col("round_no") == depth, total).otherwise(residual).alias(name)

    downloads = col("all_train_positives")
    rate = try_divide(downloads, downloads + col("all_train_negatives"))
    rounds = sequence(greatest(depth, lit(1)), lit(len(columns)))
    split_structs = (
        struct(
            lit(split).alias("side"),
            *(count_for_round(split, name) for name in _CLASSES),
        )
        for split in _SPLITS
    )
    return node_counts.withColumn("round_no", explode(rounds)).select(
        "round_no", rate.alias("score"), inline(array(*split_structs))
    )


def _count_large_groups(
    train: DataFrame, valid: DataFrame, columns: Sequence[str], min_rows: int
) -> DataFrame:
    """Count classes per split, overall and for each large group, keyed by the group's values.

    Only a large group can have large subgroups, so each level prunes the clicks of small groups.
    The filter's few false positives pass as whole groups and fail the ``min_rows`` check again.
    """
    train, valid = (
        df.filter(is_labelled()).select(
            *columns, (2 * split_idx + col(LABEL)).alias("kind")
        )
        for split_idx, df in enumerate((train, valid))
    )
    counts = {
        f"{split}_{name}": count_if(col("kind") == 2 * split_idx + label)
        for split_idx, split in enumerate(_SPLITS)
        for name, label in _CLASSES.items()
    }
    clicks = train.unionByName(valid)
    count_aggs = [count.alias(name) for name, count in counts.items()]
    is_large = col("train_positives") + col("train_negatives") >= min_rows
    groups = clicks.agg(array().alias("path"), *count_aggs)
    level_groups = None
    for depth in range(1, len(columns) + 1):
        keys = columns[:depth]
        candidates = clicks.filter(all_not_null(keys))
        if level_groups is not None:
            candidates = flag_possible_matches(
                candidates, level_groups, keys[:-1], "_open"
            ).filter(col("_open"))
        level_groups = materialize(
            candidates.groupBy(*keys).agg(*count_aggs).filter(is_large)
        )
        groups = groups.unionByName(
            level_groups.select(array(*keys).alias("path"), *counts)
        )
    return groups
