"""DuckDB reference queries for the evaluation jobs."""

from clickspark.plans.features_sql import TIME_PARTS
from clickspark.schema import ID_COLUMNS

_LABELLED_CLICKS = (
    "(SELECT *, is_attributed AS y FROM train_clicks WHERE is_attributed IN (0, 1))"
)


def _auc_sql(relation: str, group_by: str = "") -> str:
    """Build a subquery for class counts and rank-sum AUC from ``score`` and the label ``y``."""
    partition_clause, key_prefix = (
        (f"PARTITION BY {group_by}", f"{group_by},") if group_by else ("", "")
    )
    return f"""(
        SELECT {key_prefix} count(*) FILTER (y = 1) AS positives, count(*) FILTER (y = 0) AS negatives,
            count(DISTINCT score) AS n_scores,
            (sum(midrank * y) - positives * (positives + 1) / 2)
                / nullif(positives * negatives, 0) AS auc
        FROM (
            SELECT *, rank() OVER ({partition_clause} ORDER BY score)
                + (count(*) OVER (PARTITION BY {key_prefix} score) - 1) / 2 AS midrank
            FROM {relation})
        GROUP BY ALL)"""


def _fold_sql(num_folds: int) -> str:
    return f"(ntile({num_folds}) OVER (PARTITION BY y ORDER BY row_no) - 1)::INT"


def _out_of_fold_rate_sql(keys: str) -> str:
    group_window = f"OVER (PARTITION BY {keys})"
    fold_window = f"OVER (PARTITION BY {keys}, fold)"
    return f"""(sum(y) {group_window} - sum(y) {fold_window})
        / nullif(count(*) {group_window} - count(*) {fold_window}, 0)"""


STRATIFIED_FOLDS = f"""
    SELECT row_no, is_attributed, {_fold_sql(5)} AS fold_5, {_fold_sql(10)} AS fold_10 FROM {_LABELLED_CLICKS}"""

FOLD_LEADERBOARD = f"""
    WITH scored AS (
        SELECT model, fold, y, coalesce(
            if(code IS NULL, NULL, {_out_of_fold_rate_sql("model, code")}),
            {_out_of_fold_rate_sql("model")}) AS score
        FROM (SELECT *, {_fold_sql(5)} AS fold FROM {_LABELLED_CLICKS})
            UNPIVOT INCLUDE NULLS (code FOR model IN ({", ".join(ID_COLUMNS)}))
    )
    SELECT model, count(auc)::INT AS n_folds, min(auc) AS minimum_score, avg(auc) AS mean_score,
        max(auc) AS maximum_score, stddev_pop(auc) AS std_score,
        (row_number() OVER (ORDER BY minimum_score DESC NULLS LAST, model))::INT AS ranking
    FROM (SELECT unnest({list(ID_COLUMNS)}) AS model)
        LEFT JOIN {_auc_sql("scored", "model, fold")} USING (model)
    GROUP BY model"""

BASELINE_SCORES = f"""(
    SELECT channel, y, sum(y) OVER (PARTITION BY app)
        / (count(*) OVER (PARTITION BY app) * count(*) OVER (PARTITION BY ip)) AS score
    FROM {_LABELLED_CLICKS})"""

ROC_CURVE = f"""
    WITH points AS (
        SELECT row_number() OVER falling AS point_no, score AS threshold,
            (sum(sum(y)) OVER falling)::BIGINT AS tp, (sum(sum(1 - y)) OVER falling)::BIGINT AS fp
        FROM {BASELINE_SCORES} GROUP BY score WINDOW falling AS (ORDER BY score DESC)
        UNION ALL SELECT 0, NULL, 0, 0
    )
    SELECT *, tp / nullif(max(tp) OVER (), 0) AS tpr, fp / nullif(max(fp) OVER (), 0) AS fpr
    FROM points"""

ROC_AUC = f"SELECT *, printf('%.5f', auc) AS auc_text FROM {_auc_sql(BASELINE_SCORES)}"

AUC_BY_CHANNEL = f"""
    SELECT channel, positives, negatives, auc
    FROM {_auc_sql(BASELINE_SCORES, "channel")} WHERE channel IS NOT NULL"""

ACCURACY_BY_THRESHOLD = f"""
    WITH rates AS (SELECT app, channel, sum(y) AS d, count(*) AS n FROM {_LABELLED_CLICKS} GROUP BY ALL),
    scored AS (
        SELECT is_attributed AS y, coalesce(d, 0) AS d, coalesce(n, 1) AS n
        FROM valid_clicks LEFT JOIN rates USING (app, channel)
    )
    SELECT threshold_percent,
        count(*) FILTER (100 * d > threshold_percent * n AND y = 1) AS tp,
        count(*) FILTER (100 * d > threshold_percent * n AND y = 0) AS fp,
        count(*) FILTER (100 * d <= threshold_percent * n AND y = 1) AS fn,
        count(*) FILTER (100 * d <= threshold_percent * n AND y = 0) AS tn,
        (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy
    FROM (SELECT unnest([0, 1, 2, 5, 10, 20, 50]) AS threshold_percent) LEFT JOIN scored ON true
    GROUP BY threshold_percent"""

_REFINEMENT_ORDER = ("device", "app", "channel", "os", "hour", "ip", "day", "minute")


def _refined_score_sql(depth: int) -> str:
    rate_exprs = (
        f"""CASE WHEN {" AND ".join(f"{key} IS NOT NULL" for key in keys)}
            AND count(trained) OVER (PARTITION BY {", ".join(keys)}) >= 20
            THEN sum(trained) OVER (PARTITION BY {", ".join(keys)})
                / count(trained) OVER (PARTITION BY {", ".join(keys)}) END"""
        for keys in (_REFINEMENT_ORDER[:length] for length in range(depth, 0, -1))
    )
    return f"""SELECT {depth} AS round_no, side, y,
        coalesce({", ".join(rate_exprs)}, sum(trained) OVER () / count(trained) OVER ()) AS score
        FROM clicks"""


REFINEMENT_HISTORY = f"""
    WITH clicks AS (
        SELECT *, {TIME_PARTS}, is_attributed AS y, if(side = 'train', y, NULL) AS trained
        FROM (SELECT 'train' AS side, * FROM train_clicks
              UNION ALL SELECT 'valid', * FROM valid_clicks)
        WHERE is_attributed IN (0, 1)
    ), scored AS ({" UNION ALL ".join(map(_refined_score_sql, range(1, 9)))}
    ), history AS (
        SELECT round_no, max(auc) FILTER (side = 'train') AS train_auc,
            max(auc) FILTER (side = 'valid') AS valid_auc
        FROM {_auc_sql("scored", "side, round_no")} GROUP BY round_no HAVING count(auc) = 2
    ), tracked AS (
        SELECT *, arg_max(round_no, (valid_auc, -round_no)) OVER (ORDER BY round_no) AS best
        FROM history
    )
    SELECT round_no, train_auc, valid_auc, round_no = max(best) OVER () AS is_best
    FROM tracked
    WHERE round_no <= (SELECT coalesce(min(round_no), 8) FROM tracked WHERE round_no - best = 2)"""
