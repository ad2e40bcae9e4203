"""Test evaluation metrics against small, hand-computed examples."""

import pytest

from clickspark.operators import metrics
from clickspark.operators.splits import add_folds
from clickspark.sources.tables import create_small_df

SCORED_ROWS = [
    (0.9, 1),
    (0.8, 1),
    (0.8, 0),
    (0.4, 0),
    (0.3, 1),
    (0.1, 0),
    (0.5, None),
    (None, 1),
]


def make_label_counts(spark, rows):
    return metrics.to_label_counts(
        create_small_df(spark, rows, "probability double, is_attributed int")
    )


def test_auc_gives_tied_scores_half_credit(spark):
    summary = metrics.summarise_scores(make_label_counts(spark, SCORED_ROWS)).first()
    assert (summary.auc, summary.accuracy, summary.n_scores) == (13 / 18, 4 / 6, 5)


def test_roc_curve_has_one_point_per_distinct_score(spark):
    points = sorted(
        metrics.compute_roc_curve(make_label_counts(spark, SCORED_ROWS)).collect()
    )
    assert [(p.fp, p.tp) for p in points] == [
        (0, 0),
        (0, 1),
        (1, 2),
        (2, 2),
        (2, 3),
        (3, 3),
    ]


def test_single_class_gives_null_auc_and_empty_downsampled_curve(spark):
    positives_df = make_label_counts(spark, SCORED_ROWS[:2])
    assert metrics.summarise_scores(positives_df).first().auc is None
    assert (
        metrics.downsample_roc_curve(metrics.compute_roc_curve(positives_df)).count()
        == 0
    )


def test_auc_does_not_overflow_on_large_counts(spark):
    rows = [(0.2, 10**12, 3 * 10**12), (0.7, 3 * 10**12, 10**12)]
    counts_df = create_small_df(
        spark, rows, "score double, positives bigint, negatives bigint"
    )
    assert metrics.summarise_scores(counts_df).first().auc == pytest.approx(0.75)


def test_candidates_are_ranked_by_worst_fold_not_mean(spark):
    rows = [("a", 0.7), ("a", 1.0), ("b", 0.8), ("b", 0.8)]
    scores_df = create_small_df(spark, rows, "model string, score double")
    summary_df = metrics.summarise_folds(scores_df, ["model"], "score")
    first, second = (
        metrics.rank_by_worst_fold(summary_df, ["model"], 2)
        .orderBy("ranking")
        .collect()
    )
    assert (first.model, second.model) == ("b", "a")
    assert second.std_score == pytest.approx(0.15)


@pytest.mark.parametrize(
    "scores, expected",
    [
        ([0.6, 0.7, 0.7, 0.65, 0.9], (2, 4)),
        ([0.6, 0.5, 0.7], (3, 5)),
        ([None, None], (1, 3)),
        ([], (1, 3)),
    ],
)
def test_early_stopping_triggers_two_rounds_after_best(scores, expected):
    assert metrics.find_early_stopping_rounds(scores, patience=2) == expected


def test_class_with_fewer_rows_than_folds_fills_only_first_folds(spark):
    rows = [(i, int(i in (3, 8))) for i in range(9)]
    clicks = create_small_df(spark, rows, "row_no bigint, is_attributed int")
    folds = [row.fold for row in sorted(add_folds(clicks, fold=5).collect())]
    assert folds == [0, 0, 1, 0, 1, 2, 3, 4, 1]
