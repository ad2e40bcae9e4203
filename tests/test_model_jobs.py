"""End-to-end tests for the modelling jobs, evaluated on holdout data."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import numpy as np
import pytest
from clickspark.ml.model import TreeEnsemble
from clickspark.operators.features import ALL_FEATURE_COLUMNS
from clickspark.plans import ingest_sql, models
from clickspark.schema import LABEL
from clickspark.sources.tables import read_table
from tests.support import assert_same_rows, exact_auc, run_sql

HOLDOUT_JOBS = [
    models.weighted_boosting_scores,
    models.extra_trees_scores,
    models.random_forest_scores,
    models.adaboost_scores,
    models.gradient_boosting_scores,
    models.subsampled_boosting_scores,
]


@pytest.fixture(scope="module")
def out(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


@pytest.fixture(scope="module")
def result_of(spark, medium_dir, odd_dir, out):
    """Run the slow jobs concurrently, since each mostly waits on a series of small Spark jobs."""
    job_args = {
        models.run_click_modelling: (
            odd_dir,
            {"out": str(out / "run"), "long_trees": 5},
        ),
        models.feature_set_comparison: (odd_dir, {}),
        models.train_weighted_booster: (odd_dir, {"out": str(out / "booster")}),
        models.feature_split_importance: (odd_dir, {}),
        models.score_test_clicks: (odd_dir, {}),
        **{job: (medium_dir, {}) for job in HOLDOUT_JOBS},
        models.subsampled_boosting_scores: (medium_dir, {"trees": 30}),
        models.compare_model_families: (medium_dir, {"trees": 12}),
        models.select_model_by_auc: (medium_dir, {"trees": 40}),
    }
    with ThreadPoolExecutor(8) as pool:
        futures = {
            job: pool.submit(job, spark, data_dir, **kwargs)
            for job, (data_dir, kwargs) in job_args.items()
        }
    return lambda job: futures[job].result()


@pytest.mark.parametrize("job", HOLDOUT_JOBS, ids=lambda job: job.__name__)
def test_holdout_auc_exceeds_threshold(result_of, medium_dir, job):
    scored = result_of(job).toArrow()
    labels = run_sql(f"SELECT row_no, {LABEL} FROM valid_clicks", medium_dir)
    assert_same_rows(scored.select(["row_no", LABEL]), labels)
    probabilities = scored["probability"].to_numpy()
    assert ((0 <= probabilities) & (probabilities <= 1)).all()
    assert exact_auc(scored[LABEL], probabilities) > 0.83


def test_saved_weighted_booster_is_truncated_to_best_round(spark, result_of, out):
    history = sorted(result_of(models.train_weighted_booster).collect())
    best_round = int(np.argmax([row.valid_auc for row in history])) + 1
    assert [row.round_no for row in history] == list(
        range(1, min(100, best_round + 50) + 1)
    )
    assert [row.round_no for row in history if row.is_best] == [best_round]

    trees = TreeEnsemble.load(spark, str(out / "booster" / "model")).trees
    assert len(trees) == best_round and max(len(tree.splits) for tree in trees) <= 14
    split_features = [
        ALL_FEATURE_COLUMNS[i] for tree in trees for i in tree.splits[:, 1]
    ]
    ranked = sorted(
        set(split_features), key=lambda name: (-split_features.count(name), name)
    )
    expected = [
        (name, split_features.count(name), i + 1, best_round, len(split_features))
        for i, name in enumerate(ranked)
    ]
    assert (
        result_of(models.feature_split_importance).orderBy("ranking").collect()
        == expected
    )
    split_counts_df = spark.read.parquet(str(out / "booster" / "split_counts"))
    assert split_counts_df.orderBy("ranking").collect() == expected


def test_every_test_click_is_scored(result_of, odd_dir):
    scored = result_of(models.score_test_clicks).toArrow()
    clicks = run_sql("SELECT click_id, app FROM test_clicks", odd_dir)
    assert_same_rows(scored.select(["click_id", "app"]), clicks)
    probabilities = scored["probability"].to_numpy()
    is_high_conversion = np.isin(scored["app"], (2, 5))
    assert (scored["predicted"].to_numpy() == (probabilities > 0.5)).all()
    assert (
        probabilities[is_high_conversion].mean()
        > probabilities[~is_high_conversion].mean()
    )


def test_both_feature_sets_train_on_same_rows(result_of, odd_dir):
    rows = result_of(models.feature_set_comparison).collect()
    row_counts = [
        run_sql(f"FROM {name}_clicks WHERE {LABEL} IN (0, 1)", odd_dir).num_rows
        for name in ("train", "valid")
    ]
    assert [row[:4] for row in rows] == [
        ("base", 8, *row_counts),
        ("all", 24, *row_counts),
    ]
    assert all(row.train_auc > 0.7 and row.valid_auc > 0.7 for row in rows)


def test_grid_search_saves_model_with_best_mean_auc(spark, odd_dir, tmp_path):
    scores = models.grid_search_fold_scores(
        spark, odd_dir, out=str(tmp_path)
    ).toPandas()
    mean_auc = scores.groupby("params").auc.mean()
    assert len(scores) == 20 and mean_auc.max() > 0.75
    assert (scores.is_best == (scores.params == mean_auc.idxmax())).all()
    saved_params = TreeEnsemble.load(spark, str(tmp_path / "model")).settings
    assert (
        mean_auc.idxmax()
        == f"trees={saved_params['trees']},rate={saved_params['rate']}"
    )


def test_selected_ensemble_cv_auc_exceeds_threshold(result_of, medium_dir):
    scored = result_of(models.select_model_by_auc).toArrow()
    expected_folds = run_sql(
        f"""SELECT row_no, (ntile(10) OVER (PARTITION BY {LABEL} ORDER BY row_no) - 1)::INT AS fold
        FROM sample_clicks WHERE {LABEL} IN (0, 1)""",
        medium_dir,
    )
    assert_same_rows(scored.select(["row_no", "fold"]), expected_folds)
    assert 0.8 < scored["cv_auc"][0].as_py() < scored["train_auc"][0].as_py()


def test_no_model_family_is_much_worse_than_majority_class_baseline(
    result_of, medium_dir
):
    leaderboard = result_of(models.compare_model_families).collect()
    positive_rate = run_sql(f"SELECT avg({LABEL}) FROM sample_clicks", medium_dir)[0][
        0
    ].as_py()
    assert sorted(row.ranking for row in leaderboard) == list(range(1, 12))
    assert ("subsampled_boosting", "trees=12") in {row[:2] for row in leaderboard}
    assert all(row.mean_score > 1 - positive_rate - 0.01 for row in leaderboard)


def test_paused_pipeline_completes_on_resume(spark, odd_dir, result_of, out):
    outputs_df = result_of(models.run_click_modelling)
    staged = run_sql(ingest_sql.STAGED_RECORDS, odd_dir).to_pandas().groupby("dataset")
    row_counts = staged.size()
    labelled_counts = staged[LABEL].count()
    assert {row[0]: row[1:] for row in outputs_df.collect()} == {
        **{name: (count, 1) for name, count in row_counts.items()},
        "leaderboard": (11, 1),
        "scores": (labelled_counts["train"], 2),
        "features": (row_counts["train"], 2),
        "predictions": (row_counts["test"], 2),
    }

    comparison_dir = out / "run" / "comparison"
    leaderboard = (
        spark.read.parquet(str(comparison_dir / "leaderboard"))
        .toPandas()
        .sort_values("ranking")
    )
    fold_scores = spark.read.parquet(str(comparison_dir / "fold_scores")).toPandas()
    min_accuracy = fold_scores.groupby(["model", "params"]).accuracy.min()
    assert len(fold_scores) == 55 and list(leaderboard.ranking) == list(range(1, 12))
    assert list(zip(leaderboard.model, leaderboard.params)) == sorted(
        min_accuracy.index, key=lambda c: -min_accuracy[c]
    )
    assert {path.name for path in (comparison_dir / "models").iterdir()} == set(
        leaderboard.model
    )


def test_trains_and_predicts_from_raw_files(spark, odd_dir, tmp_path):
    scored = models.model_delivered_files(
        spark, odd_dir, out=str(tmp_path), trees=3
    ).toArrow()
    expected_sql = f"""
        WITH records AS (
            FROM ({ingest_sql.VALIDATED_RECORDS}) NATURAL JOIN ({ingest_sql.NUMBERED_RECORDS})
            WHERE reason IS NULL AND dataset <> 'sample'
        ), train_clicks AS (SELECT record_no AS row_no, * FROM records WHERE dataset = 'train'),
        sided AS (
            SELECT records.*, coalesce(replace(side, 'undated', 'train'), 'test') AS side
            FROM records LEFT JOIN ({ingest_sql.HOLDOUT_SPLIT})
            ON dataset = 'train' AND row_no = record_no)
        SELECT dataset, record_no, side, click_id, app, {LABEL},
            if(ip IS NULL OR app IS NULL, NULL, count(*) OVER (PARTITION BY side, ip, app))
                AS ipapp_count,
            if(ip IS NULL, NULL, row_number() OVER (PARTITION BY side, ip ORDER BY record_no) - 1)
                AS x_osc
        FROM sided"""
    assert_same_rows(scored.select(range(8)), run_sql(expected_sql, odd_dir))
    splits = dict(list(scored.to_pandas().groupby("side")))
    auc = exact_auc(splits["valid"][LABEL], splits["valid"].probability)
    assert scored["valid_auc"].unique().to_pylist() == pytest.approx([auc])
    predictions = spark.read.parquet(str(tmp_path / "predictions")).toPandas()
    assert sorted(predictions.probability) == sorted(splits["test"].probability)


def test_rejects_files_without_both_classes(spark, empty_dir):
    with pytest.raises(ValueError, match="both with and without a download"):
        models.model_delivered_files(spark, empty_dir)
