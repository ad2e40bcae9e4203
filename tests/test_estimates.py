"""Test approximate aggregations and sampling against exact results."""

import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from clickspark.operators.feature_checks import FEATURE_KEYS
from clickspark.operators.sketches import estimate_cardinality
from clickspark.operators.splits import stratified_sample
from clickspark.plans import estimates, evaluation, evaluation_sql, ingest
from clickspark.plans.reports_sql import DELAY_SECONDS
from clickspark.sources.tables import read_table
from tests.support import assert_same_rows, run_sql


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def clicks(data_dir):
    return run_sql("FROM train_clicks", data_dir).to_pylist()


def test_cardinality_is_within_three_percent(spark, data_dir, clicks):
    rows = estimates.approx_column_cardinality(spark, data_dir).collect()
    assert len(rows) == 9
    for row in rows:
        exact = len(
            {tuple(click[name] for name in row.key_name.split(",")) for click in clicks}
        )
        assert row.n_unique == pytest.approx(exact, rel=0.03)
        assert row.total_rows == len(clicks)


def test_empty_input_has_zero_cardinality(spark, empty_dir):
    rows = estimates.approx_column_cardinality(spark, empty_dir).collect()
    assert [row[1:] for row in rows] == [(0, 0)] * 9


def test_cardinality_ignores_duplicates_and_row_order(spark, medium_dir):
    clicks_df = read_table(spark, medium_dir, "train_clicks")
    doubled_df = clicks_df.union(clicks_df).repartition(5, "click_time")
    baseline_df, actual_df = (
        estimate_cardinality(df, FEATURE_KEYS) for df in (clicks_df, doubled_df)
    )
    assert_same_rows(
        actual_df, baseline_df.withColumn("total_rows", 2 * baseline_df.total_rows)
    )


def test_reach_is_within_five_percent(spark, data_dir):
    exact = run_sql(
        """SELECT app, count(*) AS n_clicks, count(DISTINCT ip) AS n_ips,
            count(DISTINCT channel) AS n_channels
        FROM train_clicks WHERE app IS NOT NULL GROUP BY app ORDER BY app""",
        data_dir,
    )
    approx = estimates.approx_app_reach(spark, data_dir).toArrow().sort_by("app")
    assert_same_rows(
        approx.select(["app", "n_clicks"]), exact.select(["app", "n_clicks"])
    )
    for name in ("n_ips", "n_channels"):
        np.testing.assert_allclose(approx[name], exact[name], rtol=0.05)


def test_delay_quartiles_are_observed_values_within_rank_error(spark, data_dir):
    per_app = run_sql(
        f"""SELECT app, list({DELAY_SECONDS}) AS delays FROM train_clicks
        WHERE app IS NOT NULL AND {DELAY_SECONDS} IS NOT NULL GROUP BY app""",
        data_dir,
    )
    delays = {row["app"]: np.array(row["delays"]) for row in per_app.to_pylist()}
    rows = estimates.approx_delay_quartiles(spark, data_dir).collect()
    assert {row.app: row.n for row in rows} == {
        app: len(values) for app, values in delays.items()
    }
    for app, n, *quartiles in rows:
        for quantile, value in zip((0.25, 0.5, 0.75), quartiles):
            assert value in delays[app]
            assert (delays[app] < value).sum() <= (quantile + 0.01) * n + 1
            assert (delays[app] <= value).sum() >= (quantile - 0.01) * n - 1


def test_finds_all_heavy_hitter_ips(spark, data_dir, clicks):
    counts = Counter(click["ip"] for click in clicks if click["ip"] is not None)
    total = counts.total()
    heavy_hitters = {(ip, n, total) for ip, n in counts.items() if 500 * n >= total}
    assert set(estimates.approx_heavy_ips(spark, data_dir).collect()) == heavy_hitters


def test_downsampled_roc_curve_uses_exact_points_and_preserves_auc(spark, data_dir):
    exact = run_sql(evaluation_sql.ROC_CURVE, data_dir).sort_by("point_no")
    approx = evaluation.approx_roc_curve(spark, data_dir).toArrow().sort_by("point_no")
    approx_points, exact_points = (
        list(zip(*curve.select(["threshold", "tpr", "fpr"]).to_pydict().values()))
        for curve in (approx, exact)
    )
    assert (
        approx["point_no"].to_pylist() == list(range(len(approx_points)))
        and len(approx_points) <= 1000
    )
    assert (approx_points[0], approx_points[-1]) == (exact_points[0], exact_points[-1])
    assert approx_points == sorted(set(approx_points), key=exact_points.index)
    aucs = [np.trapezoid(curve["tpr"], curve["fpr"]) for curve in (approx, exact)]
    assert aucs[0] == pytest.approx(aucs[1], abs=0.001)


def test_stratified_sample_takes_representative_ten_percent_per_class(
    spark, data_dir, clicks
):
    sample = ingest.draw_click_sample(spark, data_dir).toArrow().to_pylist()
    clicks_by_row_no = {click["row_no"]: click for click in clicks}
    assert all(click == clicks_by_row_no.pop(click["row_no"]) for click in sample)
    class_counts = Counter(click["is_attributed"] for click in clicks)
    expected_counts = {
        label: math.ceil(count / 10) for label, count in class_counts.items()
    }
    assert Counter(click["is_attributed"] for click in sample) == expected_counts
    for column in ("ip", "app"):
        sample_counts = Counter(click[column] for click in sample)
        for value, count in Counter(click[column] for click in clicks).most_common(5):
            assert abs(sample_counts[value] - count / 10) <= 2 * math.sqrt(count)


def test_sample_depends_on_seed_but_not_partitioning(odd_clicks, tiny_limits):
    def sample_row_ids(df, seed):
        return {
            row.row_no
            for row in stratified_sample(df, Fraction(1, 3), seed=seed).collect()
        }

    baseline_ids = sample_row_ids(odd_clicks, seed=0)
    assert sample_row_ids(odd_clicks.repartition(5, "app"), seed=0) == baseline_ids
    assert sample_row_ids(odd_clicks, seed=1) != baseline_ids


@pytest.mark.parametrize(
    "job",
    [
        estimates.approx_app_reach,
        estimates.approx_delay_quartiles,
        estimates.approx_heavy_ips,
        ingest.draw_click_sample,
    ],
    ids=lambda job: job.__name__,
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
