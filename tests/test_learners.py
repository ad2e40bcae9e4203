"""Test the distributed learners against brute-force references and expected invariants."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from clickspark.ml import presets
from clickspark.ml.binning import InputBins, encode, learn_bins
from clickspark.ml.blocks import RowBlocks
from clickspark.ml.boosting import AdaBoost, GradientBoosting
from clickspark.ml.splitting import LeafParams
from clickspark.ml.stumps import exact_adaboost
from clickspark.ml.training import NO_FOLD, TrainingSet
from clickspark.operators.features import add_time_parts
from clickspark.schema import BASE_FEATURE_COLUMNS, LABEL
from clickspark.session import Limit
from clickspark.sources.tables import read_table, create_small_df
from tests import brute_force
from tests.support import settings

REGULARISED_LEAF_RULES = LeafParams(
    l1=0.3, l2=5, max_step=0.9, min_weight=3, min_rows=25, max_leaves=6
)


@pytest.fixture(scope="module")
def clicks(odd_clicks):
    return add_time_parts(odd_clicks)


@pytest.fixture(scope="module")
def valid(spark, odd_dir):
    return add_time_parts(read_table(spark, odd_dir, "valid_clicks"))


@pytest.fixture(scope="module")
def data(clicks):
    return TrainingSet.of(clicks, folds=3)


def to_raw_arrays(df, fill_value):
    table = df.fillna(fill_value).toArrow()
    return (
        np.column_stack([table[name] for name in BASE_FEATURE_COLUMNS]),
        table[LABEL].to_numpy(),
    )


def to_binned_arrays(training_set):
    table = training_set.rows.toArrow()
    return encode(training_set.bins, table), table[LABEL].to_numpy()


def predict_leaf_indices(tree, bin_codes):
    return replace(tree, values=np.arange(len(tree.values))).predict(bin_codes)


@pytest.mark.parametrize(
    "learner",
    [
        GradientBoosting(trees=10, max_depth=2, rate=0.8),
        GradientBoosting(
            trees=3,
            max_depth=5,
            rate=0.3,
            positive_weight=7,
            leaves=REGULARISED_LEAF_RULES,
        ),
        replace(presets.SUBSAMPLED_BOOSTING, trees=6),
        replace(presets.WEIGHTED_BOOSTING, trees=6),
    ],
    ids=["plain", "penalised", "subsampled preset", "weighted preset"],
)
def test_boosting_matches_brute_force(data, tiny_limits, learner):
    row_hashes = (
        data.rows.select(xxhash64(data.key)).toArrow()[0].to_numpy().astype(np.uint32)
    )
    expected = brute_force.reference_boosting_probabilities(
        *to_raw_arrays(data.rows, -99), row_hashes, learner
    )
    np.testing.assert_allclose(
        learner.fit(data).predict(to_binned_arrays(data)[0]), expected, rtol=1e-4
    )


def test_bin_edges_are_computed_from_all_rows(spark):
    row_id = col("id")
    sparse_values = when(row_id % 3001 == 0, row_id).otherwise(-1)
    df = spark.range(249 * 1200, numPartitions=5).select(
        (row_id * row_id).alias("dense"),
        sparse_values.alias("sparse"),
        lit(None).alias("empty"),
    )
    dense, sparse, empty = learn_bins(df, df.columns, categories=[])
    assert dense.values == tuple((1200 * step - 1) ** 2 for step in range(1, 249))
    assert sparse.values == (-1, *range(0, 249 * 1200, 3001))[:-1]
    assert empty.values == ()


@pytest.mark.parametrize("tasks", [3, 40], ids=["one merge", "a tree of merges"])
def test_aggregation_counts_each_block_once(spark, tasks):
    # The filter leaves the first partitions empty.
    df = spark.range(1000, numPartitions=tasks).filter("id >= 400")
    with (
        settings(spark, {Limit.BLOCK_ROWS: 7}),
        RowBlocks(df, lambda table: table["id"].to_numpy()) as blocks,
    ):
        assert blocks.total(lambda ids: [len(ids), ids.sum()]) == [
            600,
            sum(range(400, 1000)),
        ]
        blocks.update(np.negative)
        assert blocks.total(np.min, min) == -999


def test_boosting_recovers_from_cache_eviction(spark, data):
    learner = GradientBoosting(trees=38, max_depth=1, row_share=0.8)
    bin_codes = to_binned_arrays(data)[0]
    trees = []
    for (tree,) in learner.rounds(data, [NO_FOLD]):
        trees.append(tree)
        # Evict all cached blocks once before the first score checkpoint and once after it.
        if len(trees) in (20, 34):
            for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                cached_rdd.unpersist(True)
    recovered_model = learner.assemble(data, trees)
    np.testing.assert_array_equal(
        recovered_model.predict(bin_codes), learner.fit(data).predict(bin_codes)
    )


def test_rows_and_features_are_subsampled_per_tree(data):
    learner = GradientBoosting(trees=6, rate=1e-9, input_share=0.25)
    features_per_tree = [
        frozenset(tree.splits[:, 1]) for tree in learner.fit(data).trees
    ]
    assert max(map(len, features_per_tree)) == 2 and len(set(features_per_tree)) > 1

    # With a very large L2 penalty, a single-leaf tree's value is proportional to its row count.
    single_leaf_params = LeafParams(l2=1e12, max_leaves=1)
    learner = GradientBoosting(
        trees=6, max_depth=1, rate=1, row_share=0.5, leaves=single_leaf_params
    )
    unsampled_leaf_value = (to_binned_arrays(data)[1] - 0.5).sum() / 1e12
    sample_fractions = [
        tree.values[0] / unsampled_leaf_value for tree in learner.fit(data).trees
    ]
    assert (
        sample_fractions == pytest.approx([0.5] * 6, abs=0.08)
        and np.ptp(sample_fractions) > 0.001
    )


def test_single_split_separates_arbitrary_category_subset(spark):
    rows = [(i, i % 7, int(i % 7 in (0, 3, 5))) for i in range(140)]
    clicks = create_small_df(spark, rows, "row_no bigint, app int, is_attributed int")
    training_set = TrainingSet.of(clicks, ["app"], categories=["app"])
    model = GradientBoosting(trees=1, max_depth=1).fit(training_set)
    assert all(
        (row.probability > 0.5) == row[LABEL]
        for row in model.transform(clicks).collect()
    )


def test_unseen_and_missing_values_are_binned():
    values = np.array([5, 2, 9, 3, -4, np.nan])
    assert InputBins("app", True, (5.0, 2.0)).encode(values).tolist() == [
        0,
        1,
        2,
        2,
        2,
        2,
    ]
    assert InputBins("ip", False, (2.0, 5.0)).encode(values).tolist() == [
        2,
        1,
        3,
        2,
        1,
        0,
    ]


def test_binned_adaboost_matches_brute_force(data):
    x, y = to_raw_arrays(data.rows, -99)
    stumps = brute_force.reference_adaboost_stumps(x, y, 6)
    margins = sum(
        np.where(x[:, i] <= threshold, left, right)
        for i, threshold, left, right in stumps
    )
    actual = AdaBoost(trees=6).fit(data).predict(to_binned_arrays(data)[0])
    np.testing.assert_allclose(actual, 1 / (1 + np.exp(-2 * margins)), rtol=1e-4)


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_exact_stumps_match_brute_force(spark, request, folder):
    clicks = add_time_parts(
        read_table(spark, request.getfixturevalue(folder), "train_clicks")
    )
    expected = brute_force.reference_adaboost_stumps(
        *to_raw_arrays(clicks.filter(f"{LABEL} IN (0, 1)"), -1), 32
    )
    actual = exact_adaboost(clicks, BASE_FEATURE_COLUMNS, 32).collect()
    assert [row[:3] for row in actual] == [
        (i, BASE_FEATURE_COLUMNS[stump[0]], stump[1])
        for i, stump in enumerate(expected, start=1)
    ]
    np.testing.assert_allclose(
        [r[3:] for r in actual], [s[2:] for s in expected], atol=1e-8
    )


def test_exact_stumps_handle_degenerate_input(spark):
    def fit_stumps(rows):
        numbered_rows = [(i, *row) for i, row in enumerate(rows)]
        clicks = create_small_df(
            spark, numbered_rows, "row_no bigint, a bigint, b bigint, is_attributed int"
        )
        return [
            (row.feature, row.threshold)
            for row in exact_adaboost(clicks, "ab", 2).collect()
        ]

    assert fit_stumps([]) == fit_stumps([(1, None, 0), (1, -1, 1)]) == []
    assert fit_stumps([(4, 9, 0), (4, 5, 0), (4, 2**62, 0)]) == [("b", 5)] * 2
    boundary_rows = [(-(2**63), 0, 0), (2**63 - 2, 0, 0), (2**63 - 1, 0, 1)]
    assert fit_stumps(boundary_rows) == [("a", 2**63 - 2)] * 2
