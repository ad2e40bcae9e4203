"""Test lattice LSH against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from clickspark.llm.embedding_dedup import near_duplicate_vectors
from clickspark.llm.lattices import NEIGHBOUR_OFFSETS, LatticeTables, nearest_e8
from tests.llm.brute_force import reference_connected_components
from tests.llm.corpus import to_sorted_tuples, add_conflicting_columns


def table(spark, rows, element_type="float"):
    return add_conflicting_columns(
        spark.createDataFrame(rows, f"vec_id long, embedding array<{element_type}>")
    )


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_pairs_with_cosine(cosine, count, rng):
    base = l2_normalize(rng.standard_normal((count, 64)))
    orthogonal = rng.standard_normal((count, 64))
    orthogonal = l2_normalize(
        orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
    )
    return base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("limits, cell_size", [("spark", 1024), ("tiny_limits", 4)])
def test_links_and_components_match_brute_force(spark, request, limits, cell_size):
    request.getfixturevalue(limits)
    rng = np.random.default_rng(0)
    cluster = rng.standard_normal(64) + 0.1 * rng.standard_normal((70, 64))
    parts = [
        cluster,
        cluster[[0] * 30],
        *make_pairs_with_cosine(0.97, 30, rng),
        *make_pairs_with_cosine(0.899, 30, rng),
    ]
    vectors = np.concatenate(parts).astype(np.float32)
    ids = rng.permutation(len(vectors)).tolist()
    adjacency = (
        l2_normalize(vectors.astype(float)) @ l2_normalize(vectors.astype(float)).T
        >= 0.9
    ).tolist()
    components = reference_connected_components(ids, adjacency)
    expected = [
        (i, sum(row) - 1, c, i == c) for i, row, c in zip(ids, adjacency, components)
    ]

    df = table(spark, list(zip(ids, vectors.tolist())))
    assert to_sorted_tuples(
        near_duplicate_vectors(df, cell_size=cell_size)
    ) == to_sorted_tuples(expected)


def test_recall_just_above_threshold(spark):
    vectors = np.concatenate(
        make_pairs_with_cosine(0.901, 1500, np.random.default_rng(1))
    )
    result_df = near_duplicate_vectors(
        table(spark, list(enumerate(vectors.tolist()))), cell_size=64
    )
    link_counts = [row.n_links for row in result_df.collect()]
    assert max(link_counts) == 1 and np.mean(link_counts) >= 0.95


@pytest.mark.parametrize("n_cells", [1, 50, 20_000])
def test_planned_hash_tables_meet_target_recall(n_cells):
    index = LatticeTables.plan(n_cells, 0.9, 0.98, probes=2)
    left_cells, right_cells = map(
        index.cells, make_pairs_with_cosine(0.9, 500, np.random.default_rng(2))
    )
    collisions = (left_cells == right_cells[..., :1]) | (
        right_cells == left_cells[..., :1]
    )
    assert collisions.any(axis=(1, 2)).mean() >= 0.95


def test_nearest_e8_returns_closest_lattice_point():
    points = np.random.default_rng(3).uniform(-4, 4, (500, 8))
    nearest = nearest_e8(points)
    assert len(NEIGHBOUR_OFFSETS) == 240 and (nearest.sum(axis=1) % 2 == 0).all()
    assert ((points - nearest) @ NEIGHBOUR_OFFSETS.T <= 1 + 1e-12).all()


def test_handles_edge_case_vectors_and_rows(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [1.0, -inf]] * 2
    rows = list(enumerate(invalid_vectors, 100))
    rows += [
        (1, [1e300, 1e300]),
        (2, [1e-300, 1e-300]),
        (2, [1e-300, 1e-300]),
        (None, [1.0, 1.1]),
    ]
    rows += [(3, [1.0, 1.0, 0.0]), (4, [-1.0, -1.0])]
    expected = [(i, 0, i, True) for i in (3, 4, *range(100, 112))]
    expected += [
        (1, 3, 1, True),
        (2, 3, 1, False),
        (2, 3, 1, False),
        (None, 3, 1, False),
    ]
    assert to_sorted_tuples(
        near_duplicate_vectors(table(spark, rows, "double"))
    ) == to_sorted_tuples(expected)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(table(spark, [])).collect() == []
