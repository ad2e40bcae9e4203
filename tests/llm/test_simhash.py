"""Test SimHash grouping, BK-tree search and connected components.

Near-duplicate groups are compared with a brute-force, all-pairs reference.
"""

import random

import numpy as np
import pytest

from clickspark.llm import simhash
from clickspark.llm.components import connected_components
from tests.llm.brute_force import reference_simhash_groups
from tests.llm.corpus import (
    to_sorted_tuples,
    create_documents_df,
    edge_case_rows,
    generate_text,
)
from tests.support import get_final_plan


def make_near_duplicate_chain(count: int) -> list[tuple]:
    words = generate_text(5, 150).split()
    rng = random.Random(0)
    rows = []
    for i in range(count):
        words[rng.randrange(len(words))] = f"edit{i}"
        rows.append((1000 + rng.randrange(10**6), " ".join(words)))
    return rows


def test_groups_match_brute_force_reference(spark):
    rows = edge_case_rows() + make_near_duplicate_chain(80)
    assert to_sorted_tuples(
        simhash.near_duplicates(create_documents_df(spark, rows))
    ) == reference_simhash_groups(rows)


def test_groups_match_reference_with_oversized_shards_and_shuffle_join(
    spark, tiny_limits
):
    rows = make_near_duplicate_chain(60) + [
        (doc_id, "the same text") for doc_id in range(60)
    ]
    groups_df = simhash.near_duplicates(create_documents_df(spark, rows), shard_size=4)
    assert to_sorted_tuples(groups_df) == reference_simhash_groups(rows)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = create_documents_df(spark, edge_case_rows())
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    expected_ids = {
        (component,) for _, _, component in reference_simhash_groups(edge_case_rows())
    }
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_tuples(deduplicated_df.select("doc_id")) == to_sorted_tuples(
        list(expected_ids)
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicates(create_documents_df(spark, [])).collect() == []


def test_small_bk_trees_are_broadcast(spark):
    edges_df = simhash.find_fingerprint_edges(spark.range(50).toDF("node"), 3, 4096)
    assert "BroadcastHashJoin" in get_final_plan(edges_df)


@pytest.mark.parametrize("radius", [1, 3, 6])
def test_bk_forest_finds_exactly_the_pairs_within_hamming_radius(radius):
    fingerprints = np.unique(np.random.default_rng(radius).integers(-2000, 2000, 400))
    buckets = np.arange(len(fingerprints)) // 150
    matches = simhash.BKForest.grow(buckets, fingerprints).within(
        buckets, fingerprints, radius
    )
    distance = np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
    left, right = np.nonzero(
        (buckets[:, None] == buckets) & (0 < distance) & (distance <= radius)
    )
    assert sorted(zip(*matches)) == sorted(zip(fingerprints[left], fingerprints[right]))


@pytest.mark.parametrize("n_prints", [1, 10**7, 10**11])
def test_similar_fingerprints_share_a_bucket_at_any_corpus_size(n_prints):
    masks = simhash._bucket_masks(n_prints, 3)
    rng = random.Random(0)
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(flipped_bits & mask == 0 for mask in masks)


def test_connected_components_resolves_chain_and_star_across_partitions(
    spark, tiny_limits
):
    chain = random.Random(0).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(100, 160))]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert dict(components_df.collect()) == {
        n: 0 if n < 100 else 100 for edge in edges for n in edge
    }
