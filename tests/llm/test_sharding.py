"""Test shard balance, stability when adding shards, and reproducibility from a saved slot map."""

import zlib
from collections import Counter, defaultdict

import pytest

from clickspark.llm.sharding import SlotMap, assign_shards, rebalance, write_shards
from tests.llm.corpus import (
    to_sorted_tuples,
    create_documents_df,
    edge_case_rows,
    generate_text,
)

ROWS = [(n, generate_text(n // 2, 5 + n // 2 % 30)) for n in range(1200)]


def get_shard_sizes(rows: list) -> list[int]:
    sizes = Counter()
    for row in rows:
        sizes[row.shard] += row.size
    return [sizes[shard] for shard in range(len(sizes))]


def test_splits_hot_key_and_colocates_other_duplicates(spark, tmp_path, tiny_limits):
    rows = ROWS + [(n, generate_text(0, 25)) for n in range(2000, 2600)]
    assignments = assign_shards(
        create_documents_df(spark, rows), 8, str(tmp_path)
    ).collect()
    assert len(get_shard_sizes(assignments)) == 8 and max(
        get_shard_sizes(assignments)
    ) <= 1.01 * min(get_shard_sizes(assignments))
    shard_by_doc_id = {row.doc_id: row.shard for row in assignments}
    assert all(shard_by_doc_id[n] == shard_by_doc_id[n + 1] for n in range(0, 1200, 2))


def test_edge_case_rows_have_correct_sizes_and_contiguous_positions(spark, tmp_path):
    assignments_df = assign_shards(
        create_documents_df(spark, edge_case_rows()), 3, str(tmp_path)
    )
    positions_by_shard = defaultdict(list)
    texts = [(i, (text or "").encode()) for i, text in edge_case_rows()]
    expected = [(i, len(text) + 16, zlib.crc32(text)) for i, text in texts]
    assert to_sorted_tuples(
        assignments_df.select("doc_id", "size", "text_crc32")
    ) == to_sorted_tuples(expected)
    for row in assignments_df.collect():
        positions_by_shard[row.shard].append(row.position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_adding_shard_limits_data_movement_and_keeps_both_map_versions(spark, tmp_path):
    docs_df = create_documents_df(spark, ROWS)
    map_dir = str(tmp_path / "maps")
    before = {
        row.doc_id: row.shard for row in assign_shards(docs_df, 8, map_dir).collect()
    }
    after = assign_shards(docs_df, 9, map_dir).collect()
    assert max(get_shard_sizes(after)) <= 1.02 * min(get_shard_sizes(after))
    assert (
        sum(r.size for r in after if r.shard != before[r.doc_id])
        <= 1.2 * sum(get_shard_sizes(after)) / 9
    )

    first_map = SlotMap.load(spark, map_dir, version=1)
    latest_map = SlotMap.load(spark, map_dir)
    assert dict(first_map.route(docs_df).select("doc_id", "shard").collect()) == before
    write_shards(docs_df, latest_map, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "shard")
    assert latest_map.version == 2 and dict(written_df.collect()) == {
        r.doc_id: r.shard for r in after
    }


@pytest.mark.parametrize("n_shards", [2, 4])
def test_rebalance_minimizes_slot_movement(n_shards):
    before = [slot % 4 for slot in range(400)]
    after = rebalance(before, [10] * 400, n_shards)
    assert set(Counter(after).values()) == {400 // n_shards}
    assert all(old == new for old, new in zip(before, after) if old < n_shards)


def test_empty_input_still_creates_slot_map(spark, tmp_path):
    assert (
        assign_shards(create_documents_df(spark, []), 4, str(tmp_path)).collect() == []
    )
    assert set(SlotMap.load(spark, str(tmp_path)).shards) == {0, 1, 2, 3}
