"""Test mixing targets against iterative budget redistribution, and check sampling guarantees."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from clickspark.llm.mixing import MixConfig, mix_documents, plan_mix
from tests.llm.brute_force import reference_mixing_targets
from tests.llm.corpus import (
    to_sorted_tuples,
    create_documents_df,
    edge_case_rows,
    generate_text,
)
from tests.support import TINY_LIMITS, get_final_plan, settings

RECIPE = MixConfig((5, 2, 1), total=1.5, max_epochs=2)
SOURCES = ["hot", "hot", "hot", "B", "a", "é", "￿", "🙂", None, ""]
ROWS = [(n + 1000, generate_text(n, 5 + n % 40), SOURCES[n % 10]) for n in range(400)]
ROWS += [(i, text, "odd") for i, text in edge_case_rows() if len(text or "") < 9000]
ROWS += [(2000, None, "silent")]


def test_sources_reach_targets_using_full_epochs_first(spark):
    plan_df = plan_mix(create_documents_df(spark, ROWS), RECIPE)
    sizes = Counter()
    by_source = defaultdict(list)
    for _, text, source in ROWS:
        sizes[source] += len((text or "").encode().split())
    for row in plan_df.collect():
        by_source[row.source].append(row)
    assert sum(map(len, by_source.values())) == len(ROWS)
    for source, target in reference_mixing_targets(sizes).items():
        rows = by_source[source]
        assert {r.source_size for r in rows} == {sizes[source]}
        assert all(r.target == pytest.approx(target) for r in rows)
        assert (
            abs(sum(r.taken for r in rows) - target)
            <= max(r.size for r in rows) / 2 + 1e-6
        )
        copies = {r.copies for r in rows}
        assert max(copies) <= min(2, min(copies) + 1)
    assert not any(
        keyword in get_final_plan(plan_df) for keyword in ("Python", "Pandas", "Arrow")
    )


def test_plan_is_independent_of_partitioning_and_size_limits(spark):
    baseline = to_sorted_tuples(plan_mix(create_documents_df(spark, ROWS), RECIPE))
    with settings(spark, TINY_LIMITS):
        assert (
            to_sorted_tuples(
                plan_mix(create_documents_df(spark, ROWS[::-1], partitions=7), RECIPE)
            )
            == baseline
        )


def test_sampling_is_proportional_to_quality(spark):
    docs = spark.range(30_000).select(
        col("id").alias("doc_id"), lit("s").alias("source")
    )
    plan_df = plan_mix(
        docs, MixConfig({"s": 1}, total=0.05), lit(1), quality=col("doc_id") % 3
    )
    sample_counts = dict(plan_df.groupBy(col("doc_id") % 3).sum("taken").collect())
    assert sample_counts[0] == 0 and sample_counts[1] + sample_counts[2] == 1500
    assert sample_counts[2] / sample_counts[1] == pytest.approx(2, rel=0.15)


def test_mix_row_counts_match_planned_copies(spark):
    docs = create_documents_df(spark, [*ROWS, (3000, generate_text(1, 70_000), "long")])
    mixed_df = mix_documents(docs, RECIPE)
    planned_copies = Counter()
    for row in plan_mix(docs, RECIPE).collect():
        planned_copies[row.doc_id] += row.copies
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_copies


@pytest.mark.parametrize("limits", [{}, TINY_LIMITS])
def test_cutoff_within_duplicate_rows_respects_budget(spark, limits):
    rows = [
        (doc_id, "one two", source)
        for doc_id, source in zip([1, None, 3, 4], SOURCES[5:])
    ]
    with settings(spark, limits):
        mixed_df = mix_documents(
            create_documents_df(spark, rows * 10),
            MixConfig([1], total=1.3, max_epochs=2),
        )
        assert Counter(row.doc_id for row in mixed_df.collect()) == {
            row[0]: 13 for row in rows
        }


def test_mix_uses_single_scan_without_shuffle(spark, small_dir):
    query_plan = get_final_plan(
        mix_documents(spark.read.parquet(f"{small_dir}/documents.parquet"), RECIPE)
    )
    assert (
        query_plan.count("FileScan parquet") == 1
        and "hashpartitioning" not in query_plan
    )


def test_budget_above_all_caps_uses_max_epochs_for_listed_sources(spark):
    plan_df = plan_mix(
        create_documents_df(spark, ROWS),
        MixConfig({"hot": 1, None: 2}, total=9, max_epochs=3),
    )
    assert all(
        r.copies == (3 if r.source in ("hot", None) else 0) for r in plan_df.collect()
    )


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(create_documents_df(spark, []), RECIPE).collect() == []
