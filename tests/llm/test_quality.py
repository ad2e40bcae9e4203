"""Test the quality classifier on held-out rows. The low-quality texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf

from clickspark.llm.ngrams import extract_hashed_features
from clickspark.llm.quality import (
    QualityModel,
    dual_coordinate_descent,
    fit_quality_model,
)
from tests.llm.corpus import (
    to_sorted_tuples,
    create_documents_df,
    edge_case_rows,
    generate_text,
)
from tests.support import TINY_LIMITS, settings


def make_text(doc_id: int) -> str:
    words = generate_text(doc_id, 30 + doc_id % 200).split()
    junk_variants = [
        " ".join(words).upper(),
        " | ".join(words),
        " ".join([words[3]] * len(words)),
    ]
    return " ".join(words) if doc_id % 4 else junk_variants[doc_id % 3]


ROWS = [(doc_id, make_text(doc_id)) for doc_id in range(1000, 1400)]
LABELS = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(1000, 1200)]


def fit(spark, rows=ROWS, labels=LABELS, **options):
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    return fit_quality_model(
        create_documents_df(spark, rows), labels, feature_bits=16, **options
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark)


def test_classifies_held_out_rows(spark, model):
    docs = create_documents_df(spark, ROWS[200:])
    accepted_df = model.keep_accepted(docs)
    assert accepted_df.columns == docs.columns
    assert (
        len(
            {row.doc_id for row in accepted_df.collect()}
            ^ {i for i, _ in ROWS[200:] if i % 4}
        )
        <= 4
    )


def test_log_count_ratios_use_all_labelled_rows_when_fit_is_sampled(spark, model):
    doc_indices, features = extract_hashed_features(
        pa.array([text for _, text in ROWS[:200]]), 16
    )
    is_good = np.array([label for _, label in LABELS], bool)[doc_indices]
    seen = np.unique(features)
    p, q = (
        1 + np.bincount(features[rows], minlength=1 << 16)[seen]
        for rows in (is_good, ~is_good)
    )
    np.testing.assert_allclose(
        model.ratios[seen], np.log(p / p.sum() / (q / q.sum())), atol=1e-6
    )
    with settings(spark, TINY_LIMITS):
        sampled_model = fit(spark, max_fit_rows=40)
    assert np.array_equal(sampled_model.ratios, model.ratios)
    assert not np.array_equal(sampled_model.weights, model.weights)


@pytest.mark.parametrize("bound", [{"max_fit_bytes": 1}, {"max_fit_rows": 2}], ids=str)
def test_smallest_sample_includes_minority_class(spark, bound):
    labels = [(doc_id, label) for doc_id, label in LABELS if label or doc_id == 1000]
    margins = fit(spark, labels=labels, **bound).margins(
        pa.array([make_text(n) for n, _ in labels])
    )
    assert margins[0] < 0 < margins.max()


def test_labels_too_large_to_broadcast_are_joined_once(spark, model):
    rows_read = spark.sparkContext.accumulator(0)

    @arrow_udf("string")
    def count_reads(texts: pa.Array) -> pa.Array:
        rows_read.add(len(texts))
        return texts

    docs = create_documents_df(spark, ROWS).withColumn("text", count_reads("text"))
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int")
    with settings(spark, TINY_LIMITS):
        shuffle_join_model = fit_quality_model(docs, labels, feature_bits=16)
    assert rows_read.value == len(ROWS)
    assert np.array_equal(shuffle_join_model.weights, model.weights)


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded_model = QualityModel.load(spark, str(tmp_path / "model"))
    docs = create_documents_df(spark, ROWS[:20])
    assert to_sorted_tuples(loaded_model.score(docs)) == to_sorted_tuples(
        model.score(docs)
    )


def test_invalid_and_duplicate_labels_are_ignored(spark, model):
    edge_case_labels = [
        (None, 0),
        (1300, None),
        (1301, 7),
        (1302, 0),
        (1302, 1),
        (9999, 0),
        LABELS[0],
    ]
    refit_model = fit(spark, [*ROWS, (None, "text")], LABELS + edge_case_labels)
    assert np.array_equal(refit_model.weights, model.weights)


def test_score_depends_only_on_full_text(spark, model):
    long_text = generate_text(1, 70_000)
    rows = [*edge_case_rows(), (900, long_text), (901, long_text + " | A | A | A")]
    scored = model.score(create_documents_df(spark, rows)).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    by_text = {row.text: row.score for row in scored}
    assert all(row.score == by_text[row.text] for row in scored)
    assert by_text[None] == by_text[""] and by_text[long_text] > by_text[rows[-1][1]]


@pytest.mark.parametrize("labels, side", [([], 0), ([(1000, 0)], -1), ([(1001, 1)], 1)])
def test_fit_with_fewer_than_two_classes(spark, labels, side):
    scores = (
        fit(spark, ROWS[:5], labels)
        .score(create_documents_df(spark, ROWS[:5]))
        .collect()
    )
    assert {np.sign(row.score - 0.5) for row in scores} == {side}


def test_empty_input_returns_no_scores(spark):
    assert to_sorted_tuples(fit(spark, []).score(create_documents_df(spark, []))) == []


def test_dual_coordinate_descent_finds_max_margin():
    rows = [(np.array([0]), np.array([x])) for x in (1.0, 0.0, 3.0, 5.0)]
    weights, bias = dual_coordinate_descent(rows, [-1, -1, 1, 1], 1, cost=100)
    assert (weights[0], bias) == pytest.approx((1, -2), abs=0.1)
