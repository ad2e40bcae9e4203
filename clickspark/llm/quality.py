"""A text quality classifier: a linear SVM on naive Bayes features (Wang and Manning, 2012).

Spark computes per-class n-gram counts over all labelled rows. Their log-count ratios scale the
binary n-gram features, and dual coordinate descent minimizes the hinge loss on a bounded sample.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    length,
    xxhash64,
)

from clickspark.llm.arrays import flatten_lists, list_array
from clickspark.llm.documents import to_utf8
from clickspark.llm.ngrams import extract_hashed_features
from clickspark.llm.tasks import (
    RecordBatches,
    ColumnBatches,
    chunks,
    map_batches,
    prepare_session,
)
from clickspark.operators.joins import skew_aware_lookup_join
from clickspark.session import Limit, get_shuffle_partitions
from clickspark.sources.tables import create_small_df, write_table
from clickspark.workspace import materialize

_MODEL_SCHEMA = "ratios binary, weights binary, bias double"
_TEXT_CHUNK_BYTES = 1 << 19
_SMOOTHING = 1.0
_MAX_EPOCHS = 50
_TOLERANCE = 0.02
# Scale scores so that a text on the SVM margin gets 19:1 odds for its class.
_LOG_ODDS_AT_MARGIN = float(np.log(19))


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier: log-count ``ratios`` and ``weights`` per hashed feature, and a bias."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(
        self, docs: DataFrame, text_col: str = "text", score_col: str = "score"
    ) -> DataFrame:
        """Add or replace ``score_col`` with a score in [0, 1]; 0.5 or higher predicts label 1.

        The score depends only on the row's full text. Null and blank texts are scored by the
        bias alone. Preserves all rows and other columns, and does not shuffle.
        """
        return docs.withColumn(score_col, self._scorer(docs)(to_utf8(text_col)))

    def keep_accepted(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Filter to rows that score at least 0.5, leaving their columns unchanged."""
        return docs.filter(self._scorer(docs)(to_utf8(text_col)) >= 0.5)

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return each text's signed margin relative to the decision boundary."""
        row_indices, features, values = _vectorize(self.ratios, texts)
        return (
            np.bincount(row_indices, values * self.weights[features], len(texts))
            + self.bias
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single-row Parquet table."""
        row = self.ratios.tobytes(), self.weights.tobytes(), self.bias
        write_table(create_small_df(spark, [row], _MODEL_SCHEMA), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by ``save``."""
        ratios, weights, bias = spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        return cls(
            np.frombuffer(ratios, np.float32), np.frombuffer(weights, np.float32), bias
        )

    def _scorer(self, docs: DataFrame) -> Callable[[Column], Column]:
        prepare_session(docs.sparkSession)
        model_bc = docs.sparkSession.sparkContext.broadcast(self)

        def score(texts: pa.Array) -> pa.Array:
            batches = chunks(
                pa.table({"text": texts}).to_batches(), "text", _TEXT_CHUNK_BYTES
            )
            margins = np.concatenate(
                [[], *(model_bc.value.margins(b["text"]) for b in batches)]
            )
            return pa.array((1 + np.tanh(margins * _LOG_ODDS_AT_MARGIN / 2)) / 2)

        return arrow_udf(score, "double")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    feature_bits: int = 20,
    cost: float = 10.0,
    max_fit_rows: int = 20_000,
    max_fit_bytes: int = 32 << 20,
) -> QualityModel:
    """Train a classifier on the documents labelled 0 or 1 in ``labels``.

    Log-count ratios use all labelled rows. The SVM, with hinge-loss penalty ``cost``, is fitted in
    one task on a hash sample of at most ``max_fit_rows`` rows and about ``max_fit_bytes`` of text.
    The sample includes a row from each class, regardless of class imbalance or text length.

    Null ids, invalid labels and ids with conflicting labels are ignored. Null text is treated as
    empty. Duplicate rows all count towards the ratios but are deduplicated for the SVM. With no
    labelled rows every score is 0.5, and with a single class that class is always predicted.
    """
    texts = docs.select(col(id_col).alias("id"), to_utf8(text_col).alias("text"))
    label_df = labels.select(
        col(id_col).alias("id"), col(label_col).cast("int").alias("label")
    )
    labelled = _join_labels(texts, label_df)
    ratios = _log_count_ratios(labelled, feature_bits)
    sample = _sample_training_rows(labelled, max_fit_rows, max_fit_bytes)
    if sample is None:
        return QualityModel(ratios, np.zeros_like(ratios), 0.0)
    fitted = map_batches(sample, partial(_fit_svm, ratios, cost), "w binary, b double")
    weights, bias = fitted.collect()[0]
    return QualityModel(ratios, np.frombuffer(weights, np.float32), bias)


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]],
    signs: list[int],
    n_features: int,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Fit a hinge-loss SVM on sparse ``rows`` and return its weights and bias (Hsieh et al., 2008).

    Each step optimizes one row's dual variable, clipped to [0, cost]. The bias is learned as the
    weight of a constant feature.
    """
    weights = np.zeros(n_features)
    bias = 0.0
    duals = [0.0] * len(rows)
    hessian_diag = [float(values @ values) + 1 for _, values in rows]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        violation = 0.0
        for i in rng.permutation(len(rows)).tolist():
            features, values = rows[i]
            gradient = signs[i] * (float(weights.take(features) @ values) + bias) - 1
            dual = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost)
            if dual != duals[i]:
                step = (dual - duals[i]) * signs[i]
                weights[features] += step * values
                bias, duals[i], violation = (
                    bias + step,
                    dual,
                    max(violation, abs(gradient)),
                )
        if violation < _TOLERANCE:
            break
    return weights, bias


def _join_labels(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Join texts to valid, non-conflicting labels. The result can be rescanned with no shuffle."""
    label = col("label")
    valid = labels.filter(col("id").isNotNull() & label.isin(0, 1))
    valid = valid.groupBy("id").agg(avg(label).alias("label")).filter(label.isin(0, 1))
    valid = materialize(valid.withColumn("label", label.cast("int")))
    if valid.count() <= Limit.BROADCAST_ROWS.of(texts.sparkSession):
        return texts.join(broadcast(valid), "id")
    return materialize(
        skew_aware_lookup_join(texts, valid, "id").filter(label.isNotNull())
    )


def _sample_training_rows(
    labelled: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame | None:
    """Hash-sample distinct rows, including each class's minimum. Return None for empty input."""
    hashed = labelled.withColumn("ticket", xxhash64("id", "text"))
    key = F.abs(col("ticket") / 2.0**63)
    stats = (
        hashed.groupBy("label")
        .agg(count("*"), F.sum(length("text")), F.min(key))
        .collect()
    )
    if not stats:
        return None
    _, n_rows, n_bytes, min_keys = zip(*stats)
    fraction = min(max_rows / sum(n_rows), max_bytes / (sum(n_bytes) or 1))
    is_class_min = key.isin(*min_keys)
    sampled = hashed.filter(is_class_min | (key <= fraction)).distinct()
    return sampled.orderBy(~is_class_min, "ticket").limit(max_rows)


def _log_count_ratios(labelled: DataFrame, bits: int) -> np.ndarray:
    """Compute each feature's log ratio of class-conditional probabilities, or 0 if unseen.

    Each task pre-aggregates into a fixed-size array, then index ranges are summed in parallel.
    """
    n_ranges = get_shuffle_partitions(labelled.sparkSession)
    schema = "range int, cells array<int>, counts array<long>"
    partial_counts = map_batches(
        labelled, partial(_count_features, bits, n_ranges), schema
    )
    by_range = partial_counts.repartition(n_ranges, "range")
    totals = map_batches(
        by_range, partial(_merge_counts, bits, n_ranges), schema
    ).toArrow()
    counts = _sum_counts(bits, totals.to_batches()).reshape(-1, 2)
    freqs = (counts + _SMOOTHING) * counts.any(axis=1, keepdims=True)
    freqs = np.where(freqs > 0, freqs / np.maximum(freqs.sum(axis=0), 1), 1)
    return np.log(freqs[:, 1] / freqs[:, 0]).astype(np.float32)


def _count_features(bits: int, n_ranges: int, batches: RecordBatches) -> ColumnBatches:
    counts = np.zeros(2 << bits, np.int64)
    for chunk in chunks(batches, "text", _TEXT_CHUNK_BYTES):
        row_indices, features = extract_hashed_features(chunk["text"], bits)
        np.add.at(counts, 2 * features + chunk["label"].to_numpy()[row_indices], 1)
    yield _split_count_ranges(counts, n_ranges)


def _merge_counts(bits: int, n_ranges: int, batches: RecordBatches) -> ColumnBatches:
    yield _split_count_ranges(_sum_counts(bits, batches), n_ranges)


def _sum_counts(bits: int, batches: RecordBatches) -> np.ndarray:
    counts = np.zeros(2 << bits, np.int64)
    for batch in batches:
        np.add.at(
            counts, flatten_lists(batch["cells"])[0], flatten_lists(batch["counts"])[0]
        )
    return counts


def _split_count_ranges(counts: np.ndarray, n_ranges: int) -> tuple:
    indices = np.flatnonzero(counts)
    range_ids, starts = np.unique(indices * n_ranges // len(counts), return_index=True)
    offsets = np.append(starts, len(indices))
    return range_ids, list_array(indices, offsets), list_array(counts[indices], offsets)


def _vectorize(
    ratios: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse binary features, scaled by ``ratios`` and L2-normalized per text."""
    row_indices, features = extract_hashed_features(texts, len(ratios).bit_length() - 1)
    values = ratios[features]
    norms = np.sqrt(np.bincount(row_indices, values * values, len(texts)))
    return row_indices, features, values / np.where(norms > 0, norms, 1)[row_indices]


def _fit_svm(ratios: np.ndarray, cost: float, batches: RecordBatches) -> ColumnBatches:
    rows, signs = [], []
    for chunk in chunks(batches, "text", _TEXT_CHUNK_BYTES):
        row_indices, features, values = _vectorize(ratios, chunk["text"])
        splits = row_indices.searchsorted(np.arange(1, chunk.num_rows))
        rows += zip(
            np.split(features.astype("i4"), splits),
            np.split(values.astype("f4"), splits),
        )
        signs += [2 * label - 1 for label in chunk["label"].to_pylist()]
    if len(set(signs)) == 2:
        weights, bias = dual_coordinate_descent(rows, signs, len(ratios), cost)
    else:
        weights = np.zeros(len(ratios))
        bias = float(sum(signs[:1]))
    yield [weights.astype(np.float32).tobytes()], [bias]
