"""Mix data sources to target weights using Efraimidis-Spirakis sampling in pure Spark SQL.

Each source's budget is first filled with full epochs. The remainder is filled by weighted sampling
without replacement (Efraimidis and Spirakis, 2006): documents are sorted by an exponential random
key divided by their quality weight, and a cumulative sum of sizes determines which ones fit.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    log2,
    nanvl,
    octet_length,
    rank,
    regexp_replace,
    row_number,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from clickspark.llm.documents import row_struct, word_count
from clickspark.operators.joins import lookup_join
from clickspark.operators.ordering import add_row_number, add_running_sums
from clickspark.session import get_shuffle_partitions
from clickspark.workspace import materialize

_MANTISSA_BITS = 52
_MIN_QUALITY = 1e-100


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence
    cycled over the sources in code-point order, nulls last. The overall budget is ``total`` times
    the corpus size. Each source is capped at ``max_epochs`` times its own size, and any excess is
    redistributed to the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.total, self.max_epochs) < 0:
            raise ValueError(
                "A recipe needs weights, and none of its numbers may be negative"
            )


def prose_ratio(text: Column | str) -> Column:
    """Return a simple quality weight: the smoothed fraction of bytes in letters or whitespace."""
    non_prose_bytes = octet_length(regexp_replace(text, r"[\p{L}\s]+", ""))
    return 1 - non_prose_bytes / (octet_length(text) + 1)


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    size: Column | None = None,
    quality: Column | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Return the sampling plan, with one row per input row.

    The output columns are ``id_col``, ``size``, ``source_size``, ``target``, ``taken``, ``copies``
    and ``source_col``.

    ``size`` defaults to the word count of ``text`` and ``quality`` to its ``prose_ratio``.
    Documents are never split, and the last one is included if at least half of it fits, so each
    source is within half a document of its target. Sampling keys are hash-based, so results are
    deterministic regardless of partitioning.

    A null source is treated as its own source, and a null size as 0. Documents without a positive
    quality are sampled last. Duplicate rows count separately, and key ties are broken by ID. Other
    columns are ignored, and empty input gives an empty result.
    """
    plan_df = _build_plan(
        materialize(
            docs.select(*_mix_input_columns(size, quality, id_col, source_col))
        ),
        config,
    )
    return plan_df.select(
        col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
        "copies",
        col("source").alias(source_col),
    )


def mix_documents(
    docs: DataFrame,
    config: MixConfig,
    size: Column | None = None,
    quality: Column | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Return the rows selected by ``plan_mix`` with all their columns, repeated ``copies`` times.

    The plan is reduced to one cutoff per source, which is applied without shuffling the documents.
    This scans the input a second time, so ``size`` and ``quality`` must be deterministic. Only
    duplicates tied exactly at a cutoff are shuffled, to select the planned number of them.
    """
    input_cols = _mix_input_columns(size, quality, id_col, source_col)
    cutoffs_df = materialize(
        _source_cutoffs(_build_plan(materialize(docs.select(*input_cols)), config))
    )
    joined_df = lookup_join(
        docs.select(*input_cols, row_struct()), cutoffs_df, "source"
    )
    sort_key = struct(_sampling_key(config).alias("key"), "id")
    cutoff = col("first_out")
    copies = col("epochs") + coalesce(sort_key < cutoff, lit(True)).cast("int")
    mixed_df = joined_df.select("row", explode(array_repeat(lit(0), copies))).select(
        "row"
    )

    has_cutoff_ties = col("ties_taken") > 0
    if not cutoffs_df.filter(has_cutoff_ties).isEmpty():
        tiebreak_window = Window.partitionBy("source").orderBy(
            xxhash64(col("row").cast("string"))
        )
        tied_df = joined_df.filter(has_cutoff_ties & (sort_key == cutoff))
        tied_df = tied_df.withColumn("turn", row_number().over(tiebreak_window))
        mixed_df = mixed_df.union(
            tied_df.filter(col("turn") <= col("ties_taken")).select("row")
        )
    return mixed_df.select("row.*")


def compute_source_targets(sizes_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute a ``target`` for each (``source``, ``source_size``) row, for any number of sources.

    Redistributes the budget by water-filling, so each target is min(level * weight, cap). Sources
    reach their caps in order of cap / weight, and the level is the maximum the budget allows over
    all prefixes of that order, with the sources in the prefix capped.
    """
    cap = col("source_size") * float(config.max_epochs)
    weight = col("weight")
    sources_df = materialize(_add_source_weights(materialize(sizes_df), config.weights))
    budget = config.total * (sources_df.agg(F.sum("source_size")).first()[0] or 0)
    active_df = sources_df.filter(weight > 0).withColumns(
        {"all": lit(0), "full_at": cap / weight}
    )
    cumulative_df = add_running_sums(
        active_df, ["all"], ["full_at", "source"], caps=cap, weights=weight
    )
    uncapped_weight = col("weights_total") - col("weights") + weight
    level = (
        cumulative_df.agg(
            F.max((budget - col("caps") + cap) / uncapped_weight)
        ).first()[0]
        or 0.0
    )
    return sources_df.select(
        "source", "source_size", least(cap, level * weight).alias("target")
    )


def _mix_input_columns(
    size: Column | None, quality: Column | None, id_col: str, source_col: str
) -> list:
    size = word_count("text") if size is None else size
    quality = prose_ratio("text") if quality is None else quality
    return [
        col(id_col).alias("id"),
        col(source_col).alias("source"),
        coalesce(size.cast("long"), lit(0)).alias("size"),
        nanvl(quality.cast("double"), lit(0.0)).alias("quality"),
    ]


def _add_source_weights(sizes_df: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        source = col("source")
        cases = [when(source.eqNullSafe(name), float(w)) for name, w in weights.items()]
        return sizes_df.withColumn("weight", coalesce(*cases, lit(0.0)))
    keyed_df = sizes_df.withColumns({"all": lit(0), "unnamed": col("source").isNull()})
    ranked_df = add_row_number(keyed_df, ["all"], ["unnamed", "source"], "place")
    weight_idx = ((col("place") - 1) % len(weights)).cast("int")
    return ranked_df.withColumn(
        "weight", get(lit([float(w) for w in weights]), weight_idx)
    )


def _sampling_key(config: MixConfig) -> Column:
    """Return a hash-based exponential variate divided by quality. Lower keys are sampled first."""
    bits = shiftrightunsigned(
        xxhash64(lit(config.seed), "id", "size"), 64 - _MANTISSA_BITS
    )
    quality = least(greatest("quality", lit(_MIN_QUALITY)), lit(1 / _MIN_QUALITY))
    return -log((bits + 0.5) / 2**_MANTISSA_BITS) / quality


def _build_plan(df: DataFrame, config: MixConfig) -> DataFrame:
    """Add the ``source_size``, ``target``, ``epochs``, ``copies`` and ``earlier_ties`` columns.

    To avoid skew, the cumulative sum is computed within narrow bands of log(key) and then across
    bands. For any weights, a band's expected size is at most about a quarter of one task's share
    of the source.
    """
    size = col("size")
    target = col("target")
    source_size = col("source_size")
    key = _sampling_key(config)
    band_idx = floor(log2(key) * get_shuffle_partitions(df.sparkSession)).alias("level")
    df = df.withColumns({"key": key, "band": struct("source", band_idx)})

    bands_df = materialize(df.groupBy("source", "band").agg(F.sum(size).alias("size")))
    targets_df = compute_source_targets(
        bands_df.groupBy("source").agg(F.sum(size).alias("source_size")), config
    )
    band_offset = F.sum(size).over(Window.partitionBy("source").orderBy("band")) - size
    bands_df = (
        lookup_join(bands_df, targets_df, "source")
        .withColumn("before", band_offset)
        .drop("source", "size")
    )

    band_window = Window.partitionBy("band").orderBy("key", "id")
    cumulative_size = col("before") + F.sum(size).over(
        band_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    epochs = coalesce(floor(try_divide(target, source_size)), lit(0)).cast("int")
    remainder = target - epochs * source_size
    is_sampled = (remainder > 0) & (cumulative_size - size / 2 <= remainder)
    return df.join(bands_df, "band").select(
        "*",
        epochs.alias("epochs"),
        (epochs + is_sampled.cast("int")).alias("copies"),
        (row_number().over(band_window) - rank().over(band_window)).alias(
            "earlier_ties"
        ),
    )


def _source_cutoffs(plan_df: DataFrame) -> DataFrame:
    """Return each source's ``epochs`` and the key and ID of its first unsampled row, if any."""
    candidate = struct(
        struct("key", "id").alias("first_out"), col("earlier_ties").alias("ties_taken")
    )
    cutoff = F.min(when(col("copies") == col("epochs"), candidate)).alias("cut")
    return (
        plan_df.groupBy("source", "epochs")
        .agg(cutoff)
        .select("source", "epochs", "cut.*")
    )
