"""Split a click log into cross-validation folds, a time-based holdout or a stratified sample.

Each split computes exact boundaries from aggregated counts and compares every click against them,
so the full log is never shuffled.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from clickspark.functions.clicks import is_labelled
from clickspark.functions.numbers import integer_divide
from clickspark.operators.joins import lookup_join
from clickspark.operators.ordering import add_row_number, add_running_sums
from clickspark.operators.profiles import value_counts
from clickspark.schema import LABEL
from clickspark.workspace import materialize

_SAMPLE_BUCKET_BITS = 12
_RANGE_BUCKET_BITS = 14


def add_folds(
    clicks: DataFrame, order_col: str = "row_no", **fold_counts: int
) -> DataFrame:
    """Filter to labelled clicks and add one fold column per keyword, such as ``fold=5``.

    Each class is split into contiguous, equal-sized ranges of the unique integer ``order_col``,
    with the first folds taking one extra row as needed. Folds are deterministic and preserve the
    class balance.
    """
    if any(num_folds < 2 for num_folds in fold_counts.values()):
        raise ValueError("Cross-validation needs at least two folds")
    labelled_df = clicks.filter(is_labelled())
    boundaries = [
        (name, k, fold) for name, k in fold_counts.items() for fold in range(1, k)
    ]
    position_exprs = [
        f"{fold} * (size DIV {k}) + least({fold}, size % {k}) + 1"
        for _, k, fold in boundaries
    ]
    fold_terms = {name: ["0"] for name in fold_counts}
    for boundary_index, label, fold_start in _find_rows_at_positions(
        labelled_df, order_col, position_exprs
    ).collect():
        fold_terms[boundaries[boundary_index][0]].append(
            f"int({LABEL} = {label} AND `{order_col}` >= {fold_start})"
        )
    return labelled_df.withColumns(
        {name: expr(" + ".join(terms)) for name, terms in fold_terms.items()}
    )


def add_time_holdout(
    clicks: DataFrame, fraction: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Add a ``side`` column: ``valid`` for the latest ``fraction`` of clicks, otherwise ``train``.

    Clicks with the same timestamp stay in the same split, so the holdout may be slightly larger
    than requested. Clicks with a null timestamp are marked ``undated``.
    """
    click_time = col("click_time")
    counts = materialize(value_counts(clicks, "click_time", "rows"))
    cumulative_counts = add_running_sums(counts, [], ["click_time"], seen=col("rows"))
    rows_at_or_after = col("seen_total") - col("seen") + col("rows")
    meets_fraction = (
        rows_at_or_after * fraction.denominator
        >= col("seen_total") * fraction.numerator
    )
    cutoff = cumulative_counts.filter(meets_fraction).agg(F.max(click_time)).scalar()
    split = (
        when(click_time.isNull(), "undated")
        .when(click_time >= cutoff, "valid")
        .otherwise("train")
    )
    return clicks.withColumn("side", split)


def stratified_sample(
    clicks: DataFrame, fraction: Fraction, key: str = "row_no", seed: int = 0
) -> DataFrame:
    """Sample exactly ``fraction`` of each class, rounded up. Null labels form their own class.

    The rows with the smallest hashes of the unique ``key`` are selected, so the sample does not
    depend on the storage layout. Hashes are bucketed by their leading bits and counted, so only
    the bucket in which a class reaches its sample size has to be sorted.
    """
    if not 0 < fraction <= 1:
        raise ValueError("The share to sample must lie in (0, 1]")
    key_hash = xxhash64(lit(seed), key)
    hashed_df = clicks.withColumns(
        {"_ticket": key_hash, "_lot": shiftright(key_hash, 64 - _SAMPLE_BUCKET_BITS)}
    )

    class_window = Window.partitionBy(LABEL)
    ceil_numerator = (
        F.sum("count").over(class_window) * fraction.numerator
        + fraction.denominator
        - 1
    )
    preceding_count = F.sum("count").over(class_window.orderBy("_lot")) - col("count")
    boundary_buckets = (
        hashed_df.groupBy(LABEL, "_lot")
        .count()
        .withColumn(
            "_missing",
            integer_divide(ceil_numerator, fraction.denominator) - preceding_count,
        )
        .filter(col("_missing").between(1, col("count")))
        .select(LABEL, col("_lot").alias("_last_lot"), "_missing")
    )
    hashed_df = lookup_join(hashed_df, boundary_buckets, LABEL)
    full_buckets_df = hashed_df.filter(col("_lot") < col("_last_lot"))
    boundary_df = materialize(hashed_df.filter(col("_lot") == col("_last_lot")))
    ranked_df = add_row_number(boundary_df, [LABEL], ["_ticket", key], "_place")
    boundary_sample_df = ranked_df.filter(col("_place") <= col("_missing"))
    return full_buckets_df.select(*clicks.columns).unionByName(
        boundary_sample_df.select(*clicks.columns)
    )


def _find_rows_at_positions(
    labelled_df: DataFrame, order_col: str, position_exprs: Sequence[str]
) -> DataFrame:
    """Return the position index, label and ``order_col`` value at each position in each class.

    Positions are 1-based SQL expressions in terms of the class ``size``. Rows are counted in range
    buckets of ``order_col``, which stay small because the column is unique. Only buckets that
    contain a requested position are sorted.
    """
    bucket_cols = [LABEL, "stretch"]
    row_count = col("count")
    bucketed_df = labelled_df.select(
        LABEL, order_col, shiftright(order_col, _RANGE_BUCKET_BITS).alias("stretch")
    )
    cumulative_counts = add_running_sums(
        materialize(bucketed_df.groupBy(*bucket_cols).count()),
        [LABEL],
        ["stretch"],
        seen=row_count,
    )
    target_buckets = (
        cumulative_counts.withColumnRenamed("seen_total", "size")
        .selectExpr(
            "*", f"posexplode(array({', '.join(position_exprs)})) AS (place_no, place)"
        )
        .withColumn("rank", col("place") - col("seen") + row_count)
        .filter(col("rank").between(1, row_count))
        .select(*bucket_cols, "place_no", "rank")
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(LABEL, "place_no").orderBy(order_col)
    )
    candidates = bucketed_df.join(broadcast(target_buckets), bucket_cols).withColumn(
        "own_rank", rank_in_bucket
    )
    return candidates.filter(col("own_rank") == col("rank")).select(
        "place_no", LABEL, order_col
    )
