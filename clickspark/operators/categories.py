"""Capped categorical encoding: frequent values get their own level, all others share one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc

from clickspark.functions.clicks import all_not_null
from clickspark.operators.ordering import top_n_per_group

MAX_LEVELS = 250


def fit_category_levels(
    df: DataFrame, categorical_cols: Sequence[str], max_levels: int = MAX_LEVELS
) -> DataFrame:
    """Assign each column's most frequent values a zero-based ``level``, by descending frequency.

    The last of the ``max_levels`` levels is reserved for rare, unseen and null values.
    """
    values = df.unpivot([], list(categorical_cols), "category", "value").filter(
        all_not_null(["value"])
    )
    counts = values.groupBy("category", "value").count()
    top_values = top_n_per_group(
        counts, ["category"], [desc("count"), "value"], max_levels - 1
    )
    return top_values.select("category", "value", (col("ranking") - 1).alias("level"))


def add_levels(
    df: DataFrame,
    levels: DataFrame,
    categorical_cols: Sequence[str],
    max_levels: int = MAX_LEVELS,
) -> DataFrame:
    """Add ``<category>_level`` for each categorical column, without shuffling ``df``."""
    fallback_level = max_levels - 1
    for category in categorical_cols:
        level_col = f"{category}_level"
        lookup = levels.filter(
            (col("category") == category) & (col("level") < fallback_level)
        ).select(col("value").alias("_value"), col("level").alias(level_col))
        joined = df.join(broadcast(lookup), col(category) == col("_value"), "left")
        df = joined.drop("_value").fillna(fallback_level, [level_col])
    return df
