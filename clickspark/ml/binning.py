"""Discretize model features into bins, using one byte per feature per click."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from clickspark.functions.clicks import all_not_null
from clickspark.functions.numbers import integer_divide
from clickspark.operators.categories import MAX_LEVELS, fit_category_levels
from clickspark.operators.ordering import add_running_sums
from clickspark.workspace import materialize

# Numeric features reserve one bin for nulls.
_VALUE_BINS = MAX_LEVELS - 1


@dataclass(frozen=True)
class InputBins:
    """Mapping from one feature's values to bin indices.

    For a numeric feature, ``values`` holds the ascending upper edges of bins 1 onward, and nulls
    map to bin 0. For a categorical feature, it holds the values of levels 0 onward, and all other
    values map to the last bin.
    """

    name: str
    categorical: bool
    values: tuple[float, ...]

    @property
    def count(self) -> int:
        """The number of bins."""
        return len(self.values) + (1 if self.categorical else 2)

    def encode(self, column: np.ndarray) -> np.ndarray:
        """Return the bin index of each value, treating NaN as null."""
        if not self.categorical:
            return np.where(
                np.isnan(column), 0, 1 + np.searchsorted(self.values, column)
            )
        level_values = np.append(self.values, np.inf)
        sort_order = np.argsort(level_values)
        candidates = sort_order[
            np.searchsorted(level_values[sort_order], column).clip(max=len(self.values))
        ]
        return np.where(
            level_values[candidates] == column, candidates, len(self.values)
        )


def learn_bins(
    rows: DataFrame, inputs: Sequence[str], categories: Sequence[str]
) -> tuple[InputBins, ...]:
    """Fit bin edges for numeric features and frequency-ranked levels for ``categories``."""
    bin_values = {name: () for name in inputs}
    if numeric_cols := [name for name in inputs if name not in categories]:
        for name, edge in sorted(_compute_bin_edges(rows, numeric_cols).collect()):
            bin_values[name] += (edge,)
    if categories:
        for level in sorted(
            fit_category_levels(rows, categories).collect(), key=lambda row: row.level
        ):
            bin_values[level.category] += (float(level.value),)
    return tuple(
        InputBins(name, name in categories, bin_values[name]) for name in inputs
    )


def encode(bins: Sequence[InputBins], rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Encode a batch of rows as bin indices with shape (features, rows)."""
    columns = (rows[b.name].to_numpy(zero_copy_only=False).astype(float) for b in bins)
    return np.array(
        [b.encode(column) for b, column in zip(bins, columns)], dtype=np.uint8
    )


def _compute_bin_edges(rows: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    """Compute upper bin edges: one bin per distinct value if they fit, else exact quantiles."""
    values_df = rows.select(*(col(name).cast("double") for name in numeric_cols))
    values_df = values_df.unpivot([], list(numeric_cols), "input", "value").filter(
        all_not_null(["value"])
    )
    counts_df = materialize(values_df.groupBy("input", "value").count())
    count = col("count")
    cumulative_df = add_running_sums(
        counts_df, ["input"], ["value"], seen=count, distinct=lit(1)
    )
    cum_count = col("seen")
    total = col("seen_total")
    quantile, prev_quantile = (
        integer_divide(n * _VALUE_BINS, total) for n in (cum_count, cum_count - count)
    )
    is_bin_edge = (col("distinct_total") <= _VALUE_BINS) | (quantile > prev_quantile)
    return cumulative_df.filter(is_bin_edge & (cum_count < total)).select(
        "input", "value"
    )
