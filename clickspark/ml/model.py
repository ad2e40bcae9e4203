"""Score, save and load fitted tree ensembles."""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    count,
    desc,
    explode,
    flatten,
    get,
    lit,
    size,
    struct,
)

from clickspark.ml.binning import InputBins, encode
from clickspark.ml.trees import Tree
from clickspark.operators.ordering import top
from clickspark.session import add_package_to_worker_path
from clickspark.sources.tables import create_small_df, write_table

_MODEL_SCHEMA = """
    settings string,
    averaged boolean,
    bins array<struct<name: string, categorical: boolean, values: array<double>>>,
    trees array<struct<
        nodes: array<int>, inputs: array<int>, bins: array<int>, values: array<double>,
        right_levels: array<struct<split: int, flags: array<boolean>>>>>"""


@dataclass(frozen=True)
class TreeEnsemble:
    """Fitted trees with their feature bins, category levels and training hyperparameters.

    In a forest, leaf values are download rates and are ``averaged``. In a boosted model, they sum
    to the log-odds of a download.
    """

    bins: tuple[InputBins, ...]
    trees: tuple[Tree, ...]
    averaged: bool
    settings: dict

    def first(self, n_trees: int) -> "TreeEnsemble":
        """Return a copy of the model truncated to its first ``n_trees`` trees."""
        return replace(
            self,
            trees=self.trees[:n_trees],
            settings=self.settings | {"trees": n_trees},
        )

    def transform(
        self, clicks_df: DataFrame, output_col: str = "probability"
    ) -> DataFrame:
        """Add a column with each click's download probability. Supports streaming DataFrames."""
        return clicks_df.withColumn(
            output_col, probability(clicks_df.sparkSession, [self], lit(0))
        )

    def running_totals(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each row's cumulative sum of leaf values after each tree."""
        return accumulate(tree.predict(codes) for tree in self.trees)

    def predict(self, codes: np.ndarray) -> np.ndarray:
        """Predict the download probability of each binned row."""
        total = sum(tree.predict(codes) for tree in self.trees)
        return total / len(self.trees) if self.averaged else sigmoid(total)

    def save(self, spark: SparkSession, path: str) -> "TreeEnsemble":
        """Write the model as a single-row Parquet table and return the reloaded copy."""
        trees = [
            dict(zip(("nodes", "inputs", "bins"), tree.splits.T.tolist()))
            | {"values": tree.values.tolist()}
            | {
                "right_levels": [
                    {"split": s, "flags": f} for s, f in tree.right_levels.items()
                ]
            }
            for tree in self.trees
        ]
        row = (
            json.dumps(self.settings),
            self.averaged,
            [vars(b) for b in self.bins],
            trees,
        )
        write_table(create_small_df(spark, [row], _MODEL_SCHEMA), path)
        return TreeEnsemble.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeEnsemble":
        """Load a model written by ``save``."""
        (row,) = spark.read.schema(_MODEL_SCHEMA).parquet(path).toArrow().to_pylist()
        bins = (
            InputBins(b["name"], b["categorical"], tuple(b["values"]))
            for b in row["bins"]
        )
        trees = (
            Tree(
                np.array([tree["nodes"], tree["inputs"], tree["bins"]], np.int32).T,
                np.array(tree["values"]),
                {
                    entry["split"]: np.array(entry["flags"])
                    for entry in tree["right_levels"]
                },
            )
            for tree in row["trees"]
        )
        return cls(
            tuple(bins), tuple(trees), row["averaged"], json.loads(row["settings"])
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-log_odds))


def probability(
    spark: SparkSession, models: Sequence[TreeEnsemble], model_index: Column
) -> Column:
    """Return a download probability column, scoring each row with ``models[model_index]``.

    All models must share the same bins. They are safe to broadcast because their size is bounded
    by their hyperparameters.
    """
    add_package_to_worker_path(spark)
    broadcast_models = spark.sparkContext.broadcast(list(models))
    bins = models[0].bins

    @arrow_udf("double")
    def score(model_indices: pa.Array, features: pa.Array) -> pa.Array:
        codes = encode(bins, pa.RecordBatch.from_struct_array(features))
        model_indices, probs = model_indices.to_numpy(), np.empty(len(model_indices))
        for i in np.unique(model_indices):
            mask = model_indices == i
            probs[mask] = broadcast_models.value[i].predict(
                codes.compress(mask, axis=1)
            )
        return pa.array(probs)

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for each downstream filter.
    return score.asNondeterministic()(model_index, struct(*(b.name for b in bins)))


def split_importance(spark: SparkSession, path: str) -> DataFrame:
    """Rank the features of a saved model by split count. Unused features are omitted."""
    model_df = spark.read.schema(_MODEL_SCHEMA).parquet(path)
    split_features = F.transform(flatten("trees.inputs"), lambda i: get("bins.name", i))
    splits_df = model_df.select(
        size("trees").alias("n_trees"),
        size(flatten("trees.inputs")).cast("bigint").alias("inner_nodes"),
        split_features.alias("used"),
    ).withColumn("feature", explode("used"))
    counts_df = splits_df.groupBy("feature", "n_trees", "inner_nodes").agg(
        count("*").alias("n_splits")
    )
    n_features = model_df.select(size("bins")).first()[0]
    ranked_df = top(counts_df, [desc("n_splits"), "feature"], n_features)
    return ranked_df.select("feature", "n_splits", "ranking", "n_trees", "inner_nodes")
