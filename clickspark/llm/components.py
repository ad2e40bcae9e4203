"""Connected components over the edges produced by near-duplicate detection."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least

from clickspark.llm.tasks import RecordBatches, ColumnBatches, map_batches
from clickspark.operators.joins import skew_aware_lookup_join
from clickspark.session import Limit
from clickspark.workspace import materialize


class StarForest:
    """A union-find structure with one edge from each non-root node to its component's minimum.

    Each task adds the edges it finds, so it emits only n - 1 rows for a clique of n nodes.
    """

    def __init__(self) -> None:
        self.nodes = self.roots = np.empty(0, np.int64)

    def add(self, src: np.ndarray, dst: np.ndarray) -> None:
        """Add an edge between each node in ``src`` and the corresponding node in ``dst``."""
        if not len(src):
            return
        endpoints = np.concatenate([self.nodes, src, self.roots, dst])
        node_ids, endpoint_idx = np.unique(endpoints, return_inverse=True)
        left, right = endpoint_idx.reshape(2, -1)
        parent = np.arange(len(node_ids))
        while len(left):
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            unmerged = parent[left] != parent[right]
            left = parent[left[unmerged]]
            right = parent[right[unmerged]]
        non_root = parent != np.arange(len(node_ids))
        self.nodes, self.roots = node_ids[non_root], node_ids[parent[non_root]]


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list with its component's minimum as ``root``.

    Each iteration contracts bounded partitions of the edges, then repoints every edge to the
    smallest neighbour of its smaller endpoint (Kiveris et al., 2014). Long chains need a
    logarithmic number of iterations. Each iteration is materialized to shared storage, and the
    edges of a high-degree node are spread across tasks to avoid skew.
    """
    endpoint_cols = edges_df.columns
    stars_df = materialize(
        edges_df.select(
            greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
        )
    )
    num_partitions = math.ceil(
        (stars_df.count() + 1) / Limit.SLICE_ROWS.of(edges_df.sparkSession)
    )
    while True:
        partitioned_df = stars_df.repartition(num_partitions, "node")
        stars_df = materialize(
            map_batches(partitioned_df, _contract_edges, "node long, root long")
        )
        node_roots_df = stars_df.select(
            explode(array("node", "root")).alias("node"), "root"
        )
        min_max_aggs = F.min("root").alias("low"), F.max("root").alias("high")
        root_range_df = materialize(node_roots_df.groupBy("node").agg(*min_max_aggs))
        if not root_range_df.filter(col("low") != col("high")).count():
            return root_range_df.select("node", col("low").alias("root"))
        joined_df = skew_aware_lookup_join(
            stars_df, root_range_df.select(col("node").alias("root"), "low"), "root"
        )
        stars_df = joined_df.select("node", col("low").alias("root"))


def assign_component_ids(members_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame with ``id`` and ``node`` columns.

    The component id is the smallest ``id`` on any node reachable through ``edges_df``. A row with
    a null node forms a singleton component.
    """
    with_root_df = skew_aware_lookup_join(
        members_df, connected_components(edges_df), "node"
    )
    with_root_df = materialize(
        with_root_df.withColumn("root", coalesce("root", "node"))
    )
    by_root = with_root_df.filter(col("root").isNotNull()).groupBy("root")
    labelled_df = skew_aware_lookup_join(
        with_root_df,
        materialize(by_root.agg(F.min("id").alias("component_id"))),
        "root",
    )
    return labelled_df.withColumn("component_id", coalesce("component_id", "id")).drop(
        "root"
    )


def _contract_edges(batches: RecordBatches) -> ColumnBatches:
    forest = StarForest()
    for batch in batches:
        forest.add(batch["node"].to_numpy(), batch["root"].to_numpy())
    yield forest.nodes, forest.roots
