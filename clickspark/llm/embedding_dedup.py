"""Near-duplicate embedding detection using E8 lattice LSH and exact cosine verification.

Exact duplicates are collapsed first. In every hash table, each distinct vector probes its home cell
and some neighbouring cells, and is compared with the vectors indexed there. Pairs are never
shuffled: each task emits per-vector edge counts and one edge per vector for connected components.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    explode,
    first,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    transform,
    when,
    xxhash64,
)

from clickspark.llm.arrays import binary_array, flatten_bytes
from clickspark.llm.components import StarForest, assign_component_ids
from clickspark.llm.lattices import LatticeTables
from clickspark.llm.tasks import (
    RecordBatches,
    ColumnBatches,
    group_batches,
    map_batches,
)
from clickspark.operators.joins import lookup_join, skew_aware_lookup_join
from clickspark.session import get_shuffle_partitions
from clickspark.workspace import materialize

_DECODE_BATCH_VECTORS = 256


def near_duplicate_vectors(
    vectors_df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.9,
    recall: float = 0.98,
    num_probes: int = 2,
    cell_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicates and return each row's id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors match if they collide in a cell and their double-precision cosine similarity is at
    least ``threshold``. A pair exactly at the threshold collides with probability ``recall``, and a
    more similar pair almost always does. Cells are sized for ``cell_size`` vectors; oversized cells
    are split into tiles for comparison.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, match nothing.
    Vectors of different lengths never match. Identical vectors and duplicate rows match each other.
    The component id is the smallest non-null id in the component, and that row is kept. Other
    columns are ignored, and empty input gives an empty result.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must lie in (0, 1] and the recall in (0, 1)")
    is_float32 = (
        dict(vectors_df.select(vector_col).dtypes)[vector_col] == "array<float>"
    )
    number_type = np.float32 if is_float32 else np.float64
    hashed_df = _with_digests(
        vectors_df,
        id_col,
        vector_col,
        "array<float>" if is_float32 else "array<double>",
    )

    distinct_df = hashed_df.filter(col("digest").isNotNull()).groupBy("digest")
    distinct_df = distinct_df.agg(
        count("*").alias("copies"), first("vector").alias("vector")
    )
    distinct_df = materialize(
        distinct_df.withColumn("node", monotonically_increasing_id())
    )
    index = LatticeTables.plan(
        distinct_df.count() / cell_size, threshold, recall, num_probes, seed
    )
    indexed_df = map_batches(
        distinct_df.drop("digest").repartition(
            get_shuffle_partitions(vectors_df.sparkSession), "node"
        ),
        partial(_assign_cells, index),
        "node long, copies long, vector binary, cells array<long>",
    )
    matches_df = map_batches(
        _build_tiles(materialize(indexed_df), index, cell_size),
        partial(_compare, index, threshold, number_type),
        "node long, links long, root long",
    )
    matches_df = materialize(matches_df)

    exact_counts_df = distinct_df.select("node", (col("copies") - 1).alias("links"))
    counts_df = exact_counts_df.unionByName(matches_df.drop("root")).groupBy("node")
    counts_df = counts_df.agg(F.sum("links").alias("n_links"))
    node_lookup_df = materialize(
        distinct_df.select("digest", "node").join(counts_df, "node")
    )
    members_df = materialize(
        skew_aware_lookup_join(
            materialize(hashed_df.drop("vector")), node_lookup_df, "digest"
        )
    )
    labelled_df = assign_component_ids(
        members_df, matches_df.filter("root != node").select("node", "root").distinct()
    )
    return labelled_df.select(
        col("id").alias(id_col),
        coalesce("n_links", lit(0)).alias("n_links"),
        "component_id",
        col("id").eqNullSafe(col("component_id")).alias("kept"),
    )


def _with_digests(
    vectors_df: DataFrame, id_col: str, vector_col: str, vector_type: str
) -> DataFrame:
    """Return ``id``, ``vector`` and a 128-bit ``digest`` that is null if the cosine is undefined."""
    vector = col(vector_col).cast(vector_type)
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    is_valid = is_finite & exists(vector, lambda x: x != 0)
    digest = concat_ws(":", *(F.hex(xxhash64(lit(salt), vector)) for salt in range(2)))
    return vectors_df.select(
        col(id_col).cast("long").alias("id"),
        vector.alias("vector"),
        when(is_valid, digest).alias("digest"),
    )


def _assign_cells(index: LatticeTables, batches: RecordBatches) -> ColumnBatches:
    for batch in batches:
        dims = pc.list_value_length(batch["vector"])
        for dim in dims.unique():
            same_dim_batch = batch.filter(pc.equal(dims, dim))
            for start in range(0, same_dim_batch.num_rows, _DECODE_BATCH_VECTORS):
                chunk = same_dim_batch.slice(start, _DECODE_BATCH_VECTORS)
                matrix = (
                    chunk["vector"].flatten().to_numpy().reshape(chunk.num_rows, -1)
                )
                packed_vectors = binary_array(
                    matrix, np.arange(len(matrix) + 1) * matrix[0].nbytes
                )
                cells = index.cells(_l2_normalize(matrix)).reshape(len(matrix), -1)
                yield chunk["node"], chunk["copies"], packed_vectors, list(cells)


def _build_tiles(
    indexed_df: DataFrame, index: LatticeTables, cell_size: int
) -> DataFrame:
    """Assign each cell's vectors to comparison tiles, partitioned and sorted by ``tile``.

    Every vector that probes a cell is a query (``seeks``), and those whose home cell it is are also
    candidates (``is_sought``). To limit skew, an oversized cell is split into buckets by hash and
    each pair of buckets forms a tile, so no task has to process the whole cell.
    """
    cells_per_table = 1 + index.probes
    entries_df = indexed_df.select(
        "node", "copies", "vector", posexplode("cells").alias("at", "cell")
    )
    num_buckets = ceil(count("*") / (2 * cells_per_table * cell_size)).alias("parts")
    skewed_cells_df = (
        entries_df.groupBy("cell").agg(num_buckets).filter(col("parts") > 1)
    )
    entries_df = lookup_join(entries_df, skewed_cells_df, "cell").fillna(1, ["parts"])

    num_buckets, is_home_cell = col("parts"), col("at") % cells_per_table == 0
    bucket = pmod(xxhash64("node"), num_buckets)
    all_buckets = sequence(lit(0), num_buckets - 1)
    query_tiles = transform(all_buckets, lambda other: bucket * num_buckets + other)
    candidate_tiles = transform(all_buckets, lambda other: other * num_buckets + bucket)
    tile_indices = when(
        is_home_cell, array_union(query_tiles, candidate_tiles)
    ).otherwise(query_tiles)
    tiles_df = entries_df.withColumn("square", explode(tile_indices)).select(
        xxhash64("cell", "square").alias("tile"),
        floor(col("at") / cells_per_table).alias("table"),
        (floor(col("square") / num_buckets) == bucket).alias("seeks"),
        (is_home_cell & (col("square") % num_buckets == bucket)).alias("is_sought"),
        "node",
        "copies",
        "vector",
    )
    partitioned_df = tiles_df.repartition(
        get_shuffle_partitions(indexed_df.sparkSession), "tile"
    )
    return partitioned_df.sortWithinPartitions("tile")


def _compare(
    index: LatticeTables, threshold: float, number_type: type, tiles: RecordBatches
) -> ColumnBatches:
    for tile in group_batches(tiles, "tile"):
        query_idx, candidate_idx = (
            pc.indices_nonzero(tile[c]).to_numpy() for c in ("seeks", "is_sought")
        )
        if tile.num_rows > 1 and len(candidate_idx):
            matrix = (
                flatten_bytes(tile["vector"])[0]
                .view(number_type)
                .reshape(tile.num_rows, -1)
            )
            yield from _find_tile_edges(
                index, threshold, tile, _l2_normalize(matrix), query_idx, candidate_idx
            )


def _find_tile_edges(
    index: LatticeTables,
    threshold: float,
    tile: pa.RecordBatch,
    unit_vectors: np.ndarray,
    query_idx: np.ndarray,
    candidate_idx: np.ndarray,
) -> ColumnBatches:
    """Yield edge counts and spanning forest edges for the pairs first found in this tile."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    table_idx = tile["table"][0].as_py()
    candidate_matrix = unit_vectors[candidate_idx].T
    cells = np.zeros((len(nodes), index.tables, 1 + index.probes), np.int64)
    has_cells = np.zeros(len(nodes), bool)
    edge_counts = np.zeros(len(nodes), np.int64)
    forest = StarForest()
    for start in range(0, len(query_idx), _DECODE_BATCH_VECTORS):
        query_chunk = query_idx[start : start + _DECODE_BATCH_VECTORS]
        rows, cols = np.divmod(
            np.flatnonzero(unit_vectors[query_chunk] @ candidate_matrix >= threshold),
            len(candidate_idx),
        )
        pairs = np.stack([query_chunk[rows], candidate_idx[cols]]).astype(np.int64)
        pairs = pairs[:, pairs[0] != pairs[1]]
        pending_idx = np.flatnonzero(
            (np.bincount(pairs.ravel(), minlength=len(nodes)) > 0) & ~has_cells
        )
        for batch_start in range(0, len(pending_idx), _DECODE_BATCH_VECTORS):
            batch_idx = pending_idx[batch_start : batch_start + _DECODE_BATCH_VECTORS]
            cells[batch_idx], has_cells[batch_idx] = (
                index.cells(unit_vectors[batch_idx]),
                True,
            )
        src, dst = _deduplicate_pairs(*pairs, nodes, cells, table_idx)
        np.add.at(edge_counts, src, copies[dst])
        np.add.at(edge_counts, dst, copies[src])
        forest.add(src, dst)
    if edge_counts.any():
        roots = nodes.copy()
        roots[forest.nodes] = nodes[forest.roots]
        yield nodes[edge_counts > 0], edge_counts[edge_counts > 0], roots[
            edge_counts > 0
        ]


def _deduplicate_pairs(
    query_idx: np.ndarray,
    candidate_idx: np.ndarray,
    nodes: np.ndarray,
    cells: np.ndarray,
    table_idx: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that are also found in an earlier hash table or in the reverse direction.

    If this table finds a pair in both directions, keep the one whose query is the smaller node.
    """

    def probes_home_cell(
        src: np.ndarray, dst: np.ndarray, table_idx: int
    ) -> np.ndarray:
        home_cells = cells[:, table_idx, 0][dst]
        return np.logical_or.reduce(
            [probed_cells[src] == home_cells for probed_cells in cells[:, table_idx].T]
        )

    is_new = (nodes[query_idx] < nodes[candidate_idx]) | ~probes_home_cell(
        candidate_idx, query_idx, table_idx
    )
    for prev_table in range(table_idx):
        if not is_new.any():
            break
        query_idx = query_idx[is_new]
        candidate_idx = candidate_idx[is_new]
        is_new = ~(
            probes_home_cell(query_idx, candidate_idx, prev_table)
            | probes_home_cell(candidate_idx, query_idx, prev_table)
        )
    return query_idx[is_new], candidate_idx[is_new]


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix.astype(np.float64) / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
