"""Near-duplicate detection using SimHash fingerprints and BK-trees.

Fingerprints within Hamming distance ``max_distance`` match exactly on some of their bit blocks
(Manku, Jain and Das Sarma, 2007). Fingerprints are bucketed by each combination of blocks, buckets
are hash-partitioned into shards, and each shard holds one BK-tree per bucket. The search is exact.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, pairwise, repeat
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from clickspark.llm.arrays import concat_ranges, run_start_mask
from clickspark.llm.components import StarForest, assign_component_ids
from clickspark.llm.documents import document_key, row_struct, to_utf8
from clickspark.llm.tasks import (
    RecordBatches,
    ColumnBatches,
    chunks,
    group_batches,
    map_batches,
)
from clickspark.operators.joins import lookup_join
from clickspark.session import Limit, get_shuffle_partitions
from clickspark.workspace import materialize

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1
_BUCKET_SIZE = 64
_PROBE_BATCH_SIZE = 256


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = 4096,
) -> DataFrame:
    """Cluster near-duplicates and return each row's id, hex ``fingerprint`` and ``component_id``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the minimum id in the connected component. Null and blank texts have
    fingerprint zero and are clustered normally. Duplicate rows are preserved. Rows with a null id
    are clustered but do not determine the component id. Other columns are ignored, and empty input
    returns an empty result.
    """
    members = _cluster_documents(
        docs, id_col, text_col, shingle_words, max_distance, shard_size
    )
    hex_hash = lower(lpad(F.hex("node"), _FINGERPRINT_BITS // 4, "0"))
    return members.select(
        col("id").alias(id_col), hex_hash.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = 4096,
) -> DataFrame:
    """Keep the row with the minimum id in each ``near_duplicates`` component, with all columns.

    Duplicate rows are kept once. A component with only null ids keeps one row per distinct text.
    """
    members = _cluster_documents(
        docs, id_col, text_col, shingle_words, max_distance, shard_size
    )
    canonical = members.filter(col("id").eqNullSafe(col("component_id")))
    key = ["doc", "variant"]
    keyed = docs.select(*document_key(id_col, text_col), row_struct())
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*key))
    deduped = keyed.withColumn("copy", row_number).filter(col("copy") == 1)
    return deduped.join(canonical.select(*key).hint("merge"), key, "left_semi").select(
        "row.*"
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's signed 64-bit SimHash: the bits set in over half of its shingle hashes.

    Lowercasing is ASCII-only. A text with fewer than ``shingle_words`` words is a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, i, None) for i in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` has a single ``node`` column. Oversized shards are split into parts of about
    ``shard_size`` nodes, and each part probes its own trees and those of preceding parts. Trees are
    broadcast if the node count is within the session's broadcast limit, and shuffled otherwise.
    """
    spark = fingerprints.sparkSession
    distinct = materialize(fingerprints.distinct())
    n_fingerprints = distinct.count()
    masks = _bucket_masks(n_fingerprints, max_distance)
    n_nodes = n_fingerprints * len(masks)

    buckets = [
        xxhash64(lit(i), col("node").bitwiseAND(mask)) for i, mask in enumerate(masks)
    ]
    nodes = distinct.select("node", explode(array(*buckets)).alias("bucket"))
    nodes = nodes.withColumn(
        "shard", pmod("bucket", lit(1 + 2 * n_nodes // shard_size))
    )
    part_counts = nodes.groupBy("shard").agg(
        ceil(count("*") / shard_size).alias("parts")
    )
    nodes = lookup_join(nodes, part_counts.filter(col("parts") > 1), "shard").fillna(
        1, ["parts"]
    )
    nodes = nodes.withColumn("part", pmod(xxhash64("node"), "parts")).drop("parts")
    partitioned = nodes.withColumn("address", xxhash64("shard", "part"))
    partitioned = partitioned.repartition(get_shuffle_partitions(spark), "address")
    forest_schema = ", ".join(f"{name} array<long>" for name in BKForest._fields)
    forests = map_batches(
        partitioned.sortWithinPartitions("address", "bucket", "node"),
        _build_forests,
        f"address long, shard long, part long, {forest_schema}",
    )
    forests = materialize(forests)

    probe_keys = transform(
        sequence(lit(0), "part"), lambda part: xxhash64("shard", part)
    )
    probes = forests.select(
        explode(probe_keys).alias("address"),
        col("buckets").alias("probe_buckets"),
        col("prints").alias("probe_prints"),
    )
    trees = forests.select("address", *BKForest._fields)
    trees = (
        broadcast(trees)
        if n_nodes <= Limit.BROADCAST_ROWS.of(spark)
        else trees.hint("merge")
    )
    search_fn = partial(_search_forests, max_distance)
    return map_batches(probes.join(trees, "address"), search_fn, "node long, root long")


class BKForest(NamedTuple):
    """One BK-tree (Burkhard and Keller, 1973) per bucket, stored as flat arrays.

    Nodes are sorted by bucket, and each bucket's first node is its root. ``prints`` holds their
    fingerprints, ``edges`` the sorted (parent, Hamming distance) keys, and ``children`` the child
    node of each edge.
    """

    buckets: np.ndarray
    prints: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def grow(cls, buckets: np.ndarray, fingerprints: np.ndarray) -> "BKForest":
        """Build the forest by bulk-inserting all fingerprints, one tree level at a time."""
        pending = np.flatnonzero(~run_start_mask(buckets))
        parents = buckets.searchsorted(buckets[pending])
        edge_to = np.full(len(fingerprints), -1)
        while len(pending):
            keys = _edge_key(
                parents, _hamming_distance(fingerprints[parents], fingerprints[pending])
            )
            edges, first_index, inverse = np.unique(
                keys, return_index=True, return_inverse=True
            )
            edge_to[pending[first_index]] = edges
            inserted = pending[first_index][inverse]
            pending, parents = (
                pending[inserted != pending],
                inserted[inserted != pending],
            )
        children = edge_to.argsort()[np.count_nonzero(edge_to < 0) :]
        return cls(buckets, fingerprints, edge_to[children], children)

    def within(
        self, buckets: np.ndarray, probes: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (probe, match) pairs of distinct, same-bucket fingerprints within ``radius`` bits.

        From a node at distance d, only edges in [d - radius, d + radius] can lead to a match.
        """
        nodes = self.buckets.searchsorted(buckets).clip(max=len(self.buckets) - 1)
        has_bucket = self.buckets[nodes] == buckets
        nodes = nodes[has_bucket]
        probes = probes[has_bucket]
        matches = [np.empty((2, 0), np.int64)]
        while len(nodes):
            distance = _hamming_distance(probes, self.prints[nodes])
            is_match = (0 < distance) & (distance <= radius)
            matches.append(np.stack([probes[is_match], self.prints[nodes[is_match]]]))
            starts = self.edges.searchsorted(
                _edge_key(nodes, np.maximum(distance - radius, 0))
            )
            max_keys = _edge_key(
                nodes, np.minimum(distance + radius, _FINGERPRINT_BITS)
            )
            n_edges = self.edges.searchsorted(max_keys, "right") - starts
            nodes = self.children[concat_ranges(starts, n_edges)]
            probes = probes.repeat(n_edges)
        return tuple(np.concatenate(matches, axis=1))


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def _edge_key(parents: np.ndarray, distances: np.ndarray) -> np.ndarray:
    return parents * (_FINGERPRINT_BITS + 1) + distances


def _bucket_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks such that fingerprints within ``max_distance`` match under at least one.

    More blocks produce more and wider masks, so this uses the fewest blocks that keep buckets
    small for random fingerprints.
    """
    key_bits = math.log2(max(1, n_fingerprints / _BUCKET_SIZE))
    n_blocks = max(
        max_distance + 1, math.ceil(max_distance / (1 - key_bits / _FINGERPRINT_BITS))
    )
    boundaries = [
        block * _FINGERPRINT_BITS // n_blocks for block in range(n_blocks + 1)
    ]
    blocks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
    masks = [sum(subset) for subset in combinations(blocks, n_blocks - max_distance)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _cluster_documents(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    shingle_words: int,
    radius: int,
    shard_size: int,
) -> DataFrame:
    if shingle_words < 1 or not 0 <= radius < _FINGERPRINT_BITS:
        raise ValueError("A shingle needs a word, and the distance must lie in 0 to 63")
    texts = docs.select(
        col(id_col).cast("long").alias("id"),
        *document_key(id_col, text_col),
        to_utf8(text_col).alias("text"),
    )
    hash_fn = partial(_fingerprint_batches, shingle_words)
    members = materialize(
        map_batches(texts, hash_fn, "id long, doc long, variant int, node long")
    )
    return assign_component_ids(
        members, find_fingerprint_edges(members.select("node"), radius, shard_size)
    )


def _fingerprint_batches(shingle_words: int, batches: RecordBatches) -> ColumnBatches:
    for chunk in chunks(batches, "text"):
        fingerprints = [
            fingerprint(text, shingle_words) for text in chunk["text"].to_pylist()
        ]
        yield chunk["id"], chunk["doc"], chunk["variant"], fingerprints


def _build_forests(batches: RecordBatches) -> ColumnBatches:
    for nodes in group_batches(batches, "address"):
        forest = BKForest.grow(nodes["bucket"].to_numpy(), nodes["node"].to_numpy())
        yield nodes["address"][:1], nodes["shard"][:1], nodes["part"][:1], *(
            [a] for a in forest
        )


def _search_forests(radius: int, batches: RecordBatches) -> ColumnBatches:
    for buckets, probes, *forest_arrays in _iter_row_arrays(batches):
        forest = BKForest(*forest_arrays)
        components = StarForest()
        for start in range(0, len(probes), _PROBE_BATCH_SIZE):
            batch_slice = slice(start, start + _PROBE_BATCH_SIZE)
            components.add(
                *forest.within(buckets[batch_slice], probes[batch_slice], radius)
            )
        yield components.nodes, components.roots


def _iter_row_arrays(batches: RecordBatches) -> Iterator[list[np.ndarray]]:
    for batch in batches:
        columns = batch.select(
            ["probe_buckets", "probe_prints", *BKForest._fields]
        ).columns
        for row in zip(*columns):
            yield [cell.values.to_numpy() for cell in row]
