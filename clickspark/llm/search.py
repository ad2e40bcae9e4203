"""Exact BM25 top-k search over a sharded inverted index.

Shards are built within the input partitions, so no document text is shuffled. Document lengths and
frequencies are aggregated globally, so scores are comparable across shards and the merge is exact.
Shards are searched in waves of increasing size. The current k-th best score is the next wave's
threshold, so later shards prune from their first document and return only top-k candidates.
"""

import math
from functools import partial

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    log1p,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from clickspark.llm.documents import document_key, original_id, to_utf8
from clickspark.llm.files import open_file, list_data_files
from clickspark.llm.postings import SHARD_SCHEMA, Shard
from clickspark.llm.tasks import (
    RecordBatches,
    ColumnBatches,
    coalesce_chunks,
    map_batches,
)
from clickspark.llm.wand import ShardSearcher
from clickspark.operators.ordering import top_n_per_group
from clickspark.sources.folders import full_address, scratch_folder
from clickspark.sources.tables import write_table
from clickspark.workspace import materialize, get_shared_dir

_QUERY_BLOCK_BYTES = 1 << 24
_MAX_TEXTS_PER_SHARD = 4096
_FIRST_WAVE_SHARDS = 8
_WAVE_GROWTH = 4
_QUERY_KEY = ["block", "query"]


def build_index(
    docs: DataFrame,
    output_dir: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = 1 << 24,
) -> DataFrame:
    """Build a full-text inverted index, write it as Parquet and return it with one row per shard.

    Null and blank texts count as documents but never match. Duplicate rows are indexed as
    separate documents, and other columns are ignored.
    """
    doc_key, _ = document_key(id_col, text_col)
    texts = docs.select(doc_key, to_utf8(make_valid_utf8(text_col)).alias("text"))
    shards = map_batches(texts, partial(_build_shards, shard_bytes), SHARD_SCHEMA)
    return write_table(
        shards.withColumn("shard", monotonically_increasing_id()), output_dir
    )


def top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "query_id",
    text_col: str = "text",
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """Return the top ``k`` documents per query as query id, ``rank``, ``doc_id`` and ``score``.

    Each distinct query term counts once, with IDF ln(1 + (N - df + 0.5) / (df + 0.5)). Ties are
    broken by ascending id, nulls last. A hit must contain a query term, so a null or blank query
    or an empty index returns no hits. Duplicate queries each get their own results.
    """
    if k < 1:
        raise ValueError("k must be positive")
    with scratch_folder(
        index.sparkSession, get_shared_dir(index.sparkSession)
    ) as temp_dir:
        query_df = materialize(
            queries.select(col(id_col).alias("doc_id"), col(text_col).alias("text"))
        )
        top_hits = _search_in_waves(index, query_df, k, k1, b, temp_dir)
    return top_hits.select(
        original_id("query_id").alias(id_col),
        col("ranking").alias("rank"),
        original_id("doc").alias("doc_id"),
        "score",
    )


def _search_in_waves(
    index: DataFrame, queries: DataFrame, k: int, k1: float, b: float, temp_dir: str
) -> DataFrame:
    spark = index.sparkSession
    total_length = aggregate("lengths", lit(0).cast("long"), lambda acc, x: acc + x)
    totals = index.agg(count("*"), F.sum(size("ids")), F.sum(total_length))
    n_shards, n_docs, n_tokens = totals.first()
    blocks = _build_query_blocks(index, n_docs or 0, queries, temp_dir)
    search_fn = partial(_search_shards, k, (n_tokens or 1) / (n_docs or 1), k1, b)
    schema = "block long, query long, query_id long, doc long, score double"

    top_hits = None
    start = 0
    bucket = pmod(xxhash64("shard"), lit(max(1, n_shards)))
    while top_hits is None or start < n_shards:
        end = max(_FIRST_WAVE_SHARDS, _WAVE_GROWTH * start)
        side_input = full_address(spark, f"{temp_dir}/wave-{end}")
        write_table(_with_score_thresholds(blocks, top_hits, k), side_input)
        # When a wave has fewer shards than cores, also parallelize over the query blocks.
        n_splits = max(1, spark.sparkContext.defaultParallelism // (end - start))
        wave = index.filter((start <= bucket) & (bucket < end))
        wave = wave.withColumn("share", explode(sequence(lit(0), lit(n_splits - 1))))
        wave = wave.repartition(n_splits * (end - start)) if n_splits > 1 else wave
        hits = map_batches(wave, partial(search_fn, side_input, n_splits), schema)
        hits = hits if top_hits is None else hits.unionByName(top_hits.drop("ranking"))
        top_hits = materialize(
            top_n_per_group(hits, _QUERY_KEY, [desc("score"), "doc"], k)
        )
        start = end
    return top_hits


def _build_query_blocks(
    index: DataFrame, n_docs: int, queries: DataFrame, temp_dir: str
) -> DataFrame:
    """Index the queries in size-bounded blocks and attach each term's corpus-wide IDF."""
    n_bytes = queries.agg(F.sum(octet_length("text"))).first()[0] or 1
    partitioned = queries.repartition(math.ceil(1.25 * n_bytes / _QUERY_BLOCK_BYTES))
    blocks = build_index(
        partitioned, f"{temp_dir}/queries", shard_bytes=_QUERY_BLOCK_BYTES
    )
    blocks = blocks.withColumnRenamed("shard", "block")

    term_counts = index.select(
        inline(arrays_zip("terms", "list_sizes")).alias("term", "size")
    )
    doc_freqs = term_counts.groupBy("term").agg(F.sum("size").alias("df"))
    query_terms = blocks.select("block", explode("terms").alias("term"))
    doc_freq = coalesce("df", lit(0))
    term_idf = struct(
        "term", log1p((n_docs - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf")
    )
    weights = query_terms.join(doc_freqs, "term", "left").groupBy("block")
    weights = weights.agg(sort_array(collect_list(term_idf))["idf"].alias("idf"))
    return materialize(blocks.join(weights.hint("merge"), "block"))


def _with_score_thresholds(
    blocks: DataFrame, top_hits: DataFrame | None, k: int
) -> DataFrame:
    """Add ``floors``: the k-th best score of each query in the block that has ``k`` hits so far."""
    if top_hits is None:
        return blocks.withColumn(
            "floors", array().cast("array<struct<query:long,score:double>>")
        )
    kth_hits = top_hits.filter(col("ranking") == k).groupBy("block")
    thresholds = kth_hits.agg(collect_list(struct("query", "score")).alias("floors"))
    return blocks.join(thresholds.hint("merge"), "block", "left")


def _build_shards(shard_bytes: int, batches: RecordBatches) -> ColumnBatches:
    for chunk in coalesce_chunks(batches, "text", shard_bytes, _MAX_TEXTS_PER_SHARD):
        yield Shard.build(chunk["doc"].to_numpy(), chunk["text"]).to_row()


def _search_shards(
    k: int,
    mean_length: float,
    k1: float,
    b: float,
    blocks: str,
    shares: int,
    shards: RecordBatches,
) -> ColumnBatches:
    """Search each shard, streaming the query blocks from shared storage one at a time."""
    files = list_data_files(blocks)
    for batch in shards:
        for row_index, split_index in enumerate(batch["share"].to_pylist()):
            searcher = ShardSearcher(
                Shard.from_row(batch, row_index), mean_length, k1, b
            )
            for block in _iter_parquet_rows(files[split_index::shares]):
                queries = Shard.from_row(block, 0)
                thresholds = np.zeros(len(queries.ids))
                for threshold in block["floors"][0].as_py() or ():
                    thresholds[threshold["query"]] = threshold["score"]
                hits = searcher.search(
                    queries, block["idf"][0].values.to_numpy(), thresholds, k
                )
                block_ids = np.full(len(hits.query), block["block"][0].as_py())
                yield block_ids, hits.query, queries.ids[
                    hits.query
                ], hits.doc, hits.score


def _iter_parquet_rows(paths: list[str]) -> RecordBatches:
    for path in paths:
        with open_file(path) as file:
            yield from pq.ParquetFile(file).iter_batches(1, use_threads=False)
