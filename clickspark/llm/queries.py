"""Predefined corpus jobs. Each applies one operator to a full table in ``data_dir``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, sha2, size

from clickspark.llm import (
    bpe,
    mixing,
    quality,
    search,
    sharding,
    simhash,
    suffix_dedup,
    warc,
)
from clickspark.llm.documents import read_corpus_table
from clickspark.llm.embedding_dedup import near_duplicate_vectors
from clickspark.workspace import resolve_output_dir

DEFAULT_MIX = mixing.MixConfig(weights=(5, 2, 1), total=1.5, max_epochs=2)
DEFAULT_TOKENIZER = "word_bpe_49k.json"


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose SimHash fingerprints are within a Hamming distance of 3."""
    return simhash.near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def archive_pages(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write pages to WARC archives, read them back and return each page's record metadata."""
    output_dir = resolve_output_dir(spark, out)
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), output_dir)
    pages = warc.resolve_revisits(warc.read_archives(spark, output_dir, payloads=False))
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings connected by a cosine similarity of at least 0.9."""
    return near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def similar_documents(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the top 10 BM25 matches for the full text of every 20th document by id."""
    docs = read_corpus_table(spark, data_dir, "documents")
    queries = docs.filter(col("doc_id") % 20 == 0).select(
        col("doc_id").alias("query_id"), "text"
    )
    return search.top_k(
        search.build_index(docs, resolve_output_dir(spark, out)), queries, k=10
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document under the default mix."""
    return mixing.plan_mix(read_corpus_table(spark, data_dir, "documents"), DEFAULT_MIX)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing previously seen 100-byte substrings."""
    deduped = suffix_dedup.find_duplicate_spans(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduped.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return tokenize_with_digests(docs, tokenizer).drop("packed_ids")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a classifier trained with a third of the labels held out."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = fit_default_quality_model(docs, data_dir).score(docs)
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def balanced_shards(
    spark: SparkSession, data_dir: str, out: str | None = None, n_shards: int = 40
) -> DataFrame:
    """Assign documents to size-balanced shards. Rerunning with the same ``out`` updates the map.

    ``slot`` is the document's position within its shard, and ``law`` names the balancing criterion
    (bytes). ``grown_shard`` is null: shards come from the slot map rather than the id, so the
    assignment after adding shards cannot be computed in advance.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    return sharding.assign_shards(
        docs, n_shards, resolve_output_dir(spark, out)
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def fit_default_quality_model(docs: DataFrame, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the labelled ``docs``, excluding the holdout set."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return quality.fit_quality_model(docs, labels.filter(~_is_held_out()))


def tokenize_with_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Return each document's packed token ids with SHA-256 digests of the ids and decoded text."""
    return bpe.round_trip(
        docs, tokenizer or bpe.resolve_tokenizer_path(DEFAULT_TOKENIZER)
    ).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "packed_ids",
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1
