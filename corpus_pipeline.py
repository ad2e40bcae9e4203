"""Turn raw documents into training tokens: filter, deduplicate, mix and tokenize.

Each stage is written to Parquet and read back by the next, so every stage sees exactly the
previous stage's output and losing an executor never recomputes earlier stages. See the operators
in ``clickspark.llm`` for how nulls, empty texts and duplicate rows are handled. Extra columns pass
through to the last stage, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from clickspark.llm import mixing, queries, simhash, suffix_dedup
from clickspark.llm.documents import read_corpus_table
from clickspark.session import build_session
from clickspark.sources.tables import write_table
from clickspark.workspace import resolve_output_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the ``labels`` table."""
    return queries.fit_default_quality_model(docs, sf_dir).keep_accepted(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash group. Null and blank texts form one group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 100-byte substrings that occurred earlier. Rows whose text becomes empty are kept."""
    # Drop n_chars first: it is recomputed below, and carrying it would prevent Spark from reusing
    # the text shuffle.
    deduped_df = suffix_dedup.remove_duplicate_spans(
        docs.drop("n_chars"), min_bytes=100
    )
    with_length_df = deduped_df.withColumn("n_chars", length("text").cast("long"))
    return with_length_df.select(*(f"`{name}`" for name in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the default source mix."""
    return mixing.mix_documents(docs, queries.DEFAULT_MIX)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode and decode every row of the mix. A null or blank text has no tokens."""
    return queries.tokenize_with_digests(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each under ``out``."""
    output_dir = resolve_output_dir(spark, out)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--master", help="such as local[8]; omit under spark-submit")
    parser.add_argument(
        "--data", required=True, help="folder of the documents and labels"
    )
    parser.add_argument(
        "--out", required=True, help="folder for the tables of the stages"
    )
    args = parser.parse_args()
    spark = build_session(args.master)
    run(spark, args.data, args.out)
    for name, _ in STAGES:
        stage_df = spark.read.parquet(f"{args.out}/{name}")
        print(f"{name:24}{stage_df.count():>16,} rows")


if __name__ == "__main__":
    main()
