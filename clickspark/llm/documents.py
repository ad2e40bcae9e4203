"""Corpus table reader and column expressions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, regexp_count, struct

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_NULL_ID_SENTINEL = 2**63 - 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def to_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace. Null text has a count of 0."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def document_key(id_col: str, text_col: str) -> list[Column]:
    """Return the non-null sort key columns ``doc`` and ``variant``.

    Null ids sort last. ``variant`` is a text hash that distinguishes rows with the same id but
    different text.
    """
    doc_id = coalesce(col(id_col).cast("long"), lit(_NULL_ID_SENTINEL))
    return [doc_id.alias("doc"), F.hash(to_utf8(text_col)).alias("variant")]


def original_id(doc_col: str) -> Column:
    """Recover the original nullable id from the ``doc`` column of a ``document_key``."""
    return nullif(col(doc_col), lit(_NULL_ID_SENTINEL))


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")
