"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names the operators use for their intermediate and output columns, or for nested fields of those.
CONFLICTING_COLUMNS = (
    "id doc variant row node root key size copies shard score part carried home start label "
    "weight cut fingerprint component_id value vector digest payload terms identity cut.kept"
).split()

_SYLLABLES = "ka lo mi ter an és sh ion bü re da vo".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, some frequent and most rare."""
    rng = random.Random(seed)
    syllable_counts = (rng.choice([1, 1, 2, 3, 4]) for _ in range(n_words))
    words = ["".join(rng.choices(_SYLLABLES, k=count)) for count in syllable_counts]
    for i in range(0, n_words, 9):
        words[i] = words[i].capitalize()
        words[i - 1] += rng.choice([".", ".", ".\n"])
    return " ".join(words)


def edge_case_texts() -> list[str | None]:
    """Return null, blank, short, periodic, non-ASCII and long texts, with exact and near duplicates."""
    original = generate_text(1, 400)
    return [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "one",
        "Two words",
        "ÀÉÎ Straße ΣΟΦΟΣ 東京 🙂 é \x00 \x1f it's",
        "a" * 5000,
        "ab " * 900,
        original,
        original,
        original.replace(" ", "  ", 3),
        original + " tail",
        generate_text(2, 70_000),
        *(generate_text(seed, 10 + 7 * seed) for seed in range(3, 30)),
    ]


def create_documents_df(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from (id, text[, source]) rows, adding conflicting columns."""
    full_rows = [
        (i, t, None, (*rest, None)[0], len(t or "") or None) for i, t, *rest in rows
    ]
    return add_conflicting_columns(
        spark.createDataFrame(full_rows, DOCUMENT_SCHEMA).repartition(partitions)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def edge_case_rows() -> list[tuple]:
    """Return the edge-case texts with non-contiguous ids, plus a duplicate row and a null-id row."""
    rows = [(7 * i - 20, text) for i, text in enumerate(edge_case_texts())]
    return [*rows, rows[-1], (None, generate_text(99, 60))]


def to_sorted_tuples(rows: DataFrame | list) -> list[tuple]:
    """Return the rows as sorted tuples for order-independent comparison."""
    collected = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, collected), key=repr)
