"""Count the tokens per document in flat, unindexed token files.

Each file is a sequence of fixed-width token ids, with a separator id after every document. File
blocks are scanned for the separator in parallel, and a prefix scan then gives each block the
number of preceding documents and the end position of the last one.
"""

from functools import partial
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    coalesce,
    col,
    concat,
    explode,
    lit,
    posexplode,
    sequence,
    size,
)

from clickspark.llm.arrays import flatten_lists
from clickspark.llm.files import (
    create_output_folder,
    list_files,
    open_file,
    partition_file,
)
from clickspark.llm.tasks import RecordBatches, ColumnBatches, map_batches
from clickspark.operators.ordering import add_running_max, add_running_sums
from clickspark.session import get_shuffle_partitions
from clickspark.workspace import materialize


def count_tokens(
    spark: SparkSession,
    folder: str,
    separator: int,
    dtype: str = "<u2",
    pattern: str = "*.bin",
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Return ``path``, 0-based ``ordinal``, ``start``, ``n_tokens``, ``terminated`` per document.

    Positions are measured in tokens, and ``n_tokens`` excludes the separator. Consecutive
    separators delimit an empty document. A document may span multiple blocks, but not multiple
    files. Tokens after a file's last separator form a document with ``terminated`` set to false.
    Empty files and folders produce no rows; a file truncated mid-token raises an error.
    """
    block_bytes = block_tokens * np.dtype(dtype).itemsize
    block_offsets = sequence(lit(0), col("length") - 1, lit(block_bytes).cast("long"))
    blocks_df = list_files(spark, folder, pattern).withColumn(
        "offset", explode(block_offsets)
    )
    scanned_df = map_batches(
        blocks_df.repartition(get_shuffle_partitions(spark), "path", "offset"),
        partial(_scan_blocks, separator, np.dtype(dtype), block_bytes),
        "path string, offset long, file_tokens long, ends array<long>",
    )
    scanned_df = materialize(scanned_df)

    # Key each block's stats by the next block's offset, so inclusive scans act as exclusive scans.
    block_stats_df = scanned_df.select(
        "path",
        (col("offset") + block_bytes).alias("offset"),
        size("ends").cast("long").alias("found"),
        array_max("ends").alias("last"),
    )
    running_counts_df = materialize(
        add_running_sums(
            materialize(block_stats_df), ["path"], ["offset"], before=col("found")
        )
    )
    prefix_df = add_running_max(
        running_counts_df, ["path"], ["offset"], last_end=col("last")
    )
    joined_df = scanned_df.join(prefix_df, ["path", "offset"], "left")

    boundaries = concat(array(coalesce("last_end", lit(-1))), "ends")
    joined_df = joined_df.withColumn("after", F.slice(boundaries, 1, size("ends")))
    spans = posexplode(arrays_zip("after", "ends")).alias("place", "span")
    return joined_df.select("path", "before", "file_tokens", spans).select(
        "path",
        (coalesce("before", lit(0)) + col("place")).alias("ordinal"),
        (col("span.after") + 1).alias("start"),
        (col("span.ends") - col("span.after") - 1).alias("n_tokens"),
        (col("span.ends") < col("file_tokens")).alias("terminated"),
    )


def write_token_files(
    docs: DataFrame,
    folder: str,
    separator: int,
    dtype: str = "<u2",
    id_col: str = "doc_id",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Write one file per partition to a new folder. Return each row's id, ``file`` and ``ordinal``.

    A null list is written as an empty document. A token that is null, equals the separator or does
    not fit ``dtype`` raises an error. Every row is written regardless of its id; other columns are
    ignored.
    """
    folder = create_output_folder(docs.sparkSession, folder)
    tokens_df = docs.select(
        col(id_col).cast("long").alias("id"), coalesce(ids_col, array()).alias("tokens")
    )
    write_partition = partial(_write_partition, folder, separator, np.dtype(dtype))
    manifest_df = materialize(
        map_batches(tokens_df, write_partition, "id long, file string, ordinal long")
    )
    return manifest_df.withColumnRenamed("id", id_col)


def _scan_blocks(
    separator: int, dtype: np.dtype, block_bytes: int, blocks: RecordBatches
) -> ColumnBatches:
    for block in (block for batch in blocks for block in batch.to_pylist()):
        path = block["path"]
        offset = block["offset"]
        length = block["length"]
        file_tokens, trailing_bytes = divmod(length, dtype.itemsize)
        if trailing_bytes:
            raise ValueError(f"{path} ends inside a token")
        with open_file(path) as file:
            tokens = np.frombuffer(
                file.read_at(min(block_bytes, length - offset), offset), dtype
            )
        doc_ends = np.flatnonzero(tokens == separator) + offset // dtype.itemsize
        if offset + block_bytes >= length and tokens[-1] != separator:
            doc_ends = np.append(doc_ends, file_tokens)
        yield [path], [offset], [file_tokens], [doc_ends]


def _write_partition(
    folder: str, separator: int, dtype: np.dtype, batches: RecordBatches
) -> ColumnBatches:
    if (first_batch := next(batches, None)) is None:
        return
    with partition_file(folder, ".bin") as (file_name, stream):
        rows_written = 0
        for batch in chain([first_batch], batches):
            tokens, offsets = flatten_lists(batch["tokens"])
            cast_tokens = np.nan_to_num(tokens, copy=tokens.dtype.kind == "f").astype(
                dtype
            )
            if (cast_tokens != tokens).any() or (cast_tokens == separator).any():
                raise ValueError(
                    f"A token is null, is the separator or does not fit {dtype}"
                )
            stream.write(np.insert(cast_tokens, offsets[1:], separator).data)
            yield batch["id"], [file_name] * batch.num_rows, rows_written + np.arange(
                batch.num_rows
            )
            rows_written += batch.num_rows
