"""File utilities for streaming I/O inside tasks, on any filesystem that Spark and Arrow support."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from clickspark.sources.folders import exists, full_address

_BUFFER_BYTES = 1 << 20


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of matching non-empty files.

    File contents are not read.
    """
    reader = spark.read.format("binaryFile")
    files_df = reader.options(pathGlobFilter=pattern, recursiveFileLookup=True).load(
        folder
    )
    return files_df.select("path", "length").filter("length > 0")


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve an unescaped Spark-style path to an Arrow filesystem and a path within it."""
    if not urlsplit(path).scheme:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its fully qualified URI.

    Raises ``FileExistsError`` if the folder exists, to avoid mixing stale files with new output.
    """
    if exists(spark, folder):
        raise FileExistsError(f"{folder} already exists")
    filesystem, fs_path = resolve_filesystem(uri := full_address(spark, folder))
    filesystem.create_dir(fs_path)
    return uri


def list_data_files(folder: str) -> list[str]:
    """Return the sorted paths of the data files in a folder. Safe to call inside a task."""
    filesystem, fs_path = resolve_filesystem(folder)
    names = (
        entry.base_name for entry in filesystem.get_file_info(fs.FileSelector(fs_path))
    )
    return sorted(
        f"{folder}/{name}" for name in names if not name.startswith((".", "_"))
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def open_stream(path: str) -> pa.NativeFile:
    """Open a file for buffered sequential reads, without decompressing it."""
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.open_input_stream(
        fs_path, compression=None, buffer_size=_BUFFER_BYTES
    )


@contextmanager
def partition_file(folder: str, suffix: str) -> Iterator[tuple[str, pa.NativeFile]]:
    """Yield the file name and output stream for the current task's partition.

    Data is written to a hidden temporary file that is renamed on success. All task attempts use
    the same final name, so failures and retries never expose partial or duplicate files.
    """
    filesystem, fs_path = resolve_filesystem(folder)
    name = f"part-{TaskContext.get().partitionId():06d}{suffix}"
    tmp_path = posixpath.join(fs_path, f".{uuid.uuid4().hex}.draft")
    with filesystem.open_output_stream(
        tmp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield name, stream
    filesystem.move(tmp_path, posixpath.join(fs_path, name))
