"""Helpers for directories and small JSON files, using the Hadoop FileSystem API."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def exists(spark: SparkSession, directory: str) -> bool:
    """Return whether a directory exists."""
    fs, path = _get_fs_and_path(spark, directory)
    return fs.exists(path)


def list_committed_dirs(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the subdirectories of ``parent`` with a ``_SUCCESS`` marker."""
    fs, path = _get_fs_and_path(spark, parent)
    if not fs.exists(path):
        return []
    children = (status.getPath() for status in fs.listStatus(path))
    return sorted(c.getName() for c in children if fs.exists(c.suffix("/_SUCCESS")))


def list_visible_entries(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted non-hidden entry names in ``parent``, or ``[]`` if it does not exist."""
    fs, path = _get_fs_and_path(spark, parent)
    entries = fs.listStatus(path) if fs.exists(path) else ()
    names = (status.getPath().getName() for status in entries)
    return sorted(name for name in names if not name.startswith((".", "_")))


def list_hidden_entries(spark: SparkSession, directory: str) -> list[str]:
    """Recursively list the relative paths Spark skips because of a ``_`` or ``.`` name prefix."""
    fs, _ = _get_fs_and_path(spark, directory)
    pattern = re.sub(r"[][*?{}\\]", r"\\\g<0>", directory)
    hidden_paths = []
    prefix_len = len(get_absolute_path(spark, directory).rstrip("/")) + 1
    while fs.globStatus(_get_fs_and_path(spark, f"{pattern}/*")[1]):
        statuses = fs.globStatus(_get_fs_and_path(spark, f"{pattern}/[_.]*")[1])
        hidden_paths += [
            status.getPath().toUri().getPath()[prefix_len:] for status in statuses
        ]
        pattern += "/*"
    return sorted(hidden_paths)


def write_json_atomic(spark: SparkSession, file_path: str, content: dict) -> None:
    """Atomically write a small JSON file to a new path by renaming a temporary file."""
    fs, path = _get_fs_and_path(spark, file_path)
    temp_path = path.getParent().suffix(f"/.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    stream.write(json.dumps(content).encode())
    stream.close()
    if not fs.rename(temp_path, path):
        raise OSError(f"Could not store {file_path}")


def read_json(spark: SparkSession, file_path: str) -> dict:
    """Read a JSON file written by ``write_json_atomic``."""
    fs, path = _get_fs_and_path(spark, file_path)
    stream = fs.open(path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique temporary directory path under ``parent`` and delete it on exit."""
    temp_dir = f"{parent}/scratch-{uuid.uuid4().hex}"
    try:
        yield temp_dir
    finally:
        fs, path = _get_fs_and_path(spark, temp_dir)
        fs.delete(path, True)


def full_address(spark: SparkSession, directory: str) -> str:
    """Return the fully qualified URI of a directory, including scheme and host."""
    fs, path = _get_fs_and_path(spark, directory)
    return fs.makeQualified(path).toString()


def get_absolute_path(spark: SparkSession, directory: str) -> str:
    """Return the absolute path of a directory, without scheme or host."""
    fs, path = _get_fs_and_path(spark, directory)
    return fs.makeQualified(path).toUri().getPath()


def _get_fs_and_path(spark: SparkSession, location: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
