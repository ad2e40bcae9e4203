"""SparkSession defaults and configurable size limits for operators."""

import os
from enum import Enum
from pathlib import Path

from pyspark.sql import SparkSession

_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class Limit(Enum):
    """A size limit, defined by its Spark config key and default value."""

    BROADCAST_ROWS = ("spark.clickspark.broadcastRows", 500_000)
    """Maximum number of rows in a broadcast table."""

    BROADCAST_BYTES = ("spark.clickspark.broadcastBytes", 64 << 20)
    """Maximum bytes of string and nested data in a broadcast lookup table."""

    SLICE_ROWS = ("spark.clickspark.sliceRows", 100_000)
    """Groups with at most this many rows are never split across tasks."""

    TASK_ROWS = ("spark.clickspark.taskRows", 250_000)
    """Target number of rows per task for sorts and aggregations."""

    FILE_LINES = ("spark.clickspark.fileLines", 1_000_000)
    """Maximum number of lines of an exported CSV file written by a single task."""

    BLOCK_ROWS = ("spark.clickspark.blockRows", 50_000)
    """Number of training rows a task processes at a time."""

    BUCKET_ROWS = ("spark.clickspark.bucketRows", 20_000_000)
    """Target number of rows per bucket of a keyed table."""

    BATCH_BYTES = ("spark.clickspark.batchBytes", 64 << 30)
    """Maximum bytes of input files per streaming micro-batch."""

    def of(self, spark: SparkSession) -> int:
        """Return the limit configured for this session, or the default if unset."""
        config_key, default = self.value
        return int(spark.conf.get(config_key, str(default)))


def build_session(
    master: str | None = None, config: dict | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, use the one from ``spark-submit``.

    These settings do not affect results, so every job also runs in a caller-provided session.
    """
    defaults = {
        "spark.app.name": "clickspark",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if master and master.startswith("local") and os.name == "posix":
        # Use Unix domain sockets: over TCP, short Python tasks mostly wait for ACKs.
        defaults["spark.python.unix.domain.socket.enabled"] = "true"
    builder = SparkSession.builder.config(map=defaults | (config or {}))
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, a proxy for the session's expected data volume."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's location on the driver to the Python workers' ``PYTHONPATH``.

    This is sufficient on a single machine or a shared mount. On other clusters, install the package
    on the executors or pass it with ``--py-files``.
    """
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    import_root = str(Path(__file__).resolve().parents[1])
    if import_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, import_root])
