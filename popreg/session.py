"""Session helpers: a tuned local session for tests and a shared work folder."""

from __future__ import annotations

import uuid
import weakref
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Spark's setting to delete the shuffle files of a query when it ends.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Spark's limit for the size of a batch of rows that goes to a Python worker, and what is set while tables are written.
_BATCH_BYTES, _SMALL_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"
#: Folders that :func:`materialise` wrote in this process, by the DataFrame that reads each.
_written: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


# Settings for a large cluster.  Shuffles start with many partitions and
# adaptive execution coalesces them to about the advisory size, so the same
# jobs fit executor memory from gigabytes to hundreds of terabytes; skewed
# partitions of joins and of rebalanced writes are split; large streaming
# state lives in RocksDB instead of the JVM heap.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.shuffle.partitions": "8192",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
}


def apply_cluster_settings(spark: SparkSession) -> None:
    """Apply :data:`CLUSTER_SETTINGS` to a running session (runtime SQL settings only)."""
    for key, value in CLUSTER_SETTINGS.items():
        spark.conf.set(key, value)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "popreg", checkpoint_dir: str | None = None) -> SparkSession:
    """A session with the settings every job in this library assumes.

    Adaptive execution stays on so that Spark re-plans joins from runtime
    sizes (broadcasting only what is proven small), coalesces small shuffle
    partitions and splits skewed ones.  Time zone is UTC because every
    timestamp of the register and the benchmark is UTC.  ``checkpoint_dir``
    is the shared folder for intermediate tables (``spark.checkpoint.dir``).
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, lineage cuts and output tables of the jobs live
    below it, so every executor of a cluster sees them.  Spark fixes the
    setting when a session starts, so it cannot be chosen here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("This job writes intermediate tables: start the session with spark.checkpoint.dir set to a "
                           "folder that all executors share, for example build_session(checkpoint_dir=...)")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name below the checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Run a block with another value of a session setting."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder below the checkpoint root and read it back.

    This cuts both the lineage and the logical plan (with its inferred
    constraints), so iterative jobs plan each round from a plain table
    scan, and a lost executor never recomputes earlier rounds.  The shuffle
    files of the write are removed with it, as nothing needs them any more.
    Python workers get their rows in batches of a few megabytes, so that long
    texts do not fill an executor's memory.
    """
    path = fresh_work_dir(df.sparkSession, purpose)
    with setting(df.sparkSession, _CLEAN_UP, "true"), setting(df.sparkSession, _BATCH_BYTES, _SMALL_BATCH):
        df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files behind results of :func:`materialise` that nothing reads any more.

    Only folders that this process wrote are deleted; any other DataFrame,
    also one derived from such a result, is left alone.
    """
    for table in tables:
        path = _written.pop(table, None)
        if path:
            jvm = table.sparkSession._jvm
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
