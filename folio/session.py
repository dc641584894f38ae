"""Session helpers: where jobs keep stored intermediate tables.

Every stored table (splits, vocabularies, factor tables, metric tables, stream checkpoints) lives
under the cluster's shared checkpoint folder, read from the session. Nothing here picks a
machine-local folder: when the session names none, jobs that need storage fail with a clear error.
"""

from __future__ import annotations

import gc
import hashlib
import json

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the SparkContext).

    The configured folder is preferred because it is stable across restarts, which lets stopped
    jobs (tuning, stream ingestion) resume from what they stored.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir for the session "
            "(it must be visible to every executor)"
        )
    return root.rstrip("/")


#: Raised by hand when the layout or meaning of stored tables changes.
STORE_VERSION = 3


def fingerprint(*parts) -> str:
    """Short stable digest of job parameters, used to name stored tables."""
    text = json.dumps([STORE_VERSION, *parts], sort_keys=True, default=str)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def input_state(spark: SparkSession, path: str) -> list[int]:
    """File count, total length and latest change of the table at ``path``; it changes when the table is replaced."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    files, count, length, changed = fs.listFiles(hpath, True), 0, 0, 0
    while files.hasNext():
        status = files.next()
        count, length = count + 1, length + status.getLen()
        changed = max(changed, status.getModificationTime())
    return [count, length, changed]


def store_path(spark: SparkSession, kind: str, table: str, *parts) -> str:
    """A folder for what a job of ``kind`` derives from the present rows of ``table`` with the parameters ``parts``."""
    return f"{checkpoint_root(spark)}/folio/{kind}/{fingerprint(table, input_state(spark, table), *parts)}"


def stream_path(spark: SparkSession, kind: str, table: str) -> str:
    """A folder for the state of a stream over ``table``, which stays the same while the table grows."""
    return f"{checkpoint_root(spark)}/folio/{kind}/{fingerprint(table)}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the cluster file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf).exists(hpath)


def is_dir(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on the cluster file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def has_partitions(spark: SparkSession, path: str, column: str) -> bool:
    """True when ``path`` holds a committed partition by ``column``; leftovers of a stopped write do not count."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, f"{column}=*")
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hpath)
    return bool(found)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Parquet write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def release_unused(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files, checkpoints and kept rows of DataFrames that nobody refers to any more.

    Spark looks for them when the driver's memory is collected. A long search does little there, so without
    this call the disk may fill first.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a DataFrame over it.

    Used by iterative jobs so that plans do not grow with every step and a lost executor
    only recomputes from the last stored step.
    """
    checkpoint_root(df.sparkSession)
    # keep the rows while they are counted, so writing the checkpoint reads them back instead of
    # recomputing the whole plan a second time
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()
