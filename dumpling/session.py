"""Session helpers: the shared work folder and the settings the jobs rely on."""

from __future__ import annotations

import os
import re
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, snapshots and job outputs.

    It is the session's checkpoint directory (``spark.checkpoint.dir``). On a
    cluster that folder must be set to shared storage and is used as it is. A
    local session without one gets a fresh temporary folder, because on a single
    machine the local disk is the only storage every task can see.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="dumpling-work-")
        sc.setCheckpointDir(local)
        return sc.getCheckpointDir() or local
    raise ValueError(
        "set spark.checkpoint.dir to a folder on shared storage before running dumpling jobs"
    )


@contextmanager
def fixed_partitioning(spark: SparkSession, partitions: int | None = None) -> Iterator[None]:
    """Plan without adaptive execution, which forgets how a table is partitioned.

    With ``partitions``, shuffles also use that number, so that they meet the
    partitioning of stored tables with as many partitions.
    """
    settings = {"spark.sql.adaptive.enabled": "false"}
    if partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(partitions)
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def materialize(df: DataFrame, partitioned: bool = False, partitions: int | None = None) -> DataFrame:
    """Compute ``df`` once, save it to the checkpoint directory and cut its lineage.

    A reliable checkpoint survives the loss of executors. Spark writes the
    checkpoint in a second pass over the data, so the rows are persisted for
    that pass and released afterwards; the result reads the checkpoint files
    and keeps the order ``df`` had. With ``partitioned`` it also keeps the
    partitioning, so later joins on its keys do not shuffle it again;
    ``partitions`` is then the number of partitions of the tables that ``df`` joins.
    """
    spark = df.sparkSession
    work_dir(spark)
    with fixed_partitioning(spark, partitions) if partitioned else nullcontext():
        cached = df.select("*").persist(StorageLevel.MEMORY_AND_DISK)
        saved = cached.checkpoint(eager=True)
        cached.unpersist()
    return saved


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A folder path under the work folder that no earlier run has used."""
    base = work_dir(spark).rstrip("/")
    return f"{base}/dumpling-out/{job}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the work folder and read back.

    Later steps read the files instead of computing ``df`` again, also after executors were
    lost, and Spark knows the table's size when it plans joins with it.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_path(spark: SparkSession, path: str) -> str:
    """``path`` when nothing is there yet, else an unused sibling ``path-<time>-<id>``.

    Jobs write every output to a folder that does not exist yet, so they
    never remove a folder that an earlier run or the caller left behind.
    :func:`latest_path` finds the output that replaced the others.
    """
    if not path_exists(spark, path):
        return path
    return f"{path}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_path(spark: SparkSession, path: str) -> str:
    """The folder of the newest complete output that was written to ``path`` or in its place."""
    folder, name = path.rstrip("/").rsplit("/", 1)
    own = re.compile(re.escape(name) + r"(-[0-9]{20}-[0-9a-f]{8})?")
    found = [n for n in list_dirs(spark, folder) if own.fullmatch(n) and path_exists(spark, f"{folder}/{n}/_SUCCESS")]
    if not found:
        raise ValueError(f"no complete output at {path}")
    return f"{folder}/{max(found)}"


def partitions_for(rows: int, rows_per_partition: int) -> int:
    """Number of partitions that keeps about ``rows_per_partition`` rows in each."""
    return max(1, -(-int(rows) // int(rows_per_partition)))


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop's file system API so that
    it works for any storage the cluster can read."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())
