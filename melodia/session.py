"""Session settings the jobs are designed for, and where jobs put their output.

Jobs never change the caller's session.  ``recommended_conf`` lists the settings
they are tuned for (adaptive execution with skew-join splitting and partition
coalescing); apply them when building a session.

Jobs that write snapshots or cut lineage use the shared folder the cluster names
in ``spark.checkpoint.dir``.  On a cluster they never fall back to a
machine-local temporary folder, because executors on other machines could not
see it; only a single-machine ``local`` session may get one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    # Large inputs: set spark.sql.shuffle.partitions high (for example input
    # size / 128 MB) and let adaptive execution merge partitions towards this size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    # Streaming state (seen link ids, per-song counts) lives in RocksDB on the
    # executors, so it can grow past memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def recommended_conf() -> dict[str, str]:
    return dict(RECOMMENDED_CONF)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster it must be configured (``spark.checkpoint.dir``).  Only a
    single-machine ``local`` session without one gets a fresh temporary folder,
    which is then set as its checkpoint folder.
    """
    path = None
    try:
        path = spark.sparkContext.getCheckpointDir()
    except Exception:
        path = None
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
    if not path and _is_local(spark):
        path = tempfile.mkdtemp(prefix="melodia-checkpoints-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir() or path
    if not path:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one run of ``job``."""
    return f"{checkpoint_dir(spark)}/melodia/{job}-{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str = "stored", rows_per_file: int | None = None) -> DataFrame:
    """``df`` written to a fresh shared folder and read back.

    This cuts the lineage as a checkpoint does, and Spark also learns the true size.  After a
    checkpoint it goes on with its estimate, which iterated joins multiply beyond all
    bounds, so small sides are no longer broadcast and planning takes ever longer.

    ``rows_per_file`` bounds the rows of a file, and so those that a later task must read at once.
    """
    folder = new_work_dir(df.sparkSession, job)
    writer = df.write.option("maxRecordsPerFile", rows_per_file) if rows_per_file else df.write
    writer.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
