"""Session helpers: where jobs write their tables, and a session for local runs."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job tables.

    Read from ``spark.checkpoint.dir``, or else the folder that was given to
    ``SparkContext.setCheckpointDir``. Only a local-mode session with neither gets
    a fresh temporary folder, as its checkpoint folder; a cluster session without
    one is an error, because a machine-local folder would not survive the loss of
    an executor.
    """
    context = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if base:
        return base
    if not context.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="pagelens-"))
    return context.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "pagelens", job, uuid.uuid4().hex)


def materialize(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to ``path`` and read it back, cutting its lineage.

    Used where several reports share one expensive intermediate (cleaned text):
    the text is computed once, and a lost executor costs a re-read of the
    written files rather than a re-run of the cleaning.
    """
    df.write.mode("overwrite").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)


# Keyed state of streams on the executors' disks. Without fallocate, a small state
# store takes no disk in advance.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@contextmanager
def disk_backed_state(spark: SparkSession) -> Iterator[None]:
    """Streams that start inside keep their state in RocksDB instead of in memory."""
    before = {k: spark.conf.get(k, None) for k in STATE_STORE}
    for k, v in STATE_STORE.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session configured like the cluster jobs expect."""
    parts = shuffle_partitions or 2 * cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("pagelens")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Text cleaning is CPU-bound: keep every shuffle partition rather than
        # merging small ones by byte size, so all cores share the regex work.
        .config("spark.sql.adaptive.coalescePartitions.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="pagelens-"))
        .getOrCreate()
    )
