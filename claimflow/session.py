"""Session settings the jobs are tuned for, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Streaming state grows with the claims: keep it on disk, not in executor memory.
# A batch saves its changes only, without counting the rows kept, and a join
# keeps both sides in one store per partition.
STREAM_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# Settings every session running these jobs should carry. Adaptive execution
# coalesces small shuffle partitions and splits skewed ones at run time; the
# session time zone is pinned because timestamps carry no zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
} | STREAM_STATE_CONF


@contextmanager
def stream_state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside use :data:`STREAM_STATE_CONF`, except for what the session itself sets.

    A stream takes the settings over when it starts, and one that resumes
    keeps those of its checkpoint.
    """
    with _settings(spark, {k: v for k, v in STREAM_STATE_CONF.items() if spark.conf.get(k, None) is None}):
        yield


@contextmanager
def stream_partitions(spark: SparkSession, parts: int) -> Iterator[None]:
    """Shuffles of streams that run inside are cut into at least ``parts`` partitions.

    A task sorts the rows that a batch adds to one partition, so its memory
    grows with the batch unless there are more partitions. A stream keeps the
    number it first started with. Each partition has a state store of its own;
    where there are more than the session's number, all stores of an executor
    share one bounded piece of memory.
    """
    if parts <= int(spark.conf.get("spark.sql.shuffle.partitions")):
        yield
        return
    with _settings(spark, {
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    }):
        yield


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """The session's settings with ``values`` in place, put back at the end."""
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def local_session(
    cores: int | str = "*",
    shuffle_partitions: int = 8,
    app: str = "claimflow",
    checkpoints: str | None = None,
) -> SparkSession:
    """A local session for development and tests, with the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if checkpoints:
        builder = builder.config("spark.checkpoint.dir", checkpoints)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage, and it is used as
    given. Where it is unset, a session with a local master gets a fresh
    local folder; on a cluster, whose machines don't see each other's disks,
    that is an error.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc._jsc.sc().getCheckpointDir().isEmpty():
            sc.setCheckpointDir(configured)
        return configured
    current = sc._jsc.sc().getCheckpointDir()
    if not current.isEmpty():
        return current.get()
    if not sc.master.startswith("local[") and sc.master != "local":
        raise RuntimeError("spark.checkpoint.dir must name a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="claimflow-checkpoints-")
    sc.setCheckpointDir(local)
    return sc._jsc.sc().getCheckpointDir().get()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the checkpoint folder for a job's own state."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"
