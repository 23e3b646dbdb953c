"""Checkpoint folders, triggers and query helpers shared by the streaming jobs."""

from __future__ import annotations

import datetime as _dt
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pricetape.sinks import is_local_disk


def checkpoint_location(root: str, mode: str = "fresh") -> str:
    """Where a job keeps offsets and state.

    ``reuse`` (any letter case) resumes from ``root`` itself; any other mode
    starts a new ``run_<timestamp>`` folder under it with empty state.
    """
    if mode.strip().lower() == "reuse":
        return root.rstrip("/")
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/run_{stamp}"


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``None`` runs batches back to back; ``"available_now"`` drains what exists and stops;
    anything else is a processing-time interval such as ``"4 seconds"``."""
    if trigger is None:
        return writer
    if trigger == "available_now":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def drain(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def foreach_batch_writer(stream: DataFrame, fn, checkpoint: str, output_mode: str = "append",
                         trigger: str | None = "available_now", name: str | None = None) -> DataStreamWriter:
    w = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
         .foreachBatch(fn))
    if name:
        w = w.queryName(name)
    return with_trigger(w, trigger)


# Writes checkpoint files through Hadoop's FileSystem.
PLAIN_FILES = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@contextmanager
def quick_checkpoints(spark: SparkSession, root: str):
    """Start streams whose checkpoints under ``root`` take little time for each micro-batch.

    On a local or mounted disk, Spark's default starts several processes (``readlink``) for
    every checkpoint file, which takes longer than reading a small micro-batch. Other
    stores, and sessions that name a file manager, keep theirs.
    """
    key = "spark.sql.streaming.checkpointFileManagerClass"
    change = is_local_disk(spark, root) and spark.conf.get(key, None) is None
    if change:
        spark.conf.set(key, PLAIN_FILES)
    try:
        yield
    finally:
        if change:
            spark.conf.unset(key)


# Keeps the state of stateful streams on the executors' disks, with only a cache of it in memory.
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Stores what a micro-batch changed in the state, not all files of the state again.
CHANGES_ONLY = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


@contextmanager
def state_partitions(spark: SparkSession, n: int | None = None):
    """Start a new stateful stream with at most ``n`` shuffle partitions, or with the session's number, and its state on disk.

    Every micro-batch of a stateful query touches each of its state
    partitions, and Spark fixes their number in the checkpoint when the query
    first starts. Only a local session that never chose a number gets one per
    core in place of Spark's default. State lies in RocksDB, so that windows of very
    many symbols need not fit in memory, unless the session names another provider,
    and each micro-batch stores only its changes. All settings are restored afterwards;
    a restart keeps the number and the provider that its checkpoint has.
    """
    key, provider = "spark.sql.shuffle.partitions", "spark.sql.streaming.stateStore.providerClass"
    before = str(spark.conf.get(key))
    sc = spark.sparkContext
    unset = sc.master.startswith("local[") and before == "200" and sc.getConf().get(key) is None
    want = n or (sc.defaultParallelism if unset else None)
    if want and (not before.isdigit() or int(before) > want):
        spark.conf.set(key, str(want))
    chosen = spark.conf.get(provider)
    if sc.getConf().get(provider) is None:
        spark.conf.set(provider, ON_DISK)
    chose = spark.conf.get(CHANGES_ONLY, None) is not None
    if not chose:
        spark.conf.set(CHANGES_ONLY, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)
        if not chose:
            spark.conf.unset(CHANGES_ONLY)
        spark.conf.set(provider, chosen)
