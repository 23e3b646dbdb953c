"""Streaming jobs run over the log table replayed as a stream, returning what they stored.

Each job reads ``topic_records`` through the file source with an explicit
schema (the offline stand-in for the Kafka topic), runs with an
available-now trigger until the table is drained, and keeps its checkpoint
and output in a new run folder under the session's work root.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetape.operators.decode import classify_records, decode_strict
from pricetape.operators.quotes import quote_messages
from pricetape.schemas import DEFAULT_TOPIC, HISTORY_LIMIT, KPI_SCHEMA, TOPIC_RECORD_SCHEMA, WINDOW_STATS_SCHEMA
from pricetape.session import checkpointed, run_folder, spread, use_utc
from pricetape.sinks import UpsertTable, committed_path, numbered, write_once
from pricetape.sources import tables
from pricetape.sources.log import (
    file_log_stream,
    log_records,
    number_by_file,
    numbered_batches,
    raw_table_log_stream,
    table_log_stream,
    topic_filter,
    write_file_log,
    write_log_spans,
)
from pricetape.sources.topic_sink import publish_to_folder
from pricetape.streaming import window_job
from pricetape.streaming.common import checkpoint_location, drain, foreach_batch_writer, quick_checkpoints, state_partitions
from pricetape.streaming.history_job import (
    DashboardRefresh,
    RollingHistory,
    UnlimitedHistory,
    latest_price_changelog,
)


# Records of a micro-batch for which one state partition is enough.
RECORDS_A_PARTITION = 10_000
# Streams that read a log side by side. All their micro-batches are planned by one machine.
STREAMS_AT_ONCE = 12
# A file stream keeps rewriting the list of files that it has read, so a longer log is read by more streams.
# Below 1,000, the names of a stream's files also sort in the order in which they were written.
BATCHES_A_STREAM = 900


def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return table_log_stream(spark, tables_dir)


def run_window_stats(spark: SparkSession, records: DataFrame, root: str, mode: str = "reuse",
                     topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """Drain ``records`` through the window job into an upsert table; return the table.

    ``mode`` is the checkpoint mode: ``reuse`` (any letter case) resumes the
    offsets, window state and table kept directly under ``root``; any other
    mode starts over in a new ``run_<timestamp>`` folder under ``root``.
    """
    base = checkpoint_location(root, mode)
    table = UpsertTable(f"{base}/windows", window_job.STATS_KEYS)
    with state_partitions(spark):
        drain(window_job.start_upsert(window_job.window_changelog(records, topic), table, f"{base}/checkpoint"))
    return window_job.read_upsert_table(spark, table)


def window_stats_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The window job's changelog reduced to the last row per (window_start, symbol)."""
    return run_window_stats(spark, _stream(spark, tables_dir), run_folder(spark, "window_stats"))


def window_stats_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The upsert table of current window statistics after the log is drained."""
    return run_window_stats(spark, _stream(spark, tables_dir), run_folder(spark, "window_stats_upsert"))


def closed_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows appended once the watermark closes them, as stored by the Parquet file sink."""
    root = run_folder(spark, "closed_windows")
    changelog = window_job.window_changelog(_stream(spark, tables_dir))
    with state_partitions(spark):
        drain(window_job.start_closed_windows(changelog, f"{root}/table", f"{root}/checkpoint"))
    return spark.read.schema(WINDOW_STATS_SCHEMA).parquet(f"{root}/table")


def raw_record_landing(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Every log record, every topic, appended exactly once to a raw Parquet table.

    A later run with the same ``root`` resumes where the last one stopped.
    """
    use_utc(spark)
    root = root or run_folder(spark, "raw_landing")
    # Landing decodes nothing, so the records are not spread over the cores first.
    records = raw_table_log_stream(spark, tables_dir)
    q = (records.writeStream.format("parquet").outputMode("append")
         .option("path", f"{root}/table").option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True).start())
    drain(q)
    return spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(f"{root}/table")


def _landed(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The finished micro-batches stored under ``root``."""
    paths = [committed_path(spark, f"{root}/batch={n}") for n in numbered(spark, root, "batch")]
    paths = [p for p in paths if p]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def rate_limited_read(spark: SparkSession, tables_dir: str, max_records: int = 150) -> DataFrame:
    """Every log record with the id of the micro-batch that read it; no batch exceeds ``max_records``.

    The table is laid out as file logs of at most ``max_records`` records per
    file and read one file per micro-batch, the file-source equivalent of
    Kafka's ``maxOffsetsPerTrigger``. Small micro-batches mostly wait for their
    checkpoints and tasks, so several streams read side by side, each its own
    stretch of the log. Batches are numbered through all of them.
    """
    use_utc(spark)
    root = run_folder(spark, "rate_limited")
    records = spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(f"{tables_dir}/topic_records.parquet")
    batches = -(-records.count() // max_records)
    spans = max(min(batches, STREAMS_AT_ONCE), -(-batches // BATCHES_A_STREAM), 1)
    schema = T.StructType(TOPIC_RECORD_SCHEMA.fields + [T.StructField("file", T.StringType())])

    def read(log: str) -> DataFrame:
        table = log.replace(f"{root}/log/", f"{root}/table/")
        stream = file_log_stream(spark, log, files_per_batch=1).select("*", F.col("_metadata.file_name").alias("file"))
        drain(stream.writeStream.format("parquet").outputMode("append").option("path", table)
              .option("checkpointLocation", log.replace(f"{root}/log/", f"{root}/checkpoint/"))
              .trigger(availableNow=True).start())
        return spark.read.schema(schema).parquet(table)

    logs = write_log_spans(records, f"{root}/log", max_records, spans)
    with quick_checkpoints(spark, root), ThreadPoolExecutor(STREAMS_AT_ONCE) as pool:
        parts = list(pool.map(read, logs))
    return number_by_file(reduce(DataFrame.unionAll, parts) if parts else spark.createDataFrame([], schema))


def latest_price_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Each symbol's newest clean tick, kept as streaming state and upserted by symbol.

    A later run with the same ``root`` resumes where the last one stopped.
    """
    root = root or run_folder(spark, "latest_price")
    table = UpsertTable(f"{root}/table", ["symbol"])
    changelog = latest_price_changelog(_stream(spark, tables_dir))

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id)

    with state_partitions(spark):
        drain(foreach_batch_writer(changelog, merge, f"{root}/checkpoint", "update").start())
    schema = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("price", T.DoubleType()),
                           T.StructField("event_time", T.TimestampType()),
                           T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())])
    return table.read(spark, schema)


def rolling_history_stream(spark: SparkSession, tables_dir: str, limit: int = HISTORY_LIMIT) -> DataFrame:
    """The final version of the rolling history of the newest ``limit`` clean ticks."""
    root = run_folder(spark, "rolling_history")
    job = RollingHistory(f"{root}/history", limit)
    drain(job.start(_stream(spark, tables_dir), f"{root}/checkpoint"))
    return job.read(spark)


def unlimited_history_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct clean tick of the log, appended once per micro-batch with no cap."""
    root = run_folder(spark, "unlimited_history")
    job = UnlimitedHistory(f"{root}/history")
    drain(job.start(_stream(spark, tables_dir), f"{root}/checkpoint"))
    return job.read(spark)


def dashboard_refresh(spark: SparkSession, tables_dir: str, limit: int = HISTORY_LIMIT) -> DataFrame:
    """Refresh every dashboard view per history version; return the final headline figures."""
    root = run_folder(spark, "dashboard")
    refresh = DashboardRefresh(f"{root}/views", capped=limit is not None)
    job = RollingHistory(f"{root}/history", limit, on_version=refresh)
    drain(job.start(_stream(spark, tables_dir), f"{root}/checkpoint"))
    kp = refresh.read(spark, "kpis", KPI_SCHEMA)
    return kp if not kp.isEmpty() else spark.createDataFrame([(0, 0, None, 0)], KPI_SCHEMA)


def feed_replay(spark: SparkSession, tables_dir: str, root: str | None = None, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The whole feed over captured quotes: publish their ticks to a new log, then run both of its consumers.

    The window job and the dashboard read the log as streams from its start and store
    their tables beside it. Returns, for each symbol in the log, its messages, those that
    the dashboard keeps, its stored windows with their extremes, and its newest event time.
    """
    use_utc(spark)
    root = root or run_folder(spark, "feed")
    responses = spread(tables.quote_responses(spark, tables_dir))
    log = publish_to_folder(quote_messages(responses), f"{root}/log", topic)
    windows = run_window_stats(spark, file_log_stream(spark, log), f"{root}/window_stats", topic=topic)
    history = RollingHistory(f"{root}/dashboard/history", topic=topic, on_version=DashboardRefresh(f"{root}/dashboard/views"))
    drain(history.start(file_log_stream(spark, log), f"{root}/dashboard/checkpoint"))

    messages = classify_records(log_records(spark, log)).groupBy("_c.symbol").agg(
        F.count("*").alias("messages"), F.count_if(F.col("_c.reason").isNull()).alias("clean_ticks"), F.max("_c.event_time").alias("last_event_time"))
    stored = windows.groupBy("symbol").agg(F.count("*").alias("windows"), F.max("max_price").alias("max_price"), F.min("min_price").alias("min_price"))
    return messages.join(stored, "symbol", "left").select(
        "symbol", "messages", "clean_ticks", F.coalesce("windows", F.lit(0)).alias("windows"), "max_price", "min_price", "last_event_time")


def _replay_partitions(records_per_batch: int) -> int:
    """State partitions for a replay in small micro-batches: each one costs every batch its own files and task."""
    return -(-records_per_batch // RECORDS_A_PARTITION)


def _replay_window_job(spark: SparkSession, tables_dir: str, records_per_batch: int):
    """Replay the log in micro-batches of at most ``records_per_batch`` records through the window job.

    Returns (changelog table root, table of progress reports). Batches follow the order in
    which records were appended, so only ticks that reached the log late meet
    windows that earlier batches have closed.
    """
    use_utc(spark)
    root = run_folder(spark, "window_replay")
    source = write_file_log(spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(f"{tables_dir}/topic_records.parquet"),
                            f"{root}/log", records_per_batch)
    changelog = window_job.window_changelog(file_log_stream(spark, source, files_per_batch=1))

    def land(batch: DataFrame, batch_id: int) -> None:
        write_once(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), f"{root}/changes/batch={batch_id}")

    progress = window_job.ProgressTable(spark, f"{root}/progress")
    spark.streams.addListener(progress)
    try:
        with state_partitions(spark, _replay_partitions(records_per_batch)):
            drain(foreach_batch_writer(changelog, land, f"{root}/checkpoint", "update").start())
        return f"{root}/changes", progress.finish()
    finally:
        spark.streams.removeListener(progress)


def late_window_revisions(spark: SparkSession, tables_dir: str, records_per_batch: int = 2000) -> DataFrame:
    """Every changelog row of the window job with its micro-batch and revision number per window.

    A row with revision > 1 is a window revised by a later batch, often by a
    late tick; a late tick whose windows had closed leaves no row at all
    (see ``watermark_progress`` for how many were dropped).
    """
    changes, _ = _replay_window_job(spark, tables_dir, records_per_batch)
    schema = T.StructType(WINDOW_STATS_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
    rows = _landed(spark, changes, schema)
    per_window = Window.partitionBy("window_start", "symbol").orderBy("batch_id")
    return rows.withColumn("revision", F.row_number().over(per_window))


def watermark_progress(spark: SparkSession, tables_dir: str, records_per_batch: int = 2000) -> DataFrame:
    """One row per micro-batch of the window job: input rows, watermark, rows dropped as late, state size."""
    _, progress = _replay_window_job(spark, tables_dir, records_per_batch)
    return progress


def window_stats_repair(spark: SparkSession, tables_dir: str, root: str | None = None, records_per_batch: int = 2000) -> DataFrame:
    """Store the stream's window statistics, then correct those from which it dropped late ticks.

    Returns the corrected windows with their old and new values and the number of ticks that
    they missed. The corrected table, under ``windows`` in ``root`` (a new folder), equals
    statistics over the whole log.
    """
    use_utc(spark)
    root = root or run_folder(spark, "window_stats_repair")
    source = write_file_log(spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(f"{tables_dir}/topic_records.parquet"),
                            f"{root}/log", records_per_batch)
    table = UpsertTable(f"{root}/windows", window_job.STATS_KEYS)
    with state_partitions(spark, _replay_partitions(records_per_batch)):
        drain(window_job.start_upsert(window_job.window_changelog(file_log_stream(spark, source, files_per_batch=1)), table, f"{root}/checkpoint"))
    ticks = decode_strict(topic_filter(numbered_batches(spark, source), DEFAULT_TOPIC), keep=("batch_id",))
    return window_job.repair_windows(checkpointed(ticks), table, f"{root}/repairs")
