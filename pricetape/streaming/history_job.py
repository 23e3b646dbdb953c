"""Dashboard ingest jobs: a rolling history of the newest N clean ticks, an unlimited history,
the latest price per symbol, and the dashboard views refreshed after every micro-batch.

The rolling history is a table with one version per micro-batch that brings
clean ticks: version ``b`` is the newest N distinct ticks of version
``b' < b`` (the newest complete one) plus batch ``b``. Versions are written
once, so a replayed batch rewrites nothing, and a restart resumes from the
checkpoint and the last complete version. The history is kept by Spark, not
in a dashboard process, and every view of a refresh reads the same version.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pricetape.operators import views
from pricetape.operators.decode import normalize_ticks
from pricetape.operators.history import append_ticks, dedup_ticks, newest
from pricetape.schemas import DEFAULT_TOPIC, HISTORY_COLUMNS, HISTORY_LIMIT, HISTORY_SCHEMA, ORDER_COLUMNS
from pricetape.sinks import committed_path, latest_version, numbered, version_path, write_once, write_version
from pricetape.sources.log import topic_filter
from pricetape.streaming.common import foreach_batch_writer

LimitSource = Callable[[int], int | None]


def read_history(spark: SparkSession, path: str | None) -> DataFrame:
    """The stored history at ``path``, or an empty one."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(path) if path else spark.createDataFrame([], HISTORY_SCHEMA)


def latest_history(spark: SparkSession, root: str, below: int | None = None) -> DataFrame:
    """The newest complete version (below ``below``) of a rolling history; empty before the first."""
    found = latest_version(spark, root, below)
    return read_history(spark, found[1] if found else None)


class RollingHistory:
    """The newest ``limit`` distinct clean ticks of a record stream, one version per micro-batch.

    ``limit`` may be a number, ``None`` (no cap) or a function of the batch
    id, read at every batch, so a changed limit applies from the next batch
    that brings clean ticks. ``on_version`` runs after each new version with
    (version DataFrame, batch id); the dashboard refresh hangs off it.
    """

    def __init__(self, root: str, limit: int | None | LimitSource = HISTORY_LIMIT, topic: str | None = DEFAULT_TOPIC,
                 on_version: Callable[[DataFrame, int], None] | None = None):
        self.root = root.rstrip("/")
        self.limit = limit
        self.topic = topic
        self.on_version = on_version

    def limit_for(self, batch_id: int) -> int | None:
        return self.limit(batch_id) if callable(self.limit) else self.limit

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        path = committed_path(spark, version_path(self.root, batch_id))
        if path is None:
            # The decoded batch is read for the emptiness test and for the new version.
            clean = normalize_ticks(topic_filter(batch, self.topic)).persist()
            try:
                if clean.isEmpty():
                    return
                merged = append_ticks(latest_history(spark, self.root, batch_id), clean)
                path = write_once(newest(merged, self.limit_for(batch_id)), version_path(self.root, batch_id))
            finally:
                clean.unpersist()
        if self.on_version is not None:
            self.on_version(read_history(spark, path), batch_id)

    def start(self, records: DataFrame, checkpoint: str, trigger: str | None = "available_now") -> StreamingQuery:
        return foreach_batch_writer(records, self.apply, checkpoint, "append", trigger).start()

    def read(self, spark: SparkSession) -> DataFrame:
        return latest_history(spark, self.root)


class UnlimitedHistory:
    """Every distinct clean tick of a record stream, appended once, with no cap.

    Batch ``b`` is stored under ``batch=b`` (partitioned by event date inside),
    holding the batch's distinct clean ticks that no other batch stored. The
    anti join against stored ticks is on the five tick columns plus the event
    date, so Spark can prune the stored table to the dates the batch touches.
    Every ``compact_every`` batches the stored ticks are also written as one
    ``base=b`` snapshot, and reads start from the newest base before them, so
    each batch lists and reads a bounded number of folders. Nothing is deleted.
    """

    def __init__(self, root: str, topic: str | None = DEFAULT_TOPIC, compact_every: int | None = 100):
        self.root = root.rstrip("/")
        self.topic = topic
        self.compact_every = compact_every

    def batch_path(self, batch_id: int) -> str:
        return f"{self.root}/batch={int(batch_id)}"

    def base_path(self, batch_id: int) -> str:
        return f"{self.root}/base={int(batch_id)}"

    def _stored(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """Stored ticks of the batches below ``before`` (all when None), with their event date."""
        within = lambda n: before is None or n < before
        bases = ((n, committed_path(spark, self.base_path(n))) for n in numbered(spark, self.root, "base") if within(n))
        start, base = next(((n, path) for n, path in bases if path), (-1, None))
        batches = [committed_path(spark, self.batch_path(n)) for n in numbered(spark, self.root, "batch") if within(n) and n > start]
        schema = T.StructType(HISTORY_SCHEMA.fields + [T.StructField("event_date", T.DateType())])
        cols = [f.name for f in schema.fields]
        parts = []
        for path in filter(None, [base, *batches]):
            parts.append(spark.read.schema(schema).option("basePath", path).parquet(path).select(*cols))
        if not parts:
            return None
        return reduce(DataFrame.union, parts)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if committed_path(spark, self.batch_path(batch_id)):
            return
        clean = dedup_ticks(normalize_ticks(topic_filter(batch, self.topic))).withColumn(
            "event_date", F.to_date("event_time"))
        stored = self._stored(spark, before=batch_id)
        if stored is not None:
            # Only the stored dates that the batch touches are read: there are few.
            clean = clean.persist()
            dates = [r[0] for r in clean.select("event_date").distinct().collect()]
            stored = stored.where(F.col("event_date").isin(dates))
            keys = [*HISTORY_COLUMNS, "event_date"]
            cond = [clean[c].eqNullSafe(stored[c]) for c in keys]
            fresh = clean.join(stored.select(*keys), cond, "left_anti")
            write_once(fresh, self.batch_path(batch_id), partition_by=["event_date"])
            clean.unpersist()
        else:
            write_once(clean, self.batch_path(batch_id), partition_by=["event_date"])
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            write_once(self._stored(spark, before=batch_id + 1), self.base_path(batch_id), partition_by=["event_date"])

    def start(self, records: DataFrame, checkpoint: str, trigger: str | None = "available_now") -> StreamingQuery:
        return foreach_batch_writer(records, self.apply, checkpoint, "append", trigger).start()

    def read(self, spark: SparkSession) -> DataFrame:
        stored = self._stored(spark)
        if stored is None:
            return spark.createDataFrame([], HISTORY_SCHEMA)
        return stored.select(*HISTORY_COLUMNS)


def latest_price_changelog(records: DataFrame, topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """Each symbol's newest clean tick by (event_time, partition, offset), kept as streaming state.

    State is one row per symbol, whatever the arrival order: a late tick with
    a newer event time replaces the old one, an older one never does.
    """
    clean = normalize_ticks(topic_filter(records, topic))
    latest = clean.groupBy("symbol").agg(F.max(F.struct(*ORDER_COLUMNS, "price")).alias("last"))
    return latest.select("symbol", "last.price", "last.event_time", "last.partition", "last.offset")


# ------------------------------------------------------------------ dashboard refresh

VIEW_NAMES = ("kpis", "symbols", "snapshot", "trend", "summary", "tape")


def dashboard_views(history_df: DataFrame, symbols: list[str] | None = None, tape_rows: int = 40,
                    summary_span: str = "3 minutes", capped: bool = True) -> dict[str, DataFrame]:
    """All dashboard views of one history version: the symbol list comes before the selection.

    ``capped`` says the history holds at most a few thousand rows, so views
    may rank it in one task.
    """
    selected = views.filter_symbols(history_df, symbols)
    # One newest event time serves both views that count back from it.
    anchor = views.newest_event_time(selected)
    return {
        "symbols": views.symbol_list(history_df),
        "kpis": views.kpis(selected, anchor=anchor),
        "snapshot": views.latest_snapshot(selected),
        "trend": views.price_trend(selected, bounded=capped),
        "summary": views.trailing_summary(selected, summary_span, anchor=anchor),
        "tape": views.live_tape(selected, tape_rows),
    }


class DashboardRefresh:
    """Recompute and store every dashboard view after each new rolling-history version."""

    def __init__(self, root: str, symbols: list[str] | None = None, tape_rows: int = 40, capped: bool = True):
        self.root = root.rstrip("/")
        self.symbols = symbols
        self.tape_rows = tape_rows
        self.capped = capped

    def view_root(self, name: str) -> str:
        return f"{self.root}/{name}"

    def __call__(self, history_df: DataFrame, version: int) -> None:
        cached = history_df.cache()
        try:
            for name, df in dashboard_views(cached, self.symbols, self.tape_rows, capped=self.capped).items():
                write_version(df, self.view_root(name), version)
        finally:
            cached.unpersist()

    def read(self, spark: SparkSession, name: str, schema) -> DataFrame:
        found = latest_version(spark, self.view_root(name))
        return spark.read.schema(schema).parquet(found[1]) if found else spark.createDataFrame([], schema)


# ------------------------------------------------------------------ source changes


class SourceTracker:
    """Give each (servers, topic) source a state folder of its own, reset whenever the source changes.

    Every change of source opens a new generation ``<root>/generation=<n>``
    holding a ``source`` record and, beside it, the new (empty) history and
    checkpoint. Switching back to an earlier source opens yet another
    generation, so a history is never restored from an older source, and
    nothing is ever deleted.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    @staticmethod
    def source_key(servers: str, topic: str) -> str:
        return f"{servers}|{topic}"

    def generation_path(self, n: int) -> str:
        return f"{self.root}/generation={int(n)}"

    def current(self, spark: SparkSession) -> tuple[int, dict] | None:
        for n in numbered(spark, self.root, "generation"):
            marker = committed_path(spark, f"{self.generation_path(n)}/source")
            if marker:
                return n, json.loads(spark.read.text(marker).first().value)
        return None

    def folder_for(self, spark: SparkSession, servers: str, topic: str) -> str:
        """The state folder of the current source, opening a new generation on a change."""
        key = self.source_key(servers, topic)
        cur = self.current(spark)
        if cur is not None and cur[1]["key"] == key:
            return self.generation_path(cur[0])
        n = 0 if cur is None else cur[0] + 1
        record = json.dumps({"key": key, "since": _dt.datetime.now(_dt.timezone.utc).isoformat()})
        write_once(spark.createDataFrame([(record,)], "value string").coalesce(1),
                   f"{self.generation_path(n)}/source", text=True)
        return self.generation_path(n)
