"""Streaming jobs: lateness and restarts, rolling history versions, and stream-equals-batch laws."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile
import threading

import pytest
from pyspark.sql import functions as F

from pricetape import sinks
from pricetape.operators import decode, views
from pricetape.operators import history as hist
from pricetape.plans import streams
from pricetape.schemas import TOPIC_RECORD_SCHEMA, WINDOW_STATS_SCHEMA
from pricetape.sinks import UpsertTable, committed_path, write_quarantine, write_version
from pricetape.streaming.common import checkpoint_location, drain
from pricetape.streaming.history_job import RollingHistory, SourceTracker

T0 = dt.datetime(2024, 1, 1)


def msg(symbol, price, t):
    return ('{"symbol": "%s", "price": %r, "event_time": "%s"}' % (symbol, price, t.isoformat())).encode()


def write_file(spark, folder, name, rows):
    recs = [("quotes.live", 0, 100 * hash(name) % 1000 + i, T0, v) for i, v in enumerate(rows)]
    spark.createDataFrame(recs, TOPIC_RECORD_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def batch_ids(table_root):
    if not os.path.isdir(table_root):
        return set()
    return {int(d.split("=")[1]) for d in os.listdir(table_root) if d.startswith("batch=")}


def emitted(spark, table_root, batches):
    """Changelog rows written by the given micro-batches."""
    out = []
    for b in batches:
        out += [(r["window_start"], r["symbol"], r["avg_price"], r["max_price"], r["min_price"])
                for r in spark.read.schema(WINDOW_STATS_SCHEMA).parquet(committed_path(spark, f"{table_root}/batch={b}")).collect()]
    return sorted(out)


def test_checkpoint_modes(scratch):
    assert checkpoint_location(scratch, "REUSE") == scratch.rstrip("/")
    assert checkpoint_location(scratch, "Reuse ") == scratch.rstrip("/")
    fresh = checkpoint_location(scratch, "fresh")
    assert fresh.startswith(scratch.rstrip("/") + "/run_") and fresh != checkpoint_location(scratch, "x")


HISTORY_ROWS = [
    ("AAA", 1.0, T0, 0, 0), ("BBB", 10.0, T0 + dt.timedelta(seconds=59, microseconds=999999), 1, 0),
    ("AAA", 2.0, T0 + dt.timedelta(minutes=1), 0, 1), ("AAA", 2.0, T0 + dt.timedelta(minutes=1), 0, 1),
    ("AAA", 2.0, T0 + dt.timedelta(minutes=1), 0, 2), ("BBB", 20.0, T0 + dt.timedelta(minutes=3), 1, 1),
    ("AAA", 4.0, T0 + dt.timedelta(minutes=4), 0, 3), ("AAA", 8.0, T0 + dt.timedelta(minutes=4), 1, 2),
    ("CCC", 7.0, T0 + dt.timedelta(seconds=30), 0, 4),
]


def records_of(spark, rows):
    recs = [("quotes.live", p, o, T0, msg(s, x, t)) for s, x, t, p, o in rows]
    return spark.createDataFrame(recs, TOPIC_RECORD_SCHEMA)


def history_rows(df):
    return sorted(HISTORY_ROWS.index(tuple(r)) + 1 for r in df.select(
        "symbol", "price", "event_time", "partition", "offset").collect())


def test_rolling_history_versions(spark, scratch):
    job = RollingHistory(f"{scratch}/history", limit=3)
    job.apply(records_of(spark, HISTORY_ROWS[0:3]), 0)
    assert history_rows(job.read(spark)) == [1, 2, 3]
    job.apply(records_of(spark, HISTORY_ROWS[3:6]), 1)
    assert history_rows(job.read(spark)) == [3, 5, 6]
    # Made-up invalid records: a batch of them changes nothing and writes no version.
    bad = spark.createDataFrame([("quotes.live", 0, 99, T0, b"{oops"), ("quotes.live", 0, 98, T0, None)],
                                TOPIC_RECORD_SCHEMA)
    job.apply(bad, 2)
    assert history_rows(job.read(spark)) == [3, 5, 6]
    job.apply(records_of(spark, HISTORY_ROWS[6:9]), 3)
    assert history_rows(job.read(spark)) == [6, 7, 8]
    job.apply(records_of(spark, HISTORY_ROWS[6:9]), 3)
    assert history_rows(job.read(spark)) == [6, 7, 8]
    tracker = SourceTracker(f"{scratch}/sources")
    first = tracker.folder_for(spark, "a:9092", "quotes.live")
    assert tracker.folder_for(spark, "a:9092", "quotes.live") == first
    second = tracker.folder_for(spark, "b:9092", "quotes.live")
    assert second != first
    fresh = RollingHistory(f"{second}/history", limit=3)
    fresh.apply(records_of(spark, HISTORY_ROWS[0:1]), 0)
    assert history_rows(fresh.read(spark)) == [1]
    assert tracker.folder_for(spark, "a:9092", "quotes.live") not in (first, second)


def test_rolling_history_does_not_depend_on_batching(spark, scratch):
    recs = records_of(spark, HISTORY_ROWS)
    whole = RollingHistory(f"{scratch}/one", limit=4)
    whole.apply(recs, 0)
    split = RollingHistory(f"{scratch}/many", limit=4)
    for i, lo in enumerate(range(0, 9, 2)):
        split.apply(records_of(spark, HISTORY_ROWS[lo:lo + 2]), i)
    assert history_rows(whole.read(spark)) == history_rows(split.read(spark)) == [5, 6, 7, 8]


@pytest.fixture(scope="module")
def small_records(spark, sf_small):
    return spark.read.parquet(f"{sf_small}/topic_records.parquet")


def test_landing_and_rate_limit_keep_every_record(spark, sf_small, small_records):
    landed = streams.raw_record_landing(spark, sf_small)
    assert sorted(map(tuple, landed.collect())) == sorted(map(tuple, small_records.collect()))
    limited = streams.rate_limited_read(spark, sf_small, max_records=400)
    sizes = {r["batch_id"]: r["n"] for r in limited.groupBy("batch_id").agg(F.count("*").alias("n")).collect()}
    assert max(sizes.values()) <= 400 and sorted(sizes) == list(range(len(sizes)))
    assert sorted(map(tuple, limited.drop("batch_id").collect())) == sorted(map(tuple, small_records.collect()))


def test_rate_limited_streams_read_side_by_side(spark, sf_small, small_records, monkeypatch):
    together = threading.Barrier(4)

    def drain_together(query):
        together.wait(timeout=60)
        return drain(query)

    monkeypatch.setattr(streams, "drain", drain_together)
    limited = streams.rate_limited_read(spark, sf_small, max_records=800)
    assert sorted(map(tuple, limited.drop("batch_id").collect())) == sorted(map(tuple, small_records.collect()))


def test_rate_limited_read_of_an_empty_log(spark, scratch):
    spark.createDataFrame([], TOPIC_RECORD_SCHEMA).write.parquet(f"{scratch}/topic_records.parquet")
    limited = streams.rate_limited_read(spark, scratch)
    assert limited.count() == 0 and limited.columns == [*TOPIC_RECORD_SCHEMA.names, "batch_id"]


def test_history_streams_equal_batch_views(spark, sf_small, small_records):
    clean = decode.normalize_ticks(small_records.where(F.col("topic") == "quotes.live"))
    unlimited = streams.unlimited_history_stream(spark, sf_small)
    assert sorted(map(tuple, unlimited.collect())) == sorted(map(tuple, hist.dedup_ticks(clean).collect()))
    rolling = streams.rolling_history_stream(spark, sf_small, limit=100)
    assert sorted(map(tuple, rolling.collect())) == sorted(map(tuple, hist.newest(clean, 100).collect()))
    latest = streams.latest_price_stream(spark, sf_small)
    snap = views.latest_snapshot(clean)
    assert sorted(map(tuple, latest.collect())) == sorted(map(tuple, snap.collect()))
    kp = streams.dashboard_refresh(spark, sf_small, limit=100).first()
    assert tuple(kp) == tuple(views.kpis(hist.newest(clean, 100)).first())


def test_upsert_table_compaction_keeps_newest_rows(spark, scratch):
    schema = "k string, v long"
    table = UpsertTable(f"{scratch}/t", ["k"], compact_every=2)
    for b in range(5):
        table.upsert(spark.createDataFrame([("a", b), ("k%d" % b, b)], schema), b)
    table.upsert(spark.createDataFrame([("a", 99)], schema), 3)  # a replay adds nothing
    got = dict(map(tuple, table.read(spark, spark.createDataFrame([], schema).schema).collect()))
    assert got == {"a": 4, "k0": 0, "k1": 1, "k2": 2, "k3": 3, "k4": 4}
    assert os.path.isdir(f"{scratch}/t/base=2") and os.path.isdir(f"{scratch}/t/base=4")
    as_of_3 = dict(map(tuple, table.read(spark, spark.createDataFrame([], schema).schema, upto=3).collect()))
    assert as_of_3["a"] == 3 and "k4" not in as_of_3


def test_date_table_rerun_replaces_dates(spark, scratch):
    from pricetape.sinks import DateReplacingTable

    t0 = dt.datetime(2024, 1, 1, 12)
    schema = "window_start timestamp, v long"
    table = DateReplacingTable(f"{scratch}/by_date")
    table.write(spark.createDataFrame([(t0, 1), (t0 + dt.timedelta(days=1), 2)], schema), "window_start")
    table.write(spark.createDataFrame([(t0 + dt.timedelta(days=1), 3), (t0 + dt.timedelta(days=1), 4)], schema),
                "window_start")
    got = sorted(r["v"] for r in table.read(spark, spark.createDataFrame([], schema).schema).collect())
    assert got == [1, 3, 4]


def test_unlimited_history_across_compactions(spark, scratch):
    from pricetape.streaming.history_job import UnlimitedHistory

    job = UnlimitedHistory(f"{scratch}/u", compact_every=2)
    for b, lo in enumerate(range(0, 9, 2)):
        job.apply(records_of(spark, HISTORY_ROWS[lo:lo + 3]), b)
    job.apply(records_of(spark, HISTORY_ROWS), 2)  # a replay adds nothing
    assert history_rows(job.read(spark)) == [1, 2, 3, 5, 6, 7, 8, 9]
    assert os.path.isdir(f"{scratch}/u/base=2") and os.path.isdir(f"{scratch}/u/base=4")


def test_window_replay_reports(spark, sf_small, small_records):
    revisions = streams.late_window_revisions(spark, sf_small, records_per_batch=400)
    rows = revisions.collect()
    by_key = {}
    for r in rows:
        by_key.setdefault((r["window_start"], r["symbol"]), []).append((r["batch_id"], r["revision"]))
    for seq in by_key.values():
        seq.sort()
        assert [rev for _, rev in seq] == list(range(1, len(seq) + 1))
    progress = streams.watermark_progress(spark, sf_small, records_per_batch=400).orderBy("batch_id").collect()
    assert [p["batch_id"] for p in progress] == list(range(len(progress)))
    assert sum(p["input_rows"] for p in progress) == small_records.count()
    assert all(p["input_rows"] <= 400 for p in progress)
    marks = [p["watermark"] for p in progress]
    assert marks == sorted(marks)


LOG_JOBS = ["window_stats_stream", "window_stats_upsert", "closed_window_stats", "raw_record_landing",
            "latest_price_stream", "rolling_history_stream", "unlimited_history_stream", "dashboard_refresh"]


@pytest.fixture(scope="module")
def log_tables(spark, sf_small):
    """The same small log as a single file and as a folder of part files."""
    root = tempfile.mkdtemp(prefix="pricetape-log-")
    rows = spark.read.parquet(f"{sf_small}/topic_records.parquet")
    rows.coalesce(1).write.parquet(f"{root}/one")
    os.makedirs(f"{root}/file")
    part = next(n for n in os.listdir(f"{root}/one") if n.startswith("part-"))
    shutil.copy(f"{root}/one/{part}", f"{root}/file/topic_records.parquet")
    rows.repartition(3).write.parquet(f"{root}/folder/topic_records.parquet")
    return f"{root}/file", f"{root}/folder"


@pytest.mark.parametrize("job", LOG_JOBS)
def test_a_log_in_part_files_gives_the_same_rows_as_one_file(spark, log_tables, job):
    # Means are summed in another order, so they may differ in the last digits.
    plain = lambda row: str([f"{v:.9g}" if isinstance(v, float) else v for v in row])
    one, many = (sorted(map(plain, getattr(streams, job)(spark, tables).collect())) for tables in log_tables)
    assert one and one == many


def test_a_missing_log_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        streams.window_stats_stream(spark, scratch)


def test_an_interrupted_write_adds_nothing_when_it_is_repeated(spark, scratch):
    rows = spark.range(10)
    for path, write in ((f"{scratch}/t/version=0", lambda: write_version(rows, f"{scratch}/t", 0)),
                        (f"{scratch}/q", lambda: write_quarantine(rows, f"{scratch}/q"))):
        assert write().count() == 10
        os.remove(f"{committed_path(spark, path)}/_SUCCESS")
        assert write().count() == 10 and write().count() == 10
    table = UpsertTable(f"{scratch}/u", ["id"])
    table.upsert(rows, 0)
    os.remove(f"{committed_path(spark, f'{scratch}/u/batch=0')}/_SUCCESS")
    table.upsert(rows, 0)
    assert table.read(spark, rows.schema).count() == 10


def test_finding_the_newest_version_does_not_look_at_the_older_ones(spark, scratch, monkeypatch):
    for n in range(300):
        os.makedirs(f"{scratch}/version={n}/attempt=a")
        open(f"{scratch}/version={n}/attempt=a/_SUCCESS", "w").close()
    looked = []
    found = sinks.committed_path
    monkeypatch.setattr(sinks, "committed_path", lambda spark, path: looked.append(path) or found(spark, path))
    assert sinks.latest_version(spark, scratch)[0] == 299 and sinks.latest_version(spark, scratch, 200)[0] == 199
    assert len(looked) == 2


def test_landing_and_latest_prices_resume_where_they_stopped(spark, log_tables, scratch):
    for job in (streams.raw_record_landing, streams.latest_price_stream):
        root = f"{scratch}/{job.__name__}"
        first = sorted(map(str, job(spark, log_tables[1], root).collect()))
        assert first == sorted(map(str, job(spark, log_tables[1], root).collect()))


def test_an_ordered_log_has_no_late_ticks(spark, scratch):
    s = dt.timedelta(seconds=1)
    # Two partitions, ticks appended as they happen, and one that comes an hour late.
    rows = [("quotes.live", i % 2, i, T0 + 60 * i * s, msg("AAA", 1.0, T0 + 60 * i * s)) for i in range(60)]
    late = ("quotes.live", 0, 100, T0 + 3601 * s, msg("AAA", 9.0, T0 + s))
    for name, log, dropped in (("ordered", rows, 0), ("late", [*rows, late], 2)):
        spark.createDataFrame(log, TOPIC_RECORD_SCHEMA).write.parquet(f"{scratch}/{name}/topic_records.parquet")
        progress = streams.watermark_progress(spark, f"{scratch}/{name}", records_per_batch=20).collect()
        assert sum(p["rows_dropped_by_watermark"] for p in progress) == dropped
