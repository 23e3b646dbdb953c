"""Audits of the log: lateness, redelivery, offset gaps and ingest delay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetape.functions.formatting import seconds_between
from pricetape.operators.ordered import running_before
from pricetape.session import checkpointed, keep_where, shuffle_partitions

ARRIVAL_ORDER = ("timestamp", "partition", "offset")
# Ticks that one task tells apart.
TOLD_APART_TOGETHER = 500_000


def prior_max_event_time(records: DataFrame, order=ARRIVAL_ORDER, partitions: int | None = None) -> DataFrame:
    """Add ``prior_max``: the greatest event_time among rows earlier in ``order``, over the whole log.

    A log-wide running maximum computed over balanced range partitions (see
    ``operators.ordered``). Rows equal in ``order`` are copies, which cannot
    change whether a row is behind.
    """
    return running_before(records, [], list(order), "event_time", "max", "prior_max", partitions)


def late_tick_audit(decoded: DataFrame, delay: str = "2 minutes") -> DataFrame:
    """Per symbol: records, how many arrive behind the watermark, and the worst lag in seconds.

    ``decoded`` holds symbol, event_time, timestamp, partition and offset. A
    record is late when its event time is more than ``delay`` behind the
    newest event time of all records that arrived before it.
    """
    d = keep_where(decoded.select("symbol", "event_time", *ARRIVAL_ORDER,
                                  F.col("event_time").isNotNull().alias("_timed")), "_timed")
    # Stored, as sorting into ranges reads the records twice and decoding them costs most.
    p = prior_max_event_time(checkpointed(d))
    late = F.col("prior_max").isNotNull() & (F.col("event_time") < F.col("prior_max") - F.expr(f"INTERVAL {delay}"))
    return p.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(late).cast("long").alias("late_records"),
        F.max(F.when(late, seconds_between(F.col("prior_max"), F.col("event_time")))).alias("max_lag_seconds"))


def duplicate_tick_audit(ticks: DataFrame) -> DataFrame:
    """Per symbol: rows, distinct log positions and distinct (symbol, price, event_time) ticks.

    Both are told apart over as many partitions as keep each to ``TOLD_APART_TOGETHER``
    ticks or so, however large the log is.
    """
    ticks = checkpointed(ticks.select("symbol", "price", "event_time", "partition", "offset"))
    parts = max(shuffle_partitions(ticks.sparkSession), -(-ticks.count() // TOLD_APART_TOGETHER))
    records = (ticks.repartition(parts, "partition", "offset").groupBy("symbol", "partition", "offset").agg(F.count("*").alias("_rows"))
               .groupBy("symbol").agg(F.sum("_rows").alias("rows"), F.count_if(F.col("partition").isNotNull() & F.col("offset").isNotNull()).alias("distinct_records")))
    distinct = (ticks.select("symbol", "price", "event_time").dropna().repartition(parts, "symbol", "price", "event_time").distinct()
                .groupBy("symbol").agg(F.count("*").alias("_ticks")))
    return records.join(distinct, "symbol", "left").select(
        "symbol", "rows", "distinct_records", F.coalesce("_ticks", F.lit(0)).alias("distinct_ticks"))


def offset_gap_audit(records: DataFrame) -> DataFrame:
    """Per (topic, partition): rows, distinct offsets, offset range, offsets never seen and repeats."""
    g = records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("offset").alias("distinct_offsets"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))
    return g.select(
        "topic", "partition", "rows", "distinct_offsets", "first_offset", "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("distinct_offsets")).alias("missing_offsets"),
        (F.col("rows") - F.col("distinct_offsets")).alias("repeated_rows"))


def ingest_delay_quantiles(ticks_with_arrival: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per symbol: records, approximate p50 and p99 of (append time - event time) in seconds, exact max.

    Input rows carry symbol, event_time, timestamp, partition, offset; one row
    per log position counts. The quantiles come from mergeable sketches with
    rank error about 1/``accuracy``.
    """
    d = ticks_with_arrival.dropDuplicates(["partition", "offset"]).withColumn(
        "_delay", seconds_between(F.col("timestamp"), F.col("event_time")))
    q = F.percentile_approx("_delay", [0.5, 0.99], accuracy)
    return d.groupBy("symbol").agg(F.count(F.lit(1)).alias("records"), q.alias("_q"),
                                   F.max("_delay").alias("max_delay_s")).select(
        "symbol", "records", F.col("_q")[0].alias("p50_delay_s"), F.col("_q")[1].alias("p99_delay_s"),
        "max_delay_s")
