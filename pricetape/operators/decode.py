"""Decode log records into ticks, quarantine the rejects, and encode ticks back.

All operators work on batch and streaming DataFrames alike: they are
projections and filters over one record at a time, so they add no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetape.session import keep_where
from pricetape.functions.json_codec import (
    clean_fields,
    encode_tick,
    lenient_fields,
    message_text,
    strict_fields,
)

_RECORD_COLUMNS = ("topic", "partition", "offset", "timestamp", "value")


def decode_strict(records: DataFrame, on_bad_time: str = "null", keep: tuple[str, ...] = ()) -> DataFrame:
    """Every record as (symbol, price, event_time) under the fixed schema; nothing is filtered.

    ``keep`` names record columns to carry along (the log position, say).
    ``on_bad_time="error"`` fails the query on an unparseable event_time string.
    """
    t = strict_fields(message_text(F.col("value")), on_bad_time).alias("_t")
    out = records.select(*keep, t)
    if on_bad_time == "error":
        # A filter is never pruned: the check runs even when only rows are counted.
        out = out.where(F.col("_t._guard"))
    return out.select("_t.symbol", "_t.price", "_t.event_time", *keep)


def decode_lenient(records: DataFrame) -> DataFrame:
    """The three tick fields as text, plus partition and offset; one row per record."""
    t = lenient_fields(message_text(F.col("value"))).alias("_t")
    return records.select(t, "partition", "offset").select(
        "_t.symbol", "_t.price", "_t.event_time", "partition", "offset")


def classify_records(records: DataFrame) -> DataFrame:
    """Records with their clean tick fields and the first reason they fail (null when usable)."""
    return records.withColumn("_c", clean_fields(message_text(F.col("value"))))


def clean_records(records: DataFrame, *keep: str) -> DataFrame:
    """Usable ticks (symbol, price, event_time) plus the record columns named in ``keep``."""
    fields = classify_records(records).select(
        "_c.symbol", "_c.price", "_c.event_time", *keep, F.col("_c.reason").isNull().alias("_usable"))
    return keep_where(fields, "_usable")


def normalize_ticks(records: DataFrame) -> DataFrame:
    """Usable ticks with their log position; unusable records are dropped, repeats stay."""
    return clean_records(records, "partition", "offset")


def rejected_records(records: DataFrame) -> DataFrame:
    """Records the cleaner drops, unchanged, with the first reason each fails."""
    tagged = classify_records(records).select(
        *_RECORD_COLUMNS, F.col("_c.reason").alias("reason"), F.col("_c.reason").isNotNull().alias("_rejected"))
    return keep_where(tagged, "_rejected")


def decoder_disagreement(records: DataFrame) -> DataFrame:
    """Records that the strict decoder and the cleaner read differently.

    One row per distinct log position. A record disagrees when the cleaner
    keeps it and any strict field differs from its clean field (null equals
    null, NaN equals NaN), or when the cleaner drops it but the strict reading
    still has an event time, so it would count in a window.
    """
    text = message_text(F.col("value"))
    # Decode first and deduplicate the narrow result: copies decode alike, and the
    # shuffle then carries a few fields instead of whole messages.
    both = records.select("partition", "offset", strict_fields(text).alias("s"),
                          clean_fields(text).alias("c")).dropDuplicates(["partition", "offset"])
    kept = F.col("c.reason").isNull()
    out = both.select(
        "partition", "offset",
        F.col("s.symbol").alias("strict_symbol"), F.col("s.price").alias("strict_price"),
        F.col("s.event_time").alias("strict_event_time"), kept.alias("clean_kept"),
        F.when(kept, F.col("c.symbol")).alias("clean_symbol"),
        F.when(kept, F.col("c.price")).alias("clean_price"),
        F.when(kept, F.col("c.event_time")).alias("clean_event_time"))
    same = (F.col("strict_symbol").eqNullSafe(F.col("clean_symbol"))
            & F.col("strict_price").eqNullSafe(F.col("clean_price"))
            & F.col("strict_event_time").eqNullSafe(F.col("clean_event_time")))
    return out.where((F.col("clean_kept") & ~same)
                     | (~F.col("clean_kept") & F.col("strict_event_time").isNotNull()))


def encode_tick_messages(ticks: DataFrame) -> DataFrame:
    """One keyless JSON message per tick, kept with its log position: (partition, offset, value)."""
    return ticks.select("partition", "offset",
                        encode_tick(F.col("symbol"), F.col("price"), F.col("event_time")).alias("value"))
