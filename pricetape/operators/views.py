"""Dashboard views over a tick history.

Every view takes ticks that may still hold redelivered copies and removes
them only where it matters, after the data has been narrowed: the newest
row of a symbol or the maximum event time do not change with copies, so
those views aggregate map-side without deduplicating at all.

"Last minute" and "trailing span" always count back from the newest event
time in the data, never from the clock. That anchor is one scalar, computed
first; the trailing filter then compares against a literal, which Parquet
uses to skip row groups.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetape.functions.formatting import round_price, seconds_between, seconds_text
from pricetape.operators.history import dedup_ticks, history, newest, order_desc, valid_ticks
from pricetape.operators.ordered import numbered
from pricetape.operators.stats import price_stats
from pricetape.schemas import HISTORY_COLUMNS, ORDER_COLUMNS, PRICE_DECIMALS
from pricetape.session import broadcast_if_small


def newest_event_time(ticks: DataFrame) -> int | None:
    """The greatest event time of the valid ticks in microseconds since 1970, or None when there are none.

    A Python datetime would be in the host's local time, which repeats an hour in autumn.
    """
    return valid_ticks(ticks).agg(F.unix_micros(F.max("event_time"))).first()[0]


def _since(anchor: int | None, span: str):
    """Predicate event_time >= anchor - span (inclusive); false when there is no anchor."""
    if anchor is None:
        return F.lit(False)
    return F.col("event_time") >= (F.timestamp_micros(F.lit(anchor)) - F.expr(f"INTERVAL {span}"))


def filter_symbols(ticks: DataFrame, selection: DataFrame | Iterable[str] | None) -> DataFrame:
    """Keep the selected symbols (exact text); an empty or missing selection keeps every symbol.

    A selection DataFrame (one ``symbol`` column) is counted before use: an
    empty one keeps all ticks, a small one is broadcast into a semi join.
    """
    if selection is None:
        return ticks
    if isinstance(selection, DataFrame):
        chosen = selection.select("symbol").where(F.col("symbol").isNotNull()).distinct()
        side = broadcast_if_small(chosen)
        if side.isEmpty():
            return ticks
        return ticks.join(side, "symbol", "left_semi")
    symbols = [s for s in selection if s is not None]
    return ticks.where(F.col("symbol").isin(symbols)) if symbols else ticks


def trailing_window(ticks: DataFrame, span: str = "3 minutes",
                    anchor: int | None = None) -> DataFrame:
    """Distinct valid ticks with event_time >= newest event time - span (inclusive)."""
    v = valid_ticks(ticks)
    if anchor is None:
        anchor = newest_event_time(v)
    return dedup_ticks(v.where(_since(anchor, span)))


def kpis(ticks: DataFrame, span: str = "1 minute", anchor: int | None = None) -> DataFrame:
    """One row: total_events, tracked_symbols, last_event_time, events_last_minute.

    Counts are over distinct valid ticks; the last-minute count is a count,
    not a rate. No ticks give (0, 0, null, 0). ``anchor`` may pass in the
    newest event time when the caller already has it.
    """
    v = valid_ticks(ticks)
    if anchor is None:
        anchor = newest_event_time(v)
    rows = dedup_ticks(v)
    return rows.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("symbol").alias("tracked_symbols"),
        F.max("event_time").alias("last_event_time"),
        F.count_if(_since(anchor, span)).cast("long").alias("events_last_minute"))


def symbol_list(ticks: DataFrame) -> DataFrame:
    """Distinct symbols of the valid ticks, sorted by code point."""
    return valid_ticks(ticks).select("symbol").distinct().orderBy("symbol")


def _last_per_symbol(ticks: DataFrame) -> DataFrame:
    """Newest valid row of every symbol, as one struct column ``last``; aggregated map-side."""
    return valid_ticks(ticks).groupBy("symbol").agg(
        F.max(F.struct(*ORDER_COLUMNS, "price")).alias("last"))


def latest_snapshot(ticks: DataFrame) -> DataFrame:
    """Each symbol's newest tick by (event_time, partition, offset), sorted by symbol."""
    return (_last_per_symbol(ticks)
            .select("symbol", "last.price", "last.event_time", "last.partition", "last.offset")
            .orderBy("symbol"))


def stale_symbols(ticks: DataFrame, span: str = "3 minutes") -> DataFrame:
    """Symbols whose newest tick is older than newest event time - span, with how far behind."""
    anchor = newest_event_time(ticks)
    if anchor is None:
        return _last_per_symbol(ticks).select(
            "symbol", F.col("last.event_time").alias("last_event_time"),
            F.col("last.price").alias("last_price"), F.lit(0.0).alias("behind_seconds")).limit(0)
    lit_anchor = F.timestamp_micros(F.lit(anchor))
    last = _last_per_symbol(ticks)
    return (last.where(F.col("last.event_time") < lit_anchor - F.expr(f"INTERVAL {span}"))
            .select("symbol", F.col("last.event_time").alias("last_event_time"),
                    F.col("last.price").alias("last_price"),
                    seconds_between(lit_anchor, F.col("last.event_time")).alias("behind_seconds")))


def live_tape(ticks: DataFrame, n: int = 40) -> DataFrame:
    """The newest ``n`` distinct valid ticks, newest first, event time cut to whole seconds."""
    top = newest(valid_ticks(ticks), n)
    return top.orderBy(*order_desc()).select(
        seconds_text(F.col("event_time")).alias("event_time"), "symbol", "price", "partition", "offset")


def trailing_summary(ticks: DataFrame, span: str = "3 minutes", places: int = PRICE_DECIMALS,
                     anchor: int | None = None) -> DataFrame:
    """Per symbol over the trailing span: exact mean, max, min (rounded) and points, sorted by symbol."""
    recent = trailing_window(ticks, span, anchor)
    stats = price_stats(recent, ["symbol"], exact=True, count_name="points")
    return stats.select(
        "symbol", round_price(F.col("avg_price"), places).alias("avg_price"),
        round_price(F.col("max_price"), places).alias("max_price"),
        round_price(F.col("min_price"), places).alias("min_price"), "points").orderBy("symbol")


def watchlist_coverage(watchlist: DataFrame, ticks: DataFrame) -> DataFrame:
    """Every symbol of the watchlist or the history: listed?, active, distinct ticks, newest event."""
    seen = valid_ticks(ticks).groupBy("symbol").agg(
        F.count_distinct(*HISTORY_COLUMNS).alias("ticks"), F.max("event_time").alias("last_event_time"))
    listed = watchlist.select("symbol", "active", F.lit(True).alias("_listed"))
    joined = listed.join(seen, "symbol", "full_outer")
    return joined.select(
        "symbol", F.coalesce(F.col("_listed"), F.lit(False)).alias("in_watchlist"), "active",
        F.coalesce(F.col("ticks"), F.lit(0)).cast("long").alias("ticks"), "last_event_time")


def price_trend(ticks: DataFrame, partitions: int | None = None, bounded: bool = False) -> DataFrame:
    """Every distinct valid tick as a per-symbol series: symbol, event_time, price, point.

    ``point`` is the 1-based position of the tick among its symbol's ticks by
    (event_time, partition, offset). A window partitioned by symbol would put
    all of a busy symbol's ticks in one task; instead the ticks are range
    partitioned on (symbol, order), so a busy symbol spans several balanced
    partitions, and that one shuffle also brings copies together.

    ``bounded=True`` is for inputs known to be small, such as a history
    capped at a few thousand rows: a window per symbol then costs one job
    instead of the checkpoint and join.
    """
    if bounded:
        per_symbol = Window.partitionBy("symbol").orderBy(*ORDER_COLUMNS)
        return history(ticks).select("symbol", "event_time", "price", F.row_number().over(per_symbol).cast("long").alias("point"))
    rows = numbered(valid_ticks(ticks).select(*HISTORY_COLUMNS), ["symbol"], ORDER_COLUMNS, "_earlier", distinct=True, partitions=partitions)
    return rows.select("symbol", "event_time", "price", (F.col("_earlier") + 1).alias("point"))
