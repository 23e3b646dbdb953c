"""Price history of symbols: candles, outliers, comparison with quotes, hourly returns, correlation and risk.

All take clean ticks (symbol, price, event_time, partition, offset), which may hold
redelivered copies. A symbol's ticks follow each other by (event_time, partition, offset).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetape.functions.formatting import seconds_between
from pricetape.operators.ordered import numbered, running_before
from pricetape.schemas import HISTORY_COLUMNS, LOG_KEY, ORDER_COLUMNS
from pricetape.session import checkpointed

# Symbols whose series one task holds on each side of a block of pairs.
SYMBOLS_TOGETHER = 500
# Ticks before and after a tick that tell what price to expect, and ticks of a symbol that one task judges.
AROUND, TICKS_TOGETHER = 10, 100_000


def positive(price: Column) -> Column:
    """Whether a price is a finite number above 0."""
    return (price > 0) & (price < float("inf"))


# ---------------------------------------------------------------- candles


def _bucket(time: Column, size: str) -> Column:
    """The start of the half-open interval of length ``size`` since 1970 that holds ``time``."""
    return F.window(time, size).getField("start")


def minute_candles(ticks: DataFrame, size: str = "1 minute") -> DataFrame:
    """Candles in a form that can be merged: candle_start, symbol, first and last tick, high, low and ticks.

    Partial results are merged before and after the shuffle, so a busy symbol's ticks
    don't meet in one task; redelivered copies are counted once.
    """
    tick = F.struct(*ORDER_COLUMNS, "price")
    return ticks.groupBy(_bucket(F.col("event_time"), size).alias("candle_start"), "symbol").agg(
        F.min(tick).alias("first"), F.max(tick).alias("last"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.count_distinct(*LOG_KEY).alias("ticks"))


def merge_candles(candles: DataFrame, size: str) -> DataFrame:
    """Larger candles, each from the smaller ones within it."""
    return candles.groupBy(_bucket(F.col("candle_start"), size).alias("candle_start"), "symbol").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("high").alias("high"), F.min("low").alias("low"), F.sum("ticks").alias("ticks"))


def candle_prices(candles: DataFrame, size: str) -> DataFrame:
    return candles.select(F.lit(size).alias("size"), "candle_start", "symbol", F.col("first.price").alias("open_price"), F.col("high").alias("high_price"),
                          F.col("low").alias("low_price"), F.col("last.price").alias("close_price"), "ticks")


# ---------------------------------------------------------------- outliers


def expected_prices(prices: np.ndarray, around: int = AROUND) -> tuple[np.ndarray, np.ndarray]:
    """For each price of a series: the median of the finite prices around it, its own included, and their spread.

    The spread is 1.4826 times the median distance from that median, which estimates
    the standard deviation of normal noise but is not moved by a few wild values.
    """
    padded = np.pad(np.where(np.isfinite(prices), prices, np.nan), around, constant_values=np.nan)
    near = np.sort(np.lib.stride_tricks.sliding_window_view(padded, 2 * around + 1), axis=1)
    # Missing values are sorted to the end.
    count, row = np.isfinite(near).sum(axis=1), np.arange(len(near))

    def middle(values: np.ndarray) -> np.ndarray:
        low, high = values[row, np.maximum(count - 1, 0) // 2], values[row, count // 2 if values.shape[1] > 1 else 0]
        return np.where(count % 2 == 1, low, low / 2 + high / 2)

    expected = middle(near)
    return expected, 1.4826 * middle(np.sort(np.abs(near - expected[:, None]), axis=1))


def judge_prices(ticks: DataFrame, around: int = AROUND, together: int = TICKS_TOGETHER) -> DataFrame:
    """Every distinct tick with its ``expected_price`` and whether it is an ``outlier``.

    An outlier is infinite or lies more than three spreads from what the ``around`` ticks
    before and after it let expect. A symbol's series is cut in runs of ``together`` ticks;
    each run also gets the few ticks beside it, so a busy symbol is judged by many tasks.
    """
    rows = numbered(ticks.select(*HISTORY_COLUMNS), ["symbol"], ORDER_COLUMNS, "number", distinct=True)
    run, place = F.floor(F.col("number") / together), F.col("number") % together
    runs = F.array(run, F.when((place < around) & (run > 0), run - 1), F.when(place >= together - around, run + 1))
    dealt = rows.withColumn("run", F.explode(F.array_compact(runs)))

    def judge(key: tuple, own: pa.Table) -> pa.Table:
        own = own.sort_by("number")
        prices, number = own.column("price").to_numpy(), own.column("number").to_numpy()
        expected, spread = expected_prices(prices, around)
        with np.errstate(invalid="ignore"):
            outlier = np.isinf(prices) | (np.abs(prices - expected) > 3 * spread)
        judged = own.select(list(HISTORY_COLUMNS)).append_column("expected_price", pa.array(expected, from_pandas=True)).append_column("outlier", pa.array(outlier))
        return judged.filter(pa.array(number // together == key[1].as_py()))

    return dealt.groupBy("symbol", "run").applyInArrow(
        judge, "symbol string, price double, event_time timestamp, partition int, offset long, expected_price double, outlier boolean")


# ---------------------------------------------------------------- quotes against the log


def quote_price_check(quotes: DataFrame, ticks: DataFrame) -> DataFrame:
    """Per symbol, how far its quotes lie from the newest log tick at their time, and how old that tick was.

    Each quote meets the last tick at or before it. Quotes and ticks lie in one order
    over range partitions, and the newest tick so far is carried along, also from one
    partition to the next; so a busy symbol is split, and nothing is compared pair by pair.
    """
    tick = F.struct(*ORDER_COLUMNS, "price")
    # Stored, as sorting into ranges reads both twice and decoding them costs most.
    quotes, ticks = checkpointed(quotes.select("symbol", "event_time", "price")), checkpointed(ticks.select(*HISTORY_COLUMNS))
    known = ticks.where(positive(F.col("price"))).select("symbol", "event_time", F.lit(0).alias("is_quote"), F.lit(None).cast("double").alias("price"), tick.alias("tick"))
    asked = quotes.where(positive(F.col("price"))).select("symbol", "event_time", F.lit(1).alias("is_quote"), "price")
    rows = running_before(known.unionByName(asked, allowMissingColumns=True), ["symbol"], ["event_time", "is_quote"], "tick", "max", "newest")
    deviation = F.abs(F.col("price") - F.col("newest.price")) / F.col("newest.price")
    return rows.where("is_quote = 1").groupBy("symbol").agg(
        F.count("*").alias("quotes"), F.count("newest").alias("matched"), F.avg(deviation).alias("mean_deviation"), F.max(deviation).alias("max_deviation"),
        F.max(seconds_between(F.col("event_time"), F.col("newest.event_time"))).alias("max_age_seconds"))


# ---------------------------------------------------------------- hourly returns


def hourly_prices(ticks: DataFrame) -> DataFrame:
    """Each symbol's newest price in the hours in which it ticked: symbol, hours (how many, over all symbols) and prices.

    Hours in which no symbol has a tick are skipped; the others are numbered from 0.
    ``prices`` holds (hour, price) in order.
    """
    hourly = ticks.where(positive(F.col("price"))).groupBy(F.date_trunc("hour", "event_time").alias("hour"), "symbol").agg(
        F.max(F.struct(*ORDER_COLUMNS, "price")).alias("last"))
    # One row for each hour of the log.
    numbers = hourly.select("hour").distinct().select("hour", (F.row_number().over(Window.orderBy("hour")) - 1).alias("number"),
                                                      F.count("*").over(Window.partitionBy()).alias("hours"))
    return hourly.join(numbers, "hour").groupBy("symbol").agg(
        F.first("hours").alias("hours"), F.sort_array(F.collect_list(F.struct("number", F.col("last.price").alias("price")))).alias("prices"))


def returns_of(series: list[list[dict]], hours: int) -> tuple[np.ndarray, np.ndarray]:
    """The hourly returns of each series of (hour, price), and the first hour that has one. A silent symbol keeps its price."""
    prices = np.full((len(series), hours), np.nan)
    starts = np.array([points[0]["number"] for points in series], int)
    for row, points in zip(prices, series, strict=True):
        at = np.array([p["number"] for p in points])
        row[at[0]:] = np.repeat([p["price"] for p in points], np.diff(np.append(at, hours)))
    return prices[:, 1:] / prices[:, :-1] - 1, starts


def correlations(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Pearson's coefficient of every row of ``one`` with every row of ``other``; NaN where a row's values are all equal."""
    scaled = []
    for rows in (one, other):
        # Scaled by the largest first, as squares of very large or small values leave the range of floats.
        off = rows - rows.mean(axis=1, keepdims=True)
        off /= np.maximum(np.abs(off).max(axis=1, keepdims=True), np.finfo(float).tiny)
        off /= np.maximum(np.linalg.norm(off, axis=1, keepdims=True), np.finfo(float).tiny)
        off[rows.max(axis=1) == rows.min(axis=1)] = np.nan
        scaled.append(off)
    return np.clip(scaled[0] @ scaled[1].T, -1, 1)


def price_correlation(ticks: DataFrame, together: int = SYMBOLS_TOGETHER) -> DataFrame:
    """Correlation of hourly returns for every pair of symbols over the hours in which both have one.

    Symbols are dealt in blocks. For each two blocks, one task has their series and
    multiplies them as matrices. A pair has no row where a symbol's returns are all equal.
    """
    series = checkpointed(hourly_prices(ticks))
    blocks = max(1, -(-series.count() // together))
    dealt = series.withColumn("block", F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int"))
    pairs = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        "*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def correlate(rows: pa.Table) -> pa.Table:
        names, block = np.array(rows.column("symbol").to_pylist(), object), rows.column("block").to_numpy()
        returns, starts = returns_of(rows.column("prices").to_pylist(), rows.column("hours")[0].as_py())
        found = []
        left, right = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
        # Pairs that begin together share their hours.
        for start in np.unique(starts[starts < returns.shape[1]]):
            a, b = left[starts[left] <= start], right[starts[right] <= start]
            table = correlations(returns[a, start:], returns[b, start:]) if len(a) and len(b) else np.zeros((len(a), len(b)))
            begin_now = np.maximum(starts[a][:, None], starts[b]) == start
            for i, j in np.argwhere(begin_now & ~np.isnan(table)):
                x, y = a[i], b[j]
                if names[x] < names[y] or block[x] != block[y]:
                    found.append((*sorted((names[x], names[y])), returns.shape[1] - start, table[i, j]))
        columns = zip(*found, strict=True) if found else ((),) * 4
        return pa.table([pa.array(c, kind) for c, kind in zip(columns, (pa.string(), pa.string(), pa.int64(), pa.float64()), strict=True)],
                        names=["symbol_a", "symbol_b", "hours", "correlation"])

    return pairs.groupBy("low", "high").applyInArrow(correlate, "symbol_a string, symbol_b string, hours long, correlation double")


def price_risk(ticks: DataFrame) -> DataFrame:
    """Per symbol: how much its hourly returns vary, and its deepest fall from an earlier peak, with the times of both.

    The highest price so far is carried along over range partitions, so a busy symbol is split.
    """
    # Stored, as it is read three times and decoding it costs most.
    ticks = checkpointed(ticks.select(*HISTORY_COLUMNS))

    def vary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count, spread = [], []
            for points, hours in zip(batch.column("prices").to_pylist(), batch.column("hours").to_pylist(), strict=True):
                returns, starts = returns_of([points], hours)
                own = returns[0, starts[0]:]
                count.append(len(own))
                spread.append(float(own.std(ddof=1)) if len(own) > 1 else None)
            yield pa.RecordBatch.from_arrays([batch.column("symbol"), pa.array(count, pa.int64()), pa.array(spread, pa.float64())],
                                             names=["symbol", "returns", "volatility"])

    varied = hourly_prices(ticks).select("symbol", "hours", "prices").mapInArrow(vary, "symbol string, returns long, volatility double")
    # Of equal prices the earliest is the peak, and of equal falls the one that ends first.
    early = [(-F.unix_micros("event_time")).alias("time"), (-F.col("partition")).alias("partition"), (-F.col("offset")).alias("offset")]
    rows = ticks.where(positive(F.col("price"))).select("symbol", *ORDER_COLUMNS, F.struct("price", *early).alias("tick"))
    falls = running_before(rows, ["symbol"], ORDER_COLUMNS, "tick", "max", "peak").where("tick.price < peak.price").select(
        "symbol", F.struct(((F.col("peak.price") - F.col("tick.price")) / F.col("peak.price")).alias("fall"), F.struct("tick.time", "tick.partition", "tick.offset").alias("end"),
                           F.col("peak.time").alias("begin")).alias("fall"))
    deepest = falls.groupBy("symbol").agg(F.max("fall").alias("fall"))
    return varied.join(deepest, "symbol", "left").select(
        "symbol", "returns", "volatility", F.coalesce("fall.fall", F.lit(0.0)).alias("max_drawdown"),
        F.timestamp_micros(-F.col("fall.begin")).alias("peak_time"), F.timestamp_micros(-F.col("fall.end.time")).alias("trough_time"))
