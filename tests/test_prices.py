"""Candles, quotes against the log, correlation and risk, each against brute force over small and real logs."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from itertools import combinations
from statistics import correlation, median, stdev

import pytest
from pricetape.operators import prices
from pricetape.plans import quotes
from pricetape.plans import prices as jobs
from pricetape.schemas import HISTORY_SCHEMA
from tests.oracle import same_rows

START = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def ticks():
    """Made-up ticks: a busy symbol, ties in time, copies, odd prices, silent hours, a constant symbol and a single tick."""
    rng = random.Random(8)
    rows = []
    for i in range(600):
        symbol = rng.choice(["BUSY", "BUSY", "busy ", "B", ""])
        time = START + dt.timedelta(minutes=rng.choice([rng.randrange(300), rng.randrange(2000)]))
        rows.append((symbol, rng.choice([1.5, 2.5, 100.0 + rng.random(), -1.0, 0.0, math.inf]), time, i % 3, i))
    rows += [("FLAT", 7.0, START + dt.timedelta(hours=h), 0, 1000 + h) for h in range(0, 30, 3)]
    rows += [("ONE", 3.0, START + dt.timedelta(hours=32), 1, 2000)]
    return rows + rows[:50]


def in_order(rows):
    return sorted(set(rows), key=lambda r: r[2:])


def test_candles_equal_brute_force_at_every_size(spark, ticks):
    minutes = prices.minute_candles(spark.createDataFrame(ticks, HISTORY_SCHEMA))
    hours = prices.merge_candles(minutes, "1 hour")
    for size, seconds, candles in (("1 minute", 60, minutes), ("1 hour", 3600, hours), ("1 day", 86400, prices.merge_candles(hours, "1 day"))):
        expected = defaultdict(list)
        for symbol, price, time, *_ in in_order(ticks):
            expected[dt.datetime(1970, 1, 1) + (time - dt.datetime(1970, 1, 1)) // dt.timedelta(seconds=seconds) * dt.timedelta(seconds=seconds), symbol].append(price)
        found = [tuple(r) for r in prices.candle_prices(candles, size).collect()]
        assert same_rows(found, [(size, *key, p[0], max(p), min(p), p[-1], len(p)) for key, p in expected.items()], rel=0)


def test_stored_candles_are_replaced(spark, sf_small, scratch):
    first = jobs.price_candles(spark, sf_small, scratch)
    again = jobs.price_candles(spark, sf_small, scratch)
    assert again.count() == first.count() > 0 and same_rows([tuple(r) for r in first.collect()], [tuple(r) for r in again.collect()], rel=0)


@pytest.mark.parametrize("together", [25, 100_000])
def test_outliers_equal_brute_force(spark, ticks, together):
    series, expected = defaultdict(list), []
    for r in in_order(ticks):
        series[r[0]].append(r)
    for own in series.values():
        for i, r in enumerate(own):
            near = [x[1] for x in own[max(0, i - 10):i + 11] if math.isfinite(x[1])]
            middle = median(near) if near else None
            if math.isinf(r[1]) or abs(r[1] - middle) > 3 * 1.4826 * median(abs(x - middle) for x in near):
                expected.append((*r, middle))
    found = prices.judge_prices(spark.createDataFrame(ticks, HISTORY_SCHEMA), together=together)
    assert found.count() == sum(map(len, series.values()))
    assert len(expected) > 50 and same_rows([tuple(r) for r in found.where("outlier").drop("outlier").collect()], expected)


def brute_force_check(asked, ticks):
    known, found = defaultdict(list), defaultdict(list)
    usable = lambda price: 0 < price < math.inf
    for r in in_order(r for r in ticks if usable(r[1])):
        known[r[0]].append(r)
    for symbol, price, time in asked:
        if usable(price):
            match = [r for r in known[symbol] if r[2] <= time][-1:]
            found[symbol].append(match and (abs(price - match[0][1]) / match[0][1], (time - match[0][2]).total_seconds()))
    rows = []
    for symbol, own in found.items():
        far, age = zip(*filter(None, own), strict=True) if any(own) else ((), ())
        rows.append((symbol, len(own), len(far), sum(far) / len(far) if far else None, max(far, default=None), max(age, default=None)))
    return rows


def test_quotes_meet_the_newest_tick_before_them(spark, ticks):
    rng = random.Random(9)
    asked = [(rng.choice(["BUSY", "B", "ONE", "new"]), rng.choice([1.0, 99.0, math.nan, 0.0]), START + dt.timedelta(minutes=rng.randrange(-5, 2000))) for _ in range(300)]
    asked += asked[:20]
    found = prices.quote_price_check(spark.createDataFrame(asked, "symbol string, price double, event_time timestamp"), spark.createDataFrame(ticks, HISTORY_SCHEMA))
    assert same_rows([tuple(r) for r in found.collect()], brute_force_check(asked, ticks))


def plain_returns(ticks):
    """Hour by hour, each symbol's return or None."""
    usable = [r for r in in_order(ticks) if 0 < r[1] < math.inf]
    hours = sorted({r[2].replace(minute=0, second=0, microsecond=0) for r in usable})
    newest, series = {}, defaultdict(list)
    for number, hour in enumerate(hours):
        before = dict(newest)
        newest |= {r[0]: r[1] for r in usable if hour <= r[2] < hour + dt.timedelta(hours=1)}
        for symbol, price in newest.items():
            series[symbol] += [None] * (number - len(series[symbol])) + [price / before[symbol] - 1 if symbol in before else None]
    return series


@pytest.mark.parametrize("together", [2, 500])
def test_correlation_equals_brute_force(spark, ticks, together):
    expected = []
    for (a, x), (b, y) in combinations(sorted(plain_returns(ticks).items()), 2):
        both = [(p, q) for p, q in zip(x, y, strict=True) if p is not None and q is not None]
        if both and all(len(set(values)) > 1 for values in zip(*both, strict=True)):
            expected.append((a, b, len(both), correlation(*zip(*both, strict=True))))
    found = prices.price_correlation(spark.createDataFrame(ticks, HISTORY_SCHEMA), together)
    assert len(expected) == 6 and same_rows([tuple(r) for r in found.collect()], expected)


def test_risk_equals_brute_force(spark, ticks):
    expected = []
    for symbol, own in plain_returns(ticks).items():
        own = [x for x in own if x is not None]
        deepest, peak = (0.0, None, None), None
        for _, price, time, *_ in (r for r in in_order(ticks) if r[0] == symbol and 0 < r[1] < math.inf):
            if peak and (peak[0] - price) / peak[0] > deepest[0]:
                deepest = (peak[0] - price) / peak[0], peak[1], time
            if not peak or price > peak[0]:
                peak = price, time
        expected.append((symbol, len(own), stdev(own) if len(own) > 1 else None, *deepest))
    assert same_rows([tuple(r) for r in prices.price_risk(spark.createDataFrame(ticks, HISTORY_SCHEMA)).collect()], expected)


def test_an_empty_log_gives_no_rows(spark):
    none = spark.createDataFrame([], HISTORY_SCHEMA)
    for job in (prices.minute_candles, prices.price_correlation, prices.price_risk, lambda t: prices.quote_price_check(t, t)):
        assert job(none).collect() == []
