"""Dashboard views over a small history: dedup, cap, selection, trailing windows and ranking."""

from __future__ import annotations

import datetime as dt

import pytest

from pricetape.operators import history as hist
from pricetape.operators import views

T0 = dt.datetime(2024, 1, 1)


def at(m=0, s=0, us=0):
    return T0 + dt.timedelta(minutes=m, seconds=s, microseconds=us)


# Rows 1-9: outside the summary, a microsecond outside, on the 3-minute bound, a redelivery,
# the same tick at a new offset, on the 1-minute bound, a time tie (loses, wins), a stale symbol.
ROWS = [
    ("AAA", 1.0, at(0), 0, 0),
    ("BBB", 10.0, at(0, 59, 999999), 1, 0),
    ("AAA", 2.0, at(1), 0, 1),
    ("AAA", 2.0, at(1), 0, 1),
    ("AAA", 2.0, at(1), 0, 2),
    ("BBB", 20.0, at(3), 1, 1),
    ("AAA", 4.0, at(4), 0, 3),
    ("AAA", 8.0, at(4), 1, 2),
    ("CCC", 7.0, at(0, 30), 0, 4),
]
SCHEMA = "symbol string, price double, event_time timestamp, partition int, offset long"


@pytest.fixture(scope="module")
def ticks(spark):
    # Odd rows as well: nulls and NaN are not part of the history.
    odd = [(None, 1.0, at(5), 2, 9), ("DDD", None, at(5), 2, 10), ("DDD", float("nan"), at(5), 2, 11),
           ("DDD", 1.0, None, 2, 12)]
    return spark.createDataFrame(ROWS + odd, SCHEMA).repartition(3)


def kpis(df):
    r = views.kpis(df).first()
    return r["total_events"], r["tracked_symbols"], r["last_event_time"], r["events_last_minute"]


def summary(df):
    return [(r["symbol"], r["avg_price"], r["max_price"], r["min_price"], r["points"])
            for r in views.trailing_summary(df).collect()]


def snapshot(df):
    return [(r["symbol"], r["price"]) for r in views.latest_snapshot(df).collect()]


def tape(df, n=3):
    return [(r["symbol"], r["price"], r["offset"]) for r in views.live_tape(df, n).collect()]


def test_no_selection(ticks):
    assert kpis(ticks) == (8, 3, at(4), 3)
    assert summary(ticks) == [("AAA", 4.0, 8.0, 2.0, 4), ("BBB", 20.0, 20.0, 20.0, 1)]
    assert snapshot(ticks) == [("AAA", 8.0), ("BBB", 20.0), ("CCC", 7.0)]
    assert tape(ticks) == [("AAA", 8.0, 2), ("AAA", 4.0, 3), ("BBB", 20.0, 1)]
    assert [r["symbol"] for r in views.symbol_list(ticks).collect()] == ["AAA", "BBB", "CCC"]


def test_select_one_symbol(ticks):
    sel = views.filter_symbols(ticks, ["BBB"])
    assert kpis(sel) == (2, 1, at(3), 1)
    assert summary(sel) == [("BBB", 15.0, 20.0, 10.0, 2)]
    assert snapshot(sel) == [("BBB", 20.0)]
    assert tape(sel) == [("BBB", 20.0, 1), ("BBB", 10.0, 0)]


def test_cap_before_selection(ticks):
    capped = hist.cap_history(ticks, 3)
    assert kpis(capped) == (3, 2, at(4), 3)
    assert summary(capped) == [("AAA", 6.0, 8.0, 4.0, 2), ("BBB", 20.0, 20.0, 20.0, 1)]
    assert snapshot(capped) == [("AAA", 8.0), ("BBB", 20.0)]
    sel = views.filter_symbols(capped, ["BBB"])
    assert kpis(sel) == (1, 1, at(3), 1)


def test_empty_history(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert kpis(empty) == (0, 0, None, 0)
    assert summary(empty) == [] and snapshot(empty) == [] and tape(empty) == []
    assert views.trailing_window(empty).count() == 0


def test_empty_selection_keeps_everything(spark, ticks):
    none_active = spark.createDataFrame([], "symbol string")
    assert views.filter_symbols(ticks, none_active).count() == ticks.count()
    assert views.filter_symbols(ticks, []).count() == ticks.count()
    exact_text = spark.createDataFrame([("bbb",), ("BBB ",)], "symbol string")
    assert views.filter_symbols(ticks, exact_text).count() == 0


def test_trend_numbers_each_symbol_in_order(ticks):
    rows = views.price_trend(ticks, partitions=4).collect()
    got = sorted((r["symbol"], r["point"], r["event_time"], r["price"]) for r in rows)
    assert got == [("AAA", 1, at(0), 1.0), ("AAA", 2, at(1), 2.0), ("AAA", 3, at(1), 2.0),
                   ("AAA", 4, at(4), 4.0), ("AAA", 5, at(4), 8.0),
                   ("BBB", 1, at(0, 59, 999999), 10.0), ("BBB", 2, at(3), 20.0), ("CCC", 1, at(0, 30), 7.0)]


def test_trend_splits_a_busy_symbol_over_partitions(spark):
    rows = [("HOT", float(i), T0 + dt.timedelta(seconds=i), i % 4, i) for i in range(3000)]
    rows += [("COLD", 1.0, T0 + dt.timedelta(seconds=i), 9, i) for i in range(5)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = views.price_trend(df, partitions=6).where("symbol = 'HOT'").collect()
    assert sorted(r["point"] for r in got) == list(range(1, 3001))
    assert all(r["point"] == int(r["price"]) + 1 for r in got)


def test_stale_symbols(ticks):
    rows = views.stale_symbols(ticks).collect()
    got = sorted((r["symbol"], r["last_price"], r["behind_seconds"]) for r in rows)
    assert got == [("CCC", 7.0, 210.0)]


def test_dedup_keeps_nulls_and_new_offsets(ticks):
    d = hist.dedup_ticks(ticks)
    assert d.count() == ticks.count() - 1
    assert hist.dedup_ticks(d).count() == d.count()


def test_trailing_window_is_inclusive(ticks):
    got = sorted(r["offset"] for r in views.trailing_window(ticks, "3 minutes").collect() if r["symbol"] == "AAA")
    assert got == [1, 2, 2, 3]


def test_two_round_top_k_equals_one_round(spark):
    rows = [("S%d" % (i % 7), float(i), T0 + dt.timedelta(seconds=i % 500), i % 5, i) for i in range(4000)]
    df = spark.createDataFrame(rows + rows[:300], SCHEMA).repartition(40)
    one = sorted(map(tuple, hist.newest(df, 50, fan_in=1).collect()))
    two = sorted(map(tuple, hist.newest(df, 50, fan_in=400).collect()))
    assert one == two and len(one) == 50
    per = hist.newest(df.withColumn("topic", (df["partition"] % 2).cast("string")), 20, groups=("topic",), fan_in=400)
    assert sorted(r["topic"] for r in per.groupBy("topic").count().collect()) == ["0", "1"]
    assert all(r["count"] == 20 for r in per.groupBy("topic").count().collect())


def test_bounded_trend_equals_partitioned_trend(ticks):
    a = sorted(map(tuple, views.price_trend(ticks, partitions=3).collect()))
    b = sorted(map(tuple, views.price_trend(ticks, bounded=True).collect()))
    assert a == b
