"""Trailing views on a host whose own clock is not in UTC."""

from __future__ import annotations

import datetime as dt
import time

from pricetape.operators import views


def test_the_repeated_autumn_hour_does_not_move_the_last_minute(spark, monkeypatch):
    # 05:30 and 06:30 UTC are both 01:30 in New York on that day.
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        rows = [("AAA", 1.0, stamp, 0, i) for i, stamp in enumerate(("2024-11-03 05:30:00", "2024-11-03 06:30:00"))]
        ticks = spark.createDataFrame(rows, "symbol string, price double, event_time string, partition int, offset long")
        ticks = ticks.withColumn("event_time", ticks["event_time"].cast("timestamp"))
        assert views.kpis(ticks).first()["events_last_minute"] == 1
        assert views.trailing_window(ticks).count() == 1
        assert views.trailing_summary(ticks).count() == 1
        assert views.stale_symbols(ticks).count() == 0
    finally:
        monkeypatch.undo()
        time.tzset()


def test_text_after_an_object_and_a_bare_plus_infinity_are_no_json(spark):
    from pricetape.functions.json_codec import clean_fields, strict_fields

    # Messages made up for the test; only the first two are whole.
    good = '{"symbol": "A", "price": 1.5, "event_time": "2026-03-02T10:00:01"}'
    rows = [good, good + " \n", good + " xyz", good.replace("1.5", "+Infinity")]
    texts = spark.createDataFrame([(t,) for t in rows], "t string")
    for fields in (strict_fields, clean_fields):
        got = [r[0] for r in texts.select(fields(texts["t"]).getField("symbol")).collect()]
        assert got == ["A", "A", None, None], fields


def test_a_time_with_a_line_end_is_no_time(spark):
    from pricetape.functions.parsing import iso_event_time

    times = spark.createDataFrame([("2026-03-02T10:00:01Z\n",), ("2026-03-02T10:00:01\n",), ("2026-03-02T10:00:01Z",)], "t string")
    got = [r[0] for r in times.select(iso_event_time(times["t"])).collect()]
    assert got[:2] == [None, None] and isinstance(got[2], dt.datetime)
