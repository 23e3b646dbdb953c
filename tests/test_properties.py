"""Properties: the cleaner agrees with a brute-force reader on generated messages; views do not
depend on how the input is partitioned; deduplication is idempotent."""

from __future__ import annotations

import datetime as dt
import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pricetape.operators import decode, views
from pricetape.operators import history as hist
from pricetape.schemas import TOPIC_RECORD_SCHEMA
from tests import brute_force
from tests.oracle import same_rows

# Generated message fields: well-formed values and the kinds of junk a log carries.
_text = st.text(alphabet="AbZ Ä/1", max_size=6)
_number = st.one_of(st.integers(-10**6, 10**6), st.floats(allow_nan=True, allow_infinity=True, width=64))
_price_text = st.sampled_from(["12.5", " 7 ", "1e3", "abc", "", "NaN", "Infinity", "-inf", "1,5", ".5", "5."])
_time_text = st.one_of(
    st.datetimes(min_value=dt.datetime(2020, 1, 1), max_value=dt.datetime(2030, 1, 1)).map(lambda d: d.isoformat()),
    st.sampled_from(["soon", "", "10:00:00", "2024-02-30T10:00:00", "2024-01-01T00:00:01Z",
                     "2024-01-01T02:00:01+02:00", "2024-01-01T00:00:01.123456789"]))
_field = st.one_of(st.none(), st.booleans(), _number, _text)
_payload = st.fixed_dictionaries({}, optional={
    "symbol": st.one_of(_text, _field),
    "price": st.one_of(_number, _price_text, _field),
    "event_time": st.one_of(_time_text, _field),
    "src": _field,
})


def _encode(p) -> bytes:
    return json.dumps(p, allow_nan=True).encode()


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(_payload, min_size=150, max_size=150))
def test_cleaner_matches_brute_force_on_generated_messages(spark, payloads):
    rows = [("t", 0, i, dt.datetime(2024, 1, 1), _encode(p)) for i, p in enumerate(payloads)]
    got = {r["offset"]: r for r in decode.classify_records(spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)).select(
        "offset", "_c.symbol", "_c.price", "_c.event_time", "_c.reason").collect()}
    for i, p in enumerate(payloads):
        exp = brute_force.clean(_encode(p))
        g = got[i]
        assert g["reason"] == exp[3], (p, g)
        if exp[3] is None:
            assert g["event_time"] == exp[2], (p, g)
            assert g["price"] == exp[1] or (math.isinf(g["price"]) and g["price"] == exp[1]), (p, g)
            assert g["symbol"] == exp[0] or float(g["symbol"]) == float(exp[0]), (p, g)


def _ticks(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [("S%d" % (i % 5), float(i % 17) / 3, t0 + dt.timedelta(seconds=(i * 7) % 900), i % 3, i)
            for i in range(600)]
    rows += rows[:50] + [(None, 1.0, t0, 9, 9999), ("S1", float("nan"), t0, 9, 9998)]
    return spark.createDataFrame(rows, "symbol string, price double, event_time timestamp, partition int, offset long")


def test_views_do_not_depend_on_partitioning(spark):
    base = _ticks(spark)
    for view in (views.kpis, views.latest_snapshot, views.trailing_summary, views.stale_symbols,
                 lambda d: views.live_tape(d, 25), lambda d: hist.cap_history(d, 30), views.price_trend):
        a = [tuple(r) for r in view(base.coalesce(1)).collect()]
        b = [tuple(r) for r in view(base.repartition(7)).collect()]
        assert same_rows(a, b, rel=0.0)


def test_dedup_is_idempotent(spark):
    d = hist.dedup_ticks(_ticks(spark))
    assert same_rows([tuple(r) for r in hist.dedup_ticks(d).collect()], [tuple(r) for r in d.collect()], rel=0.0)
