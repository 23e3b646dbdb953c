"""Decoders of log records: strict, lenient and clean readings, quarantine and disagreement."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from pricetape.operators import decode
from pricetape.schemas import TOPIC_RECORD_SCHEMA
from tests import brute_force

BASE = '{"symbol":"AAA","price":1.0,"event_time":"2024-01-01T00:00:01"}'
T1 = dt.datetime(2024, 1, 1, 0, 0, 1)

# Made-up payloads covering each kind of bad or unusual message.
PAYLOADS = [
    BASE,
    '{"symbol":"AAA","price":1.0,"event_time":"2024-01-01T00:00:01.250000"}',
    '{"symbol":"AAA","price":11,"event_time":"2024-01-01T00:00:01","src":"poller-1"}',
    '{"symbol":"AAA","price":"12.5","event_time":"2024-01-01T00:00:01"}',
    '{"symbol":"AAA","price":" 12.5 ","event_time":"2024-01-01T00:00:01"}',
    '{"symbol":"AAA","price":"abc","event_time":"2024-01-01T00:00:01"}',
    '{"symbol":"AAA","price":true,"event_time":"2024-01-01T00:00:01"}',
    '{"symbol":"AAA","event_time":"2024-01-01T00:00:01"}',
    '{"symbol":"AAA","price":null,"event_time":"2024-01-01T00:00:01"}',
    '{"symbol":"AAA","price":NaN,"event_time":"2024-01-01T00:00:01"}',
    '{"symbol":"AAA","price":"NaN","event_time":"2024-01-01T00:00:01"}',
    '{"symbol":"AAA","price":Infinity,"event_time":"2024-01-01T00:00:01"}',
    '{"symbol":"AAA","price":-Infinity,"event_time":"2024-01-01T00:00:01"}',
    '{"symbol":"AAA","price":"Infinity","event_time":"2024-01-01T00:00:01"}',
    '{"symbol":"","price":-1.0,"event_time":"2024-01-01T00:00:01"}',
    '{"symbol":7,"price":1.0,"event_time":"2024-01-01T00:00:01"}',
    '{"symbol":true,"price":1.0,"event_time":"2024-01-01T00:00:01"}',
    '{"symbol":{"a":1},"price":1.0,"event_time":"2024-01-01T00:00:01"}',
    '{"price":1.0,"event_time":"2024-01-01T00:00:01"}',
    '{"symbol":"AAA","price":1.0}',
    '{"symbol":"AAA","price":1.0,"event_time":"soon"}',
    '{"symbol":"AAA","price":1.0,"event_time":""}',
    '{"symbol":"AAA","price":1.0,"event_time":"10:00:00"}',
    '{"symbol":"AAA","price":1.0,"event_time":"2024-02-30T10:00:00"}',
    '{"symbol":"AAA","price":1.0,"event_time":1704067201000}',
    '{"symbol":"AAA","price":1.0,"event_time":"2024-01-01T02:00:01+02:00"}',
    '{"symbol":"AAA","price":1.0,"event_time":"2024-01-01T00:00:01Z"}',
    '{"symbol":"AAA","price":1.0,"event_time":"2024-01-01T00:00:01.1234567"}',
    "{'symbol':'AAA','price':1.0,'event_time':'2024-01-01T00:00:01'}",
    '42',
    '{oops',
    '[' + BASE + ']',
    '"text"',
    'null',
    None,
    '{"symbol":" aaa ","price":0,"event_time":"2024-01-01T00:00:01"}',
    '{"symbol":"\\uff21AA","price":9.989e-05,"event_time":"2024-01-01T00:00:01"}',
    '{"symbol":"AAA","price":1.0,"price":2.0,"event_time":"2024-01-01T00:00:01"}',
    # More than one value, or less, and numbers that only lax readers know.
    BASE + " xyz}",
    BASE + '{"a":1}',
    BASE + " ]",
    BASE + " ] }",
    BASE + ", 5 ] }",
    BASE + "," + BASE,
    BASE + "}",
    BASE + " \r\n\t",
    '{"symbol":"AAA","price":-INF,"event_time":"2024-01-01T00:00:01"}',
    '{"symbol":"AAA","price":+INF,"event_time":"2024-01-01T00:00:01"}',
    '{"symbol":"AAA","price":+Infinity,"event_time":"2024-01-01T00:00:01"}',
    '{"symbol":"+INF {\\"INF","price":1.0,"event_time":"2024-01-01T00:00:01","meta":{"a":[NaN,{"b":"}{"}]}}',
]


@pytest.fixture(scope="module")
def records(spark):
    rows = [("quotes.live", i % 3, i, dt.datetime(2024, 1, 1, 0, 1, i % 60), None if p is None else p.encode())
            for i, p in enumerate(PAYLOADS)]
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


def _same_symbol(a, b):
    if a == b:
        return True
    try:
        return float(a) == float(b)
    except (TypeError, ValueError):
        return False


def _same_price(a, b):
    if a is None or b is None:
        return a is b
    return (math.isnan(a) and math.isnan(b)) or a == b


def test_clean_matches_brute_force(records):
    got = {r["offset"]: r for r in decode.classify_records(records).select(
        "offset", "_c.symbol", "_c.price", "_c.event_time", "_c.reason").collect()}
    for i, p in enumerate(PAYLOADS):
        exp = brute_force.clean(None if p is None else p.encode())
        r = got[i]
        assert r["reason"] == exp[3], (p, r)
        if exp[3] is None:
            assert _same_symbol(r["symbol"], exp[0]) and _same_price(r["price"], exp[1]), (p, r)
            assert r["event_time"] == exp[2], (p, r)


def test_normalize_and_quarantine_account_for_every_record(records):
    kept = decode.normalize_ticks(records)
    dropped = decode.rejected_records(records)
    assert kept.count() + dropped.count() == records.count()
    assert kept.where(F.isnan("price")).count() == 0
    reasons = {r["offset"]: r["reason"] for r in dropped.collect()}
    assert reasons[PAYLOADS.index("42")] == "not_object"
    assert reasons[PAYLOADS.index("{'symbol':'AAA','price':1.0,'event_time':'2024-01-01T00:00:01'}")] == "not_object"
    assert reasons[PAYLOADS.index('{"symbol":true,"price":1.0,"event_time":"2024-01-01T00:00:01"}')] == "bad_symbol"
    assert reasons[len(PAYLOADS) - 4] == "not_object"  # the null value


def test_clean_examples(records):
    rows = {r["offset"]: r for r in decode.normalize_ticks(records).collect()}
    assert rows[0]["symbol"] == "AAA" and rows[0]["price"] == 1.0 and rows[0]["event_time"] == T1
    assert rows[3]["price"] == 12.5
    assert rows[11]["price"] == math.inf and rows[12]["price"] == -math.inf
    assert rows[14]["symbol"] == "" and rows[14]["price"] == -1.0
    assert rows[15]["symbol"] == "7"
    assert rows[25]["event_time"] == T1  # +02:00 converted to UTC
    assert 9 not in rows and 10 not in rows  # NaN, bare or quoted, is unusable


def test_lenient_matches_brute_force(records):
    got = {r["offset"]: r for r in decode.decode_lenient(records).collect()}
    for i, p in enumerate(PAYLOADS):
        exp = brute_force.lenient(None if p is None else p.encode())
        r = got[i]
        assert _same_symbol(r["symbol"], exp[0]), (p, r)
        if exp[1] is not None and r["price"] is not None and exp[1] not in ("NaN", "Infinity", "-Infinity"):
            try:
                assert float(r["price"]) == float(exp[1]), (p, r)
            except ValueError:
                assert r["price"] == exp[1], (p, r)
        else:
            assert r["price"] == exp[1], (p, r)
        assert r["event_time"] == exp[2], (p, r)


def test_strict_fixed_schema(records):
    rows = decode.decode_strict(records, keep=("offset",)).collect()
    by = {r["offset"]: r for r in rows}
    assert len(rows) == len(PAYLOADS)
    assert by[0]["price"] == 1.0 and by[0]["event_time"] == T1
    assert by[3]["price"] is None  # a quoted price does not fit the number field
    assert math.isnan(by[9]["price"]) and by[10]["price"] is None  # bare NaN is a number, "NaN" is not
    assert by[13]["price"] is None and by[11]["price"] == math.inf
    assert by[15]["symbol"] == "7"
    assert by[20]["event_time"] is None and by[23]["event_time"] is None and by[24]["event_time"] is None
    assert by[25]["event_time"] == T1
    assert by[28]["symbol"] == "AAA" and by[28]["price"] == 1.0  # single quotes are accepted here
    for i in (29, 30, 31, 32, 33, 34):
        assert (by[i]["symbol"], by[i]["price"], by[i]["event_time"]) == (None, None, None)


def test_strict_error_mode_fails_on_bad_time_string(spark, records):
    with pytest.raises(Exception, match="unparseable event_time"):
        decode.decode_strict(records, on_bad_time="error").collect()
    with pytest.raises(Exception, match="unparseable event_time"):
        decode.decode_strict(records, on_bad_time="error").count()
    fine = records.where(~F.col("offset").isin(20, 21, 22, 23))
    assert decode.decode_strict(fine, on_bad_time="error").count() == fine.count()


def test_decoder_disagreement(records):
    rows = {r["offset"]: r for r in decode.decoder_disagreement(records).collect()}
    assert 3 in rows and rows[3]["clean_kept"] and rows[3]["strict_price"] is None
    assert 0 not in rows  # both readings agree
    assert 9 in rows and not rows[9]["clean_kept"]  # NaN price counts in a window but is not kept
    assert 20 not in rows  # dropped and no strict time: no window either


def test_clean_matches_brute_force_on_table(spark, sf_small):
    recs = spark.read.parquet(f"{sf_small}/topic_records.parquet")
    got = {(r["topic"], r["partition"], r["offset"]): (r["symbol"], r["price"], r["event_time"], r["reason"])
           for r in decode.classify_records(recs).select(
               "topic", "partition", "offset", "_c.symbol", "_c.price", "_c.event_time", "_c.reason").collect()}
    for r in recs.select("topic", "partition", "offset", "value").collect():
        exp = brute_force.clean(r["value"])
        g = got[(r["topic"], r["partition"], r["offset"])]
        assert g[3] == exp[3], (r["value"], g)
        if exp[3] is None:
            assert _same_symbol(g[0], exp[0]) and g[1] == exp[1] and g[2] == exp[2], (r["value"], g)


def test_encode_round_trip(spark):
    rows = [("AAA", 1.4681e-4, dt.datetime(2024, 1, 1, 0, 0, 1, 123456), 0, 1),
            ("B\"B", math.nan, dt.datetime(2024, 1, 1), 1, 2),
            (None, math.inf, dt.datetime(2024, 1, 1, 0, 0, 0, 1), 2, 3),
            ("C", -math.inf, None, 3, 4),
            ("D", None, dt.datetime(2024, 1, 1), 4, 5),
            ("E", 47019.68421324, dt.datetime(2024, 1, 1, 23, 59, 59, 999999), 5, 6)]
    ticks = spark.createDataFrame(rows, "symbol string, price double, event_time timestamp, partition int, offset long")
    msgs = decode.encode_tick_messages(ticks)
    back = decode.decode_strict(msgs.withColumn("topic", F.lit("t")), keep=("offset",)).collect()
    by = {r["offset"]: r for r in back}
    for s, p, t, _, o in rows:
        r = by[o]
        assert r["symbol"] == s and r["event_time"] == t
        assert _same_price(r["price"], p)
    texts = [bytes(r["value"]).decode() for r in msgs.collect()]
    assert any('"price":NaN' in t for t in texts) and any('"price":-Infinity' in t for t in texts)
    assert all('"event_time":"' not in t or t.split('"event_time":"')[1][26] == '"' for t in texts)
