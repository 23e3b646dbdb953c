"""Captured quote responses: which become ticks, why the rest fail, and the published messages."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from pricetape.operators import decode, quotes
from pricetape.plans import quotes as quote_plans
from pricetape.schemas import QUOTE_RESPONSE_SCHEMA
from tests.oracle import same_rows

T = dt.datetime(2024, 1, 1, 0, 0, 5, 123456)

# Made-up responses of a price service, one of each kind of failure.
RESPONSES = [
    ("AAA", 200, '{"symbol":"AAA","price":"101.50000000"}', T),
    ("BBB", 200, '{"symbol":"BBB","price":2}', T),
    ("AAA", 429, '{"symbol":"AAA","price":"1"}', T),
    ("AAA", None, None, T),
    ("AAA", 200, "{}", T),
    ("AAA", 200, "<html>", T),
    ("AAA", 200, '{"symbol":"AAA"}', T),
    ("AAA", 200, '{"symbol":"AAA","price":"n/a"}', T),
    ("AAA", 200, '{"symbol":" aaa ","price":" NaN "}', T),
    ("AAA", 200, '{"price":"3","symbol":"AAA","closeTime":1}', T),
    ("AAA", 200, '{"symbol":"AAA","price":"1,5"}', T),
    ("AAA", 200, '{"symbol":7,"price":"1"}', T),
    ("AAA", 503, "<!DOCTYPE html><html></html>", T),
    ("AAA", 200, '{"symbol":"AAA","price":"-infinity"}', T),
    ("AAA", 200, '[{"symbol":"AAA","price":"1"}]', T),
    ("AAA", 200, '{"symbol":"AAA","price":""}', T),
]


def frame(spark):
    return spark.createDataFrame(RESPONSES, QUOTE_RESPONSE_SCHEMA)


def test_ticks_and_failures(spark):
    df = frame(spark)
    ticks = [(r["symbol"], r["price"]) for r in quotes.quotes_to_ticks(df).collect()]
    assert ticks[:2] == [("AAA", 101.5), ("BBB", 2.0)]
    assert ticks[2][0] == " aaa " and math.isnan(ticks[2][1])
    assert ticks[3:] == [("AAA", 3.0), ("AAA", -math.inf)]
    reasons = [r["reason"] for r in quotes.quote_failures(df).collect()]
    assert reasons == ["http_error", "transport_error", "no_symbol", "not_json", "bad_price", "bad_price",
                       "bad_price", "no_symbol", "http_error", "not_json", "bad_price"]
    kept = quotes.drop_failed_quotes(df).count()
    assert kept + len(reasons) == len(RESPONSES)


def test_fetch_health_law(spark):
    rows = quotes.quote_fetch_health(frame(spark)).collect()
    for r in rows:
        assert r["ticks"] + r["transport_errors"] + r["http_errors"] + r["bad_bodies"] == r["requests"]
    aaa = [r for r in rows if r["requested_symbol"] == "AAA"][0]
    assert aaa["last_tick_at"] == T and aaa["http_errors"] == 2 and aaa["transport_errors"] == 1


def test_published_messages_read_back_exactly(spark, sf_small):
    published = quote_plans.quote_ingest(spark, sf_small)
    for r in published.select("value").collect():
        text = bytes(r["value"]).decode("utf-8")
        assert text.startswith("{") and '"event_time":"' in text
    strict = decode.decode_strict(published.select(F.lit("t").alias("topic"), "value"))
    assert same_rows([tuple(r) for r in strict.collect()],
                     [tuple(r) for r in published.select("symbol", "price", "event_time").collect()], rel=0.0)
    assert published.count() == quote_plans.quotes_to_ticks(spark, sf_small).count()
