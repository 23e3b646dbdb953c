"""The folder log as its consumers see it, and the whole feed over captured quotes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricetape.plans import quotes, streams
from tests.oracle import same_rows


def messages(spark, low, high):
    rows = [(f"{i}".encode(), dt.datetime(2024, 1, 1) + dt.timedelta(seconds=i)) for i in range(low, high)]
    return spark.createDataFrame(rows, "value binary, event_time timestamp").repartition(5)


def test_the_feed_gives_what_the_batch_jobs_give(spark, sf_small, scratch):
    found = streams.feed_replay(spark, sf_small, scratch)
    ticks = quotes.quotes_to_ticks(spark, sf_small).groupBy("symbol").agg(
        F.count("*").alias("messages"), F.count_if(~F.isnan("price")).alias("clean"), F.max("event_time").alias("last"))
    windows = quotes.quote_window_stats(spark, sf_small).groupBy("symbol").agg(
        F.count("*").alias("windows"), F.max("max_price").alias("high"), F.min("min_price").alias("low"))
    expected = ticks.join(windows, "symbol").select("symbol", "messages", "clean", "windows", "high", "low", "last")
    assert same_rows([tuple(r) for r in found.collect()], [tuple(r) for r in expected.collect()], rel=0)
