"""Captured price-service responses: turn usable ones into ticks, account for the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetape.session import keep_where
from pricetape.functions.json_codec import (
    HTTP_ERROR,
    TRANSPORT_ERROR,
    encode_tick,
    quote_fields,
)

_RESPONSE_COLUMNS = ("requested_symbol", "status", "body", "fetched_at")


def classify_quotes(responses: DataFrame) -> DataFrame:
    """Responses with (symbol, price, reason); ``reason`` is null when the response yields a tick."""
    return responses.withColumn("_q", quote_fields(F.col("status"), F.col("body")))


def quotes_to_ticks(responses: DataFrame) -> DataFrame:
    """Ticks from usable responses: the body's symbol, the price as a double, event_time = fetched_at."""
    fields = classify_quotes(responses).select(
        F.col("_q.symbol").alias("symbol"), F.col("_q.price").alias("price"),
        F.col("fetched_at").alias("event_time"), F.col("_q.reason").isNull().alias("_usable"))
    return keep_where(fields, "_usable")


def drop_failed_quotes(responses: DataFrame) -> DataFrame:
    """The responses that yield a tick, unchanged."""
    tagged = classify_quotes(responses).select(*_RESPONSE_COLUMNS, F.col("_q.reason").isNull().alias("_usable"))
    return keep_where(tagged, "_usable")


def quote_failures(responses: DataFrame) -> DataFrame:
    """The responses that yield no tick, unchanged, with the first reason each fails."""
    tagged = classify_quotes(responses).select(
        *_RESPONSE_COLUMNS, F.col("_q.reason").alias("reason"), F.col("_q.reason").isNotNull().alias("_failed"))
    return keep_where(tagged, "_failed")


def quote_fetch_health(responses: DataFrame) -> DataFrame:
    """Per requested symbol: requests, ticks, failures by kind and the time of the last tick.

    A single aggregation with map-side partial counts, so a symbol that is
    asked for far more often than the rest still spreads over all tasks.
    """
    q = classify_quotes(responses)
    reason = F.col("_q.reason")

    def n(cond):
        return F.count_if(cond).cast("long")

    return q.groupBy("requested_symbol").agg(
        F.count(F.lit(1)).alias("requests"),
        n(reason.isNull()).alias("ticks"),
        n(reason == TRANSPORT_ERROR).alias("transport_errors"),
        n(reason == HTTP_ERROR).alias("http_errors"),
        n(reason.isNotNull() & (reason != TRANSPORT_ERROR) & (reason != HTTP_ERROR)).alias("bad_bodies"),
        F.max(F.when(reason.isNull(), F.col("fetched_at"))).alias("last_tick_at"))


def quote_messages(responses: DataFrame) -> DataFrame:
    """Ticks of usable responses with the JSON message the producer publishes for each."""
    ticks = quotes_to_ticks(responses)
    return ticks.withColumn("value", encode_tick(F.col("symbol"), F.col("price"), F.col("event_time")))
