"""Jobs over captured quote responses (``quote_responses``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetape.operators import quotes as q
from pricetape.operators.decode import decode_strict
from pricetape.operators.windows import window_price_stats
from pricetape.session import run_folder, spread, use_utc
from pricetape.sinks import write_quarantine
from pricetape.sources import tables
from pricetape.sources.log import log_records
from pricetape.sources.topic_sink import publish_to_folder


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return spread(tables.quote_responses(spark, tables_dir))


def quotes_to_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.quotes_to_ticks(_responses(spark, tables_dir))


def drop_failed_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.drop_failed_quotes(_responses(spark, tables_dir))


def quote_failures(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Write every response that yields no tick, with its reason, to a quarantine table; read it back."""
    failed = q.quote_failures(_responses(spark, tables_dir))
    return write_quarantine(failed, quarantine_dir or run_folder(spark, "quote_quarantine"))


def quote_fetch_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.quote_fetch_health(_responses(spark, tables_dir))


def quote_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_price_stats(q.quotes_to_ticks(_responses(spark, tables_dir)))


def quote_ingest(spark: SparkSession, tables_dir: str, symbols: list[str] | None = None,
                 folder: str | None = None, topic: str = "quotes.live") -> DataFrame:
    """Producer job: usable responses become JSON tick messages published to the log, read back.

    ``symbols`` restricts the job to the requested symbols of a poll list
    (all when None). Offline, the log is a folder under the work root.
    """
    responses = _responses(spark, tables_dir)
    if symbols:
        responses = responses.where(F.col("requested_symbol").isin(list(symbols)))
    path = publish_to_folder(q.quote_messages(responses), folder or run_folder(spark, "published_ticks"), topic)
    return decode_strict(log_records(spark, path), keep=("value",))


# ---------------------------------------------------------------------------------------------
# What the jobs above return, stated in SQL for DuckDB over views named after the tables.

_CLASSIFIED_QUOTES_SQL = r"""
WITH q AS (
  SELECT requested_symbol, status, body, fetched_at, jb,
         coalesce(json_type(jb) = 'OBJECT', false) AS is_obj
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM quote_responses)),
f AS (
  SELECT *,
    CASE WHEN is_obj AND json_type(jb, '$.symbol') = 'VARCHAR' THEN json_extract_string(jb, '$.symbol') END AS sym,
    CASE WHEN is_obj AND json_type(jb, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
           THEN CAST(json_extract(jb, '$.price') AS DOUBLE)
         WHEN regexp_full_match(pt, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              OR regexp_full_match(lower(pt), '[+-]?(inf|infinity)') THEN TRY_CAST(pt AS DOUBLE)
         WHEN regexp_full_match(lower(pt), '[+-]?nan') THEN CAST('NaN' AS DOUBLE)
    END AS px
  FROM (SELECT *, CASE WHEN is_obj AND json_type(jb, '$.price') = 'VARCHAR'
                       THEN regexp_replace(json_extract_string(jb, '$.price'), '^\s+|\s+$', '', 'g') END AS pt
        FROM q)),
c AS (
  SELECT *,
    CASE WHEN status IS NULL THEN 'transport_error' WHEN status >= 400 THEN 'http_error'
         WHEN NOT is_obj THEN 'not_json' WHEN sym IS NULL THEN 'no_symbol' WHEN px IS NULL THEN 'bad_price' END AS reason
  FROM f)
"""

QUOTES_TO_TICKS_SQL = _CLASSIFIED_QUOTES_SQL + """
SELECT sym AS symbol, px AS price, fetched_at AT TIME ZONE 'UTC' AS event_time FROM c WHERE reason IS NULL
"""

DROP_FAILED_QUOTES_SQL = _CLASSIFIED_QUOTES_SQL + """
SELECT requested_symbol, status, body, fetched_at AT TIME ZONE 'UTC' AS fetched_at FROM c WHERE reason IS NULL
"""

QUOTE_FAILURES_SQL = _CLASSIFIED_QUOTES_SQL + """
SELECT requested_symbol, status, body, fetched_at AT TIME ZONE 'UTC' AS fetched_at, reason FROM c WHERE reason IS NOT NULL
"""

QUOTE_FETCH_HEALTH_SQL = _CLASSIFIED_QUOTES_SQL + """
SELECT requested_symbol, count(*) AS requests, count(*) FILTER (WHERE reason IS NULL) AS ticks,
       count(*) FILTER (WHERE reason = 'transport_error') AS transport_errors,
       count(*) FILTER (WHERE reason = 'http_error') AS http_errors,
       count(*) FILTER (WHERE reason NOT IN ('transport_error', 'http_error')) AS bad_bodies,
       max(fetched_at AT TIME ZONE 'UTC') FILTER (WHERE reason IS NULL) AS last_tick_at
FROM c GROUP BY requested_symbol
"""

QUOTE_WINDOW_STATS_SQL = _CLASSIFIED_QUOTES_SQL + """
, t AS (SELECT sym AS symbol, px AS price, fetched_at AT TIME ZONE 'UTC' AS ts FROM c WHERE reason IS NULL),
w AS (SELECT symbol, price, time_bucket(INTERVAL 30 SECOND, ts, TIMESTAMP '1970-01-01') - k * INTERVAL 30 SECOND AS window_start
      FROM t, (VALUES (0), (1)) AS h(k))
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, symbol,
       avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price
FROM w GROUP BY window_start, symbol
"""
