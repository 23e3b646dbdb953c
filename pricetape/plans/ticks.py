"""Jobs over the typed tick table (``price_ticks``): history, dashboard views and window statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetape.operators import history as hist
from pricetape.operators import views
from pricetape.operators.windows import approx_tracked_symbols as _approx_tracked
from pricetape.operators.windows import window_price_stats
from pricetape.session import use_utc
from pricetape.sources import tables


def _ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.price_ticks(spark, tables_dir)


def dedup_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ticks with redelivered copies removed (nulls and NaN kept)."""
    return hist.dedup_ticks(_ticks(spark, tables_dir))


def cap_history(spark: SparkSession, tables_dir: str, limit: int = 1500) -> DataFrame:
    """The newest ``limit`` distinct valid ticks across all symbols."""
    return hist.cap_history(_ticks(spark, tables_dir), limit)


def symbol_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.symbol_list(_ticks(spark, tables_dir))


def filter_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid ticks of the active watchlist symbols (all ticks if none is active)."""
    ticks = _ticks(spark, tables_dir)
    active = tables.watchlist(spark, tables_dir).where(F.col("active")).select("symbol")
    return hist.history(views.filter_symbols(ticks, active))


def trailing_window(spark: SparkSession, tables_dir: str, span: str = "3 minutes") -> DataFrame:
    return views.trailing_window(_ticks(spark, tables_dir), span)


def kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.kpis(_ticks(spark, tables_dir))


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.latest_snapshot(_ticks(spark, tables_dir))


def price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.price_trend(_ticks(spark, tables_dir))


def live_tape(spark: SparkSession, tables_dir: str, n: int = 40) -> DataFrame:
    return views.live_tape(_ticks(spark, tables_dir), n)


def trailing_summary(spark: SparkSession, tables_dir: str, span: str = "3 minutes") -> DataFrame:
    return views.trailing_summary(_ticks(spark, tables_dir), span)


def trailing_day_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.trailing_summary(_ticks(spark, tables_dir), "1 day")


def stale_symbols(spark: SparkSession, tables_dir: str, span: str = "3 minutes") -> DataFrame:
    return views.stale_symbols(_ticks(spark, tables_dir), span)


def watchlist_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.watchlist_coverage(tables.watchlist(spark, tables_dir), _ticks(spark, tables_dir))


def sliding_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1-minute windows sliding every 30 seconds."""
    return window_price_stats(_ticks(spark, tables_dir), "1 minute", "30 seconds")


def tumbling_minute_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_price_stats(_ticks(spark, tables_dir), "1 minute", None)


def hourly_sliding_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_price_stats(_ticks(spark, tables_dir), "1 hour", "30 minutes")


def exact_mean_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding 1-minute statistics whose mean does not depend on partitioning or order."""
    return window_price_stats(_ticks(spark, tables_dir), "1 minute", "30 seconds", exact=True)


def approx_tracked_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _approx_tracked(_ticks(spark, tables_dir), "1 hour")


# ---------------------------------------------------------------------------------------------
# What the jobs above return, stated in SQL for DuckDB over views named after the tables.
# Times are returned as UTC timestamps without a zone.

_VALID_TICKS_SQL = """
  SELECT DISTINCT symbol, price, event_time AT TIME ZONE 'UTC' AS event_time, "partition", "offset"
  FROM price_ticks
  WHERE symbol IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND event_time IS NOT NULL
"""


def _window_stats_sql(size_s: int, slide_s: int) -> str:
    hops = ", ".join(f"({k})" for k in range(size_s // slide_s))
    return f"""
WITH t AS (SELECT symbol, price, event_time AT TIME ZONE 'UTC' AS ts FROM price_ticks WHERE event_time IS NOT NULL),
w AS (SELECT symbol, price,
             time_bucket(INTERVAL {slide_s} SECOND, ts, TIMESTAMP '1970-01-01') - k * INTERVAL {slide_s} SECOND AS window_start
      FROM t, (VALUES {hops}) AS h(k))
SELECT window_start, window_start + INTERVAL {size_s} SECOND AS window_end, symbol,
       avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price
FROM w GROUP BY window_start, symbol
"""


SLIDING_PRICE_STATS_SQL = _window_stats_sql(60, 30)
TUMBLING_MINUTE_STATS_SQL = _window_stats_sql(60, 60)
HOURLY_SLIDING_STATS_SQL = _window_stats_sql(3600, 1800)

DEDUP_TICKS_SQL = """
SELECT DISTINCT symbol, price, event_time AT TIME ZONE 'UTC' AS event_time, "partition", "offset" FROM price_ticks
"""

CAP_HISTORY_SQL = f"""
SELECT * FROM ({_VALID_TICKS_SQL}) h ORDER BY event_time DESC, "partition" DESC, "offset" DESC LIMIT 1500
"""

SYMBOL_LIST_SQL = f"SELECT DISTINCT symbol FROM ({_VALID_TICKS_SQL}) h ORDER BY symbol"

FILTER_SYMBOLS_SQL = f"""
WITH sel AS (SELECT symbol FROM watchlist WHERE active)
SELECT h.* FROM ({_VALID_TICKS_SQL}) h
WHERE (SELECT count(*) FROM sel) = 0 OR h.symbol IN (SELECT symbol FROM sel)
"""

TRAILING_WINDOW_SQL = f"""
WITH h AS ({_VALID_TICKS_SQL})
SELECT * FROM h WHERE event_time >= (SELECT max(event_time) FROM h) - INTERVAL 3 MINUTE
"""

KPIS_SQL = f"""
WITH h AS ({_VALID_TICKS_SQL}), m AS (SELECT max(event_time) AS m FROM h)
SELECT count(*) AS total_events, count(DISTINCT symbol) AS tracked_symbols, max(event_time) AS last_event_time,
       count(*) FILTER (WHERE event_time >= (SELECT m FROM m) - INTERVAL 1 MINUTE) AS events_last_minute
FROM h
"""

LATEST_SNAPSHOT_SQL = f"""
SELECT symbol, price, event_time, "partition", "offset" FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY event_time DESC, "partition" DESC, "offset" DESC) AS rn
  FROM ({_VALID_TICKS_SQL}) h) WHERE rn = 1
"""

PRICE_TREND_SQL = f"""
SELECT symbol, event_time, price,
       row_number() OVER (PARTITION BY symbol ORDER BY event_time, "partition", "offset") AS point
FROM ({_VALID_TICKS_SQL}) h
"""

LIVE_TAPE_SQL = f"""
SELECT strftime(event_time, '%Y-%m-%d %H:%M:%S') AS event_time, symbol, price, "partition", "offset"
FROM ({_VALID_TICKS_SQL}) h ORDER BY h.event_time DESC, "partition" DESC, "offset" DESC LIMIT 40
"""


def _trailing_summary_sql(span: str) -> str:
    return f"""
WITH h AS ({_VALID_TICKS_SQL}),
r AS (SELECT * FROM h WHERE event_time >= (SELECT max(event_time) FROM h) - INTERVAL {span})
SELECT symbol, round_even(avg(price) * 100000, 0) / 100000 AS avg_price,
       round_even(max(price) * 100000, 0) / 100000 AS max_price,
       round_even(min(price) * 100000, 0) / 100000 AS min_price, count(*) AS points
FROM r GROUP BY symbol ORDER BY symbol
"""


TRAILING_SUMMARY_SQL = _trailing_summary_sql("3 MINUTE")
TRAILING_DAY_SUMMARY_SQL = _trailing_summary_sql("1 DAY")

STALE_SYMBOLS_SQL = f"""
WITH h AS ({_VALID_TICKS_SQL}),
last AS (SELECT symbol, arg_max(price, (event_time, "partition", "offset")) AS last_price,
                max(event_time) AS last_event_time FROM h GROUP BY symbol),
m AS (SELECT max(event_time) AS m FROM h)
SELECT symbol, last_event_time, last_price,
       epoch_us((SELECT m FROM m) - last_event_time) / 1e6 AS behind_seconds
FROM last WHERE last_event_time < (SELECT m FROM m) - INTERVAL 3 MINUTE
"""

WATCHLIST_COVERAGE_SQL = f"""
WITH h AS ({_VALID_TICKS_SQL}),
seen AS (SELECT symbol, count(*) AS ticks, max(event_time) AS last_event_time FROM h GROUP BY symbol)
SELECT coalesce(w.symbol, s.symbol) AS symbol, w.symbol IS NOT NULL AS in_watchlist, w.active,
       coalesce(s.ticks, 0) AS ticks, s.last_event_time
FROM watchlist w FULL OUTER JOIN seen s ON w.symbol = s.symbol
"""
