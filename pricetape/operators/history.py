"""The tick history: valid ticks, deduplicated, merged and capped to the newest N.

Rows equal in all five columns (symbol, price, event_time, partition,
offset) are one tick; the same tick at a new log offset is a different row.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetape.schemas import HISTORY_COLUMNS, ORDER_COLUMNS


def valid_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks usable in the history: symbol, price and event_time present and the price not NaN.

    Copies are kept; views that count rows remove them where it is cheapest.
    """
    return ticks.where(F.col("symbol").isNotNull() & F.col("event_time").isNotNull()
                       & F.col("price").isNotNull() & ~F.isnan("price"))


def dedup_ticks(ticks: DataFrame) -> DataFrame:
    """One row per distinct five-column row (null equals null, NaN equals NaN)."""
    return ticks.select(*HISTORY_COLUMNS).distinct()


def history(ticks: DataFrame) -> DataFrame:
    """Distinct valid ticks: the history every dashboard view reads."""
    return dedup_ticks(valid_ticks(ticks))


def append_ticks(history_df: DataFrame, incoming: DataFrame) -> DataFrame:
    """Bag union by column name; follow with ``dedup_ticks`` for a set union."""
    return history_df.select(*HISTORY_COLUMNS).unionByName(incoming.select(*HISTORY_COLUMNS))


def merge_history(history_df: DataFrame, incoming: DataFrame) -> DataFrame:
    """Set union of a stored history and a batch of ticks; merging twice changes nothing."""
    return dedup_ticks(append_ticks(history_df, incoming))


def order_desc():
    return [F.col(c).desc() for c in ORDER_COLUMNS]


GROUP_LIMIT_THRESHOLD = "spark.sql.optimizer.windowGroupLimitThreshold"


def allow_group_limit(spark, limit: int) -> None:
    """Let Spark cut ranked windows inside each partition for limits up to ``limit``.

    Spark only inserts its partial ``WindowGroupLimit`` for limits up to this
    threshold (1,000 by default); above it, every row would reach the final
    ranking. Raising it changes no result.
    """
    current = int(spark.conf.get(GROUP_LIMIT_THRESHOLD, "1000"))
    if 0 <= current < limit:
        spark.conf.set(GROUP_LIMIT_THRESHOLD, str(limit))


def _top_ranks(df: DataFrame, limit: int, groups: tuple[str, ...]) -> DataFrame:
    """Rows of the ``limit`` best distinct order keys per group (copies of a row share its rank)."""
    w = Window.partitionBy(*groups).orderBy(*order_desc())
    return df.withColumn("_rank", F.dense_rank().over(w)).where(F.col("_rank") <= limit).drop("_rank")


def newest(ticks: DataFrame, limit: int | None, groups: tuple[str, ...] = (),
           fan_in: int | None = None) -> DataFrame:
    """The ``limit`` distinct rows greatest by (event_time, partition, offset), per group; all with ``None``.

    Equal rows share their order key, so ``dense_rank`` gives all copies of a
    row one rank, and Spark keeps the ``limit`` best ranks inside every input
    partition before any exchange. With many input partitions a single
    reducer would still receive ``limit`` rows from each of them, so the cut
    is made in two rounds: input partitions are first merged in buckets of
    about sqrt(partitions) (keyed by the input partition, so no row needs to
    move twice), then the bucket winners are ranked once more. Nothing is
    deduplicated until after the cut.
    """
    rows = ticks.select(*groups, *HISTORY_COLUMNS)
    if limit is None:
        return rows.distinct()
    if limit < 0:
        raise ValueError("limit must not be negative")
    if limit == 0:
        return rows.limit(0)
    allow_group_limit(rows.sparkSession, limit)
    parts = fan_in if fan_in is not None else rows.rdd.getNumPartitions()
    buckets = int(math.isqrt(parts)) if parts >= 64 else 1
    if buckets > 1:
        rows = _top_ranks(rows.withColumn("_bucket", F.spark_partition_id() % buckets),
                          limit, (*groups, "_bucket")).drop("_bucket")
    return _top_ranks(rows, limit, tuple(groups)).distinct()


def cap_history(ticks: DataFrame, limit: int | None = 1500) -> DataFrame:
    """The newest ``limit`` valid ticks by event time across all symbols."""
    return newest(valid_ticks(ticks), limit)
