"""Running aggregates along an order, without gathering a group or the whole input in one task.

A window ``partitionBy(group).orderBy(order)`` sorts every row of a group in
one task; a busy group (a symbol, a topic, the whole log) becomes one huge
task. Here the rows are range partitioned on (group, order) instead, so a
busy group spans several balanced partitions. Each partition aggregates its
own rows in order, and a small table of per-(partition, group) totals
carries the value in from earlier partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetape.session import broadcast_if_small, checkpointed, shuffle_partitions

_AGGREGATES = {"max": F.max, "min": F.min, "sum": F.sum}


def running_before(df: DataFrame, groups: Sequence[str], order: Sequence[str | Column], value: str, how: str,
                   name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: the ``how`` (max, min or sum) of ``value`` over the group's rows earlier in ``order``.

    Rows equal in ``order`` are taken in some order among themselves; the
    first row of a group gets null (0 for a sum).
    """
    agg = _AGGREGATES[how]
    spark = df.sparkSession
    n = partitions or shuffle_partitions(spark)
    ordered = checkpointed(df.repartitionByRange(n, *groups, *order).withColumn("_pid", F.spark_partition_id()))
    totals = ordered.groupBy("_pid", *groups).agg(agg(value).alias("_total"))
    # One row per (partition, group): at most partitions + groups rows, counted before broadcasting.
    carry = totals.withColumn("_carry", agg("_total").over(
        Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).drop("_total")
    within = Window.partitionBy("_pid", *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    out = ordered.withColumn("_prev", agg(value).over(within)).join(
        broadcast_if_small(carry, materialize=True), ["_pid", *groups])
    if how == "max":
        combined = F.greatest("_prev", "_carry")
    elif how == "min":
        combined = F.least("_prev", "_carry")
    else:
        combined = F.coalesce(F.col("_prev"), F.lit(0)) + F.coalesce(F.col("_carry"), F.lit(0))
    return out.withColumn(name, combined).drop("_pid", "_prev", "_carry")


def numbered(df: DataFrame, groups: Sequence[str], order: Sequence[str], name: str, distinct: bool = False,
             partitions: int | None = None) -> DataFrame:
    """Add ``name``: how many rows of the group come earlier in ``order``.

    ``distinct`` first removes copies of whole rows. One range shuffle serves that,
    the sorting and the numbering; besides it only the row counts of each
    partition's groups move. The columns of ``groups`` must not be null.
    """
    spark = df.sparkSession
    rows = df.repartitionByRange(partitions or shuffle_partitions(spark), *groups, *order)
    if distinct:
        # Copies share their range, so this needs no shuffle of its own.
        rows = rows.distinct()
    # The place holds the partition above bit 33. It must stay as it is for both uses below, even if tasks rerun.
    rows = checkpointed(rows.sortWithinPartitions(*groups, *order).withColumn("_place", F.monotonically_increasing_id())
                        .withColumn("_pid", F.shiftright("_place", 33)))
    runs = rows.groupBy("_pid", *groups).agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    earlier = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("_pid", *groups, (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return (rows.join(broadcast_if_small(runs, materialize=True), ["_pid", *groups])
            .withColumn(name, F.col("_place") + F.col("_shift")).drop("_place", "_pid", "_shift"))
