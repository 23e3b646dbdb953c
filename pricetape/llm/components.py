"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetape.llm.tables import saved


def _hang_larger(links: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest among the node and its neighbours."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return both.join(least, "a").where("b > a and b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    return (down.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select("a", F.col("least").alias("b"))))


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node of its ``component``, for every linked node that is not itself the smallest.

    ``links`` has two columns of the same type. Each pass re-hangs the links
    nearer to the smallest nodes and stores them; the number of passes grows
    with the logarithm of the longest chain.
    """
    links = links.toDF("a", "b").where("a <> b")
    seen = None
    while True:
        links = saved(_hang_smaller(_hang_larger(links)).distinct(), "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.toDF("node", "component")
        seen = state
