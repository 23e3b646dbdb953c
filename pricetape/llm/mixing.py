"""Mixing text sources to target weights with a multivariate-hypergeometric splitting tree.

The documents of each source are dealt, in a fixed pseudo-random order, into
blocks of about ``block_words`` words. A source's target says how many of its
blocks the mix takes, repeats included. A binary tree then splits these block
quotas among the output shards: each node draws how many blocks of each source
go left, exactly as if its blocks had been shuffled, without touching a block.
Every shard gets its own run of each source's permuted blocks and orders their
documents at random.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricetape.llm.tables import documents, other_columns_aside
from pricetape.session import broadcast_if_small

WORD = r"[^\x20\x09-\x0D]+"
# The sources, by code point, weigh this much, over and over again.
WEIGHTS = (5, 2, 1)
# Words in the mix for each word of the input, and how often a source may be repeated.
SHARE, REPEATS = 1.5, 2
SHARD_WORDS, BLOCKS_PER_SHARD = 4_000_000, 64


def _uniform(*parts: Column) -> Column:
    """A pseudo-random number from 0 to 1 (exclusive) fixed by ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   repeats: int = REPEATS) -> DataFrame:
    """Adds each source's ``target`` to its ``source`` and ``source_size``.

    The targets are in proportion to the weights, but none is above ``repeats``
    times its source; what that cuts off goes to the others by weight. With the
    sources in order of size for weight, those cut come first, and the level
    (words for each unit of weight) of the others is the largest seen.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("_no"))
    everything = Window.partitionBy()
    past = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("_weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    used = F.coalesce(F.sum("_limit").over(past), F.lit(0))
    return (sources
            .withColumn("_no", F.row_number().over(by_name) - 1)
            .withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("_no") % len(weights) + 1).cast("int")))
            .withColumn("_limit", repeats * F.col("source_size"))
            .withColumn("_total", share * F.sum("source_size").over(everything))
            .withColumn("_level", (F.col("_total") - used) / rest)
            .withColumn("_level", F.max("_level").over(everything))
            .withColumn("target", F.least(F.col("_limit").cast("double"), F.col("_weight") * F.col("_level")))
            .withColumnRenamed("_no", "source_no")
            .drop("_weight", "_limit", "_total", "_level"))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _log_factorial(n: Column) -> Column:
    """ln(n!) by Stirling's series, moved up by eight so that it is exact to 1e-12 from 0 on."""
    def series(x: Column) -> Column:
        moved = (x - 8) * (x - 7) * (x - 6) * (x - 5) * (x - 4) * (x - 3) * (x - 2) * (x - 1)
        return ((x - 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) - F.log(moved)
                + 1 / (12 * x) - 1 / (360 * x * x * x) + 1 / (1260 * x * x * x * x * x))

    return _let(n + F.lit(9.0), series)


def _log_choose(n: Column, k: Column) -> Column:
    return _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)


def hypergeometric(total: Column, good: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``drawn`` blocks, out of ``total``, are among the ``good`` ones.

    The inverse of the distribution at ``chance``, summed over every count that
    has a probability to speak of (12 standard deviations about the mean).
    """
    def bounds(mean: Column) -> Column:
        reach = F.lit(12.0) * F.sqrt(mean * (1 - good / total)) + 12
        return F.struct(F.greatest(F.lit(0), drawn + good - total, F.floor(mean - reach)).cast("long").alias("low"),
                        F.least(drawn, good, F.ceil(mean + reach)).cast("long").alias("high"))

    def step(state: Column, k: Column) -> Column:
        ratio = (good - k) * (drawn - k) / ((k + 1) * (total - good - drawn + k + 1))
        return _let(state["p"] * ratio, lambda p: F.struct(
            (state["at"] + (state["sum"] < chance).cast("long")).alias("at"), (state["sum"] + p).alias("sum"), p.alias("p")))

    def walk(span: Column) -> Column:
        low, high = span["low"], span["high"]
        first = F.exp(_log_choose(good, low) + _log_choose(total - good, drawn - low) - _log_choose(total, drawn))
        start = _let(first, lambda p: F.struct(low.alias("at"), p.alias("sum"), p.alias("p")))
        walked = F.aggregate(F.sequence(low, F.greatest(low, high - 1)), start, step, lambda s: s["at"])
        return F.least(walked, high)

    return (F.when((total == 0) | (drawn == 0) | (good == 0), F.lit(0).cast("long"))
            .otherwise(_let(_let(drawn * good / total, bounds), walk)))


def split_quotas(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Deals ``blocks`` of each ``source_no`` among a power of two of ``shards``.

    Returns source_no, shard, and the run of the source's blocks, ``first`` to
    ``first + blocks - 1``, that the shard takes. Shards differ by one block at
    most, and every block is in one shard.
    """
    nodes = quotas.groupBy(F.lit(0).cast("long").alias("shard")).agg(
        F.sort_array(F.collect_list(F.struct("source_no", "blocks"))).alias("own"))

    def left(own: Column, shard: Column, level: int) -> Column:
        total = F.aggregate(own, F.lit(0).cast("long"), lambda s, q: s + q["blocks"])

        def draw(state: Column, quota: Column) -> Column:
            good = quota["blocks"]
            chance = _uniform(F.lit(seed), F.lit(level), shard, quota["source_no"])
            return _let(hypergeometric(state["total"], good, state["drawn"], chance), lambda taken: F.struct(
                (state["total"] - good).alias("total"), (state["drawn"] - taken).alias("drawn"),
                F.concat(state["out"], F.array(taken)).alias("out")))

        start = F.struct(total.alias("total"), F.ceil(total / 2).cast("long").alias("drawn"),
                         F.array().cast("array<bigint>").alias("out"))
        return F.aggregate(own, start, draw, lambda s: s["out"])

    for level in range(shards.bit_length() - 1):
        nodes = nodes.withColumn("left", left(F.col("own"), F.col("shard"), level))
        part = lambda side: F.transform(F.arrays_zip("own", "left"), lambda x: F.struct(
            x["own"]["source_no"].alias("source_no"), side(x["own"]["blocks"], x["left"]).alias("blocks")))
        nodes = nodes.select(F.explode(F.array(
            F.struct((2 * F.col("shard")).alias("shard"), part(lambda n, k: k).alias("own")),
            F.struct((2 * F.col("shard") + 1).alias("shard"), part(lambda n, k: n - k).alias("own")))).alias("x")).select("x.*")
    before = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return (nodes.select("shard", F.inline("own"))
            .withColumn("first", F.coalesce(F.sum("blocks").over(before), F.lit(0))))


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source", keep: tuple[str, ...] = ("doc_id",),
                seed: int = 0, shard_words: int = SHARD_WORDS) -> DataFrame:
    """What the mix takes of each row: the ``keep`` columns, size, source_size, target, taken and copies.

    ``size`` is the row's number of words, ``source_size`` its source's, and
    ``target`` the words that the mix takes of its source, ``taken`` those it
    takes of this row. ``copies`` lists each time that the row is taken: the
    output ``shard``, the ``place`` to sort by within it, and the ``words`` taken
    from the start of the text, which are all of them but for one row of a
    source, where its target is reached. A null source is a source of its own,
    a text that is null or has no word has size 0 and is never taken. Equal rows
    are separate documents.
    """
    rows = docs.select(F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       F.col(source).alias("_source"),
                       _uniform(F.lit(seed), *(F.col(c) for c in dict.fromkeys((*keep, text)))).alias("_order"),
                       F.struct(*keep).alias("_keep"))
    sources = source_targets(rows.groupBy(F.col("_source").alias("source")).agg(F.sum("size").alias("source_size")))
    sources = broadcast_if_small(sources, materialize=True)
    words = sources.agg(F.sum("target")).first()[0] or 0.0
    shards = 1 << max(0, math.ceil(math.log2(max(1.0, words / shard_words))))
    block_words = shard_words / BLOCKS_PER_SHARD
    sources = sources.withColumn("_blocks", F.ceil(F.greatest(F.col("source_size"), F.lit(1)) / block_words))
    rows = (rows.join(sources, rows["_source"].eqNullSafe(sources["source"]))
            .withColumn("_block", F.floor(F.col("_order") * F.col("_blocks"))))

    blocks = rows.groupBy("source_no", "_block").agg(F.sum("size").alias("_words"))
    before = Window.partitionBy("source_no").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = broadcast_if_small(blocks.select(
        "source_no", "_block", F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_past")), materialize=True)

    # A source whose target is a share of its blocks takes these from the first on, then starts again.
    quotas = sources.select("source_no", F.ceil(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                                                .otherwise(0) * F.col("_blocks")).alias("blocks"))
    shard_runs = split_quotas(quotas, shards, seed).where("blocks > 0")
    dealt = broadcast_if_small(shard_runs.select(
        "source_no", "shard", F.explode(F.sequence("first", F.col("first") + F.col("blocks") - 1)).alias("_turn")),
        materialize=True)

    inside = Window.partitionBy("source_no", "_block").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    rows = (rows.join(blocks, ["source_no", "_block"])
            .withColumn("_past", F.col("_past") + F.coalesce(F.sum("size").over(inside), F.lit(0))))
    copies = []
    for turn in range(REPEATS):
        left = F.round("target").cast("long") - turn * F.col("source_size") - F.col("_past")
        words = F.greatest(F.lit(0), F.least(left, F.col("size")))
        # The last block may hold more words than expected; what runs over its quota joins the last shard.
        rows = (rows.join(dealt.withColumnsRenamed({"_turn": f"_turn{turn}", "shard": f"_shard{turn}"}),
                          [rows["source_no"] == dealt["source_no"],
                           F.col("_block") + turn * F.col("_blocks") == F.col(f"_turn{turn}")], "left")
                .drop(dealt["source_no"]))
        copies.append(F.struct(F.coalesce(f"_shard{turn}", F.lit(shards - 1)).alias("shard"),
                               _uniform(F.lit(seed), F.lit(turn), F.col("_order")).alias("place"), words.alias("words")))
    copies = F.filter(F.array(*copies), lambda c: c["words"] > 0)
    return rows.select("_keep.*", "size", "source_size", "target",
                       F.aggregate(copies, F.lit(0).cast("long"), lambda s, c: s + c["words"]).alias("taken"),
                       copies.alias("copies"))


@other_columns_aside
def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: a row of ``docs`` (text, source, n_chars and other columns) for each time that it is taken.

    Rows lie by output shard and, within it, at random. The row with which a
    source reaches its target has only its first words.
    """
    taken = mix_sources(docs, keep=tuple(docs.columns)).select("*", F.explode("copies").alias("copy"))
    # Each part is a word with the white space after it.
    parts = F.split(F.ltrim("text"), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    start = F.rtrim(F.array_join(F.slice(parts, F.lit(1), F.col("copy.words").cast("int")), ""))
    text = F.when(F.col("copy.words") < F.col("size"), start).otherwise(F.col("text"))
    rows = taken.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))
    return rows.repartition("copy.shard").sortWithinPartitions("copy.shard", "copy.place").select(*docs.columns)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of half again the corpus takes, with sources weighing 5, 2, 1."""
    return mix_sources(documents(spark, tables_dir))
