"""SimHash fingerprints of texts, and all fingerprints near each other.

Every pair of neighbouring words votes with its hash, weighted by its length, on
each bit of the fingerprint: for it where the hash has a 1, against it where it
has a 0. Similar texts so get fingerprints that differ in few bits.

To find fingerprints within a Hamming radius, their bits are cut into one block
more than the radius. Two such fingerprints agree on a whole block, so one table
for each block, with that block in front, brings them together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A fingerprint is this many 64-bit words.
WORDS = 2
BITS = 64 * WORDS
# A pair of words weighs as many votes as it has letters, up to this.
HEAVIEST = 32
# Two 32-bit counters share a 64-bit sum.
_LANES = (1 << 32) | 1


def _terms(text: Column, number: int) -> Column:
    """Hash and weight of every word with the one before it, and the ``number`` of the text."""
    def pairs(words: Column) -> Column:
        return F.transform(words, lambda w, i: F.struct(
            F.xxhash64(w, F.get(words, i - 1)).alias("hash"), F.least(F.length(w), F.lit(HEAVIEST)).cast("long").alias("weight"),
            F.lit(number).alias("text")))

    # Inside the array of one element, the words are split once and not for every pair.
    words = F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return F.transform(F.array(words), pairs)[0]


def fingerprints(rows: DataFrame, texts: list[str], key: list[str]) -> DataFrame:
    """``key`` and, for every column in ``texts``, a column ``<text>_bits`` with its fingerprint as an array of longs.

    ``key`` must tell rows apart; rows that agree in it must have equal texts.
    Equal texts have equal fingerprints, whatever the row. A null text, or one
    without words, has no votes and gets all zeros.
    """
    terms = reduce(F.concat, (_terms(F.coalesce(F.col(t), F.lit("")), i) for i, t in enumerate(texts)))
    votes = rows.select(*key, F.explode_outer(terms).alias("term")).select(*key, "term.*")
    weight = F.col("weight")
    sums = [F.sum(weight).alias("all")]
    for word in range(WORDS):
        hashed = F.col("hash") if not word else F.xxhash64("hash", F.lit(word))
        votes = votes.withColumn(f"hash{word}", hashed)
        sums += [F.sum(weight * F.shiftrightunsigned(f"hash{word}", bit).bitwiseAND(F.lit(_LANES))).alias(f"votes{word}_{bit}")
                 for bit in range(32)]

    def word_bits(word: int) -> Column:
        def bit(place: int) -> Column:
            lane = F.col(f"votes{word}_{place % 32}")
            ones = F.shiftrightunsigned(lane, 32) if place >= 32 else lane.bitwiseAND(F.lit((1 << 32) - 1))
            return F.shiftleft((2 * ones > F.col("all")).cast("long"), place)

        return F.coalesce(reduce(lambda a, b: a.bitwiseOR(b), map(bit, range(64))), F.lit(0).cast("long"))

    voted = votes.groupBy(*key, "text").agg(*sums)
    bits = voted.select(*key, "text", F.array(*map(word_bits, range(WORDS))).alias("bits"))
    empty = F.array(*[F.lit(0).cast("long")] * WORDS)
    return bits.groupBy(*key).agg(*(F.coalesce(F.first(F.when(F.col("text") == i, F.col("bits")), ignorenulls=True), empty).alias(f"{t}_bits")
                                    for i, t in enumerate(texts)))


def hexadecimal(bits: Column) -> Column:
    return F.concat(*(F.lpad(F.lower(F.hex(bits[i])), 16, "0") for i in range(WORDS)))


def distance(a: Column, b: Column) -> Column:
    """In how many bits two fingerprints differ."""
    return sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(WORDS)), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """The share of bits, from 0 to 1, on which two fingerprints agree."""
    return 1 - distance(a, b) / BITS


def within_radius(prints: DataFrame, radius: int, bits: str = "bits") -> DataFrame:
    """All pairs ``a`` < ``b`` of different fingerprints that differ in at most ``radius`` bits, and their ``distance``.

    ``prints`` may hold a fingerprint many times; it is compared once. The empty
    fingerprint, all zeros, is compared like any other; null ones are left out.
    """
    blocks = radius + 1
    edges = [BITS * i // blocks for i in range(blocks + 1)]

    def block(low: int, high: int) -> Column:
        parts = []
        for word in range(WORDS):
            first, last = max(low, 64 * word), min(high, 64 * word + 64)
            if first < last:
                mask = (1 << (last - first)) - 1
                shifted = F.shiftrightunsigned(F.col("bits")[word], first - 64 * word)
                parts.append(shifted.bitwiseAND(F.lit(mask).cast("long")) if last - first < 64 else shifted)
        return F.array(*parts)

    # One table for each block; a row also says which table it is in, so that one join serves all.
    tables = F.array(*(F.struct(F.lit(i).alias("table"), block(low, high).alias("front"))
                       for i, (low, high) in enumerate(zip(edges, edges[1:], strict=False))))
    distinct = prints.select(F.col(bits).alias("bits")).where("bits is not null").distinct()
    dealt = distinct.select("bits", F.inline(tables))
    a, b = dealt.alias("a"), dealt.alias("b")
    apart = distance(F.col("a.bits"), F.col("b.bits"))
    return (a.join(b, (F.col("a.table") == F.col("b.table")) & (F.col("a.front") == F.col("b.front"))
                   & (F.col("a.bits") < F.col("b.bits")) & (apart <= radius))
            .select(F.col("a.bits").alias("a"), F.col("b.bits").alias("b"), apart.alias("distance")).distinct())
