"""All texts whose word shingles have a Jaccard similarity of 0.8 or more, by PartEnum signatures.

Two sets of nearly equal size that are so similar differ in few shingles. The
shingle domain is partitioned, so that some parts have one difference at most.
Each part is cut in slices, and a set's signatures are the hashes of what it holds
in every choice of all slices but one; the choice that leaves out the difference
is the same in both sets. Sets that share a signature are candidates, and
candidates are compared exactly.

Equal sets are one node. A group of similar sets is not compared pair by pair:
each set is first compared with the likeliest of the leaders that it shares
signatures with, and then only with sets that it is not yet connected with.
Where very many of these share a signature, as texts made from one template do,
only those that also share one of their rarest shingles are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricetape.llm.components import components
from pricetape.llm.memory import gives_back
from pricetape.llm.tables import documents, other_columns_aside, saved
from pricetape.llm.words import mix, seeds, shingles, texts, words
from pricetape.session import broadcast_if_small

# Sizes from one of these on, up to the next, are a band.
_GROWTH = 1.5
# Chance that two sets at the least similarity share no signature, at most.
_MISS = 1e-7
# Slices of a part; a signature leaves out one of them.
_SLICES = 4
# Unconnected sets with one signature that are compared pair by pair, at most, and counters of shingles.
_CROWD, _COUNTERS = 100, 1 << 18
# 64-bit words of a set's parity sketch, and leaders that a set is compared with.
_SKETCH, _LEADERS = 16, 3
SKETCH = [f"sketch{i}" for i in range(_SKETCH)]


@lru_cache
def size_bands() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First size, number of parts and number of parts with signatures of each band.

    A pair belongs to the band of its larger set, of at most ``u`` shingles. As
    it shares 8 of 9 shingles of both sets' total, it differs in ``k <= 2 u / 9``.
    With ``n > k / 2`` parts, one part at least has no more than one difference,
    and about two in five parts do. A choice of slices without shingles has no
    signature, so small sets need more than one partitioning, while large ones
    don't need all parts: as many are used as make a miss as rare as ``_MISS``.
    """
    first, parts, used = [1], [], []
    while first[-1] < 1 << 40:
        low = first[-1]
        first.append(max(low + 1, math.ceil(low * _GROWTH)))
        k = 2 * (first[-1] - 1) // 9
        n = k // 2 + 1
        parts.append(n)
        empty = (1 - (1 - 1 / _SLICES) / n) ** math.ceil(0.8 * low)
        alike = ((1 - 1 / n) ** k + k / n * (1 - 1 / n) ** (k - 1)) * (1 - empty) if k else 1
        # Either all parts of some partitionings, each of which misses only through empty choices, or parts taken one by one.
        used.append(min(n * math.ceil(math.log(_MISS) / math.log(empty)), math.ceil(math.log(_MISS) / math.log1p(-alike))) if k else 0)
    return np.array(first[:-1]), np.array(parts), np.array(used)


def signatures(own: np.ndarray) -> np.ndarray:
    """The signatures of one set of shingle hashes, given in ascending order.

    A set takes part in its own band and in each higher one whose smallest sets
    are not too large for it.
    """
    first, parts, used = size_bands()
    size = len(own)
    band = int(np.searchsorted(first, size, "right")) - 1
    out = []
    while band < len(first) and (first[band] <= size or 4 * first[band] <= 5 * size):
        for turn, done in enumerate(range(0, used[band], parts[band])):
            hashes = own if not turn else np.sort(mix(own + np.uint64(turn)))
            piece = (hashes >> np.uint64(32)) * np.uint64(parts[band] * _SLICES) >> np.uint64(32)
            # The last partitioning may need only its first parts.
            bounds = np.searchsorted(piece, np.arange(min(parts[band], used[band] - done) * _SLICES + 1, dtype=np.uint64))
            total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes[:bounds[-1]]), dtype=np.uint64)))[bounds]
            held, count = (np.diff(x).reshape(-1, _SLICES) for x in (total, bounds))
            chosen = held.sum(axis=1, keepdims=True, dtype=np.uint64) - held
            out.append(chosen[count.sum(axis=1, keepdims=True) > count] ^ mix(np.array([(band << 48) + (turn << 40)], np.uint64)))
        band += 1
    return mix(np.unique(np.concatenate(out))) if out else np.zeros(0, np.uint64)


def _sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray, int]]:
    """Row, ascending distinct shingles and 64-bit name of every set that is not empty."""
    for t in texts(column):
        hashes, first = shingles(words(t))
        for i in np.flatnonzero(np.diff(first)):
            own = np.unique(hashes[first[i]:first[i + 1]])
            with np.errstate(over="ignore"):
                yield t.first_row + i, own, int(mix(np.add.reduce(mix(own), keepdims=True) + np.uint64(len(own)))[0].astype(np.int64))


def _sketch(own: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles fall on each bit: two sets differ in at least as many as their sketches."""
    odd = np.bincount((own & np.uint64(64 * _SKETCH - 1)).astype(np.int64), minlength=64 * _SKETCH) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def shingle_sets(docs: DataFrame, text: str, keep: str) -> DataFrame:
    """``doc``, n_shingles, the name of the ``shingle_set`` (null if empty) and its sketch for each row."""
    @gives_back
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.zeros(batch.num_rows, np.int64)
            names: list[int | None] = [None] * batch.num_rows
            sketches = np.zeros((_SKETCH, batch.num_rows), np.int64)
            for row, own, name in _sets(batch.column(1)):
                size[row], names[row], sketches[:, row] = len(own), name, _sketch(own)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size), pa.array(names, pa.int64()), *map(pa.array, sketches)],
                names=["doc", "n_shingles", "shingle_set", *SKETCH])

    kind = docs.schema[keep].dataType.simpleString()
    return docs.select(keep, text).mapInArrow(
        describe, f"doc {kind}, n_shingles long, shingle_set long, {' long, '.join(SKETCH)} long")


def shared_signatures(docs: DataFrame, text: str) -> DataFrame:
    """``signature`` and ``shingle_set`` wherever different sets share a signature, with one such set as ``leader``.

    Copies in one partition are dropped before the shuffle. Rows then come
    sorted by signature, and at random within one, so a task holds one batch of
    them, however many sets share one, and leaders differ by signature.
    """
    @gives_back
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            found, names = [np.zeros(0, np.uint64)], []
            for _, own, name in _sets(batch.column(0)):
                if name not in seen:
                    seen.add(name)
                    found.append(signatures(own))
                    names.append(name)
            owner = np.repeat(np.array(names, np.int64), [len(f) for f in found[1:]])
            yield pa.record_batch({"signature": np.concatenate(found).view(np.int64), "shingle_set": owner})

    @gives_back
    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last row so far, the leader of its signature, and whether the row has been given out.
        last, leader, told = None, None, True
        for batch in batches:
            signature, own = (batch.column(i).to_numpy() for i in (0, 1))
            if last is not None:
                signature, own = np.append(last[0], signature), np.append(last[1], own)
            keep = np.ones(len(own), bool)
            keep[1:] = (signature[1:] != signature[:-1]) | (own[1:] != own[:-1])
            signature, own = signature[keep], own[keep]
            if not len(own):
                continue
            fresh = np.ones(len(own), bool)
            fresh[1:] = signature[1:] != signature[:-1]
            starts = np.flatnonzero(fresh)
            leaders = own[starts]
            if last is not None:
                leaders[0] = leader
            leaders = leaders[np.cumsum(fresh) - 1]
            alone = fresh & np.append(fresh[1:], True)
            give = ~alone
            if last is not None:
                # The carried row begins the first run; it may have had company before.
                give[0] = not told and not alone[0]
            carried = last is not None and len(own) == 1
            told = told if carried else bool(give[-1])
            last, leader = (signature[-1], own[-1]), leaders[-1]
            yield pa.record_batch({"signature": signature[give], "shingle_set": own[give], "leader": leaders[give]})

    return (docs.select(text).mapInArrow(sign, "signature long, shingle_set long")
            .repartition("signature").sortWithinPartitions("signature", F.xxhash64("signature", "shingle_set"))
            .mapInArrow(shared, "signature long, shingle_set long, leader long"))


def _apart(a: str, b: str) -> Column:
    """In how many shingles two sets differ at least."""
    return sum((F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}"))) for c in SKETCH), F.lit(0))


def _may_match(a: str, b: str) -> Column:
    """Whether sizes and sketches allow a similarity of 0.8; never false for a pair that has it."""
    small, large = (f(f"{a}.n_shingles", f"{b}.n_shingles") for f in (F.least, F.greatest))
    return (5 * small >= 4 * large) & (9 * _apart(a, b) <= small + large)


def _verified(pairs: DataFrame, docs: DataFrame, text: str, keep: str) -> DataFrame:
    """The ``pairs`` whose sets have a Jaccard similarity of 0.8 or more, counted exactly."""
    pairs = saved(pairs, "candidates")
    needed = broadcast_if_small(pairs.select(F.explode(F.array("a_doc", "b_doc")).alias(keep)).distinct(), 2_000_000)

    @gives_back
    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(name, own.view(np.int64)) for _, own, name in _sets(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.int64()),
                                              pa.array([x[1] for x in found], pa.list_(pa.int64()))], names=["name", "own"])

    sets = (docs.select(keep, text).join(needed, keep, "left_semi").select(text)
            .mapInArrow(members, "name long, own array<bigint>").dropDuplicates(["name"]))
    common = F.size(F.array_intersect("x.own", "y.own"))
    return (pairs.join(sets.alias("x"), F.col("a") == F.col("x.name")).join(sets.alias("y"), F.col("b") == F.col("y.name"))
            .where(100 * common >= 80 * (F.size("x.own") + F.size("y.own") - common)).select("a", "b"))


def _shingle_counts(rows: DataFrame) -> np.ndarray:
    """How many shingles of all ``rows``, which have one text column, fall on each of ``_COUNTERS`` counters.

    Each task returns its counters in a few runs, and the tasks that add them up hold one run of each kind.
    """
    runs = 256

    @gives_back
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_COUNTERS, np.int64)
        for batch in batches:
            for _, own, _ in _sets(batch.column(0)):
                np.add.at(counts, (own % np.uint64(_COUNTERS)).astype(np.int64), 1)
        if counts.any():
            yield pa.record_batch({"run": np.arange(runs), "counts": [x.tobytes() for x in np.split(counts, runs)]})

    @gives_back
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for run, counts in zip(*(batch.column(i).to_pylist() for i in (0, 1)), strict=True):
                total[run] = total.get(run, 0) + np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(total, pa.int64()), pa.array([x.tobytes() for x in total.values()], pa.binary())],
                                         names=["run", "counts"])

    kind = "run long, counts binary"
    counts = np.zeros((runs, _COUNTERS // runs), np.int64)
    for run, own in rows.mapInArrow(count, kind).repartition("run").mapInArrow(add, kind).collect():
        counts[run] = np.frombuffer(own, np.int64)
    return counts.ravel()


def _rarest_in_common(crowd: DataFrame, docs: DataFrame, text: str, keep: str) -> DataFrame:
    """Pairs ``a``, ``b`` of sets in ``crowd`` that share one of their rarest shingles and are not connected yet.

    ``crowd`` has shingle_set, component and doc. Sets with a similarity of 0.8 have
    at least 4 of 9 shingles of their total number in common. So with all shingles in
    one order, the first one in common comes early enough in both sets for so many to
    follow: within the first ninth of the smaller set and the first fifth of the larger
    one. Rare shingles come first, so what a template brings to all its texts is seldom
    among them. Counters tell which are rare; several shingles share one, which can
    only change the order.
    """
    rows = docs.select(keep, text).join(crowd.select(F.col("doc").alias(keep)).distinct(), keep, "left_semi").select(text)
    counts = _shingle_counts(rows)

    @gives_back
    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle, names, size, after = [np.zeros(0, np.uint64)], [], [], [np.zeros(0, np.int64)]
            for _, own, name in _sets(batch.column(0)):
                n = len(own)
                first = own[np.lexsort((own, counts[(own % np.uint64(_COUNTERS)).astype(np.int64)]))[:n - -(-4 * n // 5) + 1]]
                shingle.append(first)
                names.append(name)
                size.append(n)
                after.append(n - np.arange(len(first)))
            each = [len(x) for x in shingle[1:]]
            yield pa.record_batch({"shingle": np.concatenate(shingle).view(np.int64), "shingle_set": np.repeat(np.array(names, np.int64), each),
                                   "size": np.repeat(np.array(size, np.int64), each), "left": np.concatenate(after)})

    first = rows.mapInArrow(rarest, "shingle long, shingle_set long, size long, left long").distinct()
    first = saved(first.join(crowd.select("shingle_set", "component"), "shingle_set"), "rarest_shingles")
    x, y = first.where("9 * left >= 8 * size").alias("x"), first.alias("y")
    larger = (F.col("x.size") < F.col("y.size")) | ((F.col("x.size") == F.col("y.size")) & (F.col("x.shingle_set") < F.col("y.shingle_set")))
    enough = 9 * F.least("x.left", "y.left") >= 4 * (F.col("x.size") + F.col("y.size"))
    return (x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & larger & enough & (5 * F.col("x.size") >= 4 * F.col("y.size"))
                   & (F.col("x.component") != F.col("y.component")))
            .select(F.col("x.shingle_set").alias("a"), F.col("y.shingle_set").alias("b")).distinct())


def similar_texts(docs: DataFrame, text: str = "text", keep: str = "doc_id") -> DataFrame:
    """``keep``, n_shingles and component_id of every row.

    Rows are linked when their sets of distinct five-word shingles have a
    Jaccard similarity of at least 0.8; ``component_id`` is the smallest ``keep``
    that links reach from a row, its own included. A row with fewer than five
    words has its whole word sequence as one shingle. A row without words, or
    with a null text, has an empty set and is linked with nothing. Repeated rows
    are linked with each other.
    """
    rows = saved(shingle_sets(docs, text, keep), "shingle_sets")
    sets = rows.where("shingle_set is not null").groupBy("shingle_set").agg(
        F.min("doc").alias("doc"), *(F.first(c).alias(c) for c in ("n_shingles", *SKETCH)))
    shared = saved(shared_signatures(docs, text), "shared_signatures")

    led = shared.where("leader <> shingle_set").select("leader", "shingle_set").distinct()
    likeliest = Window.partitionBy("b").orderBy("apart", "a")
    led = (led.join(sets.alias("x"), F.col("leader") == F.col("x.shingle_set"))
           .join(sets.alias("y"), (led["shingle_set"] == F.col("y.shingle_set")) & _may_match("x", "y"))
           .select(F.col("leader").alias("a"), led["shingle_set"].alias("b"), F.col("x.doc").alias("a_doc"),
                   F.col("y.doc").alias("b_doc"), _apart("x", "y").alias("apart"))
           .withColumn("rank", F.row_number().over(likeliest)).where(F.col("rank") <= _LEADERS).drop("apart", "rank"))
    links = saved(_verified(led, docs, text, keep), "links")
    joined = components(links)

    # What is left: sets that share a signature but are not connected yet.
    placed = shared.join(joined, F.col("shingle_set") == F.col("node"), "left").select(
        "signature", "shingle_set", F.coalesce("component", "shingle_set").alias("component"))
    mixed = placed.groupBy("signature").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), (F.count("*") > _CROWD).alias("crowded")).where("low < high")
    placed = saved(placed.join(mixed.select("signature", "crowded"), "signature"), "open_signatures")
    few = placed.where("not crowded").join(sets, "shingle_set")
    pairs = (few.alias("x").join(few.alias("y"), (F.col("x.signature") == F.col("y.signature"))
                                 & (F.col("x.component") < F.col("y.component")) & _may_match("x", "y"))
             .select(F.col("x.shingle_set").alias("a"), F.col("y.shingle_set").alias("b"),
                     F.col("x.doc").alias("a_doc"), F.col("y.doc").alias("b_doc")))
    crowd = saved(placed.where("crowded").select("shingle_set", "component").distinct().join(sets.select("shingle_set", "doc"), "shingle_set"), "crowd")
    if not crowd.isEmpty():
        close = _rarest_in_common(crowd, docs, text, keep)
        pairs = pairs.union(
            close.join(sets.alias("x"), F.col("a") == F.col("x.shingle_set"))
            .join(sets.alias("y"), (F.col("b") == F.col("y.shingle_set")) & _may_match("x", "y"))
            .select("a", "b", F.col("x.doc").alias("a_doc"), F.col("y.doc").alias("b_doc")))
    pairs = pairs.distinct()
    more = saved(_verified(pairs, docs, text, keep), "links")
    joined = components(links.union(more))

    # The smallest row id of each component, for every set that is in one.
    home = sets.join(joined, F.col("shingle_set") == F.col("node"), "left").select(
        "shingle_set", "doc", F.coalesce("component", "shingle_set").alias("component"))
    least = home.groupBy("component").agg(F.min("doc").alias("component_id"))
    home = home.join(least, "component").select(F.col("shingle_set").alias("own_set"), "component_id")
    return (rows.join(home, F.col("shingle_set") == F.col("own_set"), "left")
            .select(F.col("doc").alias(keep), "n_shingles", F.coalesce("component_id", "doc").alias("component_id")))


@other_columns_aside
def without_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, the one with the smallest ``doc_id``, and all that are alone.

    A document stays if any row with its id would, so rows without an id, and
    different texts under one id, are never lost. Of repeated rows one stays.
    """
    groups = similar_texts(docs)
    ids = groups.where("doc_id is not null").groupBy("doc_id").agg(
        F.min(F.col("component_id") < F.col("doc_id")).alias("copy"), F.count("*").alias("rows")).where("copy or rows > 1")
    rows = docs.join(broadcast_if_small(ids, 2_000_000, materialize=True), "doc_id", "left").where("not coalesce(copy, false)")
    repeated = rows.where("rows > 1").select(*docs.columns).dropDuplicates(["doc_id", "text"])
    return rows.where("rows is null or rows = 1").select(*docs.columns).union(repeated)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its number of shingles and the group of near copies that it is in."""
    return similar_texts(documents(spark, tables_dir))
