"""Packing with a controlled mixture: every window of tokens holds its sources in target proportions.

The documents of a source wait in a queue, end to end. Windows are filled in
rounds: each round gives every queue what it is owed, its share of the window and
what it was owed but did not get before (its deficit, always under a token). So
after any number of windows a queue has given its share of them to within a token,
and how far each queue is at any window follows from its share alone. That lets
every task cut its own documents, with the deficits that the windows before it left.

When a queue is empty, the others share its part. Without given weights a source
weighs as much as it has tokens, so that all queues end together.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetape.llm.memory import gives_back
from pricetape.llm.tables import documents, saved
from pricetape.llm.tokens import Coder, vocabulary
from pricetape.operators.ordered import running_before
from pricetape.session import broadcast_if_small

WINDOW = 1024
# A source that is owed fewer tokens of a window waits in one queue with the others like it.
LEAST_OWED = 16


@dataclass(frozen=True)
class Phase:
    """A stretch of the output in which the same queues take turns.

    ``start`` tokens lie before it, of which queue ``i`` gave ``given[i]``. In it
    the queues before ``i`` give ``upto[i]`` tokens together, all of them ``upto[-1]``.
    """

    start: int
    given: tuple[int, ...]
    upto: tuple[int, ...]

    def served(self, queue: int, tokens: int) -> int:
        """What ``queue`` has given by the time that the phase has written ``tokens``."""
        return self.upto[queue + 1] * tokens // self.upto[-1] - self.upto[queue] * tokens // self.upto[-1]


def plan_phases(totals: Sequence[int], weights: Sequence[float]) -> list[Phase]:
    """Phases for queues of ``totals`` tokens, served by ``weights``; those without weight come last."""
    left, given, phases = list(totals), [0] * len(totals), []
    while any(left):
        by = {i: Fraction(weights[i]) for i, n in enumerate(left) if n and weights[i] > 0} or {i: Fraction(n) for i, n in enumerate(left) if n}
        first = min(by, key=lambda i: left[i] / by[i])
        rounds = left[first] / by[first]
        gives = [int(by[i] * rounds) if i in by else 0 for i in range(len(left))]
        upto = [sum(gives[:i]) for i in range(len(left) + 1)]
        phases.append(Phase(sum(given), tuple(given), tuple(upto)))
        given = [g + n for g, n in zip(given, gives, strict=True)]
        left = [n - g for n, g in zip(left, gives, strict=True)]
    return phases


def cut(phases: Sequence[Phase], queue: int, low: int, high: int, window: int = WINDOW) -> Iterator[tuple[int, int, int]]:
    """Cuts tokens ``low`` to ``high - 1`` of a queue: (token in the queue, token in the output, length) of each piece."""
    for phase in phases:
        own = phase.upto[queue + 1] - phase.upto[queue]
        at, end = max(low - phase.given[queue], 0), min(high - phase.given[queue], own)
        if at >= end:
            continue
        length = phase.upto[-1]
        number = (phase.start + at * length // own) // window
        while number * window > phase.start and phase.served(queue, number * window - phase.start) > at:
            number -= 1
        while at < end:
            begin, stop = max(number * window - phase.start, 0), min((number + 1) * window - phase.start, length)
            had, has = phase.served(queue, begin), phase.served(queue, stop)
            if at < has:
                before = phase.upto[queue] * stop // length - phase.upto[queue] * begin // length
                piece = min(has, end) - at
                yield phase.given[queue] + at, phase.start + begin + before + at - had, piece
                at += piece
            number += 1


def last_sequences(tokens: int, window: int = WINDOW) -> list[int]:
    """Where the sequences begin that hold what is left after the last full window: each as long as a power of two."""
    begins, at = [], tokens // window * window
    while at < tokens:
        begins.append(at)
        at += 1 << ((tokens - at).bit_length() - 1)
    return begins


def _tokenised(docs: DataFrame, coder: Coder) -> DataFrame:
    """Ids of every document, and how many tokens of its source come before it in the same task."""

    @gives_back
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, waiting = TaskContext.get().partitionId(), {}
        for batch in batches:
            ids, counts, before = [], [], []
            for text, name in zip(batch.column("text"), batch.column("queue_name").to_pylist(), strict=True):
                own = coder.ids(text.as_py())
                ids.append(own.astype("<u2").tobytes())
                counts.append(len(own))
                before.append(waiting.get(name, 0))
                waiting[name] = before[-1] + len(own)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"), batch.column("queue_name"), pa.array(ids, pa.binary()), pa.array(counts, pa.int64()),
                 pa.array([part] * len(ids), pa.int32()), pa.array(before, pa.int64())],
                names=["doc_id", "source", "queue_name", "ids", "doc_tokens", "part", "before"])

    # The name tells a missing source from an empty one.
    rows = docs.select("doc_id", "source", "text", F.concat(F.lit("="), F.coalesce("source", F.lit(""))).alias("queue_name"))
    rows = rows.withColumn("queue_name", F.when(F.col("source").isNull(), "").otherwise(F.col("queue_name")))
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    return rows.mapInArrow(encode, f"doc_id {kinds['doc_id']}, source {kinds['source']}, queue_name string, ids binary, doc_tokens long, part int, before long")


def _queues(parts: DataFrame, weights: Mapping[str | None, float] | None, window: int) -> tuple[Column, list[Phase]]:
    """The queue that each source waits in, and the phases in which the queues are served.

    Only sources that are owed at least LEAST_OWED tokens of a window have a queue
    of their own, so there are at most ``window / LEAST_OWED`` of them and one more.
    """
    totals = parts.groupBy("queue_name").agg(F.sum("tokens").alias("tokens"))
    if weights is None:
        totals = totals.withColumn("weight", F.col("tokens").cast("double"))
    else:
        named = [("" if name is None else f"={name}", float(weight)) for name, weight in weights.items()]
        chosen = parts.sparkSession.createDataFrame(named, "queue_name string, weight double")
        totals = totals.join(F.broadcast(chosen), "queue_name", "left").fillna(0.0, ["weight"])
    whole = totals.agg(F.sum("weight").alias("weight"), F.sum("tokens").alias("tokens")).first()
    if not whole["tokens"]:
        return F.lit(0), []
    least = (whole["weight"] or 1.0) * LEAST_OWED / window
    own = totals.where(F.col("weight") >= least).orderBy(F.desc("weight"), "queue_name").collect()
    spare = whole["weight"] - sum(r["weight"] for r in own)
    if own and 0 < spare < least:
        # The others are owed too little together, so the smallest source waits with them.
        spare += own.pop()["weight"]
    rest = whole["tokens"] - sum(r["tokens"] for r in own)
    queue = F.lit(len(own))
    for i, r in enumerate(own):
        queue = F.when(F.col("queue_name") == r["queue_name"], i).otherwise(queue)
    return queue, plan_phases([*(r["tokens"] for r in own), rest], [*(r["weight"] for r in own), spare])


def pack_mixed(docs: DataFrame, weights: Mapping[str | None, float] | None = None, window: int = WINDOW, tokenizer_dir: str | None = None) -> DataFrame:
    """Packs the tokens of all documents into sequences of ``window`` tokens that hold the sources by ``weights``.

    ``docs`` has doc_id, source and text. A null or empty text has one token, the
    end that each document gets; a null source is one of its own; repeated rows are
    packed as often as they come; no rows give none. Every token lies in one piece.
    All sequences are full, but for the last tokens, which fill sequences as long as powers of two.

    Returns for each piece its doc_id and source, where it starts in the document
    (start), length, ids_crc32 (of its ids as little-endian 32-bit integers), the
    document's doc_tokens, and its place: sequence_id and offset.
    """
    tokens = saved(_tokenised(docs, Coder(vocabulary(tokenizer_dir))), "document_tokens")
    parts = saved(tokens.groupBy("part", "queue_name").agg(F.sum("doc_tokens").alias("tokens")), "queue_parts")
    queue, phases = _queues(parts, weights, window)
    total = phases[-1].start + phases[-1].upto[-1] if phases else 0
    full, short = total // window, last_sequences(total, window)
    begins = running_before(parts.withColumn("queue", queue), ["queue"], ["part", "queue_name"], "tokens", "sum", "queued")
    rows = tokens.join(broadcast_if_small(begins.drop("tokens"), materialize=True), ["part", "queue_name"])

    @gives_back
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, start, length, crc, sequence, offset = [], [], [], [], [], []
            queues, begins = batch.column("queue").to_pylist(), batch.column("begin").to_pylist()
            for i, ids in enumerate(batch.column("ids")):
                own = np.frombuffer(ids.as_buffer(), "<u2").astype("<u4")
                for token, at, n in cut(phases, queues[i], begins[i], begins[i] + len(own), window):
                    first = token - begins[i]
                    while n:
                        number = at // window if at < full * window else full + bisect_right(short, at) - 1
                        begin = number * window if number < full else short[number - full]
                        # Pieces end with their window; only the shorter last sequences may cut them again.
                        end = short[number - full + 1] if full <= number < full + len(short) - 1 else at + n
                        part = min(n, end - at)
                        row.append(i)
                        start.append(first)
                        length.append(part)
                        crc.append(zlib.crc32(own[first:first + part]))
                        sequence.append(number)
                        offset.append(at - begin)
                        first, at, n = first + part, at + part, n - part
            own = [batch.column(name).take(pa.array(row, pa.int64())) for name in ("doc_id", "source", "doc_tokens")]
            yield pa.RecordBatch.from_arrays(
                [own[0], *(pa.array(x, pa.int64()) for x in (start, length, crc)), own[2], pa.array(sequence, pa.int64()), pa.array(offset, pa.int64()), own[1]],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source"])

    kinds = {f.name: f.dataType.simpleString() for f in tokens.schema.fields}
    return rows.select("doc_id", "source", "doc_tokens", "ids", "queue", (F.col("queued") + F.col("before")).alias("begin")).mapInArrow(
        place, f"doc_id {kinds['doc_id']}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, source {kinds['source']}")


def document_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 1,024 tokens, each with every source's share of all tokens."""
    return pack_mixed(documents(spark, tables_dir))
