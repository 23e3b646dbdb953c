"""Packing tokenised documents into training sequences by large-item matching and best fit.

A sequence holds at most two pieces longer than a third of it, so these are
matched first: the longest with the longest that still fits beside it. Shorter
pieces then go, longest first, where they leave the smallest gap. What decides
is only how many pieces there are of each length, so the packing is worked out
on these counts, at most one for each length, and covers all pieces alike.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricetape.llm.memory import gives_back
from pricetape.llm.tables import documents, saved
from pricetape.llm.tokens import Coder, vocabulary

CAPACITY = 2048
# Pieces of one length that one task ranks.
RANKED_TOGETHER = 1_000_000


@dataclass(frozen=True)
class Placement:
    """Where the pieces of one length ranked ``first`` to ``last - 1`` go.

    ``each`` of them, one behind the other from ``offset`` on, lie in every
    sequence from ``sequence`` on.
    """

    length: int
    first: int
    last: int
    sequence: int
    each: int
    offset: int


def pack_lengths(counts: Mapping[int, int], capacity: int = CAPACITY) -> list[Placement]:
    """Places ``counts[length]`` pieces of each length, at most ``capacity`` long, into few sequences."""
    left = {n: c for n, c in counts.items() if c > 0}
    ranked = dict.fromkeys(left, 0)
    placed: list[Placement] = []
    gaps: list[tuple[int, int, int]] = []  # gap, first sequence and number of sequences alike, by gap
    opened = 0

    def put(length: int, sequence: int, sequences: int, each: int, offset: int) -> None:
        first = ranked[length]
        ranked[length] += sequences * each
        left[length] -= sequences * each
        placed.append(Placement(length, first, ranked[length], sequence, each, offset))

    def gap(size: int, sequence: int, sequences: int) -> None:
        if size and sequences:
            insort(gaps, (size, sequence, sequences))

    large = sorted(n for n in left if 3 * n > capacity)
    for length in reversed(large):
        while left[length]:
            at = bisect_left(large, capacity - length + 1) - 1
            while at >= 0 and not (left[large[at]] > (large[at] == length)):
                at -= 1
            partner = large[at] if at >= 0 else 0
            if partner == length:
                pairs = left[length] // 2
                put(length, opened, pairs, 2, 0)
            elif partner:
                pairs = min(left[length], left[partner])
                put(length, opened, pairs, 1, 0)
                put(partner, opened, pairs, 1, length)
            else:
                pairs = left[length]
                put(length, opened, pairs, 1, 0)
            gap(capacity - length - partner, opened, pairs)
            opened += pairs

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, (length, -1, -1))
            if at == len(gaps):
                sequences = -(-left[length] // (capacity // length))
                insort(gaps, (capacity, opened, sequences))
                opened += sequences
                continue
            size, sequence, sequences = gaps.pop(at)
            # The smallest gap that fits stays the smallest until it is used up.
            each = min(size // length, left[length])
            used = min(sequences, left[length] // each)
            put(length, sequence, used, each, capacity - size)
            gap(size - each * length, sequence, used)
            gap(size, sequence + used, sequences - used)
    return placed


def token_pieces(docs: DataFrame, ranks: Mapping[bytes, int], text: str = "text", keep: tuple[str, ...] = ("doc_id",),
                 capacity: int = CAPACITY) -> DataFrame:
    """Tokenises every row and cuts what is longer than ``capacity``, so that only a first piece can be shorter.

    Returns the ``keep`` columns with piece, start, length, ids_crc32 (of the
    piece's ids as little-endian 32-bit integers) and the ``ids`` themselves.
    Each row's ids end with id 0; a null or empty text has only that.
    """
    coder = Coder(ranks)

    @gives_back
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, piece, start, length, crc, tokens = [], [], [], [], [], [np.zeros(0, "<u4")]
            for i, value in enumerate(batch.column(0)):
                ids = coder.ids(value.as_py())
                tokens.append(ids)
                bounds = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)] if len(ids) > capacity else [0, len(ids)]
                for k, (low, high) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    row.append(i)
                    piece.append(k)
                    start.append(low)
                    length.append(high - low)
                    crc.append(zlib.crc32(ids[low:high].tobytes()))
            own = [c.take(pa.array(row, pa.int64())) for c in batch.columns[1:]]
            # Pieces follow each other as their tokens do.
            ids = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *length]), pa.int32()), pa.array(np.concatenate(tokens).astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [*own, pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc)), ids],
                names=[*keep, "piece", "start", "length", "ids_crc32", "ids"])

    rows = docs.select(F.col(text).alias("_text"), *keep)
    own = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:])
    return rows.mapInArrow(cut, f"{own}, piece int, start long, length long, ids_crc32 long, ids array<int>")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds the ``sequence_id`` and ``offset`` of every piece to ``pieces``.

    ``pieces`` must be stored or cheap, as it is read three times: for the count
    of each length, for where each task's ranks begin, and for the result. The
    pieces of a common length are ranked in slices, so no task gets them all.
    """
    names = pieces.columns
    # The checksum stands for the ids where pieces are told apart.
    keys = [c for c in names if c != "ids"]
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    placed = sorted(pack_lengths(counts, capacity), key=lambda p: (p.length, p.first))
    slices = max(1, -(-max(counts.values(), default=0) // RANKED_TOGETHER)) * 8
    sliced = pieces.withColumn("_slice", F.pmod(F.xxhash64(*keys), F.lit(slices)).cast("int"))
    before = Window.partitionBy("length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sliced.groupBy("length", "_slice").count()
              .select("length", "_slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")))
    inside = Window.partitionBy("length", "_slice").orderBy(*keys)
    ranked = (sliced.join(starts, ["length", "_slice"])
              .select(*names, (F.col("_before") + F.row_number().over(inside) - 1).alias("_rank")))
    table = np.array([(p.length, p.first, p.sequence, p.each, p.offset) for p in placed], np.int64).reshape(-1, 5)
    shift = max(counts.values(), default=0) + 1

    @gives_back
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = table[:, 0] * shift + table[:, 1]
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("_rank").to_numpy()
            own = table[np.searchsorted(keys, length * shift + rank, "right") - 1]
            turn, slot = np.divmod(rank - own[:, 1], own[:, 3])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(own[:, 2] + turn), pa.array(own[:, 4] + slot * length)],
                                             names=[*names, "sequence_id", "offset"])

    own = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return ranked.mapInArrow(place, f"{own}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenises rows with a doc_id and a text and packs them into sequences of at most 2,048 tokens.

    ``tokenizer_dir`` (by default, what TOKENIZER_DIR names) holds the
    vocabulary. Returns doc_id, piece, start, length, ids_crc32, ids, sequence_id
    and offset for each piece: ``ids`` stand in that sequence from that offset on.
    """
    return pack(saved(token_pieces(docs, vocabulary(tokenizer_dir)), "token_pieces"))


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where all documents lie in sequences of at most 2,048 tokens, with checksums in place of the ids."""
    return pack(saved(token_pieces(documents(spark, tables_dir), vocabulary()).drop("ids"), "token_pieces"))
