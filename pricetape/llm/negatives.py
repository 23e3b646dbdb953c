"""Hard negatives: rows of another label that lie close to an anchor, but not as close as its positives.

Scores are exact inner products of integer vectors, worked out by the method of the
Four Russians. For every eight dimensions an anchor gets a table with the sums of all
256 subsets of its eight components. A candidate's components are kept as bit planes,
so that a byte holds one bit of eight neighbouring components: looked up in the table,
it gives that bit's part of the score. The parts are shifted by the bit's place and
added up, the sign bit's with a minus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricetape.llm.tables import saved
from pricetape.operators.ordered import numbered
from pricetape.session import run_folder

POSITIVES = 5
NEGATIVES = 10
# A negative scores at least and at most so many hundredths of the positive's score.
BAND = (30, 90)
# Anchors whose tables a task holds at once: 64 dimensions take 16 KB each.
ANCHORS_TOGETHER = 1024
# Candidates scored in one step.
STEP = 2048


def bit_planes(vectors: np.ndarray, planes: int) -> np.ndarray:
    """The two's complement bits of integer rows: [row, plane, group of eight components] as bytes."""
    bits = (vectors[:, None, :] >> np.arange(planes)[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """The sum of every subset of eight neighbouring components: [group, subset, anchor]."""
    groups = anchors.reshape(len(anchors), -1, 8).transpose(1, 2, 0)
    # Half the width does where no sum can leave it.
    narrow = np.abs(anchors).astype(float).sum(axis=1).max(initial=0) < 2 ** 31
    sums = np.zeros((len(groups), 256, len(anchors)), np.int32 if narrow else np.int64)
    for bit in range(8):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + groups[:, bit, None]
    return sums


def scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner products [row, anchor] of rows given as bit planes with anchors given as subset sums."""
    total = np.zeros((len(planes), sums.shape[2]), np.int64)
    last = planes.shape[1] - 1
    for plane in range(last + 1):
        part = np.zeros(total.shape, sums.dtype)
        for group, table in enumerate(sums):
            part += table[planes[:, plane, group]]
        part = part.astype(np.int64) << plane
        total += -part if plane == last else part
    return total


def best(row_scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, ties by smaller id."""
    places = np.arange(len(row_scores))
    if len(places) > count:
        places = np.flatnonzero(row_scores >= np.partition(row_scores, -count)[-count])
    return places[np.lexsort((ids[places], -row_scores[places]))][:count]


def _integers(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and the vector times ``scale``, rounded down; only rows with a label and all components finite."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    return (vectors.where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
            .select("vec_id", F.col("label").cast("long").alias("label"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector")))


def _as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Lists of integers as rows of a matrix, with zeros after the shorter ones."""
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), width), np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    matrix[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = vectors.flatten().to_numpy()
    return matrix


def _scored(rows: DataFrame, anchors: pa.Table, planes: int, width: int, same_label: bool, pick: Callable[[int, np.ndarray, np.ndarray], Iterator]) -> DataFrame:
    """Scores every anchor against all rows with its label, or all with another.

    ``pick`` gets an anchor's place, the scores and the ids of some of these rows, and
    yields a number and the places of those to keep for it: anchor, turn, id, score.
    """
    labels_of = anchors.column("label").to_numpy()
    vectors = _as_matrix(anchors.column("vector").combine_chunks(), width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = subset_sums(vectors)
        for batch in batches:
            packed = np.frombuffer(b"".join(batch.column("planes").to_pylist()), np.uint8).reshape(batch.num_rows, planes, -1)
            for low in range(0, batch.num_rows, STEP):
                ids, labels = (batch.column(name).to_numpy()[low:low + STEP] for name in ("vec_id", "label"))
                found = [np.zeros((4, 0), np.int64)]
                for label in np.unique(labels_of):
                    mine, among = np.flatnonzero(labels_of == label), np.flatnonzero((labels == label) == same_label)
                    table = scores(packed[low:low + STEP][among], sums[:, :, mine]) if len(among) else np.zeros((0, len(mine)), np.int64)
                    for anchor, column in zip(mine, table.T, strict=True):
                        for turn, kept in pick(anchor, column, ids[among]):
                            found.append(np.stack([np.full(len(kept), anchor), np.full(len(kept), turn), ids[among][kept], column[kept]]))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found, axis=1)], names=["anchor", "turn", "id", "score"])

    return rows.mapInArrow(run, "anchor long, turn long, id long, score long")


def _ranked(found: DataFrame, count: int) -> DataFrame:
    """The ``count`` best of each anchor and turn over all tasks, with their ``rank`` from 1."""
    best_first = Window.partitionBy("anchor", "turn").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   band: tuple[int, int] = BAND) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring rows of other labels within ``band``.

    ``vectors`` has vec_id, label and embedding. Components are multiplied by
    ``scale`` and rounded down; a score is the inner product of the results, and equal
    scores go by smaller vec_id. An anchor's positives are the ``positives`` best other
    rows with its label. Negatives score ``band`` hundredths of the positive's score.

    Rows take no part whose label, vector or a component is null or not finite; a
    shorter vector ends with zeros. Repeated rows count as often as they come, and a
    copy of an anchor is another row. No anchors or no fitting rows give no rows.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.
    """
    rows = _integers(vectors, scale)
    span = rows.agg(F.max(F.size("vector")).alias("width"), F.max(F.array_max("vector")).alias("high"), F.min(F.array_min("vector")).alias("low")).first()
    width = -(-max(span["width"] or 0, 1) // 8) * 8
    planes = max((span["high"] or 0).bit_length(), (~(span["low"] or 0)).bit_length()) + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = bit_planes(_as_matrix(batch.column("vector"), width), planes)
            yield pa.record_batch({"vec_id": batch.column("vec_id"), "label": batch.column("label"), "planes": pa.array([b.tobytes() for b in bits], pa.binary())})

    packed = saved(rows.mapInArrow(pack, "vec_id long, label long, planes binary"), "bit_planes")
    anchors = numbered(rows.where(is_anchor), [], ["vec_id"], "number").withColumn("block", F.floor(F.col("number") / ANCHORS_TOGETHER))
    blocks = anchors.agg(F.max("block")).first()[0]
    path = f"{run_folder(rows.sparkSession, 'hard_negatives')}/negatives"
    low, high = band
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    rows.sparkSession.createDataFrame([], schema).write.parquet(path)
    for block in range(0 if blocks is None else blocks + 1):
        # One block of anchors reaches the driver and every task: at most ANCHORS_TOGETHER vectors and their positives.
        own = anchors.where(F.col("block") == block).select("vec_id", "label", "vector").toArrow()
        ids, matrix = own.column("vec_id").to_pylist(), _as_matrix(own.column("vector").combine_chunks(), width)
        itself = (matrix * matrix).sum(axis=1).tolist()

        def nearest(anchor: int, row_scores: np.ndarray, row_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
            yield 0, best(row_scores, row_ids, positives + 1)

        wanted: dict[int, list[tuple[int, int]]] = {i: [] for i in range(len(ids))}
        for r in _ranked(_scored(packed, own, planes, width, True, nearest), positives + 1).orderBy("anchor", "rank").collect():
            wanted[r["anchor"]].append((r["id"], r["score"]))
        for i, pairs in wanted.items():
            if (ids[i], itself[i]) in pairs:
                pairs.remove((ids[i], itself[i]))
            del pairs[positives:]

        def within(anchor: int, row_scores: np.ndarray, row_ids: np.ndarray, wanted=wanted) -> Iterator[tuple[int, np.ndarray]]:
            for turn, (_, score) in enumerate(wanted[anchor]):
                fits = np.flatnonzero((100 * row_scores >= low * score) & (100 * row_scores <= high * score))
                yield turn, fits[best(row_scores[fits], row_ids[fits], negatives)]

        pairs = [(i, turn, ids[i], other, score) for i, found in wanted.items() for turn, (other, score) in enumerate(found)]
        pairs = rows.sparkSession.createDataFrame(pairs, "anchor long, turn long, anchor_id long, positive_id long, positive_score long")
        (_ranked(_scored(packed, own, planes, width, False, within), negatives).join(F.broadcast(pairs), ["anchor", "turn"])
         .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
         .write.mode("append").parquet(path))
    return rows.sparkSession.read.schema(schema).parquet(path)
