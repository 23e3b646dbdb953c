"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A code's bytes are its segments. Codes are looked up by each segment, first where
it is equal, then where it differs in one bit, and so on. Once the segments up to
the s-th have been searched to radius r, of m in all, every code within a Hamming
distance of m * r + s has been seen; the search ends when the k-th best distance
is no larger than that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricetape.llm.tables import saved, table

NEIGHBOURS = 10
# Codes that one task indexes, and queries that it answers at a time, about.
INDEXED, ASKED = 50_000, 2_000

_COUNT = np.bitwise_count(np.arange(256, dtype=np.uint8))
#: The bytes with each number of ones.
_MASKS = [np.flatnonzero(_COUNT == r).astype(np.uint8) for r in range(9)]


class CodeIndex:
    """Codes, one row of bytes each, and for each segment the codes in order of its value."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.order = [np.argsort(codes[:, s], kind="stable") for s in range(codes.shape[1])]
        self.starts = [np.searchsorted(codes[o, s], np.arange(257)) for s, o in enumerate(self.order)]

    def nearest(self, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and distances of the ``k`` nearest codes, and of all others as near as the k-th."""
        segments = len(code)
        seen = np.zeros(len(self.codes), bool)
        counts = np.zeros(8 * segments + 1, np.int64)
        found, distances = [], []
        for radius in range(9):
            for s in range(segments):
                starts, order = self.starts[s], self.order[s]
                rows = np.concatenate([order[starts[v]:starts[v + 1]] for v in (_MASKS[radius] ^ code[s]).tolist()])
                rows = rows[~seen[rows]]
                seen[rows] = True
                apart = _COUNT[self.codes[rows] ^ code].sum(axis=1, dtype=np.int64)
                counts += np.bincount(apart, minlength=len(counts))
                found.append(rows)
                distances.append(apart)
                if counts[:segments * radius + s + 1].sum() >= k:
                    break
            else:
                continue
            break
        rows, apart = np.concatenate(found), np.concatenate(distances)
        worst = int(np.searchsorted(np.cumsum(counts), min(k, len(rows))))
        return rows[apart <= worst], apart[apart <= worst]


def binary_codes(vectors: DataFrame, vector: str, key: str) -> DataFrame:
    """``id`` and ``code``: a bit for each dimension, one where the value is above the mean over all rows.

    Missing values are not above it. Rows without an id or a vector are left out.
    """
    rows = vectors.where(F.col(key).isNotNull() & (F.size(F.coalesce(vector, F.array())) > 0)).select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    means = {r["pos"]: r["mean"] for r in rows.select(F.posexplode("vector")).groupBy("pos").agg(F.avg(F.nanvl("col", F.lit(None))).alias("mean")).collect()}
    middle = np.array([np.nan if means[i] is None else means[i] for i in range(len(means))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(1)
            sizes = vectors.value_lengths().to_numpy()
            bits = np.zeros((batch.num_rows, len(middle)), bool)
            row = np.repeat(np.arange(len(sizes)), sizes)
            place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            bits[row, place] = vectors.flatten().to_numpy(zero_copy_only=False) > middle[place]
            yield pa.record_batch({"id": batch.column(0), "code": pa.array([x.tobytes() for x in np.packbits(bits, axis=1)], pa.binary())})

    return rows.mapInArrow(encode, f"id {rows.schema['id'].dataType.simpleString()}, code binary")


def nearest_codes(codes: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest of all ``codes`` for each row for which ``is_query`` holds, itself included.

    Returns query_id, rank (from 1), neighbour_id and distance in bits; equal
    distances are ranked by id. Equal codes are asked for once, and of each code
    only the ``k`` smallest ids can be among the nearest. Queries meet the codes
    in blocks; each block's best are then ranked together.
    """
    kind = codes.schema["id"].dataType.simpleString()
    queries = codes.where(is_query)
    asked = queries.select("code").distinct()
    smallest = Window.partitionBy("code").orderBy("id")
    index = codes.withColumn("rank", F.row_number().over(smallest)).where(F.col("rank") <= k).drop("rank")
    blocks = max(1, -(-codes.count() // INDEXED))
    turns = max(1, -(-asked.count() // ASKED))
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = index.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("turn", spread(turns))
    asked = asked.withColumn("turn", F.pmod(F.xxhash64("code"), F.lit(turns)).cast("int")).withColumn("block", spread(blocks))

    def search(known: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(known) and len(wanted):
            as_bytes = lambda column: np.frombuffer(b"".join(column), np.uint8).reshape(len(column), -1)
            tables, ids = CodeIndex(as_bytes(known["code"])), known["id"].to_numpy()
            for code, value in zip(wanted["code"], as_bytes(wanted["code"]), strict=True):
                rows, apart = tables.nearest(value, k)
                best = np.lexsort((ids[rows], apart))[:k]
                out.append(pd.DataFrame({"code": [code] * len(best), "neighbour_id": ids[rows[best]], "distance": apart[best]}))
        return pd.concat(out) if out else pd.DataFrame({"code": [], "neighbour_id": [], "distance": []})

    best = (index.groupBy("block", "turn").cogroup(asked.groupBy("block", "turn"))
            .applyInPandas(search, f"code binary, neighbour_id {kind}, distance int"))
    nearest = Window.partitionBy("code").orderBy("distance", "neighbour_id")
    best = best.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    return queries.join(best, "code").select(F.col("id").alias("query_id"), "rank", "neighbour_id", "distance")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings, by their binary codes, of every one whose vec_id is divisible by 20."""
    codes = saved(binary_codes(table(spark, tables_dir, "embeddings"), "embedding", "vec_id"), "binary_codes")
    return nearest_codes(codes, F.col("id") % 20 == 0)
