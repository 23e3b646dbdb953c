"""Passages that several documents share, found by compact windows of min-hashes.

Under one hash function, all stretches of a text whose smallest shingle hash is
the same one form a compact window: from one smaller hash to the next, a node of
the text's Cartesian tree. Only windows of at least a passage's length count, so
there are few. Copies of a passage lie in windows with the same smallest hash
under nearly every hash function. Documents are candidates if windows under
enough functions agree, and are then compared shingle by shingle.

Documents that share a window are not compared pair by pair, only each with the
earliest. As that one may hold an edited version, every stretch of a passage's
length that others may have word for word is then looked up by its own hash, and
its document compared with the earliest that has the same stretch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricetape.llm.memory import gives_back
from pricetape.llm.tables import documents, other_columns_aside, saved
from pricetape.llm.words import SHINGLE, mix, seeds, shingles, texts, words
from pricetape.session import broadcast_if_small

# Words of the shortest passage, and the hash functions in all and that must agree.
PASSAGE, HASHES, ENOUGH = 50, 6, 2
# Share of a passage's shingles that the other document must have: 0.89 of both is a Jaccard similarity of 0.8.
ALIKE = 8 / 9


def compact_windows(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first and last place, and smallest hash of each compact window of at least ``length`` hashes.

    Text ``i`` has ``hashes[first[i]:first[i + 1]]``. The smallest hash of every
    stretch of ``length`` comes from doubling; neighbours with the same one are
    one window.
    """
    n = len(hashes) - length + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    least, width = hashes, 1
    while 2 * width <= length:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[length - width:][:n])
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[:n]
    inside = np.arange(n) + length <= first[text + 1]
    at = np.flatnonzero(inside)
    if not len(at):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    new = np.ones(len(at), bool)
    new[1:] = (least[at[1:]] != least[at[:-1]]) | (text[at[1:]] != text[at[:-1]])
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(at)) - 1
    own = text[at[starts]]
    return own, at[starts] - first[own], at[ends] + length - 1 - first[own], least[at[starts]]


def _windows(docs: DataFrame, text: str, keep: str, passage: int) -> DataFrame:
    @gives_back
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for t in texts(batch.column(1)):
                found, first = shingles(words(t))
                for seed in seeds(HASHES, salt=2):
                    own, low, high, least = compact_windows(mix(found ^ seed), first, passage - SHINGLE + 1)
                    yield pa.record_batch({"least": least.view(np.int64), "doc": ids[t.first_row + own],
                                           "span": (low << 32) | high})

    rows = docs.where(F.col(keep).isNotNull()).select(F.col(keep).cast("long"), text)
    return rows.mapInArrow(find, "least long, doc long, span long")


def _shared(windows: DataFrame, key: str) -> DataFrame:
    """The windows whose ``key`` several documents have, with the earliest of these as ``leader``."""
    alike = Window.partitionBy(key)
    return (windows.withColumn("leader", F.min("doc").over(alike)).withColumn("_last", F.max("doc").over(alike))
            .where("leader < _last").drop("_last"))


def repeated_starts(doc: np.ndarray, span: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where stretches of ``length`` shingles begin that lie in a window under every hash function, as documents and spans.

    Rows of one document come together. Others can have a stretch word for word only if they share all its windows.
    """
    run = np.cumsum(np.append(False, doc[1:] != doc[:-1])) << 32
    at, row = np.unique(np.concatenate((run + (span >> 32), run + (span & 0xFFFFFFFF) - length + 2)), return_inverse=True)
    depth = np.cumsum(np.bincount(row[:len(doc)], minlength=len(at)) - np.bincount(row[len(doc):], minlength=len(at)))
    full = np.flatnonzero(depth >= HASHES)
    low, high = at[full], at[full + 1] - 1
    return doc[np.searchsorted(run, low >> 32 << 32)], ((low & 0xFFFFFFFF) << 32) | (high & 0xFFFFFFFF)


def stretch_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every stretch of ``length`` shingles, from hashes of stretches twice as long each time."""
    width = 1
    while 2 * width <= length:
        hashes = mix(hashes[:-width] * np.uint64(3) + hashes[width:])
        width *= 2
    n = len(hashes) + width - length
    return mix(hashes[:n] * np.uint64(5) + hashes[length - width:][:n])


def _exact_pairs(shared: DataFrame, docs: DataFrame, text: str, keep: str, length: int) -> DataFrame:
    """Each document beside the earliest one that has a stretch of ``length`` shingles exactly as it has."""
    @gives_back
    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last document may go on in the next batch.
        doc = span = np.zeros(0, np.int64)
        for batch in batches:
            doc, span = np.append(doc, batch.column(0).to_numpy()), np.append(span, batch.column(1).to_numpy())
            whole = np.searchsorted(doc, doc[-1]) if len(doc) else 0
            if whole:
                yield pa.record_batch(dict(zip(("doc", "span"), repeated_starts(doc[:whole], span[:whole], length), strict=True)))
            doc, span = doc[whole:], span[whole:]
        if len(doc):
            yield pa.record_batch(dict(zip(("doc", "span"), repeated_starts(doc, span, length), strict=True)))

    @gives_back
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                own = _shingles(batch.column(2)[i:i + 1])
                if len(own) < length:
                    continue
                spans = batch.column(1)[i].values.to_numpy()
                inside = np.zeros(len(own) - length + 1, bool)
                for low, high in zip((spans >> 32).tolist(), (spans & 0xFFFFFFFF).tolist(), strict=True):
                    inside[low:high + 1] = True
                found = np.unique(stretch_hashes(own, length)[inside]).view(np.int64)
                yield pa.record_batch({"stretch": found, "doc": np.full(len(found), batch.column(0)[i].as_py(), np.int64)})

    places = (shared.select("doc", "span").repartition("doc").sortWithinPartitions("doc")
              .mapInArrow(starts, "doc long, span long").groupBy("doc").agg(F.collect_list("span").alias("spans")))
    places = saved(places, "repeated_places")
    named = (places.join(_texts(docs, places.select(F.col("doc").alias("id")), text, keep), F.col("doc") == F.col("id"))
             .select("doc", "spans", "text").mapInArrow(name, "stretch long, doc long"))
    return _shared(named, "stretch").where("leader < doc").select("doc", "leader").distinct()


def _texts(docs: DataFrame, ids: DataFrame, text: str, keep: str) -> DataFrame:
    """id and text of the documents in ``ids``, one row for each."""
    rows = docs.select(F.col(keep).cast("long").alias("id"), F.col(text).alias("text"))
    return rows.join(broadcast_if_small(ids, 2_000_000), "id", "left_semi").groupBy("id").agg(F.min("text").alias("text"))


def common_passages(own: np.ndarray, other: np.ndarray, passage: int = PASSAGE) -> list[tuple[int, int]]:
    """First and last word (exclusive) of each passage of ``own`` that ``other`` has too.

    Both are shingle hashes in order. Runs of common shingles are joined over
    changed words as long as 8 in 9 shingles are common.
    """
    common = np.isin(own, other)
    edge = np.flatnonzero(np.diff(np.concatenate(([0], common.astype(np.int8), [0]))))
    found: list[list[int]] = []  # first shingle, end, common shingles
    for low, high in zip(edge[::2].tolist(), edge[1::2].tolist(), strict=True):
        if found and found[-1][2] + high - low >= ALIKE * (high - found[-1][0]):
            found[-1][1:] = high, found[-1][2] + high - low
        else:
            found.append([low, high, high - low])
    return [(low, high + SHINGLE - 1) for low, high, _ in found if high - low + SHINGLE - 1 >= passage]


def _compared(pairs: DataFrame, docs: DataFrame, text: str, keep: str, passage: int) -> DataFrame:
    """``keep``, first_word, end_word and kept_in of each passage that the documents of ``pairs`` share with their leaders."""
    rows = _texts(docs, pairs.select(F.explode(F.array("doc", "leader")).alias("id")).distinct(), text, keep)

    @gives_back
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached: tuple[int | None, np.ndarray] = None, np.zeros(0, np.uint64)
        for batch in batches:
            out = []
            docs_, leaders = batch.column(0), batch.column(1)
            for i in range(batch.num_rows):
                leader = leaders[i].as_py()
                if cached[0] != leader:
                    cached = leader, _shingles(batch.column(3)[i:i + 1])
                for low, high in common_passages(_shingles(batch.column(2)[i:i + 1]), cached[1], passage):
                    out.append((docs_[i].as_py(), low, high, leader))
            doc, low, high, leader = zip(*out, strict=True) if out else ((),) * 4
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (doc, low, high, leader)],
                                             names=[keep, "first_word", "end_word", "kept_in"])

    both = (pairs.join(rows.withColumnRenamed("text", "own"), F.col("doc") == F.col("id")).drop("id")
            .join(rows.withColumnRenamed("text", "other"), F.col("leader") == F.col("id")).select("doc", "leader", "own", "other"))
    return both.mapInArrow(compare, f"`{keep}` long, first_word long, end_word long, kept_in long")


def repeated_passages(docs: DataFrame, text: str = "text", keep: str = "doc_id", passage: int = PASSAGE) -> DataFrame:
    """Each passage of at least ``passage`` words that an earlier document has too.

    Returns the document's whole-number ``keep``, ``first_word`` and ``end_word``
    of the passage (words counted from 0), and ``kept_in``, the smaller id of the
    document that has it as well. Passages may differ in a word here and there,
    up to a Jaccard similarity of 0.8 of their five-word shingles. Rows with a
    null id are not looked at; rows with the same id count as one document, of
    which the first text by order is compared.
    """
    length = passage - SHINGLE + 1
    shared = saved(_shared(_windows(docs, text, keep, passage), "least"), "shared_windows")
    pairs = (shared.where("leader < doc").groupBy("doc", "leader").agg(F.countDistinct("least").alias("hashes"))
             .where(F.col("hashes") >= ENOUGH).drop("hashes"))
    exact = _exact_pairs(shared, docs, text, keep, length)
    return _compared(saved(pairs.union(exact).distinct(), "passage_candidates"), docs, text, keep, passage)


def _shingles(text: pa.Array) -> np.ndarray:
    return next((shingles(words(t))[0] for t in texts(text)), np.zeros(0, np.uint64))


@other_columns_aside
def without_passages(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, n_chars and other columns) without the passages that an earlier document has.

    A document of which no word is left goes. Rows that share an id, or have
    none, stay as they are.
    """
    shared = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    spans = (repeated_passages(docs).groupBy("doc_id").agg(F.collect_list(F.struct("first_word", "end_word")).alias("_spans"))
             .join(shared, "doc_id", "left_anti"))
    rows = docs.join(broadcast_if_small(spans, 200_000, materialize=True), "doc_id", "left")
    others = [c for c in docs.columns if c not in ("text", "n_chars")]

    @gives_back
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = []
            for text, spans in zip(batch.column(0), batch.column(1), strict=True):
                t = next(texts(pa.array([text.as_py()], pa.string())))
                found, keep = words(t), np.ones(len(t.data), bool)
                begin = np.append(found.begin, len(t.data))
                for span in spans.as_py():
                    keep[begin[span["first_word"]]:begin[span["end_word"]]] = False
                left.append(t.data[keep].tobytes().decode("utf-8").rstrip())
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], pa.array(left, pa.string()), pa.array([len(x) for x in left], pa.int64())],
                                             names=[*others, "text", "n_chars"])

    own = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others)
    changed = rows.where("_spans is not null").select("text", "_spans", *others).mapInArrow(cut, f"{own}, text string, n_chars long")
    return rows.where("_spans is null").select(*docs.columns).union(changed.where("text <> ''").select(*docs.columns))


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of 50 words or more that a document shares with an earlier one."""
    return repeated_passages(documents(spark, tables_dir))
