"""Language identification with hyperdimensional letter n-gram profiles.

Every letter has a fixed random vector of +1 and -1. The vectors of three
neighbouring letters, permuted by their place, are bound by multiplication into
one trigram vector; a text is the bundle (sum) of its trigrams' vectors, and a
language is the bundle of its texts, each scaled to equal weight. A text gets
the language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetape.llm.memory import gives_back
from pricetape.llm.tables import documents
from pricetape.llm.words import Texts, mix, seeds, texts

DIMENSIONS = 1024
UNKNOWN = "und"
# Texts of at most this many bytes are bundled by one matrix product.
_STEP = 256 << 10
# Prototypes are summed as whole numbers of this unit, so that reruns agree to the last digit.
_UNIT = 1e-6

_letters: list[np.ndarray] = []


def letter_table() -> np.ndarray:
    """For every code point its lower-case letter, or 0 for what is not a letter."""
    if not _letters:
        table = np.zeros(0x110000, np.int64)
        for point in range(0x110000):
            char = chr(point)
            if char.isalpha():
                table[point] = ord(char.lower()[0])
        _letters.append(table)
    return _letters[0]


def trigrams(t: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the letter trigrams of some texts, and the text each is from.

    Runs of other characters count as one gap; a gap also surrounds each text.
    """
    points = np.frombuffer(t.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    leads = np.concatenate(([0], np.cumsum((t.data & 0xC0) != 0x80)))
    starts = leads[t.starts]
    # A gap goes before each text and after the last one.
    letters = np.insert(letter_table()[points], starts, 0)
    row = np.repeat(np.arange(len(t) + 1), np.append(np.diff(starts), 0) + 1)
    keep = np.ones(len(letters), bool)
    keep[1:] = (letters[1:] != 0) | (letters[:-1] != 0)
    letters, row = letters[keep], row[keep]
    if len(letters) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    a, b, c = letters[:-2], letters[1:-1], letters[2:]
    whole = b != 0
    return ((a << 42) | (b << 21) | c)[whole], row[1:-1][whole]


def gram_vectors(codes: np.ndarray, dimensions: int) -> np.ndarray:
    """The +1/-1 vector of each trigram: its letters' vectors, rolled by their place and multiplied."""
    mask, bound = (1 << 21) - 1, None
    lanes = seeds(dimensions // 64, salt=1)
    for place, shift in enumerate((42, 21, 0)):
        letters, at = np.unique((codes >> shift) & mask, return_inverse=True)
        bits = mix(mix(letters.astype(np.uint64))[:, None] ^ lanes[None, :]).view(np.uint8)
        bits = np.roll(bits, place, axis=1)[at]
        bound = bits if bound is None else bound ^ bits
    return 1 - 2 * np.unpackbits(bound, axis=1).astype(np.float32)


def _counted(t: Texts) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Rows, their trigram counts as a matrix, and the trigrams of its columns."""
    codes, row = trigrams(t)
    at, grams = pd.factorize(codes)
    # Many tiny texts would make a tall matrix, so it is cut by rows.
    height = max(1, (8 << 20) // max(1, len(grams)))
    for low in range(0, len(t), height):
        high = min(low + height, len(t))
        part = slice(*np.searchsorted(row, [low, high]))
        cells = np.bincount((row[part] - low) * len(grams) + at[part], minlength=(high - low) * len(grams))
        yield slice(low, high), cells.reshape(high - low, len(grams)).astype(np.float32), grams


def language_prototypes(labelled: DataFrame, text: str = "text", lang: str = "lang",
                        dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """The bundle of each language's texts, each text scaled to length one.

    Rows without a language, or without a letter, add nothing. Only one vector
    for each language reaches the driver.
    """
    @gives_back
    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for t in texts(batch.column(0), _STEP):
                for rows, counts, grams in _counted(t):
                    own = langs[t.first_row + rows.start:t.first_row + rows.stop]
                    counts /= np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)
                    names = [*dict.fromkeys(own)]
                    if len(grams):
                        totals = np.stack([counts[own == name].sum(axis=0) for name in names])
                        for name, vector in zip(names, totals @ gram_vectors(grams, dimensions), strict=True):
                            sums[name] = sums.get(name, 0) + np.rint(vector / _UNIT).astype(np.int64)
        for name, vector in sums.items():
            yield pa.record_batch({"lang": [name] * dimensions, "place": np.arange(dimensions, dtype=np.int32),
                                   "total": vector})

    rows = (labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"))
            .where(F.col("text").isNotNull() & F.col("lang").isNotNull())
            .mapInArrow(bundle, "lang string, place int, total long")
            .groupBy("lang", "place").agg(F.sum("total").alias("total"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "total"))).alias("vector"))
            .collect())
    return {r["lang"]: np.array([x["total"] for x in r["vector"]], np.float64) for r in sorted(rows)}


def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text",
                      keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row with ``lang_pred`` and ``score``.

    ``score`` is the cosine with the nearest prototype, from 0 to 1 (a negative
    one counts as 0). A text that is null or has no letter gets ``und`` and 0,
    as does every text when there is no prototype. Equal cosines go to the
    first language by name.
    """
    names = sorted(prototypes)
    matrix = np.stack([prototypes[n] / max(np.linalg.norm(prototypes[n]), 1e-12) for n in names], axis=1
                      ).astype(np.float32) if names else np.zeros((DIMENSIONS, 0), np.float32)

    @gives_back
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = np.array([*names, UNKNOWN], object)
        for batch in batches:
            best = np.full(batch.num_rows, len(names))
            score = np.zeros(batch.num_rows)
            for t in texts(batch.column(0), _STEP) if names else ():
                for rows, counts, grams in _counted(t):
                    if not len(grams):
                        continue
                    vectors = counts @ gram_vectors(grams, len(matrix))
                    cosines = vectors @ matrix / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)
                    some = counts.any(axis=1)
                    at = slice(t.first_row + rows.start, t.first_row + rows.stop)
                    best[at] = np.where(some, cosines.argmax(axis=1), len(names))
                    score[at] = np.where(some, cosines.max(axis=1).clip(0, 1), 0)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(labels[best], pa.string()), pa.array(score)],
                                             names=[*keep, "lang_pred", "score"])

    rows = docs.select(F.col(text).alias("_text"), *keep)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:])
    return rows.mapInArrow(predict, f"{schema}, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from four fifths of the labelled ones.

    Documents whose ``crc32(doc_id) % 5`` is 0 are held out of the learning, so
    the accuracy on them is that on new texts. A null id is never learned from.
    """
    docs = documents(spark, tables_dir)
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    prototypes = language_prototypes(docs.where(fold != 0))
    rows = docs.select("doc_id", "text", F.coalesce(fold == 0, F.lit(False)).alias("held_out"))
    return identify_language(rows, prototypes, keep=("doc_id", "held_out"))
