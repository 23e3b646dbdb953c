"""Toxicity of texts by a classifier chain over labelled categories.

Categories are predicted one after the other by logistic models on words and
word beginnings. Each model also gets the probabilities of the categories before
it. To learn what these are worth on new texts, it is trained with predictions
that models of the earlier category made for rows they had not seen.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetape.llm.memory import give_back, gives_back
from pricetape.llm.tables import documents, other_columns_aside, saved, table
from pricetape.llm.words import Texts, mix, texts, words

# Labelled rows to learn from, at most: those with the smallest hashes of their ids.
TRAINING_ROWS = 20_000
# Tasks that work on these.
TASKS = 16
# Words and word beginnings that the models look at, for each category.
FEATURES = 1_000
# A word's first bytes are features too, so that endings do not hide a known stem.
STEMS = (4, 6)
FOLDS = 3
# Least chi-squared of a feature with one degree of freedom: chance gives one in 10,000 so much.
EVIDENCE = 15
RIDGE = 0.3
# Probability from which on a text counts as toxic.
TOXIC = 0.5
# Rows that a feature must occur in.
SUPPORT = 3
# Training rows that are worked on at once: what is computed for each of their features stays small.
BLOCK = 512


def text_features(t: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the letters-only words and word beginnings of some texts, and each one's text."""
    # Punctuation counts as white space here, so that "word" and "word," are one feature.
    plain = t.data.copy()
    letter = (plain >= 0x80) | ((plain | 0x20) >= 0x61) & ((plain | 0x20) <= 0x7A)
    plain[~letter] = 0x20
    found = words(Texts(plain, t.starts, t.first_row))
    row = np.repeat(np.arange(len(t)), np.diff(found.first))
    hashes, rows = [found.hashes], [row]
    for size in STEMS:
        longer = np.flatnonzero(found.end - found.begin > size)
        code = np.zeros(len(longer), np.uint64)
        for k in range(size):
            byte = plain[found.begin[longer] + k]
            code = (code << np.uint64(8)) | np.where(byte < 0x80, byte | 0x20, byte).astype(np.uint64)
        hashes.append(mix(code + np.uint64(size << 56)))
        rows.append(row[longer])
    return np.concatenate(hashes).view(np.int64), np.concatenate(rows)


@dataclass
class LinearModel:
    """A logistic model on feature values and on the logits of the categories before."""

    weights: np.ndarray
    chained: np.ndarray
    bias: float

    def logit(self, row: np.ndarray, col: np.ndarray, value: np.ndarray, rows: int, before: np.ndarray) -> np.ndarray:
        return np.bincount(row, self.weights[col] * value, minlength=rows) + before @ self.chained + self.bias


@dataclass
class ToxicityChain:
    """The features looked at, in ascending order, and a model for each category in turn."""

    categories: Sequence[str]
    features: np.ndarray
    models: list[LinearModel] = field(default_factory=list)

    def probabilities(self, row: np.ndarray, col: np.ndarray, value: np.ndarray, rows: int) -> np.ndarray:
        """One column for each category, each fed with the ones before."""
        logits = np.zeros((rows, 0))
        for model in self.models:
            logits = np.column_stack([logits, model.logit(row, col, value, rows, logits)])
        return 1 / (1 + np.exp(-logits.clip(-30, 30)))


@dataclass
class Block:
    """The training rows of a slice, with the row (from the slice's start), column and value of each of their features."""

    own: slice
    row: np.ndarray
    col: np.ndarray
    value: np.ndarray


def _fit(blocks: Sequence[Block], before: np.ndarray, label: np.ndarray, features: int, used: np.ndarray, steps: int = 300) -> LinearModel:
    """Ridge logistic regression on the ``used`` rows by accelerated gradient steps."""
    rows, known = len(label), features + before.shape[1]
    # The chained logits and the bias are dense columns behind the sparse ones.
    dense = np.column_stack([before, np.ones(rows)]) * used[:, None]
    reach, curve = np.abs(dense).sum(axis=1), np.zeros(known + 1)
    for b in blocks:
        reach[b.own] += np.bincount(b.row, b.value, minlength=len(label[b.own])) * used[b.own]
        np.add.at(curve, b.col, b.value * reach[b.own][b.row])
    curve[features:] = np.abs(dense).T @ reach
    curve = 0.25 * curve + RIDGE
    weights = ahead = np.zeros(known + 1)
    momentum = 1.0
    for _ in range(steps):
        error, slope = dense @ ahead[features:], np.zeros(known + 1)
        for b in blocks:
            # Stored small, but numpy would widen them at each use.
            row, col = b.row.astype(np.intp), b.col.astype(np.intp)
            logit = np.bincount(row, ahead[col] * b.value, minlength=len(label[b.own])) + error[b.own]
            error[b.own] = used[b.own] * (1 / (1 + np.exp(-logit.clip(-30, 30))) - label[b.own])
            np.add.at(slope, col, error[b.own][row] * b.value)
        slope[features:] = dense.T @ error
        slope[:known] += RIDGE * ahead[:known]
        after = ahead - slope / curve
        momentum, last = (1 + (1 + 4 * momentum ** 2) ** 0.5) / 2, momentum
        ahead, weights = after + (last - 1) / momentum * (after - weights), after
    return LinearModel(weights[:features], weights[features:known], float(weights[known]))


def _values(hashes: np.ndarray, row: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value (1 for one occurrence, 2 for three) of the known features."""
    if not len(features):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    at = np.searchsorted(features, hashes).clip(max=len(features) - 1)
    known = features[at] == hashes
    cell, count = np.unique(row[known] * len(features) + at[known], return_counts=True)
    return cell // len(features), cell % len(features), np.log2(1 + count)


def train_chain(labelled: DataFrame, categories: Sequence[str], text: str = "text", key: str = "doc_id",
                training_rows: int = TRAINING_ROWS) -> ToxicityChain:
    """Learns the chain from at most ``training_rows`` rows with a text and 0/1 ``categories``.

    Counting features is a Spark job. Only the chosen features of the training
    rows reach the driver. A null label leaves its row out of that category's
    training; without a label of both kinds, a category's model is constant.
    """
    @gives_back
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in texts(batch.column(0)):
                hashes, row = text_features(t)
                hashes = hashes[np.argsort(row, kind="stable")]
                bounds = np.concatenate(([0], np.cumsum(np.bincount(row, minlength=len(t)))))
                own = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes))
                yield pa.RecordBatch.from_arrays([*(c.slice(t.first_row, len(t)) for c in batch.columns[1:]), own],
                                                 names=[*batch.schema.names[1:], "features"])

    labels = [F.col(c).cast("double").alias(f"label{i}") for i, c in enumerate(categories)]
    sample = (labelled.where(F.col(text).isNotNull())
              .select(F.col(text).alias("text"), F.xxhash64(key).alias("_order"), *labels)
              .orderBy("_order", "text").limit(training_rows))
    schema = "_order long, " + ", ".join(f"label{i} double" for i in range(len(categories))) + ", features array<bigint>"
    # The limit leaves all rows in one partition.
    rows = saved(sample.repartition(TASKS).mapInArrow(describe, schema), "labelled_features")

    n, totals = F.count("*"), []
    for i in range(len(categories)):
        totals += [F.count(f"label{i}").alias(f"n{i}"), F.coalesce(F.sum(f"label{i}"), F.lit(0.0)).alias(f"yes{i}")]
    total = rows.agg(*totals).first()
    counts = (rows.withColumn("feature", F.explode(F.array_distinct("features"))).groupBy("feature").agg(n.alias("n"), *totals)
              .where(F.col("n") >= SUPPORT))
    chosen: set[int] = set()
    for i in range(len(categories)):
        labelled, yes = total[f"n{i}"], total[f"yes{i}"]
        if 0 < yes < labelled:
            # Chi-squared of having the feature against having the label.
            expected = F.col(f"n{i}") * yes / labelled
            score = F.pow(F.col(f"yes{i}") - expected, 2) / (expected * (1 - yes / labelled) * (1 - F.col(f"n{i}") / (labelled + 1)))
            best = counts.where((F.col(f"n{i}") > 0) & (score > EVIDENCE)).orderBy(score.desc(), "feature").limit(FEATURES)
            chosen.update(r["feature"] for r in best.select("feature").collect())
    chain = ToxicityChain(tuple(categories), np.array(sorted(chosen), np.int64))

    @gives_back
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("features")
            row, col, value = _values(own.flatten().to_numpy(), np.repeat(np.arange(len(own)), own.value_lengths().to_numpy()),
                                      chain.features)
            bounds = pa.array(np.searchsorted(row, np.arange(len(own) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(bounds, pa.array(x)) for x in (col.astype(np.int32), value)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *lists], names=[*batch.schema.names[:-1], "cols", "values"])

    # As Arrow and in blocks: Python objects or copies of all features would take the driver several times the memory.
    small = rows.mapInArrow(pick, schema.replace("features array<bigint>", "cols array<int>, values array<double>")).toArrow()
    small = small.take(np.argsort(small["_order"].to_numpy(), kind="stable")).combine_chunks()
    blocks = []
    for first in range(0, len(small), BLOCK):
        cols, values = (small[c].slice(first, BLOCK).combine_chunks() for c in ("cols", "values"))
        row = np.repeat(np.arange(len(cols), dtype=np.int32), cols.value_lengths())
        blocks.append(Block(slice(first, first + BLOCK), row, cols.flatten().to_numpy(), values.flatten().to_numpy()))
    # What fetching and sorting took is free by now.
    give_back()
    fold = small["_order"].to_numpy() % FOLDS
    unseen = np.zeros((len(small), 0))
    for i in range(len(categories)):
        label = small[f"label{i}"].to_numpy()
        known = (~np.isnan(label)).astype(np.float64)
        label = np.nan_to_num(label)
        fit = lambda used: _fit(blocks, unseen, label, len(chain.features), used.astype(bool))
        chain.models.append(fit(known))
        held = np.zeros(len(small))
        if i + 1 < len(categories):
            for k in range(FOLDS):
                model = fit(known * (fold != k))
                for b in blocks:
                    logit = model.logit(b.row, b.col, b.value, len(held[b.own]), unseen[b.own])
                    held[b.own] = np.where(fold[b.own] == k, logit, held[b.own])
        unseen = np.column_stack([unseen, held])
    return chain


def score_toxicity(docs: DataFrame, chain: ToxicityChain, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and, for each category, its probability from 0 to 1.

    A text without known features, as an empty or null one, gets what the
    categories' biases say.
    """
    @gives_back
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((0, len(chain.models)))]
            for t in texts(batch.column(0)):
                found.append(chain.probabilities(*_values(*text_features(t), chain.features), len(t)))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *map(pa.array, np.concatenate(found).T)],
                                             names=[*keep, *chain.categories])

    rows = docs.select(F.col(text).alias("_text"), *keep)
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:]]
    return rows.mapInArrow(score, ", ".join([*fields, *(f"`{c}` double" for c in chain.categories)]))


def toxicity_chain(docs: DataFrame, labels: DataFrame) -> ToxicityChain:
    """The chain low quality, then toxicity, learned from the ``docs`` that have ``labels`` (doc_id, quality, toxic).

    The labels have no finer kinds of toxicity; a table with more label columns
    makes a longer chain.
    """
    labels = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), F.col("toxic").alias("toxicity"))
    chosen = labels.where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    # The limit bounds what is broadcast.
    return train_chain(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), ("low_quality", "toxicity"))


@other_columns_aside
def without_toxic(docs: DataFrame, chain: ToxicityChain) -> DataFrame:
    """The rows of ``docs`` whose text is not toxic; those without a text stay."""
    # The probabilities get names that no column of the documents has.
    chain = replace(chain, categories=[f"_chain{i}" for i in range(len(chain.categories))])
    scored = score_toxicity(docs, chain, keep=docs.columns)
    return scored.where(F.col(chain.categories[-1]) < TOXIC).select(*docs.columns)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the probabilities of the chain, and whether it is ``toxic`` (0.5 or more)."""
    docs = documents(spark, tables_dir)
    scored = score_toxicity(docs, toxicity_chain(docs, table(spark, tables_dir, "labels")))
    return scored.select("doc_id", (F.col("toxicity") >= TOXIC).alias("toxic"), "toxicity", "low_quality")
