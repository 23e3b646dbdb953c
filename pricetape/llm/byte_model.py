"""Text likelihood under a context-tree weighting model of bytes.

A text is its words, lower-cased and each followed by a space, and an end. The
model predicts it byte by byte from the bytes before, and each byte bit by bit.
For every bit it mixes the Krichevsky-Trofimov estimates of all context lengths,
from none to ``DEPTH`` bytes; the weight of each length is how well contexts of
that length, against longer ones, have coded the training texts.

The model is as large as the texts' variety, so no machine holds all of it.
Documents lie in blocks of bounded size. Each block lists its distinct byte
strings and words, Spark joins these with the model, and the block's texts are
scored with the answers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricetape.llm.memory import gives_back
from pricetape.llm.tables import documents, saved
from pricetape.llm.words import BLANK, LOWER, Texts, texts, words

# Bytes of context, and of text in a block.
DEPTH, BLOCK_BYTES = 5, 24 << 20
# Byte strings whose subtrees one task mixes at a time, about.
GROUP_STRINGS = 250_000
# New keys after which a block's keys are merged.
MERGED_KEYS = 1_000_000
SPACE, END = 0x20, 0x0A
# The end of a text as a token; words have other keys below 0, byte strings keys from 0 on.
END_TOKEN = -1


def byte_strings(t: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Each byte to predict, behind its context from the nearest byte to the farthest, and its text.

    Before a text's first byte come only ends.
    """
    solid = ~BLANK[t.data]
    before = np.concatenate(([0], np.cumsum(solid)))
    ends = before[words(t).end]
    stops = before[t.starts[1:]]
    at = np.concatenate((ends, np.repeat(stops, DEPTH)))
    gap = np.concatenate((np.full(len(ends), SPACE, np.uint8), np.full(len(stops) * DEPTH, END, np.uint8)))
    real = np.concatenate((np.ones(len(ends), bool), np.tile(np.arange(DEPTH) == 0, len(stops))))
    stream = np.insert(LOWER[t.data[solid]], at, gap)
    stream = np.concatenate((np.full(DEPTH, END, np.uint8), stream)).astype(np.int64)
    real = np.insert(np.ones(before[-1], bool), at, real)
    key = np.zeros(len(real), np.int64)
    for back in range(1, DEPTH + 1):
        key = (key << 8) | stream[DEPTH - back:len(stream) - back]
    key = (key << 8) | stream[DEPTH:]
    row = np.repeat(np.arange(len(t)), np.diff(before[t.starts]) + np.diff(np.searchsorted(ends, stops, "right"), prepend=0) + 1
                    ) if len(ends) else np.arange(len(t))
    return key[real], row


def tokens(t: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the words and ends of some texts, and the text of each."""
    found = words(t)
    row = np.repeat(np.arange(len(t)), np.diff(found.first))
    keys = np.minimum((found.hashes | np.uint64(1 << 63)).view(np.int64), END_TOKEN - 1)
    return np.concatenate((keys, np.full(len(t), END_TOKEN))), np.concatenate((row, np.arange(len(t))))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """ln(gamma(x)) for x > 0, by Stirling's series at x + 6."""
    z = x + 6
    shift = np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))
    return (z - 0.5) * np.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z ** 3) + 1 / (1260 * z ** 5) - shift


def block_cost(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """ln of the Krichevsky-Trofimov probability of a sequence with so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - math.log(math.pi)


def _weighted(stop: np.ndarray, deeper: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """ln of the even mixture of stopping here and going deeper, and the share of stopping in it."""
    both = np.logaddexp(stop, deeper)
    return both - math.log(2), np.exp(stop - both)


def mix_depths(key: np.ndarray, count: np.ndarray, shallowest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mixes the depths from ``DEPTH`` up to ``shallowest`` for ascending distinct byte strings and their counts.

    Returns the probability of each of the string's 8 bits (NaN where the
    shallowest context has never been seen), and the contexts' nodes, as
    ``context << 8 | 1 bits-so-far``, with the ln of their weighted probability.
    A context that was never seen leaves the word to the shorter one.
    """
    chance = np.full((len(key), 8), np.nan)
    below: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0))] * 8
    for depth in range(DEPTH, shallowest - 1, -1):
        context, at = np.unique(((key >> (8 * (DEPTH - depth + 1))) << 8) | (key & 0xFF), return_inverse=True)
        seen = np.bincount(at, count, minlength=len(context))
        for bit in range(8):
            byte = context & 0xFF
            node = (context - byte) | (1 << bit) | (byte >> (8 - bit))
            starts = np.flatnonzero(np.concatenate(([True], node[1:] != node[:-1])))
            own = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(node))))
            one = (byte >> (7 - bit)) & 1
            counts = np.stack([np.add.reduceat(seen * (one == value), starts) for value in (0, 1)])
            names, cost = node[starts], block_cost(*counts)
            share = np.ones(len(names))
            if depth < DEPTH:
                children, costs = below[bit]
                parents = ((children >> 16) << 8) | (children & 0xFF)
                deeper = np.bincount(np.searchsorted(names, parents), costs, minlength=len(names))
                cost, share = _weighted(cost, deeper)
            below[bit] = names, cost
            total = counts.sum(axis=0)[own]
            here = ((counts[one, own] + 0.5) / (total + 1))[at]
            share, known = share[own][at], (total > 0)[at]
            longer = chance[:, bit]
            mixed = np.where(np.isnan(longer), here, share * here + (1 - share) * longer)
            chance[:, bit] = np.where(known, mixed, np.nan)
    return chance, np.concatenate([b[0] for b in below]), np.concatenate([b[1] for b in below])


def _tree_parts(strings: DataFrame) -> DataFrame:
    """The bit chances of all byte strings, mixed down to two bytes of context, and the costs of these contexts' nodes.

    The contexts that end in the same two bytes are one subtree, and each group
    has some of these. Rows with a negative key are nodes, with their cost as
    only chance.
    """
    groups = max(16, strings.count() // GROUP_STRINGS)

    @gives_back
    def mix_part(part: pa.Table) -> pa.Table:
        part = part.sort_by("key")
        key = part.column("key").to_numpy()
        chance, nodes, cost = mix_depths(key, part.column("n").to_numpy().astype(float), 2)
        lists = pa.array([*chance.astype(np.float32), *cost[:, None].astype(np.float32)], pa.list_(pa.float32()))
        return pa.table({"key": np.concatenate((key, -1 - nodes)), "chance": lists})

    near = F.shiftright("key", 8 * (DEPTH - 1))
    return (strings.groupBy(F.pmod(F.xxhash64(near), F.lit(groups)).alias("group"))
            .applyInArrow(mix_part, "key long, chance array<float>"))


def _short_contexts(strings: DataFrame, parts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Counts and stop shares of every node with one byte of context and with none.

    There are at most 65,536 pairs of bytes, and as many nodes, so these reach the driver.
    """
    pairs = strings.groupBy(F.shiftright("key", 8 * DEPTH).alias("near"), F.col("key").bitwiseAND(0xFF).alias("byte")
                            ).agg(F.sum("n").alias("n")).collect()
    node = -1 - F.col("key")
    deeper_rows = (parts.where("key < 0").groupBy(F.shiftright(node, 16).alias("near"), node.bitwiseAND(0xFF).alias("node"))
                   .agg(F.sum(F.col("chance")[0].cast("double")).alias("cost")).collect())
    counts = np.zeros((256, 256, 2))
    for r in pairs:
        for bit in range(8):
            counts[r["near"], (1 << bit) | (r["byte"] >> (8 - bit)), (r["byte"] >> (7 - bit)) & 1] += r["n"]
    deeper = np.zeros((256, 256))
    for r in deeper_rows:
        deeper[r["near"], r["node"]] = r["cost"]
    cost, share = _weighted(block_cost(counts[..., 0], counts[..., 1]), deeper)
    root = counts.sum(axis=0)
    _, root_share = _weighted(block_cost(root[..., 0], root[..., 1]), cost.sum(axis=0))
    return counts, share, root, root_share


def string_scores(strings: DataFrame) -> DataFrame:
    """``key`` and log10 probability of each byte string's last byte after the others, from its training count ``n``."""
    parts = saved(_tree_parts(strings), "context_tree")
    short = _short_contexts(strings, parts)

    @gives_back
    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, share, root, root_share = short
        for batch in batches:
            key = batch.column("key").to_numpy()
            chance = batch.column("chance").flatten().to_numpy(zero_copy_only=False).reshape(-1, 8).astype(float)
            near, byte, total = key >> (8 * DEPTH), key & 0xFF, np.zeros(len(key))
            for bit in range(8):
                node, one = (1 << bit) | (byte >> (8 - bit)), (byte >> (7 - bit)) & 1
                here = (counts[near, node, one] + 0.5) / (counts[near, node].sum(axis=1) + 1)
                mixed = np.where(np.isnan(chance[:, bit]), here, share[near, node] * here + (1 - share[near, node]) * chance[:, bit])
                least = (root[node, one] + 0.5) / (root[node].sum(axis=1) + 1)
                known = counts[near, node].sum(axis=1) > 0
                total += np.log10(np.where(known, root_share[node] * least + (1 - root_share[node]) * mixed, least))
            yield pa.record_batch({"key": key, "value": total})

    return parts.where("key >= 0").mapInArrow(finish, "key long, value double")


def score_texts(docs: DataFrame, trained: Column, text: str = "text", keep: str = "doc_id") -> DataFrame:
    """Scores every row by a model of the rows for which ``trained`` holds.

    Returns ``keep``, n_tokens, n_known (tokens that occur in training),
    train_tokens, base_score and score. Tokens are the words and one end for each
    text. ``base_score`` is the text's log10 probability by word frequencies, with
    one added to each; ``score`` that by the byte model. A null text is an empty
    one, which has only an end. Without training rows every bit has a chance of one half.
    """
    rows = docs.select(F.col(keep).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(trained, F.lit(False)).alias("trained"))
    blocks = max(1, math.ceil((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BLOCK_BYTES))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int"))

    @gives_back
    def gather(block: pa.Table) -> pa.Table:
        learned = block.column("trained").to_numpy(zero_copy_only=False)
        keys, counts, waiting = [np.zeros(0, np.int64)], [np.zeros(0)], 0

        def merge() -> None:
            at, distinct = pd.factorize(np.concatenate(keys))
            keys[:], counts[:] = [distinct], [np.bincount(at, np.concatenate(counts), minlength=len(distinct))]

        for t in texts(block.column("text")):
            for found, row in (byte_strings(t), tokens(t)):
                at, distinct = pd.factorize(found)
                keys.append(distinct)
                counts.append(np.bincount(at, learned[t.first_row + row], minlength=len(distinct)))
                waiting += len(distinct)
            # Steps share many keys, so merging now and then keeps few of them.
            if waiting > MERGED_KEYS:
                merge()
                waiting = 0
        merge()
        distinct, n = keys[0], counts[0].astype(np.int64)
        return pa.table({"block": pa.array(np.full(len(distinct), block.column("block")[0].as_py(), np.int32)), "key": distinct, "n": n})

    found = saved(rows.groupBy("block").applyInArrow(gather, "block int, key long, n long"), "block_keys")
    same = Window.partitionBy("key")
    known = saved(found.where("key < 0").select(
        "block", "key", F.sum("n").over(same).cast("double").alias("value"),
        (F.row_number().over(same.orderBy("block")) == 1).alias("first")), "block_words")
    size = known.where("first").agg(F.sum("value").alias("n"), F.count_if(F.col("value") > 0).alias("v")).first()
    train_tokens, vocabulary = int(size["n"] or 0), size["v"]

    strings = found.where("key >= 0")
    scores = string_scores(saved(strings.groupBy("key").agg(F.sum("n").alias("n")), "byte_strings"))
    answers = known.select("block", "key", "value").union(strings.join(scores, "key").select("block", "key", "value"))

    @gives_back
    def score(block: pa.Table, answer: pa.Table) -> pa.Table:
        answer = answer.sort_by("key")
        keys, values = answer.column("key").to_numpy(), answer.column("value").to_numpy()
        results = np.zeros((4, block.num_rows))
        for t in texts(block.column("text")):
            at = slice(t.first_row, t.first_row + len(t))
            found, row = tokens(t)
            count = values[np.searchsorted(keys, found)]
            results[0, at] = np.bincount(row, minlength=len(t))
            results[1, at] = np.bincount(row, count > 0, minlength=len(t))
            results[2, at] = np.bincount(row, np.log10((count + 1) / (train_tokens + vocabulary + 1)), minlength=len(t))
            found, row = byte_strings(t)
            code, distinct = pd.factorize(found)
            results[3, at] = np.bincount(row, values[np.searchsorted(keys, distinct)][code], minlength=len(t))
        return pa.table([block.column("id"), *(pa.array(x.astype(np.int64)) for x in results[:2]),
                         pa.array(np.full(block.num_rows, train_tokens)), *map(pa.array, results[2:])],
                        names=[keep, "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = docs.schema[keep].dataType.simpleString()
    return (rows.select("block", "id", "text").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, f"`{keep}` {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The likelihood of every document; those with ``crc32(doc_id) % 7 = 2`` are held out of the training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 7
    scored = score_texts(documents(spark, tables_dir), fold != 2)
    return scored.select("doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"),
                         "n_tokens", "n_known", "train_tokens", "base_score", "score")
