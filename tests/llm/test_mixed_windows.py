"""Windows of a controlled mixture: every token once, sources in proportion, and hardly any padding."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pricetape.llm.mixed_windows import cut, last_sequences, pack_mixed, plan_phases
from tests.llm.conftest import ODD, SCHEMA


def laid_out(totals, phases, window, rng):
    """Which queue each token of the output comes from, with the queues cut in random documents."""
    out = [None] * sum(totals)
    for queue, total in enumerate(totals):
        at = 0
        while at < total:
            end, expected = min(total, at + rng.randint(1, 200)), at
            for token, place, length in cut(phases, queue, at, end, window):
                assert token == expected and length > 0 and place // window == (place + length - 1) // window
                assert out[place:place + length] == [None] * length
                out[place:place + length] = [queue] * length
                expected += length
            assert expected == end
            at = end
    return out


def test_windows_hold_the_queues_in_proportion():
    rng = random.Random(3)
    for totals in ([700, 900, 2400], [5000], [64, 64, 3000, 1], [0, 1000, 500]):
        out = laid_out(totals, plan_phases(totals, totals), 64, rng)
        for low in range(0, len(out) // 64 * 64, 64):
            for queue, total in enumerate(totals):
                assert abs(out[low:low + 64].count(queue) - 64 * total / len(out)) < 3


def test_given_weights_hold_until_a_queue_is_empty():
    totals, weights = [1000, 1000, 300], [3, 1, 0]
    out = laid_out(totals, plan_phases(totals, weights), 100, random.Random(5))
    assert abs(out[:1300].count(0) - 975) <= 1 and out[1340:1990] == [1] * 650 and out[2000:] == [2] * 300


def test_the_last_tokens_fill_powers_of_two():
    assert last_sequences(2048 + 700, 1024) == [2048, 2560, 2688, 2720, 2736, 2744]
    assert last_sequences(2048, 1024) == last_sequences(0, 1024) == []


def test_every_token_lies_in_one_piece_of_the_right_ids(spark, make_docs, invent):
    # Made-up texts: odd ones, a run of blanks that few tokenizers take, many sources, one of them large.
    texts = [*ODD, "a" + " " * 1_200_000 + "b", "<|endoftext|> again", *(invent(n) for n in range(1, 200, 7))]
    docs = make_docs([(t, [None, "", "b", "large", "large", "large"][i % 6]) for i, t in enumerate(texts)])
    rows = pack_mixed(docs.selectExpr("*", "1 AS queue", "'x' AS part"), window=64).collect()
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append((r["start"], r["length"], r["ids_crc32"], r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids, at = np.array([*coder.encode(text or "", add_special_tokens=False).ids, 0], "<u4"), 0
        for start, length, crc, count in sorted(pieces[i]):
            assert (start, count, crc) == (at, len(ids), zlib.crc32(ids[start:start + length].tobytes()))
            at += length
        assert at == len(ids)
    short = 0
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at.bit_count() == 1 and at <= 64
        short += at < 64
    assert short <= 6


@pytest.mark.parametrize("weights", [None, {"a": 1.0}])
def test_no_documents_give_no_pieces(spark, weights):
    assert pack_mixed(spark.createDataFrame([], SCHEMA), weights).collect() == []
