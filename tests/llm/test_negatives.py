"""Hard negatives against a brute-force search."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from pricetape.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<float>, id long, anchor string"


def test_table_lookups_give_inner_products():
    rng = np.random.default_rng(4)
    for high in (3, 200, 2 ** 40):
        rows, anchors = (rng.integers(-high, high, (n, 24)) for n in (50, 9))
        planes = int(high).bit_length() + 1
        assert (negatives.scores(negatives.bit_planes(rows, planes), negatives.subset_sums(anchors)) == rows @ anchors.T).all()


def brute_force(rows, every):
    known = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v, *_ in rows
             if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for at, (anchor, label, vector) in enumerate(known):
        scored = sorted((-sum(x * y for x, y in zip(vector, other)), i, own == label) for k, (i, own, other) in enumerate(known) if k != at)
        for score, positive, _ in [s for s in scored if s[2]][:5] if anchor % every == 0 else ():
            fits = [(s, i) for s, i, same in scored if not same and 30 * -score <= 100 * -s <= 90 * -score][:10]
            found += [(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(fits, 1)]
    return sorted(found)


def test_negatives_equal_brute_force(spark, monkeypatch):
    # Several blocks of anchors and many steps, with ties, repeated rows and rows that take no part.
    monkeypatch.setattr(negatives, "ANCHORS_TOGETHER", 7)
    monkeypatch.setattr(negatives, "STEP", 16)
    rng = random.Random(6)
    rows = [(i, rng.randrange(3), [rng.choice([-0.5, 0.0, 0.25, 0.3, 0.7]) for _ in range(11)], 0, "x") for i in range(150)]
    rows += [rows[0], rows[10], rows[33], (200, 1, None, 0, "x"), (210, None, [1.0] * 11, 0, "x"), (220, 1, [math.nan] * 11, 0, "x"),
             (230, 1, [math.inf, 1.0], 0, "x"), (240, 1, [None, 1.0], 0, "x"), (250, 2, [0.9, 0.9, 0.9], 0, "x"), (260, 0, [], 0, "x")]
    found = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    expected = brute_force(rows, 10)
    assert len(expected) > 300 and sorted(map(tuple, found.collect())) == expected


def test_nothing_to_mine_gives_no_rows(spark):
    some = spark.createDataFrame([(1, 1, [1.0], 0, "x"), (2, 2, [1.0], 0, "x")], SCHEMA)
    for rows, anchor in ((some.limit(0), F.lit(True)), (some, F.lit(False)), (some, F.lit(True))):
        assert negatives.hard_negatives(rows, anchor).collect() == []
