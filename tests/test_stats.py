"""Exact mean, rounding and window statistics."""

from __future__ import annotations

import datetime as dt
import math
import random
from fractions import Fraction

from pyspark.sql import functions as F

from pricetape.functions.formatting import round_price
from pricetape.operators.stats import price_stats


def _exact(values):
    return float(sum(Fraction(v) for v in values) / len(values))


def test_exact_mean_is_correctly_rounded_and_order_free(spark):
    rng = random.Random(7)
    groups = {}
    for g in range(40):
        scale = 10 ** rng.randint(-9, 6)
        groups[g] = [rng.uniform(-1, 1) * scale * (1 + rng.random()) for _ in range(rng.randint(1, 60))]
    groups[40] = [0.1, 0.2, 0.3]
    groups[41] = [1e-300, 1e300, -1e300]
    groups[42] = [5e-324, 5e-324, 0.0]
    groups[43] = [0.0, -0.0]
    rows = [(g, v) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g int, price double")
    for parts in (1, 7):
        got = {r["g"]: r["avg_price"] for r in
               price_stats(df.repartition(parts), ["g"], exact=True).collect()}
        for g, vs in groups.items():
            assert got[g] == _exact(vs), (g, got[g], _exact(vs))


def test_exact_mean_keeps_floating_result_for_non_finite(spark):
    rows = [(1, 1.0), (1, math.inf), (2, math.inf), (2, -math.inf), (3, math.nan), (3, 2.0), (4, None)]
    df = spark.createDataFrame(rows, "g int, price double")
    got = {r["g"]: r for r in price_stats(df, ["g"], exact=True, count_name="n").collect()}
    assert got[1]["avg_price"] == math.inf
    assert math.isnan(got[2]["avg_price"])
    assert math.isnan(got[3]["avg_price"]) and math.isnan(got[3]["max_price"]) and got[3]["min_price"] == 2.0
    assert got[4]["avg_price"] is None and got[4]["max_price"] is None and got[4]["n"] == 1


def test_round_price_half_to_even_in_double_arithmetic(spark):
    df = spark.createDataFrame([(0.015625,), (10.003125,), (0.000035,)], "x double")
    got = [r[0] for r in df.select(round_price(F.col("x"))).collect()]
    assert got == [0.01562, 10.00313, 0.00003]
