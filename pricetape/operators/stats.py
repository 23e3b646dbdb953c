"""Price statistics per group: mean, maximum, minimum and count, with an exact mean.

The floating mean of a group depends on the order in which partial sums are
added, so it can change with partitioning. The exact mean does not: each
finite price is split into an integer mantissa and a binary exponent, the
mantissas are summed exactly as DECIMAL(38,0) per (group, exponent) with
map-side partial aggregation, and only the few (exponent, sum) pairs of a
group meet in a small Python function that divides exactly and rounds once.
No group's prices are ever gathered in one place, so a hot symbol does not
become a hot task.
"""

from __future__ import annotations

from collections.abc import Sequence

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetape.functions.parsing import is_nan_or_infinite

_MANTISSA_BITS = 52


def _binary_exponent(a: Column) -> Column:
    """floor(log2(a)) for finite a > 0, corrected where log2 rounds across a power of two."""
    e0 = F.floor(F.log2(a)).cast("int")
    return (F.when(F.pow(F.lit(2.0), e0) > a, e0 - 1)
            .when(F.pow(F.lit(2.0), e0 + 1) <= a, e0 + 1)
            .otherwise(e0))


def _scale(x: Column, k: Column) -> Column:
    """x * 2^k, exact, in two steps so that no intermediate power of two overflows."""
    half = F.floor(k / 2).cast("int")
    return x * F.pow(F.lit(2.0), half) * F.pow(F.lit(2.0), k - half)


def with_binary_parts(df: DataFrame, value: str) -> DataFrame:
    """Add ``_e`` and ``_m`` with value == _m * 2^(_e - 52) exactly, for finite values.

    Zero gets (0, 0); null, NaN and infinities get nulls.
    """
    v = F.col(value)
    finite = v.isNotNull() & ~is_nan_or_infinite(v)
    e = _binary_exponent(F.abs(v))
    nonzero = finite & (v != 0)
    return (df.withColumn("_e", F.when(nonzero, e).when(finite, F.lit(0)))
            .withColumn("_m", F.when(nonzero, _scale(v, F.lit(_MANTISSA_BITS) - F.col("_e")).cast("long"))
                        .when(finite, F.lit(0).cast("long"))))


def exact_mean_of_parts(exponents: pd.Series, sums: pd.Series, counts: pd.Series) -> pd.Series:
    """Correctly rounded mean from per-exponent mantissa sums (Python integers, one division)."""
    out = []
    for es, ss, n in zip(exponents, sums, counts):
        if es is None or n is None or n == 0 or len(es) == 0:
            out.append(None)
            continue
        es = [int(x) for x in es]
        low = min(es)
        total = sum(int(s) << (e - low) for e, s in zip(es, ss))
        shift = low - _MANTISSA_BITS
        n = int(n)
        # Python's int / int is correctly rounded to the nearest double.
        out.append(total * (1 << shift) / n if shift >= 0 else total / (n << -shift))
    return pd.Series(out, dtype="float64")


# Ship this small module's code with the UDF, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
_exact_mean_udf = F.pandas_udf(exact_mean_of_parts, T.DoubleType())


def price_stats(df: DataFrame, keys: Sequence[str | Column], value: str = "price",
                exact: bool = False, count_name: str | None = None) -> DataFrame:
    """Per group: avg_price, max_price, min_price (and a row count if ``count_name``).

    Nulls are skipped; a group of nulls gives nulls. NaN ranks above every
    number, so it makes the mean and maximum NaN. With ``exact`` the mean of a
    group of finite prices is the double nearest the exact mean of the stored
    values; a group with NaN or an infinity keeps the floating result.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    v = F.col(value)
    extra = [F.count(F.lit(1)).alias(count_name)] if count_name else []
    if not exact:
        return df.groupBy(*key_cols).agg(F.avg(v).alias("avg_price"), F.max(v).alias("max_price"),
                                         F.min(v).alias("min_price"), *extra)
    key_names = [c for c in df.select(*key_cols).columns]
    parts = with_binary_parts(df.select(*key_cols, v.alias("_v")), "_v")
    level1 = parts.groupBy(*key_names, "_e").agg(
        F.sum(F.col("_m").cast("decimal(38,0)")).alias("_s"),
        F.count("_v").alias("_n"),
        F.sum("_v").alias("_fsum"),
        F.count_if(is_nan_or_infinite(F.col("_v"))).alias("_odd"),
        F.max("_v").alias("_max"), F.min("_v").alias("_min"),
        F.count(F.lit(1)).alias("_rows"))
    level2 = level1.groupBy(*key_names).agg(
        F.sort_array(F.collect_list(F.when(F.col("_e").isNotNull(), F.struct("_e", "_s")))).alias("_parts"),
        F.sum("_n").alias("_n"), F.sum("_fsum").alias("_fsum"), F.sum("_odd").alias("_odd"),
        F.max("_max").alias("max_price"), F.min("_min").alias("min_price"),
        F.sum("_rows").alias("_rows"))
    # Equal finite prices (a one-tick window, say) have that price as their exact mean;
    # only the other groups send their (exponent, sum) pairs to Python.
    uniform = F.col("max_price") == F.col("min_price")
    needs_python = (F.col("_n") > 0) & (F.col("_odd") == 0) & ~uniform
    parts = F.when(needs_python, F.col("_parts"))
    exact_avg = _exact_mean_udf(F.transform(parts, lambda p: p["_e"]), F.transform(parts, lambda p: p["_s"]),
                                F.col("_n"))
    avg = (F.when(F.col("_n") == 0, F.lit(None).cast("double"))
           .when(F.col("_odd") > 0, F.col("_fsum") / F.col("_n"))
           .when(uniform, F.col("max_price"))
           .otherwise(exact_avg))
    extra_out = [F.col("_rows").cast("long").alias(count_name)] if count_name else []
    return level2.select(*key_names, avg.alias("avg_price"), "max_price", "min_price", *extra_out)
