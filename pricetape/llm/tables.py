"""Readers for the tables of texts, and stored intermediate results."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetape.llm.memory import small_batches
from pricetape.session import run_folder

DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, text, lang, source, n_chars."""
    return table(spark, tables_dir, "documents")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df``, computed once and stored in the shared work folder.

    Later steps read the files, so a lost executor costs no work before them.
    """
    path = f"{run_folder(df.sparkSession, name)}/{name}"
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def other_columns_aside(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """``step``, which returns rows of documents, for documents with any other columns as well.

    These go through it as one column, so their names can't clash with those that the step uses.
    """
    @functools.wraps(step)
    def run(docs: DataFrame, *args: object) -> DataFrame:
        others = [c for c in docs.columns if c not in DOCUMENT]
        if not others:
            return step(docs, *args)
        own = [c for c in docs.columns if c in DOCUMENT]
        packed = step(docs.select(*own, F.struct(*(F.col(f"`{c}`") for c in others)).alias("_others")), *args)
        return packed.select(*(F.col("_others").getField(c).alias(c) if c in others else c for c in docs.columns))

    return run
