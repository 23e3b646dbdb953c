"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir), where ``docs`` has the columns
doc_id, text, lang, source and n_chars, and returns the rows that go on; the last
returns the sequences. Each stage's rows are stored before the next one reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetape.llm.jaccard_join import without_near_copies
from pricetape.llm.mixing import mixed_documents
from pricetape.llm.packing import pack_documents
from pricetape.llm.passages import without_passages
from pricetape.llm.tables import documents, saved, table
from pricetape.llm.toxicity import toxicity_chain, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops toxic documents, as a classifier chain learned from the labelled ones sees them."""
    return without_toxic(docs, toxicity_chain(docs, table(spark, tables_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return without_near_copies(docs)


def cut_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages of 50 words or more that an earlier document has."""
    return without_passages(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes documents, some more than once, so that the sources reach their target weights."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenises the documents and packs them into sequences of 2,048 tokens."""
    return pack_documents(docs)


STAGES = [("toxicity", drop_toxic), ("near copies", drop_near_copies), ("passages", cut_passages), ("mix", mix), ("pack", pack)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, tables_dir)
