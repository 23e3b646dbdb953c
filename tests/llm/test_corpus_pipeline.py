"""The pipeline from raw documents to packed sequences, over odd and repeated rows, clashing columns and no rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import ODD, SCHEMA

CLASHING = ("size", "taken", "copy", "copies", "rows", "_spans", "count", "component_id", "target", "_text", "shard")


@pytest.fixture
def tables(spark, scratch, invent):
    """A folder with made-up documents: half of them rude and labelled so, some copied, with a passage that many share."""
    shared = invent(80)
    texts = [*ODD, *(f"{invent(150)} {shared} {invent(20)}" for _ in range(4)), *(invent(200) + " awful nasty stupid" * 9 * (i % 2) for i in range(60))]
    rows = [(i, t, "en", [None, "a", "b"][i % 3], len(t or "")) for i, t in enumerate(texts)]
    rows += [(1000 + r[0], *r[1:]) for r in rows[12:24]]
    spark.createDataFrame([*rows, rows[30], (None, "a text without an id", None, None, None)], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, int("awful" in (t or ""))) for i, t in enumerate(texts)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_each_stage_keeps_columns_whatever_their_names(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("*", *(F.lit(i).alias(name) for i, name in enumerate(CLASHING)))
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, docs, tables)
        assert rows.columns == docs.columns
        docs = corpus_pipeline.saved(rows, "stage")
        assert [tuple(r) for r in docs.select(*CLASHING).distinct().collect()] == [tuple(range(len(CLASHING)))]
        kept.append({r["doc_id"]: r["text"] for r in docs.collect()})
    clean, single, cut, mixed = kept
    assert not any("awful" in (t or "") for t in clean.values()) and len(clean) > 40
    assert not any(i is not None and i >= 1000 for i in single) and set(single) < set(clean)
    assert sum(len(t or "") for t in cut.values()) < sum(len(t or "") for t in single.values())
    assert set(mixed) <= set(cut)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables).groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()
    assert packed and all(r["n"] <= 2048 for r in packed)


def test_no_documents_give_no_sequences(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
