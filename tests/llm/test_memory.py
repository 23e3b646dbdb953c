"""How much text Python workers get at once, and what learning takes of the driver."""

import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from pricetape.llm.memory import BATCH_BYTES
from pricetape.llm.tables import saved
from pricetape.llm.toxicity import train_chain


def test_stored_steps_hand_long_texts_to_workers_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"rows": pa.array([batch.num_rows]), "bytes": pa.array([batch.nbytes])})

    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    texts = spark.range(3000).select(F.repeat(F.lit("x"), F.lit(10_000)).alias("text")).coalesce(1)
    found = saved(texts.mapInArrow(sizes, "rows long, bytes long"), "sizes").collect()
    assert sum(r["rows"] for r in found) == 3000
    assert max(r["bytes"] for r in found) <= 1.1 * BATCH_BYTES
    assert spark.conf.get(key) == before


def test_learning_toxicity_holds_the_features_of_the_training_rows_once(spark):
    # Made-up words of letters only; a row has half of the 800, and marked rows have more of the first 400.
    word = F.translate(F.format_string("%03d", F.col("w")), "0123456789", "abcdefghij")
    here = F.pmod(F.xxhash64("id", "w"), F.lit(100)) < F.when((F.col("id") % 2 == 0) == (F.col("w") < 400), 60).otherwise(40)
    rows = (spark.range(4000).withColumn("w", F.explode(F.sequence(F.lit(0), F.lit(799)))).where(here)
            .groupBy("id").agg(F.concat_ws(" ", F.collect_list(word)).alias("text"))
            .select(F.col("id").alias("doc_id"), "text", (F.col("id") % 2 == 0).cast("int").alias("bad")))
    tracemalloc.start()
    try:
        chain = train_chain(rows, ("bad",))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(chain.features) == 800
    # Each of the 1.6 million features takes 16 bytes, those of the block in work a few more.
    assert peak < 40 * 4000 * 400
