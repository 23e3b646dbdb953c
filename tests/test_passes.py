"""Costly steps run once: a message is parsed once, a log is decoded once, and small micro-batches have little state to keep."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pricetape.functions.json_codec import clean_fields, message_text
from pricetape.operators import audits, prices
from pricetape.plans import streams
from pricetape.streaming.common import CHANGES_ONLY

T0 = dt.datetime(2024, 1, 1)
TICKS = "symbol string, price double, event_time timestamp, timestamp timestamp, partition int, offset long"


@pytest.fixture
def counted(spark):
    """Made-up ticks, some of them copies, and how often one of them was computed."""
    rows = [("ab"[i % 2], float(i % 7 + 1), T0 + dt.timedelta(seconds=i % 90), T0 + dt.timedelta(seconds=i), i % 3, i) for i in range(300)]
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return spark.createDataFrame(rows + rows[:20], TICKS).mapInArrow(count, TICKS), seen


@pytest.mark.parametrize("job", [audits.late_tick_audit, audits.duplicate_tick_audit, prices.price_risk, lambda t: prices.quote_price_check(t.limit(0), t)],
                         ids=["late", "duplicate", "risk", "quotes"])
def test_ticks_are_computed_once(counted, job):
    ticks, seen = counted
    job(ticks).collect()
    assert seen.value == 320


def test_copies_are_told_apart_in_small_parts(counted, monkeypatch):
    monkeypatch.setattr(audits, "TOLD_APART_TOGETHER", 10)
    found = {r["symbol"]: tuple(r)[1:] for r in audits.duplicate_tick_audit(counted[0]).collect()}
    # Ticks 630 seconds apart would be equal, and there are only 300.
    assert found == {"a": (160, 150, 150), "b": (160, 150, 150)}


def test_a_message_is_parsed_once(spark):
    fields = spark.createDataFrame([(b"{}",)], "value binary").select(clean_fields(message_text(F.col("value"))).alias("c")).select("c.*")
    assert fields._jdf.queryExecution().optimizedPlan().toString().count("StructField(price,VariantType") == 1


@pytest.mark.parametrize("job", ["late_window_revisions", "watermark_progress", "window_stats_repair"])
def test_a_replay_in_small_batches_keeps_one_state_partition(spark, sf_small, scratch, monkeypatch, job):
    monkeypatch.setattr(streams, "run_folder", lambda spark, name: f"{scratch}/{name}")
    getattr(streams, job)(spark, sf_small, records_per_batch=1500)
    (root,) = os.listdir(scratch)
    assert [name for name in os.listdir(f"{scratch}/{root}/checkpoint/state/0") if name.isdigit()] == ["0"]


def test_a_micro_batch_stores_only_what_it_changed_in_the_state(spark, sf_small, scratch, monkeypatch):
    monkeypatch.setattr(streams, "run_folder", lambda spark, name: f"{scratch}/{name}")
    before = spark.conf.get(CHANGES_ONLY, None)
    streams.watermark_progress(spark, sf_small, records_per_batch=1500)
    (root,) = os.listdir(scratch)
    assert "1.changelog" in os.listdir(f"{scratch}/{root}/checkpoint/state/0/0")
    assert spark.conf.get(CHANGES_ONLY, None) == before
