"""Option maps of the Kafka source and sink, and the entry points' argument handling."""

from __future__ import annotations

import pytest
from pricetape.sources.topic_sink import kafka_sink_options


def test_sink_retries():
    assert kafka_sink_options("b1:9092", "quotes.live") == {
        "kafka.bootstrap.servers": "b1:9092", "topic": "quotes.live", "kafka.retries": "3"}


def test_entry_point_arguments_win_over_environment(monkeypatch):
    import argparse

    from pricetape.apps.common import parse_bool, source_args

    monkeypatch.setenv("KAFKA_TOPIC", "from-env")
    p = argparse.ArgumentParser()
    source_args(p)
    assert p.parse_args([]).topic == "from-env"
    assert p.parse_args(["--topic", "given"]).topic == "given"
    assert parse_bool("False") is False and parse_bool("TRUE") is True


def test_producer_and_dashboard_entry_points_offline(spark, sf_small, scratch):
    from pricetape.apps import dashboard, producer
    from pricetape.schemas import KPI_SCHEMA
    from pricetape.streaming.history_job import DashboardRefresh, SourceTracker

    producer.main(["--responses", f"{sf_small}/quote_responses.parquet", "--out-folder", f"{scratch}/published",
                   "--symbols", "ZUBUSDX"])
    published = spark.read.parquet(f"{scratch}/published")
    assert published.count() > 0 and set(published.columns) >= {"value", "topic"}

    log_dir = f"{scratch}/log"
    spark.read.parquet(f"{sf_small}/topic_records.parquet").write.parquet(log_dir)
    dashboard.main(["--source-dir", log_dir, "--servers", "localhost:9092", "--topic", "quotes.live",
                    "--interval", "available_now",
                    "--history-limit", "200", "--work-dir", f"{scratch}/dash"])
    folder = SourceTracker(f"{scratch}/dash").folder_for(spark, "localhost:9092", "quotes.live")
    kpis = DashboardRefresh(f"{folder}/views").read(spark, "kpis", KPI_SCHEMA).first()
    assert kpis["total_events"] == 200


def test_state_partitions_is_scoped(spark):
    from pricetape.streaming.common import state_partitions

    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, "500")
    try:
        with state_partitions(spark, 6):
            assert spark.conf.get(key) == "6"
        assert spark.conf.get(key) == "500"
        spark.conf.set(key, "3")
        with state_partitions(spark, 6):
            assert spark.conf.get(key) == "3"  # a smaller setting is kept
    finally:
        spark.conf.set(key, before)
