"""Publish tick messages to the log: a Kafka topic, or a folder of Parquet files offline.

A folder log holds one topic, as its consumers would see it: each message has a
partition, the next offset there and the time at which it was appended.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetape.operators.ordered import numbered
from pricetape.schemas import TOPIC_RECORD_SCHEMA
from pricetape.sinks import exists, move, number_files
from pricetape.sinks import numbered as numbered_folders

log = logging.getLogger(__name__)

# Partitions of a folder log.
LOG_PARTITIONS = 4


def kafka_sink_options(servers: str, topic: str, retries: int = 3) -> dict[str, str]:
    """Options of Spark's Kafka sink for keyless messages; the producer retries each send ``retries`` times."""
    servers_list = ",".join(s.strip() for s in servers.split(",") if s.strip())
    if not servers_list:
        raise ValueError("no broker in servers")
    return {"kafka.bootstrap.servers": servers_list, "topic": topic, "kafka.retries": str(retries)}


def publish_to_kafka(messages: DataFrame, servers: str, topic: str, retries: int = 3) -> None:
    """Send one keyless message per row (its ``value`` column) to ``topic``."""
    (messages.select("value").write.format("kafka")
     .options(**kafka_sink_options(servers, topic, retries)).save())


def next_message(spark: SparkSession, folder: str, partitions: int) -> tuple[int, int]:
    """The number of the next write to a folder log, and that of its first message over all partitions.

    Messages are dealt over the partitions in turn, so the newest write that has any tells how far the log is.
    """
    writes = numbered_folders(spark, folder, "write")
    for write in writes:
        last = (spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(f"{folder}/write={write}")
                .agg(F.max(F.col("offset") * partitions + F.col("partition"))).first()[0])
        if last is not None:
            return writes[0] + 1, last + 1
    return (writes[0] + 1 if writes else 0), 0


def publish_to_folder(messages: DataFrame, folder: str, topic: str, order: Sequence[str] = ("event_time",), partitions: int = LOG_PARTITIONS,
                      write: int | None = None, retries: int = 3, backoff_seconds: float = 1.0) -> str:
    """Append the messages (their ``value``) to the log in ``folder``, in ``order``; return the folder.

    Each message gets the next offset of its partition, whatever task writes it, and
    offsets grow with ``order``. The messages appear at once, when the finished files
    are moved into the log, so a failed attempt leaves nothing that a reader could see;
    it is repeated up to ``retries`` times. ``write`` numbers this write: if the log has
    it already, nothing is added. A log has one producer at a time and always as many
    ``partitions``.
    """
    spark, folder = messages.sparkSession, folder.rstrip("/")
    for attempt in range(retries + 1):
        try:
            following, first = next_message(spark, folder, partitions)
            number = following if write is None else write
            target = f"{folder}/write={number}"
            if exists(spark, target):
                return folder
            rows = numbered(messages.select("value", *order), [], [*order, "value"], "_message")
            message = F.col("_message") + first
            staged = f"{folder}/_staging/{uuid.uuid4().hex}"
            rows.select(F.lit(topic).alias("topic"), (message % partitions).cast("int").alias("partition"),
                        F.floor(message / partitions).alias("offset"), F.lit(datetime.now(timezone.utc)).alias("timestamp"), "value").write.parquet(staged)
            number_files(spark, staged)
            move(spark, staged, target)
            return folder
        except Exception:
            if attempt == retries:
                raise
            log.warning("publishing to %s failed (attempt %d of %d); retrying", folder, attempt + 1, retries + 1)
            time.sleep(backoff_seconds * (attempt + 1))
    return folder
