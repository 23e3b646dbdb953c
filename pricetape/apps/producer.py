"""Turn captured quote responses into JSON tick messages and publish them to the log.

    python -m pricetape.apps.producer --responses /data/quote_responses.parquet \
        --servers broker:9092 --topic quotes.live --symbols ZUBUSDX,NEVIGUSDQ

Failed or unusable responses are skipped; the job never stops on them.
With --out-folder the messages go to a folder of Parquet files instead of Kafka.
"""

from __future__ import annotations

import argparse

from pyspark.sql import functions as F

from pricetape.apps.common import source_args
from pricetape.operators.quotes import quote_messages
from pricetape.schemas import QUOTE_RESPONSE_SCHEMA
from pricetape.session import builder
from pricetape.sources.topic_sink import publish_to_folder, publish_to_kafka


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    source_args(p)
    p.add_argument("--responses", required=True, help="Parquet files of captured responses")
    p.add_argument("--symbols", default="", help="comma-separated poll list; empty publishes every symbol")
    p.add_argument("--retries", type=int, default=3)
    p.add_argument("--out-folder", default=None)
    a = p.parse_args(argv)
    spark = builder("pricetape-producer").getOrCreate()
    responses = spark.read.schema(QUOTE_RESPONSE_SCHEMA).parquet(a.responses)
    symbols = [s for s in a.symbols.split(",") if s]
    if symbols:
        responses = responses.where(F.col("requested_symbol").isin(symbols))
    messages = quote_messages(responses)
    if a.out_folder:
        publish_to_folder(messages, a.out_folder, a.topic, retries=a.retries)
    else:
        publish_to_kafka(messages, a.servers, a.topic, a.retries)


if __name__ == "__main__":
    main()
