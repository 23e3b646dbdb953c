"""Run the window statistics job on a live topic (or a folder of log files) until stopped.

    python -m pricetape.apps.window_stats --servers broker:9092 --topic quotes.live \
        --starting-offsets latest --fail-on-data-loss false \
        --checkpoint-root /shared/checkpoints/window_stats --checkpoint-mode reuse
"""

from __future__ import annotations

import argparse

from pricetape.apps.common import env_default, parse_bool, source_args
from pricetape.schemas import WATERMARK_DELAY, WINDOW_SIZE, WINDOW_SLIDE
from pricetape.session import builder
from pricetape.sinks import UpsertTable
from pricetape.sources.log import file_log_stream, kafka_stream
from pricetape.streaming.common import checkpoint_location
from pricetape.streaming.window_job import STATS_KEYS, start_console, start_upsert, window_changelog


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    source_args(p)
    p.add_argument("--starting-offsets", default=env_default("KAFKA_STARTING_OFFSETS", "latest"))
    p.add_argument("--fail-on-data-loss", type=parse_bool,
                   default=parse_bool(env_default("KAFKA_FAIL_ON_DATA_LOSS", "false")))
    p.add_argument("--checkpoint-root", default=env_default("CHECKPOINT_LOCATION", ""),
                   help="offsets and window state live here (required)")
    p.add_argument("--checkpoint-mode", default="fresh", help="'reuse' resumes the root; anything else starts a run_<ts>")
    p.add_argument("--window", default=WINDOW_SIZE)
    p.add_argument("--slide", default=WINDOW_SLIDE)
    p.add_argument("--watermark", default=WATERMARK_DELAY)
    p.add_argument("--shuffle-partitions", type=int, default=None,
                   help="fixed for the life of a checkpoint; set it before the first run")
    p.add_argument("--output-table", default=None,
                   help="keep the current windows in a table in this folder instead of printing the changed ones")
    a = p.parse_args(argv)
    if not a.checkpoint_root:
        p.error("--checkpoint-root (or CHECKPOINT_LOCATION) is required")
    b = builder("pricetape-window-stats")
    if a.shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(a.shuffle_partitions))
    spark = b.getOrCreate()
    if a.source_dir:
        records = file_log_stream(spark, a.source_dir)
    else:
        records = kafka_stream(spark, a.servers, a.topic, a.starting_offsets, a.fail_on_data_loss)
    changelog = window_changelog(records, a.topic, a.window, a.slide, a.watermark)
    root = checkpoint_location(a.checkpoint_root, a.checkpoint_mode)
    if a.output_table:
        query = start_upsert(changelog, UpsertTable(a.output_table, STATS_KEYS), root, trigger=None)
    else:
        query = start_console(changelog, root)
    query.awaitTermination()


if __name__ == "__main__":
    main()
