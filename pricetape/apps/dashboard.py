"""Keep the dashboard's rolling history and views fresh from a live topic, until stopped.

    python -m pricetape.apps.dashboard --servers broker:9092 --topic quotes.live \
        --interval "4 seconds" --records-per-refresh 150 --history-limit 1500 --work-dir /shared/dashboard

Each refresh writes a history version and, from that same version, the
symbol list, headline figures, snapshot, trend, summary and tape tables.
A change of servers or topic starts an empty history of its own.
"""

from __future__ import annotations

import argparse

from pricetape.apps.common import source_args
from pricetape.schemas import HISTORY_LIMIT, RECORDS_PER_REFRESH, TAPE_ROWS
from pricetape.session import builder
from pricetape.sources.log import file_log_stream, kafka_stream
from pricetape.streaming.history_job import DashboardRefresh, RollingHistory, SourceTracker


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    source_args(p)
    p.add_argument("--interval", default="4 seconds", help="refresh period, or 'available_now' to drain and stop")
    p.add_argument("--records-per-refresh", type=int, default=RECORDS_PER_REFRESH)
    p.add_argument("--history-limit", type=int, default=HISTORY_LIMIT)
    p.add_argument("--symbols", default="", help="comma-separated selection; empty shows every symbol")
    p.add_argument("--tape-rows", type=int, default=TAPE_ROWS)
    p.add_argument("--work-dir", required=True, help="shared folder for history, views and checkpoints")
    a = p.parse_args(argv)
    spark = builder("pricetape-dashboard").getOrCreate()
    folder = SourceTracker(a.work_dir).folder_for(spark, a.servers, a.topic)
    if a.source_dir:
        records = file_log_stream(spark, a.source_dir, files_per_batch=1)
    else:
        records = kafka_stream(spark, a.servers, a.topic, "latest", False, a.records_per_refresh)
    symbols = [s for s in a.symbols.split(",") if s] or None
    refresh = DashboardRefresh(f"{folder}/views", symbols, a.tape_rows, capped=True)
    job = RollingHistory(f"{folder}/history", a.history_limit, a.topic, on_version=refresh)
    query = job.start(records, f"{folder}/checkpoint", a.interval)
    query.awaitTermination()


if __name__ == "__main__":
    main()
