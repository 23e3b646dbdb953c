"""Argument helpers shared by the entry points. Explicit arguments win over environment defaults."""

from __future__ import annotations

import argparse
import os


def env_default(name: str, fallback: str) -> str:
    return os.environ.get(name, fallback)


def source_args(p: argparse.ArgumentParser) -> None:
    p.add_argument("--servers", default=env_default("KAFKA_BOOTSTRAP_SERVERS", "localhost:9092"),
                   help="comma-separated broker list")
    p.add_argument("--topic", default=env_default("KAFKA_TOPIC", "quotes.live"))
    p.add_argument("--source-dir", default=None,
                   help="read a folder of Parquet log records instead of Kafka (offline runs)")


def parse_bool(text: str) -> bool:
    v = text.strip().lower()
    if v in ("true", "1", "yes"):
        return True
    if v in ("false", "0", "no"):
        return False
    raise argparse.ArgumentTypeError(f"not a boolean: {text}")
