"""Memory of Python workers, which live on between tasks."""

from __future__ import annotations

import ctypes
import functools
import inspect
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

# Bytes of rows that a Python worker gets at once; a longer row comes alone.
BATCH_BYTES = 4 << 20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Python workers get rows in batches of at most ``BATCH_BYTES``, unless the session was started with another limit.

    Spark's own limit is a number of rows. Thousands of long texts at once are held
    several times over: by the executor, which keeps the memory, and by each worker.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    if spark.sparkContext.getConf().get(key) is None:
        spark.conf.set(key, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def give_back() -> None:
    """Returns memory that is free, but that the allocators hold on to, to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def _soon() -> None:
    """Gives memory back in half a second, when what a function got and returned is gone as well."""
    timer = threading.Timer(0.5, give_back)
    timer.daemon = True
    timer.start()


def gives_back(run: Callable) -> Callable:
    """``run``, a function for a worker over batches or a group's tables, that gives unused memory back when it is done.

    An executor would otherwise keep what its workers needed at most, at every stage.
    """
    if inspect.isgeneratorfunction(run):
        @functools.wraps(run)
        def batches(rows):
            yield from run(rows)
            _soon()
        return batches

    def group(rows):
        try:
            return run(rows)
        finally:
            give_back()
            _soon()

    def groups(rows, others):
        try:
            return run(rows, others)
        finally:
            give_back()
            _soon()

    return group if len(inspect.signature(run).parameters) == 1 else groups
