"""Session settings, shared work folders and size-checked broadcasts."""

from __future__ import annotations

import datetime as _dt
import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Largest number of rows a join side may have to be broadcast to every executor.
BROADCAST_ROW_LIMIT = 200_000


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC: ticks carry UTC instants and text times are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def builder(app_name: str = "pricetape", master: str | None = None) -> SparkSession.Builder:
    """A session builder with the settings the jobs are tuned for (UTC, AQE, no UI)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    return (b.config("spark.sql.session.timeZone", "UTC")
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .config("spark.ui.enabled", "false"))


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, or the cluster's task slots when it is not a number."""
    value = str(spark.conf.get("spark.sql.shuffle.partitions"))
    return int(value) if value.isdigit() else spark.sparkContext.defaultParallelism


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    It is the folder named by ``spark.checkpoint.dir``. On a cluster that setting
    must name shared storage. A local session without it gets a fresh folder of
    its own, which is also registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        # A checkpoint folder set through the API: use its parent, the folder the caller chose.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job state and checkpoints")
    root = tempfile.mkdtemp(prefix="pricetape-")
    sc.setCheckpointDir(root)
    log.warning("spark.checkpoint.dir is unset; using %s for this local session", root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the work root for one run of ``job``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/pricetape/{job}/run_{stamp}_{uuid.uuid4().hex[:8]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` under the work root, cutting its lineage.

    Used where a plan reads the same intermediate twice and both reads must
    see identical rows, even when executors are lost and tasks rerun. The rows
    are stored as Parquet, in a fraction of the space of Spark's own checkpoints.
    """
    path = run_folder(df.sparkSession, "checkpoints")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT, materialize: bool = False) -> DataFrame:
    """Hint a broadcast only after counting the rows; larger sides take a shuffle join.

    With ``materialize`` the side is first written to the checkpoint folder,
    so an expensive plan is computed once for both the count and the join.
    """
    if materialize:
        df = checkpointed(df)
    n = df.count()
    if n <= limit:
        return F.broadcast(df)
    log.info("join side has %d rows, above %d: leaving the join to the planner", n, limit)
    return df


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it has fewer partitions than the cluster has task slots.

    A small table stored as one Parquet row group is read by one task, and
    CPU-heavy decoding after it would run on one core. Large inputs already
    have many splits and pass through unchanged, without a shuffle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def keep_where(df: DataFrame, flag: str) -> DataFrame:
    """Rows whose boolean column ``flag`` is true, without the column.

    A plain filter on a column computed by an expensive projection (JSON
    decoding) is pushed below that projection by the optimizer, which then
    evaluates the decoding twice: once in the filter, once in the
    projection. A generator is not pushed through, so the flag and the
    decoded fields are computed once per record.
    """
    keep = F.explode(F.when(F.col(flag), F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>")))
    return df.select("*", keep.alias("_keep")).drop("_keep", flag)
