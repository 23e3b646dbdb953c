"""Table sinks: quarantine tables, versioned tables, date-partitioned output and upsert tables.

Every write is idempotent for a given version or batch id. Each attempt writes a
folder of its own, and only one that Spark marked as finished (``_SUCCESS``) is
read. A replayed write finds it and leaves it as it is; one that was interrupted
leaves files that nobody reads.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def is_local_disk(spark: SparkSession, path: str) -> bool:
    fs, _ = _fs(spark, path)
    return fs.getUri().getScheme() == "file"


def number_files(spark: SparkSession, folder: str) -> None:
    """Give the files of a folder written just now modification times in the order of their names.

    Spark's file source reads files by modification time, while tasks finish
    in any order.
    """
    fs, p = _fs(spark, folder)
    files = sorted((st.getPath() for st in fs.listStatus(p) if st.getPath().getName().startswith("part-")), key=lambda f: f.getName())
    start = int(time.time() * 1000) - len(files)
    for i, file in enumerate(files):
        fs.setTimes(file, start + i, -1)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder that was written just now to its place, where nothing may be yet."""
    fs, p = _fs(spark, source)
    _, to = _fs(spark, target)
    fs.mkdirs(to.getParent())
    if not fs.rename(p, to):
        raise OSError(f"could not move {source} to {target}")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def committed_path(spark: SparkSession, path: str) -> str | None:
    """The folder with the finished write for ``path``, or None while there is none."""
    path = path.rstrip("/")
    attempts = (f"{path}/{name}" for name in sorted(list_dirs(spark, path)) if name.startswith("attempt="))
    return next((a for a in attempts if exists(spark, f"{a}/_SUCCESS")), None)


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None, text: bool = False) -> str:
    """Write ``df`` for ``path`` unless a finished write is already there; return the folder to read."""
    done = committed_path(df.sparkSession, path)
    if done is None:
        done = f"{path.rstrip('/')}/attempt={uuid.uuid4().hex}"
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        if text:
            w.text(done)
        else:
            w.parquet(done)
    return done


def write_quarantine(rejected: DataFrame, path: str) -> DataFrame:
    """Store rejected rows with their reasons at ``path`` and return the stored table."""
    return rejected.sparkSession.read.schema(rejected.schema).parquet(write_once(rejected, path))


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/version={int(version)}"


def write_version(df: DataFrame, root: str, version: int) -> DataFrame:
    """Store ``df`` as version ``version`` of the table at ``root``; a replay keeps the stored rows."""
    path = write_once(df, version_path(root, version))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """The numbers of the folders ``<prefix>=<number>`` under ``root``, newest first, finished or not."""
    names = (n.split("=", 1) for n in list_dirs(spark, root) if n.startswith(f"{prefix}="))
    return sorted((int(n) for _, n in names), reverse=True)


def latest_version(spark: SparkSession, root: str, below: int | None = None) -> tuple[int, str] | None:
    """Number and folder of the newest finished version (below ``below``), or None.

    The search starts at the newest, so its cost does not grow with their number.
    """
    for version in numbered(spark, root, "version"):
        if below is None or version < below:
            done = committed_path(spark, version_path(root, version))
            if done:
                return version, done
    return None


class DateReplacingTable:
    """Rows stored by UTC date, where a rerun replaces the dates it writes. Nothing is deleted.

    Each run appends its rows under ``<date_col>=<date>/run=<id>`` and then
    commits a marker ``_runs/run=<id>``. Readers take, for every date, the
    newest committed run that wrote it, found by listing folders, so they
    read exactly the current files; a run that failed before its marker is
    never seen.
    """

    def __init__(self, root: str, date_col: str = "window_date"):
        self.root = root.rstrip("/")
        self.date_col = date_col

    def committed_runs(self, spark: SparkSession) -> set[int]:
        runs = f"{self.root}/_runs"
        return {n for n in numbered(spark, runs, "run") if committed_path(spark, f"{runs}/run={n}")}

    def write(self, df: DataFrame, ts_col: str) -> int:
        spark = df.sparkSession
        run = time.time_ns()
        # Rebalancing on the date gives each task few dates, so files grow with dates,
        # not tasks times dates; adaptive execution splits a date that is too large.
        dated = (df.withColumn(self.date_col, F.to_date(F.col(ts_col))).withColumn("run", F.lit(run))
                 .hint("rebalance", self.date_col))
        dated.write.mode("append").partitionBy(self.date_col, "run").parquet(self.root)
        write_once(spark.createDataFrame([(run,)], "run long"), f"{self.root}/_runs/run={run}")
        return run

    def current_paths(self, spark: SparkSession) -> list[str]:
        done = self.committed_runs(spark)
        paths = []
        for d in list_dirs(spark, self.root):
            if not d.startswith(self.date_col + "="):
                continue
            runs = [int(r.split("=", 1)[1]) for r in list_dirs(spark, f"{self.root}/{d}") if r.startswith("run=")]
            runs = [r for r in runs if r in done]
            if runs:
                paths.append(f"{self.root}/{d}/run={max(runs)}")
        return paths

    def read(self, spark: SparkSession, schema) -> DataFrame:
        paths = self.current_paths(spark)
        if not paths:
            return spark.createDataFrame([], schema)
        cols = [f.name for f in schema.fields]
        return spark.read.schema(schema).option("basePath", self.root).parquet(*paths).select(*cols)


class UpsertTable:
    """A keyed table that micro-batches upsert into, merge-on-read.

    Each batch's changed rows are stored once under ``batch=<id>``; reading
    keeps, per key, the row of the newest batch. A replayed batch finds its
    committed folder and adds nothing, and a write touches only the batch's
    own rows, however large the table has grown. Every ``compact_every``
    batches the merged table is also stored as ``base=<id>``, and reads
    start from the newest base, so a long-running stream does not make
    reads slower batch after batch. Nothing is deleted.
    """

    def __init__(self, root: str, keys: list[str], compact_every: int | None = 100):
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.compact_every = compact_every

    def batch_path(self, batch_id: int) -> str:
        return f"{self.root}/batch={int(batch_id)}"

    def base_path(self, batch_id: int) -> str:
        return f"{self.root}/base={int(batch_id)}"

    def stored(self, spark: SparkSession, upto: int | None = None) -> tuple[tuple[int, str] | None, list[str]]:
        """The newest base (number and folder) and the folders of the finished batches after it."""
        within = lambda n: upto is None or n <= upto
        bases = ((n, committed_path(spark, self.base_path(n))) for n in numbered(spark, self.root, "base") if within(n))
        base = next(((n, path) for n, path in bases if path), None)
        after = [n for n in numbered(spark, self.root, "batch") if within(n) and (base is None or n > base[0])]
        return base, [path for path in (committed_path(spark, self.batch_path(n)) for n in after) if path]

    def changes(self, spark: SparkSession, schema) -> DataFrame:
        """The rows that each finished batch stored, with its ``batch_id``."""
        paths = [path for path in (committed_path(spark, self.batch_path(n)) for n in numbered(spark, self.root, "batch")) if path]
        if not paths:
            return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0).cast("long"))
        rows = spark.read.schema(schema).option("basePath", self.root).parquet(*paths)
        return rows.select(*(f.name for f in schema.fields), F.col("batch").cast("long").alias("batch_id"))

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        write_once(changes, self.batch_path(batch_id))
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            spark = changes.sparkSession
            write_once(self.read(spark, changes.schema, upto=batch_id), self.base_path(batch_id))

    def read(self, spark: SparkSession, schema, upto: int | None = None) -> DataFrame:
        """The table as of batch ``upto`` (the newest batch when None)."""
        base, batches = self.stored(spark, upto)
        cols = [f.name for f in schema.fields]
        parts = []
        if base:
            parts.append(spark.read.schema(schema).parquet(base[1]).withColumn("_b", F.lit(base[0])))
        if batches:
            parts.append(spark.read.schema(schema).option("basePath", self.root).parquet(*batches)
                         .withColumnRenamed("batch", "_b").select(*cols, "_b"))
        if not parts:
            return spark.createDataFrame([], schema)
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*cols), F.col("_b")).alias("_row"))
        return newest.select("_row.*")
