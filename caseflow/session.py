"""Session helpers: a local session builder and access to the shared checkpoint folder."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[str] = set()
_TEMPORARY: ContextVar[list[DataFrame] | None] = ContextVar("temporary", default=None)


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "caseflow") -> SparkSession:
    """A local session with the settings the jobs are written for (AQE on, UTC clock, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage (numbering that depends on a sampled range partitioning)
    write through ``DataFrame.checkpoint``, which needs this folder. It must be on storage
    every executor can reach, so on a cluster it is never invented here; only a local
    session without the setting gets a fresh folder on its own machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        # A single-machine session: every executor shares this machine's disk.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="caseflow-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder before running "
        "jobs that number rows"
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (file decoders and text operators run there).

    The package is zipped once per application and added with ``addPyFile``, which Spark
    copies to every executor; where the package is already installed this is harmless.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg = Path(__file__).resolve().parent
    folder = tempfile.mkdtemp(prefix="caseflow-package-")
    archive = shutil.make_archive(f"{folder}/caseflow", "zip", root_dir=pkg.parent, base_dir=pkg.name)
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def lineage_cut(df: DataFrame, temporary: bool = True, rows_per_file: int | None = None) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and read it back.

    Later stages (and retries after a lost executor) read these files instead of
    recomputing the plan, so values that depend on partitioning stay fixed. A table that isn't
    ``temporary`` outlasts the ``temporary_tables`` block that it is made in. A task holds up to
    a hundred rows in memory while writing a file, and thousands while reading one: rows of
    megabytes need a small ``rows_per_file``.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    writer = df.write if rows_per_file is None else df.write.option("maxRecordsPerFile", rows_per_file)
    writer.parquet(path)
    cut = spark.read.parquet(path)
    cut._written_to = path
    if temporary and (written := _TEMPORARY.get()) is not None:
        written.append(cut)
    return cut


def release(cut: DataFrame) -> None:
    """Delete the table behind a DataFrame that ``lineage_cut`` returned, once nothing reads it any more."""
    path = cut.sparkSession._jvm.org.apache.hadoop.fs.Path(cut._written_to)
    path.getFileSystem(cut.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the tables that ``lineage_cut`` writes inside this block when it ends.

    For code that also writes its results inside the block; a DataFrame made there can't be
    read afterwards. Works as a decorator too, as on the callbacks of streams.
    """
    written: list[DataFrame] = []
    outer = _TEMPORARY.set(written)
    try:
        yield
    finally:
        _TEMPORARY.reset(outer)
        for cut in written:
            release(cut)


def clustered_write(df: DataFrame, partition_by: list[str], split_by: list[str]):
    """A writer partitioned by ``partition_by`` whose rows are first range-clustered.

    Rows are range-partitioned on (partition columns, ``split_by``): a small partition value
    lands in one task, so its folder gets one file rather than one per task, while a value
    holding many rows is split across several tasks. The partition count is explicit, so
    adaptive execution keeps the write parallel instead of coalescing a small input into a
    single writing task. Meant for partition keys with many values (slots, days of many
    years); a handful of values is better written unclustered.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *partition_by, *split_by).write.mode("overwrite").partitionBy(*partition_by)
