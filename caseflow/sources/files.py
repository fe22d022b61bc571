"""File sources and sinks for drop folders.

Landed files are read with Spark's ``binaryFile`` source into the layout the decoders use,
``(path, size, modified_at, content)``, with paths relative to the folder, so the SMS
load and the extract QC run the same way on a folder as on a table of landed files.
Listing selects no ``content``, so Spark does not read the file bodies.
"""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What Spark's ``binaryFile`` source returns.
BINARY_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def _relative(path: Column, folder: str) -> Column:
    """The part of a fully qualified path (``file:/...``, ``s3a://...``) after ``folder``."""
    tail = folder.rstrip("/").split("://", 1)[-1]
    tail = tail[len("file:"):] if tail.startswith("file:") else tail
    return F.regexp_extract(path, re.escape(tail) + "/(.*)$", 1)


def discover_files(spark: SparkSession, folder: str, prefix: str = "", recursive: bool = True) -> DataFrame:
    """Files under ``folder`` whose name starts with ``prefix`` (ignoring case), without reading them."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", str(recursive).lower())
        .load(folder)
        .select(F.col("path").alias("_full"), "length", "modificationTime")
    )
    name = F.element_at(F.split("_full", "/"), -1)
    return listing.filter(F.lower(name).startswith(prefix.lower())).select(
        _relative(F.col("_full"), folder).alias("path"),
        F.col("length").alias("size"),
        F.col("modificationTime").alias("modified_at"),
    )


def read_landed_files(spark: SparkSession, folder: str, recursive: bool = True, names: Sequence[str] | None = None) -> DataFrame:
    """Every file under ``folder`` as ``(path, size, modified_at, content)``, paths relative to it.

    With ``names``, paths in the folder, only those files are opened.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", str(recursive).lower())
        .load(folder if names is None else [f"{folder.rstrip('/')}/{name}" for name in names])
    )
    return _landed(files, folder)


def stream_landed_files(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """A stream of the files that arrive under ``folder``, in the layout of ``read_landed_files``.

    Files have to be moved into the folder whole, since each is read once.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_SCHEMA).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return _landed(reader.load(folder), folder)


def _landed(files: DataFrame, folder: str) -> DataFrame:
    return files.select(
        _relative(F.col("path"), folder).alias("path"),
        F.col("length").alias("size"),
        F.col("modificationTime").alias("modified_at"),
        "content",
    )


def read_csv_strings(
    spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str] | None = None, null_tokens: Sequence[str] = ("",)
) -> DataFrame:
    """Header CSV files that share one layout, every column as text.

    Quoted fields may span lines. Cells equal to one of ``null_tokens`` become NULL (the
    reader itself turns ``""`` into NULL but keeps tokens like ``NA``). ``columns`` keeps a
    subset. Files whose headers differ must go through the landed-file decoder instead,
    because Spark binds CSV columns by position across files.
    """
    df = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .csv(paths if isinstance(paths, str) else list(paths))
    )
    if columns is not None:
        df = df.select(*columns)
    return df.select(*[F.when(F.col(c).isin(*null_tokens), F.lit(None)).otherwise(F.col(c)).alias(c) for c in df.columns])


def dated_between(files: DataFrame, start: str, floor: str | None = None, end: str | None = None, date_col: str = "file_date") -> DataFrame:
    """Files dated from ``max(start, floor)`` through ``end`` (all later ones when ``end`` is None)."""
    lo = max(_dt.date.fromisoformat(start), _dt.date.fromisoformat(floor)) if floor else _dt.date.fromisoformat(start)
    cond = F.col(date_col) >= F.lit(lo.isoformat()).cast("date")
    if end:
        cond = cond & (F.col(date_col) <= F.lit(end).cast("date"))
    return files.filter(cond)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Export with a header row; ``single_file`` coalesces small reports into one file."""
    (df.coalesce(1) if single_file else df).write.mode("overwrite").option("header", True).csv(path)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """A database table or ``(query) alias`` through Spark's JDBC source, split on a numeric
    column when one is given so the read runs in parallel."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower)
            .option("upperBound", upper)
            .option("numPartitions", partitions or 8)
        )
    return reader.load()


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 10_000) -> None:
    """Append rows to a database table in JDBC batches (one commit per task, not per row)."""
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def head_tail(df: DataFrame, order: Sequence[str | Column], n: int = 5) -> DataFrame:
    """The first and last ``n`` rows by ``order``, for a preview; ``end`` says which end."""
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    first = df.orderBy(*cols).limit(n).withColumn("end", F.lit("head"))
    last = df.orderBy(*[c.desc() for c in cols]).limit(n).withColumn("end", F.lit("tail"))
    return first.unionByName(last)
