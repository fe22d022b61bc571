"""Shared pieces of the streaming jobs: sources over table folders, run folders, batch outputs.

Every sink writes a micro-batch into ``<table>/batch=<id>`` with overwrite, so a batch
replayed after a failure replaces its own earlier attempt instead of adding rows: the
output is exactly-once with the checkpoint. Redeliveries are recognised by the stream's own
state. What numbering depends on is a small table of totals; each batch reads those of the
batch before and writes its own.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caseflow.session import checkpoint_dir, clustered_write


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over one table of a folder.

    A table stored as a folder (``<name>.parquet/part-*``) is streamed as that folder, so
    new part files are picked up as they land; a table stored as a single file is
    streamed from its parent folder with a file-name filter.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    static = spark.read.parquet(path)
    reader = spark.readStream.schema(static.schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    single_file = all(f.rstrip("/").endswith(f"/{name}.parquet") for f in static.inputFiles())
    if single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run's outputs and stream checkpoint, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/runs/{job}-{uuid.uuid4().hex}"


def write_batch(
    df: DataFrame, table: str, batch_id: int, partition_by: list[str] | None = None, split_by: list[str] | None = None
) -> None:
    if partition_by:
        clustered_write(df, partition_by, split_by or []).parquet(f"{table}/batch={batch_id}")
    else:
        df.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")


def read_before(spark: SparkSession, table: str, batch_id: int, schema: str) -> DataFrame:
    """Rows of ``table`` committed by batches before ``batch_id`` (empty when there are none)."""
    try:
        df = spark.read.parquet(table)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return df.filter(F.col("batch") < batch_id).drop("batch")


def read_last(spark: SparkSession, table: str, batch_id: int, schema: str) -> DataFrame:
    """What the batch just before ``batch_id`` wrote to ``table``; nothing for the first batch."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table}/batch={batch_id - 1}")


def read_all(spark: SparkSession, table: str, schema: str, last: bool = False) -> DataFrame:
    """Rows of all batches of ``table``, or of the ``last`` one only (empty when there are none)."""
    try:
        df = spark.read.parquet(table)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    if last:
        df = df.filter(F.col("batch") == df.agg(F.max("batch")).first()[0])
    return df.drop("batch")


def await_done(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {exc}")
