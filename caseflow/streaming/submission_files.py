"""Form submissions that arrive as JSON files, one submission per line.

Each micro-batch appends the submissions that it can read to a table, which the other streams
follow with ``table_stream(spark, out_dir, "form_submissions")``. Lines that aren't a submission
go to a table of their own with the file that they came from, so that one broken record holds up
neither its file nor the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.streaming.common import read_all, write_batch

SUBMISSION_SCHEMA = (
    "submission_id bigint, form string, response_id string, submitted_at timestamp, respondent_email string, "
    "edit_url string, answers array<struct<question: string, answer: array<string>>>"
)
REJECTED_SCHEMA = "file string, line string, reason string"


def parse_lines(lines: DataFrame) -> DataFrame:
    """``file``, ``line``, the submission ``s`` read from it, and the ``reason`` if it can't be used.

    A usable line is valid JSON whose fields have the right types, and names its id, form and
    time. Other fields may be missing, unknown ones are ignored. Blank lines are left out.
    """
    options = {"columnNameOfCorruptRecord": "_unread", "maxStringLen": str(2**31 - 1)}
    parsed = F.from_json("line", f"{SUBMISSION_SCHEMA}, _unread string", options)
    needed = ("submission_id", "form", "submitted_at")
    missing = [F.when(F.col(f"s.{c}").isNull(), f"no {c}") for c in needed]
    reason = F.when(F.col("s._unread").isNotNull() | F.col("s").isNull(), "unreadable").otherwise(F.coalesce(*missing))
    return lines.filter(F.trim("line") != "").withColumn("s", parsed).withColumn("reason", reason)


def start(spark: SparkSession, folder: str, out_dir: str, trigger_now: bool = True):
    """Load the JSON files that arrive under ``folder`` into the tables in ``out_dir``."""

    def load(batch: DataFrame, batch_id: int) -> None:
        read = parse_lines(batch)
        write_batch(read.filter("reason is null").select("s.*").drop("_unread"), f"{out_dir}/form_submissions.parquet", batch_id)
        write_batch(read.filter("reason is not null").select("file", "line", "reason"), f"{out_dir}/rejected", batch_id)

    lines = spark.readStream.option("recursiveFileLookup", "true").text(folder).select(F.col("_metadata.file_name").alias("file"), F.col("value").alias("line"))
    writer = lines.writeStream.foreachBatch(load).option("checkpointLocation", f"{out_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if trigger_now else writer
    return writer.start()


def submissions_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_all(spark, f"{out_dir}/form_submissions.parquet", SUBMISSION_SCHEMA)


def rejected_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Lines that could not be used, with their file and the reason."""
    return read_all(spark, f"{out_dir}/rejected", REJECTED_SCHEMA)
