"""Training sign-ups as a stream: each sign-up appended once to its slot roster and the log.

The stream's state drops redelivered sign-ups. Each micro-batch numbers the rest after the ids
issued by the batches before it, whose count the last of them wrote, and appends roster rows
partitioned by training day and log rows under its batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.plans.training import rosters
from caseflow.session import temporary_tables
from caseflow.streaming.common import await_done, read_all, read_last, run_folder, table_stream, write_batch

ROSTER_SCHEMA = (
    "slot_start timestamp_ntz, signup_id string, submitted_at timestamp, first_name string, last_name string, "
    "email string, organization string, link string, phone string, meeting_id string, submission_id bigint, slot string"
)
ISSUED_SCHEMA = "signups bigint"


def start(spark: SparkSession, submissions: DataFrame, sheet_rows: DataFrame, out_dir: str, trigger_now: bool = True):
    roster_t, log_t, issued_t = f"{out_dir}/rosters", f"{out_dir}/log", f"{out_dir}/issued"

    @temporary_tables()
    def process(batch: DataFrame, batch_id: int) -> None:
        before = read_last(spark, issued_t, batch_id, ISSUED_SCHEMA)
        issued = before.agg(F.sum("signups")).first()[0] or 0
        # The roster feeds two outputs; keep it so it is numbered once per batch.
        roster = rosters(batch, sheet_rows, id_offset=issued).persist()
        by_day = roster.withColumn("day", F.to_date("slot_start"))
        write_batch(by_day, roster_t, batch_id, partition_by=["day"], split_by=["slot", "signup_id"])
        log = roster.select("signup_id", "submission_id", "submitted_at", "email", "slot", "link", F.lit("pending").alias("status"))
        write_batch(log, log_t, batch_id)
        write_batch(roster.agg((F.count(F.lit(1)) + issued).alias("signups")), issued_t, batch_id)
        roster.unpersist()

    stream = submissions.filter(F.col("form") == "training_signup").dropDuplicates(["submission_id"])
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{out_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if trigger_now else writer
    return writer.start()


def roster_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_all(spark, f"{out_dir}/rosters", ROSTER_SCHEMA).drop("day")


LOG_SCHEMA = "signup_id string, submission_id bigint, submitted_at timestamp, email string, slot string, link string, status string"


def log_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per sign-up appended; not partitioned, so reading it back lists few files."""
    return read_all(spark, f"{out_dir}/log", LOG_SCHEMA)


def run_training_signup_stream(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "training-signup")
    sheets = spark.read.parquet(f"{root.rstrip('/')}/sheet_rows.parquet")
    await_done(start(spark, table_stream(spark, root, "form_submissions"), sheets, out))
    return log_table(spark, out).select("slot", "signup_id", "submission_id", "email", "link")
