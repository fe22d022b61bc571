"""Outreach events kept in stored tables, brought up to date by the changes of each run.

``events`` holds the newest change of each response, cancelled ones too, ``partners`` the
community partners of the active ones. Both are divided into buckets by response, and a run
rewrites only the buckets that its changes fall into. What it will write, and the calendar
operations that it owes, are first staged under the run's name. A run that broke off is repeated
under its name: it goes on from what was staged, so nothing is applied or owed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.plans.outreach import (
    ACTIVE, ORDER, calendar_outbox, changes, event_actions, event_payloads, guest_lists, partners_of, payload_columns,
)
from caseflow.session import checkpoint_dir, lineage_cut, temporary_tables
from caseflow.sources.tables import Tables, read_stored

#: Buckets of a state. The number can't change once it is in use; it fits some hundred million responses.
BUCKETS = 64


def apply_changes(submissions: DataFrame, sheet_rows: DataFrame, folder: str, run: str) -> None:
    """Bring the state in ``folder`` up to date with the outreach changes among ``submissions``.

    A change that isn't newer than the stored one of its response has no effect. Operations owed go to
    ``calendar_outbox/run=<run>``. A run that was finished before changes nothing.
    """
    spark = submissions.sparkSession
    staged = f"{folder}/staged/run={run}"
    if read_stored(spark, f"{staged}/events") is None:  # staged last
        with temporary_tables():
            _stage(changes(submissions), sheet_rows, folder, staged, f"{folder}/calendar_outbox/run={run}")
    if read_stored(spark, f"{staged}/applied") is None:
        for table in ("partners", "events"):
            rows = spark.read.parquet(f"{staged}/{table}").repartition("bucket")
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(f"{folder}/{table}")
        spark.range(1).write.mode("overwrite").parquet(f"{staged}/applied")


def _stage(fresh: DataFrame, sheet_rows: DataFrame, folder: str, staged: str, outbox: str) -> None:
    spark = fresh.sparkSession
    bucket = F.pmod(F.xxhash64("response_id"), F.lit(BUCKETS)).cast("int").alias("bucket")
    fresh = lineage_cut(fresh.select("*", bucket))
    touched = [r.bucket for r in fresh.select("bucket").distinct().collect()]
    events = read_stored(spark, f"{folder}/events")
    before = fresh.limit(0) if events is None else events.filter(F.col("bucket").isin(touched) & F.col("response_id").isNotNull()).select(fresh.columns)

    last = before.select(F.col("response_id").alias("_r"), F.struct(*ORDER).alias("_last"))
    newer = fresh.join(last, F.col("response_id") == F.col("_r"), "left").filter(F.col("_last").isNull() | (F.struct(*ORDER) > F.col("_last")))
    newer = lineage_cut(newer.select(fresh.columns))
    known = before.join(newer.select("response_id").distinct(), "response_id", "left_semi").select(fresh.columns)
    actions = event_actions(known.unionByName(newer)).join(newer.select("submission_id"), "submission_id", "left_semi")
    calendar_outbox(actions, event_payloads(newer, sheet_rows)).write.mode("overwrite").parquet(outbox)

    row = F.struct(*fresh.columns)
    latest = before.unionByName(newer).groupBy("response_id").agg(F.max_by(row, F.struct(*ORDER)).alias("row")).select("row.*")
    latest = lineage_cut(latest)
    # A row without a response in each bucket, so that a bucket whose last partner went is rewritten too.
    marks = spark.createDataFrame([(b,) for b in touched], "bucket int")
    partners = partners_of(latest).select("*", bucket)
    partners.unionByName(marks, allowMissingColumns=True).write.mode("overwrite").parquet(f"{staged}/partners")
    latest.unionByName(marks, allowMissingColumns=True).write.mode("overwrite").parquet(f"{staged}/events")


def stored_events(spark: SparkSession, folder: str, sheet_rows: DataFrame) -> DataFrame:
    """The current events of a state: one row per response whose newest change is active."""
    latest = spark.read.parquet(f"{folder}/events").filter(F.col("status") == ACTIVE)
    full = payload_columns(latest, sheet_rows).join(guest_lists(latest, sheet_rows), "submission_id", "left")
    return full.select("response_id", "title", "borough", "zip", "start", "end", "color_id", "guests", "partners")


def stored_partners(spark: SparkSession, folder: str) -> DataFrame:
    """The partner table of a state: one row per community partner of each current event."""
    return spark.read.parquet(f"{folder}/partners").filter(F.col("response_id").isNotNull()).drop("bucket")


def run_event_state_sync(spark: SparkSession, root: str) -> DataFrame:
    """Current events after the submissions of each quarter were applied to a new state, one run after the other."""
    t = Tables(spark, root)
    folder = f"{checkpoint_dir(spark).rstrip('/')}/runs/event-state-{spark.sql('select uuid()').first()[0]}"
    for quarter in range(1, 5):
        apply_changes(t.form_submissions.filter(F.quarter("submitted_at") == quarter), t.sheet_rows, folder, f"q{quarter}")
    return stored_events(spark, folder, t.sheet_rows)
