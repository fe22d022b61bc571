"""Current outreach events kept up to date from the change stream.

The stream's state holds the newest change of each response, by (submitted_at, submission_id),
so stale and repeated changes have no effect whatever order they arrive in. Each micro-batch
appends the state of the responses that it touched; readers take the newest row of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.plans.outreach import ACTIVE, FORM, event_times, typed_changes
from caseflow.streaming.common import await_done, read_all, run_folder, table_stream, write_batch

FIELDS = ["title", "borough", "start", "end", "partners"]
EVENT_SCHEMA = (
    "response_id string, title string, borough string, start string, end string, partners array<string>, "
    "active boolean, submitted_at timestamp, submission_id bigint"
)


def _newest(changes: DataFrame) -> DataFrame:
    """The newest change of each response."""
    change = F.struct(*[c.split()[0] for c in EVENT_SCHEMA.split(", ")])
    newest = F.max_by(change, F.struct("submitted_at", "submission_id"))
    return changes.groupBy("response_id").agg(newest.alias("e")).select("e.*")


def start(spark: SparkSession, submissions: DataFrame, out_dir: str, trigger_now: bool = True):
    changes = event_times(typed_changes(submissions.filter(F.col("form") == FORM)))
    updates = _newest(changes.withColumn("active", F.col("status").eqNullSafe(ACTIVE)))

    def append(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/events", batch_id)

    writer = updates.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", f"{out_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if trigger_now else writer
    return writer.start()


def current_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """The event table: the newest change of each response, active ones only."""
    return _newest(read_all(spark, f"{out_dir}/events", EVENT_SCHEMA)).filter("active").select("response_id", *FIELDS)


def current_partners(spark: SparkSession, out_dir: str) -> DataFrame:
    """The partner table: a row for each community partner of each current event."""
    partner = F.explode(F.array_distinct("partners")).alias("partner")
    return current_events(spark, out_dir).select("response_id", partner, "title", "borough", "start")


def run_outreach_event_stream(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "outreach-events")
    await_done(start(spark, table_stream(spark, root, "form_submissions"), out))
    return current_events(spark, out)
