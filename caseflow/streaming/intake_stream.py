"""Account intake on the submission stream, with numbering that continues across micro-batches.

The stream's state drops redelivered submissions. Each micro-batch runs the batch intake on
the rest, after the totals per business day of the batches before it, which tell how many
user and batch ids were issued. E-mails of individual requests are looked up among the users
accepted before; these are scanned but not shuffled. The batch writes its users, log rows and
the new totals under its batch id, so a batch that runs again replaces its own rows, assigns
the same ids and is counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.plans.intake import Intake, account_requests
from caseflow.session import temporary_tables
from caseflow.streaming.common import await_done, read_all, read_before, read_last, run_folder, table_stream, write_batch

USERS_SCHEMA = (
    "day date, batch_id string, uid string, submission_id bigint, first_name string, last_name string, "
    "email string, organization string, org_id string, submitted_at timestamp"
)
TOTALS_SCHEMA = "day date, submissions bigint, users bigint"


def start(spark: SparkSession, submissions: DataFrame, upload_rows: DataFrame, sheet_rows: DataFrame, out_dir: str, trigger_now: bool = True):
    users_t, log_t, totals_t = (f"{out_dir}/{n}" for n in ("users", "log", "day_totals"))

    @temporary_tables()
    def process(batch: DataFrame, batch_id: int) -> None:
        # Several outputs read the batch's requests; keep them for the callback's duration.
        requests = account_requests(batch).persist()
        before = read_last(spark, totals_t, batch_id, TOTALS_SCHEMA)
        issued = before.agg(F.sum("users")).first()[0] or 0
        asked = requests.select(F.col("user_email").alias("email"))
        prior = read_before(spark, users_t, batch_id, USERS_SCHEMA).join(asked, "email", "left_semi")
        batches = before.select("day", F.col("submissions").alias("batches_before"))
        run = Intake(requests, upload_rows, sheet_rows, uid_offset=issued, batch_offsets=batches, prior_users=prior)
        write_batch(run.users_full.select(*[c.split()[0] for c in USERS_SCHEMA.split(", ")]), users_t, batch_id)
        write_batch(run.log(), log_t, batch_id)
        days = before.union(run.register().select("day", "submissions", "users")).groupBy("day")
        totals = days.agg(F.sum("submissions").alias("submissions"), F.sum("users").alias("users"))
        write_batch(totals.coalesce(1), totals_t, batch_id)
        requests.unpersist()

    stream = submissions.filter(F.col("form") == "account_request").dropDuplicates(["submission_id"])
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{out_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if trigger_now else writer
    return writer.start()


def users_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_all(spark, f"{out_dir}/users", USERS_SCHEMA).drop("submitted_at")


def day_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Accepted submissions and users per business day, after the newest batch."""
    totals = read_all(spark, f"{out_dir}/day_totals", TOTALS_SCHEMA, last=True)
    return totals.select("day", "submissions", "users")


def _run(spark: SparkSession, root: str) -> str:
    out = run_folder(spark, "account-intake")
    uploads = spark.read.parquet(f"{root.rstrip('/')}/upload_rows.parquet")
    sheets = spark.read.parquet(f"{root.rstrip('/')}/sheet_rows.parquet")
    await_done(start(spark, table_stream(spark, root, "form_submissions"), uploads, sheets, out))
    return out


def run_account_intake_stream(spark: SparkSession, root: str) -> DataFrame:
    return users_table(spark, _run(spark, root))


def run_intake_day_counters_stream(spark: SparkSession, root: str) -> DataFrame:
    return day_totals(spark, _run(spark, root))
