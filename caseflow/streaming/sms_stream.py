"""The SMS response load as a restartable stream over arriving files.

Landed files arrive as rows of a stored table, or straight from a drop folder
(``caseflow.sources.files.stream_landed_files``). Each micro-batch keeps the SMS
files not yet present in the responses table, loads them with the batch job's logic and
writes them as that batch's output, with the names of the loaded files beside it; the
checkpoint records progress, so a restart resumes without reloading, and a replayed batch
overwrites its own attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.plans.sms import RESPONSE_COLUMNS, raw_rows, responses, sms_files, unseen_files
from caseflow.session import temporary_tables
from caseflow.streaming.common import await_done, read_all, read_before, run_folder, table_stream, write_batch

RESPONSES_SCHEMA = (
    "filename string, filename_date date, contact_date string, person_id string, q_1a string, invalid_response string"
)


def start(spark: SparkSession, landing: DataFrame, crosswalk: DataFrame, out_dir: str, trigger_now: bool = True):
    """Start the load; ``landing`` is a stream of landed files, from a table or a drop folder."""
    target, names = f"{out_dir}/responses", f"{out_dir}/loaded_files"

    @temporary_tables()
    def load(batch: DataFrame, batch_id: int) -> None:
        files = sms_files(batch)
        loaded = read_before(spark, names, batch_id, "filename string")
        new = unseen_files(files, loaded).dropDuplicates(["path"])
        rows = responses(raw_rows(new), crosswalk).select(*RESPONSE_COLUMNS)
        write_batch(rows, target, batch_id)
        written = spark.read.schema(RESPONSES_SCHEMA).parquet(f"{target}/batch={batch_id}")
        write_batch(written.select("filename").distinct(), names, batch_id)

    writer = landing.writeStream.foreachBatch(load).option("checkpointLocation", f"{out_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if trigger_now else writer
    return writer.start()


def responses_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_all(spark, f"{out_dir}/responses", RESPONSES_SCHEMA)


def run_sms_response_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream every landed file once into a fresh responses table and return that table."""
    out = run_folder(spark, "sms-responses")
    crosswalk = spark.read.parquet(f"{root.rstrip('/')}/person_crosswalk.parquet")
    await_done(start(spark, table_stream(spark, root, "landing_files"), crosswalk, out))
    return responses_table(spark, out)
