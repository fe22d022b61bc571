"""Streams equal their batch jobs over several micro-batches and a restart from the checkpoint."""

from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from caseflow.plans import intake, outreach
from caseflow.session import checkpoint_dir
from caseflow.sources.tables import Tables
from caseflow.streaming import intake_stream, outreach_stream, submission_files, training_stream
from caseflow.streaming.common import await_done, table_stream


def split_table(spark, df, folder, name, key, parts):
    """Write a table as several files (ordered chunks of ``key``) so a stream sees several batches."""
    ordered = df.withColumn("_chunk", F.ntile(parts).over(Window.orderBy(key)))
    for i in range(1, parts + 1):
        ordered.filter(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def forget_last_commit(checkpoint):
    """Make a stream run its last micro-batch again, as after a failure just before its commit."""
    commits = [p for p in Path(checkpoint, "commits").iterdir() if p.name.isdigit()]
    last = max(commits, key=lambda p: int(p.name))
    last.unlink()
    last.with_name(f".{last.name}.crc").unlink(missing_ok=True)


def stored_tables(spark):
    """Intermediate tables in the checkpoint folder."""
    return set(Path(checkpoint_dir(spark).removeprefix("file:"), "tables").glob("*"))


def test_intake_stream_equals_batch_with_restart(spark, data_dir, scratch):
    t = Tables(spark, f"{data_dir}/sf0.001")
    split_table(spark, t.form_submissions, f"{scratch}/in", "form_submissions", "submission_id", 4)
    out = f"{scratch}/out"
    src = table_stream(spark, f"{scratch}/in", "form_submissions", max_files=1)
    await_done(intake_stream.start(spark, src, t.upload_rows, t.sheet_rows, out))
    # A restart that repeats the last batch, with nothing new, adds nothing.
    forget_last_commit(f"{out}/checkpoint")
    src = table_stream(spark, f"{scratch}/in", "form_submissions", max_files=1)
    await_done(intake_stream.start(spark, src, t.upload_rows, t.sheet_rows, out))
    cols = ["uid", "submission_id", "batch_id", "email", "org_id"]
    batch = intake.Intake(intake.account_requests(t.form_submissions), t.upload_rows, t.sheet_rows).users()
    streamed = intake_stream.users_table(spark, out)
    assert rows(streamed, cols) == rows(batch, cols)
    reg = intake.Intake(intake.account_requests(t.form_submissions), t.upload_rows, t.sheet_rows).register()
    totals = intake_stream.day_totals(spark, out)
    assert rows(totals, ["day", "submissions", "users"]) == rows(reg, ["day", "submissions", "users"])


def test_outreach_stream_equals_batch(spark, data_dir, scratch):
    t = Tables(spark, f"{data_dir}/sf0.001")
    split_table(spark, t.form_submissions, f"{scratch}/in", "form_submissions", "submitted_at", 3)
    out = f"{scratch}/out"
    await_done(outreach_stream.start(spark, table_stream(spark, f"{scratch}/in", "form_submissions", max_files=1), out))
    cols = ["response_id", "title", "borough", "start", "end"]
    batch = outreach.current_events(outreach.changes(t.form_submissions), t.sheet_rows)
    assert rows(outreach_stream.current_events(spark, out), cols) == rows(batch, cols)
    cols = ["response_id", "partner"]
    assert rows(outreach_stream.current_partners(spark, out), cols) == rows(outreach.partner_rows(outreach.changes(t.form_submissions)), cols)


def test_submissions_arrive_as_json_lines(spark, data_dir, scratch):
    """Broken lines are set aside; the training stream follows the table of the others."""
    t = Tables(spark, f"{data_dir}/sf0.001")
    signed = t.form_submissions.filter("form = 'training_signup'")
    folder, out = f"{scratch}/json", f"{scratch}/landed"
    signed.write.json(folder, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    for _ in range(2):
        await_done(submission_files.start(spark, folder, out))
        # Made-up lines for the test: cut off, of a wrong type, without an id, and blank.
        broken = ['{"submission_id": 1, "form": "trai', '{"submission_id": "x", "form": "a"}', '{"form": "a", "submitted_at": "2021-01-01T00:00:00Z"}', "[]", " "]
        Path(folder, "broken.json").write_text("\n".join(broken))
    landed = submission_files.submissions_table(spark, out)
    assert sorted(map(repr, landed.select(signed.columns).collect())) == sorted(map(repr, signed.collect()))
    rejected = {r.line: (r.file, r.reason) for r in submission_files.rejected_lines(spark, out).collect()}
    assert set(rejected) == set(broken[:4]) and {file for file, _ in rejected.values()} == {"broken.json"}
    assert [rejected[line][1] for line in broken[:3]] == ["unreadable", "unreadable", "no submission_id"]

    await_done(training_stream.start(spark, table_stream(spark, out, "form_submissions"), t.sheet_rows, f"{scratch}/training"))
    assert training_stream.log_table(spark, f"{scratch}/training").count() == signed.select("submission_id").distinct().count()
