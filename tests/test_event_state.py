"""Calendar operations of each action, and the stored event state over several runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from caseflow.plans import event_state, outreach
from caseflow.sources.tables import Tables

SUBMISSIONS = (
    "submission_id long, form string, response_id string, submitted_at timestamp, respondent_email string, edit_url string, "
    "answers array<struct<question string, answer array<string>>>"
)


@pytest.fixture(scope="module")
def sheets(spark):
    return spark.createDataFrame([("staff", 1, ["Name", "Title", "Email"])], "sheet string, row_num long, cells array<string>")


def change(number, response, status, area, *partners):
    """A made-up change of an outreach response."""
    answers = {"Event Title": ["Fair"], "Event Date": ["05-01"], "Start Time": ["10:00"], "Duration": ["01:00"], "ZIP Code": [f"10001 - {area}"],
               "Event Status": [status], "Community Partners": list(partners)}
    return (number, "outreach_event", response, dt.datetime(2021, 3, 1, 12, number), "a@example.org", "url", list(answers.items()))


def test_operations_of_each_action(spark, sheets):
    rows = [change(1, "r", "Active", "Bronx"), change(2, "r", "Active", "Bronx"), change(3, "r", "Active", "Queens"), change(4, "r", "Canceled", "Queens"), change(5, "s", "Canceled", "Bronx")]
    ch = outreach.changes(spark.createDataFrame(rows, SUBMISSIONS))
    got = outreach.calendar_outbox(outreach.event_actions(ch), outreach.event_payloads(ch, sheets)).collect()
    assert sorted((r.submission_id, r.calendar, r.op, r.notify, r.payload is not None) for r in got) == [
        (1, "Bronx", "insert", True, True), (1, "citywide", "insert", False, True),
        (2, "Bronx", "update", True, True), (2, "citywide", "update", False, True),
        (3, "Bronx", "move", False, False), (3, "Queens", "update", True, True), (3, "citywide", "update", False, True),
        (4, "Queens", "delete", True, False), (4, "citywide", "delete", False, False),
    ]


def test_runs_rewrite_only_their_buckets(spark, sheets, scratch, monkeypatch):
    def run(name, *rows):
        event_state.apply_changes(spark.createDataFrame(rows, SUBMISSIONS), sheets, scratch, name)
        files = {f for table in ("events", "partners") for f in spark.read.parquet(f"{scratch}/{table}").inputFiles()}
        partners = sorted((r.response_id, r.partner) for r in event_state.stored_partners(spark, scratch).collect())
        owed = sorted((r.submission_id, r.calendar, r.op) for r in spark.read.parquet(f"{scratch}/calendar_outbox").collect())
        return files, partners, owed

    first, second = (change(1, "r", "Active", "Bronx", "P", "Q", "P"), change(2, "s", "Active", "Bronx", "Z"))
    files, partners, owed = run("a", first, second)
    assert partners == [("r", "P"), ("r", "Q"), ("s", "Z")] and len(files) == 4 and len(owed) == 4
    assert run("a", first, second) == (files, partners, owed)  # a finished run, repeated
    assert run("b", second, first)[1:] == (partners, owed)  # old changes, delivered again

    before = run("b")[0]
    after, partners, owed = run("c", change(4, "r", "Canceled", "Bronx", "P"), change(3, "r", "Active", "Queens", "P"))
    assert partners == [("s", "Z")] and len(before & after) == 2  # the bucket of s is left alone
    assert owed[4:] == [(3, "Bronx", "move"), (3, "Queens", "update"), (3, "citywide", "update"), (4, "Queens", "delete"), (4, "citywide", "delete")]
    assert [r.response_id for r in event_state.stored_events(spark, scratch, sheets).collect()] == ["s"]


def test_run_goes_on_from_what_was_staged(spark, sheets, scratch, monkeypatch):
    """The first attempt breaks off when the partners are written and the events aren't."""
    rows = spark.createDataFrame([change(1, "r", "Active", "Bronx", "P")], SUBMISSIONS)
    reader = type(spark.read)
    read = reader.parquet

    def broken(self, path):
        if path.endswith("staged/run=a/events") and broken.left == 0:
            raise OSError("stopped for the test")
        broken.left -= path.endswith("staged/run=a/events")
        return read(self, path)

    broken.left = 1
    monkeypatch.setattr(reader, "parquet", broken)
    with pytest.raises(OSError, match="stopped"):
        event_state.apply_changes(rows, sheets, scratch, "a")
    monkeypatch.undo()
    assert event_state.read_stored(spark, f"{scratch}/events") is None
    event_state.apply_changes(rows, sheets, scratch, "a")
    assert event_state.stored_events(spark, scratch, sheets).count() == event_state.stored_partners(spark, scratch).count() == 1
    assert spark.read.parquet(f"{scratch}/calendar_outbox").count() == 2


def test_state_equals_the_replay_of_all_changes(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    expected = outreach.current_events(outreach.changes(t.form_submissions), t.sheet_rows).drop("n_changes")
    got = event_state.run_event_state_sync(spark, f"{data_dir}/sf0.001")
    assert got.columns == expected.columns
    assert sorted(map(repr, got.collect())) == sorted(map(repr, expected.collect()))
    assert got.filter(F.col("response_id").isNull()).count() == 0
