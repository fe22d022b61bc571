"""The stored snapshot of daily extracts: merging in any order, picked days, broken runs."""

import os

import pytest
from pyspark.sql import functions as F

from caseflow.plans import field_qc, stored_snapshot
from caseflow.sources.files import read_landed_files
from caseflow.sources.tables import Tables

# Made-up extracts for the test: fields come and go, a record repeats, one has no id.
EXTRACTS = {
    "case_record_2021-03-01.csv": "id,last_modified_date,status\n1,2021-02-28,open\n2,2021-02-28,open\n2,2021-02-28,closed\n,2021-02-28,lost\n",
    "case_record_2021-03-02.csv": "﻿id,last_modified_date,phone\n1,2021-03-01,555\n3,2021-03-01,\n",
    "case_record_2021-03-03.csv": "id,Status,last_modified_date\n3,new,2021-03-02\n4,new,2021-03-02\n",
    "case_record_2021-03-04.csv": "id,last_modified_date\n",
}
WHOLE = [
    ("1", "2021-03-01", None, "555", None, "2021-03-02"),
    ("2", "2021-02-28", "closed", None, None, "2021-03-01"),
    ("3", "2021-03-02", None, None, "new", "2021-03-03"),
    ("4", "2021-03-02", None, None, "new", "2021-03-03"),
]


@pytest.fixture()
def landing(scratch):
    folder = f"{scratch}/landing"
    os.makedirs(folder)
    for name, text in EXTRACTS.items():
        with open(f"{folder}/{name}", "w", newline="") as out:
            out.write(text)
    return folder


def rows(df):
    return sorted(map(tuple, df.withColumn("file_date", F.col("file_date").cast("string")).collect()))


def test_days_merge_in_any_order(spark, landing, scratch):
    state = f"{scratch}/state"
    assert stored_snapshot.stored_snapshot(spark, state).count() == 0
    assert stored_snapshot.merge_folder(spark, landing, state, "2021-03-03", end="2021-03-03") == 1
    assert [r[0] for r in rows(stored_snapshot.stored_snapshot(spark, state))] == ["3", "4"]
    assert stored_snapshot.merge_folder(spark, landing, state, "2021-03-01", end="2021-03-01") == 1
    assert stored_snapshot.merge_folder(spark, landing, state, "2021-03-01") == 2
    assert stored_snapshot.merge_folder(spark, landing, state, "2021-03-01") == 0
    got = stored_snapshot.stored_snapshot(spark, state)
    assert got.columns == ["id", "last_modified_date", "status", "phone", "Status_2", "file_date"]
    assert rows(got) == WHOLE


def test_merged_files_are_not_opened_again(spark, landing, scratch):
    state = f"{scratch}/state"
    stored_snapshot.merge_folder(spark, landing, state, "2021-03-01", end="2021-03-02")
    for name in list(EXTRACTS)[:2]:
        with open(f"{landing}/{name}", "w") as out:
            out.write("id,last_modified_date\n9,2021-03-09\n")
    stored_snapshot.merge_folder(spark, landing, state, "2021-03-01")
    assert rows(stored_snapshot.stored_snapshot(spark, state)) == WHOLE


def test_broken_run_is_repeated(spark, landing, scratch, monkeypatch):
    """The run breaks off after the records are written and before the list of merged extracts is."""
    state = f"{scratch}/state"
    for day in ("2021-03-01", "2021-03-02"):
        stored_snapshot.merge_folder(spark, landing, state, day, end=day)
    before = rows(stored_snapshot.stored_snapshot(spark, state))
    writer = type(spark.range(1).write)
    write = writer.parquet

    def broken(self, path, *args, **kwargs):
        if path.endswith("/merged"):
            raise OSError("stopped for the test")
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(writer, "parquet", broken)
    with pytest.raises(OSError, match="stopped"):
        stored_snapshot.merge_folder(spark, landing, state, "2021-03-01")
    monkeypatch.undo()
    assert rows(stored_snapshot.stored_snapshot(spark, state)) == before
    assert stored_snapshot.merge_folder(spark, landing, state, "2021-03-01") == 2
    assert rows(stored_snapshot.stored_snapshot(spark, state)) == WHOLE


def test_runs_equal_one_fold_of_the_archive(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    whole = field_qc.snapshot(*field_qc.extract_rows(field_qc.extract_files(Tables(spark, root).extract_archive, folder="")))
    got = stored_snapshot.run_extract_snapshot_sync(spark, root)
    assert got.columns == whole.columns
    assert sorted(map(repr, got.collect())) == sorted(map(repr, whole.collect()))


def test_newest_day_alone(spark, landing):
    files = field_qc.extract_files(read_landed_files(spark, landing), folder="")
    got = {(r.field_name, r.period): r.populated for r in field_qc.day_completeness(files, "2021-03-02").collect()}
    assert got == {("phone", "Overall"): 1, ("phone", "Mar"): 1}
