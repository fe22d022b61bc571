"""File sources and sinks on a drop folder written by the test."""

import datetime as dt
import os

import pyarrow.parquet as pq
from caseflow.sources.files import dated_between, head_tail, read_csv_strings, write_csv


def drop_folder(data_dir, scratch):
    """Write the landed files of sf0.001 out as real files under ``scratch``."""
    for f in pq.read_table(f"{data_dir}/sf0.001/landing_files.parquet").to_pylist():
        target = os.path.join(scratch, f["path"])
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as out:
            out.write(f["content"])
    return scratch


def test_csv_strings_and_export(spark, scratch):
    # Made-up rows for the test, with a quoted comma, a quoted line break and an NA token.
    path = os.path.join(scratch, "in.csv")
    with open(path, "w", newline="") as f:
        f.write('a,b,c\r\n1,"x, y",NA\r\n2,"line\nbreak",\r\n')
    df = read_csv_strings(spark, path, null_tokens=("NA", ""))
    assert sorted(map(tuple, df.collect())) == [("1", "x, y", None), ("2", "line\nbreak", None)]
    write_csv(df, os.path.join(scratch, "out"), single_file=True)
    back = read_csv_strings(spark, os.path.join(scratch, "out"))
    assert back.count() == 2 and back.columns == ["a", "b", "c"]


def test_dated_between_and_head_tail(spark):
    days = [(dt.date(2021, 1, d),) for d in range(1, 11)]
    df = spark.createDataFrame(days, "file_date date")
    picked = sorted(r.file_date.day for r in dated_between(df, "2021-01-03", floor="2021-01-05", end="2021-01-07").collect())
    assert picked == [5, 6, 7]
    ht = {(r.end, r.file_date.day) for r in head_tail(df, ["file_date"], 2).collect()}
    assert ht == {("head", 1), ("head", 2), ("tail", 9), ("tail", 10)}
