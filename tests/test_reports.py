"""Reports that bring several jobs together, against plain Python over the jobs' rows."""

import csv
import io
import zipfile
from collections import defaultdict

import pytest

from caseflow.plans import field_qc, intake, merges, uploads
from caseflow.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return Tables(spark, f"{data_dir}/sf0.001")


@pytest.fixture(scope="module")
def run(tables):
    return intake.Intake(intake.account_requests(tables.form_submissions), tables.upload_rows, tables.sheet_rows)


def test_directory_has_each_person_once(run):
    users = sorted(run.users().collect(), key=lambda u: int(u.uid[2:]))
    people = defaultdict(list)
    for u in users:
        people[u.email if u.email is not None else (u.uid,)].append(u)
    got = {r.uid: r for r in intake.user_directory(run.users()).collect()}
    assert {p[0].uid: len(p) for p in people.values()} == {uid: r.accounts for uid, r in got.items()}
    for first, *_ in people.values():
        assert all(got[first.uid][c] == first[c] for c in ("email", "first_name", "org_id", "day", "batch_id"))


def test_directory_and_replies_over_two_runs(spark, tables, run, scratch):
    requests = intake.account_requests(tables.form_submissions)
    order = requests.selectExpr("submission_id", "submitted_at").orderBy("submitted_at", "submission_id").collect()
    half = spark.createDataFrame([(r.submission_id,) for r in order[: len(order) // 2]], "submission_id long")
    early, late = requests.join(half, "submission_id", "left_semi"), requests.join(half, "submission_id", "left_anti")
    first = intake.Intake(early, tables.upload_rows, tables.sheet_rows)
    intake.write_intake(first, scratch, "1")
    prior = first.users_full
    issued = prior.select("day", "submission_id").distinct().groupBy("day").count().withColumnRenamed("count", "batches_before")
    second = intake.Intake(late, tables.upload_rows, tables.sheet_rows, prior.count(), issued, prior)
    for _ in range(2):  # a repeated run changes nothing
        intake.write_intake(second, scratch, "2", early)
    kept = intake.user_directory(intake.read_users(spark, scratch))
    assert set(kept.collect()) == set(intake.user_directory(run.users()).collect())
    replies = intake.duplicate_replies(first).unionByName(intake.duplicate_replies(second, early))
    assert sorted(map(str, replies.collect())) == sorted(map(str, intake.duplicate_replies(run).collect()))
    told = {r.submission_id: r.body for r in spark.read.parquet(f"{scratch}/outbox").filter("kind = 'duplicate'").collect()}
    assert told == {r.submission_id: r.body for r in replies.collect()}


def test_merge_list_ignores_case_and_outer_space(spark):
    rows = [("b", " Ana", "Lee", "2000-01-01"), ("a", "ANA", "lee\t", "2000-01-01"), ("c", "Ána", "Lee", "2000-01-01"), ("d", None, "Lee", "2000-01-01"), ("e", " ", "Lee", "2000-01-01"), ("f", None, "Lee", "2000-01-01")]
    contacts = spark.createDataFrame(rows, "contact_id string, first_name string, last_name string, birth_date string")
    records = spark.createDataFrame([("b",), ("b",), ("a",)], "contact_id string")
    assert [tuple(r) for r in merges.merge_list(contacts, records, records.limit(0)).collect()] == [("b", "a", 2, 0)]


def _populated(value):
    return value is not None and value.strip() != ""


def test_completeness_by_year(tables):
    start = field_qc.ARCHIVE_START
    files = field_qc.extract_files(tables.extract_archive, folder="")
    latest, fields = {}, set()
    for f in sorted(files.filter(f"file_date >= '{start}'").collect(), key=lambda f: (f.file_date, f.path)):
        for record in csv.DictReader(io.StringIO(bytes(f.content).decode("utf-8-sig"), newline="")):
            fields |= set(record)
            latest[record["id"]] = record
    warehouse = [r.asDict() for r in tables.warehouse_archive.collect()]
    expected = defaultdict(lambda: [0, 0])
    periods = {"Overall"}
    for side, rows in enumerate((latest.values(), warehouse)):
        for row in rows:
            if (row["last_modified_date"] or "")[:10] >= start:
                periods.add(row["last_modified_date"][:7])
                for field, value in row.items():
                    for period in ("Overall", row["last_modified_date"][:7]):
                        expected[field, period][side] += _populated(str(value) if value is not None else None)
    got = {(r.field_name, r.period): [r.extract, r.sql] for r in field_qc.report_by_year(files, tables.warehouse_archive).collect()}
    assert got == {(f, p): expected[f, p] for f in fields - {"id", "last_modified_date"} for p in periods}
    alone = field_qc.report_by_year(None, tables.warehouse_archive).collect()
    assert {r.extract for r in alone} == {None}
    assert all(r.sql == expected[r.field_name, r.period][1] for r in alone)
    alone = field_qc.report_by_year(files, None).collect()
    assert all(r.extract == expected[r.field_name, r.period][0] and r.sql is None for r in alone)


def test_uploaded_workbooks_bind_by_header(spark, scratch):
    # Made up for the test: two users in turned columns, and a workbook with a header alone.
    names = list(uploads.HEADERS)

    def workbook(*rows):
        lines = "".join("<row>" + "".join(f'<c t="inlineStr"><is><t xml:space="preserve">{x}</t></is></c>' for x in r) + "</row>" for r in rows)
        file = io.BytesIO()
        with zipfile.ZipFile(file, "w") as z:
            z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>{lines}</sheetData></worksheet>')
        return file.getvalue()

    users = workbook(names[::-1], ["Clinic", "a@b.org", " Lee ", "Ana"], ["Clinic", "", "Poe", "Bo"])
    good = workbook(names, ["Ana", "Lee", "a@b.org", "Clinic"])
    sent = spark.createDataFrame([(1, "1.xlsx", users), (2, "2.xlsx", workbook(names)), (3, "3.xlsx", good)], "submission_id long, path string, content binary")
    sheets = spark.createDataFrame([("approved_orgs", 2, ["Clinic"])], "sheet string, row_num long, cells array<string>")
    uploads.Uploads(sent, sheets).write(scratch)
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/upload_users").collect())
    assert got == [(1, 1, "Ana", " Lee ", "a@b.org", "Clinic", False), (1, 2, "Bo", "Poe", "", "Clinic", False), (3, 1, "Ana", "Lee", "a@b.org", "Clinic", True)]
    assert {r.submission_id: r.passed for r in spark.read.parquet(f"{scratch}/upload_verdicts").collect()} == {1: False, 2: False, 3: True}
