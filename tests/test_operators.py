"""Numbering, lookups, validation and decoding against brute-force versions on built rows."""

import csv
import io
import random
import zipfile

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from caseflow.operators.ids import ordered_index, previous_in_group, rank_within
from caseflow.operators.lookup import lookup_first
from caseflow.operators.validation import validate_uploads
from caseflow.sources.landing import csv_records, decode_files, xlsx_records


def test_ordered_index_is_gap_free_and_ordered(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 5), i) for i in range(2000)]  # heavily repeated leading key
    df = spark.createDataFrame(rows, "k int, v int").repartition(13)
    got = sorted((r.idx, r.k, r.v) for r in ordered_index(df, ["k", "v"], "idx").collect())
    expected = [(i + 1, k, v) for i, (k, v) in enumerate(sorted(rows))]
    assert got == expected


def test_ordered_index_does_not_depend_on_partitioning(spark):
    rows = [(i % 3, i) for i in range(500)]
    a = ordered_index(spark.createDataFrame(rows, "k int, v int").repartition(1), ["k", "v"], "i").collect()
    b = ordered_index(spark.createDataFrame(rows, "k int, v int").repartition(17), ["k", "v"], "i").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_rank_within_matches_row_number(spark):
    rng = random.Random(3)
    rows = [("hot" if rng.random() < 0.4 else f"k{rng.randint(0, 30)}", rng.random(), i) for i in range(1500)]
    rows.append((None, 0.5, 99999))  # a NULL key is its own group
    df = spark.createDataFrame(rows, "k string, t double, id int")
    got = {r.id: r.rank for r in rank_within(df, ["k"], ["t", "id"], "rank").collect()}
    w = Window.partitionBy("k").orderBy("t", "id")
    ref = {r.id: r.rn for r in df.select("id", F.row_number().over(w).alias("rn")).collect()}
    assert got == ref


def test_previous_in_group(spark):
    rows = [("a", 1, "x"), ("a", 2, "y"), ("b", 1, "z"), ("a", 3, "w")]
    df = spark.createDataFrame(rows, "k string, t int, v string")
    numbered = rank_within(df, ["k"], ["t"], "seq", index_name="_g", keep_index=True)
    got = {(r.k, r.t): r.prev_v for r in previous_in_group(numbered, ["k"], "_g", ["v"]).collect()}
    assert got == {("a", 1): None, ("a", 2): "x", ("a", 3): "y", ("b", 1): None}


def test_lookup_first_never_adds_rows(spark):
    facts = spark.createDataFrame([("A",), ("A",), ("C",), (None,)], "code string")
    dim = spark.createDataFrame([(2, "A", "first"), (3, "A", "second"), (4, "B", "b")], "row_num long, code string, val string")
    got = sorted(lookup_first(facts, dim, F.col("code"), "code", ["val"]).collect(), key=lambda r: (r.code is None, r.code or ""))
    assert [(r.code, r.val) for r in got] == [("A", "first"), ("A", "first"), ("C", None), (None, None)]


def test_upload_validation_rules(spark):
    # Made-up people and addresses for the test.
    batches = spark.createDataFrame([(1,), (2,), (3,)], "submission_id long")
    rows = spark.createDataFrame(
        [
            (1, 1, "Ann", "Lee", "a@example.org", "Org A"),
            (1, 2, "Bo", "Kim", "a@b", "Org B"),
            (1, 3, "Cy", "", "a b@example.org", "Org B"),
            (1, 4, "Di", "Ma", "a@example.org\n", "0"),
            (2, 1, " ", "0", "ok@example.org", "Org A"),
        ],
        "submission_id long, seq long, first_name string, last_name string, email string, organization string",
    )
    approved = spark.createDataFrame([("Org A",)], "organization string")
    got = {r.submission_id: r for r in validate_uploads(batches, rows, approved).collect()}
    assert got[1].missing == ["last_name"]
    assert got[1].bad_emails == ["Bo Kim", "Cy ", "Di Ma"]
    assert got[1].unknown_orgs == ["Org B", "0"]
    assert got[1].passed is False and "Invalid e-mail" in got[1].details
    assert got[2].passed is True and got[2].missing == []
    assert got[3].n_rows == 0 and got[3].missing == ["first_name", "last_name", "email", "organization"]


def _xlsx(rows):
    def ref(c, r):
        return f"{chr(65 + c)}{r}"

    body = "".join(
        f'<row r="{i + 1}">'
        + "".join(
            f'<c r="{ref(j, i + 1)}" t="inlineStr"><is><t>{v}</t></is></c>' for j, v in enumerate(row) if v is not None
        )
        + "</row>"
        for i, row in enumerate(rows)
    )
    sheet = (
        '<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
        f"<sheetData>{body}</sheetData></worksheet>"
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/worksheets/sheet1.xml", sheet)
    return buf.getvalue()


def test_csv_and_workbook_round_trip(spark):
    rows = [["h1", "h2", "h3"], ["a", None, "x, y"], ["line\nbreak", 'q"uote', None]]
    out = io.StringIO()
    csv.writer(out, lineterminator="\r\n").writerows([[c or "" for c in r] for r in rows])
    data = ("\ufeff" + out.getvalue()).encode("utf-8")
    assert list(csv_records(data)) == rows
    wb = _xlsx([["h1", "h2", "h3"], ["a", None, "c"]])
    assert list(xlsx_records(wb)) == [["h1", "h2", "h3"], ["a", None, "c"]]
    files = spark.createDataFrame([("f.csv", data), ("g.xlsx", wb)], "path string, content binary")
    dec = {(r.path, r.row_pos): (r.format, r.header, r.cells) for r in decode_files(files).collect()}
    assert dec[("f.csv", 2)] == ("csv", rows[0], rows[2])
    assert dec[("g.xlsx", 1)] == ("xlsx", ["h1", "h2", "h3"], ["a", None, "c"])


def test_named_sheet_skip_and_column_range(spark):
    from caseflow.sources.landing import read_workbooks

    buf = io.BytesIO()
    sheet = (
        '<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
        '<row r="1"><c r="A1" t="inlineStr"><is><t>title</t></is></c></row>'
        '<row r="2"><c r="A2" t="inlineStr"><is><t>a</t></is></c><c r="B2" t="inlineStr"><is><t>b</t></is></c><c r="C2" t="inlineStr"><is><t>c</t></is></c></row>'
        "</sheetData></worksheet>"
    )
    wb = (
        '<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
        '<sheet name="Other" sheetId="1" r:id="rId1"/><sheet name="Cases" sheetId="2" r:id="rId2"/></sheets></workbook>'
    )
    rels = (
        '<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/><Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>'
    )
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", wb)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet.replace(">a<", ">wrong<"))
        z.writestr("xl/worksheets/sheet2.xml", sheet)
    files = spark.createDataFrame([("w.xlsx", buf.getvalue())], "path string, content binary")
    got = [(r.row_pos, r.cells) for r in read_workbooks(files, sheet="Cases", skip=1, columns=(1, 2)).collect()]
    assert got == [(1, ["b", "c"])]


def test_conform_schema(spark):
    from caseflow.sources.sheets import conform_schema

    df = spark.createDataFrame([("1", "x", "new")], "id string, status string, extra string")
    assert conform_schema(df, ["id", "phone", "status"]).columns == ["id", "phone", "status"]
    assert conform_schema(df, ["id", "phone"], keep_new=True).columns == ["id", "phone", "status", "extra"]
