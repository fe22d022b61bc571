"""Landed-file queries against a plain-Python reading of the same file bytes (sf0.01)."""

import csv
import datetime as dt
import io
import re

import pyarrow.parquet as pq
import pytest

from caseflow.plans import field_qc
from caseflow.sources.landing import xlsx_records

ALIASES = {
    "result": ["contact result", "call result"],
    "contact_date": ["contact date", "called time"],
    "raw_id": ["sales force id", "patient id/appt. id"],
    "response": ["response"],
    "invalid_response": ["invalid response"],
}


def records(content):
    if content[:2] == b"PK":
        return list(xlsx_records(content))
    text = content.decode("utf-8")
    text = text[1:] if text.startswith("\ufeff") else text
    return [[c if c != "" else None for c in r] for r in csv.reader(io.StringIO(text, newline="")) if r]


@pytest.fixture(scope="module")
def files(data_dir):
    return pq.read_table(f"{data_dir}/sf0.01/landing_files.parquet").to_pylist()


def sms_files(files):
    out = []
    for f in files:
        name = f["path"].rsplit("/", 1)[-1]
        if f["path"].startswith("sms/") and name.lower().startswith("recovery sms "):
            m = re.fullmatch(r"(\d{1,2})-(\d{1,2})-(\d{4})", name[13:].split(".", 1)[0])
            d = dt.date(int(m[3]), int(m[1]), int(m[2])) if m else None
            out.append((name, d, records(f["content"])))
    return out


def test_extract_snapshot_and_completeness(spark, data_dir, files):
    latest, fields = {}, []
    extracts = []
    for f in files:
        name = f["path"].rsplit("/", 1)[-1]
        m = re.fullmatch(r"case_record_(\d{4}-\d{2}-\d{2})\.csv", name)
        if f["path"].startswith("extracts/") and m:
            extracts.append((dt.date.fromisoformat(m[1]), f["path"], records(f["content"])))
    for d, path, recs in sorted(extracts):
        header = recs[0]
        fields += [h for h in header if h not in fields]
        for pos, row in enumerate(recs[1:], start=1):
            rec = {h: (row[i] if i < len(row) else None) for i, h in enumerate(header)}
            if rec.get("id") is not None:
                latest[rec["id"]] = (d, rec)  # later (date, path, row) replaces the whole row
    snap = field_qc.run_extract_snapshot(spark, f"{data_dir}/sf0.01").collect()
    got = {r.id: r.asDict() for r in snap}
    assert set(got) == set(latest)
    for k, (d, rec) in latest.items():
        assert got[k]["file_date"] == d
        for f in fields:
            if f != "id":
                assert got[k][f] == rec.get(f), (k, f)
    counts = {}
    for d, rec in latest.values():
        head = (rec.get("last_modified_date") or "")[:10]
        try:
            month = dt.date.fromisoformat(head).strftime("%b") if re.fullmatch(r"\d{4}-\d{2}-\d{2}", head) else None
        except ValueError:
            month = None
        for f in fields:
            if f in ("id", "last_modified_date"):
                continue
            v = rec.get(f)
            pop = v is not None and v.strip() != ""
            for p in ["Overall"] + ([month] if month else []):
                counts[(f, p)] = counts.get((f, p), 0) + int(pop)
    got_c = {(r.field_name, r.period): r.populated for r in field_qc.run_extract_completeness(spark, f"{data_dir}/sf0.01").collect()}
    assert got_c == counts


def _month(text):
    head = (text or "")[:10]
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", head):
        return None
    try:
        return dt.date.fromisoformat(head).strftime("%b")
    except ValueError:
        return None


def test_field_qc_report(spark, data_dir, files):
    latest, fields = {}, []
    for f in files:
        name = f["path"].rsplit("/", 1)[-1]
        m = re.fullmatch(r"case_record_(\d{4}-\d{2}-\d{2})\.csv", name)
        if not (f["path"].startswith("extracts/") and m):
            continue
        recs = records(f["content"])
        file_key = (dt.date.fromisoformat(m[1]), f["path"])
        fields += [h for h in recs[0] if h not in fields]
        for pos, row in enumerate(recs[1:], start=1):
            rec = {h: (row[i] if i < len(row) else None) for i, h in enumerate(recs[0])}
            key = (*file_key, pos)
            if rec.get("id") is not None and (rec["id"] not in latest or latest[rec["id"]][0] < key):
                latest[rec["id"]] = (key, rec)
    measured = [f for f in fields if f not in ("id", "last_modified_date")]

    def count(rows, cols):
        out = {}
        for rec in rows:
            month = _month(rec.get("last_modified_date"))
            for c in cols:
                v = rec.get(c)
                pop = v is not None and v.strip() != ""
                for p in ["Overall"] + ([month] if month else []):
                    out[(c, p)] = out.get((c, p), 0) + int(pop)
        return out

    ext = count([rec for _, rec in latest.values()], measured)
    wh_rows = [r for r in pq.read_table(f"{data_dir}/sf0.01/warehouse_records.parquet").to_pylist()
               if _month(r["last_modified_date"]) is not None and r["last_modified_date"][:10] >= "2021-01-04"]
    wh_cols = [c for c in wh_rows[0] if c not in ("id", "last_modified_date")] if wh_rows else []
    sql = count(wh_rows, wh_cols)
    periods = {p for _, p in ext} | {p for _, p in sql} | {"Overall"}
    expected = {(f, p): (ext.get((f, p), 0), sql.get((f, p), 0)) for f in measured for p in periods}
    got = {(r.field_name, r.period): (r.extract, r.sql) for r in field_qc.run_field_qc_report(spark, f"{data_dir}/sf0.01").collect()}
    assert got == expected
    assert all(r.variance == r.extract - r.sql for r in field_qc.run_completeness_variance(spark, f"{data_dir}/sf0.01").collect())
