"""Each job's writers produce readable outputs with the same rows as the job's DataFrames."""

import os

import pytest

from caseflow.plans import dictionary, field_qc, intake, school
from caseflow.sources.tables import Tables


def test_school_report_and_subset_folders(spark, data_dir, scratch):
    t = Tables(spark, f"{data_dir}/sf0.01")  # the report day's window has cases at this size
    report = school.school_case_report(t.school_cases, t.sheet_rows)
    subsets = school.audit_subsets(school.windowed_cases(t.school_cases, t.sheet_rows))
    school.write_school_report(report, subsets, scratch)
    back = spark.read.option("header", True).csv(f"{scratch}/report")
    assert back.count() == report.count()
    folders = {d for d in os.listdir(f"{scratch}/subsets") if d.startswith("subset=")}
    expected = {f"subset={r.subset}" for r in subsets.select("subset").distinct().collect()}
    assert folders == expected and len(folders) == 4
    assert spark.read.option("header", True).csv(f"{scratch}/subsets").count() == subsets.count()


def test_intake_tables(spark, data_dir, scratch):
    t = Tables(spark, f"{data_dir}/sf0.001")
    run = intake.Intake(intake.account_requests(t.form_submissions), t.upload_rows, t.sheet_rows)
    intake.write_intake(run, scratch, "first")
    intake.write_intake(run, scratch, "first")  # a repeated run replaces its own rows
    assert spark.read.parquet(f"{scratch}/users").count() == run.users().count()
    assert spark.read.parquet(f"{scratch}/register").count() == run.register().count()
    assert spark.read.parquet(f"{scratch}/log").count() == spark.read.parquet(f"{scratch}/outbox").count()


def test_field_qc_outputs(spark, data_dir, scratch):
    t = Tables(spark, f"{data_dir}/sf0.001")
    qc = field_qc.FieldQC(t.landing_files, t.warehouse_records)
    qc.write(scratch)
    snap = spark.read.option("header", True).csv(f"{scratch}/snapshot")
    assert snap.count() == qc.snapshot.count()
    summary = spark.read.option("header", True).csv(f"{scratch}/summary")
    assert summary.columns == ["table_name", "field_name", "period", "extract", "sql", "variance"]
    assert summary.count() == qc.report().count()


def test_dictionary_outputs(spark, data_dir, scratch):
    t = Tables(spark, f"{data_dir}/sf0.001")
    dd = dictionary.data_dictionary(t.doc_elements, t.sheet_rows)
    cat = dictionary.property_catalog(dictionary.segment_properties(t.doc_elements, t.sheet_rows))
    recs = dictionary.table_records(t.doc_elements)
    dictionary.write_dictionary(dd, cat, recs, scratch)
    assert spark.read.parquet(f"{scratch}/dictionary").count() == dd.count()
    assert spark.read.option("header", True).csv(f"{scratch}/properties").count() == cat.count()
    assert spark.read.parquet(f"{scratch}/table_records").count() == recs.count()
