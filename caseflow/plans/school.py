"""State school-case report.

Cases reported in a day's cut-off window (previous business day 15:45, this day 15:45]
are mapped from school id to state school code and counted per code as students and
employees, then written into the state's template; the audit subsets that accompany each
report are written alongside. ``school_case_daily_counts`` computes the same counts for
every report day at once by assigning each case to its window arithmetically, which
replaces one run (and one scan) per day with a single aggregation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators.lookup import lookup_first
from caseflow.sources.sheets import sheet_table
from caseflow.sources.tables import Tables

REPORT_DAY = "2021-03-22"
CUTOFF = "15:45"
STUDENT = "Student"
EMPLOYEE = "Employee"

# Audit subset names, in the order they are saved.
SUBSETS = ("with_NA", "no_NA", "Students_no_NA", "Employees_no_NA")


def window_bounds(report_day: str, cutoff: str = CUTOFF) -> tuple[str, str]:
    """(opening, closing) wall-clock bounds of a report day's right-closed window.

    A Monday report opens on the previous Friday at the cut-off; other days open on the
    previous day.
    """
    day = _dt.date.fromisoformat(report_day)
    back = 3 if day.weekday() == 0 else 1
    opens = day - _dt.timedelta(days=back)
    return f"{opens.isoformat()} {cutoff}:00", f"{day.isoformat()} {cutoff}:00"


def in_window(ts: Column, report_day: str, cutoff: str = CUTOFF) -> Column:
    lo, hi = window_bounds(report_day, cutoff)
    return (ts > F.lit(lo).cast("timestamp_ntz")) & (ts <= F.lit(hi).cast("timestamp_ntz"))


def report_day_of(ts: Column, cutoff: str = CUTOFF) -> Column:
    """The report day whose window (previous cut-off, this cut-off] holds ``ts``.

    Windows closing on Saturday or Sunday fold into the following Monday.
    """
    hh, mm = (int(x) for x in cutoff.split(":"))
    micros = (24 * 60 - (hh * 60 + mm)) * 60 * 1_000_000 - 1  # to the next cut-off, minus one microsecond
    shift = F.expr(f"make_dt_interval(0, 0, 0, {micros // 1_000_000}.{micros % 1_000_000:06d})")
    day = F.to_date(ts + shift)
    dow = F.dayofweek(day)  # 1 = Sunday, 7 = Saturday
    return F.when(dow == 7, F.date_add(day, 2)).when(dow == 1, F.date_add(day, 1)).otherwise(day)


def with_state_codes(cases: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Cases with the state code of their school id (first sheet row wins; NULL when unmatched)."""
    codes = sheet_table(sheet_rows, "school_codes", ["school_id", "state_code"])
    return lookup_first(cases, codes, F.col("school_id"), "school_id", ["state_code"])


def windowed_cases(cases: DataFrame, sheet_rows: DataFrame, report_day: str = REPORT_DAY, cutoff: str = CUTOFF) -> DataFrame:
    """Case rows of the report day's window, repeats kept, with their state code."""
    return with_state_codes(cases.filter(in_window(F.col("reported_at"), report_day, cutoff)), sheet_rows)


def counts_by_code(mapped: DataFrame, keys: list[str]) -> DataFrame:
    pt = F.col("person_type")
    return mapped.filter(F.col("state_code").isNotNull()).groupBy(*keys).agg(
        F.count_if(pt == STUDENT).alias("students"),
        F.count_if(pt == EMPLOYEE).alias("employees"),
        F.count_if(~F.coalesce(pt.isin(STUDENT, EMPLOYEE), F.lit(False))).alias("other"),
    )


def fill_template(template: DataFrame, counts: DataFrame, report_day: str) -> DataFrame:
    """Template rows in order with the report date and zero-filled counts; other codes are ignored."""
    label = _dt.date.fromisoformat(report_day).strftime("%m/%d/%y")
    c = counts.withColumnRenamed("state_code", "_sc")
    return (
        template.join(c, template.state_code == F.col("_sc"), "left")
        .select(
            "row_num",
            "state_code",
            F.lit(label).alias("report_date"),
            F.coalesce("students", F.lit(0)).cast("long").alias("students"),
            F.coalesce("employees", F.lit(0)).cast("long").alias("employees"),
        )
        .orderBy("row_num")
    )


def school_case_report(cases: DataFrame, sheet_rows: DataFrame, report_day: str = REPORT_DAY, cutoff: str = CUTOFF) -> DataFrame:
    template = sheet_table(sheet_rows, "report_template", [None, None, "state_code"])
    counts = counts_by_code(windowed_cases(cases, sheet_rows, report_day, cutoff), ["state_code"])
    return fill_template(template, counts, report_day)


def audit_subsets(windowed: DataFrame) -> DataFrame:
    """The four overlapping audit subsets in one pass: each row is tagged with every subset it belongs to."""
    mapped = F.col("state_code").isNotNull()
    pt = F.col("person_type")
    tags = F.filter(
        F.array(
            F.lit(SUBSETS[0]),
            F.when(mapped, F.lit(SUBSETS[1])),
            F.when(mapped & (pt == STUDENT), F.lit(SUBSETS[2])),
            F.when(mapped & (pt == EMPLOYEE), F.lit(SUBSETS[3])),
        ),
        lambda x: x.isNotNull(),
    )
    return windowed.select(F.explode(tags).alias("subset"), *windowed.columns)


def write_school_report(report: DataFrame, subsets: DataFrame, out_dir: str) -> None:
    """Write the filled template as CSV and each audit subset into its own folder (``subset=<name>``)."""
    report.coalesce(1).write.mode("overwrite").option("header", True).csv(f"{out_dir}/report")
    subsets.write.mode("overwrite").partitionBy("subset").option("header", True).csv(f"{out_dir}/subsets")


# ---------------------------------------------------------------------------
# Jobs over a table folder.


def run_school_case_window(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return windowed_cases(t.school_cases, t.sheet_rows).select(
        "case_id", "reported_at", "school_id", "person_type", "state_code"
    )


def run_school_case_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return school_case_report(t.school_cases, t.sheet_rows)


def run_school_case_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    cases = t.school_cases.withColumn("report_day", report_day_of(F.col("reported_at")))
    mapped = with_state_codes(cases, t.sheet_rows)
    return counts_by_code(mapped, ["report_day", "state_code"]).select(
        "report_day", "state_code", "students", "employees", "other"
    )


def run_school_case_audit_subsets(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audit_subsets(windowed_cases(t.school_cases, t.sheet_rows))
