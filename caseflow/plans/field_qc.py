"""Field completeness QC of daily case-record extracts against the warehouse table.

Daily extracts (``extracts/<folder>/case_record_YYYY-MM-DD.csv``) carry changed records
with drifting fields. They are folded into one current row per record id (the latest
file wins, replacing the whole row), and each field's populated values are counted per
month of last modification, with an Overall column. The warehouse copy is counted the
same way (from a start date), and the two are reconciled field by field as extract minus
warehouse.

Only the file list and header signatures reach the driver (to fix the union of fields);
the fold is one per-id aggregation combined map-side, and all counts for all fields come
from one unpivot and one aggregation per side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.dates import month_abbrev
from caseflow.functions.text import is_populated
from caseflow.sources.files import dated_between
from caseflow.sources.landing import BOM, data_rows, decode_files, file_headers
from caseflow.sources.tables import Tables

TABLE = "case_record"
KEY = "id"
MODIFIED = "last_modified_date"
OVERALL = "Overall"
WAREHOUSE_START = "2021-01-04"
ARCHIVE_START = "2021-02-17"
ROW_ORDER = ("file_date", "path", "row_pos")

# Fields every extract is expected to carry, in their usual order.
EXPECTED_FIELDS = ("id", "last_modified_date", "status", "borough", "age", "onset_date", "phone", "language", "notes")


def extract_files(landing_files: DataFrame, table: str = TABLE, folder: str = "extracts/") -> DataFrame:
    """Extract files of one table with the date in their name, in or below ``folder`` (any folder if empty)."""
    name = F.element_at(F.split("path", "/"), -1)
    pattern = rf"^{table}_([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\.csv$"
    return (
        landing_files.filter(F.col("path").startswith(folder) & name.rlike(pattern))
        .withColumn("file_date", F.try_to_date(F.regexp_extract(name, pattern, 1), "yyyy-MM-dd"))
    )


def _clean_header() -> Column:
    return F.transform("header", lambda x: F.regexp_replace(x, f"^{BOM}", ""))


def extract_rows(files: DataFrame) -> tuple[DataFrame, list[str]]:
    """Data rows of all extracts (path, file_date, row_pos, header, cells) and the union of
    their fields in first-seen order (files by date, then path).

    Column names don't depend on case here, so a field whose name differs from an earlier one
    in case alone gets a number: ``Status``, ``status_2``. Without files the fields are the key
    and the modification date.
    """
    rows = data_rows(decode_files(files)).withColumn("header", _clean_header())
    dates = files.select(F.col("path").alias("_p"), "file_date")
    rows = rows.join(dates, F.col("path") == F.col("_p")).drop("_p")
    headers = (
        file_headers(files)
        .withColumn("header", _clean_header())
        .join(dates, F.col("path") == F.col("_p"))
        .select("file_date", "path", "header")
        .orderBy(F.col("file_date").asc_nulls_last(), "path")
        .collect()
    )
    labels = field_labels([h.header for h in headers])
    return relabel(rows, labels), list(labels.values()) or [KEY, MODIFIED]


def field_labels(headers: Sequence[Sequence[str | None] | None]) -> dict[str, str]:
    """The column name of each field in ``headers``, in first-seen order."""
    labels: dict[str, str] = {}
    for name in (name for header in headers for name in header or [] if name is not None):
        if name not in labels:
            alike = sum(known.lower() == name.lower() for known in labels)
            labels[name] = f"{name}_{alike + 1}" if alike else name
    return labels


def relabel(rows: DataFrame, labels: dict[str, str]) -> DataFrame:
    """``rows`` with the column names of their fields in ``header``."""
    renamed = [F.lit(x) for name, label in labels.items() if label != name for x in (name, label)]
    if not renamed:
        return rows
    return rows.withColumn("header", F.transform("header", lambda x: F.coalesce(F.try_element_at(F.create_map(*renamed), x), x)))


def latest_rows(files: DataFrame) -> DataFrame:
    """Each record's newest row in ``files``, undivided: id, file_date, path, row_pos, header, cells."""
    rows = data_rows(decode_files(files)).join(files.select("path", "file_date"), "path")
    rows = rows.withColumn("header", _clean_header()).withColumn(KEY, cell(KEY)).filter(F.col(KEY).isNotNull())
    latest = F.max_by(F.struct(*ROW_ORDER, "header", "cells"), F.struct(*ROW_ORDER))
    return rows.groupBy(KEY).agg(latest.alias("row")).select(KEY, "row.*")


def snapshot(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """One row per id: all fields of its row in the latest (file_date, path, row position).

    A later file replaces the whole row, NULLs included; nothing is deleted.
    """
    values = [
        F.get(F.col("cells"), (F.array_position("header", F.lit(f)) - 1).cast("int")).alias(f) for f in fields
    ]
    aligned = rows.select("file_date", "path", "row_pos", *values)
    others = [f for f in fields if f != KEY]
    best = F.max_by(F.struct(*[F.col(f) for f in others], "file_date"), F.struct("file_date", "path", "row_pos"))
    folded = aligned.filter(F.col(KEY).isNotNull()).groupBy(KEY).agg(best.alias("_b"))
    return folded.select(KEY, *[F.col(f"_b.{f}").alias(f) for f in others], F.col("_b.file_date").alias("file_date"))


def completeness(
    df: DataFrame, fields: Sequence[str], month: Column | None = None, values: Sequence[Column] | None = None
) -> DataFrame:
    """Populated count per field and period ('Overall' and each month present).

    One aggregation by month counts all fields side by side; its few rows are then unpivoted,
    and summed once more for Overall. Every field gets an Overall row even when the table is
    empty. ``month`` labels a row's month (its three-letter name by default), and ``values``
    holds an expression for each field where they are not columns of the same name.
    """
    spark = df.sparkSession
    if not fields:
        return spark.createDataFrame([], "field_name string, period string, populated bigint")
    if month is None:
        month = month_abbrev(F.col(MODIFIED)) if MODIFIED in df.columns else F.lit(None).cast("string")
    values = values or [F.col(f) for f in fields]
    counts = [F.count_if(is_populated(v.cast("string"))).alias(f"_n{i}") for i, v in enumerate(values)]
    by_month = df.groupBy(month.alias("_month")).agg(*counts)
    cells = F.array(*[F.struct(F.lit(f).alias("f"), F.col(f"_n{i}").alias("n")) for i, f in enumerate(fields)])
    periods = F.filter(F.array(F.lit(OVERALL), "_month"), lambda x: x.isNotNull())
    long = by_month.withColumn("c", F.explode(cells)).withColumn("period", F.explode(periods))
    counted = long.select(F.col("c.f").alias("field_name"), "period", F.col("c.n").alias("populated"))
    zeros = spark.createDataFrame([(f, OVERALL, 0) for f in fields], "field_name string, period string, populated bigint")
    return counted.unionByName(zeros).groupBy("field_name", "period").agg(F.sum("populated").cast("long").alias("populated"))


def warehouse_rows(warehouse: DataFrame, start: str = WAREHOUSE_START) -> DataFrame:
    """Warehouse rows whose modification date (first ten characters) is on or after ``start``.

    The comparison as text is weaker but reaches the Parquet scan.
    """
    head = F.substring(MODIFIED, 1, 10)
    d = F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(head, "yyyy-MM-dd"))
    return warehouse.filter((F.col(MODIFIED) >= start) & (d >= F.lit(start).cast("date")))


def reconcile(extract: DataFrame, sql: DataFrame, fields: Sequence[str], table: str = TABLE) -> DataFrame:
    """Extract, warehouse and extract - warehouse counts per extract field and period.

    Periods are Overall plus every month appearing on either side; absent counts are 0.
    """
    periods = extract.select("period").union(sql.select("period")).distinct()
    grid = periods.select(F.explode(F.array(*[F.lit(f) for f in fields]).cast("array<string>")).alias("field_name"), "period")
    e = extract.withColumnRenamed("populated", "extract")
    s = sql.withColumnRenamed("populated", "sql")
    out = grid.join(e, ["field_name", "period"], "left").join(s, ["field_name", "period"], "left")
    ex = F.coalesce("extract", F.lit(0)).cast("long")
    sq = F.coalesce("sql", F.lit(0)).cast("long")
    return out.select(F.lit(table).alias("table_name"), "field_name", "period", ex.alias("extract"), sq.alias("sql"), (ex - sq).alias("variance"))


def schema_drift(files: DataFrame, expected: Sequence[str] = EXPECTED_FIELDS) -> DataFrame:
    """Per extract file: expected fields present and absent (expected order), and new fields (header order)."""
    heads = file_headers(files).withColumn("header", _clean_header())
    exp = F.array(*[F.lit(f) for f in expected])
    out = heads.select(
        "path",
        F.filter(exp, lambda x: F.array_contains("header", x)).alias("present"),
        F.filter(exp, lambda x: ~F.array_contains("header", x)).alias("absent"),
        F.filter("header", lambda x: x.isNotNull() & ~F.array_contains(exp, x)).alias("new"),
    )
    return files.select("path", "file_date").join(out, "path", "left").select(
        "path", "file_date",
        F.coalesce("present", F.array().cast("array<string>")).alias("present"),
        F.coalesce("absent", exp).alias("absent"),
        F.coalesce("new", F.array().cast("array<string>")).alias("new"),
    )


def cell(field: str) -> Column:
    """A row's cell under a header name, NULL if its file lacks the name."""
    return F.get("cells", (F.array_position("header", F.lit(field)) - 1).cast("int"))


def day_completeness(files: DataFrame, day: str) -> DataFrame:
    """Populated values per field and period in the extracts of one day alone."""
    rows, fields = extract_rows(dated_between(files, day, end=day))
    return completeness(snapshot(rows, fields), [f for f in fields if f not in (KEY, MODIFIED)])


def report_by_year(
    files: DataFrame | None, warehouse: DataFrame | None, start: str = ARCHIVE_START, table: str = TABLE
) -> DataFrame:
    """Populated values per field and period, with months as ``yyyy-MM`` so that years stay apart.

    ``files`` are extract files with their ``file_date``; those from ``start`` on are folded to
    each record's latest row, and both sides count rows modified since. Give ``None`` for one
    side to count the other alone: the missing side and the variance are then NULL, and
    without extracts the fields are those of the warehouse. Field names compare exactly.
    """
    month = F.substring(MODIFIED, 1, 7)
    fields: list[str] = []
    extract = sql = None
    if files is not None:
        files = files.filter(F.col("file_date") >= F.lit(start).cast("date"))
        names = file_headers(files).select(F.explode(_clean_header()).alias("f")).filter("f is not null").distinct()
        fields = sorted(r.f for r in names.collect() if r.f not in (KEY, MODIFIED))
        current = latest_rows(files).withColumn(MODIFIED, cell(MODIFIED))
        extract = completeness(warehouse_rows(current, start), fields, month, [cell(f) for f in fields])
    if warehouse is not None:
        columns = [c for c in warehouse.columns if c not in (KEY, MODIFIED)]
        fields = columns if files is None else fields
        sql = completeness(warehouse_rows(warehouse, start), columns, month)
    if extract is None or sql is None:
        name, missing = ("extract", "sql") if sql is None else ("sql", "extract")
        alone = (extract if sql is None else sql).withColumn(missing, F.lit(None).cast("long"))
        return alone.select(
            F.lit(table).alias("table_name"), "field_name", "period",
            *[F.col("populated" if c == name else missing).alias(c) for c in ("extract", "sql")],
            F.lit(None).cast("long").alias("variance"),
        )
    return reconcile(extract, sql, fields, table)


def write_summary(report: DataFrame, out_dir: str) -> None:
    """The summary as one CSV file with a header; it has a row per field and period."""
    report.coalesce(1).write.mode("overwrite").option("header", True).csv(f"{out_dir}/summary")


class FieldQC:
    """Snapshot, both completeness tables and their reconciliation for one extract table."""

    def __init__(self, landing_files: DataFrame, warehouse: DataFrame, table: str = TABLE, start: str = WAREHOUSE_START):
        self.files = extract_files(landing_files, table)
        rows, fields = extract_rows(self.files)
        self.fields = fields
        self.snapshot = snapshot(rows, fields)
        self.measured = [f for f in fields if f not in (KEY, MODIFIED)]
        self.extract = completeness(self.snapshot, self.measured)
        wh = warehouse_rows(warehouse, start)
        self.warehouse_fields = [c for c in warehouse.columns if c not in (KEY, MODIFIED)]
        self.sql = completeness(wh, self.warehouse_fields)
        self.table = table

    def report(self) -> DataFrame:
        return reconcile(self.extract, self.sql, self.measured, self.table)

    def write(self, out_dir: str) -> None:
        """The folded snapshot and the summary, each as CSV with a header."""
        self.snapshot.write.mode("overwrite").option("header", True).csv(f"{out_dir}/snapshot")
        write_summary(self.report(), out_dir)


# ---------------------------------------------------------------------------
# Jobs over a table folder.


def _qc(spark: SparkSession, root: str) -> FieldQC:
    t = Tables(spark, root)
    return FieldQC(t.landing_files, t.warehouse_records)


def run_extract_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return _qc(spark, root).snapshot


def run_extract_completeness(spark: SparkSession, root: str) -> DataFrame:
    return _qc(spark, root).extract


def run_newest_extract_completeness(spark: SparkSession, root: str) -> DataFrame:
    files = extract_files(Tables(spark, root).landing_files)
    newest = files.agg(F.max("file_date")).first()[0]
    return day_completeness(files, str(newest or ARCHIVE_START))


def run_warehouse_completeness(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    fields = [c for c in t.warehouse_records.columns if c not in (KEY, MODIFIED)]
    return completeness(warehouse_rows(t.warehouse_records), fields)


def run_field_qc_report(spark: SparkSession, root: str) -> DataFrame:
    return _qc(spark, root).report()


def run_field_qc_report_by_year(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return report_by_year(extract_files(t.extract_archive, folder=""), t.warehouse_archive)


def run_completeness_variance(spark: SparkSession, root: str) -> DataFrame:
    return _qc(spark, root).report().drop("table_name")


def run_extract_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    return schema_drift(extract_files(Tables(spark, root).landing_files))
