"""The current case records as a stored table, into which new daily extracts are merged.

Each run decodes only the extracts that no earlier run has merged. A record's row is replaced
if a merged extract has a newer one, by the date and path of the file and the place in it, so
extracts may arrive in any order and the result is that of folding all of them at once.

The table has two copies. A run reads the current one and writes the other, whose list of merged
extracts comes last and makes it current. A run that breaks off leaves the current copy as it was,
and the next one starts over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.plans.field_qc import KEY, MODIFIED, ROW_ORDER, cell, extract_files, field_labels, latest_rows, relabel
from caseflow.session import checkpoint_dir, lineage_cut, temporary_tables
from caseflow.sources.files import dated_between, discover_files, read_landed_files
from caseflow.sources.landing import file_headers
from caseflow.sources.tables import Tables, read_stored

COPIES = ("a", "b")


def _current(spark: SparkSession, folder: str) -> tuple[int, str]:
    """The version and name of the newest complete copy; version 0 if there is none."""
    found = [(0, COPIES[-1])]
    for copy in COPIES:
        merged = read_stored(spark, f"{folder}/{copy}/merged")
        version = merged.agg(F.max("version")).first()[0] if merged is not None else None
        if version is not None:
            found.append((version, copy))
    return max(found)


def unmerged(files: DataFrame, folder: str) -> list[str]:
    """Paths of those ``files`` that the snapshot in ``folder`` doesn't hold yet."""
    spark = files.sparkSession
    version, copy = _current(spark, folder)
    paths = files.select("path").distinct()
    if version:
        paths = paths.join(spark.read.parquet(f"{folder}/{copy}/merged"), "path", "left_anti")
    return sorted(r.path for r in paths.collect())


def merge_extracts(files: DataFrame, folder: str) -> int:
    """Merge the extracts among ``files`` that are new to the snapshot in ``folder``; returns their number.

    ``files`` has ``path``, ``file_date`` and ``content``. Only one run may merge at a time.
    """
    names = unmerged(files, folder)
    if not names:
        return 0
    spark = files.sparkSession
    version, copy = _current(spark, folder)
    before, after = f"{folder}/{copy}", f"{folder}/{COPIES[COPIES.index(copy) - 1]}"
    new = files.filter(F.col("path").isin(names)).dropDuplicates(["path"])
    merged = new.select("path", "file_date").join(file_headers(new), "path", "left").withColumn("version", F.lit(version + 1))
    with temporary_tables():
        records = fresh = lineage_cut(latest_rows(new))
        if version:
            # The stored rows are only scanned as long as the new ones can be broadcast.
            stored, place = spark.read.parquet(f"{before}/records"), F.struct(*ROW_ORDER)
            both = stored.select(KEY, place.alias("_stored")).join(fresh.select(KEY, place.alias("_new")), KEY)
            fresh = lineage_cut(fresh.join(both.filter("_stored > _new"), KEY, "left_anti"))
            records = stored.join(fresh.select(KEY), KEY, "left_anti").unionByName(fresh)
            merged = spark.read.parquet(f"{before}/merged").unionByName(merged)
        records.write.mode("overwrite").parquet(f"{after}/records")
        merged.coalesce(1).write.mode("overwrite").parquet(f"{after}/merged")
    return len(names)


def merge_folder(spark: SparkSession, landing: str, folder: str, start: str, end: str | None = None) -> int:
    """Merge the new extracts of a drop folder, dated from ``start`` to ``end``; no other file is opened."""
    files = dated_between(extract_files(discover_files(spark, landing), folder=""), start, end=end)
    names = unmerged(files, folder)
    if not names:
        return 0
    return merge_extracts(extract_files(read_landed_files(spark, landing, names=names), folder=""), folder)


def stored_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record id with the fields of all merged extracts and the date of the row's file."""
    version, copy = _current(spark, folder)
    if not version:
        return spark.createDataFrame([], f"{KEY} string, {MODIFIED} string, file_date date")
    merged = spark.read.parquet(f"{folder}/{copy}/merged").orderBy(F.col("file_date").asc_nulls_last(), "path")
    labels = field_labels([r.header for r in merged.select("header").collect()])
    rows = relabel(spark.read.parquet(f"{folder}/{copy}/records"), labels)
    return rows.select(KEY, *[cell(f).alias(f) for f in labels.values() if f != KEY], "file_date")


def run_extract_snapshot_sync(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot after three runs: the archive's extracts of the second half-years, then the rest, then all again."""
    files = extract_files(Tables(spark, root).extract_archive, folder="")
    folder = f"{checkpoint_dir(spark).rstrip('/')}/runs/extract-snapshot-{spark.sql('select uuid()').first()[0]}"
    for part in (files.filter(F.month("file_date") > 6), files, files):
        merge_extracts(part, folder)
    return stored_snapshot(spark, folder)
