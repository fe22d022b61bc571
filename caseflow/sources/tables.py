"""Table access for a folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a table folder; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or nothing if no write to it was ever finished."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


class Tables:
    """Lazy accessor: ``Tables(spark, root).contacts`` reads ``root/contacts.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
