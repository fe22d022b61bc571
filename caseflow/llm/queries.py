"""The corpus operators over a folder of tables: ``documents``, ``benchmark``, ``labels``, ``pages`` and ``embeddings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.decontamination import contamination_report
from caseflow.llm.importance_sampling import quality_sample
from caseflow.llm.jaccard_join import jaccard_classes
from caseflow.llm.language_id import identify
from caseflow.llm.line_dedup import line_report
from caseflow.llm.nearest_neighbours import nearest
from caseflow.llm.quality_rules import quality_report
from caseflow.llm.secret_scan import secret_report
from caseflow.llm.sharding import shard_report
from caseflow.llm.source_mixing import mixing_report
from caseflow.sources.tables import read_table


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark items, and how much of each."""
    return contamination_report(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def run_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents linked by at least 90 % of their three-word shingles."""
    return jaccard_classes(read_table(spark, folder, "documents"), words=3, percent=90)


def run_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document."""
    return secret_report(read_table(spark, folder, "documents"))


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each web page, with a text model counted over all documents that name theirs."""
    return identify(read_table(spark, folder, "pages"), read_table(spark, folder, "documents"))


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    return quality_report(read_table(spark, folder, "documents"))


def run_quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn by their likeness to those labelled good."""
    return quality_sample(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def run_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document."""
    return shard_report(read_table(spark, folder, "documents"))


def run_source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document."""
    return mixing_report(read_table(spark, folder, "documents"))


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the lines that many documents share."""
    return line_report(read_table(spark, folder, "documents"))


def run_nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all vectors for every twentieth id."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
