"""A training corpus from raw documents: filter, remove near copies and test items, mix, shard.

``run`` applies ``STAGES`` in order. Each stage takes what the one before kept, written as
Parquet in the shared checkpoint folder. All stages but the last return the columns of
``documents``; the last adds ``shard`` and ``slot``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.llm.decontamination import drop_contaminated
from caseflow.llm.jaccard_join import drop_near_copies
from caseflow.llm.quality_rules import keep_good
from caseflow.llm.sharding import shard_documents
from caseflow.llm.source_mixing import mixed_documents
from caseflow.session import lineage_cut, release, temporary_tables
from caseflow.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are short, repetitive or unlike their source."""
    return keep_good(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class linked by 80 % of its five-word shingles."""
    return drop_near_copies(docs, words=5, percent=80)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which passages of ``benchmark`` are a twentieth or more."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights."""
    return mixed_documents(docs)


def sharding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deal the documents to 16 shards of nearly equal size."""
    return shard_documents(docs, shards=16)


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies),
    ("benchmark decontamination", decontamination),
    ("source mixing", source_mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``folder``.

    What a stage wrote is deleted once the next one is done; only the result's table stays.
    """
    docs, before = read_table(spark, folder, "documents"), None
    for _, stage in STAGES:
        with temporary_tables():
            docs = lineage_cut(stage(spark, docs, folder), temporary=False)
        if before is not None:
            release(before)
        before = docs
    return docs
