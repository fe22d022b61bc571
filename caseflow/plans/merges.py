"""Contacts entered more than once, and what must move to the one that is kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.text import match_text
from caseflow.sources.tables import Tables

PERSON = ("first_name", "last_name", "birth_date")


def merge_list(contacts: DataFrame, results: DataFrame, interactions: DataFrame) -> DataFrame:
    """Each contact that re-enters a person, the contact to keep, and its number of records.

    Contacts are the same person if names and birth date agree, ignoring case and outer white
    space; a contact that lacks one of them matches nobody. The smallest contact id is kept.
    """
    people = contacts.select("contact_id", *[match_text(F.col(c)).alias(c) for c in PERSON]).dropna()
    kept = people.groupBy(*PERSON).agg(F.min("contact_id").alias("keep_id"), F.max("contact_id").alias("_last"))
    repeated = kept.filter("keep_id < _last").drop("_last")
    merged = people.join(repeated, list(PERSON)).filter("contact_id != keep_id").select("contact_id", "keep_id")
    for name, rows in {"results": results, "interactions": interactions}.items():
        merged = merged.join(rows.groupBy("contact_id").agg(F.count(F.lit(1)).alias(name)), "contact_id", "left")
    return merged.fillna(0, ["results", "interactions"])


def run_contact_merge_list(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return merge_list(t.contacts, t.intake_results, t.interactions)
