"""Ad-hoc access to form answers: every answer of every submission as one row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.sources.forms import answers_long
from caseflow.sources.tables import Tables


def run_form_answers_long(spark: SparkSession, root: str) -> DataFrame:
    return answers_long(Tables(spark, root).form_submissions)
