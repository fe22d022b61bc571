"""Scheduler accounts beside training sign-ups: who lacks training, and who lacks an account."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.text import match_text
from caseflow.plans.intake import run_account_intake, uid_number
from caseflow.plans.training import signups
from caseflow.sources.tables import Tables


def scheduler_readiness(users: DataFrame, signed: DataFrame) -> DataFrame:
    """One row per e-mail address of a user or a sign-up, ignoring case and outer white space.

    Both sides are stacked and reduced by one aggregation, so an address that many rows
    share is summed before the shuffle. A side without rows counts 0, its details NULL.
    """
    address = match_text(F.col("email")).alias("email")

    def side(rows: DataFrame, account: Column, training: Column, is_user: int) -> DataFrame:
        return rows.select(address, account.alias("account"), training.alias("training"), F.lit(is_user).alias("is_user"))

    account = F.struct(uid_number(F.col("uid")).alias("n"), "uid", "day")
    no_account = F.lit(None).cast("struct<n: bigint, uid: string, day: date>")
    both = side(users, account, F.lit(None).cast("timestamp_ntz"), 1).unionByName(side(signed, no_account, F.col("slot_start"), 0))
    people = both.filter("email is not null").groupBy("email").agg(
        F.sum("is_user").cast("long").alias("accounts"),
        F.min("account").alias("first"),
        F.sum(1 - F.col("is_user")).cast("long").alias("signups"),
        F.min("training").alias("first_training"),
    )
    return people.select(
        "email", "accounts", F.col("first.uid").alias("first_uid"), F.col("first.day").alias("account_day"), "signups", "first_training"
    )


def run_scheduler_readiness(spark: SparkSession, root: str) -> DataFrame:
    return scheduler_readiness(run_account_intake(spark, root), signups(Tables(spark, root).form_submissions))
