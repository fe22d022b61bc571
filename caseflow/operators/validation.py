"""Batch validation of uploaded user sheets: required cells, e-mail form, approved organisations.

Each rule is an aggregation per upload; one bad row rejects the whole upload.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REQUIRED = ("first_name", "last_name", "email", "organization")

# One '@', no white space, and a dot with characters on both sides after the '@'.
# \z anchors at the true end, so a trailing line break fails.
EMAIL_PATTERN = r"(?U)^[^\s@]+@[^\s@]+\.[^\s@]+\z"


def email_ok(c: Column) -> Column:
    return F.coalesce(c.rlike(EMAIL_PATTERN), F.lit(False))


def validate_uploads(
    batches: DataFrame,
    rows: DataFrame,
    approved: DataFrame,
    batch: str = "submission_id",
    required: Sequence[str] = REQUIRED,
) -> DataFrame:
    """One row per batch: n_rows, missing, bad_emails, unknown_orgs, passed, details.

    ``batches`` lists every batch (so an upload with no rows is still judged), ``rows``
    holds the uploaded rows with a ``seq`` row order, ``approved`` one ``organization`` per row.
    """
    blank = {c: (F.col(c).isNull() | (F.col(c) == "")) for c in required}
    per_batch = rows.groupBy(batch).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.bool_or(blank[c]).alias(f"_m_{c}") for c in required],
        F.sort_array(
            F.collect_list(
                F.when(~email_ok(F.col("email")), F.struct(F.col("seq"), F.concat_ws(" ", "first_name", "last_name").alias("name")))
            )
        ).alias("_bad"),
    )
    orgs = (
        rows.filter(F.col("organization").isNotNull())
        .groupBy(batch, "organization")
        .agg(F.min("seq").alias("_first"))
        .join(approved.select("organization").distinct(), "organization", "left_anti")
        .groupBy(batch)
        .agg(F.sort_array(F.collect_list(F.struct("_first", "organization"))).alias("_unk"))
    )
    judged = batches.select(batch).distinct().join(per_batch, batch, "left").join(orgs, batch, "left")
    n = F.coalesce(F.col("n_rows"), F.lit(0)).cast("long")
    missing = F.filter(
        F.array(*[F.when((n == 0) | F.col(f"_m_{c}"), F.lit(c)) for c in required]), lambda x: x.isNotNull()
    )
    bad = F.coalesce(F.transform("_bad", lambda x: x["name"]), F.array().cast("array<string>"))
    unknown = F.coalesce(F.transform("_unk", lambda x: x["organization"]), F.array().cast("array<string>"))
    out = judged.select(batch, n.alias("n_rows"), missing.alias("missing"), bad.alias("bad_emails"), unknown.alias("unknown_orgs"))
    passed = (F.size("missing") == 0) & (F.size("bad_emails") == 0) & (F.size("unknown_orgs") == 0)
    return out.withColumn("passed", passed).withColumn("details", error_details())


def error_details() -> Column:
    """The failed rules' explanations in the order required, e-mail, organisation."""
    return F.concat_ws(
        "\n",
        F.when(F.size("missing") > 0, F.concat(F.lit("Missing required values in column(s): "), F.array_join("missing", ", "))),
        F.when(F.size("bad_emails") > 0, F.concat(F.lit("Invalid e-mail address for: "), F.array_join("bad_emails", ", "))),
        F.when(F.size("unknown_orgs") > 0, F.concat(F.lit("Organization(s) not on the approved list: "), F.array_join("unknown_orgs", ", "))),
    )
