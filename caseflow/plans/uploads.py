"""User sheets uploaded with bulk account requests: workbooks to named rows and a verdict for each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.operators.validation import validate_uploads
from caseflow.session import lineage_cut
from caseflow.sources.landing import data_rows, decode_files, pick
from caseflow.sources.sheets import sheet_table

# Header of the user sheet and the column it fills.
HEADERS = {"First Name": "first_name", "Last Name": "last_name", "Email": "email", "Organization Name": "organization"}


def workbook_rows(workbooks: DataFrame) -> DataFrame:
    """Users in each workbook: (path, seq, first_name, last_name, email, organization).

    Columns are bound by header name, in any order. Texts stay as they are and an empty
    cell is an empty text. ``seq`` counts the rows after the header from 1.
    """
    rows = data_rows(decode_files(workbooks))
    cells = [F.coalesce(pick("header", [name]), F.lit("")).alias(column) for name, column in HEADERS.items()]
    return rows.select("path", F.col("row_pos").alias("seq"), *cells)


class Uploads:
    """The users and verdicts of uploaded workbooks, given as (submission_id, path, content)."""

    def __init__(self, workbooks: DataFrame, sheet_rows: DataFrame):
        sent = workbooks.select("submission_id", "path")
        # Rows and verdicts both need the decoded workbooks, so they are decoded once.
        self.rows = lineage_cut(workbook_rows(workbooks).join(sent, "path").drop("path"))
        self.verdicts = validate_uploads(sent, self.rows, sheet_table(sheet_rows, "approved_orgs", ["organization"]))

    def users(self) -> DataFrame:
        """One row per user with ``passed``, the verdict on the whole upload."""
        judged = self.rows.join(self.verdicts.select("submission_id", "passed"), "submission_id")
        return judged.select("submission_id", "seq", *HEADERS.values(), "passed")

    def write(self, out_dir: str) -> None:
        """Users and verdicts; a workbook with a header alone has no users and a failed verdict."""
        self.users().write.mode("overwrite").parquet(f"{out_dir}/upload_users")
        self.verdicts.write.mode("overwrite").parquet(f"{out_dir}/upload_verdicts")
