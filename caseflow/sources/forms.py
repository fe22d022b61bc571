"""Form submissions: ``(submission_id, form, response_id, submitted_at, respondent_email,
edit_url, answers array<struct<question, answer array<string>>>)``.

A submission may be delivered more than once; copies share the submission id and are
identical, so one is kept. Answers are looked up by exact question title.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def submissions(form_submissions: DataFrame, form: str | None = None) -> DataFrame:
    """One row per submission id, optionally of one form."""
    df = form_submissions if form is None else form_submissions.filter(F.col("form") == form)
    return df.dropDuplicates(["submission_id"])


def answers_of(question: str, answers: str | Column = "answers") -> Column:
    """The answer list of a question (first entry with that title), NULL when not asked."""
    a = F.col(answers) if isinstance(answers, str) else answers
    return F.get(F.filter(a, lambda x: x["question"] == question), 0)["answer"]


def answer_of(question: str, answers: str | Column = "answers") -> Column:
    """The first answer to a question, NULL when unanswered."""
    return F.get(answers_of(question, answers), 0)


def answers_long(form_submissions: DataFrame) -> DataFrame:
    """Every answer as a row: (submission_id, form, question, pos 1-based, answer)."""
    subs = submissions(form_submissions)
    per_q = subs.select("submission_id", "form", F.explode("answers").alias("qa"))
    return per_q.select(
        "submission_id",
        "form",
        F.col("qa.question").alias("question"),
        F.posexplode("qa.answer").alias("pos", "answer"),
    ).select("submission_id", "form", "question", (F.col("pos") + 1).cast("int").alias("pos"), "answer")
