"""Scheduler-account intake.

Account-request submissions are typed and classified (bulk upload, add myself, add
another person, no account needed). Bulk uploads are validated as a whole; individual
requests are refused when an earlier accepted user already has the e-mail. Accepted
users get gap-free user ids in submission order, daily batch ids and organisation ids;
the job also yields the daily register, an audit log row and a reply e-mail per request.

Order dependence is resolved without replaying submissions one by one: bulk acceptance
does not depend on history, so an individual request is accepted exactly when it is the
earliest candidate (accepted bulk user or individual request) holding its e-mail. That is
a per-e-mail minimum, combined map-side, so a hot e-mail address is never gathered in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.dates import business_date, local_wallclock, short_time
from caseflow.functions.text import decode_filename, full_name
from caseflow.operators.ids import format_id, ordered_index, rank_within
from caseflow.operators.lookup import lookup_first
from caseflow.operators.validation import validate_uploads
from caseflow.session import lineage_cut
from caseflow.sources.forms import answer_of, submissions
from caseflow.sources.sheets import sheet_table
from caseflow.sources.tables import Tables

FORM = "account_request"
ORDER = ("submitted_at", "submission_id")

# Request Type answers and their kind; any other answer is 'other' (a named person).
REQUEST_KINDS = {"Add users in bulk": "bulk", "Add myself": "self", "No account needed": "none"}

USER_COLUMNS = ["first_name", "last_name", "email", "organization"]


def account_requests(form_submissions: DataFrame, shift_minutes: int = 300, zone: str = "America/New_York") -> DataFrame:
    """One typed row per account request, with its kind, target user and business day."""
    s = submissions(form_submissions, FORM)
    rtype = answer_of("Request Type")
    kind = F.lit("other")
    for answer, k in reversed(list(REQUEST_KINDS.items())):
        kind = F.when(rtype == answer, F.lit(k)).otherwise(kind)
    req = {c: answer_of(f"Requester {t}") for c, t in zip(USER_COLUMNS, ["First Name", "Last Name", "Email", "Organization"])}
    usr = {c: answer_of(f"User {t}") for c, t in zip(USER_COLUMNS, ["First Name", "Last Name", "Email", "Organization"])}
    typed = s.select(
        "submission_id",
        "submitted_at",
        business_date(F.col("submitted_at"), shift_minutes, zone).alias("day"),
        kind.alias("kind"),
        *[req[c].alias(f"_r_{c}") for c in USER_COLUMNS],
        *[usr[c].alias(f"_u_{c}") for c in USER_COLUMNS],
        decode_filename(answer_of("Upload")).alias("upload"),
    )
    short = {"first_name": "first", "last_name": "last", "email": "email", "organization": "org"}
    user = {
        c: F.when(F.col("kind") == "self", F.col(f"_r_{c}")).when(F.col("kind") == "other", F.col(f"_u_{c}"))
        for c in USER_COLUMNS
    }
    return typed.select(
        "submission_id", "submitted_at", "day", "kind",
        *[F.col(f"_r_{c}").alias(f"requester_{short[c]}") for c in USER_COLUMNS],
        *[user[c].alias(f"user_{short[c]}") for c in USER_COLUMNS],
        "upload",
    )


def upload_validation(requests: DataFrame, upload_rows: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    bulk = requests.filter(F.col("kind") == "bulk").select("submission_id")
    rows = upload_rows.dropDuplicates(["submission_id", "seq"]).join(bulk, "submission_id", "left_semi")
    approved = sheet_table(sheet_rows, "approved_orgs", ["organization"])
    return validate_uploads(bulk, rows, approved)


class Intake:
    """The intake outcome for a set of requests: users, per-request decisions and batches.

    ``uid_offset`` and ``batch_offsets`` continue numbering from earlier runs (the
    largest user number already issued, and per-day counts of batches already issued).
    """

    def __init__(self, requests: DataFrame, upload_rows: DataFrame, sheet_rows: DataFrame,
                 uid_offset: int = 0, batch_offsets: DataFrame | None = None, prior_users: DataFrame | None = None):
        self.requests = requests
        self.prior_users = prior_users
        # Small per-request tables are written once, so the several outputs read them
        # instead of recomputing the validation and the first-holder reduction.
        self.validation = lineage_cut(upload_validation(requests, upload_rows, sheet_rows))
        passed = self.validation.filter("passed").select("submission_id")
        meta = requests.select("submission_id", "submitted_at", "day", "requester_email")
        bulk_users = (
            upload_rows.dropDuplicates(["submission_id", "seq"])
            .join(passed, "submission_id", "left_semi")
            .join(meta, "submission_id")
            .select("submission_id", "submitted_at", "day", "seq", *USER_COLUMNS, "requester_email", F.lit(True).alias("_bulk"))
        )
        current = F.lit(1).alias("_epoch")
        indiv = requests.filter(F.col("kind").isin("self", "other")).select(
            "submission_id", "submitted_at", "day", F.lit(0).cast("long").alias("seq"),
            F.col("user_first").alias("first_name"), F.col("user_last").alias("last_name"),
            F.col("user_email").alias("email"), F.col("user_org").alias("organization"),
            "requester_email", F.lit(False).alias("_bulk"),
        )
        # Users accepted by earlier runs precede every request of this run (epoch 0 < 1).
        candidates = bulk_users.select("*", current).unionByName(indiv.select("*", current))
        if prior_users is not None:
            candidates = candidates.unionByName(
                prior_users.select("submission_id", "submitted_at", "day", F.lit(0).cast("long").alias("seq"), *USER_COLUMNS,
                                   F.lit(None).cast("string").alias("requester_email"), F.lit(True).alias("_bulk"),
                                   F.lit(0).alias("_epoch"))
            )
        order = F.struct("_epoch", "submitted_at", "submission_id", "seq")
        firsts = (
            candidates.filter(F.col("email").isNotNull())
            .groupBy("email")
            .agg(F.min(order).alias("_first"))
            .withColumnRenamed("email", "_fe")
        )
        judged = lineage_cut(
            indiv.withColumn("_epoch", F.lit(1)).join(firsts, F.col("email") == F.col("_fe"), "left").withColumn(
                "_accepted", F.col("email").isNull() | (order == F.col("_first"))
            )
        )
        self.refused = judged.filter(~F.col("_accepted")).drop("_fe", "_first", "_accepted", "_epoch")
        accepted_indiv = judged.filter(F.col("_accepted")).drop("_fe", "_first", "_accepted", "_epoch")
        new_users = bulk_users.unionByName(accepted_indiv)
        numbered = ordered_index(new_users, ["submitted_at", "submission_id", "seq"], "_n")
        numbered = numbered.withColumn("uid", format_id("N-", F.col("_n") + F.lit(uid_offset)))
        subs = numbered.groupBy("submission_id", "submitted_at", "day").agg(F.count(F.lit(1)).alias("n_users"))
        ranked = rank_within(subs, ["day"], list(ORDER), "_nn")
        if batch_offsets is not None:
            ranked = ranked.join(batch_offsets, "day", "left").withColumn(
                "_nn", F.col("_nn") + F.coalesce(F.col("batches_before"), F.lit(0))
            ).drop("batches_before")
        self.batches = ranked.select(
            "submission_id", "submitted_at", "day", "n_users",
            F.format_string("B-%s-%02d", F.date_format("day", "MMdd"), F.col("_nn").cast("long")).alias("batch_id"),
        )
        orgs = sheet_table(sheet_rows, "org_ids", ["organization", "org_id"])
        users = numbered.join(self.batches.select("submission_id", "batch_id"), "submission_id")
        self.users_full = lookup_first(users, orgs, F.col("organization"), "organization", ["org_id"])

    def users(self) -> DataFrame:
        return self.users_full.select(
            "day", "batch_id", "uid", "submission_id", "first_name", "last_name", "email", "organization", "org_id"
        )

    def duplicates(self) -> DataFrame:
        """Refused individual requests with the first accepted user of the e-mail and its origin.

        ``matches`` counts accepted users with the e-mail earlier than the request: the
        accepted bulk users before it, plus one when the e-mail's first user came from an
        individual request. Bulk users and refused requests of all e-mails are numbered in
        one pass over (email, order), with a running count of refused rows; within an
        e-mail, bulk users before a request = its position in the e-mail minus the refused
        rows up to it. No e-mail group is gathered in one task.
        """
        order = ["_epoch", "submitted_at", "submission_id", "seq"]
        columns = ["email", "submitted_at", "submission_id", "seq", "uid", "requester_email", "_bulk"]
        accepted = self.users_full.select(*columns, F.lit(1).alias("_epoch"))
        if self.prior_users is not None:
            # Users of earlier runs come before all requests of this one, each counted by itself.
            unknown = {"seq": F.lit(0).cast("long"), "requester_email": F.lit(None).cast("string"), "_bulk": F.lit(True), "_epoch": F.lit(0)}
            accepted = accepted.unionByName(self.prior_users.withColumns(unknown).select(*columns, "_epoch"))
        accepted = accepted.filter(F.col("email").isNotNull())
        first = accepted.groupBy("email").agg(
            F.min(F.struct(*order, "uid", "requester_email", "_bulk")).alias("_f")
        )
        bulk_acc = accepted.filter("_bulk").select("email", *order, F.lit(None).cast("long").alias("_req"), F.lit(0).alias("_ref"))
        refused = self.refused.filter(F.col("email").isNotNull()).withColumn("_epoch", F.lit(1)).select(
            "email", *order, F.col("submission_id").alias("_req"), F.lit(1).alias("_ref")
        )
        numbered = ordered_index(bulk_acc.unionByName(refused), ["email", *order], "_i", running="_ref")
        base = numbered.groupBy(F.col("email").alias("_e")).agg(
            F.min("_i").alias("_i0"), F.min_by(F.col("_i_run") - F.col("_ref"), F.col("_i")).alias("_r0")
        )
        pos = numbered.filter(F.col("_req").isNotNull()).join(base, F.col("email") == F.col("_e")).select(
            "_req", ((F.col("_i") - F.col("_i0") + 1) - (F.col("_i_run") - F.col("_r0"))).alias("_bulk_before")
        )
        out = self.refused.join(pos, F.col("submission_id") == F.col("_req"), "left").join(first, "email", "left")
        matches = (F.coalesce(F.col("_bulk_before"), F.lit(0)) + F.when(~F.col("_f._bulk"), 1).otherwise(0)).cast("long")
        return out.select(
            "submission_id", "email",
            F.col("_f.uid").alias("first_uid"),
            matches.alias("matches"),
            F.col("_f.submission_id").alias("source_submission"),
            F.col("_f.requester_email").alias("source_requester"),
            F.col("_f.submitted_at").alias("source_time"),
        )

    def register(self) -> DataFrame:
        """Per business day with any request: accepted submissions, users, last accepted submit time."""
        days = self.requests.groupBy("day").agg(F.min("submitted_at").alias("_first"))
        acc = self.batches.groupBy("day").agg(
            F.count(F.lit(1)).alias("submissions"), F.sum("n_users").alias("users"), F.max("submitted_at").alias("_last")
        )
        return days.join(acc, "day", "left").select(
            "day",
            F.coalesce("_last", "_first").alias("last_submit"),
            F.coalesce("submissions", F.lit(0)).cast("long").alias("submissions"),
            F.coalesce("users", F.lit(0)).cast("long").alias("users"),
        )

    def log(self) -> DataFrame:
        """One row per processed request (requests needing no account are not logged)."""
        r = self.requests.filter(F.col("kind") != "none")
        v = self.validation.select(
            "submission_id", "passed", "details",
            F.when(F.size("missing") == 0, "TRUE").otherwise("FALSE").alias("_req_ok"),
            F.when(F.size("bad_emails") == 0, "TRUE").otherwise("FALSE").alias("_mail_ok"),
            F.when(F.size("unknown_orgs") == 0, "TRUE").otherwise("FALSE").alias("_org_ok"),
        )
        refused = self.refused.select("submission_id", F.lit(True).alias("_dup"))
        j = r.join(v, "submission_id", "left").join(refused, "submission_id", "left").join(
            self.batches.select("submission_id", "batch_id", "n_users"), "submission_id", "left"
        )
        bulk = F.col("kind") == "bulk"
        outcome = (
            F.when(bulk & ~F.coalesce(F.col("passed"), F.lit(False)), F.lit("rejected"))
            .when(F.coalesce(F.col("_dup"), F.lit(False)), F.lit("duplicate"))
            .otherwise(F.lit("accepted"))
        )
        message = (
            F.when(outcome == "rejected", F.concat(F.lit("Upload rejected. "), F.col("details")))
            .when(outcome == "duplicate", F.lit("Refused: an account with this e-mail already exists."))
            .when(bulk, F.format_string("Accepted: %d users added.", F.col("n_users")))
            .otherwise(F.lit("Accepted: 1 user added."))
        )
        return j.select(
            "submission_id", "submitted_at", "day", "batch_id", "requester_email", "upload",
            F.when(bulk, F.col("_req_ok")).otherwise(F.lit("N/A")).alias("required_ok"),
            F.when(bulk, F.col("_mail_ok")).otherwise(F.lit("N/A")).alias("email_ok"),
            F.when(bulk, F.col("_org_ok")).otherwise(F.lit("N/A")).alias("org_ok"),
            outcome.alias("outcome"),
            message.alias("message"),
            "kind", "details", "n_users",
        )

    def outbox(self) -> DataFrame:
        """The reply owed for each logged request; delivery is out of scope."""
        lg = self.log()
        bulk = F.col("kind") == "bulk"
        kind = (
            F.when(bulk & (F.col("outcome") == "accepted"), F.lit("bulk_accepted"))
            .when(bulk, F.lit("bulk_rejected"))
            .when(F.col("outcome") == "duplicate", F.lit("duplicate"))
            .otherwise(F.lit("individual_accepted"))
        )
        subject = (
            F.when(kind == "bulk_accepted", F.lit("Your bulk account request was accepted"))
            .when(kind == "bulk_rejected", F.lit("Your bulk account request could not be processed"))
            .when(kind == "duplicate", F.lit("An account already exists for this e-mail"))
            .otherwise(F.lit("Your account request was accepted"))
        )
        body = (
            F.when(kind == "bulk_rejected", F.concat(
                F.lit("The uploaded file "), F.coalesce("upload", F.lit("")), F.lit(" was not processed:\n"), F.col("details"),
            ))
            .when(kind == "bulk_accepted", F.format_string("%d users were added under batch %s.", F.col("n_users"), F.col("batch_id")))
            .when(kind == "duplicate", F.lit("The e-mail address in your request already has an account."))
            .otherwise(F.concat(F.lit("The account was added under batch "), F.col("batch_id"), F.lit(".")))
        )
        return lg.select("submission_id", F.col("requester_email").alias("recipient"), kind.alias("kind"), subject.alias("subject"), body.alias("body"))


def _named(first: Column, last: Column) -> Column:
    return F.when(first.isNotNull() | last.isNotNull(), full_name(first, last))


def duplicate_replies(intake: Intake, earlier_requests: DataFrame | None = None) -> DataFrame:
    """The reply owed for each refused duplicate: who first asked for the account, when, and for whom.

    ``earlier_requests`` holds the requests of earlier runs, whose users are in ``intake.prior_users``.
    """
    requests, users = intake.requests, intake.users_full.select("uid", *USER_COLUMNS)
    if earlier_requests is not None:
        requests = requests.unionByName(earlier_requests).dropDuplicates(["submission_id"])
    if intake.prior_users is not None:
        users = users.unionByName(intake.prior_users.select("uid", *USER_COLUMNS))
    asked = requests.select(F.col("submission_id").alias("source_submission"), _named(F.col("requester_first"), F.col("requester_last")).alias("first_requester"))
    held = users.select(
        F.col("uid").alias("first_uid"),
        _named(F.col("first_name"), F.col("last_name")).alias("user_name"),
        F.col("email").alias("user_email"),
        F.col("organization").alias("user_organization"),
    )
    refused = intake.requests.select("submission_id", F.col("requester_email").alias("recipient"))
    found = (
        intake.duplicates().drop("email")
        .join(refused, "submission_id")
        .join(asked, "source_submission", "left")
        .join(held, "first_uid", "left")
        .withColumn("requested_at", short_time(local_wallclock(F.col("source_time"))))
    )
    details = {
        "Requested by: ": "first_requester", "Requested on: ": "requested_at",
        "Name: ": "user_name", "E-mail: ": "user_email", "Organization: ": "user_organization",
    }
    body = F.concat_ws("\n", F.lit("This account was already requested."), *[F.concat(F.lit(k), F.col(c)) for k, c in details.items()])
    return found.select("submission_id", "recipient", *details.values(), body.alias("body"))


def user_directory(users: DataFrame) -> DataFrame:
    """Each person once, with the details of their first user and the number of their users.

    Users with exactly the same e-mail are one person; a user without one is a person alone.
    """
    details = ["uid", "first_name", "last_name", "organization", "org_id", "day", "batch_id"]
    alone = F.when(F.col("email").isNull(), F.col("uid"))
    people = users.groupBy("email", alone.alias("_alone")).agg(
        F.min_by(F.struct(*details), uid_number(F.col("uid"))).alias("first"), F.count(F.lit(1)).alias("accounts")
    )
    return people.select("first.*", "email", "accounts").select(
        "uid", "email", "first_name", "last_name", "organization", "org_id", "day", "batch_id", "accounts"
    )


def uid_number(uid: Column) -> Column:
    """The number in a user id."""
    return F.regexp_extract(uid, "([0-9]+)$", 1).cast("long")


def write_intake(intake: Intake, out_dir: str, run: str, earlier_requests: DataFrame | None = None) -> None:
    """Write a run's users (by day), register, log and outbox, each to the run's own folder.

    Writing a run again replaces its rows and leaves those of other runs alone. Replies to
    duplicates tell who asked first; ``earlier_requests`` holds the requests of earlier runs.
    """
    told = duplicate_replies(intake, earlier_requests).select("submission_id", F.col("body").alias("_told"))
    outbox = intake.outbox().join(told, "submission_id", "left")
    outbox = outbox.withColumn("body", F.coalesce("_told", "body")).drop("_told")
    intake.users().write.mode("overwrite").partitionBy("day").parquet(f"{out_dir}/users/run={run}")
    intake.register().write.mode("overwrite").parquet(f"{out_dir}/register/run={run}")
    intake.log().write.mode("overwrite").parquet(f"{out_dir}/log/run={run}")
    outbox.write.mode("overwrite").parquet(f"{out_dir}/outbox/run={run}")


def read_users(spark: SparkSession, out_dir: str) -> DataFrame:
    """The users of all runs written to ``out_dir``."""
    return spark.read.parquet(f"{out_dir}/users").drop("run")


def read_register(spark: SparkSession, out_dir: str) -> DataFrame:
    """The daily register over all runs written to ``out_dir``."""
    runs = spark.read.parquet(f"{out_dir}/register")
    accepted = F.max(F.when(F.col("submissions") > 0, F.col("last_submit")))
    return runs.groupBy("day").agg(
        F.coalesce(accepted, F.min("last_submit")).alias("last_submit"),
        F.sum("submissions").alias("submissions"),
        F.sum("users").alias("users"),
    )


# ---------------------------------------------------------------------------
# Jobs over a table folder.


def _intake(spark: SparkSession, root: str) -> Intake:
    t = Tables(spark, root)
    return Intake(account_requests(t.form_submissions), t.upload_rows, t.sheet_rows)


def run_account_requests(spark: SparkSession, root: str) -> DataFrame:
    return account_requests(Tables(spark, root).form_submissions)


def run_upload_validation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return upload_validation(account_requests(t.form_submissions), t.upload_rows, t.sheet_rows)


def run_account_intake(spark: SparkSession, root: str) -> DataFrame:
    return _intake(spark, root).users()


def run_duplicate_requests(spark: SparkSession, root: str) -> DataFrame:
    return _intake(spark, root).duplicates()


def run_duplicate_replies(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_replies(_intake(spark, root))


def run_intake_user_directory(spark: SparkSession, root: str) -> DataFrame:
    return user_directory(_intake(spark, root).users())


def run_intake_daily_register(spark: SparkSession, root: str) -> DataFrame:
    return _intake(spark, root).register()


def run_intake_audit_log(spark: SparkSession, root: str) -> DataFrame:
    return _intake(spark, root).log().drop("kind", "details", "n_users")


def run_intake_outbox(spark: SparkSession, root: str) -> DataFrame:
    return _intake(spark, root).outbox()
