"""Outreach events: replay form submissions and edits into calendar state.

Each outreach response (a stable response id, edited over time) is one event. Its
changes, in (submitted_at, submission_id) order, drive a two-state machine (no event /
active event) whose transitions are the calendar actions: insert, marker (a cancelled
first submission), update, move (the area changed) and delete. The current event of a
response is taken from its latest change; the community-partner bridge table is rebuilt
from it whenever the response changes.

Changes are numbered within their response and paired with the change before them by
windows when every response fits one task, and otherwise by a range-partitioned global
index and an equi-join on it, so a response with an unusual number of edits is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.dates import iso_utc_millis, local_wallclock
from caseflow.functions.recode import map_codes
from caseflow.functions.text import squish
from caseflow.operators.ids import sequence_in_group
from caseflow.operators.lookup import bounded_broadcast, first_by_key
from caseflow.sources.forms import answer_of, answers_of, submissions
from caseflow.sources.sheets import sheet_table
from caseflow.sources.tables import Tables

FORM = "outreach_event"
ZONE = "America/New_York"
ACTIVE = "Active"
CANCELED = "Canceled"
ORDER = ("submitted_at", "submission_id")
CITYWIDE = "citywide"

# Calendar colour ids of the ZIP sheet's colour names; any other colour, or no match, is 1.
COLOR_IDS = {"Blue": 7, "Green": 2, "Yellow": 5, "Orange": 6, "Red": 11}
DEFAULT_COLOR_ID = 1


def changes(form_submissions: DataFrame) -> DataFrame:
    """Typed outreach changes, one per submission id."""
    return typed_changes(submissions(form_submissions, FORM))


def typed_changes(submitted: DataFrame) -> DataFrame:
    """The answers of outreach submissions as columns, a row for each."""
    zip_label = answer_of("ZIP Code")
    return submitted.select(
        "submission_id",
        "response_id",
        "submitted_at",
        "respondent_email",
        "edit_url",
        answer_of("Event Title").alias("title"),
        answer_of("Event Date").alias("event_date"),
        answer_of("Start Time").alias("start_time"),
        answer_of("Duration").alias("duration"),
        answer_of("Address").alias("address"),
        zip_label.alias("zip_label"),
        F.substring(zip_label, 1, 5).alias("zip"),
        F.trim(F.substring(zip_label, 9, 1 << 20)).alias("borough"),
        answer_of("Event Description").alias("description"),
        answer_of("Event Status").alias("status"),
        F.coalesce(answers_of("Staff Attending"), F.array().cast("array<string>")).alias("staff"),
        F.coalesce(answers_of("Resource Needs"), F.array().cast("array<string>")).alias("needs"),
        F.coalesce(answers_of("Community Partners"), F.array().cast("array<string>")).alias("partners"),
        answer_of("Event Type").alias("type"),
        answer_of("Initiative").alias("initiative"),
        answer_of("Market").alias("market"),
        answer_of("Estimated Attendees").alias("attendees"),
    )


def event_actions(ch: DataFrame) -> DataFrame:
    """The action of every change, from the status of the change before it in its response."""
    with_prev = sequence_in_group(ch, ["response_id"], list(ORDER), "seq", ["submission_id", "status", "borough"])
    was_active = F.coalesce(F.col("prev_status") == ACTIVE, F.lit(False))
    is_active = F.coalesce(F.col("status") == ACTIVE, F.lit(False))
    action = (
        F.when(~was_active & ~is_active, F.lit("marker"))
        .when(~was_active & is_active, F.lit("insert"))
        .when(was_active & ~is_active, F.lit("delete"))
        .when(~F.col("borough").eqNullSafe(F.col("prev_borough")), F.lit("move"))
        .otherwise(F.lit("update"))
    )
    return with_prev.select(
        *ch.columns,
        F.col("seq").cast("int").alias("seq"),
        action.alias("action"),
        F.col("prev_submission_id").alias("prev_submission"),
        F.col("prev_borough"),
    )


def zip_colors(sheet_rows: DataFrame) -> DataFrame:
    """Cell text -> colour id of the first ZIP-colour row holding that text in any cell."""
    rows = (
        sheet_rows.filter((F.col("sheet") == "zip_colors") & (F.col("row_num") > 1))
        .dropDuplicates(["row_num"])
        .select("row_num", F.get(F.col("cells"), 3).alias("color"), F.explode(F.array_distinct("cells")).alias("value"))
        .filter(F.col("value").isNotNull())
    )
    first = first_by_key(rows, "value", ["color"], "row_num")
    return bounded_broadcast(
        first.select(F.col("value").alias("_zv"), map_codes(F.col("color"), COLOR_IDS, DEFAULT_COLOR_ID).alias("color_id"))
    )


def event_year(month: Column) -> Column:
    """The year of an event in ``month``: that of its submission in New York, or the next if the month has passed."""
    submitted = local_wallclock(F.col("submitted_at"), ZONE)
    return F.year(submitted) + F.when(month < F.month(submitted), 1).otherwise(0)


def event_times(ch: DataFrame) -> DataFrame:
    """Start and end as UTC ISO text: the event date (year inferred from the submission) and
    start time in New York; the end adds the duration's hours and minutes."""
    md = F.regexp_extract(F.col("event_date"), r"^([0-9]{1,2})-([0-9]{1,2})$", 0)
    month = F.when(md != "", F.split(F.col("event_date"), "-").getItem(0).cast("int"))
    day = F.when(md != "", F.split(F.col("event_date"), "-").getItem(1).cast("int"))
    year = event_year(month)
    st = F.regexp_extract(F.col("start_time"), r"^([0-9]{1,2}):([0-9]{2})", 0)
    hh = F.when(st != "", F.split(F.col("start_time"), ":").getItem(0).cast("int"))
    mi = F.when(st != "", F.split(F.col("start_time"), ":").getItem(1).cast("int"))
    local_start = F.try_make_timestamp_ntz(year, month, day, hh, mi, F.lit(0))
    utc_start = F.convert_timezone(F.lit(ZONE), F.lit("UTC"), local_start)
    du = F.regexp_extract(F.col("duration"), r"^([0-9]{1,2}):([0-9]{2})", 0)
    dh = F.when(du != "", F.split(F.col("duration"), ":").getItem(0).cast("int"))
    dm = F.when(du != "", F.split(F.col("duration"), ":").getItem(1).cast("int"))
    utc_end = utc_start + F.make_dt_interval(F.lit(0), dh, dm)
    return ch.withColumns({"start": iso_utc_millis(utc_start), "end": iso_utc_millis(utc_end)})


def payload_columns(ch: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Calendar body fields of each change: summary, location, times, colour, description."""
    timed = event_times(ch)
    colored = timed.join(zip_colors(sheet_rows), F.col("zip_label") == F.col("_zv"), "left").drop("_zv")
    return colored.withColumns(
        {
            "summary": F.col("title"),
            "location": F.concat(F.col("address"), F.lit("\n"), F.col("borough"), F.lit(", NY "), F.col("zip")),
            "color_id": F.coalesce(F.col("color_id"), F.lit(DEFAULT_COLOR_ID)).cast("int"),
            "event_description": F.concat(
                F.col("description"), F.lit("\n\nEvent Status: Active\n\nUpdate Event: \n"), F.col("edit_url")
            ),
        }
    )


def event_payloads(ch: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    p = payload_columns(ch.filter(F.col("status") == ACTIVE), sheet_rows)
    return p.select(
        "submission_id", "summary", "location", "start", "end", "color_id",
        F.col("event_description").alias("description"),
    )


def guest_lists(ch: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Respondent first, then staff e-mails (sheet order) of the named attendees, distinct."""
    staff = sheet_table(sheet_rows, "staff", ["name", None, "email"]).filter(F.col("email").isNotNull())
    staff = bounded_broadcast(staff.select(F.col("name").alias("_name"), F.col("row_num").alias("_row"), F.col("email").alias("_email")))
    named = ch.select("submission_id", F.explode(F.array_distinct(F.transform("staff", squish))).alias("_clean"))
    matched = named.join(staff, F.col("_clean") == F.col("_name"), "inner").groupBy("submission_id").agg(
        F.sort_array(F.collect_set(F.struct("_row", "_email"))).alias("_m")
    )
    out = ch.select("submission_id", "respondent_email").join(matched, "submission_id", "left")
    staff_emails = F.coalesce(F.transform("_m", lambda x: x["_email"]), F.array().cast("array<string>"))
    return out.select("submission_id", F.array_distinct(F.concat(F.array(F.col("respondent_email")), staff_emails)).alias("guests"))


def latest_changes(ch: DataFrame) -> DataFrame:
    """The latest change of every response (a per-key max, combined map-side) and its change count."""
    cols = [c for c in ch.columns if c != "response_id"]
    latest = ch.groupBy("response_id").agg(
        F.max_by(F.struct(*[F.col(c).alias(f"_v_{c}") for c in cols]), F.struct(*ORDER)).alias("_l"),
        F.count(F.lit(1)).alias("n_changes"),
    )
    return latest.select("response_id", *[F.col(f"_l._v_{c}").alias(c) for c in cols], "n_changes")


def current_events(ch: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """One row per response whose latest change is active."""
    latest = latest_changes(ch).filter(F.col("status") == ACTIVE)
    p = payload_columns(latest, sheet_rows)
    g = guest_lists(latest, sheet_rows)
    return p.join(g, "submission_id", "left").select(
        "response_id", "title", "borough", "zip", "start", "end", "color_id", "guests", "partners", "n_changes"
    )


def partner_rows(ch: DataFrame) -> DataFrame:
    """The bridge table: one row per distinct partner of each active response's latest change."""
    return partners_of(latest_changes(ch))


def partners_of(latest: DataFrame) -> DataFrame:
    """The partners of the active ones among the latest changes."""
    return latest.filter(F.col("status") == ACTIVE).select(
        "response_id",
        F.explode(F.array_distinct("partners")).alias("partner"),
        F.col("event_date").alias("date"),
        "start_time", "title", "address", "borough", "zip", "description", "type", "initiative", "market",
    )


def calendar_outbox(actions: DataFrame, payloads: DataFrame) -> DataFrame:
    """Calendar operations owed per action: its area's calendar with guest notice, the citywide one silently.

    Deletes address the area before. A move takes the event off that area's calendar silently, and
    updates it on the new area's and the citywide one. Inserts and updates carry the event's body.
    """
    acts = actions.filter(F.col("action").isin("insert", "update", "move", "delete"))
    moved, deleted = F.col("action") == "move", F.col("action") == "delete"
    op = F.when(moved, F.lit("update")).otherwise(F.col("action"))

    def row(calendar: Column, op: Column, notify: bool) -> Column:
        return F.struct(calendar.alias("calendar"), op.alias("op"), F.lit(notify).alias("notify"))

    both = F.array(
        row(F.when(deleted, F.col("prev_borough")).otherwise(F.col("borough")), op, True), row(F.lit(CITYWIDE), op, False)
    )
    taken_off = F.array(row(F.col("prev_borough"), F.col("action"), False))
    body = payloads.select(
        F.col("submission_id").alias("_ps"),
        F.to_json(F.struct("summary", "location", "start", "end", "color_id", "description")).alias("_payload"),
    )
    owed = acts.select("submission_id", F.inline(F.when(moved, F.concat(taken_off, both)).otherwise(both)))
    rows = owed.join(body, F.col("submission_id") == F.col("_ps"), "left")
    payload = F.when(F.col("op").isin("insert", "update"), F.col("_payload")).alias("payload")
    return rows.select("submission_id", "calendar", "op", "notify", payload)


def resource_alerts(ch: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Active changes with resource needs, routed to the specialist list when any need is a listed one."""
    needy = ch.filter((F.col("status") == ACTIVE) & (F.size("needs") > 0)).select("submission_id", "needs")
    special = bounded_broadcast(sheet_table(sheet_rows, "specialist_needs", ["need"]).select("need").distinct())
    hits = (
        needy.select("submission_id", F.explode("needs").alias("need"))
        .join(special, "need", "left_semi")
        .select("submission_id")
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    return needy.join(hits, "submission_id", "left").select(
        "submission_id", "needs", F.when(F.col("_hit"), F.lit("specialist")).otherwise(F.lit("general")).alias("list")
    )


def activity_report(ch: DataFrame) -> DataFrame:
    """Events, cancellations, expected attendees and community partners per month and area.

    Each response counts once, by its latest change. An event without a valid month, or
    without an area, counts in a group of its own. Attendees that are not a number count as 0.
    """
    month = F.regexp_extract("event_date", "^([0-9]{1,2})-", 1).try_cast("int")
    first_day = F.make_date(event_year(month), month, F.lit(1))
    active = F.col("status") == ACTIVE
    expected = F.when(F.col("attendees").rlike(r"^[0-9]+\z"), F.col("attendees").try_cast("long"))
    latest = latest_changes(ch).filter(F.col("status").isin(ACTIVE, CANCELED)).select(
        F.when(month.between(1, 12), first_day).alias("month"),
        F.col("borough").alias("area"),
        active.cast("long").alias("events"),
        (~active).cast("long").alias("canceled"),
        F.when(active, F.coalesce(expected, F.lit(0))).otherwise(0).alias("attendees"),
        F.when(active, F.col("partners")).alias("names"),
    )
    # Partners are made distinct on their own, and both kinds of rows are then summed together.
    partners = latest.select("month", "area", F.explode("names").alias("name")).filter("name is not null").distinct()
    counts = ["events", "canceled", "attendees", "partners"]
    both = latest.withColumn("partners", F.lit(0)).drop("names").unionByName(
        partners.select("month", "area", *[F.lit(int(c == "partners")).cast("long").alias(c) for c in counts])
    )
    return both.groupBy("month", "area").agg(*[F.sum(c).cast("long").alias(c) for c in counts])


# ---------------------------------------------------------------------------
# Jobs over a table folder.


def _changes(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, root)
    return changes(t.form_submissions), t.sheet_rows


def run_event_actions(spark: SparkSession, root: str) -> DataFrame:
    ch, _ = _changes(spark, root)
    return event_actions(ch).select("submission_id", "response_id", "seq", "status", "action", "prev_submission")


def run_outreach_event_sync(spark: SparkSession, root: str) -> DataFrame:
    ch, sheets = _changes(spark, root)
    return current_events(ch, sheets)


def run_event_current_state(spark: SparkSession, root: str) -> DataFrame:
    return run_outreach_event_sync(spark, root)


def run_event_partners(spark: SparkSession, root: str) -> DataFrame:
    ch, _ = _changes(spark, root)
    return partner_rows(ch)


def run_event_payloads(spark: SparkSession, root: str) -> DataFrame:
    ch, sheets = _changes(spark, root)
    return event_payloads(ch, sheets)


def run_event_guest_lists(spark: SparkSession, root: str) -> DataFrame:
    ch, sheets = _changes(spark, root)
    return guest_lists(ch, sheets)


def run_calendar_outbox(spark: SparkSession, root: str) -> DataFrame:
    ch, sheets = _changes(spark, root)
    return calendar_outbox(event_actions(ch), event_payloads(ch, sheets))


def run_resource_alerts(spark: SparkSession, root: str) -> DataFrame:
    ch, sheets = _changes(spark, root)
    return resource_alerts(ch, sheets)


def run_outreach_activity_report(spark: SparkSession, root: str) -> DataFrame:
    return activity_report(changes(Tables(spark, root).form_submissions))
