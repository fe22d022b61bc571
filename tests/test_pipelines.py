"""Pipelines on small built inputs (edge cases) and against brute-force replays of real tables."""

import datetime as dt

from pyspark.sql import functions as F

from caseflow.plans import dictionary, field_qc, intake, outreach, school

FORM_SCHEMA = (
    "submission_id long, form string, response_id string, submitted_at timestamp, respondent_email string, "
    "edit_url string, answers array<struct<question:string, answer:array<string>>>"
)
SHEET_SCHEMA = "sheet string, row_num long, cells array<string>"


def qa(**kw):
    return [(k.replace("_", " "), v if isinstance(v, list) else [v]) for k, v in kw.items()]


def sheet(name, rows):
    return [(name, i + 1, r) for i, r in enumerate(rows)]


def test_bulk_duplicates_pass_and_later_individual_is_refused(spark):
    # Made-up requesters and users for the test.
    t0 = dt.datetime(2021, 4, 5, 14, 0)
    subs = [
        (1, "account_request", "R1", t0, "req@example.org", None,
         [("Requester Email", ["req@example.org"]), ("Request Type", ["Add users in bulk"]), ("Upload", ["up%201.xlsx"])]),
        (2, "account_request", "R2", t0 + dt.timedelta(hours=1), "me@example.org", None,
         [("Requester First Name", ["Me"]), ("Requester Email", ["dup@example.org"]), ("Request Type", ["Add myself"])]),
        (3, "account_request", "R3", t0 + dt.timedelta(hours=2), "x@example.org", None,
         [("Requester Email", ["x@example.org"]), ("Request Type", ["Add another person"]), ("User Email", ["new@example.org"])]),
        (3, "account_request", "R3", t0 + dt.timedelta(hours=2), "x@example.org", None,
         [("Requester Email", ["x@example.org"]), ("Request Type", ["Add another person"]), ("User Email", ["new@example.org"])]),
    ]
    uploads = [(1, 1, "A", "One", "dup@example.org", "Org A"), (1, 2, "B", "Two", "dup@example.org", "Org A")]
    sheets = sheet("approved_orgs", [["Organization"], ["Org A"]]) + sheet("org_ids", [["Organization", "Org ID"], ["Org A", "O-1"], ["Org A", "O-2"]])
    req = intake.account_requests(spark.createDataFrame(subs, FORM_SCHEMA))
    run = intake.Intake(
        req,
        spark.createDataFrame(uploads, "submission_id long, seq long, first_name string, last_name string, email string, organization string"),
        spark.createDataFrame(sheets, SHEET_SCHEMA),
    )
    users = sorted(run.users().collect(), key=lambda r: r.uid)
    assert [(u.uid, u.submission_id, u.batch_id, u.org_id) for u in users] == [
        ("N-00001", 1, "B-0405-01", "O-1"),
        ("N-00002", 1, "B-0405-01", "O-1"),
        ("N-00003", 3, "B-0405-02", None),
    ]
    dup = run.duplicates().collect()
    assert [(d.submission_id, d.first_uid, d.matches, d.source_submission) for d in dup] == [(2, "N-00001", 2, 1)]
    log = {r.submission_id: r.outcome for r in run.log().collect()}
    assert log == {1: "accepted", 2: "duplicate", 3: "accepted"}
    assert [r.upload for r in req.filter("submission_id = 1").collect()] == ["up 1.xlsx"]


def _replay_intake(subs, uploads, passed):
    """Sequential replay: one submission at a time, as a single-threaded handler would."""
    users, refused, seen = [], [], {}
    for s in sorted(subs, key=lambda r: (r["submitted_at"], r["submission_id"])):
        if s["kind"] == "bulk":
            if s["submission_id"] in passed:
                for u in sorted(uploads.get(s["submission_id"], []), key=lambda u: u["seq"]):
                    users.append((s["submission_id"], u["email"]))
                    seen.setdefault(u["email"], []).append(len(users))
        elif s["kind"] in ("self", "other"):
            e = s["user_email"]
            if e is not None and e in seen:
                refused.append((s["submission_id"], f"N-{seen[e][0]:05d}", len(seen[e])))
            else:
                users.append((s["submission_id"], e))
                if e is not None:
                    seen.setdefault(e, []).append(len(users))
    return users, refused


def test_intake_matches_sequential_replay(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    from caseflow.sources.tables import Tables

    t = Tables(spark, root)
    req = intake.account_requests(t.form_submissions)
    run = intake.Intake(req, t.upload_rows, t.sheet_rows)
    passed = {r.submission_id for r in run.validation.filter("passed").collect()}
    uploads = {}
    for r in t.upload_rows.dropDuplicates(["submission_id", "seq"]).collect():
        uploads.setdefault(r.submission_id, []).append(r.asDict())
    users, refused = _replay_intake([r.asDict() for r in req.collect()], uploads, passed)
    got = sorted((r.uid, r.submission_id, r.email) for r in run.users().collect())
    assert got == [(f"N-{i + 1:05d}", s, e) for i, (s, e) in enumerate(users)]
    got_dup = sorted((r.submission_id, r.first_uid, r.matches) for r in run.duplicates().collect())
    assert got_dup == sorted(refused)


def _outreach_sub(sid, t, status, zip_label, partners):
    return (sid, "outreach_event", "resp-1", t, "host@example.org", "https://forms.example.org/edit/1",
            qa(Event_Status=status, ZIP_Code=zip_label, Community_Partners=partners, Event_Date="03-04",
               Start_Time="10:00", Duration="01:30:45", Event_Title="Fair"))


def test_event_lifecycle(spark):
    t = dt.datetime(2021, 3, 1, 12, 0)
    h = dt.timedelta(hours=1)
    subs = [
        _outreach_sub(1, t, "Active", "11201 - Westdale", ["P", "Q"]),
        _outreach_sub(2, t + h, "Active", "10001 - Eastbank", ["Q"]),
        _outreach_sub(3, t + 2 * h, "Canceled", "10001 - Eastbank", ["Q"]),
        _outreach_sub(4, t + 3 * h, "Active", "10001 - Eastbank", ["P"]),
        _outreach_sub(4, t + 3 * h, "Active", "10001 - Eastbank", ["P"]),
    ]
    ch = outreach.changes(spark.createDataFrame(subs, FORM_SCHEMA))
    acts = sorted(outreach.event_actions(ch).collect(), key=lambda r: r.seq)
    assert [(a.seq, a.action, a.prev_submission) for a in acts] == [(1, "insert", None), (2, "move", 1), (3, "delete", 2), (4, "insert", 3)]
    sheets = spark.createDataFrame(sheet("zip_colors", [["Area", "N", "ZIP (Sorted)", "Color"], ["Eastbank", "x", "10001 - Eastbank", "Red"]]), SHEET_SCHEMA)
    cur = outreach.current_events(ch, sheets).collect()
    assert [(c.borough, c.partners, c.n_changes, c.color_id) for c in cur] == [("Eastbank", ["P"], 4, 11)]
    # 10:00 New York (EST) is 15:00 UTC; seconds of the duration are ignored.
    assert (cur[0].start, cur[0].end) == ("2021-03-04T15:00:00.000Z", "2021-03-04T16:30:00.000Z")
    outbox = outreach.calendar_outbox(outreach.event_actions(ch), outreach.event_payloads(ch, sheets)).collect()
    moves = sorted((r.calendar, r.op, r.notify) for r in outbox if r.submission_id == 2)
    assert moves == [("Eastbank", "update", True), ("Westdale", "move", False), ("citywide", "update", False)]


def test_event_actions_match_replay(spark, data_dir):
    from caseflow.sources.tables import Tables

    ch = outreach.changes(Tables(spark, f"{data_dir}/sf0.001").form_submissions)
    rows = sorted(ch.collect(), key=lambda r: (r.response_id, r.submitted_at, r.submission_id))
    expected, state, prev = {}, {}, {}
    for r in rows:
        before = state.get(r.response_id, "none")
        active = r.status == "Active"
        if before == "none":
            act = "insert" if active else "marker"
        elif not active:
            act = "delete"
        else:
            act = "move" if r.borough != prev[r.response_id].borough else "update"
        expected[r.submission_id] = act
        state[r.response_id] = "active" if active else "none"
        prev[r.response_id] = r
    got = {r.submission_id: r.action for r in outreach.event_actions(ch).collect()}
    assert got == expected


def test_template_counts(spark):
    cases = spark.createDataFrame(
        [
            ("1", dt.datetime(2021, 3, 22, 10, 0), "A1", "Student"),
            ("2", dt.datetime(2021, 3, 22, 10, 0), "A1", "Student"),
            ("3", dt.datetime(2021, 3, 22, 11, 0), "C1", "Employee"),
            ("4", dt.datetime(2021, 3, 22, 15, 45, 1), "A1", "Student"),
            ("5", dt.datetime(2021, 3, 19, 15, 45, 0), "A1", "Student"),
            ("6", dt.datetime(2021, 3, 19, 15, 45, 1), "A1", "student"),
        ],
        "case_id string, reported_at timestamp_ntz, school_id string, person_type string",
    )
    sheets = spark.createDataFrame(
        sheet("school_codes", [["School ID", "State Code"], ["A1", "SA"], ["B1", "SB"], ["C1", "SC"], ["A1", "SX"]])
        + sheet("report_template", [["c1", "c2", "State Code"], ["x", "y", "SA"], ["x", "y", "SB"]]),
        SHEET_SCHEMA,
    )
    got = [(r.state_code, r.students, r.employees, r.report_date) for r in school.school_case_report(cases, sheets).collect()]
    assert got == [("SA", 2, 0, "03/22/21"), ("SB", 0, 0, "03/22/21")]


def test_snapshot_later_file_wins_with_nulls(spark):
    rows = spark.createDataFrame(
        [
            ("p2", dt.date(2021, 1, 2), 1, ["id", "status"], ["1", None]),
            ("p1", dt.date(2021, 1, 1), 1, ["id", "status"], ["1", "x"]),
            ("p1", dt.date(2021, 1, 1), 2, ["id", "status"], ["2", "y"]),
        ],
        "path string, file_date date, row_pos long, header array<string>, cells array<string>",
    )
    snap = {r.id: r.status for r in field_qc.snapshot(rows, ["id", "status"]).collect()}
    assert snap == {"1": None, "2": "y"}


def test_reconcile_fills_absent_side(spark):
    ext = spark.createDataFrame([("f", "Overall", 5), ("f", "Mar", 5)], "field_name string, period string, populated long")
    sql = spark.createDataFrame([("g", "Apr", 3)], "field_name string, period string, populated long")
    got = {(r.period, r.extract, r.sql, r.variance) for r in field_qc.reconcile(ext, sql, ["f"]).collect()}
    assert got == {("Overall", 5, 0, 5), ("Mar", 5, 0, 5), ("Apr", 0, 0, 0)}
    same = field_qc.reconcile(ext, ext, ["f"]).collect()
    assert all(r.variance == 0 for r in same)


def test_headings_carry_to_later_segments(spark):
    el = spark.createDataFrame(
        [
            (1, 0, "heading", "A", 1, 16.0, None),
            (1, 1, "rule", "", None, None, None),
            (1, 2, "paragraph", "k: 1\n*Note: x\nplain\nTime: 10:30", None, 11.0, None),
            (1, 3, "paragraph", "B: big", None, 14.0, None),
            (1, 4, "rule", "", None, None, None),
            (1, 5, "paragraph", "Feild Name: f", None, 11.0, None),
            (1, 6, "rule", "", None, None, None),
            (1, 7, "rule", "", None, None, None),
            (1, 8, "table", None, None, None, [["Object", "Field Name", "API Name", "Type"], ["O", "F"]]),
        ],
        "doc_id long, pos int, kind string, text string, heading_level int, font_size double, cells array<array<string>>",
    )
    sheets = spark.createDataFrame(sheet("key_aliases", [["Value", "Recode"], ["Feild Name", "Field Name"]]), SHEET_SCHEMA)
    segs = [(r.segment, r.heading, r.n_elements) for r in dictionary.document_segments(el).orderBy("segment").collect()]
    assert segs == [(1, "A", 2), (2, "B: big", 1), (4, "B: big", 1)]
    props = [(r.segment, r.key, r.value) for r in dictionary.segment_properties(el, sheets).orderBy("pos", "line").collect()]
    assert props == [(1, "k", "1"), (1, "Time", "10:30"), (2, "Field Name", "f")]
    dd = {r.segment: (r.field_name, r.api_name, r.extra) for r in dictionary.data_dictionary(el, sheets).collect()}
    assert dd == {1: (None, ".", {"k": "1", "Time": "10:30"}), 2: ("f", ".", {})}
    recs = [(r.row, r.object, r.field_name, r.api_name) for r in dictionary.table_records(el).collect()]
    assert recs == [(1, "O", "F", None)]


def test_html_elements_typed_and_ordered(spark):
    # A made-up page for the test: scripts and comments are dropped, blocks kept in order.
    html = (
        "<html><head><script>var t='<p>no</p>';</script><style>p{}</style></head><body>"
        "<h2 class='x'>Site Visit &amp; Referral</h2><!-- <p>hidden</p> -->"
        "<p>Field Name: Visit<br>Type: Date</p><hr/>"
        "<table><tr><th>Object</th><th>Field Name</th></tr><tr><td>Visit</td><td>When</td></tr></table>"
        "<ul><li>API Name: Visit__c</li></ul></body></html>"
    )
    pages = spark.createDataFrame([(7, "https://example.org/p", html)], "page_id long, url string, html string")
    got = [(r.pos, r.kind, r.text, r.heading_level, r.cells) for r in dictionary.html_elements(pages).orderBy("pos").collect()]
    assert got == [
        (0, "heading", "Site Visit & Referral", 2, None),
        (1, "paragraph", "Field Name: Visit\nType: Date", None, None),
        (2, "rule", "", None, None),
        (3, "table", None, None, [["Object", "Field Name"], ["Visit", "When"]]),
        (4, "list_item", "API Name: Visit__c", None, None),
    ]
