"""Column expressions on small hand-built rows, including odd ones (NULL, blank, out of range)."""

import datetime as dt

from pyspark.sql import functions as F

from caseflow.functions.dates import business_date, filename_date, local_wallclock, parse_slot
from caseflow.functions.text import decode_filename, is_populated, normalize_yes_no, squish, tenths_percent
from caseflow.operators.ids import format_id
from caseflow.plans.school import window_bounds


def col(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_monday_window_opens_friday():
    assert window_bounds("2021-03-22") == ("2021-03-19 15:45:00", "2021-03-22 15:45:00")
    assert window_bounds("2021-03-23") == ("2021-03-22 15:45:00", "2021-03-23 15:45:00")


def test_yes_no(spark):
    rows = [(" Y es",), ("N",), ("Not now",), (None,), ("n o",), ("STOP",)]
    got = col(spark, rows, "r string", normalize_yes_no(F.col("r")))
    assert got == ["1", "2", "notnow", None, "2", "stop"]


def test_decode_filename_keeps_plus(spark):
    got = col(spark, [("a+b%20c.xlsx",), (None,)], "f string", decode_filename(F.col("f")))
    assert got == ["a+b c.xlsx", None]


def test_filename_date(spark):
    rows = [("Aftercare SMS 3-7-2021.csv",), ("Aftercare SMS 03-07-2021.b1.csv",), ("Aftercare SMS x.csv",)]
    got = col(spark, rows, "f string", filename_date(F.col("f"), len("Aftercare SMS ")))
    assert got == [dt.date(2021, 3, 7), dt.date(2021, 3, 7), None]


def test_business_date_rolls_at_19(spark):
    # 18:59 and 19:00 New York time (EDT, UTC-4) on 2021-04-05.
    rows = [(dt.datetime(2021, 4, 5, 22, 59),), (dt.datetime(2021, 4, 5, 23, 0),)]
    df = spark.createDataFrame(rows, "t timestamp")
    got = [r[0] for r in df.select(business_date(F.col("t"))).collect()]
    assert got == [dt.date(2021, 4, 5), dt.date(2021, 4, 6)]


def test_local_wallclock_is_session_zone_independent(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 1, 15, 12, 0),)], "t timestamp")
    before = df.select(local_wallclock(F.col("t"))).collect()[0][0]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df2 = spark.createDataFrame([(1610712000,)], "s long").select(F.timestamp_seconds("s").alias("t"))
        after = df2.select(local_wallclock(F.col("t"))).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after == dt.datetime(2021, 1, 15, 7, 0)


def test_parse_slot(spark):
    rows = [("Mon 3/22/21 3:00 PM",), ("Tue 3/23/21 10:00 AM",), ("someday",), (None,), ("Wed 2/30/21 3:00 PM",)]
    got = col(spark, rows, "s string", parse_slot(F.col("s")))
    assert got == [dt.datetime(2021, 3, 22, 15, 0), dt.datetime(2021, 3, 23, 10, 0), None, None, None]


def test_percent_rounds_half_up(spark):
    rows = [(1, 16), (0, 16), (1, 3), (2, 3), (16, 16)]
    got = col(spark, rows, "n long, d long", tenths_percent(F.col("n"), F.col("d")))
    assert got == ["6.3%", "-", "33.3%", "66.7%", "100.0%"]


def test_ids_widen_past_five_digits(spark):
    got = col(spark, [(99999,), (100000,), (1,)], "n long", format_id("N-", F.col("n")))
    assert got == ["N-99999", "N-100000", "N-00001"]


def test_squish_and_populated(spark):
    rows = [("  Ann   Lee ",), ("a\tb",), ("\t",), ("",), (None,)]
    assert col(spark, rows, "s string", squish(F.col("s"))) == ["Ann Lee", "a\tb", "", "", None]
    assert col(spark, rows, "s string", is_populated(F.col("s"))) == [True, True, False, False, False]


def test_report_day_folds_weekends_into_monday(spark):
    from caseflow.plans.school import report_day_of

    rows = [
        (dt.datetime(2021, 3, 19, 15, 45, 0),),
        (dt.datetime(2021, 3, 19, 15, 45, 1),),
        (dt.datetime(2021, 3, 21, 9, 0, 0),),
        (dt.datetime(2021, 3, 22, 15, 45, 0),),
        (dt.datetime(2021, 3, 22, 15, 45, 1),),
    ]
    got = col(spark, rows, "t timestamp_ntz", report_day_of(F.col("t")))
    assert got == [dt.date(2021, 3, 19), dt.date(2021, 3, 22), dt.date(2021, 3, 22), dt.date(2021, 3, 22), dt.date(2021, 3, 23)]


def test_event_year_is_inferred_from_the_submission(spark):
    from caseflow.plans.outreach import event_times

    # (event month-day, submission instant): December submission for January is next year.
    rows = [("01-15", dt.datetime(2021, 12, 10, 17, 0)), ("03-15", dt.datetime(2021, 3, 2, 17, 0)), ("04-15", dt.datetime(2021, 3, 2, 17, 0))]
    df = spark.createDataFrame(rows, "event_date string, submitted_at timestamp").withColumns(
        {"start_time": F.lit("10:00"), "duration": F.lit("00:30")}
    )
    got = [r.start[:10] for r in event_times(df).collect()]
    assert got == ["2022-01-15", "2021-03-15", "2021-04-15"]


def test_display_strings_and_export_values(spark):
    from caseflow.functions.text import export_value, full_name, title_case

    rows = [("Ann", "Lee", "EASTBANK", 6.26), (None, "Kim", "mid city", None), ("Bo", None, None, float("nan"))]
    df = spark.createDataFrame(rows, "f string, l string, b string, v double")
    got = df.select(
        full_name(F.col("f"), F.col("l")).alias("n"),
        title_case(F.col("b")).alias("t"),
        export_value(F.col("v"), F.format_number(F.col("v"), 1), na="-", nan="n/a").alias("e"),
    ).collect()
    assert [tuple(r) for r in got] == [("Ann Lee", "Eastbank", "6.3"), ("Kim", "Mid City", "-"), ("Bo", None, "n/a")]
    inf = spark.createDataFrame([(float("inf"),), (float("-inf"),)], "v double")
    assert [r[0] for r in inf.select(export_value(F.col("v"), F.lit("x"), neg_inf="-Inf", pos_inf="Inf")).collect()] == ["Inf", "-Inf"]
