"""Numbering and segments over range partitions equal plain windows and a plain reading of the rows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from caseflow.operators.ids import ordered_index, rank_within, sequence_in_group
from caseflow.plans import dictionary, outreach
from caseflow.sources.tables import Tables


def collect(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def segments_by_reading(elements):
    """Go through each document from top to bottom."""
    rows = {(r.doc_id, r.pos): r for r in elements.collect()}
    found, doc, segment, heading, opening = {}, None, 0, None, None
    for (doc_id, pos), r in sorted(rows.items()):
        if doc_id != doc:
            doc, segment, heading, opening = doc_id, 0, None, None
        text = (r.text or "").strip()
        if r.kind == "rule":
            segment, opening = segment + 1, heading
        elif segment:
            found.setdefault((doc_id, segment), [opening, pos, pos, 0])
            found[doc_id, segment][2] = pos
            found[doc_id, segment][3] += 1
        if (r.kind == "heading" and r.heading_level == 1) or ((r.font_size or 0) > 12 and text):
            heading = None if r.text is None else text
    return sorted((*key, *values) for key, values in found.items())


def test_document_segments_equal_a_plain_reading(spark, data_dir):
    el = Tables(spark, f"{data_dir}/sf0.001").doc_elements
    cols = ["doc_id", "segment", "heading", "first_pos", "last_pos", "n_elements"]
    assert sorted(collect(dictionary.document_segments(el), cols), key=str) == sorted(segments_by_reading(el), key=str)


def test_a_heading_without_text_is_still_the_last_heading(spark):
    rows = [(1, 1, "heading", "Old", 1), (1, 2, "heading", None, 1), (1, 3, "rule", None, None), (1, 4, "paragraph", "a: b", None)]
    el = spark.createDataFrame(rows, "doc_id long, pos int, kind string, text string, heading_level int").withColumn("font_size", F.lit(None).cast("double"))
    assert [r.heading for r in dictionary.document_segments(el).collect()] == [None]


def test_event_sequence_equals_windows(spark, data_dir):
    ch = outreach.changes(Tables(spark, f"{data_dir}/sf0.001").form_submissions).select("response_id", "submitted_at", "submission_id")
    w = Window.partitionBy("response_id").orderBy("submitted_at", "submission_id")
    by_window = ch.withColumn("seq", F.row_number().over(w)).withColumn("prev_submission_id", F.lag("submission_id").over(w))
    cols = ["submission_id", "seq", "prev_submission_id"]
    got = sequence_in_group(ch, ["response_id"], ["submitted_at", "submission_id"], "seq", ["submission_id"])
    assert sorted(collect(got, cols), key=str) == sorted(collect(by_window, cols), key=str)


def test_rank_within_equals_window(spark):
    rows = [("hot" if i % 3 else f"k{i % 7}", i % 11, i) for i in range(600)]
    df = spark.createDataFrame(rows, "k string, t int, id int")
    by_window = df.withColumn("r", F.row_number().over(Window.partitionBy("k").orderBy("t", "id")))
    assert collect(rank_within(df, ["k"], ["t", "id"], "r"), ["id", "r"]) == collect(by_window, ["id", "r"])


def test_ordered_index_equals_window(spark):
    rows = [(i % 4, (i * 7) % 13, i, i % 2) for i in range(900)]
    df = spark.createDataFrame(rows, "a int, b int, id int, f int")
    w = Window.orderBy("a", "b", "id")
    by_window = df.withColumn("i", F.row_number().over(w)).withColumn("i_run", F.sum("f").over(w))
    cols = ["a", "b", "id", "i", "i_run"]
    assert collect(ordered_index(df, ["a", "b", "id"], "i", running="f"), cols) == collect(by_window, cols)


def test_ordered_index_of_no_rows(spark):
    df = spark.createDataFrame([], "a int, f int")
    assert ordered_index(df, ["a"], "i", running="f").collect() == []
