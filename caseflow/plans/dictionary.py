"""Data dictionary from semi-structured documents.

A dictionary document is a sequence of elements (headings, paragraphs, list items,
tables, horizontal rules). Rules split it into segments, one per field; each segment
takes the heading in force at its opening rule. Paragraph lines of the form
``Key: value`` become properties (misspelt keys corrected from an alias sheet), which
are pivoted into one wide row per segment; embedded tables yield one field record per
row. The property catalog lists every property name found, base ones first.

Web pages can feed the same job: :func:`~caseflow.sources.pages.html_elements` turns raw HTML
into the same element table, and :func:`published_dictionary` makes one dictionary of it.

Element order only matters within a document. The sequence steps (segment numbers, the
heading carried forward) use windows per document when every document fits one task, and
otherwise running counts over a range-partitioned numbering, so no document has to fit in
one task. Everything else is row-local or a per-key aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.operators.ids import ordered_index, rank_all
from caseflow.operators.lookup import bounded_broadcast, first_by_key
from caseflow.session import lineage_cut, temporary_tables
from caseflow.sources.pages import html_elements
from caseflow.sources.sheets import sheet_table
from caseflow.sources.tables import Tables

# Properties every dictionary row reports, in catalog order.
BASE_PROPERTIES = ("Heading", "API Name", "Field Name", "Type", "Object", "Notes")
# Keys that become their own dictionary columns: key -> column.
DICTIONARY_COLUMNS = {
    "Field Name": "field_name",
    "API Name": "api_name",
    "Type": "field_type",
    "Object": "object",
    "Description": "description",
    "Notes": "notes",
}
ABSENT_API_NAME = "."
HEADING_FONT_SIZE = 12.0


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_heading(kind: Column, level: Column, font_size: Column, text: Column) -> Column:
    """A level-1 heading, or any element set in a font above 12 pt with text."""
    styled = (kind == "heading") & (level == 1)
    large = (font_size > HEADING_FONT_SIZE) & text.isNotNull() & (_trim(text) != "")
    return F.coalesce(styled, F.lit(False)) | F.coalesce(large, F.lit(False))


def elements_in_segments(elements: DataFrame) -> DataFrame:
    """Every element with its segment number (rules counted so far) and the segment's heading.

    Segment k holds the elements after the k-th rule; elements before the first rule have
    segment 0. ``seg_heading`` is the text of the last heading before the segment's opening
    rule, NULL if that heading has none. Elements are numbered over (doc_id, pos) with running counts of rules and headings
    (:func:`ordered_index`), so a very long document is split across tasks. A document's
    counts start from its first element's; the heading at a rule is the heading whose
    running number equals the rule's, found by an equi-join.
    """
    e = elements.dropDuplicates(["doc_id", "pos"]).withColumns(
        {
            "_is_rule": F.col("kind") == "rule",
            "_rule": (F.col("kind") == "rule").cast("int"),
            "_head": is_heading(F.col("kind"), F.col("heading_level"), F.col("font_size"), F.col("text")).cast("int"),
        }
    )
    n = ordered_index(e, ["doc_id", "pos"], "_i", running=["_rule", "_head"])
    base = n.groupBy(F.col("doc_id").alias("_d")).agg(
        F.min_by(F.struct((F.col("_i_run__rule") - F.col("_rule")).alias("r"), (F.col("_i_run__head") - F.col("_head")).alias("h")), F.col("_i")).alias("_b")
    )
    counted = n.join(base, F.col("doc_id") == F.col("_d")).withColumns(
        {
            "segment": (F.col("_i_run__rule") - F.col("_b.r")).cast("int"),
            "_heads": F.col("_i_run__head") - F.col("_b.h"),
        }
    )
    headings = counted.filter(F.col("_head") == 1).select(
        F.col("doc_id").alias("_hd"), F.col("_heads").alias("_hn"), _trim(F.col("text")).alias("_htext")
    )
    opening = (
        counted.filter("_is_rule")
        .select(F.col("doc_id").alias("_rd"), F.col("segment").alias("_rs"), F.col("_heads").alias("_rh"))
        .join(headings, (F.col("_rd") == F.col("_hd")) & (F.col("_rh") == F.col("_hn")), "left")
        .select("_rd", "_rs", F.col("_htext").alias("seg_heading"))
    )
    out = counted.join(opening, (F.col("doc_id") == F.col("_rd")) & (F.col("segment") == F.col("_rs")), "left")
    return out.select(*elements.columns, "segment", "_is_rule", "seg_heading")


def document_segments(elements: DataFrame, tagged: DataFrame | None = None) -> DataFrame:
    """One row per non-empty segment: doc_id, segment, heading, first/last position, size."""
    tagged = tagged if tagged is not None else elements_in_segments(elements)
    members = tagged.filter(~F.col("_is_rule") & (F.col("segment") > 0))
    return members.groupBy("doc_id", "segment").agg(
        F.first("seg_heading").alias("heading"),
        F.min("pos").cast("int").alias("first_pos"),
        F.max("pos").cast("int").alias("last_pos"),
        F.count(F.lit(1)).cast("int").alias("n_elements"),
        F.bool_or(F.col("kind") != "table").alias("_has_text"),
    )


def key_aliases(sheet_rows: DataFrame) -> DataFrame:
    aliases = sheet_table(sheet_rows, "key_aliases", ["value", "recode"])
    return bounded_broadcast(first_by_key(aliases, "value", ["recode"], "row_num"))


def segment_properties(elements: DataFrame, sheet_rows: DataFrame, tagged: DataFrame | None = None) -> DataFrame:
    """Key/value pairs of the paragraph and list-item lines of each segment, keys canonicalised.

    Elements that count as headings (a large font) are not parsed.
    """
    heading = is_heading(F.col("kind"), F.col("heading_level"), F.col("font_size"), F.col("text"))
    tagged = (tagged if tagged is not None else elements_in_segments(elements)).filter(
        (F.col("segment") > 0) & F.col("kind").isin("paragraph", "list_item") & F.col("text").isNotNull() & ~heading
    )
    lines = tagged.select(
        "doc_id", "segment", "pos", F.posexplode(F.split("text", r"\r\n|\r|\n")).alias("_l", "raw")
    ).withColumn("line", (F.col("_l") + 1).cast("int"))
    t = _trim(F.col("raw"))
    pairs = lines.filter(t.contains(":") & ~t.startswith("*")).select(
        "doc_id", "segment", "pos", "line",
        _trim(F.substring_index(t, ":", 1)).alias("key"),
        _trim(F.regexp_replace(t, r"^[^:]*:", "")).alias("value"),
    )
    aliases = key_aliases(sheet_rows).withColumnRenamed("value", "_alias")
    fixed = pairs.join(aliases, F.col("key") == F.col("_alias"), "left")
    return fixed.select(
        "doc_id", "segment", F.col("pos").cast("int").alias("pos"), "line",
        F.coalesce(F.col("recode"), F.col("key")).alias("key"), "value",
    )


def property_catalog(props: DataFrame, base=BASE_PROPERTIES) -> DataFrame:
    """Base properties in order, then every other key by first occurrence (doc_id, pos, line).

    Ranking runs over the distinct keys only, a table bounded by the vocabulary of keys.
    """
    spark = props.sparkSession
    firsts = (
        props.filter(~F.col("key").isin(*base))
        .groupBy("key")
        .agg(F.min(F.struct("doc_id", "pos", "line")).alias("_first"))
    )
    ranked = rank_all(firsts, ["_first", "key"], "_r")
    found = ranked.select((F.col("_r") + len(base)).cast("int").alias("rank"), F.col("key").alias("property"))
    fixed = spark.createDataFrame([(i + 1, p) for i, p in enumerate(base)], "rank int, property string")
    return fixed.unionByName(found)


def table_records(elements: DataFrame) -> DataFrame:
    """One record per row after the header of each table inside a segment."""
    return _table_rows(elements_in_segments(elements)).drop("segment")


def _table_rows(tagged: DataFrame) -> DataFrame:
    tables = tagged.filter((F.col("kind") == "table") & (F.col("segment") > 0))
    rows = tables.select("doc_id", "segment", "pos", F.col("seg_heading").alias("heading"), F.posexplode("cells").alias("_r", "row_cells"))
    return rows.filter(F.col("_r") > 0).select(
        "doc_id",
        F.col("segment").cast("int").alias("segment"),
        F.col("pos").cast("int").alias("pos"),
        F.col("_r").cast("int").alias("row"),
        "heading",
        *[F.get(F.col("row_cells"), i).alias(name) for i, name in enumerate(["object", "field_name", "api_name", "field_type"])],
    )


def data_dictionary(elements: DataFrame, sheet_rows: DataFrame, tagged: DataFrame | None = None) -> DataFrame:
    """One wide row per segment with text: named properties as columns, the rest in ``extra``.

    The last value of a key in element order wins. Segments holding only tables give no
    row (their records are :func:`table_records`); a segment with prose but no pairs does.
    """
    tagged = tagged if tagged is not None else elements_in_segments(elements)
    segs = document_segments(elements, tagged).filter("_has_text").select("doc_id", "segment", "heading")
    props = segment_properties(elements, sheet_rows, tagged)
    last = props.groupBy("doc_id", "segment", "key").agg(F.max_by("value", F.struct("pos", "line")).alias("value"))
    per_seg = last.groupBy("doc_id", "segment").agg(F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("_m"))
    named = list(DICTIONARY_COLUMNS)
    out = segs.join(per_seg, ["doc_id", "segment"], "left")
    m = F.coalesce(F.col("_m"), F.create_map().cast("map<string,string>"))
    cols = {col: F.try_element_at(m, F.lit(key)) for key, col in DICTIONARY_COLUMNS.items()}
    cols["api_name"] = F.coalesce(cols["api_name"], F.lit(ABSENT_API_NAME))
    extra = F.map_filter(m, lambda k, v: ~k.isin(*named))
    return out.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("segment").cast("int").alias("segment"),
        "heading",
        *[cols[c].alias(c) for c in ["field_name", "api_name", "field_type", "object", "description", "notes"]],
        extra.alias("extra"),
    )


def published_dictionary(pages: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """The field dictionary of published web pages: one row per field, told in text or listed in a table.

    A segment with tables gives a row for each of their rows after the header, numbered through the
    segment; other text in it is ignored. Any other segment gives one row, numbered 0, with the
    columns of :func:`data_dictionary`.
    """
    elements = lineage_cut(html_elements(pages))
    tagged = lineage_cut(elements_in_segments(elements))
    tables = tagged.filter(F.col("kind") == "table").select("doc_id", "segment").distinct()
    told = data_dictionary(elements, sheet_rows, tagged).join(tables, ["doc_id", "segment"], "left_anti")
    in_page = Window.partitionBy("doc_id", "segment").orderBy("pos", "row")  # a page is one row of the input
    listed = _table_rows(tagged).withColumn("row", F.row_number().over(in_page))
    nothing = F.lit(None).cast("string")
    listed = listed.withColumns({"description": nothing, "notes": nothing, "extra": F.create_map().cast("map<string,string>")})
    columns = ["segment", "row", "heading", "object", "field_name", "api_name", "field_type", "description", "notes", "extra"]
    return told.withColumn("row", F.lit(0)).unionByName(listed.drop("pos")).select(F.col("doc_id").alias("page_id"), *columns)


def write_dictionary(dictionary: DataFrame, catalog: DataFrame, records: DataFrame, out_dir: str) -> None:
    dictionary.write.mode("overwrite").parquet(f"{out_dir}/dictionary")
    catalog.coalesce(1).write.mode("overwrite").option("header", True).csv(f"{out_dir}/properties")
    records.write.mode("overwrite").parquet(f"{out_dir}/table_records")


# ---------------------------------------------------------------------------
# Jobs over a table folder.


def run_document_segments(spark: SparkSession, root: str) -> DataFrame:
    return document_segments(Tables(spark, root).doc_elements).drop("_has_text")


def run_segment_properties(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return segment_properties(t.doc_elements, t.sheet_rows)


def run_property_catalog(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return property_catalog(segment_properties(t.doc_elements, t.sheet_rows))


def run_dictionary_table_records(spark: SparkSession, root: str) -> DataFrame:
    return table_records(Tables(spark, root).doc_elements)


def run_data_dictionary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return data_dictionary(t.doc_elements, t.sheet_rows)


def run_html_page_elements(spark: SparkSession, root: str) -> DataFrame:
    return html_elements(Tables(spark, root).pages)


def run_published_dictionary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return published_dictionary(t.dictionary_pages, t.sheet_rows)


def write_published_dictionary(spark: SparkSession, root: str, out_dir: str) -> None:
    """Write the dictionary of the published pages as a table, in place of the last one."""
    with temporary_tables():
        run_published_dictionary(spark, root).write.mode("overwrite").parquet(f"{out_dir}/published_dictionary")
