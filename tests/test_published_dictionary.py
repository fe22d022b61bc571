"""The dictionary of web pages: markup with left-out end tags, and the whole job against a plain reading."""

import re

import pytest
from pyspark.sql import functions as F

from caseflow.plans import dictionary
from caseflow.sources.pages import read_page


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p>a<p>b <b>c</b>\n d<hr>e", [("paragraph", "a"), ("paragraph", "b c d"), ("rule", ""), ("paragraph", "e")]),
        ("<UL><LI>x: 1<LI>y<BR>z</UL>", [("list_item", "x: 1"), ("list_item", "y\nz")]),
        ("<li><p>a<li>b<ul><li>c</ul>", [("paragraph", "a"), ("list_item", "b"), ("list_item", "c")]),
        ("<div>K: v<br> L: &lt;w&gt;</div>tail", [("paragraph", "K: v\nL: <w>"), ("paragraph", "tail")]),
        ("<!-- <hr> --><script>'<hr>'</script></p><p> </p>", []),
        ("<h2>T <i>o</i><hr/>", [("heading", "T o"), ("rule", "")]),
        ("", []),
        (None, []),
    ],
)
def test_blocks_of_a_page(html, expected):
    assert [e[:2] for e in read_page(html)] == expected


def test_cells_without_end_tags():
    (table, after) = read_page("<table><tr><th>A<th>B<tr><td>1<td>2 <i>k</i><table><tr><td>in</table>more<tbody><tr><td></table>after")
    assert table[4] == [["A", "B"], ["1", "2 k\nin\nmore"], [""]]
    assert after[:2] == ("paragraph", "after")


def test_font_size_comes_from_the_tags_around():
    html = "<div style='font-size: 16px'>a<p style='color:red;FONT-SIZE:150%'>b<p><span style='font-size:14pt'>c</span></div>d"
    assert [e[3] for e in read_page(html)] == [12.0, 18.0, 14.0, None]


def test_published_dictionary_equals_a_plain_reading(spark, data_dir):
    """Split each page's source at its rules and read the pieces with regular expressions."""
    root = f"{data_dir}/sf0.01"
    pages = spark.read.parquet(f"{root}/dictionary_pages.parquet")
    aliases = {r.cells[0]: r.cells[1] for r in spark.read.parquet(f"{root}/sheet_rows.parquet").filter("sheet = 'key_aliases'").collect()}
    expected, lines = {}, 0
    for page in pages.collect():
        html = re.sub(r"(?is)<!--.*?-->|<script>.*?</script>|<style>.*?</style>|<title>.*?</title>", "", page.html)
        lines += html.count("Field Name:")
        for k, part in enumerate(re.split(r"(?i)<hr\b[^>]*>", html)[1:], 1):
            if "<table" in part.lower():
                cells = [[re.sub("<[^>]*>", "", c).strip() for c in re.findall(r"(?is)<td[^>]*>(.*?)</td>", r)] for r in re.findall(r"(?is)<tr>(.*?)</tr>", part)[1:]]
                expected |= {(page.page_id, k, n): tuple((*c, None, None, None, None)[:4]) for n, c in enumerate(cells, 1)}
                continue
            part = re.sub(r"(?is)<h[12]>.*?</h[12]>|<p [^>]*font-size.*?(?=</p|<p|<div|<ul|\Z)", "", part)
            for entity, letter in (("&lt;", "\0"), ("&eacute;", "é"), ("&amp;", "&")):
                part = part.replace(entity, letter)
            text = re.sub("<[^>]*>", "", re.sub(r"(?i)</?(p|li|ul|div|br)\b[^>]*>", "\1", part)).replace("\0", "<")
            pairs = [" ".join(x.split()).partition(":") for x in text.split("\1") if ":" in x and not x.strip().startswith("*")]
            found = {aliases.get(key.strip(), key.strip()): value.strip() for key, _, value in pairs}
            if text.strip("\1 \n"):
                expected[page.page_id, k, 0] = (found.get("Object"), found.get("Field Name"), found.get("API Name", "."), found.get("Type"))
    got = dictionary.run_published_dictionary(spark, root)
    rows = {(r.page_id, r.segment, r.row): (r.object, r.field_name, r.api_name, r.field_type) for r in got.collect()}
    headings_only = {k for k in rows if k not in expected}  # a heading before the next rule is text too
    assert {k: rows[k] for k in headings_only if rows[k] != (None, None, ".", None)} == {}
    assert {k: v for k, v in rows.items() if k in expected} == expected
    assert got.filter((F.col("row") == 0) & F.col("field_name").isNotNull()).count() == lines
