"""Text cleaning and formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(c: Column) -> Column:
    """NULL or the empty string."""
    return c.isNull() | (c == "")


def is_populated(c: Column) -> Column:
    """Not NULL and not empty after trimming white space (tabs and line breaks included)."""
    return c.isNotNull() & (F.regexp_replace(c, r"^\s+|\s+$", "") != "")


def match_text(c: Column) -> Column:
    """Lower case without white space at either end, for comparing; NULL if nothing is left."""
    text = F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+\z", ""))
    return F.when(text != "", text)


def squish(c: Column) -> Column:
    """Runs of two or more white-space characters become one space, then trim the ends."""
    return F.regexp_replace(F.regexp_replace(c, r"\s{2,}", " "), r"^\s+|\s+$", "")


def normalize_yes_no(c: Column) -> Column:
    """Spaces removed and lower-cased; yes/y -> '1', no/n -> '2'; other text kept, NULL kept."""
    t = F.lower(F.regexp_replace(c, " ", ""))
    return F.when(t.isin("yes", "y"), F.lit("1")).when(t.isin("no", "n"), F.lit("2")).otherwise(t)


def decode_filename(c: Column) -> Column:
    """Percent-decode an uploaded file name; a literal '+' stays a plus."""
    return F.try_url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))


def tenths_percent(n: Column, d: Column) -> Column:
    """100 * n / d rounded half up to one decimal, with '%'; '-' when n is 0 or there is no data.

    Integer arithmetic, so 1 of 16 is exactly '6.3%' on every engine.
    """
    tenths = F.floor((F.lit(2000) * n + d) / (F.lit(2) * d)).cast("long")
    text = F.format_string("%d.%d%%", F.floor(tenths / 10).cast("long"), (tenths % 10).cast("long"))
    return F.when((n == 0) | n.isNull() | d.isNull() | (d == 0), F.lit("-")).otherwise(text)


def html_to_text(c: Column) -> Column:
    """Line breaks for ``<br>`` tags; other markup is left as it is."""
    return F.regexp_replace(c, r"(?i)<br\s*/?>", "\n")


def full_name(first: Column, last: Column) -> Column:
    """'First Last', skipping a missing part."""
    return F.concat_ws(" ", first, last)


def title_case(c: Column) -> Column:
    """Labels with each word capitalised ('EASTBANK' -> 'Eastbank')."""
    return F.initcap(F.lower(c))


def export_value(
    raw: Column, formatted: Column, na: str | None = "", nan: str | None = "", neg_inf: str | None = "", pos_inf: str | None = ""
) -> Column:
    """The formatted value, or a replacement for a missing, NaN or infinite raw value.

    ``None`` as a replacement keeps the formatted value for that case.
    """
    out = formatted
    as_double = raw.cast("double")
    for cond, label in (
        (raw.isNull(), na),
        (F.isnan(as_double), nan),
        (as_double == float("-inf"), neg_inf),
        (as_double == float("inf"), pos_inf),
    ):
        if label is not None:
            out = F.when(F.coalesce(cond, F.lit(False)), F.lit(label)).otherwise(out)
    return out
