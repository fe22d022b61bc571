"""Lookup sheets stored as ``sheet_rows(sheet, row_num, cells)``; row 1 holds the header."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cell(i: int) -> Column:
    """The i-th cell (0-based) of a sheet row, NULL when the row is short."""
    return F.get(F.col("cells"), i)


def sheet_table(sheet_rows: DataFrame, sheet: str, columns: Sequence[str | None]) -> DataFrame:
    """Data rows of one sheet with named columns taken by position.

    ``columns[i]`` names the i-th cell; ``None`` skips a position. Rows repeated in the
    store (same sheet and row number) are copies, so they collapse to one.
    """
    rows = (
        sheet_rows.filter((F.col("sheet") == sheet) & (F.col("row_num") > 1))
        .select("row_num", "cells")
        .dropDuplicates(["row_num"])
    )
    picked = [cell(i).alias(name) for i, name in enumerate(columns) if name is not None]
    return rows.select("row_num", *picked)


def conform_schema(df: DataFrame, columns: Sequence[str], keep_new: bool = False) -> DataFrame:
    """The requested columns in order, absent ones added as NULL text; ``keep_new`` also keeps
    columns that were not requested (after them)."""
    present = set(df.columns)
    cols = [F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in columns]
    if keep_new:
        cols += [F.col(c) for c in df.columns if c not in set(columns)]
    return df.select(*cols)
