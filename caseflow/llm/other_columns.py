"""Carry a table's other columns past an operator, and its verdicts back to the rows that they are about."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack(rows: DataFrame, *needed: str) -> DataFrame:
    """The ``needed`` columns, and all others as fields of ``_others``."""
    others = [F.col(f"`{c}`") for c in rows.columns if c not in needed]
    return rows.select(*needed, F.struct(*(others or [F.lit(0).alias("none")])).alias("_others"))


def unpack(packed: DataFrame, rows: DataFrame, needed: tuple[str, ...], *added: str) -> DataFrame:
    """The columns of ``rows`` in their order, then the ``added`` ones, which replace any of the same name."""
    taken = {c.lower() for c in added}
    own = [F.col(c) if c in needed else F.col("_others")[c].alias(c) for c in rows.columns if c.lower() not in taken]
    return packed.select(*own, *added)


def text_hash() -> Column:
    return F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))


def with_keys(docs: DataFrame, *more: str) -> DataFrame:
    """``docs`` with a ``doc_id`` that tells texts under one id apart: a struct of the id, the text's hash and the columns in ``more``."""
    return docs.withColumn("doc_id", F.struct("doc_id", text_hash().alias("text_hash"), *more))


def join_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join of ``docs`` with a ``doc_id`` column made by ``with_keys``; null ids match each other."""
    names = keys.schema["doc_id"].dataType.names
    keys = keys.select(*(F.col("doc_id")[n].alias(f"_key_{n}") for n in names))
    same = [(text_hash() if n == "text_hash" else F.col(n)).eqNullSafe(F.col(f"_key_{n}")) for n in names]
    return docs.join(keys, reduce(Column.__and__, same), how)
