"""Lookups against dimension tables: one value per key, joined without adding rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimensions at or under this many rows are shipped to every task; larger ones go
# through a shuffle join. Lookup sheets hold a few thousand rows at most.
BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after checking the dimension's row count against a bound.

    The count runs on the (already reduced) dimension; above the bound the plain
    DataFrame is returned and Spark plans a shuffle join (or AQE converts it at run time).
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def first_by_key(dim: DataFrame, key: str, values: Sequence[str], order: str | Column) -> DataFrame:
    """One row per key: the values of the key's first row by ``order``.

    A partial aggregation (``min`` of a struct) per key, so a key repeated many times
    is reduced map-side before the shuffle.
    """
    order_col = F.col(order) if isinstance(order, str) else order
    best = F.min(F.struct(order_col.alias("_o"), *[F.col(v) for v in values])).alias("_best")
    return dim.filter(F.col(key).isNotNull()).groupBy(key).agg(best).select(
        key, *[F.col(f"_best.{v}").alias(v) for v in values]
    )


def last_by_key(dim: DataFrame, key: str, values: Sequence[str], order: str | Column) -> DataFrame:
    """One row per key: the values of the key's last row by ``order`` (NULL values included)."""
    order_col = F.col(order) if isinstance(order, str) else order
    best = F.max(F.struct(order_col.alias("_o"), *[F.col(v) for v in values])).alias("_best")
    return dim.filter(F.col(key).isNotNull()).groupBy(key).agg(best).select(
        key, *[F.col(f"_best.{v}").alias(v) for v in values]
    )


def lookup_first(
    df: DataFrame,
    dim: DataFrame,
    left_key: str | Column,
    dim_key: str,
    values: Sequence[str],
    order: str | Column = "row_num",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Left lookup that never adds rows: each key takes its first dimension row by ``order``.

    Unmatched and NULL keys get NULL values. The reduced dimension is broadcast when its
    checked size allows.
    """
    reduced = first_by_key(dim, dim_key, values, order).withColumnRenamed(dim_key, "_lk")
    reduced = bounded_broadcast(reduced, max_rows)
    key_col = F.col(left_key) if isinstance(left_key, str) else left_key
    return df.join(reduced, key_col == F.col("_lk"), "left").drop("_lk")
