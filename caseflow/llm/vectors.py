"""Tables of vectors for operators that compare them in numpy, block by block."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of a block, and queries that meet it in one task. Two such blocks bound a task's memory.
BLOCK_ROWS = 4096


def usable(vectors: DataFrame, *columns: str) -> DataFrame:
    """``vec_id``, ``embedding`` and ``columns`` of the rows whose vector can be compared.

    Left out are vectors that are null or hold a null or non-finite component, and those whose
    length isn't the most frequent one (of equally frequent ones the shortest).
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = vectors.select("vec_id", "embedding", *columns).where(F.col("embedding").isNotNull()).where(~odd)
    lengths = whole.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length")
    usual = lengths.first()
    return whole.where(F.size("embedding") == (usual.length if usual else 0))


def parts_for(rows: int) -> int:
    """Blocks into which so many rows are dealt."""
    return max(1, -(-rows // BLOCK_ROWS))


def part_of(parts: int | Column) -> Column:
    """The block of a row, by its id."""
    return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as rows of a matrix, in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1 if len(values) else 0)
