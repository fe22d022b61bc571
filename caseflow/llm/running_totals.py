"""Running totals over large groups, without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.session import lineage_cut


def with_total_before(rows: DataFrame, slim: DataFrame, group: str, cell: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Add the sum of ``value`` over the rows of the same group that come earlier.

    Rows are in order of ``cell``, then of ``order``. The caller deals each group's rows to a
    bounded number of cells, numbered by an integer. Cells are summed first, so only one cell's
    rows must meet in a task. ``group`` and ``cell`` must not be null. ``slim`` holds the same
    rows with no more columns than these sums need.
    """
    cells = slim.groupBy(group, cell).agg(F.sum(value).alias("_own"))
    earlier = Window.partitionBy(group).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    cells = lineage_cut(cells.withColumn("_before", F.coalesce(F.sum("_own").over(earlier), F.lit(0))).drop("_own"))
    within = Window.partitionBy(group, cell).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum(value).over(within), F.lit(0))
    return rows.join(cells, [group, cell]).withColumn(name, (F.col("_before") + inside).cast("long")).drop("_before")
