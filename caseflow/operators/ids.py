"""Gap-free, order-defined numbering that scales past one partition.

A global ``row_number()`` without a partition runs in a single task, and
``monotonically_increasing_id`` leaves gaps. Here rows are range-partitioned on the
total order (so even a heavily repeated leading key is split across tasks), sorted
within each partition, and tagged with their partition and local position. Partition
sizes are counted and turned into prefix offsets on a table with one row per partition
(its size is bounded by the partition count, so broadcasting it is safe). The tagged
rows are first written as a table in the cluster's checkpoint folder and read back: that
cuts the lineage in one pass (``DataFrame.checkpoint`` would compute the plan twice), and a
recomputation after a lost executor reads the same rows and yields the same numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from caseflow.session import lineage_cut

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's position in its low 33 bits


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def ordered_index(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str = "idx",
    partitions: int | None = None,
    running: str | Sequence[str] | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``, which must be a total order.

    With ``running`` (one or more integer columns), also add ``<name>_run`` (one column)
    or ``<name>_run_<column>`` (several): its sum over the rows up to and including this one, in
    ``order``. For a 0/1 flag that is how many rows have it set. Within a partition that is a running sum over a window
    per partition (partitions are balanced by the range split), offset by the flag totals
    of the partitions before it.
    """
    flags = [running] if isinstance(running, str) else list(running or [])
    spark = df.sparkSession
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    keys = _cols(order)
    tagged = lineage_cut(
        df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).withColumn("_mid", F.monotonically_increasing_id())
    )
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    sizes = tagged.groupBy(part.alias("_p")).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(F.col(f).cast("long")).alias(f"_f_{f}") for f in flags]
    )
    # One row per partition: the prefix offsets are computed on a table bounded by the partition count.
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_p",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_f_{f}").over(before), F.lit(0)).alias(f"_o_{f}") for f in flags],
    )
    out = tagged.join(F.broadcast(offsets), part == F.col("_p"), "inner")
    cols = [*df.columns, (F.col("_off") + local + 1).alias(name)]
    within = Window.partitionBy("_p").orderBy("_mid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for f in flags:
        label = f"{name}_run" if isinstance(running, str) else f"{name}_run_{f}"
        cols.append((F.col(f"_o_{f}") + F.sum(F.col(f).cast("long")).over(within)).alias(label))
    return out.select(*cols)


def rank_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    name: str = "rank",
    index_name: str = "_gidx",
    keep_index: bool = False,
) -> DataFrame:
    """Add ``name``: 1-based position within each key group by ``order`` (gap-free per group).

    Rows are numbered globally on (keys, order) and offset by each group's first position;
    the per-group minimum is a partial aggregation, so a hot group is never gathered in one
    task.
    """
    numbered = ordered_index(df, [*keys, *order], index_name)
    firsts = numbered.groupBy(*keys).agg(F.min(index_name).alias("_first"))
    firsts = firsts.withColumnsRenamed({k: f"_k_{k}" for k in keys})
    joined = numbered.join(firsts, [numbered[k].eqNullSafe(F.col(f"_k_{k}")) for k in keys], "inner")
    ranked = joined.withColumn(name, (F.col(index_name) - F.col("_first") + 1))
    cols = [*df.columns, name] + ([index_name] if keep_index else [])
    return ranked.select(*cols)


def previous_in_group(numbered: DataFrame, keys: Sequence[str], index_name: str, carry: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Attach columns of the previous row of the same key group, found by global index - 1.

    ``numbered`` must come from :func:`rank_within` with ``keep_index=True`` (or
    :func:`ordered_index` over keys then order). An equi-join on the unique index, so no
    group is gathered in one task.
    """
    prev = numbered.select(
        (F.col(index_name) + 1).alias("_next"),
        *[F.col(k).alias(f"_pk_{k}") for k in keys],
        *[F.col(c).alias(f"{prefix}{c}") for c in carry],
    )
    cond = [F.col(index_name) == F.col("_next")] + [F.col(k).eqNullSafe(F.col(f"_pk_{k}")) for k in keys]
    return numbered.join(prev, cond, "left").drop("_next", *[f"_pk_{k}" for k in keys])


def format_id(prefix: str, n: Column, width: int = 5) -> Column:
    """``prefix`` + number zero-padded to ``width`` digits (more digits when needed)."""
    return F.format_string(f"{prefix}%0{width}d", n.cast("long"))


def sequence_in_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], name: str, carry: Sequence[str], prefix: str = "prev_"
) -> DataFrame:
    """Position within each key group plus columns of the previous row of the group.

    The range-partitioned numbering and an equi-join on the index split a hot group.
    """
    numbered = rank_within(df, keys, order, name, index_name="_gidx", keep_index=True)
    return previous_in_group(numbered, keys, "_gidx", carry, prefix).drop("_gidx")


def rank_all(df: DataFrame, order: Sequence[str | Column], name: str = "rank") -> DataFrame:
    """1-based rank of every row of a (reduced) table by a total ``order``."""
    return ordered_index(df, order, name).withColumn(name, F.col(name).cast("int"))
