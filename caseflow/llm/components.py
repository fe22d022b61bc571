"""Connected components of a link table, by joins and grouped minima."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.session import lineage_cut, ship_package

#: Links that a task connects with each other at once.
LINKS_AT_ONCE = 1 << 20


def components(links: DataFrame) -> DataFrame:
    """Give each linked node the smallest node that it can reach.

    ``links`` has columns ``a`` and ``b``. Returns ``node`` and ``root``, a row for each node
    that is linked with another and isn't the smallest of its component itself. In each pass,
    tasks first connect the links that they hold. Links are written as they come, so those made
    together are connected together, and small files share a task. Then each node is hung on the
    smallest node two steps below it, and so are the other nodes there, until all components are
    stars; the number of passes grows with the logarithm of the longest chain. Links to
    oneself, repeated links and nulls have no effect.
    """
    ship_package(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    edges = lineage_cut(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), (a != b).alias("apart")).where("apart").select("a", "b"))
    kind = edges.schema["a"].dataType.simpleString()
    while True:
        stars = lineage_cut(edges.mapInArrow(_connect, f"a {kind}, b {kind}"))
        ends = stars.select(F.col("a").alias("node"), F.col("b").alias("below")).union(stars.select("b", F.lit(None)))
        ends = ends.groupBy("node").agg(F.min("below").alias("low"), F.max("below").alias("high"), (F.count("*") > F.count("below")).alias("inner"))
        unsettled = lineage_cut(ends.where("low < high or inner and low is not null"))
        if unsettled.isEmpty():
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).distinct()
        # A node has at most one link down for each time that a task connected links, so the sets stay small.
        lower = unsettled.where("inner").select(F.col("node").alias("b"), "low")
        hung = stars.join(lower, "b", "left").groupBy("a").agg(F.collect_set(F.coalesce("low", "b")).alias("below"))
        hung = hung.select(F.explode(F.array_append("below", F.col("a"))).alias("a"), F.array_min("below").alias("b"))
        edges = lineage_cut(hung.where("a > b"))


def _connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace links by as few that connect the same nodes: each node's to the smallest one that it reaches."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= LINKS_AT_ONCE:
            yield _stars(held)
            held, size = [], 0
    if size:
        yield _stars(held)


def _stars(held: list[pa.RecordBatch]) -> pa.RecordBatch:
    links = pa.Table.from_batches(held)
    nodes, ends = np.unique(np.concatenate([links.column(c).to_numpy() for c in "ab"]), return_inverse=True)
    a, b = ends.reshape(2, -1)
    root, before = np.arange(len(nodes)), None
    while before is None or (root != before).any():
        before, low = root.copy(), np.minimum(root[a], root[b])
        for end in (a, b):
            np.minimum.at(root, root[end], low)
            np.minimum.at(root, end, low)
        root = root[root]
    hung = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.RecordBatch.from_arrays([pa.array(nodes[hung]), pa.array(nodes[root[hung]])], ["a", "b"])
