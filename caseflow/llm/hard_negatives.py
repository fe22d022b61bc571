"""Hard negatives for contrastive training: rows of other labels that score close below an anchor's positives.

Anchors meet all rows in blocks. A first pass finds each anchor's positives. In the second one,
each block only passes on the few rows that can be among the first below a positive. Their scores
are packed into (anchor, descending score, id) keys for a secondary sort: the shuffle brings an
anchor's rows to one task in this order, and an iterator opens a window at each positive and gives
out the negatives that fall into it. It holds no more than the open windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.vectors import matrix, part_of, parts_for, usable
from caseflow.session import lineage_cut, ship_package

#: Scores are products of whole numbers, for which components are multiplied by this and rounded down.
SCALE = 256
#: Negatives score from 50 % to 95 % of their positive.
LOW, HIGH = 50, 95
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3) -> DataFrame:
    """The first ``negatives`` rows of other labels below each of an anchor's first ``positives`` rows of its own.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; others are ignored. ``anchors`` tells
    which rows are anchors. Rows come in order of their score, the inner product with the anchor, and of
    ``vec_id`` where scores tie. A negative has ``LOW`` to ``HIGH`` percent of its positive's score.

    Rows without an id or label, and vectors that are null, of unusual length or hold a null or
    non-finite component take no part. Rows that share the anchor's id are never its positives or
    negatives; if several of them are anchors, the one with the smallest vector counts. Scores are exact up to 2**50; components that could exceed this are held at the limit
    (about 16,000 for 64 dimensions). An anchor without positives or negatives has no rows.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id`` and both scores.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    known = vectors.where("vec_id is not null and label is not null").withColumn("asks", F.coalesce(anchors, F.lit(False)))
    rows = lineage_cut(usable(known, "label", "asks"))
    asking = rows.where("asks").groupBy("vec_id").agg(F.min(F.struct("embedding", "label")).alias("own")).select("vec_id", "own.*", F.lit(True).alias("asks"))
    counts = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, chunks = (parts_for(n) for n in counts)

    def met(asking: DataFrame, find: Callable[[pa.Table], pa.Table]) -> DataFrame:
        """What ``find`` gives for each block of rows and chunk of anchors."""
        ask = asking.withColumn("chunk", part_of(chunks)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        all_rows = rows.withColumn("asks", F.lit(False)).withColumn("block", part_of(blocks)).withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
        both = ask.unionByName(all_rows, allowMissingColumns=True)
        return both.groupBy("block", "chunk").applyInArrow(find, "anchor_id long, score long, vec_id long")

    near = met(asking, lambda tile: _positives(tile, positives))
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("low"), "vec_id"))), 1, positives)
    near = lineage_cut(near.groupBy("anchor_id").agg(best.alias("best")))
    windows = asking.join(near, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id").withColumn("scores", F.expr("transform(best, p -> -p.low)"))
    below = met(windows.drop("best"), lambda tile: _below(tile, negatives))

    opened = near.select("anchor_id", F.inline("best")).select("anchor_id", "low", F.lit(0), "vec_id")
    keys = opened.union(below.select("anchor_id", -F.col("score"), F.lit(1), "vec_id"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # At equal scores positives come first, so that a window is open when its negatives arrive.
    ordered = keys.rdd.map(lambda key: (tuple(key), None)).repartitionAndSortWithinPartitions(tasks, lambda key: hash(key[0]))
    return spark.createDataFrame(ordered.keys().mapPartitions(lambda keys: in_windows(keys, negatives)), RESULT, verifySchema=False)


def in_windows(keys: Iterator[tuple[int, int, int, int]], negatives: int) -> Iterator[tuple]:
    """Negatives of each positive, from sorted keys (anchor, negated score, 0 for a positive or 1, id)."""
    anchor, windows = None, []
    for own, low, other_label, vec_id in keys:
        if own != anchor:
            anchor, windows = own, []
        if not other_label:
            windows.append([vec_id, -low, 0])
            continue
        for window in windows:
            positive, most, found = window
            if found < negatives and LOW * most <= -100 * low <= HIGH * most:
                window[2] += 1
                yield own, positive, found + 1, vec_id, most, -low


def _scored(tile: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The tile's anchors, the ids of its rows, all scores, and which rows have the anchor's label or id."""
    asks = tile.column("asks").to_numpy()
    tile = tile.append_column("place", pa.array(np.arange(len(asks))))
    anchors, rows = tile.filter(pa.array(asks)), tile.filter(pa.array(~asks)).sort_by("vec_id")
    a, b = matrix(anchors.column("embedding")), matrix(rows.column("embedding"))
    limit = np.floor(np.sqrt(2.0**50 / max(1, a.shape[1])))
    a, b = (np.clip(np.floor(SCALE * x), -limit, limit) for x in (a, b))
    ids = rows.column("vec_id").to_numpy()
    same = anchors.column("label").to_numpy()[:, None] == rows.column("label").to_numpy()
    own = anchors.column("vec_id").to_numpy()[:, None] == ids
    return anchors, ids, (a @ b.T if a.size and b.size else np.zeros((len(a), len(b)))).astype(np.int64), same, own


def _first(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` greatest allowed scores of each row; columns to the left win ties."""
    width = scores.shape[1]
    ranks = np.where(allowed, scores * width + np.arange(width)[::-1], np.iinfo(np.int64).min)
    if width > count:
        columns = np.argpartition(ranks, width - count, axis=1)[:, width - count :]
    else:
        columns = np.broadcast_to(np.arange(width), scores.shape)
    rows = np.repeat(np.arange(len(scores)), columns.shape[1])
    columns = columns.ravel()
    kept = allowed[rows, columns]
    return rows[kept], columns[kept]


def _found(anchors: pa.Table, ids: np.ndarray, scores: np.ndarray, at: np.ndarray, to: np.ndarray) -> pa.Table:
    return pa.table({"anchor_id": anchors.column("vec_id").to_numpy()[at], "score": scores[at, to], "vec_id": ids[to]})


def _positives(tile: pa.Table, count: int) -> pa.Table:
    """The first rows of each anchor's own label in this tile."""
    anchors, ids, scores, same, own = _scored(tile)
    return _found(anchors, ids, scores, *_first(scores, same & ~own, count))


def _below(tile: pa.Table, count: int) -> pa.Table:
    """The first rows of other labels in the window of each of the anchor's positives."""
    anchors, ids, scores, same, own = _scored(tile)
    tops = anchors.column("scores").to_pylist()
    allowed, pairs = ~(same | own), set()
    for k in range(max(map(len, tops), default=0)):
        top = np.array([t[k] if k < len(t) else -1 for t in tops])[:, None]  # no window below zero holds a score
        at, to = _first(scores, allowed & (100 * scores <= HIGH * top) & (100 * scores >= LOW * top), count)
        pairs.update(zip(at.tolist(), to.tolist(), strict=True))
    at, to = np.array(sorted(pairs), np.int64).reshape(-1, 2).T
    return _found(anchors, ids, scores, at, to)
