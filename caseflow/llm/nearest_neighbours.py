"""Nearest neighbours through a kd-tree over a few random projections.

Vectors are projected on ``PROJECTIONS`` Gaussian directions. The squared distance of two
projected points, divided by that of the vectors, follows a chi-square distribution, whatever the
vectors are. So a search goes through the neighbours of the projected query from near to far,
verifies them by their vectors, and stops when the next ones are so far that a vector better
than those found would be projected there with a chance of at most ``1 - SURE``.

The upper levels of the kd-tree are fitted on a bounded sample and divide the table into cells. A
query first searches its own cell. What it finds there tells which other cells it must visit.
In a cell, rows form a kd-tree of their own, whose leaves are verified as a whole.

The largest inner product becomes the smallest distance when each row gets one more component
that brings all rows to the same length.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.vectors import BLOCK_ROWS, matrix, part_of, parts_for, usable
from caseflow.session import lineage_cut, ship_package

PROJECTIONS = 8
#: The chance of finding each of the true neighbours is at least this.
SURE = 0.99
#: Rows on which the upper levels of the tree are fitted, and the most cells that these make.
SAMPLE_ROWS = 16_384
MOST_CELLS = 1024
#: Rows of a leaf.
LEAF_ROWS = 256
FOUND = "query_id long, vec_id long, score double"


def nearest(vectors: DataFrame, queries: Column, count: int = 20) -> DataFrame:
    """The ``count`` rows with the largest inner product for each row that ``queries`` marks.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. Rows without an id, and
    vectors that are null, zero, of unusual length or hold a null or non-finite component, take
    no part. Rows with the query's own id aren't its neighbours. Repeated rows are neighbours as often
    as they occur. Of queries that share an id, the one with the smallest vector is answered.

    Returns ``query_id``, ``rank`` (from 1; at equal scores the smaller id comes first), ``vec_id``
    and ``score``, in double precision. There are fewer rows where there are fewer candidates.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    marked = vectors.where("vec_id is not null").withColumn("asks", F.coalesce(queries, F.lit(False)))
    rows = usable(marked, "asks").where(F.exists("embedding", lambda x: x != 0))
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    total, asking, longest = rows.agg(F.count("*"), F.count_if("asks"), F.max(squares)).first()
    if not asking:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    index = Index(total, longest, rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").toArrow())
    kind = rows.schema["embedding"].dataType.simpleString()
    rows = lineage_cut(rows.mapInArrow(index.place, f"vec_id long, asks boolean, embedding {kind}, point array<float>, cell int"))
    bounds = [f(F.col("point")[k]) for f in (F.min, F.max) for k in range(PROJECTIONS)]
    index.measure(rows.groupBy("cell").agg(F.count("*"), *bounds).collect())

    parts = F.get(F.array(*(F.lit(parts_for(n)) for n in index.sizes)), F.col("cell"))
    blocks = rows.drop("asks").withColumn("part", part_of(parts))
    chunk = part_of(parts_for(asking)).alias("chunk")
    asks = rows.where("asks").groupBy("vec_id").agg(F.min(F.struct("embedding", "cell")).alias("own")).select("vec_id", "own.*", chunk)
    home = asks.select("*", F.lit(0).alias("part"), F.lit(None).cast("double").alias("least"))
    found = lineage_cut(_search(blocks, home, index, count))
    least = found.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count("*") >= count, F.min("score")).alias("least"))
    visits = asks.join(least, "vec_id", "left").mapInArrow(index.visits, f"vec_id long, embedding {kind}, chunk int, cell int, part int, least double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.union(_search(blocks, visits, index, count)).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def _search(blocks: DataFrame, visits: DataFrame, index: Index, count: int) -> DataFrame:
    """The best rows of each visited block for each query that visits it."""
    visited = visits.select("cell", "part", "chunk").distinct()
    both = blocks.join(visited, ["cell", "part"]).unionByName(visits.withColumn("visits", F.lit(True)), allowMissingColumns=True)
    return both.groupBy("cell", "part", "chunk").applyInArrow(lambda tile: index.search(tile, count), FOUND)


def far_enough(sure: float = SURE, directions: int = PROJECTIONS) -> float:
    """The chi-square value that is exceeded with a chance of ``1 - sure``, for an even number of ``directions``."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        half, term, below = (low + high) / 4, 1.0, 0.0
        for k in range(directions // 2):
            below += term
            term *= half / (k + 1)
        low, high = ((low + high) / 2, high) if 1 - exp(-half) * below < sure else (low, (low + high) / 2)
    return high


def split(points: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """A kd-tree that halves the points ``levels`` times, each time where they are spread most.

    Returns for each inner node, the root first, the direction and the value at which it is cut.
    """
    directions, cuts = np.zeros(2**levels - 1, np.int64), np.zeros(2**levels - 1)
    held = [points]
    for node in range(len(cuts)):
        own = held[node]
        if len(own):
            directions[node] = np.argmax(own.max(0) - own.min(0))
            cuts[node] = np.median(own[:, directions[node]])
        left = own[:, directions[node]] < cuts[node]
        held += [own[left], own[~left]]
        held[node] = points[:0]
    return directions, cuts


def leaf_of(points: np.ndarray, directions: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The number of the leaf in which each point lies."""
    node = np.zeros(len(points), np.int64)
    for _ in range(len(cuts).bit_length()):
        node = 2 * node + 1 + (points[np.arange(len(points)), directions[node]] >= cuts[node])
    return node - len(cuts)


class Index:
    """The projections, the upper levels of the tree, and the cells' sizes and bounds."""

    def __init__(self, rows: int, longest: float, sample: pa.Table):
        sample = matrix(sample.column("embedding"))
        self.longest, self.enough = longest, far_enough()
        self.axes = np.random.default_rng(0).normal(size=(sample.shape[1] + 1, PROJECTIONS))
        levels = min(max(0, (4 * rows // BLOCK_ROWS).bit_length() - 1), MOST_CELLS.bit_length() - 1)
        self.tree = split(self.project(sample, True), levels)
        self.sizes = np.zeros(2**levels, np.int64)
        self.low, self.high = np.full((2, 2**levels, PROJECTIONS), np.inf)

    def measure(self, cells: list) -> None:
        for cell, size, *bounds in cells:
            self.sizes[cell] = size
            self.low[cell], self.high[cell] = np.reshape(bounds, (2, -1))

    def project(self, vectors: np.ndarray, lengthened: bool) -> np.ndarray:
        """Rows are ``lengthened`` to the longest one by the component that queries lack."""
        more = np.sqrt(np.maximum(self.longest - (vectors**2).sum(1), 0)) if lengthened else np.zeros(len(vectors))
        return vectors @ self.axes[:-1] + np.outer(more, self.axes[-1])

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add each row's projection and cell. A query's are those that it has as a row."""
        for batch in batches:
            vectors = matrix(batch.column("embedding"))
            points = self.project(vectors, True)
            cells = leaf_of(points, *self.tree).astype(np.int32)
            columns = [batch.column("vec_id").cast(pa.int64()), batch.column("asks"), batch.column("embedding"), lists(points.astype(np.float32)), pa.array(cells)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "asks", "embedding", "point", "cell"])

    def reach(self, vectors: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Squared projected distance from which on a row that scores ``least`` isn't expected any more."""
        return self.enough * np.maximum((vectors**2).sum(1) + self.longest - 2 * least, 0) * (1 + 1e-9)

    def visits(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each block that a query must visit after its first one."""
        parts = np.array([parts_for(n) if n else 0 for n in self.sizes])
        for batch in batches:
            for start in range(0, len(batch), 512):
                some = batch.slice(start, 512)
                vectors, home = matrix(some.column("embedding")), some.column("cell").to_numpy()
                least = some.column("least").fill_null(-np.inf).to_numpy()
                near = apart(self.project(vectors, False), self.low, self.high) <= self.reach(vectors, least)[:, None]
                near[np.arange(len(home)), home] = True
                query, cell = np.nonzero(near & (parts > 0))
                again = np.repeat(np.arange(len(query)), parts[cell])
                query, cell = query[again], cell[again]
                part = np.arange(len(again)) - np.searchsorted(again, again)
                new = (part > 0) | (cell != home[query])
                query, cell, part = query[new], cell[new], part[new]
                for a in range(0, len(query), 4096):
                    own = some.take(pa.array(query[a : a + 4096]))
                    columns = [own.column("vec_id"), own.column("embedding"), own.column("chunk"), pa.array(cell[a : a + 4096], pa.int32()), pa.array(part[a : a + 4096], pa.int32()), own.column("least")]
                    yield pa.RecordBatch.from_arrays(columns, ["vec_id", "embedding", "chunk", "cell", "part", "least"])

    def search(self, tile: pa.Table, count: int) -> pa.Table:
        """Go through the leaves of a block from near to far, until the test stops the last query."""
        asks = tile.column("visits").is_valid()
        rows, queries = tile.filter(pa.compute.invert(asks)), tile.filter(asks)
        points = matrix(rows.column("point"))
        leaf = leaf_of(points, *split(points, max(0, (len(rows) // LEAF_ROWS).bit_length() - 1)))
        order = np.lexsort((rows.column("vec_id").to_numpy(), leaf))
        vectors, ids, leaf = matrix(rows.column("embedding"))[order], rows.column("vec_id").to_numpy()[order], leaf[order]
        starts = np.flatnonzero(np.diff(leaf, prepend=-1))
        ends = np.append(starts[1:], len(leaf))
        low, high = (f.reduceat(points[order], starts) for f in (np.minimum, np.maximum))

        own, asked = matrix(queries.column("embedding")), queries.column("vec_id").to_numpy()
        least = queries.column("least").fill_null(-np.inf).to_numpy().copy()
        distance = apart(self.project(own, False), low, high)
        nearest_first = np.argsort(distance, axis=1, kind="stable")
        found = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
        for step in range(len(starts)):
            following = nearest_first[:, step]
            open_ = distance[np.arange(len(own)), following] <= self.reach(own, least)
            if not open_.any():
                break
            verified = [found]
            for k in np.unique(following[open_]):
                who = np.flatnonzero(open_ & (following == k))
                scores = own[who] @ vectors[starts[k] : ends[k]].T
                slack = 1e-12 * (1 + self.longest)  # equal vectors must score alike, which is seen to below
                query, row = np.nonzero(scores >= least[who, None] - slack)
                query, row = who[query], row + starts[k]
                others = ids[row] != asked[query]
                query, row = query[others], row[others]
                verified.append((query, (own[query] * vectors[row]).sum(1), ids[row]))
            found = best(*(np.concatenate(x) for x in zip(*verified, strict=True)), count)
            filled = np.bincount(found[0], minlength=len(own)) >= count
            last = np.searchsorted(found[0], np.arange(len(own)), "right") - 1
            least[filled] = np.maximum(least[filled], found[1][last[filled]])
        return pa.table({"query_id": asked[found[0]], "vec_id": found[2], "score": found[1]})


def best(query: np.ndarray, score: np.ndarray, vec_id: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first ``count`` rows of each query, by descending score and then by id."""
    order = np.lexsort((vec_id, -score, query))
    query = query[order]
    first = np.arange(len(query)) - np.searchsorted(query, query) < count
    return query[first], score[order[first]], vec_id[order[first]]


def apart(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each box."""
    total = np.zeros((len(points), len(low)))
    for k in range(points.shape[1]):
        own = points[:, k, None]
        total += np.maximum(np.maximum(low[:, k] - own, own - high[:, k]), 0) ** 2
    return total


def lists(values: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as an Arrow column."""
    return pa.ListArray.from_arrays(np.arange(0, values.size + 1, max(1, values.shape[1]), dtype=np.int32), values.ravel())
