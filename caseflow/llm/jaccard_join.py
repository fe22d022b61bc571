"""N-gram Jaccard join: documents linked by the share of word shingles that they have in common.

Candidates meet in tiles. Sets whose sizes allow a link share a size band. Two linked sets
differ in fewer shingles than their band has parts, so at least one part of the hash space
holds the same shingles in both: sets that agree in a part fall into one candidate group.
Each group is cut into tiles of bounded size, ordered by set size. Inside a tile, hashed
bitmaps bound the overlap of two sets from above, and only pairs that pass are intersected.
Pairs that are connected already are skipped.

Parts without shingles would bring unlike texts together, so they don't count. A link is missed
only if it is at the limit and all its common parts are such: less than once in 20,000 such links
between sets of 10 to 20 shingles, and less than once in a million between larger ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.components import components
from caseflow.llm.other_columns import join_keys, text_hash
from caseflow.llm.texts import blocks, mix, shingle_sets
from caseflow.operators.ids import ordered_index
from caseflow.session import lineage_cut, ship_package

#: Sets, and shingles of all sets, that a block of a tile may have; a larger candidate group is cut into several blocks.
TILE_SETS = 4096
TILE_SHINGLES = 1 << 22
#: Parts of a band beyond the differences that a link allows.
SPARE_PARTS = 3
#: Expected parts that agree in a link. With 20, one link in 500 million has none.
SURE_PARTS = 20


def jaccard_classes(docs: DataFrame, words: int = 5, percent: int = 80, tile_sets: int = TILE_SETS) -> DataFrame:
    """One row per document with the class of documents that links connect it to.

    ``docs`` has ``doc_id`` (an integer) and ``text``; other columns are ignored.
    Two documents link when ``100 * |intersection| >= percent * |union|`` holds for their sets
    of distinct ``words``-word shingles. Words lie between white space, A-Z count as a-z. A
    text of fewer words has its whole sequence as its one shingle. A null, empty or blank
    text has none and links with nothing.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable
    by links. Repeated rows are returned as often as they occur.
    """
    return _first_of_class(docs, words, percent, tile_sets).select("doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"))


def _first_of_class(docs: DataFrame, words: int, percent: int, tile_sets: int = TILE_SETS) -> DataFrame:
    """Per document ``doc_id``, ``text_hash``, ``n_shingles`` and ``first``, the id and text hash of its class's first document.

    Rows without an id come last.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_hash().alias("text_hash"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, text_hash long, n_shingles long, node long, parts array<long>"
    read = lineage_cut(docs.mapInArrow(lambda batches: _signatures(batches, words, percent), schema))
    members = read.select("doc_id", "text_hash", "n_shingles", "node", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash").alias("first"))

    parts = read.where("size(parts) > 0").select("node", F.explode("parts").alias("part"))
    shared = parts.groupBy("part").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    groups = components(parts.join(shared, "part").select("node", "low"))
    groups = groups.union(groups.select("root", "root").distinct())

    nodes = members.where("node is not null").groupBy("node").agg(F.min("first").alias("first"), F.first("n_shingles").alias("size"))
    nodes = lineage_cut(nodes)
    tiles = _tiles(groups.join(nodes, "node"), percent, tile_sets)
    own = F.col("first.text_hash").eqNullSafe(F.col("text_hash")) & F.col("first.doc_id").eqNullSafe(F.col("doc_id"))
    pairs = tiles.join(docs, own).select("root", "row", "col", "node", "text").groupBy("root", "row", "col").applyInArrow(lambda t: _links(t, words, percent), "a long, b long")
    classes = components(pairs)

    named = nodes.join(classes, "node", "left").select("node", F.coalesce("root", "node").alias("root"), "first")
    lowest = named.groupBy("root").agg(F.min("first").alias("lowest"))
    named = lineage_cut(named.join(lowest, "root").select("node", "lowest"))
    return members.join(named, "node", "left").select("doc_id", "text_hash", "n_shingles", F.coalesce("lowest", "first").alias("first"))


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep of each class of near copies the document with the smallest ``doc_id``, once, with all its columns.

    Texts that share a ``doc_id``, or have none, are documents of their own.
    """
    classes = _first_of_class(docs, words, percent)
    kept = classes.where("doc_id <=> first.doc_id and text_hash = first.text_hash").select(F.struct("doc_id", "text_hash").alias("doc_id")).distinct()
    return join_keys(docs, kept, "left_semi").withColumn("_text_hash", text_hash()).dropDuplicates(["doc_id", "_text_hash"]).drop("_text_hash")


def bands(size: int, percent: int) -> Iterator[tuple[int, int, int]]:
    """The bands that a set of ``size`` shingles belongs to: number, count of parts, least shingles of a part.

    If the smaller set of a link has ``n`` shingles, the two differ in at most
    ``n * (100 - percent) / percent``. A band takes the pairs whose smaller set has a size
    from ``low`` to ``high``, and has more parts than such a pair can have differences.
    """
    other, least = 100 - percent, 1
    while other and (low := -(-percent * least // other)) <= size:
        more = max(least + 1, least * 7 // 5)
        high = -(-percent * more // other) - 1
        if size * percent <= high * 100:
            yield least, more + SPARE_PARTS, _least_shingles(low, high, more + SPARE_PARTS, percent)
        least = more


@cache
def _least_shingles(low: int, high: int, parts: int, percent: int) -> int:
    """How many shingles a part must have to count, in a band for smaller sets of ``low`` to ``high`` shingles.

    Parts with few shingles agree in texts that have little in common. They are left out as long
    as ``SURE_PARTS`` counted ones are still expected to agree in every link of the band. Fewest
    agree in links at an end of the band: between the largest sets, which differ most, or between
    the smallest, whose parts hold least. If each of two sets has shingles that the other lacks,
    they share fewer than the smaller one has.
    """
    ends = [low * 2 * percent // (100 + percent), high]
    return max(1, min(_least_at(common, common * (100 - percent) / percent, parts) for common in ends))


def _least_at(common: int, differences: float, parts: int) -> int:
    """The most shingles that a part may need, for links with so many common shingles and differences."""
    empty = 1 - 1 / parts
    same, least = parts * empty**differences, 0
    exactly, share = empty**common, 1.0  # of the parts: with just ``least`` common shingles, with as many or more
    while same * (share := share - exactly) >= SURE_PARTS:
        exactly *= (common - least) / (least + 1) / (parts - 1)
        least += 1
    return least


def _part_hashes(x: np.ndarray, percent: int) -> Iterator[np.ndarray]:
    """A hash for each part of the set in each of its bands."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(x + np.uint64(1)))])
    for band, count, least in bands(len(x), percent):
        if band == 1:
            # Two sets that differ in one shingle: the larger one without it is the smaller one.
            found = np.append(sums[-1] - np.diff(sums), sums[-1])
            yield mix(found + np.uint64(1))
            continue
        cuts = (np.arange(1, count, dtype=np.float64) * (2.0**64 / count)).astype(np.uint64)
        at = np.concatenate([[0], np.searchsorted(x, cuts), [len(x)]])
        parts = np.flatnonzero(np.diff(at) >= least)
        yield mix(mix(sums[at[parts + 1]] - sums[at[parts]]) + parts.astype(np.uint64) + np.uint64(band << 32))


def _name(x: np.ndarray) -> int:
    """A hash of the whole set, by which equal sets are one node."""
    return int(mix(np.sum(mix(x + np.uint64(1)), keepdims=True) + np.uint64(len(x))).view(np.int64)[0])


def _signatures(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Per document its set's size and hash, and once per block and distinct set a hash for each part."""
    for batch in batches:
        for first, texts in blocks(batch.column("text"), small_letters=True):
            sizes, nodes, parts, seen = [], [], [], set()
            for x in shingle_sets(texts, words):
                node = _name(x) if len(x) else None
                own = [] if node is None or node in seen else list(_part_hashes(x, percent))
                seen.add(node)
                sizes.append(len(x))
                nodes.append(node)
                parts.append(np.concatenate(own).view(np.int64) if own else np.zeros(0, np.int64))
            ends = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).slice(first, len(texts)) for c in ("doc_id", "text_hash")), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.ListArray.from_arrays(ends, np.concatenate(parts))],
                ["doc_id", "text_hash", "n_shingles", "node", "parts"],
            )


def _tiles(sets: DataFrame, percent: int, tile_sets: int) -> DataFrame:
    """Deal each group's sets, in order of size, to blocks, and each block to the tiles it takes part in.

    A tile (``row``, ``col``) compares two blocks. Blocks whose sizes forbid a link have none.
    """
    room = F.greatest("size", F.lit(-(-TILE_SHINGLES // tile_sets))).cast("long")
    sets = ordered_index(sets.withColumn("_room", room), ["root", "size", "node"], "_place", running="_room")
    sets = sets.withColumn("_before", F.col("_place_run") - F.col("_room"))
    first = sets.groupBy("root").agg(F.min("_before").alias("_first"))
    sets = lineage_cut(sets.join(first, "root").select("root", "node", "first", "size", F.floor((F.col("_before") - F.col("_first")) / TILE_SHINGLES).alias("block")))
    block = sets.groupBy("root", "block").agg(F.min("size").alias("low"), F.max("size").alias("high"))
    row, col = block.select("root", F.col("block").alias("row"), "high"), block.select("root", F.col("block").alias("col"), "low")
    tiles = row.join(col, "root").where((F.col("row") <= F.col("col")) & (F.col("low") * percent <= F.col("high") * 100))
    use = tiles.select("root", "row", "col", F.explode(F.array_distinct(F.array("row", "col"))).alias("block"))
    return sets.join(use, ["root", "block"]).select("root", "row", "col", "first", "node", "block")


def _links(tile: pa.Table, words: int, percent: int) -> pa.Table:
    """Links that connect the tile's sets as all its links do: at most one per set."""
    sets: dict[int, np.ndarray] = {}
    nodes = tile.column("node").to_pylist()
    for first, texts in blocks(tile.column("text"), small_letters=True):
        for node, x in zip(nodes[first:], shingle_sets(texts, words), strict=False):
            if len(x) and _name(x) == node:  # a doc_id may stand for several texts
                sets[node] = x
    order = sorted(sets, key=lambda n: len(sets[n]))
    found = connect([sets[n] for n in order], percent)
    return pa.table({"a": pa.array([order[i] for i, _ in found], pa.int64()), "b": pa.array([order[j] for _, j in found], pa.int64())})


def connect(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of similar sets, enough to connect what all similar pairs connect.

    ``sets`` are sorted arrays, the smallest first.
    """
    sizes = np.array([len(x) for x in sets])
    width = 1 << int(8 * sizes.max()).bit_length()
    bits = np.zeros((len(sets), width // 64), np.uint64)
    for own, x in zip(bits, sets, strict=True):
        np.bitwise_or.at(own, ((x >> np.uint64(6)) % np.uint64(width // 64)).astype(np.int64), np.uint64(1) << (x & np.uint64(63)))
    hidden = sizes - np.bitwise_count(bits).sum(1)  # shingles that share a bit with another one
    label, found = np.arange(len(sets)), []
    for i, x in enumerate(sets):
        last = int(np.searchsorted(sizes, len(x) * 100 // percent, "right"))
        rest = np.arange(i + 1, last)
        rest = rest[label[rest] != label[i]]
        common = np.bitwise_count(bits[rest] & bits[i]).sum(1) + np.minimum(hidden[rest], hidden[i])
        for j in rest[100 * common >= percent * (len(x) + sizes[rest] - common)]:
            if label[i] != label[j]:
                common = len(np.intersect1d(x, sets[j], assume_unique=True))
                if 100 * common >= percent * (len(x) + len(sets[j]) - common):
                    found.append((i, int(j)))
                    label[label == label[j]] = label[i]
    return found
