"""Deal documents to shards of nearly equal bytes, with equal texts in one shard.

Texts are ordered by hash and summed in a fixed number of ranges of that order. A range is the
atomic group: it holds all copies of its texts. A binary search finds the smallest capacity at
which filling shard after shard, each as far as it goes, needs no more shards than there are.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.other_columns import pack, unpack
from caseflow.llm.running_totals import with_total_before
from caseflow.session import lineage_cut

#: Ranges of the hash order. This bounds what the driver reads and the shards' difference in size.
RANGES = 1 << 14
#: Parts into which the rows of a range are dealt, so that many copies of one text don't meet in one task.
PARTS = 64


def to_shards(rows: DataFrame, shards: int = 16) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to each row.

    ``rows`` has ``doc_id``, ``size`` (a positive integer) and ``text_hash`` (a 64-bit integer,
    not null); other columns are kept. Rows with the same hash get the same shard. An empty
    table gives an empty table, and there may be fewer groups than shards.
    """
    rows = rows.withColumn("_range", F.shiftrightunsigned("text_hash", 64 - 14).cast("int"))
    rows = rows.withColumn("_cell", F.col("_range") * PARTS + F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int"))
    slim = lineage_cut(rows.select("_range", "_cell", "size"))
    sizes = [0] * RANGES
    for group, size in slim.groupBy("_range").agg(F.sum("size")).collect():
        sizes[group] = size
    cuts = F.array(*(F.lit(cut) for cut in cut_evenly(sizes, shards)))
    shard = F.size(F.filter(cuts, lambda cut: cut <= F.col("_range")))
    rows, slim = rows.withColumn("shard", shard), slim.withColumn("shard", shard)
    return with_total_before(rows, slim, "shard", "_cell", ["text_hash", "doc_id"], F.lit(1), "slot").drop("_range", "_cell")


def cut_evenly(sizes: list[int], shards: int) -> list[int]:
    """Where to cut an ordered list of group sizes into ``shards`` runs so that the largest is smallest.

    Returns the first group of each shard but the first.
    """
    ends = [0, *accumulate(sizes)]

    def reach(start: int, capacity: int) -> int:
        """The end of the longest run from ``start`` that fits."""
        return bisect_right(ends, ends[start] + capacity) - 1

    def fits(capacity: int) -> bool:
        end = 0
        for _ in range(shards):
            end = reach(end, capacity)
        return end == len(sizes)

    low, high = max(max(sizes), -(-ends[-1] // shards)), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)

    # Filling each shard to the brim would leave little for the last ones. A shard ends where the
    # rest would be shared out evenly, but not before the point from which the rest still fits.
    least = [len(sizes)]
    for _ in range(shards - 1):
        least.append(bisect_left(ends, ends[least[-1]] - low))
    found = [0]
    for k, earliest in zip(range(shards, 1, -1), reversed(least[1:]), strict=True):
        even = bisect_left(ends, ends[found[-1]] + (ends[-1] - ends[found[-1]]) / k)
        found.append(min(max(even, earliest), reach(found[-1], low)))
    return found[1:]


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """All columns of ``docs`` with ``shard`` and ``slot``. A null text counts as an empty one."""
    return unpack(to_shards(_sized(pack(docs, "doc_id", "text")), shards), docs, ("doc_id", "text"), "shard", "slot")


def shard_report(docs: DataFrame) -> DataFrame:
    """One row per document: its size and checksum, and where it goes among 16 shards."""
    sized = _sized(docs.select("doc_id", "text")).withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")))).drop("text")
    return to_shards(sized).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def _sized(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("size", F.octet_length(text).cast("long") + 1).withColumn("text_hash", F.xxhash64(text))
