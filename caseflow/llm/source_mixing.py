"""Mix sources to target weights by a low-discrepancy schedule.

The mix is a sequence of slots of equal length. Laid side by side, the sources' targets are as
long as the mix. Each slot has a point on this line, and the source whose target covers it gets the
slot. The points are one slot apart and are taken in van der Corput order, so every stretch of
the mix has nearly the target weights. Each source's documents are shuffled, joined end to end
and cut into blocks as long as a slot; the source's n-th slot takes its n-th block. A source
that must give more than it has is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.other_columns import pack, unpack
from caseflow.llm.running_totals import with_total_before
from caseflow.operators.lookup import bounded_broadcast
from caseflow.session import lineage_cut

#: Words of a block. A corpus that would have fewer than ``LEAST_SLOTS`` of them gets shorter ones.
BLOCK_WORDS = 2048
LEAST_SLOTS = 1 << 16
#: A source gives each document at most so often.
MAX_PASSES = 3
#: Parts into which a source's documents are dealt for shuffling.
CELLS = 1024
#: Stretches of the line of targets by which points find their sources.
STRETCHES = 4096
#: Slots that are numbered in one task.
CELL_SLOTS = 1 << 20
ADDED = ("size", "source_size", "target", "source_number", "pieces", "taken")


def mix_sources(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The words that the mix takes from each document, and the order in which it takes them.

    Sources in order of their names, a null source last, weigh 1, 2, 3, 1, 2, 3 and so on. They
    share as many words as the corpus has; what a source can't give in ``MAX_PASSES`` passes goes
    to the others by weight. Reruns agree.

    Returns all columns of ``docs`` with ``size`` (words between white space; 0 for null),
    ``source_size``, ``target`` (words the source should give), ``source_number``, ``pieces``
    (``block`` of the source, and the words from ``first`` to ``last`` of the document in it, the
    last exclusive) and ``taken`` (words in all pieces). The second table has a row for each slot:
    ``source_number``, ``block`` and ``at``, by which the mix is ordered. The slots that a source
    wins decide how many of its blocks are taken, so it gives its target to within a block.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    rows = pack(docs, "doc_id", "source", "text").withColumn("size", words)
    placed, slots = _place(rows, lineage_cut(rows.select("doc_id", "source", "size")))
    return unpack(placed, docs, ("doc_id", "source", "text"), *ADDED), slots


def _place(rows: DataFrame, slim: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mix ``rows``, which have ``doc_id``, ``source`` and ``size``; ``slim`` has these columns alone."""
    sources, slots, block_words = _schedule(slim)
    sources = bounded_broadcast(sources.withColumnRenamed("source", "_source"))
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)).cast("int")
    rows, slim = (x.join(sources, F.expr("source <=> _source")).withColumn("_cell", cell) for x in (rows, slim))
    rows = rows.withColumn("_order", F.xxhash64("doc_id", F.lit("order")))
    placed = with_total_before(rows, slim, "source_number", "_cell", ["_order", "doc_id"], F.col("size"), "_start")
    pieces = F.expr(
        f"""flatten(transform(sequence(0, {MAX_PASSES - 1}), pass ->
            transform(
                filter(
                    sequence((pass * source_size + _start) div {block_words}, (pass * source_size + _start + size - 1) div {block_words}),
                    n -> n < _won),
                n -> named_struct(
                    'block', n,
                    'first', greatest(n * {block_words} - pass * source_size - _start, 0L),
                    'last', least((n + 1) * {block_words} - pass * source_size - _start, size)))))"""
    )
    none = F.expr("filter(array(named_struct('block', 0L, 'first', 0L, 'last', 0L)), p -> false)")
    placed = placed.withColumn("pieces", F.when(F.col("size") > 0, pieces).otherwise(none))
    return placed.withColumn("taken", F.aggregate("pieces", F.lit(0).cast("long"), lambda total, p: total + p.last - p.first)), slots


def in_order(docs: DataFrame) -> DataFrame:
    """The mix itself: ``at`` (its order), ``doc_id``, and the words from ``first`` to ``last`` to be read there.

    Pieces of one block share ``at`` and follow each other in any order.
    """
    mixed, slots = mix_sources(docs.select("doc_id", "source", "text"))
    pieces = mixed.select("doc_id", "source_number", F.inline("pieces"))
    return pieces.join(slots, ["source_number", "block"]).select("at", "doc_id", "first", "last")


def mixing_report(docs: DataFrame) -> DataFrame:
    """One row per document: its size, its source's size and target, the words taken from it, and its place.

    ``first_at`` is the place in the mix at which the document is first read, null if it never is.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    slim = lineage_cut(docs.select("doc_id", "source", words.alias("size")))
    placed, slots = _place(slim, slim)
    placed = placed.withColumn("block", F.get("pieces", F.lit(0)).block).drop("pieces")
    placed = placed.join(slots.withColumnRenamed("at", "first_at"), ["source_number", "block"], "left")
    return placed.select("doc_id", "size", "source_size", "target", "taken", "first_at")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """Each document as often as the mix takes it, to the nearest whole number, with its own columns."""
    times = F.when(F.col("size") > 0, F.round(F.col("taken") / F.greatest("size", F.lit(1)))).otherwise(0).cast("int")
    mixed = mix_sources(pack(docs, "doc_id", "source", "text"))[0].withColumn("_times", times).where("_times > 0")
    return unpack(mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))), docs, ("doc_id", "source", "text"))


def _schedule(docs: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """A row per source with its number, size, target and blocks won; the block of each slot; and the words of a block."""
    everyone = Window.partitionBy()
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    sources = sources.withColumn("source_number", number).withColumn("_weight", F.col("source_number") % 3 + 1).withColumn("_most", MAX_PASSES * F.col("source_size"))
    # Sources that reach their limit first come first. The level, in words per unit of weight, at
    # which all words are shared out is the highest one found by taking the sources before as full.
    full = Window.orderBy(F.col("_most") / F.col("_weight"), "source_number")
    before, onwards = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("_most").over(before), F.lit(0))
    sources = sources.withColumn("_level", left / F.sum("_weight").over(onwards))
    sources = sources.withColumn("target", F.least(F.col("_most").cast("double"), F.col("_weight") * F.max("_level").over(everyone)))
    earlier = Window.orderBy("source_number").rowsBetween(Window.unboundedPreceding, -1)
    sources = lineage_cut(sources.withColumn("_from", F.coalesce(F.sum("target").over(earlier), F.lit(0.0))))

    total = sources.agg(F.sum("source_size")).first()[0] or 0
    block_words = min(BLOCK_WORDS, total // LEAST_SLOTS + 1)
    slots = lineage_cut(_slots(sources, total, block_words))
    won = slots.groupBy("source_number").agg(F.count("*").alias("_won"))
    sources = sources.join(won, "source_number", "left")
    return lineage_cut(sources.select("source", "source_number", "source_size", "target", F.coalesce("_won", F.lit(0)).alias("_won"))), slots, block_words


def _slots(sources: DataFrame, total: int, block_words: int) -> DataFrame:
    """Which source has each slot of a mix of ``total`` words, and which of the source's blocks it takes."""
    count = -(-total // block_words)
    width = max(1, count.bit_length())
    turn = F.conv(F.reverse(F.lpad(F.bin("id"), width, "0")), 2, 10).cast("long")
    stretch = max(1.0, total / STRETCHES)
    points = sources.sparkSession.range(count).select(turn.alias("at"), (F.col("id") * block_words).cast("double").alias("_point"))
    points = points.withColumn("_stretch", F.floor(F.col("_point") / stretch))
    ends = F.lead("_from", 1, float(2 * total + 1)).over(Window.orderBy("source_number"))
    covered = F.sequence(F.floor(F.col("_from") / stretch), F.floor(F.least("_to", F.lit(float(total))) / stretch))
    lines = sources.select("source_number", "_from", ends.alias("_to")).withColumn("_stretch", F.explode(covered))
    owned = points.join(bounded_broadcast(lines), "_stretch").where("_from <= _point and _point < _to")
    owned = lineage_cut(owned.select("source_number", "at", F.floor(F.col("at") / CELL_SLOTS).alias("_cell")))
    return with_total_before(owned, owned, "source_number", "_cell", ["at"], F.lit(1), "block").select("source_number", "block", "at")
