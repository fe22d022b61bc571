"""Remove lines that many documents share, with an index of line hashes kept in sorted runs.

Documents come in batches, the largest ``doc_id`` first. A batch is joined with the runs of all
earlier ones: lines that no run has form a new run, the others only raise a count. So each line
lies in one run, with the document that keeps it. Once two runs are on one level, they are
merged into one run on the next, so that a batch meets few runs however many came before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.other_columns import pack, unpack
from caseflow.session import lineage_cut

WHITE = " \t\n\x0b\f\r"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BATCHES = 4


class LineIndex:
    """Sorted runs of line hashes. Each run has ``line``, ``keeper`` and ``docs``."""

    def __init__(self) -> None:
        self.levels: list[list[DataFrame]] = [[]]
        self.repeats: list[DataFrame] = []

    def add(self, lines: DataFrame) -> None:
        """Add a batch: ``doc_id`` and ``line``, each pair once. Its documents come before those added earlier."""
        batch = lineage_cut(lines.groupBy("line").agg(F.max("doc_id").alias("keeper"), F.count("*").alias("docs")))
        runs = [run for level in self.levels for run in level]
        known = reduce(DataFrame.union, runs).select("line") if runs else None
        if known is not None:
            self.repeats.append(lineage_cut(batch.join(known, "line", "left_semi").select("line", "docs")))
            batch = batch.join(known, "line", "left_anti")
        self.levels[0].append(_sorted_run(batch))
        for k, level in enumerate(self.levels):
            if len(level) == 2:
                self.levels[k] = []
                if k + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[k + 1].append(_sorted_run(level[0].union(level[1])))

    def shared(self, least_docs: int) -> DataFrame:
        """``line`` and ``keeper`` of the lines found in at least ``least_docs`` documents."""
        runs = reduce(DataFrame.union, [run for level in self.levels for run in level])
        counts = reduce(DataFrame.union, [runs.select("line", "docs", "keeper"), *(r.withColumn("keeper", F.lit(None)) for r in self.repeats)])
        return counts.groupBy("line").agg(F.sum("docs").alias("docs"), F.max("keeper").alias("keeper")).where(F.col("docs") >= least_docs).select("line", "keeper")


def drop_shared_lines(docs: DataFrame, least_docs: int = 5, least_chars: int = 40, batches: int = BATCHES) -> DataFrame:
    """All columns of ``docs`` with lines that many documents share removed from ``text``.

    Lines are compared without white space at their ends and with A-Z as a-z. A line of at least
    ``least_chars`` characters found in at least ``least_docs`` documents stays only in the one
    with the largest ``doc_id``. Adds ``n_lines`` (before) and ``n_dropped``. A null or empty
    text is one empty line. Rows with the same ``doc_id``
    count as one document. A null text with nothing to drop stays null.
    """
    given, docs = docs, pack(docs, "doc_id", "text").withColumn("_text", F.xxhash64("text"))
    lines = docs.select("doc_id", "_text", F.posexplode(_lines()).alias("place", "line")).where(F.char_length("line") >= least_chars)
    lines = lines.withColumn("line", F.btrim("line", F.lit(WHITE))).where(F.char_length("line") >= least_chars)
    lines = lineage_cut(lines.withColumn("line", F.xxhash64(_small("line"))))
    index = LineIndex()
    edges = docs.agg(F.percentile_approx("doc_id", [k / batches for k in range(batches)])).first()[0] or [0] * batches
    for k in reversed(range(batches)):
        own = F.lit(True) if k == 0 else F.col("doc_id") >= edges[k]
        own = own if k == batches - 1 else own & (F.col("doc_id") < edges[k + 1])
        index.add(lines.where(own).select("doc_id", "line").distinct())
    shared = lineage_cut(index.shared(least_docs))
    drops = lines.join(shared, "line").where("doc_id < keeper").groupBy("doc_id", "_text").agg(F.collect_set("place").alias("_drops"))

    kept = docs.join(lineage_cut(drops), ["doc_id", "_text"], "left").withColumn("n_lines", F.size(_lines()).cast("long"))
    kept = kept.withColumn("n_dropped", F.coalesce(F.array_size("_drops"), F.lit(0)).cast("long"))
    stays = F.array_join(F.filter(_lines(), lambda _, place: ~F.array_contains("_drops", place)), "\n")
    kept = kept.withColumn("text", F.when(F.col("n_dropped") > 0, stays).otherwise(F.col("text")))
    return unpack(kept, given, ("doc_id", "text"), "n_lines", "n_dropped")


def line_report(docs: DataFrame) -> DataFrame:
    """One row per document: its lines, how many are dropped, and a digest of the text that stays."""
    return drop_shared_lines(docs.select("doc_id", "text")).select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def _lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n", -1)


def _small(text: str) -> Column:
    """The text with A-Z as a-z. ``lower`` is faster, but changes letters beyond ASCII too."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, CAPITALS, SMALL))


def _sorted_run(lines: DataFrame) -> DataFrame:
    return lineage_cut(lines.repartition("line").sortWithinPartitions("line"))
