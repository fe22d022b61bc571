"""Quality rules whose thresholds adapt to each language and source.

Fixed rules reject texts that are too short or repeat themselves. For the rest, each measure
is compared with what is usual where the document comes from: quantile sketches are built per
language and source, merged into those of each language and of all documents, and turned into a
lower and an upper limit. The fewer documents a source has, the more its limits lean on those of
its language. Documents are then joined with the limits of their source.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.other_columns import join_keys, with_keys
from caseflow.llm.texts import NOT_SPACE, blocks, distinct, mix, runs_of
from caseflow.session import lineage_cut, ship_package

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

#: Measures with adaptive limits, each with the distance from the usual range that is always allowed.
MEASURES = {
    "word_length": ("try_divide(word_chars, n_words)", 1.0),
    "symbols_per_word": ("try_divide(n_symbols, n_words)", 0.2),
    "duplicate_lines_per_word": ("try_divide(n_dup_lines, n_words)", 0.05),
}
#: Limits lie this many times the middle range (third minus first quartile) beyond the quartiles.
SPREAD = 3.0
#: With so many documents, a source counts as much as its language in its limits, and a language as much as all documents. With twice as many, each has limits of its own.
LEANING = 200


def measure(docs: DataFrame) -> DataFrame:
    """Count words, characters, symbols, duplicate lines and repeated words of each text.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``. Words lie between white space.
    A line counts as duplicate if it has a word and equals an earlier line. A word counts as
    repeated if it lies in a window of eight words found twice or more in the text. A null
    text has no words.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "lang", "source", F.col("text").cast("string").alias("text"))
    own = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return docs.mapInArrow(_measure, f"{own}, {counts}")


def judge(docs: DataFrame) -> DataFrame:
    """The measures of each document with ``base_failed`` (fixed rules) and ``kept`` (all rules).

    Null languages and sources form groups of their own. A document that breaks no rule is kept.
    """
    stats = lineage_cut(measure(docs))
    limits = _limits(stats)
    within = F.lit(True)
    for name, (value, _) in MEASURES.items():
        within = within & F.coalesce(F.expr(value).between(F.col(f"{name}_low"), F.col(f"{name}_high")), F.lit(True))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    limits = limits.withColumnsRenamed({"lang": "limit_lang", "source": "limit_source"})
    joined = stats.join(limits, F.expr("lang <=> limit_lang and source <=> limit_source"), "left")
    return joined.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & within).drop("limit_lang", "limit_source")


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per document with its counts and verdicts."""
    return judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass all rules, with all their columns. Each text under a shared or null ``doc_id`` is judged for itself."""
    return join_keys(docs, judge(with_keys(docs, "lang", "source")).where("not kept"), "left_anti")


def _limits(stats: DataFrame) -> DataFrame:
    """Lowest and highest allowed value of each measure, for each language and source."""
    worded = stats.where(F.col("n_words") >= MIN_WORDS)
    sketches = worded.groupBy("lang", "source").agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(F.expr(value)).alias(name) for name, (value, _) in MEASURES.items()))
    sketches = lineage_cut(sketches)
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(name).alias(name) for name in MEASURES)]
    by_lang, overall = sketches.groupBy("lang").agg(*merged), sketches.agg(*merged)
    rows = sketches.alias("own").join(by_lang.alias("by_lang"), F.expr("own.lang <=> by_lang.lang")).join(F.broadcast(overall.alias("overall")))

    def quartile(name: str, share: float) -> Column:
        found = F.kll_sketch_get_quantile_double(f"overall.{name}", F.lit(share))
        for level in ("by_lang", "own"):
            n, own = F.col(f"{level}.n"), F.kll_sketch_get_quantile_double(f"{level}.{name}", F.lit(share))
            leaning = F.greatest(F.lit(0), F.least(F.lit(LEANING), 2 * LEANING - n))
            found = (n * own + leaning * found) / (n + leaning)
        return found

    columns = []
    for name, (_, allowed) in MEASURES.items():
        low, high = quartile(name, 0.25), quartile(name, 0.75)
        columns += [(low - SPREAD * (high - low) - allowed).alias(f"{name}_low"), (high + SPREAD * (high - low) + allowed).alias(f"{name}_high")]
    return lineage_cut(rows.select("own.lang", "own.source", *columns))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in blocks(batch.column("text")):
            starts, ends = texts.words(NOT_SPACE)
            at = texts.first(starts)
            chars = _sums((texts.data & 0xC0) != 0x80, starts, ends)
            symbols = np.diff(np.concatenate([[0], np.cumsum(SYMBOLS[texts.data])])[texts.at])
            counts = [np.diff(at), np.diff(np.concatenate([[0], np.cumsum(chars)])[at]), symbols, _duplicate_lines(texts, starts), _repeated_words(texts.hashes(starts, ends), at)]
            own = [batch.column(c).slice(first, len(texts)) for c in batch.schema.names if c != "text"]
            names = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*own, *(pa.array(c.astype(np.int64)) for c in counts)], [*names, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"])


def _sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return total[ends] - total[starts]


def _duplicate_lines(texts, words: np.ndarray) -> np.ndarray:
    starts, ends = texts.lines()
    worded = np.searchsorted(words, ends) > np.searchsorted(words, starts)
    starts, ends = starts[worded], ends[worded]
    text = np.searchsorted(texts.at, starts, "right") - 1
    lines = np.bincount(text, minlength=len(texts))
    keys, place = np.unique(mix(texts.hashes(starts, ends) + text.astype(np.uint64)), return_index=True)
    return lines - np.bincount(text[place], minlength=len(texts)) if len(keys) else lines


def _repeated_words(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    runs = runs_of(words, REPEAT_WINDOW)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))[: len(runs)]
    whole = np.flatnonzero(np.arange(len(runs)) + REPEAT_WINDOW <= at[1:][text])
    runs = mix(runs[whole] + text[whole].astype(np.uint64))
    ordered = np.sort(runs)
    twice = distinct(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(at) - 1, np.int64)
    found = whole[twice[np.minimum(np.searchsorted(twice, runs), len(twice) - 1)] == runs]
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, found, 1)
    np.add.at(edges, found + REPEAT_WINDOW, -1)
    return np.diff(np.concatenate([[0], np.cumsum(np.cumsum(edges[:-1]) > 0)])[at])
