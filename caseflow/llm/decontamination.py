"""Benchmark decontamination with a positional inverted index over the training texts.

The index is a table. Each row is a segment: for a few megabytes of documents it lists, term
by term, the positions at which the term occurs. A phrase is looked up in each segment by its
rarest term there; the lists of its other terms, moved by their offsets in the phrase, are
intersected with what is left. A document never spans two segments, so looking up needs no
shuffle, and a frequent term's list is spread over all segments.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.other_columns import join_keys, with_keys
from caseflow.llm.texts import ALPHANUMERIC, blocks
from caseflow.session import lineage_cut, release, ship_package

#: Characters of test items looked up in one pass over the index; more items take more passes.
ITEM_CHARS = 20_000_000
#: Segments in one file of the index. A task holds a file's segments in memory, however many documents it indexes.
FILE_SEGMENTS = 8


def build_index(docs: DataFrame) -> DataFrame:
    """Store the positions of all terms of ``docs`` (``doc_id``, ``text``) in the shared folder.

    A term is a run of ASCII letters and digits and characters beyond ASCII; A-Z count as a-z.
    Null and empty texts are listed without terms.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"segment long, doc_ids array<{kind}>, starts array<int>, terms array<long>, lists array<int>, positions array<int>"
    return lineage_cut(docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(_segments, schema), rows_per_file=FILE_SEGMENTS)


def find_items(index: DataFrame, items: DataFrame, window: int = 13, slop: int = 2) -> DataFrame:
    """Look up every run of ``window`` words of the test items in the index.

    ``items`` has ``item_id`` and ``text``. An item with fewer words is looked up as one run;
    one without words, or with a null text, matches nothing. Returns a row per document:
    ``doc_id``, ``n_words``, ``hits`` (numbers of its words inside an exact match),
    ``items`` (sorted ids, as strings, of items with an exact match) and ``near_items`` (those
    with a run whose words all lie at most ``slop`` words off their place). A null id counts
    as an empty one.
    """
    kind = index.schema["doc_ids"].dataType.elementType.simpleString()
    schema = f"segment long, row int, doc_id {kind}, n_words long, hits array<int>, items array<string>, near_items array<string>"
    found = [index.mapInArrow(lambda rows, runs=_item_runs(part, window): _look_up(rows, runs, slop), schema) for part in _parts(items)]
    matches = reduce(DataFrame.union, found)
    if len(found) > 1:
        joined = [F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("hits", "items", "near_items")]
        matches = matches.groupBy("segment", "row").agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), *joined)
    return matches.drop("segment", "row")


def contamination(docs: DataFrame, items: DataFrame, window: int = 13, percent: int = 5) -> DataFrame:
    """The matches of each document, and whether they cover at least ``percent`` of its words."""
    hit = F.size("hits").cast("long")
    index = build_index(docs)
    matches = lineage_cut(find_items(index, items, window))
    release(index)
    return matches.withColumn("n_hit", hit).withColumn("contaminated", (hit > 0) & (100 * hit >= percent * F.col("n_words")))


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document: how many words and items match, a digest of the items, and the verdict."""
    return contamination(docs, items).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated", "near_items"
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, with all their columns. Each text under a shared or null ``doc_id`` is judged for itself."""
    return join_keys(docs, contamination(with_keys(docs), items).where("contaminated"), "left_anti")


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for first, texts in blocks(batch.column("text"), small_letters=True):
            starts, ends = texts.words(ALPHANUMERIC)
            words = texts.hashes(starts, ends).view(np.int64)
            order = np.argsort(words, kind="stable")
            words = words[order]
            lists = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]])) if len(words) else np.zeros(0, np.int64)
            row = [[next(number)], batch.column("doc_id").slice(first, len(texts)), texts.first(starts), words[lists], np.append(lists, len(words)), order]
            kinds = [None, None, pa.int32(), pa.int64(), pa.int32(), pa.int32()]
            arrays = [pa.array(row[0], pa.int64()), *(_one_list(pa.array(x, k) if k else x) for x, k in zip(row[1:], kinds[1:], strict=True))]
            yield pa.RecordBatch.from_arrays(arrays, ["segment", "doc_ids", "starts", "terms", "lists", "positions"])


def _one_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _parts(items: DataFrame) -> Iterator[tuple[list[str], list[str]]]:
    """The items' ids and texts, ``ITEM_CHARS`` at a time."""
    ids, texts, size = [], [], 0
    for item, text in items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.coalesce("text", F.lit(""))).toLocalIterator():
        ids.append(item)
        texts.append(text)
        size += len(text)
        if size >= ITEM_CHARS:
            yield ids, texts
            ids, texts, size = [], [], 0
    yield ids, texts


def _item_runs(part: tuple[list[str], list[str]], window: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Distinct runs of item words, grouped by length: a row of term hashes each, and the run's item."""
    runs: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    ids = np.array(part[0], dtype=object)
    for first, texts in blocks(pa.array(part[1], pa.string()), small_letters=True):
        starts, ends = texts.words(ALPHANUMERIC)
        words, at = texts.hashes(starts, ends).view(np.int64), texts.first(starts)
        for i, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)):
            if a < b:
                own = np.lib.stride_tricks.sliding_window_view(words[a:b], min(window, b - a))
                runs.setdefault(own.shape[1], []).append((own, np.repeat(ids[first + i : first + i + 1], len(own))))
    return [tuple(np.concatenate(x) for x in zip(*own, strict=True)) for own in runs.values()]


def _look_up(batches: Iterator[pa.RecordBatch], runs: list[tuple[np.ndarray, np.ndarray]], slop: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            ids = batch.column("doc_ids")[k].values
            starts, terms, lists, positions = (batch.column(c)[k].values.to_numpy(zero_copy_only=False) for c in ("starts", "terms", "lists", "positions"))
            hits = np.zeros(len(positions) + 1, np.int32)
            exact: list[set[str]] = [set() for _ in range(len(ids))]
            near: list[set[str]] = [set() for _ in range(len(ids))]
            for words, items in runs if len(positions) else ():
                for off, found in ((0, exact), (slop, near)):
                    run, place = _places(words, terms, lists, positions, off)
                    owner = np.searchsorted(starts, place, "right") - 1
                    whole = (place >= starts[owner]) & (place + words.shape[1] <= starts[owner + 1])
                    run, place, owner = run[whole], place[whole], owner[whole]
                    for doc, item in zip(owner.tolist(), items[run], strict=True):
                        found[doc].add(item)
                    if off == 0:
                        np.add.at(hits, place, 1)
                        np.add.at(hits, place + words.shape[1], -1)
            hit = np.flatnonzero(np.cumsum(hits[:-1]) > 0)
            cuts = np.searchsorted(hit, starts)
            own = hit - starts[np.searchsorted(starts, hit, "right") - 1]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(ids), batch.column("segment")[k].as_py())), pa.array(np.arange(len(ids), dtype=np.int32)), ids, pa.array(np.diff(starts).astype(np.int64)),
                    pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(own, pa.int32())), *(pa.array([sorted(x) for x in found], pa.list_(pa.string())) for found in (exact, near)),
                ],
                ["segment", "row", "doc_id", "n_words", "hits", "items", "near_items"],
            )


def _places(words: np.ndarray, terms: np.ndarray, lists: np.ndarray, positions: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs in ``words`` occur, each word at most ``slop`` off its place: numbers of runs, and places."""
    term = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
    run = np.flatnonzero((terms[term] == words).all(1))
    term = term[run]
    length = lists[term + 1] - lists[term]
    by_length = np.argsort(length, axis=1)
    rarest = by_length[:, 0]
    each = np.arange(len(run))
    times = length[each, rarest]
    at = np.repeat(lists[term[each, rarest]] - np.cumsum(times) + times, times) + np.arange(times.sum())
    each = np.repeat(each, times)
    place = positions[at].astype(np.int64) - rarest[each]
    # All lists as one sorted array: a position is raised by the number of its term.
    span = len(positions) + words.shape[1] + 2 * slop + 1
    listed = np.repeat(np.arange(len(terms)) * span, np.diff(lists)) + positions
    for k in range(1, words.shape[1]):
        column = by_length[each, k]
        least = term[each, column] * span + np.maximum(place + column - slop, 0)
        most = term[each, column] * span + place + column + slop
        left = listed[np.minimum(np.searchsorted(listed, least), len(listed) - 1)]
        keep = (left >= least) & (left <= most)
        each, place = each[keep], place[keep]
    return run[each], place
