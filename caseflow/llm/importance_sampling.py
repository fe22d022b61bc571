"""Choose the documents of a corpus that are most like a labelled target, by importance resampling.

Two generative models are counted over hashed word n-grams, one for the target and one for the
whole corpus. A document counts an n-gram once, so that texts that repeat themselves don't
outweigh others. The logarithm of their ratio is a document's importance weight. Adding Gumbel
noise to it and taking the ``k`` largest draws ``k`` documents without replacement, each with a
chance in proportion to its weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.texts import ALPHANUMERIC, blocks, distinct, runs_of
from caseflow.session import lineage_cut, ship_package

#: N-grams are counted by hash in so many buckets; this bounds the models, whatever the corpus.
BUCKETS = 1 << 18
NGRAMS = (1,)
#: Documents added to both counts of an n-gram, so that a rare one weighs little.
PRIOR = 5.0
#: A difference from the expected count below so many standard deviations is taken for chance.
DEVIATIONS = 3.0
#: A ratio counts only from this size of its logarithm, about a factor of two. Smaller ones add up to noise in long texts.
LEAST_RATIO = 0.7
#: Keys are ranked by a histogram of so many bins before the last bin's rows are.
BINS = 1 << 16
#: The target model is counted over at most so many target documents, chosen by hash. Their ids go to every task.
MAX_TARGET = 200_000


def sample_like(docs: DataFrame, target: DataFrame, share: float, seed: int = 0) -> DataFrame:
    """Draw ``share`` of the rows of ``docs`` by their likeness to the documents in ``target``.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``doc_id``. Returns ``doc_id``,
    ``log_weight`` and ``draw_key`` of the drawn rows. Reruns draw the same ones. A null or
    empty text has weight 1 (a logarithm of 0). Without target rows all weigh the same.
    """
    keyed = lineage_cut(weigh(docs, target).withColumn("draw_key", F.col("log_weight") + _gumbel(F.col("doc_id"), seed)))
    return _largest(keyed, "draw_key", share)


def weigh(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id`` and ``log_weight`` of each document."""
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    liked = target.where("doc_id is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TARGET)
    texts = docs.join(F.broadcast(liked.withColumn("liked", F.lit(True))), "doc_id", "left").select("text", F.coalesce("liked", F.lit(False)).alias("liked"))
    counts = texts.mapInArrow(_count, "bucket int, total long, target long").groupBy("bucket").agg(F.sum("total").alias("total"), F.sum("target").alias("target"))
    found = counts.toArrow()
    model = np.zeros((2, BUCKETS))
    model[:, found.column("bucket").to_numpy()] = found.column("total").to_numpy(), found.column("target").to_numpy()
    expected = model[0] * (model[1].sum() / max(1.0, model[0].sum()))
    ratio = np.log((model[1] + PRIOR) / (expected + PRIOR))
    ratio[np.abs(model[1] - expected) < DEVIATIONS * np.sqrt(expected + 1)] = 0
    ratio[np.abs(ratio) < LEAST_RATIO] = 0
    if not model[1].any():
        ratio[:] = 0
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(lambda batches: _score(batches, ratio.astype(np.float32)), f"doc_id {kind}, log_weight double")


def _buckets(texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, the distinct buckets of each text's n-grams, and the texts."""
    starts, ends = texts.words(ALPHANUMERIC)
    words, at = texts.hashes(starts, ends), texts.first(starts)
    text = np.repeat(np.arange(len(texts)), np.diff(at))
    for size in NGRAMS:
        runs = runs_of(words, size)
        whole = text[: len(runs)] == text[size - 1 :]
        pairs = distinct(text[: len(runs)][whole].astype(np.uint64) * np.uint64(BUCKETS) + runs[whole] % np.uint64(BUCKETS)).astype(np.int64)
        yield pairs % BUCKETS, pairs // BUCKETS


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        liked = batch.column("liked").to_numpy(zero_copy_only=False)
        for first, texts in blocks(batch.column("text"), small_letters=True):
            for bucket, text in _buckets(texts):
                counts[0] += np.bincount(bucket, minlength=BUCKETS)
                counts[1] += np.bincount(bucket[liked[first + text]], minlength=BUCKETS)
    used = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[0, used]), pa.array(counts[1, used])], ["bucket", "total", "target"])


def _score(batches: Iterator[pa.RecordBatch], ratio: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in blocks(batch.column("text"), small_letters=True):
            weight = sum(np.bincount(text, ratio[bucket], len(texts)) for bucket, text in _buckets(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(texts)), pa.array(weight)], ["doc_id", "log_weight"])


def _gumbel(key, seed: int):
    """Gumbel noise that depends on the key and the seed alone."""
    uniform = (F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def _largest(rows: DataFrame, column: str, share: float) -> DataFrame:
    """Exactly the ``share`` of rows with the largest values, found without sorting all rows."""
    low, high, n = rows.agg(F.min(column), F.max(column), F.count("*")).first()
    k = round(share * n)
    if not k or k == n:
        return rows if k else rows.limit(0)
    place = F.floor((F.col(column) - low) / (high - low or 1.0) * (BINS - 1)).cast("int")
    rows, above = rows.withColumn("bin", place), 0
    for edge, count in sorted(rows.groupBy("bin").count().collect(), reverse=True):
        if above + count >= k:
            break
        above += count
    last = rows.where(F.col("bin") == edge).orderBy(F.desc(column), "doc_id").limit(k - above)
    return rows.where(F.col("bin") > edge).union(last).drop("bin")


def quality_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Draw from ``docs`` like its good labelled documents, and leave out the share that is toxic.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``, each 0 or 1. The target is what is
    labelled good and not toxic. As many rows are drawn as the labels say aren't toxic.
    """
    share = labels.agg(F.avg((F.coalesce("toxic", F.lit(0)) == 0).cast("double"))).first()[0]
    return sample_like(docs, labels.where("quality = 1 and toxic = 0"), 1.0 if share is None else share)
