"""Identify the language of web pages by joining several kinds of evidence in Bayes' rule.

The text gives a likelihood for each language, from letter sequences counted over labelled
documents. The language that the page's markup declares is weighed by how often pages of each
language declare it. The prior comes from the page's address: the languages of all pages, then
of those with the same address suffix, the same domain and the same host, each level smoothed
by the one above. All counts are grouped sums over the pages themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.texts import blocks, mix
from caseflow.session import lineage_cut, ship_package

#: Letter sequences are counted by hash in so many buckets for each language.
BUCKETS = 1 << 14
#: Sequences overlap, so each is weaker evidence than an independent one.
TEXT_WEIGHT = 1 / 3
#: A level of the address counts as much as the one above once it has so many pages.
SMOOTHING = 5.0
LEVELS = ("suffix", "domain", "host")

HOST = r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/@]*@)?([^/:?#]+)"
DECLARED = r"""(?i)<html[^>]*\slang\s*=\s*["']?([a-z]+)"""
MARKUP = r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->|<[^>]*>"


def train_text_model(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and the logarithm of each bucket's share in each of them.

    ``labelled`` has ``text`` and ``lang``; rows without a language are left out.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.where("lang is not null").select("lang", F.col("text").cast("string").alias("text"))
    counts = rows.mapInArrow(_count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    langs = sorted(counts.lang.unique())
    model = np.ones((len(langs), BUCKETS))
    model[np.searchsorted(langs, counts.lang), counts.bucket] += counts.n
    return langs, np.log(model / model.sum(1, keepdims=True))


def identify(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """The language of each page, with its probability.

    ``pages`` has ``page_id``, ``url`` and ``html``. Returns ``page_id``, ``host``, ``declared``
    (from the ``lang`` attribute), ``text_lang`` (by the text alone), ``lang`` and
    ``probability``. Missing evidence of one kind leaves the decision to the others. If no
    labelled row has a language, there is no choice, and both are null.
    """
    langs, model = train_text_model(labelled)
    html, url = F.coalesce("html", F.lit("")), F.coalesce("url", F.lit(""))
    rows = pages.select(
        "page_id",
        F.lower(F.regexp_extract(url, HOST, 1)).alias("host"),
        F.lower(F.regexp_extract(html, DECLARED, 1)).alias("declared"),
        F.regexp_replace(html, MARKUP, " ").alias("text"),
    )
    if not langs:
        return rows.select("page_id", "host", "declared", *(F.lit(None).cast(kind).alias(c) for c, kind in (("text_lang", "string"), ("lang", "string"), ("probability", "double"))))
    kind = rows.schema["page_id"].dataType.simpleString()
    schema = f"page_id {kind}, host string, declared string, likelihood array<double>, belief array<double>"
    rows = rows.mapInArrow(lambda batches: _score(batches, model.astype(np.float32)), schema)
    rows = lineage_cut(rows.withColumn("suffix", F.substring_index("host", ".", -1)).withColumn("domain", F.substring_index("host", ".", -2)))

    sums = [F.coalesce(F.sum(F.col("belief")[k]), F.lit(0.0)) for k in range(len(langs))]
    overall = np.array(rows.agg(F.array(*sums)).first()[0]) + 1
    for key in (*LEVELS, "declared"):
        rows = rows.join(lineage_cut(rows.groupBy(key).agg(F.array(*sums).alias(f"{key}_pages"))), key)
    schema = f"page_id {kind}, host string, declared string, text_lang string, lang string, probability double"
    return rows.mapInArrow(lambda batches: _decide(batches, langs, overall), schema)


def _decide(batches: Iterator[pa.RecordBatch], langs: list[str], overall: np.ndarray) -> Iterator[pa.RecordBatch]:
    names = np.array(langs)
    for batch in batches:

        def matrix(column: str, batch: pa.RecordBatch = batch) -> np.ndarray:
            return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(langs))

        # The page's own text has its say already, so it is taken out of all counts.
        own = matrix("belief")
        prior = overall / overall.sum()
        for level in LEVELS:
            prior = SMOOTHING * prior + np.maximum(matrix(f"{level}_pages") - own, 0)
            prior /= prior.sum(1, keepdims=True)
        declares = (np.maximum(matrix("declared_pages") - own, 0) + 1) / (overall + len(langs))
        posterior = _from_logs(np.log(prior) + np.log(declares) + matrix("likelihood"))
        found = [names[own.argmax(1)], names[posterior.argmax(1)], posterior.max(1)]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("page_id", "host", "declared")), *map(pa.array, found)], ["page_id", "host", "declared", "text_lang", "lang", "probability"])


def _from_logs(logs: np.ndarray) -> np.ndarray:
    """Probabilities in each row in proportion to numbers given by their logarithms."""
    values = np.exp(logs - logs.max(1, keepdims=True))
    return values / values.sum(1, keepdims=True)


def _buckets(texts) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each sequence of three bytes, and the text in which it starts."""
    data = texts.data.astype(np.uint64)
    grams = data[:-2] + (data[1:-1] << np.uint64(8)) + (data[2:] << np.uint64(16))
    return (mix(grams) % np.uint64(BUCKETS)).astype(np.int64), np.repeat(np.arange(len(texts)), np.diff(texts.at))[: len(grams)]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), dtype=object)
        for first, texts in blocks(batch.column("text"), small_letters=True):
            bucket, text = _buckets(texts)
            own = langs[first : first + len(texts)]
            for lang in set(own):
                counts[lang] = counts.get(lang, 0) + np.bincount(bucket[(own == lang)[text]], minlength=BUCKETS)
    for lang, n in counts.items():
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(n[used], pa.int64())], ["lang", "bucket", "n"])


def _score(batches: Iterator[pa.RecordBatch], model: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in blocks(batch.column("text"), small_letters=True):
            bucket, text = _buckets(texts)
            logs = np.stack([np.bincount(text, row[bucket], len(texts)) for row in model], axis=1) * TEXT_WEIGHT
            own = [batch.column(c).slice(first, len(texts)) for c in ("page_id", "host", "declared")]
            ends = np.arange(len(texts) + 1, dtype=np.int32) * len(model)
            lists = [pa.ListArray.from_arrays(ends, x.ravel()) for x in (logs, _from_logs(logs))]
            yield pa.RecordBatch.from_arrays([*own, *lists], ["page_id", "host", "declared", "likelihood", "belief"])

