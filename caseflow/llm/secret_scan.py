"""Scan texts for secrets: known patterns, and strings whose characters are close to random.

Known forms are assignments to names such as ``password``, cloud access keys and long
hexadecimal strings. Other secrets are found by entropy: a window slides over each long string
without spaces, and the counts of its characters are updated by the one that enters and the
one that leaves. Random strings from a small alphabet have less entropy, so each alphabet has
its own limit. Letters that follow each other as in ordinary words don't count as random.
Strings that are random but public, such as UUIDs, are on an allow-list.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, pairwise
from math import log2

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.session import ship_package

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
#: Bits per character from which a window looks random, for the characters that it uses. About 99 in
#: 100 random windows reach them. The last class that holds a window decides.
CLASSES = (
    (CANDIDATE, 3.6),
    (re.compile(r"[a-z0-9]{%d,}|[A-Z0-9]{%d,}" % (WINDOW, WINDOW)), 3.2),
    (re.compile(r"[0-9a-f]{%d,}|[0-9A-F]{%d,}" % (WINDOW, WINDOW)), 2.8),
    (re.compile(r"[0-9]{%d,}" % WINDOW), 2.45),
)
#: Letters, each with those that often follow it in words of European languages.
FOLLOWERS = """abcdghilmnprstuvy baeilou cacehiklortu daeilosu eacdefgilmnpqrstvx faefiorstu gehinrsu haeilnort iabcdefglmnoprstvz
    kei ladeilostuy mabeimopu nacdefginostuv obcdgklmnoprstuvw paefhiloprstu qu racdegimnorstuy sacehiopstuy tacehilorstuy
    uabceilmnprst vaei waei xpt yp ze"""
WORD_PAIRS = frozenset(row[0] + letter for row in FOLLOWERS.split() for letter in row[1:])
#: A window with so many pairs of letters is ordinary text if so large a part of them is in ``WORD_PAIRS``.
LEAST_PAIRS, WORD_SHARE = 5, 0.7
#: Public strings that look random: UUIDs, digests named as such, and values marked as examples.
UUID = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
ALLOWED = re.compile(r"sha(1|256|512)[-_=].*|.*(example|placeholder|changeme|xxxx).*", re.IGNORECASE)
_TERMS = [0.0, *(n * log2(n) for n in range(1, WINDOW + 1))]


def find_secrets(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` but ``text``, and ``secrets``: kind, start and end of each find.

    Positions count code points, the end is exclusive. Finds are in order of start, then kind.
    A null text counts as empty.
    """
    ship_package(docs.sparkSession)
    scan = F.pandas_udf(_scan_all, "array<struct<kind string, start int, end int>>")
    return docs.select(*(F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("text", "secrets")), scan(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("secrets"))


def secret_report(docs: DataFrame) -> DataFrame:
    """One row per document: finds by known pattern, a digest of those, and all finds as text."""
    known = F.filter("secrets", lambda s: s.kind != "entropy")
    count = [F.expr(f"cast(size(filter(secrets, s -> s.kind = '{k}')) as long) as n_{k}") for k in KINDS]
    return find_secrets(docs.select("doc_id", "text")).select("doc_id", *count, F.sha2(_as_text(known), 256).alias("base_sha256"), _as_text(F.col("secrets")).alias("spans"))


def _as_text(finds):
    return F.array_join(F.transform(finds, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _scan_all(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in parts:
        yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in scan(text)] for text in texts])


def scan(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of each secret in the text."""
    lower = text.lower()
    assigned = ASSIGN.finditer(text) if any(name in lower for name in ASSIGN_NAMES) else ()
    found = [("assign", m.start(), m.end()) for m in assigned if len(m[2]) >= 6]
    found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    strings = [m.span() for m in CANDIDATE.finditer(text)]
    public = [m.span() for a, b in strings for m in UUID.finditer(text, a, b)]
    for start, end in _without(strings, sorted(public + [(a, b) for _, a, b in found])):
        value = text[start:end]
        if not ALLOWED.fullmatch(value):
            found += [("entropy", start + a, start + b) for a, b in random_spans(value)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _without(strings: list[tuple[int, int]], known: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """What is left of the strings outside known spans: a second secret may be joined to one. Both are in order."""
    k = 0
    for start, end in strings:
        while k < len(known) and known[k][0] < end:
            if start < known[k][0]:
                yield start, known[k][0]
            start = max(start, known[k][1])
            k += 1
        if start < end:
            yield start, end


def random_spans(value: str) -> list[tuple[int, int]]:
    """Parts of the string covered by windows that look random for their alphabet and aren't ordinary words."""
    if len(value) < WINDOW:
        return []
    limits = [0.0] * (len(value) - WINDOW + 1)
    for chars, bits in CLASSES:
        for m in chars.finditer(value):
            limits[m.start() : m.end() - WINDOW + 1] = [bits] * (len(m[0]) - WINDOW + 1)
    letters = ["".join(pair) for pair in pairwise(value.lower())]
    pairs = list(accumulate(map(str.isalpha, letters), initial=0))
    usual = list(accumulate((pair in WORD_PAIRS for pair in letters), initial=0))
    # The entropy is log2(WINDOW) - total / WINDOW, where total sums n * log2(n) over the counts.
    counts = Counter(value[:WINDOW])
    total = sum(_TERMS[n] for n in counts.values())
    spans: list[tuple[int, int]] = []
    for start, limit in enumerate(limits):
        end = start + WINDOW
        if start:
            for char, step in ((value[start - 1], -1), (value[end - 1], 1)):
                total += _TERMS[counts[char] + step] - _TERMS[counts[char]]
                counts[char] += step
        if log2(WINDOW) - total / WINDOW >= limit:
            n = pairs[end - 1] - pairs[start]
            if n >= LEAST_PAIRS and usual[end - 1] - usual[start] >= WORD_SHARE * n:
                continue
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], end)
            else:
                spans.append((start, end))
    return spans
