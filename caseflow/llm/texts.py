"""Texts of an Arrow column as one byte array, with words, lines and hashes found by array operations.

Every text operator that runs numpy inside Spark's tasks reads its column through ``blocks``.
A hash has 64 bits. Two different words share one with a chance of about 1 in 2**56, so
results that compare hashes are exact in practice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once. A longer text forms a block of its own.
BLOCK_BYTES = 4_000_000
_STEP = 0x5851F42D4C957F2D
_INVERSE = pow(_STEP, -1, 2**64)

#: Bytes that are part of a word: all but space, tab, newline, vertical tab, form feed and return.
NOT_SPACE = ~np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Bytes that are part of a word: ASCII digits, small letters and every character beyond ASCII.
ALPHANUMERIC = np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])
_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit number over all bits, so that near numbers have nothing in common."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    if len(_POWERS.get(base, ())) < n:
        steps = np.full(max(n, BLOCK_BYTES + 20_000), base, np.uint64)
        steps[0] = 1
        _POWERS[base] = np.cumprod(steps)
    return _POWERS[base][:n]


class Texts:
    """Some texts end to end, a newline after each: text ``i`` is ``data[at[i]:at[i + 1] - 1]``."""

    def __init__(self, data: np.ndarray, at: np.ndarray, small_letters: bool):
        self.data = _SMALL[data] if small_letters else data
        self.at = at
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.at) - 1

    def words(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each longest run of the bytes marked in ``inside``, which has no newline."""
        mask = inside[self.data]
        edges = np.flatnonzero(mask[1:] != mask[:-1]) + 1
        if len(mask) and mask[0]:
            edges = np.concatenate([[0], edges])
        return edges[0::2], edges[1::2]

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each line; a text has one line more than newlines of its own."""
        ends = np.flatnonzero(self.data == 0x0A)
        return np.concatenate([[0], ends[:-1] + 1]).astype(np.int64), ends

    def first(self, starts: np.ndarray) -> np.ndarray:
        """For each text the number of the first of ``starts`` in it, and last their count."""
        return np.searchsorted(starts, self.at)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the bytes from each start to its end, equal for equal bytes anywhere."""
        if self._sums is None:
            terms = _BYTES[self.data]
            terms *= _powers(_STEP, len(terms))
            self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
        return mix((self._sums[ends] - self._sums[starts]) * _powers(_INVERSE, len(self._sums))[starts])


def blocks(column: pa.Array | pa.ChunkedArray, small_letters: bool = False) -> Iterator[tuple[int, Texts]]:
    """The column's texts in blocks of about ``BLOCK_BYTES``, each with its first row; null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    column = pc.binary_join_element_wise(column, pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
    if not len(column):
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + BLOCK_BYTES, "right")) - 1)
        yield first, Texts(data[at[first] : at[last]], at[first : last + 1] - at[first], small_letters)
        first = last


def runs_of(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive words, given the words' hashes."""
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        runs = mix(runs + words[k : k + len(runs)] + np.uint64(k + 1))
    return runs


def distinct(values: np.ndarray) -> np.ndarray:
    """The values sorted, each once."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def shingle_sets(texts: Texts, size: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``size`` words between white space.

    A text with fewer words has its whole sequence as its one run, a text without words has none.
    """
    starts, ends = texts.words(NOT_SPACE)
    words, first = texts.hashes(starts, ends), texts.first(starts).tolist()
    runs = runs_of(words, size)
    return [distinct(runs[a : b - size + 1]) if b - a >= size else runs_of(words[a:b], max(1, b - a)) for a, b in zip(first[:-1], first[1:], strict=True)]
