"""Passages that repeat themselves: maximal runs of words with a fixed period.

Short periods are found by comparing the words at each distance.  For longer
ones, passages of several lengths (the scales) are hashed and the smallest hash
of every window is marked.  Inside a run these minima come again one period
later, so two equal neighbouring minima name a period and a place, from which
the run is extended word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Words and periods that a run holds at least.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Periods up to this one are found by direct comparison.
SHORT = LEAST_WORDS // LEAST_PERIODS

FOUND = "doc_id {id_type}, runs array<struct<start:long,length:long,period:long>>, text string"


def least_length(period: int) -> int:
    return max(LEAST_WORDS, LEAST_PERIODS * period)


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hashes of pairs, in order."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + b * np.uint64(0xC2B2AE3D27D4EB4F)
    x ^= x >> np.uint64(29)
    return x * np.uint64(0xBF58476D1CE4E5B9)


def _scales(longest: int) -> Iterator[tuple[int, int]]:
    """(passage, window) for all periods from SHORT + 1 to ``longest``.

    A passage at least as long as the period occurs once in it, and a run of
    three periods still holds two windows of its minima one period apart.
    """
    low = SHORT + 1
    while low <= longest:
        passage = low * 3 // 2
        yield passage, 2 * low - passage + 1
        low = passage + 1


def _minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest hash of every window, ascending; the first of equals counts."""
    place = np.uint64(len(hashes).bit_length())
    low = (hashes >> place << place) | np.arange(len(hashes), dtype=np.uint64)
    size = 1
    while size < window:
        step = min(size, window - size)
        low, size = np.minimum(low[:-step], low[step:]), size + step
    marked = low[np.append(True, low[1:] != low[:-1])]
    return (marked & ((np.uint64(1) << place) - np.uint64(1))).astype(np.int64)


def _equal(a: np.ndarray, b: np.ndarray) -> int:
    """How many words ``a`` and ``b`` (of one length) have in common from the start."""
    at, size = 0, 64
    while at < len(a):
        other = np.flatnonzero(a[at:at + size] != b[at:at + size])
        if len(other):
            return at + int(other[0])
        at, size = at + size, 2 * size
    return len(a)


def _short_runs(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    for period in range(1, min(SHORT, len(words) // LEAST_PERIODS) + 1):
        same = np.flatnonzero(words[period:] == words[:-period])
        if len(same) < LEAST_WORDS - period:
            continue
        gaps = np.flatnonzero(np.diff(same) != 1)
        for first, last in zip(same[np.append(0, gaps + 1)].tolist(), same[np.append(gaps, -1)].tolist(), strict=True):
            if last - first + 1 + period >= LEAST_WORDS:
                yield first, last - first + 1 + period, period


def _long_runs(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    base, span = words.view(np.uint64), 1  # hashes of all passages of ``span`` words
    for passage, window in _scales(len(words) // LEAST_PERIODS):
        while 2 * span <= passage:
            base, span = _mixed(base[:-span], base[span:]), 2 * span
        rest = passage - span
        hashes = _mixed(base[:-rest], base[rest:]) if rest else base
        marked = _minima(hashes, window)
        order = np.argsort(hashes[marked], kind="stable")
        marked, value = marked[order], hashes[marked[order]]
        again = value[1:] == value[:-1]
        if not again.any():
            return  # no passage occurs twice, so no longer one does
        period = np.diff(marked)
        again &= period <= passage
        place, period = marked[:-1][again], period[again]
        order, last, reached = np.lexsort((place, period)), 0, 0
        for at, p in zip(place[order].tolist(), period[order].tolist(), strict=True):
            if p == last and at < reached:
                continue
            end = at + _equal(words[at:-p], words[at + p:]) + p
            start = at - _equal(words[:at][::-1], words[p:at + p][::-1])
            last, reached = p, end - p
            if end - start >= least_length(p):
                yield start, end - start, p


def periodic_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of ``words`` (64-bit integers), by start and period.

    A run is a stretch whose words equal those one period later, which no
    neighbouring word extends, of at least 24 words and 3 periods; its period
    is the smallest that it has.
    """
    found = {}
    for start, length, period in (*_short_runs(words), *_long_runs(words)):
        found[start, length] = min(period, found.get((start, length), period))
    return sorted((start, length, period) for (start, length), period in found.items())


def _examined(text: str | None) -> tuple[list[tuple[int, int, int]], str]:
    words = (text or "").encode().split()  # bytes: only space and the control characters 9 to 13 part words
    runs = periodic_runs(np.fromiter(map(hash, words), np.int64, len(words)))
    if runs:
        steps = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            steps[start + period] += 1
            steps[start + length] -= 1
        words = [word for word, inside in zip(words, np.cumsum(steps[:-1]).tolist(), strict=True) if not inside]
    return runs, b" ".join(words).decode()


def collapse_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, text) for every row of ``docs`` (doc_id, text).

    Words are parted by space and the control characters 9 to 13.  ``runs`` has
    start (word number from 0), length and period in words of every run, by
    start and period.  ``text`` is left without what the runs repeat: a word
    goes if it lies in any run after that run's first period.  The words left
    are joined by one space.  Null, empty and blank texts have no runs and an
    empty text; repeated rows are returned as often as they occur.
    """
    def examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        for batch in batches:
            runs, texts = zip(*(_examined(text.as_py()) for text in batch.column("text")), strict=True)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(runs, kind), pa.array(texts, pa.string())],
                                             ["doc_id", "runs", "text"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(examine, FOUND.format(id_type=id_type))
