"""Stretches of text that repeat the same words over and over, and texts without the repeats.

A run is a stretch of words with a period (words that far apart are equal), long enough to hold
it several times, that its neighbours do not extend. Runs are found in time close to linear:

- Periods up to ``LAGS`` words are too short to sample. Each gets a direct scan for words that
  equal the one that many places on.
- Longer periods are searched by scales, each for periods from P to 1.5 P. The scale hashes
  stretches of 1.5 P words and keeps minimizers, the places whose hash is the least in some window.
  Inside a run the windows repeat one period on, and so do their minimizers. Neighbouring
  minimizers of equal hash therefore give the period, and a place to extend the run from.

Many texts are searched at once, one after the other in one array, the longest first, with a
word between them that occurs nowhere else.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Periods that are scanned for directly.
LAGS = 16
#: Words that are searched at once. A longer text is searched alone.
GROUP = 1 << 18

_FOUND = "struct<runs:array<struct<start:long,length:long,period:long>>,collapsed:string>"
_PRIME = np.uint64(2**31 - 1)
_BASES = (1_203_947_511, 771_048_367)


def _reduced(values: np.ndarray) -> np.ndarray:
    """Values modulo the prime 2^31 - 1."""
    for _ in range(2):
        values = (values & _PRIME) + (values >> np.uint64(31))
    return np.where(values == _PRIME, np.uint64(0), values)


class _Hashes:
    """Hashes of any stretch of an array of words, from sums of its powers."""

    def __init__(self, words: np.ndarray) -> None:
        self.size = len(words)
        values = words.astype(np.uint64) + np.uint64(1)
        self.parts = []
        for base in _BASES:
            powers = np.ones(1, np.uint64)
            while len(powers) <= self.size:
                powers = np.concatenate([powers, _reduced(powers * np.uint64(pow(base, len(powers), int(_PRIME))))])
            sums = np.zeros(self.size + 1, np.uint64)
            np.cumsum(_reduced(values * powers[:self.size]), out=sums[1:])
            self.parts.append((_reduced(sums), powers[self.size::-1]))

    def at(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """The hash of the words from each start to its end."""
        first, second = (_reduced(_reduced(sums[ends] + _PRIME - sums[starts]) * back[starts])
                         for sums, back in self.parts)
        return (first << np.uint64(31)) | second


def _window_best(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` (minimum or maximum) of each window of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values = best(values[:-size], values[size:])
        size *= 2
    return best(values[:len(values) - (width - size)], values[width - size:])


def _seeds(hashes: _Hashes, size: int, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in the first ``size`` words and the distance, from over ``period`` to 1.5 times it, at which they repeat."""
    length = period * 3 // 2
    # A run of three periods has room for a window of this many places and for the same one a period on.
    width = 2 * period + 3 - length
    found = hashes.at(slice(0, size - length + 1), slice(length, size + 1))
    least = _window_best(found, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(_window_best(np.concatenate([edge, least, edge]), width, np.maximum) == found)
    order = chosen[np.argsort(found[chosen], kind="stable")]
    gap = np.diff(order)
    near = (found[order[1:]] == found[order[:-1]]) & (gap > period) & (gap <= length)
    return order[:-1][near], gap[near]


def _extended(hashes: _Hashes, at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the stretch around each place in which words equal those a period on."""
    start, end = at.copy(), at.copy()
    for step in 1 << np.arange(hashes.size.bit_length())[::-1]:
        fits = np.flatnonzero(end + period + step <= hashes.size)
        a, b = end[fits], end[fits] + period[fits]
        end[fits[hashes.at(a, a + step) == hashes.at(b, b + step)]] += step
        fits = np.flatnonzero(start >= step)
        a, b = start[fits], start[fits] + period[fits]
        start[fits[hashes.at(a - step, a) == hashes.at(b - step, b)]] -= step
    return start, end + period


def _lag_runs(words: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    equal = np.zeros(max(len(words) - period, 0) + 2, np.int8)
    equal[1:-1] = words[:-period] == words[period:]
    edges = np.flatnonzero(equal[1:] != equal[:-1])
    return edges[::2], edges[1::2] + period


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """The runs (start, length, period) of each text, a text being an array of word numbers."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    sizes = np.array([len(texts[i]) for i in order], np.int64)
    bounds = np.concatenate([[0], np.cumsum(sizes + 1)])
    ends = bounds[1:] - 1
    words = np.zeros(bounds[-1], np.int64)
    words[ends] = np.arange(len(texts))
    inside = np.ones(len(words), bool)
    inside[ends] = False
    words[inside] = np.concatenate([texts[i] for i in order]) + len(texts) if len(texts) else 0

    def prefix(least: int) -> int:
        """Words of the texts that have at least so many."""
        return int(bounds[np.searchsorted(-sizes, -least, "right")])

    found = []
    for period in range(1, LAGS + 1):
        start, end = _lag_runs(words[:prefix(max(LEAST_WORDS, LEAST_PERIODS * period))], period)
        found.append((start, end, np.full(len(start), period)))
    period, hashes = LAGS, None
    while size := prefix(LEAST_PERIODS * (period + 1)):
        hashes = hashes or _Hashes(words[:size])
        at, gap = _seeds(hashes, size, period)
        found.append((*_extended(hashes, at, gap), gap))
        period = period * 3 // 2
    start, end, period = map(np.concatenate, zip(*found))
    long = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    start, end, period = start[long], end[long], period[long]
    # A stretch is also found by multiples of its period; the least one counts.
    place = np.lexsort((period, end, start))
    start, end, period = start[place], end[place], period[place]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[new], end[new], period[new]
    place = np.lexsort((period, start))
    start, end, period = start[place], end[place], period[place]
    cuts = np.searchsorted(start, bounds)
    out = [np.empty((0, 3), np.int64)] * len(texts)
    for text, first, a, b in zip(order, bounds, cuts[:-1], cuts[1:]):
        if a < b:
            out[text] = np.stack([start[a:b] - first, end[a:b] - start[a:b], period[a:b]], 1)
    return out


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words that no run repeats, with one space between them."""
    if len(runs):
        start, length, period = runs.T
        depth = np.zeros(len(words) + 1, np.int64)
        np.add.at(depth, start + period, 1)
        np.add.at(depth, start + length, -1)
        return b" ".join(compress(words, (np.cumsum(depth[:-1]) == 0).tolist()))
    return b" ".join(words)


def _groups(column: pa.Array) -> Iterator[list[list[bytes]]]:
    group, size = [], 0
    for text in column:
        words = (text.as_py() or b"").split()
        if group and size + len(words) > GROUP:
            yield group
            group, size = [], 0
        group.append(words)
        size += len(words)
    if group:
        yield group


def _searched(column: pa.Array) -> pa.Array:
    all_runs, texts = [], []
    for group in _groups(column.cast(pa.binary())):
        number = defaultdict(count().__next__).__getitem__
        runs = find_runs([np.fromiter(map(number, words), np.int64, len(words)) for words in group])
        texts += map(_collapsed, group, runs)
        all_runs += runs
    counts = np.concatenate([[0], np.cumsum([len(r) for r in all_runs])]).astype(np.int32)
    fields = np.concatenate(all_runs).T if all_runs else np.empty((3, 0), np.int64)
    lists = pa.ListArray.from_arrays(pa.array(counts), pa.StructArray.from_arrays(
        [pa.array(np.ascontiguousarray(f)) for f in fields], ["start", "length", "period"]))
    return pa.StructArray.from_arrays([lists, pa.array(texts, pa.binary()).cast(pa.string())], ["runs", "collapsed"])


def periodic_runs(docs: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """``docs`` with the runs of each text by start and period, and the text without their repeats.

    Words are what ASCII white space separates; a run's ``start`` is the number of its first word,
    from 0. A run has at least 24 words and three periods. ``collapsed`` keeps the first period of
    each run and has its words joined by single spaces. A missing or empty text has no runs and
    collapses to an empty one. Columns of ``docs`` named like the results are replaced.
    """
    search = F.arrow_udf(_searched, _FOUND)
    found = docs.withColumn(runs, search(F.col(text)))
    return found.withColumns({collapsed: F.col(runs)["collapsed"], runs: F.col(runs)["runs"]})
