"""Benchmark leaks in training text, found by counting shared q-grams and aligning what remains.

A passage that holds ``m`` benchmark characters with at most ``k`` edits shares at least
``m - q + 1 - k * q`` of their q-grams (the q-gram lemma), all within ``k`` diagonals of
each other. Texts are scanned once; shared q-grams are counted in overlapping diagonal
bands, and only bands that reach this number are aligned.

Benchmark items are cut into overlapping spans, so that a leaked part of an item counts as
well. Letter case (A-Z) and the kind of white space make no difference. Lengths and edits
are counted in UTF-8 bytes, positions in the result in characters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from clickloom.llm.tokens import text_buffer

Q = 8
#: Longest benchmark span compared at once, the step between spans and the edits allowed in each.
SPAN = 100
STEP = 50
EDIT_RATE = 0.1
#: Shorter items are common phrases, which only count as leaks if they are found letter by letter.
INEXACT = 24
#: Shared q-grams counted at once.
HITS = 1 << 20
#: Most benchmark bytes that one index holds; a larger benchmark gives several.
BLOCK = 2_000_000
GROUP = 1 << 18
_FILTER_BITS = 22

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[9:14] = 32


def _grams(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position on, as one number."""
    out = np.empty(max(len(data) - Q + 1, 0), np.uint64)
    for shift in range(min(Q, len(out))):
        size = (len(data) - shift) // Q * Q
        out[shift::Q] = data[shift:shift + size].view(np.uint64)
    return out


def _slot(grams: np.ndarray) -> np.ndarray:
    return ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)


@dataclass
class LeakIndex:
    """Spans of benchmark items and where each of their q-grams occurs."""

    items: np.ndarray
    spans: np.ndarray
    lengths: np.ndarray
    edits: np.ndarray
    grams: np.ndarray
    span_of: np.ndarray
    place_of: np.ndarray
    present: np.ndarray

    @classmethod
    def build(cls, texts: list[str]) -> LeakIndex:
        items, spans = [], []
        for item, text in enumerate(texts):
            data = _FOLD[np.frombuffer(text.encode(), np.uint8)]
            last = max(len(data) - SPAN, 0)
            for start in [*range(0, last, STEP), last]:
                items.append(item)
                spans.append(data[start:start + SPAN])
        lengths = np.array([len(s) for s in spans], np.int64)
        # Never so many edits that the lemma asks for no shared q-gram.
        edits = np.minimum((lengths * EDIT_RATE).astype(np.int64), (lengths - Q) // Q) * (lengths >= INEXACT)
        grams = np.concatenate([_grams(s) for s in spans])
        counts = lengths - Q + 1
        order = np.argsort(grams, kind="stable")
        place = np.arange(len(grams)) - np.repeat(np.cumsum(counts) - counts, counts)
        padded = np.zeros((len(spans), SPAN), np.uint8)
        for row, span in enumerate(spans):
            padded[row, :len(span)] = span
        present = np.zeros(1 << _FILTER_BITS, bool)
        present[_slot(grams)] = True
        return cls(np.array(items), padded, lengths, edits, grams[order],
                   np.repeat(np.arange(len(spans)), counts)[order], place[order], present)

    def _bands(self, data: np.ndarray, bounds: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Diagonal bands with enough shared q-grams: the text, the span and the first diagonal of each.

        Repeated characters share q-grams with every place of a like span, so the pairs are counted
        a bounded number at a time.
        """
        grams = _grams(data)
        at = np.flatnonzero(self.present[_slot(grams)])
        text = np.searchsorted(bounds, at, "right") - 1
        whole = at + Q <= bounds[text + 1]
        at, text = at[whole], text[whole]
        low = np.searchsorted(self.grams, grams[at], "left")
        many = np.searchsorted(self.grams, grams[at], "right") - low
        total = np.cumsum(many)
        bands = (int(np.diff(bounds).max(initial=0)) + SPAN) // half + 2
        cuts = np.searchsorted(total, np.arange(0, int(many.sum()), HITS), "right")
        keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for first, last in zip(cuts, [*cuts[1:], len(at)]):
            n = many[first:last]
            entry = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low[first:last], n)
            diagonal = np.repeat(at[first:last] - bounds[text[first:last]], n) - self.place_of[entry]
            key = (np.repeat(text[first:last], n) * len(self.lengths) + self.span_of[entry]) * bands + (diagonal + SPAN) // half + 1
            new, more = np.unique(np.concatenate([key, key - 1]), return_counts=True)
            keys, place = np.unique(np.concatenate([keys, new]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, more]), len(keys)).astype(np.int64)
        span = keys // bands % len(self.lengths)
        near = counts >= self.lengths[span] - Q + 1 - self.edits[span] * Q
        keys, span = keys[near], span[near]
        return keys // bands // len(self.lengths), span, (keys % bands - 1) * half - SPAN

    def _edits(self, data: np.ndarray, spans: np.ndarray, starts: np.ndarray, width: int
               ) -> tuple[np.ndarray, np.ndarray]:
        """Fewest edits of each span against the text, beginning within ``width`` places from its
        start and staying on those diagonals, and the diagonal where the best alignment ends."""
        diagonals = np.arange(width)
        cost = np.zeros((len(spans), width), np.int16)
        lengths = self.lengths[spans]
        best = cost.copy()
        for row in range(int(lengths.max(initial=0))):
            at = starts[:, None] + diagonals + row
            text = np.where((at >= 0) & (at < len(data)), data[np.clip(at, 0, len(data) - 1)], 0)
            step = cost + (text != self.spans[spans, row][:, None])
            step[:, :-1] = np.minimum(step[:, :-1], cost[:, 1:] + 1)
            cost = (np.minimum.accumulate(step - diagonals, axis=1) + diagonals).astype(np.int16)
            best[lengths == row + 1] = cost[lengths == row + 1]
        return best.min(axis=1), best.argmin(axis=1)

    def leaks(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Rows of (text, item, first byte, last byte + 1, edits) over texts that lie in one buffer."""
        half = int(self.edits.max(initial=0)) + 1
        text, span, start = self._bands(data, bounds, half)
        found = []
        for one in np.unique(text):
            mine = text == one
            body = data[bounds[one]:bounds[one + 1]]
            edits, shift = self._edits(body, span[mine], start[mine], 2 * half)
            close = edits <= self.edits[span[mine]]
            first = np.maximum(start[mine] + shift, 0)[close]
            spans = span[mine][close]
            found.append(np.stack([np.full(len(spans), one), self.items[spans], first,
                                   np.minimum(first + self.lengths[spans], len(body)), edits[close]], 1))
        return np.concatenate(found) if found else np.empty((0, 5), np.int64)


def _leak_column(ids: pa.Array, index: LeakIndex, text: str, kind: str) -> Column:
    @F.arrow_udf(f"array<struct<item:{kind},start:long,end:long,edits:long>>")
    def leaks(column: pa.Array) -> pa.Array:
        data, bounds = text_buffer(column)
        rows = [[] for _ in range(len(column))]
        row = 0
        while row < len(column):
            end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + GROUP, "right")) - 1)
            part, inner = data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
            by_item: dict[tuple[int, int], list[int]] = {}
            for at, item, first, last, edits in index.leaks(_FOLD[part], inner).tolist():
                seen = by_item.setdefault((at, item), [first, last, edits])
                seen[:] = min(seen[0], first), max(seen[1], last), max(seen[2], edits)
            for (at, item), (first, last, edits) in by_item.items():
                body = part[inner[at]:inner[at + 1]]
                first, last = (int(np.count_nonzero(body[:n] & 0xC0 != 0x80)) for n in (first, last))
                rows[row + at].append({"item": ids[item].as_py(), "start": first, "end": last, "edits": edits})
            row = end
        return pa.array(rows, pa.list_(pa.struct(
            [("item", ids.type), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int64())])))

    return leaks(text)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                    item_text: str = "text", out: str = "leaks") -> DataFrame:
    """``docs`` with a column ``out``: an array of (item, start, end, edits), one for each benchmark
    item that the text holds whole or in part; empty for clean, empty and missing texts.

    ``start`` and ``end`` span all parts found of an item, to within the edits allowed; ``edits``
    is the most that any one part needed. Items under ``INEXACT`` bytes have to be found without
    edits; those under ``Q`` bytes hold no q-gram and are never found. Repeated documents are treated alike. Repeated and
    missing items count once and not at all. The benchmark is a bounded set of queries: it is
    read into indexes of at most ``BLOCK`` bytes, each of which is sent to the workers.
    """
    id_type = benchmark.schema[item].dataType
    kind = id_type.simpleString()
    rows = (benchmark.select(F.col(item).alias("id"), F.col(item_text).alias("body"))
            .where(F.octet_length("body") >= Q).dropDuplicates().orderBy("id", "body"))
    blocks, size = [[]], 0
    for row in rows.toLocalIterator():
        if size > BLOCK:
            blocks.append([])
            size = 0
        blocks[-1].append(row)
        size += len(row.body.encode())
    found = [_leak_column(pa.array([r.id for r in block], to_arrow_type(id_type)),
                          LeakIndex.build([r.body for r in block]), text, kind)
             for block in blocks if block]
    none = F.array().cast(f"array<struct<item:{kind},start:long,end:long,edits:long>>")
    return docs.withColumn(out, F.concat(*found) if found else none)
