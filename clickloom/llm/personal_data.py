"""Personal data in text: exact patterns, and a character tagger for what they miss.

The patterns find e-mail addresses, IP addresses, payment cards and phone numbers in their
usual forms. A bidirectional LSTM with CRF transitions, trained in numpy from labelled spans,
adds values written in other ways. It reads overlapping windows; the scores of a character from
all its windows are averaged, and each stretch of text is then decoded as a whole.

All four kinds contain a digit or an at sign, so windows without either hold none of them and
are not read.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Patterns of numbers. An address begins where its digits do, so that a long number is read once.
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: What may stand before the at sign of an e-mail address, and what has to follow it.
MAILBOX = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
WINDOW, STEP = 64, 32
HIDDEN = 16
SIGNS = 130
#: Windows that the tagger reads at once.
BATCH = 1_024
#: Most labelled texts that the tagger learns from, and windows taken from them.
SAMPLE, WINDOWS = 2_000, 6_000
_TELLING = re.compile("[0-9@]")


def _digits(value: str) -> list[int]:
    return [int(c) for c in value if c in "0123456789"]


def valid(kind: str, value: str) -> bool:
    """Whether a value can be of its kind: ranges, digit counts and the check digit."""
    digits = _digits(value)
    if kind == "ip":
        parts = re.findall("[0-9]+", value)
        return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)
    if kind == "card":
        total = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return 9 <= len(digits) <= 15 if kind == "phone" else "@" in value


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """(start, end) of each e-mail address, read around its at sign."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(MAILBOX))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def pattern_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of each valid match, by start and kind."""
    if not _TELLING.search(text):
        return []
    found = [(start, KINDS.index("email"), end) for start, end in _emails(text)]
    found += [(m.start(), KINDS.index(kind), m.end()) for kind, pattern in PATTERNS.items()
              for m in pattern.finditer(text) if valid(kind, m[0])]
    return [(start, KINDS[rank], end) for start, rank, end in sorted(found)]


def _signs(text: str) -> np.ndarray:
    """Character classes: ASCII as it is, one class for all other characters; 0 stands for no character."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), SIGNS - 1).astype(np.int64)


def _window_starts(text: str) -> np.ndarray:
    """Starts of the windows that hold a digit or an at sign."""
    at = np.fromiter((m.start() for m in _TELLING.finditer(text)), np.int64)
    return np.unique(np.concatenate([at // STEP, at // STEP - 1])) * STEP


def _windows(signs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    at = starts[:, None] + np.arange(WINDOW)
    inside = (at >= 0) & (at < len(signs))
    return np.where(inside, signs[np.clip(at, 0, len(signs) - 1)], 0)


def _gates(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _run(signs: np.ndarray, table: np.ndarray, recur: np.ndarray, keep: bool = False):
    """Hidden states of an LSTM over rows of signs, and what its gradient needs."""
    rows, length = signs.shape
    h = c = np.zeros((rows, HIDDEN), np.float32)
    states, saved = np.empty((rows, length, HIDDEN), np.float32), []
    for t in range(length):
        z = table[signs[:, t]] + h @ recur
        gates, new = _gates(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
        i, f, o = np.split(gates, 3, axis=1)
        before, c = c, f * c + i * new
        if keep:
            saved.append((h, before, i, f, o, new, np.tanh(c)))
        h = o * np.tanh(c)
        states[:, t] = h
    return states, saved


def _run_back(signs: np.ndarray, table: np.ndarray, recur: np.ndarray, slope: np.ndarray, saved: list):
    """Gradients of ``table`` and ``recur`` from those of the hidden states."""
    d_table, d_recur = np.zeros_like(table), np.zeros_like(recur)
    dh = dc = np.zeros(slope[:, 0].shape, np.float32)
    for t in reversed(range(signs.shape[1])):
        h, before, i, f, o, new, squashed = saved[t]
        dh = dh + slope[:, t]
        dc = dc + dh * o * (1 - squashed**2)
        dz = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o),
                             dc * i * (1 - new**2)], axis=1)
        np.add.at(d_table, signs[:, t], dz)
        d_recur += h.T @ dz
        dh, dc = dz @ recur.T, dc * f
    return d_table, d_recur


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass
class Tagger:
    """Weights of the two LSTMs, the output layer and the transitions between tags (0: none, else the kind)."""

    weights: list[np.ndarray]

    @classmethod
    def new(cls, seed: int = 3) -> Tagger:
        random = np.random.default_rng(seed)
        make = lambda *shape: random.normal(0, 0.2, shape).astype(np.float32)
        tags = len(KINDS) + 1
        return cls([make(SIGNS, 4 * HIDDEN), make(HIDDEN, 4 * HIDDEN), make(SIGNS, 4 * HIDDEN), make(HIDDEN, 4 * HIDDEN),
                    make(2 * HIDDEN + 1, tags), np.eye(tags, dtype=np.float32)])

    def _states(self, signs: np.ndarray, keep: bool = False):
        forward, saved = _run(signs, *self.weights[:2], keep)
        backward, saved_back = _run(signs[:, ::-1], *self.weights[2:4], keep)
        ones = np.ones((*signs.shape, 1), np.float32)
        return np.concatenate([forward, backward[:, ::-1], ones], axis=2), saved, saved_back

    def emissions(self, signs: np.ndarray) -> np.ndarray:
        parts = [self._states(signs[at:at + BATCH])[0] @ self.weights[4] for at in range(0, len(signs), BATCH)]
        return np.concatenate(parts)

    def gradients(self, signs: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean negative log likelihood of the windows' tags."""
        states, saved, saved_back = self._states(signs, True)
        out, moves = self.weights[4:]
        scores = (states @ out).astype(np.float64)
        rows, length, kinds = scores.shape
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            ahead[:, t] = scores[:, t] + _log_sum(ahead[:, t - 1, :, None] + moves, 1)
            back = length - 1 - t
            behind[:, back] = _log_sum((scores[:, back + 1] + behind[:, back + 1])[:, None] + moves, 2)
        total = _log_sum(ahead[:, -1], 1)[:, None, None]
        error = np.exp(ahead + behind - total) - np.eye(kinds)[tags]
        both = np.exp(ahead[:, :-1, :, None] + moves + (scores + behind)[:, 1:, None] - total[..., None])
        d_moves = both.sum((0, 1))
        np.add.at(d_moves, (tags[:, :-1], tags[:, 1:]), -1)
        error = (error / rows).astype(np.float32)
        d_states = error @ out.T
        d_out = np.einsum("rth,rtk->hk", states, error)
        return [*_run_back(signs, *self.weights[:2], d_states[..., :HIDDEN], saved),
                *_run_back(signs[:, ::-1], *self.weights[2:4], d_states[:, ::-1, HIDDEN:-1], saved_back),
                d_out, (d_moves / rows).astype(np.float32)]

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """The best tag sequence of each row of scores."""
        moves = self.weights[5]
        best, came = scores[:, 0], []
        for t in range(1, scores.shape[1]):
            steps = best[:, :, None] + moves
            came.append(steps.argmax(1))
            best = steps.max(1) + scores[:, t]
        tags = [best.argmax(1)]
        for back in reversed(came):
            tags.append(back[np.arange(len(back)), tags[-1]])
        return np.stack(tags[::-1], 1)

    def spans(self, texts: list[str]) -> list[list[tuple[int, str, int]]]:
        """The (start, kind, end) that the tagger finds in each text."""
        starts = [_window_starts(t) for t in texts]
        found: list[list[tuple[int, str, int]]] = [[] for _ in texts]
        # Each stretch is a run of overlapping windows: (text, first window, number of windows).
        stretches = []
        for row, at in enumerate(starts):
            cuts = np.flatnonzero(np.diff(at, prepend=-9 * STEP, append=2**62) > STEP)
            stretches += [(row, int(at[a]), int(b - a)) for a, b in zip(cuts[:-1], cuts[1:])]
        near = np.minimum(np.arange(WINDOW) + 1, WINDOW - np.arange(WINDOW))[:, None].astype(np.float32)
        stretches.sort(key=lambda s: s[2])
        signs = {row: _signs(texts[row]) for row, *_ in stretches}
        while stretches:
            many = max(1, min(len(stretches), BATCH // stretches[0][2]))
            while stretches[many - 1][2] > 2 * stretches[0][2]:
                many -= 1
            group, stretches = stretches[:many], stretches[many:]
            length = (group[-1][2] + 1) * STEP
            windows = np.concatenate([_windows(signs[row], first + STEP * np.arange(n)) for row, first, n in group])
            scores = self.emissions(windows) * near
            merged = np.zeros((many, length, scores.shape[2]), np.float32)
            weight = np.full((many, length, 1), 1e-9, np.float32)
            done = 0
            for i, (_, _, n) in enumerate(group):
                for w in range(n):
                    merged[i, w * STEP:w * STEP + WINDOW] += scores[done + w]
                    weight[i, w * STEP:w * STEP + WINDOW] += near
                done += n
            tags = self.decode(merged / weight)
            for (row, first, n), line in zip(group, tags):
                line = line[:(n + 1) * STEP]
                edges = np.flatnonzero(np.diff(line, prepend=0, append=0))
                found[row] += [(int(max(first + a, 0)), KINDS[line[a] - 1], int(min(first + b, len(texts[row]))))
                               for a, b in zip(edges[:-1], edges[1:]) if line[a]]
        return found


def train_tagger(labelled: Iterable[tuple[str, list[tuple[int, str, int]]]], steps: int = 250, batch: int = 48,
                 rate: float = 0.01, seed: int = 3) -> Tagger:
    """A tagger from texts with their labelled spans; without any it finds nothing."""
    windows, tags = [], []
    for text, spans in labelled:
        line = np.zeros(len(text), np.int64)
        for start, kind, end in spans:
            line[start:end] = KINDS.index(kind) + 1
        starts = _window_starts(text)
        if len(starts):
            windows.append(_windows(_signs(text), starts))
            tags.append(_windows(line, starts))
    tagger = Tagger.new(seed)
    if not windows:
        tagger.weights[4][-1, 0] = 1e6
        return tagger
    random = np.random.default_rng(seed)
    windows, tags = np.concatenate(windows), np.concatenate(tags)
    order = random.permutation(len(windows))[:WINDOWS]
    windows, tags = windows[order], tags[order]
    means, squares = [np.zeros_like(w) for w in tagger.weights], [np.zeros_like(w) for w in tagger.weights]
    for step in range(1, steps + 1):
        rows = random.integers(0, len(windows), batch)
        for w, slope, mean, square in zip(tagger.weights, tagger.gradients(windows[rows], tags[rows]), means, squares):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            w -= rate * (1 - step / (steps + 1)) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return tagger


def _rewritten(text: str, spans: list[tuple[int, str, int]], random: np.random.Generator):
    """The text with phone and card numbers in forms that the patterns do not know, and their new spans."""
    parts, out, done, size = [], [], 0, 0
    for start, kind, end in spans:
        if start < done:
            continue
        value = text[start:end]
        if kind in ("phone", "card"):
            sign = random.choice([".", "-", "/", " . "] if kind == "card" else [".", "-", " ", "/"])
            groups = re.findall("[0-9]{1,4}", value) if kind == "card" else re.findall("[0-9]+", value)
            value = sign.join(groups)
        parts += [text[done:start], value]
        size += start - done
        out.append((size, kind, size + len(value)))
        size += len(value)
        done = end
    return "".join([*parts, text[done:]]), out


def corpus_tagger(docs: DataFrame, text: str = "text", sample: int = SAMPLE) -> Tagger:
    """A tagger that learns from at most ``sample`` texts with digits or at signs.

    Their labelled spans are those of the patterns, once as they stand and once with the numbers
    written in other ways, which is what teaches the tagger more than the patterns know.
    """
    texts = (docs.select(F.col(text).alias("t")).where(F.col("t").rlike("[0-9@]") & (F.length("t") < 20_000))
             .withColumn("hash", F.xxhash64("t")))
    # The sample is chosen by hashes alone, so that no more than its own texts leave the workers.
    chosen = texts.select("hash").distinct().orderBy("hash").limit(sample).agg(F.max("hash")).first()[0]
    rows = texts.where(F.col("hash") <= F.lit(chosen)).distinct().collect()
    rows.sort(key=lambda row: (row.hash, row.t))
    random = np.random.default_rng(1)
    known = [(r.t, pattern_spans(r.t)) for r in rows]
    return train_tagger([*known, *(_rewritten(t, spans, random) for t, spans in known if spans)])


def all_spans(tagger: Tagger, texts: list[str]) -> list[tuple[list, list]]:
    """The pattern spans of each text, and the tagger's valid ones that touch none of them and are no part of a word."""
    out = []
    for text, more in zip(texts, tagger.spans(texts)):
        base = pattern_spans(text)
        starts, ends = [a for a, _, _ in base], [0, *accumulate((b for _, _, b in base), max)]
        added = []
        for start, kind, end in more:
            value = text[start:end]
            start, end = start + len(value) - len(value.lstrip()), end - len(value) + len(value.rstrip())
            inside = text[start - 1:start].isalnum() or text[end:end + 1].isalnum()
            if not inside and valid(kind, text[start:end]) and ends[bisect_left(starts, end)] <= start:
                added.append((start, kind, end))
        out.append((base, added))
    return out


def personal_data(tagger: Tagger, text: str | Column = "text") -> Column:
    """An array of (start, end, kind, pattern) for each text, by start and kind, in characters.

    ``pattern`` is false for what only the tagger found. Empty for clean, empty and missing texts.
    """
    kind = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("pattern", pa.bool_())])

    @F.arrow_udf("array<struct<start:long,end:long,kind:string,pattern:boolean>>")
    def spans(column: pa.Array) -> pa.Array:
        rows = []
        for base, added in all_spans(tagger, [t or "" for t in column.to_pylist()]):
            both = sorted([(s, KINDS.index(k), e, True) for s, k, e in base] + [(s, KINDS.index(k), e, False) for s, k, e in added])
            rows.append([{"start": s, "end": e, "kind": KINDS[k], "pattern": p} for s, k, e, p in both])
        return pa.array(rows, pa.list_(kind))

    return spans(text)
