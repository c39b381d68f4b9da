"""Periodic runs against a scan of every period, on small invented texts."""

from __future__ import annotations

import random

import numpy as np

from clickloom.llm.periodic_runs import find_runs, periodic_runs


def scanned(words: list) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(r: random.Random) -> list[int]:
    words: list[int] = []
    size = r.choice([0, 5, 30, 100, 400, 900])
    while len(words) < size:
        letters = r.choice([2, 3, 50])
        piece = [r.randrange(letters) for _ in range(r.choice([1, 2, 3, 7, 12, 16, 17, 18, 24, 25, 36, 37, 60, 110]))]
        words += [piece[i % len(piece)] for i in range(r.randrange(1, 5 * len(piece) + 30))]
        words += [r.randrange(50) for _ in range(r.randrange(4))]
    return words


def test_runs_equal_a_scan_of_every_period():
    r, total = random.Random(1), 0
    for _ in range(80):
        texts = [repetitive(r) for _ in range(r.randrange(6))]
        for text, runs in zip(texts, find_runs([np.array(t, np.int64) for t in texts]), strict=True):
            want = scanned(text)
            assert list(map(tuple, runs.tolist())) == want
            total += len(want)
    assert total > 200


def test_overlap_free_words_have_no_runs():
    # The Thue-Morse sequence holds no three periods of anything, though all of it looks repetitive.
    assert not len(find_runs([np.array([i.bit_count() % 2 for i in range(1 << 15)], np.int64)])[0])


def test_texts_lose_their_repeats(spark):
    r = random.Random(2)
    texts = [None, "", " \n", "a " * 23, "a\t" * 24, "x " + "one two  three\n" * 9 + "y", "é\x0bß " * 20, "a\x1cb " * 30]
    texts += [" ".join(map(str, repetitive(r))) for _ in range(20)] + ["w " * 150_000]
    rows = [(i, t, "old") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:6], "id long, body string, runs string")
    got = periodic_runs(docs, text="body").collect()
    assert len(got) == len(rows) + 6
    for row in got:
        words = [w.decode() for w in (texts[row.id] or "").encode().split()]
        want = scanned(words) if len(words) < 10_000 else [(0, len(words), 1)]
        assert [tuple(x) for x in row.runs] == want
        dropped = {i for start, length, period in want for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert periodic_runs(docs.where("false"), text="body").count() == 0
