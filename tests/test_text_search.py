"""Spelling corrections and BM25 on small invented texts."""

from __future__ import annotations

import math
import random

import pytest

from clickloom.operators import text_search


def one_edit(a: str, b: str) -> bool:
    drops = {a[:i] + a[i + 1:] for i in range(len(a))}
    swaps = {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
    replaced = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
    return a != b and (b in drops | swaps or replaced or a in {b[:i] + b[i + 1:] for i in range(len(b))})


def test_corrections_equal_trying_every_pair(spark):
    r = random.Random(4)
    known = {"".join(r.choices("abcé", k=r.randrange(1, 6))): r.randrange(1, 4) for _ in range(150)}
    texts = [(i, " ".join("".join(r.choices("abcé", k=r.randrange(1, 8))).upper() for _ in range(r.randrange(6)))) for i in range(150)]
    texts += [(900, None), (901, " \t "), (902, "x" * 3000)]
    got = text_search.corrected(spark.createDataFrame(texts, "id long, t string"), "id", "t",
                                spark.createDataFrame(list(known.items()), "word string, weight long")).collect()
    assert len(got) == len(texts)
    for row in got:
        words, changed = (dict(texts)[row.id] or "").lower().split(), 0
        for i, word in enumerate(words):
            near = [(-weight, other) for other, weight in known.items() if word not in known and one_edit(word, other)]
            if near:
                words[i], changed = min(near)[1], changed + 1
        assert (row.corrected, row.corrections) == (" ".join(words), changed)


def test_rare_words_weigh_more(spark):
    docs = [(1, "red red lamp"), (2, "Red chair"), (3, "red table with drawers"), (4, None)]
    index = text_search.InvertedIndex.of(spark.createDataFrame(docs, "uid long, text string"), "uid", "text")
    asked = spark.createDataFrame([(1, 1, "RED lamp"), (2, 2, "lamp"), (3, 1, "lamp lamp"), (4, 9, "red")], "id long, uid long, q string")
    got = {r.id: r.bm25 for r in text_search.bm25(asked, index, "id", "uid", "q").collect()}
    idf = lambda n: math.log(1 + (4 - n + 0.5) / (n + 0.5))
    part = lambda n, f, length: idf(n) * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * length / (9 / 4)))
    assert got == {1: pytest.approx(part(3, 2, 3) + part(1, 1, 3)), 3: pytest.approx(2 * part(1, 1, 3))}
