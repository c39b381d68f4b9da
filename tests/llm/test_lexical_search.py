"""Ranked search against scoring every document for every query, on small invented texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from clickloom.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text: str | None) -> Counter:
    return Counter(TERM.findall((text or "").translate(LOWER)))


def scored(docs: list[tuple], queries: list[tuple], most: int) -> list[tuple]:
    """Every query's best documents by the formula, written out."""
    bags = [(key, terms(text)) for key, text in docs]
    count, total = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    found = Counter(t for _, b in bags for t in b)
    weight = {t: math.floor(1000 * math.log((2 * count + 2) / (2 * n + 1))) for t, n in found.items()}
    out = []
    for item, text in queries:
        ranked = []
        for key, bag in bags:
            damping = 75 + 25 * bag.total() * count // max(total, 1)
            score = sum(n * weight[t] * (10**9 * bag[t] // (1000 * bag[t] + 12 * damping))
                        for t, n in terms(text).items() if bag[t])
            if score > 0:
                ranked.append((-score, key is None, key or 0, key))
        out += [(item, rank, r[3], -r[0]) for rank, r in enumerate(sorted(ranked)[:most], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize(("block", "group"), [(lexical_search.BLOCK, lexical_search.QUERIES), (3000, 7)])
def test_ranks_equal_scoring_everything(spark, block, group):
    r = random.Random(3)
    words = ["".join(r.choices("abcdeÉß中1", k=r.randrange(1, 4))) for _ in range(300)]
    sentence = lambda n: r.choice([" ", ", ", "-", "\x7f"]).join(
        w.upper() if r.random() < 0.1 else w for w in r.choices(words, [1 / (i + 1) for i in range(300)], k=n))
    docs = [(i, sentence(r.choice([1, 5, 40, 200]))) for i in range(600)]
    docs += [(1000 + i, docs[i % 3][1]) for i in range(60)] + [(None, docs[5][1]), docs[7], (2000, None), (2001, ""), (2002, "?!")]
    queries = [(i, sentence(r.randrange(1, 40))) for i in range(20)] + [(50, None), (51, "..."), (52, "unknown1 words1"), (3, docs[0][1])]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(5)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    got = lexical_search.search(frame, asked, most=9, group=group, block=block)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == scored(docs, queries, 9)


def test_empty_tables_find_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    asked = spark.createDataFrame([("x", "a")], "item_id string, text string")
    assert [tuple(r)[:3] for r in lexical_search.search(docs, asked).collect()] == [("x", 1, 1)]
    assert lexical_search.search(docs.where("false"), asked).count() == 0
    assert lexical_search.search(docs, asked.where("false")).count() == 0


def test_pairs_that_never_meet_are_skipped(spark):
    # Two terms that are strong apart but never in one document bound a query by the stronger one alone.
    queries = lexical_search._Queries.of(pa.array([1]), [b"north south"])
    queries.pairs.append([(0, 1)])
    texts = [b"north " * 3 + b"x" for _ in range(5)] + [b"south " * 3 + b"y" for _ in range(5)]
    block = lexical_search._Block(queries, lexical_search._Corpus.of(
        spark.createDataFrame([(t.decode(),) for t in texts], "text string"), queries.numbers), texts)
    alone = int(block.peaks.max())
    assert block._bound((0, 1), queries.counts[0]) == alone < block.peaks.sum()
    assert len(block.best(queries.pairs[0], queries.counts[0], alone + 1)[0]) == 0
    assert len(block.best(queries.pairs[0], queries.counts[0], alone)[0]) == 10
