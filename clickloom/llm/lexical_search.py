"""The best documents for each query by weighted term frequency, with MaxScore over pairs of terms.

Documents are searched where they are read, in blocks, by one inverted index a block. A block's
index stores, for each term, its documents and their impacts, and for each pair of terms that some
query has, the greatest joint impact in the intersection of their lists. A query sums one bound for
each of its pairs. Terms that seldom meet in one document have a joint impact far below the sum of
their own greatest ones, so the bounds show early that a pair cannot lift a document into the
result: its lists are then only searched for documents that other terms brought up. The best
documents of one block set the mark for the next.

Tasks hand on the best documents of what they read, and only these are shuffled. Queries go to
every task, in groups of a fixed size. Impacts are integers, so results do not depend on the order
of additions.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from clickloom.llm.tables import summed_table

#: Most queries that are sent to the tasks at once.
QUERIES = 4096
#: Bytes of text in a block.
BLOCK = 1 << 24
#: Parts in which a query's best documents are ranked before the last ranking.
PARTS = 64

#: ASCII signs become spaces and A-Z lower case; all other bytes belong to terms.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """Runs of letters and digits; each non-ASCII character counts as a letter."""
    return (text or b"").translate(_TERM_BYTES).split()


@dataclass
class _Queries:
    """Queries as numbered terms with their counts, in pairs of terms of similar rarity."""

    keys: pa.Array
    numbers: dict[bytes, int]
    pairs: list[list[tuple[int, int]]]
    counts: list[dict[int, int]]

    @classmethod
    def of(cls, keys: pa.Array, texts: list[bytes | None]) -> _Queries:
        numbers: dict[bytes, int] = {}
        counts = [{numbers.setdefault(t, len(numbers)): n for t, n in Counter(terms(text)).items()} for text in texts]
        return cls(keys, numbers, [], counts)


@dataclass
class _Corpus:
    """What scores need to know of all documents: their number, terms in all, and weights of the queries' terms."""

    documents: int
    terms: int
    weights: np.ndarray

    @classmethod
    def of(cls, docs: DataFrame, numbers: dict[bytes, int]) -> _Corpus:
        def add(table: np.ndarray, batch: pa.RecordBatch) -> None:
            for text in batch.column(0).cast(pa.binary()):
                words = terms(text.as_py())
                table[-1] += len(words)
                table[-2] += bool(words)
                table[[numbers[w] for w in numbers.keys() & set(words)]] += 1

        *found, documents, total = map(int, summed_table(docs, len(numbers) + 2, add))
        weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in found]
        return cls(documents, total, np.array(weights, np.int64))

    def impacts(self, term: np.ndarray, often: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What a term adds to a document's score, by its number, its count there and the document's terms."""
        damping = np.array([75 + 25 * int(n) * self.documents // max(self.terms, 1) for n in lengths], np.int64)
        return self.weights[term] * (10**9 * often // (1000 * often + 12 * damping))


class _Block:
    """Inverted lists of some documents: for each term its documents and impacts, for each pair a joint bound."""

    def __init__(self, queries: _Queries, corpus: _Corpus, texts: list[bytes | None]) -> None:
        size = len(texts)
        lengths, owned = np.zeros(size, np.int64), []
        for at, text in enumerate(texts):
            words = terms(text)
            lengths[at] = len(words)
            known = np.array([n for n in map(queries.numbers.get, words) if n is not None], np.int64)
            owned.append(known * size + at)
        places, often = np.unique(np.concatenate(owned), return_counts=True)
        term, self.documents = np.divmod(places, size)
        self.impacts = corpus.impacts(term, often, lengths[self.documents])
        self.cuts = np.searchsorted(term, np.arange(len(queries.numbers) + 1))
        filled = np.flatnonzero(np.diff(self.cuts))
        self.peaks = np.zeros(len(queries.numbers), np.int64)
        if len(filled):
            self.peaks[filled] = np.maximum.reduceat(self.impacts, self.cuts[filled])
        self.size, self.scores = size, np.zeros(size, np.int64)
        self.joint = {pair: self._joint(*pair) for pair in {p for pairs in queries.pairs for p in pairs}}

    def _list(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.cuts[term], self.cuts[term + 1])
        return self.documents[part], self.impacts[part]

    def _joint(self, a: int, b: int) -> int:
        """The greatest sum of both impacts in one document that has both terms."""
        documents, impacts = self._list(a)
        others, more = self._list(b)
        if a == b or not len(documents) or not len(others):
            return 0
        self.scores[documents] = impacts
        met = self.scores[others]
        self.scores[documents] = 0
        return int(np.max(met + more, where=met > 0, initial=0))

    def _bound(self, pair: tuple[int, int], counts: dict[int, int]) -> int:
        a, b = pair
        if a == b:
            return counts[a] * int(self.peaks[a])
        one, other = counts[a] * int(self.peaks[a]), counts[b] * int(self.peaks[b])
        return max(one, other, min(one + other, max(counts[a], counts[b]) * self.joint[pair]))

    def best(self, pairs: list[tuple[int, int]], counts: dict[int, int], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score ``least`` or more, with their scores."""
        ranked = sorted((self._bound(pair, counts), pair) for pair in pairs)
        below = np.concatenate([[0], np.cumsum([bound for bound, _ in ranked])]).astype(np.int64)
        # The pairs before this one cannot reach the mark together, so a document needs one of the others.
        first = int(np.searchsorted(below, least)) - 1
        if first == len(ranked):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        scores = self.scores
        scores[:] = 0
        for _, pair in ranked[first:]:
            for term in set(pair):
                documents, impacts = self._list(term)
                scores[documents] += counts[term] * impacts
        found = np.flatnonzero(scores + below[first] >= max(least, below[first] + 1))
        total = scores[found]
        scores[:] = 0
        for place in range(first - 1, -1, -1):
            for term in set(ranked[place][1]):
                documents, impacts = self._list(term)
                if len(documents):
                    at = np.minimum(np.searchsorted(documents, found), len(documents) - 1)
                    total += np.where(documents[at] == found, counts[term] * impacts[at], 0)
            able = total + below[place] >= least
            found, total = found[able], total[able]
        return found, total


def _blocks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[pa.Array, list[bytes | None]]]:
    keys, texts, size = [], [], 0
    for batch in batches:
        column = batch.column(1).cast(pa.binary())
        start = 0
        for at, length in enumerate(pc.fill_null(pc.binary_length(column), 0).to_pylist()):
            size += length
            if size >= most:
                keys.append(batch.column(0)[start:at + 1])
                yield pa.concat_arrays(keys), texts + column[start:at + 1].to_pylist()
                keys, texts, size, start = [], [], 0, at + 1
        keys.append(batch.column(0)[start:])
        texts += column[start:].to_pylist()
    if texts:
        yield pa.concat_arrays(keys), texts


def _searcher(queries: _Queries, corpus: _Corpus, most: int, size: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in queries.pairs]
        kind = None
        for keys, texts in _blocks(batches, size):
            kind = keys.type
            block = _Block(queries, corpus, texts)
            place = np.empty(len(keys), np.int64)
            place[pc.array_sort_indices(keys).to_numpy()] = np.arange(len(keys))
            for at, (pairs, counts) in enumerate(zip(queries.pairs, queries.counts)):
                held = best[at]
                least = -held[-1][0] if len(held) == most else 1
                found, scores = block.best(pairs, counts, max(least, 1))
                if len(found):
                    first = np.lexsort((place[found], -scores))[:most]
                    new = [(-score, key is None, key) for score, key in zip(
                        scores[first].tolist(), keys.take(pa.array(found[first])).to_pylist())]
                    # Missing keys are equal and come last, so they are never compared with others.
                    best[at] = heapq.nsmallest(most, held + new, lambda b: b[:2] if b[1] else b)
        rows = [(at, key, -score) for at, held in enumerate(best) for score, _, key in held]
        if rows:
            number, key, score = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(number, pa.int32()), queries.keys.take(pa.array(number)), pa.array(key, kind),
                 pa.array(score, pa.int64())], ["number", "query", "document", "score"])

    return search


def _groups(queries: DataFrame, size: int) -> Iterator[_Queries]:
    kind = to_arrow_type(queries.schema[0].dataType)
    held = []
    for row in queries.toLocalIterator():
        held.append(row)
        if len(held) == size:
            yield _Queries.of(pa.array([r[0] for r in held], kind), [r[1] and r[1].encode() for r in held])
            held = []
    yield _Queries.of(pa.array([r[0] for r in held], kind), [r[1] and r[1].encode() for r in held])


def search(docs: DataFrame, queries: DataFrame, most: int = 20, text: str = "text", key: str = "doc_id",
           query_text: str = "text", query_key: str = "item_id", group: int = QUERIES,
           block: int = BLOCK) -> DataFrame:
    """The ``most`` best documents of each query: (``query_key``, rank, ``key``, score), ranks from 1.

    A term weighs the more, the fewer documents have it. A document's score adds up the weights of
    the query's terms, repeats included, each damped by how often the document has the term and by
    the document's length. Documents of equal score rank by key, those without a key last.

    Missing and empty texts have no terms: as documents they are never found, as queries they find
    nothing. Repeated rows are documents, or queries, of their own. Other columns are not read.
    ``group`` queries are searched for at once, in blocks of documents of ``block`` bytes of text.
    """
    docs = docs.select(F.col(key).alias("document"), F.col(text).alias("text"))
    kinds = {"query": queries.schema[query_key].dataType, "document": docs.schema["document"].dataType}
    schema = f"number int, query {kinds['query'].simpleString()}, document {kinds['document'].simpleString()}, score long"

    def ranked(asked: _Queries) -> DataFrame:
        corpus = _Corpus.of(docs.select("text"), asked.numbers)
        for counts in asked.counts:
            rare = sorted(counts, key=lambda term: (-int(corpus.weights[term]), term))
            # An odd term out is paired with itself.
            asked.pairs.append(list(zip(rare[::2], rare[1::2] + rare[-1:] * (len(rare) % 2))))
        found = docs.mapInArrow(_searcher(asked, corpus, most, block), schema)
        order = [F.desc("score"), F.asc_nulls_last("document")]
        part = F.pmod(F.xxhash64("document"), F.lit(PARTS))
        for by in (["number", part], ["number"]):
            found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= most)
        return found.select(F.col("query").alias(query_key), "rank", F.col("document").alias(key), "score")

    return reduce(DataFrame.union, map(ranked, _groups(queries.select(query_key, query_text), group)))
