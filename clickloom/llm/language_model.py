"""Perplexity of texts under an interpolated modified Kneser-Ney bigram model of the corpus.

Counting: every task reduces its texts to sorted arrays of distinct word pairs with their
counts and hands them on in blocks by hash range; a block's arrays are merged where they
meet. The model is a folder of shards, one per range, each with its pairs and words as sorted
hash arrays. Scoring tasks map these files into memory and search them, so workers on one
machine share a copy, and only the parts that are used are read.

A probability mixes three levels (Chen and Goodman, 1999): the discounted count of the pair,
the number of different words that the second word follows, and a uniform share for words
that have never been seen.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.tokens import mixed, token_hashes
from clickloom.session import scratch_path

#: Hash of the token that ends each text, and of the context that begins it.
END, BEGIN = np.uint64(0x9AE16A3B2F90404F), np.uint64(0xC3A5C85C97CB3127)
GROUP = 1 << 20
_FIRST, _SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
#: Ranges of the hash space, each a shard of the model that one task merges in memory. A corpus of
#: many terabytes needs more of them.
SHARD_BITS = 8
#: Word pairs that a counting task gathers before it hands on their counts.
FLUSH = 4_000_000
#: Second words are kept with this many bits of their hash, which still tells them apart after one first word.
_WORD_BITS = 40
_BLOCK = "shard int, first binary, many binary, second binary, count binary"


def _shard(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def _packed(words: np.ndarray) -> bytes:
    """Hashes cut to their upper 40 bits, 5 bytes each."""
    return (words >> np.uint64(64 - _WORD_BITS)).view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 5, 8), np.uint8)
    out[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return out.view(np.uint64).ravel() << np.uint64(64 - _WORD_BITS)


def _pairs(tokens: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token of each text, and the end of the text, with what comes before it."""
    return np.insert(tokens, bounds[:-1], BEGIN), np.insert(tokens, bounds[1:], END)


def _pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    cut = second >> np.uint64(64 - _WORD_BITS)
    return mixed(first * _FIRST + cut * _SECOND)


def _summed(first: np.ndarray, second: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs in order of (first, second) with their counts added up."""
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    new = np.ones(len(first), bool)
    new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
    starts = np.flatnonzero(new)
    return first[starts], second[starts], np.add.reduceat(count[order], starts)


def _blocks(first: np.ndarray, second: np.ndarray, count: np.ndarray, bits: int) -> Iterator[pa.RecordBatch]:
    """Pairs in order, cut by the shard of their first word."""
    cuts = np.searchsorted(_shard(first, bits), np.arange((1 << bits) + 1))
    for shard in np.flatnonzero(np.diff(cuts)):
        part = slice(cuts[shard], cuts[shard + 1])
        words, many = np.unique(first[part], return_counts=True)
        columns = [words.tobytes(), many.astype(np.uint32).tobytes(), _packed(second[part]),
                   count[part].astype(np.uint64).tobytes()]
        yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), *(pa.array([c], pa.binary()) for c in columns)],
                                         ["shard", "first", "many", "second", "count"])


def _counted(bits: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0

        def flush() -> Iterator[pa.RecordBatch]:
            if held:
                first, second = map(np.concatenate, zip(*held))
                held.clear()
                second = second >> np.uint64(64 - _WORD_BITS) << np.uint64(64 - _WORD_BITS)
                yield from _blocks(*_summed(first, second, np.ones(len(first), np.int64)), bits)

        for batch in batches:
            for _, tokens, bounds in token_hashes(batch.column(0), size=GROUP):
                held.append(_pairs(tokens, bounds))
                size += len(held[-1][0])
                if size > FLUSH:
                    yield from flush()
                    size = 0
        yield from flush()

    return count


def _save(path: str, **columns: np.ndarray) -> None:
    """Write sorted arrays as one Arrow file, which a repeated task replaces as a whole."""
    files, name = fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)
    files.create_dir(name.rpartition("/")[0])
    table = pa.table(columns)
    part = f"{name}.{os.getpid()}.part"
    with files.open_output_stream(part) as out, pa.ipc.new_file(out, table.schema) as writer:
        writer.write_table(table, max_chunksize=max(len(table), 1))
    files.move(part, name)


def _load(path: str) -> dict[str, np.ndarray]:
    """Map an Arrow file's arrays into memory; no arrays if there is no such file.

    A file in a store that cannot be mapped is copied next to the worker first. The copy has no
    name any more once it is mapped, so nothing of it stays behind.
    """
    files, name = fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)
    if files.get_file_info(name).type == fs.FileType.NotFound:
        return {}
    if isinstance(files, fs.LocalFileSystem):
        table = pa.ipc.open_file(pa.memory_map(name)).read_all()
    else:
        with tempfile.NamedTemporaryFile() as copy:
            with files.open_input_stream(name) as data:
                while block := data.read(1 << 24):
                    copy.write(block)
            copy.flush()
            table = pa.ipc.open_file(pa.memory_map(copy.name)).read_all()
    return {c: table.column(c).chunk(0).to_numpy() for c in table.column_names if len(table)}


def _by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[dict]]]:
    """Rows that come in order of their shard, shard by shard."""
    shard, rows = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if row["shard"] != shard and rows:
                yield shard, rows
                rows = []
            shard = row["shard"]
            rows.append(row)
    if rows:
        yield shard, rows


def _count_of_counts(counts: np.ndarray) -> list[int]:
    return [int((counts == n).sum()) for n in range(1, 5)]


def _merged_pairs(path: str, bits: int):
    """Write each shard's pairs and first words; hand on how many different words precede each word."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in _by_shard(batches):
            firsts = [np.repeat(np.frombuffer(r["first"], np.uint64), np.frombuffer(r["many"], np.uint32)) for r in rows]
            first, second, count = _summed(np.concatenate(firsts), np.concatenate([_unpacked(r["second"]) for r in rows]),
                                           np.concatenate([np.frombuffer(r["count"], np.uint64) for r in rows]))
            hashes = _pair_hashes(first, second)
            order = np.argsort(hashes)
            _save(f"{path}/pairs-{shard}", hash=hashes[order], count=count[order].astype(np.uint32))
            words, starts = np.unique(first, return_index=True)
            several = lambda n: np.add.reduceat(n.astype(np.uint32), starts)
            _save(f"{path}/words-{shard}", hash=words, count=np.add.reduceat(count, starts),
                  once=several(count == 1), twice=several(count == 2), often=several(count > 2))
            # A row of totals goes to the driver with those of the next step.
            totals = np.array([count.sum(), (words != BEGIN).sum(), *_count_of_counts(count)], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([-1], pa.int32()), *(pa.array([v], pa.binary()) for v in (b"", b"", b"", totals.tobytes()))],
                ["shard", "first", "many", "second", "count"])
            seconds, before = np.unique(second, return_counts=True)
            yield from _blocks(seconds, seconds, before, bits)

    return merge


def _merged_words(path: str):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in _by_shard(batches):
            if shard < 0:
                for row in rows:
                    yield pa.RecordBatch.from_arrays([pa.array(["pairs"]), pa.array([row["count"]], pa.binary())], ["of", "totals"])
                continue
            words, place = np.unique(np.concatenate([_unpacked(r["second"]) for r in rows]), return_inverse=True)
            before = np.bincount(place, np.concatenate([np.frombuffer(r["count"], np.uint64) for r in rows])).astype(np.uint64)
            _save(f"{path}/before-{shard}", hash=words, count=before)
            totals = np.array([before.sum(), *_count_of_counts(before)], np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(["words"]), pa.array([totals.tobytes()], pa.binary())], ["of", "totals"])

    return merge


def _discounts(counts: np.ndarray) -> np.ndarray:
    """What is taken from counts of 1, 2 and more; a half each where the corpus is too small to tell."""
    if not counts.all():
        return np.full(3, 0.5)
    y = counts[0] / (counts[0] + 2 * counts[1])
    return np.clip([n - (n + 1) * y * counts[n] / counts[n - 1] for n in (1, 2, 3)], 0.01, (0.99, 1.99, 2.99))


@dataclass
class BigramModel:
    """Where the model's shards are, and its totals."""

    path: str
    bits: int
    tokens: int
    words: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    word_kinds: np.ndarray
    pair_kinds: int
    shards: dict = field(default_factory=dict, repr=False)

    def _find(self, kind: str, shards: np.ndarray, hashes: np.ndarray, *columns: str) -> list[np.ndarray]:
        """The values of hashes in the shards' sorted arrays, 0 for those not there."""
        out = [np.zeros(len(hashes)) for _ in columns]
        order = np.argsort(shards.astype(np.uint16 if self.bits <= 16 else np.int64), kind="stable")
        cuts = np.searchsorted(shards[order], np.arange((1 << self.bits) + 1))
        for shard in np.flatnonzero(np.diff(cuts)):
            name = f"{kind}-{shard}"
            if name not in self.shards:
                self.shards[name] = _load(f"{self.path}/{name}")
            arrays = self.shards[name]
            if arrays:
                rows = order[cuts[shard]:cuts[shard + 1]]
                at = np.minimum(np.searchsorted(arrays["hash"], hashes[rows]), len(arrays["hash"]) - 1)
                there = arrays["hash"][at] == hashes[rows]
                for column, values in zip(columns, out):
                    values[rows[there]] = arrays[column][at[there]]
        return out

    def scores(self, tokens: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """For each text: tokens, known tokens, and its log10 probability by counts alone and by the model."""
        first, second = _pairs(tokens, bounds)
        words, place = np.unique(np.concatenate([first, second]), return_inverse=True)
        before_place, place = place[:len(first)], place[len(first):]
        shard = _shard(words, self.bits)
        count, once, twice, often = self._find("words", shard, words, "count", "once", "twice", "often")
        cut = words >> np.uint64(64 - _WORD_BITS) << np.uint64(64 - _WORD_BITS)
        before, = self._find("before", shard, cut, "count")
        pair, = self._find("pairs", _shard(first, self.bits), _pair_hashes(first, second), "count")

        # The end of a text precedes nothing; it occurs as often as the beginning.
        begins, = self._find("words", _shard(np.array([BEGIN]), self.bits), np.array([BEGIN]), "count")
        occurs = np.where(words == END, begins[0], count)
        unseen = 1 / (self.words + 1)
        taken = lambda n, by: np.concatenate([[0], by])[np.minimum(n, 3).astype(np.int64)]
        spare = (self.word_discounts @ self.word_kinds) / max(self.pair_kinds, 1) if self.pair_kinds else 1.0
        lower = (before - taken(before, self.word_discounts)) / max(self.pair_kinds, 1) + spare * unseen
        left = np.stack([once, twice, often], 1) @ self.pair_discounts
        back = np.where(count > 0, left / np.maximum(count, 1), 1.0)[before_place]
        model = (pair - taken(pair, self.pair_discounts)) / np.maximum(count, 1)[before_place] + back * lower[place]
        plain = (occurs[place] + 0.5) / (self.tokens + 0.5 * (self.words + 1))
        starts = bounds[:-1] + np.arange(len(bounds) - 1)
        return (np.diff(bounds) + 1, np.add.reduceat((occurs[place] > 0).astype(np.int64), starts),
                np.add.reduceat(np.log10(plain), starts), np.add.reduceat(np.log10(model), starts))


def train_bigrams(docs: DataFrame, text: str = "text", bits: int = SHARD_BITS) -> BigramModel:
    """Count all texts and write the model below the session's shared work folder.

    Words are runs without white space, in lower case (A-Z); a missing text counts as empty,
    which is a text with an end and no words.
    """
    path = scratch_path(docs.sparkSession, "bigrams")
    blocks = docs.select(text).mapInArrow(_counted(bits), _BLOCK).repartition("shard").sortWithinPartitions("shard")
    before = blocks.mapInArrow(_merged_pairs(path, bits), _BLOCK).repartition("shard").sortWithinPartitions("shard")
    totals = {"pairs": np.zeros(6), "words": np.zeros(5)}
    for row in before.mapInArrow(_merged_words(path), "of string, totals binary").collect():
        totals[row.of] += np.frombuffer(row.totals, np.uint64)
    tokens, words, *pairs = totals["pairs"]
    kinds, *singles = totals["words"]
    often = words + (tokens > 0) - sum(singles[:2])
    return BigramModel(path, bits, int(tokens), int(words + (tokens > 0)), _discounts(np.array(pairs)),
                       _discounts(np.array(singles)), np.array([*singles[:2], often]), int(kinds))


def text_scores(model: BigramModel, text: str | Column = "text") -> Column:
    """A struct of n_tokens, n_known, base_score and score (log10 probabilities) for each text."""

    @F.arrow_udf("struct<n_tokens:long,n_known:long,base_score:double,score:double>")
    def score(column: pa.Array) -> pa.Array:
        parts = [model.scores(tokens, bounds) for _, tokens, bounds in token_hashes(column, size=GROUP)]
        columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.empty(0)] * 4
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.float64()))],
                                          ["n_tokens", "n_known", "base_score", "score"])

    return score(text)
