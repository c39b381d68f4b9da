"""Byte-level BPE encoding and decoding with a given vocabulary.

The merges run as Spark higher-order functions over the byte arrays of distinct words: the adjacent
pair of lowest rank is joined until no pair is in the vocabulary. The ranks are a literal of the
plan. A word is folded with the ranks of its pairs beside it, so a merge looks up the two new pairs
alone.

Texts are cut at their single spaces, where no word ends or begins elsewhere. The most frequent
pieces between spaces are encoded first, which gives a table of bounded size for every task; words
that are neither in it nor in the vocabulary are folded once in each document that has them. Which
pieces the table holds changes speed and nothing else.
"""

from __future__ import annotations

import base64
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cuts a text into words that are encoded one by one (the pattern published with the vocabulary).
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WORDS = regex.compile(PATTERN)
#: Most pieces whose tokens are kept in a table.
COMMON_PIECES = 1 << 19
#: Texts that are split at once. Each time, the table of common pieces is indexed anew.
_ROWS = 2000
#: Texts that are held as objects at once.
_OBJECTS = 500
#: A space between two others is part of a longer run, which only the pattern cuts right.
_WIDE = re.compile(r"\s \s|\s \Z")
_NONE = b"\xff" * 3
#: Added to a pair, gives its second checksum.
_AGAIN = b"2"


@dataclass
class Vocabulary:
    """The byte strings of a vocabulary by rank, which is also their id."""

    pieces: list[bytes]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a file of lines ``base64 rank``."""
        with open(path, "rb") as lines:
            ranked = {int(rank): base64.b64decode(piece) for piece, rank in map(bytes.split, lines)}
        return cls([ranked.get(rank, b"") for rank in range(max(ranked) + 1)])

    def by_piece(self) -> dict[bytes, int]:
        return {piece: rank for rank, piece in enumerate(self.pieces) if piece}

    def pair_table(self) -> bytes:
        """The rank of each pair of ids whose bytes together are in the vocabulary.

        An entry has two ids and their rank, three bytes each, and lies in one of two slots that the
        checksums of its pair name. An entry without room drives out another, which goes to its other slot.
        """
        known = self.by_piece()
        entries = [_id(left) + _id(right) + _id(rank) for piece, rank in known.items() for cut in range(1, len(piece))
                   if (left := known.get(piece[:cut])) is not None and (right := known.get(piece[cut:])) is not None]
        size = 3 * len(entries) + 1
        while not (slots := _placed(entries, size)):
            size += size // 2
        return b"".join(slots.get(slot, b"\xff" * 9) for slot in range(size))


def _placed(entries: list[bytes], size: int) -> dict[int, bytes] | None:
    """Each entry in one of its two slots, or nothing if some have no room."""
    slots = {-1: b""}
    for entry in entries:
        slot = zlib.crc32(entry[:6]) % size
        for _ in range(100):
            slots[slot], entry = entry, slots.get(slot)
            if not entry:
                break
            one, other = zlib.crc32(entry[:6]) % size, zlib.crc32(entry[:6] + _AGAIN) % size
            slot = other if slot == one else one
        else:
            return None
    return slots


def _id(rank: int) -> bytes:
    return rank.to_bytes(3, "big")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _merged(word: Column, table: Column, size: int) -> Column:
    """The token ids of one word by ranked merges. The word is given as the ids of its bytes, followed by the ranks of their pairs.

    An id or rank has three bytes.
    """

    def rank(left: Column, right: Column) -> Column:
        def look(pair: Column, slot_of: Column, otherwise: Column) -> Column:
            entry = F.substring(table, (F.crc32(slot_of) % size).cast("int") * 9 + 1, F.lit(9))
            return _let(entry, lambda e: F.when(F.substring(e, 1, 6) == pair, F.substring(e, 7, 3)).otherwise(otherwise))

        return _let(F.concat(left, right), lambda pair: look(
            pair, pair, look(pair, F.concat(pair, F.lit(_AGAIN)), F.lit(_NONE))))

    def step(state: Column, _: Column) -> Column:
        ids, pairs = state["ids"], state["pairs"]

        def joined(at: Column) -> Column:
            new = F.get(pairs, at - 1)
            left, right = F.substring(ids, at * 3 - 5, F.lit(3)), F.substring(ids, at * 3 + 4, F.lit(3))
            none = F.array().cast("array<binary>")
            return F.struct(
                F.concat(F.substring(ids, F.lit(1), at * 3 - 3), new, F.substring(ids, at * 3 + 4, F.length(ids))).alias("ids"),
                F.concat(F.slice(pairs, 1, F.greatest(at - 2, F.lit(0))), F.when(at > 1, F.array(rank(left, new))).otherwise(none),
                         F.when(at < F.size(pairs), F.array(rank(new, right))).otherwise(none),
                         F.slice(pairs, at + 2, F.size(pairs))).alias("pairs"))

        return _let(F.array_min(pairs), lambda least: F.when(
            least < F.lit(_NONE), _let(F.array_position(pairs, least).cast("int"), joined)).otherwise(state))

    def folded(many: Column) -> Column:
        places = F.sequence(F.lit(1), many - 1)
        pairs = F.transform(places, lambda at: F.substring(word, (many + at) * 3 - 2, F.lit(3)))
        start = F.struct(F.substring(word, F.lit(1), many * 3).alias("ids"), pairs.alias("pairs"))
        return F.aggregate(places, start, step, lambda state: state["ids"])

    return F.when(F.length(word) > 3, _let(((F.length(word) + 3) / 6).cast("int"), folded)).otherwise(word)


def _word_tokens(words: Column, table: bytes) -> Column:
    """The token ids of each word of an array. The ranks are bound to a name, so that the plan has them once."""
    return F.transform(F.array(F.lit(table)), lambda ranks: F.transform(words, lambda word: _merged(word, ranks, len(table) // 9)))[0]


@dataclass
class PieceTable:
    """Pieces between spaces and the token ids of each with the space before it.

    The ids lie one after the other, so that a task's copy of the table is a few arrays and no object for each piece.
    """

    pieces: pa.Array
    ids: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, pieces: pa.Array, ids: pa.Array) -> PieceTable:
        """A table of ``pieces`` with their ``ids`` as little-endian 32-bit integers."""
        sizes = pc.binary_length(ids).to_numpy(zero_copy_only=False).astype(np.int64) // 4
        return cls(pieces, np.frombuffer(b"".join(ids.to_pylist()), "<i4"), sizes)

    def find(self, pieces: pa.Array) -> np.ndarray:
        """The place of each piece in the table, or -1."""
        return pc.fill_null(pc.index_in(pieces, self.pieces), -1).to_numpy(zero_copy_only=False).astype(np.int64)


def _slices(column: pa.Array, rows: int = _OBJECTS) -> Iterator[pa.Array]:
    """The rows of the column, a few at a time."""
    for row in range(0, len(column), rows):
        yield column.slice(row, rows)


def _binary(parts: Iterator[Iterator[bytes]]) -> pa.Array:
    """One column of the values of all parts, of which a single part at a time is held as objects."""
    return pa.concat_arrays([pa.array([], pa.binary()), *(pa.array(part, pa.binary()) for part in parts)])


def _runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` with these starts and sizes, one after the other."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - ends + sizes, sizes) + np.arange(sizes.sum())]


def _encoded(docs: DataFrame, text: str, out: str, vocabulary: Vocabulary, ranks: bytes, known: PieceTable) -> DataFrame:
    """``docs`` with the ids of each text; ``known`` has those of pieces that follow a space."""
    of_piece = vocabulary.by_piece()
    byte_ids = [_id(of_piece[bytes([b])]) for b in range(256)]
    pair_ranks = [_NONE if (rank := of_piece.get(bytes(pair))) is None else _id(rank) for pair in product(range(256), repeat=2)]

    def unfolded(word: bytes) -> bytes:
        return b"".join([*map(byte_ids.__getitem__, word), *(pair_ranks[a << 8 | b] for a, b in pairwise(word))])

    def split_rows(texts: pa.Array) -> pa.Array:
        split_texts = pc.split_pattern(texts, " ")
        pieces, bounds = split_texts.flatten(), split_texts.offsets.to_numpy()
        entry = known.find(pieces)
        # No space goes before a text's first piece. In a text with wide space it stands for the whole text.
        entry[bounds[:-1]] = -1
        wide = {row: body for row, body in enumerate(texts.to_pylist()) if _WIDE.search(body)}
        nothing = len(known.sizes)
        for row in wide:
            entry[bounds[row] + 1:bounds[row + 1]] = nothing

        # The words of all other pieces, numbered as they are met.
        others = np.flatnonzero(entry < 0)
        owner = np.searchsorted(bounds, others, "right") - 1
        numbers, counts, seen = array("i"), [0], defaultdict(count().__next__)
        for row, first, piece in zip(owner.tolist(), (others == bounds[owner]).tolist(), pieces.take(pa.array(others)).to_pylist()):
            numbers.extend(map(seen.__getitem__, _WORDS.findall(wide.get(row, piece) if first else f" {piece}")))
            counts.append(len(numbers))
        numbers, counts = np.frombuffer(numbers, np.int32).astype(np.int64), np.array(counts)
        words = [word.encode() for word in seen]
        rank = np.array([of_piece.get(word, -1) for word in words], np.int64)
        run = known.find(pa.array([word[1:] if word[0] == " " else None for word in seen], pa.string()))
        run[rank >= 0] = -1

        # Words that are neither in the vocabulary nor in the table are numbered in each text.
        value, run = rank[numbers], run[numbers]
        unknown = np.flatnonzero((value < 0) & (run < 0))
        of = np.repeat(owner, np.diff(counts))[unknown]
        distinct, which = np.unique(of * len(words) + numbers[unknown], return_inverse=True)
        word_bounds = np.searchsorted(distinct, np.arange(len(texts) + 1) * len(words))
        value[unknown] = word_bounds[of] - which - 1
        left = [words[n] for n in (distinct % max(len(words), 1)).tolist()]

        starts = np.cumsum(known.sizes) - known.sizes
        tabled = run >= 0
        sizes, begins = np.ones(len(run), np.int64), len(known.ids) + np.arange(len(run))
        sizes[tabled], begins[tabled] = known.sizes[run[tabled]], starts[run[tabled]]
        ids = np.concatenate([known.ids, _runs(np.concatenate([known.ids, value.astype(np.int32)]), begins, sizes)])
        ends = np.concatenate([[0], np.cumsum(sizes)])[counts]
        entry[others] = nothing + 1 + np.arange(len(others))
        starts = np.concatenate([starts, [0], len(known.ids) + ends[:-1]])
        sizes = np.concatenate([known.sizes, [0], np.diff(ends)])[entry]
        ends = np.concatenate([[0], np.cumsum(sizes)])[bounds]
        tokens = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer((ends * 4).astype(np.int32)),
                                                                 pa.py_buffer(_runs(ids, starts[entry], sizes))])
        return pa.StructArray.from_arrays([tokens, pa.ListArray.from_arrays(
            pa.array(word_bounds, pa.int32()), pa.array(map(unfolded, left), pa.binary()))], ["ids", "words"])

    @F.arrow_udf("struct<ids:binary,words:array<binary>>")
    def split(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Token ids of known words; -1 - n stands for the text's n-th other word, which is given unfolded."""
        for column in columns:
            for texts in _slices(column, _ROWS):
                yield split_rows(pc.fill_null(texts, ""))

    def filled(data: bytes, words: list[bytes]) -> bytes:
        if not words:
            return data
        tokens = np.zeros((sum(map(len, words)) // 3, 4), np.uint8)
        tokens[:, 2::-1] = np.frombuffer(b"".join(words), np.uint8).reshape(-1, 3)
        tokens = tokens.view("<i4").ravel()
        sizes = np.array([len(word) // 3 for word in words])
        places = np.frombuffer(data, "<i4")
        other = np.flatnonzero(places < 0)
        which = -1 - places[other]
        lengths = np.ones(len(places), np.int64)
        lengths[other] = many = sizes[which]
        longer = np.repeat(places, lengths)
        inner = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        longer[longer < 0] = tokens[np.repeat((np.cumsum(sizes) - sizes)[which], many) + inner]
        return longer.tobytes()

    @F.arrow_udf("binary")
    def fill(ids: pa.Array, others: pa.Array) -> pa.Array:
        return _binary(map(filled, data.to_pylist(), words.to_pylist()) for data, words in zip(_slices(ids), _slices(others)))

    parts = docs.withColumn(out, split(F.col(text)))
    parts = parts.withColumn(out, F.struct(F.col(out)["ids"].alias("ids"),
                                           _word_tokens(F.col(out)["words"], ranks).alias("others")))
    # Spark cannot hand nested lambda functions to a Python function; counting the rows in
    # between keeps the two steps apart.
    parts = parts.observe(f"encoded {out}", F.count(F.lit(1)).alias("rows"))
    return parts.withColumn(out, fill(F.col(out)["ids"], F.col(out)["others"]))


def _common_pieces(docs: DataFrame, text: str, most: int) -> DataFrame:
    """Up to ``most`` of the most frequent pieces between spaces. Those found once in a batch of texts do not count."""

    def counted(batches):
        for batch in batches:
            counts = pc.split_pattern(pc.fill_null(batch.column(0), ""), " ").flatten().value_counts()
            counts = counts.filter(pc.greater(counts.field("counts"), 1))
            for start in range(0, len(counts), 10_000):
                yield pa.RecordBatch.from_arrays(counts.slice(start, 10_000).flatten(), ["piece", "n"])

    return (docs.select(text).mapInArrow(counted, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "piece").limit(most).select("piece", F.concat(F.lit(" "), "piece").alias("text")))


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", out: str = "tokens",
           common_pieces: int = COMMON_PIECES) -> DataFrame:
    """``docs`` with the token ids of each text in ``out``, as little-endian unsigned 32-bit integers.

    A missing text counts as empty and has no tokens. Special tokens are ordinary text.
    """
    ranks = vocabulary.pair_table()
    pieces = _common_pieces(docs, text, common_pieces).repartition("piece")
    none = PieceTable.of(pa.array([], pa.string()), pa.array([], pa.binary()))
    table = _encoded(pieces, "text", "ids", vocabulary, ranks, none).select("piece", "ids").toArrow()
    known = PieceTable.of(*(pa.concat_arrays(table[name].chunks or [pa.array([], kind)])
                            for name, kind in (("piece", pa.string()), ("ids", pa.binary()))))
    return _encoded(docs, text, out, vocabulary, ranks, known)


def decode(tokens: str | Column, vocabulary: Vocabulary) -> Column:
    """The bytes that token ids stand for, by joining their pieces."""
    pieces = pa.array(vocabulary.pieces, pa.large_binary())

    def text(ids: bytes | None) -> bytes:
        # Arrow lays the taken pieces one after the other.
        _, ends, data = pieces.take(pa.array(np.frombuffer(ids or b"", "<u4"))).buffers()
        return data.to_pybytes()[:np.frombuffer(ends, np.int64)[len(ids) // 4]] if ids else b""

    @F.arrow_udf("binary")
    def joined(column: pa.Array) -> pa.Array:
        return _binary(map(text, ids.to_pylist()) for ids in _slices(column))

    return joined(tokens)
