"""Token and shingle hashes of Arrow text columns, computed on whole byte buffers.

A column's texts lie one after the other in a single buffer. Splitting and hashing
that buffer with array operations costs a few nanoseconds a byte, against a few
hundred a word for a loop over Python strings. ASCII letters count as lower case
unless a table of byte values says otherwise; all other bytes count as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes handled at once. A longer document is hashed in pieces cut between tokens.
PIECE = 1 << 20

#: Most texts in a group, so that a text's position in it fits in 16 bits.
GROUP_ROWS = 1 << 15

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"


def _byte_table(fill: int) -> np.ndarray:
    table = np.full(256, fill, np.uint8)
    table[list(SPACES)] = 0
    return table


#: Words: runs of anything but ASCII white space.
WORDS = _byte_table(1)
#: Runs of letters and digits (any non-ASCII byte counts as a letter), and runs of signs.
RUNS = _byte_table(2)
RUNS[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = 1

_random = np.random.default_rng(20240229)
EXACT = _random.integers(1, 2**63, 256, dtype=np.uint64)
LOWER = EXACT.copy()
LOWER[65:91] = LOWER[97:123]

_STEP = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(PIECE + 1, _STEP, np.uint64))
_INVERSES = np.cumprod(np.full(PIECE + 1, pow(_STEP, -1, 2**64), np.uint64))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any part of them can pick a bucket."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column (null counts as empty) and each text's bounds in them."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def _first_end(data: np.ndarray, kinds: np.ndarray) -> int:
    """Where the first token ends."""
    for start in range(0, len(data), PIECE):
        others = np.flatnonzero(kinds[data[start:start + PIECE]] != kinds[data[0]])
        if len(others):
            return start + int(others[0])
    return len(data)


def _long_token(data: np.ndarray, kinds: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The hash of a token of any length; none for white space."""
    total = np.zeros(1, np.uint64)
    for start in range(0, len(data), PIECE):
        part = values[data[start:start + PIECE]]
        total += (part * _POWERS[:len(part)]).sum(keepdims=True) * np.uint64(pow(_STEP, start, 2**64))
    return mixed(total * _INVERSES[:1])[:int(kinds[data[0]] != 0)]


def _pieces(data: np.ndarray, kinds: np.ndarray) -> Iterator[np.ndarray]:
    """Pieces of one long text, cut where a token ends. Only a piece that is a single token can be longer than others."""
    while len(data) > PIECE:
        kind = kinds[data[:PIECE + 1]]
        cuts = np.flatnonzero(kind[1:] != kind[:-1])
        cut = int(cuts[-1]) + 1 if len(cuts) else _first_end(data, kinds)
        yield data[:cut]
        data = data[cut:]
    yield data


def _hashed(data: np.ndarray, bounds: np.ndarray, kinds: np.ndarray, values: np.ndarray
            ) -> tuple[np.ndarray, np.ndarray]:
    n = len(data)
    kind = kinds[data]
    change = np.ones(n + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=change[1:n])
    change[bounds] = True
    edges = np.flatnonzero(change)
    starts, ends = edges[:-1], edges[1:]
    real = kind[starts] != 0
    starts, ends = starts[real], ends[real]
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values[data] * _POWERS[:n], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _INVERSES[starts]), np.searchsorted(starts, bounds)


def token_hashes(column: pa.Array, kinds: np.ndarray = WORDS, values: np.ndarray = LOWER,
                 size: int = PIECE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Groups of whole texts of about ``size`` bytes: (first row, token hashes, token bounds by text)."""
    data, bounds = text_buffer(column)
    row, rows = 0, len(bounds) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        end = min(end, row + GROUP_ROWS)
        part = data[bounds[row]:bounds[end]]
        if len(part) > PIECE:
            hashes = [_long_token(p, kinds, values) if len(p) > PIECE else
                      _hashed(p, np.array([0, len(p)]), kinds, values)[0] for p in _pieces(part, kinds)]
            tokens = np.concatenate(hashes)
            yield row, tokens, np.array([0, len(tokens)])
        elif len(part):
            yield row, *_hashed(part, bounds[row:end + 1] - bounds[row], kinds, values)
        else:
            yield row, np.empty(0, np.uint64), np.zeros(end - row + 1, np.int64)
        row = end


def owners(bounds: np.ndarray) -> np.ndarray:
    """For each token the position of its text in the group."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def shingle_hashes(tokens: np.ndarray, bounds: np.ndarray, width: int
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run of ``width`` tokens and the text each lies in.

    A text with fewer tokens gives one shingle of all of them; an empty one gives none.
    """
    owner = owners(bounds)
    left = bounds[1:][owner] - np.arange(len(tokens))
    total = np.zeros(len(tokens), np.uint64)
    for place in range(min(width, len(tokens))):
        factor = np.uint64(pow(_STEP, place + 1, 2**64))
        inside = left[:len(tokens) - place] > place
        total[:len(tokens) - place] += np.where(inside, tokens[place:] * factor, np.uint64(0))
    first = np.zeros(len(tokens), bool)
    first[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    kept = (left >= width) | first
    return mixed(total[kept]), owner[kept]
