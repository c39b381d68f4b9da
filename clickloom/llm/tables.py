"""Fixed-size count tables filled from a whole corpus.

Each task fills a table of its own and hands it on in blocks; blocks of the same number
are added up as they stream in, so no task holds more than one table. The table's size is
set by its shape and not by the corpus, which is what makes it safe to send to every worker.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

CELLS = 1 << 14
_SCHEMA = "block int, cells binary"


def _batches(table: np.ndarray) -> Iterator[pa.RecordBatch]:
    for block in range(0, len(table), CELLS):
        cells = table[block:block + CELLS]
        if cells.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array([block], pa.int32()), pa.array([cells.tobytes()], pa.binary())],
                ["block", "cells"])


def summed_table(rows: DataFrame, cells: int,
                 add: Callable[[np.ndarray, pa.RecordBatch], None]) -> np.ndarray:
    """Sum over all rows of what ``add(table, batch)`` puts into a table of ``cells`` numbers."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(cells)
        for batch in batches:
            add(table, batch)
        yield from _batches(table)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(cells)
        for batch in batches:
            for block, part in zip(*map(pa.Array.to_pylist, batch.columns)):
                part = np.frombuffer(part)
                table[block:block + len(part)] += part
        yield from _batches(table)

    parts = rows.mapInArrow(fill, _SCHEMA).repartition("block").mapInArrow(merge, _SCHEMA)
    total = np.zeros(cells)
    for block, part in parts.toLocalIterator():
        part = np.frombuffer(part)
        total[block:block + len(part)] += part
    return total
