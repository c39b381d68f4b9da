"""Near-duplicate classes by consistent weighted sampling of TF-IDF shingles.

Two texts are linked if the weighted Jaccard similarity of their five-word shingles
reaches the threshold; linked texts share a class, directly or through others. A shingle
weighs its count in the text times its inverse document frequency, so shared boilerplate
says little.

1. Improved consistent weighted sampling (Ioffe, 2010) draws samples from each text that
   agree between two texts as often as their weighted Jaccard similarity says. Samples are
   banded; texts that share a band are candidates.
2. Texts of equal words are one node from the start, however many copies there are.
3. In each band bucket all texts are compared with one leader, another one in each bucket,
   after which most groups hang together. Buckets whose texts still lie in different components
   are compared whole, in blocks, by matrix products; only links are handed on, never pairs.
   So no link is lost, and a large group of copies costs a few comparisons per member.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from clickloom.llm.components import connected_components
from clickloom.llm.tables import summed_table
from clickloom.llm.tokens import mixed, shingle_hashes, token_hashes
from clickloom.session import ensure_checkpoint_dir

WORDS = 5
SIMILARITY = 0.8
#: A pair at the threshold misses all bands once in 500 times, one at 0.85 once in 7,000.
BANDS, ROWS = 12, 4
#: Most texts of a bucket that are compared with as many others at once, and shingles per matrix product.
BLOCK = 512
COLUMNS = 4096
#: Document frequencies are kept for this many groups of shingles, which bounds the table to 2 MB.
FREQUENCIES = 1 << 18
GROUP = 1 << 18

_random = np.random.default_rng(11)
_SEEDS = _random.integers(1, 2**63, (BANDS, ROWS), dtype=np.uint64)
_FACTORS = _random.integers(1, 2**62, ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LEVELS = 1 << 16
_GAMMA = _random.gamma(2, 1, (2, _LEVELS))
_RATE, _LOG_RANK = _GAMMA[0], np.log(_GAMMA[1])
_SHIFT = (np.arange(_LEVELS) + 0.5) / _LEVELS


def _shingle_sets(column: pa.Array):
    """Groups of texts: first row, token bounds and hashes, and the distinct shingles by text with their counts.

    The upper 16 bits of a shingle's key are its text's position, the rest is its hash.
    """
    for row, tokens, bounds in token_hashes(column, size=GROUP):
        shingles, owner = shingle_hashes(tokens, bounds, WORDS)
        keys = (owner.astype(np.uint64) << np.uint64(48)) | (shingles >> np.uint64(16))
        yield row, tokens, bounds, *np.unique(keys, return_counts=True)


def _text_keys(tokens: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    data = tokens.tobytes()
    return [hashlib.blake2b(data[8 * a:8 * b], digest_size=16).digest() for a, b in zip(bounds[:-1], bounds[1:])]


def _text_groups(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The group, out of a fixed number, that each text shares with all texts of the same words."""
    return (np.frombuffer(b"".join(_text_keys(tokens, bounds)), np.uint64)[::2] % np.uint64(FREQUENCIES)).astype(np.int64)


def shingle_rarity(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Inverse document frequency of each group of shingles, counted over distinct texts.

    Each text counts by one over the size of its group of texts, so all copies of a text
    together count once at most and do not make their own shingles weigh less.
    """

    def add_texts(table: np.ndarray, batch: pa.RecordBatch) -> None:
        for _, tokens, bounds in token_hashes(batch.column(0), size=GROUP):
            np.add.at(table, _text_groups(tokens, bounds), 1)

    copies = summed_table(docs.select(text), FREQUENCIES, add_texts).astype(np.float32)

    def add(table: np.ndarray, batch: pa.RecordBatch) -> None:
        for _, tokens, bounds, keys, _ in _shingle_sets(batch.column(0)):
            part = 1 / copies[_text_groups(tokens, bounds)]
            table[-1] += part.sum()
            table[:-1] += np.bincount((keys % np.uint64(FREQUENCIES)).astype(np.int64),
                                      part[(keys >> np.uint64(48)).astype(np.int64)], FREQUENCIES)

    table = summed_table(docs.select(text), FREQUENCIES + 1, add)
    return (1 + np.log((1 + table[-1]) / (1 + np.minimum(table[:-1], table[-1])))).astype(np.float32)


def _weighted(column: pa.Array, rarity: np.ndarray):
    for row, tokens, bounds, keys, counts in _shingle_sets(column):
        yield row, tokens, bounds, keys, counts * rarity[(keys % np.uint64(FREQUENCIES)).astype(np.int64)]


def _samples(keys: np.ndarray, weights: np.ndarray, starts: np.ndarray, seed: np.uint64) -> np.ndarray:
    """One consistent weighted sample of each text, as the bits of its rank."""
    draws = mixed((keys & np.uint64((1 << 48) - 1)) ^ seed).view(np.uint16).reshape(-1, 4)
    rate, shift = _RATE.take(draws[:, 0]), _SHIFT.take(draws[:, 2])
    rank = np.floor(np.log(weights) / rate + shift)
    rank = _LOG_RANK.take(draws[:, 1]) - rate * (rank + 1 - shift)
    return np.minimum.reduceat(rank, starts).view(np.uint64)


def _sketch(rarity: np.ndarray, text: str) -> Column:
    @F.arrow_udf("struct<node:binary,bands:array<long>>")
    def sketch(column: pa.Array) -> pa.Array:
        nodes, bands = [], np.zeros((len(column), BANDS), np.uint64)
        filled = np.zeros(len(column), bool)
        for row, tokens, bounds, keys, weights in _weighted(column, rarity):
            nodes += _text_keys(tokens, bounds)
            if not len(keys):
                continue
            starts = np.flatnonzero(np.diff(keys >> np.uint64(48), prepend=np.uint64(1 << 17)))
            texts = row + (keys[starts] >> np.uint64(48)).astype(np.int64)
            filled[texts] = True
            for band, seeds in enumerate(_SEEDS):
                total = np.full(len(starts), band, np.uint64)
                for seed, factor in zip(seeds, _FACTORS):
                    total += _samples(keys, weights, starts, seed) * factor
                bands[texts, band] = mixed(total)
        counts = np.concatenate([[0], np.cumsum(filled * BANDS)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(counts), pa.array(bands[filled].view(np.int64).ravel()))
        return pa.StructArray.from_arrays([pa.array(nodes, pa.binary()), lists], ["node", "bands"])

    return sketch(text)


def _features(rarity: np.ndarray, text: str) -> Column:
    @F.arrow_udf("struct<node:binary,keys:binary,weights:binary>")
    def features(column: pa.Array) -> pa.Array:
        nodes, all_keys, all_weights = [], [], []
        for _, tokens, bounds, keys, counts in _shingle_sets(column):
            nodes += _text_keys(tokens, bounds)
            weights = rarity[(keys % np.uint64(FREQUENCIES)).astype(np.int64)]
            # The second, third ... occurrence of a shingle is a shingle of its own with the same
            # weight, so that what two texts share is the sum over their common keys.
            which = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            keys, weights = np.repeat(keys, counts), np.repeat(weights, counts)
            again = which > 0
            keys[again] = (keys[again] >> np.uint64(48) << np.uint64(48)) | (
                mixed(keys[again] + which[again].astype(np.uint64) * _FACTORS[0]) >> np.uint64(16))
            order = np.argsort(keys)
            keys, weights = keys[order], weights[order]
            cuts = np.searchsorted(keys, np.arange(len(bounds), dtype=np.uint64) << np.uint64(48))
            keys &= np.uint64((1 << 48) - 1)
            for a, b in zip(cuts[:-1], cuts[1:]):
                all_keys.append(keys[a:b].tobytes())
                all_weights.append(weights[a:b].astype(np.float32).tobytes())
        return pa.StructArray.from_arrays(
            [pa.array(x, pa.binary()) for x in (nodes, all_keys, all_weights)], ["node", "keys", "weights"])

    return features(text)


@F.arrow_udf(DoubleType())
def _similarity(keys_a: pa.Array, weights_a: pa.Array, keys_b: pa.Array, weights_b: pa.Array) -> pa.Array:
    """Weighted Jaccard similarity of two shingle sets."""
    out = []
    for ka, wa, kb, wb in zip(keys_a, weights_a, keys_b, weights_b):
        wa, wb = (np.frombuffer(w.as_buffer(), np.float32).astype(np.float64) for w in (wa, wb))
        _, common, _ = np.intersect1d(np.frombuffer(ka.as_buffer(), np.uint64),
                                      np.frombuffer(kb.as_buffer(), np.uint64), True, True)
        shared = wa[common].sum()
        out.append(shared / (wa.sum() + wb.sum() - shared))
    return pa.array(out, pa.float64())


def _linked(pairs: DataFrame, features: DataFrame, similarity: float) -> DataFrame:
    side = lambda n: features.select(F.col("node").alias(n), F.col("keys").alias(f"k{n}"),
                                     F.col("weights").alias(f"w{n}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(_similarity("ka", "wa", "kb", "wb") >= similarity).select("a", "b"))


def _block_links(rows: list[dict], similarity: float) -> list[tuple[bytes, bytes]]:
    """Links between texts of different components: for each text one to every component it reaches."""
    keys = [np.frombuffer(r["keys"], np.uint64) for r in rows]
    weights = np.concatenate([np.frombuffer(r["weights"], np.float32) for r in rows])
    owner = np.repeat(np.arange(len(rows)), [len(k) for k in keys])
    size = np.bincount(owner, weights, len(rows))
    _, column, many = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    column = np.where(many > 1, np.cumsum(many > 1) - 1, -1)[column]
    order = np.argsort(column, kind="stable")
    order = order[np.searchsorted(column[order], 0):]
    column, owner, weights = column[order], owner[order], np.sqrt(weights[order])
    shared = np.zeros((len(rows), len(rows)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [first, first + COLUMNS]))
        matrix = np.zeros((len(rows), COLUMNS), np.float32)
        matrix[owner[part], column[part] - first] = weights[part]
        shared += matrix @ matrix.T
    component = np.unique([r["component"] for r in rows], return_inverse=True)[1]
    a, b = np.nonzero((shared >= similarity * (size[:, None] + size - shared)) & (component[:, None] != component))
    one = np.unique(a * len(rows) + component[b], return_index=True)[1]
    return [(rows[i]["node"], rows[j]["node"]) for i, j in zip(a[one], b[one])]


def _compared(similarity: float):
    def compare(batches):
        block, rows = None, []
        for batch in batches:
            for row in batch.to_pylist():
                key = row["bucket"], row["low"], row["high"]
                if key != block and rows:
                    yield from _link_batch(_block_links(rows, similarity))
                    rows = []
                block = key
                rows.append(row)
        if rows:
            yield from _link_batch(_block_links(rows, similarity))

    return compare


def _link_batch(links: list[tuple[bytes, bytes]]):
    if links:
        yield pa.RecordBatch.from_arrays([pa.array(side, pa.binary()) for side in zip(*links)], ["a", "b"])


def _text_components(texts: DataFrame, fetch, similarity: float) -> DataFrame:
    """(node, component) of all texts that are linked to others."""
    members = texts.select("node", F.explode("bands").alias("bucket"))
    shared = (members.groupBy("bucket").agg(F.count("*").alias("size"), F.min_by("node", F.xxhash64("bucket", "node")).alias("lead"))
              .where("size > 1"))
    members = members.join(shared, "bucket").checkpoint()
    features = fetch(members.select("node").distinct()).checkpoint()
    pairs = (members.where("node <> lead").select(F.least("node", "lead").alias("a"), F.greatest("node", "lead").alias("b"))
             .distinct())
    links = _linked(pairs, features, similarity).checkpoint()
    placed = (members.join(connected_components(links), "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    # A bucket of two has been compared already.
    apart = (placed.where("size > 2").groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most"))
             .where("least <> most").select("bucket"))
    parts = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), parts).cast("int")
    blocks = (placed.join(apart, "bucket").withColumn("own", own)
              .select("bucket", "node", "component", "own", F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
              .select("bucket", "node", "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    more = (blocks.join(features, "node").repartition("bucket", "low", "high")
            .sortWithinPartitions("bucket", "low", "high").mapInArrow(_compared(similarity), "a binary, b binary").checkpoint())
    return connected_components(links.union(more))


def _row_key(key: str) -> Column:
    """Orders rows by id, those without one last, and tells rows of equal id apart."""
    return F.struct(F.col(key).isNull().alias("no_id"), F.col(key).alias("id"),
                    F.xxhash64(F.struct("*")).alias("hash"))


def _classes(docs: DataFrame, text: str, key: str, similarity: float) -> DataFrame:
    """(row, first): the row key of each document and that of the first document of its class."""
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(_row_key(key).alias("row"), F.col(text).alias("text"))
    rarity = shingle_rarity(rows)
    sketches = rows.select("row", _sketch(rarity, "text").alias("s")).select("row", "s.*").checkpoint()
    texts = sketches.groupBy("node").agg(F.min("row").alias("first"), F.any_value("bands").alias("bands"))

    def fetch(nodes: DataFrame) -> DataFrame:
        wanted = texts.join(nodes, "node").select("node", F.col("first.id").alias("id"),
                                                  F.col("first.hash").alias("hash"))
        found = rows.join(wanted, F.col("row.hash") == F.col("hash"), "left_semi")
        return (found.select(_features(rarity, "text").alias("f")).select("f.*").dropDuplicates(["node"]))

    components = _text_components(texts, fetch, similarity)
    firsts = texts.select("node", "first")
    placed = firsts.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = placed.groupBy("component").agg(F.min("first").alias("least"))
    firsts = placed.join(least, "component").select("node", F.col("least").alias("first"))
    return sketches.select("row", "node").join(firsts, "node").select("row", "first")


def near_duplicate_classes(docs: DataFrame, text: str = "text", key: str = "doc_id",
                           out: str = "class_id", similarity: float = SIMILARITY) -> DataFrame:
    """One row (key, ``out``) per row of ``docs``; ``out`` is the smallest key among near duplicates.

    Case (A-Z) and white space do not count. Empty and missing texts form one class. A text of
    fewer than five words has a single shingle of all its words. Repeated rows share a class.
    A row without a key takes part like any other; a class without any key gets a missing ``out``.
    """
    return _classes(docs, text, key, similarity).select(F.col("row.id").alias(key), F.col("first.id").alias(out))


def drop_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id",
                         similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each class of near duplicates: the one with the smallest key."""
    kept = _classes(docs, text, key, similarity).where("row = first").select("row.hash").distinct()
    rows = docs.select(F.xxhash64(F.struct("*")).alias("hash"), F.struct("*").alias("row"))
    return rows.join(kept, "hash").dropDuplicates(["hash"]).select("row.*")
