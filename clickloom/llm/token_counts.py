"""Token counts of texts with a cache of counts, so that no content is encoded twice.

The cache is a folder of (digest, count) rows, one subfolder for each version of a tokenizer.
A version is the digest of the tokenizer's file and of the library that reads it, so a changed
vocabulary never meets old counts. A run looks up the digests of all texts, encodes one text of
each digest that is missing, and adds the counts in a subfolder of its own. Spark commits that
subfolder as a whole: runs may share a cache, and a run that stops halfway leaves nothing in it.
"""

from __future__ import annotations

import functools
import hashlib
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.session import scratch_path

#: Contents that more than one row in this many shares get their counts without a shuffle of those
#: rows. There can be no more such contents than this.
FREQUENT = 1000
_COUNTS = "digest binary, n_tokens long"


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer file: ``.json`` for the library tokenizers, ``.model`` for sentencepiece."""

    kind: str
    data: bytes

    @classmethod
    def read(cls, path: str) -> Tokenizer:
        kind = path.rpartition(".")[2]
        if kind not in ("json", "model"):
            raise ValueError(f"not a tokenizer file (.json or .model): {path}")
        with open(path, "rb") as file:
            return cls(kind, file.read())

    @property
    def version(self) -> str:
        library = tokenizers if self.kind == "json" else sentencepiece
        return hashlib.sha256(f"{library.__name__} {library.__version__} ".encode() + self.data).hexdigest()

    def counter(self) -> Callable[[str], int]:
        """Counts a text's tokens, without begin, end or padding."""
        if self.kind == "model":
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.data)
            return lambda text: len(processor.encode(text))
        tokenizer = tokenizers.Tokenizer.from_buffer(self.data)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@functools.lru_cache(maxsize=4)
def _counter(tokenizer: Tokenizer) -> Callable[[str], int]:
    return tokenizer.counter()


def _counted(tokenizer: Tokenizer) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _counter(tokenizer)
        for batch in batches:
            found = {}
            for digest, text in zip(batch["digest"], batch["text"]):
                digest = digest.as_py()
                if digest not in found:
                    found[digest] = tokens(text.as_py())
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["digest", "n_tokens"])

    return count


def count_tokens(docs: DataFrame, tokenizer: Tokenizer, cache: str | None = None,
                 text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row (key, n_bytes, n_tokens) for each row of ``docs``: UTF-8 bytes and tokens of its text.

    ``cache`` is a folder on storage that all executors reach; without one the run has a cache of
    its own. Contents are normalised only where no tokenizer can tell the difference: a missing text
    is an empty one. Texts of any length are encoded whole. Repeated rows and missing keys stay as
    they are; other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    store = f"{cache or scratch_path(spark, 'token-counts')}/{tokenizer.version}"
    rows = (docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
            .withColumn("digest", F.unhex(F.sha2("text", 256))))
    digests = scratch_path(spark, "text-digests")
    rows.select("key", F.octet_length("text").cast("long").alias("n_bytes"), "digest").write.parquet(digests)
    contents = spark.read.parquet(digests)
    firsts = contents.groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("copies"))

    def known() -> DataFrame:
        return spark.read.schema(_COUNTS).option("recursiveFileLookup", True).parquet(store).dropDuplicates(["digest"])

    spark.createDataFrame([], _COUNTS).write.mode("ignore").parquet(f"{store}/empty")
    missing = firsts.join(known(), "digest", "left_anti").select(F.col("digest").alias("missing"), "first")
    # The key is part of the condition, so copies of one content do not meet in one task.
    texts = rows.join(missing, (F.col("digest") == F.col("missing")) & F.col("key").eqNullSafe(F.col("first")))
    texts.select("digest", "text").mapInArrow(_counted(tokenizer), _COUNTS).write.parquet(f"{store}/{uuid.uuid4().hex}")

    many = firsts.where(F.col("copies") > contents.count() / FREQUENT).select("digest")
    frequent = F.broadcast(known().join(many, "digest", "left_semi"))
    counted = contents.join(frequent, "digest").union(
        contents.join(frequent, "digest", "left_anti").join(known(), "digest"))
    return counted.select(F.col("key").alias(key), "n_bytes", "n_tokens")
