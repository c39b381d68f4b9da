"""Training data from raw documents: filter by quality, clean, drop duplicates and leaks, tokenize.

``run(spark, root)`` takes the tables ``documents``, ``labels`` and ``benchmark`` in ``root``. Each
stage gets all that the one before it kept. Its result is written to the session's shared work
folder and read again, so a lost executor costs at most one stage's tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm import boilerplate, byte_pairs, contamination, jobs, near_duplicates, quality
from clickloom.session import scratch_path
from clickloom.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose quality score is at least 0.3."""
    model = jobs.quality_model(spark, docs, root)
    return docs.where(quality.quality_score(model) >= 0.3)


def clean_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that many sites share; ``n_chars`` follows the text."""
    clean = boilerplate.remove_boilerplate(docs)
    changed = F.col("removed_lines") > 0
    return clean.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars"))
                            .cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def unleaked_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item, whole or in part."""
    found = contamination.benchmark_leaks(docs, read_table(spark, root, "benchmark"), out="_leaks")
    return found.where(F.size("_leaks") == 0).select(*docs.columns)


def tokenized_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with their token ids; the text is what the ids decode to."""
    vocabulary = byte_pairs.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = byte_pairs.encode(docs, vocabulary).withColumn("n_tokens", (F.octet_length("tokens") / 4).cast("long"))
    return encoded.withColumn("text", byte_pairs.decode("tokens", vocabulary).cast("string"))


STAGES = [
    ("quality", good_documents),
    ("boilerplate", clean_documents),
    ("near_duplicates", distinct_documents),
    ("benchmark_leaks", unleaked_documents),
    ("tokens", tokenized_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
