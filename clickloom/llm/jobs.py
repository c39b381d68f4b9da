"""One function per job over the corpus tables: ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm import (boilerplate, byte_pairs, contamination, fingerprints, language_model, lexical_search,
                           near_duplicates, periodic_runs, personal_data, quality, secrets, token_counts, url_filter)
from clickloom.sources.tables import read_table


def _fold(doc_id: str | Column = "doc_id") -> Column:
    """A document's part of five, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def quality_model(spark: SparkSession, docs: DataFrame, root: str) -> quality.QualityModel:
    """The quality model of ``docs``, fitted to a bounded random sample of the labels outside fold 0."""
    labels = (read_table(spark, root, "labels", ["doc_id", "quality"])
              .where((_fold() != 0) & F.col("quality").isNotNull())
              .orderBy(F.xxhash64("doc_id")).limit(quality.SAMPLE))
    labelled = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")
    return quality.train_quality(docs, labelled)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; ``held_out`` marks those whose labels were not learnt from."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    model = quality_model(spark, docs, root)
    return docs.select("doc_id", (_fold() == 0).alias("held_out"),
                       quality.quality_score(model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def boilerplate_free_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the lines that many sites share, and how many lines went."""
    docs = read_table(spark, root, "documents", ["doc_id", "source", "text"])
    return boilerplate.remove_boilerplate(docs)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Each benchmark item found in a document, whole or in part: one row per document and item."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    leaks = contamination.benchmark_leaks(docs, read_table(spark, root, "benchmark"))
    return (leaks.select("doc_id", F.explode("leaks").alias("leak"))
            .select("doc_id", F.col("leak.item").alias("item_id"), "leak.start", "leak.end", "leak.edits"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document, named by its smallest document id."""
    return near_duplicates.near_duplicate_classes(read_table(spark, root, "documents", ["doc_id", "text"]))


def document_tokens(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of every document, and checksums of its token ids and of the bytes they decode to.

    ``vocabulary`` is a file of byte-level BPE ranks, by default the one in ``$TOKENIZER_DIR``.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = byte_pairs.Vocabulary.read(path)
    docs = byte_pairs.encode(read_table(spark, root, "documents", ["doc_id", "text"]), ranks)
    return docs.select("doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
                       F.sha2("tokens", 256).alias("ids_sha256"),
                       F.sha2(byte_pairs.decode("tokens", ranks), 256).alias("decoded_sha256"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Merkle fingerprints of every document and of an edited copy, with their likeness."""
    return fingerprints.edit_report(read_table(spark, root, "documents", ["doc_id", "text"]))


#: What is decided by hand about the crawl; all other pages are judged by their URL's looks.
URL_RULES = (url_filter.Rule("allow", "org/"), url_filter.Rule("block", "example.org/es/"),
             url_filter.Rule("block", "example.org/en/1"), url_filter.Rule("allow", "com/fr/"),
             url_filter.Rule("block", "com/de/"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to keep each crawled page, judged by its URL."""
    pages = url_filter.judge_urls(read_table(spark, root, "pages", ["page_id", "url"]), URL_RULES)
    return pages.select("page_id", "host", "path", "rule", "verdict")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every secret candidate in the documents, with the probability that it is one."""
    return secrets.find_secrets(read_table(spark, root, "documents", ["doc_id", "source", "text"]))


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a language model of the documents outside fold 1."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    model = language_model.train_bigrams(docs.where(_fold() != 1))
    return (docs.select("doc_id", (_fold() == 1).alias("held_out"), language_model.text_scores(model).alias("s"))
            .select("doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                    "s.base_score", "s.score"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind, a checksum of the pattern matches, and all spans."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    tagger = personal_data.corpus_tagger(docs)
    found = docs.select("doc_id", personal_data.personal_data(tagger).alias("found"))

    def printed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(count, personal_data.KINDS)
    return found.select("doc_id", *counts,
                        F.sha2(printed(F.filter("found", lambda s: s["pattern"])), 256).alias("base_sha256"),
                        printed(F.col("found")).alias("spans"))


def benchmark_sources(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents closest to each benchmark item by weighted term frequency, best first."""
    return lexical_search.search(read_table(spark, root, "documents", ["doc_id", "text"]), read_table(spark, root, "benchmark"))


def repetition_report(docs: DataFrame) -> DataFrame:
    """How much of each document repeats itself periodically: one row per row of ``docs`` (doc_id, text).

    Gives the number of runs, the run with the most periods (the first of equal ones), and checksums
    of all runs and of the text without their repeats.
    """
    more = lambda run, best: run["length"] * best["period"] > best["length"] * run["period"]
    found = periodic_runs.periodic_runs(docs.select("doc_id", "text")).select(
        "doc_id", "runs", F.sha2("collapsed", 256).alias("collapsed_sha256"))
    best = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(more(run, best), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.*",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), "collapsed_sha256")


def document_token_counts(spark: SparkSession, root: str, tokenizer: str | None = None, cache: str | None = None,
                          limit: int = 4096) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it has more than ``limit`` tokens.

    ``tokenizer`` is a tokenizer file, by default the one of 32,000 pieces in ``$TOKENIZER_DIR``.
    Repeated runs that name the same ``cache`` folder encode only what is new.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    counts = token_counts.count_tokens(docs, token_counts.Tokenizer.read(path), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
