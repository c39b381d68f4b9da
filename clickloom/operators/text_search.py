"""Word statistics of a text collection: an inverted index, BM25 scores and spelling corrections.

All steps are joins and counts on words or on (document, word); no document's text and no word's
list of documents is gathered in one place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.columns import words


@dataclass
class InvertedIndex:
    """How often each word is in each document, each document's length, and collection totals."""

    postings: DataFrame
    """(key, word, often, length), one row per document and different word."""
    totals: DataFrame
    """One row: documents, mean_length."""

    @classmethod
    def of(cls, docs: DataFrame, key: str, text: str) -> InvertedIndex:
        """Index ``docs``, one row per document; a document without words still counts as one."""
        split = docs.select(key, words(text).alias("_words")).withColumn("length", F.size("_words"))
        postings = (split.select(key, "length", F.explode("_words").alias("word"))
                    .groupBy(key, "word").agg(F.count("*").alias("often"), F.any_value("length").alias("length")))
        totals = split.agg(F.count("*").alias("documents"), F.avg("length").alias("mean_length"))
        return cls(postings, totals)

    def inverse_frequencies(self) -> DataFrame:
        """(word, idf): ln(1 + (N - n + 0.5) / (n + 0.5)) for a word that n of N documents have."""
        found = self.postings.groupBy("word").agg(F.count("*").alias("n"))
        n, size = F.col("n"), F.col("documents")
        return (found.crossJoin(F.broadcast(self.totals))
                .select("word", F.log(1 + (size - n + 0.5) / (n + 0.5)).alias("idf")))


def bm25(pairs: DataFrame, index: InvertedIndex, pair: str, key: str, query: str,
         saturation: float = 1.2, by_length: float = 0.75) -> DataFrame:
    """(``pair``, bm25) for each row of ``pairs`` whose ``query`` shares a word with its document ``key``.

    Query words are looked up by document and word together, so a common word's rows stay spread
    over all tasks. Words repeated in the query count each time.
    """
    asked = (pairs.select(pair, key, F.explode(words(query)).alias("word"))
             .groupBy(pair, key, "word").agg(F.count("*").alias("times")))
    met = asked.join(index.postings, [key, "word"])
    scored = met.join(index.inverse_frequencies(), "word").crossJoin(F.broadcast(index.totals))
    damping = saturation * ((1 - by_length) + by_length * F.col("length") / F.col("mean_length"))
    score = F.col("times") * F.col("idf") * F.col("often") * (saturation + 1) / (F.col("often") + damping)
    return scored.groupBy(pair).agg(F.sum(score).alias("bm25"))


def _neighbours(word: Column) -> Column:
    """The word itself and the word without each of its characters, as hashes with the place left out."""
    left_out = F.transform(F.sequence(F.lit(1), F.length(word)), lambda at: F.struct(
        F.xxhash64(F.concat(F.substring(word, 1, at - 1), F.substring(word, at + 1, F.length(word)))).alias("rest"),
        at.alias("at")))
    return F.concat(F.array(F.struct(F.xxhash64(word).alias("rest"), F.lit(0).alias("at"))), left_out)


def _one_edit_apart(word: Column, other: Column, at: Column, other_at: Column) -> Column:
    """Whether the words differ by one character, or by two neighbours swapped where both have a character left out."""
    first = F.least(at, other_at)
    swapped = F.concat(F.substring(word, F.lit(1), first - 1), F.substring(word, first + 1, F.lit(1)),
                       F.substring(word, first, F.lit(1)), F.substring(word, first + 2, F.length(word)))
    return (F.levenshtein(word, other, 1) == 1) | (
        (first > 0) & (F.abs(at - other_at) == 1) & (swapped == other))


def corrections(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """(word, correction) for each ``unknown`` word that has a ``known`` one a single edit away.

    ``unknown`` has distinct words, ``known`` (word, weight). An edit inserts, drops or replaces a
    character or swaps two neighbours. The highest weight wins, then the lowest word. Two words one
    edit apart are equal once the right character, or none, is left out of each, so they meet in an
    equi-join on what is left; no two lists are compared whole.
    """
    def spread(df: DataFrame, *columns: str) -> DataFrame:
        return df.select(*columns, F.inline(_neighbours(F.col("word"))))

    met = spread(unknown, "word").alias("u").join(spread(known, "word", "weight").alias("k"), "rest").where(
        _one_edit_apart(F.col("u.word"), F.col("k.word"), F.col("u.at"), F.col("k.at")))
    best = F.min(F.struct((-F.col("k.weight")).alias("weight"), F.col("k.word").alias("word")))
    return met.groupBy(F.col("u.word").alias("word")).agg(best["word"].alias("correction"))


def corrected(texts: DataFrame, key: str, text: str, known: DataFrame) -> DataFrame:
    """(``key``, corrected, corrections): each text's words, unknown ones corrected, and how many were.

    Words come in their order, lower-cased, with single spaces between them. ``key`` is unique.
    """
    placed = texts.select(key, F.posexplode_outer(words(text)).alias("at", "word"))
    unknown = placed.select("word").where(F.col("word").isNotNull()).distinct().join(known, "word", "left_anti")
    fixed = placed.join(corrections(unknown, known), "word", "left")
    chosen = F.struct("at", F.coalesce("correction", "word").alias("word"))
    return (fixed.groupBy(key).agg(
        F.array_sort(F.collect_list(F.when(F.col("at").isNotNull(), chosen))).alias("words"),
        F.count("correction").cast("int").alias("corrections"))
        .select(key, F.array_join(F.col("words")["word"], " ").alias("corrected"), "corrections"))
