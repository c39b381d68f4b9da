"""Product-search relevance jobs: word overlap, corpus stemming, features, a bagged
forest regressor and a Latin-1 CSV round trip.

Stemming runs on the distinct vocabulary: texts are exploded into (text id,
position, word) rows, each distinct word is stemmed once in Arrow batches, and
stems are joined back and re-assembled in position order. Descriptions are
stemmed once per product, before they meet the (more numerous) search rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickloom.functions.columns import substring_hits, word_count, words
from clickloom.functions.stemmer import stem
from clickloom.operators import text_search
from clickloom.session import scratch_path
from clickloom.sources.csvio import read_csv, write_csv
from clickloom.sources.tables import SCHEMAS, read_table


@F.pandas_udf(T.StringType())
def stem_words(batch: pd.Series) -> pd.Series:
    """Stem a batch of distinct words."""
    return batch.map(stem)


def stem_columns(df: DataFrame, key: str, cols: list[str], suffix: str = "_stems") -> DataFrame:
    """Rewrite text columns as space-joined stems of their lower-cased, white-space-split words.

    One row per key in the output; empty or missing text gives ''.
    """
    long = df.select(key, F.inline(F.array(*[
        F.struct(F.lit(c).alias("_col"), F.coalesce(F.col(c), F.lit("")).alias("_text"))
        for c in cols])))
    tokens = long.select(key, "_col", F.posexplode_outer(words("_text")).alias("_pos", "_w"))
    vocab = tokens.select("_w").where(F.col("_w").isNotNull()).distinct()
    stems = vocab.select("_w", stem_words("_w").alias("_s"))
    joined = tokens.join(stems, "_w", "left")
    per_text = (joined.groupBy(key, "_col")
                .agg(F.array_sort(F.collect_list(F.when(F.col("_s").isNotNull(),
                                                        F.struct("_pos", "_s")))).alias("_l"))
                .select(key, "_col", F.array_join(F.transform("_l", lambda x: x["_s"]), " ")
                        .alias("_stems")))
    return (per_text.groupBy(key)
            .agg(*[F.max(F.when(F.col("_col") == c, F.col("_stems"))).alias(c + suffix)
                   for c in cols]))


def _queries(spark, root):
    return read_table(spark, root, "search_queries")


def stemmed_search(spark: SparkSession, root: str) -> DataFrame:
    """id, product_uid, relevance and the stemmed term, title and description."""
    q = _queries(spark, root)
    qs = stem_columns(q.select("id", "search_term", "product_title"), "id",
                      ["search_term", "product_title"])
    desc = read_table(spark, root, "product_descriptions")
    ds = stem_columns(desc, "product_uid", ["product_description"])
    return (q.select("id", "product_uid", "relevance").join(qs, "id")
            .join(ds, "product_uid", "left")
            .select("id", "product_uid", "relevance",
                    F.col("search_term_stems").alias("term_stems"),
                    F.col("product_title_stems").alias("title_stems"),
                    F.coalesce("product_description_stems", F.lit("")).alias("description_stems")))


def stem_search_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Stemmed search term, title and description of every search pair."""
    return stemmed_search(spark, root).select("id", "term_stems", "title_stems",
                                              "description_stems")


def relevance_features(stemmed: DataFrame) -> DataFrame:
    """Query length and query-word substring matches in stemmed title and description."""
    q = words("term_stems")
    return stemmed.select(
        "id", F.size(q).cast("int").alias("len_of_query"),
        substring_hits(q, F.col("title_stems")).cast("int").alias("word_in_title"),
        substring_hits(q, F.col("description_stems")).cast("int").alias("word_in_description"),
        "relevance")


def search_relevance_features(spark: SparkSession, root: str) -> DataFrame:
    """Word-overlap features on stemmed text, with the relevance label copied."""
    return relevance_features(stemmed_search(spark, root))


def search_word_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Search words and their substring matches in the lower-cased title, without stemming."""
    q = _queries(spark, root)
    w = words("search_term")
    return q.select("id", word_count("search_term").cast("int").alias("words"),
                    substring_hits(w, F.lower(F.col("product_title"))).cast("int")
                    .alias("in_title"))


FEATURES = ["len_of_query", "word_in_title", "word_in_description"]
RELEVANCE_SCHEMA = T.StructType([T.StructField("id", T.LongType()),
                                 T.StructField("relevance", T.DoubleType())])


def fit_relevance_forest(train: DataFrame, num_trees: int = 675, max_depth: int = 6,
                         subsampling_rate: float = 0.1, seed: int = 42):
    """Bagged regression trees: many shallow trees, each on a 10% bootstrap of the rows."""
    asm = VectorAssembler(inputCols=FEATURES, outputCol="features")
    rf = RandomForestRegressor(featuresCol="features", labelCol="relevance",
                               numTrees=num_trees, maxDepth=max_depth,
                               subsamplingRate=subsampling_rate, featureSubsetStrategy="all",
                               seed=seed)
    return asm, rf.fit(asm.transform(train))


def search_relevance_model(spark: SparkSession, root: str, output: str | None = None,
                           num_trees: int = 675) -> DataFrame:
    """Relevance in [1, 3] for each test search pair; writes id,relevance CSV."""
    feats = search_relevance_features(spark, root).persist()
    asm, model = fit_relevance_forest(feats.where(F.col("relevance").isNotNull()),
                                      num_trees=num_trees)
    preds = (model.transform(asm.transform(feats.where(F.col("relevance").isNull())))
             .select("id", F.greatest(F.least(F.col("prediction"), F.lit(3.0)), F.lit(1.0))
                     .alias("relevance")))
    out = output or scratch_path(spark, "search_relevance_model")
    write_csv(preds, out)
    result = read_csv(spark, out, RELEVANCE_SCHEMA)
    feats.unpersist()
    return result


def search_csv_roundtrip(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write search pairs as ISO-8859-1 CSV with a header and read them back typed.

    Characters outside Latin-1 are replaced by '?' on write; quotes, inch marks
    and accents survive; an empty search term stays empty, a null stays null.
    """
    out = output or scratch_path(spark, "search_csv_roundtrip")
    write_csv(_queries(spark, root), out, encoding="ISO-8859-1")
    return read_csv(spark, out, SCHEMAS["search_queries"], encoding="ISO-8859-1")


def search_relevance_holdout_rmse(spark: SparkSession, root: str, modulus: int = 5,
                                  num_trees: int = 675) -> DataFrame:
    """RMSE of the forest on labelled pairs with id % modulus == 0, next to the training-mean RMSE."""
    feats = search_relevance_features(spark, root).where(F.col("relevance").isNotNull()).persist()
    held = F.pmod(F.col("id"), F.lit(modulus)) == 0
    train = feats.where(~held)
    asm, model = fit_relevance_forest(train, num_trees=num_trees)
    mean = train.agg(F.avg("relevance")).first()[0]
    pred = model.transform(asm.transform(feats.where(held))).select(
        F.greatest(F.least("prediction", F.lit(3.0)), F.lit(1.0)).alias("p"), "relevance")
    out = pred.agg(F.sqrt(F.avg((F.col("p") - F.col("relevance")) ** 2)).alias("rmse"),
                   F.sqrt(F.avg((F.lit(mean) - F.col("relevance")) ** 2)).alias("mean_rmse"),
                   F.count(F.lit(1)).cast("bigint").alias("rows")).first()
    feats.unpersist()
    return spark.createDataFrame([tuple(out)], "rmse double, mean_rmse double, rows bigint")


def search_bm25_scores(spark: SparkSession, root: str) -> DataFrame:
    """BM25 of each search term in its product's title and description, with the relevance label copied."""
    queries = _queries(spark, root)
    titles = queries.groupBy("product_uid").agg(F.min_by("product_title", "id").alias("title"))
    products = (titles.join(read_table(spark, root, "product_descriptions"), "product_uid", "full")
                .select("product_uid", F.concat_ws(" ", "title", "product_description").alias("text")))
    index = text_search.InvertedIndex.of(products, "product_uid", "text")
    scores = text_search.bm25(queries, index, "id", "product_uid", "search_term")
    return queries.join(scores, "id", "left").select("id", F.coalesce("bm25", F.lit(0.0)).alias("bm25"), "relevance")


def catalogue_words(spark: SparkSession, root: str) -> DataFrame:
    """(word, weight): every word of the catalogue and the number of products that have it."""
    texts = (_queries(spark, root).select("product_uid", F.col("product_title").alias("text")).distinct()
             .union(read_table(spark, root, "product_descriptions", ["product_uid", "product_description"])))
    return (texts.select("product_uid", F.explode(F.array_distinct(words("text"))).alias("word")).distinct()
            .groupBy("word").agg(F.count("*").alias("weight")))


def corrected_search_terms(spark: SparkSession, root: str) -> DataFrame:
    """Search terms with each misspelt word replaced by the catalogue's word one edit away."""
    fixed = text_search.corrected(_queries(spark, root), "id", "search_term", catalogue_words(spark, root))
    return fixed.select("id", F.col("corrected").alias("corrected_term"), "corrections")
