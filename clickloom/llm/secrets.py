"""Secrets in text: wide candidate patterns, and a random forest that removes false positives.

Any long unbroken run of letters, digits and key signs is a candidate, and so is any quoted value
that is assigned to a name for secrets, whatever its length and signs. The forest looks at its
length, how often the kind of character changes, how much of it reads like the words of a
dictionary, the path it was found under and the words next to it, and learns from labelled
findings which candidates are real.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.session import ensure_checkpoint_dir

#: Characters of context from which the neighbouring words are taken.
CONTEXT = 60
#: Most labelled findings that the forest learns from, and word parts that the dictionary holds.
SAMPLE = 50_000
WORD_PARTS = 1_000
NUMBERS = ["length", "changes", "digits", "coverage"]

#: Words that name a secret when a quoted value follows them.
SECRET_NAMES = ("token", "secret", "password", "passwd", "api_key", "apikey", "access_key", "private_key")


def _assigned_value(quote: str) -> str:
    """Pattern of what stands in quotes after a name that ends in one for secrets; escaped quotes do not end it."""
    name = rf"""(?i:{"|".join(SECRET_NAMES)})["']?\s{{0,9}}[=:]{{1,2}}\s{{0,9}}"""
    return rf"(?<={quote})(?<={name}{quote})[^\n{quote}][^\n]*?(?=(?<!(?<!\\)\\){quote})"


CANDIDATE = "|".join([_assigned_value('"'), _assigned_value("'"), "[A-Za-z0-9+/_=-]{16,}"])


def _parts(word: Column) -> Column:
    """The three-letter parts of a word, in lower case."""
    return F.when(F.length(word) >= 3, F.transform(F.sequence(F.lit(1), F.length(word) - 2),
                                                   lambda i: F.lower(F.substring(word, i, F.lit(3))))).otherwise(F.array())


def candidates(docs: DataFrame, text: str = "text", key: str = "doc_id", path: str = "source") -> DataFrame:
    """One row per candidate: (key, path, place, value, before, after); ``place`` counts from 0 in each text.

    ``before`` and ``after`` are the nearest words in lower case, empty at the ends of a text.
    Missing and empty texts have no candidates; a missing path counts as empty.
    """
    text = F.col(text)
    gaps = F.split(text, CANDIDATE)
    rows = docs.select(
        F.col(key).alias("key"), F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"),
        F.posexplode(F.arrays_zip(
            F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("value"),
            F.transform(gaps, lambda gap: F.substring(gap, -CONTEXT, CONTEXT)).alias("before"),
            F.transform(F.slice(gaps, 2, F.size(gaps)), lambda gap: F.substring(gap, 1, CONTEXT)).alias("after")))
        .alias("place", "at")).where("at.value is not null")
    return rows.select("key", "path", "place", F.col("at.value").alias("value"),
                       F.lower(F.regexp_extract("at.before", r"([\p{L}_]+)[^\p{L}_]*$", 1)).alias("before"),
                       F.lower(F.regexp_extract("at.after", r"^[^\p{L}]*(\p{L}+)", 1)).alias("after"),
                       F.col("at.before").rlike(r"""[=:]\s*["']$""").alias("assigned"))


def common_word_parts(docs: DataFrame, text: str = "text", most: int = WORD_PARTS) -> Column:
    """The most frequent three-letter parts of all words in the texts, as a literal array."""
    words = (docs.select(F.explode(F.split(text, r"[^\p{L}]+")).alias("word"))
             .where(F.length("word").between(3, 15)).groupBy("word").count())
    parts = (words.select("count", F.explode(_parts(F.col("word"))).alias("part"))
             .groupBy("part").agg(F.sum("count").alias("n")).orderBy(F.desc("n"), "part").limit(most))
    return F.array(*[F.lit(row.part) for row in parts.collect()]).cast("array<string>")


def finding_features(found: DataFrame, dictionary: Column) -> DataFrame:
    """``found`` with the numbers that the forest looks at."""
    value, size = F.col("value"), F.length("value")
    kinds = F.translate(value, "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
                        "A" * 26 + "a" * 26 + "0" * 10)
    runs = F.length(F.regexp_replace(kinds, r"(.)\1+", "$1"))
    parts = F.array_distinct(_parts(value))
    return found.withColumns({
        "length": size.cast("double"), "changes": (runs - 1) / size,
        "digits": F.regexp_count(value, F.lit("[0-9]")) / size,
        "coverage": F.size(F.array_intersect(parts, dictionary)) / F.greatest(F.size(parts), F.lit(1))})


def train_forest(labelled: DataFrame, sample: int = SAMPLE) -> PipelineModel | None:
    """A random forest from at most ``sample`` labelled findings with features; None unless both labels occur."""
    rows = (labelled.where("label is not null").orderBy(F.xxhash64("value", "before", "after", "path"))
            .limit(sample).repartition("value").checkpoint())
    if rows.select("label").distinct().count() < 2:
        return None
    return Pipeline(stages=[
        FeatureHasher(inputCols=["path", "before", "after"], outputCol="words", numFeatures=256),
        VectorAssembler(inputCols=[*NUMBERS, "words"], outputCol="features"),
        RandomForestClassifier(labelCol="label", numTrees=30, maxDepth=6, seed=1)]).fit(rows)


def seed_label() -> Column:
    """1 for a value with digits that is assigned, quoted, to a name for secrets; 0 for one of letters alone; else null."""
    named = F.col("before").isin(*SECRET_NAMES) & F.col("assigned")
    return F.when(named & (F.col("digits") > 0), 1.0).when(~F.col("assigned") & (F.col("digits") == 0), 0.0)


def find_secrets(docs: DataFrame, text: str = "text", key: str = "doc_id", path: str = "source",
                 labelled: DataFrame | None = None) -> DataFrame:
    """Every candidate with ``probability`` and ``is_secret``; the value itself is given as a SHA-256 only.

    ``labelled`` has findings as ``candidates`` returns them, with a 0/1 ``label``. Without it the
    clear cases among the candidates (see ``seed_label``) serve as labels. Should only one kind
    of label occur, all candidates count as secrets: nothing is known that would remove one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    dictionary = common_word_parts(docs, text)
    found = finding_features(candidates(docs, text, key, path), dictionary).checkpoint()
    known = found.withColumn("label", seed_label()) if labelled is None else finding_features(labelled, dictionary)
    forest = train_forest(known)
    scored = (found.withColumn("probability", F.lit(1.0)) if forest is None else
              forest.transform(found)
              .drop("rawPrediction").withColumn("probability", vector_to_array("probability")[1]))
    return scored.select(F.col("key").alias(key), "path", "place", F.sha2("value", 256).alias("value_sha256"),
                         F.length("value").alias("n_chars"), "before", "after", "probability",
                         (F.col("probability") >= 0.5).alias("is_secret"))
