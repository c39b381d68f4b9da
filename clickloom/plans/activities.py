"""Customer-activity outcome jobs: calendar features, normalised people, suffixed joins,
rare-level collapsing, one-hot slots, feature vectors and a linear outcome model.

Training rows are activities with an outcome; test rows have none. Both are
stacked for fitting levels, as the features must agree between them.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickloom.functions.columns import calendar_parts, decode_category
from clickloom.operators import features, metrics, relational, splits
from clickloom.session import scratch_path, work_root
from clickloom.sources.csvio import read_csv, write_csv
from clickloom.sources.tables import read_table

CATEGORY_COLS = ["activity_category"] + [f"char_{i}" for i in range(1, 11)]
PEOPLE_CODED = [f"char_{i}" for i in range(1, 10)] + ["group_1"]
PEOPLE_FLAGS = [f"char_{i}" for i in range(10, 38)]


def _activities(spark, root):
    return read_table(spark, root, "activities")


def _people(spark, root):
    return read_table(spark, root, "people")


def activity_calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Year, month, day and weekend flag of each distinct activity."""
    acts = _activities(spark, root).select("activity_id", "date").dropDuplicates(["activity_id"])
    return acts.select("activity_id", *calendar_parts("date"))


def normalized_people(spark: SparkSession, root: str) -> DataFrame:
    """People with coded texts as ints, flags as 0/1 and the date as calendar parts."""
    p = features.normalize_table(_people(spark, root), exclude=["people_id", "char_38"])
    return p.select("people_id", *PEOPLE_CODED, "year", "month", "day", "weekend",
                    *PEOPLE_FLAGS, "char_38")


def people_joined(acts: DataFrame, people: DataFrame) -> DataFrame:
    """Activities left-joined to people; clashing names suffixed _x (activity) and _y (person)."""
    return relational.join_suffixed(acts, people, "people_id", "left")


JOINED_ORDER = (["people_id", "activity_id", "date_x", "activity_category"]
                + [f"char_{i}_x" for i in range(1, 11)] + ["outcome"]
                + [f"char_{i}_y" for i in range(1, 10)] + ["group_1", "date_y", "char_10_y"]
                + [f"char_{i}" for i in range(11, 39)])


def activity_people_join(spark: SparkSession, root: str) -> DataFrame:
    """Left join of every activity row to its person, with _x/_y suffixes on clashes."""
    return people_joined(_activities(spark, root), _people(spark, root)).select(*JOINED_ORDER)


def activity_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """How far each column's values shift from training to test activities, and which are new there.

    A person's columns count once for each of their activities. People are weighted by their numbers
    of activities instead of being joined to every one.
    """
    acts = _activities(spark, root).distinct()
    sides = {"train": F.col("outcome").isNotNull().cast("long"), "test": F.col("outcome").isNull().cast("long")}
    acts = acts.withColumns(sides)
    persons = acts.groupBy("people_id").agg(*[F.sum(s).alias(s) for s in sides]).join(_people(spark, root), "people_id", "left")
    columns = {"activities": [c for c in acts.columns if c not in ("people_id", "activity_id", "outcome", *sides)],
               "people": [c for c in persons.columns if c not in ("people_id", *sides)]}
    counts = [relational.value_counts(df, columns[source], list(sides)).select(F.lit(source).alias("source"), "*")
              for source, df in (("activities", acts), ("people", persons))]
    found = relational.distribution_distance(counts[0].union(counts[1]), "train", "test", ["source", "column"])
    listed = spark.createDataFrame([(s, c) for s, names in columns.items() for c in names], "source string, column string")
    return listed.join(found, ["source", "column"], "left").select(
        "source", "column", "distance", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("unseen_values", "unseen_rows")])


def stacked_activities(spark: SparkSession, root: str) -> DataFrame:
    """Training and test activities stacked by name with a split tag (and separable again)."""
    acts = _activities(spark, root)
    train = acts.where(F.col("outcome").isNotNull())
    test = acts.where(F.col("outcome").isNull()).drop("outcome")
    return splits.stack(train, test).select(*acts.columns, "split")


def collapse_rare_levels(spark: SparkSession, root: str) -> DataFrame:
    """Decoded category columns with values seen exactly once (train and test together) collapsed."""
    acts = _activities(spark, root)
    decoded = acts.select("activity_id", *[decode_category(c).alias(c) for c in CATEGORY_COLS])
    out = features.collapse_rare(decoded, "activity_id", CATEGORY_COLS)
    return out.select("activity_id", *[F.col(c).cast("int") for c in CATEGORY_COLS])


def one_hot_slots(spark: SparkSession, root: str) -> DataFrame:
    """The set one-hot slot of each activity and category column (levels fitted on all rows)."""
    acts = _activities(spark, root)
    levels, _ = features.level_slots(acts, "activity_id", CATEGORY_COLS)
    cells = (features.to_long(acts, "activity_id", CATEGORY_COLS)
             .where(F.col("value").isNotNull()).distinct())
    return (cells.join(levels, ["column", "value"])
            .select("activity_id", "column", "slot"))


def feature_column_sets(spark: SparkSession, root: str) -> DataFrame:
    """Feature columns shared by the joined training and test tables, with kind and position."""
    acts, people = _activities(spark, root), _people(spark, root)
    train = people_joined(acts.where(F.col("outcome").isNotNull()), people)
    test = people_joined(acts.where(F.col("outcome").isNull()).drop("outcome"), people)
    rows = relational.feature_columns(train, test, exclude=["people_id", "activity_id"])
    return spark.createDataFrame(rows, "column string, kind string, position int")


def activity_feature_table(spark: SparkSession, root: str) -> tuple[DataFrame, list, list]:
    """The model's input: one row per distinct activity with numeric and categorical features.

    Texts 'type N' become N (null 0), flags 0/1, dates calendar parts; activity
    and people columns are joined with _x/_y suffixes; values seen once over all
    rows become the rare sentinel. Returns (table, categorical, numeric).
    """
    acts = _activities(spark, root).dropDuplicates(["activity_id"])
    people = _people(spark, root)
    a = acts.select("activity_id", "people_id", "outcome",
                    *calendar_parts("date", "act_"),
                    *[decode_category(c).alias(c) for c in CATEGORY_COLS])
    a = features.collapse_rare(a.select("activity_id", *CATEGORY_COLS), "activity_id",
                               CATEGORY_COLS).join(a.drop(*CATEGORY_COLS), "activity_id")
    p = features.normalize_table(people, exclude=["people_id", "char_38"], date_prefix="ppl_")
    joined = relational.join_suffixed(a, p, "people_id", "left")
    categorical = [f"{c}_x" if c in p.columns else c for c in CATEGORY_COLS]
    numeric = [c for c in joined.columns
               if c not in set(categorical) | {"activity_id", "people_id", "outcome"}]
    filled = joined.fillna(0, subset=numeric)
    return filled, categorical, numeric


def activity_outcome_vectors(spark: SparkSession, root: str) -> DataFrame:
    """activity_id, people_id, outcome and the assembled feature vector."""
    table, categorical, numeric = activity_feature_table(spark, root)
    # Several branches read the feature table (levels, long form, numeric block,
    # labels); one reliable checkpoint in the shared work folder computes it once.
    work_root(spark)
    table = table.checkpoint()
    vec = features.one_hot_vectors(table.select("activity_id", *categorical, *numeric),
                                   "activity_id", [*categorical], numeric)
    return table.select("activity_id", "people_id", "outcome").join(vec, "activity_id")


def assembled_activity_vectors(spark: SparkSession, root: str) -> DataFrame:
    """One vector per activity: numeric columns, then one one-hot block per category column."""
    return activity_outcome_vectors(spark, root).select("activity_id", "features")


OUTCOME_SCHEMA = T.StructType([T.StructField("activity_id", T.StringType()),
                               T.StructField("outcome", T.DoubleType())])


def fit_outcome_model(train: DataFrame, path: str, max_iter: int = 100,
                      reg: float = 1e-3) -> LogisticRegressionModel:
    """Logistic regression on the assembled vectors, stored in ``path`` and read back from there.

    A freshly fitted model refers to its training rows and their session, which scoring tasks
    would have to carry along and cannot always serialise. The stored one is weights alone.
    """
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                            regParam=reg, elasticNetParam=0.0, standardization=True)
    lr.fit(train.withColumn("label", F.col("outcome").cast("double"))).write().overwrite().save(path)
    return LogisticRegressionModel.load(path)


def activity_outcome_model(spark: SparkSession, root: str, output: str | None = None,
                           report: dict | None = None) -> DataFrame:
    """Probability of outcome 1 for every distinct test activity; writes activity_id,outcome CSV.

    The exact training AUC (rank sums, computed in Spark) is written to
    ``<output>_report`` and also stored in ``report`` when one is given.
    """
    vectors = activity_outcome_vectors(spark, root).persist()
    train = vectors.where(F.col("outcome").isNotNull())
    out = output or scratch_path(spark, "activity_outcome_model")
    model = fit_outcome_model(train, f"{out}_model")
    prob = vector_to_array("probability")[1]
    scored = model.transform(train).select(prob.alias("score"), F.col("outcome").alias("y"))
    metrics.auc(scored, "score", "y").withColumnRenamed("auc", "training_auc").write.mode(
        "overwrite").parquet(f"{out}_report")
    if report is not None:
        report["training_auc"] = spark.read.parquet(f"{out}_report").first()["training_auc"]
    preds = (model.transform(vectors.where(F.col("outcome").isNull()))
             .select("activity_id", prob.alias("outcome")))
    write_csv(preds, out)
    result = read_csv(spark, out, OUTCOME_SCHEMA)
    vectors.unpersist()
    return result


def activity_outcome_holdout_auc(spark: SparkSession, root: str, modulus: int = 5) -> DataFrame:
    """AUC of the outcome model on labelled activities of held-out people.

    People whose number (in ``ppl_N``) is divisible by ``modulus`` are left out of
    training; the model is scored on their labelled activities. Features are
    fitted on all rows, as in the submission job.
    """
    vectors = activity_outcome_vectors(spark, root).persist()
    num = F.regexp_extract("people_id", r"(\d+)$", 1).cast("long")
    held = F.pmod(num, F.lit(modulus)) == 0
    labelled = vectors.where(F.col("outcome").isNotNull())
    model = fit_outcome_model(labelled.where(~held), scratch_path(spark, "activity_outcome_holdout_model"))
    scored = model.transform(labelled.where(held)).select(
        vector_to_array("probability")[1].alias("score"), F.col("outcome").alias("y"))
    out = metrics.auc(scored, "score", "y").withColumn(
        "rows", F.lit(scored.count()).cast("bigint"))
    result = spark.createDataFrame([tuple(out.first())], "auc double, rows bigint")
    vectors.unpersist()
    return result
