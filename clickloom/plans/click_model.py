"""Hashed-feature click model: impression tokens, index bags, crosses and FTRL-Proximal
training, scoring and evaluation.

The featurised impressions are written once to the shared work folder and read
back, so iterative training never recomputes the seven-table join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickloom.functions.columns import HOUR_MS, bounded_logloss, hash_index
from clickloom.operators import ftrl, metrics, ranking, splits
from clickloom.operators.impressions import cross_indices, impression_indices
from clickloom.operators.impressions import impression_tokens as tokens_of
from clickloom.operators.ordering import cumulative_offsets
from clickloom.operators.timelines import sums_before
from clickloom.session import scratch_path
from clickloom.sources.csvio import read_csv, write_csv
from clickloom.sources.tables import read_table

PARAMS = ftrl.FtrlParams()
KEYS = ["display_id", "ad_id"]
#: Shards of FTRL training. The model depends on this number and not on the size of the data;
#: raise it where one task's pass over a shard takes too long.
SHARDS = 64


def _train(spark, root):
    return read_table(spark, root, "clicks_train", ["display_id", "ad_id", "clicked"])


def _inputs(spark, root):
    imps = (_train(spark, root).select(*KEYS)
            .unionByName(read_table(spark, root, "clicks_test", KEYS)))
    return (imps, read_table(spark, root, "promoted_content"),
            read_table(spark, root, "display_events"),
            read_table(spark, root, "documents_meta"),
            read_table(spark, root, "documents_topics"),
            read_table(spark, root, "documents_categories"),
            read_table(spark, root, "page_views", ["uuid", "document_id"]))


def impression_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Sorted feature tokens of every distinct training and test impression."""
    return tokens_of(*_inputs(spark, root))


def hashed_impression_features(spark: SparkSession, root: str) -> DataFrame:
    """Index bag of every impression: bias 0 plus each token's MD5 index modulo 2^20, sorted."""
    return impression_indices(*_inputs(spark, root))


def crossed_impression_features(spark: SparkSession, root: str) -> DataFrame:
    """Hashed pairwise crosses of each impression's indices (the bias excluded)."""
    feats = hashed_impression_features(spark, root)
    no_bias = F.slice("indices", 2, F.greatest(F.size("indices") - 1, F.lit(0)))
    return feats.select(*KEYS, cross_indices(no_bias).alias("crosses"))


def token_hash_index(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct impression token with its feature index."""
    toks = impression_tokens(spark, root).select(F.explode("tokens").alias("token")).distinct()
    return toks.select("token", hash_index(F.col("token")).alias("index"))


def impression_history_features(spark: SparkSession, root: str) -> DataFrame:
    """What was known of each impression's ad and user when it was shown, from strictly earlier training impressions.

    Each count is a running total over the timeline of its key; no impression is paired with earlier ones.
    The joined impressions are written once, as every total needs them twice.
    """
    train = _train(spark, root).groupBy(*KEYS).agg(F.max(F.col("clicked") == 1).cast("long").alias("clicked"))
    test = read_table(spark, root, "clicks_test", KEYS).distinct()
    imps = (train.select(F.lit("train").alias("split"), *KEYS, F.lit(1).cast("long").alias("shown"), "clicked")
            .union(test.select(F.lit("test"), *KEYS, F.lit(0).cast("long"), F.lit(0).cast("long"))))
    displays = read_table(spark, root, "display_events", ["display_id", "uuid", "timestamp"])
    ads = read_table(spark, root, "promoted_content", ["ad_id", "advertiser_id"])
    # Ads without an advertiser share a key, and get no count in the end.
    rows = (imps.join(displays, "display_id").join(ads, "ad_id", "left")
            .withColumn("advertiser", F.coalesce(F.col("advertiser_id").cast("string"), F.lit(""))))
    counts = {"ad_shows": "shown", "ad_clicks": "clicked", "user_shows": "shown", "user_clicks": "clicked",
              "user_ad_shows": "shown", "user_advertiser_clicks": "clicked"}
    path = scratch_path(spark, "impression_history")
    (rows.withColumns({name: F.col(event) for name, event in counts.items()}).drop("shown", "clicked")
     .write.mode("overwrite").parquet(path))
    rows = joined = spark.read.parquet(path)
    for keys, values in ((["ad_id"], ["ad_shows", "ad_clicks"]), (["uuid"], ["user_shows", "user_clicks"]),
                         (["uuid", "ad_id"], ["user_ad_shows"]), (["uuid", "advertiser"], ["user_advertiser_clicks"])):
        rows = sums_before(rows, keys, "timestamp", values, HOUR_MS, source=joined)
    known = F.when(F.col("advertiser_id").isNotNull(), F.col("user_advertiser_clicks"))
    rows = rows.withColumn("user_advertiser_clicks", known).select("split", *KEYS, *counts)
    undated = imps.join(displays, "display_id", "left_anti").select("split", *KEYS)
    return rows.unionByName(undated, allowMissingColumns=True)


def time_ordered_training_files(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the hashed training impressions as text files in order of time, and return their lines with their places.

    A line is ``clicked slot:count slot:count ...`` with slots from 1. The files under ``output``/lines,
    read by name, give the lines from first to last. Impressions of unknown displays come last.
    """
    out = output or scratch_path(spark, "training_lines")
    train = _train(spark, root)
    # Labels go along with their impressions, so that no finished bag is moved to meet them.
    bags = impression_indices(train.dropna(subset=KEYS), *_inputs(spark, root)[1:], carry=("clicked",))
    times = read_table(spark, root, "display_events", ["display_id", "timestamp"])
    slots = F.transform(F.array_distinct("indices"), lambda index: F.concat_ws(
        ":", index + 1, F.size(F.filter("indices", lambda other: other == index))))
    rows = (bags.join(times, "display_id", "left")
            .select(F.coalesce(F.col("timestamp").cast("double"), F.lit(float("nan"))).alias("time"), *KEYS, "clicked",
                    F.concat_ws(" ", "clicked", F.array_join(slots, " ")).alias("line")))
    placed = cumulative_offsets(rows, ["time", *KEYS, "clicked"], out="seq")
    placed.select("seq", *KEYS, "line").write.mode("overwrite").parquet(f"{out}/places")
    lines = spark.read.parquet(f"{out}/places")
    lines.repartitionByRange("seq").sortWithinPartitions("seq").select("line").write.mode("overwrite").text(f"{out}/lines")
    return lines


def persisted_features(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the featurised impressions once and read them back (lineage cut)."""
    out = output or scratch_path(spark, "impression_features")
    hashed_impression_features(spark, root).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def ftrl_batch_update(spark: SparkSession, root: str, feats: DataFrame | None = None) -> DataFrame:
    """One fixed-weight FTRL batch update from the zero state over all training rows."""
    clicks = _train(spark, root)
    if feats is not None:
        return ftrl.batch_update(ftrl.empty_state(spark), feats, clicks, PARAMS)
    # The counts go along with the impressions, so that no finished bag is moved to meet them.
    # Partitioned by display, they share one shuffle with the lookup of the user.
    bags = impression_indices(ftrl.label_counts(clicks.repartition("display_id")), *_inputs(spark, root)[1:], carry=("_M", "_C"))
    return ftrl.counted_batch_update(ftrl.empty_state(spark), bags, PARAMS)


def ftrl_weights(spark: SparkSession, root: str) -> DataFrame:
    """Weights of the one-batch state, small ones exactly zero by L1."""
    return ftrl.weights(ftrl_batch_update(spark, root), PARAMS)


def linear_click_scores(spark: SparkSession, root: str) -> DataFrame:
    """Click probability of every distinct test impression under the one-batch weights."""
    feats = persisted_features(spark, root)
    w = ftrl.weights(ftrl_batch_update(spark, root, feats), PARAMS)
    test = read_table(spark, root, "clicks_test", KEYS).distinct()
    return ftrl.score(feats.join(test, KEYS, "left_semi"), w).select(*KEYS, "p")


def _held(modulus: int = 10):
    return F.pmod(F.col("display_id"), F.lit(modulus)) == 0


def holdout_logloss(spark: SparkSession, root: str) -> DataFrame:
    """Mean bounded log loss on held-out displays of a one-batch model trained on the others."""
    clicks = _train(spark, root)
    # Test impressions have no training rows. The counts are stored with the features, which then need no join.
    rows = (clicks.select(*KEYS, F.lit(1).alias("_M"), F.when(F.col("clicked") == 1, 1).otherwise(0).alias("_C"))
            .union(read_table(spark, root, "clicks_test", KEYS).select(*KEYS, F.lit(0), F.lit(0))))
    counts = rows.dropna(subset=KEYS).repartition("display_id").groupBy(*KEYS).agg(F.sum("_M").alias("_M"), F.sum("_C").alias("_C"))
    path = scratch_path(spark, "impression_features")
    impression_indices(counts, *_inputs(spark, root)[1:], carry=("_M", "_C")).write.mode("overwrite").parquet(path)
    feats = spark.read.parquet(path).where("_M > 0")
    w = ftrl.weights(ftrl.counted_batch_update(ftrl.empty_state(spark), feats.where(~_held()), PARAMS), PARAMS)
    scored = clicks.where(_held()).join(ftrl.score(feats.where(_held()), w), KEYS, "left")
    return metrics.mean_logloss(scored.fillna(0.5, ["p"]), "p", "clicked")


def _heldout_metrics(feats, w, held) -> DataFrame:
    """Log loss and reciprocal rank on ``held``; ``feats`` has the features of its impressions, and may have others."""
    probs = ftrl.score(feats, w)
    rows = held.join(probs, KEYS, "left").fillna(0.5, ["p"])
    ll = rows.agg(F.avg(bounded_logloss(F.col("p"), F.col("clicked").cast("double"))).alias("logloss"))
    pairs = (rows.groupBy(*KEYS).agg(F.max((F.col("clicked") == 1).cast("int")).alias("clicked"),
                                     F.first("p").alias("p")))
    mrr = metrics.mean_reciprocal_rank(ranking.rank_candidates(pairs, score="p")).select("mrr")
    return ll.crossJoin(mrr)


def ftrl_learning_curve(spark: SparkSession, root: str, rounds: int = 5,
                        work: str | None = None) -> DataFrame:
    """Held-out log loss and reciprocal rank after each full-batch FTRL round.

    The state after each round is written to the work folder, so round r+1 reads
    a flat table instead of replaying r rounds of lineage.
    """
    work = work or scratch_path(spark, "ftrl_learning_curve")
    feats = persisted_features(spark, root, f"{work}/features")
    clicks = _train(spark, root)
    train, held = clicks.where(~_held()), clicks.where(_held())
    # Each round reads the same bags with their numbers of rows and clicks.
    ftrl.counted_bags(feats, train).write.mode("overwrite").parquet(f"{work}/train")
    feats.where(_held()).join(held.select(*KEYS).distinct(), KEYS, "left_semi").write.mode("overwrite").parquet(f"{work}/held")
    bags, feats = spark.read.parquet(f"{work}/train"), spark.read.parquet(f"{work}/held")
    state = ftrl.empty_state(spark)
    out = None
    for r in range(1, rounds + 1):
        new_state = ftrl.counted_batch_update(state, bags, PARAMS)
        new_state.write.mode("overwrite").parquet(f"{work}/state/round={r}")
        state = spark.read.parquet(f"{work}/state/round={r}")
        row = _heldout_metrics(feats, ftrl.weights(state, PARAMS), held).select(
            F.lit(r).alias("round"), "logloss", "mrr")
        row.write.mode("overwrite").parquet(f"{work}/curve/round={r}")
        part = spark.read.parquet(f"{work}/curve/round={r}")
        out = part if out is None else out.unionByName(part)
    return out


def _training_rows(spark, root, feats, clicks=None):
    clicks = clicks if clicks is not None else _train(spark, root)
    times = read_table(spark, root, "display_events", ["display_id", "timestamp"])
    return ftrl.training_rows(feats, clicks, times)


def ftrl_sequential_state(spark: SparkSession, root: str, work: str | None = None,
                          max_chunk_rows: int = 1_000_000) -> DataFrame:
    """Exact one-pass, row-by-row FTRL state over training rows in display-time order."""
    work = work or scratch_path(spark, "ftrl_sequential")
    feats = persisted_features(spark, root, f"{work}/features")
    rows = _training_rows(spark, root, feats)
    return ftrl.sequential_state(rows, f"{work}/state", PARAMS, max_chunk_rows)


def ftrl_sharded_training(spark: SparkSession, root: str, rounds: int = 5, shards: int = SHARDS,
                          work: str | None = None) -> DataFrame:
    """FTRL over several passes with displays hashed to shards, state mixed by index each round.

    Returns the final state with weights: idx, z, n, w.
    """
    work = work or scratch_path(spark, "ftrl_sharded")
    feats = persisted_features(spark, root, f"{work}/features")
    rows = _training_rows(spark, root, feats)
    state = ftrl.sharded_training(rows, f"{work}/state", rounds, shards, PARAMS)
    return state.withColumn("w", ftrl.weight_col(F.col("z"), F.col("n"), PARAMS))


PREDICTION_SCHEMA = T.StructType([T.StructField("display_id", T.LongType()),
                                  T.StructField("ad_id", T.LongType()),
                                  T.StructField("clicked", T.DoubleType())])


def train_click_model(spark: SparkSession, root: str, work: str, rounds: int = 10,
                      shards: int = SHARDS, holdout_modulus: int | None = None):
    """Featurise once, then train by sharded FTRL; returns (features, state).

    ``holdout_modulus`` leaves out displays with display_id % modulus == 0.
    """
    feats = persisted_features(spark, root, f"{work}/features")
    clicks = _train(spark, root)
    if holdout_modulus:
        clicks = clicks.where(~_held(holdout_modulus))
    rows = _training_rows(spark, root, feats, clicks)
    state = ftrl.sharded_training(rows, f"{work}/state", rounds, shards, PARAMS)
    return feats, state


def hashed_ftrl_click_model(spark: SparkSession, root: str, output: str | None = None,
                            work: str | None = None, rounds: int = 10) -> DataFrame:
    """Click probability of every distinct test impression from a 10-pass FTRL model; writes CSV.

    Training state is checkpointed after every pass under ``work`` and a rerun
    with the same ``work`` resumes from the last complete pass.
    """
    work = work or scratch_path(spark, "hashed_ftrl_click_model")
    feats, state = train_click_model(spark, root, work, rounds)
    test = read_table(spark, root, "clicks_test", KEYS).distinct()
    probs = ftrl.score(feats.join(test, KEYS, "left_semi"), ftrl.weights(state, PARAMS))
    out = output or f"{work}/submission"
    write_csv(probs.select(*KEYS, F.col("p").alias("clicked")), out)
    return read_csv(spark, out, PREDICTION_SCHEMA)


def click_model_holdout_report(spark: SparkSession, root: str, rounds: int = 10,
                               modulus: int = 10, work: str | None = None) -> DataFrame:
    """Held-out quality of the FTRL click model against simple baselines.

    Trained without displays whose id is divisible by ``modulus``; on those
    displays reports the model's mean log loss and reciprocal rank of clicked ads
    next to the constant training click rate's log loss and ranking by ad id.
    """
    work = work or scratch_path(spark, "click_model_holdout")
    feats, state = train_click_model(spark, root, work, rounds, holdout_modulus=modulus)
    clicks = _train(spark, root)
    held = clicks.where(_held(modulus))
    rate = clicks.where(~_held(modulus)).agg(F.avg((F.col("clicked") == 1).cast("double"))).first()[0]
    model = _heldout_metrics(feats.where(_held(modulus)), ftrl.weights(state, PARAMS), held).first()
    base_ll = held.agg(F.avg(bounded_logloss(F.lit(rate), F.col("clicked").cast("double")))).first()[0]
    pairs = (held.groupBy(*KEYS).agg(F.max((F.col("clicked") == 1).cast("int")).alias("clicked"))
             .withColumn("_neg_id", -F.col("ad_id").cast("double")))
    base_mrr = metrics.mean_reciprocal_rank(
        ranking.rank_candidates(pairs, score="_neg_id")).first()["mrr"]
    return spark.createDataFrame([(model["logloss"], base_ll, model["mrr"], base_mrr)],
                                 "logloss double, constant_logloss double, mrr double, "
                                 "ad_id_order_mrr double")


def click_model_training_options(spark: SparkSession, root: str, rounds: int = 10, n: int = 10,
                                 after: int = 1_036_800_000, shards: int = SHARDS, work: str | None = None) -> DataFrame:
    """Held-out log loss after every pass of the click model, for both holdouts, with and without crosses.

    Holdouts are every ``n``-th training row and the rows of displays later than ``after`` ms. Features
    are written once without and once with the hashed crosses of each impression.
    """
    work = work or scratch_path(spark, "click_model_training_options")
    clicks = _train(spark, root)
    times = read_table(spark, root, "display_events", ["display_id", "timestamp"])
    holdouts = {"every_nth": splits.nth_holdout(clicks, ["display_id", "ad_id", "clicked"], n),
                "after_date": splits.time_holdout(clicks, times, after=after)}
    feats = persisted_features(spark, root, f"{work}/features").join(clicks.select(*KEYS).distinct(), KEYS, "left_semi")
    no_bias = F.slice("indices", 2, F.greatest(F.size("indices") - 1, F.lit(0)))
    feats.select(*KEYS, F.concat("indices", cross_indices(no_bias)).alias("indices")).write.mode("overwrite").parquet(f"{work}/crossed")
    parts = []
    for holdout, marked in holdouts.items():
        marked.select(*KEYS, "clicked", "holdout").write.mode("overwrite").parquet(f"{work}/{holdout}/marked")
        marked = spark.read.parquet(f"{work}/{holdout}/marked")
        train, held = marked.where(~F.col("holdout")), marked.where("holdout")
        rate = train.agg(F.avg("clicked").alias("rate"), F.count("*").alias("rows_trained"))
        baseline = held.crossJoin(F.broadcast(rate.select("rate"))).agg(
            F.count("*").alias("rows_held_out"), F.avg(bounded_logloss("rate", F.col("clicked"))).alias("baseline_logloss"))
        for crosses, bags in ((False, feats), (True, spark.read.parquet(f"{work}/crossed"))):
            path = f"{work}/{holdout}/crosses={crosses}"
            ftrl.sharded_training(ftrl.training_rows(bags, train, times), path, rounds, shards, PARAMS)
            losses = ftrl.logloss_by_pass(ftrl.training_rows(bags, held, times), path, rounds, PARAMS)
            losses.write.mode("overwrite").parquet(f"{path}/losses")
            passes = spark.range(1, rounds + 1).select(F.col("id").cast("int").alias("pass"))
            parts.append(passes.join(spark.read.parquet(f"{path}/losses"), "pass", "left")
                         .crossJoin(F.broadcast(rate.select("rows_trained"))).crossJoin(F.broadcast(baseline))
                         .select(F.lit(holdout).alias("holdout"), F.lit(crosses).alias("crosses"), "pass",
                                 "rows_trained", "rows_held_out", "logloss", "baseline_logloss"))
    return reduce(DataFrame.union, parts)
