"""Click-through-rate ranking jobs: statistics, ranked lists, top-k and offline validation.

Each job takes the session and the folder holding the tables and returns a
DataFrame. The shape of every ranking job is the same: one partial+final
aggregate of training clicks per ad (dimension-sized output), one join of the
test impressions to it (AQE broadcasts it when its measured size allows, and
splits skewed partitions otherwise), and one shuffle by display for the
per-display ranking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.columns import utc_date_of_offset
from clickloom.operators import metrics, ranking, stats
from clickloom.session import scratch_path
from clickloom.sources.csvio import read_csv, unpack_list, write_csv, write_ranked
from clickloom.sources.tables import read_table
from pyspark.sql import types as T

REG = 10.0
SUBMISSION_SCHEMA = T.StructType([T.StructField("display_id", T.LongType()),
                                  T.StructField("ad_id", T.StringType())])


def _clicks(spark, root):
    return read_table(spark, root, "clicks_train", ["display_id", "ad_id", "clicked"])


def _test(spark, root):
    return read_table(spark, root, "clicks_test", ["display_id", "ad_id"])


def ad_click_stats(spark: SparkSession, root: str) -> DataFrame:
    """Clicks and shows per ad over all training impressions, repeats included."""
    return stats.click_stats(_clicks(spark, root)).select("ad_id", "clicks", "shows")


def ad_smoothed_ctr(spark: SparkSession, root: str, reg: float = REG) -> DataFrame:
    """Smoothed CTR per ad: clicks / (shows + reg)."""
    return stats.ctr_table(_clicks(spark, root), reg=reg).select("ad_id", "ctr")


def global_ctr(spark: SparkSession, root: str) -> DataFrame:
    """Overall unsmoothed click rate of training impressions."""
    return stats.global_ctr(_clicks(spark, root))


def scored_test_impressions(spark: SparkSession, root: str, reg: float = REG) -> DataFrame:
    """Distinct test (display, ad) pairs with their ad's smoothed CTR (0 if unseen)."""
    ctr = stats.ctr_table(_clicks(spark, root), reg=reg)
    cands = _test(spark, root).distinct()
    return stats.attach_score(cands, ctr, "ad_id", "ctr", out="score", default=0.0)


def ctr_ranked_lists(spark: SparkSession, root: str, reg: float = REG) -> DataFrame:
    """One best-first, space-separated ad list per test display (not written).

    Test rows go straight to the score lookup and the per-display aggregate,
    which drops repeated pairs inside the row: one shuffle of the test table.
    """
    ctr = stats.ctr_table(_clicks(spark, root), reg=reg)
    scored = stats.attach_score(_test(spark, root), ctr, "ad_id", "ctr", out="score", default=0.0)
    return ranking.ranked_list(scored)


def ctr_ranked_submission(spark: SparkSession, root: str, output: str | None = None,
                          reg: float = REG) -> DataFrame:
    """Rank each test display's ads by smoothed CTR and write ``display_id,ad_id`` CSV.

    Returns the written file read back with its declared schema.
    """
    out = output or scratch_path(spark, "ctr_ranked_submission")
    write_csv(ctr_ranked_lists(spark, root, reg), out)
    return read_csv(spark, out, SUBMISSION_SCHEMA)


def campaign_scores(spark: SparkSession, root: str, reg: float = REG) -> DataFrame:
    """Smoothed CTR of each ad's campaign; an ad without a campaign has its own.

    Clicks are counted per ad first, so only tables the size of the ad catalogue are joined.
    """
    ads = read_table(spark, root, "promoted_content", ["ad_id", "campaign_id"])
    own = stats.ctr_table(_clicks(spark, root), reg=reg)
    placed = own.join(ads, "ad_id", "full")
    campaigns = stats.smoothed_ctr(placed.where("campaign_id is not null").groupBy("campaign_id").agg(
        F.coalesce(F.sum("clicks"), F.lit(0)).alias("clicks"),
        F.coalesce(F.sum("shows"), F.lit(0)).alias("shows")), reg, "campaign_ctr")
    return (placed.join(campaigns.select("campaign_id", "campaign_ctr"), "campaign_id", "left")
            .select("ad_id", F.coalesce("campaign_ctr", "ctr").alias("ctr")))


def ctr_ranked_submission_by_campaign(spark: SparkSession, root: str, output: str | None = None,
                                      reg: float = REG) -> DataFrame:
    """Rank each test display's ads by their campaign's smoothed CTR and write ``display_id,ad_id`` CSV."""
    out = output or scratch_path(spark, "ctr_ranked_submission_by_campaign")
    scored = stats.attach_score(_test(spark, root), campaign_scores(spark, root, reg), "ad_id", "ctr",
                                out="score", default=0.0)
    write_csv(ranking.ranked_list(scored), out)
    return read_csv(spark, out, SUBMISSION_SCHEMA)


def ranked_list_exports(spark: SparkSession, root: str, output: str | None = None,
                        reg: float = REG) -> DataFrame:
    """Write the smoothed-CTR lists in three line formats and return every line as it stands in the files."""
    out = output or scratch_path(spark, "ranked_list_exports")
    lists = ctr_ranked_lists(spark, root, reg).select("display_id", "ad_id")
    commas = lists.withColumn("ad_id", F.translate("ad_id", " ", ","))
    formats = {"headed": (lists, ",", True), "plain": (lists, ",", False), "semicolon": (commas, ";", False)}
    parts = []
    for name, (rows, sep, header) in formats.items():
        path = write_ranked(rows, f"{out}/{name}", "display_id", "ad_id", sep, header)
        parts.append(spark.read.text(path).where(F.col("value") != "display_id,ad_id").select(
            F.lit(name).alias("format"), F.regexp_extract("value", "^[0-9-]+", 0).cast("bigint").alias("display_id"),
            F.col("value").alias("line")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def ranked_candidates(spark: SparkSession, root: str, reg: float = REG) -> DataFrame:
    """Every test candidate with its score and 1-based rank in its display."""
    return (ranking.rank_candidates(scored_test_impressions(spark, root, reg))
            .select("display_id", "ad_id", "score", "rank"))


def top12_per_display(spark: SparkSession, root: str, k: int = 12, reg: float = REG) -> DataFrame:
    """The best ``k`` ads of each test display."""
    return (ranking.top_k(scored_test_impressions(spark, root, reg), k)
            .select("display_id", "ad_id", "rank"))


def rerank_packed_lists(spark: SparkSession, root: str, reg: float = REG) -> DataFrame:
    """Re-sort packed per-display ad lists by smoothed CTR, ties keeping packed order.

    The packed input is built from the test table: each display's distinct ads in
    descending id order, space-joined.
    """
    packed = (_test(spark, root).groupBy("display_id")
              .agg(F.sort_array(F.collect_set("ad_id"), asc=False).alias("_ads"))
              .select("display_id", F.array_join("_ads", " ").alias("ad_id")))
    ctr = stats.ctr_table(_clicks(spark, root), reg=reg)
    return ranking.rerank_packed(packed, ctr, score="ctr", default=0.0)


def unpack_ranked_lists(spark: SparkSession, root: str) -> DataFrame:
    """Unpack space-separated ad lists into (display_id, ad_id, pos) rows.

    The packed input is each test display's ads in ascending id order.
    """
    packed = (_test(spark, root).groupBy("display_id")
              .agg(F.array_join(F.sort_array(F.collect_set("ad_id")), " ").alias("ads")))
    return unpack_list(packed, "ads", item="ad_id", pos="pos").select("display_id", "ad_id", "pos")


def dedupe_click_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per (display, ad); clicked if any of its rows was clicked."""
    return (_clicks(spark, root).groupBy("display_id", "ad_id")
            .agg(F.max((F.col("clicked") == 1).cast("tinyint")).alias("clicked")))


def _labelled_pairs(rows: DataFrame) -> DataFrame:
    """Distinct (display, ad) with a clicked flag, partitioned by display.

    Partitioning by display alone also satisfies the (display, ad) aggregate and
    the later per-display ranking window, so when the score lookup is a
    broadcast join the rows shuffle once.
    """
    return (rows.repartition("display_id").groupBy("display_id", "ad_id")
            .agg(F.max((F.col("clicked") == 1).cast("int")).alias("clicked")))


def clicked_ad_positions(spark: SparkSession, root: str, reg: float = REG) -> DataFrame:
    """Rank of each clicked ad in its training display under in-sample smoothed CTR."""
    clicks = _clicks(spark, root)
    ctr = stats.ctr_table(clicks, reg=reg)
    pairs = stats.attach_score(_labelled_pairs(clicks), ctr, "ad_id", "ctr", default=0.0)
    return (ranking.clicked_rank(ranking.rank_candidates(pairs))
            .select("display_id", "ad_id", "rank"))


def holdout_ranking(spark: SparkSession, root: str, modulus: int = 10,
                    reg: float = REG) -> DataFrame:
    """Held-out displays (display_id % modulus == 0) ranked by CTR learned on the rest.

    Output: display_id, ad_id, clicked (0/1 per distinct pair), score, rank.
    """
    clicks = _clicks(spark, root)
    held = F.pmod(F.col("display_id"), F.lit(modulus)) == 0
    ctr = stats.ctr_table(clicks.where(~held), reg=reg)
    pairs = stats.attach_score(_labelled_pairs(clicks.where(held)), ctr, "ad_id", "ctr",
                               default=0.0)
    return ranking.rank_candidates(pairs)


def ctr_holdout_map(spark: SparkSession, root: str, k: int = 12) -> DataFrame:
    """MAP@k of smoothed-CTR ranking on a held-out tenth of training displays."""
    return metrics.map_at_k(holdout_ranking(spark, root), k=k)


def display_average_precision(spark: SparkSession, root: str, k: int = 12) -> DataFrame:
    """AP@k per held-out display under smoothed-CTR ranking."""
    return metrics.average_precision(holdout_ranking(spark, root), k=k, out="ap_at_12")


def reciprocal_rank_no_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Mean 1/rank of clicked held-out ads, with no cutoff."""
    return metrics.mean_reciprocal_rank(holdout_ranking(spark, root))


def _with_display_page(rows: DataFrame, displays: DataFrame) -> DataFrame:
    return rows.join(displays.select("display_id", "document_id"), "display_id")


def page_ad_ctr(spark: SparkSession, root: str, reg: float = 1.0) -> DataFrame:
    """Click rate per (display page, ad), only for pairs test displays need."""
    displays = read_table(spark, root, "display_events", ["display_id", "document_id"])
    cands = _with_display_page(_test(spark, root), displays)
    train = _with_display_page(_clicks(spark, root), displays)
    return stats.contextual_ctr(train, cands, reg=reg).select(
        "document_id", "ad_id", "clicks", "shows", "ctr")


def page_ad_ctr_holdout_map(spark: SparkSession, root: str, modulus: int = 10,
                            k: int = 12, reg: float = 1.0) -> DataFrame:
    """MAP@k of ranking held-out displays by the click rate of their (page, ad) pairs."""
    displays = read_table(spark, root, "display_events", ["display_id", "document_id"])
    rows = _with_display_page(_clicks(spark, root), displays)
    held = F.pmod(F.col("display_id"), F.lit(modulus)) == 0
    pairs = (rows.where(held).groupBy("display_id", "document_id", "ad_id")
             .agg(F.max((F.col("clicked") == 1).cast("int")).alias("clicked")))
    ctx = stats.contextual_ctr(rows.where(~held), pairs, reg=reg)
    scored = stats.attach_score(pairs, ctx, ["document_id", "ad_id"], "ctr", default=0.0)
    return metrics.map_at_k(ranking.rank_candidates(scored), k=k)


def training_auc(spark: SparkSession, root: str, reg: float = REG) -> DataFrame:
    """AUC of in-sample smoothed CTR as a click score over every training row.

    A row's score is a function of its ad, so the per-ad aggregate already holds
    the positive and negative counts per score: the fact table is scanned once
    and never joined back.
    """
    ctr = stats.ctr_table(_clicks(spark, root), reg=reg)
    counts = ctr.select(F.col("ctr").alias("score"), F.col("clicks").alias("pos"),
                        (F.col("shows") - F.col("clicks")).alias("neg"))
    return metrics.auc_from_counts(counts, "score", "pos", "neg")


def out_of_fold_ctr_features(spark: SparkSession, root: str, folds: int = 5, reg: float = REG) -> DataFrame:
    """Click rates of each impression's ad, campaign, advertiser and publisher, without its own fold's clicks.

    Clicks are counted once, per ad and fold. Everything after that has one row per ad: groups add
    up their ads' counts, a fold's rate takes the fold's counts off the total, and impressions look
    up their rates by ad in a single join. Test impressions use the total.
    """
    groups = ["ad", "campaign", "advertiser", "publisher"]
    fold = F.pmod("display_id", F.lit(folds)).cast("int")
    clicks = _clicks(spark, root)
    counts = clicks.groupBy("ad_id").agg(*[
        F.array(*[F.coalesce(F.sum(F.when(fold == f, value)), F.lit(0)).cast("long") for f in range(folds)]).alias(name)
        for name, value in (("clicks", F.col("clicked")), ("shows", F.lit(1)))])
    owners = (read_table(spark, root, "promoted_content")
              .join(read_table(spark, root, "documents_meta", ["document_id", "publisher_id"]), "document_id", "left")
              .select("ad_id", "campaign_id", "advertiser_id", "publisher_id"))
    none = F.array_repeat(F.lit(0).cast("long"), folds)
    ads = (clicks.select("ad_id").union(_test(spark, root).select("ad_id")).distinct()
           .join(counts, "ad_id", "left").join(owners, "ad_id", "left")
           .withColumns({c: F.coalesce(c, none) for c in ("clicks", "shows")}))

    def rates(clicks: Column, shows: Column) -> Column:
        """The rate without each fold, and last the rate of all."""
        rest = lambda counts, f: sum((counts[g] for g in range(folds) if g != f), F.lit(0))
        return F.array(*[rest(clicks, f) / (rest(shows, f) + reg) for f in range(folds + 1)])

    rated = ads.withColumn("ad_rates", rates(F.col("clicks"), F.col("shows")))
    for group in groups[1:]:
        total = lambda c: F.array(*[F.sum(F.col(c)[f]) for f in range(folds)])
        of_group = (ads.where(F.col(f"{group}_id").isNotNull()).groupBy(f"{group}_id")
                    .agg(total("clicks").alias("clicks"), total("shows").alias("shows"))
                    .select(f"{group}_id", rates(F.col("clicks"), F.col("shows")).alias(f"{group}_rates")))
        rated = rated.join(of_group, f"{group}_id", "left")
    train = (clicks.groupBy("display_id", "ad_id").agg(F.max("clicked").alias("clicked"))
             .select(F.lit("train").alias("split"), "display_id", "ad_id", "clicked", fold.alias("fold")))
    test = _test(spark, root).distinct().select(
        F.lit("test").alias("split"), "display_id", "ad_id", F.lit(None).cast("tinyint").alias("clicked"), F.lit(folds).alias("fold"))
    rows = train.union(test).join(rated.select("ad_id", *[f"{g}_rates" for g in groups]), "ad_id")
    return rows.select("split", "display_id", "ad_id", "clicked",
                       *[F.get(f"{g}_rates", F.col("fold")).alias(f"{g}_ctr") for g in groups])


def campaign_performance_report(spark: SparkSession, root: str) -> DataFrame:
    """Displays, shows, clicks and click rate per UTC day and ad, with campaign, advertiser and day totals.

    The level comes from the grouping itself, so an ad that is missing from the catalogue is a row
    with null ids and not a subtotal.
    """
    days = read_table(spark, root, "display_events", ["display_id", "timestamp"]).select(
        "display_id", utc_date_of_offset("timestamp").alias("day"))
    owners = read_table(spark, root, "promoted_content", ["ad_id", "campaign_id", "advertiser_id"])
    shows = (stats.click_stats(_clicks(spark, root), ["display_id", "ad_id"])
             .join(days, "display_id", "left").join(owners, "ad_id", "left"))
    ids = ["advertiser_id", "campaign_id", "ad_id"]
    sets = [["day", *ids[:n]] for n in range(len(ids) + 1)]
    levels = F.element_at(F.array(*map(F.lit, ["ad", "campaign", "advertiser", "all"])),
                          F.bit_count(F.grouping_id()) + 1)
    report = shows.groupingSets([[F.col(c) for c in s] for s in sets], "day", *ids).agg(
        levels.alias("level"), F.count_distinct("display_id").alias("displays"),
        F.sum("shows").alias("shows"), F.sum("clicks").alias("clicks"))
    return report.select("day", "level", *ids, "displays", "shows", "clicks", (F.col("clicks") / F.col("shows")).alias("ctr"))
