"""Visit-aware ranking: landing-page visit flags, hour-window attribution and tiered scores.

These jobs read the largest table (page views). Page views are always reduced to
the (user, document) pairs or (pair, time) rows that test impressions can use
before they are shuffled with anything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators import attribution, metrics, ranking, stats
from clickloom.plans.clicks import REG, SUBMISSION_SCHEMA
from clickloom.session import scratch_path
from clickloom.sources.csvio import read_csv, write_csv
from clickloom.sources.tables import read_table


def _views(spark, root):
    return read_table(spark, root, "page_views", ["uuid", "document_id", "timestamp"])


def _ads(spark, root):
    return read_table(spark, root, "promoted_content", ["ad_id", "document_id"])


def _displays(spark, root):
    return read_table(spark, root, "display_events", ["display_id", "uuid", "timestamp"])


def test_impressions(spark: SparkSession, root: str, inner: bool = False) -> DataFrame:
    """Distinct test impressions with user, display time and landing page."""
    return attribution.impressions(read_table(spark, root, "clicks_test"), _ads(spark, root),
                                   _displays(spark, root), inner=inner)


def visited_landing_flags(spark: SparkSession, root: str) -> DataFrame:
    """Flag test impressions whose user viewed the ad's landing page at any time (leakage audit)."""
    imps = test_impressions(spark, root)
    return (attribution.flag_visited(imps, _views(spark, root))
            .select("display_id", "ad_id", "visited"))


def _ctr_stats(spark, root, train=None):
    clicks = train if train is not None else read_table(
        spark, root, "clicks_train", ["display_id", "ad_id", "clicked"])
    per_ad = stats.click_stats(clicks)
    # The overall rate is summed from the per-ad counts: one scan of the fact table.
    return per_ad, stats.global_ctr_from_stats(per_ad)


def tiered_scores(spark: SparkSession, root: str, reg: float = REG) -> DataFrame:
    """Four-tier score per test impression: visited, CTR, never clicked (-shows), unseen (global CTR)."""
    imps = attribution.flag_visited(test_impressions(spark, root), _views(spark, root))
    per_ad, overall = _ctr_stats(spark, root)
    return (attribution.tiered_score(imps, per_ad, overall, "visited", reg)
            .select("display_id", "ad_id", "tier", "score"))


def _submit(spark, df: DataFrame, output: str | None, name: str) -> DataFrame:
    out = output or scratch_path(spark, name)
    write_csv(df, out)
    return read_csv(spark, out, SUBMISSION_SCHEMA)


def visit_tiered_submission(spark: SparkSession, root: str, output: str | None = None,
                            reg: float = REG) -> DataFrame:
    """Rank test ads with the any-time visit override, then CTR tiers; write the CSV."""
    scored = tiered_scores(spark, root, reg)
    return _submit(spark, ranking.ranked_list(scored), output, "visit_tiered_submission")


def visits_within_hour(spark: SparkSession, root: str, window_ms: int = 3_600_000) -> DataFrame:
    """Every (test impression, landing-page view) pair with the view inside the following hour."""
    imps = test_impressions(spark, root, inner=True)
    return (attribution.visits_in_window(imps, _views(spark, root), window_ms)
            .select("display_id", "ad_id", "view_ts"))


def interval_join_view_counts(spark: SparkSession, root: str) -> DataFrame:
    """Views of the ad's landing page by the display's user within the hour, per test impression."""
    keys = ["display_id", "ad_id"]
    views = visits_within_hour(spark, root).groupBy(*keys).agg(F.count(F.lit(1)).alias("views"))
    return (read_table(spark, root, "clicks_test", keys).distinct().join(views, keys, "left")
            .select(*keys, F.coalesce("views", F.lit(0)).cast("bigint").alias("views")))


def one_to_one_visits(spark: SparkSession, root: str, mode: str = "expire",
                      window_ms: int = 3_600_000, imps: DataFrame | None = None) -> DataFrame:
    imps = imps if imps is not None else test_impressions(spark, root, inner=True)
    return attribution.attribute_visits(imps, _views(spark, root), window_ms, mode)


def one_to_one_visits_expire(spark: SparkSession, root: str) -> DataFrame:
    """One-to-one hour-window attribution; expired impressions are skipped."""
    return one_to_one_visits(spark, root, "expire")


def one_to_one_visits_cursor(spark: SparkSession, root: str) -> DataFrame:
    """One-to-one hour-window attribution with one shared cursor per key (skipped views are lost)."""
    return one_to_one_visits(spark, root, "cursor")


def attributed_impression_flags(spark: SparkSession, root: str) -> DataFrame:
    """Flag each test impression that one-to-one attribution matched to a visit."""
    matches = one_to_one_visits(spark, root, "expire")
    imps = read_table(spark, root, "clicks_test", ["display_id", "ad_id"]).distinct()
    return attribution.flag_attributed(imps, matches).select("display_id", "ad_id", "attributed")


def _attributed_scores(spark, root, imps_all: DataFrame, train: DataFrame, reg: float):
    """Tiered scores where 'visited' means matched one-to-one within the hour."""
    inner = imps_all.where(F.col("uuid").isNotNull() & F.col("document_id").isNotNull()
                           & F.col("shown").isNotNull())
    matches = attribution.attribute_visits(inner, _views(spark, root), mode="expire")
    flagged = attribution.flag_attributed(imps_all, matches, out="visited")
    per_ad, overall = _ctr_stats(spark, root, train)
    return attribution.tiered_score(flagged, per_ad, overall, "visited", reg)


def attributed_tiered_submission(spark: SparkSession, root: str, output: str | None = None,
                                 reg: float = REG) -> DataFrame:
    """Rank test ads with the one-to-one hour-window visit override, then CTR tiers; write the CSV."""
    scored = _attributed_scores(spark, root, test_impressions(spark, root), None, reg)
    return _submit(spark, ranking.ranked_list(scored), output, "attributed_tiered_submission")


def attributed_tiered_holdout_map(spark: SparkSession, root: str, modulus: int = 4,
                                  k: int = 12, reg: float = REG) -> DataFrame:
    """MAP@k of the hour-window visit override with CTR tiers on held-out training displays."""
    clicks = read_table(spark, root, "clicks_train", ["display_id", "ad_id", "clicked"])
    held = F.pmod(F.col("display_id"), F.lit(modulus)) == 0
    labels = (clicks.where(held).groupBy("display_id", "ad_id")
              .agg(F.max((F.col("clicked") == 1).cast("int")).alias("clicked")))
    imps = attribution.impressions(labels, _ads(spark, root), _displays(spark, root), inner=False)
    scored = _attributed_scores(spark, root, imps, clicks.where(~held), reg)
    ranked = ranking.rank_candidates(scored.join(labels, ["display_id", "ad_id"]))
    return metrics.map_at_k(ranked, k=k)


def landing_page_visitor_lists(spark: SparkSession, root: str,
                               output: str | None = None) -> DataFrame:
    """Distinct visitors of each ad landing page, sorted; also written as 'doc,uuid uuid ...' CSV."""
    landing = read_table(spark, root, "promoted_content", ["document_id"]).distinct()
    pairs = (_views(spark, root).select("document_id", "uuid").distinct()
             .join(landing, "document_id", "left_semi"))
    lists = pairs.groupBy("document_id").agg(F.sort_array(F.collect_list("uuid")).alias("uuids"))
    out = output or scratch_path(spark, "landing_page_visitor_lists")
    write_csv(lists.select("document_id", F.array_join("uuids", " ").alias("uuids")), out)
    return lists


def user_view_timelines(spark: SparkSession, root: str) -> DataFrame:
    """Each user's ordered view times of each document, repeats kept."""
    tl = ranking.collect_ordered(_views(spark, root), ["uuid", "document_id"], "timestamp",
                                 out="timestamps")
    return tl.withColumn("views", F.size("timestamps").cast("bigint"))


def visit_leak_audit(spark: SparkSession, root: str) -> DataFrame:
    """Training click rate by when the user visited the ad's landing page, which shows how much visits give away."""
    train = (read_table(spark, root, "clicks_train", ["display_id", "ad_id", "clicked"])
             .groupBy("display_id", "ad_id").agg(F.count("*").alias("shows"), F.sum("clicked").alias("clicks")))
    displays = _displays(spark, root).withColumnRenamed("timestamp", "shown")
    imps = train.join(displays, "display_id", "left").join(_ads(spark, root), "ad_id", "left")
    return (attribution.visit_timing(imps, _views(spark, root)).groupBy("visit")
            .agg(F.sum("shows").alias("shows"), F.sum("clicks").cast("long").alias("clicks"))
            .withColumn("ctr", F.col("clicks") / F.col("shows")))
