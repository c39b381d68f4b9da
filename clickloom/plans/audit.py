"""Data audits and splits: table shapes, key counts, overlaps, time and location parts,
document tags, and train/validation holdouts.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.columns import (country_prefix, geo_part, offset_to_timestamp,
                                         utc_date_of_offset, utc_hour_of_offset)
from clickloom.operators import ranking, relational, splits, stats
from clickloom.session import scratch_path
from clickloom.sources.csvio import write_csv
from clickloom.sources.tables import ALL_TABLES, read_table


def table_row_counts(spark: SparkSession, root: str, tables=ALL_TABLES) -> DataFrame:
    """Row count of every input table (count-only scans read no columns)."""
    parts = [read_table(spark, root, t).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
             .select(F.lit(t).alias("table"), "rows") for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_key_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct counts of displays, ads, users, documents and user-document pairs."""
    train = read_table(spark, root, "clicks_train", ["display_id", "ad_id"])
    test = read_table(spark, root, "clicks_test", ["display_id", "ad_id"])
    views = read_table(spark, root, "page_views", ["uuid", "document_id"])

    def n(df, cols, name):
        return (df.select(*cols).dropna().distinct()
                .agg(F.count(F.lit(1)).cast("bigint").alias("value"))
                .select(F.lit(name).alias("metric"), "value"))

    parts = [n(train, ["display_id"], "train_displays"), n(train, ["ad_id"], "train_ads"),
             n(test, ["display_id"], "test_displays"), n(test, ["ad_id"], "test_ads"),
             n(views, ["uuid"], "view_users"), n(views, ["document_id"], "view_documents"),
             n(views, ["uuid", "document_id"], "view_pairs")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def join_row_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows kept and lost by inner joins of training clicks to displays and to ads."""
    clicks = read_table(spark, root, "clicks_train", ["display_id", "ad_id"])
    return relational.join_audit(clicks, {
        "display_events": (read_table(spark, root, "display_events", ["display_id"]), "display_id"),
        "promoted_content": (read_table(spark, root, "promoted_content", ["ad_id"]), "ad_id"),
    })


def unseen_test_keys(spark: SparkSession, root: str) -> DataFrame:
    """Test ads never seen in training: count and percentage."""
    return relational.unseen_keys(read_table(spark, root, "clicks_train", ["ad_id"]),
                                  read_table(spark, root, "clicks_test", ["ad_id"]), "ad_id")


def split_overlap_report(spark: SparkSession, root: str) -> DataFrame:
    """Venn region sizes of train/test ads, users and display documents (plus viewed documents)."""
    train = read_table(spark, root, "clicks_train", ["display_id", "ad_id"])
    test = read_table(spark, root, "clicks_test", ["display_id", "ad_id"])
    displays = read_table(spark, root, "display_events", ["display_id", "uuid", "document_id"])
    views = read_table(spark, root, "page_views", ["document_id"])

    def via_display(clicks, col):
        return (clicks.select("display_id").distinct().join(displays, "display_id")
                .select(col))

    ads = relational.overlap({"train": train, "test": test}, "ad_id", "ads")
    users = relational.overlap({"train": via_display(train, "uuid"),
                                "test": via_display(test, "uuid")}, "uuid", "users")
    docs = relational.overlap({"views": views, "train": via_display(train, "document_id"),
                               "test": via_display(test, "document_id")},
                              "document_id", "documents")
    return ads.unionByName(users).unionByName(docs)


def hourly_display_counts(spark: SparkSession, root: str) -> DataFrame:
    """Displays per UTC hour of the dataset calendar; empty hours are absent."""
    d = read_table(spark, root, "display_events", ["display_id", "timestamp"])
    return (d.groupBy(utc_hour_of_offset("timestamp").alias("hour"))
            .agg(F.count("display_id").cast("bigint").alias("displays")))


def display_time_parts(spark: SparkSession, root: str) -> DataFrame:
    """UTC timestamp, date and hour of each display."""
    d = read_table(spark, root, "display_events", ["display_id", "timestamp"])
    return d.select("display_id", offset_to_timestamp("timestamp").alias("ts"),
                    utc_date_of_offset("timestamp").alias("date"),
                    utc_hour_of_offset("timestamp").alias("hour"))


def geo_parts(spark: SparkSession, root: str) -> DataFrame:
    """Country, state, DMA and a two-letter prefix of each display's location."""
    d = read_table(spark, root, "display_events", ["display_id", "geo_location"])
    g = F.col("geo_location")
    return d.select("display_id", geo_part(g, 1).alias("country"), geo_part(g, 2).alias("state"),
                    geo_part(g, 3).alias("dma"), country_prefix(g).alias("prefix"))


def confident_tags(df: DataFrame, tag: str, out: str, threshold: float = 0.5) -> DataFrame:
    """Distinct tags per document held with confidence strictly above ``threshold``, ascending."""
    return (df.where(F.col("confidence_level") > threshold)
            .groupBy("document_id").agg(F.array_sort(F.collect_set(tag)).alias(out)))


def document_confident_topics(spark: SparkSession, root: str) -> DataFrame:
    """Each document's topics held with confidence above 0.5."""
    return confident_tags(read_table(spark, root, "documents_topics"), "topic_id", "topic_ids")


def document_confident_categories(spark: SparkSession, root: str) -> DataFrame:
    """Each document's categories held with confidence above 0.5."""
    return confident_tags(read_table(spark, root, "documents_categories"), "category_id",
                          "category_ids")


def primary_category_table(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """One main category per document (highest confidence, ties by lowest id); written as Parquet."""
    best = ranking.primary_tag(read_table(spark, root, "documents_categories"))
    out = output or scratch_path(spark, "primary_category_table")
    best.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def impression_training_table(spark: SparkSession, root: str, output: str | None = None,
                              report: dict | None = None) -> DataFrame:
    """Training impressions joined to display, advertiser and the display page's main category.

    Displays with the raw missing platform marker are dropped first. Row counts
    before and after each join are written to ``<output>_report`` (one job, four
    counts) and also stored in ``report`` when one is given; the table is written
    as CSV with a header.
    """
    clicks = read_table(spark, root, "clicks_train", ["display_id", "ad_id", "clicked"])
    displays = (read_table(spark, root, "display_events",
                           ["display_id", "document_id", "platform", "geo_location"])
                .where(F.col("platform") != "\\N")
                .withColumn("platform", F.col("platform").try_cast("int")))
    ads = read_table(spark, root, "promoted_content", ["ad_id", "advertiser_id"])
    cats = ranking.primary_tag(read_table(spark, root, "documents_categories")).select(
        "document_id", "category_id")
    step1 = relational.enrich(clicks, [(displays, "display_id")], "inner")
    step2 = relational.enrich(step1, [(ads, "ad_id")], "inner")
    step3 = relational.enrich(step2, [(cats, "document_id")], "inner")
    table = step3.select("display_id", "ad_id", (F.col("clicked") == 1).alias("clicked"),
                         "document_id", "platform", "geo_location", "advertiser_id",
                         "category_id", country_prefix("geo_location").alias("country"))
    out = output or scratch_path(spark, "impression_training_table")
    counts = [(name, df) for name, df in (("clicks", clicks), ("with_display", step1),
                                          ("with_ad", step2), ("with_category", step3))]
    rows = None
    for name, df in counts:
        part = df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(name).alias("step"), "rows")
        rows = part if rows is None else rows.unionByName(part)
    rows.write.mode("overwrite").parquet(f"{out}_report")
    if report is not None:
        report.update({r.step: r.rows for r in spark.read.parquet(f"{out}_report").collect()})
    write_csv(table, out)
    return table


def display_holdout_split(spark: SparkSession, root: str, seed: int = 42,
                          fraction=Fraction(1, 10)) -> DataFrame:
    """Hold out exactly floor(n / 10) whole training displays chosen by a seeded hash."""
    clicks = read_table(spark, root, "clicks_train", ["display_id", "ad_id", "clicked"])
    return splits.group_split(clicks, "display_id", fraction, seed).select(
        "display_id", "ad_id", "clicked", "split")


def every_nth_holdout(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Number training rows by (display_id, ad_id, clicked) and hold out every n-th from row 0."""
    clicks = read_table(spark, root, "clicks_train", ["display_id", "ad_id", "clicked"])
    return splits.nth_holdout(clicks, ["display_id", "ad_id", "clicked"], n).select(
        "display_id", "ad_id", "clicked", "seq", "holdout")


def time_holdout(spark: SparkSession, root: str, after: int = 1_036_800_000) -> DataFrame:
    """Hold out training rows whose display happened strictly after ``after`` ms."""
    clicks = read_table(spark, root, "clicks_train", ["display_id", "ad_id", "clicked"])
    times = read_table(spark, root, "display_events", ["display_id", "timestamp"])
    return splits.time_holdout(clicks, times, after=after).select(
        "display_id", "ad_id", "clicked", "holdout")


def bootstrap_display_sample(spark: SparkSession, root: str, seed: int = 42,
                             fraction=Fraction(1, 5)) -> DataFrame:
    """Seeded draws of training displays with replacement, one fifth of their number."""
    clicks = read_table(spark, root, "clicks_train", ["display_id"])
    return splits.bootstrap_groups(clicks, "display_id", fraction, seed)


def approx_document_visitors(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct visitors per document (HyperLogLog++, relative error ``rsd``).

    Each document keeps a fixed-size sketch in the aggregation buffer and sketches
    merge across partitions, so neither a hot document nor the number of users
    changes the memory of a task.
    """
    views = read_table(spark, root, "page_views", ["uuid", "document_id"])
    return views.groupBy("document_id").agg(
        F.approx_count_distinct("uuid", rsd).cast("bigint").alias("visitors"))


def approx_split_overlap(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Train/test overlap of ads and users from distinct-count sketches of each set and their union.

    Regions follow by inclusion-exclusion: train only = |union| - |test|,
    test only = |union| - |train|, both = |train| + |test| - |union| (floored at 0).
    """
    train = read_table(spark, root, "clicks_train", ["display_id", "ad_id"])
    test = read_table(spark, root, "clicks_test", ["display_id", "ad_id"])
    displays = read_table(spark, root, "display_events", ["display_id", "uuid"])
    tagged = (train.select("display_id", "ad_id", F.lit(1).alias("_in_train"))
              .unionByName(test.select("display_id", "ad_id", F.lit(0).alias("_in_train"))))
    with_user = tagged.join(displays, "display_id", "left")

    def region_rows(entity, value):
        v = F.col(value)
        est = with_user.agg(
            F.approx_count_distinct(F.when(F.col("_in_train") == 1, v), rsd).alias("a"),
            F.approx_count_distinct(F.when(F.col("_in_train") == 0, v), rsd).alias("b"),
            F.approx_count_distinct(v, rsd).alias("u"))
        return est.select(F.lit(entity).alias("entity"), F.inline(F.array(
            F.struct(F.lit("train").alias("region"),
                     F.greatest(F.col("u") - F.col("b"), F.lit(0)).alias("count")),
            F.struct(F.lit("test").alias("region"),
                     F.greatest(F.col("u") - F.col("a"), F.lit(0)).alias("count")),
            F.struct(F.lit("train&test").alias("region"),
                     F.greatest(F.col("a") + F.col("b") - F.col("u"), F.lit(0)).alias("count")))))

    out = region_rows("ads", "ad_id").unionByName(region_rows("users", "uuid"))
    return out.select("entity", "region", F.col("count").cast("bigint"))


def approx_top_documents(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` most viewed documents with their view counts and rank.

    Counts are partial-aggregated per partition before the shuffle, and the
    top-k is a per-partition heap merged on one reducer (``TakeOrderedAndProject``),
    so only k rows per partition ever move. The counts are exact, which is within
    any allowed error.
    """
    views = read_table(spark, root, "page_views", ["document_id"])
    counts = views.groupBy("document_id").agg(F.count(F.lit(1)).cast("bigint").alias("views"))
    top = counts.orderBy(F.desc("views"), F.asc("document_id")).limit(k)
    return ranking.rank_candidates(top.withColumn("_all", F.lit(1)), group="_all", score="views",
                                   tiebreak="document_id").select("document_id", "views", "rank")
