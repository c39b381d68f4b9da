"""Ingestion jobs: validated loads with quarantine, cleaned displays, de-duplicated page
views, and an incremental per-ad statistics table.

Every job writes to a folder given by the caller (or a fresh one under the
session's shared work folder) and is safe to rerun: outputs are replaced per
partition or per version, never appended blindly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.columns import day_of_offset, geo_part, offset_to_timestamp
from clickloom.operators import relational
from clickloom.session import scratch_path
from clickloom.sources.csvio import read_csv
from clickloom.sources.tables import CLICK_TABLES, SCHEMAS, read_table

# Required columns per click-domain table: a null in any of them rejects the row.
REQUIRED = {
    "clicks_train": ["display_id", "ad_id", "clicked"],
    "clicks_test": ["display_id", "ad_id"],
    "display_events": ["display_id", "uuid", "document_id", "timestamp"],
    "promoted_content": ["ad_id"],
    "page_views": ["uuid", "document_id", "timestamp"],
    "documents_meta": ["document_id"],
    "documents_topics": ["document_id", "topic_id"],
    "documents_categories": ["document_id", "category_id"],
}
MISSING_MARKER = "\\N"


def _typed(spark, root, name) -> DataFrame:
    schema = SCHEMAS[name]
    df = read_table(spark, root, name)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _reject_reason(name: str):
    checks = [F.when(F.col(c).isNull(), F.lit(f"null {c}")) for c in REQUIRED[name]]
    if name == "display_events":
        checks.append(F.when(F.col("platform") == MISSING_MARKER, F.lit("platform is \\N")))
    return F.concat_ws("; ", *checks)


def load_click_tables(spark: SparkSession, root: str, output: str | None = None,
                      tables=CLICK_TABLES) -> DataFrame:
    """Load the click tables with declared types, quarantine invalid rows, report counts.

    Kept rows go to ``<output>/kept/<table>`` with the declared schema; rejected
    rows go to ``<output>/quarantine/<table>`` with the table name and reason.
    The reason of a row is worked out for rejected rows only.
    """
    out = output or scratch_path(spark, "load_click_tables")
    reports = []
    for name in tables:
        df = _typed(spark, root, name)
        reason = _reject_reason(name)
        df.where(reason == "").write.mode("overwrite").parquet(f"{out}/kept/{name}")
        (df.where(reason != "").select(F.lit(name).alias("table"), reason.alias("reason"),
                                       F.to_json(F.struct(*df.columns)).alias("row"))
         .write.mode("overwrite").parquet(f"{out}/quarantine/{name}"))
        read = df.agg(F.count(F.lit(1)).alias("rows_read"))
        kept = spark.read.parquet(f"{out}/kept/{name}").agg(F.count(F.lit(1)).alias("rows_kept"))
        rej = spark.read.parquet(f"{out}/quarantine/{name}").agg(
            F.count(F.lit(1)).alias("rows_rejected"))
        reports.append(read.crossJoin(kept).crossJoin(rej).select(
            F.lit(name).alias("table"), *[F.col(c).cast("bigint") for c in
                                          ("rows_read", "rows_kept", "rows_rejected")]))
    return reduce(DataFrame.unionByName, reports)


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: rows of the table, nulls and exact distinct values of the column."""
    return (relational.value_counts(df.withColumn("n", F.lit(1)), df.columns, ["n"])
            .groupBy("column").agg(F.sum("n").cast("bigint").alias("rows"),
                                   F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
                                   F.count("value").alias("distinct_values")))


def import_csv_tables(spark: SparkSession, exports: str, output: str | None = None,
                      tables=CLICK_TABLES) -> DataFrame:
    """Load CSV exports ``<exports>/<table>`` (with header lines) into typed tables and profile them.

    Tables go to ``<output>/tables/<table>`` as Parquet with their declared types. A line with too
    few or too many fields, or with a value that does not fit its column, is set aside whole in
    ``<output>/quarantine/<table>`` (table, line, parsed: the fields that could be read). Returns one row per table and column: rows loaded,
    lines rejected, nulls and distinct values. A table without loaded rows has zeros.
    """
    out = output or scratch_path(spark, "import_csv_tables")
    reports = []
    for name in tables:
        columns = SCHEMAS[name].names
        lines = read_csv(spark, f"{exports}/{name}", SCHEMAS[name], multi_line=False, bad_line="_line")
        lines.where(F.col("_line").isNull()).select(*columns).write.mode("overwrite").parquet(f"{out}/tables/{name}")
        (lines.where(F.col("_line").isNotNull())
         .select(F.lit(name).alias("table"), F.col("_line").alias("line"), F.to_json(F.struct(*columns)).alias("parsed"))
         .write.mode("overwrite").parquet(f"{out}/quarantine/{name}"))
        rejected = spark.read.parquet(f"{out}/quarantine/{name}").agg(F.count("*").alias("rejected"))
        listed = spark.createDataFrame([(name, c) for c in columns], "table string, column string")
        profile = listed.join(column_profile(spark.read.parquet(f"{out}/tables/{name}")), "column", "left")
        reports.append(profile.crossJoin(F.broadcast(rejected)).select(
            "table", "column", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "rejected", "nulls", "distinct_values")]))
    return reduce(DataFrame.unionByName, reports)


def clean_displays(displays: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed display rows (UTC time, int platform, location parts) and the rejected rows."""
    bad = F.col("platform") == MISSING_MARKER
    g = F.col("geo_location")
    clean = displays.where(~bad).select(
        "display_id", "uuid", "document_id", offset_to_timestamp("timestamp").alias("ts"),
        F.col("platform").try_cast("int").alias("platform"), "geo_location",
        geo_part(g, 1).alias("country"), geo_part(g, 2).alias("state"),
        geo_part(g, 3).alias("dma"))
    return clean, displays.where(bad)


def clean_display_events(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Drop displays with the missing platform marker (quarantined), type and split the rest."""
    out = output or scratch_path(spark, "clean_display_events")
    clean, rejected = clean_displays(read_table(spark, root, "display_events"))
    (rejected.withColumn("reason", F.lit("platform is \\N"))
     .write.mode("overwrite").parquet(f"{out}/quarantine"))
    clean.write.mode("overwrite").parquet(f"{out}/clean")
    return spark.read.parquet(f"{out}/clean")


def dedupe_page_views(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Distinct page views written partitioned by day, rerun- and resume-safe.

    Identical rows always fall on the same day, so de-duplication and the day
    partitioning agree. Partitions are replaced dynamically: a rerun, or a
    resume after a stop, rewrites whole days and never appends duplicates.
    """
    out = output or scratch_path(spark, "dedupe_page_views")
    views = read_table(spark, root, "page_views")
    distinct = views.dropDuplicates().withColumn("day", day_of_offset("timestamp"))
    # Large days are split over several tasks, small ones share one.
    (distinct.hint("rebalance", "day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(out))
    return spark.read.parquet(out).select(*views.columns, F.col("day").cast("int"))


def incremental_ad_stats_upsert(spark: SparkSession, root: str, output: str | None = None,
                                reg: float = 10.0) -> DataFrame:
    """Merge each day's training clicks into a stored per-ad table, in day order.

    Rows are first reduced to (day, ad) counts in one aggregate, stored by day;
    each day's batch is then merged (insert new ads, add to known ones) into a
    new version of the stored table, and the merged day is logged. A day already
    in the log is skipped, so reruns and resumes never double-count. Rows whose
    display is missing form a last batch with no day.
    """
    out = output or scratch_path(spark, "incremental_ad_stats")
    clicks = read_table(spark, root, "clicks_train", ["display_id", "ad_id", "clicked"])
    days = read_table(spark, root, "display_events", ["display_id", "timestamp"]).select(
        "display_id", day_of_offset("timestamp").alias("day"))
    (clicks.join(days, "display_id", "left").groupBy("day", "ad_id")
     .agg(F.count(F.lit(1)).alias("shows"), F.count_if(F.col("clicked") == 1).alias("clicks"))
     .write.mode("overwrite").partitionBy("day").parquet(f"{out}/daily"))
    daily = spark.read.parquet(f"{out}/daily")
    batch_days = [r["day"] for r in daily.select("day").distinct().collect()]
    ordered = sorted(d for d in batch_days if d is not None)
    if None in batch_days:
        ordered.append(None)
    merged = merged_days(spark, out)
    for day in ordered:
        merge_day(spark, out, daily, day, merged)
    state = _current_state(spark, out, merged)
    return state.select("ad_id", F.col("shows").cast("bigint"), F.col("clicks").cast("bigint"),
                        (F.col("clicks") / (F.col("shows") + F.lit(float(reg)))).alias("ctr"),
                        F.col("last_day").cast("int"))


def merged_days(spark: SparkSession, out: str) -> dict[int, int]:
    """The merge log: day key (-1 for the no-day batch) -> state version. One row per day."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{out}/log")
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return {}
    return {r["day_key"]: r["version"] for r in spark.read.parquet(f"{out}/log").collect()}


def _current_state(spark, out, merged):
    if not merged:
        return spark.createDataFrame([], "ad_id bigint, shows bigint, clicks bigint, last_day int")
    return spark.read.parquet(f"{out}/state/v={max(merged.values())}")


def merge_day(spark: SparkSession, out: str, daily: DataFrame, day,
              merged: dict[int, int] | None = None) -> bool:
    """Upsert one day's per-ad counts into the stored table; returns False if already merged.

    ``merged`` is the merge log as read by ``merged_days``; it is updated in place.
    """
    merged = merged if merged is not None else merged_days(spark, out)
    key = -1 if day is None else int(day)
    if key in merged:
        return False
    version = max(merged.values(), default=-1) + 1
    cond = F.col("day").isNull() if day is None else F.col("day") == int(day)
    batch = (daily.where(cond).groupBy("ad_id")
             .agg(F.sum("shows").alias("b_shows"), F.sum("clicks").alias("b_clicks"))
             .withColumn("b_day", F.lit(None if day is None else int(day)).cast("int")))
    state = _current_state(spark, out, merged)
    new = (state.join(batch, "ad_id", "full").select(
        "ad_id",
        (F.coalesce("shows", F.lit(0)) + F.coalesce("b_shows", F.lit(0))).cast("bigint").alias("shows"),
        (F.coalesce("clicks", F.lit(0)) + F.coalesce("b_clicks", F.lit(0))).cast("bigint").alias("clicks"),
        F.greatest("last_day", "b_day").cast("int").alias("last_day")))
    new.write.mode("overwrite").parquet(f"{out}/state/v={version}")
    (spark.createDataFrame([(key, version)], "day_key int, version int")
     .write.mode("append").parquet(f"{out}/log"))
    merged[key] = version
    return True
