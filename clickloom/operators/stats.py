"""Click statistics: counts per key, smoothed and global click rates.

All aggregates are single ``groupBy`` passes, planned as a partial (map-side)
aggregate plus a final one, so a hot ad or page is reduced to one row per input
partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def click_stats(df: DataFrame, keys: str | Sequence[str] = "ad_id",
                label: str = "clicked") -> DataFrame:
    """Clicks (rows with label 1) and shows (all rows) per key; repeats count."""
    return df.groupBy(*_keys(keys)).agg(
        F.count_if(F.col(label) == 1).cast("bigint").alias("clicks"),
        F.count(F.lit(1)).cast("bigint").alias("shows"),
    )


def smoothed_ctr(stats: DataFrame, reg: float = 10.0, out: str = "ctr") -> DataFrame:
    """``clicks / (shows + reg)`` as a double: shrinks rare ads toward zero, not the mean."""
    return stats.withColumn(
        out, F.col("clicks").cast("double") / (F.col("shows").cast("double") + F.lit(float(reg))))


def ctr_table(df: DataFrame, keys: str | Sequence[str] = "ad_id", label: str = "clicked",
              reg: float = 10.0) -> DataFrame:
    """Per-key clicks, shows and smoothed CTR in one aggregate."""
    return smoothed_ctr(click_stats(df, keys, label), reg)


def global_ctr(df: DataFrame, label: str = "clicked") -> DataFrame:
    """One row: total clicks, total shows and their unsmoothed ratio."""
    return (df.agg(F.count_if(F.col(label) == 1).cast("bigint").alias("clicks"),
                   F.count(F.lit(1)).cast("bigint").alias("shows"))
            .withColumn("ctr", F.try_divide(F.col("clicks").cast("double"),
                                            F.col("shows").cast("double"))))


def global_ctr_from_stats(stats: DataFrame) -> DataFrame:
    """The global CTR derived from per-key stats (no second scan of the fact table)."""
    return (stats.agg(F.sum("clicks").cast("bigint").alias("clicks"),
                      F.sum("shows").cast("bigint").alias("shows"))
            .withColumn("ctr", F.try_divide(F.col("clicks").cast("double"),
                                            F.col("shows").cast("double"))))


def contextual_ctr(train: DataFrame, candidates: DataFrame, context: str = "document_id",
                   item: str = "ad_id", label: str = "clicked", reg: float = 1.0) -> DataFrame:
    """Smoothed CTR per (context, item), only for the pairs being scored.

    Training rows are semi-joined to the candidate pairs before aggregating, so
    statistics of pairs nobody asks for are never built. Unseen pairs get 0
    clicks, 0 shows and CTR 0, with no fallback to the item's overall rate.
    """
    keys = [context, item]
    wanted = candidates.select(*keys).distinct()
    stats = click_stats(train.join(wanted, keys, "left_semi"), keys, label)
    return (wanted.join(stats, keys, "left")
            .select(*keys,
                    F.coalesce("clicks", F.lit(0)).cast("bigint").alias("clicks"),
                    F.coalesce("shows", F.lit(0)).cast("bigint").alias("shows"))
            .withColumn("ctr", F.col("clicks").cast("double")
                        / (F.col("shows").cast("double") + F.lit(float(reg)))))


def attach_score(candidates: DataFrame, scores: DataFrame, keys: str | Sequence[str],
                 score: str = "ctr", out: str = "score", default: float | None = 0.0) -> DataFrame:
    """Look up a score per key with a left join; a miss gets ``default``."""
    k = _keys(keys)
    s = scores.select(*k, F.col(score).alias("_s"))
    joined = candidates.join(s, k, "left")
    val = F.col("_s") if default is None else F.coalesce(F.col("_s"), F.lit(float(default)))
    return joined.withColumn(out, val.cast("double")).drop("_s")


def volume_by_period(df: DataFrame, ts: str, unit: str = "hour", count_col: str | None = None,
                     out: str = "count") -> DataFrame:
    """Rows (or non-null ``count_col`` values) per truncated period; empty periods are absent."""
    counted = F.count(count_col) if count_col else F.count(F.lit(1))
    return (df.groupBy(F.date_trunc(unit, F.col(ts)).alias(unit))
            .agg(counted.cast("bigint").alias(out)))
