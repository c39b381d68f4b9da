"""Per-group ranking: row numbers, best-first lists, top-k and de-duplication.

Every window here is partitioned by its group (a display, a document, a key), so
the sort runs per shuffle partition and never over a whole fact table. Groups are
small (a display shows a handful of ads). Ties are always broken explicitly:
Spark has no row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _list(x) -> list:
    return [x] if isinstance(x, (str, Column)) else list(x)


def _order(score: str, tiebreak: Sequence[str], descending: bool = True) -> list[Column]:
    s = F.desc_nulls_last(score) if descending else F.asc_nulls_last(score)
    return [s, *[F.asc(t) for t in tiebreak]]


def rank_candidates(df: DataFrame, group: str | Sequence[str] = "display_id",
                    score: str = "score", tiebreak: str | Sequence[str] = "ad_id",
                    out: str = "rank", descending: bool = True) -> DataFrame:
    """1-based position of each row in its group by score (descending), ties by ``tiebreak``."""
    w = Window.partitionBy(*_list(group)).orderBy(*_order(score, _list(tiebreak), descending))
    return df.withColumn(out, F.row_number().over(w).cast("int"))


def top_k(df: DataFrame, k: int, group: str | Sequence[str] = "display_id",
          score: str = "score", tiebreak: str | Sequence[str] = "ad_id",
          out: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group (planned as a per-group limit before the window)."""
    return rank_candidates(df, group, score, tiebreak, out).where(F.col(out) <= k)


def ranked_list(df: DataFrame, group: str = "display_id", item: str = "ad_id",
                score: str = "score", tiebreak: str | None = None, sep: str = " ",
                out: str | None = None) -> DataFrame:
    """One delimited, best-first string of items per group.

    Built as one aggregate (``collect_list`` of ``(null flag, -score, tiebreak,
    item)`` structs, de-duplicated and sorted inside the row), so the only
    shuffle is by group and repeated input rows need no separate ``distinct``.
    Null scores sort last; ties go by ``tiebreak`` (default: the item) ascending.
    """
    tb = tiebreak or item
    key = F.struct(F.col(score).isNull().alias("n"), (-F.col(score)).alias("s"),
                   F.col(tb).alias("t"), F.col(item).alias("i"))
    return (df.groupBy(group)
            .agg(F.array_sort(F.array_distinct(F.collect_list(key))).alias("_l"))
            .select(group, F.array_join(F.transform("_l", lambda x: x["i"].cast("string")),
                                        sep).alias(out or item)))


def collect_ordered(df: DataFrame, keys: str | Sequence[str], value: str,
                    order_by: str | None = None, out: str | None = None) -> DataFrame:
    """List of ``value`` per key, ordered by ``order_by`` (default: the value); repeats kept."""
    ob = order_by or value
    pair = F.struct(F.col(ob).alias("o"), F.col(value).alias("v"))
    return (df.groupBy(*_list(keys))
            .agg(F.array_sort(F.collect_list(pair)).alias("_l"))
            .withColumn(out or value, F.transform("_l", lambda x: x["v"]))
            .drop("_l"))


def rerank_packed(packed: DataFrame, scores: DataFrame, group: str = "display_id",
                  col: str = "ad_id", item_key: str = "ad_id", score: str = "ctr",
                  default: float = 0.0, sep: str = " ") -> DataFrame:
    """Re-sort packed lists by score, keeping the packed order among ties."""
    from clickloom.sources.csvio import unpack_list

    rows = unpack_list(packed.select(group, col), col, item="_item", pos="_pos", sep=sep)
    s = scores.select(F.col(item_key).alias("_item"), F.col(score).alias("_score"))
    scored = (rows.join(s, "_item", "left")
              .withColumn("_score", F.coalesce("_score", F.lit(float(default)))))
    return ranked_list(scored, group, "_item", "_score", tiebreak="_pos", sep=sep, out=col)


def clicked_rank(ranked: DataFrame, label: str = "clicked", rank: str = "rank") -> DataFrame:
    """The ranked rows whose label is 1: each clicked item with its position."""
    return ranked.where(F.col(label) == 1)


def dedupe(df: DataFrame, keys: str | Sequence[str], order_by: Sequence[Column] | None = None,
           keep: str = "first") -> DataFrame:
    """One row per key: the first (or last) by ``order_by``, or any exact copy if none given."""
    k = _list(keys)
    if order_by is None:
        return df.dropDuplicates(k)
    order = list(order_by)
    if keep == "last":
        order = [o.desc() if isinstance(o, Column) else F.desc(o) for o in order]
    w = Window.partitionBy(*k).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def primary_tag(df: DataFrame, key: str = "document_id", tag: str = "category_id",
                confidence: str = "confidence_level") -> DataFrame:
    """One tag per key: the highest confidence, ties by the lowest tag.

    A ``max_by`` over a struct is a plain hash aggregate (partial + final), so
    no per-key sort is needed even when one document has many tags.
    """
    best = F.max(F.struct(F.col(confidence).alias("c"), (-F.col(tag)).alias("t")))
    return (df.where(F.col(confidence).isNotNull())
            .groupBy(key).agg(best.alias("_b"))
            .select(key, (-F.col("_b.t")).alias(tag), F.col("_b.c").alias(confidence)))
