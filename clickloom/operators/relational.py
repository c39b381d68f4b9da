"""Joins, join audits, schema-driven column sets and set overlaps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def join_suffixed(left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "left",
                  suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Join in which clashing non-key columns get suffixes (left columns first, then right)."""
    keys = [on] if isinstance(on, str) else list(on)
    clash = (set(left.columns) & set(right.columns)) - set(keys)
    lsel = [F.col(c).alias(c + suffixes[0]) if c in clash else F.col(c) for c in left.columns]
    rsel = [F.col(c).alias(c + suffixes[1]) if c in clash else F.col(c)
            for c in right.columns]
    l = left.select(*lsel)
    r = right.select(*rsel)
    joined = l.join(r, keys, how)
    order = [c + suffixes[0] if c in clash else c for c in left.columns]
    order += [c + suffixes[1] if c in clash else c for c in right.columns if c not in keys]
    return joined.select(*order)


def join_audit(left: DataFrame, rights: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows before and after an inner join of ``left`` to each right table on its key.

    Per right table: left rows, right rows, inner-join rows and left rows with no
    match. Counts come from per-key counts on both sides joined together, so a
    duplicated right key is accounted for without materialising the join.
    """
    out = None
    for name, (right, key) in rights.items():
        lk = left.groupBy(key).agg(F.count(F.lit(1)).alias("_l"))
        rk = right.groupBy(key).agg(F.count(F.lit(1)).alias("_r"))
        row = (lk.join(rk, key, "full")
               .agg(F.coalesce(F.sum("_l"), F.lit(0)).cast("bigint").alias("left_rows"),
                    F.coalesce(F.sum("_r"), F.lit(0)).cast("bigint").alias("right_rows"),
                    F.coalesce(F.sum(F.col("_l") * F.col("_r")), F.lit(0)).cast("bigint")
                    .alias("joined_rows"),
                    F.coalesce(F.sum(F.when(F.col("_r").isNull(), F.col("_l"))), F.lit(0))
                    .cast("bigint").alias("unmatched_left"))
               .select(F.lit(name).alias("right_table"), "*"))
        out = row if out is None else out.unionByName(row)
    return out


def feature_columns(train: DataFrame, test: DataFrame,
                    exclude: Sequence[str] = ()) -> list[tuple[str, str, int]]:
    """Columns present in both tables minus ``exclude``, with kind and training position.

    Kind is 'categorical' for text columns and 'numeric' otherwise. Reads only the
    schemas; no data is scanned.
    """
    test_cols = set(test.columns)
    out = []
    for pos, field in enumerate(train.schema.fields):
        if field.name in test_cols and field.name not in exclude:
            kind = "categorical" if isinstance(field.dataType, T.StringType) else "numeric"
            out.append((field.name, kind, pos))
    return out


def unseen_keys(train: DataFrame, test: DataFrame, key: str) -> DataFrame:
    """Distinct test keys, how many never occur in train, and their percentage."""
    t = test.select(key).where(F.col(key).isNotNull()).distinct()
    seen = train.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_seen", F.lit(1))
    return (t.join(seen, key, "left")
            .agg(F.count(F.lit(1)).cast("bigint").alias("test_ads"),
                 F.count_if(F.col("_seen").isNull()).cast("bigint").alias("unseen_ads"))
            .withColumn("unseen_pct", F.try_divide(F.lit(100.0) * F.col("unseen_ads"),
                                                   F.col("test_ads").cast("double"))))


def overlap(sets: Mapping[str, DataFrame], key: str, entity: str) -> DataFrame:
    """Venn region sizes of up to a few sets of key values.

    Each set gets a bit; a tagged union is reduced to one bitmask per value with
    ``bit_or`` (partial aggregation keeps hot values cheap), then values are
    counted per mask. Every non-empty combination appears, zero counts included.
    Region names list member sets in the order given, joined by '&'.
    """
    names = list(sets)
    tagged = None
    for i, (name, df) in enumerate(sets.items()):
        part = (df.select(F.col(key).alias("_v")).where(F.col("_v").isNotNull())
                .withColumn("_bit", F.lit(1 << i)))
        tagged = part if tagged is None else tagged.unionByName(part)
    masks = tagged.groupBy("_v").agg(F.bit_or("_bit").alias("_mask"))
    counts = masks.groupBy("_mask").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    spark = tagged.sparkSession
    regions = [(m, "&".join(n for i, n in enumerate(names) if m >> i & 1))
               for m in range(1, 1 << len(names))]
    # All 2^k - 1 region names: a fixed table of at most a handful of rows.
    all_regions = spark.createDataFrame(regions, "_mask int, region string")
    return (all_regions.join(counts, "_mask", "left")
            .select(F.lit(entity).alias("entity"), "region",
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def enrich(fact: DataFrame, dims: Sequence[tuple[DataFrame, str | Sequence[str]]],
           how: str = "left") -> DataFrame:
    """Join a fact table to dimension tables in the order given, each on its own key(s).

    ``how='left'`` keeps every fact row (missing dimension values stay null);
    ``how='inner'`` drops facts without a match. The join strategy is left to
    AQE, which broadcasts a dimension only when its measured size allows.
    """
    out = fact
    for dim, keys in dims:
        out = out.join(dim, [keys] if isinstance(keys, str) else list(keys), how)
    return out


def value_counts(df: DataFrame, columns: Sequence[str], weights: Sequence[str]) -> DataFrame:
    """(column, value, weights...): the sums of the weights over the rows with each value, as text.

    All columns are counted in one pass; a task first adds up what it reads, so a common value is
    one row a task in the shuffle. Null is a value.
    """
    cells = df.select(*weights, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])))
    return cells.groupBy("column", "value").agg(*[F.sum(w).cast("bigint").alias(w) for w in weights])


def distribution_distance(counts: DataFrame, left: str, right: str, keys: Sequence[str] = ("column",)) -> DataFrame:
    """(keys, distance, unseen_values, unseen_rows) of two sets of rows by their counts per value.

    ``distance`` is half the sum of the differences between a value's shares of both sets (total
    variation), null if a set is empty. Unseen values are those of ``right`` that ``left`` lacks.
    """
    totals = counts.groupBy(*keys).agg(F.sum(left).alias("_l"), F.sum(right).alias("_r"))
    gap = F.abs(F.try_divide(left, "_l") - F.try_divide(right, "_r"))
    unseen = (F.col(left) == 0) & (F.col(right) > 0) & F.col("value").isNotNull()
    return counts.join(totals, list(keys)).groupBy(*keys).agg(
        (F.sum(gap) / 2).alias("distance"), F.count_if(unseen).alias("unseen_values"),
        F.coalesce(F.sum(F.when(unseen, F.col(right))), F.lit(0)).alias("unseen_rows"))
