"""Feature engineering on tables: type-driven normalisation, rare-level collapsing,
one-hot slots fitted without a driver-side vocabulary, and vector assembly.

Categorical work is done in long form — one (row id, column, value) row per
cell — so every column is handled by the same few aggregates and joins instead
of one pass per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickloom.functions.columns import calendar_parts, decode_category
from clickloom.operators.ordering import cumulative_offsets

RARE_SENTINEL = 9999999


def normalize_table(df: DataFrame, exclude: Sequence[str] = (), date: str | None = "date",
                    date_prefix: str = "") -> DataFrame:
    """Normalise columns by type: coded texts ('type 12') to ints (null 0), booleans to 0/1,
    the date to year/month/day/weekend. Excluded columns are copied unchanged.
    """
    cols = []
    for f in df.schema.fields:
        if f.name in exclude:
            cols.append(F.col(f.name))
        elif date is not None and f.name == date:
            cols.extend(calendar_parts(F.col(f.name), date_prefix))
        elif isinstance(f.dataType, T.StringType):
            cols.append(decode_category(f.name).alias(f.name))
        elif isinstance(f.dataType, T.BooleanType):
            cols.append(F.col(f.name).cast("tinyint").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def to_long(df: DataFrame, key: str, cols: Sequence[str], value_type: str = "string") -> DataFrame:
    """One (key, column, value) row per cell of ``cols``."""
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast(value_type).alias("value"))
                      for c in cols])
    return df.select(key, F.inline(cells))


def from_long(long: DataFrame, key: str, cols: Sequence[str], value: str = "value") -> DataFrame:
    """Back to one row per key with one column per name (one aggregate, no pivot pass)."""
    return long.groupBy(key).agg(*[F.max(F.when(F.col("column") == c, F.col(value))).alias(c)
                                   for c in cols])


def collapse_rare(df: DataFrame, key: str, cols: Sequence[str], other: int = RARE_SENTINEL) -> DataFrame:
    """Replace values seen exactly once in their column by ``other``.

    Counts include every row (repeats too). Rows are expected to be identical per
    key; the result has one row per key. A value seen once names the only row that
    has it, so counts are combined before the shuffle and common values, which may
    fill most rows, are never joined.
    """
    single = (to_long(df, key, cols, "bigint").where(F.col("value").isNotNull()).groupBy("column", "value")
              .agg(F.count(F.lit(1)).alias("_n"), F.min(key).alias(key)).where(F.col("_n") == 1)
              .groupBy(key).agg(F.collect_set("column").alias("_rare")))
    values = [F.when(F.array_contains("_rare", c), F.lit(other)).otherwise(F.col(c)).cast("bigint").alias(c) for c in cols]
    return df.select(key, *cols).dropDuplicates([key]).join(single, key, "left").select(key, *values)


def level_slots(df: DataFrame, key: str, cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """One-hot slots fitted on all rows of ``df``.

    Levels of a column are its distinct non-null values numbered by frequency
    (descending, repeats counted), ties by value; columns own consecutive blocks
    in the order given. Returns (levels: column, value, level, slot) and
    (blocks: column, block_start, levels). Slots are exact cumulative offsets
    over range buckets, so a column with millions of levels is not ranked in one
    task and no vocabulary is collected on the driver.
    """
    order = {c: i for i, c in enumerate(cols)}
    long = to_long(df, key, cols).where(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("_n"))
    col_idx = F.element_at(F.create_map(*[x for c, i in order.items()
                                          for x in (F.lit(c), F.lit(i))]), F.col("column"))
    big = 10 ** 12
    keyed = counts.withColumn("_k", col_idx.cast("long") * big + (F.lit(big) - F.col("_n")))
    slots = cumulative_offsets(keyed, ["_k", "value"], out="slot")
    blocks = (slots.groupBy("column").agg(F.min("slot").alias("block_start"),
                                          F.count(F.lit(1)).alias("levels")))
    levels = (slots.join(blocks, "column")
              .select("column", "value", (F.col("slot") - F.col("block_start")).cast("int")
                      .alias("level"), F.col("slot").cast("int")))
    return levels, blocks


def one_hot_vectors(df: DataFrame, key: str, categorical: Sequence[str],
                    numeric: Sequence[str], out: str = "features") -> DataFrame:
    """Numeric columns followed by one one-hot block per categorical column, as one vector.

    Level numbers come from ``level_slots``; a null (or unknown) value gets an
    extra index one past the column's levels, which the encoder's ``dropLast``
    removes, so it sets no slot.
    """
    levels, blocks = level_slots(df, key, categorical)
    long = to_long(df.select(key, *categorical), key, categorical)
    idx_long = (long.join(levels.select("column", "value", "level"), ["column", "value"], "left")
                .join(blocks.select("column", "levels"), "column", "left")
                .withColumn("level", F.coalesce(F.col("level"), F.coalesce("levels", F.lit(0)))))
    idx_cols = [f"{c}__idx" for c in categorical]
    wide = from_long(idx_long.withColumn("column", F.concat("column", F.lit("__idx"))),
                     key, idx_cols, value="level")
    sizes = (blocks.groupBy().pivot("column", list(categorical)).agg(F.first("levels"))
             .select(*[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(f"{c}__idx")
                       for c in categorical]))
    enc = OneHotEncoder(inputCols=idx_cols, outputCols=[f"{c}__oh" for c in categorical],
                        dropLast=True, handleInvalid="error").fit(sizes)
    base = df.select(key, *numeric).dropDuplicates([key])
    encoded = enc.transform(base.join(wide, key).select(
        key, *numeric, *[F.col(c).cast("double").alias(c) for c in idx_cols]))
    asm = VectorAssembler(inputCols=[*numeric, *[f"{c}__oh" for c in categorical]],
                          outputCol=out, handleInvalid="keep")
    return asm.transform(encoded).select(key, out)
