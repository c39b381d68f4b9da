"""Scalar column expressions. All run inside the JVM (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Millisecond instant that dataset offsets count from: 2016-06-14 03:59:59.998 UTC.
DATASET_EPOCH_MS = 1465876799998
HOUR_MS = 3_600_000
DAY_MS = 86_400_000
HASH_SLOTS = 1 << 20


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def offset_to_timestamp(ms, epoch_ms: int = DATASET_EPOCH_MS) -> Column:
    """Dataset-relative milliseconds to a UTC timestamp."""
    return F.timestamp_millis(_c(ms) + F.lit(epoch_ms))


def hour_start(ts) -> Column:
    """Start of the hour in the session time zone (use ``utc_hour_of_offset`` for UTC hours)."""
    return F.date_trunc("hour", _c(ts))


def utc_hour_of_offset(ms, epoch_ms: int = DATASET_EPOCH_MS) -> Column:
    """Start of the UTC hour of a dataset offset, from absolute milliseconds.

    Independent of the session time zone, unlike ``date_trunc`` on a timestamp.
    """
    abs_ms = _c(ms) + F.lit(epoch_ms)
    return F.timestamp_millis(F.floor(abs_ms / HOUR_MS) * HOUR_MS)


def utc_date_of_offset(ms, epoch_ms: int = DATASET_EPOCH_MS) -> Column:
    """UTC calendar date of a dataset offset, independent of the session time zone."""
    return F.date_from_unix_date(F.floor((_c(ms) + F.lit(epoch_ms)) / DAY_MS).cast("int"))


def day_of_offset(ms) -> Column:
    """Whole days since the dataset epoch, floored."""
    return F.floor(_c(ms) / F.lit(DAY_MS)).cast("int")


def calendar_parts(date, prefix: str = "") -> list[Column]:
    """Year, month, day and a 0/1 weekend flag (Saturday or Sunday) of a date."""
    d = _c(date)
    return [
        F.year(d).alias(f"{prefix}year"),
        F.month(d).alias(f"{prefix}month"),
        F.dayofmonth(d).alias(f"{prefix}day"),
        (F.weekday(d) >= 5).cast("int").alias(f"{prefix}weekend"),
    ]


def geo_part(geo, i: int) -> Column:
    """Part ``i`` (1-based) of a ``country>state>dma`` path; '' when absent or null."""
    return F.coalesce(F.split_part(F.coalesce(_c(geo), F.lit("")), F.lit(">"), F.lit(i)),
                      F.lit(""))


def split_geo(geo) -> list[Column]:
    return [geo_part(geo, 1).alias("country"), geo_part(geo, 2).alias("state"),
            geo_part(geo, 3).alias("dma")]


def country_prefix(geo) -> Column:
    """First two characters of the location; null stays null."""
    return F.substring(_c(geo), 1, 2)


def decode_category(col) -> Column:
    """``'type 12'`` (or ``'group 7'``) becomes 12; null becomes 0."""
    return F.coalesce(F.split_part(_c(col), F.lit(" "), F.lit(2)).try_cast("int"), F.lit(0))


def words(text) -> Column:
    """Lower-cased words split on runs of Unicode white space; punctuation stays."""
    return F.regexp_extract_all(F.lower(F.coalesce(_c(text), F.lit(""))),
                                F.lit(r"(?U)\S+"), F.lit(0))


def word_count(text) -> Column:
    return F.size(words(text))


def substring_hits(tokens, text) -> Column:
    """How many tokens (each occurrence counted) occur as a substring of ``text``."""
    t = F.coalesce(_c(text), F.lit(""))
    return F.size(F.filter(_c(tokens), lambda w: F.instr(t, w) > 0))


def hash_index(token, slots: int = HASH_SLOTS) -> Column:
    """Feature index of a token: first 8 hex digits of its MD5, unsigned, modulo ``slots``.

    When ``slots`` is 16^k (k <= 8), that remainder is just the last k of those 8 hex
    digits, so only k characters are parsed and no modulo is needed.
    """
    digest = F.md5(_c(token))
    for k in range(1, 9):
        if slots == 16 ** k:
            return F.conv(F.substring(digest, 9 - k, k), 16, 10).cast("int")
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"),
                  F.lit(slots)).cast("int")


def bounded_sigmoid(x, bound: float = 35.0) -> Column:
    """Logistic function with its input clipped to [-bound, bound]; null stays null."""
    v = _c(x)
    clipped = F.greatest(F.least(v, F.lit(bound)), F.lit(-bound))
    return F.when(v.isNull(), None).otherwise(1.0 / (1.0 + F.exp(-clipped)))


def bounded_logloss(p, y, eps: float = 1e-14) -> Column:
    """Log loss with the probability clipped to [eps, 1 - eps]."""
    q = F.greatest(F.least(_c(p), F.lit(1.0 - eps)), F.lit(eps))
    loss = -(_c(y) * F.log(q) + (1.0 - _c(y)) * F.log(1.0 - q))
    return F.when(_c(p).isNull() | _c(y).isNull(), None).otherwise(loss)
