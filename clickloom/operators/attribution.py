"""Visit attribution: did the user who saw an ad visit its landing page, and when.

``flag_visited`` ignores time and ``visits_in_window`` / ``attribute_visits`` look
forward in time from the display, so all of them reveal the outcome a click model
predicts. Use them for attribution and for leakage audits, not as fair features.

Scale notes:

* Keys are (user, landing document) pairs; page views are reduced to distinct
  pairs (or to (pair, time) with a multiplicity) by partial aggregation before any
  shuffle, so a crawler's repeated views collapse early.
* The interval join adds an hour bucket to the equi-join key, so a hot key is
  spread over its hours and only neighbouring hours are ever paired.
* One-to-one matching is sequential within a key, but only inside "segments":
  stretches of a key's timeline separated by gaps no impression window spans.
  Segments are found with windows partitioned by key. Each is sorted by Spark and
  read as a stream that keeps open impressions only, so its length does not matter.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.columns import HOUR_MS
from clickloom.session import work_root

KEY = ("uuid", "document_id")


def impressions(candidates: DataFrame, ads: DataFrame, displays: DataFrame,
                inner: bool = True) -> DataFrame:
    """Distinct (display_id, ad_id) rows with the display's user and time and the ad's landing page.

    Output: display_id, ad_id, uuid, document_id (landing page), shown. With
    ``inner`` only impressions whose ad and display are known are kept; otherwise
    the lookups are left joins and missing values stay null.
    """
    how = "inner" if inner else "left"
    # Partitioned by display, the de-duplication and any later per-display work
    # (ranked lists, ranking windows) share one shuffle.
    imps = candidates.select("display_id", "ad_id").repartition("display_id").distinct()
    a = ads.select("ad_id", "document_id")
    d = displays.select("display_id", "uuid", F.col("timestamp").alias("shown"))
    return (imps.join(a, "ad_id", how).join(d, "display_id", how)
            .select("display_id", "ad_id", "uuid", "document_id", "shown"))


def flag_visited(imps: DataFrame, views: DataFrame, out: str = "visited") -> DataFrame:
    """Flag rows whose (uuid, document_id) appears in ``views`` at any time; never duplicates rows.

    Views are reduced to distinct pairs (partial aggregation first, so a crawler's
    repeated views cost one row per partition) and left-joined on the same keys,
    which reuses the distinct's partitioning. ``imps`` is referenced once.
    """
    keys = list(KEY)
    seen = views.select(*keys).distinct().withColumn("_seen", F.lit(True))
    return (imps.join(seen, keys, "left")
            .withColumn(out, F.coalesce(F.col("_seen"), F.lit(False))).drop("_seen"))


def visit_timing(imps: DataFrame, views: DataFrame, window_ms: int = HOUR_MS, out: str = "visit") -> DataFrame:
    """When the user visited each impression's landing page: 'within_hour' of the display (or ``window_ms``),
    'later', 'earlier' or 'never', the first that fits; 'unknown' without display or landing page.

    Views are reduced to the first and last per key and window-long slot. A visit within the window is
    then the last one of the impression's own slot or the first one of the next, so no impression is
    paired with all views of its key.
    """
    keys = list(KEY)
    slots = (views.groupBy(*keys, F.floor(F.col("timestamp") / window_ms).alias("_slot"))
             .agg(F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last")))
    ever = slots.groupBy(*keys).agg(F.min("_first").alias("_earliest"), F.max("_last").alias("_latest"))
    own = slots.select(*keys, "_slot", F.col("_last").alias("_own_last"))
    after = slots.select(*keys, (F.col("_slot") - 1).alias("_slot"), F.col("_first").alias("_next_first"))
    shown, end = F.col("shown"), F.col("shown") + window_ms
    timing = (F.when(shown.isNull() | F.col("document_id").isNull(), "unknown")
              .when((F.col("_own_last") > shown) | (F.col("_next_first") < end), "within_hour")
              .when(F.col("_latest") >= end, "later").when(F.col("_earliest") <= shown, "earlier").otherwise("never"))
    return (imps.withColumn("_slot", F.floor(shown / window_ms)).join(own, [*keys, "_slot"], "left")
            .join(after, [*keys, "_slot"], "left").join(ever, keys, "left")
            .withColumn(out, timing).select(*imps.columns, out))


def visits_in_window(imps: DataFrame, views: DataFrame, window_ms: int = HOUR_MS,
                     view_ts: str = "timestamp", carry: tuple[str, ...] = ()) -> DataFrame:
    """Interval join: every (impression, view) of the same key with shown < ts < shown + window.

    Both bounds are strict. Repeated views give repeated rows. The hour bucket of
    the view is part of the join key: an impression is offered only to its own
    bucket and the next one, so no key ever emits all of its pairs.
    """
    keys = list(KEY)
    i = (imps.select("display_id", "ad_id", *keys, "shown")
         .withColumn("_b", F.explode(F.array(
             F.floor(F.col("shown") / window_ms), F.floor(F.col("shown") / window_ms) + 1))))
    v = (views.select(*keys, F.col(view_ts).alias("view_ts"), *carry)
         .withColumn("_b", F.floor(F.col("view_ts") / window_ms)))
    return (i.join(v, [*keys, "_b"])
            .where((F.col("view_ts") > F.col("shown"))
                   & (F.col("view_ts") < F.col("shown") + window_ms))
            .drop("_b"))


_MATCH_SCHEMA = "uuid string, document_id bigint, _seg bigint, display_id bigint, ad_id bigint, view_ts bigint, failed boolean"


def match_in_order(batches: Iterable[pa.RecordBatch], window_ms: int, mode: str) -> Iterator[pa.RecordBatch]:
    """Match the views and impressions of segments that arrive one after the other, each in order of time.

    Views come before impressions of the same time. Only impressions whose window is still open are kept,
    so a segment can be of any length. In ``cursor`` mode an impression without a view ends its segment's
    matching, and a row with ``failed`` says so.
    """
    schema = pa.schema([("uuid", pa.string()), *[(c, pa.int64()) for c in ("document_id", "_seg", "display_id", "ad_id", "view_ts")],
                        ("failed", pa.bool_())])
    waiting: deque[tuple[int, int, int]] = deque()
    segment, failed = None, False
    for batch in batches:
        found = []
        rows = zip(*[batch[c].to_pylist() for c in (*KEY, "_seg", "_kind", "_t", "_n", "display_id", "ad_id")])
        for *key, kind, time, copies, display, ad in rows:
            if key != segment:
                if waiting and mode == "cursor":
                    found.append((*segment, None, None, None, True))
                waiting.clear()
                segment, failed = key, False
            while waiting and waiting[0][0] + window_ms <= time:
                waiting.popleft()
                if mode == "cursor":
                    failed = True
                    waiting.clear()
                    found.append((*segment, None, None, None, True))
            if kind == 0 and not failed:
                waiting.append((time, display, ad))
            elif kind == 1:
                found += [(*segment, *waiting.popleft()[1:], time, False) for _ in range(min(copies, len(waiting)))]
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in found], schema)
    if waiting and mode == "cursor":
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*segment, None, None, None, True)))], schema)


def attribute_visits(imps: DataFrame, views: DataFrame, window_ms: int = HOUR_MS,
                     mode: str = "expire", view_ts: str = "timestamp") -> DataFrame:
    """One-to-one matching of views to impressions of the same key within the window.

    ``mode='expire'``: views in time order each go to the earliest-shown unmatched
    impression whose window holds them (ties by display_id, ad_id); impressions
    whose window has passed stay unmatched.
    ``mode='cursor'``: impressions in shown order share one cursor over the views;
    each consumes views until one falls in its window, and views skipped on the
    way are lost. An impression that exhausts the views blocks all later ones.

    Returns one row per matched impression: display_id, ad_id, view_ts.
    """
    if mode not in ("expire", "cursor"):
        raise ValueError("mode must be 'expire' or 'cursor'")
    keys = list(KEY)
    imps = imps.select("display_id", "ad_id", *keys, "shown").where(
        F.col("uuid").isNotNull() & F.col("document_id").isNotNull() & F.col("shown").isNotNull())
    # Identical views collapse to one row with a multiplicity before any shuffle.
    vm = (views.select(*keys, F.col(view_ts).alias("view_ts"))
          .groupBy(*keys, "view_ts").agg(F.count(F.lit(1)).alias("_n")))
    # Only views inside some impression's window can ever be taken or skipped
    # with effect, so the rest of the table drops out here.
    pairs = visits_in_window(imps, vm.withColumnRenamed("view_ts", "timestamp"), window_ms,
                             carry=("_n",))
    imp_side = F.struct(F.lit(0).alias("_kind"), F.col("shown").alias("_t"), "display_id",
                        "ad_id", F.lit(1).cast("bigint").alias("_n"))
    view_side = F.struct(F.lit(1).alias("_kind"), F.col("view_ts").alias("_t"),
                         F.lit(None).cast("bigint").alias("display_id"),
                         F.lit(None).cast("bigint").alias("ad_id"), F.col("_n").cast("bigint").alias("_n"))
    if mode == "expire":
        # Both sides of every pair in one pass over the join result, then de-duplicated.
        events = (pairs.select(*keys, F.explode(F.array(imp_side, view_side)).alias("_e"))
                  .select(*keys, "_e.*").distinct())
    else:
        cand_views = pairs.select(*keys, "view_ts", "_n").distinct()
        cand_imps = imps.join(cand_views.select(*keys).distinct(), keys, "left_semi")
        events = (cand_imps.select(*keys, imp_side.alias("_e"))
                  .unionByName(cand_views.select(*keys, view_side.alias("_e")))
                  .select(*keys, "_e.*"))
    # The candidate events feed several branches (carry markers, bucket and segment
    # windows, the per-bucket table); one reliable checkpoint computes them once.
    work_root(events.sparkSession)
    seg = _segments(events.checkpoint(), keys, window_ms)
    # A segment with one impression needs no matcher: every view in it lies in that
    # impression's window, so the earliest one is taken (or none, which in cursor
    # mode blocks later segments). Only segments with several impressions reach
    # Python, which reads them as a stream; the window below and the sort share one
    # partitioning by segment.
    seg = seg.repartition(*keys, "_seg")
    per_seg = Window.partitionBy(*keys, "_seg")
    seg = (seg.withColumn("_nimp", F.sum((F.col("_kind") == 0).cast("int")).over(per_seg))
           .withColumn("_first_view", F.min(F.when(F.col("_kind") == 1, F.col("_t"))).over(per_seg)))
    single = (seg.where((F.col("_nimp") == 1) & (F.col("_kind") == 0))
              .select(*keys, F.col("_seg").cast("bigint"), "display_id", "ad_id",
                      F.col("_first_view").alias("view_ts"),
                      F.col("_first_view").isNull().alias("failed")))
    multi = (seg.where(F.col("_nimp") > 1).drop("_nimp", "_first_view")
             .sortWithinPartitions(*keys, "_seg", "_t", F.desc("_kind"), "display_id", "ad_id")
             .mapInArrow(lambda batches: match_in_order(batches, window_ms, mode), _MATCH_SCHEMA))
    matched = single.unionByName(multi)
    if mode == "cursor":
        first_fail = (matched.where("failed").groupBy(*keys)
                      .agg(F.min("_seg").alias("_fail")))
        matched = (matched.join(first_fail, keys, "left")
                   .where(F.col("_fail").isNull() | (F.col("_seg") <= F.col("_fail"))))
    return matched.where(~F.col("failed")).select("display_id", "ad_id", "view_ts")


def _segments(events: DataFrame, keys: list[str], window_ms: int) -> DataFrame:
    """Tag each event with ``_seg``: the start time of its independent segment.

    A new segment starts at an event when every earlier impression of the key has
    shown + window <= its time. Because an impression's window is ``window_ms``
    long, only impressions of the same or the previous time bucket (of that width)
    can still be open, so the running check is a window partitioned by
    (key, bucket) plus one carried value per bucket: a hot key is spread over its
    buckets instead of sorting in one task. The start time of the latest segment
    before a bucket comes from a per-(key, bucket) table, which has one row per
    bucket with events and so is bounded by the time span.
    """
    ev = events.withColumn("_bk", F.floor(F.col("_t") / window_ms)).withColumn(
        "_end", F.when(F.col("_kind") == 0, F.col("_t") + window_ms))
    # Each impression also leaves a marker at the start of the next bucket carrying
    # its window end, so the bucket window sees every impression still open.
    markers = (ev.where(F.col("_kind") == 0)
               .select(*keys, F.lit(-1).alias("_kind"), ((F.col("_bk") + 1) * window_ms).alias("_t"),
                       F.lit(None).cast("bigint").alias("display_id"),
                       F.lit(None).cast("bigint").alias("ad_id"),
                       F.lit(None).cast("bigint").alias("_n"), (F.col("_bk") + 1).alias("_bk"),
                       "_end"))
    w = (Window.partitionBy(*keys, "_bk").orderBy("_t", "_kind", "display_id", "ad_id"))
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_end = F.max("_end").over(before)
    tagged = (ev.unionByName(markers)
              .withColumn("_start", (F.col("_kind") >= 0)
                          & (prev_end.isNull() | (prev_end <= F.col("_t"))))
              .withColumn("_last", F.max(F.when(F.col("_start"), F.col("_t"))).over(upto))
              .where(F.col("_kind") >= 0))
    per_bucket = (tagged.groupBy(*keys, "_bk").agg(F.max("_last").alias("_bk_last"))
                  .withColumn("_prev_last", F.max("_bk_last").over(
                      Window.partitionBy(*keys).orderBy("_bk")
                      .rowsBetween(Window.unboundedPreceding, -1)))
                  .select(*keys, "_bk", "_prev_last"))
    return (tagged.join(per_bucket, [*keys, "_bk"])
            .withColumn("_seg", F.coalesce("_last", "_prev_last").cast("bigint"))
            .drop("_bk", "_end", "_start", "_last", "_prev_last"))


def flag_attributed(imps: DataFrame, matches: DataFrame, out: str = "attributed") -> DataFrame:
    """Mark the impressions a one-to-one match used."""
    m = matches.select("display_id", "ad_id").distinct().withColumn("_m", F.lit(True))
    return (imps.join(m, ["display_id", "ad_id"], "left")
            .withColumn(out, F.coalesce(F.col("_m"), F.lit(False))).drop("_m"))


def tiered_score(imps: DataFrame, stats: DataFrame, overall: DataFrame,
                 flag: str = "visited", reg: float = 10.0) -> DataFrame:
    """Four tiers, first match wins: flagged 1; clicked ad smoothed CTR; shown-only -shows;
    unseen gets the overall CTR (a one-row table, broadcast).
    """
    s = stats.select("ad_id", F.col("clicks").alias("_c"), F.col("shows").alias("_s"))
    g = overall.select(F.col("ctr").alias("_g"))
    j = imps.join(s, "ad_id", "left").crossJoin(F.broadcast(g))
    tier = (F.when(F.col(flag), F.lit("visited"))
            .when(F.col("_c") > 0, F.lit("ctr"))
            .when(F.col("_s") > 0, F.lit("never_clicked"))
            .otherwise(F.lit("unseen")))
    score = (F.when(F.col(flag), F.lit(1.0))
             .when(F.col("_c") > 0, F.col("_c") / (F.col("_s") + F.lit(float(reg))))
             .when(F.col("_s") > 0, -F.col("_s").cast("double"))
             .otherwise(F.col("_g")))
    return j.withColumn("tier", tier).withColumn("score", score.cast("double")).drop("_c", "_s", "_g")
