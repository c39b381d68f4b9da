"""Streaming jobs equal their batch results across micro-batches and a restart."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickloom.plans import clicks
from clickloom.plans.audit import hourly_display_counts
from clickloom.sources.tables import ALL_TABLES
from clickloom.streaming import jobs
from tests.compare import spark_rows

PARTS = 4


def staged_root(src_root, streamed, upto):
    """A table folder whose streamed tables are directories of ``upto`` of PARTS files."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in ALL_TABLES:
        if t not in streamed:
            os.symlink(f"{src_root}/{t}.parquet", f"{root}/{t}.parquet")
    add_parts(src_root, root, streamed, 0, upto)
    return root


def add_parts(src_root, root, streamed, lo, hi):
    for t in streamed:
        table = pq.read_table(f"{src_root}/{t}.parquet")
        os.makedirs(f"{root}/{t}.parquet", exist_ok=True)
        step = -(-table.num_rows // PARTS)
        for i in range(lo, hi):
            pq.write_table(table.slice(i * step, step), f"{root}/{t}.parquet/part-{i:03d}.parquet")


def restartable(spark, src_root, streamed, job, **kw):
    root = staged_root(src_root, streamed, 2)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    job(spark, root, work=work, max_files_per_trigger=1, **kw)
    add_parts(src_root, root, streamed, 2, PARTS)
    return job(spark, root, work=work, max_files_per_trigger=1, **kw)


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_hourly_counts(spark, request, which):
    src = request.getfixturevalue(which)
    got = restartable(spark, src, ["display_events"], jobs.stream_hourly_display_counts)
    assert spark_rows(got)[1] == spark_rows(hourly_display_counts(spark, src))[1]


def test_ad_click_stats(spark, odd):
    got = restartable(spark, odd, ["clicks_train"], jobs.stream_ad_click_stats)
    want = clicks.ad_click_stats(spark, odd).withColumn(
        "ctr", F.col("clicks") / (F.col("shows") + 10.0))
    assert spark_rows(got.select(*want.columns))[1] == spark_rows(want)[1]


# The odd copy is shuffled in time, so its lateness bound must cover the whole span.
LATENESS = [("sf001", {}), ("odd", {"lateness": "20 days"})]


@pytest.mark.parametrize("which,kw", LATENESS)
def test_page_view_dedupe(spark, request, which, kw):
    src = request.getfixturevalue(which)
    got = restartable(spark, src, ["page_views"], jobs.stream_page_view_dedupe, **kw)
    want = spark.read.parquet(f"{src}/page_views.parquet").distinct()
    assert spark_rows(got)[1] == spark_rows(want)[1]


@pytest.mark.parametrize("which,kw", [("sf001", {}), ("odd", {}),
                                     ("odd", {"display_lateness": "20 days", "view_lateness": "20 days"})])
def test_hour_visit_pairs(spark, request, which, kw):
    odd = request.getfixturevalue(which)
    got = restartable(spark, odd, ["display_events", "page_views"], jobs.stream_hour_visit_pairs, **kw)
    d = spark.read.parquet(f"{odd}/display_events.parquet").alias("d")
    v = spark.read.parquet(f"{odd}/page_views.parquet").alias("v")
    want = d.join(v, (F.col("d.uuid") == F.col("v.uuid")) & (F.col("d.document_id") == F.col("v.document_id"))
                  & (F.col("v.timestamp") > F.col("d.timestamp"))
                  & (F.col("v.timestamp") < F.col("d.timestamp") + 3_600_000)).select(
        F.col("d.display_id").alias("display_id"), F.col("v.timestamp").alias("view_ts"))
    assert spark_rows(got)[1] == spark_rows(want)[1]


def test_online_ftrl_restart_equals_uninterrupted(spark, odd):
    once_root = staged_root(odd, ["clicks_train"], PARTS)
    once = jobs.online_ftrl_microbatches(spark, once_root, work=tempfile.mkdtemp(prefix="run-", dir="/tmp"),
                                         max_files_per_trigger=1)
    twice = restartable(spark, odd, ["clicks_train"], jobs.online_ftrl_microbatches)
    a = {r.idx: (r.z, r.n) for r in once.collect()}
    b = {r.idx: (r.z, r.n) for r in twice.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k] == pytest.approx(b[k], rel=1e-9, abs=1e-12)
