"""Approximate audits within their error bounds; ingestion reruns; CSV edge cases."""

from __future__ import annotations

import tempfile

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickloom.plans import audit, ingest


def test_approx_document_visitors_bounds(spark, sf001):
    got = {r.document_id: r.visitors for r in audit.approx_document_visitors(spark, sf001).collect()}
    pv = pd.read_parquet(f"{sf001}/page_views.parquet")
    exact = pv.groupby("document_id")["uuid"].nunique().to_dict()
    assert got.keys() == exact.keys()
    errs = [abs(got[d] - n) for d, n in exact.items()]
    within = sum(e <= max(2, 0.06 * exact[d]) for e, d in zip(errs, exact))
    assert within >= 0.99 * len(exact)
    assert all(e <= max(5, 0.2 * exact[d]) for e, d in zip(errs, exact))


def test_approx_split_overlap_bounds(spark, sf001):
    got = {(r.entity, r.region): r["count"] for r in audit.approx_split_overlap(spark, sf001).collect()}
    exact = {(r.entity, r.region): r["count"] for r in audit.split_overlap_report(spark, sf001).collect()}
    for entity in ("ads", "users"):
        union = sum(v for (e, _), v in exact.items() if e == entity)
        for region in ("train", "test", "train&test"):
            assert abs(got[(entity, region)] - exact[(entity, region)]) <= 0.05 * union


def test_approx_top_documents(spark, sf001):
    rows = audit.approx_top_documents(spark, sf001).collect()
    pv = pd.read_parquet(f"{sf001}/page_views.parquet")
    exact = pv.groupby("document_id").size().sort_values(ascending=False)
    assert len(rows) == min(100, len(exact))
    assert [r["rank"] for r in sorted(rows, key=lambda r: r["rank"])] == list(range(1, len(rows) + 1))
    kth = exact.iloc[len(rows) - 1]
    must = set(exact[exact > kth + 0.002 * len(pv)].index)
    assert must <= {r.document_id for r in rows}
    assert all(abs(r.views - exact[r.document_id]) <= 0.001 * len(pv) for r in rows)


def test_dedupe_page_views_rerun(spark, odd):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/views"
    first = ingest.dedupe_page_views(spark, odd, output=out).count()
    again = ingest.dedupe_page_views(spark, odd, output=out).count()
    distinct = spark.read.parquet(f"{odd}/page_views.parquet").distinct().count()
    assert first == again == distinct


def test_incremental_stats_skip_merged_days(spark, odd):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/stats"
    a = {r.ad_id: tuple(r) for r in ingest.incremental_ad_stats_upsert(spark, odd, output=out).collect()}
    daily = spark.read.parquet(f"{out}/daily")
    assert ingest.merge_day(spark, out, daily, 3) is False
    b = {r.ad_id: tuple(r) for r in ingest.incremental_ad_stats_upsert(spark, odd, output=out).collect()}
    assert a == b


def test_load_click_tables_quarantine(spark, odd):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/load"
    rep = {r.table: r for r in ingest.load_click_tables(spark, odd, output=out).collect()}
    for name, r in rep.items():
        assert r.rows_read == r.rows_kept + r.rows_rejected
        q = spark.read.parquet(f"{out}/quarantine/{name}")
        assert q.count() == r.rows_rejected
        if r.rows_rejected:
            assert q.where(F.col("reason") == "").count() == 0


def test_csv_import_sets_bad_lines_aside(spark, tmp_path):
    # Invented export with deliberately broken lines.
    (tmp_path / "in" / "promoted_content").mkdir(parents=True)
    (tmp_path / "in" / "promoted_content" / "a.csv").write_text(
        "ad_id,document_id,campaign_id,advertiser_id\n1,2,,4\n1,2,,4\n5,6\n7,8,9,10,11\n1,two,3,4\n2,3,4,5\n")
    out = str(tmp_path / "out")
    report = ingest.import_csv_tables(spark, str(tmp_path / "in"), out, ["promoted_content"])
    assert {tuple(r) for r in report.collect()} == {
        ("promoted_content", "ad_id", 3, 3, 0, 2), ("promoted_content", "document_id", 3, 3, 0, 2),
        ("promoted_content", "campaign_id", 3, 3, 2, 1), ("promoted_content", "advertiser_id", 3, 3, 0, 2)}
    loaded = spark.read.parquet(f"{out}/tables/promoted_content")
    assert loaded.dtypes == [(c, "bigint") for c in loaded.columns]
    bad = spark.read.parquet(f"{out}/quarantine/promoted_content").collect()
    assert {(r.table, r.line) for r in bad} == {("promoted_content", x) for x in ("5,6", "7,8,9,10,11", "1,two,3,4")}
