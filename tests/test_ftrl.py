"""FTRL-Proximal trainers against the recurrence written out one index occurrence at a time."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
import tempfile

import pytest
from pyspark.sql import functions as F
from clickloom.plans import click_model


def rows_df(spark, rows):
    data = [(i // 3, i % 3, t, list(idx), float(y), 1) for i, (t, idx, y) in enumerate(rows)]
    df = spark.createDataFrame(data, "display_id long, ad_id long, _t long, indices array<int>, _y double, _m long")
    return df


def state_dict(df):
    return {r.idx: (r.z, r.n) for r in df.collect()}


def random_rows(seed, n=60):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        idx = [0] + [rng.randrange(1, 12) for _ in range(rng.randint(1, 5))]
        out.append((i * 10, idx, float(rng.random() < 0.3)))
    return out


def test_training_files_read_by_name_are_in_order(spark, odd, tmp_path):
    lines = click_model.time_ordered_training_files(spark, odd, str(tmp_path)).orderBy("seq").collect()
    files = sorted((tmp_path / "lines").glob("part-*"))
    assert [line for file in files for line in file.read_text().splitlines()] == [r.line for r in lines]
    assert [r.seq for r in lines] == list(range(len(lines)))


def test_counts_and_users_of_impressions_share_a_shuffle(spark, tmp_path):
    tables = {
        "clicks_train": ([(1, 1, 1), (1, 1, 0), (2, 1, 0)], "display_id long, ad_id long, clicked int"),
        "clicks_test": ([(2, 1)], "display_id long, ad_id long"),
        "promoted_content": ([(1, 10, 5, 6)], "ad_id long, document_id long, campaign_id long, advertiser_id long"),
        "display_events": ([(1, "a", 30, "1", "US>CA>803", 5), (2, "b", 30, "2", None, 6)],
                           "display_id long, uuid string, document_id long, platform string, geo_location string, timestamp long"),
        "documents_meta": ([(10, 3, 4)], "document_id long, source_id long, publisher_id long"),
        "documents_topics": ([(10, 7, 0.9)], "document_id long, topic_id long, confidence_level double"),
        "documents_categories": ([(10, 9, 0.8)], "document_id long, category_id long, confidence_level double"),
        "page_views": ([("a", 10)], "uuid string, document_id long")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        state = click_model.ftrl_batch_update(spark, str(tmp_path))
        plan = state._jdf.queryExecution().executedPlan().toString()
        # The bias meets three rows, each with a probability of one half and one of them clicked.
        assert state_dict(state)[0] == pytest.approx((0.5, 0.75))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert re.search(r"hashpartitioning\(display_id#\d+L?, \d+", plan)
    assert not re.search(r"hashpartitioning\(display_id#\d+L?, ad_id", plan)
