"""Seeded splits and samples: exact sizes, whole groups, independence from partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F
from clickloom.plans import audit


def test_holdout_is_exact_whole_and_stable(spark, sf001):
    a = audit.display_holdout_split(spark, sf001, seed=3)
    per = a.groupBy("display_id").agg(F.countDistinct("split").alias("k"), F.first("split").alias("s"))
    assert per.where("k > 1").count() == 0
    n = per.count()
    valid = {r.display_id for r in per.where("s = 'valid'").collect()}
    assert len(valid) == n // 10
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = audit.display_holdout_split(spark, sf001, seed=3)
        again = {r.display_id for r in b.where("split = 'valid'").select("display_id").distinct().collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert again == valid
    other = {r.display_id for r in audit.display_holdout_split(spark, sf001, seed=4)
             .where("split = 'valid'").select("display_id").distinct().collect()}
    assert other != valid


def test_bootstrap_draw_count(spark, sf001):
    s = audit.bootstrap_display_sample(spark, sf001, seed=9)
    n = spark.read.parquet(f"{sf001}/clicks_train.parquet").select("display_id").distinct().count()
    rows = s.collect()
    assert sum(r.draws for r in rows) == n // 5
    assert len({r.display_id for r in rows}) == len(rows)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, audit.bootstrap_display_sample(spark, sf001, seed=9).collect()))
