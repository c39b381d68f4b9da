"""Held-out quality of the three models against simple baselines."""

from __future__ import annotations

from pyspark.sql import Observation
from pyspark.sql import functions as F

from clickloom.plans import activities, click_model, search


def test_activity_model_auc(spark, sf001):
    # An observation leaves its listener in the session, which must not reach the scoring tasks.
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("rows")).count()
    assert seen.get == {"rows": 3}
    r = activities.activity_outcome_holdout_auc(spark, sf001).first()
    assert r.rows > 0 and r.auc >= 0.8


def test_search_forest_beats_mean(spark, sf001):
    r = search.search_relevance_holdout_rmse(spark, sf001, num_trees=60).first()
    assert r.rows > 0 and r.rmse < r.mean_rmse


def test_click_model_beats_baselines(spark, sf001):
    r = click_model.click_model_holdout_report(spark, sf001, rounds=3).first()
    assert r.logloss < r.constant_logloss
    assert r.mrr > r.ad_id_order_mrr


def test_outputs_cover_test_rows(spark, sf001):
    preds = activities.activity_outcome_model(spark, sf001)
    assert preds.where("outcome < 0 or outcome > 1").count() == 0
    n_test = (spark.read.parquet(f"{sf001}/activities.parquet").where("outcome is null")
              .select("activity_id").distinct().count())
    assert preds.count() == n_test
    rel = search.search_relevance_model(spark, sf001, num_trees=30)
    assert rel.where("relevance < 1 or relevance > 3").count() == 0
