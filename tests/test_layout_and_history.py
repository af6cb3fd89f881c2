"""Clustering, stored load histories, recorded runs and restated sales keep their promises."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import as_bag
from conftest import data_dir
from shoplens.operators.cleaning import silver_rejects
from shoplens.plans import layers, modeling, reports
from shoplens.plans.common import store
from shoplens.schema import EVENT_SCHEMA
from shoplens.sources.tables import read_clickstream


def small_shop(spark, root: str) -> None:
    """Fifty events and one update, made up for the tests."""
    at = dt.datetime(2025, 10, 2)
    events = [(at, "view", p, 1, None, None, 1.0, 7, None) for p in range(50)]
    spark.createDataFrame(events, EVENT_SCHEMA).write.parquet(f"{root}/clickstream.parquet")
    update = spark.createDataFrame([(at, "view", 3, 1, None, None, 9.0, 7, None)], EVENT_SCHEMA)
    stamps = [F.lit(1).alias("update_id"), F.lit(1).alias("batch_id"), F.lit(at).alias("batch_time")]
    update.select("*", *stamps).write.parquet(f"{root}/event_updates.parquet")
    spark.read.parquet(f"{data_dir('odd')}/event_loads.parquet").write.parquet(f"{root}/event_loads.parquet")


def test_funnel_reads_events_once_and_carts_once(spark):
    plan = reports.sessionized_funnel(spark, data_dir("odd"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 2
    assert "LessThanOrEqual(event_type,cart)" in plan


def test_recorded_runs_reach_the_leaderboard(spark):
    root = data_dir("odd")
    modeling.revenue_model_comparison(spark, root).collect()
    given = modeling.run_leaderboard(spark, root)
    board = modeling.run_leaderboard(spark, root, recorded=True)
    new = board.join(given, "run_id", "left_anti")
    assert new.count() >= 3
    rows = [r for r in board.collect() if r.rmse is not None]
    best = modeling.best_model(spark, root, recorded=True).first()
    assert best == rows[0] and best.rmse == min(r.rmse for r in rows)


def test_saved_model_scores_every_timed_event(spark):
    root = data_dir("odd")
    scored = modeling.score_with_saved_model(spark, root)
    silver = layers.silver_layer(read_clickstream(spark, root)).filter("event_time is not null")
    keys = ["user_id", "event_time", "product_id"]
    assert as_bag(scored.select(*keys).collect()) == as_bag(silver.select(*keys).collect())
    again = modeling.score_with_saved_model(spark, root)
    assert as_bag(again.collect()) == as_bag(scored.collect())


def test_rejects_shuffle_whole_rows_once(spark):
    raw = spark.read.parquet(f"{data_dir('odd')}/clickstream.parquet").select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    old = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        plan = silver_rejects(raw, ["_file", "_row"])._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert "ReusedExchange" in plan
