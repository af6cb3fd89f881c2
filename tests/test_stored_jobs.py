"""Jobs that store tables: streamed batches, history times, published names, exact values.

The small tables of events and reviews are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from compare import as_bag
from conftest import data_dir
from shoplens.plans import layers, modeling
from shoplens.plans.common import store
from shoplens.schema import EVENT_SCHEMA
from shoplens.sources.sinks import publish_table, read_csv, write_csv


def test_view_follows_gold_and_silver_keeps_ingestion_time(spark):
    layers.revenue_view(spark, data_dir("sf0.001"), min_revenue=0)
    layers.refresh_layers(spark, data_dir("sf0.01")).collect()
    seen = spark.table("gold.revenue_view").agg(F.sum("total_revenue")).first()[0]
    stored = store(spark).read(layers.GOLD).where("total_revenue > 0").agg(F.sum("total_revenue")).first()[0]
    assert seen == pytest.approx(stored)
    assert store(spark).read(layers.SILVER).where("ingestion_time is null").count() == 0


def test_managed_table_is_not_replaced(spark):
    spark.range(3).write.mode("overwrite").saveAsTable("kept_numbers")
    with pytest.raises(ValueError, match="managed"):
        publish_table(spark, "kept_numbers", "/nowhere")
    assert spark.table("kept_numbers").count() == 3
    spark.sql("DROP TABLE kept_numbers")


def test_csv_keeps_spaces_empty_and_null(spark, tmp_path):
    rows = [(" acme ", 1), ("", 2), (None, 3), ('a "b", c', 4)]
    report = spark.createDataFrame(rows, "brand string, events long")
    write_csv(report, str(tmp_path / "out"))
    assert as_bag(read_csv(spark, str(tmp_path / "out"), report.schema).collect()) == as_bag(rows)


def test_empty_event_type_survives_partitioning(spark, tmp_path):
    at = dt.datetime(2025, 10, 1)
    rows = [(at, kind, i, 1, None, None, 2.0, 7, None) for i, kind in enumerate(["", None, "purchase"])]
    spark.createDataFrame(rows, EVENT_SCHEMA).write.parquet(str(tmp_path / "clickstream.parquet"))
    silver = layers.partitioned_silver(spark, str(tmp_path))
    assert {r.product_id: r.event_type for r in silver.collect()} == {0: "", 1: None, 2: "purchase"}
    bought = silver.where("event_type = 'purchase'")
    assert [r.product_id for r in bought.collect()] == [2]
    plan = bought._jdf.queryExecution().executedPlan().toString()
    filters = [part.split("]")[0] for part in plan.split("PartitionFilters: [")[1:]]
    assert len(filters) == 1 and "= purchase" in filters[0]


def test_runs_record_the_times_of_their_fit(spark):
    runs = modeling.record_model_runs(spark, data_dir("sf0.001"))
    given = spark.read.parquet(data_dir("sf0.001") + "/model_runs.parquet").select("run_id")
    new = runs.join(given, "run_id", "left_anti").orderBy("start_time").collect()
    assert len(new) == 3
    assert all(r.start_time < r.end_time for r in new)
    assert all(a.end_time <= b.start_time for a, b in zip(new, new[1:]))
