"""Physical plan shapes the jobs rely on for scale: pruning, pushdown, map-side limits."""

from __future__ import annotations

from pyspark.sql import functions as F
from conftest import data_dir
from shoplens.plans import layers, reports


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_limits_each_key_before_the_shuffle(spark):
    plan = executed_plan(reports.purchase_events(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_top_k_avoids_a_global_sort(spark):
    plan = executed_plan(reports.top_products(spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan


def test_type_filter_prunes_partitions(spark):
    root = data_dir("sf0.01")
    layers.partitioned_silver(spark, root)
    df = layers.read_partitioned_silver(spark, root).filter(F.col("event_type") == "purchase")
    plan = executed_plan(df)
    assert "PartitionFilters: [isnotnull(event_type" in plan


def test_session_funnel_has_no_window_over_a_session(spark):
    plan = executed_plan(reports.sessionized_funnel(spark, data_dir("odd")))
    assert "windowspecdefinition(user_id" in plan  # one row per event key
    assert "windowspecdefinition(user_session" not in plan


def test_product_joins_do_not_sort_the_events(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a large catalogue
    try:
        plans = [executed_plan(job(spark, data_dir("odd"))) for job in (reports.events_with_products_inner, reports.events_with_products_left)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert all("ShuffledHashJoin" in plan and "Sort" not in plan for plan in plans)
