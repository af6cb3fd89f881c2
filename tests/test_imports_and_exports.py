"""CSV folders in and out, published names, bronze, and prices that are no numbers.

All events and lines are made up for the tests; some lines are broken on purpose.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import as_bag
from conftest import data_dir
from shoplens.operators.cleaning import silver_rejects
from shoplens.plans import layers, reports
from shoplens.plans.common import store
from shoplens.schema import EVENT_COLUMNS, EVENT_SCHEMA
from shoplens.sources.csv_lines import parse_event_lines
from shoplens.sources.sinks import publish_table
from shoplens.sources.tables import read_clickstream

HEADER = ",".join(EVENT_COLUMNS)
GOOD = "2025-10-03 14:22:{:02d} UTC,view,{},2,a.b,acme,12.50,7,s1"
FILES = {
    "events_1.csv": [HEADER, *(GOOD.format(i % 60, i) for i in range(200)), "", "  ", GOOD.format(1, 1), "broken"],
    "events_2.csv": [HEADER],
    "events_3.csv": [HEADER, '2025-10-03 14:22:01 UTC,view,1,2,a.b,"split', 'brand",1.00,7,s1', GOOD.format(5, 5)],
    "empty.csv": [],
}


@pytest.mark.parametrize("block_bytes", ["128m", "1k"])
def test_csv_folder_gives_the_rows_of_its_lines(spark, tmp_path, block_bytes):
    for name, lines in FILES.items():
        end = "" if name == "events_3.csv" else "\n"  # a last line without a line feed counts
        (tmp_path / name).write_text("\n".join(lines) + end if lines else "")
    rows = [(name, i + 1, line) for name, lines in FILES.items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    try:
        imported = layers.import_csv_folder(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert as_bag(imported.collect()) == as_bag(parse_event_lines(lines).collect())
    assert store(spark).read("imported_events").count() == 202
    bad = store(spark).read("imported_quarantine").select("file_name", "line_no")
    assert as_bag(bad.collect()) == as_bag([("events_1.csv", 205), ("events_3.csv", 2), ("events_3.csv", 3)])


def test_export_replaces_the_folder(spark, tmp_path):
    root, path = data_dir("sf0.001"), str(tmp_path / "report")
    layers.export_results(spark, root, path, k=9)
    again = layers.export_results(spark, root, path, k=2)
    assert as_bag(again.collect()) == as_bag(reports.top_brands(spark, root, k=2).collect())
    written = spark.read.option("header", True).csv(path)
    assert written.count() == 2 and written.columns == ["brand", "count"]


def test_name_stays_while_a_table_is_published_again(spark, monkeypatch):
    s = store(spark)
    paths = [s.replace(spark.range(n).withColumns({"x": F.lit(1)} if n == 3 else {}), "shown") for n in (2, 3, 1)]
    publish_table(spark, "shown_numbers", paths[0])
    statements = []
    run = type(spark).sql
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *a, **k: statements.append(text) or run(self, text, *a, **k))
    publish_table(spark, "shown_numbers", paths[1])
    assert spark.table("shown_numbers").columns == ["id", "x"] and spark.table("shown_numbers").count() == 3
    assert not any(text.startswith("DROP") for text in statements)
    publish_table(spark, "shown_numbers", paths[2])
    assert spark.table("shown_numbers").columns == ["id"] and spark.table("shown_numbers").count() == 1
    spark.sql("DROP TABLE shown_numbers")


def test_bronze_keeps_all_rows_with_one_time(spark):
    root = data_dir("odd")
    bronze = layers.ingest_bronze(spark, root)
    assert bronze.select("ingestion_time").distinct().count() == 1
    assert as_bag(bronze.drop("ingestion_time").collect()) == as_bag(read_clickstream(spark, root).collect())


def test_price_that_is_no_number_is_rejected(spark, tmp_path):
    at = dt.datetime(2025, 10, 1)
    rows = [(at, "purchase", i, 1, "a", "x", price, 7, None) for i, price in enumerate([2.5, float("nan"), float("inf")])]
    events = spark.createDataFrame(rows, EVENT_SCHEMA)
    events.write.parquet(str(tmp_path / "clickstream.parquet"))
    sales = layers.build_gold_daily_sales(spark, str(tmp_path)).collect()
    assert [(r.total_events, r.total_revenue) for r in sales] == [(2, 2.5)]
    rejected = silver_rejects(events.withColumn("row", F.col("product_id")), ["row"]).collect()
    assert [(r.product_id, r.reason) for r in rejected] == [(1, "bad_price")]
    assert reports.running_revenue(spark, str(tmp_path)).count() == 3


def test_file_drops_leave_the_shop_layers_alone(spark):
    root = data_dir("sf0.001")
    layers.refresh_layers(spark, root).collect()
    before = {t: store(spark).path(t) for t in layers.LAYER_TABLES.values()}
    layers.csv_to_gold_daily_sales(spark, root)
    assert {t: store(spark).path(t) for t in layers.LAYER_TABLES.values()} == before


# -- stored load histories -------------------------------------------------------------------
def plan_of(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()
