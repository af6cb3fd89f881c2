"""Event tables kept by day: updates rewrite only the days that they touch."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from compare import as_bag
from conftest import data_dir
from shoplens.operators.cleaning import silver_layer
from shoplens.plans import layers
from shoplens.plans.common import scoped_name, store
from shoplens.schema import EVENT_COLUMNS, EVENT_KEY, EVENT_SCHEMA
from shoplens.session import output_path
from shoplens.sources.store import DAY
from shoplens.streaming import jobs
from shoplens.streaming.batched import BatchedTable


def event(day: int, product: int, price: float, kind: str = "view") -> tuple:
    """A made-up event; day 0 stands for a missing time."""
    at = dt.datetime(2025, 10, day, 12) if day else None
    return (at, kind, product, 1, None, None, price, 7, None)


BATCH = [event(2, 2, 9.0), event(2, 50, 3.0), event(0, 0, 4.0), event(9, 9, 5.0)]
MERGED = [event(d, d, 9.0 if d == 2 else 1.0) for d in range(5)] + BATCH[1:]  # without a time nothing matches


def test_stopped_append_shows_nothing_and_repeats_once(spark):
    s = store(spark)
    s.start_loads(spark.range(3), "numbers")
    broken = spark.range(100, 104, 1, 4).select(F.when(F.col("id") < 103, F.col("id")).otherwise(F.raise_error(F.lit("stop"))).alias("id"))
    with pytest.raises(Exception, match="stop"):
        s.append(broken, "numbers", load="monday")
    assert s.read("numbers").count() == 3
    for _ in range(2):
        s.append(spark.range(100, 104), "numbers", load="monday")
        assert s.read("numbers").columns == ["id"]
        assert sorted(r.id for r in s.read("numbers").collect()) == [0, 1, 2, 100, 101, 102, 103]


def test_streamed_silver_is_shuffled_once(spark, tmp_path):
    silver = BatchedTable(spark, f"{tmp_path}/silver", EVENT_SCHEMA, by_day=True)

    def new_rows(batch_id: int, *events: tuple) -> DataFrame:
        rows = spark.createDataFrame(events, EVENT_SCHEMA).coalesce(1)
        arrived = rows.select("*", F.current_timestamp().alias("_arrived"), F.lit("a").alias("_file"), F.monotonically_increasing_id().alias("_row"))
        return jobs._new_silver_rows(arrived, silver, batch_id)

    first = new_rows(0, event(1, 1, 5.0, "view"), event(1, 1, 4.0, "cart"), event(0, 2, 3.0))
    silver.write(first, 0, gathered=True)
    second = new_rows(1, event(1, 1, 3.0, "buy"), event(0, 2, 2.0), event(1, 3, 2.0))
    for rows in (first, second):
        assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    silver.write(second, 1, gathered=True)
    assert as_bag(silver.read().collect()) == as_bag([event(1, 1, 5.0, "view"), event(0, 2, 3.0), event(1, 3, 2.0)])


def test_streamed_sales_count_the_first_row_of_each_key(spark, tmp_path):
    source = str(tmp_path / "clickstream.parquet")
    first = [event(1, 1, 2.0), event(1, 1, 7.0), event(2, 2, 3.0, "purchase"), event(3, 3, -1.0), event(0, 4, 5.0)]
    later = [event(1, 1, 8.0), event(1, 5, 0.5), event(0, 4, 6.0), event(4, 6, 1.0)]
    for rows in (first, later):
        spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        sales = jobs.stream_daily_sales(spark, str(tmp_path)).collect()
    day = [None, *(dt.date(2025, 10, d) for d in range(1, 5))]
    assert as_bag(sales) == as_bag([
        (day[1], "view", 2, 2.5), (day[2], "purchase", 1, 3.0), (None, "view", 1, 5.0), (day[4], "view", 1, 1.0)
    ])


def test_streamed_sales_store_only_what_they_count(spark, tmp_path):
    rows = [event(1, 1, 2.0), event(2, 2, 3.0)]
    spark.createDataFrame(rows, EVENT_SCHEMA).write.parquet(str(tmp_path / "clickstream.parquet"))
    assert jobs.stream_daily_sales(spark, str(tmp_path)).count() == 2
    kept = spark.read.parquet(output_path(spark, scoped_name("stream_daily_sales", str(tmp_path)), "silver"))
    assert {*kept.columns} == {*EVENT_KEY, "event_type", "price", "_batch", DAY}


def test_streamed_files_parse_like_stored_ones(spark):
    root = data_dir("odd")
    streamed = jobs.stream_ingest_event_files(spark, root)
    parsed = layers.parse_event_files(spark, root).select(*streamed.columns)
    assert as_bag(streamed.collect()) == as_bag(parsed.collect())


def test_sales_from_files_match_their_events(spark):
    root = data_dir("odd")
    events = layers.parse_event_files(spark, root).filter("valid")
    expected = layers.daily_sales(silver_layer(events.select(*EVENT_COLUMNS)))
    assert as_bag(layers.csv_to_gold_daily_sales(spark, root).collect()) == as_bag(expected.collect())
    assert expected.agg(F.sum("total_events")).first()[0] > 0
