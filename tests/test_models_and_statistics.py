"""Statistics against numpy, and models against the laws that their results must obey."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import as_bag
from conftest import data_dir
from shoplens.plans import modeling, reports
from shoplens.plans.common import gold_from_source, silver_from_source, store
from shoplens.schema import EVENT_SCHEMA


@pytest.fixture(scope="module")
def silver(spark):
    columns = silver_from_source(spark, data_dir("odd")).select(
        "price", "event_type", F.dayofweek("event_time").alias("day")
    )
    return columns.toPandas()


def test_price_statistics(spark, silver):
    row = reports.price_summary(spark, data_dir("odd")).first()
    price = silver["price"].to_numpy()
    expected = (len(price), price.mean(), price.std(ddof=1), price.min(), price.max())
    assert row[1:] == pytest.approx(expected)
    bought = (silver["event_type"] == "purchase").to_numpy(float)
    found = reports.price_purchase_correlation(spark, data_dir("odd")).first()[0]
    assert found == pytest.approx(np.corrcoef(price, bought)[0, 1])


def test_weekend_independence(spark, silver):
    timed = silver.dropna(subset=["day", "event_type"])
    table = timed.groupby([timed["day"].isin([1, 7]), "event_type"]).size().unstack(fill_value=0).to_numpy(float)
    expected = table.sum(1, keepdims=True) * table.sum(0, keepdims=True) / table.sum()
    row = reports.weekend_independence_test(spark, data_dir("odd")).first()
    assert row.chi2 == pytest.approx(((table - expected) ** 2 / expected).sum())
    assert row.dof == (table.shape[0] - 1) * (table.shape[1] - 1) and 0 <= row.p_value <= 1


def test_weekend_flag_comparison_is_exact_least_squares(spark):
    rows = modeling.price_rows(spark, data_dir("odd")).toPandas()
    train, test = rows[rows["split"] == "train"], rows[rows["split"] == "test"]
    for row in modeling.weekend_feature_comparison(spark, data_dir("odd")).collect():
        names = row.features.split(", ")
        x, y = (np.column_stack([part[names], np.ones(len(part))]).astype(float) for part in (train, test))
        weights = np.linalg.lstsq(x, train["price"].to_numpy(), rcond=None)[0]
        assert row.rmse == pytest.approx(np.sqrt(np.mean((test["price"] - y @ weights) ** 2)), rel=1e-6)


def test_best_recorded_revenue_model_scores_all_sales(spark):
    root = data_dir("odd")
    scored = modeling.select_revenue_model(spark, root)
    gold = gold_from_source(spark, root)
    assert as_bag(scored.select(*gold.columns).collect()) == as_bag(gold.collect())
    assert scored.schema["total_events"].dataType == gold.schema["total_events"].dataType
    winner = scored.select("run_id", "model").distinct().collect()
    assert len(winner) == 1
    newest = modeling.run_leaderboard(spark, root, recorded=True).join(
        store(spark).read(modeling.runs_table(spark, root)).orderBy(F.desc("start_time")).limit(3), "run_id", "left_semi"
    ).collect()
    assert {r.model for r in newest} == set(modeling.REVENUE_MODELS)
    best = min(newest, key=lambda r: r.rmse)
    assert (winner[0].run_id, winner[0].model) == (best.run_id, best.model)
    values = scored.groupBy("total_events").agg(F.count_distinct("prediction").alias("n")).agg(F.max("n")).first()[0]
    assert values == 1


# -- revenue models --------------------------------------------------------------------------
def test_revenue_trees_find_a_step(spark, tmp_path):
    """Made-up days of 1 to 40 events earn 1 a day up to 20 events, and 100 beyond."""
    start = dt.datetime(2025, 1, 1)
    rows = []
    for day in range(400):
        events = day % 40 + 1
        prices = [round((1 if events <= 20 else 100) - 0.01 * (events - 1), 2)] + [0.01] * (events - 1)
        at = start + dt.timedelta(days=day)
        rows += [(at + dt.timedelta(seconds=i), "view", i, 1, None, None, p, 7, None) for i, p in enumerate(prices)]
    spark.createDataFrame(rows, EVENT_SCHEMA).write.parquet(str(tmp_path / "clickstream.parquet"))
    for job, most in ((modeling.revenue_decision_tree, 1e-6), (modeling.revenue_random_forest, 10)):
        scored = job(spark, str(tmp_path)).collect()
        assert len(scored) > 40
        assert all(r.total_revenue == (1 if r.total_events <= 20 else 100) for r in scored)
        assert all(abs(r.prediction - r.total_revenue) <= most for r in scored)
