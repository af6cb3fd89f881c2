"""Forecasts and propensities obey the laws that make them useful."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from conftest import data_dir
from shoplens.operators import outlook as ops
from shoplens.plans import outlook
from shoplens.plans.common import store
from shoplens.plans.modeling import runs_table
from shoplens.schema import EVENT_SCHEMA, MODEL_RUNS_SCHEMA

START = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)


def newest_metrics(spark, root, experiment):
    runs = store(spark).read(runs_table(spark, root)).where(F.col("experiment_name") == experiment)
    return {m["key"]: m["value"] for m in runs.orderBy(F.desc("start_time")).first().metrics}


def write_shop(spark, folder, events):
    """A made-up clickstream of (hours after the start, type, product, user)."""
    rows = [(START + dt.timedelta(hours=h), kind, product, 1, None, None, 5.0, user, None) for h, kind, product, user in events]
    spark.createDataFrame(rows, EVENT_SCHEMA).write.parquet(str(folder / "clickstream.parquet"))
    spark.createDataFrame([], MODEL_RUNS_SCHEMA).write.parquet(str(folder / "model_runs.parquet"))
    return str(folder)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_matches_reference_sql(spark, scale):
    root = data_dir(scale)
    assert_same_rows(outlook.forecast_demand(spark, root), root, outlook.FORECAST_DEMAND_SQL)


def test_weekly_pattern_is_forecast_exactly_and_recorded(spark, tmp_path):
    pattern = [3, 0, 0, 1, 0, 12, 7]
    sales = [(24 * day + k / 60, "purchase", 1, k) for day in range(56) for k in range(pattern[day % 7])]
    root = write_shop(spark, tmp_path, [*sales, (24 * 55, "view", 2, 1), (0, "purchase", 3, 1), (24 * 40, "purchase", 4, 1)])
    found = {(r.product_id, (r.forecast_date - START.date()).days): r.forecast_units for r in outlook.forecast_demand(spark, root).collect()}
    assert {k: v for k, v in found.items() if k[0] == 1} == {(1, 56 + d): pattern[d] for d in range(7)}
    assert {p for p, _ in found} == {1, 3, 4}  # product 2 was never sold
    assert found[3, 57] == 0 and found[4, 57] == pytest.approx(1 / 28)
    metrics = newest_metrics(spark, root, outlook.DEMAND_EXPERIMENT)
    assert metrics["wape"] < 0.05


def test_forecast_of_an_empty_shop(spark):
    units = ops.daily_units(spark.createDataFrame([], EVENT_SCHEMA))
    assert ops.forecast_units(units, None, None).collect() == []


def test_buyers_score_above_others_and_later_events_change_nothing(spark, tmp_path):
    rng = np.random.default_rng(5)
    keen = rng.random(600) < 0.3
    events = []
    for user in range(600):
        for day in range(42):
            if rng.random() < (0.5 if keen[user] else 0.1):
                bought = rng.random() < (0.3 if keen[user] else 0.05)
                events.append((24 * day + float(rng.random()), "purchase" if bought else "view", 1, user))
    events.append((24 * 42.0, "view", 1, 0))
    cutoff = START + dt.timedelta(days=35)
    (tmp_path / "all").mkdir(), (tmp_path / "early").mkdir()
    root = write_shop(spark, tmp_path / "all", events)
    rows = {r.user_id: r for r in outlook.purchase_propensity(spark, root).collect()}
    metrics = newest_metrics(spark, root, outlook.PROPENSITY_EXPERIMENT)
    assert metrics["auc"] >= 0.65 and 0.5 < metrics["mean_score"] / metrics["share_bought"] < 1.5
    bought = {u for h, kind, _, u in events if kind == "purchase" and 24 * 35 < h <= 24 * 42}
    assert {u for u, r in rows.items() if r.bought} == bought & set(rows)

    early = write_shop(spark, tmp_path / "early", [e for e in events if e[0] <= 24 * 35])
    again = outlook.purchase_propensity(spark, early, cutoff=cutoff).collect()
    assert {r.user_id for r in again} == set(rows) and not any(r.bought for r in again)
    assert all(r.score == pytest.approx(rows[r.user_id].score, abs=1e-6) for r in again)


def test_without_buyers_all_shoppers_score_alike(spark, tmp_path):
    root = write_shop(spark, tmp_path, [(h, "view", 1, h % 5) for h in range(0, 500, 7)])
    rows = outlook.purchase_propensity(spark, root).collect()
    assert len(rows) == 5 and len({r.score for r in rows}) == 1 and 0 < rows[0].score < 0.5
