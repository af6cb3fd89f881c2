"""Laws of the jobs whose output is not fixed: error bounds, round trips, restarts."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from shoplens.plans import layers, modeling, reports
from shoplens.plans.common import silver_from_source
from shoplens.streaming import jobs as streaming

ROOT_SCALE = "sf0.01"


@pytest.fixture(scope="module")
def root():
    return data_dir(ROOT_SCALE)


def test_approx_distinct_users_within_five_percent(spark, root):
    approx = {r.event_date: r.distinct_users for r in reports.approx_distinct_users_daily(spark, root).collect()}
    exact_df = (
        spark.read.parquet(f"{root}/clickstream.parquet")
        .filter(F.col("event_time").isNotNull())
        .groupBy(F.to_date(F.col("event_time")).alias("d"))
        .agg(F.countDistinct("user_id").alias("n"))
    )
    exact = {r.d: r.n for r in exact_df.collect()}
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, root):
    silver = silver_from_source(spark, root)
    prices = {}
    for r in silver.select("category_code", "price").collect():
        prices.setdefault(r.category_code, []).append(r.price)
    for r in reports.approx_price_quantiles(spark, root).collect():
        values = sorted(prices[r.category_code])
        n = len(values)
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (r.category_code, q, got)
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters_exact_enough(spark, root):
    views = (
        spark.read.parquet(f"{root}/clickstream.parquet")
        .filter((F.col("event_type") == "view") & F.col("product_id").isNotNull())
    )
    total = views.count()
    exact = {r.product_id: r["count"] for r in views.groupBy("product_id").count().collect()}
    got = {r.product_id: r.views for r in reports.approx_top_products(spark, root).collect()}
    for pid, n in exact.items():
        if n > 0.01 * total:
            assert pid in got
        if n < 0.01 * total - 0.001 * total:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - exact[pid]) <= 0.001 * total


def test_linear_regression_is_exact_least_squares(spark, root):
    result = modeling.price_linear_regression(spark, root).collect()[0]
    rows = modeling.price_rows(spark, root).filter(F.col("split") == "train").collect()
    x = np.array([[1.0, r.hour, r.day_of_week] for r in rows])
    y = np.array([r.price for r in rows])
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert result.n_train == len(rows)
    assert result.intercept == pytest.approx(coef[0], rel=1e-6, abs=1e-6)
    assert result.coef_hour == pytest.approx(coef[1], rel=1e-6, abs=1e-6)
    assert result.coef_day_of_week == pytest.approx(coef[2], rel=1e-6, abs=1e-6)


def test_saved_forest_scores_like_fitted_one(spark, root):
    scored = modeling.revenue_forest_saved_model(spark, root).collect()
    train = modeling.revenue_rows(spark, root).filter(F.col("split") == "train").collect()
    lo, hi = min(r.total_revenue for r in train), max(r.total_revenue for r in train)
    by_events = {}
    for r in scored:
        assert lo - 1e-9 <= r.prediction <= hi + 1e-9
        by_events.setdefault(r.total_events, set()).add(r.prediction)
    assert all(len(p) == 1 for p in by_events.values())


def test_model_comparison_rows(spark, root):
    rows = {r.model: r for r in modeling.revenue_model_comparison(spark, root).collect()}
    assert set(rows) == {"LinearRegression", "DecisionTree", "RandomForest"}
    assert all(r.rmse >= 0 for r in rows.values())


def test_refresh_rejects_unknown_layer_first(spark, root):
    with pytest.raises(ValueError):
        layers.refresh_layers(spark, root, ["bronze", "platinum"])


def test_stream_silver_resumes_after_stop(spark, root):
    # Split clickstream into several files to stand in for arriving drops.
    folder = tempfile.mkdtemp(prefix="arrivals-")
    table = pq.read_table(f"{root}/clickstream.parquet")
    step = math.ceil(table.num_rows / 4)
    for i in range(4):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    with pytest.raises(Exception):
        streaming.stream_build_silver(
            spark, folder, source=folder, max_files_per_trigger=1, stop_after_batch=1
        )
    resumed = streaming.stream_build_silver(spark, folder, source=folder, max_files_per_trigger=1)
    keys = ["user_id", "event_time", "product_id"]
    batch = silver_from_source(spark, root).select(*keys)
    assert resumed.count() == batch.count()
    assert resumed.select(*keys).exceptAll(batch).count() == 0
