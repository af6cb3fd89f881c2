"""Edge cases on small tables built here, plus laws the jobs must keep."""

from __future__ import annotations

import datetime as dt

import pytest

from shoplens.functions.kernels import chi2_upper_tail
from shoplens.operators import reports
from shoplens.operators.cleaning import silver_layer
from shoplens.operators.layers import daily_sales
from shoplens.schema import EVENT_SCHEMA
from shoplens.sources.csv_lines import parse_event_lines

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


# Small made-up event table: (id, time, type, product, category, brand, price, user).
EVENTS = [
    (1, "2024-01-05 10:00:00", "view", 1, "a", "x", 10.00, 1),
    (2, "2024-01-05 10:00:00", "cart", 1, "a", "x", 10.00, 1),
    (3, "2024-01-05 10:05:00", "purchase", 1, "a", "x", 10.00, 1),
    (4, "2024-01-05 10:05:00", "purchase", 2, "a", "x", 20.01, 2),
    (5, "2024-01-06 09:00:00", "purchase", 2, "b", None, 20.00, 2),
    (6, "2024-01-07 23:59:59", "view", 3, None, "y", 100.00, 3),
    (7, "2024-01-08 00:00:00", "view", 3, None, "y", 0.00, 3),
    (8, "2024-01-08 01:00:00", "view", None, "a", "y", 5.00, 3),
    (9, "2024-01-08 02:00:00", "view", 3, "a", "y", 5.00, None),
    (10, "2024-01-20 12:00:00", "view", 4, "a", "z", 1000.00, 1),
]


@pytest.fixture(scope="module")
def events(spark):
    rows = [
        (ts(t), ty, p, None, c, b, pr, u, f"s{i}")
        for i, t, ty, p, c, b, pr, u in EVENTS
    ]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_silver_keeps_smallest_type_per_key(events):
    kept = {(r.user_id, r.event_type, r.price) for r in silver_layer(events).collect()}
    assert kept == {
        (1, "cart", 10.0), (1, "purchase", 10.0), (2, "purchase", 20.01),
        (2, "purchase", 20.0), (3, "view", 100.0), (1, "view", 1000.0),
    }


def test_silver_is_idempotent(events):
    once = silver_layer(events)
    twice = silver_layer(once)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_moving_average_rounds_half_cent_up(events):
    gold = daily_sales(silver_layer(events))
    trend = reports.revenue_moving_average(reports.daily_revenue(gold)).collect()
    assert [(r.revenue, r.revenue_7_day_ma) for r in trend] == [
        (40.01, 40.01), (20.0, 30.01), (100.0, 53.34), (1000.0, 290.0),
    ]


def test_customer_tiers_half_cent(events):
    tiers = reports.customer_tiers(silver_layer(events)).collect()
    assert [(r.customer_tier, r.customers, r.avg_lifetime_value) for r in tiers] == [
        ("Regular", 2, 25.01)
    ]


def test_funnel_orders_null_rates_last(events):
    funnel = reports.conversion_funnel(silver_layer(events)).collect()
    assert [(r.category_code, r.conversion_rate) for r in funnel] == [
        ("a", 200.0), (None, 0.0), ("b", None),
    ]


def test_running_revenue_ties_share_a_total(events):
    rows = reports.running_revenue(events).collect()
    by_time = {(r.brand, r.event_time): r.running_revenue for r in rows}
    assert by_time[("x", dt.datetime(2024, 1, 5, 10, 5))] == 30.01
    assert by_time[(None, dt.datetime(2024, 1, 6, 9, 0))] == 20.0


# -- upserts and history --------------------------------------------------------
@pytest.fixture(scope="module")
def loads(spark):
    rows = [
        (0, ts("2024-02-01 00:00:00"), "overwrite", 1, 10),
        (0, ts("2024-02-01 00:00:00"), "overwrite", 2, 20),
        (0, ts("2024-02-01 00:00:00"), "overwrite", None, 30),
        (1, ts("2024-02-02 00:00:00"), "append", 1, 11),
        (2, ts("2024-02-12 00:00:00"), "upsert", 1, None),
        (2, ts("2024-02-12 00:00:00"), "upsert", 1, None),
        (2, ts("2024-02-12 00:00:00"), "upsert", 3, 40),
        (2, ts("2024-02-12 00:00:00"), "upsert", None, 50),
    ]
    return spark.createDataFrame(
        rows, "load_version bigint, loaded_at timestamp, load_mode string, k bigint, v bigint"
    )


def state(df):
    return [(r.k, r.v) for r in df.collect()]


def _sorted(pairs):
    return sorted(pairs, key=lambda p: (p[0] is None, p[0] or 0, p[1] is None, p[1] or 0))


# -- CSV lines -------------------------------------------------------------------
def test_csv_lines(spark):
    header = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session"
    # Made-up lines for the test, including deliberately broken ones.
    lines = [
        (1, header),
        (2, "2025-10-03 14:22:01 UTC,view,1,2,a.b,acme,12.50,7,s1"),
        (3, '2025-10-03 14:22:02 UTC, VIEW ,1,2,a.b,"acme, inc",3,,s1'),
        (4, "   "),
        (5, "2025-10-03 14:22:03 UTC,view,1,2,a.b,acme,N/A,7,s1"),
        (6, "2025-10-03 14:22:04 UTC,view,1,2,a.b,acme,12,5,7,s1"),
        (7, "2025-02-30 14:22:04 UTC,view,1,2,a.b,acme,1.00,7,s1"),
        (8, "2025-10-03 14:22,view,1,2"),
        (9, "2025-10-03 14:22:05 UTC,cart,x1,2,a.b,acme,1.00,7,s1"),
    ]
    df = spark.createDataFrame(
        [("f.csv", n, line) for n, line in lines], "file_name string, line_no bigint, line string"
    )
    out = {r.line_no: r for r in parse_event_lines(df).collect()}
    assert sorted(out) == [2, 3, 5, 6, 7, 8, 9]
    assert out[2].valid and out[2].price == 12.5 and out[2].user_id == 7
    assert out[2].event_time == dt.datetime(2025, 10, 3, 14, 22, 1)
    assert out[3].valid and out[3].event_type == "VIEW" and out[3].brand == "acme, inc"
    assert out[3].user_id is None and out[3].price == 3.0
    for bad in (5, 6, 7, 8, 9):
        assert not out[bad].valid and out[bad].reason and out[bad].event_time is None


def test_chi2_tail_known_values():
    assert chi2_upper_tail(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-9)
    assert chi2_upper_tail(12.591587243743977, 6) == pytest.approx(0.05, abs=1e-9)
    assert chi2_upper_tail(0.0, 3) == 1.0
