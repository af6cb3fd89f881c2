"""Read-only report jobs over raw clickstream and the layers derived from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import reports, stats
from shoplens.operators.cleaning import dedupe_by_key, drop_incomplete, silver_filter, silver_layer
from shoplens.operators.features import (
    event_features as _event_features,
    price_training_set as _price_training_set,
    revenue_training_set as _revenue_training_set,
    with_time_since_first_event,
)
from shoplens.operators.joins import events_with_products, product_dimension as _product_dimension
from shoplens.plans.common import (
    DAILY_REVENUE_CTE,
    GOLD_CTE,
    SILVER_CTE,
    gold_from_source,
    silver_from_source,
)
from shoplens.schema import EVENT_KEY
from shoplens.sources.tables import read_clickstream


# -- raw clickstream ---------------------------------------------------------------
def events_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Rows per stored event type (case and spaces matter; null is a group)."""
    return reports.count_by(read_clickstream(spark, root), "event_type")


def event_count(spark: SparkSession, root: str, bound: float = 100) -> DataFrame:
    """Total raw events and those priced strictly above ``bound``."""
    return reports.event_count(read_clickstream(spark, root), bound)


def top_brands(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` brands with the most raw events."""
    return reports.top_brands(read_clickstream(spark, root), k)


def product_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (product_id, brand) pairs of the raw events."""
    return _product_dimension(read_clickstream(spark, root))


def events_with_products_inner(spark: SparkSession, root: str) -> DataFrame:
    """Raw events joined to the product dimension; multi-brand products fan out."""
    return events_with_products(read_clickstream(spark, root), "inner")


def events_with_products_left(spark: SparkSession, root: str) -> DataFrame:
    """As the inner join, keeping events with no product once."""
    return events_with_products(read_clickstream(spark, root), "left")


def purchase_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Every raw event with ``revenue``: price for purchases, 0 otherwise."""
    return reports.with_purchase_revenue(read_clickstream(spark, root))


def dedupe_events(spark: SparkSession, root: str, keys: Sequence[str] = EVENT_KEY) -> DataFrame:
    """One whole raw row per key (nulls equal), by the survivor rule."""
    return dedupe_by_key(read_clickstream(spark, root), keys)


def drop_incomplete_events(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows with no null column and no NaN price."""
    return drop_incomplete(read_clickstream(spark, root))


def running_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative purchase price per brand over raw purchases."""
    return reports.running_revenue(read_clickstream(spark, root), "brand")


def approx_distinct_users_daily(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct users per UTC day of raw events."""
    return stats.approx_distinct_users_daily(read_clickstream(spark, root))


def approx_top_products(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Products whose raw views exceed ``share`` of all views."""
    views = read_clickstream(spark, root).filter(
        (F.col("event_type") == F.lit("view")) & F.col("product_id").isNotNull()
    )
    return stats.heavy_hitters(views.select("product_id"), "product_id", share)


# -- silver ---------------------------------------------------------------------------
def purchase_events(spark: SparkSession, root: str, event_type: str = "purchase") -> DataFrame:
    """Silver rows whose event type equals ``event_type`` exactly."""
    return silver_from_source(spark, root).filter(F.col("event_type") == F.lit(event_type))


def sessionized_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per category, the sessions that reached view, cart and purchase in that order.

    Of the rows of an event key silver keeps the smallest type, so types after 'cart'
    cannot keep a cart event out and need no comparison with it.
    """
    carts = silver_layer(read_clickstream(spark, root).where("event_type <= 'cart'"))
    return reports.sessionized_funnel(silver_from_source(spark, root), carts)


def conversion_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Views, purchases and conversion rate per category, best first."""
    return reports.conversion_funnel(silver_from_source(spark, root))


def top_products(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` (product, brand) groups with most purchase revenue."""
    return reports.top_products(silver_from_source(spark, root), k)


def customer_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Purchases and total spent per buying user."""
    return reports.customer_metrics(silver_from_source(spark, root))


def customer_tiers(spark: SparkSession, root: str, vip: int = 10, loyal: int = 5) -> DataFrame:
    """Customers and mean lifetime value per tier."""
    return reports.customer_tiers(silver_from_source(spark, root), vip, loyal)


def hourly_event_profile(spark: SparkSession, root: str) -> DataFrame:
    """Events, purchases and mean price per UTC weekday and hour."""
    return reports.hourly_event_profile(silver_from_source(spark, root))


def weekend_counts(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows per weekend flag and event type."""
    return reports.weekend_counts(silver_from_source(spark, root))


def weekend_independence_test(spark: SparkSession, root: str) -> DataFrame:
    """Chi-square test of event-type mix between weekends and weekdays."""
    counts = reports.weekend_counts(silver_from_source(spark, root))
    return stats.chi_square_independence(counts, "is_weekend", "event_type", "count")


def price_summary(spark: SparkSession, root: str, columns: Sequence[str] = ("price",)) -> DataFrame:
    """count, mean, sample stddev, min and max of silver columns."""
    return stats.describe_columns(silver_from_source(spark, root), columns)


def price_purchase_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of price and the purchase flag over silver."""
    return stats.price_purchase_correlation(silver_from_source(spark, root))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate price quartiles and 99th percentile per category."""
    return stats.approx_quantiles(silver_from_source(spark, root), "category_code", "price")


def _silver_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows passing silver's filter: same per-user time range as silver."""
    raw = read_clickstream(spark, root)
    return raw.filter(silver_filter(raw))


def event_features(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows with the model features added."""
    return _event_features(silver_from_source(spark, root), _silver_candidates(spark, root))


def time_since_first_event(spark: SparkSession, root: str) -> DataFrame:
    """Seconds since each user's first silver event, per silver row."""
    elapsed = with_time_since_first_event(
        silver_from_source(spark, root), _silver_candidates(spark, root)
    )
    return elapsed.select("user_id", "event_time", "product_id", "time_since_first_view")


def price_training_set(spark: SparkSession, root: str) -> DataFrame:
    """price, hour and day_of_week of complete silver rows."""
    return _price_training_set(silver_from_source(spark, root))


# -- gold ------------------------------------------------------------------------------
def daily_revenue(spark: SparkSession, root: str, event_types: Sequence[str] | None = None) -> DataFrame:
    """Revenue per date re-aggregated from gold (all types by default)."""
    return reports.daily_revenue(gold_from_source(spark, root), event_types)


def revenue_moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue with its 7-row moving average."""
    return reports.revenue_moving_average(reports.daily_revenue(gold_from_source(spark, root)))


def revenue_training_set(spark: SparkSession, root: str) -> DataFrame:
    """total_events and total_revenue of complete gold rows."""
    return _revenue_training_set(gold_from_source(spark, root))


# -- reference SQL (DuckDB) stating what each report returns -------------------------

EVENTS_BY_TYPE_SQL = """
SELECT event_type, CAST(count(*) AS BIGINT) AS count FROM clickstream GROUP BY event_type"""

EVENT_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_events,
       CAST(count(*) FILTER (WHERE price > 100) AS BIGINT) AS events_above_bound
FROM clickstream"""

TOP_BRANDS_SQL = """
SELECT brand, CAST(count(*) AS BIGINT) AS count FROM clickstream
GROUP BY brand ORDER BY count DESC, brand ASC NULLS FIRST LIMIT 5"""

PRODUCT_DIMENSION_SQL = "SELECT DISTINCT product_id, brand FROM clickstream"

EVENTS_WITH_PRODUCTS_INNER_SQL = """
SELECT c.*, d.brand AS product_brand
FROM clickstream c JOIN (SELECT DISTINCT product_id, brand FROM clickstream) d
  ON c.product_id = d.product_id"""

EVENTS_WITH_PRODUCTS_LEFT_SQL = """
SELECT c.*, d.brand AS product_brand
FROM clickstream c LEFT JOIN (SELECT DISTINCT product_id, brand FROM clickstream) d
  ON c.product_id = d.product_id"""

PURCHASE_REVENUE_SQL = """
SELECT *, CASE WHEN event_type = 'purchase' THEN price ELSE 0.0 END AS revenue
FROM clickstream"""

DEDUPE_EVENTS_SQL = """
SELECT event_time, event_type, product_id, category_id, category_code, brand, price,
       user_id, user_session
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY user_id, event_time, product_id
    ORDER BY event_type ASC NULLS LAST, price ASC NULLS LAST, category_id ASC NULLS LAST,
             category_code ASC NULLS LAST, brand ASC NULLS LAST,
             user_session ASC NULLS LAST) AS rn
  FROM clickstream)
WHERE rn = 1"""

DROP_INCOMPLETE_EVENTS_SQL = """
SELECT * FROM clickstream
WHERE event_time IS NOT NULL AND event_type IS NOT NULL AND product_id IS NOT NULL
  AND category_id IS NOT NULL AND category_code IS NOT NULL AND brand IS NOT NULL
  AND price IS NOT NULL AND NOT isnan(price) AND user_id IS NOT NULL
  AND user_session IS NOT NULL"""

RUNNING_REVENUE_SQL = """
SELECT event_time, brand, price,
       CAST(sum(CAST(round(price * 100) AS BIGINT)) OVER (
         PARTITION BY brand ORDER BY event_time ASC NULLS FIRST
         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / 100.0
         AS running_revenue
FROM clickstream WHERE event_type = 'purchase'"""

PURCHASE_EVENTS_SQL = f"WITH {SILVER_CTE} SELECT * FROM silver WHERE event_type = 'purchase'"

USER_LOOKUP_SQL = f"WITH {SILVER_CTE} SELECT * FROM silver WHERE user_id = 400000001"

CONVERSION_FUNNEL_SQL = f"""
WITH {SILVER_CTE},
f AS (
  SELECT category_code,
         CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS views,
         CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases
  FROM silver GROUP BY category_code)
SELECT category_code, views, purchases,
       CASE WHEN views = 0 THEN NULL
            ELSE CAST((2 * 10000 * purchases + views) // (2 * views) AS DOUBLE) / 100.0
       END AS conversion_rate
FROM f ORDER BY conversion_rate DESC NULLS LAST, category_code ASC NULLS FIRST"""

SESSIONIZED_FUNNEL_SQL = f"""
WITH {SILVER_CTE},
v AS (SELECT user_session AS s, category_code AS c, min(event_time) AS t FROM silver
      WHERE event_type = 'view' AND user_session IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL),
k AS (SELECT s, c, min(event_time) AS t FROM silver JOIN v
      ON user_session = s AND category_code IS NOT DISTINCT FROM c
      WHERE event_type = 'cart' AND event_time > t GROUP BY s, c),
p AS (SELECT DISTINCT s, c FROM silver JOIN k
      ON user_session = s AND category_code IS NOT DISTINCT FROM c
      WHERE event_type = 'purchase' AND event_time > t),
n AS (SELECT category_code,
        (SELECT count(*) FROM v WHERE c IS NOT DISTINCT FROM category_code) AS view_sessions,
        (SELECT count(*) FROM k WHERE c IS NOT DISTINCT FROM category_code) AS cart_sessions,
        (SELECT count(*) FROM p WHERE c IS NOT DISTINCT FROM category_code) AS purchase_sessions
      FROM (SELECT DISTINCT category_code FROM silver))
SELECT *, CASE WHEN view_sessions = 0 THEN NULL
               ELSE CAST((20000 * purchase_sessions + view_sessions) // (2 * view_sessions) AS DOUBLE) / 100.0
          END AS conversion_rate
FROM n"""

TOP_PRODUCTS_SQL = f"""
WITH {SILVER_CTE}
SELECT product_id, brand,
       CAST(sum(CAST(round(price * 100) AS BIGINT)) AS DOUBLE) / 100.0 AS revenue
FROM silver WHERE event_type = 'purchase'
GROUP BY product_id, brand
ORDER BY revenue DESC, product_id ASC NULLS FIRST, brand ASC NULLS FIRST LIMIT 10"""

CUSTOMER_METRICS_SQL = f"""
WITH {SILVER_CTE}
SELECT user_id, CAST(count(*) AS BIGINT) AS purchase_count,
       CAST(sum(CAST(round(price * 100) AS BIGINT)) AS DOUBLE) / 100.0 AS total_spent
FROM silver WHERE event_type = 'purchase' GROUP BY user_id"""

CUSTOMER_TIERS_SQL = f"""
WITH {SILVER_CTE},
m AS (
  SELECT user_id, count(*) AS n, sum(CAST(round(price * 100) AS BIGINT)) AS cents
  FROM silver WHERE event_type = 'purchase' GROUP BY user_id),
t AS (
  SELECT CASE WHEN n >= 10 THEN 'VIP' WHEN n >= 5 THEN 'Loyal' ELSE 'Regular' END AS tier,
         cents FROM m)
SELECT tier AS customer_tier, CAST(count(*) AS BIGINT) AS customers,
       CAST((2 * sum(cents) + count(*)) // (2 * count(*)) AS DOUBLE) / 100.0
         AS avg_lifetime_value
FROM t GROUP BY tier ORDER BY avg_lifetime_value DESC, customer_tier"""

HOURLY_EVENT_PROFILE_SQL = f"""
WITH {SILVER_CTE}
SELECT CAST(dayofweek(event_time AT TIME ZONE 'UTC') + 1 AS INTEGER) AS day_of_week,
       CAST(hour(event_time AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases,
       CAST(sum(CAST(round(price * 100) AS BIGINT)) AS DOUBLE) / (count(price) * 100.0)
         AS avg_price
FROM silver WHERE event_time IS NOT NULL GROUP BY ALL"""

WEEKEND_COUNTS_SQL = f"""
WITH {SILVER_CTE}
SELECT dayofweek(event_time AT TIME ZONE 'UTC') IN (0, 6) AS is_weekend, event_type,
       CAST(count(*) AS BIGINT) AS count
FROM silver GROUP BY ALL"""

TIME_SINCE_FIRST_EVENT_SQL = f"""
WITH {SILVER_CTE},
s AS (SELECT *, CAST(floor(epoch_us(event_time) / 1000000.0) AS BIGINT) AS secs FROM silver)
SELECT user_id, event_time, product_id,
       secs - min(secs) OVER (PARTITION BY user_id) AS time_since_first_view
FROM s"""

EVENT_FEATURES_SQL = f"""
WITH {SILVER_CTE},
s AS (SELECT *, CAST(floor(epoch_us(event_time) / 1000000.0) AS BIGINT) AS secs FROM silver)
SELECT event_time, event_type, product_id, category_id, category_code, brand, price,
       user_id, user_session,
       CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END AS is_purchase,
       CAST(hour(event_time AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       CAST(dayofweek(event_time AT TIME ZONE 'UTC') + 1 AS INTEGER) AS day_of_week,
       dayofweek(event_time AT TIME ZONE 'UTC') IN (0, 6) AS is_weekend,
       ln(price + 1) AS price_log,
       secs - min(secs) OVER (PARTITION BY user_id) AS time_since_first_view
FROM s"""

PRICE_TRAINING_SET_SQL = f"""
WITH {SILVER_CTE}
SELECT price, CAST(hour(event_time AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       CAST(dayofweek(event_time AT TIME ZONE 'UTC') + 1 AS INTEGER) AS day_of_week
FROM silver WHERE price IS NOT NULL AND event_time IS NOT NULL"""

REVENUE_TRAINING_SET_SQL = f"""
WITH {GOLD_CTE}
SELECT total_events, total_revenue FROM gold
WHERE total_events IS NOT NULL AND total_revenue IS NOT NULL"""

DAILY_REVENUE_SQL = f"WITH {DAILY_REVENUE_CTE} SELECT event_date, revenue FROM daily"

REVENUE_MOVING_AVERAGE_SQL = f"""
WITH {DAILY_REVENUE_CTE},
w AS (
  SELECT event_date, revenue,
         sum(CAST(round(revenue * 100) AS BIGINT)) OVER x AS s, count(revenue) OVER x AS n
  FROM daily
  WINDOW x AS (ORDER BY event_date ASC NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT event_date, revenue, CAST((2 * s + n) // (2 * n) AS DOUBLE) / 100.0 AS revenue_7_day_ma
FROM w ORDER BY event_date ASC NULLS FIRST"""
