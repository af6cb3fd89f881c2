"""Shared pieces of the jobs: the store and the layers derived from sources."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.cleaning import silver_layer
from shoplens.operators.layers import sales_of_events
from shoplens.session import output_root
from shoplens.sources.store import TableStore
from shoplens.sources.tables import read_clickstream


def store(spark: SparkSession) -> TableStore:
    """The table store under the session's output folder."""
    return TableStore(spark, output_root(spark))


def scoped_name(base: str, root: str) -> str:
    """Store name for a table that belongs to one source folder."""
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:10]
    return f"{base}__{digest}"


def silver_from_source(spark: SparkSession, root: str) -> DataFrame:
    """Silver as the silver job builds it from raw clickstream (not stored)."""
    return silver_layer(read_clickstream(spark, root))


def gold_from_source(spark: SparkSession, root: str) -> DataFrame:
    """Gold daily sales as the gold job builds it from raw clickstream."""
    return sales_of_events(read_clickstream(spark, root))


# Reference SQL (DuckDB dialect) over the source tables registered as views
# under their names. These CTEs state silver and gold independently of the
# Spark code; money is summed in whole cents, as the jobs do.
SILVER_CTE = """silver AS (
  SELECT event_time, event_type, product_id, category_id, category_code, brand,
         price, user_id, user_session
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_id, event_time, product_id
      ORDER BY event_type ASC NULLS LAST, price ASC NULLS LAST,
               category_id ASC NULLS LAST, category_code ASC NULLS LAST,
               brand ASC NULLS LAST, user_session ASC NULLS LAST) AS rn
    FROM clickstream
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND price > 0 AND NOT isnan(price))
  WHERE rn = 1)"""

GOLD_CTE = SILVER_CTE + """,
gold AS (
  SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date, event_type,
         CAST(count(*) AS BIGINT) AS total_events,
         CAST(sum(CAST(round(price * 100) AS BIGINT)) AS DOUBLE) / 100.0 AS total_revenue
  FROM silver
  GROUP BY ALL)"""

DAILY_REVENUE_CTE = GOLD_CTE + """,
daily AS (
  SELECT event_date,
         CAST(sum(CAST(round(total_revenue * 100) AS BIGINT)) AS DOUBLE) / 100.0 AS revenue
  FROM gold
  GROUP BY event_date)"""
