"""The bronze and gold refinement steps (silver lives in ``cleaning``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import cents_to_money, to_cents, utc_date
from shoplens.operators.cleaning import SURVIVOR_LEADING, silver_layer
from shoplens.schema import EVENT_KEY


def bronze_layer(raw: DataFrame, ingested_at: dt.datetime | Column | None = None) -> DataFrame:
    """Every raw row unchanged plus ``ingestion_time``, one value for the run.

    ``current_timestamp()`` is evaluated once per query, so every row of one
    run carries the same time.
    """
    if ingested_at is None:
        stamp = F.current_timestamp()
    elif isinstance(ingested_at, Column):
        stamp = ingested_at
    else:
        stamp = F.lit(ingested_at).cast("timestamp")
    return raw.withColumn("ingestion_time", stamp)


def daily_sales(silver: DataFrame) -> DataFrame:
    """Per UTC date and stored event type: event count and summed price.

    ``total_revenue`` sums the price of every row of the group, whatever its
    type, exactly in cents, then as a double. Partial aggregation runs before
    the shuffle, so the exchange carries one row per (date, type) per task.
    """
    return (
        silver.groupBy(
            utc_date("event_time").alias("event_date"), F.col("event_type")
        )
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            F.sum(to_cents("price")).alias("_cents"),
        )
        .select(
            "event_date",
            "event_type",
            "total_events",
            cents_to_money("_cents").alias("total_revenue"),
        )
    )


def sales_of_events(events: DataFrame) -> DataFrame:
    """Daily sales of raw events, cleaned as for silver.

    Type and price come first in the choice of a key's row, so the other columns, most of
    a row's size, cannot change the sales and are not shuffled.
    """
    return daily_sales(silver_layer(events.select(*EVENT_KEY, *SURVIVOR_LEADING)))
