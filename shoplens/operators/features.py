"""Model features over silver events and the complete-row training sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import (
    epoch_seconds,
    is_weekend,
    price_log,
    purchase_flag,
    utc_day_of_week,
    utc_hour,
)


def first_event_seconds(silver: DataFrame) -> DataFrame:
    """Per user: whole epoch seconds of the earliest non-null event time.

    A grouped minimum with partial aggregation, so a user with a huge share
    of the rows (a crawler) costs one row per task in the shuffle instead of
    one task holding all of that user's rows, as a per-user window would.
    """
    return (
        silver.filter(F.col("event_time").isNotNull())
        .groupBy("user_id")
        .agg(F.min(epoch_seconds("event_time")).alias("_first_seconds"))
    )


def with_time_since_first_event(silver: DataFrame, first_from: DataFrame | None = None) -> DataFrame:
    """Add ``time_since_first_view``: seconds from the user's first event.

    The per-user minimum joins back on ``user_id``; adaptive execution
    broadcasts it when small and splits skewed user partitions otherwise.
    ``first_from`` may supply the rows to take the minima from: silver keeps
    one row per (user, time, product) key, so the rows passing silver's filter
    have the same per-user minimum, without a second deduplication shuffle.
    """
    basis = silver if first_from is None else first_from
    firsts = first_event_seconds(basis).withColumnRenamed("user_id", "_first_user")
    joined = silver.join(
        firsts, on=silver["user_id"].eqNullSafe(firsts["_first_user"]), how="left"
    )
    seconds = F.when(
        F.col("event_time").isNotNull(),
        epoch_seconds("event_time") - F.col("_first_seconds"),
    )
    return joined.select(*silver.columns, seconds.alias("time_since_first_view"))


def event_features(silver: DataFrame, first_from: DataFrame | None = None) -> DataFrame:
    """Purchase flag, UTC hour and weekday, weekend flag, log price, elapsed time."""
    with_elapsed = with_time_since_first_event(silver, first_from)
    return with_elapsed.select(
        *silver.columns,
        purchase_flag("event_type").alias("is_purchase"),
        utc_hour("event_time").alias("hour"),
        utc_day_of_week("event_time").alias("day_of_week"),
        is_weekend("event_time").alias("is_weekend"),
        price_log("price").alias("price_log"),
        "time_since_first_view",
    )


def training_set(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The listed columns of rows where none of them is null (or NaN)."""
    return df.select(*columns).dropna(how="any")


def price_training_set(silver: DataFrame) -> DataFrame:
    """price ~ hour + day_of_week rows (UTC), repeats kept."""
    rows = silver.filter(F.col("price").isNotNull() & F.col("event_time").isNotNull())
    return rows.select(
        "price",
        utc_hour("event_time").alias("hour"),
        utc_day_of_week("event_time").alias("day_of_week"),
    )


def revenue_training_set(gold: DataFrame) -> DataFrame:
    """total_revenue ~ total_events rows of the gold table."""
    return gold.select("total_events", "total_revenue").filter(
        F.col("total_events").isNotNull() & F.col("total_revenue").isNotNull()
    )
