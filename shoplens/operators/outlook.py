"""What comes next in the shop: units that products will sell, and shoppers who will buy.

Both take silver events. Rows are first reduced per product or per user by partial
aggregation, so a product or user with very many events is not gathered in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import utc_date

#: Weeks that a forecast looks back on.
WEEKS = 4
#: What shoppers do, and how far back it is counted, in lengths of the predicted period.
ACTIONS, REACHES = ("view", "cart", "purchase"), (1, 4)


def daily_units(silver: DataFrame) -> DataFrame:
    """``product_id``, ``event_date`` (UTC) and ``units`` sold, for each day with any event of the product."""
    timed = silver.where("event_time is not null")
    return timed.groupBy("product_id", utc_date("event_time").alias("event_date")).agg(
        F.count_if(F.col("event_type") == "purchase").alias("units")
    )


def forecast_units(units: DataFrame, first: dt.date | None, last: dt.date | None, horizon: int = 7) -> DataFrame:
    """Expected units of every product sold by ``last``, on each of the ``horizon`` days after it.

    A day's forecast is the mean of the same weekday in the last four weeks. A product with less
    than one sale a week has no weekly pattern, so its sales are spread evenly over the days. A shop
    whose ``first`` day is less than four weeks ago is averaged over the days that it has. Without
    a ``last`` day there are no forecasts.
    """
    first, last = (F.lit(day).cast("date") for day in (first, last))
    known = F.datediff(last, first) + 1
    ago = F.datediff(last, "event_date")
    recent = F.when(ago < 7 * WEEKS, F.col("units")).otherwise(0)
    by_weekday = [F.sum(F.when(ago % 7 == day, recent).otherwise(0)) for day in range(7)]
    sold = units.where((F.col("units") > 0) & (ago >= 0)).groupBy("product_id").agg(
        F.sum(recent).alias("total"), F.array(*by_weekday).alias("by_weekday")
    )
    ahead = sold.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    weekday = F.pmod(-F.col("ahead"), F.lit(7))
    weeks = F.greatest(F.lit(1), F.least(F.lit(WEEKS), F.ceil((known - weekday) / 7)))
    rare = F.col("total") < WEEKS
    return ahead.select(
        "product_id",
        F.date_add(last, F.col("ahead")).alias("forecast_date"),
        F.when(rare, F.col("total") / F.least(F.lit(7 * WEEKS), known))
        .otherwise(F.get("by_weekday", weekday) / weeks).alias("forecast_units"),
    )


def forecast_error(forecast: DataFrame, units: DataFrame) -> DataFrame:
    """One row: ``mae``, the mean error of a product's day, and ``wape``, all errors over all units sold.

    ``units`` are those sold in the forecast's days; products that were not forecast count as 0.
    """
    sold = units.where("units > 0").withColumnRenamed("event_date", "forecast_date")
    both = forecast.join(sold, ["product_id", "forecast_date"], "full").fillna(0, ["units", "forecast_units"])
    error = F.abs(F.col("forecast_units") - F.col("units"))
    return both.agg(F.avg(error).alias("mae"), F.try_divide(F.sum(error), F.sum("units")).alias("wape"))


def buying_habits(events: DataFrame, cutoff: int, horizon: int) -> DataFrame:
    """What each user did up to ``cutoff``, and whether they ``bought`` within ``horizon`` after it.

    ``events`` has ``user_id``, ``event_type`` and ``moment``; all times are microseconds. Users
    without an event up to the cutoff are left out. The other columns are features.
    """
    age = (F.lit(cutoff) - F.col("moment")) / F.lit(horizon)
    past, purchase = age >= 0, F.col("event_type") == "purchase"

    def happened(condition: Column) -> Column:
        return F.log1p(F.count_if(condition))

    counts = [
        happened((F.col("event_type") == action) & past & (age < reach)).alias(f"{action}s_{reach}")
        for action in ACTIONS for reach in REACHES
    ]
    bought = purchase & (age < 0) & (age >= -1)
    return events.groupBy("user_id").agg(
        F.count_if(past).alias("events"),
        (F.count_if(bought) > 0).alias("bought"),
        *counts,
        happened(past & purchase).alias("purchases"),
        F.log1p(F.min(F.when(past, age))).alias("quiet"),
        F.log1p(F.max(F.when(past, age))).alias("known"),
    ).where("events > 0").drop("events")
