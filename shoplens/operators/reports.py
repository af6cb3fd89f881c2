"""Reports over raw, silver and gold events.

All money results are exact: sums run over whole cents and ratios are rounded
half up in integers (see ``functions.columns``). Top-k reports keep ``limit``
next to ``orderBy`` so Spark plans a per-task top-k (``TakeOrderedAndProject``)
instead of a global sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import (
    cents_to_money,
    mean_money,
    mean_money_rounded,
    percent_rounded,
    purchase_revenue,
    to_cents,
    utc_day_of_week,
    utc_hour,
    utc_hour_start,
    is_weekend,
)


# -- counts -----------------------------------------------------------------
def count_by(df: DataFrame, key: str = "event_type") -> DataFrame:
    """Rows per key as stored; null is one group."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def event_count(df: DataFrame, bound: float = 100) -> DataFrame:
    """Total rows and rows priced strictly above ``bound``."""
    return df.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(F.col("price") > F.lit(bound)).cast("bigint").alias("events_above_bound"),
    )


def top_brands(events: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` brands with most rows; ties by brand, null first."""
    return (
        count_by(events, "brand")
        .orderBy(F.col("count").desc(), F.col("brand").asc_nulls_first())
        .limit(k)
    )


def weekend_counts(silver: DataFrame) -> DataFrame:
    """Rows per (UTC weekend flag, stored event type)."""
    return silver.groupBy(
        is_weekend("event_time").alias("is_weekend"), F.col("event_type")
    ).agg(F.count(F.lit(1)).alias("count"))


def hourly_event_profile(silver: DataFrame) -> DataFrame:
    """Events, purchases and mean price per UTC (day of week, hour)."""
    return (
        silver.filter(F.col("event_time").isNotNull())
        .groupBy(
            utc_day_of_week("event_time").alias("day_of_week"),
            utc_hour("event_time").alias("hour"),
        )
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("event_type") == F.lit("purchase"))
            .cast("bigint")
            .alias("purchases"),
            mean_money("price").alias("avg_price"),
        )
    )


# -- revenue ----------------------------------------------------------------
def with_purchase_revenue(df: DataFrame) -> DataFrame:
    """Add ``revenue``: the price of a purchase, 0 for other types."""
    return df.withColumn("revenue", purchase_revenue("event_type", "price"))


def daily_revenue(gold: DataFrame, event_types: Sequence[str] | None = None) -> DataFrame:
    """One revenue figure per date: the sum of gold revenue of chosen types."""
    rows = gold
    if event_types is not None:
        rows = rows.filter(F.col("event_type").isin(list(event_types)))
    return rows.groupBy("event_date").agg(
        cents_to_money(F.sum(to_cents("total_revenue"))).alias("revenue")
    )


def revenue_moving_average(daily: DataFrame, rows: int = 7) -> DataFrame:
    """Mean revenue of this and the ``rows - 1`` previous dated rows.

    The input has one row per date, so the single ordered window partition
    holds as many rows as there are days, whatever the event volume.
    """
    frame = (
        Window.orderBy(F.col("event_date").asc_nulls_first())
        .rowsBetween(-(rows - 1), Window.currentRow)
    )
    cents = to_cents("revenue")
    return daily.select(
        "event_date",
        "revenue",
        mean_money_rounded(F.sum(cents).over(frame), F.count(cents).over(frame)).alias(
            "revenue_7_day_ma"
        ),
    ).orderBy(F.col("event_date").asc_nulls_first())


def running_revenue(events: DataFrame, by: str = "brand") -> DataFrame:
    """Cumulative purchase price per ``by`` over time (equal times share a total).

    Purchases are first summed per (brand, time), so equal times share one row
    and a brand with a large share of all purchases is reduced before any
    window. The running total is split into UTC hours: a small aggregate gives
    each hour the total of the brand's earlier hours, and the finer window runs
    inside one hour. The totals are joined back to the purchases once. Null
    times come first.
    """
    purchases = events.filter(F.col("event_type") == F.lit("purchase")).select("event_time", by, "price")
    moments = purchases.groupBy(F.col(by).alias("_key"), F.col("event_time").alias("_time")).agg(
        F.sum(to_cents("price")).alias("_cents")
    ).withColumn("_hour", utc_hour_start("_time"))
    earlier = Window.partitionBy("_key").orderBy(F.col("_hour").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    hours = moments.groupBy("_key", "_hour").agg(F.sum("_cents").alias("_hour_cents"))
    prior = hours.select(
        F.col("_key").alias("_p_key"),
        F.col("_hour").alias("_p_hour"),
        F.sum("_hour_cents").over(earlier).alias("_prior"),
    )
    within = Window.partitionBy("_key", "_hour").orderBy("_time").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    same_hour = F.col("_key").eqNullSafe(F.col("_p_key")) & F.col("_hour").eqNullSafe(F.col("_p_hour"))
    running = moments.withColumn("_run", F.sum("_cents").over(within)).join(prior, same_hour)
    total = F.when(
        F.col("_prior").isNotNull() | F.col("_run").isNotNull(),
        F.coalesce("_prior", F.lit(0)) + F.coalesce("_run", F.lit(0)),
    )
    totals = running.select("_key", "_time", cents_to_money(total).alias("running_revenue"))
    same_moment = F.col(by).eqNullSafe(F.col("_key")) & F.col("event_time").eqNullSafe(F.col("_time"))
    return purchases.join(totals, same_moment, "left").select("event_time", by, "price", "running_revenue")


# -- funnel, products, customers -------------------------------------------
def conversion_funnel(silver: DataFrame, by: str = "category_code") -> DataFrame:
    """Views, purchases and 100 * purchases / views per group, best first."""
    return (
        silver.groupBy(by)
        .agg(
            F.count_if(F.col("event_type") == F.lit("view")).cast("bigint").alias("views"),
            F.count_if(F.col("event_type") == F.lit("purchase"))
            .cast("bigint")
            .alias("purchases"),
        )
        .withColumn("conversion_rate", percent_rounded(F.col("purchases"), F.col("views")))
        .orderBy(F.col("conversion_rate").desc_nulls_last(), F.col(by).asc_nulls_first())
    )


def sessionized_funnel(silver: DataFrame, carts: DataFrame | None = None) -> DataFrame:
    """Sessions per category that went from view to cart to purchase, each strictly later.

    The earliest view, and the earliest cart after it, decide which later steps count.
    Events without a session or time reach no step. Both are found by aggregation, so
    the events of one session never meet in one task. ``carts`` may give the cart events
    of ``silver`` where they can be had for less than a second pass over it.
    """
    session = ["user_session", "category_code"]
    timed = F.when(F.col("user_session").isNotNull(), F.col("event_time"))
    sessions = silver.groupBy(*session).agg(
        F.min(F.when(F.col("event_type") == "view", timed)).alias("view"),
        F.max(F.when(F.col("event_type") == "purchase", timed)).alias("purchase"),
    )
    carts = (silver if carts is None else carts).where("event_type = 'cart'").select(
        F.col("user_session").alias("_session"), F.col("category_code").alias("_category"), F.col("event_time").alias("cart")
    )
    after_view = (
        (F.col("user_session") == F.col("_session"))
        & F.col("category_code").eqNullSafe(F.col("_category"))
        & (F.col("cart") > F.col("view"))
    )
    steps = sessions.join(carts, after_view, "left").groupBy(*session).agg(
        F.first("view").alias("view"), F.min("cart").alias("cart"), F.first("purchase").alias("purchase")
    )
    return (
        steps.groupBy("category_code")
        .agg(
            F.count("view").alias("view_sessions"),
            F.count("cart").alias("cart_sessions"),
            F.count_if(F.col("purchase") > F.col("cart")).alias("purchase_sessions"),
        )
        .withColumn("conversion_rate", percent_rounded(F.col("purchase_sessions"), F.col("view_sessions")))
        .orderBy(F.col("conversion_rate").desc_nulls_last(), F.col("category_code").asc_nulls_first())
    )


def top_products(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (product, brand) groups with most purchase revenue."""
    return (
        silver.filter(F.col("event_type") == F.lit("purchase"))
        .groupBy("product_id", "brand")
        .agg(cents_to_money(F.sum(to_cents("price"))).alias("revenue"))
        .orderBy(
            F.col("revenue").desc(),
            F.col("product_id").asc_nulls_first(),
            F.col("brand").asc_nulls_first(),
        )
        .limit(k)
    )


def _customer_cents(silver: DataFrame) -> DataFrame:
    return (
        silver.filter(F.col("event_type") == F.lit("purchase"))
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("purchase_count"),
            F.sum(to_cents("price")).alias("_spent_cents"),
        )
    )


def customer_metrics(silver: DataFrame) -> DataFrame:
    """Per buying user: purchase count and total spent."""
    return _customer_cents(silver).select(
        "user_id", "purchase_count", cents_to_money("_spent_cents").alias("total_spent")
    )


def customer_tiers(silver: DataFrame, vip: int = 10, loyal: int = 5) -> DataFrame:
    """Buying customers per tier (VIP, Loyal, Regular) with mean lifetime value."""
    tier = (
        F.when(F.col("purchase_count") >= F.lit(vip), F.lit("VIP"))
        .when(F.col("purchase_count") >= F.lit(loyal), F.lit("Loyal"))
        .otherwise(F.lit("Regular"))
    )
    return (
        _customer_cents(silver)
        .groupBy(tier.alias("customer_tier"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("_spent_cents").alias("_cents"),
        )
        .select(
            "customer_tier",
            "customers",
            mean_money_rounded(F.col("_cents"), F.col("customers")).alias(
                "avg_lifetime_value"
            ),
        )
        .orderBy(F.col("avg_lifetime_value").desc(), F.col("customer_tier"))
    )


def revenue_above(gold: DataFrame, min_revenue: float = 1000) -> DataFrame:
    """Gold rows whose total revenue is strictly above ``min_revenue``."""
    return gold.filter(F.col("total_revenue") > F.lit(min_revenue))
