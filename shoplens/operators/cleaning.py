"""Cleaning: the silver filter, one row per event key, and the reject report.

Deduplication keeps one whole row per key with a fixed survivor rule, so the
result never depends on partitioning or arrival order: smallest event_type
(code-point order), then lowest price, then the smallest remaining columns in
column order, nulls last throughout.

Plan: ``row_number() == 1`` over the key is planned by Spark as a
``WindowGroupLimit`` that keeps only the best row per key *inside each map
task before the shuffle*. A hot key (a crawler's burst of identical rows)
therefore ships at most one row per map task, not all of its copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.schema import EVENT_KEY

SURVIVOR_LEADING = ("event_type", "price")


def survivor_columns(columns: Sequence[str], keys: Sequence[str] = EVENT_KEY) -> list[str]:
    """Those of ``columns`` that the survivor rule compares, in its order."""
    leading = [c for c in SURVIVOR_LEADING if c in columns and c not in keys]
    return [*leading, *[c for c in columns if c not in keys and c not in leading]]


def survivor_order(df: DataFrame, keys: Sequence[str] = EVENT_KEY) -> list[Column]:
    """Ordering that puts the surviving row of a key first."""
    return [F.col(c).asc_nulls_last() for c in survivor_columns(df.columns, keys)]


def dedupe_by_key(
    df: DataFrame,
    keys: Sequence[str] = EVENT_KEY,
    order_by: Sequence[Column] | None = None,
) -> DataFrame:
    """One whole row per key (nulls compare equal), the survivor rule's first."""
    keys = list(keys)
    order = list(order_by) if order_by is not None else survivor_order(df, keys)
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def dedupe_in_ranges(
    df: DataFrame,
    lead: str,
    keys: Sequence[str] = EVENT_KEY,
    order_by: Sequence[Column] | None = None,
) -> DataFrame:
    """As :func:`dedupe_by_key`, for rows that are then stored by column ``lead``.

    ``lead`` follows from the key, as the day follows from an event's time. Each task gets
    a range of ``lead`` and the keys, so that one shuffle serves both the comparison and a few
    files for each value of ``lead``. All copies of a key reach one task, which sorts
    them on disk if they are many.
    """
    ranges = df.repartitionByRange(lead, *keys)
    return dedupe_by_key(ranges, [lead, *keys], order_by)


def silver_filter(df: DataFrame) -> Column:
    """Rows silver keeps before deduplication: a user, a product, a number above 0 as price."""
    return (
        F.col("user_id").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("price").isNotNull()
        & (F.col("price") > F.lit(0))
        & ~F.isnan("price")
    )


def silver_layer(bronze: DataFrame) -> DataFrame:
    """Clean bronze into silver: filter, then one row per event key.

    Idempotent: applying it to its own output returns the same rows.
    """
    return dedupe_by_key(bronze.filter(silver_filter(bronze)), EVENT_KEY)


def reject_reason() -> Column:
    """First silver rule a row fails, or null when it passes the filter."""
    return (
        F.when(F.col("user_id").isNull(), F.lit("null_user"))
        .when(F.col("product_id").isNull(), F.lit("null_product"))
        .when(
            F.col("price").isNull() | ~(F.col("price") > F.lit(0)) | F.isnan("price"),
            F.lit("bad_price"),
        )
    )


def silver_rejects(bronze: DataFrame, row_id: Sequence[str]) -> DataFrame:
    """Every bronze row that silver drops, once, with the first rule it fails.

    ``row_id`` names columns that identify a bronze row uniquely (for a
    Parquet scan: file path and row index). Rows passing the filter but not
    chosen as their key's survivor are 'repeated_key'. Partial counts find the
    keys with more than one row; only the rows of those keys are compared. Their
    survivors are found with the pre-shuffle top-1 of :func:`dedupe_by_key` and
    removed by an anti-join on the unique row id, so a key with millions of
    copies is never gathered into one task.
    """
    row_id = list(row_id)
    payload = [c for c in bronze.columns if c not in row_id]
    reason = reject_reason()
    failing = bronze.filter(reason.isNotNull()).select(
        *payload, reason.alias("reason")
    )
    passing = bronze.filter(reason.isNull())
    repeats = (
        passing.groupBy(*[F.col(k).alias(f"_r_{k}") for k in EVENT_KEY])
        .agg(F.count(F.lit(1)).alias("_copies"))
        .filter(F.col("_copies") > 1)
    )
    same_key = F.lit(True)
    for k in EVENT_KEY:
        same_key = same_key & F.col(k).eqNullSafe(F.col(f"_r_{k}"))
    candidates = passing.join(repeats, on=same_key, how="left_semi")
    survivors = dedupe_by_key(
        candidates, EVENT_KEY, survivor_order(candidates.select(*payload), EVENT_KEY)
    ).select(*row_id)
    repeated = (
        candidates.join(survivors, on=row_id, how="left_anti")
        .select(*payload, F.lit("repeated_key").alias("reason"))
    )
    return failing.unionByName(repeated)


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows with no null in any column and no NaN in a floating column."""
    return df.dropna(how="any")
