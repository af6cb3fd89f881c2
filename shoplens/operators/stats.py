"""Statistics: summaries, correlation, independence test and sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions import kernels
from shoplens.functions.columns import purchase_flag, utc_date


def describe_columns(df: DataFrame, columns: Sequence[str] = ("price",)) -> DataFrame:
    """count, mean, sample stddev, min and max per column, as numbers.

    One aggregation pass computes every statistic of every column; ``stack``
    then turns the single wide row into one row per column.
    """
    columns = list(columns)
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"c{i}"),
            F.avg(x).alias(f"m{i}"),
            F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"),
            F.max(x).alias(f"hi{i}"),
        ]
    wide = df.agg(*aggs)
    args = ", ".join(
        f"'{c}', c{i}, m{i}, IF(c{i} < 2, NULL, s{i}), lo{i}, hi{i}"
        for i, c in enumerate(columns)
    )
    return wide.selectExpr(
        f"stack({len(columns)}, {args}) AS (column_name, count, mean, stddev, min, max)"
    )


def correlation(df: DataFrame, x: str, y: str) -> DataFrame:
    """Pearson correlation of two columns over rows where both are present.

    Null when either has zero variance or there are fewer than two rows
    (``corr`` itself would return NaN or fail under ANSI mode).
    """
    pairs = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    pairs = pairs.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp("x", "y").alias("cov"),
        F.stddev_samp("x").alias("sx"),
        F.stddev_samp("y").alias("sy"),
    )
    value = F.when(
        (F.col("n") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0),
        F.col("cov") / (F.col("sx") * F.col("sy")),
    )
    return stats.select(value.cast("double").alias("correlation"))


def price_purchase_correlation(silver: DataFrame) -> DataFrame:
    """Correlation between price and the 0/1 purchase flag."""
    return correlation(
        silver.select("price", purchase_flag("event_type").alias("is_purchase")),
        "price",
        "is_purchase",
    )


# -- chi-square test of independence -------------------------------------------
def chi_square_independence(counts: DataFrame, row: str, col: str, count: str = "count") -> DataFrame:
    """Pearson chi-square test of independence of a two-way count table.

    ``counts`` holds one row per occurring (row, col) cell; absent cells
    count as 0. The table is folded per column value into its per-row counts
    (one row per column category), so only the small contingency table is
    ever shuffled. Expected counts come from the margins; the upper-tail
    probability is evaluated by a vectorised pandas function on the one
    summary row.
    """
    cells = counts.filter(F.col(row).isNotNull() & F.col(col).isNotNull())
    row_values = Window.partitionBy(F.lit(0))
    per_cell = cells.select(
        F.col(row).alias("r"), F.col(col).alias("c"), F.col(count).cast("double").alias("o")
    )
    margins = per_cell.select(
        "r",
        "c",
        "o",
        F.sum("o").over(Window.partitionBy("r")).alias("row_total"),
        F.sum("o").over(Window.partitionBy("c")).alias("col_total"),
        F.sum("o").over(row_values).alias("n"),
        F.size(F.collect_set("r").over(row_values)).alias("n_rows"),
        F.size(F.collect_set("c").over(row_values)).alias("n_cols"),
    )
    # Observed cells contribute (o - e)^2 / e; absent cells contribute e each,
    # which is the total expected mass minus the expected mass of observed cells.
    contrib = margins.select(
        ((F.col("o") - F.col("row_total") * F.col("col_total") / F.col("n")) ** 2
         / (F.col("row_total") * F.col("col_total") / F.col("n"))).alias("term"),
        (F.col("row_total") * F.col("col_total") / F.col("n")).alias("expected"),
        "n",
        "n_rows",
        "n_cols",
    )
    summary = contrib.agg(
        (F.sum("term") + (F.max("n") - F.sum("expected"))).alias("chi2"),
        ((F.max("n_rows") - 1) * (F.max("n_cols") - 1)).cast("bigint").alias("dof"),
    )

    upper_tail = F.pandas_udf(kernels.chi2_upper_tail_series, T.DoubleType())
    return summary.select(
        "chi2", "dof", upper_tail(F.col("chi2"), F.col("dof").cast("double")).alias("p_value")
    )


# -- sketches -------------------------------------------------------------------
def approx_distinct_users_daily(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct users per UTC date (relative std. error ``rsd``)."""
    return (
        events.filter(F.col("event_time").isNotNull())
        .groupBy(utc_date("event_time").alias("event_date"))
        .agg(F.approx_count_distinct("user_id", rsd).alias("distinct_users"))
    )


def approx_quantiles(
    df: DataFrame,
    by: str,
    value: str = "price",
    quantiles: Sequence[float] = (0.25, 0.5, 0.75, 0.99),
    names: Sequence[str] = ("p25", "p50", "p75", "p99"),
    accuracy: int = 10_000,
) -> DataFrame:
    """Greenwald-Khanna quantile sketches per group (rank error 1/accuracy)."""
    sketch = F.percentile_approx(F.col(value), list(quantiles), accuracy)
    grouped = df.filter(F.col(value).isNotNull()).groupBy(by).agg(sketch.alias("_q"))
    return grouped.select(
        by, *[F.col("_q")[i].alias(name) for i, name in enumerate(names)]
    )


def heavy_hitters(
    df: DataFrame, item: str, share: float = 0.01
) -> DataFrame:
    """Items whose count exceeds ``share`` of all rows, with their counts.

    Counting per item is a partially aggregated group-by (each task sends one
    row per item it saw), which is both cheaper and more exact than a sketch
    at this threshold; the grand total is a scalar subquery.
    """
    counts = df.groupBy(item).agg(F.count(F.lit(1)).alias("views"))
    total = df.select(F.count(F.lit(1))).scalar()
    return counts.filter(F.col("views") > F.lit(float(share)) * total)
