"""The product dimension derived from the facts, and event joins to it.

The dimension is not unique on ``product_id`` (a product seen with two
brands, or a brand and null, has two rows), so joins fan out. The dimension
grows with the catalogue, so no broadcast is forced: both sides are dealt out by
product, and a task keeps its part of the dimension as a hash table while the events
stream past it unsorted. Its memory follows the catalogue, not the events, and adaptive
execution splits the partitions of hot products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def product_dimension(events: DataFrame) -> DataFrame:
    """Distinct (product_id, brand) pairs; null is a value like any other."""
    return events.select("product_id", "brand").distinct()


def _dimension_side(events: DataFrame) -> DataFrame:
    return product_dimension(events).select(
        F.col("product_id").alias("_dim_product_id"),
        F.col("brand").alias("product_brand"),
    )


def events_with_products(events: DataFrame, how: str = "inner") -> DataFrame:
    """Events joined on product_id to the dimension, brand as ``product_brand``."""
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    dim = _dimension_side(events).hint("shuffle_hash")
    joined = events.join(
        dim, on=events["product_id"] == dim["_dim_product_id"], how=how
    )
    return joined.select(*events.columns, "product_brand")
