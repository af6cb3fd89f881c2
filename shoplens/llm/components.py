"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import checkpointed


def _point_to_least(links: DataFrame, keep_smaller: bool) -> DataFrame:
    """Replace each node's links (node, other) by links to its least neighbour.

    With ``keep_smaller`` a node hands its smaller neighbours to the least of them and
    points there itself; without, it hands on its larger neighbours only.
    """
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    moved = links.join(least, "node")
    if keep_smaller:
        own = least.select("node", F.col("least").alias("other"))
        moved = moved.select(F.col("other").alias("node"), F.col("least").alias("other")).union(own)
    else:
        moved = moved.where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return moved.where("node != other").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every linked node but that one.

    ``links`` has two columns of node numbers. Alternating steps turn every component
    into a star around its smallest node, in about as many rounds as the logarithm of
    its width. Each round is checkpointed; only two totals reach the driver.
    """
    a, b = links.columns
    down = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("other")
    ).distinct()
    before = None
    while True:
        both = down.union(down.select(F.col("other").alias("node"), F.col("node").alias("other")))
        down = checkpointed(_point_to_least(_point_to_least(both, False), True))
        now = down.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            return down.select("node", F.col("other").alias("component"))
        before = now
