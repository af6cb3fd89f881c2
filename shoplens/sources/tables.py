"""Typed reads of the shop's source tables.

Every table is read with its declared schema (never inferred, which would
cost an extra pass over the data). Parquet scans keep column pruning and
filter pushdown, so callers select and filter freely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.schema import SOURCE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read source table ``name`` from folder ``root`` with its declared columns.

    Columns are cast to the declared types in declared order, so a source
    written with a narrower integer type still yields the documented schema.
    """
    df = spark.read.parquet(table_path(root, name))
    schema = SOURCE_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def read_clickstream(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "clickstream")
