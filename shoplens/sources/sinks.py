"""Sinks: named tables in the session catalogue, CSV export, partitioned copies.

Named tables are external Parquet tables pointing at a committed store
snapshot. Publishing a new snapshot only points the entry elsewhere, so the name exists
at every moment, and a rerun never doubles rows or fails because a managed table's folder
already exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


NULL_FIELD = "\\N"
CSV_OPTIONS = {
    "header": "true",
    "nullValue": NULL_FIELD,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")


def publish_table(spark: SparkSession, name: str, path: str, partitioned: bool = False) -> None:
    """Point catalogue table ``name`` (``[namespace.]table``) at Parquet ``path``.

    An entry of that name is moved to the new path and gets new columns. Only when
    columns are gone is it dropped and created again. Fails if the name belongs to a table
    whose files the catalogue manages, as dropping that would delete them.
    """
    if "." in name:
        ensure_namespace(spark, name.split(".")[0])
    quoted = _quote(name)
    location = path.replace("'", "\\'")
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType == "MANAGED":
            raise ValueError(f"{name} is a managed table; choose another name or drop it yourself")
        now, then = ({f.name: f.dataType.simpleString() for f in schema} for schema in (spark.read.parquet(path).schema, spark.table(name).schema))
        if not partitioned and then.items() <= now.items():
            if added := [f"`{c}` {kind}" for c, kind in now.items() if c not in then]:
                spark.sql(f"ALTER TABLE {quoted} ADD COLUMNS ({', '.join(added)})")
            spark.sql(f"ALTER TABLE {quoted} SET LOCATION '{location}'")
            return
        spark.sql(f"DROP TABLE {quoted}")
    spark.sql(f"CREATE TABLE {quoted} USING parquet LOCATION '{location}'")
    if partitioned:
        spark.sql(f"ALTER TABLE {quoted} RECOVER PARTITIONS")


def republish_table(spark: SparkSession, name: str, path: str) -> None:
    """Keep a published table current after its layer was written; unpublished names stay so."""
    if spark.catalog.tableExists(name):
        publish_table(spark, name, path)


def table_row_counts(spark: SparkSession, names: list[tuple[str, str]]) -> DataFrame:
    """(namespace, table_name, row_count) for catalogue tables, as listed."""
    parts = []
    for namespace, table in names:
        listed = {t.name for t in spark.catalog.listTables(namespace)}
        if table not in listed:
            raise LookupError(f"{namespace}.{table} is not listed in the catalogue")
        parts.append(
            spark.table(f"`{namespace}`.`{table}`").agg(
                F.lit(namespace).alias("namespace"),
                F.lit(table).alias("table_name"),
                F.count(F.lit(1)).alias("row_count"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def write_csv(df: DataFrame, path: str) -> None:
    """Headered CSV that keeps values apart: null is ``NULL_FIELD``, '' is quoted, spaces stay.

    The files take the place of whatever the folder held.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)
