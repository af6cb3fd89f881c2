"""Layer jobs: bronze, silver and gold, their refresh, publication and views."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.columns import utc_date
from shoplens.operators.cleaning import silver_layer, silver_rejects
from shoplens.operators.layers import bronze_layer, daily_sales
from shoplens.operators.reports import (
    conversion_funnel,
    customer_tiers,
    daily_revenue,
    revenue_moving_average,
    top_brands,
    top_products,
)
from shoplens.plans.common import GOLD_CTE, SILVER_CTE, scoped_name, store
from shoplens.schema import EVENT_COLUMNS, EVENT_SCHEMA
from shoplens.session import output_path
from shoplens.sources.csv_lines import number_lines, parse_event_lines, read_lines
from shoplens.sources.sinks import publish_table, read_csv, republish_table, table_row_counts, write_csv
from shoplens.sources.tables import read_clickstream, read_source, table_path

BRONZE = "bronze_events"
SILVER = "silver_events"
GOLD = "gold_daily_sales"
SILVER_BY_TYPE = "silver_by_type"
LAYER_TABLES = {"bronze": BRONZE, "silver": SILVER, "gold": GOLD}
LAYER_ORDER = ("bronze", "silver", "gold")
#: Catalogue names of the layers, once they are published.
PUBLISHED = {BRONZE: "bronze.events", SILVER: "silver.events", GOLD: "gold.daily_sales"}


def _stored_count(spark: SparkSession, table: str, label_name: str, label: str) -> DataFrame:
    return store(spark).read(table).agg(
        F.lit(label).alias(label_name), F.count(F.lit(1)).alias("row_count")
    )


# -- single layers ----------------------------------------------------------------
def write_layer(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """Replace a stored layer and keep its published name, if it has one, current."""
    s = store(spark)
    s.replace(rows, table)
    if table in PUBLISHED:
        republish_table(spark, PUBLISHED[table], s.path(table))
    return s.read(table)


def write_bronze(spark: SparkSession, raw: DataFrame, ingested_at: dt.datetime | None = None) -> DataFrame:
    return write_layer(spark, bronze_layer(raw, ingested_at), BRONZE)


def write_silver(spark: SparkSession, bronze: DataFrame) -> DataFrame:
    return write_layer(spark, silver_layer(bronze), SILVER)


def write_gold(spark: SparkSession, silver: DataFrame) -> DataFrame:
    return write_layer(spark, daily_sales(silver), GOLD)


def ingest_bronze(spark: SparkSession, root: str, ingested_at: dt.datetime | None = None) -> DataFrame:
    """Land every clickstream row in bronze with one ingestion time; replace bronze."""
    return write_bronze(spark, read_clickstream(spark, root), ingested_at)


def build_silver(spark: SparkSession, root: str) -> DataFrame:
    """Clean clickstream (as bronze) into silver and replace the stored silver table.

    The stored bronze ingestion time is not part of the event row, so silver
    carries the nine event columns.
    """
    return write_silver(spark, read_clickstream(spark, root))


def build_gold_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Aggregate silver (built from clickstream) into gold daily sales; replace gold."""
    return write_gold(spark, silver_layer(read_clickstream(spark, root)))


def silver_rejects_report(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine every clickstream row silver drops, with the first rule it fails.

    Parquet's per-file row index identifies each raw row, which lets the
    survivors be removed by an anti-join on a unique id.
    """
    raw = spark.read.parquet(table_path(root, "clickstream")).select(
        *EVENT_COLUMNS,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    typed = read_clickstream(spark, root)
    raw = raw.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in typed.schema.fields],
        "_file",
        "_row",
    )
    s = store(spark)
    s.replace(silver_rejects(raw, ["_file", "_row"]), "silver_rejects")
    return s.read("silver_rejects")


# -- the whole pipeline ------------------------------------------------------------
def refresh_layers(
    spark: SparkSession,
    root: str,
    layers: Sequence[str] = LAYER_ORDER,
    ingested_at: dt.datetime | None = None,
) -> DataFrame:
    """Rebuild the named layers in dependency order from the stored layer before.

    Unknown names fail before anything is written. Each layer is written as a
    new committed snapshot, so a stop part-way leaves every table complete
    and a rerun yields the same tables.
    """
    requested = list(layers)
    unknown = sorted(set(requested) - set(LAYER_ORDER))
    if unknown:
        raise ValueError(f"unknown layers {unknown}; choose from {list(LAYER_ORDER)}")
    s = store(spark)
    counts = []
    for layer in LAYER_ORDER:
        if layer not in requested:
            continue
        if layer == "bronze":
            write_bronze(spark, read_clickstream(spark, root), ingested_at)
        elif layer == "silver":
            write_silver(spark, s.read(BRONZE))
        else:
            write_gold(spark, s.read(SILVER))
        counts.append(_stored_count(spark, LAYER_TABLES[layer], "layer", layer))
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def revenue_trend_end_to_end(spark: SparkSession, root: str) -> DataFrame:
    """Raw clickstream -> bronze -> silver -> gold, then the 7-row revenue trend."""
    bronze = write_bronze(spark, read_clickstream(spark, root))
    silver = write_silver(spark, bronze)
    gold = write_gold(spark, silver)
    return revenue_moving_average(daily_revenue(gold))


def register_layer_tables(spark: SparkSession, root: str) -> DataFrame:
    """Publish bronze.events, silver.events and gold.daily_sales; rerun-safe."""
    s = store(spark)
    bronze = write_bronze(spark, read_clickstream(spark, root))
    silver = write_silver(spark, bronze)
    write_gold(spark, silver)
    names = [("bronze", "events", BRONZE), ("silver", "events", SILVER), ("gold", "daily_sales", GOLD)]
    for namespace, table, stored in names:
        publish_table(spark, f"{namespace}.{table}", s.path(stored))
    return table_row_counts(spark, [(ns, t) for ns, t, _ in names])


def revenue_view(spark: SparkSession, root: str, min_revenue: float = 1000) -> DataFrame:
    """Create or replace gold.revenue_view: gold rows above ``min_revenue``."""
    s = store(spark)
    write_gold(spark, silver_layer(read_clickstream(spark, root)))
    publish_table(spark, "gold.daily_sales", s.path(GOLD))
    spark.sql(
        "CREATE OR REPLACE VIEW gold.revenue_view AS "
        f"SELECT * FROM gold.daily_sales WHERE total_revenue > {float(min_revenue)!r}"
    )
    return spark.table("gold.revenue_view")


def partitioned_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver plus its UTC event_date, stored partitioned by event_type."""
    silver = silver_layer(read_clickstream(spark, root))
    return write_partitioned_silver(spark, root, silver.withColumn("event_date", utc_date("event_time")))


def write_partitioned_silver(
    spark: SparkSession, root: str, silver: DataFrame, table: str = SILVER_BY_TYPE
) -> DataFrame:
    """Store dated silver rows partitioned by event_type and read them back.

    Null and empty types share a folder, so a flag is stored to tell them apart.
    """
    is_empty = F.coalesce(F.col("event_type") == "", F.lit(False))
    store(spark).replace(
        silver.withColumn("type_is_empty", is_empty), scoped_name(table, root), partition_by=["event_type"]
    )
    return read_partitioned_silver(spark, root, table)


def read_partitioned_silver(spark: SparkSession, root: str, table: str = SILVER_BY_TYPE) -> DataFrame:
    """Read a type-partitioned silver copy back in the silver column order.

    The schema is given, so partition values are never type-inferred: an
    event_type such as '123' stays text. Filters on a type still read only its
    own folder.
    """
    schema = T.StructType([*EVENT_SCHEMA.fields, T.StructField("event_date", T.DateType()),
                           T.StructField("type_is_empty", T.BooleanType())])
    stored = spark.read.schema(schema).parquet(store(spark).path(scoped_name(table, root)))
    typed = stored.filter(F.col("event_type").isNotNull())
    others = stored.filter(F.col("event_type").isNull())
    others = others.withColumn("event_type", F.when(F.col("type_is_empty"), F.lit("")))
    return typed.unionByName(others).select(*EVENT_COLUMNS, "event_date")


def store_parsed_lines(spark: SparkSession, lines: DataFrame, prefix: str) -> DataFrame:
    """Parse CSV lines once into stored tables: all rows, the valid events, the quarantine.

    The valid events and the quarantine are cut from the stored rows, so no line is parsed twice.
    """
    s = store(spark)
    s.replace(parse_event_lines(lines), f"{prefix}_parsed")
    parsed = s.read(f"{prefix}_parsed")
    s.replace(parsed.filter(F.col("valid")).select(*EVENT_COLUMNS), f"{prefix}_events")
    s.replace(parsed.filter(~F.col("valid")).select("file_name", "line_no", "reason"), f"{prefix}_quarantine")
    return parsed


def csv_to_gold_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Raw CSV lines -> parsed and quarantined -> bronze -> silver -> gold.

    The file drops have layers of their own beside those of the clickstream.
    """
    store_parsed_lines(spark, read_source(spark, root, "event_files"), "event_files")
    bronze = write_layer(spark, bronze_layer(store(spark).read("event_files_events")), "event_files_bronze")
    silver = write_layer(spark, silver_layer(bronze), "event_files_silver")
    return write_layer(spark, daily_sales(silver), "event_files_gold")


def convert_events_to_table(spark: SparkSession, root: str, namespace: str = "default") -> DataFrame:
    """Store clickstream as Parquet at a path, as table events_table and as events_copy.

    events_copy is created from a query over events_table into a fresh
    snapshot folder; both names are re-pointed on a rerun.
    """
    s = store(spark)
    s.replace(read_clickstream(spark, root), "events_columnar")
    publish_table(spark, f"{namespace}.events_table", s.path("events_columnar"))
    copy_path = s.next_path("events_copy")
    copy_name = f"`{namespace}`.`events_copy`"
    spark.sql(f"DROP TABLE IF EXISTS {copy_name}")
    spark.sql(
        f"CREATE TABLE {copy_name} USING parquet LOCATION '{copy_path}' "
        f"AS SELECT * FROM `{namespace}`.`events_table`"
    )
    listed = {t.name for t in spark.catalog.listTables(namespace)}
    missing = {"events_table", "events_copy"} - listed
    if missing:
        raise RuntimeError(f"tables not listed after creation: {sorted(missing)}")
    return spark.table(copy_name)


def export_results(spark: SparkSession, root: str, path: str | None = None, k: int = 5) -> DataFrame:
    """Write the top-brands report to folder ``path`` as headered CSV and read it back typed.

    The new files replace the contents of the folder.
    """
    report = top_brands(read_clickstream(spark, root), k)
    folder = path or output_path(spark, "exports", "top_brands")
    write_csv(report, folder)
    return read_csv(spark, folder, report.schema)


def refresh_dashboard_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the dashboard datasets from silver and gold; row count per dataset."""
    s = store(spark)
    silver = write_silver(spark, read_clickstream(spark, root))
    gold = write_gold(spark, silver)
    datasets = {
        "revenue_trend": revenue_moving_average(daily_revenue(gold)),
        "conversion_funnel": conversion_funnel(silver),
        "top_products": top_products(silver),
        "customer_tiers": customer_tiers(silver),
    }
    counts = []
    for name, df in datasets.items():
        s.replace(df, f"dashboard_{name}")
        counts.append(_stored_count(spark, f"dashboard_{name}", "dataset", name))
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def parse_event_files(spark: SparkSession, root: str) -> DataFrame:
    """Parse the CSV drops; store valid rows as typed raw events, bad lines in quarantine."""
    return store_parsed_lines(spark, read_source(spark, root, "event_files"), "event_files")


def import_csv_folder(spark: SparkSession, path: str) -> DataFrame:
    """Load all CSV files of folder ``path`` into a stored, typed events table.

    Every file starts with a header line. Bad lines are set aside with file name and line
    number. The files' contents replace those of earlier imports.
    """
    with store(spark).scratch(read_lines(spark, path)) as blocks:
        return store_parsed_lines(spark, number_lines(blocks), "imported")


# -- reference SQL (DuckDB) stating what the layer jobs return -------------------------

BUILD_SILVER_SQL = f"WITH {SILVER_CTE} SELECT * FROM silver"

BUILD_GOLD_DAILY_SALES_SQL = f"WITH {GOLD_CTE} SELECT * FROM gold"

REVENUE_VIEW_SQL = f"WITH {GOLD_CTE} SELECT * FROM gold WHERE total_revenue > 1000"

PARTITIONED_SILVER_SQL = f"""
WITH {SILVER_CTE}
SELECT *, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date FROM silver"""

SILVER_REJECTS_SQL = """
WITH r AS (
  SELECT *, CASE WHEN user_id IS NULL THEN 'null_user'
                 WHEN product_id IS NULL THEN 'null_product'
                 WHEN price IS NULL OR NOT price > 0 OR isnan(price) THEN 'bad_price' END AS reason
  FROM clickstream),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY user_id, event_time, product_id
    ORDER BY event_type ASC NULLS LAST, price ASC NULLS LAST, category_id ASC NULLS LAST,
             category_code ASC NULLS LAST, brand ASC NULLS LAST,
             user_session ASC NULLS LAST) AS rn
  FROM r WHERE reason IS NULL)
SELECT event_time, event_type, product_id, category_id, category_code, brand, price,
       user_id, user_session, reason
FROM r WHERE reason IS NOT NULL
UNION ALL
SELECT event_time, event_type, product_id, category_id, category_code, brand, price,
       user_id, user_session, 'repeated_key' AS reason
FROM ranked WHERE rn > 1"""

REFRESH_LAYERS_SQL = f"""
WITH {GOLD_CTE}
SELECT 'bronze' AS layer, CAST(count(*) AS BIGINT) AS row_count FROM clickstream
UNION ALL SELECT 'silver', CAST(count(*) AS BIGINT) FROM silver
UNION ALL SELECT 'gold', CAST(count(*) AS BIGINT) FROM gold"""

REGISTER_LAYER_TABLES_SQL = f"""
WITH {GOLD_CTE}
SELECT 'bronze' AS namespace, 'events' AS table_name, CAST(count(*) AS BIGINT) AS row_count
FROM clickstream
UNION ALL SELECT 'silver', 'events', CAST(count(*) AS BIGINT) FROM silver
UNION ALL SELECT 'gold', 'daily_sales', CAST(count(*) AS BIGINT) FROM gold"""

CONVERT_EVENTS_TO_TABLE_SQL = "SELECT * FROM clickstream"
