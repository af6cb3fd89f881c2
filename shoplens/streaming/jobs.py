"""Streaming jobs: ingest CSV lines, maintain silver and gold, apply update batches.

Each job reads its source table as a file stream (new files arriving in the
source folder are new input), keeps its progress in a checkpoint folder under
the session's checkpoint root, and writes through ``foreachBatch`` into
per-batch outputs that are idempotent on replay (see ``batched``). A stopped
job started again resumes from its checkpoint without losing or repeating
rows. Run with the ``availableNow`` trigger, a job processes everything that
has arrived and returns its final table.

Stream order is the order rows arrived: file modification time, then file
path, then the row's position in its file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.columns import cents_to_money, to_cents, utc_date
from shoplens.operators.cleaning import dedupe_in_ranges, silver_filter
from shoplens.operators.incremental import latest_per_key
from shoplens.plans.common import scoped_name, store
from shoplens.plans.history import applied_through, apply_batch, daily_events, stored_events
from shoplens.schema import (
    EVENT_COLUMNS,
    EVENT_FILES_SCHEMA,
    EVENT_KEY,
    EVENT_SCHEMA,
    EVENT_UPDATES_SCHEMA,
)
from shoplens.session import checkpoint_path, output_path, output_root
from shoplens.sources.csv_lines import parse_event_lines
from shoplens.sources.store import DAY, days_in, event_day
from shoplens.sources.tables import read_clickstream
from shoplens.streaming.batched import BatchedTable

ORDER = ("_arrived", "_file", "_row")


class StopRequested(RuntimeError):
    """Raised inside a micro-batch to simulate a stop after its output is written."""


def source_glob(root: str, table: str) -> str:
    """Stream source path: the table's Parquet file(s) in ``root``.

    A folder ``<table>.parquet`` of files, or a single file of that name; the
    glob form lets the file stream source accept either.
    """
    return f"{root.rstrip('/')}/{table}.parque[t]"


def read_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(path)
    return stream.select(
        *[F.col(f.name) for f in schema.fields],
        F.col("_metadata.file_modification_time").alias("_arrived"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )


def run_available(
    stream: DataFrame,
    name: str,
    root: str,
    handle: Callable[[DataFrame, int], None],
    stop_after_batch: int | None = None,
) -> None:
    """Process everything available now through ``handle``, with saved progress.

    The progress folder is keyed by the source folder and by the output root:
    progress only describes the outputs written next to it, so a job pointed
    at a new output location starts from the beginning instead of skipping
    input whose results are not there.
    """
    spark = stream.sparkSession
    progress = checkpoint_path(spark, scoped_name(name, f"{root}|{output_root(spark)}"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        handle(batch, batch_id)
        if stop_after_batch is not None and batch_id >= stop_after_batch:
            raise StopRequested(f"stop requested after batch {batch_id}")

    query = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", progress)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _order(df: DataFrame) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in ORDER]


# -- CSV lines -> typed raw table and quarantine ------------------------------------------
PARSED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("valid", T.BooleanType()),
        T.StructField("reason", T.StringType()),
        *EVENT_SCHEMA.fields,
    ]
)


def stream_ingest_event_files(
    spark: SparkSession,
    root: str,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    stop_after_batch: int | None = None,
) -> DataFrame:
    """Parse arriving CSV lines once each into the typed raw table and quarantine."""
    base = output_path(spark, scoped_name("stream_event_files", root))
    parsed_table = BatchedTable(spark, f"{base}/parsed", PARSED_SCHEMA)
    raw_table = BatchedTable(spark, f"{base}/raw_events", EVENT_SCHEMA)
    quarantine = BatchedTable(
        spark,
        f"{base}/quarantine",
        T.StructType([PARSED_SCHEMA["file_name"], PARSED_SCHEMA["line_no"], PARSED_SCHEMA["reason"]]),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("file_name", "line_no", "line")
        parsed_table.write(parse_event_lines(lines), batch_id)
        this_batch = parsed_table.read_batch(batch_id)
        raw_table.write(this_batch.filter(F.col("valid")).select(*EVENT_COLUMNS), batch_id)
        quarantine.write(
            this_batch.filter(~F.col("valid")).select("file_name", "line_no", "reason"), batch_id
        )

    stream = read_stream(
        spark, source or source_glob(root, "event_files"), EVENT_FILES_SCHEMA, max_files_per_trigger
    )
    run_available(stream, "stream_ingest_event_files", root, handle, stop_after_batch)
    return parsed_table.read()


# -- clickstream -> silver (first row per key in stream order) ---------------------------
def _new_silver_rows(batch: DataFrame, silver: BatchedTable, batch_id: int) -> DataFrame:
    """Rows of this micro-batch that start a new event key, first in stream order, gathered by day.

    Only the days in the micro-batch can hold its keys, so only these are read. Keys seen
    before have no place in the stream order and come first, so they hold back their repeats.
    """
    rows = batch.filter(silver_filter(batch)).select(*silver.columns, *ORDER)
    seen_keys = silver.read(below=batch_id, days=days_in(rows)).select(*EVENT_KEY)
    both = rows.unionByName(seen_keys, allowMissingColumns=True).select("*", event_day())
    first = dedupe_in_ranges(both, DAY, EVENT_KEY, _order(rows))
    return first.filter(F.col("_row").isNotNull()).select(*silver.columns)


def stream_build_silver(
    spark: SparkSession,
    root: str,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    stop_after_batch: int | None = None,
) -> DataFrame:
    """Keep the first row of every event key, however late its repeats arrive."""
    base = output_path(spark, scoped_name("stream_silver", root))
    silver = BatchedTable(spark, f"{base}/silver", EVENT_SCHEMA, by_day=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        silver.write(_new_silver_rows(batch, silver, batch_id), batch_id, gathered=True)

    stream = read_stream(
        spark, source or source_glob(root, "clickstream"), EVENT_SCHEMA, max_files_per_trigger
    )
    run_available(stream, "stream_build_silver", root, handle, stop_after_batch)
    return silver.read()


# -- clickstream -> silver -> daily sales -----------------------------------------------
#: What daily sales need of a silver row; the rest, most of its size, is neither shuffled nor stored.
SALES_ROWS = T.StructType([EVENT_SCHEMA[c] for c in (*EVENT_KEY, "event_type", "price")])
DELTA_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("events", T.LongType()),
        T.StructField("cents", T.LongType()),
    ]
)


def stream_daily_sales(
    spark: SparkSession,
    root: str,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    stop_after_batch: int | None = None,
) -> DataFrame:
    """Daily sales kept current as events stream in; late events count on their own day.

    Each micro-batch adds the counts and cent sums of its new silver rows as a
    per-batch delta; gold is the sum of all deltas (one small row per date,
    type and batch), rewritten as a new snapshot after every batch.
    """
    base = output_path(spark, scoped_name("stream_daily_sales", root))
    silver = BatchedTable(spark, f"{base}/silver", SALES_ROWS, by_day=True)
    deltas = BatchedTable(spark, f"{base}/deltas", DELTA_SCHEMA)
    s = store(spark)
    gold_table = scoped_name("stream_gold_daily_sales", root)

    def gold_from(d: DataFrame) -> DataFrame:
        return d.groupBy("event_date", "event_type").agg(
            F.sum("events").alias("total_events"),
            cents_to_money(F.sum("cents")).alias("total_revenue"),
        )

    def handle(batch: DataFrame, batch_id: int) -> None:
        silver.write(_new_silver_rows(batch, silver, batch_id), batch_id, gathered=True)
        delta = silver.read_batch(batch_id).groupBy(
            utc_date("event_time").alias("event_date"), F.col("event_type")
        ).agg(F.count(F.lit(1)).alias("events"), F.sum(to_cents("price")).alias("cents"))
        deltas.write(delta, batch_id)
        s.replace(gold_from(deltas.read()), gold_table)

    stream = read_stream(
        spark, source or source_glob(root, "clickstream"), EVENT_SCHEMA, max_files_per_trigger
    )
    run_available(stream, "stream_daily_sales", root, handle, stop_after_batch)
    return gold_from(deltas.read()).select(
        "event_date", "event_type", F.col("total_events").cast("bigint"), "total_revenue"
    )


# -- update batches applied as they complete ---------------------------------------------
def stream_merge_event_updates(
    spark: SparkSession,
    root: str,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    stop_after_batch: int | None = None,
) -> DataFrame:
    """Apply update batches to the stored clickstream table as they stream in.

    Arriving rows are staged per micro-batch. An update batch is closed once
    a later batch id has arrived (batches arrive in order). Closed batches are
    merged in ascending order, each as one upsert that the table notes, so a restart resumes after the last applied batch and never
    applies one twice. The newest batch may still grow: it is merged into the
    returned rows only, and stored when it closes. New rows for a batch that is
    already stored raise an error.
    """
    base = output_path(spark, scoped_name("stream_updates", root))
    staging = BatchedTable(spark, f"{base}/staging", EVENT_UPDATES_SCHEMA)
    table = scoped_name("events_stream_updated", root)

    if applied_through(spark, table) is None:
        daily_events(spark, table).create(read_clickstream(spark, root).select("*", event_day()))

    def arrived(b: int) -> DataFrame:
        rows = staging.read().filter(F.col("batch_id") == F.lit(b))
        return latest_per_key(rows, EVENT_KEY, "update_id").select(*EVENT_COLUMNS)

    def waiting() -> list[int]:
        done = applied_through(spark, table)
        staged = staging.read().select("batch_id").filter(F.col("batch_id") > F.lit(done))
        return sorted(r.batch_id for r in staged.distinct().collect())

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not staging.has(batch_id):  # a repeated micro-batch has been checked before
            done = applied_through(spark, table)
            late = batch.filter(F.col("batch_id") <= F.lit(done)).select("batch_id").limit(1).collect()
            if late:
                raise ValueError(f"rows arrived for update batch {late[0].batch_id}, which is already applied")
        staging.write(batch.select(*[f.name for f in EVENT_UPDATES_SCHEMA.fields]), batch_id)
        for b in waiting()[:-1]:
            apply_batch(spark, table, arrived(b), b)

    stream = read_stream(
        spark,
        source or source_glob(root, "event_updates"),
        EVENT_UPDATES_SCHEMA,
        max_files_per_trigger,
    )
    run_available(stream, "stream_merge_event_updates", root, handle, stop_after_batch)
    still_open = waiting()
    return stored_events(spark, table, arrived(still_open[-1]) if still_open else None)


__all__ = [
    "stream_ingest_event_files",
    "stream_build_silver",
    "stream_daily_sales",
    "stream_merge_event_updates",
]
