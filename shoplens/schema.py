"""Schemas and key definitions of the shop's event tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The event key: one logical event per (user, time, product). Nothing enforces it.
EVENT_KEY = ("user_id", "event_time", "product_id")

# Column order of raw clickstream events.
EVENT_COLUMNS = (
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("category_code", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_session", T.StringType()),
    ]
)

# Payload columns of the load-stamped history (no category_id, no session).
LOAD_PAYLOAD_COLUMNS = (
    "event_time",
    "event_type",
    "product_id",
    "category_code",
    "brand",
    "price",
    "user_id",
)
LOAD_STAMP_COLUMNS = ("load_version", "loaded_at", "load_mode")

EVENT_LOADS_SCHEMA = T.StructType(
    [
        T.StructField("load_version", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("load_mode", T.StringType()),
    ]
    + [f for f in EVENT_SCHEMA.fields if f.name in LOAD_PAYLOAD_COLUMNS]
)

EVENT_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("batch_time", T.TimestampType()),
    ]
    + list(EVENT_SCHEMA.fields)
)

EVENT_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

CATEGORIES_SCHEMA = T.StructType(
    [
        T.StructField("category_id", T.LongType()),
        T.StructField("category_code", T.StringType()),
    ]
)

PRODUCT_REVIEWS_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("review_time", T.TimestampType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("review_text", T.StringType()),
    ]
)

_KV_STRING = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]
)
_KV_DOUBLE = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", T.DoubleType())]
)

MODEL_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("experiment_name", T.StringType()),
        T.StructField("run_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("params", T.ArrayType(_KV_STRING)),
        T.StructField("metrics", T.ArrayType(_KV_DOUBLE)),
        T.StructField("artifact_uri", T.StringType()),
    ]
)

SOURCE_SCHEMAS = {
    "clickstream": EVENT_SCHEMA,
    "event_files": EVENT_FILES_SCHEMA,
    "event_updates": EVENT_UPDATES_SCHEMA,
    "event_loads": EVENT_LOADS_SCHEMA,
    "categories": CATEGORIES_SCHEMA,
    "product_reviews": PRODUCT_REVIEWS_SCHEMA,
    "model_runs": MODEL_RUNS_SCHEMA,
}
