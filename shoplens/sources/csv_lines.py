"""Parse raw CSV lines of the daily event drops into typed events.

Input rows are physical lines ``(file_name, line_no, line)``. Line 1 of each
file is the header and white-space-only lines are skipped; every other line
gives one output row with ``valid`` and, when invalid, a ``reason``.

Rules: fields split on commas outside double quotes; surrounding quotes are
removed; fields are trimmed of spaces; an empty field is null. A line is
valid when it has exactly nine fields, its time is a real time written
``YYYY-MM-DD HH:MM:SS UTC``, the id fields are null or 64-bit integers and the
price is null or a plain decimal number. Invalid lines keep all typed columns
null. Everything is a JVM expression, so parsing runs inside code generation
and scales with the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.schema import EVENT_COLUMNS, EVENT_SCHEMA

# Field separators: each match runs from the end of the previous match (\G)
# over one field -- characters other than comma and quote, or whole quoted
# segments -- up to the comma that ends it, which is replaced by a NUL
# sentinel. One left-to-right pass, linear in the line length, and no match
# can start inside an unclosed quote.
_FIELD_THEN_COMMA = r'\G((?:[^,"]|"[^"]*")*+),'
_SENTINEL = "\u0000"
_TIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC$"
_INTEGER_TEXT = r"^[+-]?\d{1,19}$"
_DECIMAL_TEXT = r"^[+-]?\d+(\.\d+)?$"

PARSED_COLUMNS = ("file_name", "line_no", "valid", "reason", *EVENT_COLUMNS)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of all files in folder ``path``: ``file_name``, ``block``, ``place`` and ``line``.

    Large files are read in blocks by several tasks. ``place`` rises from line to line
    within a block. Only a line feed ends a line.
    """
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """``file_name``, ``line_no`` (from 1) and ``line``, from the stored result of :func:`read_lines`.

    A line's number is its place in the block plus the lines of the file's earlier blocks,
    so only one row for each block is sorted.
    """
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        lines.groupBy("file_name", "block")
        .agg(F.min("place").alias("first"), F.count("*").alias("lines"))
        .withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0)))
    )
    number = F.col("before") + F.col("place") - F.col("first") + 1
    return lines.join(blocks, ["file_name", "block"]).select("file_name", number.alias("line_no"), "line")


def _clean_field(raw: Column) -> Column:
    """Trim, remove one pair of surrounding quotes (unescaping ""), trim; '' -> null."""
    trimmed = F.trim(raw)
    unquoted = F.when(
        trimmed.rlike(r'(?s)^".*"$'),
        F.regexp_replace(F.regexp_replace(trimmed, r'(?s)^"(.*)"$', "$1"), '""', '"'),
    ).otherwise(trimmed)
    value = F.trim(unquoted)
    return F.when(value == F.lit(""), F.lit(None)).otherwise(value)


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Typed events with validity and reason, one row per non-header, non-blank line.

    The work is staged in separate projections (split once, clean once, type
    once, then decide), so no expensive expression is evaluated twice per line.
    """
    body = lines.filter(
        (F.col("line_no") != F.lit(1)) & ~F.coalesce(F.col("line"), F.lit("")).rlike(r"^\s*$")
    )
    split = body.select(
        "file_name",
        "line_no",
        F.split(
            F.regexp_replace(F.col("line"), _FIELD_THEN_COMMA, "$1" + _SENTINEL),
            _SENTINEL,
            -1,
        ).alias("_fields"),
    )
    cleaned = split.select(
        "file_name",
        "line_no",
        F.size("_fields").alias("_n"),
        *[
            _clean_field(F.get(F.col("_fields"), i)).alias(name)
            for i, name in enumerate(EVENT_COLUMNS)
        ],
    )

    def integer(name: str) -> list[Column]:
        text = F.col(name)
        value = F.when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))
        return [value.alias(f"_v_{name}"), text.isNull().alias(f"_null_{name}")]

    typed = cleaned.select(
        "file_name",
        "line_no",
        "_n",
        "event_type",
        "category_code",
        "brand",
        "user_session",
        F.when(
            F.col("event_time").rlike(_TIME_TEXT),
            F.try_to_timestamp(
                F.concat(F.substring("event_time", 1, 19), F.lit(" +0000")),
                F.lit("yyyy-MM-dd HH:mm:ss Z"),
            ),
        ).alias("_v_event_time"),
        *integer("product_id"),
        *integer("category_id"),
        *integer("user_id"),
        F.when(F.col("price").rlike(_DECIMAL_TEXT), F.col("price").try_cast("double")).alias(
            "_v_price"
        ),
        F.col("price").isNull().alias("_null_price"),
    )

    def bad(name: str) -> Column:
        return ~F.col(f"_null_{name}") & F.col(f"_v_{name}").isNull()

    reason = (
        F.when(
            F.col("_n") != F.lit(len(EVENT_COLUMNS)),
            F.concat(F.lit("field_count_"), F.col("_n").cast("string")),
        )
        .when(F.col("_v_event_time").isNull(), F.lit("bad_event_time"))
        .when(bad("product_id"), F.lit("bad_product_id"))
        .when(bad("category_id"), F.lit("bad_category_id"))
        .when(bad("price"), F.lit("bad_price"))
        .when(bad("user_id"), F.lit("bad_user_id"))
    )
    decided = typed.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    values = {
        "event_time": F.col("_v_event_time"),
        "event_type": F.col("event_type"),
        "product_id": F.col("_v_product_id"),
        "category_id": F.col("_v_category_id"),
        "category_code": F.col("category_code"),
        "brand": F.col("brand"),
        "price": F.col("_v_price"),
        "user_id": F.col("_v_user_id"),
        "user_session": F.col("user_session"),
    }
    out_types = {fld.name: fld.dataType for fld in EVENT_SCHEMA.fields}
    return decided.select(
        "file_name",
        "line_no",
        valid.alias("valid"),
        "reason",
        *[
            F.when(valid, values[name]).cast(out_types[name]).alias(name)
            for name in EVENT_COLUMNS
        ],
    )
