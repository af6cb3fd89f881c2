"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Texts count as equal when they are identical after lower-casing the letters A-Z.
Only texts whose length and prefix hash both occur more than once are hashed in
full. Which ones those are is kept in a bitmap of fixed size, so that it can be
sent to every task and no text has to be shuffled to find out. Two different
prefixes may share a bit: then a text is hashed in vain, and nothing else changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.common import lower_ascii, whole_text
from shoplens.sources.tables import read_source

PREFIX_CHARS = 128
#: Bits of the bitmap of repeated prefixes (4 MB).
BITMAP_BITS = 1 << 25
KEY = "_copy_key"


def plain_text(text_col: str = "text") -> Column:
    """The text as it is compared; null is the empty text."""
    return lower_ascii(whole_text(text_col))


def with_copy_keys(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the full hash of each text that may have a copy; null where it has none."""
    text = plain_text(text_col)
    size = F.octet_length(whole_text(text_col))
    prefix = F.xxhash64(lower_ascii(F.left(whole_text(text_col), F.lit(PREFIX_CHARS))))
    sized = docs.select(size.alias("size"), prefix.alias("prefix"))
    repeated_sizes = sized.groupBy("size").count().where("count > 1").select("size")
    bit = F.pmod(F.xxhash64("size", "prefix"), F.lit(BITMAP_BITS)) + 1
    repeated = (
        sized.join(repeated_sizes, "size", "left_semi")
        .groupBy("size", "prefix").count().where("count > 1")
        .select(bit.alias("bit"))
        .groupBy(F.bitmap_bucket_number("bit").alias("_bitmap"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("_bits"))
    )
    own_bit = F.pmod(F.xxhash64(size, prefix), F.lit(BITMAP_BITS)) + 1
    position = F.bitmap_bit_position("_bit")
    byte = F.expr("substring(_bits, cast(bitmap_bit_position(_bit) div 8 as int) + 1, 1)")
    is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), F.pmod(position, F.lit(8)).cast("int")) == 1
    return (
        docs.withColumn("_bit", own_bit)
        .withColumn("_bitmap", F.bitmap_bucket_number("_bit"))
        .join(F.broadcast(repeated), "_bitmap", "left")  # BITMAP_BITS / 8 bytes at most
        .withColumn(KEY, F.when(F.col("_bits").isNotNull() & is_set, F.sha2(text.cast("binary"), 256)))
        .drop("_bit", "_bitmap", "_bits")
    )


def mark_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row, replacing such columns.

    Of equal texts the row with the largest id is kept; a null id is the smallest.
    Where rows repeat both id and text, one of them is kept. Select only the columns
    that are needed first: rows with copies are shuffled.
    """
    keyed = with_copy_keys(docs.drop("keep_id", "group_size", "kept"), text_col)
    single = keyed.where(F.col(KEY).isNull()).select(
        "*", F.col(id_col).alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept")
    )
    repeats = keyed.where(F.col(KEY).isNotNull())
    groups = repeats.groupBy(KEY).agg(F.max(id_col).alias("keep_id"), F.count("*").alias("group_size"))
    same_row = Window.partitionBy(KEY, id_col).orderBy(id_col)
    marked = (
        repeats.withColumn("_repeat", F.row_number().over(same_row))
        .join(groups, KEY)
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("keep_id")) & (F.col("_repeat") == 1))
    )
    return single.unionByName(marked.drop("_repeat")).drop(KEY)


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that ``mark_exact_duplicates`` keeps, with the columns of ``docs``.

    Copies are reduced to one row in each task before anything is shuffled, and
    texts without a copy are not shuffled at all.
    """
    keyed = with_copy_keys(docs, text_col)
    row = F.struct(*[F.col(c) for c in docs.columns])
    order = F.struct(F.col(id_col).isNotNull(), F.col(id_col))
    last = keyed.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.max_by(row, order).alias("row"))
    return keyed.where(F.col(KEY).isNull()).select(*docs.columns).unionByName(last.select("row.*"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document the copy that stays, the number of copies and the text's digest."""
    docs = read_source(spark, root, "documents").select("doc_id", "text")
    hashed = docs.withColumn("text_sha256", F.sha2(plain_text().cast("binary"), 256))
    return mark_exact_duplicates(hashed).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
