"""Helpers shared by the corpus operators: tokenizer files, scratch tables, blocks."""

from __future__ import annotations

import os
import uuid

from pyspark import Broadcast
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import checkpoint_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Send a tokenizer file (a few MB at most) to the executors.

    A bare file name is looked up in the folder that ``TOKENIZER_DIR`` names.
    """
    full = os.path.join(os.environ.get("TOKENIZER_DIR", ""), path)
    with open(full, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def whole_text(column: str = "text") -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case the letters A-Z and nothing else.

    Plain ASCII text, which has as many bytes as characters, takes a faster way.
    """
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def id_checksum(id_col: str = "doc_id") -> Column:
    """CRC-32 of the id as text: a repeatable draw for folds (a null id counts as '')."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary"))


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage through the shared checkpoint folder, which outlives executors."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_path(df.sparkSession, "lineage"))
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new compressed table in the shared folder and read it back."""
    path = checkpoint_path(df.sparkSession, "corpus", f"{name}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_width(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def id_blocks(docs: DataFrame, id_col: str, blocks: int, name: str) -> DataFrame:
    """Add column ``name``: 0, 1, ... for consecutive id ranges of about equal row counts.

    Every id of a block is smaller than every id of the next one. Rows without an
    id form the last block.
    """
    cuts = [i / blocks for i in range(1, blocks)]
    found = docs.select(
        F.percentile_approx(F.col(id_col).cast("double"), cuts, max(10_000, 20 * blocks))
    ).first()[0] if cuts else None
    inner = sorted(set(found or [])) or [0.0]
    bounds = [float("-inf"), *inner, float("inf")]
    key = f"{name}_key"
    bucketizer = Bucketizer(splits=bounds, inputCol=key, outputCol=name, handleInvalid="keep")
    keyed = docs.withColumn(key, F.col(id_col).cast("double"))
    return bucketizer.transform(keyed).withColumn(name, F.col(name).cast("int")).drop(key)
