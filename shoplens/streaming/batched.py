"""Micro-batch outputs that are exactly-once: each batch is a partition of its own.

A batch replayed after a restart (its output written but its offset not yet committed)
overwrites its partitions, so replays never duplicate rows. Readers can stop below a batch
id, which lets a replayed batch compare itself with the output of earlier batches only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.sources.store import DAY, TableStore, event_day

BATCH = "_batch"


class BatchedTable:
    """A table partitioned by streaming micro-batch, and with ``by_day`` also by event day."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, by_day: bool = False):
        self.spark, self.path, self.columns = spark, path, schema.names
        self.by = [BATCH, DAY] if by_day else [BATCH]
        parts = [T.StructField(BATCH, T.LongType()), T.StructField(DAY, T.StringType())]
        self.schema = T.StructType([*schema.fields, *parts[: len(self.by)]])

    def write(self, df: DataFrame, batch_id: int, gathered: bool = False) -> None:
        """Store the rows of a batch; those ``gathered`` by day already are not shuffled again."""
        rows = df.select(*self.columns, F.lit(batch_id).cast("long").alias(BATCH), *[event_day()][: len(self.by) - 1])
        if not gathered:
            rows = rows.hint("rebalance", *[F.col(c) for c in self.by])
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*self.by).parquet(self.path)

    def _rows(self) -> DataFrame:
        if not TableStore(self.spark, self.path).exists(self.path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def read(self, below: int | None = None, days: Sequence[str] | None = None) -> DataFrame:
        """All batches, or those before batch ``below``; of these, all ``days`` or some."""
        rows = self._rows()
        if below is not None:
            rows = rows.where(F.col(BATCH) < below)
        if days is not None:
            rows = rows.where(F.col(DAY).isin(list(days)))
        return rows.select(*self.columns)

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._rows().where(F.col(BATCH) == batch_id).select(*self.columns)

    def has(self, batch_id: int) -> bool:
        return not self.read_batch(batch_id).isEmpty()
