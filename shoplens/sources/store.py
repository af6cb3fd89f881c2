"""A folder of tables whose replacement is never seen half-done.

Each stored table is a folder; every replacement writes a complete new
snapshot in a fresh subfolder ``v<sequence>[-<tag>]`` and readers take the
newest snapshot that Spark committed (the ``_SUCCESS`` marker written at job
commit). Consequences:

* a job may read a table and write its replacement in one plan, because the
  new snapshot never touches the files being read;
* a job stopped part-way leaves an uncommitted folder that readers ignore, so
  a rerun produces the same visible table;
* a snapshot's tag records what it contains (for instance the last update
  batch applied), which makes resuming after a stop exact.

Tables that change in part are partitioned, and Spark overwrites just the partitions that
a change has rows for (dynamic partition overwrite). An append writes a partition of its
own, so a repeated one takes the place of the first. A change of existing partitions goes
through :class:`PartitionedTable`, which can finish it after a stop.

Old snapshots are left in place for as-of inspection; removing them is a
storage retention decision outside these jobs.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.columns import utc_date

_SNAPSHOT = re.compile(r"^v(\d{8})(?:-(.+))?$")

#: Partition of an event: its UTC day.
DAY = "event_day"
#: Partition of a row that was appended: its load.
LOAD = "_load"
#: Partition of a row that a numbered change brought; 0 for the rows a table began with.
CHANGE = "_change"


def event_day() -> Column:
    """The day partition of a row; events without a time have one of their own."""
    return F.coalesce(utc_date("event_time").cast("string"), F.lit("none")).alias(DAY)


def days_in(events: DataFrame) -> list[str]:
    """The day partitions that ``events`` belong to (at most one for each calendar day)."""
    return sorted(row[DAY] for row in events.select(event_day()).distinct().collect())


@dataclass(frozen=True)
class Snapshot:
    sequence: int
    tag: str | None
    path: str


class TableStore:
    """Versioned tables under ``root`` (any Hadoop-compatible file system)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system access through the session's Hadoop configuration ----
    def _fs_and_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return hpath.getFileSystem(conf), hpath

    def exists(self, path: str) -> bool:
        fs, hpath = self._fs_and_path(path)
        return bool(fs.exists(hpath))

    def list_dir(self, path: str) -> list[str]:
        fs, hpath = self._fs_and_path(path)
        if not fs.exists(hpath):
            return []
        return [status.getPath().getName() for status in fs.listStatus(hpath)]

    # -- snapshots ---------------------------------------------------------
    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def snapshots(self, name: str) -> list[Snapshot]:
        """Committed snapshots of ``name``, oldest first."""
        base = self.table_dir(name)
        found = []
        for entry in self.list_dir(base):
            match = _SNAPSHOT.match(entry)
            if not match:
                continue
            path = f"{base}/{entry}"
            if self.exists(f"{path}/_SUCCESS"):
                found.append(Snapshot(int(match.group(1)), match.group(2), path))
        return sorted(found, key=lambda s: s.sequence)

    def current(self, name: str) -> Snapshot | None:
        snaps = self.snapshots(name)
        return snaps[-1] if snaps else None

    def has(self, name: str) -> bool:
        return self.current(name) is not None

    def path(self, name: str) -> str:
        snap = self.current(name)
        if snap is None:
            raise FileNotFoundError(f"no committed snapshot of table {name!r}")
        return snap.path

    def size_bytes(self, name: str) -> int:
        """Bytes that the files of the current snapshot take up."""
        fs, hpath = self._fs_and_path(self.path(name))
        return fs.getContentSummary(hpath).getLength()

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name)).drop(LOAD)

    @contextmanager
    def scratch(self, df: DataFrame, by: Sequence[str] = ()) -> Iterator[DataFrame]:
        """``df`` written once, for several reads; the copy is deleted afterwards."""
        path = f"{self.root}/scratch-{uuid.uuid4().hex}"
        df.write.partitionBy(*by).parquet(path)
        yield self.spark.read.schema(df.schema).parquet(path)
        self.delete_own(path)

    def make_marker(self, path: str) -> None:
        """Create an empty file, in one step."""
        fs, hpath = self._fs_and_path(path)
        fs.create(hpath, True).close()

    def delete_own(self, path: str) -> None:
        """Delete a folder that the running job has made."""
        fs, hpath = self._fs_and_path(path)
        fs.delete(hpath, True)

    def next_path(self, name: str, tag: str | None = None) -> str:
        """Folder the next snapshot of ``name`` will be written to."""
        base = self.table_dir(name)
        used = [
            int(m.group(1))
            for m in (_SNAPSHOT.match(e) for e in self.list_dir(base))
            if m
        ]
        sequence = max(used, default=-1) + 1
        suffix = f"-{tag}" if tag else ""
        return f"{base}/v{sequence:08d}{suffix}"

    def replace(
        self,
        df: DataFrame,
        name: str,
        partition_by: list[str] | tuple[str, ...] | None = None,
        tag: str | None = None,
        file_count: int | None = None,
    ) -> str:
        """Write ``df`` as the new snapshot of ``name``; return its path."""
        if tag is not None and not re.fullmatch(r"[A-Za-z0-9_.=]+", tag):
            raise ValueError(f"snapshot tag {tag!r} must be a plain word")
        target = self.next_path(name, tag)
        if file_count is not None:
            df = df.repartition(file_count)
        writer = df.write.mode("errorifexists")  # never onto another writer's snapshot
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return target

    def overwrite_partitions(self, df: DataFrame, name: str, by: Sequence[str]) -> None:
        """Replace the partitions that ``df`` has rows for in the current snapshot, and no others."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*by).parquet(self.path(name))

    def start_loads(self, df: DataFrame, name: str) -> None:
        """Write ``df`` as the first load of a table that :meth:`append` adds to."""
        self.replace(df.withColumn(LOAD, F.lit("first")), name, [LOAD])

    def append(self, df: DataFrame, name: str, load: str | None = None) -> None:
        """Add the rows of ``df`` as one load, which readers see as a whole or not at all.

        Appending a ``load`` again replaces it, so a job that names its loads can be
        repeated after a stop. Without a name the load is a new one.
        """
        rows = df.withColumn(LOAD, F.lit(load or uuid.uuid4().hex))
        if self.has(name):
            self.overwrite_partitions(rows, name, [LOAD])
        else:
            self.replace(rows, name, [LOAD])


class PartitionedTable:
    """A stored table of which numbered changes replace some partitions.

    The new partitions are first written whole to a staging folder, then put in place of
    the old ones, and at last the number is noted. :meth:`resume` puts a change in place
    that was staged but not noted, so a stop at any point loses and repeats nothing.
    """

    def __init__(self, store: TableStore, name: str, schema: T.StructType, by: Sequence[str]):
        self.store, self.name, self.schema, self.by = store, name, schema, list(by)

    def create(self, df: DataFrame, gathered: bool = False) -> None:
        """Start the table anew, its partitions gathered into files of about equal size.

        Rows that are ``gathered`` by partition already are not shuffled again.
        """
        self.store.replace(self._gathered(df, gathered), self.name, self.by)

    def read(self) -> DataFrame:
        return self.store.spark.read.schema(self.schema).parquet(self.store.path(self.name))

    def resume(self) -> int | None:
        """Finish a stopped change; the number of the last one (0: none, null: no table yet)."""
        if not self.store.has(self.name):
            return None
        beside = self._beside()
        made = self._numbers(beside, "made")
        last = max(made, default=0)
        for number in self._numbers(beside, "staged"):
            if number > last and self.store.exists(f"{beside}/staged-{number}/_SUCCESS"):
                self._put_in_place(beside, number)
                last = number
        return last

    def replace_partitions(self, number: int, rows: DataFrame, gathered: bool = False) -> None:
        """Make change ``number``, larger than any before: ``rows`` are whole new partitions."""
        beside = self._beside()
        staged = f"{beside}/staged-{number}"
        self._gathered(rows, gathered).write.mode("overwrite").partitionBy(*self.by).parquet(staged)
        self._put_in_place(beside, number)
        self.store.delete_own(staged)

    def _gathered(self, df: DataFrame, gathered: bool) -> DataFrame:
        rows = df.select(*self.schema.names)
        return rows if gathered else rows.hint("rebalance", *[F.col(c) for c in self.by])

    def _beside(self) -> str:
        """Folder of the changes made to the current snapshot."""
        return f"{self.store.table_dir(self.name)}/changes-{self.store.current(self.name).sequence}"

    def _numbers(self, beside: str, kind: str) -> list[int]:
        names = [entry.split("-") for entry in self.store.list_dir(beside)]
        return sorted(int(name[1]) for name in names if name[0] == kind)

    def _put_in_place(self, beside: str, number: int) -> None:
        rows = self.store.spark.read.schema(self.schema).parquet(f"{beside}/staged-{number}")
        self.store.overwrite_partitions(rows, self.name, self.by)
        self.store.make_marker(f"{beside}/made-{number}")


class ChangedTable(PartitionedTable):
    """A stored table that keeps the rows of each numbered change in partitions of their own.

    A change writes only its own rows, however large the table is, and deletes none, so a
    table that is being read stays whole. :meth:`read` gives the rows of all changes, with
    their numbers in ``CHANGE``; merging them is up to the reader.
    """

    def __init__(self, store: TableStore, name: str, schema: T.StructType, by: Sequence[str]):
        super().__init__(store, name, schema.add(CHANGE, T.LongType()), [*by, CHANGE])

    def create(self, df: DataFrame, gathered: bool = False) -> None:
        super().create(df.withColumn(CHANGE, F.lit(0).cast("long")), gathered)

    def add_change(self, number: int, rows: DataFrame, gathered: bool = False) -> None:
        """Store ``rows`` as change ``number``, larger than any before."""
        self.add_changes(number, rows.withColumn(CHANGE, F.lit(number).cast("long")), gathered)

    def add_changes(self, last: int, rows: DataFrame, gathered: bool = False) -> None:
        """Store the changes that ``rows`` have in ``CHANGE``, all larger than any before and up to ``last``.

        They are staged together. Then each is put in place and noted before the next one.
        """
        self.replace_partitions(last, rows, gathered)

    def _put_in_place(self, beside: str, number: int) -> None:
        rows = self.store.spark.read.schema(self.schema).parquet(f"{beside}/staged-{number}")
        made = max(self._numbers(beside, "made"), default=0)
        staged = {row[CHANGE] for row in rows.select(CHANGE).distinct().collect()}
        for change in sorted({*staged, number}):
            if change > made:
                self.store.overwrite_partitions(rows.where(F.col(CHANGE) == change), self.name, self.by)
                self.store.make_marker(f"{beside}/made-{change}")
