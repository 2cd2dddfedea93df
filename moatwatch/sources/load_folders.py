"""Append-only Parquet tables with one folder per load or micro-batch.

    <path>/<table>/load=<id>/[<split>=<value>/]part-*.parquet
    <path>/finished/<id>

A load writes its data folders, then an empty commit marker. Only committed loads are read, so an
interrupted load can safely be retried. Folders are immutable: updates to earlier rows are merged
on read by the table's ``combine`` function.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from moatwatch.folders import Folder
from moatwatch.operators.rows import empty_dataframe
from moatwatch.session import batched_listing

_COMPACTED = "whole"


class PartitionSpec(NamedTuple):
    """A partition column's name and the SQL expression that computes its value."""

    name: str
    value: str

    def touched_by(self, df: DataFrame) -> Column:
        """Build a filter that selects the partitions the rows of ``df`` belong to."""
        values = df.select(expr(self.value)).distinct().collect()
        return col(self.name).isin([value for (value,) in values])


# Exports with adjacent IDs arrive together, so each load touches few of these range partitions.
BY_EXPORT_RANGE = PartitionSpec("export_range", "shiftright(export_id, 8)")
BY_LOCAL_DAY = PartitionSpec("local_day", "local_day")


def partition_by_hash(column: str, num_buckets: int) -> PartitionSpec:
    """Hash-partition by ``column`` into ``num_buckets`` partitions, colocating equal values."""
    return PartitionSpec(f"{column}_hash", f"pmod(xxhash64({column}), {num_buckets})")


def partition_by_period(column: str, name: str, period_micros: int) -> PartitionSpec:
    """Partition by a timestamp into periods of ``period_micros``, aligned to the Unix epoch."""
    micros = f"unix_micros({column})"
    return PartitionSpec(
        name, f"({micros} - pmod({micros}, {period_micros})) div {period_micros}"
    )


@dataclass(frozen=True)
class StoredTable:
    """A table definition with a name and a DDL schema.

    ``combine`` merges rows from multiple loads and must be safe to reapply to its own output. If
    ``is_rewritten`` is set, every load writes a full snapshot and only the latest is read.
    """

    name: str
    schema: str
    split: PartitionSpec | None = None
    combine: Callable[[DataFrame], DataFrame] | None = None
    is_rewritten: bool = False


@dataclass(frozen=True)
class Load:
    """An in-progress load."""

    number: int
    id: str
    folders: "LoadFolders"

    def write(
        self, table: StoredTable, df: DataFrame, *, is_ranged: bool = False
    ) -> DataFrame:
        """Write this load's rows to ``table`` and read them back.

        Set ``is_ranged`` if each partition of ``df`` already spans only a few table partitions.
        """
        schema = StructType.fromDDL(table.schema)
        df = df.select(*(col(field.name).cast(field.dataType) for field in schema))
        writer = df.write
        if table.split:
            partition_column, partition_expr = table.split
            df = df.withColumn(partition_column, expr(partition_expr))
            if not is_ranged:
                # Without the shuffle, every task would write a small file to every table partition.
                df = df.hint("rebalance", partition_column)
            writer = df.write.partitionBy(partition_column)
        writer.parquet(self.folders.path_of(table, self.id))
        return self.folders.scan(table, [self.id]).select(*schema.names)


class LoadFolders:
    """Manages a job's tables under one folder. Concurrent loads are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path.rstrip("/")
        self._finished = Folder(spark, f"{self._path}/finished")

    def last_number(self) -> int:
        """Return the latest committed load number, or -1 if there is none."""
        return max(map(_parse_load_number, self._finished_ids()), default=-1)

    @contextmanager
    def load(self, number: int | None = None) -> Iterator[Load]:
        """Start a new load and commit it if the ``with`` block exits without an error."""
        number = self.last_number() + 1 if number is None else number
        load = Load(number, f"{number:012d}-{uuid4().hex}", self)
        yield load
        if self.last_number() >= number:
            raise FileExistsError(
                f"another writer has finished load {number} of {self._path}"
            )
        self._finished.publish_text(load.id, "")

    def read(self, table: StoredTable, where: Column | None = None) -> DataFrame:
        """Read a table, optionally pruning partitions with the ``where`` filter."""
        return self._combined(table, self._current_ids(), where)

    def read_together(self, *tables: StoredTable) -> list[DataFrame]:
        """Read a consistent snapshot of several tables, even if a load commits concurrently."""
        load_ids = self._current_ids()
        return [self._combined(table, load_ids) for table in tables]

    def compact(self, tables: Iterable[StoredTable]) -> None:
        """Compact the committed loads of all the job's tables into one load that supersedes them.

        The job can keep writing new loads during compaction.
        """
        load_ids = self._current_ids()
        if len(load_ids) > 1:
            number = _parse_load_number(load_ids[-1])
            compacted_load = Load(
                number, f"{number:012d}-{_COMPACTED}-{uuid4().hex}", self
            )
            for table in tables:
                compacted_load.write(table, self._combined(table, load_ids))
            self._finished.publish_text(compacted_load.id, "")

    def used_folders(self, table: StoredTable) -> list[str]:
        """List the folders that the table is currently read from."""
        return [
            self.path_of(table, load_id)
            for load_id in _required_load_ids(table, self._current_ids())
        ]

    def unused_folders(self, table: StoredTable) -> list[str]:
        """List the folders of superseded and failed loads, which their owner can delete.

        Loads newer than the latest commit are excluded because they may still be running.
        """
        load_ids = self._current_ids()
        required_ids = set(_required_load_ids(table, load_ids))
        last_number = max(map(_parse_load_number, load_ids), default=-1)
        names = Folder(self._spark, f"{self._path}/{table.name}").names()
        written_ids = (
            name.removeprefix("load=") for name in names if name.startswith("load=")
        )
        unused_ids = (
            load_id
            for load_id in written_ids
            if load_id not in required_ids
            and _parse_load_number(load_id) <= last_number
        )
        return [self.path_of(table, load_id) for load_id in unused_ids]

    def path_of(self, table: StoredTable, load_id: str) -> str:
        """Return the path of a table's data for the given load."""
        return f"{self._path}/{table.name}/load={load_id}"

    def scan(self, table: StoredTable, load_ids: Iterable[str]) -> DataFrame:
        """Read the unmerged rows of the given loads, including partition columns."""
        paths = [self.path_of(table, load_id) for load_id in load_ids]
        empty_df = empty_dataframe(self._spark, table.schema)
        if table.split:
            empty_df = empty_df.withColumn(table.split.name, expr(table.split.value))
        if not paths:
            return empty_df
        with batched_listing(self._spark):
            reader = self._spark.read.schema(empty_df.schema)
            return reader.option("basePath", f"{self._path}/{table.name}").parquet(
                *paths
            )

    def _combined(
        self, table: StoredTable, load_ids: list[str], where: Column | None = None
    ) -> DataFrame:
        df = self.scan(table, _required_load_ids(table, load_ids))
        columns = StructType.fromDDL(table.schema).names
        df = (df if where is None else df.where(where)).select(*columns)
        return table.combine(df).select(*columns) if table.combine else df

    def _finished_ids(self) -> list[str]:
        return [name for name in self._finished.names() if name[0].isdigit()]

    def _current_ids(self) -> list[str]:
        """List committed load IDs starting at the last compaction, which sorts after its inputs."""
        load_ids = self._finished_ids()
        return load_ids[
            max(
                (i for i, load_id in enumerate(load_ids) if _COMPACTED in load_id),
                default=0,
            ) :
        ]


class StoredTableJob:
    """A job that persists its result to ``table``, with optional auxiliary ``side_tables``."""

    table: StoredTable
    side_tables: tuple[StoredTable, ...] = ()

    def __init__(self, spark: SparkSession, path: str):
        self.folders = LoadFolders(spark, path)

    def read(self) -> DataFrame:
        """Read the result table as of the latest committed load."""
        return self.folders.read(self.table)

    def compact(self) -> list[str]:
        """Compact all loads into one for faster reads and return the unused folders."""
        self.folders.compact(self.tables())
        return [
            path
            for table in self.tables()
            for path in self.folders.unused_folders(table)
        ]

    def tables(self) -> list[StoredTable]:
        """Return all tables that the job writes."""
        return [self.table, *self.side_tables]


def _required_load_ids(table: StoredTable, load_ids: list[str]) -> list[str]:
    return load_ids[-1:] if table.is_rewritten else load_ids


def _parse_load_number(load_id: str) -> int:
    return int(load_id.partition("-")[0])
