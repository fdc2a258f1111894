"""Partitioned file-based tables with idempotent writes, so interrupted jobs can be rerun."""

import logging
import threading
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, greatest, least, lit, pmod, xxhash64

from dueboard.folders import Folder
from dueboard.functions.times import week_start
from dueboard.operators.joins import join_summary
from dueboard.operators.shaping import conform_columns
from dueboard.session import settings_applied
from dueboard.sinks.formats import read_options, write_options

_log = logging.getLogger(__name__)

PartitionValue = date | int

# Part of the storage layout: changing this number requires rebuilding existing tables.
_NUM_DESK_BUCKETS = 16
_STAGING_DIR = "_staged"
_READY = "_READY"
_PUBLISHED = "_PUBLISHED"
_EMPTIED = "_EMPTIED_"
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}

_concurrent_writes_lock = threading.Lock()
_active_concurrent_writes: dict[SparkSession, list[ExitStack]] = {}


def desk_bucket() -> Column:
    """Return the hash ``bucket`` of a row's desk, for tables that are updated per desk.

    An update rewrites only the buckets of the affected desks.
    """
    return (
        pmod(xxhash64("mailbox_id"), lit(_NUM_DESK_BUCKETS)).cast("int").alias("bucket")
    )


def partition_week(time_col: str) -> Column:
    """Return the ``week`` partition of a timestamp, for tables that mostly update recent data.

    Mistyped years would each create a partition, so timestamps before 2000 are clamped to one
    week, and those from 2100 on to another. A null timestamp means open-ended and goes in the
    latter.
    """
    min_week = lit(date(2000, 1, 3))
    max_week = lit(date(2100, 1, 4))
    return greatest(least(week_start(time_col), max_week), min_week).alias("week")


@dataclass(frozen=True)
class StoredTable:
    """A table partitioned by day, week or bucket that supports one writing job at a time.

    Writes replace whole partitions and leave the others untouched. The partition count can grow
    with time but never with data volume; a large partition is written by multiple tasks.

    Attributes:
        spark: The session used for reads and writes.
        path: The table's root directory.
        schema: The full schema as a DDL string.
        partition: The partition column, a non-null date or integer.
        file_format: 'parquet', 'csv' or 'json'. All three round-trip without data loss.
        subpartition: A second-level partition column, such as the batch ID. Each subpartition
            is overwritten independently.
        rebalanced: Whether to shuffle by the partition column before writing, which minimizes
            the file count. Otherwise each task writes its own rows, which suits large tables.
    """

    spark: SparkSession
    path: str
    schema: str
    partition: str
    file_format: str = "parquet"
    subpartition: str | None = None
    rebalanced: bool = True

    @classmethod
    def like(
        cls, df: DataFrame, path: str, partition: str, subpartition: str | None = None
    ) -> "StoredTable":
        """Define a Parquet table with the schema of ``df``."""
        schema = ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)
        return cls(df.sparkSession, path, schema, partition, subpartition=subpartition)

    def exists(self) -> bool:
        """Return whether any partition has been written."""
        return bool(self.partitions())

    def partitions(self, holding: int | None = None) -> list[PartitionValue]:
        """List existing partitions in order, optionally only those with subpartition ``holding``."""
        names = (
            name
            for name in self._folder.names()
            if name.startswith(f"{self.partition}=")
        )
        if holding is not None:
            subdir = f"{self.subpartition}={holding}"
            names = (name for name in names if (self._folder / name / subdir).exists())
        return sorted(_parse_partition_value(name.partition("=")[2]) for name in names)

    def partitions_of(self, df: DataFrame) -> list[PartitionValue]:
        """Return the distinct partition values in ``df``, sorted."""
        return sorted(
            value for (value,) in df.select(self.partition).distinct().collect()
        )

    def folder_of(self, partition: PartitionValue) -> Folder:
        """Return the directory of a partition."""
        return self._folder / f"{self.partition}={partition}"

    def read(self, partitions: Collection[PartitionValue] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing the files of the others.

        Missing partitions are treated as empty.
        """
        existing = self.partitions() if partitions is None else self._stored(partitions)
        if not existing:
            return conform_columns(self.spark.range(0).select().limit(0), self.schema)
        reader = self.spark.read.format(self.file_format).schema(self.schema)
        reader = reader.options(basePath=self.path, **read_options(self.file_format))
        paths = [self.folder_of(partition).path for partition in existing]
        return conform_columns(reader.load(paths), self.schema)

    def overwrite(
        self, df: DataFrame, partitions: Collection[PartitionValue] = ()
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate the rest of ``partitions``."""
        self.finish_interrupted()
        to_truncate = self._left_empty(df, partitions)
        self._write(df)
        self._write_empty(to_truncate)

    def update(
        self,
        partitions: Collection[PartitionValue],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Overwrite ``partitions`` with the result of applying ``transform`` to their rows.

        Overwriting a directory is not atomic, and it may hold the only copy of its rows. The new
        data is therefore staged first, and the next write completes any interrupted update.
        ``transform`` must be idempotent, because a restarted job applies it again. It may add rows
        to new partitions, but not to existing ones outside ``partitions``.
        """
        self.finish_interrupted()
        updated_df = conform_columns(transform(self.read(partitions)), self.schema)
        if not self._stored(partitions):
            self._write(updated_df)
            return
        with (self._folder / _STAGING_DIR).temporary(_READY) as staged_dir:
            updated_df.write.parquet(staged_dir.path)
            for partition in self._left_empty(
                self._read_staged(staged_dir), partitions
            ):
                staged_dir.mark(f"{_EMPTIED}{partition}")
            staged_dir.mark(_READY)
            self._publish(staged_dir)

    def upsert(
        self, df: DataFrame, key: Sequence[str], affected_df: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` by ``key``, replacing all existing rows of the affected keys.

        A key must always map to the same partition. ``affected_df`` lists the keys to replace and
        their partitions. It defaults to ``df``; pass it to also delete keys that have no new rows.
        """
        self.finish_interrupted()
        if not self.exists():
            self._write(df)
            return
        affected_df = df if affected_df is None else affected_df
        keys_df = affected_df.select(*key).distinct()
        new_df = conform_columns(df, self.schema)
        self.update(
            self.partitions_of(affected_df),
            lambda target_df: join_summary(
                target_df, keys_df, key, "left_anti"
            ).unionByName(new_df),
        )

    def finish_interrupted(self) -> None:
        """Publish the staged data of any interrupted update. Called before every write."""
        staging_root = self._folder / _STAGING_DIR
        for staged_dir in (staging_root / name for name in staging_root.names()):
            if (staged_dir / _READY).exists() and not (
                staged_dir / _PUBLISHED
            ).exists():
                _log.warning(
                    "Completing an interrupted update from %s", staged_dir.path
                )
                self._publish(staged_dir)
                staged_dir.mark(_PUBLISHED)

    @property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def _stored(self, partitions: Collection[PartitionValue]) -> list[PartitionValue]:
        return (
            sorted(set(partitions).intersection(self.partitions()))
            if partitions
            else []
        )

    def _left_empty(
        self, df: DataFrame, partitions: Collection[PartitionValue]
    ) -> set[PartitionValue]:
        existing = set(self._stored(partitions))
        return existing.difference(self.partitions_of(df)) if existing else existing

    def _read_staged(self, staged_dir: Folder) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(staged_dir.path)

    def _publish(self, staged_dir: Folder) -> None:
        self._write(self._read_staged(staged_dir))
        markers = staged_dir.names(f"{_EMPTIED}*")
        self._write_empty(
            [_parse_partition_value(name.removeprefix(_EMPTIED)) for name in markers]
        )

    def _write(self, df: DataFrame) -> None:
        df = conform_columns(df, self.schema)
        if self.rebalanced:
            # Rebalancing writes one file for a small partition and splits a large one across tasks.
            df = df.hint("rebalance", col(self.partition))
        partition_cols = [name for name in (self.partition, self.subpartition) if name]
        with _concurrent_output_writers(df.sparkSession):
            self._writer(df).save(
                self.path, partitionBy=partition_cols, partitionOverwriteMode="dynamic"
            )

    def _write_empty(self, partitions: Collection[PartitionValue]) -> None:
        """Truncate partitions one by one, since dynamic overwrite skips those with no rows."""
        for partition in partitions:
            self._writer(self.read(()).drop(self.partition)).save(
                self.folder_of(partition).path
            )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format(self.file_format).mode("overwrite")
        return writer.options(**write_options(self.file_format))


@contextmanager
def _concurrent_output_writers(spark: SparkSession) -> Iterator[None]:
    """Let each task keep one file open per partition instead of sorting and spilling its rows.

    Writes can overlap and finish in any order, so the last to finish restores the original
    setting. Every write must use this: one planned with the setting fails if it runs without it.
    """
    with _concurrent_writes_lock:
        stack = ExitStack()
        stack.enter_context(settings_applied(spark, _CONCURRENT_WRITER_SETTINGS))
        _active_concurrent_writes.setdefault(spark, []).append(stack)
    try:
        yield
    finally:
        with _concurrent_writes_lock:
            _active_concurrent_writes[spark].pop().close()
            if not _active_concurrent_writes[spark]:
                del _active_concurrent_writes[spark]


def _parse_partition_value(text: str) -> PartitionValue:
    return int(text) if text.isdigit() else date.fromisoformat(text)
