"""Parquet tables with atomic overwrites and upserts on non-transactional storage.

Files are never overwritten in place. Each write goes to a new folder, which becomes visible once its
commit marker exists. Readers never see partial output from a failed job, and a job can read the
version it is about to replace. Only one writer is supported at a time. A writer can expire
superseded versions, but only those it wrote itself.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starlex.runtime import create_small_df
from starlex.sources import filesystem

# Maximum number of keys (about 32 MB of ids) to broadcast when filtering a table by key.
MAX_BROADCAST_KEYS = 2_000_000


class VersionStore:
    """Versioned folders under one base path. Recommitting a version supersedes its earlier attempt."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._written: list[tuple[int, str]] = []

    def committed(self, before: int | None = None) -> dict[int, str]:
        """Return the path of each committed version below ``before``, keyed by version, oldest first."""
        markers = (
            marker for marker in self._markers() if before is None or marker[0] < before
        )
        return {version: f"{self.folder}/{name}" for version, name in markers}

    def latest(self, before: int | None = None) -> str | None:
        """Return the path of the latest committed version below ``before``, if any."""
        return next(reversed(self.committed(before).values()), None)

    def exists(self) -> bool:
        return bool(self._markers())

    def next_number(self) -> int:
        return max(self.committed(), default=-1) + 1

    @contextmanager
    def commit(self, version: int | None = None) -> Iterator[str]:
        """Yield a new folder and commit its contents atomically if the block succeeds."""
        version = self.next_number() if version is None else version
        attempt = sum(
            committed_version == version for committed_version, _ in self._markers()
        )
        name = f"{version:010d}-{attempt:04d}-{uuid.uuid4().hex[:8]}"
        yield f"{self.folder}/{name}"
        filesystem.publish(self.spark, f"{self.folder}/_commits/{name}")
        self._written.append((version, name))

    def expire(self, before: int) -> None:
        """Delete the versions below ``before`` written by this instance. Versions from earlier runs are retained."""
        for version, name in [marker for marker in self._written if marker[0] < before]:
            filesystem.remove(self.spark, f"{self.folder}/_commits/{name}")
            filesystem.remove(self.spark, f"{self.folder}/{name}")
            self._written.remove((version, name))

    def _markers(self) -> list[tuple[int, str]]:
        names = filesystem.list_visible_names(self.spark, f"{self.folder}/_commits")
        return [(int(name.partition("-")[0]), name) for name in names]


class SnapshotTable(VersionStore):
    """A versioned table in which every write is a full snapshot."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        super().__init__(spark, folder)
        self.schema = schema

    def write(self, df: DataFrame, version: int | None = None) -> None:
        """Conform ``df`` to the table schema and commit it as a new version."""
        with self.commit(version) as folder:
            df.to(StructType.fromDDL(self.schema)).write.parquet(folder)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version below ``before``, or return an empty DataFrame if there is none."""
        latest_path = self.latest(before)
        return read_folders(
            self.spark, [latest_path] if latest_path else [], self.schema
        )


class KeyedTable:
    """A merge-on-read table with one row per key. Each merge writes only the upserted rows, as a delta.

    Reads apply the pending deltas to the latest snapshot. After ``max_pending`` merges, the table is compacted
    into a new snapshot to bound read cost. Versions superseded by the previous snapshot are then expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: str,
        max_pending: int = 16,
    ):
        self._spark = spark
        self._schema = schema
        self._key = key
        self._max_pending = max_pending
        self._copies = SnapshotTable(spark, f"{folder}/copies", schema)
        self._merges = SnapshotTable(spark, f"{folder}/merges", schema)

    def next_number(self) -> int:
        return self._merges.next_number()

    def merge(self, updates_df: DataFrame, version: int | None = None) -> None:
        """Upsert ``updates_df``, which must have unique keys. The latest ``version`` can safely be retried."""
        version = self.next_number() if version is None else version
        if len(self._pending(version)) >= self._max_pending:
            prev_snapshot_version = max(self._copies.committed(version), default=-1)
            self._copies.write(self.read(before=version), version - 1)
            self._copies.expire(prev_snapshot_version)
            self._merges.expire(prev_snapshot_version)
        self._merges.write(updates_df, version)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table as of the last version below ``before``. Defaults to the current state."""
        return self._read(before, lambda df: df)

    def rows_of(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows of ``read`` whose key is in ``keys_df``, filtering before any shuffle."""
        return self._read(before, build_key_filter(keys_df, self._key))

    def recent(self, is_recent: Column, before: int) -> tuple[DataFrame, int]:
        """Return the rows of ``read`` matching ``is_recent`` and an upper bound on their count.

        The bound is computed without a shuffle. Any row that replaces a matching row must also match.
        """
        stored_df = read_folders(
            self._spark, self._pending(before), self._schema
        ).union(self._copies.read(before))
        return (
            self._read(before, lambda df: df.filter(is_recent)),
            stored_df.filter(is_recent).count(),
        )

    def _read(
        self, before: int | None, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        before = self.next_number() if before is None else before
        deltas = [
            filter_fn(read_folders(self._spark, [folder], self._schema))
            for folder in self._pending(before)
        ]
        snapshot_df = filter_fn(self._copies.read(before))
        if not deltas:
            return snapshot_df
        updates_df = deltas[0] if len(deltas) == 1 else self._last_of(deltas)
        return (
            upsert_rows(snapshot_df, updates_df, self._key)
            if self._copies.committed(before)
            else updates_df
        )

    def _pending(self, before: int) -> list[str]:
        snapshot_version = max(self._copies.committed(before), default=-1)
        return [
            folder
            for version, folder in self._merges.committed(before).items()
            if version > snapshot_version
        ]

    def _last_of(self, deltas: list[DataFrame]) -> DataFrame:
        unioned_df = reduce(
            DataFrame.union,
            (df.withColumn("layer", F.lit(i)) for i, df in enumerate(deltas)),
        )
        row_number = F.row_number().over(
            Window.partitionBy(self._key).orderBy(F.desc("layer"))
        )
        return (
            unioned_df.withColumn("age", row_number)
            .filter(F.col("age") == 1)
            .drop("layer", "age")
        )


def build_key_filter(keys_df: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that semi-joins with ``keys_df`` on ``key``, broadcasting small key sets."""
    distinct_keys_df = keys_df.select(key).distinct()
    distinct_keys_df = (
        F.broadcast(distinct_keys_df)
        if keys_df.count() <= MAX_BROADCAST_KEYS
        else distinct_keys_df
    )
    return lambda df: df.join(distinct_keys_df, key, "left_semi").select(df.columns)


def upsert_rows(base_df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Upsert ``updates_df`` into ``base_df`` by ``key``. Columns missing from either side are filled with nulls."""
    return base_df.join(updates_df.select(key), key, "left_anti").unionByName(
        updates_df, allowMissingColumns=True
    )


def read_folders(spark: SparkSession, folders: list[str], schema: str) -> DataFrame:
    """Read the Parquet files in ``folders`` into one DataFrame, which is empty if no folders are given."""
    if not folders:
        return create_small_df(spark, [], schema)
    return spark.read.schema(schema).parquet(*folders, recursiveFileLookup=True)
