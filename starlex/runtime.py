"""Spark session utilities for shared storage, caching and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="starlex-")
    return shared_dir.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory for one run's output tables."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so that reusing them does not rescan the source."""
    spark = rows.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return rows.checkpoint()


def stored(rows: DataFrame, prefix: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` as a Parquet table in the shared directory and read it back.

    Use this instead of ``materialize`` for results that grow with the input: the output is compressed,
    and later reads can prune columns and partitions.
    """
    output_dir = new_work_folder(rows.sparkSession, prefix)
    rows.write.partitionBy(*partition_by).parquet(output_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(output_dir)


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block and unpersist them on exit.

    Lineage is preserved, so partitions are recomputed if their executor is lost.
    """
    rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int,
) -> list[Result]:
    """Run ``action`` on each item using up to ``max_workers`` threads and return the results in input order.

    Each thread inherits the caller's job group and scheduler pool. After a failure, items
    that have not started are cancelled.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
