"""Read text files as lines and flag the first line of each file as its header.

Spark's text reader provides no line numbers and packs multiple files into one partition. This module scans with
one split per partition, so a file's first line is the first row of a partition whose split starts at byte 0.
This needs no shuffle or second pass, and every line stays in the JVM. Files are opened only on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlex.runtime import stored

# Files up to this size are coalesced into shared tasks and read in full, even when only the header is needed.
SMALL_FILE_BYTES = 2**20

_SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
_OPEN_COST = "spark.sql.files.openCostInBytes"


@dataclass(frozen=True)
class HeaderIndex:
    """``examples`` maps each distinct header to a sample file. ``files`` is a stored ``(file_path, header)`` table."""

    examples: dict[str, str]
    files: DataFrame
    n_files: int


class TextFiles:
    """Plain or compressed text files at or below the given paths, listed once at construction."""

    def __init__(self, spark: SparkSession, addresses: str | Sequence[str]):
        self._spark = spark
        session = _create_isolated_session(spark)
        self._scan = session.read.text(addresses, recursiveFileLookup=True)
        self._tasks = max(1, self._scan.rdd.getNumPartitions())
        exceeds_parallelism = self._tasks > spark.sparkContext.defaultParallelism
        split_bytes = session.conf.get(
            _SPLIT_BYTES if exceeds_parallelism else _OPEN_COST
        )
        # Setting the file open cost to the maximum partition size forces one split per partition.
        session.conf.set(_SPLIT_BYTES, split_bytes)
        session.conf.set(_OPEN_COST, split_bytes)
        session.conf.unset("spark.sql.files.maxPartitionNum")

    def lines(self) -> DataFrame:
        """Return ``(value, file_path, file_name, is_header)`` for every line."""
        return self._in_callers_session(self._small_files().union(self._large_files()))

    @cached_property
    def headers(self) -> HeaderIndex:
        """Index each file's first line in one job, without reading large files in full. Empty files are omitted."""
        large_files_df = self._large_files()
        candidates_df = self._small_files()
        if large_files_df.rdd.getNumPartitions():
            candidates_df = candidates_df.union(
                large_files_df.rdd.mapPartitions(lambda rows: islice(rows, 1)).toDF(
                    large_files_df.schema
                )
            )
        headers_df = candidates_df.filter("is_header").select(
            "file_path", F.make_valid_utf8("value").alias("header")
        )
        files_df = stored(
            self._in_callers_session(headers_df).hint("rebalance"), "headers"
        )
        header_stats = sorted(
            files_df.groupBy("header").agg(F.min("file_path"), F.count("*")).collect()
        )
        return HeaderIndex(
            {header: path for header, path, _ in header_stats},
            files_df,
            sum(row[-1] for row in header_stats),
        )

    def _small_files(self) -> DataFrame:
        return self._numbered(
            F.col("_metadata.file_size") <= SMALL_FILE_BYTES
        ).coalesce(self._tasks)

    def _large_files(self) -> DataFrame:
        return self._numbered(F.col("_metadata.file_size") > SMALL_FILE_BYTES)

    def _numbered(self, file_filter: Column) -> DataFrame:
        is_first_row = F.monotonically_increasing_id() % 2**33 == 0
        # The row counter must be the first operand, so that short-circuit evaluation never skips it.
        return _with_file_metadata(
            self._scan.filter(file_filter),
            is_first_row & (F.col("_metadata.file_block_start") == 0),
        )

    def _in_callers_session(self, df: DataFrame) -> DataFrame:
        """Rebind ``df`` to the caller's session.

        A union uses the session of its first operand, while the scan keeps its original session's configuration.
        """
        template_df = self._spark.range(1).select(
            *(F.lit(None).cast(dtype).alias(name) for name, dtype in df.dtypes)
        )
        return template_df.limit(0).union(df)


def with_header_flag(stream_df: DataFrame) -> DataFrame:
    """Return the same columns as ``TextFiles.lines`` for a stream of text files.

    Streams do not support row numbering, so a UDF detects file boundaries from each line's path hash, not its text.
    """

    def flag_file_starts(hash_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_hash = 0
        for batch in hash_batches:
            hashes = np.append(previous_hash, batch)
            previous_hash = hashes[-1]
            yield pa.array((hashes[1:] != hashes[:-1]) & (hashes[1:] != 0))

    first_split_hash = F.when(
        F.col("_metadata.file_block_start") == 0,
        F.xxhash64("_metadata.file_path").bitwiseOR(1),
    )
    return _with_file_metadata(
        stream_df,
        F.arrow_udf(flag_file_starts, "boolean").asNondeterministic()(
            first_split_hash.otherwise(0)
        ),
    )


def _with_file_metadata(scan_df: DataFrame, is_header: Column) -> DataFrame:
    return scan_df.select(
        "value",
        "_metadata.file_path",
        "_metadata.file_name",
        is_header.alias("is_header"),
    )


def _create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with a copy of the caller's configuration, so changes do not affect the caller's queries."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session
