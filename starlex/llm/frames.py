"""DataFrame utilities shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Container, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starlex.llm.arrays import SLICE_BYTES, iter_text_slices
from starlex.runtime import stored

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

VECTOR_PARTS = "name string, part int, size int, filled binary, cells binary"
_PART_CELLS = 1 << 15
_PARTS_PER_BATCH = 32
_FAN_IN = 256

MAX_BROADCAST_BYTES = 32 << 20
_SALTS_PER_PARTITION = 8
_STRIPE_BITS = 16


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, backtick-quoted so that it may contain dots."""
    return F.col("`{}`".format(name.replace("`", "``")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing columns of the same name."""
    temp_col = unique_column_name(df, "result")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {name: F.col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def make_text_udf(
    func: Callable[..., Mapping], ddl: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on size-bounded slices of its arguments. The first must be the text.

    ``func`` returns one array per field in ``ddl``, and the UDF combines them into a struct column.
    """
    schema = ddl_to_arrow_schema(ddl)

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[row_slice] for column in columns))
            for row_slice in iter_text_slices(columns[0], slice_bytes)
        ]
        return pa.concat_arrays(
            [pa.record_batch(result, schema).to_struct_array() for result in results]
        )

    return F.arrow_udf(apply_to_slices, StructType.fromDDL(ddl))


def iter_bounded_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to bound the size of the ``text`` column in each."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], slice_bytes):
            yield batch[row_slice]


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row instead of once per array element that uses it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def remove_spans(text: Column, spans: Column) -> Column:
    """Return the text's UTF-8 bytes with the sorted, disjoint byte ranges ``spans`` removed. Nulls are preserved."""

    def concat_remaining(text_bytes: Column) -> Column:
        starts = F.concat(F.array(F.lit(0).cast("long")), spans["end"])
        ends = F.concat(spans["start"], F.array(F.length(text_bytes).cast("long")))
        parts = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )
        return F.array_join(parts, "").cast("binary")

    return F.when(
        F.size(spans) > 0, bind_once(text.cast("binary"), concat_remaining)
    ).otherwise(text.cast("binary"))


class BroadcastArrays:
    """Compressed arrays broadcast once per executor. ``opened`` decompresses them; ``release`` frees the broadcast."""

    def __init__(self, spark: SparkSession, *arrays: np.ndarray):
        self._layouts = [(array.shape, array.dtype.str) for array in arrays]
        compressed = [
            pa.compress(np.ascontiguousarray(array), "zstd", asbytes=True)
            for array in arrays
        ]
        self._broadcast = spark.sparkContext.broadcast(compressed)

    def opened(self) -> list[np.ndarray]:
        arrays = [np.empty(*layout) for layout in self._layouts]
        for array, data in zip(arrays, self._broadcast.value, strict=True):
            pa.input_stream(pa.py_buffer(data), "zstd").readinto(
                array.reshape(-1).view(np.uint8)
            )
        return arrays

    def release(self) -> None:
        self._broadcast.destroy()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize(
    df: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to shared storage and clean up the shuffle files used to compute it."""
    with _shuffle_cleanup(df.sparkSession):
        return stored(df, label, partition_by)


def collect_as_arrow(df: DataFrame) -> pa.Table:
    """Collect a result of bounded size to the driver and clean up the shuffle files used to compute it."""
    with _shuffle_cleanup(df.sparkSession):
        return df.toArrow()


def with_salted_row_number(
    df: DataFrame, group: str, order: Sequence[str], output_col: str, stripes: int
) -> DataFrame:
    """Add a contiguous, zero-based row number within each group, without shuffling a whole group to one task.

    Each group is salted into ``stripes`` buckets by a hash of the ``order`` columns. Each bucket is sorted by those
    columns and offset by the total size of the preceding buckets. ``group`` must not be null.
    """
    stripe_col = unique_column_name(df, "stripe")
    offset_col = unique_column_name(df, "first")
    sort_keys = [quoted_col(name) for name in order]
    salted_df = df.withColumn(
        stripe_col, F.pmod(F.xxhash64(*sort_keys), F.lit(stripes))
    )
    sizes_df = salted_df.groupBy(group, stripe_col).agg(F.count("*").alias(offset_col))
    offsets_df = sizes_df.withColumn(
        offset_col,
        F.sum(offset_col).over(Window.partitionBy(group).orderBy(stripe_col))
        - F.col(offset_col),
    )
    row_number = F.row_number().over(
        Window.partitionBy(group, stripe_col).orderBy(*sort_keys)
    )
    numbered_df = salted_df.join(offsets_df, [group, stripe_col]).withColumn(
        output_col, F.col(offset_col) + row_number - 1
    )
    return numbered_df.select(
        *(quoted_col(name) for name in df.columns if name.lower() != output_col),
        output_col,
    )


def with_sorted_index(
    df: DataFrame, order: Sequence[Column | str], group: str | None = None
) -> DataFrame:
    """Add each row's zero-based ``index`` in its group, by ``order``, and the group's ``size``. Nulls form one group.

    Rows are range-partitioned, sorted and materialized, so a group of any size is spread across tasks. Only the row
    counts of its stripes (runs of consecutive rows) go to a single task. Sampling the range boundaries scans ``df``
    an extra time, so pass a materialized DataFrame.
    """
    df = df.withColumn("owner", F.struct(F.col(group) if group else F.lit(0)))
    sort_keys = [group, *order] if group else order
    row_id = F.monotonically_increasing_id()
    sorted_df = materialize(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("serial", row_id),
        "ranks",
    )
    striped_df = sorted_df.withColumn("stripe", F.shiftright("serial", _STRIPE_BITS))
    stripe_stats_df = striped_df.groupBy("owner", "stripe").agg(
        F.count("*").alias("rows"), F.max("serial").alias("last")
    )
    group_window = Window.partitionBy("owner")
    offset = F.sum("rows").over(group_window.orderBy("stripe")) - 1 - F.col("last")
    offsets_df = stripe_stats_df.select(
        "owner",
        "stripe",
        offset.alias("shift"),
        F.sum("rows").over(group_window).alias("size"),
    )
    joined_df = striped_df.join(stored(offsets_df, "stripes"), ["owner", "stripe"])
    return joined_df.select(
        *df.drop("owner").columns,
        (F.col("serial") + F.col("shift")).alias("index"),
        "size",
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, lookup_bytes: int
) -> DataFrame:
    """Left join ``lookup_df``, which must have at most one row per ``key``, using null-safe equality.

    A lookup of up to ``MAX_BROADCAST_BYTES`` is broadcast. Otherwise each hot key (one exceeding a small fraction of a
    partition) is salted in proportion to its row count; only a few keys per partition can be that large. The salt
    is derived from the row's position, so ``df`` must be a scan that is read in the same order on retry.
    """
    join_key_col, num_salts_col, salt_col = (
        unique_column_name(df, name) for name in ("match", "salts", "salt")
    )
    output_cols = [
        quoted_col(name) for name in df.columns + lookup_df.drop(key).columns
    ]
    df, lookup_df = (
        side.withColumn(join_key_col, F.struct(quoted_col(key)))
        for side in (df, lookup_df)
    )
    if lookup_bytes <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(lookup_df.drop(key)), join_key_col, "left").select(
            output_cols
        )
    rows_per_salt = max(
        1.0, df.count() / get_shuffle_partitions(df.sparkSession) / _SALTS_PER_PARTITION
    )
    salt_counts_df = df.groupBy(join_key_col).agg(
        F.ceil(F.count("*") / rows_per_salt).alias(num_salts_col)
    )
    hot_keys_df = F.broadcast(
        stored(salt_counts_df.where(F.col(num_salts_col) > 1), "hot-keys")
    )
    df, lookup_df = (
        side.join(hot_keys_df, join_key_col, "left")
        for side in (df, lookup_df.drop(key))
    )
    num_salts = F.coalesce(num_salts_col, F.lit(1))
    df = df.withColumn(
        salt_col, F.pmod(F.xxhash64(F.monotonically_increasing_id()), num_salts)
    )
    lookup_df = lookup_df.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return df.join(lookup_df, [join_key_col, salt_col], "left").select(output_cols)


def with_group_sum(
    df: DataFrame, group: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the per-group sum of ``value_col`` to each row of a materialized DataFrame. Nulls form one group."""
    sums_df = stored(
        df.groupBy(quoted_col(group)).agg(
            F.sum(quoted_col(value_col)).alias(output_col)
        ),
        "group-sums",
    )
    lookup_bytes = sums_df.agg(
        F.sum(
            F.coalesce(F.octet_length(quoted_col(group).cast("string")), F.lit(0)) + 32
        )
    ).first()[0]
    return join_lookup(df.drop(output_col), sums_df, group, lookup_bytes or 0)


def encode_vector_parts(
    name: str, vector: np.ndarray, first_part: int = 0
) -> pa.RecordBatch:
    """Encode one task's contribution to a named vector as sparse rows for ``tree_sum_vectors``. A zero costs one bit."""
    parts = np.split(vector.ravel(), range(_PART_CELLS, vector.size, _PART_CELLS))
    return pa.record_batch(
        {
            "name": [name] * len(parts),
            "part": np.arange(first_part, first_part + len(parts), dtype=np.int32),
            "size": np.array(list(map(len, parts)), np.int32),
            "filled": [np.packbits(part != 0).tobytes() for part in parts],
            "cells": [part.compress(part != 0).tobytes() for part in parts],
        }
    )


def iter_vector_batches(name: str, vector: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Apply ``encode_vector_parts`` to a large vector in batches, to avoid holding a full second copy in memory."""
    batch_size = _PARTS_PER_BATCH * _PART_CELLS
    for start in range(0, vector.size, batch_size):
        yield encode_vector_parts(
            name, vector.ravel()[start : start + batch_size], start // _PART_CELLS
        )


def tree_sum_vectors(
    parts: DataFrame, dtype, flags: Container[str] = ()
) -> dict[str, np.ndarray]:
    """Sum per-task vectors part by part with a tree aggregation on the executors, and collect only the totals.

    Vectors named in ``flags`` hold 16-bit masks and are combined with bitwise OR instead.
    """

    def get_dtype(name: str):
        return np.uint16 if name in flags else dtype

    def decode_parts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[str, int, np.ndarray]]:
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                name, part, size, nonzero_bitmap, values = (
                    scalar.as_py() for scalar in row
                )
                nonzero_indices = np.flatnonzero(
                    np.unpackbits(np.frombuffer(nonzero_bitmap, np.uint8)).view(bool)
                )
                vector = np.zeros(size, get_dtype(name))
                vector[nonzero_indices] = np.frombuffer(values, vector.dtype)
                yield name, part, vector

    def sum_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for name, part, values in decode_parts(batches):
            acc = totals.get((name, part), 0)
            totals[name, part] = (
                acc | values if name in flags else acc + values.astype(np.float64)
            )
        for (name, part), total in totals.items():
            yield encode_vector_parts(name, total.astype(get_dtype(name)), part)

    num_partials = parts.rdd.getNumPartitions()
    while (num_partials := num_partials // _FAN_IN) > 1:
        parts = parts.repartition(
            "name", "part", F.spark_partition_id() % num_partials
        ).mapInArrow(sum_parts, VECTOR_PARTS)
    sums = collect_as_arrow(
        parts.repartition("name", "part").mapInArrow(sum_parts, VECTOR_PARTS)
    )
    sizes = (
        sums.select(["name", "size"])
        .group_by("name")
        .aggregate([("size", "sum")])
        .to_pylist()
    )
    vectors = {
        row["name"]: np.zeros(row["size_sum"], get_dtype(row["name"])) for row in sizes
    }
    for name, part, values in decode_parts(sums.to_batches()):
        vectors[name][part * _PART_CELLS : (part + 1) * _PART_CELLS] = values
    return vectors


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_value)
