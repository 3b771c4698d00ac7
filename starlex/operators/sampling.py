"""Train/test splitting, cross-validation fold assignment and sharding."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlex.functions.splits import (
    NUM_FOLDS,
    SEED,
    TEST,
    TRAIN,
    TRAIN_PERCENT,
    assign_fold,
    holdout_bucket,
    assign_split,
)

DEFAULT_KEY = "review_id"


def with_split(
    rows: DataFrame,
    key: str = DEFAULT_KEY,
    seed: int = SEED,
    train_percent: int = TRAIN_PERCENT,
) -> DataFrame:
    """Add the holdout bucket ``slot`` and the ``split`` by key. Keying on text keeps duplicates in the same split."""
    bucketed = rows.withColumn("slot", holdout_bucket(F.col(key), seed))
    return bucketed.withColumn("split", assign_split(F.col("slot"), train_percent))


def with_random_split(
    rows: DataFrame, seed: int = SEED, train_percent: int = TRAIN_PERCENT
) -> DataFrame:
    """Add a random ``split`` to each row, for tables that have no key.

    The split is reproducible only for the same partitioning and row order, so apply it directly to a scan.
    """
    return rows.withColumn("split", assign_split(F.rand(seed) * 100, train_percent))


def with_random_folds(
    rows: DataFrame,
    folds: int = NUM_FOLDS,
    seed: int = SEED,
    train_percent: int = TRAIN_PERCENT,
) -> DataFrame:
    """Add the same ``split`` as ``with_random_split``, and a uniformly random ``fold`` for training rows.

    Duplicate texts are assigned independently. Materialize the result if it is read more than once.
    """
    if folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {folds}")
    randomized = rows.withColumn("split", F.rand(seed) * 100)
    random_percent = F.col("split")
    fold = F.when(
        random_percent < train_percent,
        F.floor(random_percent / train_percent * folds).cast("int"),
    )
    return randomized.withColumns(
        {"split": assign_split(random_percent, train_percent), "fold": fold}
    )


def train_test_split(
    rows: DataFrame, key: str | None = DEFAULT_KEY, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Split 80/20 by key into training and test sets. If ``key`` is None, use the existing ``split`` column."""
    split_df = with_split(rows, key, seed) if key else rows
    return split_df.filter(F.col("split") == TRAIN), split_df.filter(
        F.col("split") == TEST
    )


def with_fold(
    rows: DataFrame,
    folds: int = NUM_FOLDS,
    key: str | None = DEFAULT_KEY,
    seed: int = SEED,
) -> DataFrame:
    """Add a cross-validation ``fold`` by key. If ``key`` is None, ``rows`` must already have that column."""
    return (
        rows.withColumn("fold", assign_fold(F.col(key), folds, seed)) if key else rows
    )


def repartition_evenly(rows: DataFrame, shards: int | None = None) -> DataFrame:
    """Repartition ``rows`` round-robin into even shards, regardless of their keys and source files.

    If ``shards`` is None, shuffle only when there are fewer partitions than the default parallelism.
    Checking the partition count triggers any upstream shuffle, so pass a scan or a cached table.
    """
    if shards is None:
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        return (
            rows
            if rows.rdd.getNumPartitions() >= parallelism
            else rows.repartition(parallelism)
        )
    if shards < 1:
        raise ValueError(f"the number of shards must be positive, not {shards}")
    return rows.repartition(shards)


def persist_shards(
    rows: DataFrame,
    shards: int,
    level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER,
) -> DataFrame:
    """Persist ``rows`` in ``shards`` even partitions, with the partition id as ``shard``. The caller unpersists."""
    return (
        repartition_evenly(rows, shards)
        .withColumn("shard", F.spark_partition_id())
        .persist(level)
    )


@contextmanager
def persisted_shards(
    rows: DataFrame,
    shards: int,
    level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER,
) -> Iterator[DataFrame]:
    """Yield the result of ``persist_shards`` and unpersist it on exit."""
    sharded = persist_shards(rows, shards, level)
    try:
        yield sharded
    finally:
        sharded.unpersist()
