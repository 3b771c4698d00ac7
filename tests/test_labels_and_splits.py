"""Tests for label parsing, train/test splits, fold assignment and repartitioning."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starlex.functions.labels import parse_rating_label, recode, sentiment
from starlex.operators import corpus, sampling
from starlex.plans import corpus as queries
from tests import brute_force
from tests.comparing import assert_same_rows, collect_column, get_executed_plan, rows_of
from tests.samples import make_df


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_valid_ratings_and_returns_null_for_invalid(spark, ansi):
    valid_ratings = {
        "5": 5,
        " 4 ": 4,
        "05": 5,
        "4.7": 4,
        "0.5": 0,
        "-1": -1,
        "+3": 3,
        "-0.9": 0,
        "2147483647": 2**31 - 1,
    }
    invalid_ratings = [
        "",
        " ",
        "five",
        "4,5",
        "NaN",
        "4 stars",
        "4.",
        ".5",
        "1e0",
        "5\n",
        "\t5",
        "٥",
        "2147483648",
        None,
    ]
    expected = valid_ratings | dict.fromkeys(invalid_ratings)
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    ratings_df = make_df(session, zip(expected), "rating string")
    assert (
        dict(
            ratings_df.withColumn(
                "label", parse_rating_label(F.col("rating"))
            ).collect()
        )
        == expected
    )


def test_text_and_rating_columns_are_configurable(spark):
    df = make_df(
        spark,
        [("fine", 4.0), (None, 5.0), ("odd", 7.0)],
        "comment string, stars double",
    )
    assert rows_of(
        corpus.filter_rated_reviews(df, text="comment", rating="stars").select(
            "review_body", "label"
        )
    ) == [("fine", 4)]


def test_recoding_replaces_all_labels_at_once(spark):
    labels_df = make_df(spark, zip([1, 2, 3, 4, 5, 6, None]), "label int")
    assert collect_column(
        labels_df.select(sentiment(F.col("label")).alias("new")), "new"
    ) == [0, 0, 0, 1, 1, 6, None]
    assert collect_column(
        labels_df.select(recode(F.col("label"), {1: 2, 2: 1}).alias("new")), "new"
    ) == [2, 1, 3, 4, 5, 6, None]


def test_split_and_fold_depend_only_on_key(spark):
    keys = [*range(-5, 300), 2**63 - 1, None]
    df = make_df(spark, zip(keys), "review_id bigint").repartition(7)
    rows_by_key = {
        row.review_id: row
        for row in sampling.with_fold(sampling.with_split(df)).collect()
    }
    for key in keys:
        assert (rows_by_key[key].split == "train", rows_by_key[key].fold) == (
            brute_force.is_training(key),
            brute_force.fold(key),
        )


def test_rejects_invalid_split_fold_and_shard_arguments(learnable):
    with pytest.raises(ValueError, match="train_percent"):
        sampling.with_split(learnable, train_percent=101)
    with pytest.raises(ValueError, match="two folds"):
        sampling.with_fold(learnable, folds=1)
    with pytest.raises(ValueError, match="shards"):
        sampling.repartition_evenly(learnable, 0)


def test_random_split_is_unbiased_complete_and_deterministic(spark, data_dir):
    rows = rows_of(queries.split_random(spark, data_dir))
    assert [row[:2] for row in rows] == rows_of(
        queries.cast_label(spark, data_dir).drop("review_body")
    )
    assert rows == rows_of(queries.split_random(spark, data_dir))
    label_groups = [
        [row for row in rows if row[1] == label] for label in {row[1] for row in rows}
    ]
    for subset in [rows, rows[: len(rows) // 2], *label_groups]:
        train_count = sum(split == "train" for *_, split in subset)
        assert (
            abs(train_count - 0.8 * len(subset))
            <= 5 * math.sqrt(0.16 * len(subset)) + 1
        )


def test_staging_preserves_training_rows_in_balanced_partitions(spark, data_dir):
    staged_df = queries.stage_training_set(spark, data_dir, shards=5)
    train_df, _ = sampling.train_test_split(queries.load_rated_archive(spark, data_dir))
    assert_same_rows(
        staged_df.drop("shard"), train_df.select("review_id", "label", "review_body")
    )
    partition_sizes = Counter(collect_column(staged_df, "shard"))
    assert sorted(partition_sizes) == list(range(5))
    assert max(partition_sizes.values()) < 1.1 * min(partition_sizes.values())
    assert staged_df.storageLevel.useMemory
    assert not staged_df.unpersist(blocking=True).storageLevel.useMemory
    assert staged_df.count() == train_df.count()


def test_persisted_shards_unpersists_on_error(learnable):
    with pytest.raises(RuntimeError), sampling.persisted_shards(
        learnable, 3
    ) as persisted_df:
        assert persisted_df.storageLevel.useMemory
        assert persisted_df.rdd.getNumPartitions() == 3
        raise RuntimeError
    assert not persisted_df.storageLevel.useMemory


def test_repartition_evenly_skips_shuffle_with_enough_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert "Exchange" not in get_executed_plan(
        sampling.repartition_evenly(spark.range(100, numPartitions=parallelism))
    )
    assert (
        sampling.repartition_evenly(
            spark.range(100, numPartitions=1)
        ).rdd.getNumPartitions()
        == parallelism
    )
