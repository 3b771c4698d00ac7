"""Queries that prepare the review archive for training: labels, splits and rating statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlex.functions.labels import STAR_RATINGS, sentiment
from starlex.functions.text import TEXT_COL
from starlex.operators import corpus, sampling, statistics
from starlex.sources.tables import read_table


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived reviews with non-null text and add a ``label`` column."""
    return corpus.to_labelled_reviews(read_table(spark, data_dir, "product_reviews"))


def load_rated_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived reviews with non-null text and a rating of one to five stars."""
    return corpus.filter_rated_reviews(read_table(spark, data_dir, "product_reviews"))


def filter_null_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop archived reviews with null text, keeping all columns."""
    return corpus.filter_non_null_text(read_table(spark, data_dir, "product_reviews"))


def project_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each review's id, text and raw rating, with the rating aliased as ``label``."""
    return filter_null_text(spark, data_dir).select(
        "review_id", TEXT_COL, F.col(corpus.RATING_COL).alias("label")
    )


def cast_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled corpus: id, integer label and text. Non-numeric ratings produce a null label."""
    return archive(spark, data_dir).select("review_id", "label", TEXT_COL)


def recode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's label and the negative or positive sentiment it maps to."""
    return archive(spark, data_dir).select(
        "review_id", "label", sentiment(F.col("label")).alias("sentiment")
    )


def preview_rows(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first ``count`` rows of the labelled corpus in a deterministic order."""
    return corpus.preview(cast_label(spark, data_dir), count)


def rejected_rating_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews excluded from training for each invalid raw rating value."""
    return corpus.summarize_rejected_ratings(
        read_table(spark, data_dir, "product_reviews")
    )


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a seeded random 80/20 train/test split to the labelled corpus."""
    return sampling.with_random_split(
        archive(spark, data_dir).select("review_id", "label")
    )


def split_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an 80/20 train/test split by hashing the review id, so each review always gets the same split."""
    return sampling.with_split(archive(spark, data_dir)).select(
        "review_id", "slot", "split"
    )


def split_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an 80/20 train/test split by hashing the text, so exact duplicates cannot leak across splits."""
    return sampling.with_split(archive(spark, data_dir), key=TEXT_COL).select(
        "review_id", "split"
    )


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training review to a cross-validation fold."""
    train_df, _ = sampling.train_test_split(load_rated_archive(spark, data_dir))
    return sampling.with_fold(train_df).select("review_id", "label", "fold")


def stage_training_set(
    spark: SparkSession, data_dir: str, shards: int = 16
) -> DataFrame:
    """Repartition the training rows into ``shards`` evenly sized shards and cache them.

    The shards are stored only in the cache, so ``unpersist()`` on the result frees them. It stays readable afterwards.
    """
    train_df, _ = sampling.train_test_split(load_rated_archive(spark, data_dir))
    return sampling.persist_shards(
        train_df.select("review_id", "label", TEXT_COL), shards
    )


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of each fold and of the holdout set. The splits are not stratified."""
    return statistics.class_balance(load_rated_archive(spark, data_dir))


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline holdout accuracy of always predicting the majority class."""
    return statistics.majority_baseline(load_rated_archive(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating histogram and mean label for each product category."""
    return statistics.star_histogram(archive(spark, data_dir), ["product_category"])


def label_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of all archive labels, including those outside one to five; null if there are no labels."""
    return statistics.star_counts(archive(spark, data_dir)).select("mean_label")


def sql_label_count(
    spark: SparkSession,
    data_dir: str,
    label: int = max(STAR_RATINGS),
    view: str = "reviews",
) -> DataFrame:
    """Register the labelled corpus as the temp view ``view`` and count its rows with the given ``label``."""
    cast_label(spark, data_dir).createOrReplaceTempView(view)
    return statistics.count_in_view(spark, view, label)


def rating_stats_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating histogram and mean rating for each product."""
    reviews_df = load_rated_archive(spark, data_dir).filter(
        F.col("product_id").isNotNull()
    )
    return statistics.star_counts(reviews_df, ["product_id"])
