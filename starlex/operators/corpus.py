"""Build a labelled corpus from raw reviews and report on rejected rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlex.functions.labels import is_valid_rating, parse_rating_label, sentiment
from starlex.functions.text import TEXT_COL

RATING_COL = "star_rating"

KEPT_STATUS = "kept"


def filter_non_null_text(reviews: DataFrame, text: str = TEXT_COL) -> DataFrame:
    """Drop reviews with null text. Empty and whitespace-only text is kept."""
    return reviews.filter(F.col(text).isNotNull())


def ensure_review_id(reviews: DataFrame) -> DataFrame:
    """Add an all-null ``review_id`` column if it is missing."""
    return (
        reviews
        if "review_id" in reviews.columns
        else reviews.withColumn("review_id", F.lit(None).cast("string"))
    )


def with_label(reviews: DataFrame, rating: str = RATING_COL) -> DataFrame:
    """Add an integer ``label`` column, which is null where the rating is not numeric."""
    return reviews.withColumn("label", parse_rating_label(F.col(rating)))


def to_labelled_reviews(
    reviews: DataFrame, text: str = TEXT_COL, rating: str = RATING_COL
) -> DataFrame:
    """Return reviews with non-null text, with ``review_body`` and ``label`` columns. Labels are not validated."""
    return with_label(filter_non_null_text(reviews, text), rating).withColumn(
        TEXT_COL, F.col(text)
    )


def filter_rated_reviews(
    reviews: DataFrame, text: str = TEXT_COL, rating: str = RATING_COL
) -> DataFrame:
    """Return the reviews usable for training: those with non-null text and a label of one to five stars."""
    return to_labelled_reviews(reviews, text, rating).filter(
        is_valid_rating(F.col("label"))
    )


def to_sentiment_labels(rated_reviews: DataFrame) -> DataFrame:
    """Convert each star ``label`` to 0 for a negative review or 1 for a positive one."""
    return rated_reviews.withColumn("label", sentiment(F.col("label")))


def preview(df: DataFrame, num_rows: int = 5, key: str = "review_id") -> DataFrame:
    """Return the ``num_rows`` rows with the smallest keys, giving a deterministic preview without a full sort."""
    return df.orderBy(F.col(key).asc_nulls_last()).limit(num_rows)


def review_status(text: Column, label: Column) -> Column:
    """Return ``'kept'`` if a review is usable for training, otherwise the first rejection reason."""
    return (
        F.when(text.isNull(), "no_text")
        .when(label.isNull(), "no_label")
        .when(~is_valid_rating(label), "out_of_range")
        .otherwise(KEPT_STATUS)
    )


def summarize_rejected_ratings(reviews: DataFrame) -> DataFrame:
    """Return the rejection reason, review count and smallest review ID for each invalid raw rating."""
    raw_rating = F.col(RATING_COL)
    label = F.col("label")
    reason = (
        F.when(raw_rating.isNull(), "missing")
        .when(label.isNull(), "unreadable")
        .otherwise("out_of_range")
    )
    return (
        to_labelled_reviews(reviews)
        .filter(~is_valid_rating(label).eqNullSafe(True))
        .groupBy(RATING_COL, reason.alias("reason"))
        .agg(F.count("*").alias("n"), F.min("review_id").alias("first_review_id"))
    )
