"""Review vocabulary statistics that guide the choice of feature count, stop lists and when to retrain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlex.functions.text import TEXT_COL
from starlex.operators import vocabulary
from starlex.operators.corpus import filter_non_null_text
from starlex.operators.tuning import WIDTHS
from starlex.plans.corpus import archive, load_rated_archive
from starlex.sources.tables import read_table

LENGTH_PERCENTS = (25, 50, 75, 90, 99)


def hash_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report term hash collisions for each feature count in the grid search."""
    return vocabulary.compute_hash_collisions(archive(spark, data_dir), WIDTHS)


def top_terms_by_rating(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return the top terms by TF-IDF weight for each rating."""
    return vocabulary.get_top_terms(load_rated_archive(spark, data_dir), "label", count)


def product_keywords(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the top terms by TF-IDF weight for each product."""
    return vocabulary.get_top_terms(archive(spark, data_dir), "product_id", count).drop(
        "doc_freq"
    )


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of feed terms that are absent from the archive. An increase is a signal to retrain."""
    events_df = filter_non_null_text(read_table(spark, data_dir, "review_feed"))
    deduplicated_df = events_df.select(
        "event_id", F.to_date("received_at").alias("day"), TEXT_COL
    ).distinct()
    return vocabulary.compute_vocabulary_drift(
        deduplicated_df, archive(spark, data_dir), "day"
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct terms per category and overall, to help choose a feature count."""
    sizes_df = vocabulary.estimate_vocabulary(
        archive(spark, data_dir), "product_category"
    )
    scope = F.when(F.col("is_total"), "all").otherwise("category")
    return sizes_df.select(
        scope.alias("scope"),
        "product_category",
        "n_reviews",
        "n_terms",
        "distinct_terms",
    )


def approx_review_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the number of terms per review for each rating."""
    return vocabulary.estimate_length_quantiles(
        load_rated_archive(spark, data_dir), "label", LENGTH_PERCENTS
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop list candidates: terms that make up at least 0.2% of the archive after stop word removal."""
    return vocabulary.estimate_frequent_terms(archive(spark, data_dir))
