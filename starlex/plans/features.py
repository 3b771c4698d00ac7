"""Queries that expose each stage of the TF-IDF feature pipeline as a table that can be inspected or joined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlex.functions.splits import NUM_FOLDS
from starlex.functions.text import extract_terms, tokens
from starlex.functions.vectors import cells
from starlex.operators import frequencies, sampling
from starlex.operators.features import COUNTS, TERMS, with_term_counts
from starlex.operators.incremental import IdfTable
from starlex.operators.stop_lists import apply_stop_lists
from starlex.operators.tuning import WIDTHS
from starlex.plans.corpus import archive, load_rated_archive
from starlex.runtime import new_work_folder
from starlex.sources.tables import read_table


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each review into lowercase tokens with their positions."""
    return archive(spark, data_dir).select(
        "review_id", F.posexplode(tokens()).alias("position", "token")
    )


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each review into terms (tokens excluding English stop words), with positions renumbered."""
    return archive(spark, data_dir).select(
        "review_id", F.posexplode(extract_terms()).alias("position", "term")
    )


def remove_custom_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each user-defined stop list to each review and return the token counts and remaining text."""
    cleaned_df = apply_stop_lists(
        archive(spark, data_dir), read_table(spark, data_dir, "stop_lists")
    )
    return cleaned_df.select(
        "list_name",
        "review_id",
        "n_tokens",
        F.size(TERMS).alias("n_kept"),
        F.concat_ws(" ", TERMS).alias("kept_text"),
    )


def hashing_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each review's term frequency per hash bucket."""
    term_counts_df = with_term_counts(archive(spark, data_dir)).select(
        "review_id", cells(COUNTS)
    )
    return term_counts_df.select(
        "review_id", "bucket", F.col("value").cast("int").alias("tf")
    )


def idf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document frequency and IDF of every bucket over the full archive."""
    return frequencies.fit_idf_table(archive(spark, data_dir))


def tfidf_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each review's TF-IDF features, with the IDF fitted on the full archive."""
    reviews_df = archive(spark, data_dir)
    return frequencies.compute_tfidf_entries(
        reviews_df, fitted_on=reviews_df, keep=["review_id"]
    )


def tfidf_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF features for both splits, fitting the IDF on the training split only to avoid data leakage."""
    reviews_df = load_rated_archive(spark, data_dir)
    train_df, _ = sampling.train_test_split(reviews_df)
    tfidf_df = frequencies.compute_tfidf_entries(
        sampling.with_split(reviews_df), train_df, keep=["review_id", "split", "label"]
    )
    return tfidf_df.select("review_id", "bucket", "split", "label", "tfidf")


def idf_by_fold_and_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the IDF that a grid search uses for each combination of feature dimension and held-out fold."""
    train_df, _ = sampling.train_test_split(load_rated_archive(spark, data_dir))
    return frequencies.compute_idf_by_held_out_fold(
        sampling.with_fold(train_df), WIDTHS, NUM_FOLDS
    )


def idf_incremental_update(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store the archive's IDF in ``folder`` and update it incrementally with the feed's new and edited reviews."""
    reviews_df = read_table(spark, data_dir, "product_reviews")
    idf_table = IdfTable(spark, folder or new_work_folder(spark, "idf"))
    idf_table.initialize(reviews_df)
    idf_table.merge(read_table(spark, data_dir, "review_feed"), reviews_df)
    return idf_table.read()
