"""Entry points that run each streaming job over all available data in a data directory.

Given a dedicated ``folder``, a query resumes from its checkpoint and reads only the files added since
the last run. Otherwise it starts from scratch in the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlex.runtime import new_work_folder
from starlex.sources.stored_models import RATING_MODEL, load_model
from starlex.sources.tables import read_table, stream_table
from starlex.streaming.learning import OnlineTrainingJob
from starlex.streaming.monitors import (
    DailyRatingsJob,
    DocumentFrequencyJob,
    RollingMetricsJob,
)
from starlex.streaming.tables import CorpusUpsertJob, EventScoringJob, ProductRatingsJob


def stream_score_reviews(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Predict a rating for each event in the review feed."""
    job = EventScoringJob(
        spark,
        folder or new_work_folder(spark, "event-scores"),
        load_model(spark, data_dir, RATING_MODEL),
    )
    return job.catch_up(stream_table(spark, data_dir, "review_feed"))


def stream_upsert_reviews(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge the feed's inserts, updates and deletes into the archived reviews and return the labelled corpus."""
    job = CorpusUpsertJob(
        spark,
        folder or new_work_folder(spark, "corpus"),
        read_table(spark, data_dir, "product_reviews"),
    )
    return job.catch_up(stream_table(spark, data_dir, "review_feed"))


def stream_product_ratings(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute each product's review count, positive count and mean rating from the feed's latest review versions."""
    job = ProductRatingsJob(spark, folder or new_work_folder(spark, "product-ratings"))
    return job.catch_up(stream_table(spark, data_dir, "review_feed"))


def stream_daily_label_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute the feed's rating histogram and late event counts for each event date."""
    job = DailyRatingsJob(spark, folder or new_work_folder(spark, "daily-ratings"))
    return job.catch_up(stream_table(spark, data_dir, "review_feed"))


def stream_document_frequency(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute the document frequency and IDF of each hash bucket that occurs in the feed."""
    job = DocumentFrequencyJob(
        spark, folder or new_work_folder(spark, "document-frequencies")
    )
    return job.catch_up(stream_table(spark, data_dir, "review_feed"))


def stream_rolling_metrics(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute each logged model's accuracy and weighted F1 over sliding seven-day windows."""
    job = RollingMetricsJob(spark, folder or new_work_folder(spark, "rolling-metrics"))
    return job.catch_up(stream_table(spark, data_dir, "prediction_log"))


def stream_online_training(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train an online model on the feed's training events and return predictions for its test events."""
    job = OnlineTrainingJob(spark, folder or new_work_folder(spark, "online-training"))
    return job.catch_up(stream_table(spark, data_dir, "review_feed"))
