"""Streaming jobs that maintain small aggregates: daily ratings, document frequencies and model metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlex.operators import corpus, metrics
from starlex.operators.features import NUM_FEATURES, with_buckets
from starlex.operators.frequencies import (
    FREQUENCY_SCHEMA,
    aggregate_doc_frequencies,
    compute_idf_table,
)
from starlex.streaming.base import AggregationJob, deduplicate_events

LATE_EVENT_THRESHOLD = "INTERVAL 24 HOURS"


class DailyRatingsJob(AggregationJob):
    """Counts deduplicated rated events by event date and rating, and how many arrived over 24 hours late."""

    schema = "day date, label int, n bigint, n_late bigint"

    def _totals(self, stream_df: DataFrame) -> DataFrame:
        event_time = F.col("written_at")
        is_late = F.col("received_at") > event_time + F.expr(LATE_EVENT_THRESHOLD)
        events_df = corpus.filter_rated_reviews(
            stream_df.filter(event_time.isNotNull())
        )
        return (
            deduplicate_events(
                events_df.select(
                    "event_id",
                    F.to_date(event_time).alias("day"),
                    "label",
                    is_late.alias("late"),
                )
            )
            .groupBy("day", "label")
            .agg(F.count("*").alias("n"), F.count_if("late").alias("n_late"))
        )


class DocumentFrequencyJob(AggregationJob):
    """Maintains the IDF of incoming reviews, treating each event with non-null text as one document."""

    schema = FREQUENCY_SCHEMA

    def __init__(
        self, spark: SparkSession, folder: str, num_features: int = NUM_FEATURES
    ):
        super().__init__(spark, folder)
        self._num_features = num_features

    def _totals(self, stream_df: DataFrame) -> DataFrame:
        # Hash first so that deduplication shuffles bucket ids instead of text.
        documents_df = with_buckets(
            corpus.filter_non_null_text(stream_df), self._num_features
        ).select("event_id", "buckets")
        return aggregate_doc_frequencies(
            deduplicate_events(documents_df), F.col("buckets")
        )

    def _report(self, totals_df: DataFrame) -> DataFrame:
        return compute_idf_table(totals_df)


class RollingMetricsJob(AggregationJob):
    """Tracks each model's accuracy and weighted F1 over sliding windows of ``days`` days, starting each midnight.

    The state is one confusion matrix per model and day. Windows are aggregated from the daily matrices
    at read time, so a prediction is counted once in state rather than once per overlapping window.
    """

    schema = "model_name string, day date, label double, prediction double, n bigint"

    def __init__(self, spark: SparkSession, folder: str, days: int = 7):
        super().__init__(spark, folder)
        self._days = days

    def _totals(self, stream_df: DataFrame) -> DataFrame:
        pairs_df = metrics.select_prediction_pairs(stream_df).withColumn(
            "day", F.to_date("scored_at")
        )
        return metrics.confusion_matrix(pairs_df, ["model_name", "day"])

    def _report(self, totals_df: DataFrame) -> DataFrame:
        window_starts = F.explode(F.sequence(F.date_sub("day", self._days - 1), "day"))
        group_cols = ["model_name", "window_start"]
        metrics_df = metrics.weighted_metrics(
            totals_df.withColumn("window_start", window_starts), group_cols
        )
        return metrics_df.select(*group_cols, "n", "accuracy", "weighted_f1")
