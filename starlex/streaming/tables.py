"""Streaming jobs that incrementally maintain the review, score and product tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starlex.functions.labels import is_valid_rating, sentiment
from starlex.functions.text import TEXT_COL
from starlex.operators import corpus
from starlex.operators.incremental import ReviewTable
from starlex.operators.scoring import is_broadcastable, score
from starlex.operators.versions import (
    VERSION_COLUMNS,
    VERSION_SCHEMA,
    filter_effective_events,
)
from starlex.runtime import cached
from starlex.sources.storage import KeyedTable, SnapshotTable, read_folders
from starlex.sources.stored_models import StoredModel
from starlex.streaming.base import AppendJob, StreamJob, deduplicate_events


class ExportIngestionJob(AppendJob):
    """Appends reviews that are valid for training from a stream of export files, without deduplicating them.

    ``id_type`` is the data type of the stored ids; use ``string`` for files with non-numeric ids.
    """

    def __init__(self, spark: SparkSession, folder: str, id_type: str = "bigint"):
        super().__init__(spark, folder)
        self._id_type = id_type
        self.schema = (
            f"file_name string, review_id {id_type}, label int, review_body string"
        )

    def _rows(self, stream_df: DataFrame) -> DataFrame:
        reviews_df = corpus.filter_rated_reviews(corpus.ensure_review_id(stream_df))
        return reviews_df.select(
            "file_name", F.col("review_id").try_cast(self._id_type), "label", TEXT_COL
        )


class EventScoringJob(StreamJob):
    """Appends a stored model's prediction for each event with non-null text, deduplicating redeliveries."""

    _SCHEMA = "event_id bigint, review_id bigint, label int, prediction int, probability double"

    def __init__(self, spark: SparkSession, folder: str, model: StoredModel):
        super().__init__(spark, folder)
        self._model = model
        self._batches = SnapshotTable(spark, f"{folder}/scores", self._SCHEMA)

    def result(self) -> DataFrame:
        return read_folders(
            self.spark, list(self._batches.committed().values()), self._SCHEMA
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        events_df = corpus.to_labelled_reviews(stream_df).select(
            "event_id", "review_id", "label", TEXT_COL
        )
        if not is_broadcastable(self._model):
            return deduplicate_events(events_df).writeStream.foreachBatch(
                self._score_by_join
            )
        # Scoring the few duplicates is cheaper than shuffling all the text to deduplicate first.
        scored_df = score(events_df, self._model).select(
            "event_id", "review_id", "label", "prediction", "probability"
        )
        return deduplicate_events(scored_df).writeStream.foreachBatch(
            self._batches.write
        )

    def _score_by_join(self, events_df: DataFrame, batch_id: int) -> None:
        with cached(events_df):
            self._batches.write(score(events_df, self._model), batch_id)


class CorpusUpsertJob(StreamJob):
    """Upserts the latest version of each review into the labelled corpus, initialized from ``archive_df``."""

    def __init__(self, spark: SparkSession, folder: str, archive_df: DataFrame):
        super().__init__(spark, folder)
        self._archive = archive_df
        self._table = ReviewTable(
            spark, f"{folder}/table", "label int, review_body string", corpus.with_label
        )

    def result(self) -> DataFrame:
        return self._table.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        self._table.initialize(self._archive)
        return stream_df.select(
            "review_id", *VERSION_COLUMNS, corpus.RATING_COL, TEXT_COL
        ).writeStream.foreachBatch(self._table.merge)


class ProductRatingsJob(StreamJob):
    """Maintains each product's review count and mean rating, retracting the old rating when a review is edited.

    One table stores the contribution of each review's current version. Each micro-batch compares its
    events with that table and applies the deltas to the totals of the affected products only.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        ratings_schema = f"{VERSION_SCHEMA}, product_id bigint, label int"
        totals_schema = (
            "product_id bigint, n_reviews bigint, n_positive bigint, label_sum bigint"
        )
        self._votes = KeyedTable(spark, f"{folder}/votes", ratings_schema, "review_id")
        self._totals = KeyedTable(
            spark, f"{folder}/products", totals_schema, "product_id"
        )

    def result(self) -> DataFrame:
        products_df = self._totals.read().filter(F.col("n_reviews") > 0)
        return products_df.withColumn(
            "mean_label", F.col("label_sum") / F.col("n_reviews")
        ).drop("label_sum")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # An invalid version still supersedes the previous one, so keep it with a null product and label.
        is_valid = F.col(TEXT_COL).isNotNull() & is_valid_rating(F.col("label"))
        rating_cols = (
            F.when(is_valid, F.col(name)).alias(name)
            for name in ("product_id", "label")
        )
        return (
            corpus.with_label(stream_df)
            .select("review_id", *VERSION_COLUMNS, *rating_cols)
            .writeStream.foreachBatch(self._merge)
        )

    def _merge(self, events_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into both tables, reading their pre-batch state so that replays are idempotent."""
        with cached(events_df), cached(
            filter_effective_events(
                events_df, self._votes.rows_of(events_df, before=batch_id)
            )
        ) as changes_df:
            self._votes.merge(changes_df, batch_id)
            addition = _rating_delta(F.col("product_id"), F.col("label"), 1)
            retraction = _rating_delta(
                F.col("replaced.product_id"), F.col("replaced.label"), -1
            )
            measure_cols = ("n_reviews", "n_positive", "label_sum")
            deltas_df = (
                changes_df.select(F.inline(F.array(addition, retraction)))
                .filter(F.col("product_id").isNotNull())
                .groupBy("product_id")
                .agg(*(F.sum(name).alias(name) for name in measure_cols))
            )
            affected_df = self._totals.rows_of(deltas_df, before=batch_id)
            previous_df = affected_df.select(
                "product_id", F.struct(*measure_cols).alias("before")
            )
            updated_df = deltas_df.join(previous_df, "product_id", "left").withColumns(
                {
                    name: F.col(name) + F.coalesce(f"before.{name}", F.lit(0))
                    for name in measure_cols
                }
            )
            self._totals.merge(updated_df, batch_id)


def _rating_delta(product_id: Column, label: Column, sign: int) -> Column:
    return F.struct(
        product_id.alias("product_id"),
        F.lit(sign).alias("n_reviews"),
        (sign * sentiment(label)).alias("n_positive"),
        (sign * label).alias("label_sum"),
    )
