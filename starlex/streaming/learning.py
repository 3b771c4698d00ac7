"""A streaming job that incrementally trains a rating model on incoming reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starlex.functions.splits import TEST, TRAIN
from starlex.functions.text import TEXT_COL
from starlex.operators import corpus
from starlex.operators.features import NUM_FEATURES
from starlex.operators.online import (
    ROWS_PER_UPDATE,
    OnlineModel,
    with_presence_features,
)
from starlex.operators.sampling import with_split
from starlex.runtime import cached
from starlex.sources.storage import SnapshotTable, VersionStore, read_folders
from starlex.streaming.base import StreamJob, deduplicate_events

NUM_RETAINED_MODELS = 3

_HOLDOUT_SCHEMA = "event_id bigint, review_id bigint, label int, review_body string"


class OnlineTrainingJob(StreamJob):
    """Trains on each training event exactly once and holds out the test events for evaluation.

    The split is by review, so all versions of a review fall in the same split. Each micro-batch starts
    from the model saved by the previous one, so a batch replayed after a failure replaces its first
    attempt instead of being applied twice. Only the most recent models are retained.

    For feeds without bursts of redeliveries, ``storms=False`` avoids sending the text to Python workers.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        num_features: int = NUM_FEATURES,
        storms: bool = True,
        rows_per_update: int = ROWS_PER_UPDATE,
    ):
        super().__init__(spark, folder)
        self._num_features = num_features
        self._storms = storms
        self._rows_per_update = rows_per_update
        self._models = VersionStore(spark, f"{folder}/models")
        self._holdouts = SnapshotTable(spark, f"{folder}/holdouts", _HOLDOUT_SCHEMA)

    def model(self, before: int | None = None) -> OnlineModel:
        """Return the model as of the last completed micro-batch, or the last one with an id below ``before``."""
        latest_path = self._models.latest(before)
        return (
            OnlineModel.load(self.spark, latest_path)
            if latest_path
            else OnlineModel.untrained(self._num_features)
        )

    def result(self) -> DataFrame:
        """Score all test events received so far with the current model."""
        folders = list(
            self._holdouts.committed(before=self._models.next_number()).values()
        )
        holdout_df = with_presence_features(
            read_folders(self.spark, folders, _HOLDOUT_SCHEMA), self._num_features
        )
        return (
            self.model()
            .predict(holdout_df)
            .select("event_id", "review_id", "label", "prediction")
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        events_df = deduplicate_events(
            corpus.filter_rated_reviews(stream_df).select(
                "event_id", "review_id", "label", TEXT_COL
            ),
            self._storms,
        )
        return events_df.writeStream.foreachBatch(self._learn)

    def _learn(self, events_df: DataFrame, batch_id: int) -> None:
        is_test = F.col("split") == TEST
        # Cache training rows as vectors and test rows as text, so the micro-batch is evaluated only once.
        features_df = with_presence_features(
            with_split(events_df), self._num_features
        ).withColumn(TEXT_COL, F.when(is_test, F.col(TEXT_COL)))
        with cached(features_df) as cached_df, self._models.commit(batch_id) as folder:
            self._holdouts.write(cached_df.filter(is_test), batch_id)
            train_df = cached_df.filter(F.col("split") == TRAIN)
            self.model(before=batch_id).learn(
                train_df, "event_id", self._rows_per_update
            ).save(self.spark, folder)
        self._models.expire(batch_id + 1 - NUM_RETAINED_MODELS)
