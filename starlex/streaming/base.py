"""Base classes and helpers for streaming jobs: event deduplication, storage layout and query startup."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starlex.runtime import is_local_mode
from starlex.sources.storage import SnapshotTable

# Deduplication state holds every event id and would outgrow Spark's default on-heap state store.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

MIN_CLUSTER_STATE_PARTITIONS = 200


def deduplicate_events(events_df: DataFrame, storms: bool = True) -> DataFrame:
    """Deduplicate a stream by ``event_id``, regardless of how late or how often an event is redelivered.

    Spark shuffles all duplicates of an event to the task that holds its state. With ``storms`` enabled,
    each input task first deduplicates within its Arrow batches, so bursts of redeliveries are not shuffled.
    Pass ``storms=False`` for feeds without such bursts to skip that step and keep the events in the JVM.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["event_id"]
            yield batch.take(pc.index_in(ids.unique(), value_set=ids))

    return (
        events_df.mapInArrow(deduplicate_batches, events_df.schema)
        if storms
        else events_df
    ).dropDuplicates(["event_id"])


class StreamJob(ABC):
    """A streaming job that maintains a table in ``folder``. Reusing the folder resumes from its checkpoint."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with ``trigger_interval`` (e.g. ``'1 minute'``), or with ``availableNow`` if omitted."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self._writer(stream_df)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        with _session_defaults(
            self.spark,
            {
                **ROCKSDB_STATE_CONFIG,
                "spark.sql.shuffle.partitions": _num_state_partitions(self.spark),
            },
        ):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the output table."""
        query = self.start(stream_df)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""


class AppendJob(StreamJob):
    """A job that appends rows to a Parquet table. Spark's file sink commits each micro-batch exactly once."""

    schema: str

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/table")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self._rows(stream_df)
            .writeStream.format("parquet")
            .option("path", f"{self.folder}/table")
        )

    @abstractmethod
    def _rows(self, stream_df: DataFrame) -> DataFrame:
        """Return the rows to append."""


class AggregationJob(StreamJob):
    """A job that maintains a small stateful aggregation and writes a full snapshot after each micro-batch."""

    schema: str

    def result(self) -> DataFrame:
        return self._report(self._snapshots.read())

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self._totals(stream_df)
            .writeStream.outputMode("complete")
            .foreachBatch(self._store)
        )

    def _store(self, totals_df: DataFrame, batch_id: int) -> None:
        self._snapshots.write(totals_df, batch_id)
        self._snapshots.expire(batch_id - 1)

    @cached_property
    def _snapshots(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.folder}/totals", self.schema)

    def _report(self, totals_df: DataFrame) -> DataFrame:
        return totals_df

    @abstractmethod
    def _totals(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming aggregation."""


def _num_state_partitions(spark: SparkSession) -> str:
    """Use one state partition per core, with headroom on clusters since the checkpoint fixes the count."""
    num_cores = spark.sparkContext.defaultParallelism
    return str(
        num_cores
        if is_local_mode(spark)
        else max(num_cores, MIN_CLUSTER_STATE_PARTITIONS)
    )


@contextmanager
def _session_defaults(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` not set on the session. A streaming query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
