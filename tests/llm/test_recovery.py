"""Check that operators return the same rows when shuffle output is lost mid-query, simulating executor loss."""

import os
import threading
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from starlex.llm import queries
from starlex.llm.manifest import build_manifest
from tests.llm.corpus import sort_rows

# Spark aborts a stage after four consecutive failed attempts.
NUM_SHUFFLE_LOSSES = 3


@contextmanager
def inject_shuffle_loss(spark, every):
    """Drop all shuffle output each time ``every`` new shuffles start. Yield a live list of the triggering shuffle IDs."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    losses, stop_event = [], threading.Event()

    def get_latest_shuffle_id():
        return max(
            map(
                int,
                filter(None, tracker.shuffleStatuses().keys().mkString(",").split(",")),
            ),
            default=-1,
        )

    def drop_shuffle_outputs(last_loss_id):
        while len(losses) < NUM_SHUFFLE_LOSSES and not stop_event.wait(0.02):
            if (latest_id := get_latest_shuffle_id()) >= last_loss_id + every:
                tracker.removeOutputsOnExecutor("driver")
                losses.append(last_loss_id := latest_id)

    thread = threading.Thread(
        target=drop_shuffle_outputs, args=[get_latest_shuffle_id()]
    )
    thread.start()
    try:
        yield losses
    finally:
        stop_event.set()
        thread.join()


def manifest_entries(spark, data_dir):
    return build_manifest(queries.table(spark, data_dir, "documents")).entries


def collect_query_result(query, spark):
    result_df = query(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    rounded_columns = {
        name: F.round(name, 2) for name, dtype in result_df.dtypes if dtype == "double"
    }
    return sort_rows(result_df.withColumns(rounded_columns).collect())


@pytest.mark.parametrize(
    "query, every",
    [
        (queries.shard_documents, 1),
        (queries.remove_repeated_passages, 2),
        (queries.pack_documents, 2),
        (queries.link_similar_documents, 5),
        (queries.score_with_language_model, 4),
        (queries.extract_page_texts, 2),
        (queries.compress_embeddings, 2),
        (manifest_entries, 3),
    ],
)
def test_results_are_unchanged_after_shuffle_loss(spark, query, every):
    expected = collect_query_result(query, spark)
    with inject_shuffle_loss(spark, every) as losses:
        assert collect_query_result(query, spark) == expected
    assert losses
