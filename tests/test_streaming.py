"""Tests that streaming results are independent of batch boundaries, arrival order and restarts."""

import os
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from starlex.operators import corpus
from starlex.operators.online import (
    DAMPING,
    LEARNING_RATE,
    OnlineModel,
    with_presence_features,
)
from starlex.operators.scoring import is_broadcastable, score
from starlex.sources import filesystem
from starlex.sources.exports import ExportReader
from starlex.sources.stored_models import load_model
from starlex.sources.tables import read_table, stream_table
from starlex.streaming import queries, queries_sql
from starlex.streaming.base import deduplicate_events
from starlex.streaming.learning import OnlineTrainingJob
from starlex.streaming.monitors import DailyRatingsJob, RollingMetricsJob
from starlex.streaming.tables import EventScoringJob, ExportIngestionJob
from tests import brute_force, samples
from tests.comparing import assert_matches_sql, rows_of

EXACT_STREAMING_QUERIES = [
    "stream_score_reviews",
    "stream_upsert_reviews",
    "stream_product_ratings",
    "stream_daily_label_counts",
    "stream_document_frequency",
    "stream_rolling_metrics",
]
STREAMING_SOURCE_TABLES = ("review_feed", "prediction_log")


def uncommit_last_batch(state_dir):
    """Delete the latest checkpoint commit to simulate a crash just before the last batch commits."""
    commits_dir = Path(state_dir) / "checkpoint" / "commits"
    last_batch_id = max(
        int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
    )
    for name in (
        str(last_batch_id),
        f".{last_batch_id}.crc",
        f"{last_batch_id}.crc",
        f".{last_batch_id}.crc.crc",
    ):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("tables", ["data_dir", "empty_dir"])
@pytest.mark.parametrize("name", EXACT_STREAMING_QUERIES)
def test_stream_matches_reference_sql(spark, request, name, tables):
    input_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        getattr(queries, name)(spark, input_dir),
        input_dir,
        getattr(queries_sql, name.upper()),
    )
    assert not spark.streams.active


@pytest.mark.parametrize("name", EXACT_STREAMING_QUERIES)
def test_results_are_unaffected_by_late_events_restarts_and_replays(
    spark, tmp_path, name
):
    tables = samples.make_edge_case_tables()
    state_dir = str(tmp_path / "state")
    input_dir = samples.write_tables(
        tmp_path / "data",
        {k: rows for k, rows in tables.items() if k not in STREAMING_SOURCE_TABLES},
    )
    for file_index in range(2):
        for table in STREAMING_SOURCE_TABLES:
            path = f"{input_dir}/{table}.parquet/{file_index}.parquet"
            samples.write_table(path, table, tables[table][file_index::2])
            if file_index:
                os.utime(path, (0, 0))
        getattr(queries, name)(spark, input_dir, state_dir)
    uncommit_last_batch(state_dir)
    assert_matches_sql(
        getattr(queries, name)(spark, input_dir, state_dir),
        input_dir,
        getattr(queries_sql, name.upper()),
    )


def test_non_broadcastable_model_scores_stream_across_restart(spark, odd_dir, tmp_path):
    large_model = replace(load_model(spark, odd_dir, "stars_wide"), num_features=2**20)
    events = samples.make_edge_case_tables()["review_feed"]
    for file_index in range(2):
        samples.write_table(
            tmp_path / "review_feed.parquet" / f"{file_index}.parquet",
            "review_feed",
            events[file_index::2],
        )
        job = EventScoringJob(spark, str(tmp_path / "state"), large_model)
        result_df = job.catch_up(stream_table(spark, str(tmp_path), "review_feed"))
    batch_df = score(
        corpus.to_labelled_reviews(
            read_table(spark, odd_dir, "review_feed")
        ).distinct(),
        large_model,
    )
    assert not is_broadcastable(large_model)
    assert rows_of(result_df.drop("probability")) == rows_of(
        batch_df.select("event_id", "review_id", "label", "prediction")
    )


def test_batch_is_replayed_after_failure_between_table_commits(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_publish = filesystem.publish

    def fail_on_product_totals(session, path, text=""):
        if "/products/" in path:
            raise OSError("storage is down")
        original_publish(session, path, text)

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(filesystem, "publish", fail_on_product_totals)
        queries.stream_product_ratings(spark, odd_dir, str(tmp_path))
    result_df = queries.stream_product_ratings(spark, odd_dir, str(tmp_path))
    assert_matches_sql(result_df, odd_dir, queries_sql.STREAM_PRODUCT_RATINGS)


def test_redelivery_burst_is_deduplicated_before_shuffle(spark, tmp_path):
    duplicated_event, *other_events = samples.make_edge_case_tables()["review_feed"]
    samples.write_table(
        tmp_path / "review_feed.parquet",
        "review_feed",
        [duplicated_event] * 30_000 + other_events,
    )
    job = DailyRatingsJob(spark, str(tmp_path / "state"))
    query = job.start(stream_table(spark, str(tmp_path), "review_feed"))
    query.awaitTermination()
    dedupe_operator = next(
        op
        for op in query.recentProgress[0].stateOperators
        if op.operatorName == "dedupe"
    )
    assert dedupe_operator.customMetrics["numDroppedDuplicateRows"] < 10
    assert_matches_sql(
        job.result(), str(tmp_path), queries_sql.STREAM_DAILY_LABEL_COUNTS
    )


def test_deduplication_without_burst_handling_avoids_python_udfs(spark, odd_dir):
    feed_df = read_table(spark, odd_dir, "review_feed")
    deduplicated_df = deduplicate_events(feed_df, storms=False)
    assert (
        rows_of(deduplicated_df)
        == rows_of(deduplicate_events(feed_df))
        == rows_of(feed_df.distinct())
    )
    assert (
        "Arrow" not in deduplicated_df._jdf.queryExecution().executedPlan().toString()
    )


def test_stream_sets_state_partitions_and_preserves_session_config(
    spark, odd_dir, tmp_path
):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    original_conf = session.conf.getAll
    query = RollingMetricsJob(session, str(tmp_path)).start(
        stream_table(session, odd_dir, "prediction_log")
    )
    query.awaitTermination()
    assert (
        query.recentProgress[0].stateOperators[0].numShufflePartitions
        == spark.sparkContext.defaultParallelism
    )
    assert session.conf.getAll == original_conf


def test_each_export_is_ingested_once(spark, tmp_path):
    line = samples.make_export_line
    reader = ExportReader(str(tmp_path / "inbox"))
    job = ExportIngestionJob(spark, str(tmp_path / "state"))
    samples.write_export(
        tmp_path / "inbox" / "b.tsv",
        [line(1, 5, "good"), line(1, 5, "good"), line(2, "x", "junk")],
    )
    job.catch_up(reader.stream(spark))
    samples.write_export(
        tmp_path / "inbox" / "a.tsv.gz", [line("", 1.5, " "), line(3, 4, "")]
    )
    job.catch_up(reader.stream(spark))
    uncommit_last_batch(job.folder)
    expected = [
        ("a.tsv.gz", None, 1, " "),
        ("b.tsv", 1, 5, "good"),
        ("b.tsv", 1, 5, "good"),
    ]
    assert rows_of(job.catch_up(reader.stream(spark))) == expected


@pytest.mark.parametrize(("rows_per_update", "shards"), [(10_000, 1), (7, 1), (7, 3)])
def test_online_updates_match_adagrad_with_fixed_minibatch_size(
    spark, learnable, monkeypatch, rows_per_update, shards
):
    num_features = 64
    batch_df = learnable.filter(F.col("review_id") > 1_100)
    initial = OnlineModel(
        np.sin(np.arange(5 * (num_features + 1))).reshape(5, -1),
        np.ones((5, num_features + 1)),
    )
    monkeypatch.setattr(
        "starlex.operators.online.ROWS_PER_SHARD", batch_df.count() // shards + 1
    )
    updated = initial.learn(
        with_presence_features(batch_df, num_features), "review_id", rows_per_update
    )

    rows = (
        batch_df.withColumn("order", F.xxhash64("review_id")).orderBy("order").collect()
    )
    presence = brute_force.counts([row.review_body for row in rows], num_features) > 0
    inputs = np.c_[
        presence / np.sqrt(np.maximum(presence.sum(axis=1, keepdims=True), 1)),
        np.ones(len(presence)),
    ]
    targets = np.eye(5)[[row.label - 1 for row in rows]]
    weighted_deltas = 0
    total_squared_grads = 0
    for shard in range(shards):
        indices = np.flatnonzero([row.order % shards == shard for row in rows])
        weights = initial.weights
        squared_grads = 0
        for minibatch in np.split(
            indices, range(rows_per_update, len(indices), rows_per_update)
        ):
            gradient = (
                brute_force.softmax(inputs[minibatch] @ weights.T) - targets[minibatch]
            ).T @ inputs[minibatch]
            squared_grads = squared_grads + gradient**2
            weights = weights - LEARNING_RATE * gradient / np.sqrt(
                1 + squared_grads + DAMPING
            )
        weighted_deltas = weighted_deltas + squared_grads * (weights - initial.weights)
        total_squared_grads = total_squared_grads + squared_grads
    assert np.allclose(
        updated.weights,
        initial.weights + weighted_deltas / np.maximum(total_squared_grads, 1e-300),
    )
    assert np.allclose(updated.squared_gradients, 1 + total_squared_grads)


def test_online_training_is_idempotent_on_batch_replay(spark, tmp_path):
    reviews = samples.make_synthetic_reviews()
    events = [
        (key, key, 1, "Toys", str(label), text, None, samples.make_timestamp(0))
        for key, _, label, text in reviews
    ]
    job = OnlineTrainingJob(spark, str(tmp_path / "state"), num_features=256)

    def ingest_batch(file_index, rows):
        samples.write_table(
            tmp_path / "review_feed.parquet" / f"{file_index}.parquet",
            "review_feed",
            rows,
        )
        result = rows_of(
            job.catch_up(stream_table(spark, str(tmp_path), "review_feed"))
        )
        return result, job.model().weights

    _, first_weights = ingest_batch(0, events[:600])
    result, second_weights = ingest_batch(1, events[500:])
    assert not np.allclose(first_weights, second_weights)
    assert [row[0] for row in result] == [
        event[0] for event in events if not brute_force.is_training(event[0])
    ]
    assert (
        brute_force.accuracy_over_baseline(
            *zip(*(row[2:] for row in result), strict=True)
        )
        > 0.3
    )

    uncommit_last_batch(job.folder)
    replayed_result, replayed_weights = ingest_batch(2, events[:50])
    assert replayed_result == result
    assert np.allclose(second_weights, replayed_weights)


def test_online_training_beats_majority_baseline(spark, data_dir):
    rows = queries.stream_online_training(spark, data_dir).collect()
    events_df = (
        corpus.filter_rated_reviews(read_table(spark, data_dir, "review_feed"))
        .select("event_id", "review_id")
        .distinct()
    )
    assert sorted(row[:2] for row in rows) == [
        row for row in rows_of(events_df) if not brute_force.is_training(row[1])
    ]
    assert (
        brute_force.accuracy_over_baseline(
            [row.label for row in rows], [row.prediction for row in rows]
        )
        > 0.05
    )
