"""Tests for versioned tables, merge idempotency and recovery from interrupted merges."""

import pytest
from pyspark.sql import functions as F

from starlex import runtime
from starlex.operators.incremental import IdfTable, ReviewTable
from starlex.plans import features, features_sql, scoring, scoring_sql
from starlex.sources.storage import KeyedTable, SnapshotTable
from starlex.sources.tables import read_table
from tests.comparing import assert_matches_sql, rows_of
from tests.samples import make_timestamp, make_df

SCHEMA = "key int, value string"
EVENT_SCHEMA = (
    "event_id bigint, review_id bigint, written_at timestamp_ntz, review_body string"
)


def test_uncommitted_write_is_not_visible(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    assert rows_of(table.read()) == []
    table.write(make_df(spark, [(1, "first")], SCHEMA))
    with pytest.raises(RuntimeError), table.commit() as version_dir:
        make_df(spark, [(1, "lost")], SCHEMA).write.parquet(version_dir)
        raise RuntimeError
    assert rows_of(table.read()) == [(1, "first")]
    table.write(table.read().withColumn("value", F.upper("value")))
    assert rows_of(table.read()) == [(1, "FIRST")]


def test_keyed_table_upserts_match_dict_across_compactions_and_replays(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, "key", max_pending=2)
    expected = {}
    for batch_id, updates in enumerate(
        [{1: "a", 2: "b"}, {2: None}, {3: "c", 1: "d"}, {}, {1: "e"}]
    ):
        table.merge(make_df(spark, [(9, "abandoned attempt")], SCHEMA), batch_id)
        table.merge(make_df(spark, updates.items(), SCHEMA), batch_id)
        assert dict(table.read(before=batch_id).collect()) == expected
        expected |= updates
        assert rows_of(table.read()) == sorted(expected.items())


def test_writer_expires_only_its_own_versions(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), SCHEMA).write(
        make_df(spark, [(1, "earlier run")], SCHEMA)
    )
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    for value in ("superseded", "current"):
        table.write(make_df(spark, [(1, value)], SCHEMA))
    table.expire(before=2)
    assert list(table.committed()) == [0, 2]
    assert len([path for path in tmp_path.iterdir() if path.name[0].isdigit()]) == 2
    assert rows_of(table.read()) == [(1, "current")]


def count_shuffled_rows(plan):
    """Return the total number of rows written by the shuffle exchanges in an executed plan."""
    node_type = plan.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
        return count_shuffled_rows(
            plan.executedPlan() if node_type == "AdaptiveSparkPlanExec" else plan.plan()
        )
    written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if node_type == "ShuffleExchangeExec"
        else 0
    )
    return written + sum(
        count_shuffled_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def test_key_lookup_shuffle_does_not_grow_with_table_size(spark, tmp_path):
    shuffled_row_counts = []
    for size in (1_000, 10_000):
        table = KeyedTable(
            spark, str(tmp_path / str(size)), SCHEMA, "key", max_pending=2
        )
        for value in "abcd":
            table.merge(
                spark.range(size).select(
                    F.col("id").cast("int").alias("key"), F.lit(value).alias("value")
                )
            )
        matched_df = table.rows_of(make_df(spark, [(5,), (5,), (7,), (-1,)], "key int"))
        assert sorted(map(tuple, matched_df.collect())) == [(5, "d"), (7, "d")]
        shuffled_row_counts.append(
            count_shuffled_rows(matched_df._jdf.queryExecution().executedPlan())
        )
    assert shuffled_row_counts[0] == shuffled_row_counts[1] < 50


def create_review_table(spark, path, num_reviews, **options):
    table = ReviewTable(
        spark, str(path), "review_body string", lambda df: df, **options
    )
    table.initialize(
        spark.range(num_reviews).select(
            F.col("id").alias("review_id"), F.lit("old").alias("review_body")
        )
    )
    return table


def test_archive_compaction_handles_replays_and_late_events(spark, tmp_path):
    table = create_review_table(spark, tmp_path, 3, fold_after=1)
    batches = [
        [(10, 0, make_timestamp(5), "edited"), (11, 1, make_timestamp(5), None)],
        [
            (12, 0, make_timestamp(1), "too late"),
            (13, 1, make_timestamp(1), "too late"),
            (14, 7, make_timestamp(1), "new"),
        ],
        [(15, 7, make_timestamp(2), "newer")],
        [(16, 1, make_timestamp(6), "restored"), (17, 0, make_timestamp(6), None)],
    ]
    expected = [
        [(0, 10, "edited"), (2, None, "old")],
        [(0, 10, "edited"), (2, None, "old"), (7, 14, "new")],
        [(0, 10, "edited"), (2, None, "old"), (7, 15, "newer")],
        [(1, 16, "restored"), (2, None, "old"), (7, 15, "newer")],
    ]
    for batch_id, (events, expected_rows) in enumerate(
        zip(batches, expected, strict=True)
    ):
        table.merge(
            make_df(
                spark, [(99, 2, make_timestamp(9), "abandoned attempt")], EVENT_SCHEMA
            ),
            batch_id,
        )
        table.merge(make_df(spark, events, EVENT_SCHEMA), batch_id)
        assert rows_of(table.read()) == expected_rows
    assert list(SnapshotTable(spark, f"{tmp_path}/archive", SCHEMA).committed()) == [
        1,
        3,
    ]


def test_read_does_not_shuffle_archive_after_many_updates(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("starlex.operators.incremental.MAX_BROADCAST_KEYS", 20)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = create_review_table(session, tmp_path, 1_000, fold_after=10)
    for keys in (range(500), [600]):
        table.merge(
            make_df(
                session,
                [(key, key, make_timestamp(1), "edited") for key in keys],
                EVENT_SCHEMA,
            )
        )
    current_df = table.read()
    assert sum(row.review_body == "edited" for row in current_df.collect()) == 501
    assert count_shuffled_rows(current_df._jdf.queryExecution().executedPlan()) < 5


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (features.idf_incremental_update, features_sql.IDF_INCREMENTAL_UPDATE),
        (scoring.upsert_review_scores, scoring_sql.UPSERT_REVIEW_SCORES),
    ],
    ids=["idf", "scores"],
)
def test_feed_merge_is_idempotent(spark, odd_dir, tmp_path, query, statement):
    query(spark, odd_dir, folder=str(tmp_path))
    assert_matches_sql(query(spark, odd_dir, folder=str(tmp_path)), odd_dir, statement)


def test_idf_table_recovers_from_merge_failure_before_commit(
    spark, odd_dir, tmp_path, monkeypatch
):
    archive_df, feed_df = (
        read_table(spark, odd_dir, name) for name in ("product_reviews", "review_feed")
    )
    table = IdfTable(spark, str(tmp_path))
    table.initialize(archive_df)
    table.merge(feed_df.filter("event_id % 2 = 0"), archive_df)

    def simulate_failure(*_):
        raise RuntimeError

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(
            "starlex.operators.incremental.add_frequencies", simulate_failure
        )
        table.merge(feed_df, archive_df)
    table.merge(feed_df, archive_df)
    assert_matches_sql(table.read(), odd_dir, features_sql.IDF_INCREMENTAL_UPDATE)


def test_work_folder_is_under_configured_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(runtime.CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert runtime.new_work_folder(spark, "test").startswith(checkpoint_dir)


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR_KEY):
        runtime.get_shared_folder(spark)
