"""Tests for champion/challenger promotion, rollback and keeping stored scores in sync with serving models."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from starlex.operators import scoring
from starlex.operators.promotion import (
    NEW,
    STORED,
    ModelRegistry,
    ServedScoresTable,
    RegistryEntry,
)
from starlex.operators.training import RIDGE, fit_text_model
from starlex.plans import training
from starlex.plans.training_sql import ROLLBACK_PROMOTION
from starlex.sources import filesystem
from starlex.sources.stored_models import load_model
from starlex.streaming.queries_sql import STREAM_UPSERT_REVIEWS
from tests import brute_force
from tests.comparing import assert_matches_sql, assert_same_rows, rows_of


@pytest.fixture(scope="module")
def challengers(learnable, tmp_path_factory):
    """Return the paths of two saved models: one trained on correct labels and one on inverted labels."""
    model_dir = tmp_path_factory.mktemp("challengers")
    settings = replace(RIDGE, num_features=256)
    fit_text_model(learnable, settings).save(f"{model_dir}/good")
    fit_text_model(learnable.withColumn("label", 6 - F.col("label")), settings).save(
        f"{model_dir}/bad"
    )
    return f"{model_dir}/good", f"{model_dir}/bad"


def test_promoted_model_keeps_serving_after_challenger_is_rejected(
    spark, odd_dir, learnable, challengers, tmp_path
):
    (good_path, bad_path), registry = challengers, ModelRegistry(
        spark, str(tmp_path), odd_dir
    )
    registry.challenge(good_path, learnable)
    promotion_records = registry.record().collect()
    served_rows = rows_of(registry.serve(learnable).drop("promoted"))
    assert {(row.promoted, row.served_from) for row in promotion_records} == {
        (True, good_path)
    }

    ModelRegistry(spark, str(tmp_path), odd_dir).challenge(bad_path, learnable)
    rejection_records = {
        (row.promoted, row.served_from, row.live_accuracy)
        for row in registry.record().collect()
    }
    assert rejection_records == {(False, good_path, promotion_records[0].new_accuracy)}
    assert rows_of(registry.serve(learnable).drop("promoted")) == served_rows


def test_update_rescores_only_changed_models_and_is_atomic(
    spark, odd_dir, learnable, challengers, tmp_path, monkeypatch
):
    scores_table = ServedScoresTable(spark, str(tmp_path))
    first, *others = ModelRegistry(spark, str(tmp_path), odd_dir).serving()
    assert others and len(scores_table.update([first, *others], learnable)) == 1 + len(
        others
    )
    rows_before = rows_of(scores_table.read())
    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")}
    serving = [first._replace(served_by=NEW, served_from=challengers[0]), *others]
    original_publish = filesystem.publish

    def fail_on_index(session, path):
        if "/index/" in path:
            raise OSError("storage is down")
        original_publish(session, path)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(filesystem, "publish", fail_on_index)
        scores_table.update(serving, learnable)
    assert rows_of(scores_table.read()) == rows_before
    assert (
        scores_table.update(serving, learnable),
        scores_table.update(serving, learnable),
    ) == ([first.model_name], [])
    assert all(path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items())
    assert rows_of(
        scores_table.read().select("model_name", "served_by").distinct()
    ) == [entry[:2] for entry in serving]
    for model_name, expected_df in {
        first.model_name: serving[0].score(learnable),
        others[0].model_name: scoring.score(
            learnable, load_model(spark, odd_dir, others[0].model_name)
        ),
    }.items():
        result_df = (
            scores_table.read()
            .filter(F.col("model_name") == model_name)
            .drop("model_name", "served_by")
        )
        assert_same_rows(result_df, expected_df.select(result_df.columns))


def test_rescoring_covers_every_current_review_with_its_serving_model(
    spark, data_dir, tmp_path
):
    scores_df = training.rescore_after_promotion(spark, data_dir, str(tmp_path))
    records = ModelRegistry(spark, f"{tmp_path}/serving", data_dir).record().collect()
    assert len(records) == 3
    for record in records:
        model_scores_df = scores_df.filter(F.col("model_name") == record.model_name)
        current_reviews_sql = f"SELECT review_id, label FROM ({STREAM_UPSERT_REVIEWS})"
        assert_matches_sql(
            model_scores_df.select("review_id", "label"), data_dir, current_reviews_sql
        )
        test_rows = [
            row
            for row in model_scores_df.collect()
            if row.label in range(1, 6) and not brute_force.is_training(row.review_id)
        ]
        assert {row.served_by for row in test_rows} == {
            NEW if record.new_accuracy > record.live_accuracy else STORED
        }
        num_correct = sum(row.label == row.prediction for row in test_rows)
        assert num_correct / len(test_rows) == max(
            record.new_accuracy, record.live_accuracy
        )


def test_withdraw_rolls_back_one_promotion_at_a_time(
    spark, odd_dir, learnable, challengers, tmp_path
):
    (good_path, bad_path), registry = challengers, ModelRegistry(
        spark, str(tmp_path), odd_dir
    )
    original_entries = registry.serving()
    first, *others = model_names = [entry.model_name for entry in original_entries]
    assert registry.withdraw(good_path) == []
    registry.challenge(good_path, learnable)
    registry.challenge(bad_path, learnable.withColumn("label", 6 - F.col("label")))
    assert registry.withdraw(good_path) == []
    assert (
        registry.withdraw(bad_path, [first]),
        registry.withdraw(bad_path),
        registry.withdraw(bad_path),
    ) == ([first], others, [])
    assert registry.succession() == {
        entry.model_name: [entry, RegistryEntry(entry.model_name, NEW, good_path)]
        for entry in original_entries
    }
    assert (
        ModelRegistry(spark, str(tmp_path), odd_dir).withdraw(good_path) == model_names
    )
    assert registry.withdraw(odd_dir) == [] and registry.serving() == original_entries


def test_restored_model_rescores_only_new_or_changed_text(
    spark, odd_dir, challengers, tmp_path, monkeypatch
):
    schema = "review_id bigint, label int, review_body string"
    unchanged = [(1, 5, "great"), (2, None, "")]
    before_df = spark.createDataFrame(
        [*unchanged, (3, 1, "awful"), (4, 2, "poor"), (5, 3, "deleted later")], schema
    )
    after_df = spark.createDataFrame(
        [*unchanged, (3, 2, "awful"), (4, 2, "great after all"), (6, 4, "great")],
        schema,
    )
    scores_table = ServedScoresTable(spark, str(tmp_path))
    original_entry = ModelRegistry(spark, str(tmp_path), odd_dir).serving()[0]
    scores_table.update([original_entry], before_df)
    scores_table.update(
        [original_entry._replace(served_by=NEW, served_from=challengers[0])], after_df
    )
    original_score = RegistryEntry.score
    scored_ids = []

    def spy_score(entry, reviews):
        scored_ids.extend(row.review_id for row in reviews.collect())
        return original_score(entry, reviews)

    monkeypatch.setattr(RegistryEntry, "score", spy_score)
    assert scores_table.update([original_entry], after_df) == [
        original_entry.model_name
    ]
    scores_table.refresh([original_entry], after_df)
    assert sorted(scored_ids) == [4, 6]
    result_df = scores_table.read().drop("model_name", "served_by")
    assert_same_rows(
        result_df, original_score(original_entry, after_df).select(result_df.columns)
    )


def test_rollback_restores_previous_model_scores(spark, data_dir, tmp_path):
    scores_df = training.rollback_promotion(spark, data_dir, str(tmp_path))
    assert not spark.read.parquet(f"{tmp_path}/serving/0*").filter("promoted").isEmpty()
    assert_matches_sql(scores_df, data_dir, ROLLBACK_PROMOTION)
