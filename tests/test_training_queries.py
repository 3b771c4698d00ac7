"""Tests for the training queries on the sample tables, covering output completeness and holdout accuracy."""

import math
from collections import Counter

import pytest

from starlex.operators.promotion import ModelRegistry
from starlex.operators.tuning import Grid
from starlex.plans import training
from starlex.plans.corpus import archive, load_rated_archive
from starlex.sources.tables import read_table
from tests import brute_force
from tests.comparing import collect_column

TWO_CANDIDATE_GRID = Grid(widths=(100, 10_000), penalties=(0.01,), folds=2)


@pytest.fixture(scope="module")
def labels(spark, data_dir):
    """Return a (train, test) pair of dicts mapping review ID to label."""
    labels_by_id = dict(
        load_rated_archive(spark, data_dir).select("review_id", "label").collect()
    )
    return tuple(
        {
            k: v
            for k, v in labels_by_id.items()
            if brute_force.is_training(k) == is_train
        }
        for is_train in (True, False)
    )


@pytest.fixture(autouse=True)
def nothing_stays_cached(spark):
    yield
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def compute_lift_over_majority(rows, label_col="label"):
    return brute_force.accuracy_over_baseline(
        [row[label_col] for row in rows], [row.prediction for row in rows]
    )


def assert_ids_and_labels_match(rows, expected):
    assert sorted((row.review_id, row.label) for row in rows) == sorted(
        expected.items()
    )


def test_multinomial(spark, data_dir, labels):
    rows = training.train_multinomial(spark, data_dir).collect()
    assert_ids_and_labels_match(rows, labels[1])
    assert compute_lift_over_majority(rows) > 0.05
    for row in rows:
        probabilities = [row[f"p{label}"] for label in range(6)]
        assert sum(probabilities) == pytest.approx(1)
        assert probabilities[row.prediction] == max(probabilities)


def test_ridge_applies_regularization(spark, data_dir, labels):
    rows = training.train_ridge(spark, data_dir).collect()
    assert_ids_and_labels_match(rows, labels[1])
    assert compute_lift_over_majority(rows) > 0.15
    high_reg_confidences = collect_column(
        training.train_ridge(spark, data_dir, reg_param=100.0, max_iter=2), "confidence"
    )
    assert sum(high_reg_confidences) < 0.8 * sum(row.confidence for row in rows)


def test_binary_sentiment(spark, data_dir, labels):
    rows = training.train_binary_sentiment(spark, data_dir).collect()
    assert {row.review_id: row.sentiment for row in rows} == {
        k: int(label > 3) for k, label in labels[1].items()
    }
    assert all(row.prediction == (row.p_positive > 0.5) for row in rows)
    assert compute_lift_over_majority(rows, "sentiment") > 0.05


def test_elastic_net_is_sparse(spark, data_dir):
    rows = training.train_elastic_net(spark, data_dir).collect()
    assert sorted(row.label for row in rows if row.bucket == -1) == list(range(6))
    assert 1 <= len(rows) - 6 <= 1_000


def test_coefficients_cover_buckets_seen_in_training(spark, data_dir, labels):
    rows = training.model_coefficients(spark, data_dir).collect()
    texts = [
        row.review_body
        for row in load_rated_archive(spark, data_dir).collect()
        if row.review_id in labels[0]
    ]
    seen_buckets = {
        brute_force.bucket(term, 100_000)
        for term in {term for text in texts for term in brute_force.terms(text)}
    }
    assert {row.bucket for row in rows} == seen_buckets | {-1}
    assert all(math.isfinite(row.weight) for row in rows)


def test_empty_class_has_lowest_intercept(spark, data_dir):
    intercepts = dict(training.model_intercepts(spark, data_dir).collect())
    assert (sorted(intercepts), min(intercepts, key=intercepts.get)) == (
        list(range(6)),
        0,
    )


def test_objective_history_decreases(spark, data_dir):
    history = [
        objective
        for _, objective in sorted(
            training.objective_history(spark, data_dir).collect()
        )
    ]
    assert history == sorted(history, reverse=True)
    assert len(history) <= 11
    assert 0 < history[-1] < 0.75 * history[0]


def test_evaluation_report(spark, data_dir, labels):
    report = {
        row.split: row for row in training.evaluation_report(spark, data_dir).collect()
    }
    assert (report["train"].n, report["test"].n) == tuple(map(len, labels))
    majority_baseline = max(Counter(labels[1].values()).values()) / len(labels[1])
    assert report["train"].accuracy > report["test"].accuracy > majority_baseline + 0.15


def test_cross_validated_predictions(spark, data_dir, labels):
    rows = training.cross_validated_predictions(spark, data_dir).collect()
    assert_ids_and_labels_match(rows, labels[0])
    assert compute_lift_over_majority(rows) > 0.1


def test_grid_search_queries_are_consistent(spark, data_dir, labels, tmp_path):
    candidates = sorted(
        training.grid_search_cv(spark, data_dir, TWO_CANDIDATE_GRID).collect()
    )
    assert [row.is_best for row in candidates] == [False, True]

    trials = training.grid_search_resume(
        spark, data_dir, TWO_CANDIDATE_GRID, fits_per_sitting=3
    ).collect()
    assert [trial.n_fit + trial.n_validation for trial in trials] == [
        len(labels[0])
    ] * 4
    for row in candidates:
        assert row.mean_accuracy == pytest.approx(
            sum(t.accuracy for t in trials if t.candidate == row.candidate) / 2
        )

    rows = training.best_model_predict(
        spark, data_dir, TWO_CANDIDATE_GRID, str(tmp_path / "report")
    ).collect()
    assert sorted(spark.read.parquet(str(tmp_path / "report")).collect()) == candidates
    assert_ids_and_labels_match(rows, labels[1])
    assert {(row.num_features, row.reg_param) for row in rows} == {(10_000, 0.01)}
    assert compute_lift_over_majority(rows) > 0.15


def test_per_category(spark, data_dir, labels):
    rows = training.train_per_category(spark, data_dir).collect()
    assert_ids_and_labels_match(rows, labels[1])
    assert compute_lift_over_majority(rows) > 0.05


def test_imputes_missing_ratings(spark, data_dir, labels):
    rows = training.fill_missing_ratings(spark, data_dir).collect()
    assert len(rows) == archive(spark, data_dir).count()
    assert_ids_and_labels_match(
        [row for row in rows if not row.is_estimated], labels[0] | labels[1]
    )
    assert {row.rating for row in rows} == {1, 2, 3, 4, 5}
    assert (
        compute_lift_over_majority([row for row in rows if not row.is_estimated]) > 0.2
    )


def test_stop_list_comparison(spark, data_dir, labels):
    rows = training.stop_list_comparison(spark, data_dir).collect()
    majority_baseline = max(Counter(labels[1].values()).values()) / len(labels[1])
    assert [row.variant for row in rows] == [
        "default",
        "none",
        "list:keep_negation",
        "list:shop_talk",
    ]
    assert all(row.test_accuracy > majority_baseline + 0.15 for row in rows)


def test_published_model_scores_holdout_set(spark, data_dir, labels):
    rows = training.publish_fitted_model(spark, data_dir).collect()
    assert_ids_and_labels_match(rows, labels[1])
    assert compute_lift_over_majority(rows) > 0.15


def test_saved_model_scores_each_event_once(spark, data_dir):
    rows = training.text_model_save_and_score(spark, data_dir).collect()
    events_df = read_table(spark, data_dir, "review_feed").filter(
        "review_body IS NOT NULL"
    )
    assert sorted(row.event_id for row in rows) == sorted(
        set(collect_column(events_df, "event_id"))
    )
    assert (
        compute_lift_over_majority([row for row in rows if row.label in range(1, 6)])
        > 0.15
    )


def test_promotion_replaces_live_models_only_when_accuracy_improves(
    spark, data_dir, tmp_path
):
    rows = training.retrain_and_promote_job(spark, data_dir, str(tmp_path)).collect()
    registry = ModelRegistry(spark, f"{tmp_path}/serving", data_dir)
    promotion_log = {entry.model_name: entry for entry in registry.record().collect()}
    assert set(promotion_log) == {"stars_wide", "stars_mid", "stars_narrow"}
    for name, entry in promotion_log.items():
        model_rows = [row for row in rows if row.model_name == name]
        live_correct, new_correct = (
            sum(row.label == row[f"{version}_prediction"] for row in model_rows)
            for version in ("live", "new")
        )
        assert (entry.live_accuracy, entry.new_accuracy) == (
            live_correct / len(model_rows),
            new_correct / len(model_rows),
        )
        assert entry.promoted == (new_correct > live_correct)
        assert all(
            row.served_prediction
            == (
                row.new_prediction
                if new_correct > live_correct
                else row.live_prediction
            )
            for row in model_rows
        )
        assert (
            not any(brute_force.is_training(row.review_id) for row in model_rows)
            and len(model_rows) == len(rows) / 3
        )
