"""Tests for broadcast and join-based scoring with stored models."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF

from starlex.operators import classifiers, scoring
from starlex.operators.thresholds import compute_threshold_curve
from starlex.plans import scoring as queries
from starlex.plans import scoring_sql
from starlex.plans.corpus import load_rated_archive
from starlex.sources.stored_models import load_model
from starlex.sources.tables import stream_table
from tests import brute_force
from tests.comparing import assert_matches_sql, get_executed_plan, rows_of
from tests.samples import make_df


def test_builds_classifier_from_weights(spark):
    weights = np.arange(12.0).reshape(3, 4) % 5
    intercepts = [0.5, -1.0, 0.0]
    texts = ["toy", "good toy toy", "   "]
    terms_df = make_df(
        spark, [(brute_force.terms(text),) for text in texts], "terms array<string>"
    )
    counts_df = HashingTF(
        inputCol="terms", outputCol="counts", numFeatures=4
    ).transform(terms_df)
    scored_rows = (
        classifiers.build_classifier(weights, intercepts, "counts")
        .transform(counts_df)
        .collect()
    )
    expected = brute_force.counts(texts, 4) @ weights.T + intercepts
    assert np.allclose([row.rawPrediction.toArray() for row in scored_rows], expected)


def test_scoring_handles_ties_and_extreme_margins(spark, odd_dir):
    texts = ["  ", "awful broken " * 2_000]
    reviews_df = make_df(
        spark, enumerate(texts), "review_id bigint, review_body string"
    )
    blank_row, negative_row = scoring.score(
        reviews_df, load_model(spark, odd_dir, "stars_wide")
    ).collect()
    assert (blank_row.prediction, blank_row.margin) == (4, 0.5)
    assert (negative_row.prediction, negative_row.probability) == (1, 1.0)
    assert negative_row.margin > 1_000
    blank_row, negative_row = scoring.score_sentiment(
        reviews_df, load_model(spark, odd_dir, "sentiment")
    ).collect()
    assert (blank_row.prediction, blank_row.p_positive) == (0, 0.5)
    assert (negative_row.prediction, negative_row.p_positive) == (0, 0.0)


@pytest.mark.parametrize(
    "name",
    [
        "predict_ratings",
        "predict_sentiment",
        "explain_predictions",
        "stored_model_report",
    ],
)
def test_model_above_broadcast_limit_matches_reference_sql(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(scoring, "MAX_BROADCAST_WEIGHTS", 100)
    assert_matches_sql(
        getattr(queries, name)(spark, odd_dir),
        odd_dir,
        getattr(scoring_sql, name.upper()),
    )


def test_model_above_broadcast_limit_uses_salted_join(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(scoring, "MAX_BROADCAST_WEIGHTS", 100)
    assert "salt" in get_executed_plan(queries.predict_ratings(spark, odd_dir))
    with pytest.raises(ValueError, match="too large"):
        scoring.score(
            stream_table(spark, odd_dir, "review_feed"),
            load_model(spark, odd_dir, "stars_wide"),
        )


@pytest.mark.parametrize("limit", [100, scoring.MAX_BROADCAST_WEIGHTS])
def test_rows_with_duplicate_or_null_ids_are_scored_independently(
    spark, odd_dir, monkeypatch, limit
):
    monkeypatch.setattr(scoring, "MAX_BROADCAST_WEIGHTS", limit)
    rows = [
        (review_id, text)
        for review_id in (7, 7, None)
        for text in ("awful broken", "  ")
    ]
    reviews_df = make_df(spark, rows, "review_id bigint, review_body string")
    scored_df = scoring.score(
        reviews_df, load_model(spark, odd_dir, "stars_wide")
    ).select("review_body", "prediction")
    assert Counter(rows_of(scored_df)) == {("awful broken", 1): 3, ("  ", 4): 3}


def test_broadcast_and_join_explanations_match_with_hash_collisions(
    spark, data_dir, monkeypatch
):
    broadcast_rows = rows_of(
        queries.explain_predictions(spark, data_dir, "stars_narrow").drop(
            "contribution"
        )
    )
    monkeypatch.setattr(scoring, "MAX_BROADCAST_WEIGHTS", 100)
    assert broadcast_rows == rows_of(
        queries.explain_predictions(spark, data_dir, "stars_narrow").drop(
            "contribution"
        )
    )


def test_rows_with_duplicate_or_null_ids_are_explained_independently(
    spark, odd_dir, monkeypatch
):
    rows = [
        (review_id, text)
        for review_id in (7, 7, None)
        for text in ("awful broken", "great good")
    ]
    reviews_df = make_df(spark, rows, "review_id bigint, review_body string")
    model = load_model(spark, odd_dir, "stars_wide")
    broadcast_rows = rows_of(scoring.explain(reviews_df, model))
    assert Counter(row[0] for row in broadcast_rows if row[1] == 1) == {7: 4, None: 2}
    monkeypatch.setattr(scoring, "MAX_BROADCAST_WEIGHTS", 100)
    assert rows_of(scoring.explain(reviews_df, model)) == list(
        map(pytest.approx, broadcast_rows)
    )


def test_auc_counts_ties_as_half(spark):
    rows = [(1, 2.0, 0.9), (1, 0.0, 0.5), (0, 0.0, 0.5), (0, 0.0, 0.5), (0, -2.0, 0.1)]
    scored_df = make_df(spark, rows, "label int, margin double, p_positive double")
    curve = {
        row.percent: row[1:] for row in compute_threshold_curve(scored_df).collect()
    }
    assert curve[49] == pytest.approx((2, 2, 0, 1, 0.5, 1.0, 2 / 3, 5 / 6))
    assert curve[50] == pytest.approx((1, 0, 1, 3, 1.0, 0.5, 0.0, 5 / 6))
    assert curve[90] == pytest.approx((0, 0, 2, 3, 0.0, 0.0, 0.0, 5 / 6))


def test_sampling_runs_before_scoring(spark, odd_dir):
    plan = (
        queries.approx_model_accuracy(spark, odd_dir)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert plan.index("UDF") < plan.index("Filter (rand(")


def test_rejects_missing_or_incompatible_models(spark, odd_dir, learnable):
    with pytest.raises(KeyError, match="missing"):
        load_model(spark, odd_dir, "missing")
    with pytest.raises(ValueError, match="binomial"):
        scoring.score_sentiment(learnable, load_model(spark, odd_dir, "stars_wide"))


def test_sampled_accuracy_approximates_exact_accuracy(spark, data_dir):
    scored_df = scoring.score(
        load_rated_archive(spark, data_dir), load_model(spark, data_dir, "stars_wide")
    )
    is_correct = [
        label == prediction
        for label, prediction in scored_df.select("label", "prediction").collect()
    ]
    estimate = queries.approx_model_accuracy(spark, data_dir).first()
    assert estimate == queries.approx_model_accuracy(spark, data_dir).first()
    assert estimate.n_rows == len(is_correct)
    assert abs(estimate.n_sampled - 0.1 * len(is_correct)) <= 5 * math.sqrt(
        0.09 * len(is_correct)
    )
    assert abs(estimate.accuracy - np.mean(is_correct)) <= 2.5 / math.sqrt(
        estimate.n_sampled
    )


def test_estimate_accuracy_with_full_and_empty_samples(spark, odd_dir):
    rated_df = load_rated_archive(spark, odd_dir)
    model = load_model(spark, odd_dir, "stars_wide")
    is_correct = [
        row.label == row.prediction for row in scoring.score(rated_df, model).collect()
    ]
    full_estimate = scoring.estimate_accuracy(rated_df, model, 1.0).first()
    assert full_estimate == pytest.approx(
        (len(is_correct), len(is_correct), np.mean(is_correct))
    )
    assert scoring.estimate_accuracy(rated_df, model, 0.0).first() == (
        len(is_correct),
        0,
        None,
    )
