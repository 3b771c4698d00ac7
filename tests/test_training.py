"""Tests for model fitting, checked against a brute-force objective and on held-out data."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import DenseMatrix, SparseMatrix
from pyspark.sql import functions as F

from starlex.operators import classifiers, corpus, metrics, scoring, training
from starlex.operators.sampling import train_test_split
from starlex.operators.training import (
    ELASTIC_NET,
    INTERCEPT,
    RIDGE,
    SENTIMENT,
    TrainingConfig,
    fit_text_model,
    predict,
)
from starlex.sources.stored_models import load_model, save_model
from tests import brute_force
from tests.comparing import assert_same_rows, collect_column, rows_of
from tests.samples import SYNTHETIC_REVIEW_SCHEMA, EDGE_CASE_TEXTS, make_df

NUM_FEATURES = 256
SMALL_RIDGE_CONFIG = replace(RIDGE, num_features=NUM_FEATURES)


@pytest.fixture(scope="module")
def ridge(learnable):
    return fit_text_model(learnable, SMALL_RIDGE_CONFIG)


@pytest.fixture(scope="module")
def design(learnable):
    """Return the TF-IDF design matrix, labels and IDF weights for the reviews."""
    counts = brute_force.counts(collect_column(learnable, "review_body"), NUM_FEATURES)
    return (
        counts * brute_force.idf(counts),
        np.array(collect_column(learnable, "label")),
        brute_force.idf(counts),
    )


def read_exported_coefficients(spark, model):
    """Return the weights and intercepts from the model's exported coefficient table."""
    coefficients = np.zeros((6, NUM_FEATURES + 1))
    for label, bucket, weight in training.coefficients(spark, model).collect():
        coefficients[label, bucket] = weight
    return coefficients[:, :INTERCEPT], coefficients[:, INTERCEPT]


def test_exported_coefficients_reproduce_predictions(spark, ridge, design):
    texts = [text for text in EDGE_CASE_TEXTS if text is not None]
    weights, intercepts = read_exported_coefficients(spark, ridge)
    expected = brute_force.softmax(
        (brute_force.counts(texts, NUM_FEATURES) * design[2]) @ weights.T + intercepts
    )
    scored = predict(ridge, make_df(spark, zip(texts), "review_body string")).collect()
    assert np.allclose([row.probabilities for row in scored], expected)
    assert [row.prediction for row in scored] == list(expected.argmax(axis=1))
    assert np.allclose([row.confidence for row in scored], expected.max(axis=1))
    assert rows_of(training.intercepts(spark, ridge)) == list(enumerate(intercepts))


def test_objective_decreases_from_class_prior_loss_to_final_loss(spark, ridge, design):
    features, labels, _ = design
    iterations, history = zip(
        *rows_of(training.objective_history(spark, ridge)), strict=True
    )
    n = len(labels)
    assert iterations == tuple(range(SMALL_RIDGE_CONFIG.max_iter + 1))
    assert list(history) == sorted(history, reverse=True)
    assert history[0] == pytest.approx(
        -sum(k / n * np.log((k + 1) / (n + 6)) for k in Counter(labels).values())
    )
    assert history[-1] == pytest.approx(
        brute_force.objective(
            features, labels, *read_exported_coefficients(spark, ridge), 0.01
        )
    )


def test_converged_fit_minimizes_objective(spark, learnable, design):
    features, labels, _ = design
    weights, intercepts = read_exported_coefficients(
        spark,
        fit_text_model(
            learnable, TrainingConfig(num_features=NUM_FEATURES, reg_param=0.1)
        ),
    )
    final_objective = brute_force.objective(features, labels, weights, intercepts, 0.1)
    assert final_objective == pytest.approx(
        brute_force.minimize_objective(features, labels, 6, 0.1), rel=0.005
    )
    assert not weights[:, ~features.any(axis=0)].any()


def test_l1_penalty_produces_sparse_weights(spark, learnable, ridge, design):
    features, labels, _ = design
    sparse_model = fit_text_model(
        learnable, replace(ELASTIC_NET, num_features=NUM_FEATURES)
    )
    weights, intercepts = read_exported_coefficients(spark, sparse_model)
    history = collect_column(
        training.objective_history(spark, sparse_model), "objective"
    )
    assert (
        0
        < np.count_nonzero(weights)
        < np.count_nonzero(read_exported_coefficients(spark, ridge)[0]) / 10
    )
    assert history[-1] == pytest.approx(
        brute_force.objective(features, labels, weights, intercepts, 0.1, 0.8)
    )
    assert history[-1] < history[0]


def test_coefficients_match_mllib_pipeline(spark, learnable, ridge):
    mllib_model = training.build_text_pipeline(SMALL_RIDGE_CONFIG).fit(learnable)
    for actual, expected in zip(
        read_exported_coefficients(spark, ridge),
        read_exported_coefficients(spark, mllib_model),
        strict=True,
    ):
        assert np.allclose(actual, expected, atol=1e-6)


@pytest.mark.parametrize("base", [RIDGE, SENTIMENT], ids=["multinomial", "binomial"])
def test_sparse_weights_are_densified_for_scoring(learnable, base):
    train_df = corpus.to_sentiment_labels(learnable) if base.is_binomial else learnable
    model = fit_text_model(train_df, replace(base, num_features=4_096, max_iter=3))
    assert isinstance(model.stages[-1].coefficientMatrix, SparseMatrix)
    assert isinstance(
        classifiers.densify_classifier(model.stages[-1]).coefficientMatrix, DenseMatrix
    )
    for actual, expected in zip(
        predict(model, train_df).collect(),
        model.transform(train_df).collect(),
        strict=True,
    ):
        assert (actual.prediction, actual.probabilities) == (
            expected.prediction,
            pytest.approx(list(expected.probability)),
        )


def test_max_solver_tasks_depends_on_row_count_gradient_size_and_parallelism(spark):
    assert (
        training.max_solver_tasks(spark, 0)
        == training.max_solver_tasks(spark, 20_000, RIDGE.num_coefficients)
        == 1
    )
    assert training.max_solver_tasks(spark, 1_000_000) == min(
        100, spark.sparkContext.defaultParallelism
    )
    assert training.max_solver_tasks(spark, 10**11, RIDGE.num_coefficients) == 100_000


def test_save_and_load_preserves_predictions(learnable, ridge, tmp_path):
    ridge.save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    sample_df = learnable.filter(F.col("review_id") > 1_150)
    assert_same_rows(
        *(
            predict(model, sample_df).select("review_id", "prediction", "confidence")
            for model in (loaded, ridge)
        )
    )


@pytest.mark.parametrize("base", [RIDGE, SENTIMENT], ids=["multinomial", "binomial"])
def test_publishing_model_as_tables_preserves_predictions(
    spark, learnable, tmp_path, base
):
    train_df = corpus.to_sentiment_labels(learnable) if base.is_binomial else learnable
    model = fit_text_model(
        train_df, replace(base, num_features=NUM_FEATURES, max_iter=3)
    )
    save_model(spark, str(tmp_path), training.to_stored_model(spark, model, "ours"))
    actual_df = scoring.score(train_df, load_model(spark, str(tmp_path), "ours"))
    expected_df = predict(model, train_df).withColumnRenamed(
        "confidence", "probability"
    )
    assert_same_rows(
        *(
            df.select("review_id", "prediction", "probability")
            for df in (actual_df, expected_df)
        )
    )


def test_model_with_custom_stop_words_cannot_be_published(spark, learnable):
    model = fit_text_model(
        learnable, replace(SMALL_RIDGE_CONFIG, max_iter=1, stop_words=("the",))
    )
    with pytest.raises(ValueError, match="stop words"):
        training.to_stored_model(spark, model, "ours")


def test_binomial_model_exports_only_positive_class_coefficients(spark, learnable):
    train_df, test_df = train_test_split(corpus.to_sentiment_labels(learnable))
    model = fit_text_model(
        train_df, replace(SENTIMENT, num_features=NUM_FEATURES, max_iter=7)
    )
    assert set(collect_column(training.coefficients(spark, model), "label")) == {1}
    assert training.objective_history(spark, model).count() == 8
    assert training.accuracy(model, test_df)[1] > 0.85


def test_cache_eviction_between_passes_does_not_change_weights(
    spark, learnable, ridge, monkeypatch
):
    original_fit_idf = training.fit_idf
    evicted_rdds = []

    def fit_idf_then_evict_cache(*args):
        idf = original_fit_idf(*args)
        evicted_rdds.extend(
            rdd.unpersist(True)
            for rdd in spark.sparkContext._jsc.getPersistentRDDs().values()
        )
        return idf

    monkeypatch.setattr(training, "fit_idf", fit_idf_then_evict_cache)
    weights, _ = read_exported_coefficients(
        spark, fit_text_model(learnable, SMALL_RIDGE_CONFIG, shards=3)
    )
    assert evicted_rdds
    assert np.allclose(weights, read_exported_coefficients(spark, ridge)[0], atol=1e-6)


def test_custom_column_names_work_end_to_end(learnable):
    renamed_df = learnable.select(
        "review_id", "review_body", F.col("label").cast("string")
    ).toDF("id", "comment", "stars")
    train_df, test_df = train_test_split(
        corpus.filter_rated_reviews(renamed_df, text="comment", rating="stars"),
        key="id",
    )
    model = fit_text_model(train_df, SMALL_RIDGE_CONFIG)
    report = metrics.weighted_metrics(
        metrics.confusion_matrix(predict(model, test_df))
    ).first()
    assert (report.n, report.accuracy) == pytest.approx(
        training.accuracy(model, test_df)
    )
    assert report.accuracy > 0.8


def test_training_rejects_empty_input(learnable):
    with pytest.raises(ValueError, match="no reviews"):
        fit_text_model(learnable.limit(0), SMALL_RIDGE_CONFIG)
