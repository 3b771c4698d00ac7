"""Tests for cross-validated grid search, covering parity with MLlib and resuming after a restart."""

from dataclasses import replace

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import functions as F

from starlex.operators import training, tuning
from starlex.operators.sampling import with_fold
from starlex.operators.training import RIDGE
from starlex.operators.tuning import Grid, Trial
from tests import brute_force
from tests.comparing import collect_column, rows_of

GRID = Grid(
    widths=(8, 256), penalties=(2.0, 0.01), folds=2, base=replace(RIDGE, max_iter=4)
)


@pytest.fixture(scope="module")
def tuned(learnable):
    return tuning.tune(learnable, GRID, shards=3)


@pytest.fixture
def fits(monkeypatch):
    """Record the training config passed to each ``fit_counts`` call during a search."""
    recorded_configs = []

    def spy_fit_counts(counts, config, *args):
        recorded_configs.append(config)
        return training.fit_counts(counts, config, *args)

    monkeypatch.setattr(tuning, "fit_counts", spy_fit_counts)
    return recorded_configs


def test_default_grid_has_fifteen_candidates_in_order():
    candidate_params = [
        (config.num_features, config.reg_param) for config in Grid().candidates.values()
    ]
    assert candidate_params == [
        (n, reg)
        for n in (100, 10_000, 100_000)
        for reg in (0.1, 0.01, 0.001, 1e-10, 1e-5)
    ]
    assert (Grid().folds, Grid().base.max_iter) == (3, 10)


def test_scores_and_best_model_match_mllib_cross_validator(learnable, tuned):
    pipeline = training.build_text_pipeline(GRID.base)
    *_, hashing_tf, _, classifier = pipeline.getStages()
    grid = (
        ParamGridBuilder()
        .addGrid(hashing_tf.numFeatures, GRID.widths)
        .addGrid(classifier.regParam, GRID.penalties)
    )
    mllib_cv_model = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=grid.build(),
        evaluator=MulticlassClassificationEvaluator(metricName="accuracy"),
        numFolds=GRID.folds,
        foldCol="fold",
        parallelism=4,
    ).fit(with_fold(learnable, GRID.folds).coalesce(1))
    assert list(tuning.mean_accuracies(tuned.trials).values()) == pytest.approx(
        mllib_cv_model.avgMetrics
    )
    assert (tuned.settings.num_features, tuned.settings.reg_param) == (256, 0.01)
    assert training.accuracy(tuned.model, learnable) == training.accuracy(
        mllib_cv_model.bestModel, learnable
    )


def test_tie_break_selects_earliest_candidate():
    scores = [
        (3, 0, 0.75),
        (3, 1, 0.25),
        (2, 0, 0.5),
        (2, 1, None),
        (1, 0, 0.25),
        (4, 0, None),
    ]
    assert (
        tuning.select_best_candidate(
            [Trial(candidate, fold, 1, 0.1, 1, 1, s) for candidate, fold, s in scores]
        )
        == 2
    )


def test_resumed_search_skips_completed_trials(learnable, tuned, fits, tmp_path):
    initial_trials = tuning.cross_validate(
        learnable, GRID, record=str(tmp_path), max_fits=3
    )
    assert len(initial_trials) == len(fits) == 3
    all_trials = tuning.cross_validate(
        learnable.repartition(5), GRID, record=str(tmp_path)
    )
    assert len(all_trials) == len(fits) == 8
    assert set(initial_trials) < set(all_trials)
    assert all_trials == tuned.trials


def test_saved_trials_are_not_reused_when_data_or_config_changes(
    learnable, fits, tmp_path
):
    def resume_search(df, grid, max_fits):
        return tuning.cross_validate(df, grid, record=str(tmp_path), max_fits=max_fits)

    saved_trials = resume_search(learnable, GRID, 1)
    edited_body = F.when(F.col("review_id") == 5, "edited").otherwise(
        F.col("review_body")
    )
    assert resume_search(learnable, GRID, 0) == saved_trials
    assert (
        resume_search(learnable.withColumn("review_body", edited_body), GRID, 0) == []
    )
    assert resume_search(learnable, replace(GRID, base=RIDGE), 0) == []
    assert len(fits) == 1


def test_accuracy_is_none_for_empty_fold(learnable):
    single_fold_df = with_fold(learnable, GRID.folds).filter("fold = 0").drop("fold")
    trials = tuning.cross_validate(single_fold_df, GRID)
    assert {trial.accuracy for trial in trials} == {None}
    with pytest.raises(ValueError, match="two folds"):
        tuning.select_best_candidate(trials)


def test_out_of_fold_predictions_have_no_label_leakage(learnable):
    config = GRID.candidates[4]
    original_rows = rows_of(tuning.predict_out_of_fold(learnable, config))
    assert [row[:2] for row in original_rows] == [
        (key, brute_force.fold(key)) for key in collect_column(learnable, "review_id")
    ]
    assert (
        brute_force.accuracy_over_baseline(
            *zip(*(row[2:] for row in original_rows), strict=True)
        )
        > 0.3
    )

    relabelled_df = with_fold(learnable).withColumn(
        "label", F.when(F.col("fold") == 0, 1).otherwise(F.col("label"))
    )
    relabelled_rows = rows_of(
        tuning.predict_out_of_fold(relabelled_df.drop("fold"), config)
    )
    assert [row[3] for row in relabelled_rows if row[1] == 0] == [
        row[3] for row in original_rows if row[1] == 0
    ]
