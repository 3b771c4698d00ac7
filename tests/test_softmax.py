"""Tests for fitting multiple regularization strengths in shared data passes, compared with individual MLlib fits."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from starlex.functions import tiles
from starlex.operators import features, softmax, training, tuning
from starlex.operators.features import COUNTS, with_term_counts
from starlex.operators.training import RIDGE
from starlex.operators.tuning import Grid
from starlex.runtime import cached
from tests.comparing import rows_of

GRID = Grid(
    widths=(8, 256), penalties=(2.0, 1e-10), folds=2, base=replace(RIDGE, max_iter=4)
)


@pytest.fixture
def passes(monkeypatch):
    """Enable shared passes for any input size and record (partition count, model count) for each gradient pass."""
    calls, original_loss_sums = [], softmax._loss_sums

    def spy_loss_sums(tiles_rdd, weights, *args):
        calls.append((tiles_rdd.getNumPartitions(), weights.shape[2]))
        return original_loss_sums(tiles_rdd, weights, *args)

    monkeypatch.setattr(softmax, "_loss_sums", spy_loss_sums)
    monkeypatch.setattr(tuning, "MIN_ROWS_TO_SHARE_PASSES", 0)
    return calls


@pytest.fixture(scope="module")
def single_trials(learnable):
    return tuning.cross_validate(learnable, GRID)


@pytest.mark.parametrize(
    ("labels", "text", "collected"),
    [
        ("label", "review_body", 10**9),
        ("least(label, 3)", "concat('always ', review_body)", 0),
    ],
    ids=["plain", "absent classes, a term in every row and sums in slabs"],
)
def test_shared_passes_match_mllib_models(
    learnable, monkeypatch, labels, text, collected
):
    monkeypatch.setattr(softmax, "MAX_COLLECTED_NUMBERS", collected)
    monkeypatch.setattr(softmax, "NUMBERS_PER_SLAB", 500)
    monkeypatch.setattr(tiles, "GATHERED_NUMBERS", 300)
    settings = replace(RIDGE, num_features=128)
    penalties = (5.0, 1e-10)
    df = learnable.selectExpr(
        "review_id % 2 AS fold", f"{labels} AS label", f"{text} AS review_body"
    )
    with cached(
        with_term_counts(df.coalesce(2), 128).select("fold", "label", COUNTS)
    ) as counts_df:
        with softmax.cached_tiles(counts_df, settings.num_classes) as packed_tiles:
            fits = softmax.fit(
                packed_tiles,
                128,
                settings.num_classes,
                penalties,
                settings.max_iter,
                settings.tolerance,
            )
        for actual, penalty in zip(fits, penalties, strict=True):
            mllib_idf, mllib_model = training.fit_counts(
                counts_df, replace(settings, reg_param=penalty)
            ).stages
            assert actual.idf == pytest.approx(mllib_idf.idf.toArray())
            assert actual.history == pytest.approx(
                mllib_model.summary.objectiveHistory, abs=1e-9
            )
            assert actual.weights.T == pytest.approx(
                mllib_model.coefficientMatrix.toArray(), abs=1e-7
            )
            assert actual.intercepts == pytest.approx(
                mllib_model.interceptVector.toArray(), abs=1e-7
            )


def test_shared_pass_cross_validation_matches_individual_fits(
    learnable, single_trials, passes, monkeypatch
):
    monkeypatch.setattr(
        LogisticRegression,
        "fit",
        lambda *_: pytest.fail("a penalty made passes of its own"),
    )
    assert tuning.cross_validate(learnable, GRID) == single_trials
    assert [num_models for _, num_models in passes].count(2) >= 4 * (
        GRID.base.max_iter + 1
    )


def test_shared_passes_handle_single_label_blank_text_and_empty_fold(learnable, passes):
    df = learnable.selectExpr(
        "review_id % 2 AS fold", "' ' AS review_body", "4 AS label"
    )
    trials = tuning.cross_validate(df, Grid((8,), (0.1,)), key=None, shards=2)
    assert [trial.accuracy for trial in trials] == [1.0, 1.0, None]
    with pytest.raises(Exception, match="whole numbers from 0 to 5"):
        tuning.cross_validate(
            df.withColumn("label", F.lit(6)), Grid((8,), (0.1,)), key=None, shards=1
        )


def test_partial_search_groups_penalties_by_fold_and_resumes(
    learnable, single_trials, passes, tmp_path
):
    partial_trials = tuning.cross_validate(
        learnable, GRID, record=str(tmp_path), max_fits=2
    )
    assert [(trial.candidate, trial.fold) for trial in partial_trials] == [
        (3, 0),
        (4, 0),
    ]
    passes.clear()
    assert (
        tuning.cross_validate(learnable, GRID, record=str(tmp_path), max_fits=0)
        == partial_trials
        and not passes
    )
    assert tuning.cross_validate(learnable, GRID, record=str(tmp_path)) == single_trials


def test_shared_passes_honor_shards_and_parallelism(learnable, single_trials, passes):
    grid = replace(GRID, widths=GRID.widths[:1])
    assert (
        tuning.cross_validate(learnable, grid, shards=3, parallelism=1)
        == single_trials[:4]
    )
    assert set(passes) == {(3, 1)}


def test_out_of_fold_prediction_reuses_best_candidate_models(
    learnable, passes, monkeypatch
):
    result = tuning.tune(learnable, GRID)
    expected = rows_of(
        tuning.predict_out_of_fold(learnable, result.settings, GRID.folds)
    )
    monkeypatch.setattr(
        tuning, "fit_counts", lambda *_, **__: pytest.fail("a fold was fitted again")
    )
    predictions_df = tuning.predict_out_of_fold(
        learnable, result.settings, GRID.folds, models=result.fold_models
    )
    assert rows_of(predictions_df) == expected


@pytest.mark.parametrize(
    "size", [0.1, 150.0], ids=["ordinary margins", "margins that overflow"]
)
def test_task_returns_gradients_only_for_active_buckets(size):
    rng, num_features = np.random.default_rng(3), 1000
    counts = np.zeros((60, num_features))
    labels = np.arange(60) % 3
    counts[1:, 7], counts[np.arange(1, 60), rng.integers(100, 160, 59)] = 1, 2
    active_buckets = [np.flatnonzero(row) for row in counts]
    sparse_columns = {
        "buckets": active_buckets,
        "counts": [
            row[buckets] for row, buckets in zip(counts, active_buckets, strict=True)
        ],
    }
    batches = tiles.pack_tiles(
        [pa.record_batch({"fold": [0] * 60, "label": labels, **sparse_columns})], 3
    )
    relative_weights = size * (2 + rng.random((num_features + 1, 2, 1)) / 10)
    relative_weights[-1] = 0
    partition_tiles = (tiles.unpack_tile(batch["tile"][0].as_py()) for batch in batches)
    indices, sums = tiles.compute_gradient_and_loss(
        partition_tiles, relative_weights, np.arange(num_features)
    )

    margins = np.pad(counts @ relative_weights[:-1, :, 0], [(0, 0), (1, 0)])
    probabilities = np.exp(
        margins - np.logaddexp.reduce(margins, axis=1, keepdims=True)
    )
    residuals = (probabilities - np.eye(3)[labels])[:, 1:]
    assert indices.tolist() == [
        *np.flatnonzero(counts.any(axis=0)),
        num_features,
        num_features + 1,
    ]
    assert sums[:-1] == pytest.approx(
        np.vstack([counts.T @ residuals, residuals.sum(axis=0)])[indices[:-1]]
    )
    with np.errstate(divide="ignore"):
        assert sums[-1, 0] == pytest.approx(
            -np.log(probabilities[np.arange(60), labels]).sum()
        )


def test_gradient_passes_omit_reference_class_and_deduplicate_models(
    learnable, passes, monkeypatch
):
    lengths = []
    original_total_lines = softmax._total_lines

    def spy_total_lines(tiles_rdd, partition_fn, height, length):
        lengths.append(length)
        return original_total_lines(tiles_rdd, partition_fn, height, length)

    monkeypatch.setattr(softmax, "_total_lines", spy_total_lines)
    tuning.cross_validate(
        learnable,
        Grid((64,), (0.1, 0.01), 2, replace(RIDGE, max_iter=2)),
        shards=2,
        max_fits=2,
    )
    gradient_lengths = [length for length in lengths if length > 1]
    length_per_model = RIDGE.num_classes - 1
    assert (
        gradient_lengths[:2] == [length_per_model, length_per_model]
        and max(gradient_lengths) == 2 * length_per_model
    )


@pytest.mark.parametrize("labels", ["label", "4"], ids=["plain", "one label"])
def test_shared_pass_search_hashes_once_and_refit_matches_mllib(
    spark, learnable, monkeypatch, tmp_path, labels
):
    grid = Grid((128, 3, 256), (0.01,), 2, GRID.base)
    df = learnable.selectExpr(
        "review_id % 2 AS fold", f"{labels} AS label", "review_body"
    )
    mllib_result = tuning.tune(df, grid, key=None, shards=2)
    hashed_widths = []
    original_hash_terms = features.hash_terms

    def spy_hash_terms(terms, width, output):
        hashed_widths.append(width)
        return original_hash_terms(terms, width, output)

    monkeypatch.setattr(features, "hash_terms", spy_hash_terms)
    monkeypatch.setattr(tuning, "MIN_ROWS_TO_SHARE_PASSES", 0)
    monkeypatch.setattr(
        LogisticRegression,
        "fit",
        lambda *_: pytest.fail("the counts were decoded for MLlib"),
    )
    shared_result = tuning.tune(df, grid, key=None, shards=2)
    assert hashed_widths == [3, 256]
    assert (shared_result.trials, shared_result.settings, shared_result.n_rows) == (
        mllib_result.trials,
        mllib_result.settings,
        mllib_result.n_rows,
    )
    assert (shared_result.cells.dtypes, rows_of(shared_result.cells)) == (
        mllib_result.cells.dtypes,
        rows_of(mllib_result.cells),
    )
    for report_fn in (training.coefficients, training.objective_history):
        actual, expected = (
            {row[:-1]: row[-1] for row in report_fn(spark, result.model).collect()}
            for result in (shared_result, mllib_result)
        )
        assert actual == pytest.approx(expected, abs=1e-9)

    shared_result.model.save(str(tmp_path / "model"))
    loaded_model = PipelineModel.load(str(tmp_path / "model"))
    (*_, idf, classifier), mllib_idf = (
        loaded_model.stages,
        mllib_result.model.stages[-2],
    )
    assert (list(idf.docFreq), idf.numDocs) == (
        list(mllib_idf.docFreq),
        mllib_idf.numDocs,
    )
    assert (classifier.getRegParam(), classifier.getMaxIter()) == (
        0.01,
        grid.base.max_iter,
    )
    assert training.accuracy(loaded_model, df) == training.accuracy(
        mllib_result.model, df
    )
