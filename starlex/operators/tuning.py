"""Cross-validated grid search over the feature width (number of hash buckets) and regularization penalty.

Scores match MLlib's ``CrossValidator`` on the same folds, but without re-tokenizing the text and
refitting the IDF for every candidate and fold. The text is read once, all penalties reuse the IDF of
their width and fold, unused buckets add no solver cost, and a search can be checkpointed and resumed.
Except on small datasets, those penalties are also fitted as a batch in shared passes over the data,
terms are hashed once for all widths that divide the largest, and the same solver refits the best candidate.
"""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial, reduce
from itertools import groupby
from statistics import fmean
from typing import NamedTuple

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import IDFModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlex.functions.splits import NUM_FOLDS
from starlex.functions.text import TEXT_COL
from starlex.operators import classifiers, softmax
from starlex.operators.compaction import compact_features
from starlex.operators.features import (
    COUNTS,
    counts_column_name,
    with_term_counts,
    with_term_counts_by_width,
)
from starlex.operators.metrics import confusion_matrix
from starlex.operators.sampling import DEFAULT_KEY, repartition_evenly, with_fold
from starlex.operators.training import (
    RIDGE,
    TrainingConfig,
    accuracy,
    to_counts_model,
    to_text_model,
    max_concurrent_fits,
    fit_counts,
    fit_idf,
    optimizer_memory_budget,
    predict,
    max_solver_tasks,
)
from starlex.runtime import (
    run_concurrently,
    cached,
    materialize,
    create_small_df,
    stored,
)
from starlex.sources import filesystem

log = logging.getLogger(__name__)

# Default parameter grid: hash bucket counts and L2 penalties.
WIDTHS = (100, 10_000, 100_000)
PENALTIES = (0.1, 0.01, 0.001, 1e-10, 1e-5)

# Minimum row count for batching the penalties of a width and fold; below it, MLlib fits each separately.
MIN_ROWS_TO_SHARE_PASSES = 10_000

TRIAL_SCHEMA = "candidate int, fold int, num_features int, reg_param double, n_fit bigint, n_validation bigint, accuracy double"


@dataclass(frozen=True)
class Grid:
    """Parameter grid of all width and penalty combinations; ``base`` supplies the remaining settings."""

    widths: tuple[int, ...] = WIDTHS
    penalties: tuple[float, ...] = PENALTIES
    folds: int = NUM_FOLDS
    base: TrainingConfig = RIDGE

    @property
    def candidates(self) -> dict[int, TrainingConfig]:
        """Candidate configs keyed by 1-based ID, with the penalty varying fastest."""
        configs = (
            replace(self.base, num_features=w, reg_param=p)
            for w in self.widths
            for p in self.penalties
        )
        return dict(enumerate(configs, start=1))


class Trial(NamedTuple):
    """Result of one candidate on one held-out fold. Accuracy is None if the training or validation set is empty."""

    candidate: int
    fold: int
    num_features: int
    reg_param: float
    n_fit: int
    n_validation: int
    accuracy: float | None


# Callback that builds and records a Trial from (candidate, fold, accuracy).
_TrialCallback = Callable[[int, int, float | None], Trial]


@dataclass(frozen=True)
class TuningResult:
    """Grid search result: the trials, the best settings, and the best model refitted on all ``n_rows`` rows.

    ``cells`` is that model's confusion matrix ``(label, prediction, n)`` on the same rows. If the best candidate's
    trials used shared passes, ``fold_models`` maps each held-out fold to its model, which takes ``counts`` as input.
    """

    trials: list[Trial]
    settings: TrainingConfig
    model: PipelineModel
    n_rows: int
    cells: DataFrame
    fold_models: dict[int, PipelineModel] = field(default_factory=dict)


def tune(
    training: DataFrame,
    grid: Grid = Grid(),
    *,
    key: str | None = DEFAULT_KEY,
    shards: int | None = None,
    parallelism: int | None = None,
    record: str | None = None,
) -> TuningResult:
    """Cross-validate ``grid`` and refit the best candidate on all rows.

    See ``cross_validate`` for the arguments.
    """
    with _cached_folds(training, grid, key, shards) as fold_cache:
        trials = fold_cache.run_trials(parallelism, record)
        settings = grid.candidates[select_best_candidate(trials)]
        model, confusion_df = fold_cache.refit(settings)
    return TuningResult(
        trials,
        settings,
        to_text_model(model, settings),
        fold_cache.n_rows,
        confusion_df,
        fold_cache.best_models(),
    )


def cross_validate(
    training: DataFrame,
    grid: Grid = Grid(),
    *,
    key: str | None = DEFAULT_KEY,
    shards: int | None = None,
    parallelism: int | None = None,
    record: str | None = None,
    max_fits: int | None = None,
) -> list[Trial]:
    """Evaluate every candidate in ``grid`` on every fold of ``training``.

    Folds are assigned by ``key``, or read from the existing ``fold`` column if ``key`` is None.
    ``shards`` is the partition count for the cached data and every fit, and ``parallelism`` is the number
    of concurrent fits; both default to values based on the data and cluster size. Each trial is
    checkpointed to the ``record`` directory on completion, so a rerun with the same data and grid fits only
    the missing trials. ``max_fits`` limits the fits in this call, to split a search across several runs.
    """
    with _cached_folds(training, grid, key, shards) as fold_cache:
        return fold_cache.run_trials(parallelism, record, max_fits)


def mean_accuracies(trials: Sequence[Trial]) -> dict[int, float | None]:
    """Return each candidate's unweighted mean accuracy across folds, ordered by candidate ID."""
    accuracies: dict[int, list[float]] = {}
    for trial in sorted(trials):
        accuracies.setdefault(trial.candidate, []).extend(
            [] if trial.accuracy is None else [trial.accuracy]
        )
    return {
        candidate: fmean(scores) if scores else None
        for candidate, scores in accuracies.items()
    }


def select_best_candidate(trials: Sequence[Trial]) -> int:
    """Return the candidate with the highest mean accuracy, breaking ties by lowest ID."""
    scores = {
        candidate: mean
        for candidate, mean in mean_accuracies(trials).items()
        if mean is not None
    }
    if not scores:
        raise ValueError(
            "Cross-validation needs training reviews in at least two folds."
        )
    return max(scores, key=scores.get)


def build_candidate_table(
    spark: SparkSession, grid: Grid, trials: Sequence[Trial]
) -> DataFrame:
    """Return one row per candidate of a completed search, with its mean accuracy and an ``is_best`` flag."""
    means = mean_accuracies(trials)
    best_candidate = select_best_candidate(trials)
    rows = [
        (c, config.num_features, config.reg_param, means[c], c == best_candidate)
        for c, config in grid.candidates.items()
    ]
    return create_small_df(
        spark,
        rows,
        "candidate int, num_features int, reg_param double, mean_accuracy double, is_best boolean",
    )


def predict_out_of_fold(
    training: DataFrame,
    settings: TrainingConfig,
    folds: int = NUM_FOLDS,
    key: str | None = DEFAULT_KEY,
    shards: int | None = None,
    models: Mapping[int, PipelineModel] | None = None,
) -> DataFrame:
    """Return ``(key, fold, label, prediction)``, scoring each row with a model fitted on the other folds.

    The prediction is null if those folds are empty. If ``key`` is None, the input must have a ``fold`` column and
    all input columns are retained. Training is skipped if ``models``, from a search on the same data, covers every fold.
    """
    spark = training.sparkSession
    output_cols = (key, "fold", "label") if key else training.columns
    vectorized_df = with_term_counts(
        repartition_evenly(with_fold(training, folds, key), shards),
        settings.num_features,
        settings.stop_words,
    )
    if models and len(models) == folds:
        prediction_dfs = [
            predict(model, vectorized_df.filter(F.col("fold") == fold))
            for fold, model in models.items()
        ]
        return stored(
            reduce(DataFrame.unionByName, prediction_dfs).select(
                *output_cols, "prediction"
            ),
            "out-of-fold",
        )
    with cached(
        vectorized_df.select(*output_cols, COUNTS)
    ) as cached_df, compact_features(
        cached_df, {COUNTS: settings.num_features}
    ) as counts_df:
        fold_sizes = dict(counts_df.groupBy("fold").count().collect())
        n_rows = sum(fold_sizes.values())

        def predict_fold(fold: int) -> DataFrame:
            validation_df = counts_df.filter(F.col("fold") == fold)
            n_train = n_rows - fold_sizes.get(fold, 0)
            if not n_train:
                return validation_df.select(
                    *output_cols, F.lit(None).cast("int").alias("prediction")
                )
            model = fit_counts(
                counts_df.filter(F.col("fold") != fold), settings, n_train, tasks=shards
            )
            return predict(model, validation_df).select(*output_cols, "prediction")

        prediction_dfs = run_concurrently(
            spark,
            predict_fold,
            range(folds),
            max_concurrent_fits(spark, n_rows, settings),
        )
        return stored(reduce(DataFrame.unionByName, prediction_dfs), "out-of-fold")


@contextmanager
def _cached_folds(
    training: DataFrame, grid: Grid, key: str | None, shards: int | None
) -> Iterator[_FoldCache]:
    partitioned_df = repartition_evenly(with_fold(training, grid.folds, key), shards)
    max_width = max(grid.widths)

    def vectorize(widths: set[int]) -> DataFrame:
        df = with_term_counts_by_width(partitioned_df, widths, grid.base.stop_words)
        return df.select(
            "fold",
            "label",
            F.xxhash64("label", TEXT_COL).alias("digest"),
            *map(counts_column_name, sorted(widths)),
        )

    # A bucket is the term hash modulo the width, so tiles for any divisor of max_width can be derived from its counts.
    derived_widths = {
        width
        for width in grid.widths
        if grid.base.is_smooth_softmax and width < max_width and not max_width % width
    }
    with cached(vectorize(set(grid.widths) - derived_widths)) as df:
        fold_cache = _FoldCache(df, grid, shards)
        if fold_cache.shares_passes or not derived_widths:
            yield fold_cache
            return
    # MLlib needs vectors for every width, and recomputing them is cheap on a dataset this small.
    with cached(vectorize(set(grid.widths))) as df:
        yield _FoldCache(df, grid, shards)


def _counts(df: DataFrame, width: int) -> DataFrame:
    return df.select("fold", "label", F.col(counts_column_name(width)).alias(COUNTS))


class _FoldCache:
    """Cached term count vectors of a training set for each grid width, or for a multiple of that width."""

    def __init__(self, df: DataFrame, grid: Grid, shards: int | None):
        self._rows = df
        self._grid = grid
        self._shards = shards
        self._spark = df.sparkSession
        fold_stats = (
            df.groupBy("fold")
            .agg(F.count("*"), F.sum(F.col("digest").cast("decimal(38,0)")))
            .collect()
        )
        self._sizes = {fold: size for fold, size, _ in fold_stats}
        self.n_rows = sum(self._sizes.values())
        self.shares_passes = (
            self.n_rows >= MIN_ROWS_TO_SHARE_PASSES and grid.base.is_smooth_softmax
        )
        self._fits: dict[tuple[int, int], softmax.FitResult] = {}
        # Summed row hashes are independent of row order and partitioning, but change with any label, text or fold.
        payload = json.dumps(
            [sorted(map(tuple, fold_stats)), asdict(grid)], default=str
        )
        self._fingerprint = hashlib.sha256(payload.encode()).hexdigest()

    def refit(self, settings: TrainingConfig) -> tuple[PipelineModel, DataFrame]:
        """Fit a model on the ``counts`` of all rows and return it with its training confusion matrix."""
        width = settings.num_features
        num_classes = settings.num_classes
        counts_df = self._counts_covering(width)
        if not self.shares_passes:
            model = fit_counts(counts_df, settings, self.n_rows, tasks=self._shards)
            return model, materialize(confusion_matrix(predict(model, counts_df)))
        tasks = self._shards or max_solver_tasks(
            self._spark, self.n_rows, settings.num_coefficients
        )
        with softmax.cached_tiles(
            counts_df.withColumn("fold", F.lit(0)).coalesce(tasks), num_classes, width
        ) as tiles_df:
            [fit_result] = softmax.fit(
                tiles_df,
                width,
                num_classes,
                [settings.reg_param],
                settings.max_iter,
                settings.tolerance,
            )
            [matrix] = softmax.confusions(tiles_df, [fit_result])
        nonzero_cells = [
            (*cell, matrix.item(*cell)) for cell in np.argwhere(matrix).tolist()
        ]
        confusion_df = create_small_df(
            self._spark, nonzero_cells, "label int, prediction int, n bigint"
        )
        label_col = F.col("label").cast(counts_df.schema["label"].dataType)
        return to_counts_model(fit_result, settings), confusion_df.withColumn(
            "label", label_col
        )

    def best_models(self) -> dict[int, PipelineModel]:
        """Return the best candidate's shared-pass models by held-out fold. Their weights are scaled by the IDF."""
        return {
            fold: PipelineModel(
                [
                    classifiers.build_classifier(
                        fit_result.weights.T * fit_result.idf,
                        fit_result.intercepts,
                        COUNTS,
                    )
                ]
            )
            for (_, fold), fit_result in sorted(self._fits.items())
        }

    def run_trials(
        self, parallelism: int | None, record: str | None, max_fits: int | None = None
    ) -> list[Trial]:
        candidates = self._grid.candidates
        checkpoint_dir = record and f"{record}/{self._fingerprint}"
        completed = self._recorded(checkpoint_dir) if checkpoint_dir else []
        completed_keys = {(trial.candidate, trial.fold) for trial in completed}
        pending = [
            (c, fold)
            for c in candidates
            for fold in range(self._grid.folds)
            if (c, fold) not in completed_keys
        ]
        # The largest widths take longest to fit; scheduling them first avoids stragglers at the end of the search.
        # Sorting by fold next means max_fits splits at most one batch of penalties that could share passes.
        pending = sorted(
            pending,
            key=lambda trial_key: (
                -candidates[trial_key[0]].num_features,
                trial_key[1],
            ),
        )[:max_fits]

        def record_trial(candidate: int, fold: int, score: float | None) -> Trial:
            settings = candidates[candidate]
            n_validation = self._sizes.get(fold, 0)
            split_sizes = self.n_rows - n_validation, n_validation
            trial = Trial(
                candidate,
                fold,
                settings.num_features,
                settings.reg_param,
                *split_sizes,
                score,
            )
            log.info("Finished %s", trial)
            if checkpoint_dir:
                filesystem.publish(
                    self._spark,
                    f"{checkpoint_dir}/{candidate}-{fold}.json",
                    json.dumps(trial._asdict()),
                )
            return trial

        if not self.shares_passes:
            return sorted(
                completed + self._fit_singly(pending, parallelism, record_trial)
            )
        for width, trial_keys in groupby(
            pending, lambda trial_key: candidates[trial_key[0]].num_features
        ):
            completed += self._fit_together(
                width, list(trial_keys), parallelism, record_trial
            )
            best_candidate = select_best_candidate(completed) if self._fits else None
            self._fits = {
                trial_key: fit_result
                for trial_key, fit_result in self._fits.items()
                if trial_key[0] == best_candidate
            }
        return sorted(completed)

    def _fit_singly(
        self,
        pending: list[tuple[int, int]],
        parallelism: int | None,
        record_trial: _TrialCallback,
    ) -> list[Trial]:
        candidates = self._grid.candidates
        max_width_config = replace(self._grid.base, num_features=max(self._grid.widths))
        workers = parallelism or max_concurrent_fits(
            self._spark, self.n_rows, max_width_config
        )

        idf_keys = sorted(
            {(candidates[candidate].num_features, fold) for candidate, fold in pending}
        )
        with compact_features(
            self._rows, {counts_column_name(width): width for width, _ in idf_keys}
        ) as df:
            idf_models = run_concurrently(
                self._spark, lambda idf_key: self._idf(df, *idf_key), idf_keys, workers
            )
            idf_by_key = dict(zip(idf_keys, idf_models, strict=True))

            def run_trial(trial_key: tuple[int, int]) -> Trial:
                candidate, fold = trial_key
                settings = candidates[candidate]
                return record_trial(
                    candidate,
                    fold,
                    self._accuracy(
                        df, settings, fold, idf_by_key[settings.num_features, fold]
                    ),
                )

            return run_concurrently(self._spark, run_trial, pending, workers)

    def _fit_together(
        self,
        width: int,
        pending: list[tuple[int, int]],
        parallelism: int | None,
        record_trial: _TrialCallback,
    ) -> list[Trial]:
        """Run the pending trials for one width, batching each fold's candidates up to the concurrency limit."""
        base = replace(self._grid.base, num_features=width)
        bytes_per_fit = width * (base.num_classes - 1) * softmax.BYTES_PER_COEFFICIENT
        max_concurrency = parallelism or max(
            1, optimizer_memory_budget(self._spark) // bytes_per_fit
        )
        batches = []
        for fold in range(self._grid.folds):
            fold_candidates = [
                candidate
                for candidate, validation_fold in pending
                if validation_fold == fold
            ]
            batches += [
                (fold, fold_candidates[start : start + max_concurrency])
                for start in range(0, len(fold_candidates), max_concurrency)
            ]
        max_batch_size = max(len(members) for _, members in batches)
        tasks = self._shards or max_solver_tasks(
            self._spark, self.n_rows, base.num_coefficients * max_batch_size
        )
        with softmax.cached_tiles(
            self._counts_covering(width).coalesce(tasks), base.num_classes, width
        ) as tiles_df:
            fit_batch = partial(self._fit_team, tiles_df, base, record_trial)
            return sum(
                run_concurrently(
                    self._spark,
                    lambda batch: fit_batch(*batch),
                    batches,
                    max_concurrency // max_batch_size,
                ),
                [],
            )

    def _fit_team(
        self,
        tiles_df: DataFrame,
        base: TrainingConfig,
        record_trial: _TrialCallback,
        fold: int,
        members: list[int],
    ) -> list[Trial]:
        n_validation = self._sizes.get(fold, 0)
        if n_validation in (0, self.n_rows):
            return [record_trial(candidate, fold, None) for candidate in members]
        penalties = [
            self._grid.candidates[candidate].reg_param for candidate in members
        ]
        train_df = tiles_df.filter(F.col("fold") != fold)
        fit_results = softmax.fit(
            train_df,
            base.num_features,
            base.num_classes,
            penalties,
            base.max_iter,
            base.tolerance,
        )
        self._fits.update(
            {
                (candidate, fold): fit_result
                for candidate, fit_result in zip(members, fit_results, strict=True)
            }
        )
        correct_counts = softmax.count_correct_predictions(
            tiles_df.filter(F.col("fold") == fold), fit_results
        )
        return [
            record_trial(candidate, fold, n / n_validation)
            for candidate, n in zip(members, correct_counts, strict=True)
        ]

    def _counts_covering(self, width: int) -> DataFrame:
        """Return the cached counts for ``width``, falling back to the largest width, which is a multiple of it."""
        return _counts(
            self._rows,
            (
                width
                if counts_column_name(width) in self._rows.columns
                else max(self._grid.widths)
            ),
        )

    def _recorded(self, folder: str) -> list[Trial]:
        if not filesystem.list_visible_names(self._spark, folder):
            return []
        return [
            Trial(*row)
            for row in self._spark.read.json(
                folder, TRIAL_SCHEMA, mode="FAILFAST"
            ).collect()
        ]

    def _idf(self, df: DataFrame, width: int, fold: int) -> IDFModel | None:
        """Fit the IDF on all folds except ``fold``. Return None if the training or validation set is empty."""
        n_validation = self._sizes.get(fold, 0)
        if n_validation in (0, self.n_rows):
            return None
        return fit_idf(
            _counts(df, width).filter(F.col("fold") != fold), self.n_rows - n_validation
        )

    def _accuracy(
        self, df: DataFrame, settings: TrainingConfig, fold: int, idf: IDFModel | None
    ) -> float | None:
        if idf is None:
            return None
        counts_df = _counts(df, settings.num_features)
        n_validation = self._sizes[fold]
        model = fit_counts(
            counts_df.filter(F.col("fold") != fold),
            settings,
            self.n_rows - n_validation,
            idf,
            self._shards,
        )
        return accuracy(
            model,
            counts_df.filter(F.col("fold") == fold).coalesce(
                max_solver_tasks(self._spark, n_validation)
            ),
        )[1]
