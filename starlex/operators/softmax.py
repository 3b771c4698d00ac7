"""Softmax regression on TF-IDF features that fits several L2 penalties in shared passes over the data.

MLlib decodes, summarizes, scales and packs the rows again for every fit, and each fit makes its own passes.
Here the counts are packed once for all folds and penalties. IDF and standardization are applied to the weights
instead of the rows, and each pass computes the next gradient for every penalty. The objective, initialization
and optimizer steps match MLlib's, so the models are equal up to floating-point error.

A bucket's weights sum to 0 across classes initially and after every step, so one class is redundant. The
optimizer works in an orthonormal basis of this zero-sum subspace, which leaves its steps unchanged, and tasks
receive weights relative to the reference class 0.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlex.functions import lbfgs, tiles, vectors
from starlex.operators.features import COUNTS
from starlex.runtime import cached

# Pickle by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(tiles)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate size of the L-BFGS state (corrections, iterates and gradients) per stored coefficient and penalty.
BYTES_PER_COEFFICIENT = 240

# Partial sums above this total size are reduced on the executors, one block of rows (slab) per task.
MAX_COLLECTED_NUMBERS = 6_000_000
NUMBERS_PER_SLAB = 500_000

# A row-sparse matrix as (sorted row indices, row values). Omitted rows are 0.
Lines = tuple[np.ndarray, np.ndarray]


class FitResult(NamedTuple):
    """A fitted model: TF-IDF ``weights`` by bucket and class, the ``idf``, and the objective at each iteration.

    ``documents`` holds each bucket's document frequency among the ``n_rows`` training rows.
    """

    idf: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray
    history: list[float]
    documents: np.ndarray
    n_rows: int


@contextmanager
def cached_tiles(
    counts: DataFrame, classes: int, width: int | None = None
) -> Iterator[DataFrame]:
    """Pack rows of ``fold``, ``label`` and sparse ``counts`` into single-fold tiles, preserving the partitioning.

    The tiles are cached until the context exits. Rows with a null fold are dropped. A ``width`` that divides the
    size of the count vectors gives the same tiles as hashing the terms into that many buckets.
    """
    sparse_rows = counts.filter(F.col("fold").isNotNull()).select(
        F.col("fold").cast("int"),
        F.col("label").cast("double"),
        vectors.active_indices(COUNTS).alias("buckets"),
        vectors.values(COUNTS).alias("counts"),
    )
    with cached(
        sparse_rows.mapInArrow(
            lambda batches: tiles.pack_tiles(batches, classes, width), tiles.TILE_SCHEMA
        )
    ) as tiles_df:
        tiles_df.count()
        yield tiles_df


def fit(
    tiles_df: DataFrame,
    width: int,
    classes: int,
    penalties: Sequence[float],
    max_iter: int,
    tolerance: float,
) -> list[FitResult]:
    """Fit the IDF on ``tiles_df``, and one model for each of ``penalties``."""
    # Cache the tiles in the format that tasks consume, to avoid converting them on every pass.
    blobs = tiles_df.select("tile").rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        return _fit(blobs, width, classes, penalties, max_iter, tolerance)
    finally:
        blobs.unpersist()


def _fit(
    blobs: RDD,
    width: int,
    classes: int,
    penalties: Sequence[float],
    max_iter: int,
    tolerance: float,
) -> list[FitResult]:
    stats = _sum_over_partitions(
        blobs,
        lambda partition: tiles.compute_summary_stats(partition, width, classes),
        classes + 3 * width,
    )
    label_counts, (doc_freqs, sums, squared_sums) = stats[:classes], stats[
        classes:
    ].reshape(3, width)
    n_rows = label_counts.sum()
    idf = np.log((n_rows + 1) / (doc_freqs + 1))
    stddevs = idf * np.sqrt(
        np.maximum(squared_sums - sums * sums / n_rows, 0) / max(n_rows - 1, 1)
    )
    # Zero-variance buckets have no gradient and keep weight 0. They share a dummy slot before the intercepts.
    used = np.flatnonzero(stddevs)
    scales = np.append(idf[used] / stddevs[used], [0, 1])
    means = np.append(sums[used] / n_rows, [0, 0])

    def change_basis(matrix: np.ndarray) -> np.ndarray:
        """Map the optimizer's basis to weights relative to class 0. Being symmetric, it also maps gradients back."""
        return matrix + matrix.sum(axis=0) / (np.sqrt(classes) + 1)

    def to_count_weights(point: np.ndarray) -> np.ndarray:
        """Convert a point (per class: standardized-feature weights, then the intercept) to weights on raw counts."""
        weights = change_basis(point.reshape(classes - 1, -1))
        weights *= scales
        weights[:, -1] -= [lbfgs.dot(means, row) for row in weights]
        return weights

    def evaluate_objective(
        points: dict[int, np.ndarray],
    ) -> list[lbfgs.ValueAndGradient]:
        weights = np.stack(
            [to_count_weights(point) for point in points.values()], axis=1
        ).transpose(2, 0, 1)
        totals = _loss_sums(blobs, weights, used, width)
        results = []
        for model_idx, (penalty_idx, point) in enumerate(points.items()):
            gradient = np.divide(totals[:-1, :, model_idx].T, n_rows, order="C")
            penalized = point.copy()
            gradient -= np.outer(gradient[:, -1], means)
            gradient *= scales
            penalized.reshape(classes - 1, -1)[:, -1] = 0
            loss = totals[-1, 0, model_idx] / n_rows + penalties[
                penalty_idx
            ] / 2 * lbfgs.dot(penalized, penalized)
            results.append(
                (
                    loss,
                    change_basis(gradient).ravel() + penalties[penalty_idx] * penalized,
                )
            )
        return results

    def to_fit_result(solution: lbfgs.OptimizationResult) -> FitResult:
        coefficients = np.pad(to_count_weights(solution.point).T, [(0, 0), (1, 0)])
        weights = np.zeros((width, classes))
        coefficients -= coefficients.mean(axis=1, keepdims=True)
        weights[used] = coefficients[:-2] / idf[used, None]
        return FitResult(
            idf, weights, coefficients[-1], solution.history, doc_freqs, int(n_rows)
        )

    log_priors = np.log1p(np.trim_zeros(label_counts, "b"))
    log_priors = np.pad(log_priors - log_priors.mean(), (0, classes - len(log_priors)))
    initial_point = np.zeros((classes - 1, len(scales)))
    initial_point[:, -1] = log_priors[1:] - log_priors[0] / (np.sqrt(classes) + 1)
    if np.count_nonzero(label_counts) == 1:
        # With a single label the objective has no minimum. As in MLlib, that label gets an infinite intercept.
        constant_fit = to_fit_result(
            lbfgs.OptimizationResult(initial_point.ravel(), [0.0])
        )._replace(intercepts=np.where(label_counts, np.inf, 0))
        return [constant_fit] * len(penalties)
    return list(
        map(
            to_fit_result,
            lbfgs.minimize_batch(
                [initial_point.ravel()] * len(penalties),
                evaluate_objective,
                max_iter,
                tolerance,
            ),
        )
    )


def count_correct_predictions(
    tiles_df: DataFrame, fits: Sequence[FitResult]
) -> list[int]:
    """Count the rows packed in ``tiles_df`` that each of ``fits`` classifies correctly."""
    return confusions(tiles_df, fits).trace(axis1=1, axis2=2).tolist()


def confusions(tiles_df: DataFrame, fits: Sequence[FitResult]) -> np.ndarray:
    """Compute the (label, prediction) confusion matrix of each of ``fits`` on ``tiles_df``."""
    blobs = tiles_df.select("tile").rdd
    weights = np.stack(
        [
            np.vstack([model.weights * model.idf[:, None], model.intercepts])
            for model in fits
        ],
        axis=2,
    )
    broadcast_weights = blobs.context.broadcast(weights)
    classes = weights.shape[1]
    try:
        counts = _sum_over_partitions(
            blobs,
            lambda partition: tiles.compute_confusion_matrices(
                partition, broadcast_weights.value
            ),
            len(fits) * classes * classes,
        )
        return counts.astype(int).reshape(-1, classes, classes)
    finally:
        broadcast_weights.destroy()


def _loss_sums(
    blobs: RDD, weights: np.ndarray, used: np.ndarray, width: int
) -> np.ndarray:
    """Sum ``tiles.compute_gradient_and_loss`` over all tiles.

    Only the weights of ``used`` buckets are broadcast, and each task returns only the buckets in its partition.
    """
    num_models = weights.shape[2]
    # All penalties share the same initial point and first trial step, so evaluate identical weights once.
    if all(
        np.array_equal(weights[:, :, 0], weights[:, :, model_idx])
        for model_idx in range(1, num_models)
    ):
        weights = weights[:, :, :1]
    broadcast_weights = blobs.context.broadcast(
        (np.ascontiguousarray(weights), used.astype(np.int32))
    )

    def compute_partial_sums(partition: Iterable[tiles.Tile]) -> Lines:
        used_weights, buckets = broadcast_weights.value
        bucket_to_slot = np.full(width, len(buckets))
        bucket_to_slot[buckets] = np.arange(len(buckets))
        return tiles.compute_gradient_and_loss(partition, used_weights, bucket_to_slot)

    try:
        totals = _total_lines(
            blobs, compute_partial_sums, len(weights) + 1, weights[0].size
        ).reshape(-1, *weights.shape[1:])
    finally:
        broadcast_weights.destroy()
    return np.broadcast_to(totals, (*totals.shape[:2], num_models))


def _sum_over_partitions(
    blobs: RDD, partial: Callable[[Iterable[tiles.Tile]], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``partial`` to each partition and sum the resulting arrays of length ``size``."""

    def compute_sparse_partial(partition: Iterable[tiles.Tile]) -> Lines:
        dense = partial(partition)
        return np.flatnonzero(dense).astype(np.int32), dense[dense != 0, None]

    return _total_lines(blobs, compute_sparse_partial, size, 1).ravel()


def _total_lines(
    blobs: RDD,
    partial: Callable[[Iterable[tiles.Tile]], Lines],
    height: int,
    length: int,
) -> np.ndarray:
    """Apply ``partial`` to each partition and sum the row-sparse results into a ``(height, length)`` matrix."""
    partials = blobs.mapPartitions(
        lambda rows: [partial(tiles.unpack_tile(row.tile) for row in rows)]
    )
    if height * length * blobs.getNumPartitions() <= MAX_COLLECTED_NUMBERS:
        return _sum_partials(partials.collect(), height, length)
    num_blocks = -(-height * length // NUMBERS_PER_SLAB)
    boundaries = np.arange(num_blocks + 1) * height // num_blocks

    def split_into_blocks(part: Lines) -> Iterator[tuple[int, Lines]]:
        row_indices, sums = part
        for block_id, (start, end) in enumerate(
            pairwise(np.searchsorted(row_indices, boundaries))
        ):
            yield block_id, (
                row_indices[start:end] - boundaries[block_id],
                sums[start:end],
            )

    def sum_blocks(blocks: Iterable[tuple[int, Lines]]) -> Iterator[np.ndarray]:
        for block_id, group in groupby(blocks, itemgetter(0)):
            yield _sum_partials(
                map(itemgetter(1), group),
                boundaries[block_id + 1] - boundaries[block_id],
                length,
            )

    block_sums_rdd = (
        partials.flatMap(split_into_blocks)
        .partitionBy(num_blocks, int)
        .mapPartitions(sum_blocks)
    )
    block_sums = block_sums_rdd.collect()
    block_sums_rdd.cleanShuffleDependencies()
    return np.concatenate(block_sums)


def _sum_partials(parts: Iterable[Lines], height: int, length: int) -> np.ndarray:
    total = np.zeros((height, length))
    for row_indices, sums in parts:
        total[row_indices] = total.take(row_indices, axis=0) + sums
    return total
