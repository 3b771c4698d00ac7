"""Pack labels and term counts into tiles of a few thousand rows, so tasks can batch their matrix multiplications."""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

TILE_SCHEMA = "fold int, tile binary"

# Flush a tile once its number of rows plus stored counts reaches this threshold.
TILE_CELLS = 250_000

# A bucket used by more than this fraction of a tile's rows is cheaper to multiply as a dense column.
DENSE_SHARE = 0.06

# Limit on the elements gathered per matrix product, so that they fit in the per-core CPU cache.
GATHERED_NUMBERS = 50_000

# Largest margin for which exponentials can be summed without overflow.
MAX_PLAIN_MARGIN = 500


class BandedMatrix(NamedTuple):
    """A sparse matrix whose non-empty rows (``lines``) are padded to a few lengths and grouped into bands by length."""

    lines: np.ndarray
    shapes: list[tuple[int, int]]
    positions: np.ndarray
    counts: np.ndarray


class Tile(NamedTuple):
    """A block of rows: labels, ``dense`` counts for the ``common`` buckets, and sparse counts by row and by bucket."""

    labels: np.ndarray
    common: np.ndarray
    dense: np.ndarray
    by_row: BandedMatrix
    by_bucket: BandedMatrix


def pack_tiles(
    batches: Iterable[pa.RecordBatch], classes: int, num_features: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Pack ``(fold, label, buckets, counts)`` rows into ``TILE_SCHEMA`` rows, with buckets modulo ``num_features``."""
    buffers = defaultdict(list)
    buffer_sizes = defaultdict(int)
    for batch in batches:
        folds = batch["fold"].to_numpy()
        for fold in np.unique(folds).tolist():
            fold_batch = batch.filter(pa.array(folds == fold))
            buffers[fold].append(fold_batch)
            buffer_sizes[fold] += len(fold_batch) + len(fold_batch["buckets"].flatten())
            if buffer_sizes[fold] >= TILE_CELLS:
                buffer_sizes[fold] = 0
                yield _pack_tile(fold, buffers.pop(fold), classes, num_features)
    for fold, remaining in buffers.items():
        yield _pack_tile(fold, remaining, classes, num_features)


def unpack_tile(blob: bytes) -> Tile:
    labels, common, dense, by_row, by_bucket = pickle.loads(blob)
    return Tile(
        labels.astype(np.intp),
        common,
        dense,
        BandedMatrix(*by_row),
        BandedMatrix(*by_bucket),
    )


def compute_summary_stats(
    tiles: Iterable[Tile], num_features: int, classes: int
) -> np.ndarray:
    """Return one flat array of rows per class, then per-bucket document frequencies, count sums and sums of squares."""
    class_counts = np.zeros(classes)
    moments = np.zeros((3, num_features))
    for tile in tiles:
        class_counts += np.bincount(tile.labels, minlength=classes)
        counts = tile.by_row.counts.astype(np.float64)
        dense = tile.dense.astype(np.float64)
        for moment, transform in zip(
            moments, (np.sign, np.positive, np.square), strict=True
        ):
            moment += np.bincount(
                tile.by_row.positions, transform(counts), num_features
            )
            moment[tile.common] += transform(dense).sum(axis=0)
    return np.concatenate([class_counts, moments.ravel()])


def compute_gradient_and_loss(
    tiles: Iterable[Tile], weights: np.ndarray, index_map: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the gradient and total log loss of several softmax models, as active feature indices and their sums.

    ``weights`` is indexed by feature, class and model, and ``index_map`` maps each bucket to its feature index.
    Class 0 is the reference class: its margin is 0 and it is omitted. The last feature holds the intercepts.
    The sums have one extra row, whose leading entries are the per-model losses.
    """
    flat_weights = weights.reshape(len(weights), -1)
    sums = np.zeros((len(weights) + 1, flat_weights.shape[1]))
    is_active = np.zeros(len(weights) + 1, bool)
    for tile in tiles:
        dense_indices = index_map[tile.common]
        sparse_indices = index_map[tile.by_bucket.lines]
        residuals = _compute_sparse_margins(tile, flat_weights, index_map)
        dense_weights = flat_weights[dense_indices]
        gradient = np.zeros_like(dense_weights)
        for rows, dense in _iter_dense_chunks(tile, flat_weights.shape[1]):
            chunk = residuals[rows]
            chunk += dense @ dense_weights
            sums[-1, : weights.shape[2]] += _compute_residuals_in_place(
                chunk, tile.labels[rows], weights.shape[2]
            )
            gradient += dense.T @ chunk
        sums[dense_indices] += gradient
        sums[-2] += np.ones(len(residuals)) @ residuals
        for bucket_slice, product in _iter_sparse_products(
            tile.by_bucket, tile.by_bucket.positions, residuals
        ):
            product += sums.take(sparse_indices[bucket_slice], axis=0)
            sums[sparse_indices[bucket_slice]] = product
        is_active[dense_indices] = is_active[sparse_indices] = True
    is_active[-2:] = True
    return np.flatnonzero(is_active), sums.compress(is_active, axis=0)


def compute_confusion_matrices(
    tiles: Iterable[Tile], weights: np.ndarray
) -> np.ndarray:
    """Count rows by model, label and predicted class.

    ``weights`` is indexed by bucket, class and model, with the intercepts in an extra last bucket.
    """
    _, classes, models = weights.shape
    confusion = np.zeros(models * classes * classes)
    flat_weights = weights.reshape(len(weights), -1)
    for tile in tiles:
        margins = _compute_sparse_margins(tile, flat_weights, np.arange(len(weights)))
        margins += tile.dense.astype(np.float64) @ flat_weights[tile.common]
        predictions = margins.reshape(-1, classes, models).argmax(axis=1)
        flat_indices = (
            np.arange(models) * classes + tile.labels[:, None]
        ) * classes + predictions
        confusion += np.bincount(flat_indices.ravel(), minlength=len(confusion))
    return confusion


def _iter_dense_chunks(tile: Tile, columns: int) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the dense counts in row chunks small enough to fit in the CPU cache along with their margins."""
    chunk_size = max(1, GATHERED_NUMBERS // (len(tile.common) + columns))
    for start in range(0, len(tile.labels), chunk_size):
        yield slice(start, start + chunk_size), tile.dense[
            start : start + chunk_size
        ].astype(np.float64)


def _compute_sparse_margins(
    tile: Tile, weights: np.ndarray, index_map: np.ndarray
) -> np.ndarray:
    """Compute margins excluding the dense buckets. Rows are in band order, and those with no sparse entries come last."""
    margins = np.empty((len(tile.labels), weights.shape[1]))
    for rows, product in _iter_sparse_products(
        tile.by_row, index_map.take(tile.by_row.positions), weights
    ):
        np.add(product, weights[-1], out=margins[rows])
    margins[len(tile.by_row.lines) :] = weights[-1]
    return margins


def _compute_residuals_in_place(
    margins: np.ndarray, labels: np.ndarray, models: int
) -> np.ndarray:
    """Overwrite ``margins`` with softmax probabilities minus one-hot labels, and return each model's total log loss."""
    probs = np.zeros((margins.shape[1] // models + 1, models, len(labels)))
    rows = np.arange(len(labels))
    non_reference = probs[1:].reshape(-1, len(labels))
    non_reference[:] = margins.T
    if not non_reference.max() <= MAX_PLAIN_MARGIN:
        probs -= probs.max(axis=0)
    np.exp(probs, out=probs)
    probs *= 1 / probs.sum(axis=0)
    label_indices = (
        labels * probs[0].size + rows + np.arange(models)[:, None] * len(labels)
    )
    label_probs = probs.take(label_indices)
    probs.ravel()[label_indices] = label_probs - 1
    margins[:] = non_reference.T
    with np.errstate(divide="ignore"):
        return -np.log(label_probs).sum(axis=1)


def _iter_sparse_products(
    matrix: BandedMatrix, indices: np.ndarray, dense: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the product of ``matrix`` and ``dense`` in row chunks. ``indices`` maps each stored entry to a ``dense`` row."""
    indices = indices.astype(np.intp, copy=False)
    counts = matrix.counts.astype(np.float64)
    row = 0
    offset = 0
    for band_rows, row_length in matrix.shapes:
        max_rows = max(1, GATHERED_NUMBERS // (row_length * dense.shape[1]))
        for start in range(0, band_rows, max_rows):
            num_rows = min(max_rows, band_rows - start)
            entries = slice(offset, offset + num_rows * row_length)
            gathered = dense.take(indices[entries], axis=0, mode="clip").reshape(
                num_rows, row_length, -1
            )
            multiply = np.matmul if row_length > 1 else np.multiply
            yield slice(row, row + num_rows), multiply(
                counts[entries].reshape(num_rows, 1, row_length), gathered
            )[:, 0]
            row, offset = row + num_rows, entries.stop


def _pack_tile(
    fold: int, batches: list[pa.RecordBatch], classes: int, num_features: int | None
) -> pa.RecordBatch:
    table = pa.Table.from_batches(batches)
    labels = table["label"].to_numpy()
    bucket_lists = table["buckets"].combine_chunks()
    if not np.isin(labels, np.arange(classes)).all():
        raise ValueError(f"Labels must be whole numbers from 0 to {classes - 1}.")
    sizes = bucket_lists.value_lengths().to_numpy()
    buckets = bucket_lists.flatten().to_numpy()
    rows = np.repeat(np.arange(len(labels)), sizes)
    counts = table["counts"].combine_chunks().flatten().to_numpy()
    if num_features and buckets.max(initial=0) >= num_features:
        flat_indices, inverse = np.unique(
            rows * num_features + buckets % num_features, return_inverse=True
        )
        (rows, buckets), counts = np.divmod(flat_indices, num_features), np.bincount(
            inverse, counts
        )
    is_common = np.bincount(buckets) > DENSE_SHARE * len(labels)
    counts = _downcast(counts)
    dense_mask = is_common[buckets]
    dense = np.zeros((len(labels), is_common.sum()), counts.dtype)
    dense[rows[dense_mask], (np.cumsum(is_common) - 1)[buckets[dense_mask]]] = counts[
        dense_mask
    ]
    rows = rows[~dense_mask]
    buckets = buckets[~dense_mask]
    counts = counts[~dense_mask]
    by_row = _build_banded_matrix(rows, buckets, counts)
    row_order = np.concatenate(
        [by_row.lines, np.flatnonzero(np.bincount(rows, minlength=len(labels)) == 0)]
    )
    bucket_order = np.argsort(_downcast(buckets), kind="stable")
    by_bucket = _build_banded_matrix(
        buckets[bucket_order],
        np.argsort(row_order)[rows[bucket_order]],
        counts[bucket_order],
    )
    fields = (
        _downcast(labels[row_order]),
        np.flatnonzero(is_common),
        dense[row_order],
        tuple(by_row),
        tuple(by_bucket),
    )
    blob = pickle.dumps(fields, pickle.HIGHEST_PROTOCOL)
    return pa.record_batch(
        {"fold": pa.array([fold], pa.int32()), "tile": pa.array([blob], pa.binary())}
    )


def _build_banded_matrix(
    rows: np.ndarray, cols: np.ndarray, counts: np.ndarray
) -> BandedMatrix:
    """Build a matrix from COO entries sorted by row. Padding adds less than 25% to each row."""
    row_starts = np.flatnonzero(np.diff(rows, prepend=-1))
    sizes = np.diff(row_starts, append=len(rows))
    alignments = 2 ** np.maximum(np.log2(sizes).astype(np.int64) - 2, 0)
    padded_sizes = -(-sizes // alignments) * alignments
    order = np.argsort(padded_sizes, kind="stable")
    padded_starts = np.empty_like(padded_sizes)
    padded_starts[order] = np.cumsum(padded_sizes[order]) - padded_sizes[order]
    target_indices = np.repeat(padded_starts - row_starts, sizes) + np.arange(len(rows))

    def pad(values: np.ndarray) -> np.ndarray:
        padded = np.zeros(padded_sizes.sum(), values.dtype)
        padded[target_indices] = values
        return padded

    row_lengths, row_counts = np.unique(padded_sizes, return_counts=True)
    shapes = list(zip(row_counts.tolist(), row_lengths.tolist(), strict=True))
    return BandedMatrix(
        _downcast(rows[row_starts[order]]),
        shapes,
        pad(_downcast(cols)),
        pad(_downcast(counts)),
    )


def _downcast(int_values: np.ndarray) -> np.ndarray:
    return int_values.astype(np.min_scalar_type(int(int_values.max(initial=0))))
