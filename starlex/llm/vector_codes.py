"""Compress vectors to a few bytes each using product quantisation, with codebooks trained by ball k-means.

Components are quantised to an integer grid, so all sums and distances are exact and the result does not depend
on partitioning or row order. Each subvector is replaced by the index of the nearest centroid in its codebook.

Assignment follows Xia et al., "Ball k-Means: Fast Adaptive Clustering With No Bounds" (TPAMI 2020). A centroid
and its assigned points form a ball, whose neighbours are the centroids within twice its radius. A point less
than halfway to the first neighbour lies in the stable area and needs no comparisons, and a point in the annulus
beyond halfway to the k-th neighbour is compared with only the first k. The nearest centroid is still exact.

Vectors are never shuffled. Each iteration writes their codes to shared storage and shuffles only codebook sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlex.llm.arrays import pack_binary, unpack_binary
from starlex.llm.frames import quoted_col, with_struct_fields
from starlex.runtime import stored

_RESULTS = ("code", "error")
_SUMS = "cell long, total long, members long"


@dataclass(frozen=True)
class QuantizationSettings:
    """Quantise ``x`` to ``floor(scale * x)`` and use ``parts`` subvectors with up to ``entries`` centroids each."""

    parts: int = 16
    entries: int = 64
    rounds: int = 2
    scale: int = 256

    def __post_init__(self):
        if self.parts < 1 or not 0 < self.entries <= 256:
            raise ValueError(
                "A code has at least one part, and a part's byte tells from 1 to 256 entries apart."
            )


@dataclass(frozen=True)
class CompressedVectors:
    """The materialised ``codes`` DataFrame, and ``codebooks`` of grid values with shape (parts, entries, width)."""

    codes: DataFrame
    codebooks: np.ndarray


def compress_vectors(
    df: DataFrame,
    settings: QuantizationSettings = QuantizationSettings(),
    key: str = "vec_id",
    vector: str = "embedding",
) -> CompressedVectors:
    """Train codebooks on all vectors, and replace each vector with its ``code`` and squared quantisation ``error``.

    Codebooks are initialised from the vectors with the smallest keys, with null keys last and ties broken by
    vector value. Each iteration updates a centroid to the floored mean of its assigned subvectors; centroids of
    empty clusters are unchanged. Distance ties go to the lowest centroid index.

    Vectors that are null or contain a null, NaN or infinity are dropped. The rest, including empty ones, are
    zero-padded to the maximum length, rounded up to a multiple of ``parts``. Components large enough to overflow
    a 64-bit error raise ValueError. Duplicate rows are kept and each counts in training, and empty input gives
    empty codebooks. Other columns pass through unless their names collide with an output column.
    """
    state_df = stored(_quantize_to_grid(df, settings.scale, vector), "grid-vectors")
    sort_keys = F.col("rest")[key].asc_nulls_last(), "grid"
    seeds = (
        state_df.orderBy(*sort_keys)
        .limit(settings.entries)
        .select("grid")
        .toArrow()["grid"]
        .combine_chunks()
    )
    width = max(1, -(-_get_validated_dimension(state_df) // settings.parts))
    codebooks = _split_subvectors(seeds, settings.parts, width)
    for _ in range(settings.rounds):
        state_df = stored(_assign_codes(state_df, codebooks), "vector-codes")
        codebooks = _update_centroids(state_df, codebooks)
    return CompressedVectors(
        stored(_restore_columns(_assign_codes(state_df, codebooks)), "vector-codes"),
        codebooks,
    )


def encode_vectors(
    df: DataFrame,
    codebooks: np.ndarray,
    scale: int = QuantizationSettings.scale,
    vector: str = "embedding",
) -> DataFrame:
    """Encode new vectors with trained codebooks, as in ``compress_vectors``. Raise ValueError if any is too long."""
    state_df, (parts, entries, width) = (
        _quantize_to_grid(df, scale, vector),
        codebooks.shape,
    )
    if not entries or _get_validated_dimension(state_df) > parts * width:
        raise ValueError(
            f"These codebooks have {entries} entries for vectors of up to {parts * width} components."
        )
    return _restore_columns(_assign_codes(state_df, codebooks))


def decode_vectors(
    codes: DataFrame,
    codebooks: np.ndarray,
    scale: int = QuantizationSettings.scale,
    vector: str = "embedding",
) -> DataFrame:
    """Add the ``vector`` reconstructed from each ``code``, dequantising components to their grid cell midpoints."""
    parts, _, width = codebooks.shape

    def decode(packed_codes: pa.Array) -> pa.Array:
        grid_values = codebooks[
            np.arange(parts), unpack_binary(packed_codes)[0].reshape(-1, parts)
        ]
        bounds = np.arange(len(packed_codes) + 1, dtype=np.int32) * (parts * width)
        return pa.ListArray.from_arrays(
            bounds, ((grid_values.ravel() + 0.5) / scale).astype(np.float32)
        )

    return codes.withColumn(vector, F.arrow_udf(decode, "array<float>")("code"))


def find_nearest_centroids(
    points: np.ndarray, entries: np.ndarray, balls: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid in ``entries`` and squared distance, given prior assignments in ``balls``.

    Radii are computed from the given points only. This is sufficient for them and never exceeds the full radius.
    """
    nearest = balls.copy()
    distances = _squared(points - entries[balls])
    centroid_distances = _squared(entries[:, None] - entries)
    np.fill_diagonal(centroid_distances, -1)
    neighbour_order = np.argsort(centroid_distances, axis=1, kind="stable")[:, 1:]
    # By the triangle inequality, a centroid can only be as close or closer if it is at most twice as far from the
    # ball's centre as the point is.
    search_bounds = 4 * distances
    squared_diameters = np.full(len(entries), -1)
    np.maximum.at(squared_diameters, balls, search_bounds)
    neighbour_distances = np.take_along_axis(
        centroid_distances, neighbour_order, axis=1
    )
    neighbour_counts = (neighbour_distances <= squared_diameters[:, None]).sum(axis=1)

    active = np.flatnonzero(neighbour_counts[balls])
    for rank in range(neighbour_counts.max()):
        active = active[
            neighbour_distances[balls[active], rank] <= search_bounds[active]
        ]
        candidates = neighbour_order[balls[active], rank]
        candidate_distances = _squared(points[active] - entries[candidates])
        is_better = candidate_distances < distances[active] + (
            candidates < nearest[active]
        )
        nearest[active[is_better]], distances[active[is_better]] = (
            candidates[is_better],
            candidate_distances[is_better],
        )
    return nearest, distances


def _initial_assignments(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Assign initial centroids using approximate float32 distances. A poor choice affects speed but not the result."""
    centroids = entries.astype(np.float32)
    return (_squared(centroids) / 2 - points.astype(np.float32) @ centroids.T).argmin(
        axis=1
    )


def _squared(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", differences, differences)


def _quantize_to_grid(df: DataFrame, scale: int, vector: str) -> DataFrame:
    """Quantise valid vectors to integers in ``grid``, add a null ``code`` and pack the other columns into ``rest``."""
    values = quoted_col(vector).cast("array<double>")
    return df.filter(
        F.forall(values, lambda value: F.abs(value) < float("inf"))
    ).select(
        F.transform(values, lambda value: F.floor(value * scale)).alias("grid"),
        F.struct(*(quoted_col(name) for name in df.columns if name != vector)).alias(
            "rest"
        ),
        F.lit(None).cast("binary").alias("code"),
    )


def _restore_columns(state_df: DataFrame) -> DataFrame:
    passthrough_columns = (
        name
        for name in state_df.schema["rest"].dataType.names
        if name.lower() not in _RESULTS
    )
    return state_df.select(
        *(F.col("rest")[name].alias(name) for name in passthrough_columns), *_RESULTS
    )


def _get_validated_dimension(state_df: DataFrame) -> int:
    """Return the maximum vector length, after checking that four times any squared distance fits in an int64."""
    stats = state_df.agg(
        F.max(F.size("grid")), F.min(F.array_min("grid")), F.max(F.array_max("grid"))
    ).first()
    dimension, min_value, max_value = (value or 0 for value in stats)
    if 4 * dimension * (max(max_value, 0) - min(min_value, 0)) ** 2 >= 2**63:
        raise ValueError(
            f"Grid values from {min_value} to {max_value} are too far apart; choose a smaller scale."
        )
    return dimension


def _split_subvectors(vectors: pa.Array, parts: int, width: int) -> np.ndarray:
    """Zero-pad the vectors and split them into an array of shape (parts, len(vectors), width)."""
    lengths = np.asarray(pc.list_value_length(vectors))
    padded = np.zeros((len(vectors), parts * width), np.int64)
    padded[np.arange(parts * width) < lengths[:, None]] = np.asarray(vectors.flatten())
    return np.ascontiguousarray(padded.reshape(-1, parts, width).transpose(1, 0, 2))


def _assign_codes(state_df: DataFrame, codebooks: np.ndarray) -> DataFrame:
    parts, _, width = codebooks.shape

    def assign(vectors: pa.Array, codes: pa.Array) -> pa.Array:
        subvectors = _split_subvectors(vectors, parts, width)
        previous_codes = unpack_binary(codes)[0].reshape(-1, parts).T.astype(np.int64)
        assignments = (
            map(_initial_assignments, subvectors, codebooks)
            if codes.null_count
            else previous_codes
        )
        nearest, distances = zip(
            *map(find_nearest_centroids, subvectors, codebooks, assignments),
            strict=True,
        )
        packed_codes = pack_binary(
            np.column_stack(nearest).astype(np.uint8).ravel(),
            np.arange(len(vectors) + 1) * parts,
        )
        return pa.StructArray.from_arrays(
            [packed_codes, np.sum(distances, axis=0)], list(_RESULTS)
        )

    return with_struct_fields(
        state_df, F.arrow_udf(assign, "code binary, error long")("grid", "code")
    )


def _update_centroids(state_df: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    parts, entries, width = codebooks.shape

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros((2, codebooks.size), np.int64)
        for batch in batches:
            centroid_ids = (
                unpack_binary(batch["code"])[0].reshape(-1, parts).T
                + np.arange(parts)[:, None] * entries
            )
            flat_indices = (centroid_ids[:, :, None] * width + np.arange(width)).ravel()
            np.add.at(
                totals,
                flat_indices,
                _split_subvectors(batch["grid"], parts, width).ravel(),
            )
            counts += np.bincount(flat_indices, minlength=len(counts))
        non_empty = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "cell": non_empty,
                "total": totals[non_empty],
                "members": counts[non_empty],
            }
        )

    partial_sums_df = state_df.select("grid", "code").mapInArrow(sum_partition, _SUMS)
    sums = partial_sums_df.groupBy("cell").sum("total", "members").toArrow()
    flat_indices, totals, counts = (column.to_numpy() for column in sums.columns)
    updated_codebooks = codebooks.copy()
    updated_codebooks.flat[flat_indices] = totals // counts
    return updated_codebooks
