import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starlex.llm import vector_codes
from starlex.llm.vector_codes import (
    QuantizationSettings,
    compress_vectors,
    decode_vectors,
    encode_vectors,
    find_nearest_centroids,
)
from starlex.runtime import create_small_df
from tests.llm.corpus import sort_rows

SCHEMA = "vec_id long, embedding array<double>, grid string, code string, `a.b` string"
POINTS = st.lists(
    st.tuples(st.integers(-4, 4), st.integers(-4, 4)), min_size=1, max_size=12
)


def create_vectors_df(spark, rows):
    return create_small_df(
        spark, [(*row, "grid", "code", "a.b") for row in rows], SCHEMA
    ).repartition(3)


def reference_nearest_centroid(subvector, centroids):
    distances = [
        sum((a - b) ** 2 for a, b in zip(subvector, centroid, strict=True))
        for centroid in centroids
    ]
    return min(distances), distances.index(min(distances))


def reference_product_quantization(rows, options):
    """Run naive k-means per subspace. Return ``(vec_id, code, error)`` for each valid vector, and the codebooks."""
    valid_rows = [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    quantized_rows = [
        (vec_id, [math.floor(options.scale * x) for x in vector])
        for vec_id, vector in valid_rows
    ]
    quantized_rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    subvector_dim = -(
        -max(len(quantized) for _, quantized in quantized_rows) // options.parts
    )
    codebooks, assignments = [], []
    for start in range(0, subvector_dim * options.parts, subvector_dim):
        subvectors = [
            (quantized + [0] * subvector_dim * options.parts)[
                start : start + subvector_dim
            ]
            for _, quantized in quantized_rows
        ]
        centroids = subvectors[: options.entries]
        for _ in range(options.rounds):
            clusters = [[] for _ in centroids]
            for subvector in subvectors:
                clusters[reference_nearest_centroid(subvector, centroids)[1]].append(
                    subvector
                )
            means = (
                [sum(column) // len(cluster) for column in zip(*cluster, strict=True)]
                for cluster in clusters
            )
            centroids = [
                mean or centroid
                for mean, centroid in zip(means, centroids, strict=True)
            ]
        codebooks.append(centroids)
        assignments.append(
            [
                reference_nearest_centroid(subvector, centroids)
                for subvector in subvectors
            ]
        )
    per_vector = (
        list(zip(*nearest, strict=True)) for nearest in zip(*assignments, strict=True)
    )
    codes = [
        (vec_id, bytes(code), sum(errors))
        for (vec_id, _), (errors, code) in zip(quantized_rows, per_vector, strict=True)
    ]
    return codes, codebooks


@settings(max_examples=300, deadline=None)
@given(POINTS, POINTS, st.randoms())
def test_nearest_centroid_is_exact_for_any_initial_assignment(points, centroids, rng):
    assignments = np.array([rng.randrange(len(centroids)) for _ in points])
    nearest, distances = find_nearest_centroids(
        np.array(points), np.array(centroids), assignments
    )
    assert list(zip(distances, nearest, strict=True)) == [
        reference_nearest_centroid(point, centroids) for point in points
    ]


def test_ball_kmeans_pruning_skips_most_distance_computations(monkeypatch):
    rng = np.random.default_rng(0)
    centroids = rng.integers(-200, 200, (64, 4))
    assignments = rng.integers(64, size=5000)
    distance_counts = []
    original_squared = vector_codes._squared
    monkeypatch.setattr(
        vector_codes,
        "_squared",
        lambda rows: distance_counts.append(rows.size // 4) or original_squared(rows),
    )
    find_nearest_centroids(
        centroids[assignments] + rng.integers(-30, 30, (5000, 4)),
        centroids,
        assignments,
    )
    assert sum(distance_counts) < 0.05 * 64 * 5000


@pytest.mark.parametrize(
    "options",
    [
        QuantizationSettings(),
        QuantizationSettings(parts=5, entries=7, rounds=3, scale=4),
    ],
)
def test_codes_match_reference_kmeans(spark, options):
    rng = np.random.default_rng(1)
    rows = [
        (int(vec_id), rng.normal(0, 0.3, 32).tolist())
        for vec_id in rng.permutation(150)
    ]
    rows += [
        (-1, None),
        (-2, [0.5, None]),
        (-3, [math.nan] * 32),
        (-4, [-math.inf] * 32),
        (-5, []),
        (-6, [-0.001]),
    ]
    rows += [(None, rows[0][1]), (3, rows[1][1]), *[rows[2]] * 70]
    compressed = compress_vectors(create_vectors_df(spark, rows), options)
    expected, codebooks = reference_product_quantization(rows, options)
    assert compressed.codebooks.tolist() == codebooks
    assert sort_rows(compressed.codes.collect()) == sort_rows(
        (vec_id, "grid", "a.b", code, error) for vec_id, code, error in expected
    )
    reencoded_df = encode_vectors(
        create_vectors_df(spark, rows), compressed.codebooks, options.scale
    )
    assert sort_rows(reencoded_df.collect()) == sort_rows(compressed.codes.collect())


def test_round_trip_is_within_half_a_quantization_step_with_fewer_vectors_than_centroids(
    spark,
):
    originals = np.random.default_rng(2).normal(size=(9, 16))
    compressed = compress_vectors(
        create_vectors_df(spark, enumerate(originals.tolist()))
    )
    decoded = (
        decode_vectors(compressed.codes, compressed.codebooks)
        .orderBy("vec_id")
        .collect()
    )
    assert compressed.codebooks.shape == (16, 9, 1) and {
        row.error for row in decoded
    } == {0}
    assert (
        np.abs([row.embedding for row in decoded] - originals).max() <= 0.5 / 256 + 1e-6
    )


def test_handles_empty_input_and_rejects_overflowing_components(spark):
    for rows in ([], [(1, None)]):
        compressed = compress_vectors(create_vectors_df(spark, rows))
        assert (compressed.codes.count(), compressed.codebooks.size) == (0, 0)
    with pytest.raises(ValueError, match="smaller scale"):
        compress_vectors(create_vectors_df(spark, [(1, [1e30] * 16)]))
