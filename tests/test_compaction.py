"""Tests for feature compaction, which drops unused hash buckets during hyperparameter search."""

from dataclasses import replace

import pytest
from pyspark import StorageLevel
from pyspark.ml.linalg import SparseVector

from starlex.operators import compaction, tuning
from starlex.operators.compaction import compact_features, used_buckets
from starlex.operators.features import COUNTS, with_term_counts
from starlex.operators.training import ELASTIC_NET, RIDGE, fit_counts
from starlex.runtime import cached


def test_only_columns_with_mostly_unused_buckets_are_compacted(spark):
    empty_vector = SparseVector(9, {})
    input_rows = [
        (
            1,
            SparseVector(50, {7: 2.0, 49: 1.0}),
            SparseVector(3, {0: 1.0, 2: 2.0}),
            empty_vector,
        ),
        (2, SparseVector(50, {}), SparseVector(3, {}), empty_vector),
        (
            3,
            SparseVector(50, {3: 4.0, 7: 1.0}),
            SparseVector(3, {2: 5.0}),
            empty_vector,
        ),
    ]
    df = spark.createDataFrame(input_rows, ["id", "wide", "full", "blank"])
    widths = {"wide": 50, "full": 3, "blank": 9}
    assert used_buckets(df, list(widths)) == {"wide": [3, 7, 49], "full": [0, 2]}
    with compact_features(df, widths) as compacted_df:
        actual = compacted_df.orderBy("id").collect()
    assert (
        compacted_df.columns == df.columns
        and compacted_df.storageLevel == StorageLevel.NONE
    )
    assert [row.wide.toArray().tolist() for row in actual] == [
        [0, 2, 1],
        [0, 0, 0],
        [4, 1, 0],
    ]
    assert [row[2:] for row in actual] == [row[2:] for row in input_rows]
    with compact_features(df.limit(0), widths) as empty_df:
        assert empty_df.isEmpty()


@pytest.mark.parametrize("base", [RIDGE, ELASTIC_NET], ids=["ridge", "elastic net"])
def test_compaction_preserves_fitted_weights(learnable, base):
    settings = replace(base, num_features=4096)
    counts_df = with_term_counts(learnable, settings.num_features).select(
        "label", COUNTS
    )
    with cached(counts_df) as full_df, compact_features(
        full_df, {COUNTS: settings.num_features}
    ) as compacted_df:
        buckets = used_buckets(full_df, [COUNTS])[COUNTS]
        expected, actual = (
            fit_counts(df, settings).stages[-1] for df in (full_df, compacted_df)
        )
    assert actual.numFeatures == len(buckets) < expected.numFeatures
    expected_weights = expected.coefficientMatrix.toArray()[:, buckets]
    assert actual.coefficientMatrix.toArray() == pytest.approx(
        expected_weights, abs=1e-8
    )
    assert actual.interceptVector.toArray() == pytest.approx(
        expected.interceptVector.toArray(), abs=1e-8
    )


def test_compaction_preserves_cross_validation_results(learnable, monkeypatch):
    grid = tuning.Grid(widths=(16, 4096), penalties=(0.01,), folds=2)
    compacted_trials = tuning.cross_validate(learnable, grid)
    monkeypatch.setattr(compaction, "MAX_USED_SHARE", 0)
    assert tuning.cross_validate(learnable, grid) == compacted_trials
