"""Check temperature scaling against a dense grid search in NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlex.operators import scoring
from starlex.operators.calibration import Calibration, fit_temperatures
from starlex.plans.corpus import load_rated_archive
from starlex.plans.scoring import calibrate_confidence_job
from starlex.sources.stored_models import load_model
from tests import brute_force
from tests.comparing import rows_of
from tests.samples import make_df


def log_loss(rows, temperature):
    margins = np.array([row.margins for row in rows]) / temperature
    return np.mean(
        np.logaddexp.reduce(margins, axis=1)
        - margins[range(len(rows)), [row.label for row in rows]]
    )


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_saved_temperature_minimizes_training_loss(spark, request, tmp_path, tables):
    input_dir = request.getfixturevalue(tables)
    calibration = Calibration(spark, str(tmp_path))
    actual = {
        row[:2]: row[2:]
        for row in calibrate_confidence_job(spark, input_dir, str(tmp_path)).collect()
    }
    for model_name, temperature, *metrics in calibration.report().collect():
        rows = calibration.score(
            load_rated_archive(spark, input_dir),
            load_model(spark, input_dir, model_name),
        ).collect()
        train_rows = [row for row in rows if brute_force.is_training(row.review_id)]
        test_rows = [row for row in rows if not brute_force.is_training(row.review_id)]
        candidates = [
            *np.geomspace(0.01, 100, 30),
            *np.clip(temperature * np.linspace(0.99, 1.01, 20), 0.01, 100),
        ]
        assert (
            log_loss(train_rows, temperature)
            <= min(log_loss(train_rows, candidate) for candidate in candidates) + 1e-6
        )
        assert metrics == pytest.approx(
            [len(test_rows), log_loss(test_rows, 1), log_loss(test_rows, temperature)]
        )
        for row in test_rows:
            assert row.confidence == pytest.approx(
                brute_force.softmax(np.array([row.margins]) / temperature).max()
            )
            expected = (
                row.label,
                row.prediction,
                row.probability,
                temperature,
                row.confidence,
            )
            assert actual.pop((model_name, row.review_id)) == pytest.approx(expected)
    assert not actual


def test_temperature_reaches_bound_when_model_is_always_right_or_wrong(spark):
    rows = [
        ("right", [0.0, 0.01], 0.01, 0.01),
        ("wrong", [0.0, 5.0], 5.0, 0.0),
        ("no class", [0.0, 1.0], 1.0, None),
    ]
    margins_df = make_df(
        spark,
        rows,
        "model_name string, margins array<double>, margin double, label_margin double",
    )
    assert fit_temperatures(margins_df, [row[0] for row in rows], 2) == {
        "right": 0.01,
        "wrong": 100.0,
        "no class": 1.0,
    }


def test_calibration_is_noop_without_training_rows(spark, odd_dir, empty_dir, tmp_path):
    model = load_model(spark, odd_dir, "stars_wide")
    calibration = Calibration(spark, str(tmp_path))
    holdout_df = load_rated_archive(spark, odd_dir).withColumn("split", F.lit("test"))
    with pytest.raises(KeyError, match="no temperature"):
        calibration.score(holdout_df, model)
    actual_df = calibration.fit(holdout_df, [model]).select(
        "review_id", "temperature", "confidence"
    )
    assert rows_of(actual_df) == rows_of(
        scoring.score(holdout_df, model).select("review_id", F.lit(1.0), "probability")
    )
    assert calibrate_confidence_job(spark, empty_dir).count() == 0
