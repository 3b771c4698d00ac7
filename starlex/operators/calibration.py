"""Calibrate model confidence with temperature scaling (Guo et al., ICML 2017).

All margins are divided by a single temperature, so predictions do not change. The log loss is convex in the inverse
temperature, so its gradient at a few points brackets the optimum. Each pass over the stored margins narrows the
brackets of all models at once, and the review text is read only to compute those margins.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlex.functions.splits import TEST, TRAIN
from starlex.operators import scoring
from starlex.operators.sampling import DEFAULT_KEY
from starlex.runtime import create_small_df, stored
from starlex.sources.storage import SnapshotTable
from starlex.sources.stored_models import StoredModel

log = logging.getLogger(__name__)

TEMPERATURE_BOUNDS = (0.01, 100.0)

# The search stops once the mean log loss is guaranteed to be within this tolerance of the minimum.
TOLERANCE = 1e-6

_POINTS_PER_PASS = 17
_CALIBRATION_SCHEMA = "model_name string, temperature double, test_rows bigint, log_loss_before double, log_loss_after double"


class Calibration:
    """Fitted temperatures for stored models, persisted in ``folder`` for later scoring."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._record = SnapshotTable(spark, folder, _CALIBRATION_SCHEMA)

    def fit(
        self, rated_df: DataFrame, models: Sequence[StoredModel], key: str = DEFAULT_KEY
    ) -> DataFrame:
        """Fit and save each model's temperature on the training ``split``, defaulting to 1 if it has no rows.

        Returns each model's test rows with ``raw_confidence``, ``temperature`` and the calibrated ``confidence``.
        """
        margins_df = scoring.compute_margins_by_model(
            rated_df, models, [key, "label", "split"]
        )
        margins_df = stored(
            margins_df.withColumn("margin", F.array_max("margins")),
            "margins",
            ["split"],
        )
        num_classes = max(len(model.classes) for model in models)
        temperatures = fit_temperatures(
            margins_df.filter(F.col("split") == TRAIN),
            [model.name for model in models],
            num_classes,
        )
        test_df = margins_df.filter(F.col("split") == TEST).withColumn(
            "temperature", _lookup_by_model(temperatures)
        )
        raw_inv_temp = F.lit(1.0)
        fitted_inv_temp = 1 / F.col("temperature")
        losses = [
            F.avg(_log_loss(inv_temp, num_classes))
            for inv_temp in (raw_inv_temp, fitted_inv_temp)
        ]
        test_stats = {
            name: stats
            for name, *stats in test_df.groupBy("model_name")
            .agg(F.count("*"), *losses)
            .collect()
        }
        records = {row.model_name: tuple(row) for row in self.report().collect()}
        for name, temperature in temperatures.items():
            records[name] = (name, temperature, *test_stats.get(name, (0, None, None)))
            log.info(
                "%s: temperature %.4f; on %d test rows, log loss %s before and %s after",
                *records[name],
            )
        self._record.write(
            create_small_df(self._spark, records.values(), _CALIBRATION_SCHEMA)
        )
        return test_df.select(
            "model_name",
            key,
            "label",
            "prediction",
            (1 / sum(_odds(raw_inv_temp, num_classes))).alias("raw_confidence"),
            "temperature",
            (1 / sum(_odds(fitted_inv_temp, num_classes))).alias("confidence"),
        )

    def report(self) -> DataFrame:
        """Return each model's temperature and its mean test log loss before and after calibration."""
        return self._record.read()

    def score(self, reviews: DataFrame, model: StoredModel) -> DataFrame:
        """Run ``scoring.score`` and add the calibrated ``confidence``. The model must have a saved temperature."""
        record = self.report().filter(F.col("model_name") == model.name).first()
        if record is None:
            raise KeyError(
                f"{self._record.folder} holds no temperature for {model.name!r}"
            )
        odds = _odds(F.lit(1 / record.temperature), len(model.classes))
        return scoring.score(reviews, model).withColumn("confidence", 1 / sum(odds))


def fit_temperatures(
    margins_df: DataFrame, model_names: Sequence[str], num_classes: int
) -> dict[str, float]:
    """Return the temperature that minimizes each model's mean log loss.

    Uses the columns ``margins``, ``margin`` (their maximum) and ``label_margin``. Rows whose label is not one of
    the model's classes have no finite loss at any temperature and are excluded.
    """
    temperatures = dict.fromkeys(model_names, 1.0)
    brackets = dict.fromkeys(
        model_names, (1 / TEMPERATURE_BOUNDS[1], 1 / TEMPERATURE_BOUNDS[0])
    )
    while brackets:
        grids = {
            name: np.geomspace(*bracket, _POINTS_PER_PASS).tolist()
            for name, bracket in brackets.items()
        }
        brackets = {}
        for name, (inv_temps, gradients) in _compute_loss_gradients(
            margins_df, grids, num_classes
        ).items():
            crossing_idx = int(np.searchsorted(gradients, 0))
            endpoints = [
                max(crossing_idx - 1, 0),
                min(crossing_idx, len(gradients) - 1),
            ]
            best_idx = min(endpoints, key=lambda i: abs(gradients[i]))
            temperatures[name] = float(
                np.clip(1 / inv_temps[best_idx], *TEMPERATURE_BOUNDS)
            )
            if abs(gradients[best_idx]) * np.ptp(inv_temps[endpoints]) > TOLERANCE:
                brackets[name] = tuple(inv_temps[endpoints])
    return temperatures


def _compute_loss_gradients(
    margins_df: DataFrame, grids: Mapping[str, list[float]], num_classes: int
) -> dict[str, np.ndarray]:
    """Return the ascending inverse temperatures and the loss gradient at each, for every model that has rows."""
    odds = _odds(F.col("sharpness"), num_classes)
    margin_diffs = (
        F.coalesce(F.get("margins", i) - F.col("label_margin"), F.lit(0.0))
        for i in range(num_classes)
    )
    gradient = sum(
        class_odds * diff for class_odds, diff in zip(odds, margin_diffs, strict=True)
    ) / sum(odds)
    grid_df = margins_df.filter(F.col("label_margin").isNotNull()).withColumn(
        "sharpness", F.explode(_lookup_by_model(grids))
    )
    points_by_model: dict[str, list] = {}
    for name, *point in sorted(
        grid_df.groupBy("model_name", "sharpness").agg(F.avg(gradient)).collect()
    ):
        points_by_model.setdefault(name, []).append(point)
    return {name: np.array(points).T for name, points in points_by_model.items()}


def _odds(inv_temp: Column, num_classes: int) -> list[Column]:
    """Return each class's probability relative to the top class. Ratios are at most 1, so they cannot overflow."""
    shifted_margins = (
        F.get("margins", i) - F.col("margin") for i in range(num_classes)
    )
    return [
        F.coalesce(F.exp(inv_temp * margin), F.lit(0.0)) for margin in shifted_margins
    ]


def _log_loss(inv_temp: Column, num_classes: int) -> Column:
    return F.log(sum(_odds(inv_temp, num_classes))) + inv_temp * (
        F.col("margin") - F.col("label_margin")
    )


def _lookup_by_model(values_by_model: Mapping[str, object]) -> Column:
    return F.try_element_at(
        F.create_map(*(F.lit(x) for item in values_by_model.items() for x in item)),
        "model_name",
    )
