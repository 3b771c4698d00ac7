"""Train TF-IDF and logistic regression models and export their parameters as DataFrames.

MLlib runs the optimization. This module prepares its input: text is tokenized once, the IDF is
fitted on the training rows only, and the number of solver tasks scales with the data size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import IDF, IDFModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlex.functions.labels import STAR_RATINGS
from starlex.functions.text import default_stop_words
from starlex.functions.vectors import values
from starlex.operators import classifiers, softmax
from starlex.operators.features import (
    COUNTS,
    NUM_FEATURES,
    build_term_count_stages,
    with_term_counts,
)
from starlex.operators.sampling import repartition_evenly
from starlex.operators.shaping import with_expensive_columns
from starlex.runtime import cached, create_small_df
from starlex.sources.stored_models import StoredModel

FEATURES = "features"

# Sentinel bucket ID for a class's intercept in the coefficients table.
INTERCEPT = -1

# Every solver task returns a dense gradient, so each task needs enough rows to amortize that cost.
MIN_ROWS_PER_TASK = 10_000
MIN_ROWS_PER_COEFFICIENT = 0.05
MAX_ROWS_PER_TASK = 1_000_000

# MLlib also has a per-block overhead proportional to the gradient size; its default block size is 1 MB.
BLOCK_MEGABYTES = 16.0

# Number of partial gradients merged in one step of the tree aggregation.
GRADIENT_FAN_IN = 32

# Approximate memory used by the optimizer's history, per coefficient.
OPTIMIZER_BYTES_PER_COEFFICIENT = 600
MAX_CONCURRENT_FITS = 16


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The objective is the mean log loss plus the penalty on standardized weights.

    Labels are used directly as class indices. Star ratings therefore produce six classes, with class 0
    unused, and the predicted class equals the rating. Two classes produce a binomial model.
    """

    num_features: int = NUM_FEATURES
    num_classes: int = max(STAR_RATINGS) + 1
    max_iter: int = 100
    reg_param: float = 0.0
    l1_share: float = 0.0
    tolerance: float = 1e-6
    stop_words: tuple[str, ...] | None = None

    @property
    def is_binomial(self) -> bool:
        return self.num_classes == 2

    @property
    def is_smooth_softmax(self) -> bool:
        """Whether this is a multinomial model without an L1 penalty, as required by ``softmax.fit``."""
        return self.num_classes > 2 and self.l1_share == 0

    @property
    def num_coefficients(self) -> int:
        return self.num_features * (1 if self.is_binomial else self.num_classes)


UNPENALIZED = TrainingConfig()
RIDGE = TrainingConfig(max_iter=10, reg_param=0.01)
ELASTIC_NET = TrainingConfig(max_iter=10, reg_param=0.1, l1_share=0.8)
SENTIMENT = TrainingConfig(num_classes=2)


def build_text_pipeline(settings: TrainingConfig = RIDGE) -> Pipeline:
    """Build an unfitted pipeline that predicts ``label`` from ``review_body``, for use with MLlib tooling.

    ``fit_text_model`` produces the same model, but tokenizes the text once instead of once per pass.
    """
    idf_estimator = IDF(inputCol=COUNTS, outputCol=FEATURES)
    return Pipeline(
        stages=[
            *build_term_count_stages(settings.num_features, settings.stop_words),
            idf_estimator,
            _build_classifier(settings),
        ]
    )


def fit_text_model(
    reviews_df: DataFrame, settings: TrainingConfig = RIDGE, shards: int | None = None
) -> PipelineModel:
    """Fit a model that predicts ``label`` from ``review_body``.

    The model uses only built-in MLlib stages, so any Spark application can load it once it is saved.
    """
    vectorized_df = with_term_counts(
        repartition_evenly(reviews_df, shards),
        settings.num_features,
        settings.stop_words,
    )
    with cached(vectorized_df.select("label", COUNTS)) as counts_df:
        return to_text_model(fit_counts(counts_df, settings, tasks=shards), settings)


def fit_counts(
    counts: DataFrame,
    settings: TrainingConfig,
    n_rows: int | None = None,
    idf: IDFModel | None = None,
    tasks: int | None = None,
) -> PipelineModel:
    """Fit the IDF and the classifier on the ``label`` and ``counts`` columns, scanning the input several times.

    Pass ``n_rows`` and ``idf`` to avoid recomputing them when fitting the same rows repeatedly. If the input
    is already repartitioned, pass its partition count as ``tasks``; otherwise small partitions are coalesced.
    """
    n_rows = counts.count() if n_rows is None else n_rows
    if not n_rows:
        raise ValueError(
            "There are no reviews with text and a valid rating to train on."
        )
    idf = idf or fit_idf(counts, n_rows)
    tasks = tasks or max_solver_tasks(
        counts.sparkSession, n_rows, settings.num_coefficients
    )
    classifier = _build_classifier(settings).setAggregationDepth(
        max(2, math.ceil(math.log(tasks, GRADIENT_FAN_IN)))
    )
    # Setting the class count in the metadata fixes the model's shape even if the highest labels are absent.
    label_col = F.col("label").alias(
        "label",
        metadata={"ml_attr": {"type": "nominal", "num_vals": settings.num_classes}},
    )
    features_df = idf.transform(counts.coalesce(tasks)).select(label_col, FEATURES)
    return PipelineModel([idf, classifier.fit(features_df)])


def fit_idf(counts: DataFrame, n_rows: int) -> IDFModel:
    """Fit an IDF stage that transforms ``counts`` into ``features``. ``n_rows`` is the input row count."""
    return IDF(inputCol=COUNTS, outputCol=FEATURES).fit(
        counts.coalesce(max_solver_tasks(counts.sparkSession, n_rows))
    )


def to_counts_model(
    fit_result: softmax.FitResult, settings: TrainingConfig
) -> PipelineModel:
    """Convert a softmax fit to the ``fit_counts`` model format, with an objective history but no MLlib summary."""
    idf = classifiers.build_idf_model(
        fit_result.idf, fit_result.documents, fit_result.n_rows
    )
    classifier = classifiers.build_classifier(
        fit_result.weights.T, fit_result.intercepts, FEATURES
    )
    classifier.objective_history = [float(value) for value in fit_result.history]
    idf_estimator = IDF(inputCol=COUNTS, outputCol=FEATURES)
    return PipelineModel(
        [
            idf_estimator._copyValues(idf),
            _build_classifier(settings)._copyValues(classifier),
        ]
    )


def to_text_model(
    counts_model: PipelineModel, settings: TrainingConfig
) -> PipelineModel:
    """Prepend the term count stages to a model returned by ``fit_counts``."""
    return PipelineModel(
        [
            *build_term_count_stages(settings.num_features, settings.stop_words),
            *counts_model.stages,
        ]
    )


def max_solver_tasks(
    spark: SparkSession, n_rows: int, num_coefficients: int = 0
) -> int:
    """Return the maximum task count for a pass over ``n_rows`` rows, used to coalesce small partitions."""
    data_limit = math.ceil(
        n_rows / max(MIN_ROWS_PER_TASK, MIN_ROWS_PER_COEFFICIENT * num_coefficients)
    )
    target_parallelism = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / MAX_ROWS_PER_TASK)
    )
    return max(1, min(data_limit, target_parallelism))


def max_concurrent_fits(
    spark: SparkSession, n_rows: int, settings: TrainingConfig
) -> int:
    """Return the number of concurrent fits needed to keep the cores busy, capped by driver memory.

    Executors are idle during a fit's optimizer step, so at least two fits overlap if memory allows.
    """
    sc = spark.sparkContext
    tasks = max_solver_tasks(spark, n_rows, settings.num_coefficients)
    target_concurrency = min(
        3 * sc.defaultParallelism // tasks, sc.defaultParallelism, MAX_CONCURRENT_FITS
    )
    bytes_per_fit = settings.num_coefficients * OPTIMIZER_BYTES_PER_COEFFICIENT
    return max(
        1,
        min(
            max(2, target_concurrency), optimizer_memory_budget(spark) // bytes_per_fit
        ),
    )


def optimizer_memory_budget(spark: SparkSession) -> int:
    """Return the bytes available for the optimizer state of all running fits: half the driver's maximum heap."""
    return spark.sparkContext._jvm.Runtime.getRuntime().maxMemory() // 2


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the most likely class ``prediction``, its ``confidence``, and the ``probabilities`` and ``margins`` arrays."""
    scored_df = with_expensive_columns(
        _transform(model, df),
        prediction=F.col("prediction").cast("int"),
        probabilities=values("probability"),
        margins=values("rawPrediction"),
    )
    return scored_df.select(
        *df.columns,
        "prediction",
        F.array_max("probabilities").alias("confidence"),
        "probabilities",
        "margins",
    )


def accuracy(model: PipelineModel, df: DataFrame) -> tuple[int, float | None]:
    """Return the row count of ``df`` and the model's accuracy on it. The accuracy is None if ``df`` is empty."""
    is_correct = (F.col("prediction") == F.col("label")).cast("double")
    return tuple(_transform(model, df).agg(F.count("*"), F.avg(is_correct)).first())


def intercepts(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return ``(label, intercept)`` for each class. A binomial model has a row for class 1 only."""
    classifier = model.stages[-1]
    rows = zip(
        _get_class_labels(classifier),
        classifier.interceptVector.toArray().tolist(),
        strict=True,
    )
    return create_small_df(spark, rows, "label int, intercept double")


def coefficients(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return ``(label, bucket, weight)`` for each non-zero weight, with intercepts in the ``INTERCEPT`` bucket.

    The weights apply to raw TF-IDF values, not standardized ones.
    """
    intercepts_df = intercepts(spark, model).select(
        "label", F.lit(INTERCEPT).alias("bucket"), "intercept"
    )
    return (
        _extract_weights(spark, model)
        .drop("idf")
        .unionByName(intercepts_df.withColumnRenamed("intercept", "weight"))
    )


def summarize_coefficients(weights: DataFrame) -> DataFrame:
    """Aggregate the output of ``coefficients`` by class: the intercept and the count and range of feature weights."""
    feature_weight = F.when(F.col("bucket") != INTERCEPT, F.col("weight"))
    return weights.groupBy("label").agg(
        F.max(F.when(F.col("bucket") == INTERCEPT, F.col("weight"))).alias("intercept"),
        F.count(feature_weight).alias("n_weights"),
        F.min(feature_weight).alias("lowest_weight"),
        F.max(feature_weight).alias("highest_weight"),
    )


def to_stored_model(
    spark: SparkSession, model: PipelineModel, name: str
) -> StoredModel:
    """Convert a text model to a ``StoredModel``, which can be explained, compared and saved as tables."""
    *_, remover, _, _, classifier = model.stages
    if set(remover.getStopWords()) != set(default_stop_words()):
        raise ValueError(
            "Stored models always remove the default stop words, and this model does not."
        )
    intercept_values = classifier.interceptVector.toArray().tolist()
    is_binomial = len(intercept_values) == 1
    return StoredModel(
        name=name,
        num_features=classifier.numFeatures,
        is_binomial=is_binomial,
        classes=tuple(range(classifier.numClasses)),
        intercepts=(0.0, *intercept_values) if is_binomial else tuple(intercept_values),
        weights=_extract_weights(spark, model),
    )


def objective_history(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return ``(iteration, objective)``, including the initial value. The history is not saved with the model."""
    classifier = model.stages[-1]
    history = (
        getattr(classifier, "objective_history", None)
        or classifier.summary.objectiveHistory
    )
    return create_small_df(spark, enumerate(history), "iteration int, objective double")


def _extract_weights(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return ``(label, bucket, idf, weight)`` for each non-zero weight, exploded from one row of arrays per class."""
    *_, idf_model, classifier = model.stages
    matrix = classifier.coefficientMatrix.toArray()
    idf = idf_model.idf.toArray()
    nonzero_buckets = [np.flatnonzero(row) for row in matrix]
    weights_table = pa.table(
        {
            "label": pa.array(_get_class_labels(classifier), pa.int32()),
            "bucket": pa.array(nonzero_buckets, pa.list_(pa.int32())),
            "idf": pa.array(
                [idf[indices] for indices in nonzero_buckets], pa.list_(pa.float64())
            ),
            "weight": pa.array(
                [
                    row[indices]
                    for row, indices in zip(matrix, nonzero_buckets, strict=True)
                ],
                pa.list_(pa.float64()),
            ),
        }
    )
    return spark.createDataFrame(weights_table).select(
        "label", F.inline(F.arrays_zip("bucket", "idf", "weight"))
    )


def _transform(model: PipelineModel, df: DataFrame) -> DataFrame:
    *feature_stages, classifier = model.stages
    return PipelineModel(
        [*feature_stages, classifiers.densify_classifier(classifier)]
    ).transform(df)


def _build_classifier(settings: TrainingConfig) -> LogisticRegression:
    return LogisticRegression(
        featuresCol=FEATURES,
        family="binomial" if settings.is_binomial else "multinomial",
        maxIter=settings.max_iter,
        regParam=settings.reg_param,
        elasticNetParam=settings.l1_share,
        tol=settings.tolerance,
        maxBlockSizeInMB=BLOCK_MEGABYTES,
    )


def _get_class_labels(classifier: LogisticRegressionModel) -> Sequence[int]:
    return (
        [1]
        if classifier.getFamily() == "binomial"
        else list(range(classifier.numClasses))
    )
