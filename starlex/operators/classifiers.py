"""MLlib classifiers whose per-row cost scales with the row's terms rather than the number of buckets.

PySpark only creates classifier and IDF models by fitting, so this module calls their JVM constructors directly.
Weights are stored by bucket, so the weights for a single term are contiguous in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark import SparkContext
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import IDFModel
from pyspark.ml.linalg import DenseMatrix, DenseVector


def build_classifier(
    weights: np.ndarray, intercepts: Sequence[float], features_col: str
) -> LogisticRegressionModel:
    """Build a softmax classifier over ``features_col`` from a weight matrix with one row per class."""
    num_classes, num_features = weights.shape
    matrix = DenseMatrix(
        num_classes, num_features, weights.astype(np.float64).ravel(order="F")
    )
    return _create_java_model(
        matrix, DenseVector(intercepts), num_classes, is_multinomial=True
    ).setFeaturesCol(features_col)


def build_idf_model(idf: np.ndarray, doc_freqs: np.ndarray, num_docs: int) -> IDFModel:
    """Build an ``IDFModel`` from precomputed ``idf`` weights, per-bucket document frequencies and a document count."""
    call_jvm = IDFModel._new_java_obj
    gateway = SparkContext._gateway
    # Copy the frequencies in bulk; passing a list would take one JVM call per element.
    java_doc_freqs = gateway.new_array(gateway.jvm.long, len(doc_freqs))
    call_jvm(
        "java.nio.ByteBuffer.wrap", doc_freqs.astype(">i8").tobytes()
    ).asLongBuffer().get(java_doc_freqs)
    java_idf = call_jvm(
        "org.apache.spark.mllib.linalg.Vectors.fromML", DenseVector(idf)
    )
    mllib_model = call_jvm(
        "org.apache.spark.mllib.feature.IDFModel", java_idf, java_doc_freqs, num_docs
    )
    return IDFModel(
        call_jvm(
            "org.apache.spark.ml.feature.IDFModel", IDFModel._randomUID(), mllib_model
        )
    )


def densify_classifier(classifier: LogisticRegressionModel) -> LogisticRegressionModel:
    """Return a copy of the classifier with a dense weight matrix.

    MLlib stores the weights as a sparse matrix if a third of the buckets were unused in training,
    and then iterates over all of them for every row. That can be a hundred times slower.
    """
    java_model = classifier._java_obj
    weights = java_model.coefficientMatrix()
    is_multinomial = weights.numRows() > 1
    matrix = weights.toDenseColMajor() if is_multinomial else weights.toDenseRowMajor()
    dense_model = _create_java_model(
        matrix, java_model.interceptVector(), classifier.numClasses, is_multinomial
    )
    return classifier._copyValues(dense_model)


def _create_java_model(
    weights: object, intercepts: object, num_classes: int, is_multinomial: bool
) -> LogisticRegressionModel:
    return LogisticRegressionModel(
        LogisticRegressionModel._new_java_obj(
            "org.apache.spark.ml.classification.LogisticRegressionModel",
            LogisticRegressionModel._randomUID(),
            weights,
            intercepts,
            num_classes,
            is_multinomial,
        )
    )
