"""Queries that evaluate classifiers from the prediction log. Rows are not deduplicated unless stated otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlex.operators import metrics
from starlex.sources.tables import read_table

_MODEL = ["model_name"]

# Name prefix of the models that predict star ratings.
STAR_MODEL_PREFIX = "stars_"


def prediction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged predictions that are valid for evaluation, with the label and prediction as doubles."""
    pairs_df = metrics.select_prediction_pairs(
        read_table(spark, data_dir, "prediction_log")
    )
    return pairs_df.select("model_name", "review_id", "label", "prediction")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's predictions by true and predicted class."""
    return metrics.confusion_matrix(prediction_pairs(spark, data_dir), _MODEL)


def metrics_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support, precision, recall, true- and false-positive rate and F1 per model and true class."""
    return metrics.class_metrics(confusion_matrix(spark, data_dir), _MODEL)


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy and support-weighted metrics."""
    return metrics.weighted_metrics(confusion_matrix(spark, data_dir), _MODEL)


def metrics_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy and weighted F1 per product category, to show where it underperforms."""
    log_df = read_table(spark, data_dir, "prediction_log")
    reviews_df = read_table(spark, data_dir, "product_reviews")
    group_cols = [*_MODEL, "product_category"]
    summary_df = metrics.weighted_metrics(
        metrics.confusion_matrix_by_attribute(log_df, reviews_df, "product_category"),
        group_cols,
    )
    return summary_df.select(*group_cols, "n", "accuracy", "weighted_f1")


def sentiment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each star-rating model as a binary (positive/negative) sentiment classifier."""
    log_df = read_table(spark, data_dir, "prediction_log").filter(
        F.col("model_name").startswith(STAR_MODEL_PREFIX)
    )
    return metrics.sentiment_metrics(log_df, _MODEL)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on the reviews both scored, using only each model's latest prediction per review."""
    return metrics.compare_models_pairwise(
        read_table(spark, data_dir, "prediction_log")
    )
