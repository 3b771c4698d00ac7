"""Classification metrics for any DataFrame with a true ``label`` and a ``prediction``.

A single pass over the rows builds the confusion matrix, and all metrics are derived from that small
table. Use ``by`` to group the results, for example by model, split or day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlex.functions.labels import is_valid_rating, sentiment

RATE_METRICS = ("precision", "recall", "f1", "fpr", "tpr")


def select_prediction_pairs(scored_df: DataFrame) -> DataFrame:
    """Return the rows that can be evaluated, with ``label`` and ``prediction`` cast to double.

    Rows with a null label, or a null or NaN prediction, are dropped.
    """
    pairs_df = scored_df.withColumns(
        {name: F.col(name).cast("double") for name in ("label", "prediction")}
    )
    return pairs_df.filter(
        F.col("label").isNotNull()
        & F.col("prediction").isNotNull()
        & ~F.isnan("prediction")
    )


def confusion_matrix(pairs_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(by..., label, prediction, n)`` for each non-empty cell of the confusion matrix.

    Pass external predictions through ``select_prediction_pairs`` first; direct model output needs no validation.
    """
    return pairs_df.groupBy(*by, "label", "prediction").agg(F.count("*").alias("n"))


def class_metrics(confusion_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute support, precision, recall, true- and false-positive rates and F1 for each true class.

    ``confusion_df`` may contain multiple rows per cell. A class that is never predicted has
    precision 0. A class that appears only in predictions has no output row, but those predictions
    still count as errors. ``fpr`` is null when there is only one true class.
    """
    support = F.col("support")
    predicted = F.col("predicted")
    true_positives = F.col("hits")
    return _aggregate_class_counts(confusion_df, by).select(
        *by,
        "label",
        "support",
        F.coalesce(F.try_divide(true_positives, predicted), F.lit(0.0)).alias(
            "precision"
        ),
        (true_positives / support).alias("recall"),
        (true_positives / support).alias("tpr"),
        F.try_divide(predicted - true_positives, F.col("pairs") - support).alias("fpr"),
        (2 * true_positives / (support + predicted)).alias("f1"),
    )


def weighted_metrics(confusion_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``accuracy`` and the support-weighted mean of each rate metric for each non-empty group."""

    def weighted_mean(metric: str) -> Column:
        return F.sum(F.col(metric) * F.col("support")) / F.sum("support")

    summary_df = (
        class_metrics(confusion_df, by)
        .groupBy(*by)
        .agg(
            F.sum("support").alias("n"),
            weighted_mean("recall").alias("accuracy"),
            *(
                weighted_mean(metric).alias(f"weighted_{metric}")
                for metric in RATE_METRICS
            ),
        )
    )
    return summary_df.filter(F.col("n").isNotNull())


def classification_report(confusion_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Combine per-class and weighted metrics in one table; ``scope`` is the class label or ``'all'``."""
    metric_cols = ("precision", "recall", "fpr", "f1")
    per_class_df = class_metrics(confusion_df, by).select(
        *by,
        F.col("label").cast("int").cast("string").alias("scope"),
        "support",
        *metric_cols,
    )
    overall_df = weighted_metrics(confusion_df, by).select(
        *by,
        F.lit("all").alias("scope"),
        F.col("n").alias("support"),
        *(F.col(f"weighted_{metric}").alias(metric) for metric in metric_cols),
    )
    return per_class_df.unionByName(overall_df)


def sentiment_metrics(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Evaluate star predictions as binary sentiment. Metrics with a zero denominator are 0."""
    label = F.col("label")
    prediction = F.col("prediction")
    outcomes = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    counts_df = (
        scored_df.filter(is_valid_rating(label) & is_valid_rating(prediction))
        .select(
            *by,
            sentiment(label).alias("label"),
            sentiment(prediction).alias("prediction"),
        )
        .groupBy(*by)
        .agg(
            *(
                F.count_if((label == y_true) & (prediction == y_pred)).alias(name)
                for name, (y_true, y_pred) in outcomes.items()
            )
        )
    )
    tp, fp, fn, tn = map(F.col, outcomes)
    ratios = {
        "accuracy": (tp + tn, tp + fp + fn + tn),
        "precision": (tp, tp + fp),
        "recall": (tp, tp + fn),
        "f1": (2 * tp, 2 * tp + fp + fn),
    }
    return counts_df.withColumns(
        {
            name: F.coalesce(F.try_divide(*ratio), F.lit(0.0))
            for name, ratio in ratios.items()
        }
    )


def confusion_matrix_by_attribute(
    prediction_log: DataFrame, reviews: DataFrame, attribute: str
) -> DataFrame:
    """Compute each model's confusion matrix per value of a review ``attribute``, which is null for unmatched reviews.

    The log is pre-aggregated per review to avoid join skew: a frequently scored review contributes
    only its few distinct outcomes to the join.
    """
    per_review_df = confusion_matrix(
        select_prediction_pairs(prediction_log), ["review_id", "model_name"]
    )
    return (
        per_review_df.join(reviews.select("review_id", attribute), "review_id", "left")
        .groupBy("model_name", attribute, "label", "prediction")
        .agg(F.sum("n").alias("n"))
    )


def compare_models_pairwise(prediction_log: DataFrame) -> DataFrame:
    """Compare the correctness of each pair of models on the reviews both scored, using their latest predictions.

    To avoid a self-join, each review is reduced to its pattern of correct and incorrect models. The
    patterns are counted, and only that small table is exploded into model pairs.
    """
    latest_df = (
        select_prediction_pairs(prediction_log)
        .groupBy("review_id", "model_name")
        .agg(F.max(F.struct("scored_at", "prediction", "label")).alias("answer"))
    )
    outcome = F.struct(
        "model_name",
        (F.col("answer.prediction") == F.col("answer.label")).alias("right"),
    )
    patterns_df = (
        latest_df.groupBy("review_id")
        .agg(F.sort_array(F.collect_list(outcome)).alias("pattern"))
        .groupBy("pattern")
        .agg(F.count("*").alias("n"))
    )
    model_pairs_df = (
        patterns_df.select("n", "pattern", F.explode("pattern").alias("a"))
        .select("n", "a", F.explode("pattern").alias("b"))
        .filter(F.col("a.model_name") < F.col("b.model_name"))
    )
    a, b = F.col("a.right"), F.col("b.right")
    outcomes = {
        "both_right": a & b,
        "only_a_right": a & ~b,
        "only_b_right": ~a & b,
        "both_wrong": ~a & ~b,
    }
    return model_pairs_df.groupBy(
        F.col("a.model_name").alias("model_a"), F.col("b.model_name").alias("model_b")
    ).agg(
        F.sum("n").alias("n_shared"),
        *(
            F.sum(F.when(condition, F.col("n")).otherwise(0)).alias(name)
            for name, condition in outcomes.items()
        ),
    )


def _aggregate_class_counts(confusion_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``support``, ``predicted``, ``hits`` (true positives) and ``pairs`` (group total) per true class."""
    label = F.col("label")
    prediction = F.col("prediction")
    class_label = F.col("class")

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    # Each group's matrix is small, so a single shuffle on the group keys serves all subsequent steps.
    partitioned_df = confusion_df.repartition(*by) if by else confusion_df
    return (
        partitioned_df.withColumn(
            "class", F.explode(F.array_distinct(F.array(label, prediction)))
        )
        .groupBy(*by, "class")
        .agg(
            count_where(label == class_label).alias("support"),
            count_where(prediction == class_label).alias("predicted"),
            count_where(label == prediction).alias("hits"),
        )
        .withColumnRenamed("class", "label")
        .withColumn("pairs", F.sum("support").over(Window.partitionBy(*by)))
        .filter(F.col("support") > 0)
    )
