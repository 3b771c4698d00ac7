"""Queries that score the review archive with the stored models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlex.functions.text import TEXT_COL
from starlex.operators import scoring, thresholds
from starlex.operators.calibration import Calibration
from starlex.operators.corpus import to_sentiment_labels
from starlex.operators.incremental import ReviewTable
from starlex.operators.sampling import with_split
from starlex.operators.versions import VERSION_COLUMNS
from starlex.plans.corpus import archive, load_rated_archive
from starlex.runtime import new_work_folder
from starlex.sources.stored_models import (
    RATING_MODEL,
    SENTIMENT_MODEL,
    load_model,
    load_models,
)
from starlex.sources.tables import read_table


def predict_ratings(
    spark: SparkSession, data_dir: str, model: str = RATING_MODEL
) -> DataFrame:
    """Predict each review's rating, with its margin and probability, plus per-class probabilities ``p0``, ``p1``, etc."""
    loaded_model = load_model(spark, data_dir, model)
    scored_df = scoring.score(archive(spark, data_dir), loaded_model)
    return scored_df.select(
        "review_id",
        "prediction",
        "margin",
        "probability",
        *scoring.class_probabilities(loaded_model),
    )


def predict_sentiment(
    spark: SparkSession, data_dir: str, model: str = SENTIMENT_MODEL
) -> DataFrame:
    """Predict the probability that each review is positive."""
    scored_df = scoring.score_sentiment(
        archive(spark, data_dir), load_model(spark, data_dir, model)
    )
    return scored_df.select("review_id", "margin", "p_positive", "prediction")


def sentiment_roc_curve(
    spark: SparkSession, data_dir: str, model: str = SENTIMENT_MODEL
) -> DataFrame:
    """Compute confusion counts and rates at each decision threshold from 1% to 99%, and the area under the ROC curve."""
    scored_df = scoring.score_sentiment(
        to_sentiment_labels(load_rated_archive(spark, data_dir)),
        load_model(spark, data_dir, model),
    )
    return thresholds.compute_threshold_curve(scored_df)


def stored_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, weighted F1 and log loss for every stored model on the training and test splits."""
    return scoring.evaluate_models(
        with_split(load_rated_archive(spark, data_dir)),
        load_models(spark, data_dir),
        ["split"],
    )


def calibrate_confidence_job(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Calibrate each rating model on the training split and return its holdout confidence before and after.

    Writes each model's temperature (for later scoring) and its test log loss before and after calibration to ``folder``.
    """
    rating_models = [
        model for model in load_models(spark, data_dir) if not model.is_binomial
    ]
    calibration = Calibration(spark, folder or new_work_folder(spark, "calibration"))
    return calibration.fit(
        with_split(load_rated_archive(spark, data_dir)), rating_models
    )


def approx_model_accuracy(
    spark: SparkSession, data_dir: str, model: str = RATING_MODEL
) -> DataFrame:
    """Estimate a model's accuracy by scoring a 10% random sample of the rated reviews."""
    return scoring.estimate_accuracy(
        load_rated_archive(spark, data_dir), load_model(spark, data_dir, model)
    )


def top_weighted_terms(
    spark: SparkSession, data_dir: str, model: str = RATING_MODEL
) -> DataFrame:
    """Map each rating's top 20 weights back to their terms, which feature hashing does not preserve."""
    model_filter = F.col("model_name") == model
    model_metadata = (
        read_table(spark, data_dir, "stored_models").filter(model_filter).first()
    )
    if model_metadata is None:
        raise KeyError(f"{data_dir} holds no model named {model!r}")
    weights_df = read_table(spark, data_dir, "stored_weights").filter(model_filter)
    return scoring.get_top_weights(
        weights_df, archive(spark, data_dir), model_metadata.num_features
    )


def explain_predictions(
    spark: SparkSession, data_dir: str, model: str = RATING_MODEL
) -> DataFrame:
    """Return the three terms that contribute most to each review's predicted rating."""
    return scoring.explain(archive(spark, data_dir), load_model(spark, data_dir, model))


def product_sentiment_rollup(
    spark: SparkSession, data_dir: str, model: str = SENTIMENT_MODEL
) -> DataFrame:
    """Aggregate predicted sentiment per product and compare it with the reviews' star ratings."""
    reviews_df = archive(spark, data_dir).filter(F.col("product_id").isNotNull())
    return scoring.aggregate_sentiment(
        reviews_df, load_model(spark, data_dir, model), "product_id"
    )


def large_prediction_errors(
    spark: SparkSession, data_dir: str, model: str = RATING_MODEL
) -> DataFrame:
    """Return the reviews whose prediction is off by three or more stars, with their text, for error analysis."""
    errors_df = scoring.find_large_errors(
        load_rated_archive(spark, data_dir), load_model(spark, data_dir, model)
    )
    return errors_df.select(
        "review_id", "label", "prediction", "probability", "margin_gap", TEXT_COL
    )


def upsert_review_scores(
    spark: SparkSession,
    data_dir: str,
    model: str = RATING_MODEL,
    folder: str | None = None,
) -> DataFrame:
    """Store the archive's scores in ``folder`` and merge in the feed's inserts, updates and deletes."""
    loaded_model = load_model(spark, data_dir, model)
    scores_table = ReviewTable(
        spark,
        f"{folder or new_work_folder(spark, 'scores')}/{model}",
        "prediction int, probability double",
        derive=lambda reviews_df: scoring.score(reviews_df, loaded_model),
    )
    scores_table.initialize(read_table(spark, data_dir, "product_reviews"))
    scores_table.merge(
        read_table(spark, data_dir, "review_feed").select(
            "review_id", *VERSION_COLUMNS, TEXT_COL
        )
    )
    return scores_table.read()
