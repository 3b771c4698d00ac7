"""Train and tune rating models on the review archive. Test reviews are never used for fitting."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlex.functions.labels import is_valid_rating
from starlex.functions.text import TEXT_COL
from starlex.operators import corpus, experiments, metrics, scoring, training, tuning
from starlex.operators.promotion import ModelRegistry, ServedScoresTable
from starlex.operators.sampling import train_test_split
from starlex.operators.training import (
    ELASTIC_NET,
    RIDGE,
    SENTIMENT,
    UNPENALIZED,
    TrainingConfig,
    fit_text_model,
    predict,
)
from starlex.operators.versions import VERSION_COLUMNS, get_latest_events
from starlex.plans.corpus import archive, load_rated_archive
from starlex.runtime import create_small_df, stored, new_work_folder
from starlex.sources.storage import VersionStore, upsert_rows
from starlex.sources.stored_models import load_model, save_model
from starlex.sources.tables import read_table

log = logging.getLogger(__name__)

# Use fewer features for jobs that fit many models, each on a subset of the corpus.
NARROW_RIDGE = replace(RIDGE, num_features=10_000)


def train_multinomial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit unregularized softmax regression and return each test review's predicted rating and class probabilities."""
    probability_cols = (
        F.col("probabilities")[c].alias(f"p{c}") for c in range(UNPENALIZED.num_classes)
    )
    scored_df = _score_holdout(load_rated_archive(spark, data_dir), UNPENALIZED)
    return scored_df.select("review_id", "label", "prediction", *probability_cols)


def train_ridge(
    spark: SparkSession,
    data_dir: str,
    reg_param: float = RIDGE.reg_param,
    max_iter: int = RIDGE.max_iter,
) -> DataFrame:
    """Fit a quick L2-regularized model and return each test review's predicted rating and confidence."""
    scored_df = _score_holdout(
        load_rated_archive(spark, data_dir),
        replace(RIDGE, reg_param=reg_param, max_iter=max_iter),
    )
    return scored_df.select("review_id", "label", "prediction", "confidence")


def train_binary_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit binomial regression on sentiment and return each test review's probability of being positive."""
    scored_df = _score_holdout(
        corpus.to_sentiment_labels(load_rated_archive(spark, data_dir)), SENTIMENT
    )
    return scored_df.select(
        "review_id",
        F.col("label").alias("sentiment"),
        "prediction",
        F.col("probabilities")[1].alias("p_positive"),
    )


def train_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nonzero coefficients of a mostly L1 elastic net, with the intercepts in bucket -1."""
    return training.coefficients(spark, _fit(spark, data_dir, ELASTIC_NET))


def model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a strongly regularized, converged model, with the intercepts in bucket -1."""
    return training.coefficients(
        spark, _fit(spark, data_dir, TrainingConfig(reg_param=0.1))
    )


def model_intercepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge model's intercepts, which are its margins for a review with no known terms."""
    return training.intercepts(spark, _fit(spark, data_dir, RIDGE))


def objective_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge model's objective value after each iteration, for checking convergence."""
    return training.objective_history(spark, _fit(spark, data_dir, RIDGE))


def evaluation_report(
    spark: SparkSession, data_dir: str, config: TrainingConfig = RIDGE
) -> DataFrame:
    """Fit a model from raw reviews and report accuracy and weighted metrics on the training and test sets."""
    evaluation = experiments.fit_and_evaluate(
        load_rated_archive(spark, data_dir), config
    )
    return metrics.weighted_metrics(evaluation.cells, ["split"])


def cross_validated_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-fold prediction for each training review."""
    train_df, _ = train_test_split(load_rated_archive(spark, data_dir))
    return tuning.predict_out_of_fold(train_df, NARROW_RIDGE)


def grid_search_cv(
    spark: SparkSession, data_dir: str, grid: tuning.Grid = tuning.Grid()
) -> DataFrame:
    """Return the mean cross-validated accuracy for each combination of feature count and regularization strength."""
    train_df, _ = train_test_split(load_rated_archive(spark, data_dir))
    return tuning.build_candidate_table(
        spark, grid, tuning.cross_validate(train_df, grid)
    )


def best_model_predict(
    spark: SparkSession,
    data_dir: str,
    grid: tuning.Grid = tuning.Grid(folds=2),
    report_dir: str | None = None,
) -> DataFrame:
    """Score the test set with the best model from a grid search (two folds by default).

    Each candidate's mean accuracy is logged and written as a table to ``report_dir``, which must not exist yet.
    """
    train_df, test_df = train_test_split(load_rated_archive(spark, data_dir))
    result = tuning.tune(train_df, grid)
    for index, accuracy in tuning.mean_accuracies(result.trials).items():
        log.info(
            "Candidate %d, %s: mean accuracy %s",
            index,
            grid.candidates[index],
            accuracy,
        )
    tuning.build_candidate_table(spark, grid, result.trials).write.parquet(
        report_dir or new_work_folder(spark, "candidates")
    )
    return predict(result.model, test_df).select(
        "review_id",
        "label",
        "prediction",
        F.lit(result.settings.num_features).alias("num_features"),
        F.lit(result.settings.reg_param).alias("reg_param"),
    )


def grid_search_resume(
    spark: SparkSession,
    data_dir: str,
    grid: tuning.Grid = tuning.Grid(),
    checkpoint_dir: str | None = None,
    fits_per_sitting: int = 24,
) -> DataFrame:
    """Run a checkpointed grid search in batches of up to ``fits_per_sitting`` fits and return all trials.

    Pass the same ``checkpoint_dir`` again to resume an interrupted search.
    """
    if fits_per_sitting < 1:
        raise ValueError("A sitting must make at least one fit.")
    train_df, _ = train_test_split(load_rated_archive(spark, data_dir))
    checkpoint_dir = checkpoint_dir or new_work_folder(spark, "search-record")
    trials: list[tuning.Trial] = []
    while len(trials) < len(grid.candidates) * grid.folds:
        trials = tuning.cross_validate(
            train_df, grid, record=checkpoint_dir, max_fits=fits_per_sitting
        )
    return create_small_df(spark, trials, tuning.TRIAL_SCHEMA)


def train_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per product category and score each test review with its category's model."""
    return experiments.predict_by_group(
        load_rated_archive(spark, data_dir), "product_category", NARROW_RIDGE
    )


def fill_missing_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a rating for every review with text, imputing missing or invalid ratings from the text."""
    return experiments.fill_ratings(archive(spark, data_dir))


def stop_list_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test accuracy with the default stop list, no stop list and each user's list."""
    return experiments.compare_stop_lists(
        load_rated_archive(spark, data_dir), read_table(spark, data_dir, "stop_lists")
    )


def text_model_save_and_score(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Fit on all rated reviews, save the model to a new ``model_dir``, then reload it and score the feed."""
    model_dir = model_dir or new_work_folder(spark, "text-model")
    fit_text_model(load_rated_archive(spark, data_dir), RIDGE).save(model_dir)
    events_df = corpus.to_labelled_reviews(
        read_table(spark, data_dir, "review_feed")
    ).select("event_id", "review_id", "label", TEXT_COL)
    scored_df = predict(PipelineModel.load(model_dir), events_df)
    # Redelivered events get identical scores, so deduplicate after scoring to avoid shuffling the text.
    return scored_df.select(
        "event_id", "review_id", "label", "prediction", "confidence"
    ).dropDuplicates(["event_id"])


def publish_fitted_model(
    spark: SparkSession,
    data_dir: str,
    model_name: str = "stars_ridge",
    model_dir: str | None = None,
) -> DataFrame:
    """Write the ridge model as stored-model tables to a new ``model_dir`` and score the test set from them."""
    model_dir = model_dir or new_work_folder(spark, "published-model")
    save_model(
        spark,
        model_dir,
        training.to_stored_model(spark, _fit(spark, data_dir, RIDGE), model_name),
    )
    _, test_df = train_test_split(load_rated_archive(spark, data_dir))
    scored_df = scoring.score(test_df, load_model(spark, model_dir, model_name))
    return scored_df.select("review_id", "label", "prediction", "probability")


def retrain_and_promote_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Retrain on the latest version of each review and replace the live rating models that the new one outperforms.

    ``work_dir`` stores the models and the serving registry, so a later run is evaluated against the champions of
    this one. For each live model and test review, the result has the old prediction, the new prediction and the
    prediction served from now on.
    """
    work_dir = work_dir or new_work_folder(spark, "promotion")
    registry = ModelRegistry(spark, f"{work_dir}/serving", data_dir)
    comparison_df, test_df = _retrain_and_promote(
        _load_current_reviews(spark, data_dir), registry, work_dir
    )
    return comparison_df.join(
        registry.serve(test_df.select("review_id", TEXT_COL)).drop(TEXT_COL),
        ["model_name", "review_id"],
    )


def rescore_after_promotion(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score every current review with each live rating model, then retrain and update the scores.

    The table in ``work_dir`` is first populated by the currently serving models. After promotion, only model
    names with a new version are rescored; ``served_by`` distinguishes their rows from the unchanged ones.
    """
    work_dir = work_dir or new_work_folder(spark, "promotion")
    registry = ModelRegistry(spark, f"{work_dir}/serving", data_dir)
    scores_table = ServedScoresTable(spark, f"{work_dir}/scores")
    reviews_df = _load_current_reviews(spark, data_dir)
    scores_table.update(registry.serving(), reviews_df)
    _retrain_and_promote(reviews_df, registry, work_dir)
    log.info("Rescored %s", scores_table.update(registry.serving(), reviews_df))
    return scores_table.read()


def rollback_promotion(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Simulate a promotion rollback and return every current review's score under the restored models.

    The live models score the archive. The feed is then applied, and a retrained model is promoted where it
    performs better, used for rescoring, and rolled back. The previous models and their stored scores are restored,
    so only reviews added or edited in the meantime need scoring.
    """
    work_dir = work_dir or new_work_folder(spark, "promotion")
    registry = ModelRegistry(spark, f"{work_dir}/serving", data_dir)
    scores_table = ServedScoresTable(spark, f"{work_dir}/scores")
    scores_table.update(
        registry.serving(),
        corpus.to_labelled_reviews(read_table(spark, data_dir, "product_reviews")),
    )
    reviews_df = _load_current_reviews(spark, data_dir)
    _retrain_and_promote(reviews_df, registry, work_dir)
    scores_table.update(registry.serving(), reviews_df)
    log.info(
        "Restored %s",
        registry.withdraw(VersionStore(spark, f"{work_dir}/models").latest()),
    )
    scores_table.refresh(registry.serving(), reviews_df)
    return scores_table.read()


def _load_current_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest feed events into the archive and materialize the labelled reviews as a table."""
    columns = ("review_id", corpus.RATING_COL, TEXT_COL)
    updates_df = get_latest_events(
        read_table(spark, data_dir, "review_feed").select(*columns, *VERSION_COLUMNS)
    ).select(*columns)
    current_df = upsert_rows(
        read_table(spark, data_dir, "product_reviews").select(*columns),
        updates_df,
        "review_id",
    )
    return stored(
        corpus.to_labelled_reviews(current_df).select("review_id", "label", TEXT_COL),
        "current-reviews",
    )


def _retrain_and_promote(
    reviews_df: DataFrame, registry: ModelRegistry, work_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Fit and save a challenger, promote it where it performs better, and return the comparison and test set."""
    train_df, test_df = train_test_split(
        reviews_df.filter(is_valid_rating(F.col("label")))
    )
    with VersionStore(
        reviews_df.sparkSession, f"{work_dir}/models"
    ).commit() as challenger_path:
        fit_text_model(train_df, RIDGE).save(challenger_path)
    return registry.challenge(challenger_path, test_df), test_df


def _fit(spark: SparkSession, data_dir: str, config: TrainingConfig) -> PipelineModel:
    train_df, _ = train_test_split(load_rated_archive(spark, data_dir))
    return fit_text_model(train_df, config)


def _score_holdout(rated_df: DataFrame, config: TrainingConfig) -> DataFrame:
    train_df, test_df = train_test_split(rated_df)
    return predict(fit_text_model(train_df, config), test_df)
