"""Scoring, evaluation and explanation for linear models stored as tables.

A model small enough to broadcast is converted to an MLlib classifier, so scoring takes one pass without
a shuffle and also works on a stream. A larger model is joined to the hash buckets of each distinct text
instead, with the same result. Neither path depends on review ids.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlex.functions.labels import is_valid_rating, sentiment
from starlex.functions.splits import SEED
from starlex.functions.text import TEXT_COL, TEXT_KEY_COL, text_key
from starlex.functions.vectors import argmax, active_indices, cells, values
from starlex.operators import classifiers
from starlex.operators.features import (
    COUNTS,
    TERMS,
    counts_column_name,
    hash_terms,
    with_term_counts_by_width,
    with_term_bucket,
    with_terms,
)
from starlex.operators.metrics import weighted_metrics
from starlex.operators.sampling import DEFAULT_KEY
from starlex.operators.shaping import salted_join, with_expensive_columns
from starlex.operators.vocabulary import get_top_term_per_bucket
from starlex.runtime import materialize
from starlex.sources.stored_models import StoredModel

# Models with up to this many weights (classes times buckets, 32 MB) are broadcast to the executors.
MAX_BROADCAST_WEIGHTS = 2**22


def score(reviews: DataFrame, model: StoredModel) -> DataFrame:
    """Add ``prediction``, its ``margin`` and ``probability``, and the array ``margins`` of all classes.

    The prediction is the class with the highest margin; ties go to the lowest class. A stream must be scored
    per micro-batch unless the model ``is_broadcastable``.
    """
    scored = _score_terms(with_terms(reviews), model)
    return scored.select(
        *reviews.columns, "prediction", "margin", "probability", "margins"
    )


def class_probabilities(model: StoredModel) -> list[Column]:
    """Return a ``p<label>`` probability column per class, derived from the columns that ``score`` adds."""
    ratios = (
        F.exp(F.col("margins")[i] - F.col("margin")) for i in range(len(model.classes))
    )
    return [
        (ratio * F.col("probability")).alias(f"p{c}")
        for c, ratio in zip(model.classes, ratios, strict=True)
    ]


def score_sentiment(reviews: DataFrame, model: StoredModel) -> DataFrame:
    """Add a binomial model's ``margin``, probability ``p_positive`` and ``prediction`` (1 if the margin exceeds 0)."""
    if not model.is_binomial:
        raise ValueError(f"{model.name!r} is not a binomial model")
    margin = _class_margin(F.col("margins"), model, F.lit(1))
    return (
        score(reviews, model)
        .select(*reviews.columns, margin.alias("margin"), "prediction")
        .withColumn("p_positive", 1 / (1 + F.exp(-F.col("margin"))))
    )


def find_large_errors(
    rated_reviews: DataFrame, model: StoredModel, min_stars_off: int = 3
) -> DataFrame:
    """Return the reviews mispredicted by at least ``min_stars_off``, with the ``margin_gap`` to the true class."""
    label = F.col("label")
    errors = score(rated_reviews, model).filter(
        F.abs(F.col("prediction") - label) >= min_stars_off
    )
    return errors.withColumn(
        "margin_gap", F.col("margin") - _class_margin(F.col("margins"), model, label)
    )


def aggregate_sentiment(
    labelled_reviews: DataFrame, model: StoredModel, group: str
) -> DataFrame:
    """Aggregate predicted sentiment by ``group``, and count how often it agrees with the star rating."""
    prediction = F.col("prediction")
    has_rating = is_valid_rating(F.col("label"))
    return (
        score_sentiment(labelled_reviews, model)
        .groupBy(group)
        .agg(
            F.count("*").alias("n_reviews"),
            F.count_if(prediction == 1).alias("n_positive"),
            F.avg("p_positive").alias("mean_p_positive"),
            F.count_if(has_rating).alias("n_rated"),
            F.count_if(has_rating & (prediction == sentiment(F.col("label")))).alias(
                "n_agree"
            ),
        )
    )


def estimate_accuracy(
    rated_reviews: DataFrame,
    model: StoredModel,
    fraction: float = 0.1,
    seed: int = SEED,
) -> DataFrame:
    """Return one row with ``n_rows``, ``n_sampled`` and the ``accuracy`` on a Bernoulli sample of rate ``fraction``.

    Rows outside the sample are only counted; they are neither tokenized nor scored.
    """
    sample = rated_reviews.select("label", TEXT_COL).filter(F.rand(seed) < fraction)
    return score(sample, model).agg(
        F.lit(rated_reviews.count()).cast("bigint").alias("n_rows"),
        F.count("*").alias("n_sampled"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    )


def evaluate_models(
    rated_reviews: DataFrame, models: Sequence[StoredModel], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, accuracy, weighted F1 and log loss per model and group in one pass over the text.

    Binomial models are evaluated against sentiment labels. The loss is computed from margins, so it stays
    finite when the probability of the true class underflows.
    """
    if not models:
        raise ValueError("There are no models to evaluate.")
    df = with_term_counts_by_width(
        rated_reviews, [model.num_features for model in models]
    )
    result_structs = []
    for i, model in enumerate(models):
        df = _with_margins(
            df, model, counts_column_name(model.num_features), f"margins_{i}"
        )
        margins = F.col(f"margins_{i}")
        true_label = sentiment(F.col("label")) if model.is_binomial else F.col("label")
        loss = (
            F.array_max(margins)
            - _class_margin(margins, model, true_label)
            + F.log(_softmax_denominator(margins, model))
        )
        fields = {
            "model_name": F.lit(model.name),
            "label": true_label,
            "prediction": _predicted_class(margins, model),
            "loss": loss,
        }
        result_structs.append(
            F.struct(*(column.alias(name) for name, column in fields.items()))
        )
    group_cols = ["model_name", *by]
    confusion = materialize(
        df.select(*by, F.inline(F.array(*result_structs)))
        .groupBy(*group_cols, "label", "prediction")
        .agg(F.count("*").alias("n"), F.sum("loss").alias("loss"))
    )
    losses = confusion.groupBy(*group_cols).agg(
        (F.sum("loss") / F.sum("n")).alias("log_loss")
    )
    metrics = weighted_metrics(confusion, group_cols).select(
        *group_cols, "n", "accuracy", "weighted_f1"
    )
    return metrics.join(losses, group_cols)


def compute_margins_by_model(
    rated_reviews: DataFrame, models: Sequence[StoredModel], keep: Sequence[str]
) -> DataFrame:
    """Return ``model_name``, ``prediction``, ``margins`` and ``label_margin`` for each review and model.

    The text is tokenized once for all models. Only the input columns listed in ``keep`` are retained.
    """
    if not models:
        raise ValueError("There are no models to score with.")
    df = with_term_counts_by_width(
        rated_reviews, [model.num_features for model in models]
    )
    result_structs = []
    for i, model in enumerate(models):
        df = _with_margins(
            df, model, counts_column_name(model.num_features), f"margins_{i}"
        )
        margins = F.col(f"margins_{i}")
        fields = {
            "model_name": F.lit(model.name),
            "prediction": _predicted_class(margins, model),
            "margins": margins,
            "label_margin": _class_margin(margins, model, F.col("label")),
        }
        result_structs.append(
            F.struct(*(column.alias(name) for name, column in fields.items()))
        )
    return df.select(*keep, F.inline(F.array(*result_structs)))


def explain(
    reviews: DataFrame, model: StoredModel, count: int = 3, key: str = DEFAULT_KEY
) -> DataFrame:
    """Return the ``count`` buckets that contribute most to each review's predicted class, with their terms.

    Buckets are ranked within the row, without a shuffle; a join is used only for models too large to broadcast.
    Each bucket is labelled with the alphabetically first of the review's terms that hash to it. Both paths
    explain each row independently, even if ``key`` has duplicates.
    """
    if not is_broadcastable(model):
        keyed = reviews.select(key, text_key().alias(TEXT_KEY_COL))
        return keyed.join(
            _explain_texts(reviews.select(TEXT_COL).distinct(), model, count),
            TEXT_KEY_COL,
        ).drop(TEXT_KEY_COL)
    scored = _score_terms(with_terms(reviews), model)
    contributions = F.lit(None)
    for label, weights in zip(model.classes, _dense_weights(model), strict=True):
        product = ElementwiseProduct(
            scalingVec=DenseVector(weights),
            inputCol=COUNTS,
            outputCol=f"pushes_{label}",
        )
        scored = product.transform(scored)
        contributions = F.when(
            F.col("prediction") == label, values(f"pushes_{label}")
        ).otherwise(contributions)
    pairs = F.zip_with(
        contributions,
        active_indices(COUNTS),
        lambda value, bucket: F.struct((-value).alias("drag"), bucket.alias("bucket")),
    )
    top_buckets = F.slice(
        F.sort_array(F.filter(pairs, lambda pair: pair["drag"] < 0)), 1, count
    )
    ranked = with_expensive_columns(
        scored, best=top_buckets, different=F.array_distinct(TERMS)
    )
    candidates = ranked.select(
        key, "prediction", "best", "different", F.explode("different").alias("term")
    )
    rank = F.array_position(F.col("best.bucket"), F.col("bucket")).cast("int")
    top_bucket_terms = (
        with_term_bucket(candidates, model.num_features)
        .withColumn("rank", rank)
        .filter(F.col("rank") > 0)
    )

    preceding_terms = F.filter("different", lambda other: other < F.col("term"))
    hashed = hash_terms(
        top_bucket_terms.withColumn(TERMS, preceding_terms),
        model.num_features,
        "earlier",
    )
    first_terms = with_expensive_columns(
        hashed, is_named=F.array_contains(active_indices("earlier"), F.col("bucket"))
    ).filter("not is_named")
    contribution = -F.element_at("best", F.col("rank"))["drag"]
    return first_terms.select(
        key, "rank", "prediction", "bucket", "term", contribution.alias("contribution")
    )


def _explain_texts(texts: DataFrame, model: StoredModel, count: int) -> DataFrame:
    """Explain distinct texts with a join. Only occurrences with a positive contribution are shuffled by text key."""
    scored = _score_terms(with_terms(texts), model).withColumn(TEXT_KEY_COL, text_key())
    occurrences = with_term_bucket(
        scored.select(
            TEXT_KEY_COL, "prediction", F.explode_outer(TERMS).alias("term")
        ).filter(F.col("term").isNotNull()),
        model.num_features,
    )
    positive_weights = model.weights.filter(
        F.col("idf") * F.col("weight") > 0
    ).withColumnRenamed("label", "prediction")
    contributions = (
        salted_join(
            occurrences, positive_weights, ["prediction", "bucket"], TEXT_KEY_COL
        )
        .repartition(TEXT_KEY_COL)
        .groupBy(TEXT_KEY_COL, "bucket", "prediction", "idf", "weight")
        .agg(F.min("term").alias("term"), F.count("*").alias("tf"))
        .withColumn("contribution", F.col("tf") * F.col("idf") * F.col("weight"))
    )
    rank = F.row_number().over(
        Window.partitionBy(TEXT_KEY_COL).orderBy(F.desc("contribution"), "bucket")
    )
    ranked = contributions.select(
        TEXT_KEY_COL, rank.alias("rank"), "prediction", "bucket", "term", "contribution"
    )
    return ranked.filter(F.col("rank") <= count)


def get_top_weights(
    weights: DataFrame, reviews: DataFrame, num_features: int, count: int = 20
) -> DataFrame:
    """Return the ``count`` largest positive ``weights`` per class, with the most frequent term of each bucket."""
    rank = F.row_number().over(
        Window.partitionBy("label").orderBy(F.desc("weight"), "bucket")
    )
    top_weights = (
        weights.filter(F.col("weight") > 0)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= count)
    )
    return (
        top_weights.join(
            get_top_term_per_bucket(reviews, num_features), "bucket", "left"
        )
        .fillna(0, ["occurrences", "n_terms"])
        .select("label", "rank", "bucket", "weight", "term", "occurrences", "n_terms")
    )


def is_broadcastable(model: StoredModel) -> bool:
    """Return whether the model is small enough to broadcast."""
    return len(model.classes) * model.num_features <= MAX_BROADCAST_WEIGHTS


def _score_terms(df: DataFrame, model: StoredModel) -> DataFrame:
    margins = F.col("margins")
    return _with_margins(
        hash_terms(df, model.num_features), model, COUNTS, "margins"
    ).withColumns(
        {
            "prediction": _predicted_class(margins, model),
            "margin": F.array_max(margins),
            "probability": 1 / _softmax_denominator(margins, model),
        }
    )


def _idf_scaled_weights(model: StoredModel) -> DataFrame:
    return model.weights.select(
        "label", "bucket", (F.col("idf") * F.col("weight")).alias("weight")
    )


def _dense_weights(model: StoredModel) -> np.ndarray:
    """Collect the IDF-scaled weights into a dense (class, bucket) matrix that applies to raw term counts."""
    weights_table = _idf_scaled_weights(model).toArrow()
    matrix = np.zeros((len(model.classes), model.num_features))
    matrix[
        np.searchsorted(model.classes, weights_table["label"]),
        weights_table["bucket"].to_numpy(),
    ] = weights_table["weight"]
    return matrix


def _with_margins(
    df: DataFrame, model: StoredModel, counts: str, output: str
) -> DataFrame:
    """Add the array column ``output`` of per-class margins, computed from the vector column ``counts``."""
    if is_broadcastable(model):
        classifier = classifiers.build_classifier(
            _dense_weights(model), model.intercepts, counts
        )
        classifier.setRawPredictionCol(output).setProbabilityCol("").setPredictionCol(
            ""
        )
        return with_expensive_columns(
            classifier.transform(df), **{output: values(output)}
        )
    if df.isStreaming:
        raise ValueError(
            f"{model.name!r} is too large to score a stream with; score each batch instead"
        )
    product = F.col("value") * F.col("weight")
    keyed = df.withColumn(TEXT_KEY_COL, text_key())
    distinct_texts = keyed.select(TEXT_KEY_COL, counts).dropDuplicates([TEXT_KEY_COL])
    dot_products = (
        salted_join(
            distinct_texts.select(TEXT_KEY_COL, cells(counts)),
            _idf_scaled_weights(model),
            ["bucket"],
            TEXT_KEY_COL,
        )
        .groupBy(TEXT_KEY_COL)
        .agg(
            F.array(
                *(
                    F.sum(F.when(F.col("label") == label, product))
                    for label in model.classes
                )
            ).alias(output)
        )
    )
    margins = [
        F.coalesce(F.col(output)[i], F.lit(0.0)) + intercept
        for i, intercept in enumerate(model.intercepts)
    ]
    return (
        keyed.join(dot_products, TEXT_KEY_COL, "left")
        .drop(TEXT_KEY_COL)
        .withColumn(output, F.array(*margins))
    )


def _predicted_class(margins: Column, model: StoredModel) -> Column:
    return F.lit(list(model.classes))[argmax(margins)]


def _class_margin(margins: Column, model: StoredModel, label: Column) -> Column:
    """Return the margin of the class ``label``, or null if the model has no such class."""
    return F.get(
        margins, (F.array_position(F.lit(list(model.classes)), label) - 1).cast("int")
    )


def _softmax_denominator(margins: Column, model: StoredModel) -> Column:
    """Return the softmax denominator, max-shifted to avoid overflow. It ranges from 1 to the number of classes."""
    return sum(
        F.exp(margins[i] - F.array_max(margins)) for i in range(len(model.classes))
    )
