"""Load and save linear text models as ``stored_*`` tables, which any SQL engine can read and write."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlex.runtime import create_small_df
from starlex.sources.tables import read_table

# Default model names used by jobs.
RATING_MODEL = "stars_wide"
SENTIMENT_MODEL = "sentiment"


@dataclass(frozen=True)
class StoredModel:
    """A linear model whose margin per class is ``intercept + sum(count * idf * weight)`` over a review's buckets.

    ``classes`` is sorted ascending and ``intercepts`` is aligned with it. ``weights`` is the sparse table
    ``(label, bucket, idf, weight)``. A binomial model stores only class 1; class 0 is added with a
    constant margin of 0, so softmax reduces to the logistic function.
    """

    name: str
    num_features: int
    is_binomial: bool
    classes: tuple[int, ...]
    intercepts: tuple[float, ...]
    weights: DataFrame


def load_models(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> list[StoredModel]:
    """Load all stored models, or only the one called ``name``. Weights are read lazily."""
    metadata_df = read_table(spark, data_dir, "stored_models").join(
        read_table(spark, data_dir, "stored_intercepts"), "model_name"
    )
    if name is not None:
        metadata_df = metadata_df.filter(F.col("model_name") == name)
    intercepts_by_model: dict[tuple[str, str, int], dict[int, float]] = {}
    for row in metadata_df.collect():
        intercepts_by_model.setdefault(
            (row.model_name, row.family, row.num_features), {}
        )[row.label] = row.intercept

    weights_df = read_table(spark, data_dir, "stored_weights").join(
        read_table(spark, data_dir, "stored_idf"), ["model_name", "bucket"]
    )
    models = []
    for (model_name, family, num_features), class_intercepts in sorted(
        intercepts_by_model.items()
    ):
        is_binomial = family == "binomial"
        model_weights_df = weights_df.filter(
            (F.col("model_name") == model_name)
            & F.col("label").isin(list(class_intercepts))
            & F.col("bucket").between(0, num_features - 1)
        ).select("label", "bucket", "idf", "weight")
        classes, intercepts = zip(
            *sorted(
                (
                    {0: 0.0, **class_intercepts} if is_binomial else class_intercepts
                ).items()
            ),
            strict=True,
        )
        models.append(
            StoredModel(
                model_name,
                num_features,
                is_binomial,
                classes,
                intercepts,
                model_weights_df,
            )
        )
    return models


def save_model(spark: SparkSession, folder: str, model: StoredModel) -> None:
    """Write ``model`` as four tables in a new ``folder``. It cannot be loaded until all four are complete."""
    family = "binomial" if model.is_binomial else "multinomial"
    intercept_rows = list(zip(model.classes, model.intercepts, strict=True))[
        1 if model.is_binomial else 0 :
    ]
    tables = {
        "stored_weights": model.weights.select("label", "bucket", "weight"),
        "stored_idf": model.weights.select("bucket", "idf").distinct(),
        "stored_intercepts": create_small_df(
            spark, intercept_rows, "label int, intercept double"
        ),
        "stored_models": create_small_df(
            spark, [(family, model.num_features)], "family string, num_features int"
        ),
    }
    for name, df in tables.items():
        df.select(F.lit(model.name).alias("model_name"), "*").write.parquet(
            f"{folder}/{name}.parquet"
        )


def load_model(spark: SparkSession, data_dir: str, name: str) -> StoredModel:
    """Load the stored model called ``name``."""
    models = load_models(spark, data_dir, name)
    if not models:
        raise KeyError(f"{data_dir} holds no model named {name!r} with intercepts")
    return models[0]
