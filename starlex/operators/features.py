"""Hashed term counts. Every step here works row by row, so none of them shuffles."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.ml import Transformer
from pyspark.ml.feature import HashingTF, SQLTransformer, StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlex.functions.text import (
    default_stop_words,
    is_stop_word,
    extract_terms,
    tokens,
    tokens_sql,
)
from starlex.functions.vectors import active_indices
from starlex.operators.shaping import with_expensive_columns

NUM_FEATURES = 100_000

TERMS = "terms"
COUNTS = "counts"


def with_terms(
    reviews: DataFrame, stop_words: Sequence[str] | None = None
) -> DataFrame:
    """Add the array ``terms``: each review's tokens less the stop words."""
    return reviews.withColumn(TERMS, extract_terms(stop_words=stop_words))


def explode_terms(reviews: DataFrame, *keep: str) -> DataFrame:
    """One ``term`` row per occurrence, beside the columns ``keep``, for aggregations over terms.

    Stop words go after the explosion, which keeps the whole step in generated code.
    """
    return reviews.select(*keep, F.explode(tokens()).alias("term")).filter(
        ~is_stop_word("term")
    )


def hash_terms(
    rows: DataFrame, num_features: int = NUM_FEATURES, output: str = COUNTS
) -> DataFrame:
    """Add a sparse vector that counts each row's ``terms`` in ``num_features`` hash buckets.

    SQL's ``hash`` cannot stand in for MLlib's: the two differ on the last bytes of most terms.
    """
    return HashingTF(
        inputCol=TERMS, outputCol=output, numFeatures=num_features
    ).transform(rows)


def with_term_counts(
    reviews: DataFrame,
    num_features: int = NUM_FEATURES,
    stop_words: Sequence[str] | None = None,
) -> DataFrame:
    """Add the sparse vector ``counts`` of each review's hashed terms."""
    return hash_terms(with_terms(reviews, stop_words), num_features).drop(TERMS)


def counts_column_name(num_features: int) -> str:
    """The column in which ``with_counts_at`` puts the vector of this width."""
    return f"{COUNTS}_{num_features}"


def with_term_counts_by_width(
    reviews: DataFrame, widths: Iterable[int], stop_words: Sequence[str] | None = None
) -> DataFrame:
    """Add one count vector per distinct width, tokenizing each review once."""
    rows = with_terms(reviews, stop_words)
    for width in sorted(set(widths)):
        rows = hash_terms(rows, width, counts_column_name(width))
    return rows.drop(TERMS)


def with_buckets(reviews: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Add the array ``buckets`` of the distinct hash buckets that each review uses."""
    return (
        with_term_counts(reviews, num_features)
        .withColumn("buckets", active_indices(COUNTS))
        .drop(COUNTS)
    )


def with_term_bucket(
    rows: DataFrame, num_features: int = NUM_FEATURES, output: str = "bucket"
) -> DataFrame:
    """Add the hash bucket of each row's single ``term``."""
    hashed = hash_terms(
        rows.withColumn(TERMS, F.array("term")), num_features, "term_vector"
    )
    return with_expensive_columns(
        hashed, **{output: active_indices("term_vector")[0]}
    ).drop(TERMS, "term_vector")


def build_term_count_stages(
    num_features: int, stop_words: Sequence[str] | None = None
) -> list[Transformer]:
    """``with_counts`` as stock MLlib stages, which can be saved as part of a model."""
    words = list(default_stop_words() if stop_words is None else stop_words)
    return [
        SQLTransformer(statement=f"SELECT *, {tokens_sql()} AS tokens FROM __THIS__"),
        StopWordsRemover(
            inputCol="tokens",
            outputCol=TERMS,
            stopWords=words,
            caseSensitive=True,
            locale="en",
        ),
        HashingTF(inputCol=TERMS, outputCol=COUNTS, numFeatures=num_features),
    ]
