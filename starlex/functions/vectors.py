"""SQL expressions over MLlib vectors and score arrays that avoid densifying sparse vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def active_indices(vector: Column | str) -> Column:
    """Return the stored indices of a sparse vector, in ascending order."""
    return F.unwrap_udt(vector)["indices"]


def values(vector: Column | str) -> Column:
    """Return the stored values: every element of a dense vector, or those at ``active_indices`` of a sparse one."""
    return F.unwrap_udt(vector)["values"]


def cells(vector: Column | str) -> Column:
    """Explode a sparse vector into one ``(bucket, value)`` row per stored entry."""
    return F.inline(
        F.arrays_zip(
            active_indices(vector).alias("bucket"), values(vector).alias("value")
        )
    )


def total(array_col: Column) -> Column:
    """Sum an array of doubles. Returns 0 for an empty array."""
    return F.aggregate(array_col, F.lit(0.0), lambda acc, x: acc + x)


def argmax(scores: Column) -> Column:
    """Return the zero-based index of the highest score, taking the first on ties."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def inverse_document_frequency(doc_freq: Column, num_docs: Column) -> Column:
    """Compute MLlib's smoothed IDF, which is 0 for a term in every document and finite for an unseen term."""
    return F.log((num_docs + 1) / (doc_freq + 1))
