"""Compute document frequencies, IDF weights and TF-IDF values as DataFrames.

A *frequency table* has one ``(bucket, doc_freq)`` row per used bucket, plus a row under the sentinel
``TOTAL_DOCS_BUCKET`` that holds the total document count. A single pass computes both counts, and
these tables can be added and subtracted, which keeps cross-validation, streaming and incremental
updates cheap. A table has at most one row per bucket, plus the sentinel row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlex.functions.vectors import active_indices, cells, inverse_document_frequency
from starlex.operators.features import (
    COUNTS,
    NUM_FEATURES,
    counts_column_name,
    with_term_counts,
    with_term_counts_by_width,
)
from starlex.operators.shaping import salted_join
from starlex.runtime import materialize

TOTAL_DOCS_BUCKET = -1

FREQUENCY_SCHEMA = "bucket int, doc_freq bigint"

# Broadcast IDF tables with up to this many buckets (about 50 MB).
MAX_BROADCAST_BUCKETS = 2**21


def aggregate_doc_frequencies(
    documents: DataFrame,
    buckets: Column,
    by: Sequence[str] = (),
    weight: Column | None = None,
) -> DataFrame:
    """Compute a frequency table per ``by`` group, where ``buckets`` holds each document's distinct buckets.

    A ``weight`` of -1 subtracts a document, and rows with a null array are ignored. Counts are partially
    aggregated before the shuffle, so a bucket that appears in every document does not cause skew.
    """
    exploded_df = documents.select(
        *by,
        (F.lit(1) if weight is None else weight).alias("weight"),
        F.explode(F.concat(F.array(F.lit(TOTAL_DOCS_BUCKET)), buckets)).alias("bucket"),
    )
    return exploded_df.groupBy(*by, "bucket").agg(F.sum("weight").alias("doc_freq"))


def compute_doc_frequencies(
    reviews: DataFrame, num_features: int = NUM_FEATURES
) -> DataFrame:
    """Compute the frequency table of a corpus."""
    return aggregate_doc_frequencies(
        with_term_counts(reviews, num_features), active_indices(COUNTS)
    )


def add_frequencies(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Sum two frequency tables, dropping buckets whose total is zero."""
    summed_df = (
        left_df.unionByName(right_df)
        .groupBy("bucket")
        .agg(F.sum("doc_freq").alias("doc_freq"))
    )
    return summed_df.filter(F.col("doc_freq") != 0)


def compute_idf_table(frequencies: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(by..., bucket, doc_freq, num_docs, idf)`` for each bucket of a frequency table.

    The input is read twice, so it should be stored or materialized.
    """
    is_total = F.col("bucket") == TOTAL_DOCS_BUCKET
    totals_df = frequencies.filter(is_total).select(
        *by, F.col("doc_freq").alias("num_docs")
    )
    if by:
        with_totals_df = frequencies.filter(~is_total).join(totals_df, list(by))
    else:
        with_totals_df = frequencies.filter(~is_total).withColumn(
            "num_docs", F.coalesce(totals_df.scalar(), F.lit(0))
        )
    idf = inverse_document_frequency(F.col("doc_freq"), F.col("num_docs"))
    return with_totals_df.select(
        *by, "bucket", "doc_freq", "num_docs", idf.alias("idf")
    )


def compute_dense_idf_table(
    frequencies: DataFrame, num_features: int = NUM_FEATURES
) -> DataFrame:
    """Return an IDF table with a row for every bucket, including unused ones. ``frequencies`` is evaluated once."""
    all_buckets_df = frequencies.sparkSession.range(
        TOTAL_DOCS_BUCKET, num_features
    ).select(F.col("id").cast("int").alias("bucket"))
    return compute_idf_table(
        materialize(
            all_buckets_df.join(frequencies, "bucket", "left").fillna(0, ["doc_freq"])
        )
    )


def fit_idf_table(reviews: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Compute the dense IDF table of a corpus; see ``compute_dense_idf_table``."""
    return compute_dense_idf_table(
        compute_doc_frequencies(reviews, num_features), num_features
    )


def build_idf_transformer(
    dense_idf_df: DataFrame, input_col: str, output_col: str
) -> Transformer:
    """Build a stage that scales the count vectors in ``input_col`` by the weights in a dense IDF table."""
    idf = (
        dense_idf_df.select("bucket", "idf")
        .toArrow()
        .sort_by("bucket")["idf"]
        .to_numpy()
    )
    return ElementwiseProduct(
        scalingVec=DenseVector(idf), inputCol=input_col, outputCol=output_col
    )


def compute_tfidf_entries(
    reviews: DataFrame,
    fitted_on: DataFrame,
    keep: Sequence[str],
    num_features: int = NUM_FEATURES,
) -> DataFrame:
    """Return ``(keep..., bucket, tfidf)`` for each bucket that a review uses, with IDF weights from ``fitted_on``.

    The first column in ``keep`` must be the review key. Zero values are retained, and no normalization is applied.
    """
    idf_df = fit_idf_table(fitted_on, num_features).select("bucket", "idf")
    counts_df = with_term_counts(reviews, num_features).select(*keep, cells(COUNTS))
    if num_features <= MAX_BROADCAST_BUCKETS:
        joined_df = counts_df.join(F.broadcast(idf_df), "bucket")
    else:
        joined_df = salted_join(counts_df, idf_df, ["bucket"], keep[0])
    return joined_df.select(
        *keep, "bucket", (F.col("value") * F.col("idf")).alias("tfidf")
    )


def compute_idf_by_held_out_fold(
    reviews: DataFrame, widths: Sequence[int], num_folds: int
) -> DataFrame:
    """Compute one IDF table per ``num_features`` and ``held_out_fold`` in a single pass over ``reviews``.

    Each document is counted once, in its own ``fold``. Each fold's counts are then added to every
    table that holds out a different fold.
    """
    max_width = max(widths)
    hashed_df = with_term_counts_by_width(
        reviews, [max_width, *(width for width in widths if max_width % width)]
    )

    def get_active_buckets(width: int) -> Column:
        if width == max_width or max_width % width:
            return active_indices(counts_column_name(width))
        # If the width divides the maximum width, derive its buckets by modulo instead of rehashing.
        return F.array_distinct(
            F.transform(
                active_indices(counts_column_name(max_width)),
                lambda bucket: bucket % width,
            )
        )

    width_structs = [
        F.struct(F.lit(w).alias("num_features"), get_active_buckets(w).alias("used"))
        for w in sorted(set(widths))
    ]
    per_fold_df = aggregate_doc_frequencies(
        hashed_df.select("fold", F.inline(F.array(*width_structs))),
        F.col("used"),
        by=["num_features", "fold"],
    )
    other_folds = F.array_remove(F.lit(list(range(num_folds))), F.col("fold"))
    group_cols = ["num_features", "held_out_fold"]
    summed_df = (
        per_fold_df.withColumn("held_out_fold", F.explode(other_folds))
        .groupBy(*group_cols, "bucket")
        .agg(F.sum("doc_freq").alias("doc_freq"))
    )
    return compute_idf_table(materialize(summed_df), group_cols)
