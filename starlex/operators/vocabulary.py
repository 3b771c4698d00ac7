"""Vocabulary reports for a corpus: keywords, hash collisions, drift and cardinality estimates.

Terms are aggregated as strings first, so hashing and joins process each distinct term once rather
than once per occurrence.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlex.functions.text import is_stop_word, extract_terms, tokens
from starlex.functions.vectors import inverse_document_frequency
from starlex.operators.features import NUM_FEATURES, explode_terms, with_term_bucket
from starlex.operators.frequencies import MAX_BROADCAST_BUCKETS
from starlex.runtime import materialize, create_small_df

# Size limit for broadcasting a vocabulary, and the per-entry overhead on top of the term's text.
MAX_BROADCAST_BYTES = 64 * 2**20
ENTRY_BYTES = 48

# Sketches are pre-aggregated into this many groups so that no single task merges one from every partition.
MERGE_GROUPS = 64


def count_term_occurrences(reviews_df: DataFrame) -> DataFrame:
    """Return ``(term, occurrences)`` for each distinct term."""
    return (
        explode_terms(reviews_df).groupBy("term").agg(F.count("*").alias("occurrences"))
    )


def get_top_terms(
    reviews_df: DataFrame,
    group_col: str,
    top_n: int,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the ``top_n`` terms by TF-IDF score for each non-null ``group_col`` value, ranked from 1.

    Terms are not hashed and empty terms are ignored. The IDF is computed over all of ``reviews_df``. Large
    groups do not cause skew: their terms are spread across tasks, and each task emits only its local top N.
    """
    # Add the empty term to every document so that its document frequency equals the document count.
    doc_terms_df = reviews_df.select(
        F.explode(F.array_union(tokens(), F.array(F.lit("")))).alias("term")
    )
    vocabulary_df = materialize(
        doc_terms_df.filter(~is_stop_word("term"))
        .groupBy("term")
        .agg(F.count("*").alias("doc_freq"))
    )
    num_docs = vocabulary_df.filter(F.col("term") == "").select("doc_freq").scalar()
    term_counts_df = (
        explode_terms(reviews_df.filter(F.col(group_col).isNotNull()), group_col)
        .filter(F.col("term") != "")
        .groupBy(group_col, "term")
        .agg(F.count("*").alias("occurrences"))
    )
    scored_df = _with_doc_freq(
        term_counts_df, group_col, vocabulary_df, max_broadcast_bytes
    ).withColumn(
        "score",
        F.col("occurrences") * inverse_document_frequency(F.col("doc_freq"), num_docs),
    )
    rank = F.row_number().over(
        Window.partitionBy(group_col).orderBy(F.desc("score"), "term")
    )
    ranked_df = scored_df.select(
        group_col, rank.alias("rank"), "term", "occurrences", "doc_freq", "score"
    )
    return ranked_df.filter(F.col("rank") <= top_n)


def _with_doc_freq(
    df: DataFrame, group_col: str, vocabulary_df: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    """Join ``doc_freq`` onto each row by term, broadcasting at most ``max_broadcast_bytes`` of the vocabulary.

    If the vocabulary is larger, a term is broadcast only if its fraction of the total document frequency
    exceeds its fraction of the byte limit. The frequency fractions sum to one, so the limit holds. This covers
    the hot keys that would skew the join; their rows are salted, and rare terms use a sort-merge join.
    """
    entry_bytes = F.octet_length("term") + ENTRY_BYTES
    total_bytes, total_doc_freq = vocabulary_df.agg(
        F.sum(entry_bytes), F.sum("doc_freq")
    ).first()
    if (total_bytes or 0) <= max_broadcast_bytes:
        return df.join(F.broadcast(vocabulary_df), "term")
    hot_terms_df = vocabulary_df.filter(
        F.col("doc_freq") / total_doc_freq > entry_bytes / max_broadcast_bytes
    ).toDF("term", "common_freq")
    return (
        df.join(F.broadcast(hot_terms_df), "term", "left")
        .withColumn(
            "salt",
            F.when(F.col("common_freq").isNull(), 0).otherwise(F.hash(group_col)),
        )
        .join(
            vocabulary_df.withColumn("salt", F.lit(0)).hint("merge"),
            ["term", "salt"],
            "left",
        )
        .select(*df.columns, F.coalesce("common_freq", "doc_freq").alias("doc_freq"))
    )


def compute_hash_collisions(reviews_df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """For each width, count the buckets with hash collisions and the fraction of term occurrences they hold."""
    widths = sorted(set(widths))
    hashed_df = count_term_occurrences(reviews_df)
    for width in widths:
        hashed_df = with_term_bucket(hashed_df, width, f"bucket_{width}")
    bucket_structs = [
        F.struct(F.lit(w).alias("num_features"), F.col(f"bucket_{w}").alias("bucket"))
        for w in widths
    ]
    bucket_stats_df = (
        hashed_df.select("occurrences", F.inline(F.array(*bucket_structs)))
        .groupBy("num_features", "bucket")
        .agg(F.count("*").alias("terms"), F.sum("occurrences").alias("occurrences"))
        .drop("bucket")
    )
    placeholders_df = create_small_df(
        reviews_df.sparkSession,
        [(width, 0, 0) for width in widths],
        "num_features int, terms bigint, occurrences bigint",
    )
    has_collision = F.col("terms") > 1
    colliding_occurrences = F.sum(
        F.when(has_collision, F.col("occurrences")).otherwise(0)
    )
    return (
        bucket_stats_df.unionByName(placeholders_df)
        .groupBy("num_features")
        .agg(
            F.sum("terms").alias("n_terms"),
            F.count_if(F.col("terms") > 0).alias("used_buckets"),
            F.count_if(has_collision).alias("shared_buckets"),
            F.max("terms").alias("max_terms"),
            F.try_divide(colliding_occurrences, F.sum("occurrences")).alias(
                "shared_share"
            ),
        )
    )


def get_top_term_per_bucket(
    reviews_df: DataFrame, num_features: int = NUM_FEATURES
) -> DataFrame:
    """Return each non-empty bucket's most frequent ``term``, that term's ``occurrences``, and the bucket's ``n_terms``."""
    top_term = F.min(F.struct((-F.col("occurrences")).alias("negated"), "term"))
    return (
        with_term_bucket(count_term_occurrences(reviews_df), num_features)
        .groupBy("bucket")
        .agg(top_term.alias("top"), F.count("*").alias("n_terms"))
        .select(
            "bucket",
            "top.term",
            (-F.col("top.negated")).alias("occurrences"),
            "n_terms",
        )
    )


def compute_vocabulary_drift(
    incoming_df: DataFrame,
    baseline_df: DataFrame,
    period_col: str,
    num_features: int = NUM_FEATURES,
) -> DataFrame:
    """Per period, count the incoming term occurrences whose term, or whose bucket, is absent from ``baseline_df``."""
    term = F.col("term")
    known_terms_df = explode_terms(baseline_df).distinct()
    known_buckets_df = (
        with_term_bucket(known_terms_df, num_features).select("bucket").distinct()
    )
    if num_features <= MAX_BROADCAST_BUCKETS:
        known_buckets_df = F.broadcast(known_buckets_df)
    # Count each review once: on its first term, or on the null row from posexplode_outer if it has no terms.
    term_counts_df = (
        incoming_df.select(
            period_col, F.posexplode_outer(extract_terms()).alias("position", "term")
        )
        .groupBy(period_col, "term")
        .agg(
            F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("reviews"),
            F.count(term).alias("occurrences"),
        )
        .withColumn("term", F.coalesce(term, F.lit("")))
    )
    joined_df = with_term_bucket(
        term_counts_df.join(
            known_terms_df.withColumn("term_known", F.lit(True)), "term", "left"
        ),
        num_features,
    ).join(known_buckets_df.withColumn("bucket_known", F.lit(True)), "bucket", "left")
    known_flag_by_metric = {
        "n_new_terms": "term_known",
        "n_new_bucket_terms": "bucket_known",
    }
    return joined_df.groupBy(period_col).agg(
        F.sum("reviews").alias("n_events"),
        F.sum("occurrences").alias("n_terms"),
        *(
            F.sum(F.when(F.col(flag_col), 0).otherwise(F.col("occurrences"))).alias(
                metric
            )
            for metric, flag_col in known_flag_by_metric.items()
        ),
    )


def estimate_vocabulary(
    reviews_df: DataFrame, group_col: str, lg_config_k: int = 14
) -> DataFrame:
    """Return review, term and approximate distinct term counts per group, plus a total row flagged ``is_total``.

    A single pass builds a HyperLogLog sketch per group, with a standard error of 0.8% by default. The
    overall estimate comes from the union of those sketches, so no terms are shuffled.
    """
    term_hash = F.when(~is_stop_word("term"), F.xxhash64("term"))
    occurrences_df = reviews_df.select(
        group_col, F.posexplode_outer(tokens()).alias("position", "term")
    ).select(
        group_col,
        "position",
        term_hash.alias("term_hash"),
        (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group"),
    )
    sketches_df = occurrences_df.groupBy(group_col, "merge_group").agg(
        F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("n_reviews"),
        F.count("term_hash").alias("n_terms"),
        F.hll_sketch_agg("term_hash", lg_config_k).alias("sketch"),
    )
    agg_exprs = [
        F.coalesce(F.sum("n_reviews"), F.lit(0)).alias("n_reviews"),
        F.coalesce(F.sum("n_terms"), F.lit(0)).alias("n_terms"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("distinct_terms"),
    ]
    group_stats_df = sketches_df.groupBy(group_col).agg(
        F.lit(False).alias("is_total"), *agg_exprs
    )
    return group_stats_df.unionByName(
        sketches_df.agg(F.lit(True).alias("is_total"), *agg_exprs),
        allowMissingColumns=True,
    )


def estimate_length_quantiles(
    reviews_df: DataFrame,
    group_col: str,
    percentiles: Sequence[int],
    relative_error: float = 0.001,
) -> DataFrame:
    """Return approximate percentiles of review length in terms, with one row per group and percentile."""
    quantiles = F.percentile_approx(
        "length",
        [percentile / 100 for percentile in percentiles],
        math.ceil(1 / relative_error),
    )
    return (
        reviews_df.select(group_col, F.size(extract_terms()).alias("length"))
        .groupBy(group_col)
        .agg(F.count("*").alias("n_reviews"), quantiles.alias("length"))
        .select(
            group_col,
            "n_reviews",
            F.inline(F.arrays_zip(F.lit(list(percentiles)).alias("percent"), "length")),
        )
        .select(group_col, "percent", "n_reviews", "length")
    )


def estimate_frequent_terms(
    reviews_df: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Return all non-empty terms with a relative frequency of at least ``min_support``, and none below half of it.

    Each task keeps a fixed-size frequent-items sketch, so the vocabulary is never shuffled. The
    sketch bounds the count error at ``min_support / 4`` of all occurrences.
    """
    max_items_tracked = math.ceil(20 / min_support)
    sketches_df = (
        explode_terms(reviews_df)
        .filter(F.col("term") != "")
        .withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(term, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("terms"),
        )
    )
    # Spark cannot combine zero sketches. Grouping by a constant skips the aggregation on empty input.
    return (
        sketches_df.groupBy(F.lit(True))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
            F.sum("terms").alias("total"),
        )
        .select(
            "total",
            F.inline(
                F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_support)})")
            ),
        )
        .filter(F.col("count") >= 0.75 * min_support * F.col("total"))
        .select(
            F.col("item").alias("term"),
            F.col("count").alias("occurrences"),
            F.col("total").alias("total_terms"),
        )
    )
