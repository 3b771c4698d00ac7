"""Threshold tuning for binary classifiers: confusion counts per threshold and ROC AUC."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlex.runtime import cached, create_small_df

THRESHOLD_PERCENTS = range(1, 100)

# Margins are split into about this many quantile ranges, which are ranked in parallel.
NUM_MARGIN_RANGES = 200


def compute_threshold_curve(scored: DataFrame) -> DataFrame:
    """Compute metrics for each threshold ``percent`` from 1 to 99, predicting positive if ``p_positive`` exceeds it.

    ``scored`` must also have a ``margin`` and a ``label`` of 0 or 1. ``precision`` is 0 if there are no positive
    predictions; ``tpr``, ``fpr`` and ``auc`` are null if their denominator is 0.
    """
    spark = scored.sparkSession
    is_positive = F.col("label") == 1
    # Pre-aggregate by margin to avoid skew: even a text shared by a third of all reviews collapses to one row.
    aggregated = scored.groupBy("margin", "p_positive").agg(
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
    )
    threshold_bin = F.size(
        F.filter(
            F.lit([percent / 100 for percent in THRESHOLD_PERCENTS]),
            lambda t: F.col("p_positive") > t,
        )
    )
    with cached(aggregated) as margin_counts:
        histogram = (
            margin_counts.groupBy(threshold_bin)
            .agg(F.sum("positives"), F.sum("negatives"))
            .collect()
        )
        positives, negatives = (
            sum(row[col_idx] for row in histogram) for col_idx in (1, 2)
        )
        auc = (
            _count_concordant_pairs(margin_counts) / positives / negatives
            if positives and negatives
            else None
        )

    rows = []
    for percent in THRESHOLD_PERCENTS:
        tp, fp = (
            sum(row[col_idx] for row in histogram if row[0] >= percent)
            for col_idx in (1, 2)
        )
        tpr = tp / positives if positives else None
        fpr = fp / negatives if negatives else None
        rows.append(
            (
                percent,
                tp,
                fp,
                positives - tp,
                negatives - fp,
                tp / max(tp + fp, 1),
                tpr,
                fpr,
                auc,
            )
        )
    counts_schema = "percent int, tp bigint, fp bigint, fn bigint, tn bigint"
    return create_small_df(
        spark,
        rows,
        f"{counts_schema}, precision double, tpr double, fpr double, auc double",
    )


def _count_concordant_pairs(margin_counts: DataFrame) -> float:
    """Count the (positive, negative) pairs in which the positive row has the higher margin. Ties count as half.

    Pairs within a margin range are counted with a running sum, and pairs across ranges from the range totals.
    """
    boundaries = sorted(
        set(
            margin_counts.approxQuantile(
                "margin",
                [i / NUM_MARGIN_RANGES for i in range(1, NUM_MARGIN_RANGES)],
                0.1 / NUM_MARGIN_RANGES,
            )
        )
    )
    binned = margin_counts.withColumn(
        "range",
        F.size(
            F.filter(F.lit(boundaries), lambda boundary: F.col("margin") > boundary)
        ),
    )
    negatives_below = (
        F.sum("negatives").over(Window.partitionBy("range").orderBy("margin"))
        - F.col("negatives") / 2
    )
    pair_counts = binned.withColumn("pairs", F.col("positives") * negatives_below)
    range_totals = pair_counts.groupBy("range").sum("pairs", "positives", "negatives")
    pairs, cumulative_negatives = 0.0, 0
    for _, pairs_in_range, positives, negatives in sorted(range_totals.collect()):
        pairs = pairs + pairs_in_range + positives * cumulative_negatives
        cumulative_negatives = cumulative_negatives + negatives
    return pairs
