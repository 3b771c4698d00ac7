"""Compact count vectors by dropping unused hash buckets.

Every solver task returns a dense gradient, and the optimizer keeps a history of these vectors, so each pass scales
with the vector width regardless of sparsity. An unused bucket has zero gradient and its weight stays 0. Dropping it
does not change predictions for these rows, which is all that cross-validation needs from its fitted models.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, nullcontext

from pyspark.ml.feature import VectorSlicer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlex.functions import vectors
from starlex.runtime import cached, materialize

# Skip compaction above this fraction of used buckets: a second cache would cost more than the shorter gradients save.
MAX_USED_SHARE = 0.5


def used_buckets(rows: DataFrame, columns: list[str]) -> dict[str, list[int]]:
    """Return the sorted buckets used by each vector column, in a single pass. Columns that use none are omitted."""
    if not columns:
        return {}
    indices = F.array(*map(vectors.active_indices, columns))
    buckets_df = (
        rows.select(F.posexplode(indices))
        .select("pos", F.explode("col").alias("bucket"))
        .distinct()
    )
    buckets_by_position = (
        buckets_df.groupBy("pos").agg(F.sort_array(F.collect_list("bucket"))).collect()
    )
    return {columns[position]: buckets for position, buckets in buckets_by_position}


@contextmanager
def compact_features(rows: DataFrame, widths: Mapping[str, int]) -> Iterator[DataFrame]:
    """Yield the cached ``rows`` with the used buckets of each sparse column in ``widths`` reindexed from 0, in order.

    The result preserves partitioning and stays cached within the context. A model fitted on it is valid only for
    these rows. It is also checkpointed, so the solver's many short tasks need not each deserialize the plan that
    read the text.
    """
    compacted_df = rows
    for column, buckets in used_buckets(rows, list(widths)).items():
        if len(buckets) <= MAX_USED_SHARE * widths[column]:
            compacted_df = _slice_vector_column(compacted_df, column, buckets)
    with (
        nullcontext(rows)
        if compacted_df is rows
        else cached(materialize(compacted_df.select(rows.columns)))
    ) as cached_df:
        yield cached_df


def _slice_vector_column(rows: DataFrame, column: str, buckets: list[int]) -> DataFrame:
    slicer = VectorSlicer(inputCol=column)
    # Send the buckets as JSON; passing a list would take one JVM call per element.
    slicer._java_obj.setIndices(
        slicer._java_obj.indices().jsonDecode(json.dumps(buckets))
    )
    return (
        slicer.transform(rows)
        .drop(column)
        .withColumnRenamed(slicer.getOutputCol(), column)
    )
