"""Pack tokenized documents into fixed-length training sequences with little padding.

A document is split into chunks only if it exceeds the sequence length. ``packing_plan`` needs only the
histogram of chunk lengths, which has one entry per possible length. Each chunk is then joined to its slot in
the plan by its rank among the chunks of the same length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starlex.llm.arrays import (
    sizes_to_bounds,
    bounds_to_segment_ids,
    pack_binary,
    concat_ranges,
)
from starlex.llm.frames import (
    iter_bounded_batches,
    quoted_col,
    with_salted_row_number,
    unique_column_name,
)
from starlex.llm.packing_plan import plan_packing
from starlex.llm.token_ids import TextEncoder
from starlex.runtime import create_small_df, stored

SEQUENCE_LENGTH = 1024
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_CHUNKS_SCHEMA = "start long, length long, doc_tokens long, ids binary"
_PLACEMENTS_SCHEMA = (
    "length long, first_rank long, end_rank long, first_sequence long, offset long"
)


def tokenize_and_chunk(
    docs_df: DataFrame,
    tokenizer_file: str | None = None,
    window: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
    key: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it into chunks of ``window`` tokens plus any remainder.

    Each chunk has the document's ``key``, its ``start`` and ``length`` within the document, ``doc_tokens``, and
    its token ``ids`` as little-endian uint32 values. ``tokenizer_file`` is read on the driver and defaults to a
    byte-level vocabulary in the ``TOKENIZER_DIR`` directory.

    Null or empty text yields only the EOS token, and long text is not truncated. Duplicate rows and null keys each
    get their own chunks. Empty input produces no chunks, and only ``key`` and ``text_col`` are read.
    """
    tokenizer_json = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    text_df = docs_df.select(
        quoted_col(key).alias("key"),
        F.make_valid_utf8(quoted_col(text_col)).alias("text"),
    )
    spark_schema = StructType(
        [text_df.schema["key"], *StructType.fromDDL(_CHUNKS_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer threading because Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = TextEncoder(tokenizer_json)
        for batch in iter_bounded_batches(batches):
            ids, bounds = encoder.encode(batch["text"])
            ids = np.insert(ids, bounds[1:], eos_id).astype("<u4")
            doc_lengths = np.diff(bounds) + 1
            chunk_counts = -(-doc_lengths // window)
            doc_idx = bounds_to_segment_ids(sizes_to_bounds(chunk_counts))
            starts = (
                concat_ranges(np.zeros(len(chunk_counts), np.int64), chunk_counts)
                * window
            )
            lengths = np.minimum(doc_lengths[doc_idx] - starts, window)
            columns = [
                batch["key"].take(doc_idx),
                starts,
                lengths,
                doc_lengths[doc_idx],
                pack_binary(ids, sizes_to_bounds(lengths)),
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    return text_df.mapInArrow(chunk_partition, spark_schema).withColumnRenamed(
        "key", key
    )


def assign_chunks_to_sequences(
    chunks_df: DataFrame,
    window: int = SEQUENCE_LENGTH,
    order_cols: Sequence[str] = ("doc_id", "start"),
    stripes: int = 256,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks whose ``length`` is between 1 and ``window``.

    Sequences are numbered from 0, and each is filled contiguously from offset 0. The chunks are materialized first
    because they are read more than once. Chunks of the same length are ranked across up to ``stripes`` salt buckets,
    ordered by a hash of ``order_cols``; ties get consecutive ranks. Empty input produces empty output. Other columns
    pass through, unless their names collide with an output column.
    """
    chunks_df = stored(chunks_df.drop("sequence_id", "offset"), "pieces")
    histogram = np.zeros(window + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, window), F.col("length"))
    for length, count in chunks_df.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length from 1 to {window}.")
        histogram[length] = count

    rank_col = unique_column_name(chunks_df, "rank")
    ranked_df = with_salted_row_number(
        chunks_df, "length", order_cols, rank_col, stripes
    )
    # Safe to broadcast: the plan has only a few rows per possible length, regardless of the number of chunks.
    plan_df = F.broadcast(
        create_small_df(
            chunks_df.sparkSession, _iter_placements(histogram), _PLACEMENTS_SCHEMA
        )
    )
    join_condition = (ranked_df["length"] == plan_df["length"]) & ranked_df[
        rank_col
    ].between(plan_df["first_rank"], plan_df["end_rank"] - 1)
    sequence_id = (
        plan_df["first_sequence"] + ranked_df[rank_col] - plan_df["first_rank"]
    )
    return (
        ranked_df.join(plan_df, join_condition)
        .select(ranked_df["*"], sequence_id.alias("sequence_id"), plan_df["offset"])
        .drop(rank_col)
    )


def assemble_sequences(
    assigned_df: DataFrame,
    window: int = SEQUENCE_LENGTH,
    pad_id: int = 0,
    key: str = "doc_id",
) -> DataFrame:
    """Aggregate chunks into one row per sequence, with padded binary ``ids``, ``n_tokens`` and chunk ``offsets``.

    ``doc_ids`` and ``starts`` give each chunk's source document and its start position in that document.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", quoted_col(key).alias("key"), "start", "ids"))
    ).alias("parts")
    return _format_sequences(
        assigned_df.groupBy("sequence_id").agg(
            F.sum("length").alias("n_tokens"), sorted_chunks
        ),
        window,
        pad_id,
    )


def build_sequences(
    chunks_df: DataFrame,
    window: int = SEQUENCE_LENGTH,
    pad_id: int = 0,
    key: str = "doc_id",
) -> DataFrame:
    """Pack the output of ``tokenize_and_chunk`` into sequences, shuffling as few token ids as possible.

    A full-length chunk is already a sequence and is numbered within its partition. Partial chunks are assigned by
    length alone and only then joined back to their token ids. Sequence ids are consecutive from 0; empty input
    produces no sequences.
    """
    helper_cols = {
        "piece": F.monotonically_increasing_id(),
        "is_full": (F.col("length") == window).cast("int"),
    }
    chunks_df = stored(
        chunks_df.withColumnRenamed(key, "key").withColumns(helper_cols),
        "pieces",
        ["is_full"],
    )
    row_id = F.monotonically_increasing_id()
    full_chunks_df = (
        chunks_df.where("is_full = 1")
        .withColumn("serial", row_id)
        .withColumn("task", F.shiftright("serial", 33))
    )
    partition_counts = sorted(full_chunks_df.groupBy("task").count().collect())
    partition_offsets = sizes_to_bounds(
        [count for _, count in partition_counts]
    ).tolist()
    id_shifts = [
        (partition_id, offset - (partition_id << 33))
        for (partition_id, _), offset in zip(
            partition_counts, partition_offsets, strict=False
        )
    ]
    full_sequences_df = full_chunks_df.join(
        F.broadcast(
            create_small_df(chunks_df.sparkSession, id_shifts, "task long, shift long")
        ),
        "task",
    ).select(
        (F.col("serial") + F.col("shift")).alias("sequence_id"),
        F.col("length").alias("n_tokens"),
        F.array(
            F.struct(F.lit(0).cast("long").alias("offset"), "key", "start", "ids")
        ).alias("parts"),
    )

    partial_chunks_df = chunks_df.where("is_full = 0")
    assigned_df = assign_chunks_to_sequences(
        partial_chunks_df.select("key", "start", "length", "piece"),
        window,
        ("key", "start", "piece"),
    )
    assigned_df = assigned_df.withColumn(
        "sequence_id", F.col("sequence_id") + partition_offsets[-1]
    )
    packed_df = assemble_sequences(
        assigned_df.join(partial_chunks_df.select("piece", "ids"), "piece"),
        window,
        pad_id,
        "key",
    )
    return _format_sequences(full_sequences_df, window, pad_id).union(packed_df)


def _format_sequences(sequences_df: DataFrame, window: int, pad_id: int) -> DataFrame:
    ids = F.aggregate(
        F.col("parts.ids"), F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    padded_ids = F.rpad(ids, 4 * window, F.lit(pad_id.to_bytes(4, "little")))
    columns = (
        "sequence_id",
        padded_ids,
        "n_tokens",
        "parts.offset",
        "parts.key",
        "parts.start",
    )
    return sequences_df.select(*columns).toDF(
        "sequence_id", "ids", "n_tokens", "offsets", "doc_ids", "starts"
    )


def _iter_placements(histogram: np.ndarray) -> Iterator[tuple[int, ...]]:
    """For each slot of each pattern in the plan, yield the range of ranks that fills it in consecutive sequences."""
    next_rank, sequence_id = [0] * len(histogram), 0
    for pattern, repeats in plan_packing(histogram):
        offset = 0
        for length in pattern:
            yield length, next_rank[length], next_rank[
                length
            ] + repeats, sequence_id, offset
            next_rank[length] += repeats
            offset += length
        sequence_id += repeats
