"""Partition documents into blocks of bounded size that can run corpus-wide lookups.

Each block deduplicates its keys, sending one request and receiving one response per distinct key.
This avoids skew: a word or passage shared by a third of all documents costs one entry per block, and no
document is ever joined on a hot key. The text is shuffled only once; every pass reuses that shuffle output.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starlex.llm.arrays import find_sorted, pack_binary, run_start_mask, unpack_binary
from starlex.llm.frames import ddl_to_arrow_schema, quoted_col, get_shuffle_partitions
from starlex.runtime import stored

BLOCK_BYTES = 8 << 20
_MIN_BLOCK_BYTES = 64 << 10
_ROW_OVERHEAD_BYTES = 64
_MAX_BLOCKS_PER_TASK = 16

_COUNTS_SCHEMA = "block int, bucket int, tags binary, counts binary"
_MAX_COUNT = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class DocumentBlocks:
    """Documents partitioned into blocks.

    ``rows`` has the columns ``block``, ``text`` and ``rest``, a struct of the remaining document columns.
    """

    rows: DataFrame
    count: int
    partitions: int
    columns: list[str]
    text: str

    @classmethod
    def deal(
        cls, docs_df: DataFrame, key: str, text: str, block_bytes: int = BLOCK_BYTES
    ) -> DocumentBlocks:
        """Hash-partition documents by key and text, so that task retries produce the same blocks.

        If rows with the same key and text would overflow a block, the hash is salted with each row's position.
        Positions are not deterministic across retries, so the salted rows are materialized.
        """
        df = docs_df.select(
            F.xxhash64(quoted_col(key), quoted_col(text)).alias("block"),
            quoted_col(text).alias("text"),
            F.struct(
                *(quoted_col(name) for name in docs_df.columns if name != text)
            ).alias("rest"),
        )
        total_bytes, max_duplicate_bytes = _sizes(df)
        if max_duplicate_bytes > block_bytes:
            df = stored(
                df.withColumn(
                    "block", F.xxhash64("block", F.monotonically_increasing_id())
                ),
                "salted",
            )
        min_blocks = math.ceil(total_bytes / block_bytes)
        target_partitions = min(
            get_shuffle_partitions(docs_df.sparkSession),
            math.ceil(total_bytes / min(block_bytes, _MIN_BLOCK_BYTES)),
        )
        num_partitions = max(
            target_partitions, math.ceil(min_blocks / _MAX_BLOCKS_PER_TASK)
        )
        num_blocks = num_partitions * math.ceil(min_blocks / num_partitions)
        df = df.withColumn("block", F.pmod("block", F.lit(num_blocks)).cast("int"))
        return cls(
            df.repartitionById(num_partitions, "block"),
            num_blocks,
            num_partitions,
            docs_df.columns,
            text,
        )

    def grouped(self, df: DataFrame, id_col: str):
        """Group ``df`` by a block or bucket ID, with the same number of groups in every task."""
        return df.repartitionById(self.partitions, id_col).groupBy(id_col)

    def ask(
        self, func: Callable[[pa.Table], pa.Table], output_schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block and return the resulting rows."""
        return self.rows.groupBy("block").applyInArrow(func, output_schema)

    def answered(
        self,
        responses_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        output_schema,
    ) -> DataFrame:
        """Cogroup each block with its lookup responses and apply ``func`` to the pair."""
        return (
            self.rows.groupBy("block")
            .cogroup(self.grouped(responses_df, "block"))
            .applyInArrow(func, output_schema)
        )

    def annotated(
        self,
        responses_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], Mapping],
        ddl: str,
    ) -> DataFrame:
        """Add the ``ddl`` columns computed by ``func`` to the documents, replacing columns of the same name."""
        added_schema = StructType.fromDDL(ddl)
        output_schema = StructType(
            [self.rows.schema["text"], self.rows.schema["rest"], *added_schema]
        )
        arrow_schema = to_arrow_schema(output_schema)

        def annotate_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "text": block["text"],
                    "rest": block["rest"],
                    **func(block, responses),
                },
                arrow_schema,
            )

        passthrough_names = [
            name for name in self.columns if name.lower() not in added_schema.names
        ]
        passthrough_cols = [
            (F.col("text") if name == self.text else F.col("rest")[name]).alias(name)
            for name in passthrough_names
        ]
        return self.answered(responses_df, annotate_block, output_schema).select(
            *passthrough_cols, *added_schema.names
        )

    def count_hashes(
        self, hash_func: Callable[[pa.ChunkedArray], np.ndarray]
    ) -> DataFrame:
        """Compute corpus-wide counts of the hashes from each block's texts. Read the result with ``HashCounts``."""
        buckets = self.count
        schema = ddl_to_arrow_schema(_COUNTS_SCHEMA)

        def count_block(block: pa.Table) -> pa.Table:
            slots, counts = np.unique(
                _slots(hash_func(block["text"]), buckets), return_counts=True
            )
            return _pack_counts(
                np.full(len(slots), block["block"][0].as_py()), slots, counts, schema
            )

        def merge_counts(partial_counts: pa.Table) -> pa.Table:
            block_ids, slots, counts = _unpack_counts(partial_counts)
            _, inverse = np.unique(slots, return_inverse=True)
            totals = np.bincount(inverse, counts)[inverse]
            is_duplicate = totals > 1
            return _pack_counts(
                block_ids[is_duplicate],
                slots[is_duplicate],
                totals[is_duplicate],
                schema,
            )

        return self.grouped(
            self.ask(count_block, _COUNTS_SCHEMA), "bucket"
        ).applyInArrow(merge_counts, _COUNTS_SCHEMA)


class HashCounts:
    """Corpus-wide occurrence counts for the hashes in one block.

    Hashes are compared only by bucket and 32 additional bits, so collisions can overcount but never undercount.
    All blocks see the same count for the same hash.
    """

    def __init__(self, responses: pa.Table, buckets: int):
        _, slots, counts = _unpack_counts(responses)
        order = np.argsort(slots)
        self._slots = slots[order]
        self._counts = np.append(counts[order], np.uint32(1))
        self._buckets = buckets

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the count of each hash."""
        return self._counts[find_sorted(self._slots, _slots(hashes, self._buckets))]


def hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Return the bucket ID of each hash."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def _sizes(df: DataFrame) -> tuple[int, int]:
    """Return the total bytes and the most bytes added by duplicates of one row. Only hashes and sizes are shuffled."""
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_OVERHEAD_BYTES
    group_sizes_df = df.groupBy("block").agg(
        F.sum(row_bytes).alias("all"), F.max(row_bytes).alias("one")
    )
    total_bytes, max_duplicate_bytes = group_sizes_df.agg(
        F.sum("all"), F.max(F.col("all") - F.col("one"))
    ).first()
    return total_bytes or 1, max_duplicate_bytes or 0


def _slots(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hash_to_bucket(hashes, buckets) << np.uint64(32)) | hashes.astype(np.uint32)


def _pack_counts(
    block_ids: np.ndarray, slots: np.ndarray, counts: np.ndarray, schema: pa.Schema
) -> pa.Table:
    """Pack consecutive entries with the same block and bucket into one row."""
    bucket_ids = (slots >> np.uint64(32)).astype(np.int32)
    run_starts = np.flatnonzero(run_start_mask(block_ids, bucket_ids))
    bounds = np.append(run_starts, len(slots))
    packed = [
        pack_binary(values.astype(np.uint32), bounds)
        for values in (slots, np.minimum(counts, _MAX_COUNT))
    ]
    return pa.table(
        [block_ids[run_starts], bucket_ids[run_starts], *packed], schema=schema
    )


def _unpack_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    tags, bounds = unpack_binary(table["tags"], np.uint32)
    block_ids, bucket_ids = (
        np.repeat(np.asarray(table[name]), np.diff(bounds))
        for name in ("block", "bucket")
    )
    return (
        block_ids,
        (bucket_ids.astype(np.uint64) << np.uint64(32)) | tags,
        unpack_binary(table["counts"], np.uint32)[0],
    )
