"""Exact substring deduplication: use suffix arrays to find every byte in a passage repeated in the corpus.

A corpus-wide suffix array does not fit on one machine, so the work is partitioned without losing matches:

1. Each window of ``length`` bytes selects an anchor (a minimizer) based only on its content, so identical
   windows select identical anchors. Consecutive windows that share an anchor form an excerpt.
2. Anchors are counted. An excerpt with a unique anchor cannot contain a repeat and is not shuffled.
3. The remaining excerpts are shuffled by anchor, and each task builds a suffix array over its excerpts.
   Adjacent suffixes with a long enough common prefix are the repeats.

Each block deduplicates its excerpts before the shuffle and sends their counts. To handle skew, the windows
around a hot anchor are shuffled individually by their own hashes, so even a passage found in a third of all
documents is spread across all tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlex.llm.arrays import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    sizes_to_bounds,
    hash_ranges,
    merge_spans,
    to_struct_lists,
    uint64_windows,
    bounds_to_segment_ids,
    run_start_mask,
    slice_by_size,
    concat_ranges,
    unpack_binary,
)
from starlex.llm.blocks import BLOCK_BYTES, DocumentBlocks, HashCounts, hash_to_bucket
from starlex.llm.frames import (
    ddl_to_arrow_schema,
    quoted_col,
    unique_column_name,
    remove_spans,
)
from starlex.llm.suffix_array import build_suffix_array

_EXCERPTS_SCHEMA = "block int, bucket int, number int, route long, lead int, copies long, excerpt binary"
_EXTENTS_SCHEMA = "block int, number int, low int, high int"
_SPANS_SCHEMA = "spans array<struct<start: long, end: long>>"

_WINDOWS_PER_SCAN = 1 << 15
_POSITION_BITS = np.uint64(24)
_SORT_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class RepeatSettings:
    """``length`` is the minimum repeat length in bytes. The other settings affect performance, never results.

    ``crowd`` is the skew threshold: the windows of an anchor with more occurrences are shuffled individually.
    """

    length: int = 200
    crowd: int = 50_000
    block_bytes: int = BLOCK_BYTES

    @property
    def anchor(self) -> int:
        """Anchor length in bytes: long enough to be selective, short enough to be shared by many windows."""
        return max(1, self.length // 3)

    @property
    def cell(self) -> int:
        """Number of bytes per suffix array symbol."""
        return max(1, self.length // 6)


def find_repeats(
    docs: DataFrame,
    settings: RepeatSettings = RepeatSettings(),
    whole_characters: bool = False,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``spans``: the maximal byte ranges covered by ``length``-byte substrings that occur more than once.

    All occurrences are marked, including the first. They may overlap or be in the same document, but never
    cross a document boundary. ``whole_characters`` shrinks each span to UTF-8 character boundaries.

    Each row is a separate document, so duplicate rows match each other regardless of ``key``. Null, empty
    or short text has no spans, long text is not truncated, and empty input yields empty output. Other
    columns pass through, but an existing ``spans`` column is overwritten.
    """
    blocks = DocumentBlocks.deal(docs, key, text, settings.block_bytes)
    num_buckets = blocks.count
    excerpt_schema = ddl_to_arrow_schema(_EXCERPTS_SCHEMA)
    extent_schema = ddl_to_arrow_schema(_EXTENTS_SCHEMA)

    def emit_excerpts(block: pa.Table, counts: pa.Table) -> pa.Table:
        excerpts = _Excerpts(block["text"], HashCounts(counts, num_buckets), settings)
        return pa.table(
            excerpts.to_send(block["block"][0].as_py(), num_buckets), excerpt_schema
        )

    def find_extents(excerpts: pa.Table) -> pa.Table:
        return pa.table(_search_bucket(excerpts, settings), extent_schema)

    def build_spans(block: pa.Table, counts_and_extents: pa.Table) -> dict:
        is_count = pc.is_valid(counts_and_extents["tags"])
        excerpts = _Excerpts(
            block["text"],
            HashCounts(counts_and_extents.filter(is_count), num_buckets),
            settings,
        )
        return {
            "spans": excerpts.spans(
                counts_and_extents.filter(pc.invert(is_count)), whole_characters
            )
        }

    counts = blocks.count_hashes(
        lambda texts: _find_anchored_excerpts(*unpack_binary(texts), settings)[3]
    )
    extents = blocks.grouped(
        blocks.answered(counts, emit_excerpts, _EXCERPTS_SCHEMA), "bucket"
    ).applyInArrow(find_extents, _EXTENTS_SCHEMA)
    return blocks.annotated(
        counts.unionByName(extents, allowMissingColumns=True),
        build_spans,
        _SPANS_SCHEMA,
    )


def remove_repeats(
    docs: DataFrame,
    settings: RepeatSettings = RepeatSettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove repeated passages from each document, respecting character boundaries.

    Documents that become empty are dropped. Documents without repeats are unchanged, even if their text
    is null or empty. All other columns pass through.
    """
    temp_col = unique_column_name(docs, "spans")
    spans_df = find_repeats(
        docs.withColumnRenamed("spans", temp_col), settings, True, key, text
    )
    deduped_df = spans_df.withColumn(
        text, remove_spans(quoted_col(text), F.col("spans")).cast("string")
    )
    return (
        deduped_df.filter((F.size("spans") == 0) | (quoted_col(text) != ""))
        .drop("spans")
        .toDF(*docs.columns)
    )


def _find_anchored_excerpts(
    data: np.ndarray, offsets: np.ndarray, settings: RepeatSettings
) -> tuple[np.ndarray, ...]:
    """Return the start, end, anchor position and anchor hash of every excerpt.

    A window's anchor is the position whose leading bytes have the minimum hash. Ties go to the leftmost.
    """
    num_candidates = settings.length - settings.anchor + 1
    prefixes = uint64_windows(data)
    mask = LOW_BYTE_MASKS[min(8, settings.anchor)]
    window_anchors = np.empty(max(0, len(data) - settings.length + 1), np.int32)
    positions = np.arange(_WINDOWS_PER_SCAN + num_candidates, dtype=np.uint64)
    for scan_start in range(0, len(window_anchors), _WINDOWS_PER_SCAN):
        count = min(_WINDOWS_PER_SCAN, len(window_anchors) - scan_start)
        hashes = (
            (
                (prefixes[scan_start : scan_start + count + num_candidates - 1] & mask)
                * GOLDEN_RATIO_64
            )
            >> _POSITION_BITS
            << _POSITION_BITS
        )
        rolling_min = hashes | positions[: len(hashes)]
        width = 1
        while width < num_candidates:
            step = min(width, num_candidates - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        window_anchors[scan_start : scan_start + count] = (
            rolling_min.astype(np.int32) & ((1 << int(_POSITION_BITS)) - 1)
        ) + scan_start
    for end in offsets[1:-1].tolist():
        window_anchors[max(0, end - settings.length + 1) : end] = -1

    bounds = np.append(
        np.flatnonzero(run_start_mask(window_anchors)), len(window_anchors)
    )
    within_doc = window_anchors[bounds[:-1]] >= 0
    starts = bounds[:-1][within_doc]
    ends = bounds[1:][within_doc] + settings.length - 1
    anchors = window_anchors[starts].astype(np.int64)
    return (
        starts,
        ends,
        anchors,
        hash_ranges(data, anchors, np.full(len(anchors), settings.anchor)),
    )


class _Excerpts:
    """The candidate excerpts of one block, and the deduplicated pieces that represent them in the shuffle.

    A piece is a whole excerpt or, for a hot anchor, a single window. Piece IDs are assigned in lexicographic
    byte order, so they do not depend on the row order within the block.
    """

    def __init__(
        self, texts: pa.ChunkedArray, counts: HashCounts, settings: RepeatSettings
    ):
        self.data, self.offsets = unpack_binary(texts)
        starts, ends, anchors, shuffle_keys = _find_anchored_excerpts(
            self.data, self.offsets, settings
        )
        occurrences = counts.of(shuffle_keys)
        is_candidate = occurrences > 1
        self.starts = starts[is_candidate]
        ends = ends[is_candidate]
        anchors = anchors[is_candidate]
        shuffle_keys = shuffle_keys[is_candidate]
        raw = self.data.tobytes()
        _, self.kind, unique_idx = _deduplicate_ranges(raw, self.starts, ends)

        is_hot = occurrences[is_candidate][unique_idx] > settings.crowd
        sizes = (ends - self.starts)[unique_idx]
        part_counts = np.where(is_hot, sizes - settings.length + 1, 1)
        self.parent = bounds_to_segment_ids(sizes_to_bounds(part_counts))
        self.shift = concat_ranges(np.zeros(len(part_counts), np.int64), part_counts)
        part_starts = self.starts[unique_idx][self.parent] + self.shift
        part_sizes = np.where(is_hot, settings.length, sizes)[self.parent]
        self.pieces, self.piece, first_idx = _deduplicate_ranges(
            raw, part_starts, part_starts + part_sizes
        )

        source_idx = unique_idx[self.parent[first_idx]]
        is_hot_piece = is_hot[self.parent[first_idx]]
        self.copies = np.bincount(
            self.piece, np.bincount(self.kind)[self.parent]
        ).astype(np.int64)
        self.leads = np.where(is_hot_piece, 0, (anchors - self.starts)[source_idx])
        self.routes = shuffle_keys[source_idx]
        self.routes[is_hot_piece] = hash_ranges(
            self.data,
            part_starts[first_idx][is_hot_piece],
            part_sizes[first_idx][is_hot_piece],
        )

    def to_send(self, block_id: int, num_buckets: int) -> dict:
        """Return one shuffle row per piece, bucketed by hash so that matching pieces are co-located."""
        return {
            "block": np.full(len(self.pieces), block_id),
            "bucket": hash_to_bucket(self.routes, num_buckets),
            "number": np.arange(len(self.pieces)),
            "route": self.routes.view(np.int64),
            "lead": self.leads,
            "copies": self.copies,
            "excerpt": self.pieces,
        }

    def spans(self, extents: pa.Table, whole_characters: bool) -> pa.Array:
        """Map the repeated extents of the pieces back to merged spans for each document."""
        low, high = np.zeros((2, len(self.pieces)), np.int64)
        piece_ids = np.asarray(extents["number"])
        low[piece_ids], high[piece_ids] = np.asarray(extents["low"]), np.asarray(
            extents["high"]
        )
        part_has_repeat = high[self.piece] > 0
        excerpt_low = np.full(len(self.kind), len(self.data))
        excerpt_high = np.zeros(len(self.kind), np.int64)
        np.minimum.at(
            excerpt_low,
            self.parent[part_has_repeat],
            (self.shift + low[self.piece])[part_has_repeat],
        )
        np.maximum.at(
            excerpt_high,
            self.parent[part_has_repeat],
            (self.shift + high[self.piece])[part_has_repeat],
        )

        has_repeat = excerpt_high[self.kind] > 0
        starts = (self.starts + excerpt_low[self.kind])[has_repeat]
        ends = (self.starts + excerpt_high[self.kind])[has_repeat]
        starts, ends = merge_spans(
            starts, ends, np.searchsorted(self.offsets, starts, "right")
        )
        if whole_characters:
            is_continuation_byte = np.append(self.data & 0xC0 == 0x80, False)
            for _ in range(3):
                starts = starts + is_continuation_byte[starts]
                ends = ends - is_continuation_byte[ends]
            starts, ends = starts[starts < ends], ends[starts < ends]
        bounds = np.searchsorted(starts, self.offsets)
        doc_starts = self.offsets[bounds_to_segment_ids(bounds)]
        return to_struct_lists(bounds, start=starts - doc_starts, end=ends - doc_starts)


def _deduplicate_ranges(
    raw: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Return the sorted distinct byte strings, each range's string ID, and the index of each string's first range."""
    seen: dict[bytes, int] = {}
    ranges = enumerate(zip(starts.tolist(), ends.tolist(), strict=True))
    first_idx = np.fromiter(
        (seen.setdefault(raw[start:end], index) for index, (start, end) in ranges),
        np.int64,
    )
    unique_strings = sorted(seen)
    unique_idx = np.fromiter(map(seen.get, unique_strings), np.int64)
    string_ids = np.zeros(len(starts), np.int64)
    string_ids[unique_idx] = np.arange(len(unique_idx))
    return unique_strings, string_ids[first_idx], unique_idx


def _search_bucket(excerpts: pa.Table, settings: RepeatSettings) -> dict:
    """Return the repeated extent of each excerpt in a bucket that has one, processing shuffle keys in batches."""
    encoded = excerpts["excerpt"].combine_chunks().dictionary_encode()
    excerpt_ids = np.asarray(encoded.indices)
    num_unique = len(encoded.dictionary)
    occurrences = np.bincount(excerpt_ids, np.asarray(excerpts["copies"]))
    shuffle_keys, anchor_offsets = np.zeros((2, num_unique), np.int64)
    shuffle_keys[excerpt_ids], anchor_offsets[excerpt_ids] = np.asarray(
        excerpts["route"]
    ), np.asarray(excerpts["lead"])

    order = np.argsort(shuffle_keys)
    bounds = np.append(np.flatnonzero(run_start_mask(shuffle_keys[order])), num_unique)
    byte_bounds = sizes_to_bounds(
        np.asarray(pc.binary_length(encoded.dictionary))[order]
    )[bounds]
    low, high = np.zeros((2, num_unique), np.int64)
    for batch in slice_by_size(np.diff(byte_bounds), _SORT_BATCH_BYTES):
        batch_ids = order[bounds[batch.start] : bounds[batch.stop]]
        data, offsets = unpack_binary(encoded.dictionary.take(batch_ids))
        low[batch_ids], high[batch_ids] = _find_repeated_extents(
            data, offsets, anchor_offsets[batch_ids], occurrences[batch_ids], settings
        )
    has_repeat = high[excerpt_ids] > 0
    columns = {
        "block": excerpts["block"],
        "number": excerpts["number"],
        "low": low[excerpt_ids],
        "high": high[excerpt_ids],
    }
    return {name: np.asarray(values)[has_repeat] for name, values in columns.items()}


def _find_repeated_extents(
    data: np.ndarray,
    offsets: np.ndarray,
    anchor_offsets: np.ndarray,
    occurrences: np.ndarray,
    settings: RepeatSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte range covered by each excerpt's repeated windows, which all overlap at its anchor.

    Excerpts are padded to align their anchors to cell boundaries, so identical windows are split identically
    and each cell can be one suffix array symbol. A window starting ``lookback`` bytes before a cell is repeated
    if another suffix in the same LCP interval, at depth ``length - lookback``, is preceded by the same bytes.
    """
    length = settings.length
    cell_size = settings.cell
    sizes = np.diff(offsets)
    cell_bounds = sizes_to_bounds(
        (-anchor_offsets % cell_size + sizes + cell_size - 1) // cell_size
    )
    excerpt_starts = cell_bounds[:-1] * cell_size + -anchor_offsets % cell_size
    padded = np.zeros(cell_bounds[-1] * cell_size + length, np.uint8)
    padded[concat_ranges(excerpt_starts, sizes)] = data
    _, symbols = np.unique(padded[:-length].view(f"S{cell_size}"), return_inverse=True)

    suffixes = build_suffix_array(symbols)
    excerpt_ids = bounds_to_segment_ids(cell_bounds)[suffixes]
    local_pos = suffixes * cell_size - excerpt_starts[excerpt_ids]
    is_valid = (local_pos >= 0) & (
        local_pos < (sizes - length + cell_size)[excerpt_ids]
    )
    excerpt_ids = excerpt_ids[is_valid]
    local_pos = local_pos[is_valid]
    padded_pos = suffixes[is_valid] * cell_size
    prefixes = sliding_window_view(padded, length)[padded_pos]
    mismatches = prefixes[1:] != prefixes[:-1]
    lcp = np.append(
        0, np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), length)
    )

    max_start = (sizes - length)[excerpt_ids]
    weights = occurrences[excerpt_ids]
    low = sizes.copy()
    high = np.zeros(len(sizes), np.int64)
    context_ids = np.zeros(len(padded_pos), np.int64)
    for lookback in range(cell_size):
        in_bounds = np.flatnonzero(
            (local_pos >= lookback) & (local_pos - lookback <= max_start)
        )
        interval_ids = np.cumsum(lcp < length - lookback)
        _, window_ids = np.unique(
            interval_ids[in_bounds] * len(padded_pos) + context_ids[in_bounds],
            return_inverse=True,
        )
        repeated = in_bounds[
            np.bincount(window_ids, weights[in_bounds])[window_ids] > 1
        ]
        np.minimum.at(low, excerpt_ids[repeated], local_pos[repeated] - lookback)
        np.maximum.at(
            high, excerpt_ids[repeated], local_pos[repeated] - lookback + length
        )
        _, context_ids = np.unique(
            context_ids * 256 + padded[padded_pos - lookback - 1], return_inverse=True
        )
    return low, high
