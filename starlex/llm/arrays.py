"""NumPy views of the bytes, words and hashes in Arrow text columns, without creating a Python object per word.

A ragged array is stored as a flat array plus its ``bounds``: segment ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in slices of this size to bound task memory and improve CPU cache locality.
SLICE_BYTES = 2 << 20

WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
_WHITE_SPACE_PATTERN = re.compile(b"[%s]" % WHITE_SPACE)

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MAX_VECTORIZED_HASH_BYTES = 256


def sizes_to_bounds(sizes) -> np.ndarray:
    """Convert segment sizes to segment bounds."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1``."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. An empty segment sums to 0."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    if len(non_empty):
        sums[non_empty] = np.add.reduceat(values, bounds[non_empty], axis=0)
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of equal rows in the sorted columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Sorting is faster here than the hash table in ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def find_sorted(keys: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in the sorted ``keys``, or -1 if it is missing."""
    if not len(keys):
        return np.full(targets.shape, -1)
    indices = np.minimum(np.searchsorted(keys, targets), len(keys) - 1)
    return np.where(keys[indices] == targets, indices, -1)


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping half-open spans on a shared axis. Adjacent spans are merged only within the same group."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = run_start_mask(groups[order])
    is_new_span[1:] |= starts[1:] > max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    bounds, start = sizes_to_bounds(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``limit`` bytes each, without splitting any text."""
    return slice_by_size(np.asarray(pc.binary_length(texts).fill_null(0)) + 1, limit)


def iter_text_chunks(
    texts: pa.Array, limit: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield ``(row slice, texts)`` chunks of about ``limit`` bytes. Longer texts are split at whitespace."""
    for rows in iter_text_slices(texts, limit):
        data, start = unpack_binary(texts[rows])[0], 0
        while match := _WHITE_SPACE_PATTERN.search(data.data, start + limit):
            yield rows, pack_binary(
                data[start : match.start()], sizes_to_bounds([match.start() - start])
            )
            start = match.start()
        yield rows, (
            pack_binary(data[start:], sizes_to_bounds([len(data) - start]))
            if start
            else texts[rows]
        )


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and bounds of a string or binary column. Nulls become empty segments."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of each segment."""
    offsets = (bounds * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def to_struct_lists(bounds: np.ndarray, **fields: np.ndarray) -> pa.Array:
    """Build a column with one list of structs per segment."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(bounds.astype(np.int32), structs)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def stable_hash(data: bytes) -> int:
    """Return a 64-bit hash that is deterministic across processes."""
    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little")


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte sliding window at each byte offset as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_ranges(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range."""
    windows = uint64_windows(data)
    hashes = mix64(
        (sizes.astype(np.uint64) * GOLDEN_RATIO_64)
        ^ (windows[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)])
    )
    for i in np.flatnonzero(sizes > _MAX_VECTORIZED_HASH_BYTES):
        hashes[i] = stable_hash(data[starts[i] : starts[i] + sizes[i]].tobytes())
    pending = np.flatnonzero((sizes > 8) & (sizes <= _MAX_VECTORIZED_HASH_BYTES))
    offset = 8
    while len(pending):
        remaining = sizes[pending] - offset
        chunk = (
            windows[starts[pending] + offset] & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining > 8]
        offset = offset + 8
    return hashes


class TokenizedTexts:
    """A batch of texts split into ASCII-lowercased words. A word is a run of non-separator bytes.

    ``starts`` and ``ends`` are each word's byte offsets in the concatenated texts. ``offsets`` holds the
    text boundaries in bytes, and ``bounds`` holds them in words.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITE_SPACE
    ):
        data, self.offsets = unpack_binary(texts)
        self._raw = data.tobytes().lower()
        self._separators = separators
        in_word = np.zeros(len(data) + 2, bool)
        in_word[1:-1] = np.frombuffer(
            self._raw.translate(bytes(code not in separators for code in range(256))),
            bool,
        )
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[self.offsets] = True
        self.starts = np.flatnonzero(in_word[1:] & is_boundary)
        self.ends = np.flatnonzero(in_word[:-1] & is_boundary)
        self.bounds = np.searchsorted(self.starts, self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_ranges(
            np.frombuffer(self._raw, np.uint8), self.starts, self.ends - self.starts
        )

    def strings(self) -> pa.Array:
        """Return the words as a binary column."""
        word_bytes = np.frombuffer(
            self._raw.translate(None, self._separators), np.uint8
        )
        return pack_binary(word_bytes, sizes_to_bounds(self.ends - self.starts))

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        dict_array = self.strings().dictionary_encode()
        return dict_array.dictionary, np.asarray(dict_array.indices)
