"""Batch-encode texts to token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starlex.llm.arrays import (
    sizes_to_bounds,
    pack_binary,
    slice_by_size,
    concat_ranges,
    unpack_binary,
)

_MAX_CACHED_CHUNKS = 1_000_000
_CHUNKS_PER_RUN = 256
_BYTES_PER_CALL = 1 << 17
_OVERLAP_TOKENS = 128

_BLANKS, _STOPS = b" \n", b",.!?;:"

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_SPACE_LEAD_BYTES = (0x80, 0x81, 0x9A, 0xC2)


class TextEncoder:
    """Caching encoder that returns the same ids as tokenizing each full text without special tokens.

    A byte-level tokenizer never merges whitespace with the preceding character, or punctuation with a letter.
    Texts can therefore be split at those points into roughly word-sized chunks, and each distinct chunk is
    encoded only once. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _get_token_byte_lengths(json.loads(tokenizer_json))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Texts must be valid UTF-8; nulls yield no ids."""
        data, offsets = unpack_binary(texts)
        if self._token_bytes is None:
            return self._encode_each(data, offsets)
        split_points = _find_safe_split_points(data)
        split_points[offsets] = True
        split_points = np.flatnonzero(split_points)
        chunks = pack_binary(data, split_points).dictionary_encode()
        cache_indices = self._remembered(chunks.dictionary)
        ids, bounds = unpack_binary(self._ids.take(cache_indices), np.uint32)
        chunk_indices = np.asarray(chunks.indices)
        sizes = np.diff(bounds)[chunk_indices]
        return (
            ids[concat_ranges(bounds[chunk_indices], sizes)],
            sizes_to_bounds(sizes)[np.searchsorted(split_points, offsets)],
        )

    def _forget(self) -> None:
        self._chunks = self._ids = pa.array([], pa.binary())

    def _remembered(self, chunks: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct chunk, encoding and caching any misses."""
        if len(self._chunks) > _MAX_CACHED_CHUNKS:
            self._forget()
        matches = np.asarray(pc.index_in(self._chunks, value_set=chunks).fill_null(-1))
        cache_indices = np.full(len(chunks), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._chunks) + np.arange(len(misses))
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_chunks(chunks.take(misses))]
        )
        self._chunks = pa.concat_arrays([self._chunks, chunks.take(misses)])
        return cache_indices

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode chunks that are safe to concatenate as one run, then split the ids by token byte length."""
        data, bounds = unpack_binary(chunks)
        is_run_boundary = ~_find_safe_split_points(data)[bounds]
        is_run_boundary[::_CHUNKS_PER_RUN] = True
        ids, _ = self._encode_each(data, bounds[is_run_boundary])
        return pack_binary(
            ids, np.searchsorted(sizes_to_bounds(self._token_bytes[ids]), bounds)
        )

    def _encode_each(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        texts = pack_binary(data, bounds).cast(pa.string())
        ids = [np.zeros(0, np.uint32)]
        sizes = []
        for batch_slice in slice_by_size(np.diff(bounds), _BYTES_PER_CALL):
            batch_data = data[bounds[batch_slice.start] : bounds[batch_slice.stop]]
            if (
                len(batch_data) > _BYTES_PER_CALL
                and (windowed_ids := self._encode_in_windows(batch_data)) is not None
            ):
                ids.append(windowed_ids)
                sizes.append(len(windowed_ids))
                continue
            encodings = self._tokenizer.encode_batch_fast(
                texts[batch_slice].to_pylist(), add_special_tokens=False
            )
            ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    np.uint32,
                )
            )
            sizes += map(len, encodings)
        return np.concatenate(ids), sizes_to_bounds(sizes)

    def _encode_in_windows(self, data: np.ndarray) -> np.ndarray | None:
        """Encode a long run in overlapping windows, since a single call needs about 100x the input size in memory.

        A token sequence is the byte-pair encoding of its text if the same holds for every adjacent pair of tokens.
        Consecutive windows can therefore be joined when their overlapping tokens match. Return None otherwise.
        """
        id_segments = []
        start = 0
        overlap_ids = np.zeros(0, np.uint32)
        while self._token_bytes is not None:
            window = (
                data[start : start + _BYTES_PER_CALL].tobytes().decode(errors="ignore")
            )
            ids = np.array(
                self._tokenizer.encode_batch_fast([window], add_special_tokens=False)[
                    0
                ].ids,
                np.uint32,
            )
            if not np.array_equal(ids[: len(overlap_ids)], overlap_ids):
                break
            if start + _BYTES_PER_CALL >= len(data):
                return np.concatenate([*id_segments, ids])
            token_offsets = start + sizes_to_bounds(
                self._token_bytes[ids[: -2 * _OVERLAP_TOKENS]]
            )
            if not (
                split_index := np.flatnonzero(data[token_offsets] & 0xC0 != 0x80)[-1]
            ):
                break
            id_segments.append(ids[:split_index])
            start = token_offsets[split_index]
            overlap_ids = ids[split_index : split_index + _OVERLAP_TOKENS]
        return None


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte positions where a byte-level tokenizer is guaranteed to start a token."""
    delimiter_mask = data.tobytes().translate(
        bytes(code in _BLANKS + _STOPS for code in range(256))
    )
    positions = np.flatnonzero(np.frombuffer(delimiter_mask, bool))
    prev_byte, second_prev_byte = (
        data.take(positions - lag, mode="clip") for lag in (1, 2)
    )
    may_be_space = (prev_byte <= 0x20) | (
        (prev_byte >= 0x80) & np.isin(second_prev_byte, _SPACE_LEAD_BYTES)
    )
    is_letter = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[
        positions[np.where(data[positions] <= 0x20, ~may_be_space, is_letter)]
    ] = True
    return is_split_point


def _get_token_byte_lengths(config: dict) -> np.ndarray | None:
    """Return the byte length of each token by id, or None if the tokenizer is not a plain byte-level BPE."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config.get("added_tokens") or []
    is_plain_bpe = (
        (pre_tokenizer.get("type"), model.get("type", "BPE")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        and not any(
            set(token["content"].encode()) & set(_BLANKS + _STOPS)
            for token in added_tokens
        )
    )
    if not is_plain_bpe:
        return None
    byte_lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.bincount(list(byte_lengths), list(byte_lengths.values())).astype(np.int64)
