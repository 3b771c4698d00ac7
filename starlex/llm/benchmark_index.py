"""Compile benchmark items into suffix automata on the executors, to be broadcast once as flat arrays.

Items are sharded across automata of bounded size, so the build runs in parallel and uses little memory.
A seed prefilter avoids scanning each text with every automaton. Every window of an item contains one of that item's
seeds (n-grams of half the window size), so only the regions around a seed hash hit can match, and only in an
automaton that contains the seed. The automata verify candidates against the actual words, so matching is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starlex.llm.arrays import (
    GOLDEN_RATIO_64,
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    sizes_to_bounds,
    distinct,
    merge_spans,
    bounds_to_segment_ids,
    concat_ranges,
    unpack_binary,
)
from starlex.llm.automaton import SuffixAutomaton
from starlex.llm.frames import ddl_to_arrow_schema

_COMPILED_SCHEMA = "automaton binary, words array<binary>, keys array<string>, seeds binary, seed_sizes array<long>"
_PREFILTER_BITS = 24


def compile_automata(
    items_df: DataFrame, num_automata: int, window: int
) -> list[bytes]:
    """Build one automaton per ``number`` from ``(key, text, number)`` rows and collect them as compressed bytes."""
    schema = ddl_to_arrow_schema(_COMPILED_SCHEMA)

    def compile_shard(shard: pa.Table) -> pa.Table:
        tokens = TokenizedTexts(shard["text"], NOT_ALPHANUMERIC)
        vocabulary, symbols = tokens.encoded()
        automaton = SuffixAutomaton.of(
            [item.tolist() for item in np.split(symbols, tokens.bounds[1:-1])], window
        )
        seeds, seed_sizes = _seeds(tokens, window)
        row = (
            automaton.flat().tobytes(),
            vocabulary.to_pylist(),
            shard["key"].to_pylist(),
            seeds.tobytes(),
            seed_sizes,
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            sink, schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as writer:
            writer.write_batch(
                pa.record_batch([[value] for value in row], schema=schema)
            )
        return pa.table({"compiled": [sink.getvalue().to_pybytes()]})

    compiled_df = (
        items_df.repartitionById(num_automata, "number")
        .groupBy("number")
        .applyInArrow(compile_shard, "compiled binary")
    )
    return compiled_df.toArrow()["compiled"].to_pylist()


class BenchmarkIndex:
    """Task-local index over the compiled automata. Seeds are loaded eagerly and automata lazily."""

    def __init__(self, compiled: list[bytes], window: int):
        self._compiled = compiled
        self._window = window
        self._opened = {}
        seed_batches = [_read(data, 3, 4) for data in compiled]
        seeds = [unpack_binary(batch["seeds"], np.uint64)[0] for batch in seed_batches]
        self._sizes = {
            size for batch in seed_batches for size in batch["seed_sizes"][0].as_py()
        }
        self._seeds = np.concatenate([np.zeros(0, np.uint64), *seeds])
        order = np.argsort(self._seeds)
        self._seeds = self._seeds[order]
        self._holders = bounds_to_segment_ids(sizes_to_bounds(list(map(len, seeds))))[
            order
        ]
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[_prefilter_slots(self._seeds)] = True

    def matches(
        self, tokens: TokenizedTexts
    ) -> Iterator[tuple[np.ndarray, list[tuple[int, str]]]]:
        """Yield the matched windows and the ``(text index, item key)`` pairs for each candidate automaton.

        The windows array has four rows: text index, end offset in words, window size, and the length of the longest
        match ending at that offset.
        """
        seed_positions, automaton_ids = self._seeded(tokens.hashes())
        words = tokens.strings() if len(seed_positions) else None
        for automaton_id in distinct(automaton_ids).tolist():
            automaton, vocabulary, keys = self._open(automaton_id)
            positions = seed_positions[automaton_ids == automaton_id]
            row_ids = np.searchsorted(tokens.bounds, positions, "right") - 1
            starts = np.maximum(positions - self._window + 1, tokens.bounds[row_ids])
            starts, ends = merge_spans(
                starts,
                np.minimum(positions + self._window, tokens.bounds[row_ids + 1]),
                row_ids,
            )
            word_indices = concat_ranges(starts, ends - starts)
            span_bounds = sizes_to_bounds(ends - starts)
            symbols = np.asarray(
                pc.index_in(words.take(word_indices), value_set=vocabulary).fill_null(
                    -1
                )
            )
            hits = np.fromiter(
                automaton.scan(memoryview(np.insert(symbols, span_bounds, -1))),
                (np.int64, 4),
            )
            last_word_indices = np.insert(word_indices, span_bounds, -1)[hits[:, 0] - 1]
            row_ids = np.searchsorted(tokens.bounds, last_word_indices, "right") - 1
            row_set_pairs = (
                divmod(packed, 1 << 32)
                for packed in distinct((row_ids << 32) + hits[:, 2]).tolist()
            )
            row_key_pairs = [
                (row_id, keys[item])
                for row_id, set_id in row_set_pairs
                for item in automaton.items(set_id)
            ]
            yield np.stack(
                [row_ids, last_word_indices + 1, hits[:, 1], hits[:, 3]]
            ), row_key_pairs

    def _seeded(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and automaton IDs of seed hash hits, one entry per automaton with the seed."""
        hits = [np.zeros((2, 0), np.int64)]
        for size, ngram_hashes in _iter_ngram_hashes(
            hashes, max(self._sizes, default=0)
        ):
            if size in self._sizes:
                positions = np.flatnonzero(
                    self._sieve.take(_prefilter_slots(ngram_hashes))
                )
                left, right = (
                    np.searchsorted(self._seeds, ngram_hashes[positions], side)
                    for side in ("left", "right")
                )
                hits.append(
                    np.stack(
                        [
                            np.repeat(positions, right - left),
                            self._holders[concat_ranges(left, right - left)],
                        ]
                    )
                )
        return tuple(np.hstack(hits))

    def _open(
        self, automaton_id: int
    ) -> tuple[SuffixAutomaton, pa.Array, list[str | None]]:
        if automaton_id not in self._opened:
            serialized, vocabulary, keys = _read(
                self._compiled[automaton_id], 0, 1, 2
            ).columns
            automaton = SuffixAutomaton.from_flat(
                unpack_binary(serialized, np.int32)[0]
            )
            self._opened[automaton_id] = (
                automaton,
                vocabulary[0].values,
                keys[0].as_py(),
            )
        return self._opened[automaton_id]


def _read(compiled: bytes, *column_indices: int) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(
        included_fields=list(column_indices), use_threads=False
    )
    return pa.ipc.open_stream(compiled, options=options).read_next_batch()


def _prefilter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _PREFILTER_BITS)).view(np.int64)


def _iter_ngram_hashes(
    hashes: np.ndarray, max_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram size up to ``max_size`` with the hashes of the n-grams starting at each word."""
    ngram_hashes = hashes
    for size in range(1, max_size + 1):
        yield size, ngram_hashes
        ngram_hashes = ngram_hashes[:-1] * GOLDEN_RATIO_64 + hashes[size:]


def _seeds(items: TokenizedTexts, window: int) -> tuple[np.ndarray, list[int]]:
    """Return the distinct seed hashes and seed sizes.

    Seeds are non-overlapping half windows taken from the start of each item, or the entire item if it is shorter.
    """
    half_window = (window + 1) // 2
    lengths = np.diff(items.bounds)
    seed_counts = np.maximum(lengths // half_window, np.sign(lengths))
    item_indices = bounds_to_segment_ids(sizes_to_bounds(seed_counts))
    starts = items.bounds[item_indices] + half_window * concat_ranges(
        0 * seed_counts, seed_counts
    )
    sizes = np.minimum(lengths, half_window)[item_indices]
    seeds = [
        ngram_hashes[starts[sizes == size]]
        for size, ngram_hashes in _iter_ngram_hashes(items.hashes(), half_window)
    ]
    return distinct(np.concatenate(seeds)), distinct(sizes).tolist()
