"""A generalised suffix automaton: the minimal automaton that recognises every substring of a set of sequences.

It is built with dictionaries and then converted to a few flat int32 arrays, about 50 bytes per input symbol.
The arrays can be stored, broadcast and read without copying.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np


class SuffixAutomaton(NamedTuple):
    """Matches item windows against a stream of symbols, in time independent of the number of items.

    A window is ``window_size`` consecutive symbols of an item, or the entire item if it is shorter. Each state has a
    suffix ``link``, the length of its ``longest`` string, a range of transitions (``move_*``) sorted by symbol, and a
    linked list of the windows that are suffixes of its strings. Items with the same window share an item set.
    """

    link: np.ndarray
    longest: np.ndarray
    move_bounds: np.ndarray
    move_symbols: np.ndarray
    move_targets: np.ndarray
    first_window: np.ndarray
    next_window: np.ndarray
    window_sizes: np.ndarray
    window_sets: np.ndarray
    set_bounds: np.ndarray
    set_items: np.ndarray

    @classmethod
    def of(cls, items: Sequence[Sequence[int]], window_size: int) -> SuffixAutomaton:
        builder = _AutomatonBuilder(items)
        transitions = [sorted(outgoing.items()) for outgoing in builder.moves]
        symbols, targets = (
            [edge[i] for outgoing in transitions for edge in outgoing] for i in (0, 1)
        )
        columns = (
            builder.link,
            builder.longest,
            _compute_bounds(transitions),
            symbols,
            targets,
            *builder.windows(items, window_size),
        )
        return cls(*(np.array(column, np.int32) for column in columns))

    @classmethod
    def from_flat(cls, flat: np.ndarray) -> SuffixAutomaton:
        """Deserialize an automaton from the output of ``flat()`` without copying."""
        num_fields = len(cls._fields)
        return cls(*np.split(flat[num_fields:], np.cumsum(flat[: num_fields - 1])))

    def flat(self) -> np.ndarray:
        """Serialize to a single array: a header of array lengths followed by the arrays."""
        return np.concatenate([np.array(list(map(len, self)), np.int32), *self])

    def items(self, set_id: int) -> np.ndarray:
        """Return the item indices in an item set reported by ``scan``."""
        return self.set_items[self.set_bounds[set_id] : self.set_bounds[set_id + 1]]

    def scan(self, stream: Iterable[int]) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(end, window size, item set ID, length of the longest match ending there)`` per matched window."""
        (
            link,
            longest,
            bounds,
            symbols,
            targets,
            first_window,
            next_window,
            sizes,
            set_ids,
            *_,
        ) = map(memoryview, self)
        state = match_length = 0
        for end, symbol in enumerate(stream, 1):
            while True:
                transition = bisect_left(
                    symbols, symbol, bounds[state], upper_bound := bounds[state + 1]
                )
                if transition < upper_bound and symbols[transition] == symbol:
                    state = targets[transition]
                    match_length = match_length + 1
                    break
                if not state:
                    break
                state = link[state]
                match_length = longest[state]
            window = first_window[state]
            while window >= 0:
                if sizes[window] <= match_length:
                    yield end, sizes[window], set_ids[window], match_length
                window = next_window[window]


class _AutomatonBuilder:
    def __init__(self, items: Sequence[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        for item in items:
            state = 0
            for symbol in item:
                state = self._extend(state, symbol)

    def windows(
        self, items: Sequence[Sequence[int]], window_size: int
    ) -> tuple[list[int], ...]:
        """Build each state's linked list of windows: its own first, then those reached through suffix links."""
        windows_by_state: dict[int, dict[int, set[int]]] = {}
        for item_index, item in enumerate(items):
            size, state = min(len(item), window_size), 0
            for prefix_length, symbol in enumerate(item, 1):
                state = self.moves[state][symbol]
                if prefix_length >= size:
                    while self.longest[self.link[state]] >= size:
                        state = self.link[state]
                    windows_by_state.setdefault(state, {}).setdefault(size, set()).add(
                        item_index
                    )
        first_window = [-1] * len(self.moves)
        next_window = []
        sizes = []
        window_sets = []
        set_ids = {}
        for state in sorted(range(1, len(self.moves)), key=self.longest.__getitem__):
            first_window[state] = first_window[self.link[state]]
            for size, item_indices in windows_by_state.get(state, {}).items():
                next_window.append(first_window[state])
                first_window[state] = len(sizes)
                sizes.append(size)
                window_sets.append(
                    set_ids.setdefault(frozenset(item_indices), len(set_ids))
                )
        return (
            first_window,
            next_window,
            sizes,
            window_sets,
            _compute_bounds(set_ids),
            list(chain.from_iterable(set_ids)),
        )

    def _extend(self, last: int, symbol: int) -> int:
        """Return the state for the longest string of ``last`` followed by ``symbol``, creating it if needed."""
        if symbol in self.moves[last]:
            return self._exact_target(last, symbol)
        state = self._new_state(self.longest[last] + 1, {}, 0)
        while last >= 0 and symbol not in self.moves[last]:
            self.moves[last][symbol] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._exact_target(last, symbol)
        return state

    def _exact_target(self, source: int, symbol: int) -> int:
        """Return a transition's target state, cloning it if it also represents longer strings."""
        target = self.moves[source][symbol]
        if self.longest[target] == self.longest[source] + 1:
            return target
        clone = self._new_state(
            self.longest[source] + 1, dict(self.moves[target]), self.link[target]
        )
        self.link[target] = clone
        while source >= 0 and self.moves[source].get(symbol) == target:
            self.moves[source][symbol] = clone
            source = self.link[source]
        return clone

    def _new_state(
        self, max_length: int, transitions: dict[int, int], link: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.longest.append(max_length)
        return len(self.moves) - 1


def _compute_bounds(segments: Iterable) -> list[int]:
    return list(accumulate(map(len, segments), initial=0))
