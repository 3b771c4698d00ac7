"""Plan which chunk lengths to pack into the same sequence, using only the length histogram.

A pattern is a combination of up to three lengths that fills the window exactly. Non-negative least squares
finds the repeat count for each pattern that best matches the histogram (Krell et al., "Efficient Sequence
Packing without Cross-contamination", 2021). The counts are rounded, and the remaining chunks are packed
greedily. The cost depends on the window size, not on the number of chunks.

The number of patterns is quadratic in the window size. For large windows, patterns are therefore built from
lengths rounded up into coarser buckets, and chunks are then placed using their actual lengths.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np

Pattern = tuple[int, ...]

# Try rounding repeat counts both to the nearest integer and down, and keep the plan with the fewest sequences.
# With a sparse histogram, rounding up consumes the short chunks that would fill the gaps next to long ones.
_ROUNDING_OFFSETS = (0.5, 0.01, -0.25)
_MOST_UNITS = 2048


def plan_packing(histogram: np.ndarray) -> list[tuple[Pattern, int]]:
    """Return (pattern, repeat count) pairs that use each length exactly ``histogram[length]`` times.

    The window size is the histogram's last index, and index 0 is ignored.
    """
    window = len(histogram) - 1
    remaining = np.array(histogram, np.int64)
    full_window_plan = (
        [((window,), int(remaining[window]))] if remaining[window] else []
    )
    remaining[[0, window]] = 0
    bucket_width = -(-window // _MOST_UNITS)
    bucket_counts = np.bincount(-(-np.arange(window + 1) // bucket_width), remaining)[
        : window // bucket_width + 1
    ]
    patterns = enumerate_full_patterns(
        np.flatnonzero(bucket_counts), window // bucket_width
    )
    repeats = non_negative_least_squares(patterns, bucket_counts)
    plans = (
        _complete_plan(
            patterns,
            np.floor(repeats + offset).astype(np.int64),
            remaining,
            bucket_width,
        )
        for offset in _ROUNDING_OFFSETS
    )
    return full_window_plan + min(
        plans, key=lambda plan: sum(count for _, count in plan)
    )


def _complete_plan(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray, bucket_width: int
) -> list[tuple[Pattern, int]]:
    """Apply each pattern up to its repeat count while chunks are available, then pack the remainder greedily."""
    plan, remaining = [], histogram.copy()
    for pattern_idx in sorted(
        np.flatnonzero(repeats > 0), key=lambda idx: -repeats[idx]
    ):
        repeats_left = int(repeats[pattern_idx])
        while repeats_left and (
            pattern := _resolve_pattern_lengths(
                patterns[pattern_idx], remaining, bucket_width
            )
        ):
            lengths, occurrences = np.unique(pattern, return_counts=True)
            count = min(repeats_left, int((remaining[lengths] // occurrences).min()))
            remaining[lengths] -= count * occurrences
            repeats_left -= count
            plan.append((pattern, count))
    return plan + _best_fit_decreasing(remaining, len(histogram) - 1)


def _resolve_pattern_lengths(
    bucketed_pattern: np.ndarray, remaining: np.ndarray, bucket_width: int
) -> Pattern:
    """Return the longest remaining chunk length for each bucket in a pattern, or ``()`` if a bucket is exhausted."""
    pattern: Pattern = ()
    for max_length in (bucketed_pattern[bucketed_pattern > 0] * bucket_width).tolist():
        available = [
            length
            for length in range(max_length, max_length - bucket_width, -1)
            if remaining[length] > pattern.count(length)
        ]
        if not available:
            return ()
        pattern += (available[0],)
    return pattern


def enumerate_full_patterns(lengths: np.ndarray, window: int) -> np.ndarray:
    """Return every combination of two or three lengths that sums to ``window``, each descending and zero-padded."""
    is_available = np.zeros(window + 1, bool)
    is_available[[0, *lengths]] = True
    first, second = np.nonzero(
        np.tri(window + 1, dtype=bool) & is_available & is_available[:, None]
    )
    third = window - first - second
    is_valid = (
        (second > 0) & (third >= 0) & (third <= second) & is_available[third.clip(0)]
    )
    return np.column_stack([first, second, third])[is_valid]


def non_negative_least_squares(
    patterns: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Solve for the pattern repeat counts that best fit the histogram, using the Lawson-Hanson active-set method.

    The solution has no more nonzero counts than there are lengths, so little is lost in rounding. The inverse
    Gram matrix is updated incrementally as patterns enter and leave the active set.
    """
    target = np.append(0.0, histogram[1:])
    repeats = np.zeros(len(patterns))
    columns = np.ascontiguousarray(patterns.T)
    active = np.zeros(0, np.int64)
    solution = np.zeros(0)
    gram_inverse = _GramInverse(len(target))

    def compute_histogram(
        pattern_indices: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        return np.append(
            0.0,
            np.bincount(
                patterns[pattern_indices].ravel(), np.repeat(counts, 3), len(target)
            )[1:],
        )

    for _ in range(3 * len(target) if len(patterns) else 0):
        residual = target - compute_histogram(active, repeats[active])
        gains = residual[columns[0]] + residual[columns[1]] + residual[columns[2]]
        entering = int(gains.argmax())
        column = compute_histogram([entering], np.ones(1))
        if gains[entering] < 1e-3 or not gram_inverse.add(
            column[patterns[active]].sum(axis=1), column @ column
        ):
            break
        active = np.append(active, entering)
        while (
            solution := gram_inverse.times(target[patterns[active]].sum(axis=1))
        ).min(initial=1) <= 0:
            current = repeats[active]
            non_positive = np.flatnonzero(solution <= 0)
            step_sizes = current[non_positive] / np.maximum(
                current[non_positive] - solution[non_positive], 1e-300
            )
            leaving = non_positive[step_sizes.argmin()]
            repeats[active] += step_sizes.min() * (solution - current)
            repeats[active[leaving]] = 0
            gram_inverse.remove(leaving)
            active[leaving] = active[-1]
            active = active[:-1]
        repeats[active] = solution
    return repeats


class _GramInverse:
    """The inverse of a Gram matrix, maintained incrementally as vectors are added and removed.

    Rank-one updates are buffered and applied in batches, which is much cheaper than applying them individually.
    """

    _PENDING = 48

    def __init__(self, capacity: int):
        self._base = np.zeros((capacity, capacity))
        self._size = 0
        self._vectors, self._factors, self._pending = (
            np.zeros((self._PENDING, capacity)),
            np.zeros(self._PENDING),
            0,
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        update_vectors = self._vectors[: self._pending, : self._size]
        correction = (
            update_vectors @ vector * self._factors[: self._pending]
        ) @ update_vectors
        return self._base[: self._size, : self._size] @ vector + correction

    def add(self, dot_products: np.ndarray, squared_norm: float) -> bool:
        """Append a vector, given its dot products with the others and itself. Return False if linearly dependent."""
        coefficients = self.times(dot_products)
        schur_complement = squared_norm - dot_products @ coefficients
        if schur_complement < 1e-9:
            return False
        self._size += 1
        self._change(np.append(coefficients, -1), 1 / schur_complement)
        return True

    def remove(self, index: int) -> None:
        """Remove the vector at ``index`` and move the last vector into its position."""
        column = self.times(np.eye(1, self._size, index)[0])
        self._change(column, -1 / column[index])
        self._size -= 1
        for matrix in (self._base, self._base.T, self._vectors.T):
            matrix[index] = matrix[self._size]
            matrix[self._size] = 0

    def _change(self, vector: np.ndarray, factor: float) -> None:
        self._vectors[self._pending, : self._size], self._factors[self._pending] = (
            vector,
            factor,
        )
        self._pending += 1
        if self._pending == self._PENDING:
            update_vectors = self._vectors[:, : self._size]
            self._base[: self._size, : self._size] += (
                update_vectors.T * self._factors
            ) @ update_vectors
            self._vectors[:], self._pending = 0, 0


def _best_fit_decreasing(
    histogram: np.ndarray, window: int
) -> list[tuple[Pattern, int]]:
    """Pack chunks longest first, each into the fullest sequence that fits it. Identical sequences are updated in bulk."""
    bins: list[tuple[int, Pattern, int]] = []
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            index = bisect_left(bins, (length,))
            free_space, pattern, count = (
                bins.pop(index) if index < len(bins) else (window, (), remaining)
            )
            chunks_per_bin = min(free_space // length, remaining)
            num_filled = min(count, remaining // chunks_per_bin)
            insort(
                bins,
                (
                    free_space - chunks_per_bin * length,
                    pattern + (length,) * chunks_per_bin,
                    num_filled,
                ),
            )
            if pattern and count > num_filled:
                insort(bins, (free_space, pattern, count - num_filled))
            remaining -= num_filled * chunks_per_bin
    return [(pattern, count) for _, pattern, count in bins]
