"""Linear-time, non-recursive suffix array construction (GSACA).

Implements Baier, "Linear-time Suffix Sorting - A New Approach for Suffix Array
Construction" (CPM 2016). Suffixes are first grouped by their longest Lyndon prefix; the order within
each group is then induced from the order of smaller suffixes.
"""

from __future__ import annotations

import numpy as np


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start index of every suffix of a non-negative integer sequence, in lexicographic order."""
    with_sentinel = np.append(np.asarray(symbols, np.int64) + 1, 0)
    group_ids, prev_smaller = _group_by_lyndon_prefix(with_sentinel)
    return np.array(_order_groups(group_ids, prev_smaller)[1:], np.int64)


def _group_by_lyndon_prefix(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Return each suffix's group ID (the group's start index in the suffix array) and its previous smaller suffix.

    Suffixes are initially grouped by first symbol, and groups are processed in descending order. A processed
    group is final. Its prefix extends the prefixes of the suffixes it points back to, so those move into new
    groups directly above their old ones. Suffixes with more incoming pointers move to higher groups.
    """
    by_symbol = np.argsort(symbols, kind="stable")
    group_starts = np.searchsorted(symbols[by_symbol], symbols)
    order = by_symbol.tolist()
    rank = np.argsort(by_symbol).tolist()
    group_ids = group_starts.tolist()
    group_sizes = np.bincount(group_starts, minlength=len(symbols)).tolist()
    prev_smaller = [-1] * len(order)

    end = len(order)
    while end > 1:
        start = group_ids[order[end - 1]]
        pointer_counts: dict[int, int] = {}
        for suffix in sorted(order[start:end]):
            prev = suffix - 1
            while prev >= 0 and group_ids[prev] >= start:
                prev = prev_smaller[prev]
            prev_smaller[suffix] = prev
            if prev >= 0 and group_sizes[group_ids[prev]] > 1:
                pointer_counts[prev] = pointer_counts.get(prev, 0) + 1
        end = start
        if not pointer_counts:
            continue

        by_count: dict[int, list[int]] = {}
        for suffix, count in pointer_counts.items():
            by_count.setdefault(count, []).append(suffix)
        for count in sorted(by_count, reverse=True):
            to_move = by_count[count]
            for suffix in to_move:
                old_group = group_ids[suffix]
                group_sizes[old_group] -= 1
                last_pos = old_group + group_sizes[old_group]
                current_pos = rank[suffix]
                last_suffix = order[last_pos]
                order[current_pos], order[last_pos] = last_suffix, suffix
                rank[last_suffix], rank[suffix] = current_pos, last_pos
            for suffix in to_move:
                group_ids[suffix] += group_sizes[group_ids[suffix]]
            for suffix in to_move:
                group_sizes[group_ids[suffix]] += 1
    return group_ids, prev_smaller


def _order_groups(group_ids: list[int], prev_smaller: list[int]) -> list[int]:
    """Fill the suffix array left to right, inducing from each suffix those whose Lyndon prefix ends just before it."""
    suffixes = [len(group_ids) - 1] * len(group_ids)
    next_free = list(range(len(group_ids)))
    for suffix in suffixes:
        prev = suffix - 1
        while prev >= 0 and (group_id := group_ids[prev]) >= 0:
            suffixes[next_free[group_id]] = prev
            next_free[group_id] += 1
            group_ids[prev] = -1
            prev = prev_smaller[prev]
    return suffixes
