"""An implicit tree of word classes that covers a full vocabulary in far less memory than the vocabulary itself.

Tokens are identified by rank. A class is a range of ranks, recursively split into ``BRANCHING_FACTOR`` subclasses
of roughly equal frequency, down to single tokens. Common tokens end up at depth two or three, and rare ones at
depth five or six. Split points are computed on demand from the run-length encoded token frequencies.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from starlex.llm.arrays import GOLDEN_RATIO_64, sizes_to_bounds, mix64, run_start_mask

BRANCHING_FACTOR = 16

_EPSILON = 1e-20


@dataclass(frozen=True)
class TokenPaths:
    """Root-to-leaf paths for a set of tokens. The steps for token ``i`` are at ``bounds[i]:bounds[i + 1]``.

    Each step selects subclass ``chosen`` of the class at index ``classes``. That index refers to a row of
    ``names``, the class hash, and of ``priors``, the natural log of each subclass's probability within the class.
    """

    bounds: np.ndarray
    classes: np.ndarray
    chosen: np.ndarray
    names: np.ndarray
    priors: np.ndarray


class ClassTree:
    """A class tree over a rank-ordered vocabulary, given as runs of ``run_lengths`` tokens of frequency ``weights``."""

    def __init__(self, weights: np.ndarray, run_lengths: np.ndarray):
        self.size = int(np.sum(run_lengths))
        self._ranks = sizes_to_bounds(run_lengths).astype(float)
        self._mass = sizes_to_bounds(np.multiply(weights, run_lengths)).astype(float)

    def cuts(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return each class's subclass bounds. Only classes smaller than ``BRANCHING_FACTOR`` have empty subclasses."""
        split_indices = np.arange(BRANCHING_FACTOR + 1)
        start_mass = self._mass_below(starts)[:, None]
        end_mass = self._mass_below(ends)[:, None]
        quantiles = np.rint(
            np.interp(
                start_mass + (end_mass - start_mass) * split_indices / BRANCHING_FACTOR,
                self._mass,
                self._ranks,
            )
        ).astype(np.int64)
        distinct_bounds = (
            np.minimum(
                np.maximum.accumulate(quantiles - split_indices, axis=1),
                ends[:, None] - BRANCHING_FACTOR,
            )
            + split_indices
        )
        return np.maximum(distinct_bounds, starts[:, None])

    def paths(self, ranks: np.ndarray) -> TokenPaths:
        """Return the root-to-leaf path for each rank. ``ranks`` must be sorted in ascending order."""
        tokens = np.arange(len(ranks))
        starts = np.zeros(len(ranks), np.int64)
        ends = np.full(len(ranks), self.size)
        levels, class_offset = [], 0
        while len(tokens):
            is_class_start = run_start_mask(starts)
            class_ids = np.cumsum(is_class_start) - 1
            child_bounds = self.cuts(starts[is_class_start], ends[is_class_start])
            flat_indices = (
                np.searchsorted(child_bounds[:, :-1].ravel(), ranks[tokens], "right")
                - 1
            )
            child_ids = flat_indices - class_ids * BRANCHING_FACTOR
            mass = self._mass_below(child_bounds)
            log_priors = np.log(
                np.maximum(np.diff(mass) / (mass[:, -1:] - mass[:, :1]), _EPSILON),
                dtype=np.float32,
            )
            class_hashes = mix64(
                starts[is_class_start].astype(np.uint64) * GOLDEN_RATIO_64
                + ends[is_class_start].astype(np.uint64)
            )
            levels.append(
                (tokens, class_ids + class_offset, child_ids, class_hashes, log_priors)
            )
            starts = child_bounds[class_ids, child_ids]
            ends = child_bounds[class_ids, child_ids + 1]
            class_offset = class_offset + len(child_bounds)
            has_children = ends - starts > 1
            tokens = tokens[has_children]
            starts = starts[has_children]
            ends = ends[has_children]
        tokens, classes, child_ids, class_hashes, log_priors = map(
            np.concatenate, zip(*levels, strict=True)
        )
        order = np.argsort(tokens, kind="stable")
        return TokenPaths(
            sizes_to_bounds(np.bincount(tokens)),
            classes[order],
            child_ids[order],
            class_hashes,
            log_priors,
        )

    def _mass_below(self, ranks: np.ndarray) -> np.ndarray:
        return np.interp(ranks, self._ranks, self._mass)
