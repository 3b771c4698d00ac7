"""Scoring and gradient updates for the maximum-entropy language model, on batches of token ranks.

Each decision on a token's path through the class tree is a softmax over the children of one class. A feature is
a (context, decision) pair and is active only once observed in training, as recorded by one bit in ``seen``. An
active feature adds two terms to the child's log prior: its own hashed weight, and a ``trust`` weight shared by
all features of the same context type. The shared weight depends on the number of distinct decisions observed for
the context, so a context with a single continuation counts most. It also depends on whether all of the previous
token's features had been seen, as is the case inside a known passage.

Unseen features contribute nothing, which limits the noise from hash collisions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starlex.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_bounds,
    mix64,
    bounds_to_segment_ids,
)
from starlex.llm.word_classes import BRANCHING_FACTOR, ClassTree

# Quantization step in nats. Weights are stored as 16-bit multiples of it, so more of them fit in the CPU cache.
UNIT = 2.0**-10

_WINDOW_TOKENS = 1 << 18
_BATCH_TOKENS = 1 << 11
_SCRAMBLE = np.uint32(GOLDEN_RATIO_64 >> np.uint64(32))
_TEXT_START = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class ModelSettings:
    """Model hyperparameters. A context is a tuple of token lags: ``(1, 2)`` is a trigram, ``(1, 3)`` a skip-gram.

    ``contexts`` use the words themselves; ``class_contexts`` use their top-level classes, which helps after rare words.
    The weight table has ``2 ** weight_bits`` rows and the seen bitmap ``2 ** seen_bits``, with one cell per child class.
    ``rate`` is the learning rate, as a fraction of the step that would match a feature's observed and expected
    counts; ``damping`` is added to both counts as smoothing.
    """

    contexts: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (1, 3))
    class_contexts: tuple[tuple[int, ...], ...] = ((1, 2),)
    weight_bits: int = 16
    seen_bits: int = 24
    rate: float = 0.4
    damping: float = 8.0

    def __post_init__(self):
        if not 0 < self.weight_bits <= self.seen_bits <= 32:
            raise ValueError(
                "A feature's hash has 32 bits, and there are no more rows of weights than of bits."
            )

    @property
    def kinds(self) -> int:
        return len(self.contexts) + len(self.class_contexts)


@dataclass(frozen=True)
class Gradient:
    """Observed and expected counts, whose difference is the log-likelihood gradient, plus newly seen features.

    ``weights`` holds both counts for each hashed weight. ``trust`` counts decisions by whether the true child
    class and the sampled one had an active feature.
    """

    weights: np.ndarray
    trust: np.ndarray
    seen: np.ndarray


@dataclass(frozen=True)
class _PathBatch:
    """The class-tree decisions for a batch of tokens. The last four fields have one row per context type."""

    tokens: slice
    places: np.ndarray
    owner: np.ndarray
    chosen: np.ndarray
    odds: np.ndarray
    slots: np.ndarray
    masks: np.ndarray
    known: np.ndarray
    cases: np.ndarray


@dataclass(frozen=True)
class HierarchicalSoftmax:
    """Parameters of the hierarchical softmax. Their size depends only on the settings."""

    tree: ClassTree
    settings: ModelSettings
    weights: np.ndarray
    trust: np.ndarray
    seen: np.ndarray

    @classmethod
    def untrained(cls, tree: ClassTree, settings: ModelSettings) -> HierarchicalSoftmax:
        """Return a zero-initialized model, which is equivalent to the unigram model."""
        weights = np.zeros((1 << settings.weight_bits, BRANCHING_FACTOR), np.int16)
        shared_weights = np.zeros(
            (settings.kinds, 2 * (BRANCHING_FACTOR + 1)), np.int16
        )
        return cls(
            tree,
            settings,
            weights,
            shared_weights,
            np.zeros(1 << settings.seen_bits, np.uint16),
        )

    def log_probabilities(self, ranks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each token, given the preceding tokens in its text."""
        log_probs = np.zeros(len(ranks))
        for batch in self._batches(ranks, bounds):
            target_odds = batch.odds.take(
                np.arange(0, batch.odds.size, BRANCHING_FACTOR) + batch.chosen
            )
            log_probs[batch.tokens] = np.bincount(
                batch.owner, np.log(target_odds / np.einsum("ij->i", batch.odds))
            )
        return log_probs

    def empty_gradient(self) -> Gradient:
        weight_counts = np.zeros((2, self.weights.size), np.float32)
        shared_counts = np.zeros((*self.trust.shape, 2, 2), np.float32)
        return Gradient(
            weight_counts, shared_counts, np.zeros(len(self.seen), np.uint16)
        )

    def add_gradient(
        self, ranks: np.ndarray, bounds: np.ndarray, gradient: Gradient
    ) -> None:
        """Accumulate the gradient for these texts into ``gradient`` in place.

        Expected counts are estimated from one sample per decision, drawn from the model using a hash. The estimate
        is unbiased and touches one weight per feature, where the full softmax would touch ``BRANCHING_FACTOR``.
        """
        cumsum_matrix = np.tri(BRANCHING_FACTOR, dtype=np.float32)
        for batch in self._batches(ranks, bounds):
            seeds = (
                mix64(batch.places.view(np.uint64)).astype(np.uint32).take(batch.owner)
            )
            seeds += batch.slots.sum(axis=0).astype(np.uint32)
            cumulative_odds = cumsum_matrix @ batch.odds.T
            thresholds = (
                (seeds * _SCRAMBLE).astype(np.float32) / 2**32 * cumulative_odds[-1]
            )
            sampled = (
                (cumulative_odds[:-1] < thresholds)
                .view(np.uint8)
                .sum(axis=0, dtype=np.uint8)
            )
            target_bits = np.uint16(1) << batch.chosen
            row_offsets = self._rows(batch.slots) * BRANCHING_FACTOR
            observed = batch.known
            expected = batch.masks & np.uint16(1) << sampled != 0
            for counts, children, is_active in zip(
                gradient.weights,
                (batch.chosen, sampled),
                (observed, expected),
                strict=True,
            ):
                np.add.at(
                    counts,
                    (row_offsets + children.astype(np.int64)).ravel(),
                    is_active.ravel().astype(np.float32),
                )
            for shared_counts, outcomes in zip(
                gradient.trust, (batch.cases * 2 + observed) * 2 + expected, strict=True
            ):
                shared_counts += np.bincount(
                    outcomes, minlength=shared_counts.size
                ).reshape(shared_counts.shape)
            unseen = np.flatnonzero(~observed)
            _set_bits(
                gradient.seen,
                batch.slots.take(unseen),
                np.tile(target_bits, len(row_offsets)).take(unseen),
            )

    def stepped(self, gradient: Gradient) -> HierarchicalSoftmax:
        """Return the model after one gradient step, with each parameter's step scaled by its curvature."""
        max_weight = np.iinfo(np.int16).max // (2 * self.settings.kinds)

        def apply_update(
            values: np.ndarray, observed: np.ndarray, expected: np.ndarray
        ) -> np.ndarray:
            step = (
                self.settings.rate
                * (observed - expected)
                / ((observed + expected) / 2 + self.settings.damping)
            )
            return (
                np.rint(values + step / UNIT)
                .clip(-max_weight, max_weight)
                .astype(np.int16)
            )

        weights = apply_update(
            self.weights, *gradient.weights.reshape(2, *self.weights.shape)
        )
        shared_counts = gradient.trust.reshape(*self.trust.shape, 2, 2)
        shared_weights = apply_update(
            self.trust, shared_counts[..., 1, 0], shared_counts[..., 0, 1]
        )
        return HierarchicalSoftmax(
            self.tree, self.settings, weights, shared_weights, self.seen | gradient.seen
        )

    def _rows(self, slots: np.ndarray) -> np.ndarray:
        return slots & (len(self.weights) - 1)

    def _batches(self, ranks: np.ndarray, bounds: np.ndarray) -> Iterator[_PathBatch]:
        """Yield batches of decisions, processing tokens in fixed-size windows regardless of text length."""
        max_lag = max(map(max, self.settings.contexts + self.settings.class_contexts))
        all_seen = [False]
        for start in range(0, len(ranks), _WINDOW_TOKENS):
            context_start = max(start - max_lag, 0)
            stop = min(start + _WINDOW_TOKENS, len(ranks))
            encoded = pa.array(ranks[context_start:stop]).dictionary_encode()
            unique_ranks, inverse = np.unique(encoded.dictionary, return_inverse=True)
            paths = self.tree.paths(unique_ranks.astype(np.int64))
            path_ids = inverse[encoded.indices]
            path_starts = paths.bounds[path_ids]
            depths = np.diff(paths.bounds)[path_ids]
            children = paths.chosen.astype(np.uint8)
            class_keys = paths.names.astype(np.uint32)
            window_bounds = bounds.clip(context_start, stop) - context_start
            context_keys = self._context_keys(
                ranks[context_start:stop], children[path_starts], window_bounds, max_lag
            )
            positions = np.arange(context_start, stop) - np.repeat(
                bounds[:-1], np.diff(window_bounds)
            )
            for batch_start in range(start, stop, _BATCH_TOKENS):
                token_slice = slice(batch_start, min(batch_start + _BATCH_TOKENS, stop))
                local_slice = slice(
                    token_slice.start - context_start, token_slice.stop - context_start
                )
                token_indices = bounds_to_segment_ids(
                    step_bounds := sizes_to_bounds(depths[local_slice])
                )
                steps = (path_starts[local_slice] - step_bounds[:-1]).take(
                    token_indices
                ) + np.arange(len(token_indices))
                classes = paths.classes.take(steps)
                hashes = (
                    context_keys[:, local_slice].take(token_indices, axis=1)
                    ^ class_keys.take(classes)
                ) * _SCRAMBLE
                slots = (hashes >> 32 - self.settings.seen_bits).astype(np.int64)
                masks = self.seen.take(slots)
                targets = children.take(steps)
                is_seen = masks & np.uint16(1) << targets != 0
                all_seen = np.append(
                    all_seen[-1], np.bincount(token_indices, ~is_seen.all(axis=0)) == 0
                )
                prev_all_seen = (
                    (all_seen[:-1] & (positions[local_slice] > 0))
                    .view(np.uint8)
                    .take(token_indices)
                )
                shared_indices = np.bitwise_count(masks) + prev_all_seen * (
                    BRANCHING_FACTOR + 1
                )
                odds = self._odds(
                    paths.priors.take(classes, axis=0), slots, masks, shared_indices
                )
                yield _PathBatch(
                    token_slice,
                    positions[local_slice],
                    token_indices,
                    targets,
                    odds,
                    slots,
                    masks,
                    is_seen,
                    shared_indices,
                )

    def _context_keys(
        self,
        ranks: np.ndarray,
        top_classes: np.ndarray,
        bounds: np.ndarray,
        max_lag: int,
    ) -> np.ndarray:
        """Return a 32-bit hash of each token's preceding context, for each context type."""
        padded_positions = np.arange(len(ranks)) + max_lag * bounds_to_segment_ids(
            bounds
        )
        keys = []
        for symbols, contexts in (
            (ranks, self.settings.contexts),
            (top_classes, self.settings.class_contexts),
        ):
            history = np.full(
                len(ranks) + max_lag * len(bounds), _TEXT_START, np.uint64
            )
            history[max_lag:][padded_positions] = symbols
            for context in contexts:
                key = np.uint64(len(keys) << 56)
                for lag in context:
                    key = key + history[max_lag - lag : -lag]
                    key *= GOLDEN_RATIO_64
                keys.append(
                    (key >> np.uint64(32)).astype(np.uint32).take(padded_positions)
                )
        return np.stack(keys)

    def _odds(
        self,
        logits: np.ndarray,
        slots: np.ndarray,
        masks: np.ndarray,
        shared_indices: np.ndarray,
    ) -> np.ndarray:
        """Add each context type's active feature weights to the prior logits and exponentiate, in place."""
        shared_weights = np.repeat(self.trust[..., None], BRANCHING_FACTOR, axis=2)
        total = np.zeros(logits.shape, np.int16)
        for context_type, rows in enumerate(self._rows(slots)):
            contributions = self.weights.take(rows, axis=0)
            contributions += shared_weights[context_type].take(
                shared_indices[context_type], axis=0
            )
            contributions *= np.unpackbits(
                masks[context_type].view(np.uint8), bitorder="little"
            ).reshape(-1, BRANCHING_FACTOR)
            total += contributions
        logits += total * np.float32(UNIT)
        return np.exp(logits, out=logits)


def _set_bits(bitmap: np.ndarray, slots: np.ndarray, bits: np.ndarray) -> None:
    """Set bits like ``np.bitwise_or.at``, but faster. Only one write per slot survives, so lost writes are retried."""
    while len(slots):
        bitmap[slots] |= bits
        lost_writes = np.flatnonzero(bitmap.take(slots) & bits == 0)
        slots = slots[lost_writes]
        bits = bits[lost_writes]
