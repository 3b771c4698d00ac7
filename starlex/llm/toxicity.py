"""A toxicity classifier regularised against bias towards identity terms.

The model is a sparse logistic regression on binary features: whether a word or word prefix occurs at least once,
and whether it occurs at least twice. An insult therefore has the same weight regardless of text length, its
inflections and compounds share features, and a stem that appears incidentally in clean texts can be weighted
only when it is repeated.

For every labelled sentence containing an identity term, training adds a counterfactual copy with the term
swapped and penalises the difference between the two scores (Garg et al., "Counterfactual Fairness in Text
Classification through Robustness", AIES 2019).

Feature selection relies solely on the L1 penalty. Training uses an active-set method, alternating between a Spark
pass that computes the loss gradient for all features and an exact solve over the features selected so far.
It stops when a pass finds no new candidates, at which point the solution is optimal over all features.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlex.llm.arrays import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    sizes_to_bounds,
    find_sorted,
    hash_ranges,
    bounds_to_segment_ids,
    stable_hash,
    unpack_binary,
)
from starlex.llm.frames import (
    iter_bounded_batches,
    collect_as_arrow,
    quoted_col,
    make_text_udf,
    with_struct_fields,
)
from starlex.runtime import stored

# Terms within a group are interchangeable: swapping them does not change whether a sentence is toxic.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "straight",
        "transgender",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "indian",
        "latino",
        "mexican",
        "white",
    ),
    ("boy", "girl", "immigrant", "man", "person", "refugee", "woman"),
    ("boys", "girls", "immigrants", "men", "people", "refugees", "women"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)

_PREFIX_LENGTHS = range(3, 9)
_OCCURRENCE_THRESHOLDS = (1, 2)
_UNIQUE_WORDS_PER_BATCH = 1 << 17
_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_GRADIENT_SCHEMA = "feature long, slope double, clean double"
_MAX_SWEEPS = 1_000

# A weight has converged once its penalised loss gradient is within this tolerance.
TOLERANCE = 0.02

# Maximum number of features the first pass adds to the active set; the limit doubles on each later pass.
_INITIAL_CANDIDATE_LIMIT = 4_096


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. Up to ``examples`` documents are sampled per class and reweighted to the true class ratio.

    ``sparsity`` and ``ridge`` are the L1 and L2 penalties, and ``fairness`` penalises the squared score difference
    between counterfactual sentences. A feature's L1 penalty scales with the square root of its document frequency
    in clean texts, as its sampling noise does. Otherwise common words would accumulate small weights and inflate
    the scores of long texts.
    """

    examples: int = 10_000
    sparsity: float = 0.5
    ridge: float = 0.02
    fairness: float = 1.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model: the sorted hashes of the selected features, their weights and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def margins(self, texts: pa.Array) -> np.ndarray:
        rows, columns = _find_present_features(texts, self.features)
        return self.intercept + np.bincount(rows, self.weights[columns], len(texts))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(self.margins(texts))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Train on the documents labelled 0 or 1 in ``labels``; a key with conflicting labels is treated as toxic.

    If there are no labels, the model scores every text as 0.
    """
    labels_df = labels.select(
        quoted_col(key).alias("key"), quoted_col(label).cast("int").alias("toxic")
    ).filter("toxic in (0, 1)")
    texts_df = docs.select(quoted_col(key).alias("key"), quoted_col(text).alias("text"))
    labels_df = (
        labels_df.groupBy("key")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts_df.select("key"), "key", "semi")
    )
    labels_df = stored(labels_df, "toxicity-labels")
    class_counts = dict(labels_df.groupBy("toxic").count().collect())
    if not class_counts:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -np.inf)
    clean_df, toxic_df = (
        labels_df.filter(F.col("toxic") == class_id).orderBy(F.xxhash64("key"), "key")
        for class_id in (0, 1)
    )
    sampled_df = F.broadcast(
        clean_df.limit(settings.examples).union(toxic_df.limit(settings.examples))
    )
    deduplicated_df = (
        texts_df.join(sampled_df, "key")
        .groupBy("key", "toxic")
        .agg(F.min("text").alias("text"))
    )
    examples_df = stored(
        deduplicated_df.select("key", "text", "toxic"), "toxicity-examples"
    )
    class_weights = np.array(
        [
            max(class_counts.get(class_id, 0) / settings.examples, 1)
            for class_id in (0, 1)
        ]
    )
    prior_odds = (class_counts.get(1, 0) + 0.5) / (class_counts.get(0, 0) + 0.5)
    model = ToxicityModel(
        np.zeros(0, np.uint64), np.zeros(0), float(np.log(prior_odds))
    )
    candidate_limit = _INITIAL_CANDIDATE_LIMIT
    while len(
        candidates := _select_candidate_features(
            examples_df, model, class_weights, settings, candidate_limit
        )
    ):
        features = np.union1d(model.features, candidates)
        weights = np.append(model.weights, 0)[find_sorted(model.features, features)]
        warm_start = ToxicityModel(features, weights, model.intercept)
        model = _fit_coordinate_descent(
            _build_design_matrix(examples_df, features, settings),
            warm_start,
            class_weights,
            settings,
        )
        candidate_limit = 2 * candidate_limit
    return ToxicityModel(
        model.features[model.weights > 0],
        model.weights[model.weights > 0],
        model.intercept,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and ``predicted``, 1 where ``score >= threshold``.

    Null and empty texts get the intercept-only score, and long texts are not truncated. Rows are scored
    independently: duplicates are kept, and empty input gives empty output. Other columns pass through unless
    their names collide with an output column.
    """
    score_udf = make_text_udf(
        lambda texts: {"score": model.probabilities(texts)}, "score double"
    )
    return with_struct_fields(docs, score_udf(quoted_col(text))).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, text: str = "text"
) -> DataFrame:
    """Return the documents that score strictly below ``threshold``.

    Null and empty texts get the intercept-only score, and long texts are not truncated. Duplicate rows are all
    kept or all dropped, and empty input gives empty output. All columns are preserved regardless of name.
    """
    score_udf = make_text_udf(
        lambda texts: {"score": model.probabilities(texts)}, "score double"
    )
    return docs.filter(score_udf(quoted_col(text))["score"] < threshold)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _iter_stem_hashes(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each token's row index and word id, and each word's full and prefix hashes (0 if the word is too short).

    Large vocabularies are sharded by the hash of each word's shortest stem, so no stem spans two shards.
    """
    tokens = TokenizedTexts(texts, NOT_ALPHANUMERIC)
    (vocabulary, word_ids), rows = tokens.encoded(), bounds_to_segment_ids(
        tokens.bounds
    )
    data, bounds = unpack_binary(
        pc.utf8_lower(vocabulary.cast(pa.string(), safe=False))
    )
    num_shards = 1 + len(vocabulary) // _UNIQUE_WORDS_PER_BATCH
    shard_ids = hash_ranges(
        data, bounds[:-1], np.minimum(np.diff(bounds), _PREFIX_LENGTHS[0])
    ) % np.uint64(num_shards)
    for in_shard in (shard_ids == shard for shard in range(num_shards)):
        starts, sizes, token_mask = (
            bounds[:-1][in_shard],
            np.diff(bounds)[in_shard],
            in_shard[word_ids],
        )
        prefix_hashes = [
            ~hash_ranges(data, starts, np.minimum(sizes, size)) * (sizes > size)
            for size in _PREFIX_LENGTHS
        ]
        stem_hashes = np.column_stack(
            [hash_ranges(data, starts, sizes), *prefix_hashes]
        )
        yield rows[token_mask], (np.cumsum(in_shard) - 1)[
            word_ids[token_mask]
        ], stem_hashes


def _hash_feature(stem_hashes: np.ndarray, min_count: int) -> np.ndarray:
    """Return the feature hash for each stem occurring at least ``min_count`` times in a text."""
    return stem_hashes + np.uint64(min_count)


def _count_unique_pairs(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row, column) pairs, bit-packed into integers, and their counts. Skip negative columns."""
    return np.unique(
        ((rows[:, None] << 32) + columns)[columns >= 0], return_counts=True
    )


def _find_present_features(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted row and feature indices of the features present in each text."""
    matches = []
    for rows, word_ids, stem_hashes in _iter_stem_hashes(texts):
        for min_count in _OCCURRENCE_THRESHOLDS:
            columns = find_sorted(features, _hash_feature(stem_hashes, min_count))
            has_feature = (columns >= 0).any(axis=1)[word_ids]
            pairs, counts = _count_unique_pairs(
                rows[has_feature], columns[word_ids[has_feature]]
            )
            matches.append(pairs[counts >= min_count])
    pairs = np.sort(np.concatenate(matches))
    return pairs >> 32, pairs & 0xFFFFFFFF


def _sum_feature_gradients(
    texts: pa.Array, gradients: np.ndarray, clean_weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each feature with the sums of ``gradients`` and ``clean_weights`` over the texts that contain it."""
    for rows, word_ids, hashes in _iter_stem_hashes(texts):
        stems, inverse = np.unique(hashes, return_inverse=True)
        # Cap each word's count per text, since occurrences beyond the highest threshold add no features.
        occurrences, counts = _count_unique_pairs(rows, word_ids[:, None])
        occurrences = np.repeat(
            occurrences, np.minimum(counts, max(_OCCURRENCE_THRESHOLDS))
        )
        pairs, counts = _count_unique_pairs(
            occurrences >> 32,
            np.where(hashes > 0, inverse.reshape(hashes.shape), -1)[
                occurrences & 0xFFFFFFFF
            ],
        )
        for min_count in _OCCURRENCE_THRESHOLDS:
            text_ids, stem_ids = np.divmod(pairs[counts >= min_count], 1 << 32)
            present_ids = np.flatnonzero(np.bincount(stem_ids))
            sums = (
                np.bincount(stem_ids, values[text_ids])[present_ids].astype(float)
                for values in (gradients, clean_weights)
            )
            yield pa.record_batch(
                [_hash_feature(stems[present_ids], min_count).view(np.int64), *sums],
                ["feature", "slope", "clean"],
            )


def _select_candidate_features(
    examples_df: DataFrame,
    model: ToxicityModel,
    class_weights: np.ndarray,
    settings: ToxicitySettings,
    limit: int,
) -> np.ndarray:
    """Return up to ``limit`` features not yet in the model that would reduce the penalised loss, best first."""
    swapper = _IdentityTermSwapper(settings.identity_terms)

    def compute_gradients(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches):
            labels = np.asarray(batch["toxic"])
            probabilities = model.probabilities(batch["text"])
            sample_weights, (originals, swapped) = class_weights[labels], swapper.pairs(
                batch["text"]
            )
            fairness_gradients = (
                2
                * settings.fairness
                * (model.margins(originals) - model.margins(swapped))
            )
            texts = pa.concat_arrays(
                [batch["text"].cast(pa.string()), originals, swapped]
            )
            gradients = np.concatenate(
                [
                    sample_weights * (probabilities - labels),
                    fairness_gradients,
                    -fairness_gradients,
                ]
            )
            for sums in _sum_feature_gradients(
                texts,
                gradients,
                np.append(
                    sample_weights * (1 - labels), np.zeros(2 * len(fairness_gradients))
                ),
            ):
                yield sums.filter(
                    find_sorted(
                        model.features, np.asarray(sums["feature"]).view(np.uint64)
                    )
                    < 0
                )

    partial_sums_df = examples_df.select("text", "toxic").mapInArrow(
        compute_gradients, _GRADIENT_SCHEMA
    )
    totals_df = partial_sums_df.groupBy("feature").sum("slope", "clean")
    penalty_scale = F.sqrt(1 + F.col("sum(clean)"))
    violation = -F.col("sum(slope)") - settings.sparsity * penalty_scale
    candidates_df = (
        totals_df.filter(violation > TOLERANCE)
        .orderBy(F.round(violation / penalty_scale, 6).desc(), "feature")
        .limit(limit)
    )
    return (
        collect_as_arrow(candidates_df.select("feature"))["feature"]
        .to_numpy()
        .view(np.uint64)
    )


def _build_design_matrix(
    examples_df: DataFrame, features: np.ndarray, settings: ToxicitySettings
) -> pa.Table:
    """Encode examples and counterfactual pairs as sparse rows over ``features``, deduplicated with counts."""
    swapper = _IdentityTermSwapper(settings.identity_terms)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches):
            rows, columns = _find_present_features(batch["text"], features)
            yield _rows(np.asarray(batch["toxic"]), rows, columns + 1)
            yield _build_counterfactual_diffs(*swapper.pairs(batch["text"]), features)

    encoded_df = examples_df.select("text", "toxic").mapInArrow(
        encode, "kind int, columns array<int>"
    )
    return collect_as_arrow(
        encoded_df.filter("kind >= 0 or size(columns) > 0")
        .groupBy("kind", "columns")
        .count()
    )


class _IdentityTermSwapper:
    """Generates counterfactual sentences, choosing replacement terms deterministically from the sentence hash."""

    def __init__(self, groups: Sequence[Sequence[str]]):
        self._others = {
            term: [t for t in group if t != term]
            for group in groups
            if len(group) > 1
            for term in group
        }
        self._terms = re.compile(
            r"\b(?:{})\b".format("|".join(map(re.escape, self._others)) or r"\B")
        )

    def pairs(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return the sentences that contain identity terms, and copies with those terms swapped."""
        lowercased = pc.ascii_lower(texts)
        matching_texts = lowercased.filter(
            pc.match_substring_regex(lowercased, self._terms.pattern)
        ).to_pylist()
        sentences = [
            sentence
            for text in matching_texts
            for sentence in _SENTENCE_PATTERN.findall(text)
            if self._terms.search(sentence)
        ]
        return pa.array(sentences, pa.string()), pa.array(
            map(self._swapped, sentences), pa.string()
        )

    def _swapped(self, sentence: str) -> str:
        sentence_hash = stable_hash(sentence.encode())
        return self._terms.sub(
            lambda match: self._others[match[0]][
                sentence_hash % len(self._others[match[0]])
            ],
            sentence,
        )


def _rows(kinds: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> pa.RecordBatch:
    """Build sparse rows for the solver. Column indices are 1-based, and a negative index encodes the value -1."""
    bounds = sizes_to_bounds(np.bincount(rows, minlength=len(kinds))).astype(np.int32)
    column_lists = pa.ListArray.from_arrays(bounds, columns.astype(np.int32))
    return pa.record_batch({"kind": kinds.astype(np.int32), "columns": column_lists})


def _build_counterfactual_diffs(
    originals: pa.Array, swapped: pa.Array, features: np.ndarray
) -> pa.RecordBatch:
    """Build one row of kind -1 per sentence pair, holding the signed symmetric difference of their features."""
    matches = (
        _find_present_features(sentences, features)
        for sentences in (originals, swapped)
    )
    original_keys, swapped_keys = ((rows << 32) + columns for rows, columns in matches)
    changed_keys = np.setxor1d(original_keys, swapped_keys, assume_unique=True)
    columns = ((changed_keys & 0xFFFFFFFF) + 1) * np.where(
        find_sorted(original_keys, changed_keys) >= 0, 1, -1
    )
    return _rows(np.full(len(originals), -1), changed_keys >> 32, columns)


def _fit_coordinate_descent(
    design_matrix: pa.Table,
    warm_start: ToxicityModel,
    class_weights: np.ndarray,
    settings: ToxicitySettings,
) -> ToxicityModel:
    """Minimise the penalised loss by greedy coordinate descent with Newton steps, keeping weights non-negative."""
    # Sort the rows so that the floating-point sums, and hence the model, do not depend on input order.
    kind, column_lists = (
        np.asarray(design_matrix["kind"]),
        design_matrix["columns"].to_numpy(),
    )
    design_matrix = design_matrix.take(
        sorted(
            range(len(kind)), key=lambda row: (kind[row], column_lists[row].tobytes())
        )
    )
    kind, entries = np.asarray(design_matrix["kind"]), np.asarray(
        pc.list_flatten(design_matrix["columns"])
    )
    is_pair = kind < 0
    order = np.argsort(np.abs(entries), kind="stable")
    sample_weights = np.asarray(design_matrix["count"]) * np.where(
        is_pair, 2 * settings.fairness, class_weights[kind]
    )
    rows = np.asarray(pc.list_parent_indices(design_matrix["columns"]))[order]
    signs = np.sign(entries)[order]
    columns = np.abs(entries)[order] - 1
    example_rows = np.flatnonzero(~is_pair)
    weights = warm_start.weights.copy()
    intercept = warm_start.intercept
    bounds = np.searchsorted(columns, np.arange(len(weights) + 1)).tolist()
    margins = (
        np.bincount(rows, signs * weights[columns], len(kind)) + intercept * ~is_pair
    )
    l1_penalties = settings.sparsity * np.sqrt(
        1 + np.bincount(columns, (sample_weights * (kind == 0))[rows], len(weights))
    )

    def compute_derivatives(rows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        probabilities = _sigmoid(margins[rows])
        gradients = np.where(is_pair[rows], margins[rows], probabilities - kind[rows])
        return (
            gradients * sample_weights[rows],
            np.where(is_pair[rows], 1, probabilities * (1 - probabilities))
            * sample_weights[rows],
        )

    def compute_newton_step(
        rows: np.ndarray, signs: np.ndarray, penalty_gradient: float
    ) -> float:
        gradients, hessians = compute_derivatives(rows)
        return min(
            max(
                -(gradients @ signs + penalty_gradient)
                / (hessians.sum() + settings.ridge),
                -1,
            ),
            1,
        )

    for _ in range(_MAX_SWEEPS):
        for _ in range(3):
            step = compute_newton_step(
                example_rows, np.ones(len(example_rows)), settings.ridge * intercept
            )
            intercept += step
            margins[example_rows] += step
        penalty_gradients = l1_penalties + settings.ridge * weights
        gradients = (
            np.bincount(
                columns, compute_derivatives(slice(None))[0][rows] * signs, len(weights)
            )
            + penalty_gradients
        )
        violations = np.where(weights > 0, np.abs(gradients), -gradients)
        unconverged = np.flatnonzero(violations > TOLERANCE)
        if not len(unconverged):
            break
        # Limit updates per sweep, or features correlated with the best ones would gain weight only to be zeroed again.
        ranked_features = unconverged[
            np.argsort(-violations[unconverged], kind="stable")
        ]
        for feature in ranked_features[: 2 * np.count_nonzero(weights) + 8].tolist():
            feature_slice = slice(bounds[feature], bounds[feature + 1])
            step = max(
                compute_newton_step(
                    rows[feature_slice],
                    signs[feature_slice],
                    penalty_gradients[feature],
                ),
                -weights[feature],
            )
            weights[feature] += step
            margins[rows[feature_slice]] += step * signs[feature_slice]
    return ToxicityModel(warm_start.features, weights, float(intercept))
