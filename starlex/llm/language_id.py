"""Language identification with error-correcting output codes.

Each language has a codeword of +1 and -1 bits. Each bit has a binary classifier over hashed byte n-grams: the
log ratio of an n-gram's frequency in the bit's +1 and -1 languages. A text is assigned the language whose
codeword has the lowest loss, with each bit's loss weighted by that bit's reliability for the
language (Escalera et al., "On the Decoding Process in Ternary Error-Correcting Output Codes", 2010).

Fitting makes two passes over all labeled texts, without sampling. Only sparse n-gram counts leave the executors.
Scores are accumulated over chunks of texts and words, so memory use does not grow with text or word length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starlex.llm.arrays import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    SLICE_BYTES,
    TokenizedTexts,
    uint64_windows,
    segment_sums,
    unpack_binary,
    iter_text_chunks,
)
from starlex.llm.frames import (
    VECTOR_PARTS,
    iter_bounded_batches,
    quoted_col,
    make_text_udf,
    tree_sum_vectors,
    encode_vector_parts,
    with_struct_fields,
)

UNDETERMINED = "und"

_PREDICTION = "lang_pred string, score double, runner_up string, ambiguous boolean"
_GRAM_SIZES = (2, 3, 4, 5)
_BUCKET_BITS = 18
_SMOOTHING = 0.1
_LARGEST_EXHAUSTIVE_CODE = 5
_CODE_TRIALS = 200
_MOST_CERTAINTY = 6.0
_PIECE_BYTES = SLICE_BYTES
_STRETCH_BYTES = 1 << 15
_LANGUAGES_IN_MEMORY = 64


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language classifier.

    ``code`` and ``reliability`` have shape (languages, bits), and ``weights`` has shape (n-gram buckets, bits).
    """

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def margins(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's per-bit margins, which scale with its n-gram count up to a cap, and whether it has a letter."""
        totals = np.zeros((len(texts), self.weights.shape[1] + 2))
        for rows, chunk in iter_text_chunks(texts, _PIECE_BYTES):
            words = TokenizedTexts(chunk)
            unique_words, word_ids = words.encoded()
            word_totals = np.zeros((len(unique_words), totals.shape[1]), np.float32)
            normalized_words, word_totals[:, -1] = _normalize_words(unique_words)
            for word_slice, buckets, bounds in _iter_ngrams(normalized_words):
                word_totals[word_slice, :-2] += segment_sums(
                    self.weights.take(buckets, axis=0), bounds
                )
                word_totals[word_slice, -2] += np.diff(bounds)
            totals[rows] += segment_sums(
                word_totals.take(word_ids, axis=0), words.bounds
            )
        ngram_counts = np.maximum(totals[:, -2:-1], 1)
        return (
            totals[:, :-2]
            / ngram_counts
            * np.minimum(np.sqrt(ngram_counts) / 2, _MOST_CERTAINTY),
            totals[:, -1] > 0,
        )

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return each text's language probabilities, derived from its weighted logistic loss against the codewords."""
        weights = (
            self.reliability
            / self.reliability.sum(axis=1, keepdims=True)
            * self.code.shape[1]
        )
        positive_loss = np.logaddexp(0, -margins)
        negative_loss = np.logaddexp(0, margins)
        losses = (
            positive_loss @ (weights * (self.code > 0)).T
            + negative_loss @ (weights * (self.code < 0)).T
        )
        likelihoods = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)


def build_codebook(num_languages: int) -> np.ndarray:
    """Build an exhaustive code for a few languages; for more, pick the best-separated of several random balanced codes."""
    if num_languages <= _LARGEST_EXHAUSTIVE_CODE:
        splits = np.arange(1, 1 << max(num_languages - 1, 0))
        return 1 - 2 * (splits >> np.arange(num_languages)[:, None] & 1)
    rng = np.random.default_rng(0)
    balanced_code = np.tile(
        np.resize([1.0, -1.0], num_languages)[:, None],
        math.ceil(5 * math.log2(num_languages)),
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(_CODE_TRIALS))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def fit_language_identifier(
    docs: DataFrame, text: str = "text", lang: str = "lang"
) -> LanguageIdentifier:
    """Fit a classifier on all rows with a non-null text and language, assuming a uniform prior over languages.

    Any number of languages is supported; the counts for each take 1 MB on the driver.
    """
    examples = docs.select(
        quoted_col(text).alias("text"), quoted_col(lang).cast("string").alias("lang")
    ).dropna()
    counts = tree_sum_vectors(
        examples.mapInArrow(_count_ngrams, VECTOR_PARTS), np.float32
    )
    languages = [name for name in sorted(counts) if counts[name].any()]
    code = build_codebook(len(languages))
    count_matrix = np.fromiter(
        map(counts.pop, languages), (np.float32, 1 << _BUCKET_BITS), len(languages)
    )
    model = LanguageIdentifier(
        languages, code, _fit_bit_classifiers(count_matrix, code), np.ones(code.shape)
    )

    def count_correct_bits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        correct_counts = np.zeros((len(languages), code.shape[1] + 1))
        for batch in iter_bounded_batches(batches):
            margins, has_letter = model.margins(batch["text"])
            labels = np.asarray(
                pc.index_in(
                    batch["lang"].filter(has_letter), value_set=pa.array(languages)
                ),
                np.int64,
            )
            np.add.at(
                correct_counts,
                labels,
                np.column_stack(
                    [margins[has_letter] * code[labels] > 0, np.ones(len(labels))]
                ),
            )
        yield encode_vector_parts("right", correct_counts)

    if len(languages) < 2:
        return model
    correct_counts = tree_sum_vectors(
        examples.mapInArrow(count_correct_bits, VECTOR_PARTS), np.float64
    )["right"]
    correct_counts = correct_counts.reshape(len(languages), -1)
    return replace(
        model, reliability=(correct_counts[:, :-1] + 1) / (correct_counts[:, -1:] + 2)
    )


def predict_language(
    docs: DataFrame,
    model: LanguageIdentifier,
    min_score_gap: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add the columns ``lang_pred``, ``score`` (from 0 to 1), ``runner_up`` and ``ambiguous``.

    A prediction is ambiguous when the top two scores differ by less than ``min_score_gap``; ties are broken
    alphabetically. A text that is null, empty or has no letters gets ``und`` with score 0, as does every text if
    the model has no languages. Long texts are not truncated. Rows are classified independently: duplicates are
    kept, and empty input gives an empty result. Other columns pass through unless they share an output column's name.
    """
    labels = np.array([*model.languages, None], object)

    def predict(texts: pa.Array) -> dict:
        margins, has_letter = model.margins(texts)
        probabilities = np.zeros((len(texts), len(labels) + 1))
        if model.languages:
            probabilities[:, :-2] = model.decode(margins)
        has_prediction = has_letter & bool(model.languages)
        top_two = np.argsort(-probabilities, axis=1, kind="stable")[:, :2]
        best_score, second_score = (
            np.take_along_axis(probabilities, top_two, axis=1).T * has_prediction
        )
        return {
            "lang_pred": np.where(has_prediction, labels[top_two[:, 0]], UNDETERMINED),
            "score": best_score,
            "runner_up": np.where(
                has_prediction, labels.take(top_two[:, 1], mode="clip"), None
            ),
            "ambiguous": best_score - second_score < min_score_gap,
        }

    return with_struct_fields(
        docs, make_text_udf(predict, _PREDICTION)(quoted_col(text))
    )


def _normalize_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return each word's lowercased letters padded with spaces (empty if it has none), and a mask of words with letters."""
    lowered = pc.utf8_lower(words.cast(pa.string(), safe=False))
    has_letter = np.asarray(pc.match_substring_regex(lowered, r"\p{L}"))
    letters = pc.utf8_trim(
        pc.replace_substring_regex(lowered, r"[^\p{L}\p{M}]+", " "), " "
    )
    return (
        pc.if_else(has_letter, pc.binary_join_element_wise(" ", letters, " ", ""), ""),
        has_letter,
    )


def _iter_ngrams(
    normalized_words: pa.Array,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For each chunk of bytes, yield the slice of words overlapping it and the hash buckets and bounds of their n-grams in it."""
    data, bounds = unpack_binary(normalized_words)
    windows = uint64_windows(data)
    sizes = np.array(_GRAM_SIZES)
    for start in range(0, len(data), _STRETCH_BYTES):
        stop = min(start + _STRETCH_BYTES, len(data))
        word_slice = slice(
            np.searchsorted(bounds, start, "right") - 1, np.searchsorted(bounds, stop)
        )
        word_bounds = bounds[word_slice.start : word_slice.stop + 1]
        clipped_bounds = word_bounds.clip(start, stop)
        fits_in_word = (
            np.repeat(word_bounds[1:], np.diff(clipped_bounds)) - np.arange(start, stop)
        )[:, None] >= sizes
        buckets = (
            (windows[start:stop, None].copy() & LOW_BYTE_MASKS[sizes]) * GOLDEN_RATIO_64
        )[fits_in_word] >> np.uint64(64 - _BUCKET_BITS)
        counts = sum(
            (np.minimum(word_bounds[1:] - size + 1, stop) - clipped_bounds[:-1]).clip(0)
            for size in sizes
        )
        yield word_slice, buckets.view(np.int64), np.append(0, np.cumsum(counts))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams per language. A task holding too many languages flushes the least recently used one early."""
    counts: dict[str, np.ndarray] = {}
    for batch in iter_bounded_batches(batches):
        for language in batch["lang"].unique().to_pylist():
            bucket_counts = (
                counts.pop(language)
                if language in counts
                else np.zeros(1 << _BUCKET_BITS)
            )
            for _, chunk in iter_text_chunks(
                batch["text"].filter(pc.equal(batch["lang"], language)), _PIECE_BYTES
            ):
                unique_words, word_ids = TokenizedTexts(chunk).encoded()
                word_counts = np.bincount(word_ids).astype(float)
                for word_slice, buckets, bounds in _iter_ngrams(
                    _normalize_words(unique_words)[0]
                ):
                    np.add.at(
                        bucket_counts,
                        buckets,
                        np.repeat(word_counts[word_slice], np.diff(bounds)),
                    )
            counts[language] = bucket_counts
            if len(counts) > _LANGUAGES_IN_MEMORY:
                yield encode_vector_parts(
                    oldest := next(iter(counts)), counts.pop(oldest).astype(np.float32)
                )
    for language, bucket_counts in counts.items():
        yield encode_vector_parts(language, bucket_counts.astype(np.float32))


def _fit_bit_classifiers(counts: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Return a log ratio per bucket and bit, scaled so the languages nearest the decision boundary average +1 and -1."""
    if not code.size:
        return np.zeros((counts.shape[1], 0), np.float32)
    totals = counts.sum(axis=1, keepdims=True)
    freqs = np.divide(counts, totals, out=counts)
    smoothing = _SMOOTHING / np.median(totals)
    positive_freqs, negative_freqs = (
        mask.T @ freqs / mask.sum(axis=0)[:, None]
        for mask in (np.float32(code > 0), np.float32(code < 0))
    )
    log_ratios = np.log((positive_freqs + smoothing) / (negative_freqs + smoothing)).T
    means = freqs @ log_ratios
    min_positive = np.where(code > 0, means, np.inf).min(0)
    max_negative = np.where(code < 0, means, -np.inf).max(0)
    half_gap = np.maximum((min_positive - max_negative) / 2, 0.1)
    return np.ascontiguousarray(
        (log_ratios - (min_positive + max_negative) / 2) / half_gap, np.float32
    )
