"""Reference implementations in plain Python and NumPy, for checking results on small inputs."""

import hashlib
import re
from collections import Counter

import numpy as np

from starlex.functions.text import default_stop_words

_UINT32_MASK = 2**32 - 1


def tokens(text):
    if text == "":
        return [""]
    trimmed = text.rstrip(" \t\n\x0b\x0c\r")
    return re.split("[ \t\n\x0b\x0c\r]", trimmed.lower()) if trimmed else []


def terms(text, stop_words=None):
    stop_word_set = set(default_stop_words() if stop_words is None else stop_words)
    return [token for token in tokens(text) if token not in stop_word_set]


def bucket(term, num_features):
    """Return the term's signed MurmurHash3 (x86, 32-bit, seed 42) modulo ``num_features``."""

    def rotate_left(value, bits):
        return (value << bits | value >> 32 - bits) & _UINT32_MASK

    data, state = term.encode(), 42
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51 & _UINT32_MASK, 15)
            * 0x1B873593
            & _UINT32_MASK
        )
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) & _UINT32_MASK
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor & _UINT32_MASK
    return (state - 2**32 if state >= 2**31 else state) % num_features


def slot(salt, key, num_buckets):
    return (
        int(
            hashlib.md5(f"{salt}{'' if key is None else key}".encode()).hexdigest()[:8],
            16,
        )
        % num_buckets
    )


def is_training(key):
    return slot("11:", key, 100) < 80


def fold(key, num_folds=3):
    return slot("fold:11:", key, num_folds)


def counts(texts, num_features, stop_words=None):
    matrix = np.zeros((len(texts), num_features))
    for row, text in enumerate(texts):
        for term in terms(text, stop_words):
            matrix[row, bucket(term, num_features)] += 1
    return matrix


def idf(term_counts):
    return np.log((len(term_counts) + 1) / ((term_counts > 0).sum(axis=0) + 1))


def softmax(margins):
    exp_margins = np.exp(margins - margins.max(axis=1, keepdims=True))
    return exp_margins / exp_margins.sum(axis=1, keepdims=True)


def objective(features, labels, weights, intercepts, reg_param, l1_ratio=0.0):
    """Return the mean log loss plus the elastic net penalty on standardized weights."""
    loss = -np.log(
        softmax(features @ weights.T + intercepts)[np.arange(len(labels)), labels]
    ).mean()
    standardized = weights * features.std(axis=0, ddof=1)
    return loss + reg_param * (
        l1_ratio * np.abs(standardized).sum()
        + (1 - l1_ratio) / 2 * (standardized**2).sum()
    )


def minimize_objective(features, labels, num_classes, reg_param, num_steps=1_500):
    """Run full-batch gradient descent on standardized features and return the final L2-regularized objective."""
    std = features.std(axis=0, ddof=1)
    scale = np.divide(1, std, out=np.zeros_like(std), where=std > 0)
    standardized = (features - features.mean(axis=0)) * scale
    weights = np.zeros((num_classes, features.shape[1]))
    intercepts = np.zeros(num_classes)
    for _ in range(num_steps):
        errors = (
            softmax(standardized @ weights.T + intercepts) - np.eye(num_classes)[labels]
        ) / len(labels)
        weights -= 0.3 * (errors.T @ standardized + reg_param * weights)
        intercepts -= 3 * errors.sum(axis=0)
    return objective(standardized, labels, weights, intercepts, reg_param)


def accuracy_over_baseline(labels, predictions):
    """Return accuracy minus the majority-class baseline accuracy."""
    num_correct = sum(
        label == prediction
        for label, prediction in zip(labels, predictions, strict=True)
    )
    return (num_correct - max(Counter(labels).values())) / len(labels)
