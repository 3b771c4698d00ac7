"""Deterministic train/test split and fold assignment based on a hash of the row key.

A hash-based split needs no shuffle and is stable across clusters, task retries and table
growth. MD5 is used because any other engine can reproduce it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 11
TRAIN_PERCENT = 80
NUM_FOLDS = 3

TRAIN = "train"
TEST = "test"


def _hash_bucket(key: Column, salt: str, num_buckets: int) -> Column:
    digest = F.md5(F.concat_ws("", F.lit(salt), key.cast("string")))
    return (
        F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % num_buckets
    ).cast("int")


def holdout_bucket(key: Column, seed: int = SEED) -> Column:
    """Hash the key to a bucket from 0 to 99. A null key is treated as an empty string."""
    return _hash_bucket(key, f"{seed}:", 100)


def assign_split(bucket: Column, train_percent: int = TRAIN_PERCENT) -> Column:
    """Return ``'train'`` for the lowest ``train_percent`` of the 100 buckets and ``'test'`` for the rest."""
    if not 0 <= train_percent <= 100:
        raise ValueError(f"train_percent must be from 0 to 100, not {train_percent}")
    return F.when(bucket < train_percent, TRAIN).otherwise(TEST)


def assign_fold(key: Column, num_folds: int = NUM_FOLDS, seed: int = SEED) -> Column:
    """Hash the key to a zero-based fold. A separate salt keeps folds independent of the holdout split."""
    if num_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {num_folds}")
    return _hash_bucket(key, f"fold:{seed}:", num_folds)
