"""An online rating model that trains batch by batch without revisiting earlier reviews.

The model is softmax regression on L2-normalized binary hash features. It does not use IDF, which would
drift relative to the learned weights as reviews arrive. It is trained with AdaGrad (Duchi, Hazan and
Singer, 2011), which reduces each bucket's step size as its squared gradients accumulate.

Each batch is partitioned into shards that run mini-batch updates independently from the same initial state.
Their deltas are then averaged per parameter, weighted by each shard's sum of squared gradients. A batch is
therefore one Spark job at any parallelism, and only model-sized aggregates are collected to the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlex.functions.labels import STAR_RATINGS
from starlex.functions.vectors import active_indices, values
from starlex.operators import classifiers
from starlex.operators.features import COUNTS, NUM_FEATURES, TERMS, with_terms
from starlex.operators.training import FEATURES

ROWS_PER_UPDATE = 64
ROWS_PER_SHARD = 100_000

LEARNING_RATE = 1.0

# Added to the accumulated squared gradients, so a bucket seen once with a tiny gradient gets only a small update.
DAMPING = 0.1

_SCHEMA = "label int, weights array<double>, squared_gradients array<double>"
_UPDATE_SCHEMA = "cell long, evidence double, weighted_change double"


def with_presence_features(
    reviews: DataFrame, num_features: int = NUM_FEATURES
) -> DataFrame:
    """Add the normalized binary ``features`` vector that ``OnlineModel`` uses for training and scoring."""
    hashing_tf = HashingTF(
        inputCol=TERMS, outputCol=COUNTS, numFeatures=num_features, binary=True
    )
    normalized_df = Normalizer(inputCol=COUNTS, outputCol=FEATURES).transform(
        hashing_tf.transform(with_terms(reviews))
    )
    return normalized_df.drop(TERMS, COUNTS)


@dataclass(frozen=True)
class OnlineModel:
    """Weights and AdaGrad state, with one row per star rating, one column per bucket and a final intercept column."""

    weights: np.ndarray
    squared_gradients: np.ndarray

    @classmethod
    def untrained(cls, num_features: int = NUM_FEATURES) -> OnlineModel:
        return cls(
            np.zeros((len(STAR_RATINGS), num_features + 1)),
            np.zeros((len(STAR_RATINGS), num_features + 1)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> OnlineModel:
        table = spark.read.schema(_SCHEMA).parquet(path).toArrow().sort_by("label")
        return cls(
            *(
                np.stack(table[name].to_numpy())
                for name in ("weights", "squared_gradients")
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        columns = {
            "label": STAR_RATINGS,
            "weights": list(self.weights),
            "squared_gradients": list(self.squared_gradients),
        }
        spark.createDataFrame(pa.table(columns), _SCHEMA).coalesce(1).write.parquet(
            path
        )

    def learn(
        self, batch_df: DataFrame, key: str, rows_per_update: int = ROWS_PER_UPDATE
    ) -> OnlineModel:
        """Return a new model after one pass over ``batch_df`` in mini-batches, ordered by the hash of ``key``."""
        broadcast_state = batch_df.sparkSession.sparkContext.broadcast(
            (self.weights.T, self.squared_gradients.T)
        )
        key_hash = F.xxhash64(key)
        num_shards = max(1, math.ceil(batch_df.count() / ROWS_PER_SHARD))
        sharded_df = batch_df.select(
            F.pmod(key_hash, F.lit(num_shards)).cast("int").alias("shard"),
            key_hash.alias("order"),
            (F.array_position(F.lit(list(STAR_RATINGS)), F.col("label")) - 1).alias(
                "truth"
            ),
            F.array_append(active_indices(FEATURES), self.weights.shape[1] - 1).alias(
                "buckets"
            ),
            F.array_append(values(FEATURES), 1.0).alias("values"),
        )

        def train_shard(shard: pa.Table) -> pa.Table:
            weights, sq_grads = (
                np.array(matrix, order="C") for matrix in broadcast_state.value
            )
            for mini_batch in (
                shard.sort_by("order").combine_chunks().to_batches(rows_per_update)
            ):
                offsets = mini_batch["buckets"].offsets.to_numpy()
                active_buckets, inverse_indices = np.unique(
                    mini_batch["buckets"].flatten(), return_inverse=True
                )
                inputs = mini_batch["values"].flatten().to_numpy()[:, None]
                margins = np.add.reduceat(
                    weights[active_buckets][inverse_indices] * inputs,
                    offsets[:-1] - offsets[0],
                )
                errors = np.exp(
                    margins - np.logaddexp.reduce(margins, axis=1, keepdims=True)
                )
                errors[np.arange(len(mini_batch)), mini_batch["truth"].to_numpy()] -= 1
                gradient = np.zeros_like(weights[active_buckets])
                np.add.at(
                    gradient,
                    inverse_indices,
                    np.repeat(errors, np.diff(offsets), axis=0) * inputs,
                )
                sq_grads[active_buckets] += gradient**2
                weights[active_buckets] -= (
                    LEARNING_RATE
                    * gradient
                    / np.sqrt(sq_grads[active_buckets] + DAMPING)
                )
            delta = (weights - broadcast_state.value[0]).T.ravel()
            sq_grad_delta = (sq_grads - broadcast_state.value[1]).T.ravel()
            indices = np.flatnonzero(sq_grad_delta)
            return pa.table(
                {
                    "cell": indices,
                    "evidence": sq_grad_delta[indices],
                    "weighted_change": (sq_grad_delta * delta)[indices],
                }
            )

        updates_df = (
            sharded_df.repartitionById(num_shards, "shard")
            .groupBy("shard")
            .applyInArrow(train_shard, _UPDATE_SCHEMA)
        )
        totals = updates_df.groupBy("cell").sum("evidence", "weighted_change").toArrow()
        broadcast_state.destroy()
        indices, sq_grad_delta, weighted_delta = (
            column.to_numpy() for column in totals.columns
        )
        updated_model = OnlineModel(self.weights.copy(), self.squared_gradients.copy())
        updated_model.weights.flat[indices] += weighted_delta / sq_grad_delta
        updated_model.squared_gradients.flat[indices] += sq_grad_delta
        return updated_model

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the most likely star rating as ``prediction``."""
        scored_df = classifiers.build_classifier(
            self.weights[:, :-1], self.weights[:, -1], FEATURES
        ).transform(df)
        return scored_df.select(
            *df.columns,
            F.lit(list(STAR_RATINGS))[F.col("prediction").cast("int")].alias(
                "prediction"
            ),
        )
