"""Score texts with a hashed maximum-entropy language model that has a class-factored softmax.

1. All tokens are counted and ranked in a distributed table. Words that occur in the same kind of
   document get adjacent ranks, and ``word_classes`` groups the ranks into nested classes.
2. Each document's tokens are looked up once, stored as ranks, and assigned to a training step.
3. Each step processes only its own documents. Tasks return sparse gradients for the n-gram and skip features of
   ``maxent``, which are summed on the executors. Each step has twice as many documents as all earlier steps
   combined, so the number of updates grows with the corpus while training still takes a single pass.

Before the first update the model is a unigram model with add-one smoothing, whose score is also reported. Only
the parameters, whose size is fixed by the settings, are broadcast to the tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlex.llm.arrays import (
    TokenizedTexts,
    sizes_to_bounds,
    hash_ranges,
    bounds_to_segment_ids,
    pack_binary,
    segment_sums,
    unpack_binary,
)
from starlex.llm.blocks import DocumentBlocks
from starlex.llm.frames import (
    VECTOR_PARTS,
    BroadcastArrays,
    iter_bounded_batches,
    quoted_col,
    with_sorted_index,
    materialize,
    tree_sum_vectors,
    iter_vector_batches,
)
from starlex.llm.maxent import Gradient, ModelSettings, HierarchicalSoftmax
from starlex.llm.word_classes import ClassTree

END_TOKEN = b""

_ENCODED_SCHEMA = "n_tokens long, n_known long, base_score double, ranks binary"
_OUTPUT_COLUMNS = ("n_tokens", "n_known", "base_score", "score")
_COUNT_BUFFER_BYTES = 8 << 20
_TOPIC_BITS = 5
_WEIGHT_BITS = 10
_FIRST_STEP_TOKENS = 1 << 13
_STEP_GROWTH_FACTOR = 3
_TOKENS_PER_TASK = (1 << 17, 1 << 24)


@dataclass(frozen=True)
class Vocabulary:
    """The training vocabulary.

    ``table`` is materialized and holds each ``token`` with its ``count`` and ``rank``. ``tokens`` is the total count.
    All out-of-vocabulary words map to one extra token, whose rank is ``distinct``.
    """

    table: DataFrame
    tokens: int
    distinct: int
    tree: ClassTree

    @property
    def rank_type(self) -> str:
        return "<u4" if self.distinct < 2**32 else "<u8"


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    softmaxes: HierarchicalSoftmax


def fit_language_model(
    docs: DataFrame,
    settings: ModelSettings = ModelSettings(),
    key: str = "doc_id",
    text: str = "text",
) -> LanguageModel:
    """Build the vocabulary, then train for one epoch over all documents. Empty input gives an untrained model.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended to each document.
    """
    return fit_and_score(
        docs.select(quoted_col(key), quoted_col(text)), F.lit(True), settings, key, text
    )[0]


def score_documents(
    docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, and the text's log10 probability as ``score`` and the unigram ``base_score``.

    All out-of-vocabulary words map to the same token. A null or empty text has only its end token, and long texts
    are not truncated. Identical texts get identical scores, duplicate rows are kept, and empty input gives an
    empty result. Other columns pass through unless they share an output column's name.
    """
    projected = docs.select(
        quoted_col(key).alias("key"),
        quoted_col(text).alias("text"),
        _others(docs, text),
    )
    scored = _score_encoded(_encode_documents(projected, model.vocabulary), model)
    passthrough_names = (
        name for name in docs.columns if name.lower() not in _OUTPUT_COLUMNS
    )
    passthrough_cols = (
        (F.col("text") if name == text else F.col("row")[name]).alias(name)
        for name in passthrough_names
    )
    return scored.select(*passthrough_cols, *_OUTPUT_COLUMNS)


def fit_and_score(
    docs: DataFrame,
    train_filter: Column,
    settings: ModelSettings = ModelSettings(),
    key: str = "doc_id",
    text: str = "text",
) -> tuple[LanguageModel, DataFrame]:
    """Fit on the documents matching ``train_filter``, then score all documents. The result omits the text column.

    Equivalent to ``fit_language_model`` followed by ``score_documents``, but looks up each token only once.
    """
    vocabulary = build_vocabulary(docs.filter(train_filter), text)
    num_steps = 1 + math.ceil(
        math.log(max(vocabulary.tokens / _FIRST_STEP_TOKENS, 1), _STEP_GROWTH_FACTOR)
    )
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64(quoted_col(text), quoted_col(key)), 12) + 0.5
    ) / 2.0**52
    step_col = (
        F.when(
            train_filter,
            F.greatest(
                F.floor(F.log(float(_STEP_GROWTH_FACTOR), uniform_hash)) + num_steps,
                F.lit(0),
            ),
        )
        .otherwise(-1)
        .cast("int")
    )
    projected = docs.select(
        quoted_col(key).alias("key"),
        quoted_col(text).alias("text"),
        step_col.alias("step"),
        _others(docs, text),
    )
    # The early steps share one partition to avoid small files; together they hold only a ninth of the tokens.
    shared_partition = max(num_steps - 3, 0)
    encoded = (
        _encode_documents(projected, vocabulary)
        .drop("key", "text")
        .withColumn("folder", F.greatest("step", F.lit(shared_partition)))
    )
    encoded = materialize(encoded, "token-ranks", ["folder"])

    softmaxes = HierarchicalSoftmax.untrained(vocabulary.tree, settings)
    for step in range(num_steps if vocabulary.tokens else 0):
        estimated_tokens = (
            vocabulary.tokens
            * (_STEP_GROWTH_FACTOR - 1)
            / _STEP_GROWTH_FACTOR ** (num_steps - step)
        )
        batch = encoded.filter(
            (F.col("folder") == max(step, shared_partition)) & (F.col("step") == step)
        )
        softmaxes = _train_step(
            softmaxes, batch, estimated_tokens, vocabulary.rank_type
        )
    model = LanguageModel(vocabulary, softmaxes)
    passthrough_names = (
        name
        for name in docs.columns
        if name != text and name.lower() not in _OUTPUT_COLUMNS
    )
    return model, _score_encoded(encoded, model).select(
        *(F.col("row")[name].alias(name) for name in passthrough_names),
        *_OUTPUT_COLUMNS,
    )


def build_vocabulary(docs: DataFrame, text: str = "text") -> Vocabulary:
    """Count all tokens and rank them by topic and descending frequency.

    A document's topic is a hash of its most frequent word, which tends to indicate its language or type. A token
    takes the topic of the longest document containing it. The class tree uses add-one counts quantized to ten
    significant bits, so it has fewer than a million runs for any corpus.
    """
    partial_counts = docs.select(quoted_col(text).alias("text")).mapInArrow(
        _count_tokens, "token binary, count long, home long"
    )
    topic = (F.max("home") % (1 << _TOPIC_BITS)).alias("topic")
    totals = partial_counts.groupBy("token").agg(F.sum("count").alias("count"), topic)
    dropped_bits = f"int(greatest(0, floor(log2(count + 1)) + 1 - {_WEIGHT_BITS}))"
    weight = F.expr(f"shiftleft(shiftright(count + 1, {dropped_bits}), {dropped_bits})")
    totals = materialize(totals.withColumn("weight", weight), "counts")
    grouped = totals.groupBy("topic", "weight").agg(
        F.count("*").alias("size"), F.sum("count").alias("count")
    )
    runs = grouped.toArrow().sort_by([("topic", "ascending"), ("weight", "descending")])
    weights, sizes, counts = (
        runs[name].to_numpy() for name in ("weight", "size", "count")
    )
    table = with_sorted_index(totals, ["topic", F.desc("weight"), "token"]).select(
        "token", "count", F.col("index").alias("rank")
    )
    return Vocabulary(
        table,
        int(counts.sum()),
        int(sizes.sum()),
        ClassTree(np.append(weights, 1), np.append(sizes, 1)),
    )


def _others(docs: DataFrame, text: str) -> Column:
    return F.struct(*(quoted_col(name) for name in docs.columns if name != text)).alias(
        "row"
    )


def _encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add each text's token ``ranks`` and the output columns that depend only on token counts."""
    blocks = DocumentBlocks.deal(docs, "key", "text")
    unknown_rank = vocabulary.distinct
    rank_type = vocabulary.rank_type
    smoothed_total = vocabulary.tokens + vocabulary.distinct + 1

    def build_lookup_keys(block: pa.Table) -> pa.Table:
        unique_tokens = _tokenize(block["text"])[0]
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(unique_tokens)),
                "token": unique_tokens,
            }
        )

    def encode_block(block: pa.Table, known_tokens: pa.Table) -> dict:
        unique_tokens, token_ids, bounds = _tokenize(block["text"])
        counts = np.zeros(len(unique_tokens), np.int64)
        ranks = np.full(len(unique_tokens), unknown_rank, rank_type)
        known_ids = np.asarray(
            pc.index_in(known_tokens["token"], value_set=unique_tokens)
        )
        counts[known_ids], ranks[known_ids] = np.asarray(
            known_tokens["count"]
        ), np.asarray(known_tokens["rank"])
        return {
            "n_tokens": np.diff(bounds),
            "n_known": segment_sums(np.sign(counts)[token_ids], bounds),
            "base_score": segment_sums(
                np.log10((counts + 1) / smoothed_total)[token_ids], bounds
            ),
            "ranks": pack_binary(ranks[token_ids], bounds),
        }

    known_tokens = blocks.ask(build_lookup_keys, "block int, token binary").join(
        vocabulary.table.hint("merge"), "token"
    )
    return blocks.annotated(known_tokens, encode_block, _ENCODED_SCHEMA)


def _train_step(
    softmaxes: HierarchicalSoftmax,
    encoded: DataFrame,
    estimated_tokens: float,
    rank_type: str,
) -> HierarchicalSoftmax:
    """Return the model after one gradient update on these documents. ``estimated_tokens`` determines the task count."""
    spark = encoded.sparkSession
    tree = softmaxes.tree
    settings = softmaxes.settings
    broadcast_params = BroadcastArrays(
        spark, softmaxes.weights, softmaxes.trust, softmaxes.seen
    )

    def compute_gradients(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model = HierarchicalSoftmax(tree, settings, *broadcast_params.opened())
        gradient = model.empty_gradient()
        for batch in batches:
            model.add_gradient(*unpack_binary(batch["ranks"], rank_type), gradient)
        for name, vector in vars(gradient).items():
            yield from iter_vector_batches(name, vector)

    # A task's gradient can be as large as the model, so give each task enough tokens to amortize that cost.
    max_tasks, min_tasks = (
        math.ceil(estimated_tokens / tokens_per_task)
        for tokens_per_task in _TOKENS_PER_TASK
    )
    batch = encoded.select("ranks").coalesce(
        max(min_tasks, min(max_tasks, spark.sparkContext.defaultParallelism))
    )
    gradient_sums = tree_sum_vectors(
        batch.mapInArrow(compute_gradients, VECTOR_PARTS), np.float32, flags={"seen"}
    )
    broadcast_params.release()
    return softmaxes.stepped(Gradient(**gradient_sums)) if gradient_sums else softmaxes


def _score_encoded(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    tree = model.softmaxes.tree
    settings = model.softmaxes.settings
    rank_type = model.vocabulary.rank_type
    broadcast_params = BroadcastArrays(
        encoded.sparkSession,
        model.softmaxes.weights,
        model.softmaxes.trust,
        model.softmaxes.seen,
    )

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        softmaxes = HierarchicalSoftmax(tree, settings, *broadcast_params.opened())
        for batch in batches:
            ranks, bounds = unpack_binary(batch, rank_type)
            yield pa.array(
                segment_sums(softmaxes.log_probabilities(ranks, bounds), bounds)
                / math.log(10)
            )

    return encoded.withColumn("score", F.arrow_udf(score, "double")("ranks"))


def _tokenize(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, each token's index into them, and the token bounds of each text."""
    words = TokenizedTexts(texts)
    unique_words, word_ids = words.encoded()
    token_ids = np.insert(word_ids, words.bounds[1:], len(unique_words))
    return (
        pa.concat_arrays([unique_words, pa.array([END_TOKEN])]),
        token_ids,
        sizes_to_bounds(np.diff(words.bounds) + 1),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-batch token counts. ``home`` packs the length and topic of the longest text containing the token."""
    for batch in iter_bounded_batches(batches, _COUNT_BUFFER_BYTES):
        unique_tokens, token_ids, bounds = _tokenize(batch["text"])
        data, offsets = unpack_binary(unique_tokens)
        topics = (
            hash_ranges(data, offsets[:-1], np.diff(offsets))
            >> np.uint64(64 - _TOPIC_BITS)
        ).astype(np.int64)
        pairs, pair_counts = np.unique(
            (bounds_to_segment_ids(bounds) << 32) + token_ids, return_counts=True
        )
        rows, tokens = pairs >> 32, pairs & 0xFFFFFFFF
        top_token_keys = np.zeros(len(batch), np.int64)
        longest_doc_keys = np.zeros(len(unique_tokens), np.int64)
        np.maximum.at(
            top_token_keys, rows, (pair_counts << _TOPIC_BITS) + topics[tokens]
        )
        np.maximum.at(
            longest_doc_keys,
            tokens,
            ((np.diff(bounds) << _TOPIC_BITS) + top_token_keys % (1 << _TOPIC_BITS))[
                rows
            ],
        )
        yield pa.record_batch(
            {
                "token": unique_tokens,
                "count": np.bincount(token_ids),
                "home": longest_doc_keys,
            }
        )
