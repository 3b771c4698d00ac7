import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starlex.llm import maxent, queries
from starlex.llm.language_model import (
    fit_and_score,
    fit_language_model,
    score_documents,
)
from starlex.llm.maxent import ModelSettings
from starlex.llm.word_classes import BRANCHING_FACTOR, ClassTree
from tests.llm.corpus import (
    GOLDEN_GAMMA,
    assert_passed_through,
    sort_rows,
    documents,
    splitmix64_finalize,
    edge_case_rows,
)


def generate_sequential_text(seed, shuffled=False):
    """Generate text from a 60-word vocabulary where, unless shuffled, each word usually precedes its successor."""
    rng, word_ids = random.Random(seed), [0]
    while len(word_ids) < 150:
        word_ids.append(
            (word_ids[-1] + 1) % 60 if rng.random() < 0.9 else rng.randrange(60)
        )
    return " ".join(
        f"W{word_id}"
        for word_id in (rng.sample(word_ids, len(word_ids)) if shuffled else word_ids)
    )


TRAINING_ROWS = [
    (seed, generate_sequential_text(seed)) for seed in range(200)
] + edge_case_rows()[:-1]


def tokens(text):
    return [*(text or "").encode().lower().split(), b""]


def reference_log_probabilities(texts, model):
    """Yield each text's log10 probability, computed by looping over tokens, classes and features."""
    vocab_rows = sorted(model.vocabulary.table.collect(), key=lambda row: row.rank)
    softmaxes = model.softmaxes
    ranks = {row.token: row.rank for row in vocab_rows}
    smoothed_counts = [row["count"] + 1 for row in vocab_rows] + [1]

    def iter_class_path(rank):
        start, end = 0, len(smoothed_counts)
        while end - start > 1:
            bounds = softmaxes.tree.cuts(np.array([start]), np.array([end]))[0].tolist()
            branch = next(
                i for i in range(BRANCHING_FACTOR) if bounds[i] <= rank < bounds[i + 1]
            )
            yield bounds, branch
            start, end = bounds[branch : branch + 2]

    def iter_context_keys(history):
        top_level_classes = [next(iter_class_path(rank))[1] for rank in history]
        word_templates = [(history, lags) for lags in softmaxes.settings.contexts]
        for template_id, (symbols, lags) in enumerate(
            word_templates
            + [(top_level_classes, lags) for lags in softmaxes.settings.class_contexts]
        ):
            key = template_id << 56
            for lag in lags:
                key = (
                    (key + (symbols[-lag] if lag <= len(symbols) else -1))
                    * GOLDEN_GAMMA
                    % 2**64
                )
            yield template_id, key >> 32

    for text in texts:
        token_ranks = [ranks.get(token, len(vocab_rows)) for token in tokens(text)]
        score = 0
        all_features_seen = False
        for position, rank in enumerate(token_ranks):
            shared_weights = softmaxes.trust[
                :, all_features_seen * (BRANCHING_FACTOR + 1) :
            ]
            all_features_seen = True
            for bounds, branch in iter_class_path(rank):
                odds = [
                    sum(smoothed_counts[start:end])
                    for start, end in zip(bounds, bounds[1:], strict=False)
                ]
                for template_id, key in iter_context_keys(
                    token_ranks[max(position - 3, 0) : position]
                ):
                    feature_hash = (
                        (
                            key
                            ^ splitmix64_finalize(bounds[0] * GOLDEN_GAMMA + bounds[-1])
                        )
                        * (GOLDEN_GAMMA >> 32)
                        % 2**32
                    )
                    slot = feature_hash >> 32 - softmaxes.settings.seen_bits
                    seen_subclasses = [
                        subclass
                        for subclass in range(BRANCHING_FACTOR)
                        if softmaxes.seen[slot] >> subclass & 1
                    ]
                    all_features_seen &= branch in seen_subclasses
                    for subclass in seen_subclasses:
                        weight = softmaxes.weights[
                            slot % len(softmaxes.weights), subclass
                        ]
                        odds[subclass] *= math.exp(
                            (weight + shared_weights[template_id, len(seen_subclasses)])
                            * maxent.UNIT
                        )
                score += math.log10(odds[branch] / sum(odds))
        yield score


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(documents(spark, TRAINING_ROWS))


def test_counts_and_base_scores_match_reference(spark, model):
    counts = Counter(token for _, text in TRAINING_ROWS for token in tokens(text))
    assert (model.vocabulary.tokens, model.vocabulary.distinct) == (
        counts.total(),
        len(counts),
    )
    scored_df = score_documents(
        documents(spark, edge_case_rows() + [(1, "w1 unseen W2")]), model
    )
    rows = scored_df.collect()
    assert sort_rows((row.doc_id, row.text) for row in rows) == sort_rows(
        edge_case_rows() + [(1, "w1 unseen W2")]
    )
    for row in rows:
        token_counts = [counts[token] for token in tokens(row.text)]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        total = counts.total() + len(counts) + 1
        assert row.base_score == pytest.approx(
            sum(math.log10((count + 1) / total) for count in token_counts)
        )
        assert -math.inf < row.score < 0
    assert_passed_through(scored_df, ("score",))


def test_context_improves_score_on_unseen_text_but_not_shuffled_text(spark, model):
    rows = [
        (1, generate_sequential_text(-1)),
        (2, generate_sequential_text(-1, shuffled=True)),
    ]
    ordered, shuffled = (
        score_documents(documents(spark, rows), model).orderBy("doc_id").collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        ordered.score > 0.6 * ordered.base_score
        and shuffled.score < shuffled.base_score
    )


def test_scores_match_reference(spark, model):
    texts = [
        generate_sequential_text(-2),
        generate_sequential_text(-3, shuffled=True),
        "w1 unseen W2",
        "",
        edge_case_rows()[4][1],
    ]
    scored_rows = (
        score_documents(documents(spark, list(enumerate(texts))), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in scored_rows] == pytest.approx(
        list(reference_log_probabilities(texts, model)), rel=1e-5
    )


@pytest.mark.parametrize("context", ["w5 w6 w7", "w9 unseen w2", ""])
def test_next_token_probabilities_sum_to_one(model, context):
    ranks = dict(model.vocabulary.table.select("token", "rank").collect())
    unknown_rank = model.vocabulary.distinct
    context_ranks = [ranks.get(token, unknown_rank) for token in tokens(context)[:-1]]
    sequences = np.array(
        [[*context_ranks, rank] for rank in range(unknown_rank + 1)], np.uint32
    )
    log_probs = model.softmaxes.log_probabilities(
        sequences.ravel(), np.arange(len(sequences) + 1) * sequences.shape[1]
    )
    assert np.exp(log_probs.reshape(sequences.shape)[:, -1]).sum() == pytest.approx(
        1, abs=1e-5
    )


def test_scores_are_independent_of_window_and_batch_size(model, monkeypatch):
    ranks = np.arange(500, dtype=np.uint32) % 70
    bounds = np.array([0, 1, 37, 38, 400, 500])
    expected = model.softmaxes.log_probabilities(ranks, bounds)
    monkeypatch.setattr(maxent, "_WINDOW_TOKENS", 37)
    monkeypatch.setattr(maxent, "_BATCH_TOKENS", 5)
    assert np.array_equal(model.softmaxes.log_probabilities(ranks, bounds), expected)


@settings(max_examples=100, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 10**9), st.integers(1, 300)), min_size=1, max_size=8
    )
)
def test_class_tree_paths_are_unique_and_match_unigram_probabilities(runs):
    weights, sizes = map(np.array, zip(*runs, strict=True))
    paths = ClassTree(weights, sizes).paths(np.arange(sizes.sum()))
    probabilities = np.exp(
        np.add.reduceat(
            paths.priors[paths.classes, paths.chosen], paths.bounds[:-1], dtype=float
        )
    )
    assert probabilities == pytest.approx(
        np.repeat(weights, sizes) / (weights @ sizes), rel=1e-4
    )
    assert (
        len({tuple(path) for path in np.split(paths.chosen, paths.bounds[1:-1])})
        == sizes.sum()
    )


def test_fit_and_score_matches_separate_calls_after_repartition(spark, model):
    docs_df = documents(
        spark, TRAINING_ROWS + [(-1, generate_sequential_text(-1))]
    ).repartition(5)
    _, scored_df = fit_and_score(docs_df, ~F.col("doc_id").eqNullSafe(-1))
    assert sort_rows(scored_df.collect()) == sort_rows(
        score_documents(docs_df, model).drop("text").collect()
    )


def test_outperforms_discounted_bigram_on_held_out_documents(spark, data_dir):
    texts_df = queries.table(spark, data_dir, "documents").select("doc_id", "text")
    rows = (
        queries.score_with_language_model(spark, data_dir)
        .join(texts_df, "doc_id")
        .collect()
    )
    bigrams_by_split = {False: Counter(), True: Counter()}
    for row in rows:
        bigrams_by_split[row.held_out].update(
            zip([None, *tokens(row.text)], tokens(row.text), strict=False)
        )
    unigram_counts = Counter()
    context_counts = Counter()
    distinct_successors = Counter()
    for (context, token), count in bigrams_by_split[False].items():
        unigram_counts[token] += count
        context_counts[context] += count
        distinct_successors[context] += 1
    total = unigram_counts.total() + len(unigram_counts) + 1
    bigram_score = 0
    for (context, token), count in bigrams_by_split[True].items():
        probability = (unigram_counts[token] + 1) / total
        if context_counts[context]:
            probability = (
                max(bigrams_by_split[False][context, token] - 0.75, 0)
                + 0.75 * distinct_successors[context] * probability
            ) / context_counts[context]
        bigram_score += count * math.log10(probability)
    assert sum(row.score for row in rows if row.held_out) > bigram_score


def test_untrained_model_matches_unigram_baseline(spark, model):
    untrained_model = fit_language_model(
        documents(spark, TRAINING_ROWS), ModelSettings(damping=math.inf)
    )
    for row in score_documents(
        documents(spark, edge_case_rows()), untrained_model
    ).collect():
        assert row.score == pytest.approx(row.base_score, rel=1e-5)


def test_empty_tables(spark, model):
    empty_model = fit_language_model(documents(spark, []))
    row = score_documents(documents(spark, [(1, "a b")]), empty_model).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == pytest.approx(
        (3, 0, 0, 0)
    )
    assert score_documents(documents(spark, []), model).count() == 0
