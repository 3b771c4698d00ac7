import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starlex.llm import packing
from starlex.llm.packing_plan import (
    enumerate_full_patterns,
    non_negative_least_squares,
    plan_packing,
)
from starlex.llm.token_ids import TextEncoder
from starlex.runtime import create_small_df
from tests.llm.corpus import sort_rows, documents, edge_case_rows, generate_text

TEXT_FRAGMENTS = [" ", "  ", "\n", "\t", "\u00a0", "\u2003", "\u3000", "\x85", "\x1c"]
TEXT_FRAGMENTS += [
    "it",
    "'s",
    "é",
    "日本",
    "😀",
    "12",
    "?!",
    ",",
    ". ",
    "<|endoftext|>",
]


def load_tokenizer(name=packing.DEFAULT_TOKENIZER):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize("name", [packing.DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(name):
    rng = random.Random(0)
    tokenizer = load_tokenizer(name)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(3000)
    ]
    encoder = TextEncoder(tokenizer.to_str())
    for batch in (texts[:1000], texts, texts[:5], [""]):
        ids, bounds = encoder.encode(pa.array(batch))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(batch, add_special_tokens=False)
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, bounds[1:-1])
        ] == expected


@pytest.mark.parametrize(
    "bits",
    [["a"], ["-"], ["ab", "a"], list("etaoin"), list("é日本😀12"), ["it", "'s", "?!"]],
)
def test_windowed_encoding_of_long_unspaced_text_matches_full_text_encoding(bits):
    text = "".join(random.Random(0).choices(bits, k=300_001))
    tokenizer = load_tokenizer()
    ids, _ = TextEncoder(tokenizer.to_str()).encode(pa.array([text]))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, 500), min_size=2, max_size=40))
def test_plan_uses_each_chunk_exactly_once(histogram):
    packed_counts = Counter()
    for pattern, repeats in plan_packing(np.array(histogram)):
        assert repeats > 0 and 0 < sum(pattern) < len(histogram)
        for length in pattern:
            packed_counts[length] += repeats
    assert [packed_counts[length] for length in range(1, len(histogram))] == histogram[
        1:
    ]


@pytest.mark.parametrize("window", [5_001, 65_536])
def test_plans_large_window_with_quantized_lengths(monkeypatch, window):
    monkeypatch.setattr("starlex.llm.packing_plan._MOST_UNITS", 256)
    lengths = (
        np.random.default_rng(0).exponential(window / 3, 20_000).astype(int) % window
        + 1
    )
    plan = plan_packing(np.bincount(lengths, minlength=window + 1))
    assert Counter(
        length for pattern, repeats in plan for length in pattern * repeats
    ) == Counter(lengths.tolist())
    assert max(sum(pattern) for pattern, _ in plan) <= window
    assert lengths.sum() > 0.99 * window * sum(repeats for _, repeats in plan)


@pytest.mark.parametrize("seed", range(3))
def test_nnls_solution_satisfies_optimality_conditions(seed):
    histogram = np.random.default_rng(seed).integers(0, 1000, 129)
    patterns = enumerate_full_patterns(np.arange(1, 128), 128)
    matrix = np.array([np.bincount(pattern, minlength=129) for pattern in patterns])[
        :, 1:
    ]
    repeats = non_negative_least_squares(patterns, histogram)
    neg_gradient = matrix @ (histogram[1:] - repeats @ matrix)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 2e-3
        and np.abs(neg_gradient[repeats > 0]).max() < 2e-3
    )


def test_packs_all_documents_with_low_padding_overhead(spark):
    rng, window = random.Random(0), 128
    rows = edge_case_rows() + [
        (doc_id, generate_text(doc_id, rng.randrange(60))) for doc_id in range(400)
    ]
    assigned_df = packing.assign_chunks_to_sequences(
        packing.tokenize_and_chunk(documents(spark, rows), window=window),
        window,
        stripes=5,
    )
    chunks = assigned_df.collect()
    tokenizer = load_tokenizer()
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"
        )
        expected += [
            (doc_id, start, len(ids), ids[start : start + window].tobytes())
            for start in range(0, len(ids), window)
        ]
    assert sort_rows(
        (row.doc_id, row.start, row.doc_tokens, bytes(row.ids)) for row in chunks
    ) == sort_rows(expected)

    sequences = (
        packing.assemble_sequences(assigned_df, window, pad_id=7)
        .orderBy("sequence_id")
        .collect()
    )
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    for chunk in chunks:
        assert (
            sequences[chunk.sequence_id].ids[
                4 * chunk.offset : 4 * (chunk.offset + chunk.length)
            ]
            == chunk.ids
        )
    assert all(
        row.ids[4 * row.n_tokens :] == b"\x07\0\0\0" * (window - row.n_tokens)
        for row in sequences
    )
    assert sum(window - row.n_tokens for row in sequences) < 0.005 * window * len(
        sequences
    )


def test_column_collisions_empty_tables_and_oversized_chunks(spark):
    schema = "doc_id long, start long, length long, rank string, offset string, first_rank string"
    assigned_df = packing.assign_chunks_to_sequences(
        create_small_df(spark, [(1, 0, 4, "r", "o", "f")] * 2, schema), 8
    )
    assert sort_rows(assigned_df.collect()) == [
        (1, 0, 4, "r", "f", 0, 0),
        (1, 0, 4, "r", "f", 0, 4),
    ]
    assert (
        packing.assign_chunks_to_sequences(
            packing.tokenize_and_chunk(documents(spark, []))
        ).count()
        == 0
    )
    with pytest.raises(ValueError):
        packing.assign_chunks_to_sequences(
            create_small_df(spark, [(1, 0, 9, "r", "o", "f")], schema), 8
        )
