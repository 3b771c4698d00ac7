import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starlex.llm.frames import remove_spans
from starlex.llm.repeats import RepeatSettings, find_repeats, remove_repeats
from starlex.llm.suffix_array import build_suffix_array
from tests.llm.corpus import (
    assert_passed_through,
    sort_rows,
    documents,
    edge_case_rows,
    generate_text,
)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.integers(0, 2), max_size=60) | st.lists(st.integers(0, 40), max_size=60)
)
def test_suffix_array_sorts_all_suffixes(symbols):
    assert build_suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


def reference_repeated_spans(rows, min_length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + min_length]
        for text in texts
        for start in range(len(text) - min_length + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        repeat_mask = np.zeros(len(text) + 2, bool)
        for start in range(len(text) - min_length + 1):
            repeat_mask[start + 1 : start + min_length + 1] |= (
                counts[text[start : start + min_length]] > 1
            )
        spans = np.flatnonzero(repeat_mask[1:] != repeat_mask[:-1]).reshape(-1, 2)
        yield doc_id, list(map(tuple, spans.tolist())), np.frombuffer(text, np.uint8)[
            ~repeat_mask[1:-1]
        ].tobytes()


def generate_overlapping_texts(min_length):
    """Build texts from overlapping substrings of one source, both shorter and longer than the minimum repeat length."""
    rng = random.Random(min_length)
    source = "".join(rng.choices("abé ", k=40 * min_length))

    def sample_fragment():
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(2 * min_length)] + rng.choice(
            ["", "x", "\x00", "ab" * min_length]
        )

    return [
        (doc_id, "".join(sample_fragment() for _ in range(rng.randrange(4))))
        for doc_id in range(60)
    ]


@pytest.mark.parametrize(
    "options",
    [
        RepeatSettings(),
        RepeatSettings(200, crowd=2, block_bytes=20_000),
        RepeatSettings(24, 3),
        RepeatSettings(5),
    ],
)
def test_repeated_spans_match_reference(spark, options):
    rows = generate_overlapping_texts(options.length) + edge_case_rows()
    spans_df = find_repeats(documents(spark, rows), options)
    actual = spans_df.select(
        "doc_id", "spans", remove_spans(F.coalesce("text", F.lit("")), F.col("spans"))
    ).collect()
    actual = [
        (doc_id, list(map(tuple, spans)), bytes(deduplicated))
        for doc_id, spans, deduplicated in actual
    ]
    assert sort_rows(actual) == sort_rows(
        reference_repeated_spans(rows, options.length)
    )


def test_remove_repeats_preserves_utf8_boundaries_and_documents_without_repeats(spark):
    passage = generate_text("passage", 80)[:199]
    below_threshold = generate_text("almost", 80)[:199]
    rows = [
        (1, f"aé{passage}éb"),
        (2, f"cũ{passage}èd"),
        (3, f"1{below_threshold}1"),
        (4, f"2{below_threshold}2"),
        (5, None),
        (6, ""),
    ]
    deduplicated_df = remove_repeats(
        documents(spark, rows + [(7, generate_text("copy", 80))] * 2)
    )
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        [(1, "aééb"), (2, "cũèd"), *rows[2:]]
    )
    assert_passed_through(deduplicated_df)
    assert remove_repeats(documents(spark, [])).count() == 0
