import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starlex.llm import decontamination
from starlex.llm.automaton import SuffixAutomaton
from starlex.llm.decontamination import (
    ContaminationThresholds,
    decontaminate,
    find_contamination,
)
from starlex.runtime import create_small_df, stored
from tests.llm.corpus import (
    assert_passed_through,
    sort_rows,
    documents,
    edge_case_rows,
    generate_text,
)

SEQUENCES = st.lists(st.integers(0, 2), max_size=12)


def create_benchmark_df(spark, items):
    return create_small_df(spark, items, "item_id long, text string")


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(text, items, window):
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        size = min(len(item := split_words(item)), window)
        ngrams = (
            {tuple(item[start : start + size]) for start in range(len(item) - size + 1)}
            if item
            else ()
        )
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.update([] if item_id is None else [str(item_id)])
    return (
        len(words),
        len(matched_positions),
        sorted(matched_ids),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(SEQUENCES, max_size=5), SEQUENCES, st.integers(1, 5))
def test_automaton_scan_matches_brute_force_search(items, stream, window):
    automaton = SuffixAutomaton.from_flat(SuffixAutomaton.of(items, window).flat())
    matches = {
        (end, size, item)
        for end, size, match, _ in automaton.scan(stream)
        for item in automaton.items(match)
    }
    assert matches == {
        (end, size, item_index)
        for item_index, item in enumerate(items)
        for size in [min(len(item), window)]
        for end in range(size, len(stream) + 1)
        if item
        and any(
            item[start : start + size] == stream[end - size : end]
            for start in range(len(item))
        )
    }


@pytest.mark.parametrize(
    "automaton_bytes, pass_bytes", [(1 << 20, 1 << 20), (150, 1 << 20), (50, 100)]
)
def test_find_contamination_matches_reference(spark, automaton_bytes, pass_bytes):
    rng = random.Random(1)

    def random_text(word_limit):
        return "".join(
            rng.choice(["a", "B", "c", "é"]) + rng.choice(" ,\n")
            for _ in range(rng.randrange(word_limit))
        )

    items = [(item_id, random_text(14)) for item_id in range(8, 20)]
    items += [(3, None), (4, "!"), (None, "one"), (5, "c é"), (5, "c é")]
    rows = edge_case_rows() + [(doc_id, random_text(120)) for doc_id in range(80)]
    thresholds = ContaminationThresholds(
        window=5, automaton_bytes=automaton_bytes, pass_bytes=pass_bytes
    )
    result_df = find_contamination(
        documents(spark, rows), create_benchmark_df(spark, items), thresholds
    )
    expected = [
        (doc_id, *reference_contamination(text, items, 5)) for doc_id, text in rows
    ]
    assert sort_rows(
        result_df.select(
            "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
        ).collect()
    ) == sort_rows(expected)
    assert_passed_through(result_df, ("n_words", "spans"))


@pytest.mark.parametrize("window", [4, 13])
def test_detects_ngram_at_any_offset_in_benchmark_item(spark, window):
    items = [(size, generate_text(size, size)) for size in range(1, 30)]
    excerpts = [
        " ".join(text.split()[start : start + window])
        for size, text in items
        for start in range(size)
    ]
    rows = [
        (doc_id, f"x {excerpt}" if doc_id % 2 else excerpt)
        for doc_id, excerpt in enumerate(excerpts)
    ]
    result_df = find_contamination(
        documents(spark, rows),
        create_benchmark_df(spark, items),
        ContaminationThresholds(window, automaton_bytes=900),
    )
    expected = [
        (doc_id, *reference_contamination(text, items, window)) for doc_id, text in rows
    ]
    assert sort_rows(
        result_df.select(
            "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
        ).collect()
    ) == sort_rows(expected)


def test_50mb_benchmark_does_not_materialize_text(spark, monkeypatch):
    words = F.expr(
        "transform(sequence(1, 200), place -> hex(xxhash64(xxhash64(id, place) % 9000)))"
    )
    benchmark_df = spark.range(15_000).select(
        F.col("id").alias("item_id"), F.array_join(words, " ").alias("text")
    )
    assert benchmark_df.agg(F.sum(F.octet_length("text"))).first()[0] > 50_000_000
    leaked_items = benchmark_df.filter("item_id % 1000 = 7").collect()
    rows = [
        (
            item_id,
            f"{text[:400]} {generate_text(item_id, 50)} {leaked_items[0].text[-900:]}",
        )
        for item_id, text in leaked_items
    ]
    rows += edge_case_rows()[:-1]

    stored_dfs = []
    monkeypatch.setattr(
        decontamination,
        "stored",
        lambda *args: stored_dfs.append(stored(*args)) or stored_dfs[-1],
    )
    result_df = find_contamination(documents(spark, rows), benchmark_df)
    expected = [
        (doc_id, *reference_contamination(text, leaked_items, 13))
        for doc_id, text in rows
    ]
    assert sort_rows(
        result_df.select(
            "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
        ).collect()
    ) == sort_rows(expected)
    assert stored_dfs and all(
        "text" not in df.schema.simpleString() and df.count() <= 15 for df in stored_dfs
    )


def test_drops_contaminated_documents_and_removes_long_spans(spark):
    short_item = generate_text("short", 13)
    long_item = generate_text("long item", 51)
    prefix = "é " + generate_text("before", 2000)
    suffix = generate_text("after", 9)
    at_threshold = f"{generate_text(1, 247)} {short_item}"
    below_threshold = f"{generate_text(1, 248)} {short_item}"
    rows = [
        (1, at_threshold),
        (2, below_threshold),
        (3, f"{prefix} {long_item.upper()}. {suffix}"),
        *edge_case_rows(),
    ]
    benchmark_df = create_benchmark_df(spark, [(1, short_item), (2, long_item)])
    clean_df = decontaminate(documents(spark, rows), benchmark_df)
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == sort_rows(
        [rows[1], (3, f"{prefix} . {suffix}"), *edge_case_rows()]
    )
    assert_passed_through(clean_df)
    assert (
        find_contamination(documents(spark, rows), benchmark_df)
        .filter("doc_id = 3")
        .first()
        .longest_match
        == 51
    )


def test_empty_tables(spark):
    assert decontaminate(
        documents(spark, edge_case_rows()), create_benchmark_df(spark, [])
    ).count() == len(edge_case_rows())
    assert (
        decontaminate(
            documents(spark, []), create_benchmark_df(spark, [(1, "a")])
        ).count()
        == 0
    )
