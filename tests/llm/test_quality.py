import random
import re
from collections import Counter

from starlex.llm import quality
from tests.llm.corpus import (
    assert_passed_through,
    sort_rows,
    documents,
    edge_case_rows,
    generate_text,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Synthetic texts mapped to the exact set of rules that each one fails.
EXPECTED_FAILURES = {
    generate_text(1, 20): (),
    generate_text(2, 19): ("too_short",),
    " ".join([generate_text(3, 15), generate_text(4, 70), generate_text(3, 15)]): (),
    " ".join([generate_text(3, 16), generate_text(4, 68), generate_text(3, 16)]): (
        "repeated_words",
    ),
    generate_text(5, 40).replace(" ", " | ", 9): ("many_symbols",),
    generate_text(6, 40).upper(): ("shouting",),
    generate_text(7, 40).upper().replace(" ", " | ", 9): ("many_symbols", "shouting"),
    "\n".join(f"{generate_text(line, 9)}\nsame line" for line in range(9)): (
        "repeated_lines",
    ),
    " ".join(str(10_000 + i) for i in range(30)): ("few_letters",),
    " ".join(generate_text(word, 5).replace(" ", "") for word in range(30)): (
        "odd_word_length",
    ),
}


def replace_digits_with_letters(text):
    """Replace the digits in generated words with letters, matching the case of the text."""
    letters = "GHIJKLMNPQ" if text.isupper() else "ghijklmnpq"
    return re.sub(
        r"[wW]\w+",
        lambda match: match[0].translate(str.maketrans("0123456789", letters)),
        text,
    )


def reference_quality_metrics(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_metrics_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "a ", "B\n", "\n", "<#> ", "😀\r\n"]
    rows = edge_case_rows() + [
        (i, "".join(rng.choices(fragments, k=rng.randrange(90)))) for i in range(150)
    ]
    metrics_df = quality.compute_quality_metrics(documents(spark, rows))
    actual = metrics_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    ).collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in rows
    )
    assert_passed_through(metrics_df, ("n_words",))
    assert not re.search(
        "Python|Arrow|Pandas",
        metrics_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_policies_and_ablations_use_stored_failure_bitmask(spark):
    metrics_df = quality.materialize_quality_metrics(
        documents(
            spark, list(enumerate(map(replace_digits_with_letters, EXPECTED_FAILURES)))
        )
    ).orderBy("doc_id")
    assert [row.failures for row in metrics_df.collect()] == [
        quality.rule_bitmask(rules) for rules in EXPECTED_FAILURES.values()
    ]
    for policy in (quality.BASE_POLICY, quality.STANDARD_POLICY):
        expected = [
            (not set(rules) & set(policy.rules), policy.version)
            for rules in EXPECTED_FAILURES.values()
        ]
        assert [
            (row.kept, row.policy_version)
            for row in quality.apply_policy(metrics_df, policy).collect()
        ] == expected
    report = {
        row.rule: row[1:]
        for row in quality.compute_rule_ablations(metrics_df).collect()
    }
    assert report["shouting"] == (2, 1, 40, quality.rule_bitmask(["many_symbols"]), 0)
    assert report["too_long"] == (0, 0, 0, 0, 0)


def test_empty_input_produces_empty_metrics(spark):
    metrics_df = quality.materialize_quality_metrics(documents(spark, []))
    assert metrics_df.count() == 0
    assert {
        row.n_failed for row in quality.compute_rule_ablations(metrics_df).collect()
    } == {0}
