"""Rule-based quality filtering: compute metrics once, then evaluate any policy on the stored bitmask.

``compute_quality_metrics`` scans each text once and records its metrics and one failure bit per rule. A policy
is just a versioned mask over those bits, so changing it or running rule ablations does not rescan the text.
All logic is implemented as Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlex.llm.frames import bind_once, quoted_col, with_struct_fields
from starlex.runtime import stored

REPEAT_WINDOW = 8

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maps each rule to its failure condition. A rule's position is its bit index, so only append new rules.
RULES = {
    "too_short": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "too_long": "n_words > 100000",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "shouting": "100 * n_capitals > 50 * n_letters",
}


def rule_bitmask(rules: Sequence[str]) -> int:
    """Return the combined failure bitmask for the given rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of quality rules. A document is kept unless it fails one of ``rules``."""

    version: int
    rules: tuple[str, ...]


BASE_POLICY = QualityPolicy(1, ("too_short", "repeated_words"))
STANDARD_POLICY = QualityPolicy(2, tuple(RULES))


def compute_quality_metrics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add quality metric columns and ``failures``, a bitmask of the rules that each text fails.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the
    characters ``#*$%&|<>``, ``n_lines`` the non-blank lines, ``n_dup_lines`` the duplicates of an earlier line,
    and ``n_repeat_words`` the words covered by any 8-gram that occurs more than once in the text.

    Null or empty text gets 0 for every metric and fails ``too_short``; long text is not truncated. A value
    exactly at a threshold passes. Rows are processed independently: duplicates are preserved, and empty input
    yields empty output. Other columns pass through unless their names collide with an output column.
    """
    text_col = F.coalesce(quoted_col(text), F.lit(""))
    words = F.regexp_extract_all(text_col, F.lit(_WORD_PATTERN), 0)
    lines = F.filter(F.split(text_col, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    metrics = bind_once(
        words,
        lambda words: bind_once(
            lines, lambda lines: _build_metrics_struct(text_col, words, lines)
        ),
    )
    failure_bits = [
        F.when(F.expr(condition), rule_bitmask([rule])).otherwise(0).cast("long")
        for rule, condition in RULES.items()
    ]
    # A generator (explode) is evaluated once, whereas a filter on a plain column would recompute the metrics.
    return with_struct_fields(docs, F.explode(F.array(metrics))).withColumn(
        "failures", sum(failure_bits)
    )


def materialize_quality_metrics(
    docs: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Compute quality metrics and write each document's key, metrics and failure bitmask to shared storage."""
    return stored(
        compute_quality_metrics(
            docs.select(quoted_col(key), quoted_col(text)), text
        ).drop(text),
        "quality-ledger",
    )


def fails_policy(policy: QualityPolicy) -> Column:
    """Return a boolean column that is true where a metrics row fails any rule in the policy."""
    return F.col("failures").bitwiseAND(rule_bitmask(policy.rules)) != 0


def apply_policy(
    metrics_df: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` used to compute it."""
    return metrics_df.withColumns(
        {"kept": ~fails_policy(policy), "policy_version": F.lit(policy.version)}
    )


def compute_rule_ablations(
    metrics_df: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Report each rule's failure count and the documents and words recovered by disabling only that rule.

    ``fails_with`` is the bitwise OR of the co-occurring failure bits, and ``always_with`` is their bitwise AND.
    A rule that always fails together with another is redundant.
    """
    mask_counts = metrics_df.groupBy(
        F.col("failures").bitwiseAND(rule_bitmask(policy.rules)).alias("bits")
    ).agg(F.count("*").alias("docs"), F.sum("n_words").alias("words"))
    reports = []
    for rule in policy.rules:
        fails_rule = F.col("bits").bitwiseAND(rule_bitmask([rule])) != 0
        is_only_failure = F.col("bits") == rule_bitmask([rule])
        other_bits = F.when(fails_rule, F.col("bits").bitwiseXOR(rule_bitmask([rule])))
        aggregations = {
            "n_failed": F.sum(F.when(fails_rule, F.col("docs"))),
            "docs_regained": F.sum(F.when(is_only_failure, F.col("docs"))),
            "words_regained": F.sum(F.when(is_only_failure, F.col("words"))),
            "fails_with": F.bit_or(other_bits),
            "always_with": F.bit_and(other_bits),
        }
        report_fields = (
            F.coalesce(agg_expr, F.lit(0)).alias(name)
            for name, agg_expr in aggregations.items()
        )
        reports.append(F.struct(F.lit(rule).alias("rule"), *report_fields))
    return mask_counts.agg(F.array(*reports).alias("reports")).select(
        F.inline("reports")
    )


def _build_metrics_struct(text: Column, words: Column, lines: Column) -> Column:
    def count_matching_chars(pattern: str) -> Column:
        return F.length(F.array_join(F.regexp_extract_all(text, F.lit(pattern), 0), ""))

    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_letters": count_matching_chars(r"[\p{L}\p{M}]+"),
        "n_capitals": count_matching_chars(r"\p{Lu}+"),
    }
    return F.struct(
        *(value.cast("long").alias(name) for name, value in metrics.items())
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams. Most texts have no duplicates and skip the sort."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["run"].isin(
                F.get(sorted_ngrams, index - 1)["run"],
                F.get(sorted_ngrams, index + 1)["run"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, index: F.least(
                start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_from_ngrams(ngrams: Column) -> Column:
        sorted_ngrams = F.sort_array(
            F.transform(
                ngrams,
                lambda ngram, start: F.struct(ngram.alias("run"), start.alias("start")),
            )
        )
        has_duplicates = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(
            has_duplicates,
            bind_once(
                bind_once(sorted_ngrams, find_duplicate_starts), count_covered_words
            ),
        ).otherwise(0)

    starts = F.sequence(F.lit(1), F.size(words) - (REPEAT_WINDOW - 1))
    ngrams = F.transform(
        starts, lambda start: F.array_join(F.slice(words, start, REPEAT_WINDOW), " ")
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, bind_once(ngrams, count_from_ngrams)
    ).otherwise(0)
