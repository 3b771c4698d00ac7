"""Stop word removal with user-defined lists stored in a ``(list_name, word)`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlex.functions.text import (
    TEXT_KEY_COL,
    lower_sql,
    text_key,
    tokens,
    remove_words,
)
from starlex.operators.features import TERMS
from starlex.operators.shaping import salted_join

# Stop lists with up to this many entries in total are inlined in the query plan as literals.
MAX_INLINE_ENTRIES = 5_000


def apply_stop_lists(
    reviews: DataFrame, stop_lists: DataFrame, max_inline: int = MAX_INLINE_ENTRIES
) -> DataFrame:
    """Return one row per review and stop list, adding ``list_name``, ``n_tokens`` and the remaining ``terms``.

    Stop words are lowercased like tokens but not trimmed, and null words are ignored. Short lists are
    applied in one pass without a shuffle. Long ones are joined to the tokens of each distinct text,
    with the same result.
    """
    entries = stop_lists.select("list_name", F.expr(lower_sql("word")).alias("word"))
    tokenized = reviews.withColumn("tokens", tokens()).withColumn(
        "n_tokens", F.size("tokens")
    )
    first_entries = entries.limit(max_inline + 1).collect()
    if 0 < len(first_entries) <= max_inline:
        words_by_list: dict[str, set[str | None]] = {}
        for name, word in first_entries:
            words_by_list.setdefault(name, set()).add(word)
        cleaned = _remove_inline(tokenized, words_by_list)
    else:
        cleaned = _remove_by_join(
            tokenized.withColumn(TEXT_KEY_COL, text_key()), entries.distinct()
        )
    return cleaned.select(*reviews.columns, "list_name", "n_tokens", TERMS)


def get_stop_list_names(stop_lists: DataFrame) -> list[str]:
    """Return the distinct stop list names, sorted."""
    return sorted(
        row.list_name for row in stop_lists.select("list_name").distinct().collect()
    )


def _remove_inline(
    tokenized: DataFrame, words_by_list: dict[str, set[str | None]]
) -> DataFrame:
    result_structs = [
        F.struct(
            F.lit(name).alias("list_name"),
            remove_words(F.col("tokens"), sorted(words - {None})).alias(TERMS),
        )
        for name, words in sorted(words_by_list.items())
    ]
    return tokenized.select("*", F.inline(F.array(*result_structs)))


def _remove_by_join(tokenized: DataFrame, entries: DataFrame) -> DataFrame:
    """Remove each review's stop words using a join, salted because stop words are heavily skewed join keys."""
    review_words = tokenized.select(
        TEXT_KEY_COL, F.explode(F.array_distinct("tokens")).alias("word")
    )
    matches = (
        salted_join(review_words, entries, ["word"], TEXT_KEY_COL)
        .groupBy(TEXT_KEY_COL, "list_name")
        .agg(F.collect_set("word").alias("listed"))
    )
    list_names = F.lit(get_stop_list_names(entries)).cast("array<string>")
    stop_words = F.coalesce("listed", F.array())
    return (
        tokenized.withColumn("list_name", F.explode(list_names))
        .join(matches, [TEXT_KEY_COL, "list_name"], "left")
        .withColumn(
            TERMS,
            F.filter("tokens", lambda token: ~F.array_contains(stop_words, token)),
        )
    )
