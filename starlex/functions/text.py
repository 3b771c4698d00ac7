"""Tokenization and stop-word removal for review text."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_COL = "review_body"
TEXT_KEY_COL = "text_key"

# The six ASCII whitespace characters matched by \s in a Java regex.
SEPARATORS = " \t\n\x0b\x0c\r"


@cache
def default_stop_words() -> tuple[str, ...]:
    """Return Spark's English stop words, which include negations such as ``not`` and ``don't``."""
    return tuple(StopWordsRemover.loadDefaultStopWords("english"))


def text_key(column: str = TEXT_COL) -> Column:
    """Hash the text for use as a join key. Unlike an id, the key is never shared by rows with different text."""
    return F.unhex(F.sha2(column, 256))


def lower_sql(expr: str) -> str:
    """Build SQL that lowercases using Unicode rules, since plain ``lower`` depends on each machine's locale."""
    return f"collate(lower(collate({expr}, 'UNICODE')), 'UTF8_BINARY')"


def tokens_sql(column: str = TEXT_COL) -> str:
    """Return the ``tokens`` expression as a SQL string, which is how saved models store it."""
    text = f"`{column}`"
    suffix_patterns = ", ".join(f"'%{separator}'" for separator in SEPARATORS)
    # Trimming scans the whole string, so only trim the few texts that end in a separator.
    ends_with_separator = f"{text} LIKE ANY ({suffix_patterns})"
    trimmed = f"TRIM(TRAILING '{SEPARATORS}' FROM {text})"
    lowered = lower_sql(f"IF({ends_with_separator}, {trimmed}, {text})")
    return rf"IF({ends_with_separator} AND {trimmed} = '', array(), split({lowered}, r'\s'))"


def tokens(column: str = TEXT_COL) -> Column:
    """Lowercase the text and split it on each separator, matching MLlib's ``Tokenizer``.

    Leading and repeated separators produce empty tokens; trailing ones do not. An empty string therefore has
    one empty token and whitespace-only text has none. Punctuation is not stripped. Null input returns null.
    """
    return F.expr(tokens_sql(column))


def is_stop_word(column: str) -> Column:
    """Return whether the token in ``column`` is an English stop word."""
    return F.expr(f"`{column}` IN {_default_stop_words_sql()}")


def remove_words(words: Column, excluded: Sequence[str]) -> Column:
    """Filter the ``excluded`` words out of the ``words`` array, preserving order and duplicates."""
    return F.filter(words, lambda token: ~token.isin(list(excluded)))


def extract_terms(
    column: str = TEXT_COL, stop_words: Sequence[str] | None = None
) -> Column:
    """Tokenize the text and remove ``stop_words``, which must be lowercase and default to the English list."""
    if stop_words is not None:
        return remove_words(tokens(column), stop_words)
    return F.expr(
        f"filter({tokens_sql(column)}, token -> token NOT IN {_default_stop_words_sql()})"
    )


def _default_stop_words_sql() -> str:
    """Format the stop words as a SQL list, which takes one JVM call instead of several per word."""
    escaped = (word.replace("'", r"\'") for word in default_stop_words())
    return "('" + "', '".join(escaped) + "')"
