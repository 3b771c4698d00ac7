"""Parse user-entered ratings into class labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

STAR_RATINGS = (1, 2, 3, 4, 5)

# One to three stars are negative, four and five positive.
STARS_TO_SENTIMENT = {1: 0, 2: 0, 3: 0, 4: 1, 5: 1}

_DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"


def parse_rating_label(rating: Column) -> Column:
    """Parse the integer part of a plain decimal number: ``' 4.7'`` gives 4 and ``'05'`` gives 5.

    Returns null for any other text and on 32-bit overflow, regardless of ANSI mode.
    """
    rating_str = rating.cast("string")
    return F.when(
        rating_str.rlike(_DECIMAL_PATTERN),
        F.substring_index(F.trim(rating_str), ".", 1).try_cast("int"),
    )


def is_valid_rating(label: Column) -> Column:
    """Return whether a label is a valid star rating, or null for a null label."""
    return label.isin(*STAR_RATINGS)


def recode(label: Column, mapping: Mapping[int, int]) -> Column:
    """Remap labels in a single pass, so replacements never chain. Unmapped labels pass through."""
    recoded = label
    for old, new in mapping.items():
        recoded = F.when(label == old, new).otherwise(recoded)
    return recoded


def sentiment(label: Column) -> Column:
    """Map negative ratings to 0 and positive ratings to 1. Invalid ratings pass through."""
    return recode(label, STARS_TO_SENTIMENT)
