"""Type inference and casting for string columns.

A type is inferred only if it represents every value exactly, without losing integer digits or microseconds.
Timestamps without a time zone are parsed as UTC, regardless of the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    TimestampType,
)

from starlex.runtime import create_small_df

DECIMAL = "decimal(38,0)"

# The types that can be inferred, in order of preference. Both lists fall back to string.
ALL_TYPES = ("int", "bigint", DECIMAL, "double", "date", "timestamp", "boolean")
BASIC_TYPES = ("int", "bigint", "double", "date")

_REPORT_SCHEMA = "position int, column_name string, data_type string, non_null bigint"

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?0*+[0-9]{0,38}\z"
_NUMBER_PATTERN = (
    r"\A *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Inf(inity)?) *\z"
)
_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
_TIMEZONE_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})"

# Possible first characters of numbers, dates and booleans. Any other value is a string and skips regex matching.
_VALID_FIRST_CHARS = "0123456789+-. NItTfF"


def infer_types(df: DataFrame, types: Sequence[str] = ALL_TYPES) -> DataFrame:
    """Return ``(position, column_name, data_type, non_null)`` for each string column, in one pass over all rows.

    Infers the first of ``types`` that matches every value, or ``string`` if none does or the column has no values.
    """
    if not df.columns:
        return create_small_df(df.sparkSession, [], _REPORT_SCHEMA)
    fields = [f"field_{position}" for position in range(len(df.columns))]
    stats_df = df.toDF(*fields).agg(
        *(
            F.bit_and(_matching_types_bitmask(F.col(field))).alias(f"{field}_fits")
            for field in fields
        ),
        *(F.count(field).alias(f"{field}_count") for field in fields),
    )

    def resolve_type(bitmask: Column) -> Column:
        return F.coalesce(
            *(
                F.when(bitmask.bitwiseAND(_types_to_bitmask(dtype)) > 0, dtype)
                for dtype in types
            ),
            F.lit("string"),
        )

    column_reports = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(name).alias("column_name"),
            resolve_type(F.col(f"{field}_fits")).alias("data_type"),
            F.col(f"{field}_count").alias("non_null"),
        )
        for position, (name, field) in enumerate(
            zip(df.columns, fields, strict=True), start=1
        )
    ]
    return stats_df.select(F.inline(F.array(*column_reports)))


def cast_field(field: Column, dtype: DataType) -> Column:
    """Cast a string field to ``dtype``, returning null if it is empty or invalid for that type."""
    if isinstance(dtype, IntegralType | DateType):
        return F.when(
            field.rlike(
                rf"{_DATE_PATTERN}\z"
                if isinstance(dtype, DateType)
                else _INTEGER_PATTERN
            ),
            field.try_cast(dtype),
        )
    if isinstance(dtype, TimestampType):
        suffixes = {
            _DATE_PATTERN + _TIME_PATTERN: "Z",
            _DATE_PATTERN + _TIME_PATTERN + _TIMEZONE_PATTERN: "",
            _DATE_PATTERN: " 00:00:00Z",
        }
        suffix_col = F.coalesce(
            *(
                F.when(field.rlike(rf"{pattern}\z"), suffix)
                for pattern, suffix in suffixes.items()
            )
        )
        return F.concat(field, suffix_col).try_cast(dtype)
    if isinstance(dtype, BooleanType):
        return F.when(field.rlike(r"(?i)\A(true|false)\z"), field.try_cast(dtype))
    return F.when(field != "", field.try_cast(dtype))


def _types_to_bitmask(*types: str) -> int:
    return sum(1 << ALL_TYPES.index(dtype) for dtype in types)


def _matching_types_bitmask(value: Column) -> Column:
    """Return a bitmask of the ``ALL_TYPES`` entries that match ``value``, or null for a null value."""
    bigint_value = value.try_cast("bigint")
    integer_bitmask = (
        F.when(
            bigint_value.between(-(2**31), 2**31 - 1),
            _types_to_bitmask("int", "bigint", DECIMAL, "double"),
        )
        .when(bigint_value.isNotNull(), _types_to_bitmask("bigint", DECIMAL, "double"))
        .when(value.rlike(_DECIMAL_PATTERN), _types_to_bitmask(DECIMAL, "double"))
        .otherwise(_types_to_bitmask("double"))
    )
    return (
        F.when(value.isNull(), None)
        .when(~F.contains(F.lit(_VALID_FIRST_CHARS), F.substring(value, 1, 1)), 0)
        .when(value.rlike(_INTEGER_PATTERN), integer_bitmask)
        .when(value.rlike(_NUMBER_PATTERN), _types_to_bitmask("double"))
        .when(
            cast_field(value, DateType()).isNotNull(),
            _types_to_bitmask("date", "timestamp"),
        )
        .when(
            cast_field(value, TimestampType()).isNotNull(),
            _types_to_bitmask("timestamp"),
        )
        .when(
            cast_field(value, BooleanType()).isNotNull(), _types_to_bitmask("boolean")
        )
        .otherwise(0)
    )
