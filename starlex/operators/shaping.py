"""Query plan optimizations for skewed join keys and expensive column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_SALTS = 32


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: list[str],
    salt_by: str,
    num_salts: int = NUM_SALTS,
) -> DataFrame:
    """Inner-join a ``lookup`` that is too large to broadcast, salting the skewed join keys ``on``.

    The lookup is replicated ``num_salts`` times and each row is salted by hashing its ``salt_by`` column.
    Both sides are then plain shuffles, so adaptive query execution can split any remaining skewed partitions.
    """
    replicated_lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    salted_df = df.withColumn("salt", F.pmod(F.hash(salt_by), F.lit(num_salts)))
    return salted_df.join(replicated_lookup, [*on, "salt"]).drop("salt")


def with_expensive_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive ``columns``, such as a model's output, so that each is evaluated only once.

    Spark pushes filters, including those inferred from joins, below an ordinary projection and re-evaluates
    the expression for every reference. Filters on a generator's output are not pushed down, so the columns
    are wrapped in a single-row generator.
    """
    generator = F.inline_outer(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )
    return df.select(
        *(df[name] for name in df.columns if name not in columns), generator
    )
