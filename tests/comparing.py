"""Helpers for comparing DataFrames with each other and with DuckDB results, ignoring row order."""

import math
from pathlib import Path

import duckdb


def query_duckdb(data_dir, query):
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(actual_df, data_dir, query):
    _assert_same_tables(actual_df.toArrow(), query_duckdb(data_dir, query))


def assert_same_rows(actual_df, expected_df):
    _assert_same_tables(actual_df.toArrow(), expected_df.toArrow())


def rows_of(df):
    """Collect the rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def collect_column(df, col_name):
    return df.select(col_name).toArrow()[col_name].to_pylist()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _assert_same_tables(actual, expected):
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    # Sort by non-double columns first so that floating-point rounding cannot misalign the rows.
    sort_keys = [
        (name, "ascending")
        for name, dtype in sorted(
            _columns(actual), key=lambda field: field[1] == "double"
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        for i, values in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
        ):
            assert _values_match(
                *values
            ), f"{name}: {actual.slice(i, 1).to_pylist()} {expected.slice(i, 1).to_pylist()}"


def _columns(table):
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected
