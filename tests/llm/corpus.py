"""Small synthetic test corpora with edge-case rows, and helpers for checking results."""

import random

from starlex.runtime import create_small_df

# Extra columns whose names deliberately collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "spans",
    "score",
    "shard",
    "slot",
    "block",
    "rest",
    "result",
    "stripe",
    "n_words",
    "address",
    "a.b",
)
SCHEMA = "doc_id long, text string, " + ", ".join(
    f"`{name}` string" for name in CONFLICTING_COLUMNS
)

GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def splitmix64_finalize(value):
    """Apply the SplitMix64 finalizer to a Python integer."""
    value %= 2**64
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


def generate_text(seed, num_words, vocab_size=3000):
    """Generate a random sequence of synthetic words. Texts from different seeds share no long passage."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size):x}o" for _ in range(num_words))


def edge_case_rows():
    """Return null and duplicate ids, duplicate rows, and null, empty, blank, non-ASCII, repetitive and long texts."""
    duplicate_row = (906, generate_text("twice", 60))
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r "),
        (903, "One"),
        (904, "ÉTÉ été\u00a0chaud 日本語 😀 \x00 " * 12),
        (905, "a" * 700),
        duplicate_row,
        duplicate_row,
        (907, generate_text("same id", 30)),
        (907, generate_text("other text", 30)),
        (None, generate_text("no id", 40)),
        (None, None),
        (908, generate_text("long", 60_000, 50_000)),
    ]


def documents(spark, rows):
    """Build a three-partition DataFrame from ``(doc_id, text)`` rows, filling each extra column with its own name."""
    return create_small_df(
        spark, [(*row, *CONFLICTING_COLUMNS) for row in rows], SCHEMA
    ).repartition(3)


def sort_rows(rows):
    """Return the rows as tuples, sorted deterministically by their values."""
    return sorted(map(tuple, rows), key=repr)


def assert_passed_through(result_df, output_cols=()):
    """Assert that column names are unique and that conflicting columns not in ``output_cols`` are unchanged."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    passthrough_cols = [name for name in CONFLICTING_COLUMNS if name not in output_cols]
    assert sort_rows(
        result_df.select(*(f"`{name}`" for name in passthrough_cols))
        .distinct()
        .collect()
    ) == [tuple(passthrough_cols)]
