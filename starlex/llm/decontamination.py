"""Detect and remove benchmark contamination in training documents.

Benchmark items are tokenized and compiled into suffix automata, which are broadcast once. Documents are scanned in a
single read, without being shuffled or written. A benchmark too large for one broadcast is processed in several
passes, and only the results for texts with matches are materialized between passes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlex.llm.arrays import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    sizes_to_bounds,
    merge_spans,
    to_struct_lists,
    bounds_to_segment_ids,
    segment_sums,
    iter_text_slices,
)
from starlex.llm.benchmark_index import BenchmarkIndex, compile_automata
from starlex.llm.frames import (
    ddl_to_arrow_schema,
    join_lookup,
    quoted_col,
    unique_column_name,
    with_struct_fields,
    remove_spans,
)
from starlex.runtime import stored

_SPANS = "array<struct<start: long, end: long, words: long>>"
_MATCHES = f"longest_match long, item_ids array<string>, spans {_SPANS}"
_FINDINGS = f"n_words long, n_hit long, {_MATCHES}"


@dataclass(frozen=True)
class ContaminationThresholds:
    """Match thresholds and memory limits for contamination detection.

    A match is ``window`` consecutive words of an item, or the entire item if it is shorter. A document is contaminated
    when matches cover at least ``percent`` percent of its words; otherwise, spans longer than ``span_words`` words
    are removed. The remaining settings limit memory and never affect the result: each automaton holds about
    ``automaton_bytes`` of item text and each pass about ``pass_bytes``. A task needs up to 12 times ``pass_bytes``.
    """

    window: int = 13
    percent: int = 5
    span_words: int = 50
    automaton_bytes: int = 1 << 20
    pass_bytes: int = 32 << 20


def find_contamination(
    docs_df: DataFrame,
    benchmark: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Add the columns ``n_words``, ``n_hit``, ``longest_match``, ``item_ids``, ``spans`` and ``contaminated``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. ``n_hit`` counts the
    words covered by a match, and ``spans`` holds their maximal runs as byte ranges. ``item_ids`` lists the matched
    item keys as sorted strings, and ``longest_match`` is the longest run of words shared with one of those items.

    Null or empty texts and items have no words and match nothing; long ones are not truncated. Coverage exactly at
    the threshold counts as contaminated. Duplicate items are reported once, and items with a null key match but are
    omitted from ``item_ids``. Duplicate documents are retained, empty input gives empty output, and an empty
    benchmark produces no matches. Other columns pass through unless they share a name with an output column.
    """
    items_df = benchmark.select(
        quoted_col(item_key).cast("string").alias("key"),
        quoted_col(item_text).alias("text"),
    ).distinct()
    benchmark_bytes = (
        items_df.agg(F.sum(F.octet_length(F.concat_ws(" ", "key", "text")))).first()[0]
        or 1
    )
    num_passes = math.ceil(benchmark_bytes / thresholds.pass_bytes)
    automata_per_pass = math.ceil(
        benchmark_bytes / num_passes / thresholds.automaton_bytes
    )
    items_df = items_df.withColumn(
        "number",
        F.pmod(F.xxhash64("key", "text"), F.lit(num_passes * automata_per_pass)).cast(
            "int"
        ),
    )

    def broadcast_automata(pass_index: int) -> Broadcast:
        pass_items_df = items_df.filter(
            F.col("number").between(
                pass_index * automata_per_pass, (pass_index + 1) * automata_per_pass - 1
            )
        )
        return docs_df.sparkSession.sparkContext.broadcast(
            compile_automata(pass_items_df, automata_per_pass, thresholds.window)
        )

    digest_col = unique_column_name(docs_df, "digest")
    prior_col = unique_column_name(docs_df, "earlier")
    keyed_df = docs_df.withColumn(digest_col, F.sha2(quoted_col(text), 256))
    prior_matches = F.lit(None).cast(f"struct<{_MATCHES}>")
    match_dfs = []
    for compiled in map(broadcast_automata, range(1, num_passes)):
        scanned_df = keyed_df.select(
            digest_col,
            _find_matches(
                quoted_col(text), prior_matches, compiled, thresholds.window
            ).alias("found"),
        )
        match_dfs.append(stored(scanned_df.filter("found.n_hit > 0"), "findings"))
        compiled.destroy()
    if match_dfs:
        merged_df = stored(
            reduce(DataFrame.union, match_dfs)
            .groupBy(digest_col)
            .agg(_merge_matches().alias(prior_col)),
            "findings",
        )
        merged_bytes = merged_df.agg(
            F.sum(F.octet_length(F.to_json(F.struct("*"))))
        ).first()[0]
        keyed_df = join_lookup(keyed_df, merged_df, digest_col, merged_bytes or 0)
        prior_matches = F.col(prior_col)
    scanned_df = with_struct_fields(
        keyed_df,
        _find_matches(
            quoted_col(text), prior_matches, broadcast_automata(0), thresholds.window
        ),
    ).drop(digest_col, prior_col)
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= thresholds.percent * F.col("n_words")
    )
    return scanned_df.withColumn("contaminated", is_contaminated)


def decontaminate(
    docs_df: DataFrame,
    benchmark: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
    text: str = "text",
) -> DataFrame:
    """Drop contaminated documents and remove matched spans longer than ``span_words`` from the rest.

    Null or empty texts are unchanged, and long ones are not truncated. A document with coverage exactly at the
    threshold is dropped, while a span exactly at the threshold is kept. Duplicate rows are treated identically, empty
    input gives empty output, and an empty benchmark changes nothing. All columns are preserved, regardless of name.
    """
    nested_df = docs_df.select(
        F.struct(*map(quoted_col, docs_df.columns)).alias("row"),
        quoted_col(text).alias("text"),
    )
    clean_df = find_contamination(nested_df, benchmark, thresholds).filter(
        ~F.col("contaminated")
    )
    long_spans = F.filter("spans", lambda span: span["words"] > thresholds.span_words)
    cleaned_text = remove_spans(F.col("text"), long_spans).cast("string")
    return clean_df.select(
        *(
            (cleaned_text if name == text else F.col("row")[name]).alias(name)
            for name in docs_df.columns
        )
    )


def _merge_matches() -> Column:
    """Aggregate a text's matches across passes. Duplicate texts have identical matches, which are deduplicated."""
    merged_arrays = (
        F.flatten(F.collect_set(f"found.{name}")).alias(name)
        for name in ("item_ids", "spans")
    )
    return F.struct(F.max("found.longest_match").alias("longest_match"), *merged_arrays)


def _find_matches(
    text: Column, prior_matches: Column, compiled: Broadcast, window: int
) -> Column:
    """Scan a text with one pass's automata and merge the result with the matches from prior passes."""
    schema = ddl_to_arrow_schema(_FINDINGS)

    def scan_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        index = BenchmarkIndex(compiled.value, window)
        for columns in batches:
            for row_slice in iter_text_slices(columns[0]):
                yield pa.record_batch(
                    _scan_texts(index, *(column[row_slice] for column in columns)),
                    schema,
                ).to_struct_array()

    # Mark the UDF nondeterministic so that a downstream filter on its output does not make Spark scan each text twice.
    scan_udf = F.arrow_udf(scan_batches, _FINDINGS).asNondeterministic()
    return scan_udf(
        text,
        prior_matches["spans"],
        prior_matches["item_ids"],
        prior_matches["longest_match"],
    )


def _scan_texts(
    index: BenchmarkIndex,
    texts: pa.Array,
    spans: pa.Array,
    item_ids: pa.Array,
    longest_match: pa.Array,
) -> dict:
    tokens = TokenizedTexts(texts, NOT_ALPHANUMERIC)
    longest_match = np.array(longest_match.fill_null(0))
    item_id_sets = [set(ids or ()) for ids in item_ids.to_pylist()]
    prior_spans = spans.flatten()
    row_ids = bounds_to_segment_ids(
        sizes_to_bounds(np.asarray(pc.list_value_length(spans).fill_null(0)))
    )
    starts = np.searchsorted(
        tokens.starts, np.asarray(prior_spans.field("start")) + tokens.offsets[row_ids]
    )
    word_spans = [
        np.stack([starts, starts + np.asarray(prior_spans.field("words")), row_ids])
    ]
    for (row_ids, ends, sizes, match_lengths), row_key_pairs in index.matches(tokens):
        word_spans.append(np.stack([ends - sizes, ends, row_ids]))
        np.maximum.at(longest_match, row_ids, match_lengths)
        for row_id, key in row_key_pairs:
            item_id_sets[row_id].add(key)

    starts, ends = merge_spans(*np.hstack(word_spans))
    bounds = np.searchsorted(starts, tokens.bounds)
    text_offsets = tokens.offsets[bounds_to_segment_ids(bounds)]
    merged_spans = to_struct_lists(
        bounds,
        start=tokens.starts[starts] - text_offsets,
        end=tokens.ends[ends - 1] - text_offsets,
        words=ends - starts,
    )
    return {
        "n_words": np.diff(tokens.bounds),
        "n_hit": segment_sums(ends - starts, bounds),
        "longest_match": longest_match,
        "item_ids": [sorted(ids - {None}) for ids in item_id_sets],
        "spans": merged_spans,
    }
