import numpy as np
import pytest
from pyspark.sql import functions as F

from starlex.llm import frames
from starlex.llm.arrays import TokenizedTexts
from starlex.llm.blocks import DocumentBlocks, HashCounts
from starlex.llm.jaccard import JoinSettings, link_documents
from starlex.llm.repeats import RepeatSettings, find_repeats
from tests.llm import test_jaccard, test_repeats
from tests.llm.corpus import (
    assert_passed_through,
    sort_rows,
    documents,
    edge_case_rows,
    generate_text,
)


@pytest.mark.parametrize("fan_in", [2, 256])
def test_tree_sum_is_independent_of_fan_in(spark, monkeypatch, fan_in):
    def generate_partial_sums(batches):
        for batch in batches:
            yield frames.encode_vector_parts("ramp", np.arange(40_000.0) * len(batch))

    monkeypatch.setattr(frames, "_FAN_IN", fan_in)
    sums = frames.tree_sum_vectors(
        spark.range(0, 90, 1, 9).mapInArrow(generate_partial_sums, frames.VECTOR_PARTS),
        np.float64,
    )
    assert np.array_equal(sums["ramp"], np.arange(40_000.0) * 90)


def test_hot_key_produces_one_entry_per_block(spark):
    blocks = DocumentBlocks.deal(
        documents(spark, [(doc_id, "hot hot") for doc_id in range(3000)]),
        "doc_id",
        "text",
        30_000,
    )
    counts_df = blocks.count_hashes(lambda texts: TokenizedTexts(texts).hashes())
    num_buckets = blocks.count

    def lookup_counts(block, block_counts):
        return {
            "seen": HashCounts(block_counts, num_buckets).of(
                TokenizedTexts(block["text"]).hashes()
            )[::2]
        }

    assert (
        blocks.count > 4
        and counts_df.agg(F.sum(F.length("tags"))).first()[0] == 4 * blocks.count
    )
    assert blocks.annotated(counts_df, lookup_counts, "seen long").groupBy(
        "seen"
    ).count().collect() == [(6000, 3000)]


def test_heavily_duplicated_row_does_not_skew_blocks(spark):
    rows = [(doc_id, generate_text(doc_id, 50)) for doc_id in range(400)] + [
        (None, generate_text("hot", 50))
    ] * 200
    docs_df = documents(spark, rows)
    block_bytes = 12_000
    block_sizes_df = (
        DocumentBlocks.deal(docs_df, "doc_id", "text", block_bytes)
        .rows.groupBy("block")
        .count()
    )
    assert block_sizes_df.agg(F.max("count")).first()[0] < 60

    repeats_df = find_repeats(docs_df, RepeatSettings(block_bytes=block_bytes))
    assert_passed_through(repeats_df, ("spans",))
    actual = [
        (doc_id, list(map(tuple, spans)))
        for doc_id, spans in repeats_df.select("doc_id", "spans").collect()
    ]
    assert sort_rows(actual) == sort_rows(
        row[:2] for row in test_repeats.reference_repeated_spans(rows, 200)
    )
    settings = JoinSettings(block_bytes=block_bytes)
    assert sort_rows(link_documents(docs_df, settings).collect()) == sort_rows(
        test_jaccard.reference_clusters(rows, settings)
    )


def test_materialize_restores_session_config(spark):
    original_value = spark.conf.get(frames.SHUFFLE_CLEANUP)
    assert frames.materialize(
        documents(spark, edge_case_rows()), "test"
    ).count() == len(edge_case_rows())
    assert spark.conf.get(frames.SHUFFLE_CLEANUP) == original_value
