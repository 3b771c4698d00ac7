import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starlex.llm import queries
from starlex.llm.frames import materialize
from starlex.runtime import create_small_df
from tests.llm.corpus import (
    assert_passed_through,
    sort_rows,
    documents,
    edge_case_rows,
    generate_text,
)
from tests.llm.test_packing import load_tokenizer

PASSAGE = generate_text("passage", 60)
ITEM = generate_text("item", 30)

# Synthetic documents: IDs 100-139 contain a made-up toxic word, and IDs 200-204 each target one pipeline stage.
CLEAN_DOCS = [(doc_id, generate_text(doc_id, 80)) for doc_id in range(100)]
TOXIC_DOCS = [
    (doc_id, generate_text(doc_id, 80) + " grubnik") for doc_id in range(100, 140)
]
INJECTED_DOCS = [
    (200, CLEAN_DOCS[0][1]),
    (201, CLEAN_DOCS[1][1] + " more"),
    (202, f"{generate_text(202, 80)}\n{PASSAGE}"),
    (203, f"{PASSAGE}\t{generate_text(203, 80)}"),
    (204, f"{generate_text(204, 80)} {ITEM}"),
]


def write_tables(spark, tables_dir, rows):
    labels = [(doc_id, int(doc_id >= 100)) for doc_id, _ in CLEAN_DOCS + TOXIC_DOCS]
    docs_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(f"{tables_dir}/documents.parquet")
    create_small_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{tables_dir}/labels.parquet"
    )
    create_small_df(spark, [(1, ITEM)], "item_id long, text string").write.parquet(
        f"{tables_dir}/benchmark.parquet"
    )
    return str(tables_dir)


def decode_documents(sequences):
    """Decode packed sequences and yield ``(doc_id, text)`` for each document."""
    chunks = []
    tokenizer = load_tokenizer()
    token_buffer = []
    for row in sequences:
        ids = np.frombuffer(row.ids, "<u4")
        assert len(ids) == 1024 and not ids[row.n_tokens :].any()
        chunks += zip(
            row.doc_ids,
            row.starts,
            np.split(ids[: row.n_tokens], row.offsets[1:]),
            strict=True,
        )
    for doc_id, start, ids in sorted(
        chunks, key=lambda chunk: (str(chunk[0]), chunk[1])
    ):
        assert start == len(token_buffer)
        token_buffer += ids.tolist()
        if token_buffer[-1] == 0:
            yield doc_id, tokenizer.decode(token_buffer[:-1])
            token_buffer = []


def test_each_stage_affects_only_expected_documents(spark, tmp_path):
    tables_dir = write_tables(
        spark, tmp_path, CLEAN_DOCS + TOXIC_DOCS + INJECTED_DOCS + edge_case_rows()
    )
    docs_df, affected_ids = queries.table(spark, tables_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, tables_dir), name)
        assert output_df.dtypes == docs_df.dtypes
        affected_ids[name] = sorted(
            row.doc_id for row in docs_df.exceptAll(output_df).collect()
        )
        docs_df = output_df
    assert affected_ids == {
        "toxicity": list(range(100, 140)),
        "near_duplicates": [200, 201, 906],
        "repeated_passages": [202, 203, 904, 905],
        "decontamination": [204],
    }
    assert_passed_through(docs_df)
    expected_text = generate_text(202, 80) + "\n"
    assert tuple(docs_df.filter("doc_id = 202").select("text", "n_chars").first()) == (
        expected_text,
        len(expected_text),
    )
    sequences = corpus_pipeline.pack_sequences(spark, docs_df, tables_dir).collect()
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))
    assert sort_rows(decode_documents(sequences)) == sort_rows(
        (row.doc_id, row.text or "") for row in docs_df.collect()
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).count() == 0


@pytest.mark.parametrize(
    "query, truth, right, least",
    [
        (queries.identify_languages, "documents", "lang_pred = lang", 0.97),
        (queries.score_toxic_documents, "labels", "predicted = toxic", 0.92),
        (queries.score_with_language_model, "documents", "score > base_score", 0.9),
    ],
)
def test_models_meet_quality_thresholds_on_held_out_documents(
    spark, data_dir, query, truth, right, least
):
    held_out_df = (
        query(spark, data_dir)
        .filter("held_out")
        .join(queries.table(spark, data_dir, truth), "doc_id")
    )
    assert held_out_df.agg(F.avg(F.expr(right).cast("int"))).first()[0] >= least
