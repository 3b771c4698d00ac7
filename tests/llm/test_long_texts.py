"""Test every text operator and pipeline stage on synthetic 20 MB texts, with and without spaces."""

import os
from contextlib import suppress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starlex.llm import queries
from starlex.llm.language_id import predict_language
from starlex.runtime import stored
from tests.llm.test_language_id import fit_test_identifier, generate_language_text

TEXT_BYTES = 20_000_000
MAX_WORKER_BYTES = 1 << 30

pytestmark = pytest.mark.skipif(
    not os.path.exists("/proc/self/clear_refs"), reason="peak memory is read from /proc"
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rng = np.random.default_rng(0)
    tables_dir = tmp_path_factory.mktemp("long")
    alphabets = (
        np.frombuffer(letters, np.uint8)
        for letters in (b"abcdefghijklmnopqrstuvwxyz", b"etao ")
    )
    texts = [
        *(rng.choice(letters, TEXT_BYTES).tobytes().decode() for letters in alphabets),
        "grubnik",
        "calm",
    ]
    ids = [1, 2, 3, 5]
    urls = [f"http://a.example/{text}" for text in texts]
    tables = {
        "documents": {"doc_id": ids, "text": texts, "lang": list("abab")},
        "labels": {"doc_id": ids, "toxic": [0, 0, 1, 0]},
        "benchmark": {"item_id": [1], "text": [texts[1][-900:]]},
        "pages": {"page_id": ids, "url": urls, "html": texts},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tables_dir / f"{name}.parquet")
    return str(tables_dir)


def get_worker_peak_memory(proc_dir=Path("/proc/self")):
    """Yield the peak RSS in bytes of each PySpark worker descended from a process, resetting it after each read."""
    for children_file in proc_dir.glob("task/*/children"):
        with suppress(OSError):
            for child_dir in (
                Path("/proc", pid) for pid in children_file.read_text().split()
            ):
                yield from get_worker_peak_memory(child_dir)
                if b"pyspark.daemon" in (child_dir / "cmdline").read_bytes():
                    yield int(
                        (child_dir / "status").read_text().split("VmHWM:")[1].split()[0]
                    ) << 10
                    (child_dir / "clear_refs").write_text("5")


@pytest.mark.parametrize(
    "query, whole",
    [
        (queries.identify_languages, "count_if(lang_pred != 'und') = 4"),
        (queries.score_with_language_model, "max(n_tokens) > 3e6 and max(score) < 0"),
        (
            queries.apply_quality_rules,
            f"max(word_chars) = {TEXT_BYTES} and max(n_words) > 3e6",
        ),
        (queries.classify_page_urls, f"count_if(length(path) > {TEXT_BYTES}) = 2"),
        (queries.extract_page_texts, f"max(n_chars) = {TEXT_BYTES}"),
        (
            corpus_pipeline.run,
            "count_if(doc_ids[0] = 1) > 5000 and count_if(doc_ids[0] = 2) > 5000",
        ),
    ],
    ids=lambda value: getattr(value, "__name__", "whole"),
)
def test_processes_long_text_in_bounded_memory_without_truncation(
    spark, folder, query, whole
):
    list(get_worker_peak_memory())
    assert stored(query(spark, folder), "long").selectExpr(whole).first()[0]
    assert max(get_worker_peak_memory(), default=0) < MAX_WORKER_BYTES


def test_identifies_50mb_text_without_spaces_among_300_languages(spark, tmp_path):
    model = fit_test_identifier(spark, [f"lang{i}" for i in range(300)])
    passage = generate_language_text("lang299", -1, 2000).replace(" ", "")
    pq.write_table(
        pa.table({"text": [passage * (50_000_000 // len(passage.encode()) + 1)]}),
        tmp_path / "one.parquet",
    )
    list(get_worker_peak_memory())
    predictions_df = predict_language(spark.read.parquet(str(tmp_path)), model)
    assert predictions_df.select("lang_pred").collect() == [("lang299",)]
    assert 0 < max(get_worker_peak_memory()) < MAX_WORKER_BYTES
