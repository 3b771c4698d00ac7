"""Check query results on the sample tables against brute-force reference implementations."""

import hashlib
import html
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from starlex.llm import queries
from starlex.llm.jaccard import JoinSettings, link_documents
from starlex.llm.urls import TermBlocklist
from starlex.llm.vector_codes import QuantizationSettings
from tests.llm import (
    test_decontamination,
    test_jaccard,
    test_packing,
    test_quality,
    test_repeats,
    test_urls,
    test_vector_codes,
)
from tests.llm.corpus import sort_rows


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def read(folder, table_name, *columns):
    table = pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))


@pytest.fixture(scope="module")
def texts(folder):
    return read(folder, "documents", "doc_id", "text")


def test_shard_documents(spark, folder, texts):
    rows = queries.shard_documents(spark, folder).collect()
    assert sort_rows(row[:3] for row in rows) == sort_rows(
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts
    )
    assert all(
        0 <= row.shard < 40 and row.grown_shard in (row.shard, 40) for row in rows
    )


def test_find_benchmark_passages(spark, folder, texts):
    benchmark_items = read(folder, "benchmark", "item_id", "text")
    expected = []
    for doc_id, text in texts:
        n_words, n_matched, item_ids, contaminated = (
            test_decontamination.reference_contamination(text, benchmark_items, 13)
        )
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (doc_id, n_words, n_matched, len(item_ids), digest, contaminated)
        )
    assert sort_rows(
        queries.find_benchmark_passages(spark, folder).drop("longest_match").collect()
    ) == sort_rows(expected)


def test_remove_repeated_passages(spark, folder, texts):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for (_, text), (doc_id, spans, deduplicated) in zip(
            texts, test_repeats.reference_repeated_spans(texts, 200), strict=True
        )
    ]
    assert sort_rows(
        queries.remove_repeated_passages(spark, folder).collect()
    ) == sort_rows(expected)


def test_pack_documents(spark, folder, texts):
    tokenizer = test_packing.load_tokenizer()
    sequences = defaultdict(list)
    packed_counts = defaultdict(int)
    token_ids_by_doc = {
        doc_id: np.array(
            tokenizer.encode(text, add_special_tokens=False).ids + [0], "<u4"
        )
        for doc_id, text in texts
    }
    for chunk in (
        queries.pack_documents(spark, folder).orderBy("doc_id", "start").collect()
    ):
        token_ids = token_ids_by_doc[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (
            packed_counts[chunk.doc_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length].tobytes()
        )
        packed_counts[chunk.doc_id] += chunk.length
        sequences[chunk.sequence_id].append((chunk.offset, chunk.length))
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks), strict=True)
        assert list(offsets) == [0, *np.cumsum(lengths)[:-1]] and sum(lengths) <= 1024
    assert sum(packed_counts.values()) > 0.985 * 1024 * len(sequences)


def test_apply_quality_rules(spark, folder, texts):
    rows = queries.apply_quality_rules(spark, folder).collect()
    assert sort_rows(row[:6] for row in rows) == sort_rows(
        (doc_id, *test_quality.reference_quality_metrics(text))
        for doc_id, text in texts
    )
    assert all(
        row.base_failed
        == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
        for row in rows
    )
    assert not any(row.base_failed and row.kept for row in rows)


def test_link_similar_documents(spark, folder, texts):
    expected = list(test_jaccard.reference_clusters(texts, JoinSettings(4, 85)))
    assert sort_rows(
        queries.link_similar_documents(spark, folder).collect()
    ) == sort_rows((*row[:2], row[3]) for row in expected)
    linked_df = link_documents(
        queries.table(spark, folder, "documents"), JoinSettings(4, 85)
    )
    assert sort_rows(linked_df.collect()) == sort_rows(expected)


def test_classify_page_urls(spark, folder):
    expected, blocklist = [], TermBlocklist.standard()
    for page_id, url in read(folder, "pages", "page_id", "url"):
        host, path, rule, strict_matches, soft_matches, _, verdict = (
            test_urls.reference_url_result(url, queries.URL_RULES, blocklist)
        )
        expected.append(
            (
                page_id,
                host,
                path,
                rule,
                verdict,
                ",".join(strict_matches + soft_matches),
            )
        )
    rows = queries.classify_page_urls(spark, folder).collect()
    assert sort_rows(rows) == sort_rows(expected)
    assert {row.verdict for row in rows if row.rule in ("net/", "example.com/de/")} == {
        "block"
    }


def test_extract_page_texts(spark, data_dir):
    expected = []
    for page_id, url, markup in read(data_dir, "pages", "page_id", "url", "html"):
        blocks = re.split(
            "</?(?:p|h1)>",
            re.sub("<br?>", " ", re.search("(?s)<article>(.*)</article>", markup)[1]),
        )
        text = "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert sort_rows(
        queries.extract_page_texts(spark, data_dir).drop("n_template_blocks").collect()
    ) == sort_rows(expected)


def test_compress_embeddings(spark, folder):
    codes, codebooks = test_vector_codes.reference_product_quantization(
        read(folder, "embeddings", "vec_id", "embedding"), QuantizationSettings()
    )
    labels = dict(read(folder, "embeddings", "vec_id", "label"))
    error_by_label = defaultdict(int)
    for vec_id, _, error in codes:
        error_by_label[labels[vec_id]] += error
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    expected = [
        (vec_id, code.hex(), error, error_by_label[labels[vec_id]], digest)
        for vec_id, code, error in codes
    ]
    assert sort_rows(queries.compress_embeddings(spark, folder).collect()) == sort_rows(
        expected
    )
