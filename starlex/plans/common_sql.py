"""Shared SQL fragments for the DuckDB reference queries that define the expected query results.

They reimplement the logic without Spark, including the hash function, so the comparison is an independent check.
"""

from __future__ import annotations

import os
import zipfile
from pathlib import Path

import pyspark


def _load_english_stop_words() -> list[str]:
    # Under spark-submit, pyspark is imported from an archive, so the jars can only be found through SPARK_HOME.
    spark_homes = (
        Path(home)
        for home in (os.environ.get("SPARK_HOME"), Path(pyspark.__file__).parent)
        if home
    )
    jar_path = next(
        (path for home in spark_homes for path in home.glob("jars/spark-mllib_*.jar")),
        None,
    )
    if jar_path is None:
        raise FileNotFoundError(
            "Spark's MLlib jar, which holds the stop list, was not found; set SPARK_HOME."
        )
    with zipfile.ZipFile(jar_path) as jar_file:
        return (
            jar_file.read("org/apache/spark/ml/feature/stopwords/english.txt")
            .decode()
            .split()
        )


STOP_WORDS = "[{}]".format(
    ", ".join(
        "'{}'".format(word.replace("'", "''")) for word in _load_english_stop_words()
    )
)

LABEL = r"""CASE WHEN regexp_full_match(star_rating, ' *[+-]?[0-9]+(\.[0-9]+)? *')
    THEN TRY_CAST(split_part(trim(star_rating), '.', 1) AS INTEGER) END"""

SENTIMENT = (
    "CASE WHEN label IN (1, 2, 3) THEN 0 WHEN label IN (4, 5) THEN 1 ELSE label END"
)


def slot(key: str, salt: str, num_slots: int) -> str:
    return f"(('0x' || substr(md5('{salt}' || coalesce({key}::VARCHAR, '')), 1, 8))::BIGINT % {num_slots})::INTEGER"


def split(key: str) -> str:
    return f"CASE WHEN {slot(key, '11:', 100)} < 80 THEN 'train' ELSE 'test' END"


ARCHIVE = f"""archive AS (
    SELECT *, {LABEL} AS label, {split("review_id")} AS split, {slot("review_id", "fold:11:", 3)} AS fold
    FROM product_reviews WHERE review_body IS NOT NULL),
rated AS (SELECT * FROM archive WHERE label BETWEEN 1 AND 5)"""

EVENTS = f"events AS (SELECT DISTINCT *, {LABEL} AS label FROM review_feed)"

LATEST_EVENTS = f"""{EVENTS},
latest_events AS (
    SELECT * FROM events
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY written_at DESC NULLS LAST, event_id DESC) = 1)"""

CURRENT_REVIEWS = f"""{LATEST_EVENTS},
current_reviews AS (
    SELECT * FROM (
        SELECT review_id, event_id, label, review_body FROM latest_events
        UNION ALL
        SELECT review_id, NULL, {LABEL}, review_body FROM product_reviews ANTI JOIN latest_events USING (review_id))
    WHERE review_body IS NOT NULL)"""

PAIRS = """pairs AS (
    SELECT * REPLACE (label::DOUBLE AS label) FROM prediction_log
    WHERE label IS NOT NULL AND prediction IS NOT NULL AND NOT isnan(prediction))"""


def lower(expr: str) -> str:
    """Build a lowercasing expression that adds the two Unicode rules DuckDB's ``lower`` lacks: dotted I and final sigma."""
    cased = r"[\p{Lu}\p{Ll}\p{Lt}]"
    ignorable = r"[\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:·’]*"
    # Regex matches cannot overlap, so consecutive sigmas need two passes.
    for _ in range(2):
        expr = rf"regexp_replace({expr}, 'Σ({ignorable}{cased})', 'σ\1', 'g')"
    return rf"lower(replace(regexp_replace({expr}, '({cased}{ignorable})Σ', '\1ς', 'g'), 'İ', 'i' || chr(775)))"


_TRIMMED = (
    "rtrim(review_body, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
)

TOKENS = rf"""CASE WHEN review_body = '' THEN [''] WHEN {_TRIMMED} = '' THEN []
    ELSE regexp_split_to_array({lower(_TRIMMED)}, '[ \t\n\x0B\f\r]') END"""

TERMS = f"list_filter({TOKENS}, lambda token: NOT list_contains({STOP_WORDS}, token))"


def _multiply_uint32(value: str, factor: int) -> str:
    return f"(({value}) * {factor}::UBIGINT % 4294967296::UBIGINT)"


def _rotate_left(value: str, bits: int) -> str:
    return f"({_multiply_uint32(value, 2**bits)} | (({value}) >> {32 - bits}))"


def _xor_shift(value: str, bits: int) -> str:
    return f"xor({value}, ({value}) >> {bits})"


# MurmurHash3 (x86, 32-bit) with seed 42. The constants come from the public-domain reference implementation.
_MURMUR_BLOCK = "('0x' || w[7:8] || w[5:6] || w[3:4] || w[1:2])::UBIGINT"
_MURMUR_MIX_K = _multiply_uint32(
    _rotate_left(_multiply_uint32("k", 0xCC9E2D51), 15), 0x1B873593
)
_MURMUR_MIX_H = f"({_multiply_uint32(_rotate_left('xor(h, k)', 13), 5)} + {0xE6546B64}::UBIGINT) % 4294967296::UBIGINT"
_MURMUR_FINALIZE = _xor_shift(
    _multiply_uint32(
        _xor_shift(_multiply_uint32(_xor_shift("h", 16), 0x85EBCA6B), 13), 0xC2B2AE35
    ),
    16,
)


def hashed_terms_ctes(documents_sql: str) -> str:
    """Build the ``documents``, ``occurrences`` and ``term_hashes`` CTEs from a query of ``(doc, review_body, ...)``."""
    return f"""documents AS ({documents_sql}),
occurrences AS (SELECT doc, unnest({TERMS}) AS term FROM documents),
term_words AS (
    SELECT term, size, list_transform(
        list_transform(
            list_transform(range(size // 4 + 1), lambda i: rpad(substr(bytes, 8 * i + 1, 8), 8, '0')),
            lambda w: {_MURMUR_BLOCK}),
        lambda k: {_MURMUR_MIX_K}) AS words
    FROM (SELECT DISTINCT term, strlen(term) AS size, hex(encode(term)) AS bytes FROM occurrences)),
term_states AS (
    SELECT term, xor(xor(
        list_reduce(list_prepend(42::UBIGINT, words[1:size // 4]), lambda h, k: {_MURMUR_MIX_H}),
        words[-1]), size::UBIGINT) AS h
    FROM term_words),
term_hashes AS (
    SELECT term, unsigned - IF(unsigned >= 2147483648, 4294967296, 0) AS signed
    FROM (SELECT term, ({_MURMUR_FINALIZE})::BIGINT AS unsigned FROM term_states))"""


def bucket(num_features: int | str) -> str:
    return f"((signed % {num_features} + {num_features}) % {num_features})::INTEGER"


def tfidf_ctes(documents_sql: str, fitted_where: str = "true") -> str:
    """Extend ``hashed_terms_ctes`` with ``counts`` in 100,000 buckets and ``idf`` fitted on rows matching ``fitted_where``."""
    return f"""{hashed_terms_ctes(documents_sql)},
counts AS (
    SELECT doc, {bucket(100_000)} AS bucket, count(*)::INTEGER AS tf
    FROM occurrences JOIN term_hashes USING (term) GROUP BY ALL),
frequencies AS (
    SELECT bucket, count(*) AS doc_freq FROM counts JOIN documents USING (doc) WHERE {fitted_where} GROUP BY ALL),
idf AS (
    SELECT *, ln((num_docs + 1) / (doc_freq + 1)) AS idf
    FROM (
        SELECT bucket, coalesce(doc_freq, 0) AS doc_freq,
            (SELECT count(*) FROM documents WHERE {fitted_where}) AS num_docs
        FROM (SELECT range::INTEGER AS bucket FROM range(100000)) LEFT JOIN frequencies USING (bucket)))"""


def scoring_ctes(documents_sql: str, model_filter: str) -> str:
    """Extend ``hashed_terms_ctes`` with each selected model's ``contributions``, class ``margins`` and top-class ``scores``."""
    return f"""{hashed_terms_ctes(documents_sql)},
models AS (SELECT * FROM stored_models WHERE {model_filter}),
model_counts AS (
    SELECT model_name, doc, {bucket("num_features")} AS bucket, count(*) AS tf, min(term) AS term
    FROM occurrences JOIN term_hashes USING (term), models GROUP BY ALL),
contributions AS (
    SELECT model_name, doc, label AS class, bucket, term, tf * idf * weight AS contribution
    FROM model_counts JOIN stored_idf USING (model_name, bucket) JOIN stored_weights USING (model_name, bucket)),
classes AS (
    SELECT model_name, label AS class, intercept FROM stored_intercepts JOIN models USING (model_name)
    UNION ALL SELECT model_name, 0, 0 FROM models WHERE family = 'binomial'),
margins AS (
    SELECT model_name, doc, class, intercept + coalesce(sum(contribution), 0) AS margin
    FROM (SELECT doc, classes.* FROM documents, classes) LEFT JOIN contributions USING (model_name, doc, class)
    GROUP BY model_name, doc, class, intercept),
scores AS (
    SELECT model_name, doc, min(class) FILTER (margin = top) AS prediction, top AS top_margin,
        1 / sum(exp(margin - top)) AS probability
    FROM (SELECT *, max(margin) OVER (PARTITION BY model_name, doc) AS top FROM margins)
    GROUP BY model_name, doc, top)"""


def class_metrics_ctes(pairs_sql: str, group_by: str) -> str:
    """Build the ``per_class`` and ``weighted`` metric CTEs per group from a query of ``(group_by..., label, prediction)``."""
    group_condition = " AND ".join(
        f"other.{column} IS NOT DISTINCT FROM own.{column}"
        for column in group_by.split(", ")
    )
    return f"""cells AS (SELECT {group_by}, label, prediction, count(*) AS n FROM ({pairs_sql}) GROUP BY ALL),
class_counts AS (
    SELECT *,
        (SELECT sum(n) FROM cells other WHERE {group_condition}) AS total,
        (SELECT coalesce(sum(n), 0) FROM cells other WHERE {group_condition} AND other.prediction = own.label) AS said
    FROM (
        SELECT {group_by}, label, sum(n)::BIGINT AS support, sum(IF(prediction = label, n, 0)) AS hits
        FROM cells GROUP BY ALL) own),
per_class AS (
    SELECT {group_by}, label, support, IF(said = 0, 0, hits / said) AS "precision", hits / support AS recall,
        hits / support AS tpr, (said - hits) / nullif(total - support, 0) AS fpr, 2 * hits / (support + said) AS f1
    FROM class_counts),
weighted AS (
    SELECT {group_by}, sum(support)::BIGINT AS n, sum(recall * support) / sum(support) AS accuracy,
        sum("precision" * support) / sum(support) AS weighted_precision,
        sum(recall * support) / sum(support) AS weighted_recall, sum(f1 * support) / sum(support) AS weighted_f1,
        sum(fpr * support) / sum(support) AS weighted_fpr, sum(tpr * support) / sum(support) AS weighted_tpr
    FROM per_class GROUP BY ALL)"""
