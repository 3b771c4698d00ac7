"""Queries over the ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` tables.

Each query takes a SparkSession and a data directory, and returns one row per document, chunk, page or vector.
Texts and ID lists are reported as digests. Rows flagged ``held_out`` are excluded from model training.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlex.llm import (
    decontamination,
    jaccard,
    language_id,
    language_model,
    packing,
    quality,
    repeats,
    sharding,
    urls,
)
from starlex.llm.frames import with_group_sum, remove_spans
from starlex.llm.site_templates import extract_main_text
from starlex.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from starlex.llm.vector_codes import compress_vectors

NUM_SHARDS = 40
ROW_OVERHEAD_BYTES = 16
URL_RULES = (
    urls.UrlRule("block", "net", "/"),
    urls.UrlRule("allow", "example.net", "/en/"),
    urls.UrlRule("block", "example.com", "/de/"),
    urls.UrlRule("allow", "org", "/fr/"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across 40 shards, and its shard after scaling out to 41."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    sizes_df = table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    sharded_df = sharding.assign_shards(sizes_df, sharding.build_shard_tree(NUM_SHARDS))
    scaled_out_shard = sharding.shard_for_key(
        F.col("doc_id"), sharding.build_shard_tree(NUM_SHARDS + 1)
    )
    return sharded_df.select(
        *sizes_df.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        scaled_out_shard.alias("grown_shard"),
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on four fifths of the documents."""
    docs = table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out(5, 0), "text", "lang"
    )
    model = language_id.fit_language_identifier(docs.filter("not held_out"))
    return language_id.predict_language(docs.drop("lang"), model).drop("text")


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and a digest of the matching item IDs."""
    contamination_df = decontamination.find_contamination(
        _load_texts(spark, data_dir), table(spark, data_dir, "benchmark")
    )
    n_items = F.size("item_ids").cast("long").alias("n_items")
    digest = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return contamination_df.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated", "longest_match"
    )


def score_with_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on six sevenths of the documents."""
    docs = _load_texts(spark, data_dir).select("doc_id", _is_held_out(7, 2), "text")
    model, scored_df = language_model.fit_and_score(docs, ~F.col("held_out"))
    train_tokens = F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens")
    return scored_df.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 200 bytes or more, and report counts and a digest of the remaining text."""
    spans_df = repeats.find_repeats(_load_texts(spark, data_dir))
    text = F.coalesce("text", F.lit(""))
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return spans_df.select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(remove_spans(text, F.col("spans")), 256).alias("kept_sha256"),
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return each chunk's position."""
    chunks_df = packing.tokenize_and_chunk(_load_texts(spark, data_dir)).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return packing.assign_chunks_to_sequences(
        chunks_df.select("doc_id", "start", "length", "ids_crc32", "doc_tokens")
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failure bitmask, and results under the base and standard policies."""
    evaluated_df = quality.apply_policy(
        quality.materialize_quality_metrics(_load_texts(spark, data_dir))
    )
    leading_cols = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_failed = quality.fails_policy(quality.BASE_POLICY).alias("base_failed")
    return evaluated_df.select(
        *leading_cols, base_failed, "kept", "failures", "policy_version"
    )


def score_toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on three quarters of the labels."""
    docs = _load_texts(spark, data_dir).select("doc_id", _is_held_out(4, 2), "text")
    return score_toxicity(docs, train_toxicity_model(spark, docs, data_dir)).drop(
        "text"
    )


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train the toxicity classifier on the rows of ``docs`` whose labels are not held out."""
    return fit_toxicity(
        docs, table(spark, data_dir, "labels").filter(~_is_held_out(4, 2))
    )


def link_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity over four-word shingles."""
    return jaccard.group_documents(
        _load_texts(spark, data_dir), jaccard.JoinSettings(words=4, percent=85)
    )


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rule, falling back to the terms in its URL."""
    classified_df = urls.classify_urls(
        table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    terms = F.array_join(F.concat("strict_terms", "soft_terms"), ",").alias("terms")
    return classified_df.select("page_id", "host", "path", "rule", "verdict", terms)


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate and the site template."""
    texts_df = extract_main_text(
        table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return texts_df.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "n_template_blocks",
    )


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid vector's 16-byte code, its quantization error, and the total error for its label."""
    compressed = compress_vectors(
        table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding")
    )
    digest = hashlib.sha256(
        ",".join(map(str, compressed.codebooks.ravel().tolist())).encode()
    ).hexdigest()
    codes_df = with_group_sum(
        compressed.codes, "label", "error", "label_error"
    ).withColumn("code", F.lower(F.hex("code")))
    return codes_df.select(
        "vec_id",
        "code",
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Flag rows whose ``doc_id`` hashes to the given fold. Rows with a null ID are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )
