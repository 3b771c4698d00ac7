"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory, and processes the full
output of the previous stage. All but the last preserve their input columns, recomputing ``n_chars`` if they
modify the text. Null, empty and very long texts, duplicate rows, extra columns and empty tables are handled
as documented by each stage's operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlex.llm import decontamination, jaccard, packing, queries, repeats, toxicity
from starlex.llm.frames import materialize


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged by a classifier trained on ``labels``. Without labels, nothing is dropped."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster linked at 80% Jaccard similarity of 5-word shingles. Blank texts are kept."""
    return jaccard.drop_near_duplicates(docs, jaccard.JoinSettings(words=5, percent=80))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated passage of 200 bytes or more, and drop documents that contained nothing else."""
    return _recompute_n_chars(repeats.remove_repeats(docs))


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% ``benchmark`` overlap, and remove long matches from the rest."""
    return _recompute_n_chars(
        decontamination.decontaminate(docs, queries.table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into padded 1,024-token sequences that list their source documents.

    A null or empty text yields only its end token, a long text spans several sequences, and duplicate rows are all packed.
    An empty table yields no sequences. Only the ``doc_id`` and ``text`` columns are read.
    """
    return packing.build_sequences(packing.tokenize_and_chunk(docs))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
