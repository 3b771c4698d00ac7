"""Schemas and readers for the Parquet tables, each a file or folder at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REVIEW_SCHEMA = (
    "review_id bigint, customer_id bigint, product_id bigint, product_category string, star_rating string, "
    "helpful_votes int, verified_purchase string, review_date date, review_headline string, review_body string"
)

# Timestamps are UTC stored as timestamp_ntz, so dates do not depend on the session time zone.
SCHEMAS = {
    "product_reviews": REVIEW_SCHEMA,
    "review_feed": (
        "event_id bigint, review_id bigint, product_id bigint, product_category string, star_rating string, "
        "review_body string, written_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "prediction_log": "review_id bigint, model_name string, label int, prediction double, scored_at timestamp_ntz",
    "stop_lists": "list_name string, word string",
    "stored_models": "model_name string, family string, num_features int",
    "stored_intercepts": "model_name string, label int, intercept double",
    "stored_weights": "model_name string, label int, bucket int, weight double",
    "stored_idf": "model_name string, bucket int, idf double",
}

# A backlog is processed in micro-batches of about this size, each committed separately.
MAX_BATCH_BYTES = 64 * 2**30

# By default, the file source ignores files more than a week older than the newest one.
MAX_FILE_AGE = "36500d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read a table as a stream of its existing and newly added files."""
    reader = spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge=MAX_FILE_AGE
    )
    # A literal path must be a directory, while a glob can also match a single file.
    return reader.schema(SCHEMAS[name]).parquet(f"{data_dir}/{{{name}.parquet}}")
