"""Deduplicate review events to the latest version using last-write-wins ordering.

Each event is a full snapshot of a review. Versions are ordered by ``written_at``, regardless of
arrival order. Null timestamps sort first, and the higher ``event_id`` breaks ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERSION_COLUMNS = ("written_at", "event_id")
VERSION_SCHEMA = "review_id bigint, written_at timestamp_ntz, event_id bigint"


def get_latest_events(events_df: DataFrame) -> DataFrame:
    """Return the latest event for each review. Partial aggregation deduplicates within each task before the shuffle."""
    value_cols = [name for name in events_df.columns if name != "review_id"]
    latest_event = F.max_by(F.struct(*value_cols), F.struct(*VERSION_COLUMNS))
    return (
        events_df.groupBy("review_id")
        .agg(latest_event.alias("latest"))
        .select("review_id", "latest.*")
    )


def filter_effective_events(events_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return the events to upsert into ``current_df``, which holds the stored version of each review.

    Duplicate deliveries and stale events are dropped. The ``replaced`` struct holds the existing
    row that an event overwrites, or null for an insert.
    """
    existing_df = current_df.select(
        "review_id", F.struct(*current_df.columns).alias("replaced")
    )
    is_newer = F.struct(*VERSION_COLUMNS) > F.struct(
        *(f"replaced.{name}" for name in VERSION_COLUMNS)
    )
    return (
        get_latest_events(events_df)
        .join(existing_df, "review_id", "left")
        .filter(F.col("replaced").isNull() | is_newer)
    )
