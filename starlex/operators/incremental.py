"""Tables updated incrementally from new and edited reviews, shuffling only the affected rows.

Both tables track the stored version of each edited review, so merges are idempotent: duplicate events
and late-arriving older versions have no effect, and an interrupted merge can safely be retried.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlex.functions.text import TEXT_COL
from starlex.operators.corpus import filter_non_null_text
from starlex.operators.features import NUM_FEATURES, with_buckets
from starlex.operators.frequencies import (
    FREQUENCY_SCHEMA,
    add_frequencies,
    aggregate_doc_frequencies,
    compute_doc_frequencies,
    compute_idf_table,
)
from starlex.operators.versions import (
    VERSION_COLUMNS,
    VERSION_SCHEMA,
    filter_effective_events,
)
from starlex.runtime import cached
from starlex.sources.storage import (
    MAX_BROADCAST_KEYS,
    KeyedTable,
    SnapshotTable,
    build_key_filter,
)

# Half the broadcast limit for reads, leaving headroom for the batch that crosses the threshold.
COMPACTION_THRESHOLD = MAX_BROADCAST_KEYS // 2


class ReviewTable:
    """A merge-on-read table with one row per review with text, holding the ``fields`` added by ``derive``.

    Edits are stored separately from the archive and override its rows on read. Once there are more than
    ``fold_after`` edits, the next merge compacts them into a new archive snapshot. This keeps the edits
    small enough for a read to filter out superseded rows during the scan, without shuffling the archive.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fields: str,
        derive: Callable[[DataFrame], DataFrame],
        fold_after: int = COMPACTION_THRESHOLD,
    ):
        self._derive = derive
        self._fold_after = fold_after
        # Archive snapshot N includes the edits from all merges numbered below N.
        self._archive = SnapshotTable(
            spark, f"{folder}/archive", f"review_id bigint, event_id bigint, {fields}"
        )
        edits_schema = f"{VERSION_SCHEMA}, merged_in bigint, removed boolean, {fields}"
        self._edits = KeyedTable(spark, f"{folder}/edits", edits_schema, "review_id")

    def initialize(self, archive: DataFrame) -> None:
        """Write the initial snapshot of the archive's reviews, unless one already exists."""
        if not self._archive.exists():
            self._archive.write(
                self._derive(filter_non_null_text(archive)).withColumn(
                    "event_id", F.lit(None).cast("bigint")
                )
            )

    def merge(self, events: DataFrame, batch_id: int | None = None) -> None:
        """Upsert each review changed by ``events``, or delete it if the new version has null text.

        Streaming callers pass their ``batch_id`` so that a replayed batch overwrites its earlier attempt.
        """
        batch_id = self._edits.next_number() if batch_id is None else batch_id
        current_df, num_uncompacted = self._current(before=batch_id)
        if num_uncompacted > self._fold_after:
            previous_snapshot_id = self._last_fold()
            self._archive.write(current_df, batch_id)
            self._archive.expire(previous_snapshot_id)
        stored_versions_df = self._edits.rows_of(events, before=batch_id).select(
            "review_id", *VERSION_COLUMNS
        )
        changes_df = _flag_removed_reviews(
            filter_effective_events(events, stored_versions_df).drop("replaced")
        )
        self._edits.merge(
            self._derive(changes_df).withColumn("merged_in", F.lit(batch_id)), batch_id
        )

    def read(self) -> DataFrame:
        """Return the current ``(review_id, event_id, fields...)`` rows; ``event_id`` is null for unedited reviews."""
        return self._current(before=self._edits.next_number())[0]

    def _last_fold(self) -> int:
        return max(self._archive.committed(), default=0)

    def _current(self, before: int) -> tuple[DataFrame, int]:
        """Return the table as of the merges numbered below ``before``, and an upper bound on uncompacted edits."""
        archive_df = self._archive.read()
        edits_df, num_edits = self._edits.recent(
            F.coalesce("merged_in", F.lit(0)) >= self._last_fold(), before
        )
        edited_ids_df = edits_df.select("review_id")
        edited_ids_df = (
            F.broadcast(edited_ids_df)
            if num_edits <= MAX_BROADCAST_KEYS
            else edited_ids_df
        )
        unedited_df = archive_df.join(edited_ids_df, "review_id", "left_anti")
        return (
            unedited_df.union(
                edits_df.filter(~F.col("removed")).select(archive_df.columns)
            ),
            num_edits,
        )


class IdfTable:
    """Incrementally maintained document frequencies, always equal to a full refit on the current review versions."""

    def __init__(
        self, spark: SparkSession, folder: str, num_features: int = NUM_FEATURES
    ):
        self._num_features = num_features
        folder = f"{folder}/buckets-{num_features}"
        self._frequencies = SnapshotTable(
            spark, f"{folder}/frequencies", FREQUENCY_SCHEMA
        )
        self._edits = KeyedTable(
            spark,
            f"{folder}/edits",
            f"{VERSION_SCHEMA}, buckets array<int>",
            "review_id",
        )

    def initialize(self, archive: DataFrame) -> None:
        """Write the initial snapshot of the archive's document frequencies, unless one already exists."""
        if not self._frequencies.exists():
            self._frequencies.write(
                compute_doc_frequencies(
                    filter_non_null_text(archive), self._num_features
                )
            )

    def merge(self, events: DataFrame, archive: DataFrame) -> None:
        """Add the frequencies of each changed review's new text and subtract those of its old text.

        The buckets of earlier edits are already stored. For a first edit, the old text is looked up in
        ``archive``, which must be the table passed to ``initialize``. Unchanged reviews are not tokenized.
        """
        if not self._frequencies.exists():
            raise ValueError("Initialize the table before merging events into it.")
        batch_id = self._frequencies.next_number()
        stored_edits_df = self._edits.rows_of(events, before=batch_id)
        effective_df = filter_effective_events(
            events.select("review_id", *VERSION_COLUMNS, TEXT_COL), stored_edits_df
        )
        hashed_df = with_buckets(
            _flag_removed_reviews(effective_df), self._num_features
        ).select(
            "review_id",
            *VERSION_COLUMNS,
            F.when(~F.col("removed"), F.col("buckets")).alias("buckets"),
            F.col("replaced.buckets").alias("old_buckets"),
            F.col("replaced").isNull().alias("is_first_edit"),
        )
        with cached(hashed_df) as changes_df:
            self._edits.merge(changes_df, batch_id)
            originals_df = build_key_filter(
                changes_df.filter("is_first_edit"), "review_id"
            )(filter_non_null_text(archive))
            signed_buckets_df = (
                changes_df.select("buckets", F.lit(1).alias("sign"))
                .union(changes_df.select("old_buckets", F.lit(-1)))
                .union(
                    with_buckets(originals_df, self._num_features).select(
                        "buckets", F.lit(-1)
                    )
                )
            )
            delta_df = aggregate_doc_frequencies(
                signed_buckets_df, F.col("buckets"), weight=F.col("sign")
            )
            # This write commits the merge: edits stored under this batch ID take effect only once it succeeds.
            self._frequencies.write(
                add_frequencies(self._frequencies.read(), delta_df), batch_id
            )
        self._frequencies.expire(batch_id - 1)

    def read(self) -> DataFrame:
        """Return ``(bucket, doc_freq, num_docs, idf)`` for each bucket in use."""
        return compute_idf_table(self._frequencies.read())


def _flag_removed_reviews(changes_df: DataFrame) -> DataFrame:
    """Flag versions with null text as ``removed`` and set their text to empty, so one pass can process all rows."""
    return changes_df.withColumns(
        {"removed": F.col(TEXT_COL).isNull(), TEXT_COL: F.coalesce(TEXT_COL, F.lit(""))}
    )
