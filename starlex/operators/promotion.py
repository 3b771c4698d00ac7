"""Model promotion and rollback, a registry of the model serving each name, and storage for the served scores."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starlex.functions.text import TEXT_COL
from starlex.operators import scoring, training
from starlex.runtime import create_small_df, stored
from starlex.sources.storage import SnapshotTable, build_key_filter, read_folders
from starlex.sources.stored_models import load_model, load_models

STORED, NEW = "stored", "new"

_SERVING_SCHEMA = "model_name string, served_by string, served_from string"
_PROMOTION_RECORD_SCHEMA = (
    f"{_SERVING_SCHEMA}, live_accuracy double, new_accuracy double, promoted boolean"
)
_SERVED_FIELDS = (
    ("model_name", "string"),
    ("promoted", "boolean"),
    ("served_prediction", "int"),
)
_COMPARISON_SCHEMA = "model_name string, review_id bigint, label int, live_prediction int, new_prediction int"
_SCORES_SCHEMA = (
    "review_id bigint, label int, served_by string, prediction int, probability double"
)
_STORED_SCORES_SCHEMA = f"{_SCORES_SCHEMA}, text_digest bigint"


class RegistryEntry(NamedTuple):
    """Maps a name to a ``stored`` model in the tables at ``served_from``, or to a ``new`` pipeline saved there."""

    model_name: str
    served_by: str
    served_from: str

    @property
    def model(self) -> tuple[str, str | None]:
        """The key that identifies the underlying model. One new model can serve several names."""
        return self.served_from, self.model_name if self.served_by == STORED else None

    def score(self, reviews: DataFrame) -> DataFrame:
        """Add the model's ``prediction`` and the ``probability`` of the predicted class."""
        if self.served_by == STORED:
            scored = scoring.score(
                reviews,
                load_model(reviews.sparkSession, self.served_from, self.model_name),
            )
            return scored.select(*reviews.columns, "prediction", "probability")
        scored = training.predict(PipelineModel.load(self.served_from), reviews)
        return scored.select(
            *reviews.columns, "prediction", F.col("confidence").alias("probability")
        )


class ModelRegistry:
    """Tracks the model serving each name: the rating model in ``live_folder``, until a challenger is promoted."""

    def __init__(self, spark: SparkSession, folder: str, live_folder: str):
        self._spark = spark
        self._live_folder = live_folder
        self._record = SnapshotTable(spark, folder, _PROMOTION_RECORD_SCHEMA)

    def serving(self) -> list[RegistryEntry]:
        """Return the model currently serving each name."""
        names = [
            model.name
            for model in load_models(self._spark, self._live_folder)
            if not model.is_binomial
        ]
        recorded = {
            row.model_name: RegistryEntry(*row)
            for row in self.record().select(*RegistryEntry._fields).collect()
        }
        return sorted(
            (
                {name: RegistryEntry(name, STORED, self._live_folder) for name in names}
                | recorded
            ).values()
        )

    def challenge(self, new_folder: str, test_df: DataFrame) -> DataFrame:
        """Promote the text model in ``new_folder`` for each name whose champion it outperforms on ``test_df``.

        If the challenger ties or loses, the champion keeps serving, even if it was itself promoted earlier.
        Returns both predictions for every name and test review.
        """
        champions = self.serving()
        challenger = RegistryEntry("", NEW, new_folder)
        df = test_df.select("review_id", "label", TEXT_COL)
        prediction_cols = {}
        for entry in (challenger, *champions):
            if entry.model not in prediction_cols:
                prediction_cols[entry.model] = f"prediction_{len(prediction_cols)}"
                df = entry.score(df).select(
                    *df.columns, F.col("prediction").alias(prediction_cols[entry.model])
                )
        comparison_df = create_small_df(self._spark, [], _COMPARISON_SCHEMA)
        if champions:
            names = F.lit([entry.model_name for entry in champions])
            live_predictions = F.map_from_arrays(
                names, F.array(*(prediction_cols[entry.model] for entry in champions))
            )
            df = df.select(
                "*", F.explode(live_predictions).alias("model_name", "live_prediction")
            )
            df = df.withColumn(
                "new_prediction", F.col(prediction_cols[challenger.model])
            )
            comparison_df = stored(df.select(comparison_df.columns), "challenge")

        live_correct, new_correct = (
            F.count_if(F.col("label") == F.col(f"{prefix}_prediction"))
            for prefix in ("live", "new")
        )
        counts_df = comparison_df.groupBy("model_name").agg(
            F.count("*"), live_correct, new_correct
        )
        counts_by_name = {name: counts for name, *counts in counts_df.collect()}
        decisions = []
        for champion in champions:
            total, n_live_correct, n_new_correct = counts_by_name.get(
                champion.model_name, (0, 0, 0)
            )
            accuracies = (
                (n_live_correct / total, n_new_correct / total)
                if total
                else (None, None)
            )
            winner = (
                challenger._replace(model_name=champion.model_name)
                if n_new_correct > n_live_correct
                else champion
            )
            decisions.append((*winner, *accuracies, n_new_correct > n_live_correct))
        self._record.write(
            create_small_df(self._spark, decisions, _PROMOTION_RECORD_SCHEMA)
        )
        return comparison_df

    def withdraw(
        self, model_folder: str, names: Collection[str] | None = None
    ) -> list[str]:
        """Roll back each name that a promoted model serves, optionally limited to ``names``, to its previous model.

        Returns the rolled-back names, whose recorded accuracies are null until the next challenge. The call is
        idempotent; withdrawing the restored model as well rolls back one more promotion.
        """
        records = {row.model_name: row for row in self.record().collect()}
        histories = self.succession()
        restored = []
        for name, history in histories.items():
            if history[-1] == (name, NEW, model_folder) and (
                names is None or name in names
            ):
                records[name] = (*history[-2], None, None, False)
                restored.append(name)
        if restored:
            self._record.write(
                create_small_df(self._spark, records.values(), _PROMOTION_RECORD_SCHEMA)
            )
        return sorted(restored)

    def succession(self) -> dict[str, list[RegistryEntry]]:
        """Return each challenged name's original model and later promotions in order, excluding withdrawn models."""
        histories = {}
        for row in _read_version_history(self._record):
            entry = RegistryEntry(*row[: len(RegistryEntry._fields)])
            history = histories.setdefault(
                entry.model_name,
                [RegistryEntry(entry.model_name, STORED, self._live_folder)],
            )
            if entry != history[-1]:
                history[:] = (
                    [*history, entry] if row.promoted else [*history[:-2], entry]
                )
        return histories

    def record(self) -> DataFrame:
        """Return each name's serving model, with both test accuracies and ``promoted`` from its last challenge."""
        return self._record.read()

    def serve(self, reviews: DataFrame) -> DataFrame:
        """Return one row per review and name, with the ``served_prediction`` of the model recorded for that name."""
        dfs = [
            reviews.limit(0).select(
                "*",
                *(
                    F.lit(None).cast(dtype).alias(name)
                    for name, dtype in _SERVED_FIELDS
                ),
            )
        ]
        scored_by_model = {}
        for *fields, promoted in (
            self.record().select(*RegistryEntry._fields, "promoted").collect()
        ):
            entry = RegistryEntry(*fields)
            if entry.model not in scored_by_model:
                scored_by_model[entry.model] = entry.score(reviews)
            served_cols = F.lit(entry.model_name), F.lit(promoted), "prediction"
            dfs.append(
                scored_by_model[entry.model].select(*reviews.columns, *served_cols)
            )
        return reduce(DataFrame.union, dfs)


class ServedScoresTable:
    """A persisted table of scores per review and model name that tracks which model produced each name's rows.

    Each model's scores are stored in a separate folder, and a small index maps names to folders. An update
    writes new folders and then replaces the index atomically. Rows of other names are therefore never read, and
    a repeated or interrupted update has no effect on readers.

    Scoring is incremental: a model's previous scores are joined on review id and text hash, which avoids
    shuffling the text, and only new and edited reviews are scored. Review ids must be unique.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._scores = SnapshotTable(spark, f"{folder}/rows", _STORED_SCORES_SCHEMA)
        self._index = SnapshotTable(
            spark, f"{folder}/index", f"{_SERVING_SCHEMA}, folder string"
        )

    def update(self, serving: Sequence[RegistryEntry], reviews: DataFrame) -> list[str]:
        """Score ``reviews`` for the names that have no scores from their serving model, and return those names."""
        indexed = {RegistryEntry(*row[:-1]) for row in self._index.read().collect()}
        changed = [entry for entry in serving if entry not in indexed]
        if changed:
            self.refresh(changed, reviews)
        return [entry.model_name for entry in changed]

    def refresh(self, serving: Sequence[RegistryEntry], reviews: DataFrame) -> None:
        """Overwrite the rows of these names with the scores of ``reviews``, whether or not their models changed."""
        index = {row.model_name: row for row in self._index.read().collect()}
        previous_folders = {
            RegistryEntry(*row[:-1]).model: row.folder
            for row in _read_version_history(self._index)
        }
        hashed_reviews = reviews.select(
            "review_id", "label", TEXT_COL, F.xxhash64(TEXT_COL).alias("text_digest")
        )
        new_folders = {}
        for entry in serving:
            if entry.model not in new_folders:
                scored = (
                    _score_incrementally(
                        entry, hashed_reviews, previous_folders[entry.model]
                    )
                    if entry.model in previous_folders
                    else entry.score(hashed_reviews)
                )
                self._scores.write(
                    scored.withColumn("served_by", F.lit(entry.served_by))
                )
                new_folders[entry.model] = self._scores.latest()
            index[entry.model_name] = (*entry, new_folders[entry.model])
        self._index.write(
            create_small_df(self._spark, index.values(), self._index.schema)
        )

    def read(self) -> DataFrame:
        """Return the last committed ``(model_name, review_id, label, served_by, prediction, probability)`` rows."""
        dfs = [
            read_folders(self._spark, [row.folder], _SCORES_SCHEMA).select(
                F.lit(row.model_name), "*"
            )
            for row in self._index.read().collect()
        ]
        return reduce(
            DataFrame.union,
            dfs,
            create_small_df(self._spark, [], f"model_name string, {_SCORES_SCHEMA}"),
        )


def _score_incrementally(
    entry: RegistryEntry, hashed_reviews: DataFrame, folder: str
) -> DataFrame:
    """Score new and edited reviews, and reuse the scores in ``folder`` for unchanged ones."""
    join_keys = ["review_id", "text_digest"]
    score_cols = ["prediction", "probability"]
    previous_scores = read_folders(
        hashed_reviews.sparkSession, [folder], _STORED_SCORES_SCHEMA
    ).select(*join_keys, *score_cols)
    joined = stored(
        hashed_reviews.drop(TEXT_COL).join(previous_scores, join_keys, "left"),
        "matched-scores",
    )
    is_scored = F.col("prediction").isNotNull()
    unscored = build_key_filter(joined.filter(~is_scored), "review_id")(hashed_reviews)
    return joined.filter(is_scored).union(entry.score(unscored).select(joined.columns))


def _read_version_history(table: SnapshotTable) -> list[Row]:
    """Collect all committed versions, oldest first, of a table that has one row per model name."""
    folders = list(table.committed().values())
    if not folders:
        return []
    return (
        read_folders(table.spark, folders, table.schema)
        .orderBy("_metadata.file_path")
        .collect()
    )
