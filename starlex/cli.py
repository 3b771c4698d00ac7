"""Command-line interface. Run ``python -m starlex COMMAND``, or pass the same arguments via ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from starlex.functions.text import TEXT_COL
from starlex.operators import statistics, training, tuning
from starlex.operators.features import NUM_FEATURES
from starlex.operators.sampling import DEFAULT_KEY
from starlex.operators.training import RIDGE, SENTIMENT, UNPENALIZED
from starlex.plans import jobs, loading
from starlex.runtime import new_work_folder
from starlex.sources.exports import ExportReader
from starlex.streaming.tables import ExportIngestionJob

# Reports whose size scales with the model or the data are saved but not printed in full.
LONG_REPORTS = ("coefficients", "predictions", "winner")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exits with a usage message and status 2 if arguments are missing or malformed."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starlex").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"starlex {options.command}").getOrCreate()
    exports = ExportReader(
        options.source,
        quoted=not options.literal_quotes,
        by_header=not options.by_position,
    )
    exports = exports.inferred(spark) if options.infer_schema else exports.pinned(spark)
    options.run(spark, exports.with_text_ids(), options)


def _train(
    spark: SparkSession, exports: ExportReader, options: argparse.Namespace
) -> None:
    job, defaults = (
        (jobs.learn_sentiment, SENTIMENT)
        if options.sentiment
        else (jobs.train_and_evaluate, UNPENALIZED)
    )
    settings = replace(
        defaults,
        num_features=options.num_features,
        max_iter=options.max_iter,
        reg_param=options.reg_param,
        l1_share=options.l1_share,
    )
    _report_outcome(
        spark,
        job(spark, exports, settings, _resolve_split_key(spark, exports, options)),
        options.output,
    )


def _search(
    spark: SparkSession, exports: ExportReader, options: argparse.Namespace
) -> None:
    outcome = jobs.search_grid(
        spark,
        exports,
        options.partitions,
        options.max_iter,
        grid=tuning.Grid(
            tuple(options.widths), tuple(options.penalties), options.folds
        ),
        key=_resolve_split_key(spark, exports, options),
        parallelism=options.parallelism,
        record=options.record,
    )
    _report_outcome(spark, outcome, options.output)


def _score(
    spark: SparkSession, exports: ExportReader, options: argparse.Namespace
) -> None:
    jobs.score_with_saved_model(spark, exports, options.model, options.output)


def _stats(
    spark: SparkSession, exports: ExportReader, options: argparse.Namespace
) -> None:
    ratings = jobs.label_statistics(spark, exports, view="reviews")
    _print_reports(
        {
            "ratings": (
                ratings
                if options.label is None
                else statistics.count_in_view(spark, "reviews", options.label)
            )
        }
    )


def _ingest(
    spark: SparkSession, exports: ExportReader, options: argparse.Namespace
) -> None:
    ingestion = loading.Ingestion(spark, options.folder)
    print(f"New files: {len(ingestion.load(exports))}")
    _print_reports(
        {
            "loaded": ingestion.summary()
            .groupBy("status")
            .sum("n_rows")
            .toDF("status", "n_rows")
        }
    )


def _convert(
    spark: SparkSession, exports: ExportReader, options: argparse.Namespace
) -> None:
    loading.load_typed_table(spark, exports, options.output).printSchema()


def _featurize(
    spark: SparkSession, exports: ExportReader, options: argparse.Namespace
) -> None:
    store = loading.FeatureStore(spark, options.folder)
    store.rebuild(exports, options.num_features)
    _print_reports({"features": store.summary()})


def _watch(
    spark: SparkSession, exports: ExportReader, options: argparse.Namespace
) -> None:
    job = ExportIngestionJob(spark, options.folder, id_type="string")
    job.start(exports.stream(spark), options.every).awaitTermination()


def _resolve_split_key(
    spark: SparkSession, exports: ExportReader, options: argparse.Namespace
) -> str | None:
    """Return the requested split key, else the id column if every file has it, else None for a random split."""
    if options.random_split:
        return None
    if exports.has_column(spark, options.key or DEFAULT_KEY):
        return options.key or DEFAULT_KEY
    if options.key:
        raise ValueError(f"Not every file has the column {options.key}.")
    return None


def _report_outcome(
    spark: SparkSession, outcome: jobs.Outcome, output_dir: str | None
) -> None:
    output_dir = output_dir or new_work_folder(spark, "run")
    outcome.model.save(f"{output_dir}/model")
    reports = outcome.save_reports(spark, f"{output_dir}/reports")
    short_reports = {
        name: report for name, report in reports.items() if name not in LONG_REPORTS
    }
    _print_reports(
        short_reports
        | {"classes": training.summarize_coefficients(reports["coefficients"])}
    )
    print(f"The model and all reports are in {output_dir}")


def _print_reports(reports: Mapping[str, DataFrame]) -> None:
    for name, report in reports.items():
        print(name)
        report.orderBy(*report.columns[:2]).show(max(report.count(), 1), truncate=60)


def _positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive whole number")
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    input_args = argparse.ArgumentParser(add_help=False)
    input_args.add_argument(
        "source", help="tab-delimited review exports: a file, folder or pattern"
    )
    input_args.add_argument(
        "--literal-quotes",
        action="store_true",
        help="treat quotes as ordinary characters",
    )
    input_args.add_argument(
        "--by-position",
        action="store_true",
        help="take the ten usual fields in order, unnamed",
    )
    input_args.add_argument(
        "--infer-schema",
        action="store_true",
        help="read all columns, with types from their values",
    )

    training_args = argparse.ArgumentParser(add_help=False)
    training_args.add_argument(
        "--key",
        help=f"what decides the split, by default {DEFAULT_KEY}; {TEXT_COL} keeps copies together",
    )
    training_args.add_argument(
        "--random-split",
        action="store_true",
        help="split at random, as for files without ids",
    )
    training_args.add_argument(
        "--output",
        help="new folder for the model and the reports; by default a work folder",
    )

    parser = argparse.ArgumentParser(
        prog="starlex", description="Learn star ratings and sentiment from review text."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[input_args, *parents], help=summary, description=summary
        )
        subparser.set_defaults(run=handler)
        return subparser

    train = add_command(
        "train",
        _train,
        "fit one model and report its training and holdout quality",
        training_args,
    )
    train.add_argument(
        "--sentiment",
        action="store_true",
        help="learn positive or negative instead of stars",
    )
    train.add_argument(
        "--num-features",
        type=_positive_int,
        default=NUM_FEATURES,
        help="number of hash buckets",
    )
    train.add_argument(
        "--max-iter",
        type=_positive_int,
        default=UNPENALIZED.max_iter,
        help="iteration limit",
    )
    train.add_argument(
        "--reg-param", type=float, default=0.0, help="strength of the penalty"
    )
    train.add_argument(
        "--l1-share",
        type=float,
        default=0.0,
        help="share of the penalty that is L1, from 0 to 1",
    )

    search = add_command(
        "search",
        _search,
        "choose feature width and penalty by cross-validation",
        training_args,
    )
    search.add_argument(
        "partitions",
        type=_positive_int,
        help="number of shards that hold the training rows",
    )
    search.add_argument(
        "max_iter",
        type=_positive_int,
        nargs="?",
        default=RIDGE.max_iter,
        help="iteration limit of a fit",
    )
    search.add_argument(
        "--widths",
        type=_positive_int,
        nargs="+",
        default=tuning.WIDTHS,
        help="numbers of buckets to try",
    )
    search.add_argument(
        "--penalties",
        type=float,
        nargs="+",
        default=tuning.PENALTIES,
        help="L2 penalties to try",
    )
    search.add_argument(
        "--folds", type=_positive_int, default=tuning.Grid.folds, help="number of folds"
    )
    search.add_argument(
        "--parallelism",
        type=_positive_int,
        help="fits at a time; by default it follows the cluster",
    )
    search.add_argument(
        "--record", help="folder of finished fits, from which a stopped search resumes"
    )

    score = add_command(
        "score", _score, "predict a class for every review with a saved model"
    )
    score.add_argument("model", help="the model folder that train or search saved")
    score.add_argument("output", help="new folder for the predictions")

    stats = add_command(
        "stats", _stats, "report the rating histogram and the mean rating"
    )
    stats.add_argument(
        "--label", type=int, help="only count the reviews with this label"
    )

    ingest = add_command(
        "ingest", _ingest, "load new files into a labelled table and a quarantine"
    )
    ingest.add_argument("folder", help="where the two tables are kept")

    convert = add_command(
        "convert",
        _convert,
        "write files of any columns as a table, with types from their values",
    )
    convert.add_argument("output", help="new folder for the table")

    featurize = add_command(
        "featurize", _featurize, "store labelled TF-IDF vectors and their idf"
    )
    featurize.add_argument("folder", help="where the two tables are kept")
    featurize.add_argument(
        "--num-features",
        type=_positive_int,
        default=NUM_FEATURES,
        help="number of hash buckets",
    )

    watch = add_command(
        "watch", _watch, "append files to a labelled table as they land"
    )
    watch.add_argument(
        "folder", help="where the table and the stream's checkpoint are kept"
    )
    watch.add_argument(
        "--every", help="interval such as '1 minute'; without it, stop once caught up"
    )
    return parser
