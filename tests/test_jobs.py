"""Tests for jobs that read an export directory, invoked directly and through the CLI."""

from collections import Counter
from dataclasses import replace
from statistics import fmean

import numpy as np
import pytest

from starlex import cli
from starlex.sources.exports import ExportReader
from tests.comparing import rows_of
from tests.samples import (
    make_export_line,
    make_df,
    make_synthetic_reviews,
    write_export,
)

NUM_FEATURES = 256

# Valid training records as (review_id, label, text). The last one has a null ID and is duplicated.
VALID_REVIEWS = [
    (review_id, label, text)
    for review_id, _, label, text in make_synthetic_reviews()[:600]
] + [(None, 5, "great")] * 2
INVALID_LINES = [
    make_export_line(9001, 10, "odd"),
    make_export_line(9002, "five", "junk"),
    make_export_line(9003, 5, ""),
    "9004",
]
LABEL_COUNTS = Counter(label for _, label, _ in VALID_REVIEWS)
MEAN_LABEL = fmean([*LABEL_COUNTS.elements(), 10])


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("exports")
    lines = [
        make_export_line("" if review_id is None else review_id, label, text)
        for review_id, label, text in VALID_REVIEWS
    ]
    write_export(export_dir / "first.tsv", lines[:400] + INVALID_LINES)
    write_export(export_dir / "second.tsv.gz", lines[400:])
    return ExportReader(str(export_dir))


@pytest.mark.parametrize(
    "arguments",
    [[], ["search"], ["search", "folder"], ["search", "folder", "0"], ["score", "x"]],
)
def test_cli_rejects_missing_arguments(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments)
    assert exc_info.value.code == 2
    assert "usage: starlex" in capsys.readouterr().err


def test_cli_search_then_score(spark, exports, tmp_path, capsys):
    grid_args = ["--widths", str(NUM_FEATURES), "--penalties", "0.01", "--folds", "2"]
    cli.main(
        ["search", exports.source, "2", "4", *grid_args, "--output", str(tmp_path)]
    )
    assert "mean_accuracy" in capsys.readouterr().out
    input_path = write_export(
        tmp_path / "new.tsv",
        ["great superb love\t1", "\t2"],
        header="review_body\treview_id",
    )
    cli.main(["score", input_path, str(tmp_path / "model"), str(tmp_path / "scores")])
    assert rows_of(spark.read.parquet(str(tmp_path / "scores")).drop("confidence")) == [
        ("new.tsv", "1", None, "great superb love", 5)
    ]


@pytest.mark.parametrize(
    ("arguments", "printed"),
    [
        (
            [
                "train",
                "--sentiment",
                "--num-features",
                "64",
                "--max-iter",
                "2",
                "--key",
                "review_body",
            ],
            "objective",
        ),
        (
            ["train", "--num-features", "64", "--max-iter", "2", "--random-split"],
            "intercept|n_weights",
        ),
        (["stats", "--literal-quotes"], "mean_label"),
        (["stats", "--label", "10"], "|   10|  1|"),
        (["stats", "--by-position"], "mean_label"),
        (["convert", "{folder}/typed"], "review_date: date"),
        (["ingest", "{folder}"], "New files: 2"),
        (["featurize", "{folder}", "--num-features", "8"], "tfidf_sum"),
    ],
)
def test_cli_commands_print_expected_output(
    spark, exports, tmp_path, capsys, arguments, printed
):
    command, *command_args = arguments
    cli.main(
        [
            command,
            exports.source,
            *(arg.format(folder=tmp_path) for arg in command_args),
        ]
    )
    assert printed in capsys.readouterr().out


def test_cli_watch_exits_after_processing_available_files(spark, exports, tmp_path):
    cli.main(["watch", exports.source, str(tmp_path)])
    assert spark.read.parquet(str(tmp_path / "table")).count() == len(VALID_REVIEWS)
