"""Tests for reading tab-delimited exports. The malformed lines are synthetic."""

from collections import Counter
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from starlex.sources import exports as exports_module
from starlex.sources import lines as lines_module
from starlex.sources.exports import ExportReader
from starlex.streaming.tables import ExportIngestionJob
from tests.comparing import get_executed_plan, rows_of
from tests.samples import make_export_line, write_export

SHORT_HEADER = "review_id\tstar_rating\treview_body"
SHORT_SCHEMA = "review_id bigint, star_rating string, review_body string"
FIELD_WITH_MANY_ESCAPES = '"long' + ' \\"' * 30_000 + '"'

# Maps each input line to its expected row with quoting enabled and disabled, in that order.
EXPECTED_ROWS_BY_LINE = {
    "1\t5\tGreat  Toy! ": [(1, "5", "Great  Toy! ")] * 2,
    "2\t1\t": [(2, "1", None)] * 2,
    "3\tx\t é 🙂": [(3, "x", " é 🙂")] * 2,
    '4\t2\t"open quote': [(4, "2", "open quote"), (4, "2", '"open quote')],
    "5\t3": [(5, "3", None)] * 2,
    "6\t4\tfine\textra": [(6, "4", "fine")] * 2,
    "7\t\tno stars": [(7, None, "no stars")] * 2,
    '8\t1\t"a\tb \\"c\\""': [(8, "1", 'a\tb "c"'), (8, "1", '"a')],
    '9\t1\t"said" twice': [(9, "1", '"said" twice')] * 2,
    '10\t"5\tswallowed': [(10, "5\tswallowed", None), (10, '"5', "swallowed")],
    "eleven\t5\t#bad id": [(None, "5", "#bad id")] * 2,
    "12\t5\twide" + "\tx" * 30_000: [(12, "5", "wide")] * 2,
    "13\t5\t"
    + FIELD_WITH_MANY_ESCAPES: [
        (13, "5", "long" + ' "' * 30_000),
        (13, "5", FIELD_WITH_MANY_ESCAPES),
    ],
    '14\t"a\\"b"c\t"a" ': [(14, '"a\\"b"c', '"a" ')] * 2,
    '15\t""\t"a\\\\b"': [(15, None, "a\\\\b"), (15, '""', '"a\\\\b"')],
    '16\t5\t"a\\': [(16, "5", "a\\"), (16, "5", '"a\\')],
    "\x0c": [(None, None, None)] * 2,
    "": [],
    " \t ": [],
}


@pytest.mark.parametrize("name", ["reviews.tsv", "reviews.tsv.gz"])
@pytest.mark.parametrize("quoted", [True, False])
def test_malformed_lines_do_not_raise_or_corrupt_other_rows(
    spark, tmp_path, name, quoted
):
    result_df = ExportReader(
        write_export(tmp_path / name, EXPECTED_ROWS_BY_LINE, SHORT_HEADER),
        SHORT_SCHEMA,
        quoted,
    ).read(spark)
    expected = [
        (*variants[not quoted], name)
        for variants in EXPECTED_ROWS_BY_LINE.values()
        if variants
    ]
    assert [tuple(row) for row in result_df.collect()] == expected
    assert "Python" not in get_executed_plan(result_df)


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    write_export(
        tmp_path / "a.tsv",
        ["US\tgood\t5\tR1"],
        '\ufeffshop\t"review_body"\tstar_rating\treview_id',
    )
    write_export(tmp_path / "b.tsv.gz", ["1\tbad"], "star_rating\treview_body")
    (tmp_path / "empty.tsv").touch()
    reader = ExportReader(str(tmp_path), SHORT_SCHEMA).with_text_ids()
    assert rows_of(reader.read(spark)) == [
        (None, "1", "bad", "b.tsv.gz"),
        ("R1", "5", "good", "a.tsv"),
    ]
    assert (
        reader.has_column(spark, "review_body"),
        reader.has_column(spark, "review_id"),
    ) == (True, False)
    write_export(tmp_path / "c.tsv", ["no stars"], "review_body")
    with pytest.raises(ValueError, match="c.tsv lacks the column star_rating"):
        reader.read(spark)


@pytest.fixture
def tiny_splits(spark):
    """Return a session that splits uncompressed files into partitions of a few lines each."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "100")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    return session


@pytest.mark.parametrize("by_header", [True, False])
def test_only_first_line_is_header_regardless_of_file_splits(
    tiny_splits, tmp_path, by_header
):
    expected = []
    for file_name, count in {
        "a.tsv": 40,
        "b.tsv.gz": 40,
        "c.tsv": 1,
        "d.tsv": 0,
        "e.tsv": 0,
    }.items():
        lines = [line for i in range(count) for line in (SHORT_HEADER, f"{i}\t5\tgood")]
        write_export(tmp_path / "inbox" / file_name, lines, SHORT_HEADER)
        expected += [(None, "star_rating", "review_body", file_name)] * count
        expected += [(i, "5", "good", file_name) for i in range(count)]
    reader = ExportReader(str(tmp_path / "inbox"), SHORT_SCHEMA, by_header=by_header)
    conf_before = tiny_splits.conf.getAll
    result_df = reader.read(tiny_splits)
    assert Counter(rows_of(result_df)) == Counter(expected)
    assert result_df.filter("review_body = 'good'").count() == 81
    assert (
        result_df.sparkSession is tiny_splits and tiny_splits.conf.getAll == conf_before
    )
    assert "Exchange" not in get_executed_plan(result_df)

    writer = reader.stream(tiny_splits).writeStream.trigger(availableNow=True)
    writer.start(
        str(tmp_path / "table"), "parquet", checkpointLocation=str(tmp_path / "state")
    ).awaitTermination()
    assert Counter(
        rows_of(tiny_splits.newSession().read.parquet(str(tmp_path / "table")))
    ) == Counter(expected)


def test_positional_read_ignores_header_and_requires_schema(spark, tmp_path):
    headers = [
        SHORT_HEADER.upper(),
        "review_body\tstar_rating\treview_id",
        "",
        "7\t1\tlooks like a row",
    ]
    for i, header in enumerate(headers):
        write_export(tmp_path / f"{i}.tsv", [f"{i}\t5\tgood"], header)
    result_df = ExportReader(str(tmp_path), SHORT_SCHEMA, by_header=False).read(spark)
    assert rows_of(result_df) == [
        (i, "5", "good", f"{i}.tsv") for i in range(len(headers))
    ]
    with pytest.raises(ValueError, match="takes a schema"):
        ExportReader(str(tmp_path), None, by_header=False)


def get_bytes_read(spark, here_only):
    """Return the number of bytes read from local files so far.

    If `here_only` is true, count only the thread that submits jobs; otherwise count all threads, including tasks.
    """
    hadoop_fs = spark._jvm.org.apache.hadoop.fs.FileSystem
    local_stats = [
        stats for stats in hadoop_fs.getAllStatistics() if stats.getScheme() == "file"
    ]
    return sum(
        (stats.getThreadStatistics() if here_only else stats).getBytesRead()
        for stats in local_stats
    )


def test_reading_many_files_collects_only_distinct_headers(
    spark, tmp_path, monkeypatch
):
    for i in range(2_000):
        header, line = (
            (SHORT_HEADER, f"{i}\t5\tgood")
            if i % 2
            else ("review_body\tstar_rating", "bad\t1")
        )
        write_export(tmp_path / f"{i}.tsv", [line], header)
    df_class, collected = type(spark.range(0)), []
    original_collect = df_class.collect
    bytes_before = get_bytes_read(spark, here_only=True)
    with monkeypatch.context() as patch:
        patch.setattr(
            df_class,
            "collect",
            lambda df: collected.append(original_collect(df)) or collected[-1],
        )
        patch.delattr(df_class, "inputFiles")
        reader = ExportReader(str(tmp_path), SHORT_SCHEMA).pinned(spark)
        assert reader.has_column(spark, "review_body") and not reader.has_column(
            spark, "review_id"
        )
        result_df = reader.read(spark)
    assert (
        list(map(len, collected)) == [2]
        and get_bytes_read(spark, here_only=True) == bytes_before
    )
    assert rows_of(result_df.groupBy("star_rating", "review_body").count()) == [
        ("1", "bad", 1_000),
        ("5", "good", 1_000),
    ]
    assert result_df.rdd.getNumPartitions() < 100


def test_reads_large_files_and_file_lists_above_broadcast_limit(
    tiny_splits, tmp_path, monkeypatch
):
    monkeypatch.setattr(lines_module, "SMALL_FILE_BYTES", 200)
    monkeypatch.setattr(exports_module, "MAX_BROADCAST_FILES", 1)
    write_export(
        tmp_path / "large.tsv", [f"{i}\t5\tgood" for i in range(100)], SHORT_HEADER
    )
    write_export(tmp_path / "small.tsv.gz", ["bad\t1"], "review_body\tstar_rating")
    result_df = ExportReader(str(tmp_path), SHORT_SCHEMA).fields(tiny_splits)
    assert rows_of(result_df) == [
        (None, "1", "bad"),
        *((i, "5", "good") for i in range(100)),
    ]


def test_stream_preserves_string_ids_and_fails_on_header_change(spark, tmp_path):
    reader = ExportReader(str(tmp_path / "inbox")).with_text_ids()
    write_export(
        tmp_path / "inbox" / "a.tsv",
        ["good\t5\tR1"],
        "review_body\tstar_rating\treview_id",
    )
    job = ExportIngestionJob(spark, str(tmp_path / "state"), id_type="string")
    stream_df = reader.stream(spark)
    assert rows_of(job.catch_up(stream_df)) == [("a.tsv", "R1", 5, "good")]
    write_export(tmp_path / "inbox" / "b.tsv", ["2\t1\tbad"], SHORT_HEADER)
    with pytest.raises(StreamingQueryException, match="another header"):
        job.catch_up(stream_df)


def test_unparseable_values_become_null_without_dropping_row(spark, tmp_path):
    line = make_export_line(1, 5, "kept")
    write_export(
        tmp_path / "a.tsv",
        [line, line.replace("2023-05-06", "2023-02-30").replace("\t0\t", "\tmany\t")],
    )
    result_df = (
        ExportReader(str(tmp_path))
        .read(spark)
        .select("helpful_votes", "review_date", "review_body")
    )
    assert rows_of(result_df) == [(None, None, "kept"), (0, date(2023, 5, 6), "kept")]


def test_schema_inference_uses_all_values_in_all_files(spark, tmp_path):
    header = "small\tlarge\tmixed\tday\tno day\tday or number\tempty\tlate junk"
    write_export(
        tmp_path / "a.tsv",
        ["1\t1\t1\t2024-02-29\t2024-02-29\t2024-01-01\t\t1"] * 2,
        header,
    )
    write_export(
        tmp_path / "b.tsv.gz",
        ["-7\t3000000000\t2.5e3\t\t2023-02-29\t4\t\tx", "2"],
        header,
    )
    reader = ExportReader(str(tmp_path), schema=None)
    dtypes = ["int", "bigint", "double", "date", "string", "string", "string", "string"]
    expected = list(
        zip(
            range(1, 9),
            header.split("\t"),
            dtypes,
            [4, 3, 3, 2, 3, 3, 0, 3],
            strict=True,
        )
    )
    assert rows_of(reader.column_types(spark)) == expected
    assert reader.inferred(spark).read(spark).dtypes[:-1] == [
        row[1:3] for row in expected
    ]


def test_only_large_gzip_files_require_repartitioning(spark, tmp_path, monkeypatch):
    reader = ExportReader(str(tmp_path))
    lines = [make_export_line(i, 5, str(i**7)) for i in range(4_000)]
    write_export(tmp_path / "large.tsv", lines)
    write_export(tmp_path / "small.tsv.gz", lines[:1])
    assert reader.even_shards(spark) is None
    write_export(tmp_path / "large.tsv.gz", lines)
    assert reader.even_shards(spark) == spark.sparkContext.defaultParallelism
    monkeypatch.setattr(exports_module, "BYTES_PER_SHARD", 500)
    assert reader.even_shards(spark) > 400
