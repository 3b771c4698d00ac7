"""Read tab-delimited review exports: a header line, then one review per line, plain or compressed.

A file's first line is always its header; later lines are data rows, even if they repeat the header. Parsing is
permissive: empty and missing fields become null, extra fields are dropped, and a value that cannot be cast to
its type becomes null without affecting the rest of its row. Lines of only spaces and tabs are skipped.
Records never span lines, so an unclosed quote affects at most one line and uncompressed files are splittable.

A field that starts with a double quote extends to its closing quote or the end of the line, and its only
escape sequence is ``\\"``. If text follows the closing quote, the field is kept verbatim.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starlex.operators.shaping import salted_join
from starlex.runtime import create_small_df
from starlex.sources.inference import ALL_TYPES, infer_types, cast_field
from starlex.sources.lines import HeaderIndex, TextFiles, with_header_flag
from starlex.sources.tables import MAX_BATCH_BYTES, MAX_FILE_AGE, REVIEW_SCHEMA

# Input bytes per shard. Compressed text expands about 4x, to the size of a typical scan partition.
BYTES_PER_SHARD = 32 * 2**20
COMPRESSION_RATIO = 4

# File extensions of unsplittable compression formats, where a single task must read the whole file.
_UNSPLITTABLE = r"\.(gz|deflate|lz4|snappy|zst)\z"

# When layouts differ, broadcast the file-to-layout lookup for up to this many files (about 50 MB).
MAX_BROADCAST_FILES = 250_000

# Possessive quantifiers keep the regex engine from recursing, regardless of field length.
_IN_QUOTES = r'(?:[^"\\]++|\\"|\\)*+'
_FIELD = rf'\G("{_IN_QUOTES}(?:"[^\t]*+|\z)|[^\t]*+)(?:\t|\z)'
_QUOTED = rf'\A"({_IN_QUOTES})"?\z'


@dataclass(frozen=True)
class ExportReader:
    """Recursive reader for ``source``: a file, directory or glob on any file system that Spark supports.

    ``schema`` defines the columns to read and their types; None reads every header column as a string.
    Columns are resolved by name against each file's header. A missing column is null for that file,
    unless it is ``required``, which raises an error. With ``by_header=False``, fields are mapped to the schema
    by position and headers are ignored, which avoids the job that collects them.
    With ``quoted=False``, quotes and backslashes are treated as literal characters.
    """

    source: str
    schema: str | None = REVIEW_SCHEMA
    quoted: bool = True
    required: tuple[str, ...] = ("review_body", "star_rating")
    by_header: bool = True
    listing: TextFiles | None = None

    def __post_init__(self):
        if not (self.by_header or self.schema):
            raise ValueError("Reading fields by position takes a schema.")

    def read(
        self, spark: SparkSession, files: Sequence[str] | None = None
    ) -> DataFrame:
        """Return parsed rows with their ``file_name``, from all files or a subset of the URIs from ``files()``."""
        if files is not None and not files:
            return create_small_df(spark, [], "file_name string").select(
                *map(_typed_null, self._columns([])), "file_name"
            )
        listing = (
            TextFiles(spark, list(map(_escape_glob_path, files)))
            if files
            else self.pinned(spark).listing
        )
        lines_df = listing.lines()
        layouts = self._layouts(listing)
        return self._parsed(
            (
                _with_header_index(lines_df, listing.headers)
                if len(layouts) > 1
                else lines_df
            ),
            layouts,
        )

    def stream(
        self, spark: SparkSession, max_batch_bytes: int = MAX_BATCH_BYTES
    ) -> DataFrame:
        """Read the exports as a stream that processes each file once. Files must be created atomically.

        With ``by_header``, every header must match the files present at startup, or the schema if there were
        none. A file with a different header fails the stream rather than being parsed incorrectly.
        """
        reader = spark.readStream.options(
            maxBytesPerTrigger=max_batch_bytes, maxFileAge=MAX_FILE_AGE
        )
        lines_df = with_header_flag(reader.text(self.source, recursiveFileLookup=True))
        schema_cols = self._columns([]).names
        if not self.by_header:
            return self._parsed(lines_df, [schema_cols])
        listing = self.pinned(spark).listing
        layouts = self._layouts(listing) or [schema_cols]
        if len(layouts) > 1:
            raise ValueError(
                f"A stream needs one layout, but the files in {self.source} have {len(layouts)} headers."
            )
        is_expected_header = F.col("value") == next(
            iter(listing.headers.examples), "\t".join(schema_cols)
        )
        header_error = F.raise_error(
            F.concat(
                "file_path", F.lit(" has another header than the stream began with.")
            )
        )
        validated_flag = (
            F.when(~F.col("is_header"), False)
            .when(is_expected_header, True)
            .otherwise(header_error)
        )
        return self._parsed(lines_df.withColumn("is_header", validated_flag), layouts)

    def pinned(self, spark: SparkSession) -> ExportReader:
        """Return a reader pinned to the current files. The listing and headers are fetched once and reused."""
        return (
            self
            if self.listing
            else replace(self, listing=TextFiles(spark, self.source))
        )

    def with_text_ids(self) -> ExportReader:
        """Return a reader that parses ``review_id`` as a string rather than a number."""
        return replace(
            self,
            schema=self.schema
            and re.sub(r"(\breview_id`? +)\w+(\(.*?\))?", r"\1string", self.schema),
        )

    def has_column(self, spark: SparkSession, name: str) -> bool:
        """Return whether every file has the given column."""
        return all(
            name in layout for layout in self._layouts(self.pinned(spark).listing)
        )

    def files(self, spark: SparkSession) -> list[str]:
        """Return the sorted URIs of the input files."""
        return sorted(
            spark.read.option("recursiveFileLookup", True)
            .text(self.source)
            .inputFiles()
        )

    def even_shards(self, spark: SparkSession) -> int | None:
        """Return the number of shards to repartition into before expensive work, or None if the scan is not skewed.

        A single task reads a whole gzip file. The shuffle is worthwhile if an unsplittable file holds more
        text than a typical partition, or more than one core's share of the input.
        """
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.source)
        )
        unsplittable_bytes = F.when(F.col("path").rlike(_UNSPLITTABLE), F.col("length"))
        total_bytes, max_unsplittable = files_df.agg(
            F.sum("length"), F.max(unsplittable_bytes)
        ).first()
        cores = spark.sparkContext.defaultParallelism
        if max_unsplittable is None or max_unsplittable <= min(
            BYTES_PER_SHARD, total_bytes / cores / COMPRESSION_RATIO
        ):
            return None
        return max(cores, math.ceil(total_bytes / BYTES_PER_SHARD))

    def fields(self, spark: SparkSession) -> DataFrame:
        """Read the rows without the added ``file_name`` column. A source column with that name is preserved."""
        df = self.read(spark)
        positional_cols = [f"field_{position}" for position in range(len(df.columns))]
        return (
            df.toDF(*positional_cols)
            .select(positional_cols[:-1])
            .toDF(*df.columns[:-1])
        )

    def column_types(
        self, spark: SparkSession, types: Sequence[str] = ALL_TYPES
    ) -> DataFrame:
        """Return ``(position, column_name, data_type, non_null)`` for each header column, in one pass over all rows.

        The inferred type is the first of ``types`` that matches every value in every file, falling back to string.
        """
        return infer_types(
            replace(self, schema=None, by_header=True).fields(spark), types
        )

    def inferred(
        self, spark: SparkSession, types: Sequence[str] = ALL_TYPES
    ) -> ExportReader:
        """Return a reader pinned to the current files, with a schema inferred from their headers and values."""
        reader = self.pinned(spark)
        columns = sorted(reader.column_types(spark, types).collect())
        schema = ", ".join(
            f"`{column.column_name.replace('`', '``')}` {column.data_type}"
            for column in columns
        )
        return replace(reader, schema=schema, by_header=True)

    def _layouts(self, listing: TextFiles) -> list[list[str]]:
        """Return the column names of each distinct header, or of the schema when reading by position."""
        schema_cols = self._columns([]).names
        if not self.by_header:
            return [schema_cols]
        layouts = []
        for header, path in listing.headers.examples.items():
            layouts.append(
                [
                    name.strip(' "' if self.quoted else " ")
                    for name in header.split("\t")
                ]
            )
            if missing := [
                name
                for name in self.required
                if name in schema_cols and name not in layouts[-1]
            ]:
                raise ValueError(
                    f"The header of {path} lacks the column {' and the column '.join(missing)}."
                )
        return layouts

    def _columns(self, layouts: list[list[str]]) -> StructType:
        if self.schema:
            return StructType.fromDDL(self.schema)
        distinct_names = dict.fromkeys(
            name for layout in layouts for name in layout if name
        )
        return StructType([StructField(name, StringType()) for name in distinct_names])

    def _parsed(self, lines_df: DataFrame, layouts: list[list[str]]) -> DataFrame:
        """Parse lines into typed rows. With multiple layouts, ``lines_df`` must have a ``layout`` index column."""
        line = F.col("value")
        fields = F.split(line, "\t", max(map(len, layouts), default=0) + 1)
        if self.quoted:
            fields = F.when(
                line.contains('"'), F.regexp_extract_all(line, F.lit(_FIELD), 1)
            ).otherwise(fields)
        # Spark reports URI-encoded file names, so a plus sign is literal and must not be decoded as a space.
        file_name = F.url_decode(F.replace("file_name", F.lit("+"), F.lit("%2B")))
        # The generator blocks predicate pushdown, so each line is split only once.
        fields_df = lines_df.filter(~F.col("is_header") & line.rlike(r"[^ \t]"))
        fields_df = fields_df.withColumn("fields", F.explode_outer(F.array(fields)))

        def parse_column(column: StructField) -> Column:
            positions = [
                layout.index(column.name) if column.name in layout else -1
                for layout in layouts
            ] or [-1]
            field = F.get(
                "fields",
                (
                    positions[0]
                    if len(set(positions)) == 1
                    else F.get(F.lit(positions), "layout")
                ),
            )
            return cast_field(
                _unquote(field) if self.quoted else field, column.dataType
            ).alias(column.name)

        return fields_df.select(
            *map(parse_column, self._columns(layouts)), file_name.alias("file_name")
        )


def _with_header_index(lines_df: DataFrame, headers: HeaderIndex) -> DataFrame:
    """Add the index of each line's file header as ``layout``, so that a single scan can read all layouts."""
    layout_index = F.array_position(F.lit(list(headers.examples)), F.col("header")) - 1
    layouts_df = headers.files.select(
        "file_path", layout_index.cast("int").alias("layout")
    )
    if headers.n_files <= MAX_BROADCAST_FILES:
        return lines_df.join(F.broadcast(layouts_df), "file_path")
    return salted_join(lines_df, layouts_df, ["file_path"], "value")


def _typed_null(column: StructField) -> Column:
    return F.lit(None).cast(column.dataType).alias(column.name)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(F.regexp_extract(field, _QUOTED, 1), F.lit('\\"'), F.lit('"'))
    return F.when(field.startswith('"') & field.rlike(_QUOTED), unquoted).otherwise(
        field
    )


def _escape_glob_path(uri: str) -> str:
    """Decode ``uri`` to a path and escape its glob metacharacters."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(uri))
