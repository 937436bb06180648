"""Read and write vendor CSV exports: UTF-8, a header row, and quotes escaped by doubling.

An unquoted empty field is null and ``""`` is an empty string. Spark's defaults would trim
whitespace, treat backslashes as escapes, truncate timestamps to milliseconds and conflate nulls
with empty strings.

Spark's multiline CSV reader uses one task per file, and a single unclosed quote consumes the rest
of that file. Exports are therefore read in parallel as lines, which are reassembled only where
they form a well-formed record.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldtally.operators.ordering import expand_range
from fieldtally.operators.skew import broadcast_if_small
from fieldtally.sources.locations import create_file_stream_reader
from fieldtally.sources.schemas import SCHEMAS, extend_schema
from fieldtally.sources.workspace import cached, materialize

# Added to each parsed row: its source file, and its raw text if the record is malformed.
PROVENANCE_SCHEMA = "source_file string, unreadable_line string"

_CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "escape": '"'}

# Spark reads any field equal to nullValue as null, quoted or not, and the default is the empty
# string. Use a Unicode noncharacter instead, since it cannot occur in exported text.
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "nullValue": "\uffff"}

_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_COMPLETE_RECORD_PATTERN = rf'\A(?:{_QUOTED_FIELD_PATTERN}|[^",]*+)(?:,(?:{_QUOTED_FIELD_PATTERN}|[^",]*+))*+\r?\z'
_LINE_KEY = ["source_file", "number"]


def write_csv(df: DataFrame, path: str, divided_by: Sequence[str] = ()) -> None:
    """Write ``df`` as CSV to a new directory, partitioned by the ``divided_by`` columns."""
    df.write.partitionBy(*divided_by).options(
        **_CSV_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
    ).csv(path)


def read_csv_strict(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Recursively read ``write_csv`` output under ``path``, failing on any malformed record."""
    reader = spark.read.options(
        **_CSV_READ_OPTIONS, multiLine=True, recursiveFileLookup=True
    )
    return reader.csv(path, schema, mode="FAILFAST")


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files in a directory as lines, to be parsed by ``csv_records``."""
    lines = create_file_stream_reader(spark, files_per_batch).text(path, lineSep="\n")
    metadata_columns = "_metadata.file_path", "_metadata.file_block_start"
    return lines.select("value", *metadata_columns).toDF("text", "source_file", "block")


@contextmanager
def csv_records(lines: DataFrame, table: str) -> Iterator[DataFrame]:
    """Parse a ``stream_lines`` batch into an input table's schema plus ``PROVENANCE_SCHEMA``.

    Blank lines are skipped. The read fails if a file's header does not match the schema.
    """
    column_names = SCHEMAS[table].names
    with cached(
        lines.withColumn("number", F.monotonically_increasing_id())
    ) as indexed_df:
        numbered_df = _assign_line_numbers(indexed_df)
        multiline_df = materialize(
            _find_multiline_records(numbered_df, len(column_names))
        )
        single_line_df = numbered_df.join(
            _explode_line_spans(multiline_df), _LINE_KEY, "left_anti"
        )
        yield _parse_records(
            single_line_df.unionByName(multiline_df.select(*single_line_df.columns)),
            table,
        )


def _assign_line_numbers(lines: DataFrame) -> DataFrame:
    """Convert IDs that are consecutive within a file block to zero-based line numbers per file."""
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("source_file").orderBy("block")
    )
    offsets_df = materialize(
        lines.groupBy("source_file", "block")
        .agg(F.count("*").alias("lines"), F.max("number").alias("last"))
        .select(
            "source_file",
            "block",
            (cumulative_lines - 1 - F.col("last")).alias("shift"),
        )
    )
    return lines.join(broadcast_if_small(offsets_df), ["source_file", "block"]).select(
        "source_file", (F.col("number") + F.col("shift")).alias("number"), "text"
    )


def _find_multiline_records(lines: DataFrame, num_fields: int) -> DataFrame:
    """Return ``(source_file, number, last, text)`` for records with a line break in a field.

    A multiline record runs from one line with an odd number of quotes to the next. If two
    candidates share a line, the earlier one takes precedence, as it would in a sequential parser.
    """
    text, quote = F.col("text"), F.lit('"')
    file_window = Window.partitionBy("source_file").orderBy("number")
    odd_quotes_df = lines.where(F.regexp_count(text, quote) % 2 == 1).select(
        *_LINE_KEY,
        F.concat(text, quote).rlike(_COMPLETE_RECORD_PATTERN).alias("opens"),
        F.concat(quote, text).rlike(_COMPLETE_RECORD_PATTERN).alias("closes"),
    )
    closing_line = F.lead(F.when(F.col("closes"), F.col("number"))).over(file_window)
    spans_df = materialize(
        odd_quotes_df.withColumn("last", closing_line).where("opens").dropna()
    )

    sorted_lines = F.sort_array(F.collect_list(F.struct("number", "text")))["text"]
    delimiter_count = F.regexp_count(
        F.regexp_replace(text, _QUOTED_FIELD_PATTERN, ""), F.lit(",")
    )
    overlaps_previous = F.lag("last").over(file_window).eqNullSafe(F.col("number"))
    return (
        lines.join(_explode_line_spans(spans_df), _LINE_KEY)
        .groupBy("source_file", "last")
        .agg(
            F.min("number").alias("number"),
            F.array_join(sorted_lines, "\n").alias("text"),
        )
        .where(
            text.rlike(_COMPLETE_RECORD_PATTERN) & (delimiter_count == num_fields - 1)
        )
        .withColumn("place", F.row_number().over(file_window))
        .withColumn("chain_start", F.when(~overlaps_previous, F.col("place")))
        .withColumn("chain_start", F.max("chain_start").over(file_window))
        .where((F.col("place") - F.col("chain_start")) % 2 == 0)
    )


def _explode_line_spans(spans_df: DataFrame) -> DataFrame:
    """Explode spans into a ``(source_file, last, number)`` row per line, ``number`` to ``last``."""
    bounds_df = spans_df.select("source_file", F.col("number").alias("first"), "last")
    lines = expand_range(bounds_df, F.col("first"), F.col("last"), "number")
    return broadcast_if_small(lines.drop("first"))


def _parse_records(records_df: DataFrame, table: str) -> DataFrame:
    column_names = SCHEMAS[table].names
    text = F.col("text")
    header_matches = F.lower(F.translate(text, '"', "")) == ",".join(column_names)
    error_message = F.concat(
        F.lit(f"CSV header does not conform to {table} in "), "source_file"
    )
    is_data = F.when(F.col("number") > 0, text != "").otherwise(
        F.assert_true(header_matches, error_message).isNotNull()
    )
    options = {
        **_CSV_READ_OPTIONS,
        "header": False,
        "columnNameOfCorruptRecord": "unreadable_line",
    }
    parsed_row = F.from_csv(
        text, extend_schema(table, "unreadable_line string").toDDL(), options
    )
    has_unclosed_quote = text.contains('"') & F.concat(text, F.lit('"')).rlike(
        _COMPLETE_RECORD_PATTERN
    )
    corrupt_record = F.when(
        has_unclosed_quote | F.col("row.unreadable_line").isNotNull(), text
    )
    return (
        records_df.withColumn(
            "text", F.left(text, F.length(text) - text.endswith("\r").cast("int"))
        )
        .where(is_data)
        .withColumn("row", parsed_row)
        .withColumn("unreadable_line", corrupt_record)
        .select(
            *(f"row.{name}" for name in column_names), "source_file", "unreadable_line"
        )
    )
