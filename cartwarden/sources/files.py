"""CSV and JSON readers and writers that round-trip values losslessly."""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwarden.operators.ordered import with_global_row_number
from cartwarden.sources.schemas import ROW_NO, TIME_COLUMNS, Table, quoted

ROWS_PER_CSV_FILE = 1_000_000
"""Limits file size, since a multiline CSV file is not splittable and is read by a single task."""

RECORDS_PER_JSON_FILE = 5_000

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}

# Spark reads "" as null unless nullValue is set to something else. With a token that appears in no file,
# an unquoted empty field is null and a quoted one is the empty string.
_UNUSED_NULL_TOKEN = uuid.uuid4().hex


@dataclass(frozen=True)
class FileOptions:
    """Options for reading a shop's source files.

    Attributes:
        text_ids: Read ID columns as strings instead of numbers.
        line_breaks: Whether quoted values contain line breaks; detected per source by default. Spark can
            split a large CSV file across tasks only if it has none.
        time_format: Spark datetime pattern for timestamps in CSV sources, if not ``yyyy-MM-dd HH:mm:ss``.
    """

    text_ids: bool = False
    line_breaks: bool | None = None
    time_format: str | None = None


DEFAULT_FILE_OPTIONS = FileOptions()


def write_csv(rows: DataFrame, path: str, compressed: bool = False) -> None:
    """Write ``rows`` to a new folder as standard CSV part files with headers, optionally gzipped."""
    writer = rows.write.options(
        **_CSV_DIALECT,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=ROWS_PER_CSV_FILE,
    )
    (writer.options(**_FAST_GZIP_OPTIONS) if compressed else writer).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    table: Table,
    options: FileOptions = DEFAULT_FILE_OPTIONS,
) -> DataFrame:
    """Read a CSV file or a folder of part files with the schema of ``table``, matching columns by name.

    Missing required columns raise immediately. A malformed row, or a part file with a mismatched header,
    fails the job that reads it.
    """
    line_breaks = (
        _has_line_breaks(spark, path)
        if options.line_breaks is None
        else options.line_breaks
    )
    reader = _csv_reader(spark, line_breaks)
    header = reader.csv(path).columns
    table.require([ROW_NO, *header])
    schema = _file_schema(table, header, options)
    df = reader.csv(path, schema, enforceSchema=False)
    if options.time_format:
        df = df.withColumns(
            {
                name: _normalize_timestamp(name, options.time_format)
                for name in TIME_COLUMNS & {*header}
            }
        )
    return table.conform(_with_arrival_order(df, table))


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv`. Its files are bounded in size, so they need not be splittable."""
    return _csv_reader(spark, line_breaks=True).csv(
        path, schema, enforceSchema=False, recursiveFileLookup=True
    )


def _csv_reader(spark: SparkSession, line_breaks: bool) -> DataFrameReader:
    return spark.read.options(
        **_CSV_DIALECT,
        multiLine=line_breaks,
        nullValue=_UNUSED_NULL_TOKEN,
        mode="FAILFAST",
    )


def _has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Detect multiline values with a parallel scan for lines with unbalanced quotes."""
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    return spark.read.text(path).filter(quote_count % 2 == 1).count() > 0


def write_json_arrays(
    rows: DataFrame, path: str, records_per_file: int = RECORDS_PER_JSON_FILE
) -> None:
    """Write ``rows`` to a new folder with one JSON array per file. Requires a ``row_no`` column."""
    num_files = rows.count() // records_per_file + 1
    record = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    (
        rows.select(
            F.pmod(F.xxhash64(ROW_NO), F.lit(num_files)).alias("file"),
            record.alias("record"),
        )
        .groupBy("file")
        .agg(F.format_string("[\n%s\n]", F.array_join(F.collect_list("record"), ",\n")))
        .drop("file")
        .write.option("maxRecordsPerFile", 1)
        .text(path)
    )


def read_json_arrays(
    spark: SparkSession,
    path: str,
    table: Table,
    options: FileOptions = DEFAULT_FILE_OPTIONS,
) -> DataFrame:
    """Read a file containing a JSON array of records, or a folder of such files, with the schema of ``table``."""
    reader = spark.read.options(multiLine=True, mode="FAILFAST")
    fields = reader.json(path, primitivesAsString=True).columns or list(table.columns)
    table.require([ROW_NO, *fields])
    df = reader.json(path, _file_schema(table, fields, options))
    return table.conform(_with_arrival_order(df, table))


def _file_schema(table: Table, columns: list[str], options: FileOptions) -> str:
    def get_dtype(column: str) -> str:
        return (
            "string"
            if options.time_format and column in TIME_COLUMNS
            else table.type_of(column, options.text_ids)
        )

    return ", ".join(f"{quoted(column)} {get_dtype(column)}" for column in columns)


def _normalize_timestamp(column: str, time_format: str) -> Column:
    """Reformat a timestamp string as ``yyyy-MM-dd HH:mm:ss``, or return null if it cannot be parsed.

    Uses ``from_csv`` because Spark's other parsers either raise on invalid input or apply the session time zone.
    """
    options = {"timestampNTZFormat": time_format, "sep": _UNUSED_NULL_TOKEN}
    return (
        F.from_csv(column, "time timestamp_ntz", options)["time"]
        .cast("string")
        .substr(1, 19)
    )


def _with_arrival_order(rows: DataFrame, table: Table) -> DataFrame:
    """Add ``row_no``, ordered by file path and position, if the table declares it and the source lacks it."""
    if ROW_NO in rows.columns or ROW_NO not in table.columns:
        return rows
    sort_columns = {
        "_file": F.col("_metadata.file_path"),
        "_split": F.col("_metadata.file_block_start"),
        "_line": F.monotonically_increasing_id(),
    }
    return with_global_row_number(
        rows.withColumns(sort_columns), list(sort_columns), ROW_NO
    ).drop(*sort_columns)
