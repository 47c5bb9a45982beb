"""A format-independent representation of broker exports awaiting ingestion."""

from __future__ import annotations

from dataclasses import dataclass
from secrets import randbits

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    DataType,
    FloatType,
    FractionalType,
    TimestampNTZType,
    TimestampType,
)

from tallylake.functions.times import time_literal, format_time, utc_now
from tallylake.schemas import EXPORT_COLUMN_TYPES
from tallylake.sources.inputs import read_input
from tallylake.sources.paths import MAX_FILE_AGE_OPTIONS
from tallylake.sources.scratch import materialize

# The worksheet that holds closed trades. Other sheets, such as open positions, are never loaded.
TRADES_SHEET = "Records"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FULL_PRECISION_FORMAT = "0." + "#" * 38
_ACCOUNT_FOLDER_PATTERN = r"/account_id=(-?\d+)/"


@dataclass(frozen=True)
class Exports:
    """A batch of export files and their trade rows.

    ``files`` has ``file_id``, ``account_id``, ``file_name`` and ``arrived_at``. ``rows`` has
    ``file_id``, a ``row_id`` that increases within each file, and the 21 export columns as strings.
    ``refused_lines`` holds lines that failed parsing or validation, for formats that can have them.
    """

    files: DataFrame
    rows: DataFrame
    refused_lines: DataFrame | None = None


def read_sheet_exports(spark: SparkSession, data_dir: str) -> Exports:
    """Read workbooks already extracted into the ``export_files`` and ``export_rows`` tables."""
    rows_df = read_input(spark, data_dir, "export_rows").filter(
        F.col("sheet_name") == TRADES_SHEET
    )
    return Exports(
        read_input(spark, data_dir, "export_files"), rows_df.drop("sheet_name")
    )


def exports_from_table(df: DataFrame, account_id: int, name: str) -> Exports:
    """Build one account's export from any Spark source, such as Parquet, JSON or a database.

    Columns are matched by position. Timestamps and numbers become strings in the broker's format.
    """
    if len(df.columns) != len(EXPORT_COLUMN_TYPES):
        raise ValueError(
            f"{name} has {len(df.columns)} columns, not {len(EXPORT_COLUMN_TYPES)}."
        )
    file_id = F.lit(randbits(63)).cast("long").alias("file_id")
    renamed_df = df.toDF(*EXPORT_COLUMN_TYPES)
    file_df = df.sparkSession.range(1).select(
        file_id,
        F.lit(account_id).cast("long").alias("account_id"),
        F.lit(name).alias("file_name"),
        time_literal(utc_now()).alias("arrived_at"),
    )
    rows_df = renamed_df.select(
        file_id, F.monotonically_increasing_id().alias("row_id"), "*"
    )
    return exports_from_typed_rows(file_df, materialize(rows_df))


def exports_from_typed_rows(files_df: DataFrame, rows_df: DataFrame) -> Exports:
    """Build exports from typed columns, such as those read from a database or Parquet.

    Timestamps become day-first strings. Numbers keep full precision, without exponent or trailing
    zeros, so a numeric order id matches the same id sent as a string.
    """
    columns = {
        name: _format_as_string(F.col(name), rows_df.schema[name].dataType)
        for name in EXPORT_COLUMN_TYPES
    }
    return Exports(files_df, rows_df.withColumns(columns))


def _format_as_string(col: Column, data_type: DataType) -> Column:
    if isinstance(data_type, TimestampType | TimestampNTZType):
        return format_time(
            _to_utc(col) if isinstance(data_type, TimestampType) else col
        )
    if isinstance(data_type, FractionalType):
        # Cast via string: widening a float such as 0.1 directly to double adds spurious digits.
        number = (
            col.cast("string").cast("double")
            if isinstance(data_type, FloatType)
            else col
        )
        return F.call_function("format_number", number, F.lit(_FULL_PRECISION_FORMAT))
    return col.cast("string")


def _to_utc(timestamp: Column) -> Column:
    return F.convert_timezone(None, F.lit("UTC"), timestamp)


def read_drop_folder(
    reader: DataFrameReader | DataStreamReader, folder: str, pattern: str
) -> DataFrame:
    """Read the metadata and bytes of each matching file under ``<folder>/account_id=<number>/``.

    The modification time is used as the arrival time, so a re-uploaded file counts as a new file.
    Spark skips zero-byte files.
    """
    files_df = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(
            pathGlobFilter=pattern, recursiveFileLookup=True, **MAX_FILE_AGE_OPTIONS
        )
        .load(folder)
    )
    account_id = F.regexp_extract("path", _ACCOUNT_FOLDER_PATTERN, 1).try_cast("long")
    path_error = F.raise_error(
        F.concat("path", F.lit(" is not in a folder account_id=<number>"))
    )
    return files_df.select(
        F.xxhash64("path", "modificationTime").alias("file_id"),
        F.coalesce(account_id, path_error).alias("account_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        _to_utc(F.col("modificationTime")).alias("arrived_at"),
        "path",
        F.col("_metadata.file_path").alias("uri"),
        "content",
    )
