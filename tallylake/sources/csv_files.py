"""CSV broker exports: a header, whose names are ignored, then 21 positional fields per line."""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallylake.functions.csv_text import split_fields
from tallylake.schemas import CSV_ARCHIVE, EXPORT_COLUMN_TYPES
from tallylake.sources import lines
from tallylake.sources.exports import Exports, read_drop_folder
from tallylake.sources.inputs import get_input_location
from tallylake.sources.paths import MAX_FILE_AGE_OPTIONS, ClusterPath, as_glob
from tallylake.sources.scratch import materialize
from tallylake.sources.text_lines import read_numbered_lines

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def resolve_csv_location(spark: SparkSession, data_dir: str) -> str:
    """Return the ``csv_exports`` drop folder if it exists, otherwise the Parquet archive path."""
    drop_folder = f"{data_dir}/csv_exports"
    if ClusterPath(spark, drop_folder).exists():
        return drop_folder
    return get_input_location(data_dir, "csv_exports")


def read_csv_files(
    reader: DataFrameReader | DataStreamReader, location: str
) -> DataFrame:
    """Return one row per CSV file, as a batch or streaming DataFrame.

    The location is a ``.parquet`` archive with each file's text in ``content``, or a drop folder of
    ``.csv`` files. Those are only listed here and later read in splits, so they may be of any size.
    """
    if location.endswith(".parquet"):
        return (
            reader.schema(CSV_ARCHIVE)
            .options(**MAX_FILE_AGE_OPTIONS)
            .parquet(as_glob(location))
        )
    return read_drop_folder(reader, location, "*.csv").drop("content")


def csv_exports(files: DataFrame) -> Exports:
    """Parse and validate CSV files into a batch of exports."""
    return lines.exports_from_lines(read_csv_lines(files))


def read_csv_lines(files: DataFrame) -> DataFrame:
    """Parse each file's header and non-empty lines into the export columns."""
    fields = F.col("fields")
    columns = {
        name: F.nullif(F.get(fields, i), F.lit(""))
        for i, name in enumerate(EXPORT_COLUMN_TYPES)
    }
    return (
        (
            _read_archived_lines(files)
            if "content" in files.columns
            else _read_drop_folder_lines(files)
        )
        .filter(lines.is_header() | (F.col("line") != ""))
        .withColumn("fields", split_fields(F.col("line")))
        .withColumns(
            {"has_all_cells": lines.has_expected_field_count(fields), **columns}
        )
        .drop("fields")
    )


def _file_status(header: Column, is_empty: Column) -> Column:
    return (
        F.when(is_empty, lines.EMPTY)
        .when(lines.has_expected_field_count(split_fields(header)), lines.OK)
        .otherwise(lines.BAD_HEADER)
    )


def _read_drop_folder_lines(files: DataFrame) -> DataFrame:
    """Read lines from the listed files. Paths are collected to the driver, as in any listing."""
    files = materialize(files)
    paths = [path for (path,) in files.select("path").collect()]
    lines_df = read_numbered_lines(files.sparkSession, paths)
    lines_df = lines_df.withColumn("line", F.regexp_replace("line", r"\r\z", ""))
    headers_df = files.join(lines_df.filter(lines.is_header()), "uri", "left")
    headers_df = headers_df.withColumn(
        "status", _file_status(F.col("line"), F.col("line").isNull())
    )
    headers_df = materialize(headers_df.fillna({"line_no": 1, "line": ""}))
    data_df = lines_df.filter(~lines.is_header()).join(
        headers_df.drop("line_no", "line"), "uri"
    )
    return headers_df.unionByName(data_df).select(
        *lines.FILE_COLUMNS, "status", "line_no", "line"
    )


def _read_archived_lines(files: DataFrame) -> DataFrame:
    """Explode each file's ``content`` into lines and repartition, since one file may be huge."""
    content = F.coalesce("content", F.lit(""))
    raw_lines = F.col("texts")
    without_bom = F.substr(
        content, F.when(content.startswith(_BYTE_ORDER_MARK), 2).otherwise(1)
    )
    status = _file_status(raw_lines[0], raw_lines == F.array(F.lit("")))
    line_no = (F.col("position").cast("long") + 1).alias("line_no")
    return (
        files.withColumn(
            "texts", F.split(F.replace(without_bom, F.lit("\r\n"), F.lit("\n")), "\n")
        )
        .withColumn("status", status)
        .select(
            *lines.FILE_COLUMNS,
            "status",
            F.posexplode(raw_lines).alias("position", "line"),
        )
        .select(*lines.FILE_COLUMNS, "status", line_no, "line")
        .repartition("file_id", "line_no")
    )
