"""Validation of export lines after a format-specific reader has split them into fields.

A reader supplies one row per header and non-blank line, with ``FILE_COLUMNS``, the file's
``status``, ``line_no``, the raw ``line``, the ``has_all_cells`` flag and the 21 export columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.cells import all_numbers_fit
from tallylake.schemas import EXPORT_COLUMN_TYPES, EXPORT_FILES
from tallylake.sources.exports import Exports
from tallylake.sources.scratch import materialize

FILE_COLUMNS = EXPORT_FILES.names
OK = "ok"
EMPTY = "empty"
BAD_HEADER = "bad_header"
MALFORMED, UNFIT = "malformed", "unfit_number"


def is_header() -> Column:
    """Return whether the line is the first in its file. Only a header's field count matters."""
    return F.col("line_no") == 1


def has_expected_field_count(fields: Column) -> Column:
    """Return whether a line has exactly one field per export column."""
    return F.size(fields).eqNullSafe(len(EXPORT_COLUMN_TYPES))


def exports_from_lines(lines_df: DataFrame) -> Exports:
    """Split the lines into valid rows and rejected lines, reading the files only once."""
    validated_df = materialize(_validate_lines(lines_df))
    valid_df = validated_df.filter(F.col("reason").isNull() & ~is_header())
    rejected_df = validated_df.filter(F.col("reason").isNotNull())
    return Exports(
        validated_df.filter(is_header()).select(FILE_COLUMNS),
        valid_df.select(
            "file_id", F.col("line_no").alias("row_id"), *EXPORT_COLUMN_TYPES
        ),
        rejected_df.select(*FILE_COLUMNS, "line_no", "line", "reason").drop(
            "arrived_at"
        ),
    )


def count_lines_per_file(lines_df: DataFrame) -> DataFrame:
    """Return each file's status and its line counts by validation result."""
    reason, is_data = F.col("reason"), ~is_header()
    return (
        _validate_lines(lines_df)
        .groupBy("file_id", "account_id", "file_name", "status")
        .agg(
            F.count_if(is_data).alias("data_lines"),
            F.count_if(reason == MALFORMED).alias("malformed_lines"),
            F.count_if(reason == UNFIT).alias("unfit_lines"),
            F.count_if(is_data & reason.isNull()).alias("good_lines"),
        )
    )


def _validate_lines(lines_df: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` column and keep the raw text only for rejected lines."""
    reason = (
        F.when(F.col("status") != OK, F.col("status"))
        .when(is_header(), None)
        .when(~F.col("has_all_cells"), MALFORMED)
        .when(~all_numbers_fit(), UNFIT)
    )
    rejected_text = F.when(F.col("reason").isNotNull(), F.col("line"))
    return lines_df.withColumn("reason", reason).withColumn("line", rejected_text)
