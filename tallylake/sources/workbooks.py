"""Read ``.xlsx`` broker exports. A UDF parses the trades sheet; the rest is native Spark."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from contextlib import suppress
from datetime import datetime, timedelta
from decimal import Decimal
from io import BytesIO
from lzma import LZMAError
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallylake.schemas import EXPORT_COLUMN_TYPES
from tallylake.sources import lines
from tallylake.sources.exports import TRADES_SHEET, Exports, read_drop_folder

# Status of a file that is corrupt, is not a workbook or has no trades sheet.
UNREADABLE = "unreadable"
# Unsupported compression or encryption raises RuntimeError; a truncated part raises EOFError.
_ARCHIVE_ERRORS = BadZipFile, zlib.error, LZMAError, RuntimeError, EOFError, OSError
_CORRUPT_WORKBOOK_ERRORS = (
    *_ARCHIVE_ERRORS,
    ElementTree.ParseError,
    LookupError,
    ValueError,
    ArithmeticError,
)
_TIME_COLUMN_INDEXES = {
    i for i, name in enumerate(EXPORT_COLUMN_TYPES) if name.endswith("_time_raw")
}
# Excel stores native dates as days since one of these epochs; each workbook declares which.
_DAY_ZERO = datetime(1899, 12, 30)
_DAY_ZERO_1904 = datetime(1904, 1, 1)


def read_workbooks(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read a drop folder as a batch or a stream, with one row per workbook."""
    return read_drop_folder(reader, folder, "*.xlsx")


def workbook_exports(files: DataFrame) -> Exports:
    """Parse workbooks into loadable exports. XLSX limits a sheet to about a million rows."""
    read_sheet_udf = F.udf(_read_trades_sheet, "array<array<string>>", useArrow=True)
    sheet, fields = F.col("sheet"), F.col("fields")
    status = (
        F.when(sheet.isNull(), UNREADABLE)
        .when(F.size(sheet) == 0, lines.EMPTY)
        .when(lines.has_expected_field_count(sheet[0]), lines.OK)
        .otherwise(lines.BAD_HEADER)
    )
    rows = (
        files.withColumn("sheet", read_sheet_udf("content"))
        .withColumn("status", status)
        .select(
            *lines.FILE_COLUMNS,
            "status",
            F.posexplode_outer(sheet).alias("position", "fields"),
        )
        .select(
            *lines.FILE_COLUMNS,
            "status",
            (F.coalesce("position", F.lit(0)).cast("long") + 1).alias("line_no"),
            F.to_json(fields).alias("line"),
            # Sheets omit trailing empty cells, so shorter rows are valid.
            (F.size(fields) <= len(EXPORT_COLUMN_TYPES)).alias("has_all_cells"),
            *(
                F.get(fields, i).alias(name)
                for i, name in enumerate(EXPORT_COLUMN_TYPES)
            ),
        )
    )
    return lines.exports_from_lines(rows)


def _read_trades_sheet(content: bytes) -> list[list[str | None]] | None:
    try:
        with ZipFile(BytesIO(content)) as workbook:
            return [row for row in _iter_rows(workbook) if row]
    except _CORRUPT_WORKBOOK_ERRORS:
        return None


def _iter_elements(
    workbook: ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    for _, element in ElementTree.iterparse(
        workbook.open(f"xl/{part.removeprefix('/xl/')}")
    ):
        if element.tag.endswith("}" + tag):
            yield element
            element.clear()


def _iter_rows(workbook: ZipFile) -> Iterator[list[str | None]]:
    sheet_path, shared_strings, epoch = _read_workbook_metadata(workbook)
    for row in _iter_elements(workbook, sheet_path, "row"):
        cells, col_index = {}, -1
        for cell in row.iterfind("{*}c"):
            col_index = (
                _parse_column_index(cell.get("r")) if cell.get("r") else col_index + 1
            )
            if value := _format_cell_value(
                cell,
                shared_strings,
                epoch if col_index in _TIME_COLUMN_INDEXES else None,
            ):
                cells[col_index] = value
        yield [cells.get(i) for i in range(max(cells, default=-1) + 1)]


def _read_workbook_metadata(workbook: ZipFile) -> tuple[str, list[str], datetime]:
    """Return the trades sheet path, the shared strings table and the date epoch."""
    relationships = _iter_elements(workbook, "_rels/workbook.xml.rels", "Relationship")
    parts = {rel.get("Id"): rel.get("Target") for rel in relationships}
    sheet_paths = {
        sheet.get("name"): parts[rel_id]
        for sheet in _iter_elements(workbook, "workbook.xml", "sheet")
        for attribute, rel_id in sheet.items()
        if attribute.endswith("}id")
    }
    shared_strings = [
        _extract_text(item)
        for part in parts.values()
        if part.endswith("sharedStrings.xml")
        for item in _iter_elements(workbook, part, "si")
    ]
    properties = _iter_elements(workbook, "workbook.xml", "workbookPr")
    uses_1904_epoch = any(
        entry.get("date1904") in ("1", "true") for entry in properties
    )
    return (
        sheet_paths[TRADES_SHEET],
        shared_strings,
        _DAY_ZERO_1904 if uses_1904_epoch else _DAY_ZERO,
    )


def _parse_column_index(cell_ref: str) -> int:
    """Return the 0-based column index of a cell reference such as ``AB12``."""
    letters = reversed(cell_ref.rstrip("0123456789"))
    return (
        sum((ord(letter) - ord("A") + 1) * 26**i for i, letter in enumerate(letters))
        - 1
    )


def _extract_text(item: ElementTree.Element) -> str:
    return "".join(
        run.text or "" for run in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )


def _format_cell_value(
    cell: ElementTree.Element, shared_strings: list[str], epoch: datetime | None
) -> str:
    """Format a cell as broker text: numbers are plain, or day-first timestamps given an epoch."""
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext("{*}v")
    if not raw_value:
        return "".join(map(_extract_text, cell.iterfind("{*}is")))
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    if cell_type != "n":
        return raw_value
    if epoch:
        # Leave an out-of-range date as a number, so silver quarantines only that trade.
        with suppress(OverflowError):
            timestamp = epoch + timedelta(
                milliseconds=round(Decimal(raw_value) * 86_400_000)
            )
            return f"{timestamp:%d/%m/%Y %H:%M:%S}.{timestamp.microsecond // 1000:03d}"
    return f"{Decimal(raw_value):f}"
