"""Tests for reading real CSV files and workbooks from a drop folder. Corrupt files are synthetic."""

import re
from pathlib import Path
from string import ascii_uppercase
from xml.sax.saxutils import escape
from zipfile import ZipFile

import pytest
from pyspark.sql import functions as F

from tallylake.jobs.load import load_exports
from tallylake.jobs.queries import csv_export_check, csv_line_rejects, read_csv_exports
from tallylake.session import session_settings
from tallylake.sources import tables
from tallylake.sources.csv_files import read_csv_files
from tallylake.sources.exports import exports_from_table
from tallylake.sources.workbooks import read_workbooks, workbook_exports
from tests.support.builders import CSV_HEADER, VALID_CELLS
from tests.support.compare import assert_tables_equal, run_reference_sql, values
from tests.support.odd_data import generate_edge_case_tables

HEADER = CSV_HEADER.split(",")
OOXML_NAMESPACE_BASE = "http://schemas.openxmlformats.org"


def write_workbook(
    path: Path, sheets: dict[str, list[list]], from_1904: bool = False
) -> None:
    """Write an XLSX file with headers inline, other text as shared strings and the rest as numbers."""
    shared_strings = []

    def render_cell(address: str, value) -> str:
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        if value in HEADER:
            return f'<c r="{address}" t="inlineStr"><is><t>{value}</t></is></c>'
        shared_strings.append(f"<si><t>{escape(value)}</t></si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_number: int, cells: list) -> str:
        column_values = zip(ascii_uppercase, cells, strict=False)
        return "".join(
            render_cell(f"{col}{row_number}", value)
            for col, value in column_values
            if value is not None
        )

    main_xmlns = f'xmlns="{OOXML_NAMESPACE_BASE}/spreadsheetml/2006/main"'
    sheet_entries = ""
    relationships = '<Relationship Id="s" Target="sharedStrings.xml"/>'
    path.parent.mkdir(parents=True, exist_ok=True)
    with ZipFile(path, "w") as archive:
        for index, (name, rows) in enumerate(sheets.items()):
            rows_xml = "".join(
                f"<row>{render_row(*numbered_row)}</row>"
                for numbered_row in enumerate(rows, 1)
            )
            sheet_xml = (
                f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>"
            )
            archive.writestr(f"xl/worksheets/{index}.xml", sheet_xml)
            sheet_entries += f'<sheet name="{name}" r:id="r{index}"/>'
            relationships += (
                f'<Relationship Id="r{index}" Target="worksheets/{index}.xml"/>'
            )
        namespaces = f'{main_xmlns} xmlns:r="{OOXML_NAMESPACE_BASE}/officeDocument/2006/relationships"'
        workbook_body = (
            f'<workbookPr date1904="{from_1904:d}"/><sheets>{sheet_entries}</sheets>'
        )
        archive.writestr(
            "xl/workbook.xml", f"<workbook {namespaces}>{workbook_body}</workbook>"
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="{OOXML_NAMESPACE_BASE}/package/2006/relationships">{relationships}</Relationships>',
        )
        archive.writestr(
            "xl/sharedStrings.xml", f"<sst {main_xmlns}>{''.join(shared_strings)}</sst>"
        )


def make_row_cells(order_id: str, **overrides) -> list:
    return list((VALID_CELLS | {"order_id": order_id} | overrides).values())


def test_workbooks_load_trades_sheet_by_column_position(spark, lake, tmp_path):
    account_dir = tmp_path / "drop" / "account_id=7"
    records = [
        HEADER,
        make_row_cells("text", comment="two\nlines & <more>"),
        [],
        make_row_cells(
            "typed", opening_time_raw=46093.62559027778, swap=-2.82, pips=5e-05
        ),
        make_row_cells("junk", swap="n/a"),
        make_row_cells("undated", opening_time_raw=20260312),
        [*make_row_cells("wide"), "extra"],
    ]
    write_workbook(
        account_dir / "good.xlsx",
        {"Positions": [HEADER, make_row_cells("open")], "Records": records},
    )
    records_1904 = [HEADER, make_row_cells("shifted", opening_time_raw=44631.5)]
    write_workbook(account_dir / "1904.xlsx", {"Records": records_1904}, from_1904=True)
    write_workbook(account_dir / "narrow.xlsx", {"Records": [HEADER[:17]]})
    write_workbook(account_dir / "empty.xlsx", {"Records": []})
    write_workbook(account_dir / "other.xlsx", {"Positions": [HEADER]})
    valid_bytes = (account_dir / "good.xlsx").read_bytes()
    (account_dir / "damaged.xlsx").write_bytes(valid_bytes[:300])
    (account_dir / "method.xlsx").write_bytes(
        re.sub(b"(?s)(PK\1\2.{6})\0", b"\\1c", valid_bytes)
    )

    load_exports(
        lake, workbook_exports(read_workbooks(spark.read, str(account_dir.parent)))
    )

    loaded_df = lake.bronze.read().selectExpr(
        "account_id",
        "order_id",
        "opening_time_raw",
        "string(swap)",
        "string(pips)",
        "comment",
    )
    assert values(loaded_df, *loaded_df.columns) == [
        (7, "shifted", "12/03/2026 12:00:00.000", "0.0000", None, None),
        (7, "text", "02/03/2026 09:00:00.000", "0.0000", None, "two\nlines & <more>"),
        (7, "typed", "12/03/2026 15:00:51.000", "-2.8200", "0.0001", None),
        (7, "undated", "20260312", "0.0000", None, None),
    ]
    assert values(
        lake.snapshot().read(tables.QUARANTINED_LINES), "file_name", "reason"
    ) == [
        ("damaged.xlsx", "unreadable"),
        ("empty.xlsx", "empty"),
        ("good.xlsx", "malformed"),
        ("good.xlsx", "unfit_number"),
        ("method.xlsx", "unreadable"),
        ("narrow.xlsx", "bad_header"),
        ("other.xlsx", "unreadable"),
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_typed_table_loads_by_column_position(spark, lake):
    typed_exprs = {
        "order_id": "17",
        "opening_time_raw": "TIMESTAMP_NTZ '2026-03-08 02:30:00.250999'",
        "closing_time_raw": "TIMESTAMP '2026-03-08 12:00:00+02:00'",
        "closing_volume_usd": "1.5e7",
        "swap": "0.00005",
    }
    source_df = spark.range(1).selectExpr(
        *(typed_exprs.get(name, "double(NULL)") for name in VALID_CELLS)
    )
    load_exports(
        lake, exports_from_table(source_df, account_id=3, name="typed.parquet")
    )
    actual = (
        lake.bronze.read()
        .select(F.concat_ws("|", "account_id", *VALID_CELLS))
        .first()[0]
    )
    assert (
        actual
        == "3|17|08/03/2026 02:30:00.250|08/03/2026 10:00:00|15000000.0000|0.0001"
    )
    with pytest.raises(ValueError, match="1 columns, not 21"):
        exports_from_table(spark.range(1), account_id=3, name="narrow")


def test_drop_folder_results_match_archived_csv_exports(spark, odd_dir, tmp_path):
    for file in generate_edge_case_tables()["csv_exports"]:
        account_dir = tmp_path / "csv_exports" / f"account_id={file['account_id']}"
        account_dir.mkdir(parents=True, exist_ok=True)
        content = file["content"] or "\N{BYTE ORDER MARK}"
        (account_dir / f"{file['file_name']}.csv").write_bytes(content.encode())
    file_identifier_columns = ["file_id", "source_file", "file_name"]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        for query in (read_csv_exports, csv_export_check, csv_line_rejects):
            actual_df = query(spark, str(tmp_path)).drop(*file_identifier_columns)
            assert_tables_equal(
                actual_df,
                run_reference_sql(query.__name__, odd_dir).select(actual_df.columns),
            )


@pytest.mark.parametrize(
    "typed, text",
    [
        ("CAST(12345 AS DECIMAL(20, 0))", "12345"),
        ("CAST(9007199254740993 AS DECIMAL(38, 10))", "9007199254740993"),
        ("CAST(0 AS DECIMAL(38, 10))", "0"),
        ("6.1e8", "610000000"),
        ("float(-0.1)", "-0.1"),
    ],
)
def test_numeric_order_id_converts_to_plain_string(spark, typed, text):
    source_df = spark.range(1).selectExpr(*[typed] * len(VALID_CELLS))
    assert values(
        exports_from_table(source_df, account_id=3, name="typed").rows, "order_id"
    ) == [text]


def test_file_outside_account_partition_raises(spark, tmp_path):
    (tmp_path / "stray.csv").write_text(CSV_HEADER)
    with pytest.raises(Exception, match="stray.csv is not in a folder account_id="):
        read_csv_files(spark.read, str(tmp_path)).collect()
