"""Build small synthetic input tables and write them in the data directory layout."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallylake.schemas import EXPORT_COLUMN_TYPES
from tallylake.sources.exports import Exports
from tallylake.sources.inputs import INPUT_SCHEMAS

VALID_CELLS = dict.fromkeys(EXPORT_COLUMN_TYPES) | {
    "symbol": "ABCUSD",
    "opening_direction": "Buy",
    "closing_direction": "Sell",
    "opening_time_raw": "02/03/2026 09:00:00.000",
    "closing_time_raw": "02/03/2026 09:30:00.000",
    "entry_price": "1.5",
    "closing_price": "1.6",
    "closing_volume_usd": "1000",
    "swap": "0",
    "commission": "0",
    "gross_pnl": "10",
    "net_pnl": "10",
    "balance": "1000",
    "requested_quantity": "1",
    "channel": "Web",
}
CSV_HEADER = ",".join(f"Column {i}" for i in range(len(EXPORT_COLUMN_TYPES)))


def format_broker_time(timestamp: datetime) -> str:
    return f"{timestamp:%d/%m/%Y %H:%M:%S}.{timestamp.microsecond // 1000:03d}"


def make_trade(trade_id: int, **overrides) -> dict:
    """Build a bronze trade row from valid defaults and the given column overrides."""
    metadata = {
        "account_id": 1,
        "loaded_at": datetime(2026, 3, 3),
        "source_file": "history.xlsx",
    }
    return (
        VALID_CELLS
        | metadata
        | {"id": trade_id, "order_id": f"T{trade_id}"}
        | overrides
    )


def make_export_file(file_id: int, **overrides) -> dict:
    metadata = {"file_name": f"export-{file_id}", "arrived_at": datetime(2027, 1, 4)}
    return {"file_id": file_id, "account_id": 1} | metadata | overrides


def make_sheet_row(
    row_id: int, file_id: int, order_id: str | None, **overrides
) -> dict:
    metadata = {"row_id": row_id, "file_id": file_id, "sheet_name": "Records"}
    return VALID_CELLS | metadata | {"order_id": order_id} | overrides


def make_csv_line(order_id: str | None, **overrides) -> str:
    """Build a CSV line without escaping; callers must quote values where needed."""
    return ",".join(
        value or ""
        for value in (VALID_CELLS | {"order_id": order_id} | overrides).values()
    )


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    schema = to_arrow_schema(INPUT_SCHEMAS[table_name])
    decimal_columns = [
        field.name for field in schema if pa.types.is_decimal(field.type)
    ]
    converted_rows = [
        row
        | {
            key: Decimal(str(row[key]))
            for key in decimal_columns
            if row.get(key) is not None
        }
        for row in rows
    ]
    return pa.Table.from_pylist(converted_rows, schema)


def make_input_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def bronze(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_input_df(spark, "bronze_trades", rows)


def exports(spark: SparkSession, files: list[dict], rows: list[dict]) -> Exports:
    return Exports(
        make_input_df(spark, "export_files", files),
        make_input_df(spark, "export_rows", rows),
    )


def write_input_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet; tables that are not provided are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
