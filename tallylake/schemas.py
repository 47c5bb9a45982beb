"""Schemas for broker exports, the bronze table and the other input tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
DATE = DateType()
# Timestamps are stored as UTC without a time zone, so the session time zone never shifts them.
TIME = TimestampNTZType()
PRICE = DecimalType(12, 5)
QUANTITY = DecimalType(10, 4)
FEE = DecimalType(10, 4)
PNL = DecimalType(12, 4)
BALANCE = DecimalType(14, 4)
PNL_SUM = DecimalType(22, 4)
BALANCE_SUM = DecimalType(24, 4)


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema from the given columns, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# The 21 export columns, in the order the broker writes them.
EXPORT_COLUMN_TYPES = {
    "order_id": TEXT,
    "symbol": TEXT,
    "opening_direction": TEXT,
    "closing_direction": TEXT,
    "opening_time_raw": TEXT,
    "closing_time_raw": TEXT,
    "entry_price": PRICE,
    "closing_price": PRICE,
    "closing_quantity": QUANTITY,
    "closing_volume": QUANTITY,
    "closing_volume_usd": BALANCE,
    "swap": FEE,
    "commission": FEE,
    "gross_pnl": PNL,
    "net_pnl": PNL,
    "balance": BALANCE,
    "pips": QUANTITY,
    "requested_quantity": QUANTITY,
    "channel": TEXT,
    "label": TEXT,
    "comment": TEXT,
}
NUMERIC_COLUMN_TYPES = {
    name: dtype for name, dtype in EXPORT_COLUMN_TYPES.items() if dtype != TEXT
}

BRONZE = build_schema(
    id=ID, account_id=ID, **EXPORT_COLUMN_TYPES, loaded_at=TIME, source_file=TEXT
)
EXPORT_FILES = build_schema(file_id=ID, account_id=ID, file_name=TEXT, arrived_at=TIME)
SHEET_ROWS = build_schema(
    row_id=ID, file_id=ID, sheet_name=TEXT, **dict.fromkeys(EXPORT_COLUMN_TYPES, TEXT)
)
CSV_ARCHIVE = build_schema(
    file_id=ID, account_id=ID, file_name=TEXT, arrived_at=TIME, content=TEXT
)
ACCOUNTS = build_schema(
    account_id=ID, desk_id=ID, opened_on=DATE, initial_deposit=BALANCE
)
ACCOUNT_GRANTS = build_schema(viewer_id=ID, account_id=ID, desk_id=ID)
REPORT_VIEWS = build_schema(
    view_id=ID,
    account_id=ID,
    date_from=DATE,
    date_to=DATE,
    symbols=ArrayType(TEXT),
    trade_types=ArrayType(TEXT),
    directions=ArrayType(TEXT),
)
