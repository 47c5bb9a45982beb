"""Silver layer: one typed, classified row per bronze trade without malformed timestamps."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.classes import holding_time, trade_outcome, trade_type
from tallylake.functions.dates import trade_date_fields
from tallylake.functions.times import (
    date_of,
    is_malformed_timestamp,
    parse_time,
    rounded_hours,
)

# The columns of silver.trades, in the order that the report expects.
SILVER_COLUMNS = """
    id account_id order_id symbol direction closing_direction opening_time closing_time
    entry_price closing_price closing_quantity closing_volume closing_volume_usd
    swap commission gross_pnl net_pnl balance pips channel
    trade_date trade_year trade_month month_name day_of_week_num day_of_week_name
    iso_week trade_quarter trade_duration_hours trade_type trade_outcome
    price_move price_delta loaded_at source_file
""".split()


@cache
def has_unreadable_time() -> Column:
    """Flag bronze rows to quarantine for a malformed timestamp. Missing timestamps are allowed."""
    return is_malformed_timestamp(F.col("opening_time_raw")) | is_malformed_timestamp(
        F.col("closing_time_raw")
    )


@cache
def _derived_columns() -> tuple[dict[str, Column], ...]:
    """Return the derived columns in three stages, each depending on the previous one.

    Cached because nearly every query plan starts with them.
    """
    price_delta = F.col("closing_price") - F.col("entry_price")
    parsed_cols = {
        "opening_time": parse_time(F.col("opening_time_raw")),
        "closing_time": parse_time(F.col("closing_time_raw")),
        "direction": F.trim("opening_direction"),
        "closing_direction": F.trim("closing_direction"),
        "trade_outcome": trade_outcome(F.col("net_pnl"), F.col("balance")),
        "price_delta": price_delta,
        "price_move": F.abs(price_delta),
    }
    time_cols = {"trade_date": date_of(F.col("opening_time")), "held": holding_time()}
    classification_cols = {
        "trade_duration_hours": rounded_hours(F.col("held")),
        "trade_type": trade_type(F.col("held")),
        **trade_date_fields(F.col("trade_date")),
    }
    return parsed_cols, time_cols, classification_cols


def parse_valid_trades(bronze: DataFrame) -> DataFrame:
    """Drop bronze rows with malformed timestamps and add the silver columns. Supports streaming."""
    trades = bronze.filter(~has_unreadable_time())
    for columns in _derived_columns():
        trades = trades.withColumns(columns)
    return trades


def silver_trades(bronze: DataFrame) -> DataFrame:
    """Build the silver table without a shuffle. Trades are not deduplicated."""
    return parse_valid_trades(bronze).select(SILVER_COLUMNS)


def find_invalid_trades(bronze: DataFrame) -> DataFrame:
    """Return rows excluded from silver, with their source file and which timestamp is malformed."""
    malformed_field = (
        F.when(~is_malformed_timestamp(F.col("closing_time_raw")), "opening")
        .when(~is_malformed_timestamp(F.col("opening_time_raw")), "closing")
        .otherwise("both")
    )
    return bronze.filter(has_unreadable_time()).select(
        "id",
        "account_id",
        "order_id",
        "opening_time_raw",
        "closing_time_raw",
        "net_pnl",
        "source_file",
        malformed_field.alias("bad_time"),
    )


def filter_has_trade_date(df: DataFrame) -> DataFrame:
    """Return the trades or daily rows with a non-null trade date."""
    return df.filter(F.col("trade_date").isNotNull())


def filter_has_timestamps(silver: DataFrame) -> DataFrame:
    """Return the trades that have both an opening and a closing time."""
    return silver.filter(
        F.col("opening_time").isNotNull() & F.col("closing_time").isNotNull()
    )


def filter_has_pnl(silver: DataFrame) -> DataFrame:
    """Return the trades with a non-null net P&L."""
    return silver.filter(F.col("net_pnl").isNotNull())
