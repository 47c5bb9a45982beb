"""Shared aggregate expressions over silver trades. All support map-side partial aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallylake.functions.classes import WIN
from tallylake.functions.ratios import zero_if_null, ratio
from tallylake.functions.times import time_sort_key
from tallylake.schemas import PNL_SUM


def total_trades() -> Column:
    """Count trades, aliased to the column name that all tables use."""
    return F.count("*").alias("total_trades")


def outcome_count(outcome: str) -> Column:
    """Count trades with the given outcome."""
    return F.count_if(F.col("trade_outcome") == outcome)


def win_rate() -> Column:
    """Return the unrounded fraction of trades that are wins."""
    return outcome_count(WIN) / F.count("*")


def sum_or_zero(amount: Column | str = "net_pnl") -> Column:
    """Sum the amount, returning 0 if there are no non-null values."""
    return zero_if_null(F.sum(amount)).cast(PNL_SUM)


def gross_profit() -> Column:
    """Sum the positive net P&L values."""
    return sum_or_zero(F.when(F.col("net_pnl") > 0, F.col("net_pnl")))


def gross_loss() -> Column:
    """Sum the negative net P&L values, preserving the sign."""
    return sum_or_zero(F.when(F.col("net_pnl") < 0, F.col("net_pnl")))


def profitable_trade_count() -> Column:
    """Count trades with positive net P&L, including both wins and breakevens."""
    return F.count_if(F.col("net_pnl") > 0)


def losing_trade_count() -> Column:
    """Count trades with negative net P&L."""
    return F.count_if(F.col("net_pnl") < 0)


def average_loss() -> Column:
    """Return the mean absolute P&L of losing trades (the risk unit R), or null if there are none."""
    return ratio(F.abs(gross_loss()), losing_trade_count())


def notional() -> Column:
    """Sum the gross notional value, without netting buys against sells."""
    return zero_if_null(F.sum(F.abs("closing_volume_usd")))


def at_last_close(column: str) -> Column:
    """Return ``column`` from the last closed trade with a balance, breaking ties by highest id."""
    sort_key = time_sort_key(F.col("closing_time"), F.col("id"))
    return F.max_by(column, F.when(F.col("balance").isNotNull(), sort_key))
