"""Select accounts with enough trade history for a statistical estimate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions import totals
from tallylake.operators.skew import HotKeys
from tallylake.plans.silver import filter_has_pnl
from tallylake.sources.scratch import materialize

MIN_TRADES = 30


def build_track_records(silver: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the eligible accounts and their trades.

    An account needs at least 30 trades with a P&L, including at least one loss. Both DataFrames
    include the account's ``total_trades``, ``account_pnl``, ``worst_loss`` and ``r_unit``.
    """
    trades = filter_has_pnl(silver).select("id", "account_id", "net_pnl")
    accounts = materialize(
        trades.groupBy("account_id")
        .agg(
            totals.total_trades(),
            F.sum("net_pnl").alias("account_pnl"),
            F.min("net_pnl").alias("worst_loss"),
            totals.average_loss().alias("r_unit"),
        )
        .filter((F.col("total_trades") >= MIN_TRADES) & (F.col("worst_loss") < 0))
    )
    return accounts, HotKeys.from_sizes(accounts, "total_trades").join(trades, accounts)
