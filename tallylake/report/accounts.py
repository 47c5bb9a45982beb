"""Summary metrics per account."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions import totals
from tallylake.functions.ratios import zero_if_null, percent, ratio
from tallylake.schemas import PNL_SUM


def account_summary(silver: DataFrame, accounts: DataFrame) -> DataFrame:
    """Summarize balances, P&L, activity and average win and loss for every listed account."""
    account_metrics = silver.groupBy("account_id").agg(
        totals.at_last_close("balance").alias("end_balance"),
        totals.total_trades(),
        F.count_distinct("trade_date").alias("trading_days"),
        F.sum("net_pnl").alias("net_pnl"),
        ratio(totals.gross_profit(), totals.profitable_trade_count()).alias("avg_win"),
        totals.average_loss().alias("avg_loss"),
    )
    return accounts.join(account_metrics, "account_id", "left").select(
        "account_id",
        F.col("initial_deposit").alias("start_balance"),
        "end_balance",
        *(
            zero_if_null(name).alias(name)
            for name in ("total_trades", "trading_days", "net_pnl")
        ),
        percent(zero_if_null("net_pnl"), F.col("initial_deposit")).alias("net_pct"),
        "avg_win",
        "avg_loss",
        ratio(F.col("avg_win"), F.col("avg_loss")).alias("win_loss_ratio"),
    )


def compute_loss_contribution(trade_types: DataFrame) -> DataFrame:
    """Compute each trade type's share of an account's trades and P&L, and flag the largest loss."""
    account_window = Window.partitionBy("account_id")
    total_trades = F.col("total_trades")
    pnl = zero_if_null("total_pnl")
    account_pnl = F.sum(pnl).over(account_window)
    return trade_types.select(
        "account_id",
        "trade_type",
        total_trades,
        pnl.alias("total_pnl"),
        account_pnl.cast(PNL_SUM).alias("account_pnl"),
        percent(total_trades, F.sum(total_trades).over(account_window)).alias(
            "trade_share_pct"
        ),
        percent(pnl, account_pnl).alias("pnl_share_pct"),
        ((pnl < 0) & (pnl == F.min(pnl).over(account_window))).alias("is_worst"),
    )
