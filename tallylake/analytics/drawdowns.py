"""Analyses beyond the gold equity curve: closing-time and desk curves, episodes and what-ifs."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tallylake.functions import totals
from tallylake.functions.classes import TRADE_TYPES
from tallylake.functions.ratios import zero_if_null, percent, ratio
from tallylake.operators.running import running_max, with_running_aggregates
from tallylake.operators.skew import HotKeys
from tallylake.plans.gold import ACCOUNT_DAY_KEY, date_ordered_window, days_so_far
from tallylake.plans.silver import filter_has_trade_date, filter_has_timestamps
from tallylake.schemas import BALANCE_SUM, PNL_SUM

NO_EXCLUDED_TYPE = "None"


def closing_equity_curve(silver: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Compute each account's end-of-day balance and worst intraday drawdown by closing date."""
    order_by = ["closing_time", "id"]
    trades = filter_has_timestamps(silver).filter(F.col("balance").isNotNull())
    trades = trades.select("account_id", *order_by, "net_pnl", "balance")
    peak = F.col("peak")
    drawdown = F.col("balance") - peak
    return (
        with_running_aggregates(trades, hot_keys, order_by, peak=running_max("balance"))
        .groupBy("account_id", F.col("closing_time").cast("date").alias("close_date"))
        .agg(
            totals.total_trades(),
            totals.sum_or_zero().alias("realized_pnl"),
            totals.at_last_close("balance").alias("close_balance"),
            F.max(peak).alias("peak_balance"),
            F.min("balance").alias("low_balance"),
            F.min(drawdown).alias("worst_drawdown_abs"),
            F.min(F.when(peak > 0, percent(drawdown, peak))).alias(
                "worst_drawdown_pct"
            ),
        )
    )


def drawdown_episodes(daily: DataFrame) -> DataFrame:
    """Return each period below an account's peak balance, with its trough and any recovery date."""
    running_window = days_so_far("account_id")
    date = F.col("trade_date")
    balance = F.col("eod_balance")
    peak = F.col("peak_balance")
    with_peaks = (
        filter_has_trade_date(daily)
        .filter(balance.isNotNull())
        .withColumn("peak_balance", F.max(balance).over(running_window))
        .withColumn(
            "peak_date", F.max(F.when(balance == peak, date)).over(running_window)
        )
        .withColumn("next_date", F.lead(date).over(date_ordered_window("account_id")))
    )
    depth = F.min(balance) - peak
    recovery_date = F.max_by("next_date", date)
    return (
        with_peaks.filter(balance < peak)
        .groupBy("account_id", "peak_date", "peak_balance")
        .agg(
            F.min_by(date, F.struct(balance, date)).alias("trough_date"),
            depth.alias("depth_abs"),
            F.when(peak > 0, percent(depth, peak)).alias("depth_pct"),
            recovery_date.alias("recovery_date"),
            F.count("*").alias("days_under"),
            F.datediff(F.coalesce(recovery_date, F.max(date)), "peak_date").alias(
                "calendar_days"
            ),
        )
    )


def _drawdown_from_zero(cumulative_col: str, running_window: WindowSpec) -> Column:
    """Return the drawdown from the running peak of a cumulative series that starts at 0."""
    peak = F.greatest(F.max(cumulative_col).over(running_window), F.lit(0))
    return (F.col(cumulative_col) - peak).cast(PNL_SUM)


def compute_desk_equity_curve(daily: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute an equity curve per desk, grouping unlisted or unassigned accounts under a null desk.

    A desk's balance is the running sum of its accounts' balance changes, so inactive accounts are
    carried forward without a row for every account and day.
    """
    filled_balance = zero_if_null(
        F.last("eod_balance", ignorenulls=True).over(days_so_far("account_id"))
    )
    balance_change = F.col("balance") - zero_if_null(
        F.lag("balance").over(date_ordered_window("account_id"))
    )
    desk_daily = (
        filter_has_trade_date(daily)
        .withColumn("balance", filled_balance)
        .withColumn("change", balance_change)
        .join(accounts.select("account_id", "desk_id"), "account_id", "left")
        .groupBy("desk_id", "trade_date")
        .agg(
            F.count("*").alias("active_accounts"),
            totals.sum_or_zero("daily_pnl").alias("daily_pnl"),
            F.sum("change").alias("change"),
        )
    )
    running_window = days_so_far("desk_id")
    return (
        desk_daily.withColumn(
            "cumulative_pnl", F.sum("daily_pnl").over(running_window).cast(PNL_SUM)
        )
        .withColumn(
            "drawdown_abs", _drawdown_from_zero("cumulative_pnl", running_window)
        )
        .withColumn(
            "total_balance", F.sum("change").over(running_window).cast(BALANCE_SUM)
        )
        .drop("change")
    )


def metrics_without_type(silver: DataFrame) -> DataFrame:
    """Compute net P&L and max drawdown per account excluding each trade type, plus a baseline."""
    scenario_keys = ["account_id", "skipped_type"]
    running_window = days_so_far(*scenario_keys)
    is_included = F.col("trade_type") != F.col("skipped_type")
    scenario_daily = (
        filter_has_trade_date(silver)
        .groupBy(*ACCOUNT_DAY_KEY, "trade_type")
        .agg(totals.total_trades(), F.sum("net_pnl").alias("net_pnl"))
        # Repartition first so that the scenarios are exploded after the last shuffle.
        .repartition("account_id")
        .withColumn("skipped_type", F.explode(F.lit([*TRADE_TYPES, NO_EXCLUDED_TYPE])))
        .groupBy(*scenario_keys, "trade_date")
        .agg(
            F.sum(F.when(is_included, F.col("total_trades")).otherwise(0)).alias(
                "total_trades"
            ),
            totals.sum_or_zero(F.when(is_included, F.col("net_pnl"))).alias("net_pnl"),
        )
    )
    return (
        scenario_daily.withColumn("curve", F.sum("net_pnl").over(running_window))
        .withColumn("drawdown", _drawdown_from_zero("curve", running_window))
        .groupBy(scenario_keys)
        .agg(
            F.sum("total_trades").alias("total_trades"),
            totals.sum_or_zero().alias("net_pnl"),
            F.min("drawdown").alias("max_drawdown_abs"),
        )
        .withColumn(
            "recovery_factor", ratio(F.col("net_pnl"), F.abs("max_drawdown_abs"))
        )
    )
