"""Trader behaviour analytics: session timing, outcome streaks and trading after a loss."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions import totals
from tallylake.functions.classes import BREAKEVEN, SCALP, WIN
from tallylake.functions.ratios import ratio
from tallylake.operators.running import (
    row_number,
    running_max,
    running_sum,
    with_running_aggregates,
)
from tallylake.operators.skew import HotKeys
from tallylake.plans.silver import filter_has_trade_date, filter_has_timestamps
from tallylake.schemas import PNL_SUM

QUICK_REENTRY_THRESHOLD = timedelta(minutes=15)
NO_PREVIOUS_OUTCOME = "None"


def session_timing(silver: DataFrame) -> DataFrame:
    """Aggregate trades by account and UTC opening hour, ranking hours by ascending net P&L."""
    account_window = Window.partitionBy("account_id")
    net_pnl = F.col("net_pnl")
    return (
        filter_has_trade_date(silver)
        .groupBy("account_id", F.hour("opening_time").alias("opening_hour"))
        .agg(
            totals.total_trades(),
            F.count_if(F.col("trade_type") == SCALP).alias("scalps"),
            totals.win_rate().alias("win_rate"),
            totals.sum_or_zero().alias("net_pnl"),
        )
        .withColumn(
            "hour_rank",
            F.row_number().over(account_window.orderBy(net_pnl, "opening_hour")),
        )
        .withColumn(
            "pnl_without_hour",
            (F.sum(net_pnl).over(account_window) - net_pnl).cast(PNL_SUM),
        )
    )


def compute_outcome_streaks(silver: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Compute the streak count, longest streak and current streak per account and outcome."""
    order_by = ["closing_time", "id"]
    outcome = F.col("trade_outcome")
    running_counts = with_running_aggregates(
        filter_has_timestamps(silver).select(
            "account_id", *order_by, outcome, "net_pnl"
        ),
        hot_keys,
        order_by,
        place=row_number(),
        wins=running_sum((outcome == WIN).cast("int")),
        breakevens=running_sum((outcome == BREAKEVEN).cast("int")),
    )
    # Gaps and islands: the count of earlier trades with a different outcome identifies a streak.
    row_num = F.col("place")
    wins = F.col("wins")
    breakevens = F.col("breakevens")
    streak_id = (
        F.when(outcome == WIN, row_num - wins)
        .when(outcome == BREAKEVEN, row_num - breakevens)
        .otherwise(wins + breakevens)
    )
    streaks = running_counts.groupBy(
        "account_id", outcome, streak_id.alias("streak")
    ).agg(
        F.count("*").alias("length"),
        F.min_by("id", row_num).alias("first_id"),
        totals.sum_or_zero().alias("pnl"),
        F.max(row_num).alias("end"),
    )
    longest = F.max(
        F.struct("length", (-F.col("end")).alias("earliness"), "first_id", "pnl")
    )
    is_current = F.col("end") == F.max("end").over(Window.partitionBy("account_id"))
    return (
        streaks.groupBy("account_id", outcome)
        .agg(
            F.count("*").alias("streak_count"),
            longest["length"].alias("longest_streak"),
            longest["first_id"].alias("longest_first_id"),
            longest["pnl"].alias("longest_pnl"),
            F.max_by("length", "end").alias("last_length"),
            F.max("end").alias("end"),
        )
        .withColumn(
            "current_streak", F.when(is_current, F.col("last_length")).otherwise(0)
        )
        .drop("last_length", "end")
    )


def after_loss_behaviour(silver: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Aggregate P&L and relative position size by previous trade outcome and re-entry speed.

    The previous trade is the last one closed before the current one opened. This as-of lookup is a
    single pass over open and close events in time order, with opens first on ties.
    """
    size = F.col("closing_volume_usd")
    is_closing = F.col("is_closing")
    event_pair = F.array(
        _build_trade_event("opening_time", is_closing=False),
        _build_trade_event("closing_time", is_closing=True),
    )
    has_valid_times = F.col("closing_time") >= F.col("opening_time")
    events = silver.select(
        "account_id",
        "id",
        "trade_outcome",
        "net_pnl",
        size,
        F.inline(F.when(has_valid_times, event_pair)),
    )
    last_closed = running_max(
        F.when(is_closing, F.struct("time", "id", "trade_outcome", size))
    )
    with_previous = with_running_aggregates(
        events, hot_keys, ["time", is_closing, "id"], previous=last_closed
    )

    previous_outcome = F.coalesce("previous.trade_outcome", F.lit(NO_PREVIOUS_OUTCOME))
    is_quick = (
        F.col("time") - F.col("previous.time") <= QUICK_REENTRY_THRESHOLD
    ).eqNullSafe(True)
    previous_size = F.col("previous.closing_volume_usd")
    size_ratio = F.when((size > 0) & (previous_size > 0), ratio(size, previous_size))
    return (
        with_previous.filter(~is_closing)
        .groupBy(
            "account_id",
            previous_outcome.alias("previous_outcome"),
            is_quick.alias("is_quick"),
        )
        .agg(
            totals.total_trades(),
            totals.outcome_count(WIN).alias("wins"),
            totals.sum_or_zero().alias("net_pnl"),
            F.avg(size_ratio).alias("avg_size_ratio"),
        )
    )


def _build_trade_event(time_col: str, is_closing: bool) -> Column:
    return F.struct(
        F.col(time_col).alias("time"), F.lit(is_closing).alias("is_closing")
    )
