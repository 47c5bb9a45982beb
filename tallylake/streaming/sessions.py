"""Sessionize trades to help detect overtrading.

Spark's session windows need a watermark and would drop late trades. Here a late trade may extend
any stored session or bridge two of them, so new trades and stored sessions are merged as intervals.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tallylake.functions.totals import sum_or_zero
from tallylake.operators.merge import migrate_partition_layout, anti_join_on_key
from tallylake.plans.silver import filter_has_trade_date, silver_trades
from tallylake.sources.lakehouse import Lakehouse, Transaction
from tallylake.sources.scratch import materialize
from tallylake.sources.tables import SESSIONS
from tallylake.streaming.runner import StreamJob, StreamSizing, build_table_job

SESSION_GAP = timedelta(minutes=30)


def trading_sessions(
    lake: Lakehouse, sizing: StreamSizing = StreamSizing()
) -> StreamJob:
    """Maintain one row per account and session. A gap of over 30 minutes starts a new session."""
    bronze = lake.bronze.stream("sessions", sizing.max_batch_bytes)
    trades = filter_has_trade_date(silver_trades(bronze)).select(
        "account_id", "opening_time", "net_pnl"
    )
    return build_table_job(lake, "sessions", trades, _update_sessions)


def _update_sessions(change: Transaction, trades: DataFrame) -> None:
    intervals = materialize(_preaggregate_trades(trades), change.lake.spark)
    if not change.has(SESSIONS):
        change.replace(SESSIONS, _merge_sessions(intervals))
        return
    migrate_partition_layout(change, SESSIONS)
    if not (cutoff := intervals.agg(F.min("session_start") - SESSION_GAP).first()[0]):
        return
    partitions = {
        partition
        for partition in change.partitions_of(SESSIONS)
        if partition >= f"end_day={cutoff:%Y%m%d}"
    }
    adjacent = materialize(
        _find_adjacent_sessions(change.read(SESSIONS, partitions), intervals)
    )
    merged = materialize(_merge_sessions(adjacent.unionByName(intervals)))
    partitions = SESSIONS.partitions_of(adjacent.unionByName(merged))
    unchanged = anti_join_on_key(change.read(SESSIONS, partitions), adjacent, SESSIONS)
    change.replace_partitions(SESSIONS, unchanged.unionByName(merged), partitions)


def _find_adjacent_sessions(
    stored_sessions: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Return stored sessions within ``SESSION_GAP`` of their account's time range of new trades."""
    time_ranges = intervals.groupBy(F.col("account_id").alias("account")).agg(
        (F.min("session_start") - SESSION_GAP).alias("since"),
        (F.max("session_end") + SESSION_GAP).alias("until"),
    )
    join_condition = F.expr(
        "account_id = account AND session_end >= since AND session_start <= until"
    )
    return stored_sessions.join(time_ranges, join_condition, "left_semi")


def _preaggregate_trades(trades: DataFrame) -> DataFrame:
    """Aggregate trades into 30-minute tumbling windows, which are too short to span two sessions.

    This limits the downstream window function to 48 rows per account and day.
    """
    trade_intervals = trades.select(
        "account_id",
        F.col("opening_time").alias("session_start"),
        F.col("opening_time").alias("session_end"),
        F.lit(1).alias("total_trades"),
        F.when(F.col("net_pnl") < 0, 1).otherwise(0).alias("losing_trades"),
        "net_pnl",
    )
    tumbling_window = F.window("session_start", f"{SESSION_GAP.seconds} seconds")
    return _aggregate_sessions(
        trade_intervals.groupBy("account_id", tumbling_window)
    ).drop("window")


def _merge_sessions(intervals: DataFrame) -> DataFrame:
    """Merge each account's intervals that overlap or are at most ``SESSION_GAP`` apart."""
    account_window = Window.partitionBy("account_id").orderBy(
        "session_start", "session_end"
    )
    max_prior_end = F.max("session_end").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("session_start") - max_prior_end > SESSION_GAP
    sessionized = intervals.withColumn("starts_anew", is_new_session).withColumn(
        "session", F.count_if("starts_anew").over(account_window)
    )
    return _aggregate_sessions(sessionized.groupBy("account_id", "session")).drop(
        "session"
    )


def _aggregate_sessions(grouped_intervals: GroupedData) -> DataFrame:
    return grouped_intervals.agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("total_trades").alias("total_trades"),
        F.sum("losing_trades").alias("losing_trades"),
        sum_or_zero().alias("net_pnl"),
    )
