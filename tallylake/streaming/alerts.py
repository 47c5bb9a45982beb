"""Drawdown alerts for accounts that fall 10 or 20 percent below their high-water mark.

Each level fires once per peak, on the first trade that reaches it. This uses a running maximum and
a per-peak minimum rather than a row-by-row state machine, so even a batch skewed toward one
account is distributed across the cluster. Between batches, a state table holds each account's peak
and its lowest balance since that peak.

Alerts depend on trade id order, but a size-limited file stream delivers files by age. Each
micro-batch therefore only sets an upper bound: all unprocessed bronze trades up to its highest id
are processed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.errors import DataCheckError
from tallylake.functions.ratios import percent
from tallylake.operators.merge import migrate_partition_layout, upsert
from tallylake.operators.running import running_max, with_running_aggregates
from tallylake.operators.skew import HotKeys
from tallylake.plans.silver import silver_trades
from tallylake.sources.lakehouse import Lakehouse, Transaction
from tallylake.sources.scratch import materialize
from tallylake.sources.tables import ACCOUNT_PEAKS, DRAWDOWN_ALERTS, Table
from tallylake.streaming.runner import StreamJob, StreamSizing, build_table_job

# Percentages below the peak at which an alert is raised.
ALERT_LEVELS = [10, 20]
# Progress metadata keys: the highest processed id, the last fully processed load, and the number
# of trades already processed but not yet delivered by the stream.
_THROUGH_ID = "alerts_through_id"
_THROUGH_LOAD = "alerts_through_load"
_AHEAD = "alerts_ahead"


def drawdown_alerts(
    lake: Lakehouse, sizing: StreamSizing = StreamSizing()
) -> StreamJob:
    """Append alerts as trades arrive. A load must not contain ids below those of earlier loads."""
    trade_ids = lake.bronze.stream("drawdown_alerts", sizing.max_batch_bytes).select(
        "id"
    )
    state_table = ACCOUNT_PEAKS.in_account_buckets(sizing.account_buckets)
    return build_table_job(
        lake, "drawdown_alerts", trade_ids, partial(_process_alert_batch, state_table)
    )


def _process_alert_batch(
    state_table: Table, change: Transaction, delivered: DataFrame
) -> None:
    unprocessed = _read_unprocessed_trades(change, delivered)
    balances = silver_trades(unprocessed).select(
        "id", "account_id", "order_id", "balance"
    )
    balance_events = trades = materialize(balances.dropna(subset="balance"))
    if change.has(state_table):
        migrate_partition_layout(change, state_table)
        prior_balances = _state_to_balance_rows(
            change.read(state_table, state_table.partitions_of(trades)), trades
        )
        balance_events = trades.unionByName(prior_balances, allowMissingColumns=True)
    peaks = materialize(_aggregate_by_peak(balance_events, HotKeys.of(trades)))
    change.append(DRAWDOWN_ALERTS, _build_new_alerts(peaks))
    change.merge_small_writes(DRAWDOWN_ALERTS)

    latest_peak = F.max(F.struct("peak_balance", "lowest_balance")).alias("latest")
    state = (
        peaks.groupBy("account_id").agg(latest_peak).select("account_id", "latest.*")
    )
    upsert(change, state_table, state)


def _read_unprocessed_trades(change: Transaction, delivered: DataFrame) -> DataFrame:
    """Return unprocessed bronze rows up to the batch's highest id and record the progress."""
    last_processed_id = change.note(_THROUGH_ID)
    read_ahead_count = change.note(_AHEAD, 0)
    trade_id = F.col("id")
    batch_size, seen_count, min_id, max_id = delivered.agg(
        F.count("*"),
        F.count_if(trade_id <= F.lit(last_processed_id)),
        F.min(trade_id),
        F.max(trade_id),
    ).first()
    if seen_count > read_ahead_count:
        raise DataCheckError(f"Trade {min_id} arrived after trade {last_processed_id}.")
    bronze = change.lake.bronze
    if seen_count == batch_size:
        change.set_note(_AHEAD, read_ahead_count - seen_count)
        return bronze.read_paths([])
    load_count = bronze.load_count()
    pending = bronze.read_after(change.note(_THROUGH_LOAD), last_processed_id)
    selected_count, remaining_count = pending.agg(
        F.count_if(trade_id <= max_id), F.count_if(trade_id > max_id)
    ).first()
    change.set_note(_THROUGH_ID, max_id)
    change.set_note(_AHEAD, read_ahead_count + selected_count - batch_size)
    if not remaining_count:
        change.set_note(_THROUGH_LOAD, load_count)
    return pending.filter(trade_id <= max_id)


def _state_to_balance_rows(stored_peaks: DataFrame, trades: DataFrame) -> DataFrame:
    """Expand each active account's state into two rows: its peak and its lowest balance since.

    These rows have no id and sort before all trades, so they are the first to reach any level
    that has already fired, which prevents duplicate alerts.

    Alerts depend on trade id order, but a size-limited file stream delivers files by age. Each
    micro-batch therefore only sets the highest id up to which stored trades are processed.
    """
    active_accounts = trades.select("account_id").distinct()
    active_state = stored_peaks.join(active_accounts, "account_id", "left_semi")
    return active_state.select(
        "account_id",
        F.explode(F.array("peak_balance", "lowest_balance")).alias("balance"),
    )


def _aggregate_by_peak(balance_events: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Compute the lowest balance and the first breach of each level per account and peak."""
    balance = F.col("balance")
    peak = F.col("peak_balance")

    def first_breach(level: int) -> Column:
        is_breached = (peak > 0) & (balance * 100 <= peak * (100 - level))
        event = F.struct("id", F.lit(level).alias("level"), "order_id", balance)
        return F.min(F.when(is_breached, event))

    order_by = ["id", balance.desc()]
    return (
        with_running_aggregates(
            balance_events, hot_keys, order_by, peak_balance=running_max(balance)
        )
        .groupBy("account_id", peak)
        .agg(
            F.min(balance).alias("lowest_balance"),
            F.array(*map(first_breach, ALERT_LEVELS)).alias("firsts"),
        )
    )


def _build_new_alerts(peaks: DataFrame) -> DataFrame:
    balance = F.col("balance")
    peak = F.col("peak_balance")
    return (
        peaks.select("account_id", peak, F.inline("firsts"))
        .filter(F.col("id").isNotNull())
        .select("id", "level", "account_id", "order_id", balance, peak)
        .withColumn("drawdown_pct", percent(balance - peak, peak))
    )
