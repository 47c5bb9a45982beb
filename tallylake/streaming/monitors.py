"""Live metrics from streaming aggregations, with updated rows upserted into a table.

There is no watermark, since trades may arrive months late and must not be dropped. State still
stays small: one row per account, or per instrument and hour.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions import totals
from tallylake.operators.merge import upsert
from tallylake.plans.gold import compute_trade_statistics
from tallylake.plans.silver import silver_trades, filter_has_timestamps
from tallylake.sources.lakehouse import Lakehouse, Transaction
from tallylake.sources.tables import LIVE_KPIS, SYMBOL_HOURS, Table
from tallylake.streaming.runner import StreamJob, StreamSizing, build_table_job


def live_kpis(lake: Lakehouse, sizing: StreamSizing = StreamSizing()) -> StreamJob:
    """Maintain KPIs per account. A late-arriving trade never overwrites a newer balance."""
    latest_aggs = {
        f"latest_{name}": totals.at_last_close(name)
        for name in ("balance", "closing_time")
    }
    bronze = lake.bronze.stream(LIVE_KPIS.short_name, sizing.max_batch_bytes)
    account_stats = compute_trade_statistics(
        silver_trades(bronze), ["account_id"], **latest_aggs
    )
    ratio_cols = "win_rate_pct", "profit_factor", "expectancy_r"
    kpis = account_stats.select(
        "account_id", "total_trades", "net_pnl", *ratio_cols, *latest_aggs
    )
    return _build_upsert_job(
        lake, LIVE_KPIS.in_account_buckets(sizing.account_buckets), kpis
    )


def symbol_hours(lake: Lakehouse, sizing: StreamSizing = StreamSizing()) -> StreamJob:
    """Maintain firm-wide trading activity and P&L per instrument and closing hour."""
    bronze = lake.bronze.stream(SYMBOL_HOURS.short_name, sizing.max_batch_bytes)
    hourly_stats = (
        filter_has_timestamps(silver_trades(bronze))
        .groupBy(
            F.window("closing_time", "1 hour")["start"].alias("window_start"), "symbol"
        )
        .agg(
            totals.total_trades(),
            totals.losing_trade_count().alias("losing_trades"),
            totals.sum_or_zero().alias("net_pnl"),
            totals.notional().alias("notional"),
            F.min("net_pnl").alias("worst_pnl"),
        )
    )
    # Use few state stores: each commits on every batch, and state does not grow with trade volume.
    shuffle_settings = {"spark.sql.shuffle.partitions": str(sizing.symbol_state_stores)}
    return replace(
        _build_upsert_job(lake, SYMBOL_HOURS, hourly_stats), settings=shuffle_settings
    )


def _build_upsert_job(
    lake: Lakehouse, table: Table, aggregated_df: DataFrame
) -> StreamJob:
    def upsert_batch(change: Transaction, batch_df: DataFrame) -> None:
        upsert(change, table, batch_df)

    return build_table_job(
        lake, table.short_name, aggregated_df, upsert_batch, output_mode="update"
    )
