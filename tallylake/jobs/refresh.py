"""Full refresh: load the pending exports, then rebuild silver and gold from all of bronze.

The load is committed separately first. Silver and gold are then published atomically, so readers
see either the old or the new version of all five tables, and an interrupted run can be retried.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.jobs.load import LoadResult, load_exports
from tallylake.operators.checks import require_unique
from tallylake.plans import gold
from tallylake.plans.silver import silver_trades, find_invalid_trades
from tallylake.session import limit_scan_partition_size, run_concurrently
from tallylake.sources import tables
from tallylake.sources.bronze import get_max_id
from tallylake.sources.exports import Exports
from tallylake.sources.lakehouse import Lakehouse, Transaction
from tallylake.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

# Metadata keys for each layer's high-water mark: the highest bronze id it has processed.
SILVER_THROUGH = "silver_through_id"
GOLD_THROUGH = "gold_through_id"
GOLD_THROUGH_LOAD = "gold_through_load"
SILVER_REBUILT = "silver is rebuilt"
PUBLISHED = "silver and gold are published"
# Each task sorts its own partition of silver. This many rows take about 100 MB, avoiding a spill.
SILVER_ROWS_PER_TASK = 250_000


def refresh(
    lake: Lakehouse, exports: Exports, on_step: Callable[[str], None] = log.info
) -> DataFrame:
    """Run the refresh and return its post-load report. ``on_step`` is called after each step."""
    load_result = load_exports(lake, exports)
    rebuild(lake, on_step)
    return build_post_load_report(lake, load_result)


@scratch_scope()
def rebuild(lake: Lakehouse, on_step: Callable[[str], None] = log.info) -> None:
    """Atomically overwrite silver, its quarantine table and the four gold tables."""
    with lake.transaction() as txn:
        bronze = lake.bronze
        load_count = bronze.load_count()
        silver = rebuild_silver(txn, bronze.read(through_load=load_count))
        on_step(SILVER_REBUILT)
        _rebuild_gold(txn, silver)
        txn.set_note(GOLD_THROUGH, txn.note(SILVER_THROUGH))
        txn.set_note(GOLD_THROUGH_LOAD, load_count)
    on_step(PUBLISHED)


def _rebuild_gold(txn: Transaction, silver: DataFrame) -> None:
    """Overwrite the four gold tables using two column-pruned scans of the stored silver table.

    Most accounts have only a few trades a day, so pre-aggregating by day would barely reduce the
    row count, and the result would have to be materialized and reshuffled for every table.
    """

    def rebuild_daily_and_equity() -> None:
        rebuild_daily(txn, silver)
        rebuild_equity(txn)

    def rebuild_subtotals_and_trade_types() -> DataFrame:
        subtotals = materialize(gold.subtotals(silver, by_day=False))
        rebuild_trade_types(txn, subtotals)
        return subtotals

    _, subtotals = run_concurrently(
        txn.lake.spark, rebuild_daily_and_equity, rebuild_subtotals_and_trade_types
    )
    rebuild_metrics(txn, subtotals)


def rebuild_silver(txn: Transaction, bronze: DataFrame) -> DataFrame:
    """Overwrite silver and its quarantine table. Fails on null or duplicate ids."""
    with limit_scan_partition_size(bronze, SILVER_ROWS_PER_TASK):
        silver, max_id, _ = run_concurrently(
            txn.lake.spark,
            lambda: txn.replace(tables.SILVER, silver_trades(bronze)),
            lambda: get_max_id(bronze),
            lambda: rebuild_quarantine(txn, bronze),
        )
    require_unique(silver, tables.SILVER.key, tables.SILVER.name)
    txn.set_note(SILVER_THROUGH, max_id)
    return silver


def rebuild_quarantine(txn: Transaction, bronze: DataFrame) -> DataFrame:
    """Overwrite the quarantine table of trades with unparseable timestamps."""
    return txn.replace(tables.QUARANTINED_TRADES, find_invalid_trades(bronze))


def rebuild_daily(txn: Transaction, silver: DataFrame) -> DataFrame:
    """Overwrite the daily P&L table."""
    return txn.replace(tables.DAILY_PNL, gold.daily_pnl(silver))


def rebuild_equity(txn: Transaction) -> DataFrame:
    """Rebuild the equity curves from the stored daily P&L table."""
    return txn.replace(
        tables.EQUITY_CURVE, gold.equity_curve(txn.read(tables.DAILY_PNL))
    )


def rebuild_trade_types(txn: Transaction, silver: DataFrame) -> DataFrame:
    """Overwrite the table of P&L by trade type (holding-time class)."""
    return txn.replace(tables.TRADE_TYPE_PNL, gold.trade_type_pnl(silver))


def rebuild_metrics(txn: Transaction, silver: DataFrame) -> DataFrame:
    """Rebuild the performance metrics from the trades and the stored daily and equity tables."""
    daily = txn.read(tables.DAILY_PNL)
    equity = txn.read(tables.EQUITY_CURVE)
    metrics = gold.performance_metrics(silver, daily, equity)
    return txn.replace(tables.PERFORMANCE_METRICS, metrics)


def rebuild_days_and_metrics(txn: Transaction, silver: DataFrame) -> DataFrame:
    """Rebuild the daily, equity and metrics tables in dependency order and return the metrics."""
    rebuild_daily(txn, silver)
    rebuild_equity(txn)
    return rebuild_metrics(txn, silver)


def build_post_load_report(lake: Lakehouse, load_result: LoadResult) -> DataFrame:
    """Report each account's row counts by layer, net P&L and max drawdown from committed data."""
    snapshot = lake.snapshot()
    is_new = F.col("id") > load_result.after_id
    report = (
        lake.bronze.read()
        .groupBy("account_id")
        .agg(
            F.count_if(~is_new).alias("bronze_before"),
            F.count_if(is_new).alias("trades_loaded"),
            F.count("*").alias("bronze_total"),
        )
    )
    for name, table in {
        "silver_total": tables.SILVER,
        "daily_rows": tables.DAILY_PNL,
    }.items():
        row_counts = (
            snapshot.read(table).groupBy("account_id").agg(F.count("*").alias(name))
        )
        report = report.join(row_counts, "account_id", "left").fillna(0, name)
    metrics = snapshot.read(tables.PERFORMANCE_METRICS)
    return report.join(
        metrics.select("account_id", "net_pnl", "max_drawdown_abs"),
        "account_id",
        "left",
    )
