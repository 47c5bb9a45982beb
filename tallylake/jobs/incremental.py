"""Incrementally update silver and gold from newly loaded trades, without a full rebuild.

Every step is idempotent: it recomputes and replaces rows by key instead of accumulating into them.
Only accounts with new trades are recomputed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.dates import month_start
from tallylake.jobs import refresh
from tallylake.jobs.load import LoadResult, load_exports
from tallylake.jobs.refresh import GOLD_THROUGH, GOLD_THROUGH_LOAD, SILVER_THROUGH
from tallylake.operators.joins import join_null_safe, apply_bloom_filter
from tallylake.operators.merge import insert_missing, upsert
from tallylake.plans import gold
from tallylake.plans.gold import ACCOUNT_DAY_KEY
from tallylake.plans.silver import silver_trades, find_invalid_trades
from tallylake.schemas import PNL_SUM
from tallylake.session import run_concurrently
from tallylake.sources import tables
from tallylake.sources.bronze import get_max_id
from tallylake.sources.exports import Exports
from tallylake.sources.lakehouse import Lakehouse, Transaction
from tallylake.sources.scratch import materialize, scratch_scope

_REPORT_COLUMNS = """
    account_id trades_added days_touched silver_rows daily_rows equity_rows type_rows
    daily_pnl_sum type_pnl_sum drawdown_sum cumulative_sum
""".split()


def refresh_incrementally(lake: Lakehouse, exports: Exports) -> DataFrame:
    """Load the exports, update silver and gold, and return the post-load report."""
    load_result = load_exports(lake, exports)
    catch_up(lake)
    return refresh.build_post_load_report(lake, load_result)


@scratch_scope()
def catch_up(lake: Lakehouse) -> None:
    """Process the bronze rows added since the last run. The result matches a full rebuild."""
    if lake.snapshot().note(GOLD_THROUGH) is None:
        refresh.rebuild(lake)
        return
    with lake.transaction() as change:
        bronze = lake.bronze
        load_count = bronze.load_count()
        unprocessed = bronze.read_after(
            change.note(GOLD_THROUGH_LOAD), change.note(GOLD_THROUGH)
        )
        if unprocessed.isEmpty():
            lake.update_catalog()
            return
        affected_days, _ = run_concurrently(
            lake.spark,
            lambda: materialize(
                silver_trades(unprocessed).select(ACCOUNT_DAY_KEY).distinct()
            ),
            lambda: merge_silver(change, unprocessed),
        )
        _update_gold(change, affected_days)
        change.set_note(GOLD_THROUGH, change.note(SILVER_THROUGH))
        change.set_note(GOLD_THROUGH_LOAD, load_count)


def _update_gold(change: Transaction, affected_days: DataFrame) -> None:
    """Recompute gold for the affected accounts. Other accounts' trades are never shuffled."""
    subtotals = materialize(
        gold.subtotals(_filter_to_accounts(change.read(tables.SILVER), affected_days))
    )

    def update_daily_equity_and_metrics() -> None:
        affected_subtotals = join_null_safe(
            subtotals, affected_days, ACCOUNT_DAY_KEY, "left_semi"
        )
        upsert(change, tables.DAILY_PNL, gold.daily_pnl(affected_subtotals))
        backfill_equity(change, affected_days)
        daily = _filter_to_accounts(change.read(tables.DAILY_PNL), affected_days)
        equity = _filter_to_accounts(change.read(tables.EQUITY_CURVE), affected_days)
        upsert(
            change,
            tables.PERFORMANCE_METRICS,
            gold.performance_metrics(subtotals, daily, equity),
        )

    run_concurrently(
        change.lake.spark,
        update_daily_equity_and_metrics,
        lambda: upsert(change, tables.TRADE_TYPE_PNL, gold.trade_type_pnl(subtotals)),
    )


def _filter_to_accounts(df: DataFrame, affected_df: DataFrame) -> DataFrame:
    accounts = affected_df.select("account_id").distinct()
    return apply_bloom_filter(df, affected_df, "account_id").join(
        accounts, "account_id", "left_semi"
    )


def build_account_report(lake: Lakehouse, load_result: LoadResult) -> DataFrame:
    """Report added trades, per-table counts and totals, and metrics for each account in silver."""
    snapshot = lake.snapshot()
    is_new = F.col("id") > load_result.after_id
    row_count = F.count("*")

    def aggregate_by_account(table: tables.Table, **aggregations: Column) -> DataFrame:
        aliased = (expr.alias(name) for name, expr in aggregations.items())
        return snapshot.read(table).groupBy("account_id").agg(*aliased)

    def sum_pnl(column: str) -> Column:
        return F.sum(column).cast(PNL_SUM)

    table_summaries = [
        aggregate_by_account(
            tables.SILVER,
            silver_rows=row_count,
            trades_added=F.count_if(is_new),
            days_touched=F.count_distinct(F.when(is_new, F.struct("trade_date"))),
        ),
        aggregate_by_account(
            tables.DAILY_PNL, daily_rows=row_count, daily_pnl_sum=sum_pnl("daily_pnl")
        ),
        aggregate_by_account(
            tables.EQUITY_CURVE,
            equity_rows=row_count,
            drawdown_sum=F.sum("drawdown_abs"),
            cumulative_sum=F.sum("cumulative_pnl"),
        ),
        aggregate_by_account(
            tables.TRADE_TYPE_PNL,
            type_rows=row_count,
            type_pnl_sum=sum_pnl("total_pnl"),
        ),
    ]
    report = reduce(
        lambda left, right: left.join(right, "account_id", "left"), table_summaries
    )
    metrics = snapshot.read(tables.PERFORMANCE_METRICS)
    return report.select(_REPORT_COLUMNS).join(metrics, "account_id", "left")


def add_to_silver(change: Transaction, bronze_rows: DataFrame) -> None:
    """Insert each row into silver or its quarantine table, skipping ids that already exist."""
    run_concurrently(
        change.lake.spark,
        lambda: insert_missing(change, tables.SILVER, silver_trades(bronze_rows)),
        lambda: insert_missing(
            change, tables.QUARANTINED_TRADES, find_invalid_trades(bronze_rows)
        ),
    )


def merge_silver(change: Transaction, unprocessed: DataFrame) -> None:
    """Merge all unprocessed bronze rows into silver and advance its high-water mark."""
    add_to_silver(change, unprocessed)
    high_water_marks = {change.note(SILVER_THROUGH), get_max_id(unprocessed)} - {None}
    change.set_note(SILVER_THROUGH, max(high_water_marks, default=None))


def upsert_daily(change: Transaction, silver: DataFrame, new_trades: DataFrame) -> None:
    """Upsert daily P&L for account-days with new trades. ``silver`` must include those trades."""
    affected_days = new_trades.select(ACCOUNT_DAY_KEY).distinct()
    trades = join_null_safe(
        _prune_to_trade_months(silver, new_trades),
        affected_days,
        ACCOUNT_DAY_KEY,
        "left_semi",
    )
    upsert(change, tables.DAILY_PNL, gold.daily_pnl(trades))


def _prune_to_trade_months(silver: DataFrame, trades: DataFrame) -> DataFrame:
    """Prune silver's partitions to the months in ``trades``.

    Collecting the months is safe because valid timestamps span at most 2,400 months.
    """
    months = {
        row[0] for row in trades.select(month_start("trade_date")).distinct().collect()
    }
    partition_month = F.make_date("trade_year", "trade_month", F.lit(1))
    matches_null_month = partition_month.isNull() & F.lit(None in months)
    return silver.filter(
        partition_month.isin(sorted(months - {None})) | matches_null_month
    )


def backfill_equity(change: Transaction, new_trades: DataFrame) -> DataFrame:
    """Backfill each affected equity curve from its earliest affected date and return those rows.

    The daily table must be up to date. The null-date row sorts last, so it is always rewritten.
    """
    start_dates = new_trades.groupBy("account_id").agg(
        F.min("trade_date").alias("repair_from")
    )
    daily = _filter_to_accounts(change.read(tables.DAILY_PNL), start_dates)
    trade_date = F.col("trade_date")
    backfilled = (
        gold.equity_curve(daily)
        .join(start_dates, "account_id")
        .filter(trade_date.isNull() | (trade_date >= F.col("repair_from")))
        .drop("repair_from")
    )
    return upsert(change, tables.EQUITY_CURVE, backfilled)
