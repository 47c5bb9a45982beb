"""Sandboxed runs of the jobs against the input tables in a data directory.

Each run uses a temporary lakehouse with bronze seeded from ``bronze_trades.parquet``, performs the
job's real writes there and returns the stored output. The data directory is never modified.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.times import time_literal
from tallylake.jobs import (
    compaction,
    current_trades,
    drill,
    incremental,
    load,
    refresh,
    setup,
)
from tallylake.operators.joins import join_null_safe
from tallylake.plans import gold, loading
from tallylake.plans.gold import ACCOUNT_DAY_KEY, DAILY_SUM_COLUMNS
from tallylake.plans.layers import Layers
from tallylake.schemas import EXPORT_COLUMN_TYPES
from tallylake.sources import csv_files, lines, tables
from tallylake.sources.catalog import trial_prefix
from tallylake.sources.exports import read_sheet_exports
from tallylake.sources.inputs import read_input
from tallylake.sources.lakehouse import Lakehouse
from tallylake.sources.scratch import materialize

# The incremental runs treat trades loaded at or after this timestamp as new.
CUTOFF = datetime(2026, 12, 1)


def create_lakehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up a lakehouse from historical trades, repeat the setup, and return the table sizes."""
    lake = Lakehouse.temporary(spark)
    with trial_prefix(spark) as prefix:
        for _ in range(2):
            setup.set_up(lake, read_input(spark, data_dir, "bronze_trades"), prefix)
    return setup.compute_table_totals(lake).drop("pnl")


def etl_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending workbooks, rebuild silver and gold, and report the counts per account."""
    return refresh.refresh(
        Lakehouse.trial(spark, data_dir), read_sheet_exports(spark, data_dir)
    )


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a refresh before gold, restart it, and report what readers see at each stage."""
    exports = read_sheet_exports(spark, data_dir)
    return drill.run_restart_drill(Lakehouse.trial(spark, data_dir), exports)


def incremental_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the layers from historical trades, then apply the pending workbooks incrementally."""
    lake = Lakehouse.trial(spark, data_dir)
    refresh.rebuild(lake)
    load_result = load.load_exports(lake, read_sheet_exports(spark, data_dir))
    incremental.catch_up(lake)
    return incremental.build_account_report(lake, load_result)


def catalog_refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows a refresh adds or changes in the SQL catalog, per table and account."""
    lake = Lakehouse.trial(spark, data_dir)
    exports = read_sheet_exports(spark, data_dir)
    with trial_prefix(spark) as prefix:
        setup.set_up(lake, catalog_prefix=prefix)
        snapshot_before = drill.snapshot_catalog_tables(spark, prefix)
        refresh.refresh(lake, exports)
        return drill.diff_snapshots(
            snapshot_before, drill.snapshot_catalog_tables(spark, prefix)
        )


def bronze_compaction(
    spark: SparkSession, data_dir: str, target_bytes: int = compaction.TARGET_BYTES
) -> DataFrame:
    """Append historical trades by month, compact the small files, and return totals per account."""
    lake = Lakehouse.temporary(spark)
    history = Layers(spark, data_dir).bronze
    load_month = F.year("loaded_at") * 100 + F.month("loaded_at")
    for load_count, (year_month,) in enumerate(
        sorted(history.select(load_month).distinct().collect())
    ):
        lake.append_to_bronze(history.filter(load_month == year_month), load_count)
    compaction_result = compaction.compact_bronze(lake, target_bytes)
    by_account = lake.bronze.read().groupBy("account_id")
    return by_account.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("loaded_at", "source_file").alias("load_count"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.sum("net_pnl").alias("net_pnl"),
        F.lit(compaction_result.files_before).cast("long").alias("files_before"),
        F.lit(compaction_result.files_after).cast("long").alias("files_after"),
    )


def _read_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_files.read_csv_files(
        spark.read, csv_files.resolve_csv_location(spark, data_dir)
    )


def read_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed rows of all CSV exports, quarantining rejected files and lines."""
    exports = csv_files.csv_exports(_read_csv_exports(spark, data_dir))
    with Lakehouse.temporary(spark).transaction() as txn:
        load.quarantine(txn, exports)
    typed_rows = loading.cast_export_rows(exports.rows, exports.files)
    return typed_rows.select(
        "file_id", "account_id", "source_file", *EXPORT_COLUMN_TYPES
    )


def csv_export_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the layout of each CSV export and count its valid and invalid lines."""
    return lines.count_lines_per_file(
        csv_files.read_csv_lines(_read_csv_exports(spark, data_dir))
    )


def csv_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected CSV lines with their raw text and rejection reason."""
    with Lakehouse.temporary(spark).transaction() as txn:
        load.quarantine(txn, csv_files.csv_exports(_read_csv_exports(spark, data_dir)))
        return txn.read(tables.QUARANTINED_LINES)


def export_cell_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine worksheet cells that are non-numeric or overflow their bronze column."""
    with Lakehouse.temporary(spark).transaction() as txn:
        load.quarantine(txn, read_sheet_exports(spark, data_dir))
        return txn.read(tables.QUARANTINED_CELLS)


def preload_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trades a load would reject, skip and insert for each pending workbook."""
    exports = read_sheet_exports(spark, data_dir)
    bronze = Layers(spark, data_dir).bronze
    incoming_rows = loading.build_staging_index(exports)
    new_rows = loading.find_new_rows(incoming_rows, bronze)
    bronze_counts = loading.count_stored_trades(bronze)
    return loading.preload_report(exports.files, incoming_rows, new_rows, bronze_counts)


def bronze_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending workbooks and return the rows appended to bronze."""
    lake = Lakehouse.trial(spark, data_dir)
    load_result = load.load_exports(lake, read_sheet_exports(spark, data_dir))
    return lake.bronze.read().filter(F.col("id") > load_result.after_id)


def skipped_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exported trades that already exist in bronze, flagging those the broker restated."""
    exports = read_sheet_exports(spark, data_dir)
    return loading.find_skipped_duplicates(exports, Layers(spark, data_dir).bronze)


def current_trades_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending workbooks into the table holding each trade's latest version."""
    exports = read_sheet_exports(spark, data_dir)
    return current_trades.merge_exports(Lakehouse.trial(spark, data_dir), exports)


def silver_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver by parsing and classifying every valid trade."""
    with Lakehouse.temporary(spark).transaction() as txn:
        return refresh.rebuild_silver(txn, Layers(spark, data_dir).bronze)


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine trades with unparseable timestamps."""
    with Lakehouse.temporary(spark).transaction() as txn:
        return refresh.rebuild_quarantine(txn, Layers(spark, data_dir).bronze)


def gold_daily_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild P&L per account and day."""
    with Lakehouse.temporary(spark).transaction() as txn:
        return refresh.rebuild_daily(txn, Layers(spark, data_dir).silver)


def gold_equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily table, then every account's equity and drawdown curve."""
    with Lakehouse.temporary(spark).transaction() as txn:
        refresh.rebuild_daily(txn, Layers(spark, data_dir).silver)
        return refresh.rebuild_equity(txn)


def gold_trade_type_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild P&L per account and trade type (holding-time class)."""
    with Lakehouse.temporary(spark).transaction() as txn:
        return refresh.rebuild_trade_types(txn, Layers(spark, data_dir).silver)


def gold_performance_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily and equity tables, then every account's performance metrics."""
    with Lakehouse.temporary(spark).transaction() as txn:
        subtotals = materialize(gold.subtotals(Layers(spark, data_dir).silver))
        return refresh.rebuild_days_and_metrics(txn, subtotals)


def _loaded_before(cutoff: datetime) -> Column:
    return F.col("loaded_at") < time_literal(cutoff)


def _read_trades_with_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Layers(spark, data_dir)
        .parse_once("trade_year", "trade_month", "loaded_at")
        .silver
    )


def silver_incremental_merge(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Merge the trades loaded since the cutoff into silver, with a retry; count rows per month."""
    lake = Lakehouse.temporary(spark)
    bronze = Layers(spark, data_dir).bronze
    is_before_cutoff = _loaded_before(cutoff)
    with lake.transaction() as txn:
        refresh.rebuild_silver(txn, bronze.filter(is_before_cutoff))
    for _ in range(2):
        with lake.transaction() as txn:
            incremental.merge_silver(txn, bronze.filter(~is_before_cutoff))
    merged = lake.snapshot().read(tables.SILVER)
    return merged.groupBy("trade_year", "trade_month").agg(
        F.count_if(is_before_cutoff).alias("rows_before"),
        F.count_if(~is_before_cutoff).alias("rows_added"),
        F.count("*").alias("rows_after"),
        F.sum("net_pnl").alias("net_pnl"),
    )


def daily_pnl_upsert(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Upsert the days affected since the cutoff, with a retry; report the action for each row."""
    lake = Lakehouse.temporary(spark)
    trades = _read_trades_with_load_time(spark, data_dir)
    is_before_cutoff = _loaded_before(cutoff)
    with lake.transaction() as txn:
        daily_before = refresh.rebuild_daily(txn, trades.filter(is_before_cutoff))
    for _ in range(2):
        with lake.transaction() as txn:
            incremental.upsert_daily(txn, trades, trades.filter(~is_before_cutoff))
    old_counts = daily_before.select(
        *ACCOUNT_DAY_KEY, F.col("total_trades").alias("trades_before")
    )
    action = (
        F.when(F.col("trades_before").isNull(), "inserted")
        .when(F.col("trades_before") == F.col("total_trades"), "kept")
        .otherwise("updated")
    )
    comparison = join_null_safe(
        lake.snapshot().read(tables.DAILY_PNL), old_counts, ACCOUNT_DAY_KEY, "left"
    )
    return comparison.select(
        *ACCOUNT_DAY_KEY, *DAILY_SUM_COLUMNS, "eod_balance", action.alias("action")
    )


def equity_curve_backfill(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Backfill equity curves affected since the cutoff; return those rows with their old values."""
    lake = Lakehouse.temporary(spark)
    trades = _read_trades_with_load_time(spark, data_dir)
    is_before_cutoff = _loaded_before(cutoff)
    with lake.transaction() as txn:
        refresh.rebuild_daily(txn, trades.filter(is_before_cutoff))
        equity_before = refresh.rebuild_equity(txn)
    with lake.transaction() as txn:
        incremental.upsert_daily(txn, trades, trades.filter(~is_before_cutoff))
        backfilled = incremental.backfill_equity(txn, trades.filter(~is_before_cutoff))
    old_values = [
        F.col(name).alias(f"old_{name}") for name in ("drawdown_abs", "cumulative_pnl")
    ]
    return join_null_safe(
        backfilled,
        equity_before.select(*ACCOUNT_DAY_KEY, *old_values),
        ACCOUNT_DAY_KEY,
        "left",
    )
