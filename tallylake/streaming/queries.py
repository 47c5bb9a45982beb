"""Trial runs of the streaming jobs: stream a data folder's input into a temporary lakehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallylake.sources import tables
from tallylake.sources.csv_files import resolve_csv_location, read_csv_files
from tallylake.sources.lakehouse import Lakehouse
from tallylake.streaming import alerts, layers, monitors, sessions
from tallylake.streaming.runner import StreamJob


def _run_and_read_table(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[Lakehouse], StreamJob],
    table: tables.Table,
) -> DataFrame:
    lake = Lakehouse.trial(spark, data_dir)
    job(lake).drain()
    return lake.snapshot().read(table)


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CSV exports into bronze and return the newly ingested rows."""
    lake = Lakehouse.trial(spark, data_dir)
    files = read_csv_files(spark.readStream, resolve_csv_location(spark, data_dir))
    layers.bronze_ingest(lake, files).drain()
    return lake.bronze.read(with_history=False)


def stream_silver_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze rows into silver and return the silver table."""
    return _run_and_read_table(spark, data_dir, layers.silver, tables.SILVER)


def stream_daily_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trades and return P&L per account and day."""
    return _run_and_read_table(spark, data_dir, layers.daily_pnl, tables.LIVE_DAILY_PNL)


def stream_live_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trades and return each account's live KPIs and latest balance."""
    return _run_and_read_table(spark, data_dir, monitors.live_kpis, tables.LIVE_KPIS)


def stream_symbol_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trades and return hourly activity and P&L per instrument."""
    return _run_and_read_table(
        spark, data_dir, monitors.symbol_hours, tables.SYMBOL_HOURS
    )


def stream_drawdown_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trades and return those that took an account 10 or 20 percent below its peak."""
    return _run_and_read_table(
        spark, data_dir, alerts.drawdown_alerts, tables.DRAWDOWN_ALERTS
    )


def stream_trading_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trades and return each account's trading sessions."""
    return _run_and_read_table(
        spark, data_dir, sessions.trading_sessions, tables.SESSIONS
    )
