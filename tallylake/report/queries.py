"""Query entry points that build the report's tables and visuals from a data directory."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.jobs.refresh import rebuild, rebuild_silver
from tallylake.plans.layers import Layers
from tallylake.report import (
    accounts,
    calendar,
    dashboard,
    enrichment,
    export,
    grading,
    measures,
    security,
    star,
    verdict,
    views,
)
from tallylake.report.lookups import TradeFilter, find_trades
from tallylake.sources.lakehouse import Lakehouse
from tallylake.sources.scratch import create_scratch_folder

_LOOKUP_COLUMNS = """
    id account_id order_id trade_date direction trade_outcome trade_type trade_duration_hours
    net_pnl
""".split()


def report_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a trial lakehouse, publish its report model and return row counts per relationship."""
    lake = Lakehouse.trial(spark, data_dir)
    rebuild(lake)
    return star.refresh_report_model(lake)


def _get_stored_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published silver table, or build it in a temporary lakehouse if not stored."""
    layers = Layers(spark, data_dir)
    if layers.is_stored:
        return layers.silver
    with Lakehouse.temporary(spark).transaction() as txn:
        return rebuild_silver(txn, layers.bronze)


def silver_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight derived report columns per trade. Stored silver is validated first."""
    layers = Layers(spark, data_dir)
    trades = enrichment.enrich_trades(layers.silver)
    if layers.is_stored:
        enrichment.require_agreement(trades)
    return trades.select("id", "account_id", "trade_date", *enrichment.report_columns())


def silver_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches between stored and recomputed durations, types and outcomes per account.

    This detects silver rows that were written under older rules, edited manually or corrupted.
    """
    return enrichment.count_mismatches(
        enrichment.enrich_trades(_get_stored_silver(spark, data_dir))
    )


def silver_selective_reads(
    spark: SparkSession, data_dir: str, day: date = date(2026, 3, 12)
) -> DataFrame:
    """Run eight lookups on stored silver: by max ID, date, month and within the largest account."""
    silver = _get_stored_silver(spark, data_dir)
    account_stats = silver.groupBy("account_id").agg(
        F.count("*").alias("trades"), F.max("id").alias("last")
    )
    largest_account = F.min_by("account_id", F.struct(-F.col("trades"), "account_id"))
    max_id, account_id = account_stats.agg(F.max("last"), largest_account).first()
    account_filter = partial(TradeFilter, account_id=account_id)
    lookups = {
        "id": TradeFilter(id=max_id),
        "date": TradeFilter(trade_date=day),
        "month": TradeFilter(month=day),
        "account": account_filter(),
        "direction": account_filter(direction="Sell"),
        "outcome": account_filter(trade_outcome="Win"),
        "type": account_filter(trade_type="Scalp"),
        "duration": account_filter(min_hours=12, max_hours=36),
    }
    results = (
        find_trades(silver, criteria).select(
            F.lit(name).alias("lookup"), *_LOOKUP_COLUMNS
        )
        for name, criteria in lookups.items()
    )
    return reduce(DataFrame.unionByName, results)


def gold_ordered_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export gold as sorted CSV files to a scratch folder and read back the exported rows."""
    lake = Lakehouse(spark, data_dir)
    folder = create_scratch_folder(spark)
    if not Layers(spark, data_dir).is_stored:
        rebuild(lake := Lakehouse.trial(spark, data_dir))
    snapshot = lake.snapshot()
    export.export_gold(snapshot, folder)
    return export.read_exported_lines(snapshot, folder)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension, through the year of the latest load."""
    return calendar.build_dim_date(Layers(spark, data_dir).bronze)


def star_trade_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade with its calendar attributes and daily, trade type and account totals."""
    layers = Layers(spark, data_dir).parse_once()
    date_dim = calendar.build_dim_date(layers.bronze)
    return star.build_trade_facts(
        layers.silver, date_dim, layers.daily, layers.trade_types, layers.metrics
    )


def calendar_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return P&L and equity per calendar day, forward-filling balances on days without trades."""
    layers = Layers(spark, data_dir)
    return calendar.calendar_equity(
        layers.daily, calendar.build_dim_date(layers.bronze)
    )


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each account's P&L by year, quarter, month and week, with year-to-date totals."""
    layers = Layers(spark, data_dir)
    return calendar.build_calendar_rollup(
        layers.daily, calendar.build_dim_date(layers.bronze)
    )


def loss_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade type's contribution to account P&L."""
    return accounts.compute_loss_contribution(Layers(spark, data_dir).trade_types)


def account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics for each account in the accounts table."""
    layers = Layers(spark, data_dir)
    return accounts.account_summary(layers.silver, layers.accounts)


def kpi_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each account's nine metrics against the benchmarks."""
    layers = Layers(spark, data_dir).parse_once()
    return grading.kpi_grades(layers.metrics, layers.silver, layers.daily)


def performance_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a narrative report per account with its verdict, worst habit and main strength."""
    layers = Layers(spark, data_dir).parse_once("symbol")
    summary = accounts.account_summary(layers.silver, layers.accounts)
    grades = grading.kpi_grades(layers.metrics, layers.silver, layers.daily)
    return verdict.build_performance_verdicts(summary, grades, layers.silver)


def kpi_core_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net P&L, win rate, profit factor, expectancy and average trade per saved view."""
    layers = Layers(spark, data_dir)
    return measures.compute_view_core_measures(
        layers.views, layers.silver, layers.hot_accounts
    )


def kpi_risk_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Sharpe and Calmar ratios, recovery factor and maximum drawdown per saved view."""
    layers = Layers(spark, data_dir).parse_once("symbol", "direction")
    view_measures = measures.compute_view_measures(
        layers.views, layers.silver, layers.daily, layers.equity, layers.hot_accounts
    )
    return view_measures.select("view_id", *measures.RISK_MEASURES)


def kpi_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all measures per account and calendar month, as in a monthly statement."""
    layers = Layers(spark, data_dir).parse_once()
    return measures.compute_period_measures(
        layers.silver,
        layers.daily,
        layers.equity,
        calendar.build_dim_date(layers.bronze),
        ["month_sort"],
    )


def dashboard_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write eight KPI cards per saved view, with status and colour, to a temporary lakehouse."""
    layers = Layers(spark, data_dir).parse_once("symbol", "direction")
    return dashboard.refresh_cards(Lakehouse.temporary(spark), layers.views, layers)


def kpi_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the core measures per saved view and symbol."""
    layers = Layers(spark, data_dir)
    return measures.compute_breakdown(
        layers.views, layers.silver, layers.hot_accounts, "symbol"
    )


def kpi_by_trade_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the core measures per saved view and trade type (holding-time class)."""
    layers = Layers(spark, data_dir)
    return measures.compute_breakdown(
        layers.views, layers.silver, layers.hot_accounts, "trade_type"
    )


def report_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved view's actual trade date range, formatted for the report title."""
    layers = Layers(spark, data_dir)
    return views.build_report_titles(layers.views, layers.silver, layers.hot_accounts)


def pnl_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday P&L bar chart data for each saved view."""
    layers = Layers(spark, data_dir)
    return views.compute_pnl_by_weekday(
        layers.views, layers.silver, layers.hot_accounts
    )


def view_equity_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the equity and drawdown chart data for each saved view."""
    layers = Layers(spark, data_dir)
    return views.build_equity_charts(
        layers.views, layers.silver, layers.equity, layers.hot_accounts
    )


def view_drill_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the underlying raw trades and their source files for each saved view."""
    layers = Layers(spark, data_dir)
    return views.drill_through(layers.views, layers.bronze, layers.hot_accounts)


def viewer_secured_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each viewer's totals over the accounts they can access."""
    layers = Layers(spark, data_dir)
    return security.compute_viewer_totals(layers.silver, layers.accounts, layers.grants)
