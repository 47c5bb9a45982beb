"""Query entry points that run the audits on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.audit import history, reconciliation, trades
from tallylake.jobs.refresh import rebuild
from tallylake.plans.layers import Layers
from tallylake.sources.lakehouse import Lakehouse


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a trial lakehouse and reconcile its seven tables per account."""
    lake = Lakehouse.trial(spark, data_dir)
    rebuild(lake)
    return reconciliation.reconcile(lake)


def trade_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades with inconsistent fields or missing values required by the metrics."""
    return trades.find_inconsistent_trades(Layers(spark, data_dir).bronze)


def balance_continuity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades whose net P&L does not match the change in account balance."""
    layers = Layers(spark, data_dir)
    return trades.find_balance_gaps(layers.silver, layers.accounts, layers.hot_accounts)


def repeated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders stored more than once, as exact duplicates or partial closes."""
    return trades.find_duplicate_orders(Layers(spark, data_dir).bronze)


def load_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loaded, rejected and late-arriving row counts per account, load and source file."""
    layers = Layers(spark, data_dir)
    return history.build_load_lineage(layers.bronze, layers.hot_accounts)


def month_end_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's figures as of month end and as restated after late loads."""
    return history.month_end_restatement(Layers(spark, data_dir).silver)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 2% sample of trades, stratified by account and outcome."""
    layers = Layers(spark, data_dir)
    return trades.audit_sample(layers.silver, layers.hot_accounts)
