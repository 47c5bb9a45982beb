"""Reconcile trade counts and P&L across bronze, silver and every gold table."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.ratios import zero_if_null
from tallylake.functions.totals import sum_or_zero
from tallylake.operators.checks import require_empty
from tallylake.sources import tables
from tallylake.sources.lakehouse import Lakehouse


def reconcile(lake: Lakehouse) -> DataFrame:
    """Write and return the reconciliation report, raising after the write on any mismatch.

    Run this after a refresh: trades that exist only in bronze count as a mismatch.
    """
    with lake.transaction() as txn:
        comparison = txn.replace(tables.RECONCILIATION, compare_layers(lake))
    require_empty(comparison.filter(~F.col("balanced")), "The layers do not reconcile")
    return comparison


def compare_layers(lake: Lakehouse) -> DataFrame:
    """Return seven rows per account, with each table's totals and whether they reconcile."""
    layer = F.col("layer")
    account_window = Window.partitionBy("account_id")

    def matches_expected(metric: str) -> Column:
        def layer_total(name: str) -> Column:
            return F.max(F.when(layer == name, F.col(metric))).over(account_window)

        actual = F.when(
            layer.isin("bronze", "rejected"), layer_total("silver")
        ).otherwise(F.col(metric))
        return actual == layer_total("bronze") - layer_total("rejected")

    has_trade_count = layer != "equity"
    return _compute_layer_totals(lake).withColumns(
        {
            "trades": F.when(has_trade_count, F.col("trades")),
            "balanced": matches_expected("pnl")
            & (matches_expected("trades") | ~has_trade_count),
        }
    )


def _compute_layer_totals(lake: Lakehouse) -> DataFrame:
    """Compute row count, trade count and P&L per account and table, zero-filling missing pairs."""
    read = lake.snapshot().read
    row_count = F.count("*")
    trade_count = F.sum("total_trades")
    date_nulls_last = F.coalesce("trade_date", F.lit("9999-12-31").cast("date"))
    sources = {
        "bronze": (lake.bronze.read(), row_count, F.sum("net_pnl")),
        "rejected": (read(tables.QUARANTINED_TRADES), row_count, F.sum("net_pnl")),
        "silver": (read(tables.SILVER), row_count, F.sum("net_pnl")),
        "daily": (read(tables.DAILY_PNL), trade_count, F.sum("daily_pnl")),
        "equity": (
            read(tables.EQUITY_CURVE),
            F.lit(0),
            F.max_by("cumulative_pnl", date_nulls_last),
        ),
        "trade_type": (read(tables.TRADE_TYPE_PNL), trade_count, F.sum("total_pnl")),
        "metrics": (read(tables.PERFORMANCE_METRICS), trade_count, F.sum("net_pnl")),
    }
    layer_totals = (
        df.groupBy("account_id").agg(
            F.lit(name).alias("found_in"),
            F.struct(
                row_count.alias("rows"), count.alias("trades"), pnl.alias("pnl")
            ).alias("figures"),
        )
        for name, (df, count, pnl) in sources.items()
    )
    layer_metrics = F.when(F.col("found_in") == F.col("layer"), F.col("figures"))
    return (
        reduce(DataFrame.unionByName, layer_totals)
        .repartition("account_id")
        .withColumn("layer", F.explode(F.lit(list(sources))))
        .groupBy("account_id", "layer")
        .agg(
            zero_if_null(F.sum(layer_metrics["rows"])).alias("row_count"),
            zero_if_null(F.sum(layer_metrics["trades"])).alias("trades"),
            sum_or_zero(layer_metrics["pnl"]).alias("pnl"),
        )
    )
