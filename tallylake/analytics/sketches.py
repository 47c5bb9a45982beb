"""Firm-wide approximate aggregates using mergeable sketches to avoid sorts and distinct shuffles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.classes import holding_time
from tallylake.functions.dates import month_start
from tallylake.functions.times import hours
from tallylake.functions.totals import total_trades
from tallylake.plans.silver import (
    filter_has_trade_date,
    filter_has_pnl,
    filter_has_timestamps,
)

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# 2^14 registers give distinct counts a standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14


def compute_trade_quantiles(silver: DataFrame) -> DataFrame:
    """Estimate percentiles of net P&L and holding time per symbol and trade type."""
    metrics = {
        "pnl": (F.col("net_pnl"), [5, 50, 95]),
        "hours": (hours(holding_time()), [50, 95]),
    }
    estimates = []
    for name, (value, percentiles) in metrics.items():
        quantiles = F.percentile_approx(
            value, [p / 100 for p in percentiles], QUANTILE_ACCURACY
        )
        estimates += [
            quantiles[i].alias(f"{name}_p{p:02d}") for i, p in enumerate(percentiles)
        ]
    return (
        filter_has_timestamps(filter_has_pnl(silver))
        .groupBy("symbol", "trade_type")
        .agg(total_trades(), *estimates)
    )


def active_accounts(silver: DataFrame) -> DataFrame:
    """Estimate distinct accounts, orders and cumulative accounts per symbol and month."""
    monthly_sketches = (
        filter_has_trade_date(silver)
        .groupBy("symbol", month_start("trade_date").alias("month"))
        .agg(
            total_trades(),
            F.hll_sketch_agg("account_id", DISTINCT_SKETCH_BITS).alias("accounts"),
            F.hll_sketch_agg("order_id", DISTINCT_SKETCH_BITS).alias("orders"),
        )
    )
    cumulative_sketch = F.hll_union_agg("accounts").over(
        Window.partitionBy("symbol").orderBy("month")
    )
    return monthly_sketches.select(
        "symbol",
        "month",
        "total_trades",
        F.hll_sketch_estimate("accounts").alias("active_accounts"),
        F.hll_sketch_estimate("orders").alias("distinct_orders"),
        F.hll_sketch_estimate(cumulative_sketch).alias("accounts_to_date"),
    )
