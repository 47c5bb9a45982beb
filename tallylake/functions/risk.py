"""Risk-adjusted return ratios, unrounded."""

from __future__ import annotations

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from tallylake.functions.ratios import ratio

TRADING_DAYS_PER_YEAR = 252


def sharpe_ratio(daily_pnl: Column, window: WindowSpec | None = None) -> Column:
    """Compute the annualised Sharpe ratio (mean daily P&L / sample stddev) over a group or window.

    Returns null unless at least two daily values differ. This is checked on the exact amounts,
    since floating-point error can give identical values a nonzero standard deviation.
    """
    aggs = (
        agg_func(daily_pnl)
        for agg_func in (F.sum, F.count, F.stddev_samp, F.min, F.max)
    )
    total, days, stddev, min_pnl, max_pnl = (
        agg.over(window) if window else agg for agg in aggs
    )
    daily_sharpe = ratio(ratio(total, days), stddev)
    return F.when(min_pnl < max_pnl, daily_sharpe * math.sqrt(TRADING_DAYS_PER_YEAR))


def calmar_ratio(
    net_pnl: Column,
    starting_balance: Column,
    trading_days: Column,
    max_drawdown_pct: Column,
) -> Column:
    """Compute the annualised return on the starting balance divided by the maximum drawdown."""
    annual_return = ratio(
        ratio(net_pnl, starting_balance) * TRADING_DAYS_PER_YEAR, trading_days
    )
    return ratio(annual_return * 100, F.abs(max_drawdown_pct))
