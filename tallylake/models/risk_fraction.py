"""Optimal f: the fixed fraction of capital risked per trade that maximizes an account's past growth.

With x as a trade's P&L divided by the size of the account's worst loss, growth is the mean of
ln(1 + f * x). To maximize it without scanning all trades on every iteration, Spark first aggregates
the trades into bins in which 1 + x varies by at most 0.025%. A bin's count, mean and standard
deviation determine its contribution to growth to about 1e-12, and the range of P&L values limits an
account to roughly 120,000 bins, regardless of its trade count.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.ratios import zero_if_null, ratio
from tallylake.models.track_record import build_track_records

_BIN_WIDTH = 0.00025
_MIN_FRACTION = 1e-40
_BISECTIONS = 56


def compute_optimal_risk_fractions(silver: DataFrame) -> DataFrame:
    """Compute the optimal fraction and its log growth per trade, both 0 for unprofitable accounts."""
    accounts, trades = build_track_records(silver)
    worst_loss = F.col("worst_loss")
    x = ratio(F.col("net_pnl"), -worst_loss)
    bin_index = F.floor(F.log(F.col("net_pnl") - worst_loss) / _BIN_WIDTH)
    optimal_fractions = (
        trades.where(F.col("account_pnl") > 0)
        .groupBy("account_id", bin_index)
        .agg(
            F.count("*").alias("n"),
            F.avg(x).alias("mean"),
            F.stddev_pop(x).alias("deviation"),
        )
        .groupBy("account_id")
        .agg(
            F.flatten(F.collect_list(F.array("n", "mean", "deviation"))).alias("bands")
        )
        .select("account_id", _maximize_growth(F.col("bands")).alias("best"))
    )
    return accounts.join(optimal_fractions, "account_id", "left").select(
        "account_id",
        "total_trades",
        "worst_loss",
        *(
            zero_if_null(f"best.{name}").alias(name)
            for name in ("risk_fraction", "log_growth")
        ),
    )


def _maximize_growth(bins: Column) -> Column:
    """Bisect for the root of the derivative, sum(x / (1 + f * x)), vectorized across accounts."""

    @F.pandas_udf("risk_fraction double, log_growth double")
    def solve(bins: pd.Series) -> pd.DataFrame:
        count, mean, stddev = np.concatenate(bins.tolist()).reshape(-1, 3).T
        account_index = np.repeat(np.arange(len(bins)), bins.map(len) // 3)
        # Approximate each bin by two equally likely points with the same mean and standard deviation.
        x = np.stack([mean - stddev, mean + stddev])

        def sum_by_account(values: np.ndarray) -> np.ndarray:
            return np.bincount(account_index, count * values.mean(axis=0))

        low = np.full(len(bins), _MIN_FRACTION)
        high = np.ones(len(bins))
        for _ in range(_BISECTIONS):
            midpoint = np.sqrt(low * high)
            is_increasing = sum_by_account(x / (1 + midpoint[account_index] * x)) > 0
            low = np.where(is_increasing, midpoint, low)
            high = np.where(is_increasing, high, midpoint)
        growth = sum_by_account(np.log1p(low[account_index] * x)) / np.bincount(
            account_index, count
        )
        return pd.DataFrame({"risk_fraction": low, "log_growth": growth})

    return solve(bins)
