"""Account risk metrics: exposure, largest losses, P&L distribution and rolling KPIs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions import totals
from tallylake.functions.ratios import clamp, floor_divide, zero_if_null, percent, ratio
from tallylake.functions.risk import sharpe_ratio
from tallylake.functions.times import milliseconds_since_min_date, milliseconds_to_hours
from tallylake.operators.running import running_sum, with_running_aggregates
from tallylake.operators.skew import HotKeys
from tallylake.plans.silver import filter_has_trade_date, filter_has_pnl
from tallylake.schemas import BALANCE_SUM, PNL_SUM

# Histogram bound in R. Values beyond it are clamped into the outermost buckets.
HISTOGRAM_LIMIT = 5


def rolling_kpis(daily: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute rolling net P&L, win rate, profit factor and Sharpe ratio for each trading day."""
    date_window = Window.partitionBy("account_id").orderBy(F.unix_date("trade_date"))
    rolling_window = date_window.rangeBetween(1 - window_days, Window.currentRow)

    def rolling_sum(name: str) -> Column:
        return F.sum(name).over(rolling_window)

    return (
        filter_has_trade_date(daily)
        .withColumn("daily_pnl", zero_if_null("daily_pnl"))
        .select(
            "account_id",
            "trade_date",
            rolling_sum("total_trades").alias("total_trades"),
            F.count("daily_pnl").over(rolling_window).alias("trading_days"),
            rolling_sum("daily_pnl").cast(PNL_SUM).alias("net_pnl"),
            ratio(rolling_sum("wins"), rolling_sum("total_trades")).alias("win_rate"),
            ratio(rolling_sum("gross_profit"), F.abs(rolling_sum("gross_loss"))).alias(
                "profit_factor"
            ),
            sharpe_ratio(F.col("daily_pnl"), rolling_window).alias("sharpe_ratio"),
        )
    )


def peak_exposure(silver: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Compute peak concurrent positions, peak open notional and time in the market per account.

    Uses a sweep line over open and close events in time order, with closes first on ties.
    """
    notional = zero_if_null(F.abs("closing_volume_usd"))
    event_pair = F.array(
        _build_exposure_event("opening_time", 1, notional),
        _build_exposure_event("closing_time", -1, -notional),
    )
    has_positive_duration = F.col("closing_time") > F.col("opening_time")
    events = silver.select(
        "account_id", "id", F.inline(F.when(has_positive_duration, event_pair))
    )
    running_exposure = with_running_aggregates(
        events,
        hot_keys,
        ["time", "step", "id"],
        open_trades=running_sum("step"),
        open_notional=running_sum("notional"),
    )
    is_opening = F.col("step") == 1
    time_ms = milliseconds_since_min_date(F.col("time")).cast("decimal(20,0)")
    enters_market = is_opening & (F.col("open_trades") == 1)
    exits_market = F.col("open_trades") == 0

    def first_peak_time(metric_col: str) -> Column:
        return F.min(
            F.when(is_opening, F.struct((-F.col(metric_col)).alias("order"), "time"))
        )["time"]

    return running_exposure.groupBy("account_id").agg(
        F.max("open_trades").alias("max_open_trades"),
        first_peak_time("open_trades").alias("max_open_at"),
        F.max("open_notional").cast(BALANCE_SUM).alias("max_notional"),
        first_peak_time("open_notional").alias("max_notional_at"),
        milliseconds_to_hours(
            F.sum(F.when(exits_market, time_ms).when(enters_market, -time_ms))
        ).alias("hours_in_market"),
    )


def _build_exposure_event(time_col: str, step: int, notional: Column) -> Column:
    return F.struct(
        F.col(time_col).alias("time"),
        F.lit(step).alias("step"),
        notional.alias("notional"),
    )


def worst_trades(silver: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each account's largest losses as amounts, R-multiples and shares of its total loss.

    Spark applies the rank limit before the shuffle as well, so no task gets a whole account.
    """
    net_pnl = F.col("net_pnl")
    total_loss = F.col("lost")
    losing_trades = silver.filter(net_pnl < 0)
    rank_window = Window.partitionBy("account_id").orderBy(net_pnl, "id")
    loss_stats = losing_trades.groupBy("account_id").agg(
        F.sum(net_pnl).alias("lost"), totals.average_loss().alias("r_unit")
    )
    return (
        losing_trades.withColumn("loss_rank", F.row_number().over(rank_window))
        .filter(F.col("loss_rank") <= top_n)
        .join(loss_stats, "account_id")
        .select(
            "account_id",
            "loss_rank",
            "id",
            "order_id",
            "symbol",
            net_pnl,
            ratio(net_pnl, F.col("r_unit")).alias("r_multiple"),
            percent(net_pnl, total_loss).alias("loss_share_pct"),
            percent(F.sum(net_pnl).over(rank_window), total_loss).alias(
                "cumulative_share_pct"
            ),
        )
    )


def compute_r_multiple_histogram(silver: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Bin each account's trades into 0.5R buckets, where R is the account's average loss."""
    trades = filter_has_pnl(silver).select("id", "account_id", "net_pnl")
    loss_stats = (
        trades.filter(F.col("net_pnl") < 0)
        .groupBy("account_id")
        .agg(F.count("*").alias("losers"), F.abs(F.sum("net_pnl")).alias("lost"))
    )
    # Dividing by the sum instead of the mean keeps a loss of exactly 1R on its bucket boundary.
    bucket_index = floor_divide(F.col("net_pnl") * (F.col("losers") * 2), F.col("lost"))
    bucket_low = clamp(bucket_index / 2, HISTOGRAM_LIMIT)
    account_window = Window.partitionBy("account_id")
    running_window = account_window.orderBy("bucket_low")
    trade_count = F.sum("total_trades")
    return (
        hot_keys.join(trades, loss_stats)
        .groupBy(
            "account_id",
            bucket_low.cast("decimal(3,1)").alias("bucket_low"),
            "lost",
            "losers",
        )
        .agg(totals.total_trades(), F.sum("net_pnl").alias("net_pnl"))
        .withColumn(
            "cumulative_share",
            trade_count.over(running_window) / trade_count.over(account_window),
        )
        .withColumn("r_unit", ratio(F.col("lost"), F.col("losers")))
        .drop("lost", "losers")
    )
