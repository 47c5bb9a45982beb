"""Query entry points that run the risk, behaviour and firm-wide analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.analytics import behaviour, copy_trading, drawdowns, firm, risk, sketches
from tallylake.plans.layers import Layers


def closing_equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return equity by closing date, with intraday drawdowns."""
    layers = Layers(spark, data_dir)
    return drawdowns.closing_equity_curve(layers.silver, layers.hot_accounts)


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drawdown episode with its depth, duration and recovery date."""
    return drawdowns.drawdown_episodes(Layers(spark, data_dir).daily)


def desk_equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily equity curve for each desk."""
    layers = Layers(spark, data_dir)
    return drawdowns.compute_desk_equity_curve(layers.daily, layers.accounts)


def metrics_without_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's net P&L and drawdown excluding scalps, day trades or swings."""
    return drawdowns.metrics_without_type(Layers(spark, data_dir).silver)


def rolling_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's KPIs over a rolling 30-day window."""
    return risk.rolling_kpis(Layers(spark, data_dir).daily)


def peak_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's peak concurrent exposure and time in the market."""
    layers = Layers(spark, data_dir)
    return risk.peak_exposure(layers.silver, layers.hot_accounts)


def worst_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's five largest losses."""
    return risk.worst_trades(Layers(spark, data_dir).silver)


def r_multiple_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's trade P&L distribution in multiples of its average loss."""
    layers = Layers(spark, data_dir)
    return risk.compute_r_multiple_histogram(layers.silver, layers.hot_accounts)


def session_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's performance by opening hour."""
    return behaviour.session_timing(Layers(spark, data_dir).silver)


def outcome_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's longest and current win, breakeven and loss streaks."""
    layers = Layers(spark, data_dir)
    return behaviour.compute_outcome_streaks(layers.silver, layers.hot_accounts)


def after_loss_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's trading right after a loss with its trading at other times."""
    layers = Layers(spark, data_dir)
    return behaviour.after_loss_behaviour(layers.silver, layers.hot_accounts)


def account_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 accounts for each month."""
    layers = Layers(spark, data_dir)
    return firm.build_account_leaderboard(layers.silver, layers.accounts)


def symbol_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise correlation of daily P&L between symbols."""
    return firm.compute_symbol_correlation(Layers(spark, data_dir).silver)


def cost_drag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return swap and commission costs by symbol and trade type."""
    return firm.cost_drag(Layers(spark, data_dir).silver)


def pnl_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the P&L cube over symbol, direction, trade type and channel."""
    return firm.pnl_cube(Layers(spark, data_dir).silver)


def approx_trade_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of net P&L and holding time."""
    return sketches.compute_trade_quantiles(Layers(spark, data_dir).silver)


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct account and order counts per symbol and month."""
    return sketches.active_accounts(Layers(spark, data_dir).silver)


def copy_trade_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of accounts that copy each other's entries, directly or transitively."""
    return copy_trading.copy_trade_groups(Layers(spark, data_dir).silver)
