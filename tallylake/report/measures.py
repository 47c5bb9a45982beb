"""Report measures computed with the filters of saved views applied.

These intentionally differ from the gold metrics: they are rounded to two decimals, expectancy uses
the trade outcome rather than the sign of P&L, and the risk unit R is always computed over the whole
account so that views stay comparable.
Date filters also apply to the daily and equity tables; all other filters apply only to trades.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallylake.functions.classes import LOSS, WIN
from tallylake.functions.ratios import zero_if_null, ratio, round_double, rounded_ratio
from tallylake.functions.risk import sharpe_ratio
from tallylake.functions.times import time_sort_key
from tallylake.operators.skew import HotKeys
from tallylake.plans.gold import ACCOUNT_DAY_KEY, max_drawdowns, risk_ratios
from tallylake.report.calendar import join_calendar
from tallylake.report.views import (
    left_join_to_views,
    matches_view_filters,
    in_date_range,
)
from tallylake.schemas import BALANCE, PNL_SUM

CORE_MEASURES = (
    "total_trades net_pnl win_rate profit_factor expectancy_r avg_trade_r".split()
)
RISK_MEASURES = """
    trading_days starting_balance sharpe_ratio calmar_ratio recovery_factor
    max_drawdown_pct max_drawdown_abs
""".split()
_DECIMAL_PLACES = 2
_BALANCE_UPPER_BOUND = 10 ** (BALANCE.precision - BALANCE.scale)


def compute_view_measures(
    views: DataFrame,
    silver: DataFrame,
    daily: DataFrame,
    equity: DataFrame,
    hot_keys: HotKeys,
) -> DataFrame:
    """Compute the core and risk measures, one row per view."""
    days = views.join(_union_daily_tables(daily, equity), "account_id").filter(
        in_date_range()
    )
    totals = left_join_to_views(
        views,
        _aggregate_trades(_join_views_to_trades(views, silver, hot_keys), ["view_id"]),
    )
    return _compute_all_measures(totals, days, ["view_id"])


def compute_view_core_measures(
    views: DataFrame, silver: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Compute the measures that depend only on trades, one row per view."""
    totals = left_join_to_views(
        views,
        _aggregate_trades(_join_views_to_trades(views, silver, hot_keys), ["view_id"]),
    )
    return totals.withColumns(_core_measures()).select("view_id", *CORE_MEASURES)


def compute_breakdown(
    views: DataFrame, silver: DataFrame, hot_keys: HotKeys, group_col: str
) -> DataFrame:
    """Compute the core measures grouped by view and a silver column, with view-level totals."""
    view_window = Window.partitionBy("view_id")
    view_totals = _windowed_risk_unit_sums(view_window) | {
        "view_net_pnl": F.sum("net_pnl").over(view_window).cast(PNL_SUM),
        "view_win_rate": zero_if_null(
            ratio(
                F.sum("wins").over(view_window), F.sum("total_trades").over(view_window)
            )
        ),
    }
    return (
        _aggregate_trades(
            _join_views_to_trades(views, silver, hot_keys), ["view_id", group_col]
        )
        .withColumns(view_totals)
        .filter(F.col("total_trades") > 0)
        .withColumns(_core_measures())
        .select("view_id", group_col, *CORE_MEASURES, "view_net_pnl", "view_win_rate")
    )


def compute_period_measures(
    silver: DataFrame,
    daily: DataFrame,
    equity: DataFrame,
    calendar: DataFrame,
    period_cols: list[str],
) -> DataFrame:
    """Compute all measures grouped by account and the calendar columns ``period_cols``.

    Each period acts as a calendar filter: it applies to trades and gold, but not the risk unit R.
    """
    group_cols = ["account_id", *period_cols]
    trades = join_calendar(
        silver, calendar.withColumn("is_selected", F.lit(True)), "left"
    )
    totals = (
        _aggregate_trades(trades, group_cols)
        .withColumns(_windowed_risk_unit_sums(Window.partitionBy("account_id")))
        .filter(F.col("total_trades") > 0)
    )
    return _compute_all_measures(
        totals, join_calendar(_union_daily_tables(daily, equity), calendar), group_cols
    )


def _join_views_to_trades(
    views: DataFrame, silver: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Join on account and flag matching trades, so one pass gives filtered and unfiltered sums."""
    return hot_keys.join(silver, views).withColumn(
        "is_selected", matches_view_filters()
    )


def _sum_pnl_if(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("net_pnl"))).cast(PNL_SUM)


def _risk_unit_sums() -> dict[str, Column]:
    """Return the unfiltered aggregates used to compute the two risk units."""
    is_loss = F.col("trade_outcome") == LOSS
    pnl = F.col("net_pnl")
    return {
        "account_loss_pnl": _sum_pnl_if(is_loss),
        "account_priced_losses": F.count_if(is_loss & pnl.isNotNull()),
        "account_gross_loss": _sum_pnl_if(pnl < 0),
        "account_losing_trades": F.count_if(pnl < 0),
    }


def _windowed_risk_unit_sums(account_window: WindowSpec) -> dict[str, Column]:
    return {name: F.sum(name).over(account_window) for name in _risk_unit_sums()}


def _aggregate_trades(trades: DataFrame, group_cols: list[str]) -> DataFrame:
    """Compute all trade aggregates that the measures need. Catalyst prunes the unused ones."""
    is_selected = F.col("is_selected")
    outcome = F.col("trade_outcome")
    pnl = F.col("net_pnl")
    is_win = is_selected & (outcome == WIN)
    is_loss = is_selected & (outcome == LOSS)
    balance = F.coalesce("balance", F.lit(_BALANCE_UPPER_BOUND))
    sort_key = time_sort_key(F.col("opening_time"), balance)
    aggregates = _risk_unit_sums() | {
        "total_trades": F.count_if(is_selected),
        "priced_trades": F.count_if(is_selected & pnl.isNotNull()),
        "net_pnl": _sum_pnl_if(is_selected),
        "gross_profit": _sum_pnl_if(is_selected & (pnl > 0)),
        "gross_loss": _sum_pnl_if(is_selected & (pnl < 0)),
        "wins": F.count_if(is_win),
        "win_pnl": _sum_pnl_if(is_win),
        "losses": F.count_if(is_loss),
        "priced_losses": F.count_if(is_loss & pnl.isNotNull()),
        "loss_pnl": _sum_pnl_if(is_loss),
        "trading_days": F.count_distinct(F.when(is_selected, F.col("trade_date"))),
        "starting_balance": F.min_by("balance", F.when(is_selected, sort_key)),
    }
    return trades.groupBy(group_cols).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def _union_daily_tables(daily: DataFrame, equity: DataFrame) -> DataFrame:
    """Union daily P&L and equity so they are filtered once. Aggregates ignore the null padding."""
    drawdowns = equity.select(*ACCOUNT_DAY_KEY, "drawdown_pct", "drawdown_abs")
    return daily.select(*ACCOUNT_DAY_KEY, "daily_pnl").unionByName(
        drawdowns, allowMissingColumns=True
    )


def _compute_all_measures(
    totals: DataFrame, days: DataFrame, group_cols: list[str]
) -> DataFrame:
    sharpe = sharpe_ratio(F.col("daily_pnl")).alias("sharpe_ratio")
    return (
        totals.fillna(0, "trading_days")
        .join(
            days.groupBy(group_cols).agg(sharpe, *max_drawdowns()), group_cols, "left"
        )
        .withColumns(_core_measures() | risk_ratios(_DECIMAL_PLACES))
        .select(*group_cols, *CORE_MEASURES, *RISK_MEASURES)
    )


def _core_measures() -> dict[str, Column]:
    def mean(sum_col: str, count_col: str) -> Column:
        return zero_if_null(ratio(F.col(sum_col), F.col(count_col)))

    def to_r_multiple(amount: Column, risk_unit: Column) -> Column:
        return round_double(
            zero_if_null(ratio(amount, F.abs(risk_unit))), _DECIMAL_PLACES
        )

    expected_win = mean("win_pnl", "total_trades")
    expected_loss = mean("losses", "total_trades") * mean("loss_pnl", "priced_losses")
    avg_trade_pnl = mean("net_pnl", "priced_trades")
    avg_loss_outcome_pnl = mean("account_loss_pnl", "account_priced_losses")
    avg_negative_pnl = mean("account_gross_loss", "account_losing_trades")
    return {
        "total_trades": zero_if_null("total_trades"),
        "win_rate": mean("wins", "total_trades"),
        "profit_factor": rounded_ratio(
            F.col("gross_profit"), F.abs("gross_loss"), _DECIMAL_PLACES
        ),
        "expectancy_r": to_r_multiple(
            expected_win + expected_loss, avg_loss_outcome_pnl
        ),
        "avg_trade_r": to_r_multiple(avg_trade_pnl, avg_negative_pnl),
    }
