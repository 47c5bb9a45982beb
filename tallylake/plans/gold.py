"""Gold layer: the four aggregate tables behind the report, computed independently per account.

Trades are only ever aggregated, with partial aggregation before the shuffle. Windows run over an
account's daily rows, so their size is bounded by the calendar regardless of trade volume.

Functions accept silver or its ``subtotals``, so a single scan of the trades can feed all tables.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallylake.functions import totals
from tallylake.functions.classes import BREAKEVEN, LOSS, WIN
from tallylake.functions.dates import trade_date_fields
from tallylake.functions.ratios import zero_if_null, ratio, round_double, rounded_ratio
from tallylake.functions.risk import calmar_ratio, sharpe_ratio
from tallylake.functions.times import MAX_VALID_YEAR, time_sort_key
from tallylake.schemas import PNL_SUM, TIME

ACCOUNT_DAY_KEY = ["account_id", "trade_date"]
# Daily measures that are additive across any partitioning of the day's trades.
DAILY_SUM_COLUMNS = (
    "total_trades daily_pnl wins losses breakevens gross_profit gross_loss".split()
)
# Column order of gold.daily_pnl and gold.performance_metrics, as expected by the report.
_DAILY_DATE_FIELDS = (
    "trade_year trade_month month_name day_of_week_name day_of_week_num iso_week"
)
_METRICS_COLUMNS = """
    account_id total_trades net_pnl wins losses breakevens gross_profit gross_loss
    win_rate_pct profit_factor expectancy_r avg_trade_pnl
    sharpe_ratio calmar_ratio recovery_factor max_drawdown_pct max_drawdown_abs
""".split()


def date_ordered_window(*partition_cols: str) -> WindowSpec:
    """Return a window over the given partition columns, ordered by trade date with nulls last."""
    return Window.partitionBy(*partition_cols).orderBy(
        F.col("trade_date").asc_nulls_last()
    )


def days_so_far(*partition_cols: str) -> WindowSpec:
    """Return a cumulative date-ordered window, up to and including the current row."""
    return date_ordered_window(*partition_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


@cache
def _additive_aggregates() -> dict[str, Column]:
    """Return the aggregates that are additive across any partitioning of the trades."""
    outcomes = {"wins": WIN, "losses": LOSS, "breakevens": BREAKEVEN}
    return {
        "total_trades": F.count("*"),
        "net_pnl": F.sum("net_pnl"),
        **{name: totals.outcome_count(outcome) for name, outcome in outcomes.items()},
        "gross_profit": totals.gross_profit(),
        "gross_loss": totals.gross_loss(),
        "priced_trades": F.count("net_pnl"),
        "gaining_trades": totals.profitable_trade_count(),
        "losing_trades": totals.losing_trade_count(),
    }


def _is_preaggregated(rows: DataFrame) -> bool:
    return "first_opened" in rows.columns


def _aggregate_totals(
    rows: DataFrame, group_cols: list[str], **extra_aggregates: Column
) -> DataFrame:
    """Compute the totals and maximum balance per group, from either trades or subtotals."""
    aggregates = _additive_aggregates() | {"eod_balance": F.max("balance")}
    if _is_preaggregated(rows):
        aggregates = {
            name: F.sum(name).cast(rows.schema[name].dataType)
            for name in _additive_aggregates()
        }
        aggregates["eod_balance"] = F.max("eod_balance")
    return rows.groupBy(group_cols).agg(
        *(expr.alias(name) for name, expr in (aggregates | extra_aggregates).items())
    )


def _first_trade_aggregates(rows: DataFrame) -> dict[str, Column]:
    """Return aggregates for the post-trade balance and sort key of a group's first opened trade."""
    opening_time_nulls_last = F.coalesce(
        "opening_time", F.lit(f"{MAX_VALID_YEAR + 1}").cast(TIME)
    )
    balance_col = "balance"
    sort_key = time_sort_key(opening_time_nulls_last, F.col("id"))
    if _is_preaggregated(rows):
        balance_col = "starting_balance"
        sort_key = "first_opened"
    return {
        "starting_balance": F.min_by(balance_col, sort_key),
        "first_opened": F.min(sort_key),
    }


def subtotals(silver: DataFrame, by_day: bool = True) -> DataFrame:
    """Pre-aggregate trades by account, day and trade type as input for all gold tables.

    With ``by_day=False`` the result is much smaller and supports every table except the daily one.
    """
    group_cols = ACCOUNT_DAY_KEY if by_day else ["account_id"]
    return _aggregate_totals(
        silver, [*group_cols, "trade_type"], **_first_trade_aggregates(silver)
    )


def compute_daily_totals(silver: DataFrame) -> DataFrame:
    """Aggregate trade counts and amounts by account and opening date.

    ``eod_balance`` is the day's maximum balance. For the closing balance, use
    ``closing_equity_curve``.
    """
    daily_totals = _aggregate_totals(silver, ACCOUNT_DAY_KEY).withColumnRenamed(
        "net_pnl", "daily_pnl"
    )
    return daily_totals.select(*ACCOUNT_DAY_KEY, *DAILY_SUM_COLUMNS, "eod_balance")


def daily_pnl(silver: DataFrame) -> DataFrame:
    """Build the daily P&L table. Date fields are added last to keep the shuffle key small."""
    return (
        compute_daily_totals(silver)
        .withColumns(trade_date_fields(F.col("trade_date")))
        .select(
            *ACCOUNT_DAY_KEY,
            *_DAILY_DATE_FIELDS.split(),
            *DAILY_SUM_COLUMNS,
            "eod_balance",
        )
    )


def equity_curve(daily: DataFrame) -> DataFrame:
    """Compute the high-water mark, drawdown and cumulative P&L per account and day."""
    cumulative_window = days_so_far("account_id")
    drawdown = F.col("eod_balance") - F.col("peak_balance")
    running_cols = {
        "peak_balance": F.max("eod_balance").over(cumulative_window),
        "cumulative_pnl": F.sum("daily_pnl").over(cumulative_window).cast(PNL_SUM),
    }
    return daily.withColumns(running_cols).select(
        *ACCOUNT_DAY_KEY,
        "eod_balance",
        "peak_balance",
        drawdown.alias("drawdown_abs"),
        rounded_ratio(drawdown * 100, F.col("peak_balance"), 4).alias("drawdown_pct"),
        "cumulative_pnl",
    )


def compute_trade_statistics(
    silver: DataFrame, group_cols: list[str], **extra_aggregates: Column
) -> DataFrame:
    """Compute per-group counts, amounts and ratios that need no equity curve. Supports streaming.

    Expectancy is in units of R, the average loss. ``gross_loss`` is positive here.
    """
    totals_df = _aggregate_totals(silver, group_cols, **extra_aggregates).withColumn(
        "gross_loss", F.abs("gross_loss")
    )
    total_trades = F.col("total_trades")
    wins = F.col("wins")
    gross_profit = F.col("gross_profit")
    gross_loss = F.col("gross_loss")
    average_gain = zero_if_null(ratio(gross_profit, F.col("gaining_trades")))
    gain_in_r = ratio(average_gain, ratio(gross_loss, F.col("losing_trades")))
    return totals_df.withColumns(
        {
            "win_rate_pct": rounded_ratio(wins * 100, total_trades, 2),
            "profit_factor": rounded_ratio(gross_profit, gross_loss, 4),
            "expectancy_r": round_double(
                (wins * gain_in_r - F.col("losses")) / total_trades, 4
            ),
            "avg_trade_pnl": rounded_ratio(F.col("net_pnl"), F.col("priced_trades"), 4),
        }
    )


def trade_type_pnl(silver: DataFrame) -> DataFrame:
    """Compute P&L statistics per account and trade type (holding-time class)."""
    return compute_trade_statistics(silver, ["account_id", "trade_type"]).select(
        "account_id",
        "trade_type",
        "total_trades",
        F.col("net_pnl").alias("total_pnl"),
        "wins",
        "losses",
        "win_rate_pct",
        F.col("avg_trade_pnl").alias("avg_pnl"),
        "profit_factor",
    )


def max_drawdowns() -> list[Column]:
    """Return the maximum percentage and absolute drawdowns, which may occur on different days."""
    return [
        F.min(name).alias(f"max_{name}") for name in ("drawdown_pct", "drawdown_abs")
    ]


def risk_ratios(places: int) -> dict[str, Column]:
    """Return rounded Sharpe, Calmar and recovery ratios from trade, daily and drawdown metrics."""
    net_pnl = F.col("net_pnl")
    calmar = calmar_ratio(
        net_pnl,
        F.col("starting_balance"),
        F.col("trading_days"),
        F.col("max_drawdown_pct"),
    )
    return {
        "sharpe_ratio": round_double(F.col("sharpe_ratio"), places),
        "calmar_ratio": round_double(calmar, places),
        "recovery_factor": rounded_ratio(net_pnl, F.abs("max_drawdown_abs"), places),
    }


def performance_metrics(
    silver: DataFrame, daily: DataFrame, equity: DataFrame
) -> DataFrame:
    """Summarize each account. Returns are relative to the balance after its first trade."""
    trade_stats = compute_trade_statistics(
        silver, ["account_id"], **_first_trade_aggregates(silver)
    )
    daily_stats = daily.groupBy("account_id").agg(
        F.count("trade_date").alias("trading_days"),
        sharpe_ratio(F.col("daily_pnl")).alias("sharpe_ratio"),
    )
    drawdowns = equity.groupBy("account_id").agg(*max_drawdowns())
    return (
        trade_stats.join(daily_stats, "account_id", "left")
        .join(drawdowns, "account_id", "left")
        .withColumns(risk_ratios(places=4))
        .select(_METRICS_COLUMNS)
    )
