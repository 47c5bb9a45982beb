"""Saved views: sets of report filters, each scoped to one account.

All views are evaluated in a single join of trades and views on the account. To handle skew, trades
of hot accounts are distributed across tasks and partially aggregated before the next shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions import dates, totals
from tallylake.functions.ratios import zero_if_null
from tallylake.operators.running import row_number, with_running_aggregates
from tallylake.operators.skew import HotKeys
from tallylake.plans.gold import days_so_far
from tallylake.plans.silver import filter_has_trade_date, parse_valid_trades
from tallylake.report.grading import AMBER, GREEN, RED, status_color
from tallylake.schemas import PNL_SUM

# Maps each array column of a view to the trade column it filters.
LIST_FILTERS = {
    "symbols": "symbol",
    "trade_types": "trade_type",
    "directions": "direction",
}
_TITLE_DATE_FORMAT = "dd MMM yyyy"


def in_date_range() -> Column:
    """Check the trade date against the view's inclusive range. Nulls match only if unbounded."""
    date = F.col("trade_date")
    start = F.col("date_from")
    end = F.col("date_to")
    return (start.isNull() | (date >= start)) & (end.isNull() | (date <= end))


def matches_view_filters() -> Column:
    """Check whether a trade matches all view filters. A null or empty list matches everything."""
    predicate = in_date_range()
    for list_column, trade_column in LIST_FILTERS.items():
        predicate &= (zero_if_null(F.array_size(list_column)) == 0) | F.array_contains(
            list_column, F.col(trade_column)
        )
    return predicate


def select_view_trades(
    views: DataFrame, trades: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return one row per view and matching trade."""
    return hot_keys.join(trades, views).filter(matches_view_filters())


def left_join_to_views(views: DataFrame, metrics: DataFrame) -> DataFrame:
    """Left join metrics onto all view IDs, so that views without metrics get a row of nulls."""
    return views.select("view_id").join(metrics, "view_id", "left")


def _aggregate_selected_days(
    views: DataFrame, silver: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    return (
        select_view_trades(views, filter_has_trade_date(silver), hot_keys)
        .groupBy("view_id", "trade_date")
        .agg(
            F.count("*").alias("selected_trades"),
            totals.sum_or_zero().alias("selected_pnl"),
        )
    )


def build_report_titles(
    views: DataFrame, silver: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return each view's actual trade date range, formatted for the report title."""
    start, end = (
        F.date_format(name, _TITLE_DATE_FORMAT) for name in ("first_date", "last_date")
    )
    titles = (
        select_view_trades(views, silver, hot_keys)
        .groupBy("view_id")
        .agg(
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
        )
        .withColumn("title_period", F.concat(start, F.lit(" — "), end))
    )
    return left_join_to_views(views, titles)


def compute_pnl_by_weekday(
    views: DataFrame, silver: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Compute the net P&L and bar colour per view and weekday."""
    date, pnl = F.col("trade_date"), F.col("net_pnl")
    status = F.when(pnl > 0, GREEN).when(pnl == 0, AMBER).otherwise(RED)
    weekday_cols = dates.iso_weekday(date).alias("day_num"), dates.day_name(date).alias(
        "day_name"
    )
    return (
        _aggregate_selected_days(views, silver, hot_keys)
        .groupBy("view_id", *weekday_cols)
        .agg(
            F.sum("selected_trades").alias("total_trades"),
            F.count("*").alias("trading_days"),
            totals.sum_or_zero("selected_pnl").alias("net_pnl"),
        )
        .withColumn("color", status_color(status))
    )


def build_equity_charts(
    views: DataFrame, silver: DataFrame, equity: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return the account equity curve in each view's date range, with the selected trades' P&L."""
    running_pnl = F.sum("selected_pnl").over(days_so_far("view_id"))
    return (
        views.join(filter_has_trade_date(equity), "account_id")
        .filter(in_date_range())
        .join(
            _aggregate_selected_days(views, silver, hot_keys),
            ["view_id", "trade_date"],
            "left",
        )
        .select(
            "view_id",
            "trade_date",
            "eod_balance",
            "peak_balance",
            "drawdown_pct",
            "cumulative_pnl",
            zero_if_null("selected_trades").alias("selected_trades"),
            zero_if_null("selected_pnl").alias("selected_pnl"),
            zero_if_null(running_pnl).cast(PNL_SUM).alias("selected_cumulative_pnl"),
        )
    )


def drill_through(views: DataFrame, bronze: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Return each view's underlying raw trades and source files, numbered by opening time."""
    detail_cols = """
        order_id symbol opening_time_raw net_pnl trade_type trade_outcome source_file loaded_at
    """.split()
    trades = select_view_trades(views, parse_valid_trades(bronze), hot_keys)
    trades = trades.select("account_id", "view_id", "id", "opening_time", *detail_cols)
    sort_keys = [F.col("opening_time").asc_nulls_last(), "id"]
    numbered = with_running_aggregates(
        trades, hot_keys, sort_keys, within=["view_id"], line_no=row_number()
    )
    return numbered.select("view_id", "id", "line_no", *detail_cols)
