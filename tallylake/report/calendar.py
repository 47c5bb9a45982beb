"""The report's date dimension, forward-filled equity curve and calendar rollups."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions import dates
from tallylake.functions.ratios import zero_if_null
from tallylake.functions.times import MAX_VALID_YEAR
from tallylake.functions.totals import sum_or_zero
from tallylake.plans.gold import date_ordered_window, days_so_far
from tallylake.plans.silver import filter_has_trade_date
from tallylake.schemas import PNL_SUM

CALENDAR_START = date(2026, 1, 1)


def build_dim_date(bronze: DataFrame, start_date: date = CALENDAR_START) -> DataFrame:
    """Build the date dimension: one row per day from ``start_date`` to the end of the current year.

    The current year comes from the latest load time, so the same data gives the same calendar.
    """
    year_end = F.make_date(F.year(F.max("loaded_at")), F.lit(12), F.lit(31))
    date_col = F.col("date")
    return (
        bronze.agg(year_end.alias("end"))
        .filter(F.col("end") >= start_date)
        .select(F.explode(F.sequence(F.lit(start_date), "end")).alias("date"))
        .select(
            date_col,
            F.year(date_col).alias("year"),
            F.month(date_col).alias("month_num"),
            dates.month_name(date_col).alias("month_name"),
            dates.month_short(date_col).alias("month_short"),
            dates.quarter_label(date_col).alias("quarter"),
            dates.day_name(date_col).alias("day_name"),
            dates.iso_weekday(date_col).alias("day_num"),
            dates.report_week(date_col).alias("week_num"),
            dates.month_sort_key(date_col).alias("month_sort"),
        )
    )


def join_calendar(
    fact_df: DataFrame, calendar: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the calendar on ``trade_date``. In an inner join, calendar filters also filter the facts.

    Only valid trade dates are broadcast, which limits the broadcast to 200 years of days.
    """
    trade_date = F.when(F.year("date") <= MAX_VALID_YEAR, F.col("date"))
    valid_dates = calendar.withColumn("trade_date", trade_date).dropna(
        subset="trade_date"
    )
    return fact_df.drop(*calendar.columns).join(
        F.broadcast(valid_dates), "trade_date", how
    )


def calendar_equity(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Forward-fill balances over every calendar day from an account's first trade to its last.

    Each trading day is exploded over the non-trading days that follow it, which avoids joining
    accounts to the calendar.
    """
    cumulative_window = days_so_far("account_id")
    trade_date = F.col("trade_date")
    gap_end = F.coalesce(
        F.lead(trade_date).over(date_ordered_window("account_id")) - 1, trade_date
    )
    calendar_start, calendar_end = map(
        F.lit, calendar.agg(F.min("date"), F.max("date")).first()
    )
    intervals = filter_has_trade_date(daily).withColumns(
        {
            "balance": F.last("eod_balance", ignorenulls=True).over(cumulative_window),
            "peak_balance": F.max("eod_balance").over(cumulative_window),
            "cumulative_pnl": zero_if_null(
                F.sum("daily_pnl").over(cumulative_window)
            ).cast(PNL_SUM),
            "last_idle_day": gap_end,
        }
    )
    fill_start = F.greatest(trade_date, calendar_start)
    fill_end = F.least("last_idle_day", calendar_end)
    overlaps_calendar = (trade_date <= calendar_end) & (
        F.col("last_idle_day") >= calendar_start
    )
    filled_df = intervals.withColumn(
        "date", F.explode(F.when(overlaps_calendar, F.sequence(fill_start, fill_end)))
    )
    is_trading_day = F.col("date") == trade_date
    return filled_df.select(
        "account_id",
        "date",
        zero_if_null(F.when(is_trading_day, F.col("total_trades"))).alias(
            "total_trades"
        ),
        zero_if_null(F.when(is_trading_day, F.col("daily_pnl"))).alias("daily_pnl"),
        "balance",
        "peak_balance",
        (F.col("balance") - F.col("peak_balance")).alias("drawdown_abs"),
        "cumulative_pnl",
    )


def build_calendar_rollup(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Roll up each account's results by year, quarter, month and week, with year-to-date P&L."""
    trade_date = F.col("trade_date")
    periods = F.array(
        _period_struct("year", F.lit(1), F.col("year").cast("string")),
        _period_struct("quarter", F.quarter(trade_date), F.col("quarter")),
        _period_struct("month", F.col("month_num"), dates.month_label(trade_date)),
        _period_struct("week", F.col("week_num"), dates.week_label(trade_date)),
    )
    ytd_window = Window.partitionBy("account_id", "level", "year").orderBy("period_no")
    return (
        join_calendar(daily, calendar)
        # Repartition by account so all four rollup levels and the window share one shuffle.
        .repartition("account_id")
        .select("*", F.inline(periods))
        .groupBy("account_id", "level", "year", "period_no", "period_label")
        .agg(
            F.sum("total_trades").alias("total_trades"),
            F.count("*").alias("trading_days"),
            F.sum("wins").alias("wins"),
            sum_or_zero("daily_pnl").alias("net_pnl"),
        )
        .withColumn("year_to_date_pnl", F.sum("net_pnl").over(ytd_window).cast(PNL_SUM))
    )


def _period_struct(level: str, period_no: Column, period_label: Column) -> Column:
    return F.struct(
        F.lit(level).alias("level"),
        period_no.alias("period_no"),
        period_label.alias("period_label"),
    )
