"""A narrative performance report per account: verdict, worst habit and main strength.

A habit is a group of an account's trades that share an attribute the trader controls: holding time,
symbol, weekday or time of day. Habits are ranked by excess P&L relative to the same number of
average trades, so that a large group does not rank first on size alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions import dates, totals
from tallylake.functions.ratios import ratio
from tallylake.report.grading import EXCELLENT, GOOD, UNRATED

# Minimum fraction of rated benchmarks that a profitable account must meet for a "Strong" verdict.
STRONG_SHARE = 0.75
_HOURS_PER_PART_OF_DAY = 6


def build_performance_verdicts(
    summary: DataFrame, grades: DataFrame, silver: DataFrame
) -> DataFrame:
    """Build one report per account summary row, with key metrics and three short paragraphs."""
    benchmarks = grades.groupBy("account_id").agg(
        F.count_if(F.col("grade").isin(GOOD, EXCELLENT)).alias("benchmarks_met"),
        F.count_if(F.col("grade") != UNRATED).alias("benchmarks_rated"),
    )
    return (
        summary.join(benchmarks, "account_id", "left")
        .fillna(0, ["benchmarks_met", "benchmarks_rated"])
        .join(_find_best_and_worst_habits(silver), "account_id", "left")
        .select(
            "account_id",
            _verdict().alias("verdict"),
            "total_trades",
            "trading_days",
            "net_pnl",
            "net_pct",
            "win_loss_ratio",
            "benchmarks_met",
            "benchmarks_rated",
            *_habit_columns("worst_habit"),
            *_habit_columns("best_habit"),
            _overall_text().alias("overall_verdict"),
            _finding_text().alias("critical_finding"),
            _strength_text().alias("strength"),
        )
    )


def _habits() -> dict[str, Column]:
    """Map each habit dimension's label template to its grouping expression."""
    start_hours = range(0, 24, _HOURS_PER_PART_OF_DAY)
    buckets = [
        f"{hour:02d}:00 to {hour + _HOURS_PER_PART_OF_DAY:02d}:00"
        for hour in start_hours
    ]
    bucket_index = (F.hour("opening_time") / _HOURS_PER_PART_OF_DAY).cast("int")
    return {
        "%s trades": F.col("trade_type"),
        "Trades in %s": F.col("symbol"),
        "Trades opened on %ss": dates.day_name(F.col("trade_date")),
        "Trades opened from %s UTC": F.get(F.lit(buckets), bucket_index),
    }


def _find_best_and_worst_habits(silver: DataFrame) -> DataFrame:
    """Find each account's worst losing habit and best profitable habit, ranked by excess P&L."""
    dimensions = _habits()
    label = F.printf(F.lit(list(dimensions))[F.col("kind")], "value")
    habits = (
        silver.select(
            "*", F.posexplode(F.array(*dimensions.values())).alias("kind", "value")
        )
        .groupBy("account_id", "kind", "value")
        .agg(
            F.count("*").alias("trades"),
            totals.sum_or_zero().alias("pnl"),
            totals.win_rate().alias("win_rate"),
        )
        .withColumn("name", F.when(F.col("value").isNotNull(), label))
    )
    pnl = F.col("pnl")
    trade_count = F.col("trades")
    kind = F.col("kind")
    window = Window.partitionBy("account_id", "kind")
    excess_pnl = pnl - ratio(trade_count, F.sum(trade_count).over(window)) * F.sum(
        pnl
    ).over(window)

    def get_top_habit(is_candidate: Column, sort_key: Column) -> Column:
        habit = F.struct(
            sort_key.alias("order"), kind, "name", trade_count, pnl, "win_rate"
        )
        return F.min(F.when(is_candidate & F.col("name").isNotNull(), habit))

    return (
        habits.repartition("account_id")
        .withColumn("excess", excess_pnl)
        .groupBy("account_id")
        .agg(
            get_top_habit(pnl < 0, F.col("excess")).alias("worst_habit"),
            get_top_habit(pnl > 0, -F.col("excess")).alias("best_habit"),
        )
    )


def _habit_columns(habit: str) -> list[Column]:
    metrics = (
        F.col(habit)[name].alias(f"{habit}_{name}") for name in ("trades", "pnl")
    )
    return [F.col(habit)["name"].alias(habit), *metrics]


def _verdict() -> Column:
    pnl = F.col("net_pnl")
    is_strong = F.col("benchmarks_met") >= F.col("benchmarks_rated") * STRONG_SHARE
    return (
        F.when(F.col("total_trades") == 0, "No trades")
        .when(pnl < 0, "Losing")
        .when(pnl == 0, "Flat")
        .when(is_strong, "Strong")
        .otherwise("Profitable")
    )


def _format_dollars(amount: Column) -> Column:
    return F.concat(F.lit("$"), F.format_number(F.abs(amount), 2))


def _overall_text() -> Column:
    pct_suffix = F.concat(
        F.lit(" ("), F.format_number("net_pct", 2), F.lit("% of its deposit)")
    )
    text = F.format_string(
        "The account %s %s%s in %d trades on %d days and meets %d of %d benchmarks.",
        F.when(F.col("net_pnl") < 0, "lost").otherwise("gained"),
        _format_dollars(F.col("net_pnl")),
        F.coalesce(pct_suffix, F.lit("")),
        "total_trades",
        "trading_days",
        "benchmarks_met",
        "benchmarks_rated",
    )
    return F.when(F.col("total_trades") > 0, text).otherwise(
        "The account has no trades to judge."
    )


def _habit_text(habit: Column, verb: str) -> Column:
    text = F.format_string(
        f"%s {verb} %s in %d of %d trades, with a win rate of %.0f%%.",
        habit["name"],
        _format_dollars(habit["pnl"]),
        habit["trades"],
        "total_trades",
        habit["win_rate"] * 100,
    )
    return F.when(habit.isNotNull(), text)


def _finding_text() -> Column:
    return F.coalesce(
        _habit_text(F.col("worst_habit"), "lost"), F.lit("No habit loses money.")
    )


def _strength_text() -> Column:
    wins_are_larger = F.col("win_loss_ratio") > 1
    payoff_text = F.format_string(
        "The average win of %s is %.2f times the average loss of %s.",
        _format_dollars(F.col("avg_win")),
        "win_loss_ratio",
        _format_dollars(F.col("avg_loss")),
    )
    habit = F.col("best_habit")
    text = F.concat_ws(
        " ", _habit_text(habit, "gained"), F.when(wins_are_larger, payoff_text)
    )
    return F.when(habit.isNotNull() | wins_are_larger, text).otherwise(
        "No strength shows yet."
    )
