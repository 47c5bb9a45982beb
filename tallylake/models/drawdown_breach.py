"""Predict which accounts will reach their first 10 percent drawdown next month.

Each example is an account at the end of a month in which it traded, with no breach so far. Its
features describe the equity curve up to that point: headroom to the drawdown limit, volatility,
trading frequency and trend.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.dates import month_start
from tallylake.functions.ratios import clamp, zero_if_null, percent
from tallylake.models.logistic import with_probability
from tallylake.plans.gold import date_ordered_window
from tallylake.plans.silver import filter_has_trade_date
from tallylake.sources.scratch import materialize

SCORED_FROM = date(2026, 9, 1)
BREACH_PCT = 10
# Prior for an account's daily volatility, in percent of its peak balance, weighted as one day.
_PRIOR_VOLATILITY = 1.0


def predict_breach_probabilities(
    equity: DataFrame, scored_from: date = SCORED_FROM
) -> DataFrame:
    """Score the examples from ``scored_from`` onward, training only on earlier months."""
    features = _feature_columns()
    examples = materialize(_build_examples(equity).withColumns(features))
    is_scored = F.col("month") >= scored_from
    scored = with_probability(
        examples.filter(~is_scored),
        examples.filter(is_scored),
        "breached",
        list(features),
    )
    return scored.select(
        "account_id",
        "month",
        "breached",
        F.col("probability").alias("breach_probability"),
    )


def _build_examples(equity: DataFrame) -> DataFrame:
    cumulative_pnl = F.col("cumulative_pnl")
    daily_pnl = cumulative_pnl - zero_if_null(
        F.lag(cumulative_pnl).over(date_ordered_window("account_id"))
    )
    daily_pnl_pct = clamp(
        zero_if_null(percent(daily_pnl, F.abs("peak_balance"))), BREACH_PCT
    )
    monthly_stats = (
        filter_has_trade_date(equity)
        .filter(F.col("drawdown_pct").isNotNull())
        .withColumn("move", daily_pnl_pct)
        .groupBy("account_id", month_start("trade_date").alias("month"))
        .agg(
            F.count("*").alias("days"),
            F.sum("move").alias("moves"),
            F.sum(F.col("move") ** 2).alias("squared_moves"),
            F.min("drawdown_pct").alias("deepest"),
            F.max_by("drawdown_pct", "trade_date").alias("latest"),
            F.max("trade_date").alias("last_day"),
        )
    )
    account_window = Window.partitionBy("account_id").orderBy("month")
    is_active_next_month = F.lead("month").over(account_window) == F.add_months(
        "month", 1
    )
    breaches_next_month = is_active_next_month & (
        F.lead("deepest").over(account_window) <= -BREACH_PCT
    )
    window_cols = {
        "breached": F.when(breaches_next_month, 1).otherwise(0),
        "deepest_so_far": F.min("deepest").over(account_window),
        "days_so_far": F.sum("days").over(account_window),
        "moves_so_far": F.sum("moves").over(account_window),
        "squared_moves_so_far": F.sum("squared_moves").over(account_window),
    }
    return monthly_stats.withColumns(window_cols).filter(
        F.col("deepest_so_far") > -BREACH_PCT
    )


def _feature_columns() -> dict[str, Column]:
    days_with_prior = F.col("days_so_far") + 1
    volatility = F.sqrt(
        (F.col("squared_moves_so_far") + _PRIOR_VOLATILITY**2) / days_with_prior
    )
    headroom = BREACH_PCT + F.least("latest", F.lit(0.0))
    return {
        "room": headroom,
        "room_in_swings": F.log1p(headroom / (volatility * F.sqrt("days"))),
        "log_swing": F.log(volatility),
        "log_days": F.log("days"),
        "log_idle_days": F.log1p(F.datediff(F.last_day("month"), "last_day")),
        "log_experience": F.log(days_with_prior),
        "trend": F.col("moves_so_far") / (volatility * F.sqrt(days_with_prior)),
    }
