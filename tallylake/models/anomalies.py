"""Anomaly scores for trades that deviate from their account's profile, used to prioritize audits.

Each account is profiled on four features: position size, holding time, instrument and opening hour.
Each feature yields a surprisal in nats, measuring how much less likely the trade is than the
account's most typical one, and the score is their sum. A trade is always compared with the
account's *other* trades (leave-one-out), so an outlier cannot skew its own baseline.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.classes import holding_time
from tallylake.functions.ratios import zero_if_null, ratio
from tallylake.functions.times import milliseconds
from tallylake.operators.skew import HotKeys

# Flag trades at or above this score (roughly a 4.5-sigma event) if the account has enough history.
ANOMALY_THRESHOLD = 10.0
MIN_TRADES = 20
# Prior for each profile: a standard deviation in natural-log units, and its weight in trades.
_PRIOR_SPREAD, _PRIOR_TRADES = 1.0, 2
_HOURS_PER_SLOT = 3
_SLOTS = 24 // _HOURS_PER_SLOT


def compute_anomaly_scores(silver: DataFrame) -> DataFrame:
    """Compute each trade's four surprisals, total score, top contributing feature and audit flag."""
    trades = silver.select(
        "id",
        "account_id",
        "order_id",
        "symbol",
        F.xxhash64("symbol").alias("instrument"),
        F.log(F.abs("closing_volume_usd")).alias("size"),
        F.log1p(F.abs(milliseconds(holding_time())) / 1000).alias("holding"),
        F.floor(F.hour("opening_time") / _HOURS_PER_SLOT).cast("int").alias("slot"),
    )
    slot_counts = F.col("slot_counts")
    surprisals = {
        "size": _numeric_surprisal("size"),
        "holding_time": _numeric_surprisal("holding"),
        "instrument": _categorical_surprisal(
            F.col("instrument_trades"), F.col("favourite_trades")
        ),
        "hour": _categorical_surprisal(
            F.get(slot_counts, F.col("slot")), F.array_max(slot_counts)
        ),
    }
    surprisal_cols = {feature: F.col(f"{feature}_surprise") for feature in surprisals}
    score = sum(surprisal_cols.values())
    contributions = (
        F.struct(col.alias("part"), F.lit(feature).alias("habit"))
        for feature, col in surprisal_cols.items()
    )
    top_contribution = F.greatest(*contributions)
    return (
        HotKeys.of(trades)
        .join(trades, _build_account_profiles(trades), ["instrument"])
        .withColumns(
            {
                f"{feature}_surprise": F.round(col, 4)
                for feature, col in surprisals.items()
            }
        )
        .select(
            "id",
            "account_id",
            "order_id",
            "symbol",
            "account_trades",
            *surprisal_cols.values(),
            F.round(score, 4).alias("anomaly_score"),
            F.when(score > 0, top_contribution["habit"]).alias("main_reason"),
            (
                (score >= ANOMALY_THRESHOLD) & (F.col("account_trades") >= MIN_TRADES)
            ).alias("is_flagged"),
        )
    )


def _build_account_profiles(trades: DataFrame) -> DataFrame:
    """Return one row per account and instrument, with its trade count and account-level statistics."""
    moments = [
        aggregate.alias(f"{feature}_{moment}")
        for feature in ("size", "holding")
        for moment, aggregate in {
            "count": F.count(feature),
            "sum": F.sum(feature),
            "squares": F.sum(F.col(feature) * F.col(feature)),
        }.items()
    ]
    slot_counts = F.array(
        *(F.count_if(F.col("slot") == slot) for slot in range(_SLOTS))
    )
    account_stats = trades.groupBy("account_id").agg(
        F.count("*").alias("account_trades"), slot_counts.alias("slot_counts"), *moments
    )
    max_instrument_trades = F.max("instrument_trades").over(
        Window.partitionBy("account_id")
    )
    return (
        trades.groupBy("account_id", "instrument")
        .agg(F.count("*").alias("instrument_trades"))
        .withColumn("favourite_trades", max_instrument_trades)
        .join(account_stats, "account_id")
    )


def _numeric_surprisal(feature: str) -> Column:
    """Return half the squared leave-one-out z-score of a log-scaled feature, or 0 if undefined."""
    value = F.col(feature)
    other_count = F.col(f"{feature}_count") - 1
    mean = ratio(F.col(f"{feature}_sum") - value, other_count)
    sum_squared_deviations = (
        F.col(f"{feature}_squares") - value * value - other_count * mean * mean
    )
    variance = (sum_squared_deviations + _PRIOR_TRADES * _PRIOR_SPREAD**2) / (
        other_count + _PRIOR_TRADES
    )
    return zero_if_null(ratio((value - mean) ** 2, variance * 2))


def _categorical_surprisal(category_count: Column, mode_count: Column) -> Column:
    """Return the log frequency ratio of the account's most common category to this one."""
    return zero_if_null(F.log(ratio(mode_count, category_count)))
