"""Predict trade win probabilities, training on earlier trades and scoring later ones.

Scoring uses only features known when a trade opened: its instrument, direction, hour, channel and
label, its account's historical win rate, and its size relative to the account's typical size.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.classes import WIN
from tallylake.functions.ratios import clamp, zero_if_null
from tallylake.models.logistic import with_probability
from tallylake.operators.skew import HotKeys
from tallylake.plans.silver import filter_has_timestamps, parse_valid_trades
from tallylake.sources.scratch import materialize

SCORED_FROM = date(2026, 10, 1)
# Smooth each account's win rate with a prior of this many trades at the firm-wide rate.
_PRIOR_TRADES = 15
# Clamp sizes to within this many natural-log units of the typical size.
_SIZE_LIMIT = 2.0
_CATEGORICAL_FEATURES = ["symbol", "direction", "channel", "label", "hour"]


def predict_win_probabilities(
    bronze: DataFrame, scored_from: date = SCORED_FROM
) -> DataFrame:
    """Score trades opened on or after ``scored_from``, training only on those closed before it."""
    is_scored = F.col("trade_date") >= scored_from
    trades = materialize(
        filter_has_timestamps(parse_valid_trades(bronze)).select(
            "id",
            "account_id",
            "symbol",
            "direction",
            "channel",
            "label",
            F.hour("opening_time").alias("hour"),
            F.log("requested_quantity").alias("log_size"),
            (F.col("trade_outcome") == WIN).cast("int").alias("is_win"),
            is_scored.alias("is_scored"),
            (~is_scored & (F.col("closing_time").cast("date") < scored_from)).alias(
                "is_known"
            ),
        )
    )
    features = _with_account_features(trades)
    scored = with_probability(
        materialize(features.filter("is_known")),
        features.filter("is_scored"),
        label="is_win",
        numbers=["account_log_odds", "relative_size"],
        categories=_CATEGORICAL_FEATURES,
    )
    return scored.select(
        "id", "account_id", "is_win", F.col("probability").alias("win_probability")
    )


def _with_account_features(trades: DataFrame) -> DataFrame:
    training_trades = trades.filter("is_known")
    account_stats = training_trades.groupBy("account_id").agg(
        F.count("*").alias("known_trades"), F.sum("is_win").alias("known_wins")
    )
    avg_log_sizes = training_trades.groupBy("account_id", "symbol").agg(
        F.avg("log_size").alias("usual_log_size")
    )
    firm_win_rate = training_trades.agg(
        (zero_if_null(F.sum("is_win")) + 1) / (F.count("*") + 2)
    ).first()[0]

    # Leave each training trade out of its own account's win rate to avoid target leakage.
    is_training = F.col("is_known").cast("int")
    wins = (
        zero_if_null("known_wins")
        - is_training * F.col("is_win")
        + _PRIOR_TRADES * firm_win_rate
    )
    total = zero_if_null("known_trades") - is_training + _PRIOR_TRADES
    relative_size = zero_if_null(F.col("log_size") - F.col("usual_log_size"))
    hot_keys = HotKeys.of(trades)
    return hot_keys.join(
        hot_keys.join(trades, account_stats, how="left"),
        avg_log_sizes,
        ["symbol"],
        "left",
    ).withColumns(
        {
            "account_log_odds": F.log(wins / (total - wins)),
            "relative_size": clamp(relative_size, _SIZE_LIMIT),
        }
    )
