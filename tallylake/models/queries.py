"""Query entry points that run the estimates and models against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.models.anomalies import compute_anomaly_scores
from tallylake.models.bootstrap import compute_expectancy_intervals
from tallylake.models.drawdown_breach import predict_breach_probabilities
from tallylake.models.risk_fraction import compute_optimal_risk_fractions
from tallylake.models.styles import cluster_account_styles
from tallylake.models.win_probability import predict_win_probabilities
from tallylake.plans.layers import Layers


def expectancy_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 90% confidence interval for each account's average trade in R to test for an edge."""
    return compute_expectancy_intervals(Layers(spark, data_dir).silver)


def optimal_risk_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of capital risked per trade that maximizes each account's past growth."""
    return compute_optimal_risk_fractions(Layers(spark, data_dir).silver)


def win_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent trade's win probability with a model trained on earlier trades."""
    return predict_win_probabilities(Layers(spark, data_dir).bronze)


def account_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into four trading styles."""
    return cluster_account_styles(Layers(spark, data_dir).silver)


def drawdown_breach_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict, per account and recent month end, the probability of a first 10% drawdown next month."""
    return predict_breach_probabilities(Layers(spark, data_dir).equity)


def trade_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each trade against its account's usual size, instruments, hours and holding time."""
    layers = Layers(spark, data_dir).parse_once(
        "order_id", "symbol", "closing_volume_usd"
    )
    return compute_anomaly_scores(layers.silver)
