"""Tests for ML models: holdout accuracy, data leakage and degenerate input."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallylake.models.anomalies import compute_anomaly_scores
from tallylake.models.drawdown_breach import predict_breach_probabilities
from tallylake.models.styles import FEATURE_COLUMNS, cluster_account_styles
from tallylake.models.win_probability import predict_win_probabilities
from tallylake.plans.layers import Layers
from tallylake.plans.silver import silver_trades
from tallylake.queries import QUERIES
from tests.support.builders import bronze, make_trade, write_input_tables
from tests.support.compare import assert_tables_equal, run_reference_sql, values


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positive_ranks = scores.rank()[labels == 1]
    return (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (labels == 0).sum()


def log_loss(labels: pd.Series, probabilities) -> float:
    return -np.mean(np.log(np.where(labels == 1, probabilities, 1 - probabilities)))


def test_win_model_beats_base_rate_on_holdout_trades(spark, large_dir):
    predictions = QUERIES["win_probability_model"](spark, large_dir).toPandas()
    labels = predictions["is_win"]
    probabilities = predictions["win_probability"]
    assert roc_auc(labels, probabilities) >= 0.6
    assert log_loss(labels, probabilities) < log_loss(labels, labels.mean())


@pytest.mark.usefixtures("like_a_cluster")
def test_win_model_scores_all_holdout_trades_without_target_leakage(spark, odd_dir):
    bronze_df = Layers(spark, odd_dir).bronze
    predictions_df = predict_win_probabilities(bronze_df)
    trades = (
        run_reference_sql("silver_trades", odd_dir)
        .to_pandas()
        .dropna(subset="closing_time")
    )
    holdout = trades[trades["opening_time"] >= "2026-10-01"].set_index("id")
    assert (
        dict(values(predictions_df, "id", "is_win"))
        == (holdout["trade_outcome"] == "Win").to_dict()
    )
    assert all(
        0 <= probability <= 1
        for probability in values(predictions_df, "win_probability")
    )

    outcome_overrides = {"net_pnl": 1, "balance": 2, "closing_volume_usd": 3}
    outcome_overrides["closing_time_raw"] = "1/1/2026 0:00:00"
    is_holdout = F.col("id").isin(holdout.index.tolist())
    modified_df = bronze_df.withColumns(
        {
            name: F.when(is_holdout, value).otherwise(F.col(name))
            for name, value in outcome_overrides.items()
        }
    )
    assert_tables_equal(
        predict_win_probabilities(modified_df).drop("is_win"),
        predictions_df.drop("is_win"),
    )


def test_win_probability_defaults_to_half_without_training_data(spark):
    predictions_df = predict_win_probabilities(
        bronze(spark, [make_trade(1)]), scored_from=date(2026, 1, 1)
    )
    assert values(predictions_df, "win_probability") == [0.5]


def test_breach_model_beats_base_rate_on_holdout_months(spark, large_dir):
    predictions_df = QUERIES["drawdown_breach_model"](spark, large_dir)
    fully_observed = predictions_df.where("month <= '2026-11-01'").toPandas()
    labels = fully_observed["breached"]
    probabilities = fully_observed["breach_probability"]
    assert roc_auc(labels, probabilities) >= 0.75
    assert log_loss(labels, probabilities) < log_loss(labels, labels.mean())


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_breach_samples_and_labels_match_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    equity_curve = run_reference_sql("gold_equity_curve", data_dir).to_pandas(
        date_as_object=False
    )
    equity_curve = equity_curve.dropna(subset=["trade_date", "drawdown_pct"])
    expected = []
    for account_id, daily_equity in equity_curve.groupby("account_id"):
        months = daily_equity["trade_date"].dt.to_period("M")
        breach_months = set(months[daily_equity["drawdown_pct"] <= -10])
        for month in sorted(set(months[months >= "2026-09"])):
            if all(breach_month > month for breach_month in breach_months):
                expected.append(
                    (account_id, month.start_time.date(), month + 1 in breach_months)
                )
    predictions_df = QUERIES["drawdown_breach_model"](spark, data_dir)
    assert values(predictions_df, "account_id", "month", "breached") == expected
    assert all(
        0 <= probability <= 1
        for probability in values(predictions_df, "breach_probability")
    )


def test_breach_model_has_no_lookahead_bias(spark, sample_dir):
    equity_df = Layers(spark, sample_dir).equity
    point_in_time_df = predict_breach_probabilities(
        equity_df.where("trade_date < '2026-10-01'")
    )
    full_history_df = predict_breach_probabilities(equity_df).where(
        "month = '2026-09-01'"
    )
    assert_tables_equal(
        full_history_df.drop("breached"), point_in_time_df.drop("breached")
    )


def check_and_score_clustering(styles: pd.DataFrame, num_clusters: int) -> float:
    """Assert that the clustering has converged and return its explained variance ratio."""
    points = styles[FEATURE_COLUMNS].to_numpy()
    centroids = styles.groupby("cluster")[FEATURE_COLUMNS].mean()
    assert list(centroids.index) == list(range(num_clusters))
    distances = np.linalg.norm(points[:, None] - centroids.to_numpy(), axis=2)
    assigned_distances = distances[np.arange(len(points)), styles["cluster"]]
    assert styles["distance"].to_numpy() == pytest.approx(assigned_distances, abs=1e-12)
    assert (assigned_distances <= distances.min(axis=1) + 0.01).all()
    return 1 - (assigned_distances**2).mean() / max(points.var(axis=0).sum(), 1e-12)


def test_style_clusters_explain_most_variance(spark, large_dir):
    styles = QUERIES["account_style_clusters"](spark, large_dir).toPandas()
    assert check_and_score_clustering(styles, 4) >= 0.75

    trades = (
        run_reference_sql("silver_trades", large_dir)
        .to_pandas()
        .dropna(subset="trade_duration_hours")
    )
    one_hot = pd.get_dummies(
        trades[["trade_type", "trade_outcome"]], prefix="", prefix_sep=""
    )
    by_account = one_hot[["Scalp", "Swing", "Win"]].groupby(trades["account_id"])
    points = styles.sort_values("account_id")[FEATURE_COLUMNS].to_numpy()
    assert points == pytest.approx(
        by_account.mean()[by_account.size() >= 10].to_numpy()
    )


@pytest.mark.parametrize("distinct_points", [1, 3, 5])
def test_style_clustering_handles_few_distinct_points(spark, distinct_points):
    win_counts = [0] * 40 + list(range(distinct_points))
    rows = [
        make_trade(
            account_id * 10 + n,
            account_id=account_id,
            net_pnl=10 if n < win_count else -10,
        )
        for account_id, win_count in enumerate(win_counts)
        for n in range(10)
    ]
    styles = cluster_account_styles(silver_trades(bronze(spark, rows))).toPandas()
    assert check_and_score_clustering(styles, min(distinct_points, 4)) > 0.9
    assert styles.groupby("win_rate")["cluster"].nunique().max() == 1


def test_injected_anomalies_are_flagged_with_correct_reason(spark):
    normal_trades = [make_trade(n, closing_volume_usd=1000 + n) for n in range(10, 300)]
    night_times = {
        "opening_time_raw": "02/03/2026 02:00:00",
        "closing_time_raw": "02/03/2026 02:30:00",
    }
    injected_trades = [
        make_trade(1, closing_volume_usd=90_000),
        make_trade(2, closing_time_raw="20/03/2026 09:00:00"),
        make_trade(3, symbol="NEVER_BEFORE", **night_times),
        make_trade(4, account_id=2, closing_volume_usd=90_000),
    ]
    scores_df = compute_anomaly_scores(
        silver_trades(bronze(spark, normal_trades + injected_trades))
    )
    flagged = values(scores_df.where("is_flagged"), "id", "main_reason")
    assert flagged == [(1, "size"), (2, "holding_time"), (3, "instrument")]


@pytest.mark.usefixtures("like_a_cluster")
def test_all_edge_case_trades_get_finite_anomaly_scores(spark, odd_dir):
    scores = QUERIES["trade_anomaly_scores"](spark, odd_dir).toPandas()
    assert sorted(scores["id"]) == sorted(
        run_reference_sql("silver_trades", odd_dir)["id"].to_pylist()
    )
    assert scores["anomaly_score"].between(0, 1e9).all()


def test_verdict_reports_losing_and_profitable_trade_types(spark, tmp_path):
    scalps = [make_trade(n, net_pnl=-20, balance=1000 - 20 * n) for n in range(1, 11)]
    swings = [
        make_trade(n, net_pnl=50, closing_time_raw="09/03/2026 09:00:00")
        for n in (11, 12)
    ]
    accounts = [{"account_id": 1, "initial_deposit": 1000}, {"account_id": 2}]
    data_dir = write_input_tables(
        tmp_path, bronze_trades=scalps + swings, accounts=accounts
    )
    active, inactive = (
        QUERIES["performance_verdict"](spark, data_dir).orderBy("account_id").collect()
    )
    assert (active.verdict, inactive.verdict) == ("Losing", "No trades")
    assert active.overall_verdict.startswith(
        "The account lost $100.00 (-10.00% of its deposit)"
    )
    assert active.critical_finding == (
        "Scalp trades lost $200.00 in 10 of 12 trades, with a win rate of 0%."
    )
    assert active.strength == (
        "Swing trades gained $100.00 in 2 of 12 trades, with a win rate of 100%. "
        "The average win of $50.00 is 2.50 times the average loss of $20.00."
    )


def test_verdicts_match_account_summary(spark, odd_dir):
    verdicts_df = QUERIES["performance_verdict"](spark, odd_dir)
    columns = [
        "account_id",
        "total_trades",
        "trading_days",
        "net_pnl",
        "net_pct",
        "win_loss_ratio",
    ]
    assert_tables_equal(
        verdicts_df.select(columns),
        run_reference_sql("account_summary", odd_dir).select(columns),
    )
    for row in verdicts_df.collect():
        assert (row.verdict == "Losing") == (row.net_pnl < 0)
        assert row.net_pnl >= 0 or row.worst_habit_pnl < 0
        assert "null" not in row.overall_verdict + row.critical_finding + row.strength
