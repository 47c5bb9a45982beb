"""Test the headline KPIs against hand-calculated expected values.

Account 1 has six trades: two wins, one breakeven (a gain below 0.5% of the balance), and three
losses, one with a P&L of exactly 0. The first two trades share an opening timestamp.

    day   trade P&L     balances       daily P&L      max balance       drawdown
    2nd   +100, -40     1,100, 1,060   +60            1,100             0
    3rd   -80, 0        980, 980       -80            980               120, or 10.9091%
    4th   +2, +48       982, 1,030     +50            1,030             70
"""

from decimal import Decimal

import pytest

from tallylake.queries import QUERIES
from tallylake.report.grading import build_kpi_cards, kpi_grades
from tests.support.builders import make_trade, write_input_tables

TRADES = [
    ("02/03/2026 09:00:00", 100, 1100),
    ("02/03/2026 09:00:00", -40, 1060),
    ("03/03/2026 09:00:00", -80, 980),
    ("03/03/2026 10:00:00", 0, 980),
    ("04/03/2026 09:00:00", 2, 982),
    ("04/03/2026 10:00:00", 48, 1030),
]


@pytest.fixture(scope="module")
def book(tmp_path_factory) -> str:
    trades = [
        make_trade(
            trade_id, opening_time_raw=opening_time, net_pnl=net_pnl, balance=balance
        )
        for trade_id, (opening_time, net_pnl, balance) in enumerate(TRADES, 1)
    ]
    views = [{"view_id": 1, "account_id": 1}]
    return write_input_tables(
        tmp_path_factory.mktemp("book"), bronze_trades=trades, report_views=views
    )


def test_account_metrics_match_expected_values(spark, book):
    assert QUERIES["gold_performance_metrics"](spark, book).first().asDict() == {
        "account_id": 1,
        "total_trades": 6,
        "net_pnl": 30,
        "wins": 2,
        "losses": 3,
        "breakevens": 1,
        "gross_profit": 150,
        "gross_loss": 120,
        "win_rate_pct": 33.33,
        "profit_factor": 1.25,
        # Grouped by P&L sign, the average gain is 50 and loss is 60: (2 * 50 / 60 - 3) / 6.
        "expectancy_r": -0.2222,
        "avg_trade_pnl": 5,
        # Daily P&L has mean 10 and variance (2,500 + 8,100 + 1,600) / 2: 10 * sqrt(252 / 6,100).
        "sharpe_ratio": 2.0325,
        # The lower trade ID breaks the tie for starting balance: 30 / 1,100 * 252 / 3 / 0.109091.
        "calmar_ratio": 21,
        "recovery_factor": 0.25,
        "max_drawdown_pct": -10.9091,
        "max_drawdown_abs": -120,
    }


def test_unfiltered_view_measures_match_expected_values(spark, book):
    assert QUERIES["kpi_core_measures"](spark, book).first().asDict() == {
        "view_id": 1,
        "total_trades": 6,
        "net_pnl": 30,
        "win_rate": 1 / 3,
        "profit_factor": 1.25,
        # Grouped by outcome, wins average 74 and losses -40: (2/6 * 74 - 3/6 * 40) / 40.
        "expectancy_r": 0.12,
        # Average trade P&L over the absolute average negative P&L: 5 / 60.
        "avg_trade_r": 0.08,
    }
    assert QUERIES["kpi_risk_measures"](spark, book).first().asDict() == {
        "view_id": 1,
        "trading_days": 3,
        # Here the lower balance breaks the tie, so Calmar is 30 / 1,060 * 252 / 3 / 0.109091.
        "starting_balance": 1060,
        "sharpe_ratio": 2.03,
        "calmar_ratio": 21.79,
        "recovery_factor": 0.25,
        "max_drawdown_pct": -10.9091,
        "max_drawdown_abs": -120,
    }


def make_case_rows(spark, key_column: str, cases: dict[str, list]):
    """Build a DataFrame where row n has key n and the n-th value of each measure."""
    columns = [
        [None if v is None else float(v) for v in values] for values in cases.values()
    ]
    schema = ", ".join([f"{key_column} long", *(f"{name} double" for name in cases)])
    return spark.createDataFrame(
        [(n, *row) for n, row in enumerate(zip(*columns))], schema
    )


def test_kpi_card_colours_change_at_thresholds(spark):
    threshold_cases = {
        "win_rate": [0.4499, 0.45, 0.5499, 0.55, None],
        "avg_trade_r": [-0.01, 0, 0.29, 0.3, None],
        "profit_factor": [0.99, 1, 1.49, 1.5, None],
        "sharpe_ratio": [0.99, 1, 1.99, 2, None],
        "calmar_ratio": [0.99, 1, 2.99, 3, None],
        "recovery_factor": [0.99, 1, 2.99, 3, None],
    }
    sign_cases = dict.fromkeys(["net_pnl", "expectancy_r"], [-0.01, 0, 0.01, 9, None])
    expected = dict.fromkeys(threshold_cases, "red amber amber green red") | {
        "avg_trade_r": "red amber amber green amber",
        "net_pnl": "red green green green green",
        "expectancy_r": "red red green green red",
    }
    cards = (
        build_kpi_cards(make_case_rows(spark, "view_id", threshold_cases | sign_cases))
        .orderBy("view_id")
        .collect()
    )
    assert {
        m: " ".join(c.status for c in cards if c.measure == m) for m in expected
    } == expected
    expected_colours = {("green", "#2D6A4F"), ("amber", "#C9A84C"), ("red", "#8B1A1A")}
    assert {(card.status, card.color) for card in cards} == expected_colours


def test_grade_thresholds_are_exclusive(spark):
    cases = {
        "win_rate_pct": [45, 45.01, 55, 55.01, None],
        "expectancy_r": [0, 0.0001, 0.25, 0.2501, None],
        "profit_factor": [1, 1.0001, 1.5, 1.5001, None],
        "sharpe_ratio": [1, 1.0001, 2, 2.0001, None],
        "calmar_ratio": [1, 1.0001, 3, 3.0001, None],
        "recovery_factor": [1, 1.0001, 3, 3.0001, None],
        "max_drawdown_pct": [-20, -19.9999, -10, -9.9999, None],
        "net_pnl": [0, 1, 1, 1, None],
    }
    # With a loss of 1, these give avg_trade_r of 0, 0.0001, 0.3 and 0.3001. Account 4 has no loss.
    gains = [*enumerate(map(Decimal, ["1", "1.0002", "1.6", "1.6002", "1"]))]
    losses = [(account_id, Decimal(-1)) for account_id in range(4)]
    silver_df = spark.createDataFrame(
        gains + losses, "account_id long, net_pnl decimal(12, 4)"
    )
    # Account 1 has no dated trades, 2 has a month with zero P&L, and 3 is profitable every month.
    daily_df = spark.sql("""
        VALUES (2, DATE '2026-01-05', 1), (2, DATE '2026-02-05', 0), (3, DATE '2026-01-05', 1)
        AS days(account_id, trade_date, daily_pnl)
    """)
    grades = kpi_grades(
        make_case_rows(spark, "account_id", cases), silver_df, daily_df
    ).collect()
    assert {(row.metric, row.account_id, row.grade) for row in grades} == {
        (metric, *account_grade)
        for metric in (*cases, "avg_trade_r")
        for account_grade in enumerate(
            ["Below", "Good", "Good", "Excellent", "Unrated"]
        )
    }
