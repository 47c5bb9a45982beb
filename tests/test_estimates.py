"""Tests of sampling, sketches and numerical estimates against brute-force results in pandas."""

import tracemalloc
from datetime import datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tallylake.analytics.copy_trading import copy_trade_groups
from tallylake.audit.trades import audit_sample
from tallylake.models import bootstrap
from tallylake.models.bootstrap import CHUNK_TRADES, compute_expectancy_intervals
from tallylake.models.risk_fraction import compute_optimal_risk_fractions
from tallylake.operators.skew import HotKeys
from tallylake.plans.layers import Layers
from tallylake.plans.silver import silver_trades
from tallylake.queries import QUERIES
from tests.support.builders import (
    make_arrow_table,
    format_broker_time,
    bronze,
    make_trade,
)
from tests.support.compare import assert_tables_equal, run_reference_sql, values


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def trades(data_dir) -> pd.DataFrame:
    return (
        run_reference_sql("silver_trades", data_dir)
        .to_pandas()
        .astype({"net_pnl": float})
    )


def get_pnl_by_account(trades: pd.DataFrame) -> dict[int, np.ndarray]:
    grouped_pnl = trades.dropna(subset="net_pnl").groupby("account_id")["net_pnl"]
    return {
        account_id: pnl.to_numpy()
        for account_id, pnl in grouped_pnl
        if len(pnl) >= 30 and pnl.min() < 0
    }


def make_silver_df(spark, pnl_by_account: dict[int, list]):
    pairs = [
        (account_id, pnl)
        for account_id, pnl_values in pnl_by_account.items()
        for pnl in pnl_values
    ]
    rows = [
        make_trade(n, account_id=account_id, net_pnl=pnl)
        for n, (account_id, pnl) in enumerate(pairs)
    ]
    return silver_trades(bronze(spark, rows))


def test_audit_sample_covers_every_stratum(spark, data_dir, trades):
    sample_pdf = QUERIES["audit_sample"](spark, data_dir).toPandas()
    stratum_keys = ["account_id", "trade_outcome"]
    stratum_sizes = trades.groupby(stratum_keys).size()
    assert sample_pdf.groupby(stratum_keys).size().equals((stratum_sizes + 49) // 50)
    assert (
        sample_pdf.groupby(stratum_keys)["stratum_size"].max() == stratum_sizes
    ).all()
    assert sample_pdf["id"].is_unique
    assert len(sample_pdf.astype({"net_pnl": float}).merge(trades)) == len(sample_pdf)


@pytest.mark.usefixtures("like_a_cluster")
def test_audit_sample_is_uniform_and_deterministic_per_seed(spark, sample_dir):
    silver_df = Layers(spark, sample_dir).parse_once("order_id", "source_file").silver
    hot_keys = HotKeys(
        "account_id", dict.fromkeys(values(silver_df, "account_id")[:1], 4)
    )
    sample_df = audit_sample(silver_df, hot_keys, one_in=5)
    assert_tables_equal(
        audit_sample(
            silver_df.repartition(5).sortWithinPartitions("balance"), hot_keys, 5
        ),
        sample_df,
    )
    sampled_ids = {row.id for row in sample_df.collect()}
    assert sampled_ids != {
        row.id for row in audit_sample(silver_df, hot_keys, 5, seed=1).collect()
    }

    silver_pdf = silver_df.toPandas()
    strata = silver_pdf.groupby(["account_id", "trade_outcome"])["id"]
    relative_ranks = ((strata.rank() - 0.5) / strata.transform("size"))[
        silver_pdf["id"].isin(sampled_ids)
    ]
    assert abs(relative_ranks.mean() - 0.5) < 1.2 / np.sqrt(len(sampled_ids))


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir, trades
):
    valid_pdf = trades.dropna(subset=["net_pnl", "trade_duration_hours"]).fillna(
        {"symbol": "?"}
    )
    valid_pdf["hours"] = (
        valid_pdf["closing_time"] - valid_pdf["opening_time"]
    ) / timedelta(hours=1)
    groups = valid_pdf.rename(columns={"net_pnl": "pnl"}).groupby(
        ["symbol", "trade_type"]
    )
    actual_rows = (
        QUERIES["approx_trade_quantiles"](spark, data_dir).fillna("?").collect()
    )
    assert len(actual_rows) == groups.ngroups
    for row in actual_rows:
        group = groups.get_group((row.symbol, row.trade_type))
        assert row.total_trades == len(group)
        for name in ("pnl_p05", "pnl_p50", "pnl_p95", "hours_p50", "hours_p95"):
            column, percentile = name.split("_p")
            matches = np.isclose(
                np.sort(group[column]), float(row[name]), rtol=1e-13, atol=0
            )
            rank_errors = np.abs(
                np.flatnonzero(matches) + 1 - int(percentile) / 100 * len(group)
            )
            assert rank_errors.min() <= 0.01 * len(group) + 1


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir, trades):
    dated_pdf = trades.dropna(subset="trade_date").fillna({"symbol": "?"})
    dated_pdf["month"] = dated_pdf["trade_date"].map(lambda day: day.replace(day=1))
    actual_rows = (
        QUERIES["approx_active_accounts"](spark, data_dir).fillna("?").collect()
    )
    assert len(actual_rows) == dated_pdf.groupby(["symbol", "month"]).ngroups
    trades_by_symbol = dict(list(dated_pdf.groupby("symbol")))
    for row in actual_rows:
        group = trades_by_symbol[row.symbol]
        monthly, cumulative = (
            group[group["month"] == row.month],
            group[group["month"] <= row.month],
        )
        assert row.total_trades == len(monthly)
        exact_counts = [
            ids.nunique()
            for ids in (monthly.account_id, monthly.order_id, cumulative.account_id)
        ]
        estimates = [row.active_accounts, row.distinct_orders, row.accounts_to_date]
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=3)


def bootstrap_interval_error(row, pnl: np.ndarray) -> float:
    """Return the max deviation of the row's bounds from a larger bootstrap, in standard errors."""
    r_multiples = pnl / -pnl[pnl < 0].mean()
    assert (row.total_trades, row.avg_trade_r) == pytest.approx(
        (len(pnl), r_multiples.mean())
    )
    means = (
        np.random.default_rng(1).choice(r_multiples, (10_000, len(pnl))).mean(axis=1)
    )
    bound_errors = np.abs(np.percentile(means, [5, 95]) - [row.r_low, row.r_high])
    return bound_errors.max() / (r_multiples.std(ddof=1) / np.sqrt(len(pnl)))


def test_bootstrap_intervals_match_reference_with_more_resamples(
    spark, data_dir, trades
):
    pnl_by_account = get_pnl_by_account(trades)
    intervals = QUERIES["expectancy_bootstrap"](spark, data_dir).collect()
    assert sorted(row.account_id for row in intervals) == sorted(pnl_by_account)
    assert (
        np.mean(
            [
                bootstrap_interval_error(row, pnl_by_account[row.account_id]) <= 0.3
                for row in intervals
            ]
        )
        >= 0.95
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_bootstrap_handles_multi_chunk_and_constant_pnl_accounts(spark):
    large_account_pnl = (
        np.random.default_rng(2).standard_t(3, 3 * CHUNK_TRADES).round(2) + 1
    )
    silver_df = make_silver_df(
        spark, {1: list(large_account_pnl.round(2)), 2: [-5] * 30, 3: [-1, 1] * 20}
    )
    multi_chunk, constant, breakeven = intervals = sorted(
        compute_expectancy_intervals(silver_df).collect()
    )
    assert bootstrap_interval_error(multi_chunk, large_account_pnl.round(2)) <= 0.3
    assert (constant.r_low, constant.r_high) == (-1, -1)
    assert (multi_chunk.edge, constant.edge, breakeven.edge) == (
        "positive",
        "negative",
        "unclear",
    )
    assert (
        sorted(compute_expectancy_intervals(silver_df.repartition(3)).collect())
        == intervals
    )


def test_bootstrap_handles_account_with_hundreds_of_chunks(spark):
    num_trades = 400 * CHUNK_TRADES
    silver_df = spark.range(num_trades, numPartitions=8).selectExpr(
        "id", "1L AS account_id", "CAST(100 * randn(3) AS DECIMAL(12, 4)) AS net_pnl"
    )
    stddev, avg_loss = silver_df.selectExpr(
        "std(net_pnl)", "-avg(if(net_pnl < 0, net_pnl, NULL))"
    ).first()
    interval = compute_expectancy_intervals(silver_df).first()
    std_error = stddev / float(avg_loss) / np.sqrt(num_trades)
    z_scores = [
        (bound - interval.avg_trade_r) / std_error
        for bound in (interval.r_low, interval.r_high)
    ]
    assert z_scores == pytest.approx([-1.645, 1.645], abs=0.3)


def test_bootstrap_memory_does_not_grow_with_accounts_per_batch():
    def measure_peak_bytes(num_accounts: int) -> int:
        chunk = {"is_whole": True, "stream": 0, "results": list(range(-10, 30))}
        batch = pa.RecordBatch.from_pylist(
            [{"account_id": n, **chunk} for n in range(num_accounts)]
        )
        tracemalloc.start()
        try:
            assert (
                sum(map(len, bootstrap._compute_resampled_sums([batch], seed=0)))
                == 2 * num_accounts
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    small_batch_peak = measure_peak_bytes(1_000)
    large_batch_peak = measure_peak_bytes(10_000)
    assert large_batch_peak < min(1.5 * small_batch_peak, 16 * 2**20)


def find_optimal_growth(pnl: np.ndarray) -> tuple[float, float]:
    scaled_pnl, low, high = pnl / -pnl.min(), 0.0, 1.0
    for _ in range(200 if round(pnl.sum(), 4) > 0 else 0):
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if (scaled_pnl / (1 + mid * scaled_pnl)).sum() > 0
            else (low, mid)
        )
    return low, np.log1p(low * scaled_pnl).mean()


def assert_optimal_growth(actual_df, pnl_by_account: dict) -> None:
    assert {
        row.account_id: (row.risk_fraction, row.log_growth)
        for row in actual_df.collect()
    } == {
        account_id: pytest.approx(
            find_optimal_growth(np.array(pnl, float)), rel=1e-9, abs=0
        )
        for account_id, pnl in pnl_by_account.items()
    }


def test_risk_fractions_match_bisection_over_all_trades(spark, data_dir, trades):
    assert_optimal_growth(
        QUERIES["optimal_risk_fraction"](spark, data_dir), get_pnl_by_account(trades)
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_risk_fractions_handle_edge_cases(spark):
    pnl_by_account = {
        1: list(np.random.default_rng(3).normal(5, 100, 20_000).round(4)),
        2: [-0.0001, *[99_999_999] * 999],
        3: [*[-100, 100] * 20, 0.01],
        4: [-100, 100] * 20,
    }
    assert_optimal_growth(
        compute_optimal_risk_fractions(make_silver_df(spark, pnl_by_account)),
        pnl_by_account,
    )


def make_copied_trades() -> list[dict]:
    """Build trades for chained copiers, identical accounts and random subsets of a popular signal."""
    rng = Random(4)
    offsets_by_account = {
        account_id: range(account_id * 5, account_id * 5 + 10)
        for account_id in range(100, 112)
    }
    offsets_by_account |= {
        account_id: range(1000, 1006) for account_id in range(200, 215)
    }
    for account_id in range(60):
        signal_offsets = rng.choices(
            range(30), [1 / n for n in range(1, 31)], k=rng.randrange(3, 25)
        )
        unique_offsets = range(
            10_000 + account_id * 100,
            10_000 + account_id * 100 + rng.choice([0, 20, 26, 60]),
        )
        offsets_by_account[account_id] = [*signal_offsets, *unique_offsets]
    entries = [
        (account_id, offset)
        for account_id, offsets in offsets_by_account.items()
        for offset in offsets
    ]
    start = datetime(2026, 3, 2)
    return [
        make_trade(
            n,
            account_id=account_id,
            opening_time_raw=format_broker_time(start + timedelta(0, offset, n)),
        )
        for n, (account_id, offset) in enumerate(entries)
    ]


@pytest.mark.parametrize("max_ordinary_holders", [1, 12, 1000])
def test_copy_trade_groups_do_not_depend_on_hot_key_threshold(
    spark, max_ordinary_holders
):
    rows = make_copied_trades()
    actual_df = copy_trade_groups(
        silver_trades(bronze(spark, rows)), max_ordinary_holders, 3
    )
    bronze_table = make_arrow_table("bronze_trades", rows)
    assert_tables_equal(
        actual_df, run_reference_sql("copy_trade_groups", bronze_trades=bronze_table)
    )
