"""Tests for physical plan properties that determine query scalability."""

import re
from datetime import date

import pytest

from tallylake.jobs.refresh import rebuild_silver
from tallylake.plans import loading
from tallylake.plans.layers import Layers
from tallylake.plans.silver import filter_has_trade_date
from tallylake.queries import QUERIES
from tallylake.report.lookups import TradeFilter, find_trades
from tallylake.session import session_settings
from tallylake.sources.exports import read_sheet_exports
from tests.support.builders import bronze, make_trade

# Maximum number of shuffles allowed for each query that should scan bronze only once.
SHUFFLE_COUNTS = {
    "trade_consistency_audit": 0,
    "cost_drag": 1,
    "month_end_restatement": 1,
    "closing_equity_curve": 1,
    "peak_exposure": 1,
    "after_loss_behaviour": 1,
    "rolling_kpis": 2,
    "drawdown_episodes": 2,
    "metrics_without_type": 2,
    "calendar_equity": 2,
    "view_drill_through": 2,
    "pnl_cube": 3,
    "kpi_core_measures": 4,
}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    no_truncation_conf = {"spark.sql.maxMetadataStringLength": "9999"}
    with session_settings(
        spark, no_truncation_conf | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield explain


@pytest.mark.parametrize("name", SHUFFLE_COUNTS)
def test_plan_has_single_scan_bounded_shuffles_and_no_bottlenecks(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert len(re.findall(r"FileScan .*bronze_trades", plan)) == 1
    assert plan.count("Exchange ") <= SHUFFLE_COUNTS[name]
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan)
    assert not re.search(r"Filter .*regexp_replace", plan), "times are parsed twice"


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    daily_df = (
        filter_has_trade_date(Layers(spark, sample_dir).daily)
        .filter("account_id = 7")
        .select("daily_pnl")
    )
    scan = re.search(r"PushedFilters: (.*), ReadSchema: (.*)", plan_of(daily_df))
    assert "EqualTo(account_id,7)" in scan[1]
    assert "IsNotNull(opening_time_raw)" in scan[1]
    scanned_columns = re.findall(r"(\w+):", scan[2])
    assert scanned_columns == [
        "account_id",
        "opening_time_raw",
        "closing_time_raw",
        "net_pnl",
    ]


def test_worst_trades_applies_window_group_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(QUERIES["worst_trades"](spark, sample_dir))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


def test_existing_order_ids_are_filtered_before_shuffle(spark, sample_dir, plan_of):
    staging_df = loading.build_staging_index(read_sheet_exports(spark, sample_dir))
    plan = plan_of(loading.find_new_rows(staging_df, Layers(spark, sample_dir).bronze))
    above_scan, _ = re.split(r"FileScan .*bronze_trades", plan)
    assert re.search(
        r"BroadcastHashJoin .*LeftSemi", above_scan.rpartition("Exchange ")[2]
    )


def test_star_schema_fact_table_shuffles_trades_once(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["star_trade_facts"](spark, sample_dir))
    assert plan.partition("FileScan parquet [id#")[0].count("Exchange ") == 1


def test_lookups_skip_data_for_other_accounts_and_months(spark, lake):
    num_rows = 60_000
    template_df = bronze(spark, [make_trade(1)]).drop(
        "id", "account_id", "opening_time_raw"
    )
    trades_df = template_df.selectExpr(
        "*", f"explode(sequence(1L, {num_rows})) AS id"
    ).selectExpr(
        "*",
        "id % 100 AS account_id",
        "concat('1/', id % 3 + 1, '/2026 9:00:00') opening_time_raw",
    )
    with lake.transaction() as txn:
        silver_df = rebuild_silver(txn, trades_df)

    def count_matched_and_scanned_rows(**filters) -> tuple[int, int]:
        matched_df = find_trades(silver_df, TradeFilter(**filters)).select("id")
        rows = matched_df.collect()
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return len(rows), scan.metrics().apply("numOutputRows").value()

    assert count_matched_and_scanned_rows(month=date(2026, 2, 9)) == (
        num_rows / 3,
        num_rows / 3,
    )
    assert count_matched_and_scanned_rows(trade_date=date(2026, 2, 9)) == (0, 0)
    num_matched, num_scanned = count_matched_and_scanned_rows(account_id=42)
    assert num_matched == num_rows / 100 and num_scanned <= num_rows / 10
