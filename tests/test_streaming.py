"""Tests that streaming output matches batch across micro-batches, restarts and crash replays."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallylake.errors import DataCheckError
from tallylake.sources import tables
from tallylake.sources.csv_files import read_csv_files
from tallylake.sources.inputs import get_input_location
from tallylake.streaming import alerts, layers, monitors, sessions
from tallylake.streaming.runner import StreamJob, StreamSizing
from tests.support.builders import make_arrow_table, bronze, make_trade
from tests.support.compare import assert_tables_equal, run_reference_sql, values
from tests.support.odd_data import generate_edge_case_tables

pytestmark = pytest.mark.usefixtures("like_a_cluster")

JOBS = {
    "stream_silver_trades": (layers.silver, tables.SILVER),
    "stream_daily_pnl": (layers.daily_pnl, tables.LIVE_DAILY_PNL),
    "stream_live_kpis": (monitors.live_kpis, tables.LIVE_KPIS),
    "stream_symbol_windows": (monitors.symbol_hours, tables.SYMBOL_HOURS),
    "stream_drawdown_alerts": (alerts.drawdown_alerts, tables.DRAWDOWN_ALERTS),
    "stream_trading_sessions": (sessions.trading_sessions, tables.SESSIONS),
}


def crash_before_checkpoint(job: StreamJob) -> None:
    """Write a micro-batch, then fail before Spark commits it to the checkpoint."""

    def write_then_fail(batch_df, batch_id):
        job.write(batch_df, batch_id)
        raise ConnectionError("made-up crash")

    with pytest.raises(StreamingQueryException, match="made-up crash"):
        StreamJob(job.rows, write_then_fail, job.checkpoint, job.output_mode).drain()


def load(spark, lake, trades: list[dict]) -> None:
    lake.bronze.append(bronze(spark, trades), after_loads=lake.bronze.load_count())


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_result_after_restarts_and_replays(
    spark, lake, odd_dir, name
):
    build_job, table = JOBS[name]
    trades = sorted(
        generate_edge_case_tables()["bronze_trades"], key=lambda row: row["id"]
    )
    load(spark, lake, trades[:500])
    build_job(lake).drain()
    load(spark, lake, trades[500:1100])
    crash_before_checkpoint(build_job(lake))
    load(spark, lake, trades[1100:])
    build_job(lake).drain()

    assert_tables_equal(lake.snapshot().read(table), run_reference_sql(name, odd_dir))
    if table is tables.SILVER:
        quarantined_df = lake.snapshot().read(tables.QUARANTINED_TRADES)
        assert_tables_equal(
            quarantined_df, run_reference_sql("silver_rejects", odd_dir)
        )


def test_ingest_loads_trades_exactly_once_after_crash(spark, lake, odd_dir, tmp_path):
    lake.attach_history(get_input_location(odd_dir, "bronze_trades"))
    files = sorted(
        generate_edge_case_tables()["csv_exports"],
        key=lambda row: (row["arrived_at"], row["file_id"]),
    )
    source_dir = tmp_path / "arrivals.parquet"
    source_dir.mkdir()

    def build_ingest_job() -> StreamJob:
        return layers.bronze_ingest(
            lake, read_csv_files(spark.readStream, str(source_dir))
        )

    pq.write_table(
        make_arrow_table("csv_exports", files[:15]), source_dir / "early.parquet"
    )
    crash_before_checkpoint(build_ingest_job())
    pq.write_table(
        make_arrow_table("csv_exports", files[15:]), source_dir / "late.parquet"
    )
    os.utime(source_dir / "late.parquet", (1e9, 1e9))
    build_ingest_job().drain()

    appended_df = lake.bronze.read(with_history=False).drop("id", "loaded_at")
    assert_tables_equal(appended_df, run_reference_sql("appended_csv_rows", odd_dir))
    assert_tables_equal(
        lake.snapshot().read(tables.QUARANTINED_LINES),
        run_reference_sql("csv_line_rejects", odd_dir),
    )
    ids = values(lake.bronze.read(), "id")
    assert len(set(ids)) == len(ids)


def test_late_trade_merges_sessions_across_month_boundary(spark, lake):
    batches = [["31/03/2026 23:20:00", "01/04/2026 00:20:00"], ["31/03/2026 23:50:00"]]
    for first_id, times, expected_counts in zip(
        [1, 3], batches, [[1, 1], [3]], strict=True
    ):
        load(
            spark,
            lake,
            [make_trade(n, opening_time_raw=t) for n, t in enumerate(times, first_id)],
        )
        sessions.trading_sessions(lake).drain()
        assert (
            values(lake.snapshot().read(tables.SESSIONS), "total_trades")
            == expected_counts
        )


def test_alerts_reset_only_on_new_peak_and_reject_out_of_order_ids(spark, lake):
    for balances in ({1: 1000, 2: 900}, {3: 1000, 4: 850, 5: 800, 6: 2000, 7: 100}):
        load(
            spark,
            lake,
            [make_trade(n, balance=balance) for n, balance in balances.items()],
        )
        alerts.drawdown_alerts(lake).drain()
    triggered_alerts = values(
        lake.snapshot().read(tables.DRAWDOWN_ALERTS), "id", "level"
    )
    assert triggered_alerts == [(2, 10), (5, 20), (7, 10), (7, 20)]

    load(spark, lake, [make_trade(0)])
    with pytest.raises(StreamingQueryException, match="Trade 0 arrived after trade 7"):
        alerts.drawdown_alerts(lake).drain()


def test_max_batch_bytes_splits_backlog_into_multiple_batches(spark, lake):
    for trade_id in range(3):
        load(spark, lake, [make_trade(trade_id)])
    layers.daily_pnl(lake, StreamSizing(max_batch_bytes=1)).drain()
    assert lake.snapshot().note("daily_pnl_through_batch") == 2
    assert values(lake.snapshot().read(tables.LIVE_DAILY_PNL), "total_trades") == [3]


def test_job_with_recorded_progress_but_no_checkpoint_fails_to_start(lake):
    with lake.transaction() as txn:
        txn.set_note("daily_pnl_through_batch", 4)
    with pytest.raises(DataCheckError, match="cannot tell what it has processed"):
        layers.daily_pnl(lake)


def test_alerts_match_reference_with_out_of_order_single_file_batches(
    spark, lake, odd_dir, tmp_path
):
    trades = sorted(
        generate_edge_case_tables()["bronze_trades"], key=lambda row: row["id"]
    )
    history_dir = tmp_path / "history"
    history_dir.mkdir()
    for index, chunk in enumerate(
        [trades[300:600], trades[:300], trades[900:], trades[600:900]]
    ):
        pq.write_table(
            make_arrow_table("bronze_trades", chunk), history_dir / f"{index}.parquet"
        )
        os.utime(history_dir / f"{index}.parquet", (1e9 + index, 1e9 + index))
    lake.attach_history(str(history_dir))
    crash_before_checkpoint(
        alerts.drawdown_alerts(lake, StreamSizing(1, account_buckets=2))
    )
    alerts.drawdown_alerts(lake, StreamSizing(1, account_buckets=5)).drain()

    snapshot = lake.snapshot()
    assert snapshot.note("drawdown_alerts_through_batch") == 3
    assert len(snapshot.partitions_of(tables.ACCOUNT_PEAKS)) == 5
    assert_tables_equal(
        snapshot.read(tables.DRAWDOWN_ALERTS),
        run_reference_sql("stream_drawdown_alerts", odd_dir),
    )


@pytest.mark.parametrize(
    "name", ["stream_daily_pnl", "stream_trading_sessions", "stream_live_kpis"]
)
def test_late_trade_rewrites_only_one_partition(spark, lake, name):
    build_job, table = JOBS[name]
    account_days = [
        (account_id, f"{day}/03/2026 09:00:00")
        for account_id in range(4)
        for day in (2, 3, 4)
    ]
    trades = [
        make_trade(n, account_id=a, opening_time_raw=time)
        for n, (a, time) in enumerate(account_days)
    ]
    late_trade = make_trade(99, opening_time_raw="02/03/2026 09:10:00")
    folders = []
    for batch in (trades, [late_trade]):
        load(spark, lake, batch)
        build_job(lake).drain()
        folders.append(set(lake.snapshot().folders_of(table.name)))
    assert (
        len(folders[0] - folders[1])
        == len(folders[1] - folders[0])
        == 1
        < len(folders[0])
    )
    all_trades = make_arrow_table("bronze_trades", [*trades, late_trade])
    assert_tables_equal(
        lake.snapshot().read(table), run_reference_sql(name, bronze_trades=all_trades)
    )
