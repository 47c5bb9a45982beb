"""Tests for load, refresh and restart jobs and their data quality checks."""

from datetime import UTC, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallylake import Lakehouse
from tallylake.audit.reconciliation import reconcile
from tallylake.errors import DataCheckError
from tallylake.jobs import incremental, queries, refresh, setup
from tallylake.jobs.current_trades import merge_exports
from tallylake.jobs.load import get_latest_preload_report, load_exports, quarantine
from tallylake.plans import gold, loading
from tallylake.plans.layers import Layers
from tallylake.report.queries import silver_cross_check, silver_enriched
from tallylake.report.star import refresh_report_model
from tallylake.session import session_settings
from tallylake.sources import tables
from tallylake.sources.exports import read_sheet_exports
from tallylake.sources.inputs import get_input_location
from tallylake.sources.paths import ClusterPath
from tallylake.sources.scratch import get_shared_folder
from tests.support.builders import (
    bronze,
    make_export_file,
    exports,
    make_sheet_row,
    make_trade,
)
from tests.support.compare import assert_tables_equal, run_reference_sql, values


@pytest.fixture(scope="module")
def history(odd_dir) -> pa.Table:
    return pq.read_table(get_input_location(odd_dir, "bronze_trades"))


@pytest.fixture(scope="module")
def loaded_history(odd_dir, history) -> pa.Table:
    """Return the expected bronze table, per the reference SQL, after loading pending workbooks."""
    new_rows = run_reference_sql("appended_sheet_rows", odd_dir)
    ids = pa.array(range(10**6, 10**6 + new_rows.num_rows))
    return pa.concat_tables(
        [history, new_rows.append_column("id", ids)], promote_options="default"
    )


def compute_expected_table(table: tables.Table, bronze_rows: pa.Table) -> pa.Table:
    return run_reference_sql(table.name.replace(".", "_"), bronze_trades=bronze_rows)


def get_count_and_total(table: pa.Table) -> tuple:
    pnl_columns = {"net_pnl", "daily_pnl", "total_pnl"} & set(table.column_names)
    return table.num_rows, (
        pc.sum(table[pnl_columns.pop()]).as_py() if pnl_columns else None
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_load_appends_only_new_rows(spark, odd_dir, history):
    started_at = datetime.now(UTC).replace(tzinfo=None)
    appended_df = queries.bronze_append(spark, odd_dir)
    assert_tables_equal(
        appended_df.drop("id", "loaded_at"),
        run_reference_sql("appended_sheet_rows", odd_dir),
    )
    ids = values(appended_df, "id")
    assert len(set(ids)) == len(ids)
    assert ids[0] > pc.max(history["id"]).as_py()
    assert (
        started_at
        <= values(appended_df, "loaded_at")[0]
        <= datetime.now(UTC).replace(tzinfo=None)
    )


def test_load_follows_arrival_order_and_is_idempotent(spark, lake):
    files = [
        make_export_file(1, arrived_at=datetime(2027, 1, 5)),
        make_export_file(2),
        make_export_file(3),
    ]
    rows = [
        make_sheet_row(1, 1, "A"),
        make_sheet_row(2, 1, "B"),
        make_sheet_row(3, 1, None),
        make_sheet_row(4, 2, "A"),
        make_sheet_row(5, 2, "A"),
        make_sheet_row(6, 2, "B", swap="n/a"),
        make_sheet_row(7, 2, None),
    ]
    assert load_exports(lake, exports(spark, files, rows)).rows_added == 4
    bronze_rows = values(lake.bronze.read(), "id", "order_id", "source_file")
    assert [row[1:] for row in bronze_rows] == [
        ("A", "export-2"),
        ("A", "export-2"),
        (None, "export-2"),
        ("B", "export-1"),
    ]
    report_df = lake.snapshot().read(tables.PRELOAD_REPORT)
    assert values(report_df, "file_id", "total_in_database", "status") == [
        (1, 3, "mixed"),
        (2, 0, "all_new"),
        (3, 3, "nothing_new"),
    ]

    assert load_exports(lake, exports(spark, files, rows)).rows_added == 0
    assert lake.bronze.load_count() == 1
    assert lake.snapshot().read(tables.PRELOAD_REPORT).count() == 6
    rerun_report = values(
        get_latest_preload_report(lake), "total_in_database", "status"
    )
    assert rerun_report == [(4, "nothing_new")] * 3
    quarantined_df = lake.snapshot().read(tables.QUARANTINED_CELLS)
    assert values(quarantined_df, "row_id", "raw_value") == [(6, "n/a")]


def test_refresh_report_matches_expected_counts_and_metrics(
    spark, odd_dir, history, loaded_history
):
    report_df = queries.etl_refresh_run(spark, odd_dir)
    expected_tables = {
        "bronze_before": history,
        "trades_loaded": loaded_history.slice(history.num_rows),
        "bronze_total": loaded_history,
        "silver_total": compute_expected_table(tables.SILVER, loaded_history),
        "daily_rows": compute_expected_table(tables.DAILY_PNL, loaded_history),
    }
    for name, table in expected_tables.items():
        expected_counts = table.group_by("account_id").aggregate([([], "count_all")])
        counts_df = report_df.filter(F.col(name) != 0).select("account_id", name)
        assert_tables_equal(
            counts_df, expected_counts.rename_columns(counts_df.columns)
        )
    columns = ["account_id", "net_pnl", "max_drawdown_abs"]
    metrics = compute_expected_table(tables.PERFORMANCE_METRICS, loaded_history)
    assert_tables_equal(
        report_df.filter("silver_total > 0").select(columns), metrics.select(columns)
    )
    assert values(report_df.filter("silver_total = 0"), *columns, "daily_rows") == [
        (34, None, None, 0)
    ]


def test_interrupted_refresh_is_not_published_until_restarted(
    spark, odd_dir, history, loaded_history
):
    stages = {
        "before": (history, history),
        "stopped": (loaded_history, history),
        "restarted": (loaded_history, loaded_history),
    }
    expected = []
    for stage, (bronze_rows, published_rows) in stages.items():
        expected.append((stage, "bronze.trades", *get_count_and_total(bronze_rows)))
        for table in tables.SILVER_AND_GOLD:
            expected.append(
                (
                    stage,
                    table.name,
                    *get_count_and_total(compute_expected_table(table, published_rows)),
                )
            )
    assert sorted(
        map(tuple, queries.refresh_restart(spark, odd_dir).collect())
    ) == sorted(expected)


def test_silver_task_count_scales_with_row_count(spark, lake, monkeypatch):
    for load_index in range(4):
        lake.bronze.append(
            bronze(spark, [make_trade(load_index)]).coalesce(1), load_index
        )
    monkeypatch.setattr(refresh, "SILVER_ROWS_PER_TASK", 1, raising=False)
    min_partitions_key = "spark.sql.files.minPartitionNum"
    with session_settings(spark, {min_partitions_key: "1"}), lake.transaction() as txn:
        silver_df = refresh.rebuild_silver(txn, lake.bronze.read())
        assert spark.conf.get(min_partitions_key) == "1"
    assert values(silver_df, "id") == [0, 1, 2, 3]
    assert len(silver_df.inputFiles()) == 4


def test_repeated_quarantine_evaluates_rejected_cells_once(spark, lake, monkeypatch):
    batch = exports(
        spark, [make_export_file(1)], [make_sheet_row(1, 1, "A", swap="n/a")]
    )
    row_counter = spark.sparkContext.accumulator(0)
    original_rejected_cells = loading.rejected_cells

    def count_rows(record_batches):
        for record_batch in record_batches:
            row_counter.add(len(record_batch))
            yield record_batch

    def spy_rejected_cells(df):
        rejected_df = original_rejected_cells(df)
        return rejected_df.mapInArrow(count_rows, rejected_df.schema)

    with lake.transaction() as txn:
        quarantine(txn, batch)
        monkeypatch.setattr(loading, "rejected_cells", spy_rejected_cells)
        quarantine(txn, batch)
    assert row_counter.value == 1
    assert values(lake.snapshot().read(tables.QUARANTINED_CELLS), "raw_value") == [
        "n/a"
    ]


def test_incremental_refresh_matches_full_rebuild(spark, odd_dir):
    lake = Lakehouse.trial(spark, odd_dir)
    incremental.catch_up(lake)
    scratch_dir = ClusterPath(spark, get_shared_folder(spark))
    folders_before = scratch_dir.glob("*")
    incremental.refresh_incrementally(lake, read_sheet_exports(spark, odd_dir))
    assert scratch_dir.glob("*") == folders_before
    snapshot = lake.snapshot()
    bronze_rows = lake.bronze.read().toArrow()
    for table in tables.SILVER_AND_GOLD:
        assert_tables_equal(
            snapshot.read(table), compute_expected_table(table, bronze_rows)
        )
    assert snapshot.note(refresh.GOLD_THROUGH) == pc.max(bronze_rows["id"]).as_py()

    incremental.catch_up(lake)
    assert lake.snapshot().version == snapshot.version


def test_setup_is_idempotent_and_earlier_partitions_are_not_rewritten(spark, lake):
    january_trade = make_trade(1, opening_time_raw="05/01/2026 09:00:00")
    setup.set_up(lake, bronze(spark, [january_trade, make_trade(2)]), "again_")
    initial_snapshot = lake.snapshot()
    setup.set_up(lake, bronze(spark, [make_trade(9)]), "again_")
    assert lake.snapshot().version == initial_snapshot.version
    assert values(spark.table("again_bronze.trades"), "id") == [1, 2]
    for table in tables.SILVER_AND_GOLD:
        assert_tables_equal(
            spark.table(f"again_{table.name}"), initial_snapshot.read(table)
        )

    lake.bronze.append(bronze(spark, [make_trade(3)]), after_loads=1)
    incremental.catch_up(lake)
    for table in (tables.SILVER, tables.DAILY_PNL, tables.EQUITY_CURVE):
        folders = (
            snapshot.folders_of(table.name)
            for snapshot in (initial_snapshot, lake.snapshot())
        )
        before, after = (
            [path for path in paths if path.endswith("month=1")] for paths in folders
        )
        assert before == after != []
    assert values(Layers(spark, str(lake.root)).equity, "cumulative_pnl") == [10, 30]


def test_setup_rejects_history_with_duplicate_ids(spark, lake):
    with pytest.raises(DataCheckError, match="history"):
        setup.set_up(lake, bronze(spark, [make_trade(1), make_trade(1)]))
    assert lake.bronze.is_empty()


def test_corrupted_tables_fail_data_quality_checks(spark, lake):
    lake.bronze.append(
        bronze(spark, [make_trade(1), make_trade(2, account_id=2)]), after_loads=0
    )
    refresh.rebuild(lake)
    with lake.transaction() as txn:
        txn.append(
            tables.DAILY_PNL, txn.read(tables.DAILY_PNL).filter("account_id = 2")
        )
    with pytest.raises(DataCheckError, match="do not reconcile"):
        reconcile(lake)
    unbalanced_df = lake.snapshot().read(tables.RECONCILIATION).filter("NOT balanced")
    assert values(unbalanced_df, "account_id", "layer") == [(2, "daily")]
    with pytest.raises(DataCheckError, match="not unique"):
        refresh_report_model(lake)

    with lake.transaction() as txn:
        misclassified_df = txn.read(tables.SILVER).withColumn(
            "trade_type", F.lit("Swing")
        )
        txn.replace(tables.SILVER, misclassified_df)
    with pytest.raises(DataCheckError, match="'type_mismatches': 1"):
        refresh_report_model(lake)
    assert not lake.snapshot().has(tables.REPORT_TRADES)


def test_restatement_upsert_is_idempotent_and_leaves_bronze_unchanged(spark, lake):
    lake.bronze.append(bronze(spark, [make_trade(1), make_trade(2)]), after_loads=0)
    rows = [
        make_sheet_row(1, 1, "T1", net_pnl="9.5"),
        make_sheet_row(2, 1, "T2"),
        make_sheet_row(3, 1, "T3"),
    ]
    restatement = exports(spark, [make_export_file(1)], rows)
    expected_pnl = [Decimal("9.5"), 10, 10]
    for expected_actions in (["updated", "kept", "inserted"], ["kept"] * 3):
        merged_rows = values(
            merge_exports(lake, restatement), "order_id", "net_pnl", "action"
        )
        assert merged_rows == list(
            zip(["T1", "T2", "T3"], expected_pnl, expected_actions, strict=True)
        )
    assert values(lake.bronze.read(), "net_pnl") == [10, 10]


def test_incremental_report_matches_full_rebuild(
    spark, odd_dir, history, loaded_history
):
    report = queries.incremental_refresh_run(spark, odd_dir).toArrow()
    metrics = compute_expected_table(
        tables.PERFORMANCE_METRICS, loaded_history
    ).drop_columns("calmar_ratio")
    assert_tables_equal(report.select(metrics.column_names), metrics)
    new_rows = loaded_history.slice(history.num_rows)
    expected_tables = {
        "trades_added": compute_expected_table(tables.SILVER, new_rows),
        "days_touched": compute_expected_table(tables.DAILY_PNL, new_rows),
        "equity_rows": compute_expected_table(tables.EQUITY_CURVE, loaded_history),
        "type_rows": compute_expected_table(tables.TRADE_TYPE_PNL, loaded_history),
    }
    assert [pc.sum(report[name]).as_py() for name in expected_tables] == [
        len(t) for t in expected_tables.values()
    ]
    assert pc.sum(report["drawdown_sum"]) == pc.sum(
        expected_tables["equity_rows"]["drawdown_abs"]
    )
    assert report["daily_pnl_sum"] == report["type_pnl_sum"] == report["net_pnl"]


def test_only_affected_accounts_are_recomputed(spark, lake, monkeypatch):
    lake.bronze.append(
        bronze(spark, [make_trade(n, account_id=n) for n in range(1, 4)]), after_loads=0
    )
    refresh.rebuild(lake)
    lake.bronze.append(bronze(spark, [make_trade(9, account_id=2)]), after_loads=1)
    aggregated_ids = []
    original_subtotals = gold.subtotals

    def spy_subtotals(silver_df):
        aggregated_ids.extend(values(silver_df, "id"))
        return original_subtotals(silver_df)

    monkeypatch.setattr(gold, "subtotals", spy_subtotals)
    incremental.catch_up(lake)
    assert aggregated_ids == [2, 9]
    for table in (tables.TRADE_TYPE_PNL, tables.PERFORMANCE_METRICS):
        trade_counts = values(lake.snapshot().read(table), "account_id", "total_trades")
        assert trade_counts == [(1, 1), (2, 2), (3, 1)]


def test_cross_check_reports_each_mismatch_type(spark, lake):
    lake.bronze.append(
        bronze(spark, [make_trade(n, account_id=n) for n in range(4)]), after_loads=0
    )
    # Deliberately corrupt a different derived column in each of trades 1-3.
    corrupted_columns = {
        "trade_duration_hours": F.expr("if(id = 1, 0.5002, trade_duration_hours)"),
        "trade_type": F.expr("if(id = 2, 'Swing', trade_type)"),
        "trade_outcome": F.expr("if(id = 3, NULL, trade_outcome)"),
    }
    with lake.transaction() as txn:
        silver_df = refresh.rebuild_silver(txn, lake.bronze.read())
        txn.replace(tables.SILVER, silver_df.withColumns(corrupted_columns))
    mismatches_df = silver_cross_check(spark, str(lake.root)).drop("total_trades")
    assert values(mismatches_df, *mismatches_df.columns) == [
        (0, 0, 0, 0),
        (1, 1, 0, 0),
        (2, 0, 1, 0),
        (3, 0, 0, 1),
    ]
    with pytest.raises(DataCheckError, match="disagrees"):
        silver_enriched(spark, str(lake.root))
