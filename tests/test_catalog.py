"""Tests that catalog views reflect each refresh and compaction is transparent to readers, loads and streams."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from tallylake.errors import DataCheckError
from tallylake.jobs import compaction, drill, queries
from tallylake.jobs.compaction import CompactionResult, compact_bronze
from tallylake.jobs.incremental import catch_up, refresh_incrementally
from tallylake.jobs.refresh import SILVER_REBUILT, rebuild, refresh
from tallylake.jobs.setup import set_up
from tallylake.sources import catalog, tables
from tallylake.sources.scratch import materialize
from tallylake.streaming import layers, monitors
from tests.support.builders import (
    bronze,
    make_export_file,
    exports,
    make_sheet_row,
    make_trade,
    write_input_tables,
)
from tests.support.compare import assert_tables_equal, values

PNL_COLUMN_BY_TABLE = {
    "silver.trades": "net_pnl",
    "gold.daily_pnl": "daily_pnl",
    "gold.equity_curve": "cumulative_pnl",
    "gold.trade_type_pnl": "total_pnl",
    "gold.performance_metrics": "net_pnl",
}


def query_pnl_totals(spark, prefix: str) -> set:
    sum_queries = (
        f"SELECT sum({column}) FROM {prefix}{table}"
        for table, column in PNL_COLUMN_BY_TABLE.items()
    )
    return {total for (total,) in spark.sql(" UNION ALL ".join(sum_queries)).collect()}


def make_single_trade_export(spark, order_id: str):
    return exports(spark, [make_export_file(1)], [make_sheet_row(1, 1, order_id)])


def remove_superseded_files(lake) -> None:
    """Delete the test lakehouse's superseded files, as the README instructs users to do."""
    for location in list(lake.superseded()):
        path = Path(location.removeprefix("file:"))
        for file in [path] if path.is_file() else path.rglob("*.parquet"):
            file.unlink()


def test_views_reflect_full_and_incremental_refreshes_but_not_interrupted_ones(
    spark, lake
):
    def fail_after_silver(step: str) -> None:
        if step == SILVER_REBUILT:
            raise TimeoutError

    def query_catalog_state() -> tuple[int, set]:
        return spark.table("named_bronze.trades").count(), query_pnl_totals(
            spark, "named_"
        )

    set_up(lake, bronze(spark, [make_trade(1)]), "named_")
    assert query_catalog_state() == (1, {10})
    with pytest.raises(TimeoutError):
        refresh(lake, make_single_trade_export(spark, "A"), fail_after_silver)
    remove_superseded_files(lake)
    assert query_catalog_state() == (2, {10})
    rebuild(lake)
    assert query_pnl_totals(spark, "named_") == {20}
    refresh_incrementally(lake, make_single_trade_export(spark, "B"))
    remove_superseded_files(lake)
    assert query_catalog_state() == (3, {30})


def test_views_switch_atomically_when_publish_is_interrupted(spark, lake, monkeypatch):
    set_up(lake, bronze(spark, [make_trade(1)]), "switch_")
    lake.append_to_bronze(bronze(spark, [make_trade(2)]), after_loads=1)
    update_view = catalog._point

    for max_updates, expected_totals in [(3, {10}), (7, {20})]:
        remaining_updates = iter(range(max_updates))

        def update_view_or_fail(*args) -> None:
            if next(remaining_updates, None) is None:
                raise TimeoutError
            update_view(*args)

        monkeypatch.setattr(catalog, "_point", update_view_or_fail)
        with pytest.raises(TimeoutError):
            rebuild(lake)
        assert query_pnl_totals(spark, "switch_") == expected_totals
        assert not list(lake.superseded())
    monkeypatch.undo()
    catch_up(lake)
    assert list(lake.superseded())
    remove_superseded_files(lake)
    assert query_pnl_totals(spark, "switch_") == {20}


def test_catalog_refresh_reports_changes_per_table_and_account(spark, tmp_path):
    history = [
        make_trade(1),
        make_trade(2, opening_time_raw="01/03/2026 09:00:00"),
        make_trade(3, account_id=2),
    ]
    late_row = make_sheet_row(1, 1, "A", opening_time_raw="01/03/2026 23:00:00")
    data_dir = write_input_tables(
        tmp_path,
        bronze_trades=history,
        export_files=[make_export_file(1)],
        export_rows=[late_row],
    )
    changes = queries.catalog_refresh_changes(spark, data_dir).collect()
    assert {row[2:] for row in changes if row.account_id == 2} == {(1, 0, 0, 1)}
    assert {row.table_name: row[2:] for row in changes if row.account_id == 1} == {
        "bronze.trades": (2, 1, 0, 3),
        "silver.trades": (2, 1, 0, 3),
        "gold.daily_pnl": (2, 0, 1, 2),
        "gold.equity_curve": (2, 0, 2, 2),
        "gold.trade_type_pnl": (2, 1, 0, 3),
        "gold.performance_metrics": (1, 0, 1, 1),
    }
    assert spark.sql("SHOW SCHEMAS LIKE 'trial_*'").isEmpty()


def test_snapshots_of_wide_rows_stay_small_and_detect_all_changes(spark):
    def write_and_snapshot(prefix: str, df):
        keys = {
            "account_id": F.lit(1),
            "trade_date": F.lit(0),
            "trade_type": F.lit("Scalp"),
        }
        empty_tables = {table.name: df.limit(0) for table in tables.SILVER_AND_GOLD}
        for name, table_df in (empty_tables | {"bronze.trades": df}).items():
            table_df.withColumns(keys).write.mode("overwrite").saveAsTable(
                prefix + name
            )
        return drill.snapshot_catalog_tables(spark, prefix)

    long_text_expr = (
        "array_join(transform(sequence(1, 50), n -> sha2(concat(id, '-', n), 256)), '')"
    )
    source_df = spark.range(501, numPartitions=1).selectExpr(
        "id", f"{long_text_expr} AS comment", "'a' AS channel", "string(NULL) AS label"
    )
    updates = {
        "comment": F.expr("if(id = 1, concat(comment, ' '), comment)"),
        "channel": F.expr("if(id = 2, NULL, channel)"),
        "label": F.expr("CASE id WHEN 2 THEN 'a' WHEN 3 THEN '' END"),
    }
    with catalog.trial_prefix(spark) as prefix:
        for layer in catalog.MEDALLION_LAYERS:
            spark.sql(f"CREATE SCHEMA {prefix}{layer}")
        before = write_and_snapshot(prefix, source_df.filter("id < 500"))
        after = write_and_snapshot(prefix, source_df.withColumns(updates))
    assert drill.diff_snapshots(before, after).collect() == [
        ("bronze.trades", 1, 500, 1, 3, 501)
    ]
    snapshot_files = [
        Path(file.removeprefix("file:")) for file in before[0].inputFiles()
    ]
    assert sum(file.stat().st_size for file in snapshot_files) < 500 * 40


def test_rebuild_does_not_materialize_intermediate_daily_rows(spark, lake, monkeypatch):
    daily_trades = [
        make_trade(day, opening_time_raw=f"{day}/02/2026 09:00:00")
        for day in range(1, 11)
    ]
    lake.bronze.append(bronze(spark, daily_trades), after_loads=0)
    row_counts = []

    def materialize_spy(df):
        row_counts.append((materialized_df := materialize(df)).count())
        return materialized_df

    monkeypatch.setattr("tallylake.jobs.refresh.materialize", materialize_spy)
    rebuild(lake)
    assert row_counts == [1]
    assert values(lake.snapshot().read(tables.DAILY_PNL), "daily_pnl") == [10] * 10
    assert values(lake.snapshot().read(tables.PERFORMANCE_METRICS), "net_pnl") == [100]


def test_compaction_does_not_drop_or_duplicate_rows_for_any_reader(spark, lake):
    large_batch = [make_trade(n, comment=str(7**n % 10**60)) for n in range(3_000)]
    set_up(lake, bronze(spark, large_batch).coalesce(1), "packed_")
    for load_count in range(1, 4):
        lake.append_to_bronze(
            bronze(spark, [make_trade(3_000 + load_count)]).coalesce(1), load_count
        )
    layers.daily_pnl(lake).drain()
    pre_compaction_df = lake.bronze.read()

    assert compact_bronze(lake, target_bytes=40_000) == CompactionResult(4, 2)
    version = lake.snapshot().version
    assert compact_bronze(lake, target_bytes=40_000) == CompactionResult(2, 2)
    assert lake.snapshot().version == version
    assert_tables_equal(lake.bronze.read(), pre_compaction_df)
    assert_tables_equal(spark.table("packed_bronze.trades"), pre_compaction_df)
    assert sorted(Path(path).parent.name[-1] for path in lake.superseded()) == [
        "2",
        "3",
        "4",
    ]

    monitors.live_kpis(lake).drain()
    remove_superseded_files(lake)
    assert values(
        refresh_incrementally(lake, make_single_trade_export(spark, "A")),
        "silver_total",
    ) == [3_004]
    assert spark.table("packed_bronze.trades").count() == 3_004
    streams = {
        layers.daily_pnl: tables.LIVE_DAILY_PNL,
        monitors.live_kpis: tables.LIVE_KPIS,
    }
    for job, table in streams.items():
        job(lake).drain()
        assert values(lake.snapshot().read(table), "total_trades") == [3_004]


def test_compaction_is_not_published_on_checksum_mismatch(spark, lake, monkeypatch):
    for load_count in range(2):
        lake.append_to_bronze(bronze(spark, [make_trade(load_count)]), load_count)
    monkeypatch.setattr(compaction, "_checksum", lambda df: df.inputFiles())
    with pytest.raises(DataCheckError, match="merged files"):
        compact_bronze(lake)
    assert values(lake.bronze.read(), "id") == [0, 1]
    assert all("/merged/" in path for path in lake.superseded())


def test_compaction_report_matches_bronze_totals(spark, odd_dir):
    expected = duckdb.sql(f"""
        SELECT account_id, count(*) AS row_count,
               count(DISTINCT (loaded_at, source_file)) AS load_count,
               min(id) AS first_id, max(id) AS last_id, sum(net_pnl)::DECIMAL(22, 4) AS net_pnl
        FROM '{odd_dir}/bronze_trades.parquet' GROUP BY 1
    """).to_arrow_table()
    report_df = queries.bronze_compaction(spark, odd_dir)
    assert_tables_equal(report_df.select(expected.column_names), expected)
    assert report_df.first().files_before > report_df.first().files_after == 1
