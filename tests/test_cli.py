"""End-to-end tests of the daily CLI workflow, starting from an empty lakehouse."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tallylake.cli import main
from tests.support.builders import CSV_HEADER, make_arrow_table, make_csv_line
from tests.support.compare import values


def test_cli_workflow_end_to_end(spark, tmp_path, capsys):
    lake_dir, drop_dir, views_path, out_dir = (
        str(tmp_path / name) for name in ("lake", "drop", "views", "out")
    )
    account_dir = tmp_path / "drop" / "account_id=5"
    account_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table("report_views", [{"view_id": 1, "account_id": 5}]), views_path
    )

    def run_cli(*args: str) -> str:
        main(args)
        return capsys.readouterr().out

    assert "gold.performance_metrics" in run_cli("setup", lake_dir)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        main(["refresh", lake_dir, str(tmp_path / "mistyped")])

    (account_dir / "monday.csv").write_text("\n".join([CSV_HEADER, make_csv_line("A")]))
    assert "all_new" in run_cli("refresh", lake_dir, drop_dir, "--format", "csv")
    (account_dir / "tuesday.csv").write_text(
        "\n".join([CSV_HEADER, make_csv_line("A"), make_csv_line("B")])
    )
    main(["ingest", lake_dir, drop_dir, "--format", "csv"])
    main(["follow", lake_dir, "live_kpis"])
    assert "nothing_new" in run_cli(
        "refresh", lake_dir, drop_dir, "--format", "csv", "--incremental"
    )

    assert "kept" in run_cli("restate", lake_dir, drop_dir, "--format", "csv")
    assert "false" not in run_cli("reconcile", lake_dir)
    assert "#2D6A4F" in run_cli("cards", lake_dir, views_path)
    matching_pnl_sql = (
        "SELECT net_pnl FROM live.kpis JOIN gold.performance_metrics USING (net_pnl)"
    )
    assert "20.0000" in run_cli("sql", lake_dir, matching_pnl_sql)
    assert "gold/daily_pnl/write=" in run_cli("superseded", lake_dir)
    assert "files before, 1 after" in run_cli("compact", lake_dir)
    assert "|B " in run_cli(
        "trades", lake_dir, "--account-id", "5", "--month", "2026-03"
    )
    main(["export", lake_dir, str(tmp_path / "gold")])
    (metrics_file,) = (tmp_path / "gold" / "gold.performance_metrics").glob("*.csv")
    assert metrics_file.read_text().splitlines()[1].startswith("5,2,20.0000,")
    grades = re.findall(r"\|5 +\|(\w+)", run_cli("query", lake_dir, "kpi_grades"))
    assert len(grades) == 9 and grades == sorted(grades)
    main(["query", lake_dir, "session_timing", "--out", out_dir])
    assert values(spark.read.parquet(out_dir), "opening_hour", "total_trades") == [
        (9, 2)
    ]


def test_refresh_requires_lakehouse_and_drop_folder(spark, tmp_path):
    with pytest.raises(SystemExit):
        main(["refresh", str(tmp_path)])
    with pytest.raises(FileNotFoundError, match="no lakehouse"):
        main(["refresh", str(tmp_path), str(tmp_path)])
