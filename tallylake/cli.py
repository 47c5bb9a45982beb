"""The command line: ``python -m tallylake <command>``."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.audit.reconciliation import reconcile
from tallylake.jobs.compaction import TARGET_BYTES, compact_bronze
from tallylake.jobs.current_trades import merge_exports
from tallylake.jobs.incremental import refresh_incrementally
from tallylake.jobs.load import get_latest_preload_report
from tallylake.jobs.refresh import refresh
from tallylake.jobs.setup import set_up, compute_table_totals
from tallylake.plans.layers import Layers
from tallylake.queries import QUERIES
from tallylake.report.dashboard import refresh_cards
from tallylake.report.export import export_gold
from tallylake.report.lookups import TradeFilter, find_trades
from tallylake.report.star import refresh_report_model
from tallylake.schemas import BRONZE, REPORT_VIEWS
from tallylake.session import build_session
from tallylake.sources import tables
from tallylake.sources.csv_files import csv_exports, read_csv_files
from tallylake.sources.exports import Exports, read_sheet_exports
from tallylake.sources.lakehouse import Lakehouse
from tallylake.sources.scratch import scratch_scope
from tallylake.sources.workbooks import read_workbooks, workbook_exports
from tallylake.streaming import alerts, layers, monitors, sessions
from tallylake.streaming.runner import StreamSizing

# How the files of each format are found and unpacked. "tables" are workbooks unpacked beforehand.
FILE_FORMATS = {
    "xlsx": (read_workbooks, workbook_exports),
    "csv": (read_csv_files, csv_exports),
}
STREAMING_JOBS = {
    "silver": layers.silver,
    "daily_pnl": layers.daily_pnl,
    "live_kpis": monitors.live_kpis,
    "symbol_hours": monitors.symbol_hours,
    "drawdown_alerts": alerts.drawdown_alerts,
    "sessions": sessions.trading_sessions,
}
_TRADE_FILTERS = {
    "--id": int,
    "--account-id": int,
    "--trade-date": date.fromisoformat,
    "--month": lambda year_and_month: date.fromisoformat(f"{year_and_month}-01"),
    "--direction": str,
    "--trade-outcome": str,
    "--trade-type": str,
    "--min-hours": Decimal,
    "--max-hours": Decimal,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then show its result or write it to ``--out``."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallylake").setLevel(logging.INFO)
    with scratch_scope():
        if (result := args.run(build_session(), args)) is not None:
            _output_result(result if args.run is _sql else _sort_by_key(result), args)


def _sort_by_key(result: DataFrame) -> DataFrame:
    """Every result starts with its key, so this sorts it by account and date or the like."""
    return result.orderBy(*map(F.asc_nulls_last, result.columns))


def _build_options(kind: type, args: Namespace):
    return kind(**{option.name: getattr(args, option.name) for option in fields(kind)})


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.out:
        result.write.save(args.out, format=args.out_format, header=True)
    else:
        result.show(args.rows, truncate=False)


def _read_exports(spark: SparkSession, args: Namespace) -> Exports:
    if args.format == "tables":
        return read_sheet_exports(spark, args.exports)
    find, unpack = FILE_FORMATS[args.format]
    return unpack(find(spark.read, args.exports))


def _setup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create the lakehouse, or whatever it lacks."""
    lake = Lakehouse(spark, args.lake)
    if args.attach:
        lake.attach_history(args.attach)
    set_up(
        lake, spark.read.schema(BRONZE).parquet(args.history) if args.history else None
    )
    return compute_table_totals(lake)


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load new exports into bronze and bring silver and gold up to date."""
    lake = Lakehouse.existing(spark, args.lake)
    job = refresh_incrementally if args.incremental else refresh
    report = job(lake, _read_exports(spark, args))
    _sort_by_key(get_latest_preload_report(lake)).show(args.rows)
    return report


def _restate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge exports into the table of each trade's latest version."""
    merged = merge_exports(
        Lakehouse.existing(spark, args.lake), _read_exports(spark, args)
    )
    return merged.groupBy("action").count()


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the report's star model."""
    return refresh_report_model(Lakehouse.existing(spark, args.lake))


def _cards(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the dashboard cards of all saved views."""
    views = spark.read.schema(REPORT_VIEWS).parquet(args.views)
    return refresh_cards(
        Lakehouse.existing(spark, args.lake), views, Layers(spark, args.lake)
    )


def _reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fail unless counts and money agree through all layers."""
    return reconcile(Lakehouse.existing(spark, args.lake))


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Watch a drop folder and load its exports as they arrive."""
    lake = Lakehouse.existing(spark, args.lake)
    find, unpack = FILE_FORMATS[args.format]
    job = layers.bronze_ingest(lake, find(spark.readStream, args.exports), unpack)
    job.start(args.every).awaitTermination()


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Keep one table current from the stream of loaded trades."""
    lake = Lakehouse.existing(spark, args.lake)
    job = STREAMING_JOBS[args.job](lake, _build_options(StreamSizing, args))
    job.start(args.every).awaitTermination()


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a statement against the lakehouse's tables, such as gold.daily_pnl."""
    Lakehouse.existing(spark, args.lake).name_tables()
    return spark.sql(args.statement)


def _superseded(spark: SparkSession, args: Namespace) -> None:
    """List the data files and folders that are no longer read. Nothing is removed."""
    for path in Lakehouse.existing(spark, args.lake).superseded():
        print(path)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Merge bronze's small files."""
    done = compact_bronze(Lakehouse.existing(spark, args.lake), args.target_bytes)
    print(f"{done.files_before} files before, {done.files_after} after")


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write the four gold tables as CSV files in reading order."""
    export_gold(Lakehouse.existing(spark, args.lake).snapshot(), args.folder)


def _trades(spark: SparkSession, args: Namespace) -> DataFrame:
    """Look up the silver trades that pass all given filters."""
    silver = Lakehouse.existing(spark, args.lake).snapshot().read(tables.SILVER)
    return find_trades(silver, _build_options(TradeFilter, args))


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query on a data folder or a lakehouse."""
    return QUERIES[args.name](spark, args.data)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tallylake", description="A lakehouse for closed trades."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *locations: str) -> ArgumentParser:
        sub = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for name in locations:
            sub.add_argument(name, help=f"location of the {name}")
        sub.add_argument("--out", help="write the result to this new folder")
        sub.add_argument(
            "--out-format", choices=["parquet", "csv", "json"], default="parquet"
        )
        sub.add_argument("--rows", type=int, default=20, help="how many rows to show")
        return sub

    history = command(_setup, "lake").add_mutually_exclusive_group()
    history.add_argument(
        "--history", help="Parquet trades to copy into an empty bronze"
    )
    history.add_argument(
        "--attach", help="Parquet trades that bronze reads in place instead"
    )
    refreshing = command(_refresh, "lake", "exports")
    refreshing.add_argument(
        "--incremental", action="store_true", help="update, not rebuild"
    )
    for sub in (refreshing, command(_restate, "lake", "exports")):
        sub.add_argument("--format", choices=[*FILE_FORMATS, "tables"], default="xlsx")
    command(_report, "lake")
    command(_cards, "lake", "views")
    command(_reconcile, "lake")

    ingesting = command(_ingest, "lake", "exports")
    following = command(_follow, "lake")
    ingesting.add_argument("--format", choices=FILE_FORMATS, default="xlsx")
    following.add_argument("job", choices=STREAMING_JOBS)
    for size in fields(StreamSizing):
        following.add_argument(
            f"--{size.name.replace('_', '-')}", type=int, default=size.default
        )
    for sub in (ingesting, following):
        sub.add_argument("--every", help="run on at this interval, such as '1 minute'")

    command(_sql, "lake").add_argument("statement")
    command(_superseded, "lake")
    command(_compact, "lake").add_argument(
        "--target-bytes", type=int, default=TARGET_BYTES
    )
    command(_export, "lake", "folder")
    finding = command(_trades, "lake")
    for option, kind in _TRADE_FILTERS.items():
        finding.add_argument(option, type=kind)
    query = command(_query, "data")
    query.add_argument("name", choices=QUERIES, metavar="name", help="%(choices)s")
    return parser
