"""Uniform table access for reports, whether or not the tables have been materialized."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallylake.operators.skew import HotKeys
from tallylake.plans import gold
from tallylake.plans.silver import silver_trades
from tallylake.sources import tables
from tallylake.sources.inputs import read_input
from tallylake.sources.lakehouse import Lakehouse
from tallylake.sources.scratch import materialize

_CORE_COLUMNS = """
    id account_id opening_time closing_time trade_date trade_type trade_outcome net_pnl balance
""".split()


class Layers:
    """Lazy access to the tables in a data directory.

    If the directory is a lakehouse, silver and gold are read from one published snapshot. Otherwise
    they are query plans over ``bronze_trades.parquet``, which Catalyst prunes to what a report uses.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._published = Lakehouse(spark, data_dir).snapshot()

    @property
    def is_stored(self) -> bool:
        """Whether silver is read from a published table instead of being derived."""
        return self._published.has(tables.SILVER)

    def parse_once(self, *extra_cols: str) -> Layers:
        """Avoid repeated parsing in reports that scan the trades several times.

        Unless silver is stored, materialize its core columns and ``extra_cols`` in a scratch table.
        """
        if not self.is_stored:
            self.silver = materialize(self.silver.select(*_CORE_COLUMNS, *extra_cols))
        return self

    @cached_property
    def accounts(self) -> DataFrame:
        return read_input(self._spark, self._data_dir, "accounts")

    @cached_property
    def grants(self) -> DataFrame:
        return read_input(self._spark, self._data_dir, "account_grants")

    @cached_property
    def views(self) -> DataFrame:
        return read_input(self._spark, self._data_dir, "report_views")

    @cached_property
    def bronze(self) -> DataFrame:
        if self._published.version:
            return self._published.lake.bronze.read()
        return read_input(self._spark, self._data_dir, "bronze_trades")

    @cached_property
    def silver(self) -> DataFrame:
        return self._stored_or(tables.SILVER, lambda: silver_trades(self.bronze))

    @cached_property
    def daily(self) -> DataFrame:
        return self._stored_or(tables.DAILY_PNL, lambda: gold.daily_pnl(self.silver))

    @cached_property
    def equity(self) -> DataFrame:
        return self._stored_or(
            tables.EQUITY_CURVE, lambda: gold.equity_curve(self.daily)
        )

    @cached_property
    def trade_types(self) -> DataFrame:
        return self._stored_or(
            tables.TRADE_TYPE_PNL, lambda: gold.trade_type_pnl(self.silver)
        )

    @cached_property
    def metrics(self) -> DataFrame:
        return self._stored_or(
            tables.PERFORMANCE_METRICS,
            lambda: gold.performance_metrics(self.silver, self.daily, self.equity),
        )

    @cached_property
    def hot_accounts(self) -> HotKeys:
        """Accounts with enough trades to cause skew, detected without parsing any trades."""
        if self._published.has(tables.PERFORMANCE_METRICS):
            return HotKeys.from_sizes(self.metrics, "total_trades")
        return HotKeys.of(self.bronze)

    def _stored_or(
        self, table: tables.Table, build_fn: Callable[[], DataFrame]
    ) -> DataFrame:
        return self._published.read(table) if self._published.has(table) else build_fn()
