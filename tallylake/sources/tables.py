"""Name, key and storage layout of every table derived from bronze."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Table:
    """Definition of a lakehouse table.

    ``partition_by`` maps partition columns to low-cardinality integer SQL expressions, e.g. month.
    ``in_load_order`` means rows reach the writer in bronze order, already clustered by month;
    other tables are rebalanced first to avoid writing a small file per task and partition.
    ``sort_by`` sorts rows within each file, so single-account reads can skip most of the data.
    """

    name: str
    key: tuple[str, ...]
    partition_by: Mapping[str, str] = field(default_factory=dict)
    in_load_order: bool = False
    sort_by: tuple[str, ...] = ()

    @property
    def short_name(self) -> str:
        """The table name without its namespace."""
        return self.name.partition(".")[2]

    @property
    def partition_columns(self) -> dict[str, Column]:
        return {name: F.expr(sql) for name, sql in self.partition_by.items()}

    @property
    def partition_folder(self) -> Column:
        """An expression for each row's partition path, or ``""`` if the table is unpartitioned."""
        path_segments = [
            F.concat(
                F.lit(f"{name}="),
                F.coalesce(value.cast("string"), F.lit(_NULL_PARTITION)),
            )
            for name, value in self.partition_columns.items()
        ]
        return F.concat_ws("/", *path_segments)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition paths of the rows in ``df``."""
        return {row[0] for row in df.select(self.partition_folder).distinct().collect()}

    def in_account_buckets(self, num_buckets: int) -> Table:
        """Return a copy hash-partitioned by account. Updates rewrite affected buckets in full."""
        return replace(
            self,
            partition_by={
                "account_bucket": f"pmod(xxhash64(account_id), {num_buckets})"
            },
        )


def _partition_by_month(prefix: str, date_col: str) -> dict[str, str]:
    return {
        f"{prefix}_year": f"year({date_col})",
        f"{prefix}_month": f"month({date_col})",
    }


def _partition_by_day(prefix: str, date_col: str) -> dict[str, str]:
    return {
        f"{prefix}_day": f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})"
    }


ACCOUNT_BUCKETS = 64
_ACCOUNT_KEY = ("account_id",)
_ACCOUNT_DAY_KEY = ("account_id", "trade_date")
_ACCOUNT_TRADE_TYPE_KEY = ("account_id", "trade_type")
_BY_TRADE_MONTH = _partition_by_month("trade", "trade_date")
# Derived from the raw timestamp, which is part of the key, so a restated trade keeps its partition.
_CLOSING_MONTH_AND_YEAR = "closing_time_raw, '/0?([1-9]|1[0-2])/((?:19|20)[0-9]{2}) '"
_BY_CLOSING_MONTH = {
    "closing_year": f"int(nullif(regexp_extract({_CLOSING_MONTH_AND_YEAR}, 2), ''))",
    "closing_month": f"int(nullif(regexp_extract({_CLOSING_MONTH_AND_YEAR}, 1), ''))",
}

SILVER = Table(
    "silver.trades",
    ("id",),
    _BY_TRADE_MONTH,
    in_load_order=True,
    sort_by=_ACCOUNT_DAY_KEY,
)
CURRENT_TRADES = Table(
    "silver.current_trades", ("order_id", "closing_time_raw"), _BY_CLOSING_MONTH
)

DAILY_PNL = Table(
    "gold.daily_pnl", _ACCOUNT_DAY_KEY, _BY_TRADE_MONTH, sort_by=_ACCOUNT_DAY_KEY
)
EQUITY_CURVE = Table(
    "gold.equity_curve", _ACCOUNT_DAY_KEY, _BY_TRADE_MONTH, sort_by=_ACCOUNT_DAY_KEY
)
TRADE_TYPE_PNL = Table(
    "gold.trade_type_pnl", _ACCOUNT_TRADE_TYPE_KEY, sort_by=_ACCOUNT_TRADE_TYPE_KEY
)
PERFORMANCE_METRICS = Table(
    "gold.performance_metrics", _ACCOUNT_KEY, sort_by=_ACCOUNT_KEY
)
SILVER_AND_GOLD = SILVER, DAILY_PNL, EQUITY_CURVE, TRADE_TYPE_PNL, PERFORMANCE_METRICS

QUARANTINED_CELLS = Table(
    "quarantine.export_cells", ("file_id", "row_id", "column_name")
)
QUARANTINED_LINES = Table("quarantine.csv_lines", ("file_id", "line_no"))
QUARANTINED_TRADES = Table("quarantine.unreadable_trades", ("id",))
PRELOAD_REPORT = Table("audit.preload_report", ("load_run", "file_id"))
BRONZE_SIZES = Table(
    "audit.bronze_sizes", ("account_id", "through_load"), sort_by=_ACCOUNT_KEY
)
RECONCILIATION = Table("audit.reconciliation", ("account_id", "layer"))

REPORT_TRADES = Table(
    "report.silver_trades", ("id",), _BY_TRADE_MONTH, in_load_order=True
)
REPORT_CALENDAR = Table("report.dim_date", ("date",))
REPORT_DAILY_PNL = Table("report.gold_daily_pnl", _ACCOUNT_DAY_KEY)
REPORT_EQUITY_CURVE = Table("report.gold_equity_curve", _ACCOUNT_DAY_KEY)
REPORT_TRADE_TYPE_PNL = Table("report.gold_trade_type_pnl", _ACCOUNT_TRADE_TYPE_KEY)
REPORT_METRICS = Table("report.gold_performance_metrics", _ACCOUNT_KEY)
REPORT_RELATIONSHIPS = Table("report.relationships", ("many_side", "one_side"))
KPI_CARDS = Table("report.kpi_cards", ("view_id", "measure"))

LIVE_DAILY_PNL = Table(
    "live.daily_pnl", _ACCOUNT_DAY_KEY, _partition_by_day("trade", "trade_date")
)
LIVE_KPIS = Table("live.kpis", _ACCOUNT_KEY).in_account_buckets(ACCOUNT_BUCKETS)
SYMBOL_HOURS = Table(
    "live.symbol_hours",
    ("window_start", "symbol"),
    _partition_by_month("window", "window_start"),
)
SESSIONS = Table(
    "live.sessions",
    ("account_id", "session_start"),
    _partition_by_day("end", "session_end"),
)
DRAWDOWN_ALERTS = Table("live.drawdown_alerts", ("id", "level"))
ACCOUNT_PEAKS = Table("live.account_peaks", _ACCOUNT_KEY).in_account_buckets(
    ACCOUNT_BUCKETS
)
