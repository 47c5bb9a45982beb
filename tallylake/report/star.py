"""The star schema that relates trades to the date dimension and the gold tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.operators.checks import require_empty
from tallylake.operators.skew import HotKeys
from tallylake.report.calendar import build_dim_date, join_calendar
from tallylake.report.enrichment import enrich_trades, require_agreement
from tallylake.session import run_concurrently
from tallylake.sources import tables
from tallylake.sources.lakehouse import Lakehouse, Snapshot
from tallylake.sources.tables import Table

# Data types that the reporting tool expects for these trade columns.
REPORT_TYPES = {
    "trade_year": "bigint",
    "trade_month": "bigint",
    "net_pnl": "double",
    "balance": "double",
    "entry_price": "double",
    "closing_price": "double",
    "trade_duration_hours": "double",
}
_NULL_DATE_KEY = 2**31 - 1
_IMPORTED_GOLD = (
    (tables.DAILY_PNL, tables.REPORT_DAILY_PNL),
    (tables.EQUITY_CURVE, tables.REPORT_EQUITY_CURVE),
    (tables.TRADE_TYPE_PNL, tables.REPORT_TRADE_TYPE_PNL),
    (tables.PERFORMANCE_METRICS, tables.REPORT_METRICS),
)


@dataclass(frozen=True)
class Relationship:
    """A many-to-one relationship, where ``columns`` is the foreign key from ``many`` to ``one``."""

    many: Table
    columns: tuple[str, ...]
    one: Table


# The metrics table has no relationships, so filters never propagate to it.
RELATIONSHIPS = (
    Relationship(tables.REPORT_TRADES, ("trade_date",), tables.REPORT_CALENDAR),
    Relationship(tables.REPORT_DAILY_PNL, ("trade_date",), tables.REPORT_CALENDAR),
    Relationship(tables.REPORT_EQUITY_CURVE, ("trade_date",), tables.REPORT_CALENDAR),
    Relationship(
        tables.REPORT_TRADES, ("account_id", "trade_date"), tables.REPORT_DAILY_PNL
    ),
    Relationship(
        tables.REPORT_TRADES, ("account_id", "trade_type"), tables.REPORT_TRADE_TYPE_PNL
    ),
)


def refresh_report_model(lake: Lakehouse) -> DataFrame:
    """Publish the report tables from stored silver and gold and return the relationship counts.

    Nothing is published if silver fails its consistency check or a referenced key has duplicates.
    """
    with lake.transaction() as txn:
        trades = enrich_trades(txn.read(tables.SILVER))
        report_tables = [
            (tables.REPORT_TRADES, _cast_columns(trades, REPORT_TYPES)),
            (tables.REPORT_CALENDAR, build_dim_date(lake.bronze.read())),
            *((target, txn.read(source)) for source, target in _IMPORTED_GOLD),
        ]
        writes = (partial(txn.replace, table, df) for table, df in report_tables)
        run_concurrently(lake.spark, partial(require_agreement, trades), *writes)

        counts = reduce(
            DataFrame.unionByName,
            (_count_relationship_matches(txn, rel) for rel in RELATIONSHIPS),
        )
        counts = txn.replace(tables.REPORT_RELATIONSHIPS, counts)
        require_empty(
            counts.filter(F.col("repeated_keys") > 0), "A one-side key is not unique"
        )
    return counts.drop("repeated_keys")


def _cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    return df.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in types.items()}
    )


def _count_relationship_matches(snapshot: Snapshot, rel: Relationship) -> DataFrame:
    """Count total and unmatched rows on each side. Aggregating by key avoids a skewed join."""
    key = rel.one.key
    many_side = (
        snapshot.read(rel.many).select(*rel.columns, F.lit(True)).toDF(*key, "is_many")
    )
    one_side = snapshot.read(rel.one).select(*key, F.lit(False).alias("is_many"))
    many_count = F.col("many")
    one_count = F.col("one")
    is_unmatched = ~reduce(
        and_,
        (F.col(name).isNotNull() for name in key),
        (many_count > 0) & (one_count > 0),
    )
    return (
        many_side.unionByName(one_side)
        .groupBy(*key)
        .agg(
            F.count_if("is_many").alias("many"),
            F.count_if(~F.col("is_many")).alias("one"),
        )
        .agg(
            F.lit(rel.many.short_name).alias("many_side"),
            F.lit(rel.one.short_name).alias("one_side"),
            F.sum(many_count).alias("many_rows"),
            F.sum(one_count).alias("one_rows"),
            F.sum(F.when(is_unmatched, many_count)).alias("unmatched_rows"),
            F.sum(F.when(is_unmatched, one_count)).alias("unused_rows"),
            F.count_if(one_count > 1).alias("repeated_keys"),
        )
        .fillna(0)
    )


def build_trade_facts(
    silver: DataFrame,
    calendar: DataFrame,
    daily: DataFrame,
    trade_types: DataFrame,
    metrics: DataFrame,
) -> DataFrame:
    """Build a denormalized fact table of trades with their daily, trade type and account totals.

    The totals are joined first (at most three rows per account and day), then joined to trades once.
    """
    daily_totals = daily.select(
        "account_id",
        "trade_date",
        F.col("total_trades").alias("day_trades"),
        F.col("daily_pnl").alias("day_pnl"),
    )
    type_totals = trade_types.select(
        "account_id",
        "trade_type",
        F.col("total_pnl").alias("type_pnl"),
        F.col("win_rate_pct").alias("type_win_rate_pct"),
    )
    account_totals = metrics.select(
        "account_id",
        F.col("net_pnl").alias("account_pnl"),
        F.col("profit_factor").alias("account_profit_factor"),
    )
    trades = silver.select("id", "account_id", "trade_date", "trade_type", "net_pnl")
    # Keep null-date rows so undated trades still get type totals, but null out their daily totals.
    has_date = F.col("trade_date").isNotNull()
    daily_totals = daily_totals.withColumns(
        {name: F.when(has_date, F.col(name)) for name in daily_totals.columns[2:]}
    )
    gold = daily_totals.join(
        type_totals.join(account_totals, "account_id"), "account_id"
    )
    metric_columns = [name for name in gold.columns if name not in trades.columns]
    date_key = {"day": F.coalesce(F.unix_date("trade_date"), F.lit(_NULL_DATE_KEY))}
    keyed_gold = gold.withColumns(date_key).drop("trade_date")
    facts = HotKeys.of(trades).join(
        trades.withColumns(date_key), keyed_gold, ["day", "trade_type"], "left"
    )
    return join_calendar(facts, calendar, "left").select(
        *trades.columns, "month_sort", "quarter", "day_name", *metric_columns
    )
