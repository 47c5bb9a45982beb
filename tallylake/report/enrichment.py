"""Derived report columns for silver and consistency checks against the stored values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions import dates
from tallylake.functions.classes import WIN, holding_time, trade_outcome, trade_type
from tallylake.functions.times import hours
from tallylake.functions.totals import total_trades
from tallylake.operators.checks import require_empty

# Silver rounds hours to four decimals, so allow for rounding error plus floating-point error.
_HOURS_TOLERANCE = 0.00005 + 1e-9


def report_columns() -> dict[str, Column]:
    """Return filter labels, sort keys and the recomputed duration, trade type and outcome."""
    date = F.col("trade_date")
    outcome = trade_outcome(F.col("net_pnl"), F.col("balance"))
    return {
        "dow_number": dates.iso_weekday(date),
        "week_label": dates.week_label(date),
        "month_year": dates.month_label(date),
        "month_sort": dates.month_sort_key(date),
        "duration_hours_pq": hours(holding_time()),
        "trade_type_pq": trade_type(holding_time()),
        "trade_outcome_pq": outcome,
        "is_win": (outcome == WIN).cast("int"),
    }


def enrich_trades(silver: DataFrame) -> DataFrame:
    """Add the eight derived report columns to silver."""
    return silver.withColumns(report_columns())


def _mismatch_conditions() -> dict[str, Column]:
    stored = F.col("trade_duration_hours")
    derived = F.col("duration_hours_pq")
    hours_differ = F.abs(stored - derived) > _HOURS_TOLERANCE
    return {
        "duration_mismatches": F.coalesce(
            hours_differ, stored.isNull() != derived.isNull()
        ),
        "type_mismatches": ~F.col("trade_type").eqNullSafe(F.col("trade_type_pq")),
        "outcome_mismatches": ~F.col("trade_outcome").eqNullSafe(
            F.col("trade_outcome_pq")
        ),
    }


def count_mismatches(enriched: DataFrame) -> DataFrame:
    """Count mismatches between stored and recomputed durations, types and outcomes per account."""
    counts = (
        F.count_if(cond).alias(name) for name, cond in _mismatch_conditions().items()
    )
    return enriched.groupBy("account_id").agg(total_trades(), *counts)


def require_agreement(enriched: DataFrame) -> None:
    """Raise if stored and recomputed values differ, listing sample accounts and their counts."""
    mismatches = count_mismatches(enriched).filter(
        F.greatest(*_mismatch_conditions()) > 0
    )
    require_empty(mismatches, "Silver disagrees with its own times and amounts")
