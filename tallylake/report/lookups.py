"""Trade lookups on stored silver that avoid a full table scan.

Silver is partitioned by month, and its files are sorted by account and date. Every filter is a
simple comparison, which allows partition pruning or predicate pushdown to Parquet page statistics.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TradeFilter:
    """Filter criteria for a trade lookup. Fields left as ``None`` are ignored.

    ``month`` is any date in the month. ``min_hours`` and ``max_hours`` are inclusive.
    """

    id: int | None = None
    account_id: int | None = None
    trade_date: date | None = None
    month: date | None = None
    direction: str | None = None
    trade_outcome: str | None = None
    trade_type: str | None = None
    min_hours: Decimal | int | None = None
    max_hours: Decimal | int | None = None


def find_trades(silver: DataFrame, criteria: TradeFilter) -> DataFrame:
    """Return the trades matching all criteria. Strings match exactly and nulls never match."""
    equality_columns = (
        "id",
        "account_id",
        "trade_date",
        "direction",
        "trade_outcome",
        "trade_type",
    )
    for name in equality_columns:
        if (value := getattr(criteria, name)) is not None:
            silver = silver.filter(F.col(name) == value)
    for day in filter(None, (criteria.trade_date, criteria.month)):
        silver = silver.filter(
            (F.col("trade_year") == day.year) & (F.col("trade_month") == day.month)
        )
    if criteria.min_hours is not None:
        silver = silver.filter(F.col("trade_duration_hours") >= criteria.min_hours)
    if criteria.max_hours is not None:
        silver = silver.filter(F.col("trade_duration_hours") <= criteria.max_hours)
    return silver
