"""Maintain a table with the latest version of every trade, alongside bronze.

Bronze keeps each trade as first loaded, but brokers restate amounts in later exports. This table
is keyed by order id and raw closing time, so partial closes of an order remain separate rows.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.operators.merge import merge
from tallylake.plans.loading import ROW_ORDER, TRADE_AMOUNTS, get_loadable_rows
from tallylake.sources.exports import Exports
from tallylake.sources.lakehouse import Lakehouse
from tallylake.sources.tables import CURRENT_TRADES

_KEY_COLUMNS = list(CURRENT_TRADES.key)
_AMOUNT_COLUMNS = [*TRADE_AMOUNTS, "balance"]
_DETAIL_COLUMNS = ["account_id", "symbol", *_AMOUNT_COLUMNS, "source_file"]
# Each row records its last action and the lakehouse version that transaction started from.
_AUDIT_COLUMNS = ["action", "changed_from_version"]


def merge_exports(lake: Lakehouse, exports: Exports) -> DataFrame:
    """Upsert the exports into the current trades table, seeding it from bronze on the first run.

    Returns the table with this run's ``action`` per trade: ``inserted``, ``updated`` or ``kept``.
    """
    with lake.transaction() as txn:
        audit_values = {
            "action": F.lit("kept"),
            "changed_from_version": F.lit(txn.version),
        }
        if not txn.has(CURRENT_TRADES):
            initial_trades = _latest(lake.bronze.read(), F.col("id"))
            txn.replace(CURRENT_TRADES, initial_trades.withColumns(audit_values))
        incoming = _latest(get_loadable_rows(exports), F.struct(*ROW_ORDER))
        merge(
            txn, CURRENT_TRADES, incoming, partial(_upsert_trades, version=txn.version)
        )
    action = F.when(F.col("changed_from_version") == txn.version, F.col("action"))
    merged = txn.read(CURRENT_TRADES)
    return merged.select(
        *_KEY_COLUMNS, *_DETAIL_COLUMNS, action.otherwise("kept").alias("action")
    )


def _key_hash() -> Column:
    """Hash the key. Sorting by it first is much faster than by order ids, which share a prefix."""
    return F.xxhash64(*_KEY_COLUMNS).alias("key_hash")


def _latest(df: DataFrame, order_by: Column) -> DataFrame:
    return (
        df.dropna(subset=_KEY_COLUMNS)
        .groupBy(_key_hash(), *_KEY_COLUMNS)
        .agg(F.max_by(F.struct(*_DETAIL_COLUMNS), order_by).alias("latest"))
        .select(*_KEY_COLUMNS, "latest.*")
    )


def _upsert_trades(stored: DataFrame, offered: DataFrame, version: int) -> DataFrame:
    """Upsert ``offered`` into ``stored``, updating an existing row only if an amount differs."""
    existing = stored.select(
        _key_hash(),
        *_KEY_COLUMNS,
        F.struct(*_DETAIL_COLUMNS, *_AUDIT_COLUMNS).alias("old"),
    )
    is_new = F.col("old").isNull()
    has_changed = F.struct(*_AMOUNT_COLUMNS) != F.struct(
        *(f"old.{name}" for name in _AMOUNT_COLUMNS)
    )
    new_row = F.struct(
        *_DETAIL_COLUMNS,
        F.when(is_new, "inserted").otherwise("updated").alias("action"),
        F.lit(version).alias("changed_from_version"),
    )
    merged_row = F.when(
        F.col("is_offered") & (is_new | has_changed), new_row
    ).otherwise(F.col("old"))
    return (
        offered.select(_key_hash(), "*", F.lit(True).alias("is_offered"))
        .join(existing, ["key_hash", *_KEY_COLUMNS], "full")
        .select(*_KEY_COLUMNS, merged_row.alias("survivor"))
        .select(*_KEY_COLUMNS, "survivor.*")
    )
