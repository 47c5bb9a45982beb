"""Insert, merge and upsert by key. Each operation reads and writes only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.operators.joins import join_null_safe
from tallylake.sources.lakehouse import Transaction
from tallylake.sources.scratch import materialize
from tallylake.sources.tables import Table


def insert_missing(txn: Transaction, table: Table, df: DataFrame) -> None:
    """Append the rows whose key is not already in the table.

    Only existing rows within the incoming range of the first key column are read, so none are read
    for increasing ids. Files are compacted only after many small appends have accumulated.
    """
    if not txn.has(table):
        txn.append(table, df)
        return
    migrate_partition_layout(txn, table)
    leading_key = F.col(table.key[0])
    partitions, min_key, max_key = df.agg(
        F.collect_set(table.partition_folder), F.min(leading_key), F.max(leading_key)
    ).first()
    if partitions:
        existing_df = txn.read(table, partitions).filter(
            leading_key.between(min_key, max_key) | leading_key.isNull()
        )
        txn.append(table, anti_join_on_key(df, existing_df, table))
        txn.merge_small_writes(table)


def migrate_partition_layout(txn: Transaction, table: Table) -> None:
    """Rewrite an existing table if its partition layout, such as the bucket count, has changed."""
    if txn.has(table) and not txn.has_layout(table):
        txn.replace(table, txn.read(table))


def merge(
    txn: Transaction,
    table: Table,
    df: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Overwrite the partitions affected by ``df`` with ``merge_fn(existing_df, df)``.

    ``df`` is materialized once, and the materialized copy is returned.
    """
    # A streaming aggregate's session disables adaptive query execution, which the write relies on.
    df = materialize(df, txn.lake.spark)
    migrate_partition_layout(txn, table)
    if not txn.has(table):
        txn.replace(table, df)
    elif partitions := table.partitions_of(df):
        txn.replace_partitions(
            table, merge_fn(txn.read(table, partitions), df), partitions
        )
    return df


def upsert(txn: Transaction, table: Table, df: DataFrame) -> DataFrame:
    """Insert the rows, replacing existing rows with the same key, and return the upserted rows."""

    def apply_updates(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return anti_join_on_key(existing_df, updates_df, table).unionByName(updates_df)

    return merge(txn, table, df, apply_updates)


def anti_join_on_key(
    left_df: DataFrame, right_df: DataFrame, table: Table
) -> DataFrame:
    """Return the rows of ``left_df`` with no null-safe match in ``right_df`` on the table's key."""
    return join_null_safe(left_df, right_df.select(*table.key), table.key, "left_anti")
