"""Initialize a lakehouse and summarize its tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.jobs.refresh import rebuild
from tallylake.operators.checks import require_unique
from tallylake.schemas import PNL_SUM
from tallylake.sources import tables
from tallylake.sources.lakehouse import Lakehouse

# Names of the realised P&L column across the tables that have one.
_PNL_COLUMNS = "net_pnl", "daily_pnl", "total_pnl"


def set_up(
    lake: Lakehouse, history: DataFrame | None = None, catalog_prefix: str | None = None
) -> None:
    """Create the namespaces and their six tables if they do not exist. Idempotent.

    ``history`` is any DataFrame with the bronze schema, such as trades from a legacy system. It is
    loaded unchanged if bronze is empty, and ignored otherwise. After setup, every job keeps the
    catalog entries up to date.
    """
    bronze, snapshot = lake.bronze, lake.snapshot()
    if history is not None and bronze.is_empty():
        # Bronze is append-only, so ids must be validated before they are written.
        require_unique(history, ["id"], "the history")
        lake.append_to_bronze(history, after_loads=0)
        rebuild(lake)
    elif not all(snapshot.has(table) for table in tables.SILVER_AND_GOLD):
        require_unique(bronze.read(), ["id"], bronze.name)
        rebuild(lake)
    lake.name_tables(catalog_prefix)


def compute_table_totals(lake: Lakehouse) -> DataFrame:
    """Return the column count, row count and total P&L of the six tables as currently committed."""
    snapshot, bronze = lake.snapshot(), lake.bronze
    table_dfs = {bronze.name: bronze.read()}
    table_dfs |= {table.name: snapshot.read(table) for table in tables.SILVER_AND_GOLD}
    return reduce(
        DataFrame.unionByName,
        (_summarize_table(name, df) for name, df in table_dfs.items()),
    )


def _summarize_table(table_name: str, df: DataFrame) -> DataFrame:
    pnl = next(
        (F.sum(name) for name in _PNL_COLUMNS if name in df.columns), F.lit(None)
    )
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(len(df.columns)).alias("column_count"),
        F.count("*").alias("row_count"),
        pnl.cast(PNL_SUM).alias("pnl"),
    )
