"""Export the gold tables as sorted CSV files for spreadsheets and audits."""

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.schemas import PNL_SUM
from tallylake.session import run_concurrently
from tallylake.sources import tables
from tallylake.sources.lakehouse import Snapshot
from tallylake.sources.tables import Table
from tallylake.sources.text_lines import read_numbered_lines

# Each gold table paired with its P&L column.
_GOLD_EXPORTS = (
    (tables.DAILY_PNL, "daily_pnl"),
    (tables.EQUITY_CURVE, "cumulative_pnl"),
    (tables.TRADE_TYPE_PNL, "total_pnl"),
    (tables.PERFORMANCE_METRICS, "net_pnl"),
)


def export_gold(snapshot: Snapshot, folder: str) -> None:
    """Write one version's four tables to new folders, such as ``<folder>/gold.daily_pnl``.

    A table is sorted across all its files, so that taken by name they ascend by its key.
    """

    def write_table(table: Table) -> None:
        sorted_df = snapshot.read(table).orderBy(
            *(F.asc_nulls_last(name) for name in table.key)
        )
        sorted_df.write.csv(
            f"{folder}/{table.name}", header=True, ignoreTrailingWhiteSpace=False
        )

    run_concurrently(
        snapshot.lake.spark,
        *(partial(write_table, table) for table, _ in _GOLD_EXPORTS),
    )


def read_exported_lines(snapshot: Snapshot, folder: str) -> DataFrame:
    """Read back the key and P&L of each exported row, with its row number within the table."""
    spark = snapshot.lake.spark

    def read_table(table: Table, pnl_column: str) -> DataFrame:
        lines = read_numbered_lines(spark, [f"{folder}/{table.name}"]).filter(
            F.col("line_no") > 1
        )
        lines = lines.withColumn("table_name", F.lit(table.name))
        running_count = F.sum("count").over(
            Window.partitionBy("table_name").orderBy("uri")
        )
        line_counts = lines.groupBy("table_name", "uri").count()
        file_offsets = line_counts.select(
            "uri", (running_count - F.col("count")).alias("earlier")
        )
        fields = F.from_csv("line", snapshot.schema_of(table.name).simpleString())
        return lines.join(file_offsets, "uri").select(
            "table_name",
            (F.col("earlier") + F.col("line_no") - 1).alias("line_no"),
            *(fields[name].alias(name) for name in table.key),
            fields[pnl_column].cast(PNL_SUM).alias("pnl"),
        )

    table_dfs = run_concurrently(
        spark, *(partial(read_table, *entry) for entry in _GOLD_EXPORTS)
    )
    lines = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), table_dfs)
    return lines.select(
        "table_name", "line_no", "account_id", "trade_date", "trade_type", "pnl"
    )
