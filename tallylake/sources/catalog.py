"""SQL access to a lakehouse: ``SELECT * FROM gold.daily_pnl``.

Each table is a view of the files of one version. A catalog changes one view at a time, so where
several must move together, each first gets both its old and its new rows behind a test of the
one-row view ``gold.published``. Changing that view is the switch, and the tests are then removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import TYPE_CHECKING
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tallylake.schemas import BRONZE
from tallylake.sources.bronze import Bronze

if TYPE_CHECKING:
    from tallylake.sources.lakehouse import Snapshot

MEDALLION_LAYERS = "bronze", "silver", "gold"
_PUBLISHED_VERSION_VIEW = "gold.published"


def register_version(new: Snapshot, last_registered: Snapshot, prefix: str) -> None:
    """Point the catalog views at ``new``. ``last_registered`` is the last version they all read."""
    lake = new.lake
    spark = new.lake.spark
    version_view = prefix + _PUBLISHED_VERSION_VIEW
    old = lake.snapshot(
        spark.table(version_view).first()[0]
        if spark.catalog.tableExists(version_view)
        else 0
    )
    changed_tables = [
        name
        for name in new.table_names()
        if any(
            previous.note(name) != new.note(name) for previous in (old, last_registered)
        )
    ]
    for layer in {
        *MEDALLION_LAYERS,
        *(name.partition(".")[0] for name in changed_tables),
    }:
        # Give each namespace its own location so that dropping it cannot delete table data.
        location = _quote_sql_literal(f"{lake.root}/_namespaces/{layer}")
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {prefix}{layer} LOCATION {location}")
    if not old.version or old.bronze_layout != new.bronze_layout:
        _register_bronze_view(spark, new.bronze, prefix)

    existing_tables = [name for name in changed_tables if old.note(name)]
    atomic_swap_tables = existing_tables if len(existing_tables) > 1 else []
    is_published = f"(SELECT version FROM {version_view}) >= {new.version}"
    for name in changed_tables:
        select = _snapshot_select_sql(new, name)
        if name in atomic_swap_tables:
            old_select = f"SELECT * FROM ({_snapshot_select_sql(old, name)}) WHERE NOT {is_published}"
            select = (
                f"{old_select} UNION ALL SELECT * FROM ({select}) WHERE {is_published}"
            )
        _point(spark, prefix + name, select)
    _point(
        spark,
        version_view,
        f"SELECT * FROM VALUES ({new.version}L) AS published(version)",
    )
    for name in atomic_swap_tables:
        _point(spark, prefix + name, _snapshot_select_sql(new, name))


def refresh_bronze_listing(spark: SparkSession, prefix: str) -> None:
    """Refresh the session's cached file listing for the bronze table."""
    if spark.catalog.tableExists(table_name := f"{prefix}{Bronze.name}_loaded"):
        spark.catalog.refreshTable(table_name)


@contextmanager
def trial_prefix(spark: SparkSession) -> Iterator[str]:
    """Yield a unique namespace prefix for a trial lakehouse and drop its namespaces on exit."""
    prefix = f"trial_{uuid4().hex}_"
    try:
        yield prefix
    finally:
        for (namespace,) in spark.sql(f"SHOW SCHEMAS LIKE '{prefix}*'").collect():
            spark.sql(f"DROP SCHEMA {namespace} CASCADE")


def _point(spark: SparkSession, view: str, select: str) -> None:
    """Create or alter a view. Replacing would drop it first, so a reader could find it missing."""
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(view) else 'CREATE'} VIEW {view} AS {select}"
    )


def _register_bronze_view(spark: SparkSession, bronze: Bronze, prefix: str) -> None:
    def register_external_table(suffix: str, location: str) -> str:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {prefix}{bronze.name}_{suffix} ({BRONZE.toDDL()}) "
            f"USING parquet OPTIONS (recursiveFileLookup true) LOCATION {_quote_sql_literal(location)}"
        )
        return f"SELECT * FROM {prefix}{bronze.name}_{suffix}"

    bronze.loads.make_folder()
    selects = [register_external_table("loaded", str(bronze.loads))]
    if bronze.compacted.paths:
        compacted_select = _parquet_select_sql(
            BRONZE, bronze.layer.any_of(bronze.compacted.paths)
        )
        selects = [
            f"{selects[0]} WHERE {bronze.compacted.later_loads}",
            compacted_select,
        ]
    if bronze.history:
        selects.append(register_external_table("history", bronze.history))
    _point(spark, prefix + bronze.name, " UNION ALL ".join(selects))


def _snapshot_select_sql(snapshot: Snapshot, name: str) -> str:
    schema = snapshot.schema_of(name)
    folders = snapshot.folders_of(name)
    if not folders:
        return f"SELECT {_column_casts_sql(schema, 'NULL')} LIMIT 0"
    base = snapshot.lake.folder_of(name)
    return f"{_parquet_select_sql(schema, base.any_of(folders))} WITH ('basePath' = {_quote_sql_literal(str(base))})"


def _parquet_select_sql(schema: StructType, pattern: str) -> str:
    return f"SELECT {_column_casts_sql(schema)} FROM parquet.`{pattern.replace('`', '``')}`"


def _column_casts_sql(schema: StructType, value: str | None = None) -> str:
    casts = (
        f"CAST({value or f.name} AS {f.dataType.simpleString()}) {f.name}"
        for f in schema
    )
    return ", ".join(casts)


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
