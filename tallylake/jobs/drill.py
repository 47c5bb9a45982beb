"""Recovery drills that capture what readers see after a completed or interrupted refresh."""

from contextlib import suppress
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.jobs.refresh import SILVER_REBUILT, rebuild, refresh
from tallylake.jobs.setup import compute_table_totals
from tallylake.operators.joins import join_null_safe
from tallylake.session import run_concurrently
from tallylake.sources.bronze import Bronze
from tallylake.sources.exports import Exports
from tallylake.sources.lakehouse import Lakehouse
from tallylake.sources.scratch import materialize
from tallylake.sources.tables import SILVER_AND_GOLD, Table

_CATALOG_TABLES = Table(Bronze.name, ("id",)), *SILVER_AND_GOLD
# Two differently seeded hashes over all columns, forming a 128-bit row fingerprint.
_FINGERPRINT_COLUMNS = "first_hash", "second_hash"


class _InjectedFailure(Exception):
    """Raised to simulate a failure during a refresh."""


def _fail_after_silver(step: str) -> None:
    if step == SILVER_REBUILT:
        raise _InjectedFailure


def run_restart_drill(lake: Lakehouse, exports: Exports) -> DataFrame:
    """Return table row counts and P&L initially, after a refresh fails before gold, and on restart.

    Committed files are immutable, so each stage's totals can be read after the drill ends.
    """
    rebuild(lake)
    totals_by_stage = {"before": compute_table_totals(lake)}
    with suppress(_InjectedFailure):
        refresh(lake, exports, on_step=_fail_after_silver)
    totals_by_stage["stopped"] = compute_table_totals(lake)
    refresh(lake, exports)
    totals_by_stage["restarted"] = compute_table_totals(lake)
    stages = (
        totals.select(F.lit(stage).alias("stage"), "table_name", "row_count", "pnl")
        for stage, totals in totals_by_stage.items()
    )
    return reduce(DataFrame.unionByName, stages)


def snapshot_catalog_tables(spark: SparkSession, prefix: str = "") -> list[DataFrame]:
    """Snapshot the current contents of the bronze, silver and gold catalog tables.

    Each row is read in full but reduced to its key, account and fingerprint, so storage and
    shuffle size do not depend on row width.
    """
    fingerprints = (
        _fingerprint_rows(table, spark.table(prefix + table.name))
        for table in _CATALOG_TABLES
    )
    return run_concurrently(spark, *(partial(materialize, df) for df in fingerprints))


def _fingerprint_rows(table: Table, df: DataFrame) -> DataFrame:
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [*df.columns, *map(F.isnull, df.columns)]
    hashes = (
        F.xxhash64(F.lit(name), *hash_inputs).alias(name)
        for name in _FINGERPRINT_COLUMNS
    )
    return df.select(*dict.fromkeys([*table.key, "account_id"]), *hashes)


def diff_snapshots(before: list[DataFrame], after: list[DataFrame]) -> DataFrame:
    """Count rows added and changed between snapshots, per table and account. Assumes no deletes."""
    return reduce(
        DataFrame.unionByName, map(_diff_table, _CATALOG_TABLES, before, after)
    )


def _diff_table(table: Table, before: DataFrame, after: DataFrame) -> DataFrame:
    old_hash_cols = [f"old_{name}" for name in _FINGERPRINT_COLUMNS]
    baseline = before.select(*table.key, *_FINGERPRINT_COLUMNS).toDF(
        *table.key, *old_hash_cols
    )
    joined = join_null_safe(after, baseline, table.key, "left")
    is_matched = F.col(old_hash_cols[0]).isNotNull()
    counts = joined.groupBy("account_id").agg(
        F.count_if(is_matched).alias("rows_before"),
        F.count_if(~is_matched).alias("rows_added"),
        F.count_if(
            is_matched & (F.array(*old_hash_cols) != F.array(*_FINGERPRINT_COLUMNS))
        ).alias("rows_changed"),
        F.count("*").alias("rows_after"),
    )
    return counts.select(F.lit(table.name).alias("table_name"), "*")
