"""Append new trades from a batch of exports to bronze."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.errors import DataCheckError
from tallylake.operators.merge import insert_missing
from tallylake.plans import loading
from tallylake.session import run_concurrently
from tallylake.sources import tables
from tallylake.sources.bronze import Bronze
from tallylake.sources.exports import Exports
from tallylake.sources.lakehouse import Lakehouse, Transaction
from tallylake.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

# Metadata key for the cached bronze stats: number of loads counted, their row count and max id.
_BRONZE_COUNTS_KEY = "bronze_counted"


@dataclass(frozen=True)
class LoadResult:
    """Summary of a load. The appended rows are those with an id greater than ``after_id``."""

    rows_before: int
    rows_added: int
    after_id: int


@scratch_scope()
def load_exports(lake: Lakehouse, exports: Exports) -> LoadResult:
    """Quarantine invalid records, extend the pre-load report and append new trades to bronze.

    The load is idempotent, so a failed run can safely be retried.
    """
    bronze = lake.bronze
    loads_before = bronze.load_count()
    existing_rows = bronze.read()
    with lake.transaction() as txn:
        (incoming_rows, new_rows), (rows_before, max_id), _ = run_concurrently(
            lake.spark,
            lambda: _get_incoming_and_new_rows(exports, existing_rows),
            lambda: _get_bronze_stats(txn, bronze, loads_before),
            lambda: quarantine(txn, exports),
        )
        bronze_counts = txn.read(tables.BRONZE_SIZES)
        report = loading.preload_report(
            exports.files, incoming_rows, new_rows, bronze_counts
        )
        txn.append(
            tables.PRELOAD_REPORT, report.withColumn("load_run", F.lit(txn.version))
        )
        txn.merge_small_writes(tables.PRELOAD_REPORT)

    load_result = LoadResult(rows_before, new_rows.count(), max_id or 0)
    log.info(
        "%d trades are stored and %d are new",
        load_result.rows_before,
        load_result.rows_added,
    )
    if load_result.rows_added:
        bronze_rows = loading.bronze_rows(exports, new_rows, load_result.after_id)
        if (
            added_count := lake.append_to_bronze(bronze_rows, loads_before).count()
        ) != load_result.rows_added:
            raise DataCheckError(
                f"Bronze holds {rows_before + added_count} trades after {load_result}."
            )
    return load_result


def get_latest_preload_report(lake: Lakehouse) -> DataFrame:
    """Return the pre-load report rows for the latest load."""
    report = lake.snapshot().read(tables.PRELOAD_REPORT)
    return report.filter(F.col("load_run") == report.agg(F.max("load_run")).scalar())


def _get_incoming_and_new_rows(
    exports: Exports, existing_rows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    incoming_rows = loading.build_staging_index(exports)
    return incoming_rows, materialize(
        loading.find_new_rows(incoming_rows, existing_rows)
    )


def _get_bronze_stats(
    txn: Transaction, bronze: Bronze, load_count: int
) -> tuple[int, int | None]:
    """Return bronze's row count and max id over the first ``load_count`` loads.

    The stats are cached to avoid recounting earlier loads.
    """
    counted_loads, row_count, max_id = txn.note(_BRONZE_COUNTS_KEY, (None, 0, None))
    if counted_loads == load_count:
        return row_count, max_id
    if counted_loads is None or counted_loads < bronze.compacted.loads:
        trades = bronze.read(through_load=load_count)
        write_table = txn.replace
        row_count = 0
    else:
        trades = bronze.read_paths(bronze.load_paths(counted_loads, load_count))
        write_table = txn.append
    write_table(
        tables.BRONZE_SIZES,
        loading.count_stored_trades(trades).withColumn(
            "through_load", F.lit(load_count)
        ),
    )
    new_counts = txn.read(tables.BRONZE_SIZES).filter(
        F.col("through_load") == load_count
    )
    added_count, max_id = new_counts.agg(
        F.sum("stored"), F.greatest(F.max("last_id"), F.lit(max_id))
    ).first()
    txn.merge_small_writes(tables.BRONZE_SIZES)
    txn.set_note(
        _BRONZE_COUNTS_KEY,
        [load_count, row_count := row_count + (added_count or 0), max_id],
    )
    return row_count, max_id


def quarantine(txn: Transaction, exports: Exports) -> None:
    """Quarantine rejected input: whole lines for text files, individual cells for worksheets."""
    if exports.refused_lines is None:
        rejected_cells = loading.rejected_cells(exports.rows)
        # Inserting into an existing table reads the cells twice. Materialize them to avoid
        # validating every export row again.
        if txn.has(tables.QUARANTINED_CELLS):
            rejected_cells = materialize(rejected_cells, txn.lake.spark)
        insert_missing(txn, tables.QUARANTINED_CELLS, rejected_cells)
    else:
        insert_missing(txn, tables.QUARANTINED_LINES, exports.refused_lines)
