"""Compact the small files that repeated loads create in bronze.

Compacted files are written alongside the loads, verified, and committed like any other transaction.
Readers see either the old files or the new ones, and no job or stream treats compacted rows as a
new load. Replaced files stay in place and are listed as superseded. Attached history is skipped.
"""

from __future__ import annotations

from dataclasses import dataclass
from posixpath import dirname
from uuid import uuid4

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallylake.errors import DataCheckError
from tallylake.session import run_concurrently
from tallylake.sources.bronze import Bronze, CompactedLoads
from tallylake.sources.lakehouse import COMPACTED, Lakehouse

TARGET_BYTES = 128 * 2**20


@dataclass(frozen=True)
class CompactionResult:
    """Data file counts for bronze loads before and after compaction."""

    files_before: int
    files_after: int


def compact_bronze(
    lake: Lakehouse, target_bytes: int = TARGET_BYTES
) -> CompactionResult:
    """Compact files smaller than half the target size, sorting their rows by id."""
    with lake.transaction() as txn:
        bronze = txn.bronze
        load_count = bronze.load_count()
        paths = bronze.paths(load_count)
        sizes = _get_file_sizes(bronze, paths)
        small_files = [file for file, size in sizes.items() if size < target_bytes / 2]
        # A single compaction's output may still be small, but compacting it again would not help.
        already_compacted = len(set(map(dirname, small_files))) == 1 and small_files[
            0
        ].startswith("merged/")
        if len(small_files) < 2 or already_compacted:
            return CompactionResult(len(sizes), len(sizes))

        output_dir = f"merged/{uuid4().hex}"
        rows = bronze.read_paths(small_files)
        num_partitions = max(
            round(sum(sizes[file] for file in small_files) / target_bytes), 1
        )
        sorted_rows = rows.repartitionByRange(
            num_partitions, "id"
        ).sortWithinPartitions("id")
        sorted_rows.write.parquet(f"{bronze.layer}/{output_dir}")
        before, after = run_concurrently(
            lake.spark,
            lambda: _checksum(rows),
            lambda: _checksum(bronze.read_paths([output_dir])),
        )
        if before != after:
            raise DataCheckError(
                f"The merged files hold {after}, but the small ones {before}."
            )

        retained_files = sizes.keys() - small_files
        affected_dirs = set(map(dirname, small_files))
        intact_paths = set(paths) - affected_dirs
        retained_paths = {
            dirname(file) if dirname(file) in intact_paths else file
            for file in retained_files
        }
        txn.set_note(
            COMPACTED,
            list(CompactedLoads(load_count, [*sorted(retained_paths), output_dir])),
        )
    return CompactionResult(
        len(sizes), len(retained_files) + len(_get_file_sizes(bronze, [output_dir]))
    )


def _get_file_sizes(bronze: Bronze, paths: list[str]) -> dict[str, int]:
    patterns = (
        path if path.endswith(".parquet") else f"{path}/*.parquet" for path in paths
    )
    return {
        file: size
        for pattern in patterns
        for file, size in bronze.layer.sizes(pattern).items()
    }


def _checksum(rows: DataFrame) -> Row:
    """Return the row count and an order-independent checksum over all columns."""
    row_hash = F.xxhash64(*rows.columns, *(F.isnull(name) for name in rows.columns))
    checksum = F.sum(row_hash.cast("decimal(20)"))
    return rows.agg(F.count("*").alias("rows"), checksum.alias("checksum")).first()
