"""Spark session configuration and execution helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import copy_context
from math import ceil
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Streaming state grows with the number of accounts, so keep it on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A refresh or micro-batch generates more classes than fit in the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect job results."""
    builder = SparkSession.builder.appName("tallylake").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    with ExitStack() as stack:
        for key, value in settings.items():
            if (previous_value := spark.conf.get(key, None)) is None:
                stack.callback(spark.conf.unset, key)
            else:
                stack.callback(spark.conf.set, key, previous_value)
            spark.conf.set(key, value)
        yield


def limit_scan_partition_size(
    df: DataFrame, rows_per_task: int
) -> AbstractContextManager[None]:
    """Temporarily limit file scan partitions to about ``rows_per_task`` rows of ``df``.

    Spark splits files by compressed size, which is a poor estimate of task memory use. The
    partition count is rounded up to full waves of tasks. Parquet row groups are never split.
    """
    spark = df.sparkSession
    conf_key = "spark.sql.files.minPartitionNum"
    tasks_per_wave = int(
        spark.conf.get(conf_key, None) or spark.sparkContext.defaultParallelism
    )
    waves = ceil(df.count() / (rows_per_task * tasks_per_wave))
    return session_settings(
        spark, {conf_key: str(waves * tasks_per_wave)} if waves > 1 else {}
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently to use otherwise idle cores.

    Waits for all actions to finish before returning their results or raising the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        with_session = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, with_session(action)) for action in actions
        ]
    return [future.result() for future in futures]
