"""Streaming jobs that update bronze, silver and daily P&L as exports arrive."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.jobs.incremental import add_to_silver
from tallylake.jobs.load import load_exports
from tallylake.operators.joins import join_null_safe
from tallylake.operators.merge import merge, anti_join_on_key
from tallylake.plans.gold import (
    ACCOUNT_DAY_KEY,
    DAILY_SUM_COLUMNS,
    compute_daily_totals,
)
from tallylake.plans.silver import silver_trades
from tallylake.sources.csv_files import csv_exports
from tallylake.sources.exports import Exports
from tallylake.sources.lakehouse import Lakehouse, Transaction
from tallylake.sources.scratch import scratch_scope
from tallylake.sources.tables import LIVE_DAILY_PNL
from tallylake.streaming.runner import (
    StreamJob,
    StreamSizing,
    get_checkpoint_path,
    build_table_job,
)


def bronze_ingest(
    lake: Lakehouse,
    file_stream: DataFrame,
    parse_exports: Callable[[DataFrame], Exports] = csv_exports,
) -> StreamJob:
    """Load a stream of whole export files into bronze.

    Orders are deduplicated against the full bronze history, so there is no streaming state to
    expire and replaying a batch is idempotent.
    """

    def load_batch(files: DataFrame, _batch_id: int) -> None:
        with scratch_scope():
            load_exports(lake, parse_exports(files))

    return StreamJob(
        file_stream, load_batch, get_checkpoint_path(lake, "bronze_ingest")
    )


def silver(lake: Lakehouse, sizing: StreamSizing = StreamSizing()) -> StreamJob:
    """Stream bronze rows into silver or quarantine, skipping any a refresh already processed."""
    bronze = lake.bronze.stream("silver", sizing.max_batch_bytes)
    return build_table_job(lake, "silver", bronze, add_to_silver)


def daily_pnl(lake: Lakehouse, sizing: StreamSizing = StreamSizing()) -> StreamJob:
    """Merge streamed trades into daily totals per account, no matter how late they arrive.

    No day is ever final, so a streaming aggregation would duplicate the whole table in its state
    store. Instead, each batch's totals are added to the existing rows for the same account and
    day, and only the affected day partitions are rewritten.
    """

    def merge_batch(change: Transaction, batch_df: DataFrame) -> None:
        merge(change, LIVE_DAILY_PNL, compute_daily_totals(batch_df), _merge_daily_pnl)

    bronze = lake.bronze.stream("daily_pnl", sizing.max_batch_bytes)
    trades = silver_trades(bronze).select(
        *ACCOUNT_DAY_KEY, "trade_outcome", "net_pnl", "balance"
    )
    return build_table_job(lake, "daily_pnl", trades, merge_batch)


def _merge_daily_pnl(stored: DataFrame, new: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(name).cast(new.schema[name].dataType).alias(name)
        for name in DAILY_SUM_COLUMNS
    )
    matched = join_null_safe(
        stored, new.select(ACCOUNT_DAY_KEY), ACCOUNT_DAY_KEY, "left_semi"
    )
    combined = matched.unionByName(new)
    updated = combined.groupBy(ACCOUNT_DAY_KEY).agg(
        *sum_exprs, F.max("eod_balance").alias("eod_balance")
    )
    return anti_join_on_key(stored, new, LIVE_DAILY_PNL).unionByName(updated)
