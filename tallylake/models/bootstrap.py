"""Bootstrap confidence intervals for each account's expectancy (average trade in R).

Large accounts are split randomly into chunks. Each chunk is resampled independently and the sums
are combined per resample. This is a bootstrap stratified by chunk, whose variance is lower than
that of a standard bootstrap by about 1/2,000.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.ratios import ratio
from tallylake.models.track_record import build_track_records
from tallylake.schemas import PNL

RESAMPLES = 1_000
# Fraction of resamples excluded at each end of the interval.
TAIL_PROBABILITY = 0.05
CHUNK_TRADES = 2_000
# P&L values are resampled as integers, so the totals do not depend on summation order.
_UNITS_PER_DOLLAR = 10**PNL.scale
# A task holds the sums of at most this many chunks at a time (2 MB), regardless of input batch size.
_CHUNKS_PER_BATCH = 256


def compute_expectancy_intervals(silver: DataFrame, seed: int = 0) -> DataFrame:
    """Compute the average trade in R, its 90% confidence interval, and whether that excludes zero."""
    accounts, trades = build_track_records(silver)
    chunk_count = F.ceil(F.col("total_trades") / CHUNK_TRADES)
    pnl_units = (F.col("net_pnl") * _UNITS_PER_DOLLAR).cast("long")
    chunks = trades.groupBy(
        "account_id",
        (chunk_count == 1).alias("is_whole"),
        F.pmod(F.xxhash64(F.lit(seed), "id"), chunk_count).alias("chunk"),
    ).agg(F.sort_array(F.collect_list(pnl_units)).alias("results"))

    stream_id = F.when(F.col("is_whole"), 0).otherwise(
        F.xxhash64("account_id", "chunk")
    )
    sums_schema = (
        f"{chunks.select('account_id').schema.toDDL()}, resample long, total long"
    )
    bounds = (
        chunks.withColumn("stream", stream_id)
        .mapInArrow(partial(_compute_resampled_sums, seed=seed), sums_schema)
        .groupBy("account_id", "resample")
        .agg(F.sum(F.col("total").cast("decimal(18,0)")).alias("total"))
        .groupBy("account_id")
        .agg(_percentile_bounds(F.sort_array(F.collect_list("total"))).alias("bounds"))
    )

    def average_in_r(total: Column) -> Column:
        return ratio(total, F.col("total_trades") * F.col("r_unit"))

    low, high = (average_in_r(F.col("bounds")[i] / _UNITS_PER_DOLLAR) for i in (0, 1))
    return accounts.join(bounds, "account_id").select(
        "account_id",
        "total_trades",
        average_in_r(F.col("account_pnl")).alias("avg_trade_r"),
        low.alias("r_low"),
        high.alias("r_high"),
        F.when(low > 0, "positive")
        .when(high < 0, "negative")
        .otherwise("unclear")
        .alias("edge"),
    )


def _percentile_bounds(sorted_values: Column) -> Column:
    """Return the min and max after trimming both tails. A two-element array is left unchanged."""
    position = (F.size(sorted_values) * TAIL_PROBABILITY).cast("int") + 1
    return F.array(
        F.element_at(sorted_values, position), F.element_at(sorted_values, -position)
    )


def _compute_resampled_sums(
    batches: Iterable[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ``total`` of each ``resample`` for every chunk.

    Chunks with the same size and RNG ``stream`` share their draws in one matrix multiplication.
    Sums that will be combined must therefore come from different streams. A single-chunk account
    needs no further aggregation, so only its two bounds are emitted.
    """
    tail_count = int(RESAMPLES * TAIL_PROBABILITY)
    for batch in batches:
        pnl_units = batch["results"].values.to_numpy()
        offsets = batch["results"].offsets.to_numpy()
        stream_ids = batch["stream"].to_pylist()
        single_chunk_flags = batch["is_whole"].to_pylist()
        rows_by_key = defaultdict(list)
        for row_index, key in enumerate(
            zip(np.diff(offsets).tolist(), stream_ids, single_chunk_flags)
        ):
            rows_by_key[key].append(row_index)
        for (size, stream_id, is_single_chunk), row_indices in rows_by_key.items():
            draw_counts = _sample_draw_counts(size, stream_id, seed)
            for start in range(0, len(row_indices), _CHUNKS_PER_BATCH):
                block = row_indices[start : start + _CHUNKS_PER_BATCH]
                sums = (
                    pnl_units[offsets[block, None] + np.arange(size)].astype(float)
                    @ draw_counts.T
                )
                if is_single_chunk:
                    sums = np.sort(sums)[:, [tail_count, -1 - tail_count]]
                yield pa.record_batch(
                    {
                        "account_id": batch["account_id"].take(
                            np.repeat(block, sums.shape[1])
                        ),
                        "resample": np.tile(np.arange(sums.shape[1]), len(block)),
                        "total": sums.astype(np.int64).ravel(),
                    }
                )


def _sample_draw_counts(size: int, stream_id: int, seed: int) -> np.ndarray:
    """Return a ``(RESAMPLES, size)`` matrix counting how often each resample draws each value."""
    rng = np.random.default_rng([seed, size, stream_id % 2**64])
    draws = rng.integers(size, size=(RESAMPLES, size))
    draws += size * np.arange(RESAMPLES)[:, None]
    return (
        np.bincount(draws.ravel(), minlength=draws.size)
        .reshape(draws.shape)
        .astype(float)
    )
