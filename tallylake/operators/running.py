"""Skew-tolerant running sums and maxima over groups of any size.

A window processes a whole group in one task, which fails for an account with a large share of all
trades. Such groups are range-partitioned by sort order into slices of roughly equal size,
regardless of the distribution. The window runs within each slice, and a small broadcast table
supplies the carry-over from the group's earlier slices. The result matches a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallylake.functions.ratios import zero_if_null
from tallylake.operators.joins import join_null_safe
from tallylake.operators.skew import HotKeys
from tallylake.sources.scratch import materialize

CURRENT_ROW = Window.currentRow
PREVIOUS_ROW = -1
_GROUP_END = Window.unboundedFollowing


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate, with its frame end and a function to combine partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    through: int


def running_sum(value: Column | str, frame_end: int = CURRENT_ROW) -> RunningAggregate:
    """Define a running sum that is 0 until the frame contains a non-null value."""
    return RunningAggregate(
        value,
        F.sum,
        lambda carry_over, local_sum: zero_if_null(carry_over)
        + zero_if_null(local_sum),
        frame_end,
    )


def running_max(value: Column | str, frame_end: int = CURRENT_ROW) -> RunningAggregate:
    """Define a running maximum that ignores nulls.

    For a struct that starts with the sort columns, the maximum is the latest value, so with
    ``PREVIOUS_ROW`` it acts as ``lag`` or an as-of lookup.
    """
    return RunningAggregate(value, F.max, F.greatest, frame_end)


def row_number() -> RunningAggregate:
    """Define a 1-based row number within each group."""
    return running_sum(F.lit(1))


def group_size() -> RunningAggregate:
    """Define a row count over the whole group."""
    return RunningAggregate(F.lit(1), F.sum, F.coalesce, _GROUP_END)


def with_running_aggregates(
    rows: DataFrame,
    hot_keys: HotKeys,
    order_cols: Sequence[Column | str],
    within: Sequence[str] = (),
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate. ``order_cols`` must be unique within each group.

    Rows are grouped by ``hot_keys.column`` and any ``within`` columns.
    If there are hot keys, ``rows`` is read more than once and must be deterministic.
    """
    group = [hot_keys.column, *within]
    if hot_keys.pieces:
        partials_df = _with_partial_aggregates(
            rows, hot_keys, group, order_cols, aggregates
        )
    else:
        null_carry_over = {f"_carried_{name}": F.lit(None) for name in aggregates}
        partials_df = rows.withColumns(
            _local_aggregates(group, order_cols, aggregates) | null_carry_over
        )
    combined_cols = (
        agg.combine(F.col(f"_carried_{name}"), F.col(f"_own_{name}")).alias(name)
        for name, agg in aggregates.items()
    )
    return partials_df.select(*rows.columns, *combined_cols)


def _with_partial_aggregates(
    rows: DataFrame,
    hot_keys: HotKeys,
    group: Sequence[str],
    order_cols: Sequence[Column | str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Add each aggregate's slice-local value and its carry-over from other slices."""
    is_hot = hot_keys.is_hot()
    # Range bounds are sampled, so materialize the slices to keep them stable across both passes.
    sliced_df = materialize(
        rows.filter(is_hot)
        .repartitionByRange(sum(hot_keys.pieces.values()), *group, *order_cols)
        .withColumn("_slice", F.spark_partition_id())
    )
    unsliced_df = rows.filter(~is_hot).withColumn("_slice", F.lit(0))
    slice_keys = [*group, "_slice"]
    local_agg_df = unsliced_df.unionByName(sliced_df).withColumns(
        _local_aggregates(slice_keys, order_cols, aggregates)
    )
    return join_null_safe(
        local_agg_df,
        F.broadcast(_compute_carry_over(sliced_df, group, aggregates)),
        slice_keys,
        "left",
    )


def _local_aggregates(
    partition_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    aggregates: dict[str, RunningAggregate],
) -> dict[str, Column]:
    window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    return {
        f"_own_{name}": agg.aggregate(agg.value).over(
            _cumulative_frame(window, agg.through)
        )
        for name, agg in aggregates.items()
    }


def _compute_carry_over(
    sliced_df: DataFrame, group: Sequence[str], aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Compute the carry-over into each slice of a split group from the group's other slices.

    Only the first and last groups in a slice can be split, so the result has at most two rows per
    slice. The shuffle partition count bounds the number of slices, regardless of data size.
    """
    slice_totals = sliced_df.groupBy(*group, "_slice").agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    group_window = Window.partitionBy(*group).orderBy("_slice")
    carry_over_cols = [
        agg.aggregate(name)
        .over(
            _cumulative_frame(
                group_window, _GROUP_END if agg.through == _GROUP_END else PREVIOUS_ROW
            )
        )
        .alias(f"_carried_{name}")
        for name, agg in aggregates.items()
    ]
    is_split = F.count("*").over(_cumulative_frame(group_window, _GROUP_END)) > 1
    return (
        slice_totals.select(
            *group, "_slice", *carry_over_cols, is_split.alias("_is_split")
        )
        .filter("_is_split")
        .drop("_is_split")
    )


def _cumulative_frame(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)
