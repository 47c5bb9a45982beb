"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil, log2
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.session import get_shuffle_partitions

# Keys at or below this row count are never split, however small the rest of the table is.
MIN_HOT_ROWS_SETTING = "spark.tallylake.minHotKeyRows"
_DEFAULT_MIN_HOT_ROWS = 25_000
# Splits are hashed to tasks, so keep them well below a task's share of rows to even out collisions.
_SPLITS_PER_TASK = 6


@dataclass(frozen=True)
class HotKeys:
    """The values of a column that have more rows than an average shuffle partition.

    There are always fewer hot keys than shuffle partitions, regardless of data size. ``pieces``
    maps each hot key to its number of splits.
    """

    column: str
    pieces: Mapping[Any, int]

    @classmethod
    def of(cls, df: DataFrame, column: str = "account_id") -> HotKeys:
        """Detect hot keys by counting the rows per key."""
        return cls.among(df.groupBy(column).count(), df.count())

    @classmethod
    def from_sizes(
        cls, key_counts: DataFrame, count_col: str, column: str = "account_id"
    ) -> HotKeys:
        """Detect hot keys from one row per key, with its precomputed row count in ``count_col``."""
        return cls.among(
            key_counts.select(column, count_col),
            key_counts.agg(F.sum(count_col)).first()[0] or 0,
        )

    @classmethod
    def among(cls, key_counts: DataFrame, total_rows: int) -> HotKeys:
        """Detect hot keys from a two-column (key, row count) DataFrame with a known total."""
        spark, (column, count_col) = key_counts.sparkSession, key_counts.columns
        rows_per_partition = total_rows / get_shuffle_partitions(spark)
        threshold = max(
            rows_per_partition,
            int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(_DEFAULT_MIN_HOT_ROWS))),
        )
        hot_key_counts = (
            key_counts.filter(F.col(count_col) > threshold).dropna().collect()
            if total_rows > threshold
            else []
        )
        # Rounding up to a power of two keeps the expression in ``piece_count`` short.
        splits_by_key = {
            key: 2 ** ceil(log2(row_count / threshold * _SPLITS_PER_TASK))
            for key, row_count in hot_key_counts
        }
        return cls(column, splits_by_key)

    def is_hot(self) -> Column:
        """Return a predicate matching rows with a hot key. It can be pushed down to the scan."""
        key = F.col(self.column)
        return key.isNotNull() & key.isin(list(self.pieces))

    def piece_count(self) -> Column:
        """Return the number of splits for the row's key, or 1 if the key is not hot."""
        split_count = F.lit(1)
        for num_splits in set(self.pieces.values()):
            keys = [
                key
                for key, key_splits in self.pieces.items()
                if key_splits == num_splits
            ]
            split_count = F.when(F.col(self.column).isin(keys), num_splits).otherwise(
                split_count
            )
        return split_count

    def join(
        self,
        fact_df: DataFrame,
        lookup_df: DataFrame,
        extra_keys: Sequence[str] = (),
        how: str = "inner",
        spread_by: str = "id",
    ) -> DataFrame:
        """Perform a salted inner, left, semi or anti join on the key column and ``extra_keys``.

        Fact rows with a hot key are salted by a hash of ``spread_by``, so task retries are
        deterministic. Only the lookup rows for hot keys are replicated.
        """
        join_keys = [self.column, *extra_keys]
        if not self.pieces:
            return fact_df.join(lookup_df, join_keys, how)
        split_count = self.piece_count()
        salted_df = fact_df.withColumn(
            "_salt", F.pmod(F.xxhash64(spread_by), split_count).cast("int")
        )
        replicated_df = lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), split_count - 1))
        )
        return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")
