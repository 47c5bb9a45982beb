"""Count the items shared by each pair of holders, where an item may have thousands of holders.

A naive self-join on the item would produce one row per pair and item. Instead, co-occurring items
are packed into 63-bit bitmap words. The join emits a pair only for its first shared item in each
word, with the count for the whole word. Each item's holders are hashed into blocks, and the join is
partitioned by item and block pair to spread the work across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.operators.joins import join_null_safe
from tallylake.session import get_shuffle_partitions
from tallylake.sources.scratch import materialize

HOLDERS_PER_BLOCK = 256
_WORD_BITS = 63


def count_overlaps(
    holdings: DataFrame,
    holder_col: str,
    item_cols: Sequence[str],
    block_holders: int = HOLDERS_PER_BLOCK,
) -> DataFrame:
    """Return the ``shared`` item count for each pair of holders ``a <= b`` with an item in common.

    ``holdings`` must be unique by holder and item, and is read several times.
    """
    partial_counts = count_overlaps_by_word(
        holdings, holder_col, item_cols, block_holders
    )
    return partial_counts.groupBy("a", "b").agg(F.sum("shared").alias("shared"))


def count_overlaps_by_word(
    holdings: DataFrame,
    holder_col: str,
    item_cols: Sequence[str],
    block_holders: int = HOLDERS_PER_BLOCK,
) -> DataFrame:
    """Return the partial counts that ``count_overlaps`` sums, one row per pair and bitmap word."""
    holdings = holdings.select(F.col(holder_col).alias("holder"), *item_cols)
    item_index = F.col("number")
    num_blocks = F.ceil(F.col("holders") / block_holders)
    item_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (item_index % _WORD_BITS).cast("int")
    )
    bitmaps = (
        join_null_safe(holdings, _index_items(holdings, item_cols), item_cols)
        .groupBy("holder", F.expr(f"number div {_WORD_BITS}"))
        .agg(
            F.bit_or(item_bit).alias("bits"),
            F.collect_list(F.struct(item_index, "holders")).alias("items"),
        )
    )
    block_id = F.pmod(F.xxhash64("holder"), num_blocks)
    replicated_df = bitmaps.select("holder", "bits", F.inline("items")).withColumns(
        {"own": block_id, "other": F.explode(F.sequence(F.lit(0), num_blocks - 1))}
    )
    block_pair = {"low": F.least("own", "other"), "high": F.greatest("own", "other")}
    join_keys = ["number", *block_pair]
    num_partitions = get_shuffle_partitions(holdings.sparkSession)
    replicated_df = materialize(replicated_df.withColumns(block_pair))

    # Pin the partition count, or Spark would coalesce these small inputs despite the large output.
    def build_join_side(alias: str, block_col: str) -> DataFrame:
        holder_cols = [
            F.col("holder").alias(alias),
            F.col("bits").alias(f"{alias}_bits"),
        ]
        return (
            replicated_df.filter(F.col("own") == F.col(block_col))
            .select(*join_keys, *holder_cols)
            .repartition(num_partitions, *join_keys)
        )

    shared_bits = F.col("x_bits").bitwiseAND(F.col("y_bits"))
    is_canonical_pair = (F.col("low") < F.col("high")) | (F.col("x") <= F.col("y"))
    return (
        build_join_side("x", "low")
        .join(build_join_side("y", "high"), join_keys)
        .filter(is_canonical_pair & (shared_bits.bitwiseAND(item_bit - 1) == 0))
        .select(
            F.least("x", "y").alias("a"),
            F.greatest("x", "y").alias("b"),
            F.bit_count(shared_bits).alias("shared"),
        )
    )


def _index_items(holdings: DataFrame, item_cols: Sequence[str]) -> DataFrame:
    """Count each item's ``holders`` and assign a ``number`` that clusters co-occurring items."""
    min_hashes = holdings.groupBy("holder").agg(
        F.min(F.xxhash64(*item_cols)).alias("label")
    )
    item_groups = join_null_safe(holdings, min_hashes, ["holder"]).groupBy(*item_cols)
    item_counts = materialize(
        item_groups.agg(F.min("label").alias("label"), F.count("*").alias("holders"))
    )
    return materialize(
        item_counts.orderBy("label", *item_cols).withColumn(
            "number", F.monotonically_increasing_id()
        )
    )
