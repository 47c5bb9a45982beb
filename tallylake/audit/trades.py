"""Trade-level audits: consistency checks, balance gaps, duplicates and sampling."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.ratios import zero_if_null
from tallylake.functions.times import is_valid_timestamp, parse_time
from tallylake.functions.totals import sum_or_zero
from tallylake.operators.running import (
    PREVIOUS_ROW,
    group_size,
    row_number,
    running_max,
    with_running_aggregates,
)
from tallylake.operators.skew import HotKeys
from tallylake.plans.silver import filter_has_timestamps
from tallylake.schemas import EXPORT_COLUMN_TYPES, PNL_SUM
from tallylake.sources.scratch import materialize

# Brokers round each amount to the cent, so the components' sum may differ from net P&L by a cent.
NET_TOLERANCE = Decimal("0.01")


def _build_violation_conditions() -> dict[str, Column]:
    opened = F.col("opening_time_raw")
    closed = F.col("closing_time_raw")
    open_side = F.trim("opening_direction")
    close_side = F.trim("closing_direction")
    sides = "Buy", "Sell"
    is_round_trip = (
        open_side.isin(*sides) & close_side.isin(*sides) & (open_side != close_side)
    )
    pnl_residual = (
        F.col("net_pnl") - F.col("gross_pnl") - F.col("swap") - F.col("commission")
    )
    # Evaluate the comparison first: it is cheaper than the two regex checks and rarely true.
    is_reversed = parse_time(closed) < parse_time(opened)
    return {
        "net_mismatch": F.abs(pnl_residual) > NET_TOLERANCE,
        "closed_before_opened": is_reversed
        & is_valid_timestamp(opened)
        & is_valid_timestamp(closed),
        "bad_direction": ~is_round_trip.eqNullSafe(True),
        "missing_order_id": F.col("order_id").isNull() | (F.trim("order_id") == ""),
        "missing_time": opened.isNull() | closed.isNull(),
        "missing_amount": F.col("net_pnl").isNull() | F.col("balance").isNull(),
    }


def find_inconsistent_trades(bronze: DataFrame) -> DataFrame:
    """Return one row per bronze trade and violated rule, in a single pass with no shuffle."""
    rules = F.array(
        *(
            F.when(is_violated, name)
            for name, is_violated in _build_violation_conditions().items()
        )
    )
    checked = bronze.select(
        "id", F.explode(rules).alias("rule"), "account_id", "order_id", "source_file"
    )
    return checked.filter(F.col("rule").isNotNull())


def find_balance_gaps(
    silver: DataFrame, accounts: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Find trades whose balance differs from the previous balance (by closing time) plus net P&L.

    A gap indicates a missing or duplicate trade, a deposit or a payout. The initial deposit is
    unioned in as a row with a null timestamp and id, so it sorts before the account's trades.
    """
    order_by = ["closing_time", "id"]
    trades = filter_has_timestamps(silver).select(
        "account_id", *order_by, "net_pnl", "balance"
    )
    deposits = accounts.select("account_id", F.col("initial_deposit").alias("balance"))
    ledger = trades.dropna(subset=["net_pnl", "balance"]).unionByName(
        deposits, allowMissingColumns=True
    )
    previous = running_max(F.struct(*order_by, "balance"), PREVIOUS_ROW)
    expected = F.col("previous.balance") + F.col("net_pnl")
    return (
        with_running_aggregates(ledger, hot_keys, order_by, previous=previous)
        .select(
            "id",
            "account_id",
            "closing_time",
            F.col("previous.id").alias("previous_id"),
            F.col("previous.balance").alias("previous_balance"),
            expected.alias("expected_balance"),
            "balance",
            (F.col("balance") - expected).cast(PNL_SUM).alias("gap"),
        )
        .filter(F.col("gap") != 0)
    )


def find_duplicate_orders(bronze: DataFrame) -> DataFrame:
    """Find duplicate order ids in bronze and the P&L overcounted by exact duplicates.

    Duplicate ids are detected from ``order_id`` alone; only their rows are compared in full.
    """
    order_counts = (
        bronze.filter(F.col("order_id").isNotNull()).groupBy("order_id").count()
    )
    duplicate_ids = materialize(order_counts.filter(F.col("count") > 1))
    hot_keys = HotKeys.from_sizes(duplicate_ids, "count", "order_id")
    versions = (
        hot_keys.join(bronze, duplicate_ids.select("order_id"), how="left_semi")
        .groupBy("account_id", *EXPORT_COLUMN_TYPES)
        .agg(F.count("*").alias("copies"), F.min("id").alias("first_id"))
    )
    duplicate_type = (
        F.when(F.count("*") == 1, "copies")
        .when(F.max("copies") == 1, "distinct")
        .otherwise("mixed")
    )
    return versions.groupBy("order_id").agg(
        F.sum("copies").alias("row_count"),
        F.min("first_id").alias("first_id"),
        F.count_distinct("account_id").alias("account_count"),
        F.count("*").alias("versions"),
        duplicate_type.alias("kind"),
        sum_or_zero(zero_if_null("net_pnl") * (F.col("copies") - 1)).alias(
            "excess_pnl"
        ),
    )


def audit_sample(
    silver: DataFrame, hot_keys: HotKeys, one_in: int = 50, seed: int = 0
) -> DataFrame:
    """Sample one in ``one_in`` trades, rounded up, stratified by account and outcome.

    Trades are ranked by a hash of seed and id, so the sample is stable across row order and retries.
    """
    strata_cols = ["account_id", "trade_outcome"]
    detail_cols = ["order_id", "net_pnl", "source_file"]
    trades = silver.select(
        "id", *strata_cols, *detail_cols, F.xxhash64(F.lit(seed), "id").alias("lot")
    )
    ranked = with_running_aggregates(
        trades,
        hot_keys,
        ["lot", "id"],
        ["trade_outcome"],
        place=row_number(),
        stratum_size=group_size(),
    )
    in_sample = (F.col("place") - 1) * one_in < F.col("stratum_size")
    return ranked.filter(in_sample).select(
        "id", *strata_cols, "stratum_size", *detail_cols
    )
