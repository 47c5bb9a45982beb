"""Load history audits: per-load lineage and month-end restatements caused by late-arriving data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.classes import WIN
from tallylake.functions.dates import month_start
from tallylake.functions.times import date_of, parse_time
from tallylake.functions.totals import sum_or_zero
from tallylake.operators.running import (
    PREVIOUS_ROW,
    running_max,
    running_sum,
    with_running_aggregates,
)
from tallylake.operators.skew import HotKeys
from tallylake.plans.silver import filter_has_trade_date, has_unreadable_time
from tallylake.schemas import PNL_SUM
from tallylake.sources.scratch import materialize


def build_load_lineage(bronze: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Summarize loaded, rejected and late-arriving rows per account, load time and source file.

    A trade is late if an earlier load for its account contained a trade with a later closing time.
    """
    is_valid = F.col("is_valid")
    parsed = materialize(
        bronze.withColumn("is_valid", ~has_unreadable_time()).select(
            "id",
            "account_id",
            "loaded_at",
            "source_file",
            is_valid,
            F.when(is_valid, date_of(parse_time(F.col("opening_time_raw")))).alias(
                "trade_date"
            ),
            F.when(is_valid, parse_time(F.col("closing_time_raw"))).alias(
                "closing_time"
            ),
            F.when(is_valid, F.col("net_pnl")).alias("net_pnl"),
        )
    )
    loads = parsed.groupBy("account_id", "loaded_at").agg(
        F.count("*").alias("rows"), F.max("closing_time").alias("latest_close")
    )
    load_history = with_running_aggregates(
        loads,
        hot_keys,
        ["loaded_at"],
        known_through=running_max("latest_close", PREVIOUS_ROW),
        bronze_total=running_sum("rows"),
    )
    return (
        hot_keys.join(parsed, load_history, ["loaded_at"])
        .groupBy("account_id", "loaded_at", "source_file")
        .agg(
            F.count("*").alias("row_count"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.count_if(~is_valid).alias("rejected_rows"),
            F.min("trade_date").alias("first_trade_date"),
            F.max("trade_date").alias("last_trade_date"),
            sum_or_zero().alias("net_pnl"),
            F.count_if(F.col("closing_time") < F.col("known_through")).alias(
                "late_rows"
            ),
            F.max("bronze_total").alias("bronze_total"),
        )
    )


def month_end_restatement(silver: DataFrame) -> DataFrame:
    """Compare each account's monthly figures as of month end with their current values."""
    month = month_start("trade_date")
    loaded_by_month_end = F.col("loaded_at").cast("date") < F.add_months(month, 1)
    is_win = F.col("trade_outcome") == WIN
    reported_pnl = sum_or_zero(F.when(loaded_by_month_end, F.col("net_pnl")))
    final_pnl = sum_or_zero()
    return (
        filter_has_trade_date(silver)
        .groupBy("account_id", month.alias("month"))
        .agg(
            F.count_if(loaded_by_month_end).alias("reported_trades"),
            F.count_if(loaded_by_month_end & is_win).alias("reported_wins"),
            reported_pnl.alias("reported_pnl"),
            F.count("*").alias("final_trades"),
            F.count_if(is_win).alias("final_wins"),
            final_pnl.alias("final_pnl"),
            (final_pnl - reported_pnl).cast(PNL_SUM).alias("pnl_change"),
            (F.signum(reported_pnl) * F.signum(final_pnl) < 0).alias("sign_changed"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
