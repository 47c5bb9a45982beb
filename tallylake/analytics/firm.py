"""Firm-wide analytics: account rankings, costs, symbol correlation and a P&L cube for reporting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions import totals
from tallylake.functions.classes import WIN
from tallylake.functions.dates import month_start
from tallylake.functions.ratios import clamp, percent, ratio, ratio_sort_key
from tallylake.plans.silver import filter_has_trade_date, filter_has_pnl
from tallylake.schemas import PNL_SUM
from tallylake.sources.scratch import materialize

CUBE_DIMENSIONS = ["symbol", "direction", "trade_type", "channel"]
LEADERBOARD_SIZE = 20


def build_account_leaderboard(silver: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each month's top accounts by return on deposit, with their previous month's rank.

    No month is fully sorted: ranks come from a rank limit, which Spark applies before the shuffle,
    and the previous rank is a count of the accounts that ranked at least as high.
    """
    net_pnl = F.col("net_pnl")
    deposit = F.col("initial_deposit")
    sort_key = F.struct(
        ratio_sort_key(-net_pnl, deposit).alias("loss_rate"), "account_id"
    )
    monthly = materialize(
        filter_has_trade_date(silver)
        .groupBy("account_id", month_start("trade_date").alias("month"))
        .agg(totals.total_trades(), totals.sum_or_zero().alias("net_pnl"))
        .join(
            accounts.filter(deposit > 0).select("account_id", "desk_id", deposit),
            "account_id",
        )
        .withColumn("standing", sort_key)
    )
    rank = F.row_number().over(Window.partitionBy("month").orderBy("standing"))
    top_accounts = materialize(
        monthly.withColumn("month_rank", rank).filter(
            F.col("month_rank") <= LEADERBOARD_SIZE
        )
    )
    return (
        top_accounts.join(
            monthly.groupBy("month").agg(F.count("*").alias("competitors")), "month"
        )
        .join(
            _compute_previous_ranks(monthly, top_accounts),
            ["month", "account_id"],
            "left",
        )
        .select(
            "month",
            F.col("month_rank").cast("long"),
            "account_id",
            "desk_id",
            "total_trades",
            net_pnl,
            percent(net_pnl, deposit).alias("return_pct"),
            "competitors",
            "previous_rank",
        )
    )


def _compute_previous_ranks(monthly: DataFrame, top_accounts: DataFrame) -> DataFrame:
    """Compute each top account's rank in the previous month.

    Both broadcasts are bounded by ``LEADERBOARD_SIZE`` rows for each of the 2,400 valid months.
    """
    previous_month = monthly.select(
        F.add_months("month", 1).alias("month"), "account_id", "standing"
    )
    join_keys = ["month", "account_id"]
    top_standings = previous_month.join(
        F.broadcast(top_accounts.select(join_keys)), join_keys
    ).withColumnRenamed("standing", "own")
    return (
        previous_month.drop("account_id")
        .join(F.broadcast(top_standings), "month")
        .groupBy(join_keys)
        .agg(F.count_if(F.col("standing") <= F.col("own")).alias("previous_rank"))
    )


def compute_symbol_correlation(
    silver: DataFrame, min_common_days: int = 20
) -> DataFrame:
    """Compute the correlation of firm-wide daily P&L for each symbol pair over their common days.

    Trades are aggregated to one row per symbol and day before the self-join, and symbols with too
    few days, such as misspelt ones, are filtered out first.
    """
    daily_pnl = (
        filter_has_trade_date(filter_has_pnl(silver))
        .filter(F.col("symbol").isNotNull())
        .groupBy("trade_date", "symbol")
        .agg(F.sum("net_pnl").alias("result"))
        .withColumn("days", F.count("*").over(Window.partitionBy("symbol")))
        .filter(F.col("days") >= min_common_days)
        .drop("days")
    )
    left, right = (
        daily_pnl.toDF("trade_date", f"symbol_{side}", side) for side in "ab"
    )
    both_have_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = ratio(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    return (
        left.join(right, "trade_date")
        .filter(F.col("symbol_a") < F.col("symbol_b"))
        .groupBy("symbol_a", "symbol_b")
        .agg(
            F.count("*").alias("common_days"),
            F.when(both_have_variance, clamp(pearson, 1.0)).alias("correlation"),
            F.count_if((F.col("a") < 0) & (F.col("b") < 0)).alias("both_lost_days"),
        )
        .filter(F.col("common_days") >= min_common_days)
    )


def cost_drag(silver: DataFrame) -> DataFrame:
    """Compute the impact of swap and commission on gross P&L, by symbol and trade type."""
    amount_cols = ["gross_pnl", "swap", "commission", "net_pnl"]
    costs = -(F.sum("swap") + F.sum("commission"))
    return (
        silver.dropna(subset=amount_cols)
        .groupBy("symbol", "trade_type")
        .agg(
            totals.total_trades(),
            *(F.sum(name).cast(PNL_SUM).alias(name) for name in amount_cols),
            totals.notional().alias("notional"),
            (ratio(costs, totals.notional()) * 1_000_000).alias("cost_per_million"),
            F.count_if((F.col("gross_pnl") > 0) & (F.col("net_pnl") <= 0)).alias(
                "flipped_trades"
            ),
        )
    )


def pnl_cube(silver: DataFrame) -> DataFrame:
    """Aggregate P&L over every grouping set of the four dimensions, with exact account counts.

    ``rolled_up`` is a bitmask of the omitted dimensions, which distinguishes subtotals from real
    nulls. The built-in cube would shuffle sixteen copies of every account for its distinct count.
    Here per-account sums are exploded and counted within their partition, so only totals shuffle.
    """
    bit_masks = {name: 1 << i for i, name in enumerate(reversed(CUBE_DIMENSIONS))}
    rollup_bit = F.col("rolled_up").bitwiseAND
    masked_dims = {
        name: F.when(rollup_bit(mask) == 0, F.col(name))
        for name, mask in bit_masks.items()
    }
    group_keys = ["rolled_up", *CUBE_DIMENSIONS]
    profit = F.sum("profit")
    loss = F.sum("loss")
    return (
        silver.groupBy("account_id", *CUBE_DIMENSIONS)
        .agg(
            totals.total_trades(),
            totals.outcome_count(WIN).alias("wins"),
            totals.gross_profit().alias("profit"),
            totals.gross_loss().alias("loss"),
        )
        .repartition("account_id")
        .withColumn(
            "rolled_up", F.explode(F.sequence(F.lit(0), F.lit(sum(bit_masks.values()))))
        )
        .withColumns(masked_dims)
        .groupBy("account_id", *group_keys)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("total_trades", "wins", "profit", "loss")
            )
        )
        .groupBy(group_keys)
        .agg(
            F.sum("total_trades").alias("total_trades"),
            F.count("*").alias("account_count"),
            F.sum("wins").alias("wins"),
            (profit + loss).cast(PNL_SUM).alias("net_pnl"),
            ratio(profit, F.abs(loss)).alias("profit_factor"),
        )
    )
