"""Row-level security: a viewer sees the accounts granted to them directly or through a desk."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions import totals
from tallylake.functions.classes import WIN
from tallylake.functions.ratios import zero_if_null, ratio
from tallylake.operators.skew import HotKeys
from tallylake.sources.scratch import materialize

_METRIC_COLUMNS = ["accounts", "total_trades", "wins", "net_pnl"]


def compute_viewer_totals(
    silver: DataFrame, accounts: DataFrame, grants: DataFrame
) -> DataFrame:
    """Compute each viewer's totals over the accounts they can access, counting each account once.

    Desk grants are not expanded into accounts, to avoid join fan-out on large desks with many
    viewers. Instead, desk totals are added to those of accounts granted outside the viewer's desks.
    """
    account_totals = materialize(
        silver.groupBy("account_id")
        .agg(
            totals.total_trades(),
            totals.outcome_count(WIN).alias("wins"),
            F.sum("net_pnl").alias("net_pnl"),
        )
        .join(accounts.select("account_id", "desk_id"), "account_id", "full")
    )
    desk_totals = (
        account_totals.withColumn("accounts", F.lit(1))
        .groupBy("desk_id")
        .agg(*(F.sum(name).alias(name) for name in _METRIC_COLUMNS))
    )
    desk_grants = grants.select("viewer_id", "desk_id").dropna().distinct()
    account_grants = grants.select("viewer_id", "account_id").dropna().distinct()
    hot_accounts, hot_desks, hot_viewers = (
        HotKeys.of(grants, key) for key in ("account_id", "desk_id", "viewer_id")
    )
    direct_totals = hot_accounts.join(
        account_grants, account_totals, how="left", spread_by="viewer_id"
    )
    direct_only_totals = hot_viewers.join(
        direct_totals, desk_grants, ["desk_id"], "left_anti", "account_id"
    )
    direct_only_totals = direct_only_totals.withColumn("accounts", F.lit(1))
    return (
        hot_desks.join(desk_grants, desk_totals, spread_by="viewer_id")
        .unionByName(direct_only_totals, allowMissingColumns=True)
        .unionByName(grants.select("viewer_id"), allowMissingColumns=True)
        .groupBy("viewer_id")
        .agg(
            zero_if_null(F.sum("accounts")).alias("visible_accounts"),
            zero_if_null(F.sum("total_trades")).alias("total_trades"),
            totals.sum_or_zero().alias("net_pnl"),
            zero_if_null(ratio(F.sum("wins"), F.sum("total_trades"))).alias("win_rate"),
        )
    )
