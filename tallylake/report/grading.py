"""Red/amber/green statuses for dashboard KPI cards and benchmark grades for account metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions import totals
from tallylake.functions.dates import month_start
from tallylake.functions.ratios import zero_if_null, ratio, round_double
from tallylake.plans.silver import filter_has_trade_date

GREEN, AMBER, RED = "green", "amber", "red"
EXCELLENT = "Excellent"
GOOD = "Good"
BELOW = "Below"
UNRATED = "Unrated"

# The report's palette.
COLORS = {GREEN: "#2D6A4F", AMBER: "#C9A84C", RED: "#8B1A1A"}
# Inclusive lower bounds for each card: (amber, green).
CARD_THRESHOLDS = {
    "win_rate": (0.45, 0.55),
    "profit_factor": (1, 1.5),
    "avg_trade_r": (0, 0.3),
    "sharpe_ratio": (1, 2),
    "calmar_ratio": (1, 3),
    "recovery_factor": (1, 3),
}
# Exclusive lower bounds for each metric: (good, excellent).
BENCHMARKS = {
    "win_rate_pct": (45, 55),
    "expectancy_r": (0, 0.25),
    "profit_factor": (1, 1.5),
    "avg_trade_r": (0, 0.3),
    "sharpe_ratio": (1, 2),
    "calmar_ratio": (1, 3),
    "recovery_factor": (1, 3),
}
# Exclusive upper bounds for drawdown, in percent: (good, excellent).
DRAWDOWN_BENCHMARK = (20, 10)


def status_color(status: Column) -> Column:
    """Map a status to its hex colour code."""
    return F.create_map(*(F.lit(text) for entry in COLORS.items() for text in entry))[
        status
    ]


def build_kpi_cards(measures: DataFrame) -> DataFrame:
    """Build eight KPI cards per view, each with a status and colour. Nulls are rated as 0."""
    statuses = {
        "net_pnl": F.when(zero_if_null("net_pnl") >= 0, GREEN).otherwise(RED),
        "expectancy_r": F.when(F.col("expectancy_r") > 0, GREEN).otherwise(RED),
    }
    for name, (amber, green) in CARD_THRESHOLDS.items():
        value = zero_if_null(name)
        statuses[name] = (
            F.when(value >= green, GREEN).when(value >= amber, AMBER).otherwise(RED)
        )
    cards = measures.select("view_id", _unpivot_ratings(statuses, "measure", "status"))
    return cards.withColumn("color", status_color(F.col("status")))


def kpi_grades(metrics: DataFrame, silver: DataFrame, daily: DataFrame) -> DataFrame:
    """Grade nine metrics per account. Net P&L is excellent only if every month was profitable."""
    net_pnl = F.col("net_pnl")
    drawdown = F.col("max_drawdown_pct")
    conditions = {
        "net_pnl": (net_pnl > 0, (net_pnl > 0) & F.col("gains_every_month")),
        "max_drawdown_pct": [drawdown < bound for bound in DRAWDOWN_BENCHMARK],
        **{
            name: [F.col(name) > bound for bound in bounds]
            for name, bounds in BENCHMARKS.items()
        },
    }
    grades = {
        name: F.when(F.col(name).isNull(), UNRATED)
        .when(is_excellent, EXCELLENT)
        .when(is_good, GOOD)
        .otherwise(BELOW)
        for name, (is_good, is_excellent) in conditions.items()
    }
    return (
        metrics.join(_compute_avg_trade_r(silver), "account_id")
        .join(_compute_monthly_consistency(daily), "account_id", "left")
        .withColumn("max_drawdown_pct", F.abs(drawdown))
        .select("account_id", _unpivot_ratings(grades, "metric", "grade"))
    )


def _compute_avg_trade_r(silver: DataFrame) -> DataFrame:
    r_multiple = ratio(
        ratio(F.sum("net_pnl"), F.count("net_pnl")), totals.average_loss()
    )
    return silver.groupBy("account_id").agg(
        round_double(r_multiple, 4).alias("avg_trade_r")
    )


def _compute_monthly_consistency(daily: DataFrame) -> DataFrame:
    return (
        filter_has_trade_date(daily)
        .groupBy("account_id", month_start("trade_date"))
        .agg(totals.sum_or_zero("daily_pnl").alias("month_pnl"))
        .groupBy("account_id")
        .agg((F.min("month_pnl") > 0).alias("gains_every_month"))
    )


def _unpivot_ratings(
    ratings: dict[str, Column], name_column: str, rating_column: str
) -> Column:
    """Unpivot rated columns into (name, value, rating) rows."""
    structs = [
        F.struct(
            F.lit(name).alias(name_column),
            F.col(name).cast("double").alias("value"),
            rating.alias(rating_column),
        )
        for name, rating in ratings.items()
    ]
    return F.inline(F.array(*structs))
