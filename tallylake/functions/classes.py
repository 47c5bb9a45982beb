"""Trade classification by holding time and by outcome."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Category labels and thresholds, as they appear in the stored tables and the report.
TRADE_TYPES = SCALP, INTRA_DAY, SWING = "Scalp", "Intra-Day", "Swing"
WIN, BREAKEVEN, LOSS = "Win", "Breakeven", "Loss"
MAX_SCALP_DURATION = timedelta(hours=1)
MAX_INTRA_DAY_DURATION = timedelta(hours=24)
WIN_SHARE_OF_BALANCE = Decimal("0.005")


def holding_time() -> Column:
    """Return a silver trade's open-to-close interval, negative if the timestamps are reversed."""
    return F.col("closing_time") - F.col("opening_time")


def trade_type(held: Column) -> Column:
    """Classify a trade by holding time. A null interval is classified as a swing."""
    return (
        F.when(held <= MAX_SCALP_DURATION, SCALP)
        .when(held <= MAX_INTRA_DAY_DURATION, INTRA_DAY)
        .otherwise(SWING)
    )


def trade_outcome(net_pnl: Column, balance: Column) -> Column:
    """Classify a trade as a win (P&L >= 0.5% of balance), breakeven (smaller gain) or loss."""
    return (
        F.when(net_pnl >= balance * WIN_SHARE_OF_BALANCE, WIN)
        .when(net_pnl > 0, BREAKEVEN)
        .otherwise(LOSS)
    )
