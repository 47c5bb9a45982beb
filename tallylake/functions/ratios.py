"""Division and rounding helpers. Division by zero returns null; rounding is half away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Well above the floating-point error of a few operations, but well below the reported precision.
_DOUBLE_EPSILON = 1e-14


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``."""
    return ratio(part, total) * 100


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide two counts or amounts and round the quotient, using decimal arithmetic."""
    quotient = F.try_divide(
        numerator.cast("decimal(22,4)"), denominator.cast("decimal(22,4)")
    )
    return F.round(quotient, scale).cast("double")


def round_double(value: Column, scale: int) -> Column:
    """Round the double result of a formula that would overflow 38-digit decimal precision.

    Floating-point error can leave an exact half just short of the rounding boundary, so the value
    is first shifted away from zero by more than that error.
    """
    return F.round(
        value * (1 + _DOUBLE_EPSILON) + F.signum(value) * _DOUBLE_EPSILON, scale
    )


def floor_divide(amount: Column, divisor: Column) -> Column:
    """Floor-divide two decimals exactly. The divisor must be positive."""
    truncated = F.call_function("div", amount, divisor)
    return truncated - (amount % divisor < 0).cast("int")


def ratio_sort_key(amount: Column, balance: Column) -> Column:
    """Build an exact sort key for ``amount / balance``. The balance must be positive.

    Two such ratios can differ by as little as 1e-28, beyond the precision of Spark's decimal
    division, so the key holds the integer part and two 14-digit steps of long division.
    """
    remainder = F.pmod(amount, balance)
    parts = [floor_divide(amount, balance).alias("whole")]
    for name in ("high_digits", "low_digits"):
        shifted = remainder * 10**14
        parts.append(F.call_function("div", shifted, balance).alias(name))
        remainder = F.pmod(shifted, balance)
    return F.struct(*parts)


def clamp(value: Column, limit: float) -> Column:
    """Clamp a non-null value to the range ``[-limit, limit]``."""
    return F.greatest(F.least(value, F.lit(limit)), F.lit(-limit))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0).cast("tinyint"))
