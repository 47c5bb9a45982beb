"""Validate numeric export cells, which arrive as strings, and cast them to their decimal types."""

from functools import cache, reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallylake.schemas import NUMERIC_COLUMN_TYPES

# Stricter than a cast, which would also accept exponents, tabs and non-ASCII digits.
_PLAIN_NUMBER_PATTERN = r"\A *[+-]?\d+(?:\.\d+)? *\z"


def fits_type(raw: Column, data_type: DecimalType) -> Column:
    """Check whether the cell is blank or a plain number that fits the type after rounding."""
    integer_digits = data_type.precision - data_type.scale
    rounding_overflow_pattern = rf"9{{{integer_digits}}}\.9{{{data_type.scale}}}[5-9]"
    number_pattern = (
        rf"[+-]?0*(?!{rounding_overflow_pattern})\d{{1,{integer_digits}}}(?:\.\d+)?"
    )
    return raw.isNull() | raw.rlike(rf"\A *(?:{number_pattern} *)?\z")


def cell_reject_reason(raw: Column, data_type: DecimalType) -> Column:
    """Return the reject reason (``not_a_number`` or ``overflow``), or null for a valid cell."""
    reason = F.when(raw.rlike(_PLAIN_NUMBER_PATTERN), "overflow").otherwise(
        "not_a_number"
    )
    return F.when(~fits_type(raw, data_type), reason)


@cache
def all_numbers_fit() -> Column:
    """Check whether every numeric cell in an export row fits its bronze column type."""
    return reduce(
        and_,
        (
            fits_type(F.col(name), data_type)
            for name, data_type in NUMERIC_COLUMN_TYPES.items()
        ),
    )


def cast_numeric_cells() -> dict[str, Column]:
    """Cast a valid row's numeric cells, rounding half away from zero. Blank cells become null."""
    return {
        name: F.col(name).try_cast(data_type)
        for name, data_type in NUMERIC_COLUMN_TYPES.items()
    }
