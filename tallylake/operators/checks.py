"""Data quality checks that fail a job before it publishes bad data."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.errors import DataCheckError

_EXAMPLES_SHOWN = 5


def require_empty(violations: DataFrame, message: str) -> None:
    """Raise ``DataCheckError`` with a few example rows if ``violations`` is not empty."""
    # Without a sort, take() would scan the partitions incrementally, usually finding no rows.
    sample_rows = violations.orderBy(violations.columns[0]).take(_EXAMPLES_SHOWN)
    examples = [row.asDict() for row in sample_rows]
    if examples:
        raise DataCheckError(f"{message}, for example {examples}")


def require_unique(
    df: DataFrame, keys: Sequence[str], table_name: str, allow_null: bool = False
) -> None:
    """Raise ``DataCheckError`` on duplicate keys, or on null key values unless ``allow_null``."""
    failure_conditions = [
        F.col("count") > 1,
        *(F.col(name).isNull() for name in keys if not allow_null),
    ]
    require_empty(
        df.groupBy(*keys).count().filter(reduce(or_, failure_conditions)),
        f"{', '.join(keys)} does not identify the rows of {table_name}",
    )
