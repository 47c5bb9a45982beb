"""DataFrame and column helpers shared by the corpus operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A hash table with this many rows of a few numeric columns takes about 64 MB.
MAX_BROADCAST_ROWS = 500_000


def sanitize_utf8(column: str = "text") -> Column:
    """Cast the column to string and replace invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.col(column).cast("string")).alias(column)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), sanitize_utf8())


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized id table if it is small enough.

    Triggers a count unless broadcast joins are disabled. Larger tables use a shuffle join.
    """
    broadcast_enabled = (
        df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    )
    return (
        F.broadcast(df)
        if broadcast_enabled and df.count() <= MAX_BROADCAST_ROWS
        else df
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Inside an array lambda, Spark would otherwise re-evaluate it for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)
