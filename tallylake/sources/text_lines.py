"""Read text files with line numbers. Files of any size are read in parallel splits."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylake.sources.scratch import materialize


def read_numbered_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files or folders into rows of ``uri``, 1-based ``line_no`` and ``line``.

    Only LF is treated as a line separator. Lines are numbered within each split, then offset by
    the line counts of the file's preceding splits.
    """
    if not paths:
        return spark.createDataFrame([], "uri string, line_no long, line string").limit(
            0
        )
    escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
    lines = materialize(
        spark.read.text(escaped_paths, lineSep="\n", recursiveFileLookup=True).select(
            F.col("_metadata.file_path").alias("uri"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("serial"),
            F.make_valid_utf8("value").alias("line"),
        )
    )
    split_stats = lines.groupBy("uri", "split").agg(
        F.max("serial").alias("last"), F.count("*").alias("n")
    )
    cumulative_count = F.sum("n").over(Window.partitionBy("uri").orderBy("split"))
    offsets = materialize(
        split_stats.select(
            "uri", "split", (cumulative_count - F.col("last")).alias("shift")
        )
    )
    line_no = (F.col("serial") + F.col("shift")).alias("line_no")
    return lines.join(offsets, ["uri", "split"]).select("uri", line_no, "line")
