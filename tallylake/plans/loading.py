"""Classify export rows for a bronze load as new, duplicate or rejected.

Files load in order of arrival, then ``file_id``. An order is new only in the first file with a valid
row for it, so one aggregate per order determines the outcome for the whole batch without processing
files sequentially. Order ids are compared exactly, and all null ids count as the same id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.cells import (
    all_numbers_fit,
    cell_reject_reason,
    cast_numeric_cells,
)
from tallylake.functions.times import time_literal, utc_now
from tallylake.operators.joins import join_null_safe, apply_bloom_filter
from tallylake.operators.running import (
    PREVIOUS_ROW,
    running_sum,
    with_running_aggregates,
)
from tallylake.operators.skew import HotKeys
from tallylake.schemas import BRONZE, NUMERIC_COLUMN_TYPES
from tallylake.sources.exports import Exports
from tallylake.sources.scratch import materialize

FILE_ORDER = ["arrived_at", "file_id"]
ROW_ORDER = [*FILE_ORDER, "row_id"]
# Trade amounts that the broker may restate in a later export.
TRADE_AMOUNTS = ["swap", "commission", "gross_pnl", "net_pnl"]


def _order_key() -> Column:
    """Return a non-null join key for the order id, so aggregations and joins share one shuffle.

    The id is reversed because ids differ in their suffix, while Spark's fast sort comparison uses
    the first eight bytes.
    """
    return F.coalesce(F.concat(F.reverse("order_id"), F.lit(".")), F.lit("")).alias(
        "order_key"
    )


def cast_export_rows(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Cast already validated export rows to the bronze types and join their file metadata."""
    file_metadata = files.withColumnRenamed("file_name", "source_file")
    return rows.withColumns(cast_numeric_cells()).join(file_metadata, "file_id")


def get_loadable_rows(exports: Exports) -> DataFrame:
    """Return the valid rows of the listed files, cast to the bronze types, including duplicates."""
    return cast_export_rows(exports.rows.filter(all_numbers_fit()), exports.files)


def rejected_cells(rows: DataFrame) -> DataFrame:
    """Return one row per numeric cell invalid for bronze, with its raw value and reject reason."""
    cells = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("raw_value"),
            cell_reject_reason(F.col(name), data_type).alias("reason"),
        )
        for name, data_type in NUMERIC_COLUMN_TYPES.items()
    ]
    return (
        rows.filter(~all_numbers_fit())
        .select("row_id", "file_id", "order_id", F.inline(F.array(*cells)))
        .filter(F.col("reason").isNotNull())
        .select("row_id", "column_name", "file_id", "order_id", "raw_value", "reason")
    )


def build_staging_index(exports: Exports) -> DataFrame:
    """Materialize a narrow index of the listed files' rows: load order, order id and validity."""
    flagged_df = exports.rows.select(
        "file_id",
        "row_id",
        "order_id",
        _order_key(),
        all_numbers_fit().alias("is_loadable"),
    )
    return materialize(flagged_df.join(exports.files.select(FILE_ORDER), "file_id"))


def find_new_rows(staging_index: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return ``file_id`` and ``row_id`` of the rows to append. Duplicates within a file are kept.

    Bronze is read only within the batch's order id range, which skips old files when a broker
    assigns sequential ids. A Bloom filter then limits the shuffle to ids that may be in the
    batch.
    """
    loadable_df = staging_index.filter("is_loadable")
    first_file_per_order = loadable_df.groupBy("order_key").agg(
        F.min(F.struct(*FILE_ORDER))["file_id"].alias("file_id")
    )
    order_id = F.col("order_id")
    min_id, max_id = loadable_df.agg(F.min(order_id), F.max(order_id)).first()
    keys_in_range = bronze.filter(
        order_id.between(min_id, max_id) | order_id.isNull()
    ).select(_order_key())
    existing_keys = apply_bloom_filter(
        keys_in_range, loadable_df, "order_key"
    ).distinct()
    new_orders = first_file_per_order.join(existing_keys, "order_key", "left_anti")
    new_rows = loadable_df.join(new_orders, ["order_key", "file_id"], "left_semi")
    return new_rows.select("file_id", "row_id")


def bronze_rows(exports: Exports, new_row_keys: DataFrame, after_id: int) -> DataFrame:
    """Convert the new rows to the bronze schema. Ids increase in load order and may have gaps."""
    new_rows = exports.rows.join(new_row_keys, ["file_id", "row_id"], "left_semi")
    return (
        cast_export_rows(new_rows, exports.files)
        .orderBy(*ROW_ORDER)
        .withColumn("id", F.monotonically_increasing_id() + (after_id + 1))
        .withColumn("loaded_at", time_literal(utc_now()))
        .select(BRONZE.names)
    )


def count_stored_trades(bronze: DataFrame) -> DataFrame:
    """Return the trade count (``stored``) and maximum id (``last_id``) per account."""
    return bronze.groupBy("account_id").agg(
        F.count("*").alias("stored"), F.max("id").alias("last_id")
    )


def preload_report(
    files: DataFrame,
    staging_index: DataFrame,
    new_row_keys: DataFrame,
    account_counts: DataFrame,
) -> DataFrame:
    """Report each file's rejected, duplicate and new row counts and its account's prior row count.

    ``account_counts`` holds partial counts of ``stored`` trades, which are summed per account.
    """
    file_counts = staging_index.groupBy("file_id").agg(
        F.count("*").alias("total_in_file"),
        F.count_if(~F.col("is_loadable")).alias("total_rejected"),
    )
    new_counts = new_row_keys.groupBy("file_id").agg(F.count("*").alias("total_new"))
    stored_counts = apply_bloom_filter(account_counts, files, "account_id")
    stored_counts = stored_counts.groupBy("account_id").agg(
        F.sum("stored").alias("stored")
    )
    file_stats = (
        files.join(file_counts, "file_id", "left")
        .join(new_counts, "file_id", "left")
        .fillna(0)
    )
    running_stats = with_running_aggregates(
        file_stats,
        HotKeys.of(files),
        FILE_ORDER,
        added_before=running_sum("total_new", PREVIOUS_ROW),
    )
    duplicate_count = (
        F.col("total_in_file") - F.col("total_rejected") - F.col("total_new")
    )
    status = (
        F.when(F.col("total_new") == 0, "nothing_new")
        .when(duplicate_count == 0, "all_new")
        .otherwise("mixed")
    )
    return (
        join_null_safe(running_stats, stored_counts, ["account_id"], "left")
        .fillna(0, "stored")
        .select(
            "file_id",
            "account_id",
            "total_in_file",
            "total_rejected",
            (F.col("stored") + F.col("added_before")).alias("total_in_database"),
            "total_new",
            duplicate_count.alias("total_duplicates"),
            status.alias("status"),
        )
    )


def find_skipped_duplicates(exports: Exports, bronze: DataFrame) -> DataFrame:
    """Return the loadable rows whose order already exists in bronze.

    A row is flagged as ``restated`` if no bronze row for that order has the same amounts.
    """
    amounts = F.struct(*TRADE_AMOUNTS).alias("amounts")
    existing_orders = bronze.groupBy(_order_key()).agg(
        F.count("*").alias("bronze_rows"), F.min("id").alias("first_bronze_id")
    )
    known_amounts = (
        bronze.select(_order_key(), amounts)
        .distinct()
        .withColumn("is_known", F.lit(True))
    )
    loadable_df = get_loadable_rows(exports).select(
        "row_id", "file_id", "order_id", _order_key(), amounts
    )
    hot_keys = HotKeys.of(exports.rows.select(_order_key()), "order_key")
    duplicates_df = hot_keys.join(loadable_df, existing_orders, spread_by="row_id")
    return hot_keys.join(
        duplicates_df, known_amounts, ["amounts"], "left", "row_id"
    ).select(
        "row_id",
        "file_id",
        "order_id",
        "bronze_rows",
        "first_bronze_id",
        F.col("is_known").isNull().alias("restated"),
    )
