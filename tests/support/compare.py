"""Helpers to run the reference SQL definitions and compare tables regardless of row order."""

from __future__ import annotations

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallylake.definitions import build_definition_sql
from tallylake.operators.skew import MIN_HOT_ROWS_SETTING
from tallylake.sources.inputs import INPUT_SCHEMAS, get_input_location

# Force small datasets through the large-data code paths. The time zone must not affect results.
CLUSTER_LIKE_CONF = {
    MIN_HOT_ROWS_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
}


def run_reference_sql(
    name: str, data_dir: str | None = None, **tables: pa.Table
) -> pa.Table:
    """Run the named SQL definition in DuckDB on a data directory, the given tables, or both."""
    with duckdb.connect() as conn:
        for table in INPUT_SCHEMAS:
            if table in tables:
                conn.register(table, tables[table])
            elif data_dir:
                conn.read_parquet(get_input_location(data_dir, table)).create_view(
                    table
                )
        return conn.sql(build_definition_sql(name)).to_arrow_table()


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, comparing doubles with a tolerance."""
    actual_table, expected_table = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual_table.schema.names == expected_table.schema.names
    assert actual_table.schema.types == expected_table.schema.types
    assert actual_table.num_rows == expected_table.num_rows
    for row, expected_row in zip(
        _sorted_rows(actual_table), _sorted_rows(expected_table), strict=True
    ):
        mismatched_columns = [
            name for name in row if not _values_match(row[name], expected_row[name])
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n{row}\n{expected_row}"


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_keys = [
        (field.name, "ascending")
        for field in table.schema
        if field.type != pa.float64()
    ]
    return table.sort_by(sort_keys).to_pylist()


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def values(df: DataFrame, *columns: str) -> list:
    """Collect the columns as a sorted list of tuples, or of scalars for a single column."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]
