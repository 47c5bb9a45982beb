"""Input tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tallylake import schemas

INPUT_SCHEMAS = {
    "bronze_trades": schemas.BRONZE,
    "export_files": schemas.EXPORT_FILES,
    "export_rows": schemas.SHEET_ROWS,
    "csv_exports": schemas.CSV_ARCHIVE,
    "accounts": schemas.ACCOUNTS,
    "account_grants": schemas.ACCOUNT_GRANTS,
    "report_views": schemas.REPORT_VIEWS,
}


def get_input_location(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, which may be a single file or a folder."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        get_input_location(data_dir, table_name)
    )
