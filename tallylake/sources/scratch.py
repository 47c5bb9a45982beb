"""Shared scratch storage that is accessible to all executors and survives executor loss."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallylake.sources.paths import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_cleanup: ContextVar[ExitStack | None] = ContextVar("scratch_cleanup", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a folder in the warehouse."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    return checkpoint_dir or f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder in shared storage, deleted when its scope or the application ends."""
    return str(_create_temp_folder(spark))


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    if cleanup := _cleanup.get():
        cleanup.callback(folder.remove)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in a block or decorated job when it exits."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, so it is computed only once.

    Downstream queries can then prune columns, survive executor loss, and plan joins from the
    table's actual size instead of an estimate.
    """
    return WorkingTable(spark or rows.sparkSession).replace(rows)


class WorkingTable:
    """A scratch table for iterative algorithms that retains only the latest iteration."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder: TemporaryFolder | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write the new rows before deleting the previous version, which they may depend on."""
        folder = _create_temp_folder(self._spark)
        rows.write.parquet(f"{folder}/rows")
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return self._spark.read.schema(rows.schema).parquet(f"{folder}/rows")
