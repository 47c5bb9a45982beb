"""Run streaming jobs with exactly-once micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallylake.errors import DataCheckError
from tallylake.session import session_settings
from tallylake.sources.lakehouse import Lakehouse, Transaction
from tallylake.sources.paths import ClusterPath
from tallylake.sources.scratch import scratch_scope
from tallylake.sources.tables import ACCOUNT_BUCKETS


@dataclass(frozen=True)
class StreamSizing:
    """Sizing options for jobs that stream from bronze. They do not affect results.

    ``max_batch_bytes`` splits a backlog into several micro-batches. ``account_buckets`` is the
    number of hash partitions in per-account tables; a batch rewrites only the affected buckets,
    and the value may change between runs. ``symbol_state_stores`` is the number of state store
    partitions for the hourly aggregation and only takes effect on the first run.
    """

    max_batch_bytes: int | None = None
    account_buckets: int = ACCOUNT_BUCKETS
    symbol_state_stores: int = 8


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and its micro-batch handler, checkpointed in the lakehouse."""

    rows: DataFrame
    write: Callable[[DataFrame, int], None]
    checkpoint: ClusterPath
    output_mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, at a trigger interval (``1 minute``) or until caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", str(self.checkpoint))
            .foreachBatch(self.write)
            .trigger(**trigger)
        )
        # A streaming query copies the session config when it starts.
        with session_settings(self.rows.sparkSession, self.settings):
            return writer.start()

    def drain(self) -> None:
        """Process all available data, then stop."""
        self.start().awaitTermination()


def get_checkpoint_path(lake: Lakehouse, name: str) -> ClusterPath:
    """Return the checkpoint location for the named job's offsets and state."""
    return lake.root / f"_checkpoints/{name}"


def build_table_job(
    lake: Lakehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[Transaction, DataFrame], object],
    output_mode: str = "append",
) -> StreamJob:
    """Build a job that commits its table changes atomically with the micro-batch id.

    Spark replays the last batch after a crash; the stored id shows whether it was committed.
    Spark does not push column pruning through ``foreachBatch``, so ``stream_df`` should contain
    only the required columns.
    """
    progress_key = f"{name}_through_batch"
    checkpoint = get_checkpoint_path(lake, name)
    if lake.snapshot().note(progress_key) is not None and not checkpoint.exists():
        raise DataCheckError(
            f"{checkpoint} is gone, so {name} cannot tell what it has processed."
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(), lake.transaction() as change:
            if batch_id > change.note(progress_key, -1):
                process_batch(change, batch_df)
                change.set_note(progress_key, batch_id)
            else:
                # A streaming aggregation commits its state only when its output is consumed.
                batch_df.write.format("noop").mode("append").save()

    return StreamJob(stream_df, write_batch, checkpoint, output_mode)
