"""The append-only bronze table of ingested trades."""

from __future__ import annotations

import json
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.errors import ConcurrentWriteError
from tallylake.schemas import BRONZE
from tallylake.sources.paths import MAX_FILE_AGE_OPTIONS, ClusterPath, as_glob

_LOAD_FOLDER = "load-{:08d}"


class CompactedLoads(NamedTuple):
    """Paths holding the first ``loads`` loads after compaction, relative to the layer root."""

    loads: int = 0
    paths: tuple[str, ...] | list[str] = ()

    @property
    def later_loads(self) -> str:
        """SQL predicate for uncompacted loads in the loads folder. Spark uses it to prune files."""
        return f"int(regexp_extract(_metadata.file_path, 'load-([0-9]+)/[^/]*$')) > {self.loads}"


class Bronze:
    """A Parquet table with one folder per load, optionally on top of existing historical data.

    Each load is staged and then atomically renamed, so batch readers and file streams never see a
    partial load. Committed files are immutable; compaction writes to a separate location.
    """

    name = "bronze.trades"

    def __init__(
        self,
        spark: SparkSession,
        layer: ClusterPath,
        history: str | None,
        compacted: CompactedLoads,
    ) -> None:
        self._spark = spark
        self.layer = layer
        self.loads = layer / "trades"
        self.history = history
        self.compacted = compacted

    def load_count(self) -> int:
        """Return the number of committed loads."""
        return self.loads.count_numbered(_LOAD_FOLDER, at_least=self.compacted.loads)

    def is_empty(self) -> bool:
        """Return whether the table has no attached history and no loads."""
        return not self.history and not self.load_count()

    def load_paths(self, after: int, through: int) -> list[str]:
        """Return the folders of loads in ``(after, through]``, relative to the layer root."""
        return [
            f"trades/{_LOAD_FOLDER.format(index + 1)}"
            for index in range(after, through)
        ]

    def paths(self, through_load: int) -> list[str]:
        """Return the compacted paths and the folders of later loads up to ``through_load``."""
        return [
            *self.compacted.paths,
            *self.load_paths(self.compacted.loads, through_load),
        ]

    def read(
        self, with_history: bool = True, through_load: int | None = None
    ) -> DataFrame:
        """Read a snapshot of the stored trades. Later loads do not appear in the result."""
        # List the loads explicitly: Spark treats any two scans of one folder as the same data.
        last_load = self.load_count() if through_load is None else through_load
        return self.read_paths(self.paths(last_load), with_history)

    def read_paths(self, paths: list[str], with_history: bool = False) -> DataFrame:
        """Read trades from files or folders relative to the layer root."""
        locations = [f"{self.layer}/{path}" for path in paths]
        if self.history and with_history:
            locations.append(self.history)
        if not locations:
            return self._spark.createDataFrame([], BRONZE).limit(0)
        reader = self._spark.read.schema(BRONZE).option("recursiveFileLookup", True)
        return reader.parquet(*locations)

    def read_after(self, last_load: int | None, last_trade_id: int | None) -> DataFrame:
        """Read trades with an id above ``last_trade_id``, or all trades if it is None.

        Assumes those trades were all loaded after ``last_load``. If it is given, loads up to it
        are skipped, unless compaction has merged them with later ones.
        """
        if last_trade_id is None:
            return self.read()
        can_prune = last_load is not None and last_load >= self.compacted.loads
        df = (
            self.read_paths(self.load_paths(last_load, self.load_count()))
            if can_prune
            else self.read()
        )
        return df.filter(F.col("id") > last_trade_id)

    def stream(self, reader_name: str, max_batch_bytes: int | None = None) -> DataFrame:
        """Read all existing and future trades as a stream.

        Each reader is pinned to the file layout at its first call and follows new loads from
        there, so later compactions do not cause reprocessing. Without a size limit, every
        micro-batch contains complete loads in id order.
        """
        layout_file = self.layer / f"_readers/{reader_name}.json"
        if not layout_file.exists():
            layout_file.publish_text(json.dumps(self.compacted))
        pinned = CompactedLoads(*json.loads(layout_file.read_text()))

        reader = self._spark.readStream.schema(BRONZE).option(
            "recursiveFileLookup", True
        )
        reader = reader.options(**MAX_FILE_AGE_OPTIONS)
        if max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        self.loads.make_folder()
        streams = [reader.parquet(str(self.loads))]
        if pinned.paths:
            streams = [
                streams[0].filter(pinned.later_loads),
                reader.parquet(self.layer.any_of(pinned.paths)),
            ]
        if self.history:
            streams.append(reader.parquet(as_glob(self.history)))
        return reduce(DataFrame.unionByName, streams)

    def append(self, df: DataFrame, after_loads: int) -> DataFrame:
        """Append ``df`` as one load and return it, provided bronze has ``after_loads`` loads."""
        staging_path = self.layer / f"_pending/{uuid4().hex}"
        df.to(BRONZE).write.parquet(str(staging_path))
        self.loads.make_folder()
        (load_path,) = self.load_paths(after_loads, after_loads + 1)
        if not staging_path.rename_if_free(self.layer / load_path):
            raise ConcurrentWriteError(f"Another load reached {self.loads} first.")
        return self.read_paths([load_path])


def get_max_id(trades_df: DataFrame) -> int | None:
    """Return the maximum trade id, or None if there are no trades."""
    return trades_df.agg(F.max("id")).first()[0]
