"""A two-level index for looking up the captures of a URL or a whole domain in WARC archives.

Captures are sorted by their reversed-host key and written as text lines in compressed blocks.
Each shard has a sparse block index with one line per block. A lookup is a binary search of the
block index, one range read per candidate block, and a binary search within that block.

Only the first and last key of each shard are collected to the driver. A heavily captured URL spans
multiple blocks and shards, so its reads and writes are spread across tasks.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallylake.llm import files
from tallylake.llm.batches import Batches, rows_to_batch, batches_to_rows
from tallylake.llm.frames import sanitize_utf8
from tallylake.llm.urls import reversed_host_key
from tallylake.llm.warc import CAPTURE_SCHEMA
from tallylake.session import get_shuffle_partitions

_BATCH_ROWS = 10_000
_SHARD_SCHEMA = pa.schema(
    {"first": pa.string(), "last": pa.string(), "shard": pa.string()}
)
_BLOCK_READ_SCHEMA = pa.schema(
    {
        "shard": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "low": pa.string(),
        "high": pa.string(),
    }
)


@dataclass(frozen=True)
class CaptureIndex:
    """A WARC capture index stored in ``folder``."""

    folder: str

    @classmethod
    def build(
        cls, captures: DataFrame, folder: str, block_lines: int = 1_000
    ) -> CaptureIndex:
        """Index every capture, including duplicates. Captures without a host share one key."""
        keyed = captures.select(
            reversed_host_key(F.col("url")).alias("key"), *CAPTURE_SCHEMA.names
        )
        sort_columns = ["key", "file", "offset"]
        lines = keyed.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        )
        lines = lines.select("key", F.to_json(F.struct(*CAPTURE_SCHEMA.names)))
        write_shard = partial(_write_shard, folder, block_lines)
        lines.mapInArrow(write_shard, from_arrow_schema(_SHARD_SCHEMA)).write.parquet(
            f"{folder}/shards"
        )
        return cls(folder)

    def captures_of(self, urls: DataFrame) -> DataFrame:
        """Return all captures of the URLs in column ``url``, ignoring scheme and fragment.

        Each capture is returned once, even if the input contains duplicate URLs.
        """
        key = reversed_host_key(sanitize_utf8("url"))
        return self._between(urls, key, F.concat(key, F.lit(" ")))

    def captures_under(self, domains: DataFrame) -> DataFrame:
        """Return all captures of each distinct ``domain`` and its subdomains."""
        key = reversed_host_key(F.concat(F.lit("://"), sanitize_utf8("domain")))
        # In a key, the domain is followed by ")" (end of host), "," (subdomain) or ":" (port).
        delimiters = F.explode(F.array(*map(F.lit, "),:")))
        prefixes = domains.dropna(subset="domain").select(
            F.substring_index(key, ")", 1), delimiters
        )
        prefixes = prefixes.toDF("stem", "mark")
        prefix = F.col("stem")
        delimiter = F.col("mark")
        return self._between(
            prefixes,
            F.concat(prefix, delimiter),
            F.concat(prefix, F.char(F.ascii(delimiter) + 1)),
        )

    def _between(self, df: DataFrame, low: Column, high: Column) -> DataFrame:
        """Return the captures whose key is in the half-open range ``[low, high)``."""
        reader = df.sparkSession.read.schema(from_arrow_schema(_SHARD_SCHEMA))
        shards = sorted(map(tuple, reader.parquet(f"{self.folder}/shards").collect()))
        ranges = df.select(low.alias("low"), high.alias("high")).distinct()
        sorted_ranges = ranges.repartitionByRange("low").sortWithinPartitions("low")
        find_blocks = partial(_find_blocks, self.folder, shards)
        block_reads = sorted_ranges.mapInArrow(
            find_blocks, from_arrow_schema(_BLOCK_READ_SCHEMA)
        )
        block_key = ["shard", "offset"]
        num_partitions = get_shuffle_partitions(df.sparkSession)
        reads_by_block = block_reads.repartition(
            num_partitions, *block_key
        ).sortWithinPartitions(*block_key)
        return reads_by_block.mapInArrow(
            partial(_read_blocks, self.folder), from_arrow_schema(CAPTURE_SCHEMA)
        )


def _write_shard(
    folder: str, block_lines: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    blocks = batched(batches_to_rows(batches), block_lines)
    if not (first_block := next(blocks, None)):
        return
    shard = files.generate_unique_name(".cdx.gz")
    block_index = []
    with files.create(folder, shard) as file:
        for block in chain([first_block], blocks):
            lines = "".join(f"{key} {capture}\n" for key, capture in block)
            offset, length = files.append_member(file, lines.encode())
            block_index.append((block[0][0], block[-1][0], offset, length))
    with files.create(folder, f"{shard}.idx") as file:
        file.write(
            "".join(" ".join(map(str, entry)) + "\n" for entry in block_index).encode()
        )
    yield rows_to_batch([(block_index[0][0], block_index[-1][1], shard)], _SHARD_SCHEMA)


def _decode_lines(content: bytes) -> list[str]:
    return content.decode().split("\n")[:-1]


def _read_directory(folder: str, shard: str) -> list[tuple[str, str, int, int]]:
    with files.open_file(folder, f"{shard}.idx") as file:
        entries = (line.split(" ") for line in _decode_lines(file.read()))
        return [
            (first_key, last_key, int(offset), int(length))
            for first_key, last_key, offset, length in entries
        ]


def _find_overlapping_entries(
    entries: Sequence[tuple], low: str, high: str
) -> Sequence[tuple]:
    """Return the ``(first_key, last_key, ...)`` entries that overlap ``[low, high)``.

    ``entries`` must be sorted.
    """
    start = bisect_left(entries, low, key=itemgetter(1))
    return entries[start : bisect_left(entries, high, start, key=itemgetter(0))]


def _find_blocks(
    folder: str, shards: list[tuple], batches: Batches
) -> Iterator[pa.RecordBatch]:
    def iter_block_reads() -> Iterator[tuple]:
        cached_shard, block_index = None, []
        for low, high in batches_to_rows(batches):
            for _, _, shard in _find_overlapping_entries(shards, low, high):
                if shard != cached_shard:
                    cached_shard = shard
                    block_index = _read_directory(folder, shard)
                for _, _, offset, length in _find_overlapping_entries(
                    block_index, low, high
                ):
                    yield shard, offset, length, low, high

    return (
        rows_to_batch(rows, _BLOCK_READ_SCHEMA)
        for rows in batched(iter_block_reads(), _BATCH_ROWS)
    )


def _read_blocks(folder: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    def iter_captures() -> Iterator[tuple]:
        reads_by_block = groupby(batches_to_rows(batches), itemgetter(0, 1, 2))
        blocks = ((*block, block_reads) for block, block_reads in reads_by_block)
        for (*_, block_reads), content in files.read_members(folder, blocks):
            keys, captures = zip(
                *(line.split(" ", 1) for line in _decode_lines(content))
            )
            for *_, low, high in block_reads:
                for capture in captures[
                    bisect_left(keys, low) : bisect_left(keys, high)
                ]:
                    yield tuple(map(json.loads(capture).get, CAPTURE_SCHEMA.names))

    return (
        rows_to_batch(rows, CAPTURE_SCHEMA)
        for rows in batched(iter_captures(), _BATCH_ROWS)
    )
