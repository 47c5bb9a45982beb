"""Write pages to WARC 1.1 archives and read their records by byte range.

Each record is a separate gzip member. A *capture* is a row that locates a record: ``page_id``,
``url``, ``file``, ``offset`` and ``length``. Spark commits captures only from successful task
attempts, so a partial file left by a lost executor is never read. See ``capture_index`` to look up
captures by URL.
"""

from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from hashlib import sha1
from itertools import batched, chain
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallylake.llm import files
from tallylake.llm.batches import Batches, rows_to_batch, batches_to_rows, split_batches
from tallylake.llm.frames import sanitize_utf8
from tallylake.operators.skew import HotKeys
from tallylake.session import get_shuffle_partitions
from tallylake.sources.scratch import materialize

_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
_SLICE_BYTES = 1 << 22

CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the captures.

    The captures are also stored in ``folder``, which must not already contain any. Identical
    payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID is
    written as a response and the others as revisits. A task rolls over to a new file after
    ``file_bytes``.

    Null HTML becomes an empty payload, and HTML is never truncated. A null or empty URL is
    recorded as ``about:blank``; whitespace and other characters that are invalid in a header are
    percent-encoded. A row without an ID is always a response, and duplicate rows produce duplicate
    records. Extra columns are ignored, and empty input produces no archive.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    payloads = pages.select(
        F.col("page_id").cast("long"), sanitize_utf8("url"), payload
    )
    payloads = payloads.withColumn("content_key", F.unhex(F.sha2("payload", 256)))
    max_id_page = F.max(
        F.struct(
            F.col("page_id").alias("original_id"), F.col("url").alias("original_url")
        )
    )
    originals = materialize(
        payloads.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content_key")
        .agg(max_id_page.alias("last"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("content_key", "copies", "last.*")
    )
    hot_keys = HotKeys.from_sizes(originals, "copies", "content_key")
    joined = hot_keys.join(payloads, originals, how="left", spread_by="page_id")
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(_write_files, folder, date, file_bytes)
    joined.mapInArrow(write_partition, from_arrow_schema(CAPTURE_SCHEMA)).write.parquet(
        f"{folder}/captures"
    )
    return read_captures(pages.sparkSession, folder)


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Read the captures that ``write_archives`` stored in ``folder``."""
    return spark.read.schema(from_arrow_schema(CAPTURE_SCHEMA)).parquet(
        f"{folder}/captures"
    )


def scan_captures(file_names: DataFrame, folder: str) -> DataFrame:
    """Scan the external archives named in the ``file`` column for response and revisit captures."""

    def iter_captures(file_name: str) -> Iterator[tuple]:
        for offset, length, content in files.iter_members(folder, file_name):
            page_id, url, record_type, *_ = _parse_record(content)
            if record_type in ("response", "revisit"):
                yield page_id, url, file_name, offset, length

    def scan_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        captures = chain.from_iterable(
            iter_captures(file_name) for (file_name,) in batches_to_rows(batches)
        )
        return (
            rows_to_batch(rows, CAPTURE_SCHEMA) for rows in batched(captures, 10_000)
        )

    return (
        file_names.select("file")
        .dropna()
        .mapInArrow(scan_partition, from_arrow_schema(CAPTURE_SCHEMA))
    )


def read_records(
    captures: DataFrame, folder: str, split_bytes: int = 1 << 20
) -> DataFrame:
    """Read each capture's record using range reads in file order; see ``RECORD_SCHEMA`` for columns.

    A response's size and digest are computed from the bytes read, and a digest that does not match
    the header raises an error. A revisit has no payload and reports the size and digest of the
    record it ``refers_to``.
    """

    def read_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for _, content in files.read_members(folder, batches_to_rows(batches)):
            records.append(_parse_record(content))
            if (buffered_bytes := buffered_bytes + len(content)) > _SLICE_BYTES:
                yield rows_to_batch(records, RECORD_SCHEMA)
                records, buffered_bytes = [], 0
        yield rows_to_batch(records, RECORD_SCHEMA)

    ranges = captures.select("file", "offset", "length")
    # Pin the partition count, or Spark would coalesce these small inputs despite their large outputs.
    num_partitions = get_shuffle_partitions(captures.sparkSession)
    partitioned_ranges = ranges.repartition(
        num_partitions, "file", F.floor(F.col("offset") / split_bytes)
    )
    sorted_ranges = partitioned_ranges.sortWithinPartitions("file", "offset")
    return sorted_ranges.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))


def _write_files(
    folder: str, date: str, file_bytes: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    def write_records() -> Iterator[tuple]:
        pages = (
            page
            for batch in split_batches(batches, _SLICE_BYTES, "payload")
            for page in batch.to_pylist()
        )
        for first_page in pages:
            file_name = files.generate_unique_name(".warc.gz")
            with files.create(folder, file_name) as file:
                for page in chain([first_page], pages):
                    offset, length = files.append_member(
                        file, _serialize_record(page, date)
                    )
                    yield page["page_id"], page["url"], file_name, offset, length
                    if offset + length >= file_bytes:
                        break

    return (
        rows_to_batch(rows, CAPTURE_SCHEMA) for rows in batched(write_records(), 10_000)
    )


def _digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def _encode_target_uri(url: str | None) -> str:
    return quote(url or _NO_URL, safe=punctuation)


def _serialize_record(page: dict, date: str) -> bytes:
    def build_record_id(page_id: int | None, url: str | None) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{url} {date} {page_id} {digest}').urn}>"

    page_id = page["page_id"]
    payload = page["payload"]
    original_id = page["original_id"]
    digest = _digest(payload)
    is_revisit = None not in (page_id, original_id) and page_id != original_id
    block = _HTTP_HEADER % len(payload) + _BLANK_LINE + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page_id, page["url"]),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original_id, page["original_url"]),
            "WARC-Refers-To-Target-URI": _encode_target_uri(page["original_url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original_id,
        }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def _split_header(content: bytes) -> tuple[dict[str, str], bytes]:
    """Return the header fields after the first line, keyed by lowercase name, and the body."""
    header, _, body = content.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _parse_record(content: bytes) -> tuple:
    """Parse a WARC record into a row matching ``RECORD_SCHEMA``."""

    def parse_int(text: str | None) -> int | None:
        return int(text) if text and text.removeprefix("-").isdecimal() else None

    if not content.startswith(b"WARC/"):
        raise ValueError("The bytes at this capture are no WARC record.")
    fields, body = _split_header(content)
    http_fields, payload = _split_header(body[: int(fields["content-length"])])
    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    metadata = (
        parse_int(fields.get("page-id")),
        fields.get("warc-target-uri"),
        fields["warc-type"],
    )
    if fields["warc-type"] != "response":
        original_id = parse_int(fields.get("refers-to-page-id"))
        return (
            *metadata,
            parse_int(http_fields.get("content-length")),
            declared_digest or None,
            original_id,
            None,
        )
    digest = _digest(payload)
    if (
        algorithm == "sha1"
        and len(declared_digest) == len(digest)
        and declared_digest != digest
    ):
        raise ValueError(
            f"The payload of {fields['warc-record-id']} contradicts its digest."
        )
    return *metadata, len(payload), digest, None, payload
