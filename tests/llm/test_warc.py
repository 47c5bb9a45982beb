"""Test that WARC archives round-trip and index lookups match a full scan of the captures."""

import gzip
import re
from base64 import b32encode
from hashlib import sha1
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tallylake.llm.capture_index import CaptureIndex
from tallylake.llm.warc import (
    read_records,
    scan_captures,
    read_captures,
    write_archives,
)
from tests.llm.corpus import sort_rows, generate_text, table, to_sorted_tuples

PAGES = [
    (1, "https://example.org/a", "same payload"),
    (9, "http://www.example.org/b?c", "same payload"),
    (4, "http://example.org/a#again", "same payload"),
    (4, "http://example.org/a#again", "same payload"),
    (2, None, None),
    (3, "", ""),
    (None, "http://example.org:8080/", "same payload"),
    # Synthetic injection attempt: the URL mimics a new header and the payload a new record.
    (5, "http://example.organic/é\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n\r\n梦"),
    (6, "http://myexample.org/", generate_text(100_000, 1)),
    *((100 + n, "http://hot.example.net/", f"version {n}") for n in range(40)),
    *((200 + n, f"http://example.com/{n}", f"page {n}") for n in range(40)),
]


def make_pages_df(spark, rows):
    return table(spark, rows, page_id="int64", url="string", html="string")


def expected_records(rows: list[tuple], min_revisit_bytes: int = 0) -> list[tuple]:
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    max_id_by_payload = {
        payload: page_id
        for page_id, payload in sorted(p for p in payloads if p[0] is not None)
    }
    records = []
    for page_id, payload in payloads:
        size = len(payload)
        digest = b32encode(sha1(payload).digest()).decode()
        if size >= min_revisit_bytes and page_id not in (
            None,
            max_id_by_payload[payload],
        ):
            records.append(
                (page_id, "revisit", size, digest, max_id_by_payload[payload], None)
            )
        else:
            records.append((page_id, "response", size, digest, None, payload))
    return sort_rows(records)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    archive_dir = str(tmp_path_factory.mktemp("archives"))
    write_archives(make_pages_df(spark, PAGES), archive_dir, file_bytes=4_000)
    return archive_dir


@pytest.fixture(scope="module")
def index(spark, folder) -> CaptureIndex:
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    return CaptureIndex.build(
        read_captures(no_coalesce_session, folder), f"{folder}/index", 3
    )


def test_all_pages_round_trip_through_index(spark, folder, index):
    records_df = read_records(index.captures_of(make_pages_df(spark, PAGES)), folder)
    assert to_sorted_tuples(records_df.drop("url")) == expected_records(PAGES)
    assert len(list(Path(index.folder).glob("*.idx"))) > 1


def test_index_lookup_by_url_and_domain(spark, index):
    urls = [
        ("ftp://EXAMPLE.org/a",),
        ("http://example.com/1",),
        ("http://absent.example/",),
    ]
    result_df = index.captures_of(table(spark, urls, url="string"))
    assert to_sorted_tuples(result_df.select("page_id")) == [(1,), (201,), (4,), (4,)]
    result_df = index.captures_under(
        table(spark, [("example.org",), (None,)], domain="string")
    )
    assert to_sorted_tuples(result_df.select("page_id")) == [
        (1,),
        (4,),
        (4,),
        (9,),
        (None,),
    ]


def test_files_are_valid_warc_and_can_be_reindexed(spark, folder):
    files = sorted(Path(folder).glob("*.warc.gz"))
    headers = []
    content = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    while content:
        header, _, rest = content.partition(b"\r\n\r\n")
        headers.append(
            dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode("ascii")))
        )
        end = int(headers[-1]["Content-Length"])
        assert header.startswith(b"WARC/1.1\r\n") and rest[end : end + 4] == b"\r\n\r\n"
        content = rest[end + 4 :]
    response_ids = {
        header["WARC-Record-ID"]
        for header in headers
        if header["WARC-Type"] == "response"
    }
    assert {header.get("WARC-Refers-To") for header in headers} - response_ids == {None}
    assert len(headers) == len(PAGES) and len(files) > 3

    scanned_df = scan_captures(
        table(spark, [(file.name,) for file in files], file="string"), folder
    )
    assert to_sorted_tuples(scanned_df.drop("url")) == to_sorted_tuples(
        read_captures(spark, folder).drop("url")
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_payloads_below_revisit_threshold_are_written_as_responses(spark, tmp_path):
    captures_df = write_archives(
        make_pages_df(spark, PAGES[:6]), str(tmp_path), min_revisit_bytes=12
    )
    records_df = read_records(captures_df, str(tmp_path))
    assert to_sorted_tuples(records_df.drop("url")) == expected_records(PAGES[:6], 12)


def test_corrupted_payload_fails_digest_check(spark, folder, tmp_path):
    # Deliberately corrupt the payload so that it no longer matches its digest.
    file_name, offset, length = to_sorted_tuples(
        read_captures(spark, folder).filter("page_id = 9")
    )[0][2:]
    record = gzip.decompress(
        Path(folder, file_name).read_bytes()[offset : offset + length]
    )
    (tmp_path / file_name).write_bytes(gzip.compress(record.replace(b"same", b"sane")))
    with pytest.raises(PythonException, match="contradicts its digest"):
        scan_captures(
            table(spark, [(file_name,)], file="string"), str(tmp_path)
        ).collect()


def test_empty_input_writes_no_archives(spark, tmp_path):
    index = CaptureIndex.build(
        write_archives(make_pages_df(spark, []), str(tmp_path)), f"{tmp_path}/index"
    )
    assert read_records(
        index.captures_of(make_pages_df(spark, PAGES)), str(tmp_path)
    ).isEmpty()
    assert not list(tmp_path.glob("*.warc.gz"))
