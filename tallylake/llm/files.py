"""Multi-member gzip files on shared storage, which tasks write and read by byte range."""

import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import urlsplit
from uuid import uuid4

from pyarrow import NativeFile, fs

_GZIP_WBITS = 31


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(location).scheme in ("", "file"):
        return fs.LocalFileSystem(), location.removeprefix("file://").removeprefix(
            "file:"
        )
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def generate_unique_name(suffix: str) -> str:
    """Return a unique file name so that task attempts cannot overwrite each other's output."""
    return f"{uuid4().hex}{suffix}"


def create(directory: str, name: str) -> NativeFile:
    filesystem, path = _resolve_filesystem(directory)
    filesystem.create_dir(path)
    return filesystem.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=1 << 20
    )


def open_file(directory: str, name: str) -> NativeFile:
    filesystem, path = _resolve_filesystem(directory)
    return filesystem.open_input_file(f"{path}/{name}")


def append_member(file: NativeFile, content: bytes) -> tuple[int, int]:
    """Append the content as a separate gzip member and return its offset and compressed length."""
    return file.tell(), file.write(zlib.compress(content, wbits=_GZIP_WBITS))


def read_members(
    directory: str, ranges: Iterable[tuple]
) -> Iterator[tuple[tuple, bytes]]:
    """Yield each (file name, offset, length, ...) row with its decompressed content."""
    for name, rows in groupby(ranges, itemgetter(0)):
        with open_file(directory, name) as file:
            for row in rows:
                yield row, zlib.decompress(file.read_at(row[2], row[1]), _GZIP_WBITS)


def iter_members(directory: str, name: str) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each member in a file."""
    with open_file(directory, name) as file:
        offset, size = 0, file.size()
        while offset < size:
            decompressor, parts = zlib.decompressobj(_GZIP_WBITS), []
            file.seek(offset)
            while not decompressor.eof:
                if not (chunk := file.read(1 << 14)):
                    raise EOFError(f"{name} ends inside the member at byte {offset}.")
                parts.append(decompressor.decompress(chunk))
            end = file.tell() - len(decompressor.unused_data)
            yield offset, end - offset, b"".join(parts)
            offset = end
