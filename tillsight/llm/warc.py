"""Corruption-tolerant readers for WARC archives, either uncompressed or gzipped per record."""

import io
import re
import zlib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import reduce
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MAX_HEADER_BYTES = 1 << 16
_CHUNK_BYTES = 1 << 12
_BUFFER_BYTES = 4 << 20

_BLANK_LINE = b"\r\n\r\n"
_WARC_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_CONTENT_LENGTH = re.compile(
    rb"\r\nContent-Length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_RECORD_ID = re.compile(rb"\r\nWARC-Record-ID:[ \t]*([^\r\n]*)", re.IGNORECASE)


class Record(NamedTuple):
    """A byte range in an archive. ``record_id`` is None if it cannot be parsed as a record."""

    offset: int
    end: int
    record_id: str | None


class FileBytes:
    """A file wrapper that supports bytes-style slicing without loading the file into memory."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._size = file.seek(0, io.SEEK_END)

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, span: slice) -> bytes:
        start, end, _ = span.indices(self._size)
        self._file.seek(start)
        return self._file.read(max(end - start, 0))


Content = bytes | FileBytes


@contextmanager
def open_archive(uri: str) -> Iterator[FileBytes]:
    """Open a URI listed by Spark, on any file system that Arrow can access."""
    # Hadoop uses the s3a scheme for S3 and leaves non-ASCII characters unescaped.
    filesystem, path = FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", uri), safe="/:@%")
    )
    with io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES) as file:
        yield FileBytes(file)


def _load_archives(
    spark: SparkSession, folders: Mapping[str, str], extra_col: Column
) -> DataFrame:
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    archive = F.col("_metadata.file_name").alias("archive")
    replicas = (
        reader.load(folder).select(F.lit(name).alias("replica"), archive, extra_col)
        for name, folder in folders.items()
    )
    return reduce(DataFrame.unionByName, replicas)


def list_replicas(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """List the ``*.warc[.gz]`` files under each named folder as (replica, archive, uri) rows.

    An archive is identified by its file name, which WARC requires to be unique. No file is opened,
    but Spark still partitions the rows by file size.
    """
    return _load_archives(spark, folders, F.col("_metadata.file_path").alias("uri"))


def read_replicas(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Like :func:`list_replicas`, but load each file's ``content``, for storage only Spark can read.

    Each file becomes one row, which must fit in executor memory and cannot exceed 2 GB.
    """
    return _load_archives(spark, folders, F.col("content"))


def _matches_at(content: Content, pattern: bytes, offset: int) -> bool:
    return content[offset : offset + len(pattern)] == pattern


def _find(content: Content, pattern: bytes, start: int, end: int) -> int:
    """Search like ``bytes.find``, reading the content in small chunks."""
    for offset in range(start, min(end, len(content)), _CHUNK_BYTES):
        index = content[offset : min(offset + _CHUNK_BYTES + len(pattern), end)].find(
            pattern
        )
        if index >= 0:
            return offset + index
    return -1


def _read_header(content: Content, offset: int) -> bytes:
    """Return the header of the record at ``offset``, or empty bytes if none starts there."""
    if not _matches_at(content, _WARC_MAGIC, offset):
        return b""
    end = _find(content, _BLANK_LINE, offset, offset + _MAX_HEADER_BYTES)
    return content[offset : end + len(_BLANK_LINE)] if end >= 0 else b""


def _parse_record_id(header: bytes) -> str | None:
    match = _RECORD_ID.search(header)
    return match[1].decode(errors="replace") if match else None


def _read_plain_record(content: Content, offset: int) -> Record | None:
    header = _read_header(content, offset)
    if not (length_match := _CONTENT_LENGTH.search(header)):
        return None
    block_end = offset + len(header) + int(length_match[1])
    if not _matches_at(content, _BLANK_LINE, block_end):
        return None
    return Record(offset, block_end + len(_BLANK_LINE), _parse_record_id(header))


def _read_gzip_record(content: Content, offset: int) -> Record | None:
    decompressor = zlib.decompressobj(wbits=31)
    prefix = b""
    end = offset
    try:
        while not decompressor.eof and (chunk := content[end : end + _CHUNK_BYTES]):
            prefix += decompressor.decompress(chunk)[: _MAX_HEADER_BYTES - len(prefix)]
            end += len(chunk)
    except zlib.error:
        return None
    if not decompressor.eof:
        return None
    return Record(
        offset,
        end - len(decompressor.unused_data),
        _parse_record_id(_read_header(prefix, 0)),
    )


def split_records(content: Content, gzipped: bool) -> Iterator[Record]:
    """Yield ranges covering each byte once. A corrupt range extends to the next record start."""
    read_record, magic = (
        (_read_gzip_record, _GZIP_MAGIC)
        if gzipped
        else (_read_plain_record, _WARC_MAGIC)
    )
    offset = 0
    while offset < len(content):
        record = read_record(content, offset)
        if record is None:
            next_offset = _find(content, magic, offset + 1, len(content))
            record = Record(
                offset, next_offset if next_offset >= 0 else len(content), None
            )
        yield record
        offset = record.end
