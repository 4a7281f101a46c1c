"""Tests for WARC parsing and replica fixity checks. All archives and corruption are synthetic."""

import gzip
import hashlib
import io
import tracemalloc
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import assert_rows_equal, generate_text
from tillsight.llm.fixity import (
    audit_folders,
    audit_replicas,
)
from tillsight.llm.warc import FileBytes, open_archive, read_replicas, split_records

FINDING_COLUMNS = ["replica", "archive", "offset", "finding"]


def make_warc_record(record_id: int, block: bytes) -> bytes:
    header = f"WARC/1.1\r\nWARC-Record-ID: <urn:{record_id}>\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def offsets(records: list[bytes]) -> list[int]:
    return [0, *accumulate(map(len, records))]


def flip_bit(content: bytes, offset: int) -> bytes:
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


RECORDS = [
    make_warc_record(0, b""),
    make_warc_record(1, make_warc_record(9, b"archived WARC")),
    make_warc_record(2, b"\xff\r\n\r\n" * 9),
]


@pytest.mark.parametrize("gzipped", [False, True])
def test_splits_records_by_length(gzipped):
    records = list(map(gzip.compress, RECORDS)) if gzipped else RECORDS
    boundaries = offsets(records)
    expected = [(boundaries[i], boundaries[i + 1], f"<urn:{i}>") for i in range(3)]
    assert list(split_records(b"".join(records), gzipped)) == expected


@given(st.booleans(), st.integers(0, 250), st.integers(0, 9), st.binary(max_size=9))
def test_ranges_cover_each_byte_once_despite_corruption(
    gzipped, offset, n_deleted, inserted
):
    original = b"".join(map(gzip.compress, RECORDS) if gzipped else RECORDS)
    content = original[:offset] + inserted + original[offset + n_deleted :]
    assert (
        b"".join(
            content[start:end] for start, end, _ in split_records(content, gzipped)
        )
        == content
    )
    streamed = split_records(FileBytes(io.BytesIO(content)), gzipped)
    assert list(streamed) == list(split_records(content, gzipped))


@pytest.mark.parametrize("damaged_bytes", range(4088, 4100))
def test_parser_resyncs_after_corrupted_bytes(damaged_bytes):
    records = split_records(b"?" * damaged_bytes + RECORDS[0], gzipped=False)
    assert [(record.offset, record.record_id) for record in records] == [
        (0, None),
        (damaged_bytes, "<urn:0>"),
    ]


def test_splits_archive_over_2gb_with_bounded_memory(tmp_path):
    path, size = tmp_path / "huge.warc", 3 << 30
    header = f"WARC/1.1\r\nContent-Length: {size}\r\n\r\n".encode()
    with path.open("wb") as sparse_file:
        sparse_file.write(header)
        sparse_file.seek(size, io.SEEK_CUR)
        sparse_file.write(b"\r\n\r\n" + RECORDS[1])
    tracemalloc.start()
    with open_archive(path.as_uri()) as content:
        records = list(split_records(content, gzipped=False))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    boundary = len(header) + size + 4
    assert records == [
        (0, boundary, None),
        (boundary, boundary + len(RECORDS[1]), "<urn:1>"),
    ]
    assert peak_bytes < 16 << 20


def test_audit_reports_all_records_missing_for_empty_replica(spark, tmp_path):
    replica_dirs = {name: tmp_path / f"{name} é+%" for name in ("a", "b", "wiped")}
    for name, path in replica_dirs.items():
        path.mkdir()
        if name != "wiped":
            (path / "x.warc").write_bytes(b"".join(RECORDS))
    findings = audit_folders(
        spark, {name: str(path) for name, path in replica_dirs.items()}
    )
    expected = [
        ("wiped", "x.warc", offset, "missing") for offset in offsets(RECORDS)[:-1]
    ]
    assert_rows_equal(findings.select(FINDING_COLUMNS), expected)


def test_audit_traces_corruption_to_replica_and_record(spark, tmp_path):
    records = [make_warc_record(i, generate_text(i, 4000).encode()) for i in range(12)]
    records[3] = make_warc_record(3, b"x" * 9_000_000)
    gzip_records = [gzip.compress(record) for record in records]
    record_offsets = offsets(records)
    gzip_offsets = offsets(gzip_records)
    intact = {
        "a.warc": b"".join(records),
        "b.warc.gz": b"".join(gzip_records),
        "c.warc": records[0],
    }
    with_extra_byte = intact | {"c.warc": records[0] + b"?"}
    replicas = {
        "north": with_extra_byte
        | {"a.warc": flip_bit(intact["a.warc"], record_offsets[7] + 500)},
        "south": intact
        | {"b.warc.gz": flip_bit(intact["b.warc.gz"], gzip_offsets[5] + 90)},
        "west": {
            "a.warc": intact["a.warc"][: record_offsets[10] + 9],
            "b.warc.gz": intact["b.warc.gz"],
        },
    }
    for replica, files in replicas.items():
        (tmp_path / replica).mkdir()
        for name, content in files.items():
            (tmp_path / replica / name).write_bytes(content)

    replica_dirs = {replica: str(tmp_path / replica) for replica in replicas}
    checksums = [hashlib.sha256(record).hexdigest() for record in records]
    gzip_checksum = hashlib.sha256(gzip_records[5]).hexdigest()
    expected = [
        ("north", "a.warc", record_offsets[7], "altered", "<urn:7>", checksums[7]),
        ("north", "c.warc", record_offsets[1], "unexpected", None, None),
        ("south", "b.warc.gz", gzip_offsets[5], "altered", "<urn:5>", gzip_checksum),
        ("west", "a.warc", record_offsets[10], "altered", "<urn:10>", checksums[10]),
        ("west", "a.warc", record_offsets[11], "missing", "<urn:11>", checksums[11]),
        ("west", "c.warc", 0, "missing", "<urn:0>", checksums[0]),
    ]
    for findings in (
        audit_replicas(read_replicas(spark, replica_dirs)),
        audit_folders(spark, replica_dirs),
    ):
        assert_rows_equal(
            findings.select(*FINDING_COLUMNS, "record_id", "expected_sha256"), expected
        )
