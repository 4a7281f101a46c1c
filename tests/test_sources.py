"""Tests for file readers and writers."""

import csv
import os
import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tillsight import schemas
from tillsight.sources import csv_files, files, scratch

SMALL_PARTITIONS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def read_csv_parts(directory: Path) -> list[list[list[str]]]:
    """Parse each part file with Python's ``csv`` reader, in file name order."""
    csv.field_size_limit(10**6)
    parts = []
    for path in sorted(directory.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            parts.append(list(csv.reader(file)))
    return parts


def test_renumbering_preserves_part_order_beyond_spark_zero_padding(spark, tmp_path):
    expected_order = [
        "00002-id-c999",
        "00002-id-c1000",
        "99999-id-c000",
        "100000-id-c000",
    ]
    for name in expected_order:
        (tmp_path / f"part-{name}.csv").write_text(name)
    files.renumber_part_files(spark, str(tmp_path))
    assert [path.read_text() for path in sorted(tmp_path.iterdir())] == expected_order


def test_missing_csv_column_raises_schema_error(spark, tmp_path):
    (tmp_path / "customers.csv").write_text(
        "customer_id,segment_true,area,signup_date\n"
    )
    with pytest.raises(schemas.SchemaError, match="region"):
        csv_files.read_customers(spark, str(tmp_path / "customers.csv"))


# These malformed records are synthetic.
@pytest.mark.parametrize(
    "record", ["C1,S,N,2024-02-30", "C1,S,N,2024-1-2", "C1,S,N", "C1,S,N,,x", "   "]
)
def test_malformed_csv_record_raises(spark, tmp_path, record):
    (tmp_path / "customers.csv").write_text(
        f"{','.join(schemas.CUSTOMERS.names)}\n{record}\n"
    )
    with pytest.raises(
        Exception, match="MALFORMED_RECORD|FAILED_READ_FILE|CROSS_VERSION"
    ):
        csv_files.read_customers(spark, str(tmp_path / "customers.csv")).collect()


def test_write_csv_overwrites_output_and_keeps_backup(spark, tmp_path):
    path = str(tmp_path / "out")
    for num_rows in (5, 2):
        csv_files.write_csv(spark.range(num_rows), path)
    assert spark.read.csv(path, header=True).count() == 2
    (backup_path,) = (tmp_path / files.REPLACED_FOLDER).iterdir()
    assert spark.read.csv(str(backup_path), header=True).count() == 5


def test_write_json_overwrites_entire_file(spark, tmp_path):
    path = str(tmp_path / "new folder" / "doc.json")
    files.write_json(spark, {"long": "x" * 1_000}, path)
    files.write_json(spark, {"₹": ["🧩", None]}, path)
    assert files.read_json(spark, path) == {"₹": ["🧩", None]}
    assert [file.name for file in (tmp_path / "new folder").iterdir()] == ["doc.json"]


def test_write_json_overwrites_when_plain_rename_fails(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "doc.json")
    files.write_json(spark, {"version": 1}, path)
    mock_hdfs = Mock(
        wraps=files._file_system(spark, path), **{"rename.return_value": False}
    )
    monkeypatch.setattr(files, "_file_system", lambda *_: mock_hdfs)
    files.write_json(spark, {"version": 2}, path)
    assert files.read_json(spark, path) == {"version": 2}


def test_stage_writes_to_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    scratch.ensure_shared_dir(spark)
    session.conf.set(scratch.CHECKPOINT_DIR_KEY, str(tmp_path))
    assert all(
        str(tmp_path) in file for file in scratch.stage(session.range(3)).inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.ensure_shared_dir(cluster_session)
