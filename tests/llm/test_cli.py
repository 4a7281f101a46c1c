"""Tests for the CLI. The texts and the corrupted archive are synthetic."""

import pyarrow as pa

from tests.llm.support import assert_rows_equal
from tillsight.llm.cli import main


def test_audit_reports_corrupted_replica(spark, tmp_path):
    replicas = {
        tmp_path / "a": b"sound",
        tmp_path / "b": b"sound",
        tmp_path / "c": b"wound",
    }
    for replica_dir, content in replicas.items():
        replica_dir.mkdir()
        (replica_dir / "x.warc").write_bytes(content)
    output_path = str(tmp_path / "findings")
    main(["damaged_records", "--input", *map(str, replicas), "--output", output_path])
    findings = spark.read.parquet(output_path).select("replica", "finding")
    assert_rows_equal(findings, [(str(tmp_path / "c"), "altered")])
