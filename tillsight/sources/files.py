"""JSON document I/O and directory publishing on any Hadoop-compatible file system.

Output is never deleted: a replaced directory is archived in a sibling ``_replaced`` directory.
"""

import json
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import islice

from pyspark.sql import SparkSession

REPLACED_FOLDER = "_replaced"

# These stores have no atomic rename, but an object becomes visible only once fully written.
_OBJECT_STORES = frozenset({"s3", "s3a", "gs", "oss"})

_PART_FILE_PATTERN = re.compile(r"part-(\d+)-.*-c(\d+)(\.[a-z.]+)")
_CHUNKS_PER_WRITE = 10_000


def join_path(folder: str, *segments: str) -> str:
    """Append path segments to a local path or URI."""
    return posixpath.join(folder, *segments)


def generate_unique_name(prefix: str) -> str:
    """Generate a unique name that sorts chronologically among names with the same prefix."""
    return f"{prefix}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def _to_hadoop_path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _file_system(spark: SparkSession, path: str):
    fs = _to_hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())
    # Use the raw local file system: checksum files can't be renamed atomically with their data.
    return fs.getRawFileSystem() if fs.getUri().getScheme() == "file" else fs


def _rename(spark: SparkSession, source: str, target: str) -> None:
    if not _file_system(spark, source).rename(
        _to_hadoop_path(spark, source), _to_hadoop_path(spark, target)
    ):
        raise OSError(f"could not rename {source} to {target}")


def _rename_with_overwrite(spark: SparkSession, system, source, target) -> None:
    """Rename via ``FileContext``, which HDFS requires to overwrite an existing file."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(system.getUri(), system.getConf())
    context.rename(source, target, options)


def _write_text(system, path, chunks: Iterable[str]) -> None:
    stream = system.create(path, True)
    chunks = iter(chunks)
    try:
        while block := "".join(islice(chunks, _CHUNKS_PER_WRITE)):
            stream.write(block.encode())
    finally:
        stream.close()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    return _file_system(spark, path).exists(_to_hadoop_path(spark, path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a directory."""
    return _file_system(spark, path).isFile(_to_hadoop_path(spark, path))


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    return (
        _file_system(spark, path)
        .getContentSummary(_to_hadoop_path(spark, path))
        .getLength()
    )


def renumber_part_files(spark: SparkSession, folder: str) -> None:
    """Rename newly written part files so that file name order matches row order.

    Spark's default names sort correctly only up to 100,000 tasks and 1,000 files per task.
    """
    fs = _to_hadoop_path(spark, folder).getFileSystem(spark._jsc.hadoopConfiguration())
    file_names = (
        status.getPath().getName()
        for status in fs.listStatus(_to_hadoop_path(spark, folder))
    )
    parts = filter(None, map(_PART_FILE_PATTERN.fullmatch, file_names))
    for index, part in enumerate(
        sorted(parts, key=lambda part: (int(part[1]), int(part[2])))
    ):
        source = join_path(folder, part[0])
        target = join_path(folder, f"part-{index:012d}{part[3]}")
        if not fs.rename(
            _to_hadoop_path(spark, source), _to_hadoop_path(spark, target)
        ):
            raise OSError(f"could not rename {source} to {target}")


def make_temp_path(spark: SparkSession, folder: str) -> str:
    """Return a unique path under ``folder`` that is deleted when the application exits."""
    path = join_path(folder, generate_unique_name("temporary"))
    fs = _file_system(spark, path)
    hadoop_path = _to_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return join_path(path, "data")


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a JSON document, raising ``FileNotFoundError`` if it does not exist."""
    fs = _file_system(spark, path)
    hadoop_path = _to_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _iter_json_chunks(value: object) -> Iterator[str]:
    if isinstance(value, dict):
        yield "{"
        for index, (key, item) in enumerate(value.items()):
            yield f"{', ' * bool(index)}{json.dumps(key)}: "
            yield from _iter_json_chunks(item)
        yield "}"
    elif isinstance(value, Iterator):
        yield "["
        for index, item in enumerate(value):
            yield ", " * bool(index) + json.dumps(item, allow_nan=False)
        yield "]"
    else:
        yield json.dumps(value, allow_nan=False)


def write_json(spark: SparkSession, document: dict, path: str) -> None:
    """Write a JSON document atomically, so readers see either the old or the new version.

    Iterators in the document are streamed as JSON arrays without being loaded fully into memory.
    """
    fs = _file_system(spark, path)
    target = _to_hadoop_path(spark, path)
    staging_path = _to_hadoop_path(
        spark, join_path(posixpath.dirname(path), generate_unique_name("_draft"))
    )
    _write_text(fs, staging_path, _iter_json_chunks(document))
    if fs.getUri().getScheme() in _OBJECT_STORES:
        move = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
        move(fs, staging_path, fs, target, True, True, fs.getConf())
    elif not fs.rename(staging_path, target):
        _rename_with_overwrite(spark, fs, staging_path, target)


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path to write to, and rename it to ``path`` if the block succeeds.

    Unlike Spark's overwrite mode, a failed write leaves the existing output intact.
    """
    parent, name = posixpath.split(path.rstrip("/"))
    staging_path = join_path(parent, generate_unique_name("_draft"))
    yield staging_path
    if exists(spark, path):
        archive_dir = join_path(parent, REPLACED_FOLDER)
        _file_system(spark, path).mkdirs(_to_hadoop_path(spark, archive_dir))
        _rename(spark, path, join_path(archive_dir, generate_unique_name(name)))
    _rename(spark, staging_path, path)
