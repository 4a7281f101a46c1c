"""Apply Python functions to a DataFrame's Arrow batches in size-bounded chunks of text."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | Sequence]

_IMPORT_ROOT = str(Path(__file__).resolve().parents[2])


def to_utf8_bytes(column: str = "text") -> Column:
    """Cast the column to binary, keeping its name and replacing nulls with empty bytes."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b"")).alias(column)


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields each result batch as a sequence of columns."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    # Lets workers import the library when it is run from a checkout and not installed.
    environment = df.sparkSession.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if _IMPORT_ROOT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, _IMPORT_ROOT])

    def process_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    output_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace the last column of ``df`` with ``func``'s columns (``output_ddl``), row for row."""

    def process_chunks(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, chunk_bytes):
            *passthrough_cols, texts = chunk.columns
            yield [*passthrough_cols, *func(texts)]

    return map_batches(
        df,
        process_chunks,
        StructType([*df.schema[:-1], *StructType.fromDDL(output_ddl)]),
    )


def iter_chunks(
    batches: Batches, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices whose last column exceeds ``chunk_bytes`` by at most one value."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch.columns[-1]).fill_null(0).to_numpy().astype(np.int64)
        )
        chunk_ids = (np.cumsum(sizes) - sizes) // chunk_bytes
        chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts, and their start offsets plus the end."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
