"""Synthetic documents and helpers for testing the training-data operators."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "spans",
    "words",
    "kept",
    "fingerprint",
    "count",
    "_salt",
    "a.b",
)

Document = tuple[int | None, str | None]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic text in which a few short words are common and the rest are rare."""
    rng = random.Random(seed)
    syllables = ["ta", "ri", "mo", "né", "ku", "sha", "len", "dor", "vi", "ße"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def make_edge_case_documents() -> list[Document]:
    """Return documents covering nulls, duplicate rows and ids, and blank, unusual or long text."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n\v\f\r"),
        (None, None),
        (None, generate_text(901, 90)),
        (-4, generate_text(902, 90)),
        (-4, generate_text(902, 90)),
        (-4, generate_text(903, 90)),
        (-5, "One"),
        (-6, "two WORDS"),
        (-7, "İ ẞ ΟΔΟΣ K é x y\x1c\x85z\x00 😀 漢字"),
        (2**63 - 1, generate_text(904, 250_000)),
    ]


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(Path(data_dir, f"{name}.parquet"), columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))


def assert_rows_equal(result: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicate counts and ignoring order."""
    assert sorted(map(tuple, result.collect()), key=repr) == sorted(expected, key=repr)


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "Pandas", "Arrow"))
