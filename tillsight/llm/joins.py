"""Helpers for joining results back to a corpus while avoiding unnecessary shuffles and key skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.sources.scratch import stage

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 48 << 20
NUM_SALTS = 1024


def row_key() -> Column:
    """Build a join key that tolerates null or reused ids. Duplicate rows share the same key."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``key`` and nest the original columns in a ``row`` struct to avoid name collisions."""
    return docs.select(row_key(), F.struct("*").alias("row"))


def _can_broadcast(df: DataFrame) -> bool:
    if df.count() > MAX_BROADCAST_ROWS:
        return False
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    how: str = "left",
    spread_by: str | None = None,
) -> DataFrame:
    """Join ``df`` to the smaller ``lookup_df``, which is eagerly materialized to check its size.

    The lookup table is broadcast if it fits both broadcast limits. Otherwise a shuffle join is
    used, salted by the ``spread_by`` column of ``df`` to mitigate skew. Lookup rows are replicated
    only for the salts that occur with their key. Omit ``spread_by`` if ``on`` is a row key.
    """
    lookup_df = stage(lookup_df)
    if _can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), on, how)
    if spread_by is None:
        return df.join(lookup_df, on, how)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALTS)))
    salted_lookup = salted.select(on, "_salt").distinct().join(lookup_df, on)
    return salted.join(salted_lookup, [on, "_salt"], how).drop("_salt")


def drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose :func:`row_key` is in ``rejected``, preserving all columns."""
    return lookup(
        with_row_key(docs), rejected.select("key"), "key", "left_anti"
    ).select("row.*")
