"""Create small DataFrames from local Python rows."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Embed a few rows as a literal in the query plan, so reading them needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    records_col = F.from_json(
        F.lit(json.dumps(records, default=str)), ArrayType(schema)
    )
    # The limit gives the optimizer the row count, so it can eliminate joins with an empty table.
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(records_col))
        .limit(len(records))
    )
