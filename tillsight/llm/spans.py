"""Half-open ranges of positions within a document."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start:int,end:int>>"


def merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge (key, start, end) rows into one row per key with a sorted array of disjoint ``spans``.

    Overlapping and adjacent ranges are merged. Rows are deduplicated first, so the work per key is
    bounded by the length of its document.
    """
    key_window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        ranges.select("key", "start", "end")
        .distinct()
        .withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("opens").over(cumulative_window))
        .groupBy("key", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("span")).cast(SPANS_TYPE).alias("spans"))
    )


def coalesce_spans(spans: str = "spans") -> Column:
    """Return the spans column with nulls replaced by an empty array."""
    return F.coalesce(spans, F.array().cast(SPANS_TYPE)).alias(spans)


def total_span_length(spans: str = "spans") -> Column:
    """Return the number of positions covered by an array of disjoint spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
