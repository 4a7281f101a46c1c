"""Exact ranks, running sums and order statistics without a single-task bottleneck.

A window over a whole table, or over a group as large as a third of it, runs in a single task.
This module range-partitions by the sort key instead. Each range is sorted independently, and a
small table with one row per range supplies the cumulative offsets. Range boundaries are sampled
and embedded in the plan as literals: they affect load balance, never the result.
"""

from bisect import bisect_right
from collections.abc import Collection, Mapping, Sequence
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillsight.sources.scratch import materialize, stage

# Sampled ranges vary in size, so use many per shuffle partition to reduce skew.
RANGES_PER_PARTITION = 16
# Use enough ranges per requested rank to filter out most rows before the shuffle.
RANGES_PER_RANK = 32
MAX_RANGES = 2**15
MIN_ROWS_PER_RANGE = 20

MAX_ROWS_IN_ONE_TASK = 100_000

SortOrder = Sequence[Column | str]


def _range_count(df: DataFrame, places: int = 0) -> int:
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(
        max(RANGES_PER_PARTITION * num_partitions, RANGES_PER_RANK * places), MAX_RANGES
    )


def _assign_ranges(
    df: DataFrame, order_by: SortOrder, size: int, places: int = 0
) -> DataFrame:
    """Add ``_key`` (the sort key) and ``_range`` (the number of sampled boundaries below it).

    The binary search is unrolled into one column per step, as Spark has no codegen for array loops.
    """
    sort_cols = (F.col(col) if isinstance(col, str) else col for col in order_by)
    keyed = df.withColumn(
        "_key", F.struct(*(col.alias(f"k{i}") for i, col in enumerate(sort_cols)))
    )
    fraction = min(1 / MIN_ROWS_PER_RANGE, _range_count(df, places) / max(size, 1))
    sorted_keys = F.transform(
        F.sort_array(F.collect_list("_key")), lambda key: F.to_json(key)
    )
    (boundaries,) = keyed.sample(fraction, seed=0).agg(sorted_keys).first()
    schema = ArrayType(keyed.schema["_key"].dataType)
    search_index = F.col("_below")
    partitioned = keyed.withColumn("_below", F.lit(0))
    for power in reversed(range(len(boundaries).bit_length())):
        midpoints = boundaries[2**power - 1 :: 2 ** (power + 1)]
        midpoint = F.get(
            F.from_json(F.lit(f"[{','.join(midpoints)}]"), schema), search_index
        )
        is_above = F.when(midpoint < F.col("_key"), 1).otherwise(0)
        partitioned = partitioned.withColumn("_below", 2 * search_index + is_above)
    # explode blocks pushdown of range filters, which would double in size at every search step.
    return partitioned.withColumn("_range", F.explode(F.array(search_index))).drop(
        "_below"
    )


def range_partition(
    df: DataFrame, order_by: SortOrder, group_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize ``df`` and assign ranges for :func:`running_sums` and :func:`with_position`.

    The order is ascending; negate a numeric column to sort descending. The sort key must be unique
    within each group, since tied rows are assigned to the same range.
    """
    materialized = materialize(df)
    return _assign_ranges(materialized, [*group_by, *order_by], materialized.count())


def seeded_random_key(id_col: str, seed: int) -> Column:
    """Return a deterministic pseudorandom key by hashing the seed and the id."""
    return F.xxhash64(F.lit(seed), id_col)


def range_partition_randomly(df: DataFrame, id_col: str, seed: int) -> DataFrame:
    """Like :func:`range_partition`, in a random order based only on the unique ids and the seed."""
    random_key = seeded_random_key(id_col, seed)
    range_bits = _range_count(df).bit_length() - 1
    return df.withColumns(
        {
            "_key": F.struct(random_key, id_col),
            "_range": F.shiftright(random_key, 64 - range_bits),
        }
    )


def running_sums(
    partitioned: DataFrame,
    weights: Mapping[str, Column],
    group_by: Sequence[str] = (),
    look_ahead: Sequence[str] = (),
) -> DataFrame:
    """Add per-group running sums to the output of :func:`range_partition`.

    Each weight adds ``<name>``, its sum up to and including the row, and ``<name>_total``, its
    sum over the group. The struct ``next`` holds the ``look_ahead`` columns of the next row.
    """
    group_window = Window.partitionBy(*group_by)
    cross_range_window = group_window.orderBy("_piece._range")
    local_window = Window.partitionBy("_piece").orderBy("_key")
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    # Compute each column within its range, then merge in the values carried from other ranges.
    local_cols = {}
    range_aggs = {}
    carry_cols = {}
    final_cols = {}
    for name, weight in weights.items():
        local_cols[name] = F.sum(weight).over(running_window)
        range_aggs[name] = F.sum(weight)
        carry_cols[f"_{name}"] = F.sum(name).over(cross_range_window) - F.col(name)
        carry_cols[f"{name}_total"] = F.sum(name).over(group_window)
        final_cols[name] = F.col(name) + F.col(f"_{name}")
    if look_ahead:
        local_cols["next"] = F.lead(F.struct(*look_ahead)).over(local_window)
        range_aggs["next"] = F.min_by(F.struct(*look_ahead), "_key")
        carry_cols["_next"] = F.lead("next").over(cross_range_window)
        final_cols["next"] = F.coalesce("next", "_next")

    keyed = partitioned.withColumn("_piece", F.struct("_range", *group_by))
    range_summary = (
        keyed.groupBy("_piece", *group_by)
        .agg(*(aggregate.alias(name) for name, aggregate in range_aggs.items()))
        .withColumns(carry_cols)
        .select("_piece", *carry_cols)
    )
    return (
        keyed.withColumns(local_cols)
        .join(range_summary, "_piece")
        .withColumns(final_cols)
        .drop("_piece", *(f"_{name}" for name in local_cols))
    )


def with_position(partitioned: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Add ``position`` (one-based within each group) and ``group_size`` to range-partitioned rows."""
    return (
        running_sums(partitioned, {"position": F.lit(1)}, group_by)
        .withColumnRenamed("position_total", "group_size")
        .drop("_key", "_range")
    )


def rows_at(
    df: DataFrame, order_by: SortOrder, places: Collection[int], size: int
) -> dict[int, Row]:
    """Collect the rows at a few zero-based ranks (``places``), sorted ascending by a unique key.

    ``df`` has ``size`` rows and is scanned three times, so it should be materialized. Only the
    ranges that contain a requested rank are shuffled and sorted.
    """
    partitioned = _assign_ranges(df, order_by, size, len(places))
    range_ids, counts = zip(
        *sorted(partitioned.groupBy("_range").count().collect()), strict=True
    )
    offsets = [0, *accumulate(counts)]
    target_indices = {bisect_right(offsets, rank) - 1 for rank in places}
    offset_by_range = {range_ids[index]: offsets[index] for index in target_indices}

    offset = F.create_map(*map(F.lit, chain(*offset_by_range.items())))[F.col("_range")]
    local_window = Window.partitionBy("_range").orderBy("_key")
    matched = (
        partitioned.filter(F.col("_range").isin(*offset_by_range))
        .withColumn(
            "_place", offset.cast("long") + F.row_number().over(local_window) - 1
        )
        .filter(F.col("_place").isin(*places))
        .select("_place", F.struct(*df.columns))
    )
    return dict(matched.collect())


def rows_at_banded_ranks(
    df: DataFrame, order_by: SortOrder, places: Collection[int]
) -> dict[int, Row]:
    """Like :func:`rows_at`, sorted by the ``band`` column and then ``order_by``.

    Bands are integers, few enough to collect their counts to the driver. Counting is much cheaper
    than searching, so only the bands that contain a requested rank are searched.
    """
    bands, counts = zip(*sorted(df.groupBy("band").count().collect()), strict=True)
    offsets = [0, *accumulate(counts)]
    band_index_by_rank = {rank: bisect_right(offsets, rank) - 1 for rank in places}
    target_indices = sorted(set(band_index_by_rank.values()))
    *new_offsets, row_count = accumulate((counts[i] for i in target_indices), initial=0)
    skipped_rows = {
        i: offsets[i] - new for i, new in zip(target_indices, new_offsets, strict=True)
    }
    adjusted_ranks = {
        rank: rank - skipped_rows[i] for rank, i in band_index_by_rank.items()
    }
    candidates = stage(
        df.filter(F.col("band").isin([bands[i] for i in target_indices]))
    )
    row_by_rank = rows_at(
        candidates, ["band", *order_by], set(adjusted_ranks.values()), row_count
    )
    return {rank: row_by_rank[adjusted_ranks[rank]] for rank in places}


def rank_labels(df: DataFrame, **orders: SortOrder) -> DataFrame:
    """Add a one-based rank column for each named sort order to a table with one row per label.

    Categories and regions usually have low cardinality, so a single task is fastest. Labels are
    free text, however, so tables larger than ``MAX_ROWS_IN_ONE_TASK`` are range-partitioned.
    """
    labels = materialize(df)
    if labels.count() <= MAX_ROWS_IN_ONE_TASK:
        return labels.withColumns(
            {
                name: F.row_number().over(Window.orderBy(*order))
                for name, order in orders.items()
            }
        )
    for name, order in orders.items():
        rank_col = F.col("position").cast("int").alias(name)
        labels = with_position(range_partition(labels, order)).select(
            *labels.columns, rank_col
        )
    return labels


def rank_by_measure(breakdown: DataFrame, label: str, *measures: str) -> DataFrame:
    """Add ``<measure>_position``: the one-based rank by descending measure, ties broken by label."""
    return rank_labels(
        breakdown, **{f"{m}_position": [-F.col(m), label] for m in measures}
    )
