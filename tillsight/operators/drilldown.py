"""Sales cube over month, region and category, including all subtotals.

A null dimension in the output always means "all". A line with a null month, region or category
is therefore included only in subtotals that do not group by that dimension.
"""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.money import margin
from tillsight.functions.nulls import all_not_null
from tillsight.functions.numbers import total
from tillsight.operators.spread import deal_by_key

DIMENSIONS = ("month_end", "region", "category")


def _cube_subtotals(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate over every grouping set, dropping groups keyed on a null dimension value."""
    dimension_checks = [
        (F.grouping(name) == 1) | F.col(name).isNotNull() for name in DIMENSIONS
    ]
    subtotals = df.cube(*DIMENSIONS).agg(
        *aggregates, reduce(and_, dimension_checks).alias("known")
    )
    return subtotals.filter("known").drop("known")


def _grouping_id(grouping_set: tuple[str, ...]) -> int:
    """Return the ``grouping_id`` that the cube assigns to this grouping set."""
    return sum(
        2**bit
        for bit, name in enumerate(reversed(DIMENSIONS))
        if name not in grouping_set
    )


def _count_first_occurrences(lines: DataFrame, key: str) -> DataFrame:
    """Count, per finest-grain cell and grouping set, the keys first seen there in their subtotal.

    With a key's lines sorted by the dimensions, a line is the first occurrence for a prefix of
    the sort columns if it differs from the previous line on that prefix. Every grouping set is a
    prefix of one of the three rotations of the dimensions.
    """
    keyed_lines = lines.filter(all_not_null(key)).select(key, *DIMENSIONS)
    df, first_flags = (
        deal_by_key(keyed_lines, key, lambda skewed_df: skewed_df.distinct()),
        {},
    )
    for rotation in range(len(DIMENSIONS)):
        sort_cols, previous = DIMENSIONS[rotation:] + DIMENSIONS[:rotation], F.col(
            "before"
        )
        changed = [
            previous.isNull(),
            *(~previous[name].eqNullSafe(F.col(name)) for name in sort_cols),
        ]
        prefix_flags = {
            f"{key}_{_grouping_id(sort_cols[:prefix_len])}": reduce(
                or_, changed[: prefix_len + 1]
            )
            for prefix_len in range(len(sort_cols) + 1)
        }
        new_flags = {
            name: flag for name, flag in prefix_flags.items() if name not in first_flags
        }
        previous_line = F.lag(F.struct(*sort_cols)).over(
            Window.partitionBy(key).orderBy(*sort_cols)
        )
        df = df.withColumn("before", previous_line).withColumns(new_flags)
        first_flags |= new_flags
    return df.groupBy(*DIMENSIONS).agg(
        *(F.count_if(name).alias(name) for name in first_flags)
    )


def _distinct_count(key: str) -> Column:
    """Sum the :func:`_count_first_occurrences` counts for the subtotal's grouping set."""
    counts_by_grouping_id = F.array(
        *(total(f"{key}_{gid}") for gid in range(2 ** len(DIMENSIONS)))
    )
    return F.get(counts_by_grouping_id, F.grouping_id().cast("int"))


def revenue_mix(lines: DataFrame) -> DataFrame:
    """Compute line count, revenue, margin and exact distinct orders and buyers per subtotal.

    Cubing the lines directly would expand each one eight times per distinct count. Instead, each
    order or buyer is counted on one line per subtotal, and only finest-grain cells are rolled up.
    """
    lines = lines.withColumn("month_end", F.last_day("order_date"))
    cells = lines.groupBy(*DIMENSIONS).agg(
        F.count("*").alias("line_count"),
        total("revenue").alias("revenue"),
        total(margin()).alias("margin"),
    )
    for key in ("order_id", "customer_id"):
        cells = cells.unionByName(
            _count_first_occurrences(lines, key), allowMissingColumns=True
        )
    return _cube_subtotals(
        cells,
        *(F.sum(name).alias(name) for name in ("line_count", "revenue", "margin")),
        _distinct_count("order_id").alias("orders"),
        _distinct_count("customer_id").alias("buyers"),
    )
