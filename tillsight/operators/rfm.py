"""Scoring customers on recency, frequency and monetary value (RFM), and segmenting them.

A score is a quintile by value: with b of n customers strictly smaller, it is
``max(1, ceil(5b / (n - 1)))``. That equals one plus the number of cuts the customer lies above,
where cut k is the value at place ``k * (n - 1) // 5``. So nobody has to be ranked: twelve values
are looked up, and scoring is a comparison with them.

Equal recencies score alike, as do equal totals. Frequencies tie far too often for that, so ties
are split by customer_id and each frequency score holds a fifth of the customers.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillsight.functions.nulls import all_not_null
from tillsight.functions.numbers import as_double, mean, round_half_even
from tillsight.operators.orders import recency_days, rfm_base
from tillsight.operators.quantiles import (
    approx_ids_at_ranks,
    quantile_grid,
    approx_value_at_rank,
)
from tillsight.operators.ranking import (
    range_partition,
    rows_at_banded_ranks,
    with_position,
)
from tillsight.schemas import DOUBLE, INT, LONG, MONEY_TOTAL, RFM, TEXT, build_schema
from tillsight.sources.scratch import materialize
from tillsight.sources.small_tables import create_literal_df

BINS = 5
MEASURES = ("recency", "frequency", "monetary")

# Bands about 3% wide. A number of 38 digits then lies fewer than 3,000 bands from zero.
_BANDS_PER_LOG = 32
_BANDS_PER_MEASURE = 6_000

CutPoints = dict[str, list[Row]]


class SegmentRule(NamedTuple):
    """A segment, and the lowest and highest score it admits on each measure."""

    segment: str
    r_score: tuple[int, int] = (1, BINS)
    f_score: tuple[int, int] = (1, BINS)
    m_score: tuple[int, int] = (1, BINS)


# The first rule that admits a customer names their segment.
SEGMENT_RULES = (
    SegmentRule("Champions", r_score=(4, 5), f_score=(4, 5), m_score=(4, 5)),
    SegmentRule("Loyal Customers", r_score=(3, 5), f_score=(3, 5)),
    SegmentRule("New / Promising", r_score=(4, 5), f_score=(1, 2)),
    SegmentRule("At Risk", r_score=(1, 2), f_score=(3, 5)),
    SegmentRule("Lost", r_score=(1, 2), f_score=(1, 2), m_score=(1, 2)),
)
FALLBACK_SEGMENT = "Needs Attention"


def rfm_measures(orders: DataFrame, snapshot: Column) -> DataFrame:
    """Recency, frequency and monetary value of every customer with a dated order."""
    return recency_days(rfm_base(orders).filter(all_not_null("last_order")), snapshot)


def banded_measures(buyers: DataFrame, period: Column) -> DataFrame:
    """A row per buyer and measure, in bands that ascend with the period, measure and value."""

    def banded(measure: str) -> DataFrame:
        number = as_double(measure)
        block = period.cast("long") * len(MEASURES) + MEASURES.index(measure)
        magnitude = F.floor(F.signum(number) * F.log1p(F.abs(number)) * _BANDS_PER_LOG)
        nulls_first = F.coalesce(magnitude, F.lit(-_BANDS_PER_MEASURE // 2))
        return buyers.select(
            (block * _BANDS_PER_MEASURE + nulls_first).alias("band"),
            F.col(measure).cast(MONEY_TOTAL).alias("value"),
            "customer_id",
        )

    return reduce(DataFrame.union, map(banded, MEASURES))


def _values_at_ranks(buyers: DataFrame, size: int, places: Sequence[int]) -> CutPoints:
    """For each measure, the ``value`` and ``customer_id`` at these places of its order."""
    if size == 0:
        return {measure: [] for measure in MEASURES}
    stacked = banded_measures(buyers, period=F.lit(0))
    wanted = {
        measure: [measure_no * size + place for place in places]
        for measure_no, measure in enumerate(MEASURES)
    }
    found = rows_at_banded_ranks(
        stacked, ["value", "customer_id"], set().union(*wanted.values())
    )
    return {
        measure: [found[place] for place in wanted[measure]] for measure in MEASURES
    }


def cut_point_ranks(size: int) -> list[int]:
    """Where the four cuts lie among ``size`` customers in ascending order, counted from 0."""
    return [k * (size - 1) // BINS for k in range(1, BINS)] if size else []


def exact_cuts(buyers: DataFrame) -> CutPoints:
    """The four values between the five scores of each measure."""
    size = buyers.count()
    return _values_at_ranks(buyers, size, cut_point_ranks(size))


def estimated_cuts(buyers: DataFrame) -> CutPoints:
    """Cuts from mergeable sketches of all customers, none of whom is shuffled or sorted.

    Each cut lies within 0.3% of the customers of its exact place, at any size.
    """
    size, *grids = buyers.agg(F.count("*"), *map(quantile_grid, MEASURES)).first()
    places = cut_point_ranks(size)
    cuts = {
        measure: [
            Row(value=approx_value_at_rank(grid, place, size)) for place in places
        ]
        for measure, grid in zip(MEASURES, grids, strict=True)
    }
    tied = [cut.value for cut in cuts["frequency"]]
    ids = approx_ids_at_ranks(
        buyers, "frequency", "customer_id", list(zip(places, tied, strict=True)), size
    )
    cuts["frequency"] = [
        Row(value=v, customer_id=i) for v, i in zip(tied, ids, strict=True)
    ]
    return cuts


def _quintile(above_cuts: list[Column]) -> Column:
    return sum((above.cast("int") for above in above_cuts), F.lit(1))


def recency_score(cuts: CutPoints) -> Column:
    """5 for the fifth of customers who bought last, 1 for those quiet the longest."""
    return (
        BINS
        + 1
        - _quintile([F.col("recency") > int(cut.value) for cut in cuts["recency"]])
    )


def frequency_score(cuts: CutPoints) -> Column:
    """5 for the fifth of customers with the most orders, ties split by customer_id."""
    frequency = F.col("frequency")
    customer_id = F.col("customer_id")
    return _quintile(
        [
            (frequency > int(cut.value))
            | ((frequency == int(cut.value)) & (customer_id > cut.customer_id))
            for cut in cuts["frequency"]
        ]
    )


def monetary_score(cuts: CutPoints) -> Column:
    """5 for the fifth of customers who spent the most."""
    return _quintile([F.col("monetary") > cut.value for cut in cuts["monetary"]])


def rfm_sum(scored: DataFrame) -> DataFrame:
    """Add the sum of the three scores. It is there for sorting; no segment rule uses it."""
    return scored.withColumn(
        "rfm_sum", F.col("r_score") + F.col("f_score") + F.col("m_score")
    )


def rfm_segment(
    scored: DataFrame, rules: Sequence[SegmentRule] = SEGMENT_RULES
) -> DataFrame:
    """Add the ``segment`` of the first rule that admits the customer's scores."""
    matches = (
        F.when(
            F.col("r_score").between(*rule.r_score)
            & F.col("f_score").between(*rule.f_score)
            & F.col("m_score").between(*rule.m_score),
            rule.segment,
        )
        for rule in rules
    )
    return scored.withColumn("segment", F.coalesce(*matches, F.lit(FALLBACK_SEGMENT)))


def rfm_scores(
    orders: DataFrame,
    snapshot: Column,
    find_cuts: Callable[[DataFrame], CutPoints] = exact_cuts,
) -> DataFrame:
    """Measures, scores and segment of every customer with a dated order.

    The orders are read once, now; the result is cheap to use any number of times.
    """
    buyers = materialize(rfm_measures(orders, snapshot))
    cuts = find_cuts(buyers)
    scores = {
        "r_score": recency_score(cuts),
        "f_score": frequency_score(cuts),
        "m_score": monetary_score(cuts),
    }
    return buyers.withColumns(scores).transform(rfm_sum).transform(rfm_segment)


def rfm_with_customer(rfm: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the account's region and recorded buyer type; both are null without an account."""
    return rfm.join(accounts, "customer_id", "left").select(RFM.names)


def frequency_rank(buyers: DataFrame) -> DataFrame:
    """Add the rank that the frequency score is a quintile of: 1 for the fewest orders."""
    return (
        with_position(range_partition(buyers, ["frequency", "customer_id"]))
        .withColumnRenamed("position", "frequency_rank")
        .drop("group_size")
    )


def quintile_edges(buyers: DataFrame) -> DataFrame:
    """The six interpolated quintile edges of each measure, and the customers at or below each."""
    layout = build_schema(
        measure=TEXT, edge_no=INT, edge=DOUBLE, customers_at_or_below=LONG
    )
    buyers = materialize(buyers)
    size = buyers.count()
    if size == 0:
        return create_literal_df(buyers.sparkSession, [], layout)
    steps = [divmod(edge_no * (size - 1), BINS) for edge_no in range(BINS + 1)]
    places = sorted(
        {min(place + ahead, size - 1) for place, _ in steps for ahead in (0, 1)}
    )
    edges = []
    for measure, rows in _values_at_ranks(buyers, size, places).items():
        value_at = {place: row.value for place, row in zip(places, rows, strict=True)}
        for edge_no, (place, fifths) in enumerate(steps):
            lower = value_at[place]
            upper = value_at[min(place + 1, size - 1)]
            edge = float(lower + (upper - lower) * fifths / BINS)
            # No value lies between the lower neighbour and the edge.
            at_or_below = F.count_if(F.col(measure) <= lower)
            edges.append(
                F.struct(F.lit(measure), F.lit(edge_no), F.lit(edge), at_or_below)
            )
    return (
        buyers.agg(F.array(*edges).alias("edges"))
        .select(F.inline("edges"))
        .toDF(*layout.names)
    )


def segment_summary(rfm: DataFrame) -> DataFrame:
    """Size and mean measures of each segment, with its position by mean monetary value."""
    by_worth = Window.orderBy(F.desc("avg_monetary"), "segment")
    return (
        rfm.groupBy("segment")
        .agg(
            F.count("*").alias("customers"),
            mean("monetary").alias("avg_monetary"),
            mean("frequency").alias("avg_frequency"),
            mean("recency").alias("avg_recency"),
        )
        .withColumn("position", F.row_number().over(by_worth))
    )


def value_index(worth: Column, best: Column) -> Column:
    """An amount as a whole percentage of the best one; null unless that is positive."""
    return F.when(best > 0, F.round(worth * 100 / best)).try_cast("int")


def segment_value_index(summary: DataFrame) -> DataFrame:
    """Add each segment's mean monetary value as a whole percentage of the best segment's.

    It starts from whole rupees, so that it agrees with the amounts shown beside it.
    """
    worth = round_half_even("avg_monetary")
    best = F.max(worth).over(Window.partitionBy())
    return summary.withColumn("value_index", value_index(worth, best))
