"""Customer RFM segment history as a type 2 slowly changing dimension (SCD2).

Segments are recomputed at each month end from the orders up to that date. Months with no orders
are skipped, since they increase every customer's recency equally and cannot change a segment.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillsight.functions.nulls import all_not_null
from tillsight.operators.ranking import rows_at_banded_ranks
from tillsight.operators.rfm import (
    BINS,
    MEASURES,
    banded_measures,
    cut_point_ranks,
    rfm_segment,
)
from tillsight.operators.spread import partition_count
from tillsight.schemas import INT, MONEY_TOTAL, build_schema
from tillsight.sources.scratch import stage
from tillsight.sources.small_tables import create_literal_df


def _monthly_rfm_snapshots(orders: DataFrame) -> DataFrame:
    """Compute month-end RFM measures from each customer's first order on, indexed by ``period``."""
    monthly = stage(
        orders.filter(all_not_null("customer_id", "order_date"))
        .groupBy("customer_id", F.last_day("order_date").alias("month_end"))
        .agg(
            F.max("order_date").alias("last_order"),
            F.count("*").alias("frequency"),
            F.sum("order_value").alias("monetary"),
        )
    )
    month_ends = monthly.agg(F.sort_array(F.collect_set("month_end"))).scalar()
    window = Window.partitionBy("customer_id").orderBy("since")
    return (
        monthly.withColumn(
            "since", F.array_position(month_ends, F.col("month_end")).cast("int")
        )
        .withColumns(
            {name: F.sum(name).over(window) for name in ("frequency", "monetary")}
        )
        .withColumn("until", F.lead("since").over(window) - 1)
        .withColumn("until", F.coalesce("until", F.size(month_ends)))
        .withColumn("period", F.explode(F.sequence("since", "until")))
        .withColumn("valid_from", F.element_at(month_ends, F.col("period")))
        .withColumn("recency", F.datediff("valid_from", "last_order") + 1)
        .select("customer_id", "period", "valid_from", *MEASURES)
    )


def _cut_points_by_period(snapshots: DataFrame) -> DataFrame:
    """Return one row per period with each measure's exact cut points, using one rank lookup."""
    counts = dict(sorted(snapshots.groupBy("period").count().collect()))
    unpivoted = banded_measures(snapshots, F.col("period"))
    bands = [(period, measure) for period in counts for measure in MEASURES]
    *offsets, num_rows = accumulate((counts[period] for period, _ in bands), initial=0)
    ranks = {
        band: [offset + rank for rank in cut_point_ranks(counts[band[0]])]
        for band, offset in zip(bands, offsets, strict=True)
    }
    all_ranks = set().union(*ranks.values())
    by_rank = (
        rows_at_banded_ranks(unpivoted, ["value", "customer_id"], all_ranks)
        if num_rows
        else {}
    )
    rows = [
        (
            period,
            *([by_rank[rank].asDict() for rank in ranks[period, m]] for m in MEASURES),
        )
        for period in counts
    ]
    cuts_type = ArrayType(unpivoted.select("value", "customer_id").schema)
    schema = build_schema(
        period=INT, **{f"{measure}_cuts": cuts_type for measure in MEASURES}
    )
    return create_literal_df(snapshots.sparkSession, rows, schema)


def _quintile(measure: str, ids_split_ties: bool = False) -> Column:
    def exceeds_cut(cut: Column) -> Column:
        exceeds_on_id = (F.col(measure) == cut.value) & (
            F.col("customer_id") > cut.customer_id
        )
        return (F.col(measure) > cut.value) | (exceeds_on_id & ids_split_ties)

    cuts = (F.col(f"{measure}_cuts")[index] for index in range(BINS - 1))
    return sum((F.when(exceeds_cut(cut), 1).otherwise(0) for cut in cuts), F.lit(1))


def segment_history(orders: DataFrame) -> DataFrame:
    """Return a row with RFM measures for each month end at which a customer enters a segment.

    ``valid_to`` is the ``valid_from`` of the customer's next row, or null for the current row.
    """
    snapshots = stage(_monthly_rfm_snapshots(orders))
    scores = {
        "r_score": BINS + 1 - _quintile("recency"),
        "f_score": _quintile("frequency", ids_split_ties=True),
        "m_score": _quintile("monetary"),
    }
    window = Window.partitionBy("customer_id").orderBy("valid_from")
    valid_to = F.lead("valid_from").over(window).alias("valid_to")
    return (
        # Safe to broadcast: the cut points table has only one row per month.
        snapshots.join(F.broadcast(_cut_points_by_period(snapshots)), "period")
        .withColumns(scores)
        .transform(rfm_segment)
        .repartition(partition_count(snapshots, snapshots.count()), "customer_id")
        .withColumn("previous_segment", F.lag("segment").over(window))
        .filter(~F.col("segment").eqNullSafe(F.col("previous_segment")))
        .select(
            "customer_id",
            "valid_from",
            valid_to,
            "segment",
            "previous_segment",
            *MEASURES,
        )
    )
