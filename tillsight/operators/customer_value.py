"""Top customers by spend and revenue concentration."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.nulls import all_not_null
from tillsight.functions.numbers import quantile_bucket, safe_divide
from tillsight.operators.orders import rfm_base
from tillsight.operators.ranking import range_partition, with_position
from tillsight.sources.scratch import materialize


def top_customers_by_region(
    orders: DataFrame, accounts: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the ``top_n`` customers by spend per home region, with their share of its total.

    Spark applies the limit within each partition before the shuffle, so a large region is not
    sent to a single task. This applies up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    regions = accounts.select("customer_id", "region").filter(all_not_null("region"))
    customer_spend = materialize(
        rfm_base(orders).drop("last_order").join(regions, "customer_id")
    )
    region_totals = customer_spend.groupBy("region").agg(
        F.sum("monetary").alias("region_total")
    )
    spend_window = Window.partitionBy("region").orderBy(
        F.desc("monetary"), "customer_id"
    )
    share = F.when(F.col("region_total") > 0, safe_divide("monetary", "region_total"))
    return (
        customer_spend.withColumn("position", F.row_number().over(spend_window))
        .filter(F.col("position") <= top_n)
        .join(region_totals, "region")
        .withColumn("region_share", share)
        .select(
            "region", "position", "customer_id", "frequency", "monetary", "region_share"
        )
    )


def revenue_concentration(orders: DataFrame, num_bands: int = 100) -> DataFrame:
    """Compute revenue and cumulative share per equal-sized customer band, highest spend first."""
    spend = rfm_base(orders).select("customer_id", "monetary")
    ranked = with_position(range_partition(spend, [-F.col("monetary"), "customer_id"]))
    cumulative_revenue = F.sum("revenue").over(Window.orderBy("band"))
    total_revenue = F.sum("revenue").over(Window.partitionBy())
    return (
        ranked.groupBy(
            quantile_bucket(F.col("position"), F.col("group_size"), num_bands).alias(
                "band"
            )
        )
        .agg(
            F.count("*").alias("customers"),
            F.sum("monetary").alias("revenue"),
            F.min("monetary").alias("min_monetary"),
        )
        .withColumn("cumulative_share", safe_divide(cumulative_revenue, total_revenue))
    )
