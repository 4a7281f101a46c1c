"""Map wholesale data from the normalised TPC-H tables to order lines and customers."""

from dataclasses import dataclass
from decimal import Decimal
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.nulls import all_not_null
from tillsight.operators.conform import conform_customers, conform_transactions
from tillsight.sources.tables import get_table_path

LINE_MAPPING = {
    "order_id": "o_orderkey",
    "customer_id": "o_custkey",
    "order_date": "o_orderdate",
    "region": "r_name",
    "category": "p_type",
    "quantity": "l_quantity",
    "discount_pct": "l_discount",
    "amount": "l_extendedprice",
}

CUSTOMER_MAPPING = {
    "customer_id": "c_custkey",
    "segment_true": "c_mktsegment",
    "region": "r_name",
}

# Margin rate of each part type, which the source tables do not provide.
MARGIN_RATES = {
    "ECONOMY": Decimal("0.08"),
    "LARGE": Decimal("0.12"),
    "MEDIUM": Decimal("0.22"),
    "PROMO": Decimal("0.18"),
    "SMALL": Decimal("0.30"),
    "STANDARD": Decimal("0.35"),
}


@dataclass(frozen=True)
class WholesaleTables:
    """Adapter exposing ``lines`` and ``accounts`` like ``ShopTables``, for use in any analysis."""

    spark: SparkSession
    folder: str

    def _open(self, name: str) -> DataFrame:
        return self.spark.read.parquet(get_table_path(self.folder, name))

    @cached_property
    def _customers_with_region(self) -> DataFrame:
        nations = self._open("nation").join(
            self._open("region"), F.col("n_regionkey") == F.col("r_regionkey")
        )
        return self._open("customer").join(
            nations, F.col("c_nationkey") == F.col("n_nationkey"), "left"
        )

    @cached_property
    def lines(self) -> DataFrame:
        """Line items with a matching order, part, customer, nation and region."""
        customers = self._customers_with_region.filter(all_not_null("r_regionkey"))
        orders = self._open("orders").join(
            customers, F.col("o_custkey") == F.col("c_custkey")
        )
        line_items = (
            self._open("lineitem")
            .join(self._open("part"), F.col("l_partkey") == F.col("p_partkey"))
            .join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        )
        return conform_transactions(line_items, LINE_MAPPING, MARGIN_RATES)

    @cached_property
    def accounts(self) -> DataFrame:
        """All customers, using the first purchase date as the signup date."""
        return conform_customers(
            self._customers_with_region, CUSTOMER_MAPPING, self.lines
        )
