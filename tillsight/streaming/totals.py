"""Incrementally maintain per-customer sums and maxima as orders change.

When an order changes, its old values are subtracted from the customer's sums and its new values
are added. A maximum cannot be retracted that way, so stored orders are rescanned only when a
late-arriving line reassigns the order that held a customer's maximum or lowers that value.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.nulls import all_not_null
from tillsight.functions.numbers import total
from tillsight.sources.scratch import stage
from tillsight.sources.store import Store, Table


@dataclass(frozen=True)
class RunningTotals:
    """Aggregation of ``orders`` into ``customers``: order count (frequency), sums and maxima."""

    customers: Table
    orders: Table
    sums: Mapping[str, Column]
    maxima: Mapping[str, Column]

    def _shares(self, orders: DataFrame, origin: str) -> DataFrame:
        sum_exprs = {"frequency": F.lit(1), **self.sums}
        return orders.filter(all_not_null("customer_id")).select(
            "customer_id",
            *(
                (-value if origin == "old" else value).alias(name)
                for name, value in sum_exprs.items()
            ),
            *(value.alias(name) for name, value in self.maxima.items()),
            F.lit(origin).alias("origin"),
        )

    def _added_up(self, contributions: DataFrame) -> DataFrame:
        def max_for_origins(name: str, *origins: str) -> Column:
            return F.max(F.when(F.col("origin").isin(*origins), F.col(name)))

        def is_max_invalidated(name: str) -> Column:
            stored_max, old_max, new_max = (
                max_for_origins(name, origin) for origin in ("stored", "old", "new")
            )
            return (old_max == stored_max) & (new_max.isNull() | (new_max < stored_max))

        return contributions.groupBy("customer_id").agg(
            *(total(name).alias(name) for name in ("frequency", *self.sums)),
            *(
                max_for_origins(name, "stored", "new").alias(name)
                for name in self.maxima
            ),
            reduce(or_, map(is_max_invalidated, self.maxima))
            .eqNullSafe(True)
            .alias("in_doubt"),
        )

    def after(
        self, store: Store, old_orders: DataFrame, new_orders: DataFrame
    ) -> DataFrame:
        """Return updated totals for every customer in ``old_orders`` or ``new_orders``.

        ``store`` must already contain the new orders. Customers with none left have frequency 0.
        """
        deltas = self._shares(old_orders, "old").unionByName(
            self._shares(new_orders, "new")
        )
        stored_totals = store.lookup(self.customers, deltas).withColumn(
            "origin", F.lit("stored")
        )
        totals = stage(
            self._added_up(deltas.unionByName(stored_totals.select(deltas.columns)))
        )
        needs_recompute = F.col("in_doubt") & (F.col("frequency") > 0)
        if totals.filter(needs_recompute).isEmpty():
            return totals
        # Stage the keys so that, if there are few, Spark pushes the semi-join below the aggregate.
        recompute_keys = stage(totals.filter(needs_recompute).select("customer_id"))
        all_totals = self._added_up(self._shares(store.read(self.orders), "new"))
        recomputed_totals = stage(
            all_totals.join(recompute_keys, "customer_id", "semi")
        )
        return totals.filter(~needs_recompute).unionByName(recomputed_totals)
