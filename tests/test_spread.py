"""Tests that order and customer aggregations keep tasks small at scale without changing results."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from tillsight.operators.drilldown import revenue_mix
from tillsight.operators.features import customer_features
from tillsight.operators.orders import order_baskets
from tillsight.sources.scratch import stage

NUM_ROWS = 12_000
ROWS_PER_TASK = 500


@pytest.fixture(scope="module")
def lines(spark):
    """Skewed lines: one order and one customer each hold 1/4 of rows; 1/8 have a null customer."""
    return spark.range(0, NUM_ROWS, numPartitions=2).selectExpr(
        "if(id % 4 = 0, 'bulk', string(id div 3)) AS order_id",
        "CASE WHEN id % 4 = 1 THEN 'busy' WHEN id % 8 != 2 THEN string(id % 4001) END customer_id",
        "date_add(DATE '2024-01-01', nullif(pmod(hash(id), 200), 0)) AS order_date",
        "string(nullif(pmod(hash(id, 1), 4), 0)) AS region",
        "string(nullif(pmod(hash(id, 2), 5), 0)) AS category",
        "CAST(id % 90 AS decimal(18,2)) AS unit_price",
        "0 AS quantity",
        "CAST(id % 3 / 10 AS decimal(5,4)) AS discount_pct",
        "CAST(id % 70 AS decimal(18,2)) AS revenue",
        "CAST(0.2 AS decimal(5,4)) AS margin_pct",
    )


def max_partition_rows(df) -> int:
    return max(size for _, size in df.groupBy(F.spark_partition_id()).count().collect())


def test_order_baskets_uses_count_distinct_only_for_skewed_orders(lines, capsys):
    order_baskets(lines.filter("order_id != 'bulk'")).explain()
    assert "count(distinct" not in capsys.readouterr().out
    order_baskets(lines).explain()
    assert "count(distinct" in capsys.readouterr().out
