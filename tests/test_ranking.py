"""Tests that range-partitioned ranking matches a single global window."""

import pytest
from pyspark.sql import functions as F
from tillsight.operators import ranking

NUM_ROWS = 6_000


@pytest.fixture(scope="module")
def rows(spark):
    """Skewed data with many ties, a group with half the rows, a null group and a one-row group."""
    return spark.range(NUM_ROWS).selectExpr(
        "id",
        "CASE WHEN id = 0 THEN 'one' WHEN id % 2 = 0 THEN 'big' WHEN id % 3 = 0 THEN '🧩' END team",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 > 1 THEN pmod(hash(id), 700) END AS value",
        "pmod(hash(id, 1), 5) AS weight",
    )


def test_ranges_stay_balanced_with_skewed_groups_and_ties(rows):
    for partitioned_df in (
        ranking.range_partition(rows, ["value", "id"], ["team"]),
        ranking.range_partition_randomly(rows, "id", seed=1),
    ):
        assert (
            max(size for _, size in partitioned_df.groupBy("_range").count().collect())
            < NUM_ROWS / 10
        )


def test_rows_at_finds_order_statistics(rows):
    sorted_rows = rows.orderBy("value", "id").collect()
    ranks = [0, 1, 2_000, 2_001, NUM_ROWS - 1]
    actual = ranking.rows_at(rows, ["value", "id"], ranks, NUM_ROWS)
    assert actual == {rank: sorted_rows[rank] for rank in ranks}


def test_rows_at_banded_ranks_finds_order_statistics(rows):
    banded_df = rows.dropna(subset="value").withColumn(
        "band", F.floor(F.col("value") / 30) - 5
    )
    sorted_rows = banded_df.orderBy("value", "id").collect()
    ranks = [0, 1, 2_000, 2_001, 4_000, len(sorted_rows) - 1]
    actual = ranking.rows_at_banded_ranks(banded_df, ["value", "id"], ranks)
    assert actual == {rank: sorted_rows[rank] for rank in ranks}


def test_range_lookup_supports_codegen_and_is_not_duplicated_by_filter(rows, capsys):
    ranking.range_partition(rows, ["value", "id"]).filter("_range = 3").explain()
    plan = capsys.readouterr().out
    assert "lambdafunction" not in plan
    assert plan.count("CASE WHEN") <= ranking.MAX_RANGES.bit_length()


def test_with_position_handles_empty_input(rows):
    assert ranking.with_position(
        ranking.range_partition(rows.limit(0), ["id"])
    ).isEmpty()
